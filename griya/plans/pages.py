"""Parse crawled HTML pages into raw listing records."""

import pandas
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from griya.functions.markup import PageMarkers, parse_listing_html
from griya.functions.specs import format_specs
from griya.functions.sql import alias_columns, is_in
from griya.runtime import ship_library
from griya.schemas import string_schema

FETCH_SUCCEEDED = "(status = 200 AND html != '') IS TRUE"
SKIPPED_PAGES_SCHEMA = "page_id bigint, batch_id bigint, url string, fetched_at timestamp_ntz, status int, reason string"

# HTTP status codes that mean a page has been permanently removed.
_GONE_STATUS_CODES = (404, 410)


def parse_pages(pages_df: DataFrame, markers: PageMarkers) -> DataFrame:
    """Return one row per `page_id` with the parsed `ad` struct, or the `reason` the page was skipped.

    Pages are deduplicated after parsing to avoid shuffling the HTML.
    """
    ship_library(pages_df.sparkSession)
    fields = [*markers.first_of, *markers.all_of]

    @F.pandas_udf(f"{string_schema(fields)}, spesifikasi array<array<string>>")
    def extract_ads(documents: pandas.Series) -> pandas.DataFrame:
        ads = [parse_listing_html(html, markers) or {} for html in documents]
        return pandas.DataFrame(
            {name: [ad.get(name) for ad in ads] for name in [*fields, "spesifikasi"]}
        )

    reason_expr = "CASE WHEN NOT status <=> 200 THEN 'failed_fetch' WHEN ad.spesifikasi IS NULL THEN 'no_ad' END"
    parsed_df = pages_df.withColumn(
        "ad", extract_ads(F.expr("IF(status = 200, html, NULL)"))
    ).drop("html")
    return parsed_df.dropDuplicates(["page_id"]).selectExpr(
        "*", f"{reason_expr} AS reason"
    )


def get_page_records(parsed_df: DataFrame) -> DataFrame:
    """Return the ads extracted by `parse_pages`, with their specifications as an array of key/value pairs."""
    return parsed_df.where("reason IS NULL").selectExpr("page_id", "batch_id", "ad.*")


def get_skipped_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the pages from which `parse_pages` extracted no ad."""
    return parsed_df.where("reason IS NOT NULL").drop("ad")


def to_raw_listings(records_df: DataFrame) -> DataFrame:
    """Convert the output of `get_page_records` to the raw listings schema expected by `widen`."""
    serialized_df = records_df.withColumn(
        "spesifikasi", F.expr(format_specs("spesifikasi"))
    )
    return serialized_df.withColumnRenamed("page_id", "row_seq")


def find_urls_to_retry(pages_df: DataFrame) -> DataFrame:
    """Return the URLs with no successful fetch, excluding those whose latest attempt returned 404 or 410."""
    attempts_df = pages_df.selectExpr(
        "url", "batch_id", "page_id", "status", f"{FETCH_SUCCEEDED} AS succeeded"
    ).distinct()
    agg_exprs = {
        "attempts": "count(*)",
        "last_batch_id": "max(batch_id)",
        "last_status": "max_by(status, struct(batch_id, page_id))",
        "answered": "bool_or(succeeded)",
    }
    urls_df = attempts_df.groupBy("url").agg(*alias_columns(agg_exprs))
    return urls_df.where(
        f"NOT answered AND {is_in('last_status', _GONE_STATUS_CODES)} IS NOT TRUE"
    ).drop("answered")
