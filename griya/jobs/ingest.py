"""Ingestion jobs that transform pages, crawl files and raw records into the staging schema."""

from pyspark.sql import DataFrame, SparkSession

from griya.functions.markup import PageMarkers
from griya.operators.reshape import explode_specs, parse_specs
from griya.plans import csv_files, pages, widening
from griya.runtime import checkpointed, resolve_output_folder, run_concurrently
from griya.schemas import FILE_STAGING_SCHEMA, RAW_LISTINGS_SCHEMA, STAGING_SCHEMA
from griya.sources.batches import BatchTable, batch_ids
from griya.sources.csv_tables import read_csv, write_csv
from griya.sources.landing import land_files, read_landed_files
from griya.sources.tables import (
    overwrite_table,
    read_table,
    table_path,
    escape_column_names,
)


def extract_listing_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    markers: PageMarkers = PageMarkers(),
) -> DataFrame:
    """Parse the crawler's stored pages into raw listing records.

    Overwrites the matching batches in `raw_listings`. Failed fetches and pages without an ad go to `skipped_pages`.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    parsed_df = checkpointed(
        pages.parse_pages(
            read_table(spark, data_dir, "listing_pages", spread=True), markers
        )
    )
    records_df = pages.get_page_records(parsed_df)
    batches = batch_ids(parsed_df)
    raw_listings_table = BatchTable(
        spark, table_path(output_dir, "raw_listings"), RAW_LISTINGS_SCHEMA
    )
    skipped_table = BatchTable(
        spark, f"{output_dir}/skipped_pages", pages.SKIPPED_PAGES_SCHEMA
    )
    run_concurrently(
        spark,
        lambda: raw_listings_table.replace_batches(
            pages.to_raw_listings(records_df), batches
        ),
        lambda: skipped_table.replace_batches(
            pages.get_skipped_pages(parsed_df), batches
        ),
    )
    return records_df


def crawl_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retryable URLs that were never fetched successfully, for the crawler's next run."""
    return pages.find_urls_to_retry(read_table(spark, data_dir, "listing_pages"))


def read_crawl_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land and parse the crawler's CSV files, preserving each record's position in its file.

    Records with more than the four declared fields are quarantined.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    landing_dir, batches = land_files(
        read_table(spark, data_dir, "crawl_files"), f"{output_dir}/crawl_landing"
    )
    records_df, overlong_df = csv_files.parse_crawl_records(
        *read_landed_files(spark, landing_dir, batches)
    )
    overwrite_table(overlong_df, f"{output_dir}/overlong_crawl_records")
    return records_df


def explode_listing_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each raw record's specification list into rows of key (`keterangan`) and value (`qty`)."""
    specs_df = explode_specs(
        parse_specs(
            read_table(spark, data_dir, "raw_listings", spread=True), "spesifikasi"
        )
    )
    return specs_df.selectExpr(
        "row_seq", "pos", "batch_id", "key AS keterangan", "value AS qty"
    )


def widen_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot raw records to wide format, with one row per crawled record and one column per known attribute.

    Writes a CSV with a header and reads it back. Header lines and unparseable records are quarantined.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    raw_df = read_table(spark, data_dir, "raw_listings", spread=True)
    run_concurrently(
        spark,
        lambda: write_csv(widening.widen(raw_df), f"{output_dir}/wide_listings"),
        lambda: overwrite_table(
            widening.get_rejected_records(raw_df), f"{output_dir}/rejected_listings"
        ),
    )
    return read_csv(spark, f"{output_dir}/wide_listings", STAGING_SCHEMA)


def widen_discovered_keys(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_columns: int | None = None,
) -> DataFrame:
    """Pivot raw records on all attributes found in the data, and profile the resulting columns.

    This reveals attributes that the site has added but the staging schema lacks. Every attribute becomes a
    column. Raises an error if there are more than `max_columns`.
    """
    raw_df = read_table(spark, data_dir, "raw_listings", spread=True)
    attributes = widening.discover_attributes(raw_df, max_columns)
    wide_df = escape_column_names(widening.widen(raw_df, list(attributes)))
    written_df = overwrite_table(
        wide_df, f"{resolve_output_folder(spark, out_dir)}/discovered_listings"
    )
    return widening.describe_attributes(written_df, attributes)


def load_wide_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load wide-format CSV files with differing headers into the staging schema, matching columns by name.

    Reloading a batch replaces all of its rows with those from its current files. Records with more fields than
    their header are quarantined.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    landing_dir, batches = land_files(
        read_table(spark, data_dir, "wide_files"), f"{output_dir}/wide_landing"
    )
    records_df, overlong_df = csv_files.parse_wide_records(
        *read_landed_files(spark, landing_dir, batches)
    )
    staging_table = BatchTable(spark, f"{output_dir}/wide_staging", FILE_STAGING_SCHEMA)
    quarantine_table = BatchTable(
        spark, f"{output_dir}/overlong_wide_records", csv_files.REJECTED_RECORDS_SCHEMA
    )
    run_concurrently(
        spark,
        lambda: staging_table.replace_batches(records_df, batches),
        lambda: quarantine_table.replace_batches(overlong_df, batches),
    )
    return staging_table.read()


def quarantine_raw_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the raw records that are rejected or need repair before pivoting, with the reason for each.

    Rejected records are also written in full to a quarantine table.
    """
    raw_df = read_table(spark, data_dir, "raw_listings", spread=True)
    rejected_df = overwrite_table(
        widening.get_rejected_records(raw_df),
        f"{resolve_output_folder(spark, out_dir)}/rejected_listings",
    )
    repaired_df = widening.get_repaired_records(raw_df)
    malformed_df = rejected_df.selectExpr("*", "true AS rejected").unionByName(
        repaired_df.selectExpr("*", "false AS rejected")
    )
    return malformed_df.selectExpr(
        "row_seq", "batch_id", "reason", "rejected", "spesifikasi"
    )


def wide_file_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each wide-format file's header with the staging schema to detect drift that breaks positional loads."""
    return csv_files.detect_header_drift(read_table(spark, data_dir, "wide_files"))
