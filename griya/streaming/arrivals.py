"""Incremental staging and scoring of newly crawled pages, files and records."""

from pyspark.sql import DataFrame

from griya.functions.labels import encode_furnishing
from griya.functions.markup import PageMarkers
from griya.functions.sql import alias_exprs, all_of, alias_exprs_once
from griya.models.stored import StoredModel
from griya.plans import pages
from griya.plans.csv_files import RECORD_KEY, widened_crawl_records
from griya.plans.houses import house_columns, scope_conditions
from griya.plans.loading import drop_superseded_batches
from griya.plans.widening import get_rejected_records, widen
from griya.rules import DEFAULT_RULES, Rules
from griya.runtime import checkpointed, checkpoint_and_measure, run_concurrently
from griya.sources.batches import BatchTable, batch_ids


def stage_files(files: DataFrame, staging: BatchTable, quarantine: BatchTable) -> None:
    """Idempotently append the records of landed files to staging, and rejected records to quarantine."""
    # A micro-batch opens all its files regardless of the selected columns, so checkpoint it to read them only once.
    files, size = checkpoint_and_measure(files)
    batches = batch_ids(files)
    widened_df, rejected_df = widened_crawl_records(files, size)
    run_concurrently(
        files.sparkSession,
        lambda: staging.add_missing(widened_df, batches, RECORD_KEY),
        lambda: quarantine.add_missing(rejected_df, batches, RECORD_KEY),
    )


def stage_records(
    raw_df: DataFrame, staging: BatchTable, quarantine: BatchTable
) -> None:
    """Idempotently append raw records to staging, and rejected records to quarantine."""
    batches = batch_ids(raw_df)
    run_concurrently(
        raw_df.sparkSession,
        lambda: staging.add_missing(widen(raw_df), batches, ["row_seq"]),
        lambda: quarantine.add_missing(
            get_rejected_records(raw_df), batches, ["row_seq"]
        ),
    )


def stage_pages(
    pages_df: DataFrame, markers: PageMarkers, staging: BatchTable, skipped: BatchTable
) -> None:
    """Idempotently append listings parsed from stored pages to staging, and the remaining pages to `skipped`."""
    parsed_df = checkpointed(pages.parse_pages(pages_df, markers))
    batches = batch_ids(parsed_df)
    run_concurrently(
        pages_df.sparkSession,
        lambda: staging.add_missing(
            widen(pages.to_raw_listings(pages.get_page_records(parsed_df))),
            batches,
            ["row_seq"],
        ),
        lambda: skipped.add_missing(
            pages.get_skipped_pages(parsed_df), batches, ["page_id"]
        ),
    )


def merge_history_with_arrivals(
    history_df: DataFrame, arrivals_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Return the current staging rows. A new batch supersedes its history even if all its records were rejected."""
    superseding_batches = arrivals_df.selectExpr("batch_id").union(
        rejected_df.selectExpr("batch_id")
    )
    return drop_superseded_batches(history_df, superseding_batches).unionByName(
        arrivals_df
    )


def score_arrivals(
    raw_df: DataFrame, model: StoredModel, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score every raw record that describes an in-scope house, without imputing missing values."""
    house_exprs = house_columns(rules)
    house_exprs["kondisi_perabotan"] = (
        f"bigint({encode_furnishing(house_exprs['furnishing'])})"
    )
    input_columns = (
        "price",
        "kecamatan",
        "kondisi_perabotan",
        "luas_bangunan",
        "luas_tanah",
        "daya_listrik",
    )
    flagged_df = widen(raw_df).selectExpr(
        "*", alias_exprs_once({"in_scope": all_of(scope_conditions(rules).values())})
    )
    select_exprs = alias_exprs({name: house_exprs[name] for name in input_columns})
    return model.score(
        flagged_df.where("in_scope").selectExpr("row_seq", "id_iklan", *select_exprs)
    )
