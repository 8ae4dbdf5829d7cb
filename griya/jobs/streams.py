"""Incremental streaming jobs. Rerunning a job with the same `out_dir` processes only new input."""

from pyspark.sql import DataFrame, SparkSession

from griya.functions.markup import PageMarkers
from griya.models.stored import StoredModel
from griya.plans.csv_files import REJECTED_RECORDS_SCHEMA
from griya.plans.marts import build_bi_mart
from griya.plans.pages import SKIPPED_PAGES_SCHEMA
from griya.rules import DEFAULT_RULES, Rules
from griya.runtime import resolve_output_folder
from griya.schemas import (
    FILE_STAGING_SCHEMA,
    MART_SCHEMA,
    RAW_LISTINGS_SCHEMA,
    STAGING_SCHEMA,
)
from griya.sources.batches import BatchTable
from griya.sources.landing import IngestionLedger, stream_landed_files, write_files
from griya.sources.publishing import is_published, read_published, swap_table
from griya.sources.tables import read_table, scan_staging, stream_table
from griya.streaming import aggregates, arrivals
from griya.streaming.runner import append_to_table, run_foreach_batch, upsert_into_table


def _get_table_and_checkpoint_paths(
    spark: SparkSession, out_dir: str | None, name: str
) -> tuple[str, str]:
    output_dir = resolve_output_folder(spark, out_dir)
    return f"{output_dir}/{name}", f"{output_dir}/checkpoints/{name}"


def stream_ingest_crawl_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each new crawl file from the landing folder into staging exactly once, pivoted to wide format.

    Records with extra fields, header lines and unparseable specification lists are quarantined. Pending files land
    as one delivery, which stays open until a stream has fully processed it, so no run has to list earlier files.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    table_path, checkpoint_root = _get_table_and_checkpoint_paths(
        spark, output_dir, "ingested_listings"
    )
    staging_table = BatchTable(spark, table_path, FILE_STAGING_SCHEMA)
    quarantine_table = BatchTable(
        spark, f"{table_path}_rejected", REJECTED_RECORDS_SCHEMA
    )
    ledger = IngestionLedger(spark, f"{table_path}_files")
    delivery_id = ledger.open_delivery()
    pending_files_df = ledger.unseen(read_table(spark, data_dir, "crawl_files"))
    landing_dir = f"{output_dir}/crawl_landing/stream-{delivery_id}"
    landed = write_files(pending_files_df, landing_dir)
    run_foreach_batch(
        stream_landed_files(spark, landing_dir),
        f"{checkpoint_root}/{delivery_id}",
        lambda batch_df: arrivals.stage_files(
            batch_df, staging_table, quarantine_table
        ),
    )
    if landed:
        ledger.close(delivery_id, pending_files_df)
    return staging_table.read()


def stream_ingest_listing_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    markers: PageMarkers = PageMarkers(),
) -> DataFrame:
    """Ingest each newly stored page directly into staging exactly once, using its `page_id` as `row_seq`.

    The crawler then needs no intermediate CSV files. Failed fetches and pages without an ad go to a separate table.
    """
    table_path, checkpoint_path = _get_table_and_checkpoint_paths(
        spark, out_dir, "ingested_pages"
    )
    staging_table = BatchTable(spark, table_path, STAGING_SCHEMA)
    skipped_table = BatchTable(spark, f"{table_path}_skipped", SKIPPED_PAGES_SCHEMA)
    pages_df = stream_table(spark, data_dir, "listing_pages", spread=True)
    run_foreach_batch(
        pages_df,
        checkpoint_path,
        lambda batch_df: arrivals.stage_pages(
            batch_df, markers, staging_table, skipped_table
        ),
    )
    return staging_table.read()


def stream_refresh_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Republish the dashboard mart whenever new raw records arrive.

    New records are staged in a separate table, so `staged_listings` is not copied. The mart is fully rebuilt
    because new houses change the medians used to impute values for existing houses.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    table_path, checkpoint_path = _get_table_and_checkpoint_paths(
        spark, output_dir, "live_mart"
    )
    staging_table = BatchTable(spark, f"{output_dir}/arrived_listings", STAGING_SCHEMA)
    quarantine_table = BatchTable(
        spark,
        f"{output_dir}/arrived_listings_rejected",
        f"{RAW_LISTINGS_SCHEMA}, reason string",
    )

    def publish_mart() -> None:
        staging_df = arrivals.merge_history_with_arrivals(
            scan_staging(spark, data_dir), staging_table.read(), quarantine_table.read()
        )
        swap_table(build_bi_mart(staging_df, rules), table_path)

    def process_batch(batch_df: DataFrame) -> None:
        arrivals.stage_records(batch_df, staging_table, quarantine_table)
        publish_mart()

    run_foreach_batch(
        stream_table(spark, data_dir, "raw_listings", spread=True),
        checkpoint_path,
        process_batch,
    )
    if not is_published(spark, table_path):
        publish_mart()
    return read_published(spark, table_path, MART_SCHEMA)


def stream_first_seen_ads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate streaming ads, keeping each ad's earliest record even when it arrives late."""
    first_seen_df = aggregates.aggregate_first_sightings(
        stream_table(spark, data_dir, "staged_listings", spread=True)
    )
    return upsert_into_table(
        first_seen_df,
        ["id_iklan"],
        *_get_table_and_checkpoint_paths(spark, out_dir, "live_first_copies"),
    )


def stream_price_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain a table of the ads whose asking price has changed since they were first seen."""
    price_changes_df = aggregates.aggregate_price_changes(
        stream_table(spark, data_dir, "staged_listings", spread=True), rules
    )
    table_path, checkpoint_path = _get_table_and_checkpoint_paths(
        spark, out_dir, "live_price_changes"
    )
    return upsert_into_table(
        price_changes_df,
        ["id_iklan"],
        table_path,
        checkpoint_path,
        withdrawn="price_change = 0",
    )


def stream_score_new_ads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score each newly crawled house with the stored model as it arrives, without waiting for a mart rebuild."""
    model = StoredModel.load(spark, data_dir, rules)
    scored_df = arrivals.score_arrivals(
        stream_table(spark, data_dir, "raw_listings", spread=True), model, rules
    )
    return append_to_table(
        scored_df, *_get_table_and_checkpoint_paths(spark, out_dir, "live_scores")
    )


def stream_daily_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert daily model quality metrics from the stream of scored houses, including late-arriving records."""
    daily_metrics_df = aggregates.aggregate_daily_quality(
        stream_table(spark, data_dir, "scored_cohorts")
    )
    return upsert_into_table(
        daily_metrics_df,
        ["cohort", "score_date"],
        *_get_table_and_checkpoint_paths(spark, out_dir, "daily_quality"),
    )


def stream_crawl_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert hourly fetch metrics to monitor throttling and failures, which would leave a batch incomplete."""
    hourly_metrics_df = aggregates.aggregate_hourly_fetches(
        stream_table(spark, data_dir, "listing_pages")
    )
    table_path, checkpoint_path = _get_table_and_checkpoint_paths(
        spark, out_dir, "crawl_health"
    )
    return upsert_into_table(
        hourly_metrics_df, ["fetch_date", "fetch_hour"], table_path, checkpoint_path
    )
