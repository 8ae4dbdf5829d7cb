"""Jobs that track ads across crawls, using the repeat observations that the marts discard."""

from pyspark.sql import DataFrame, SparkSession

from griya.models.least_squares import MAX_WEEK_PAIRS, compute_repeat_sales_index
from griya.plans import history
from griya.plans.houses import price_band_condition
from griya.rules import DEFAULT_RULES, Rules
from griya.runtime import resolve_output_folder
from griya.sources.tables import overwrite_table, read_table, scan_staging


def ad_price_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write each ad's asking price history as numbered SCD Type 2 versions, each valid for a range of batches."""
    versions = history.build_price_versions(scan_staging(spark, data_dir), rules)
    return overwrite_table(
        versions, f"{resolve_output_folder(spark, out_dir)}/ad_price_history"
    )


def ad_lifetimes(spark: SparkSession, data_dir: str, grace_days: int = 14) -> DataFrame:
    """Compute each ad's time on the market from crawl dates, and whether it is still active."""
    staging = read_table(spark, data_dir, "staged_listings")
    run_log = read_table(spark, data_dir, "crawl_batches")
    return history.compute_ad_lifetimes(staging, run_log, grace_days)


def approx_distinct_ads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate weekly and cumulative distinct counts of ads on the market.

    The weekly sketches are persisted so that any range of weeks can be estimated without rescanning staging.
    """
    staging = read_table(spark, data_dir, "staged_listings")
    run_log = read_table(spark, data_dir, "crawl_batches")
    sketches = history.build_weekly_sketches(staging, run_log)
    return history.estimate_ads_by_week(
        overwrite_table(
            sketches, f"{resolve_output_folder(spark, out_dir)}/weekly_ad_sketches"
        )
    )


def repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ad ids that refer to the same house, linking reposts across price changes and edits."""
    return history.cluster_duplicate_ads(scan_staging(spark, data_dir))


def repeat_ad_price_index(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    max_week_pairs: int = MAX_WEEK_PAIRS,
) -> DataFrame:
    """Estimate a weekly repeat-sales index of asking prices from ads seen in several weeks, controlling for housing mix."""
    observations = history.priced_sightings(scan_staging(spark, data_dir), rules).where(
        price_band_condition(rules)
    )
    dated_observations = history.with_crawl_dates(
        observations, read_table(spark, data_dir, "crawl_batches")
    )
    return compute_repeat_sales_index(dated_observations, max_week_pairs)
