"""Data quality reports on the staging table and on the rows removed by cleaning."""

from pyspark.sql import DataFrame, SparkSession

from griya.plans import audits
from griya.rules import DEFAULT_RULES, Rules
from griya.sources.tables import read_table, scan_staging


def validate_staging(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List unparseable staging values in the marts' numeric columns, and whether each row is in scope."""
    return audits.find_unparseable_values(scan_staging(spark, data_dir), rules)


def batch_parse_rates(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count missing and unparseable numbers per batch and column to detect when the site changed a format."""
    return audits.count_unparseable_by_batch(scan_staging(spark, data_dir), rules)


def estate_keyword_audit(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the amenities that set the estate flag, along with near matches such as `play ground` that do not."""
    return audits.find_estate_amenities(scan_staging(spark, data_dir), rules)


def profile_staging_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each staging column to decide which to keep, impute or drop."""
    return audits.profile_columns(scan_staging(spark, data_dir))


def district_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ads per city and district spelling to reveal variants that exact matching treats as separate."""
    return audits.list_location_spellings(scan_staging(spark, data_dir))


def batch_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging with the run log: what each batch added, and whether it was empty, unlogged or late."""
    staging = read_table(spark, data_dir, "staged_listings")
    run_log = read_table(spark, data_dir, "crawl_batches")
    return audits.reconcile_batches(staging, run_log)


def reloaded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that were duplicated in staging by a rerun."""
    return audits.find_duplicate_batches(read_table(spark, data_dir, "staged_listings"))


def scope_funnel(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows removed by each cleaning rule between staging and the mart."""
    return audits.build_cleaning_funnel(scan_staging(spark, data_dir), rules)


def outlier_audit(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the houses excluded from the mart as outliers, with each bound they violate."""
    return audits.find_bound_violations(scan_staging(spark, data_dir), rules)


def repost_groups(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the ads that are deduplicated into one mart row because the same house was posted under several ids."""
    return audits.find_merged_houses(scan_staging(spark, data_dir), rules)
