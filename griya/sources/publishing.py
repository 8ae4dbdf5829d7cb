"""Publish and read the tables that serve the dashboard."""

from pyspark.sql import DataFrame, Observation, SparkSession

from griya.functions.sql import literal, alias_columns
from griya.runtime import checkpoint_and_measure, run_concurrently
from griya.schemas import MART_SCHEMA, MART_LABELS, SNAPSHOT_SCHEMA
from griya.sources import folders
from griya.sources.csv_tables import read_csv, write_csv
from griya.sources.tables import overwrite_table

# City names are free text with unbounded length and cardinality, so partition by a hash bucket of the name.
_NUM_CITY_BUCKETS = 16


class ReconciliationError(RuntimeError):
    """Raised when a table's contents do not match the expected control total."""


def reconcile(check_name: str, actual: int, expected: int) -> None:
    """Raise `ReconciliationError` if a control total differs from the expected value."""
    if actual != expected:
        raise ReconciliationError(f"{check_name}: found {actual}, expected {expected}")


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export of the mart, restoring its numeric types."""
    return read_csv(spark, path, MART_SCHEMA, MART_LABELS)


def swap_table(df: DataFrame, path: str) -> int:
    """Replace a live table and return the row count. The old data stays readable until all new rows are written.

    A plain overwrite deletes the folder first. Dynamic partition overwrite does not, so the table uses a single
    partition.
    """
    observation = Observation()
    snapshot_df = df.observe(
        observation, *alias_columns({"rows": "count(*)"})
    ).selectExpr("*", "'current' AS snapshot")
    snapshot_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("snapshot").parquet(path)
    if not observation.get["rows"]:
        overwrite_table(df.limit(0), _current_snapshot_path(path))
    return observation.get["rows"]


def read_published(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table written by `swap_table`."""
    return spark.read.schema(schema).parquet(_current_snapshot_path(path))


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether `swap_table` has ever succeeded for `path`."""
    return folders.exists(spark, _current_snapshot_path(path))


def _current_snapshot_path(path: str) -> str:
    return f"{path}/snapshot=current"


def publish_snapshot(
    snapshot_df: DataFrame, export_path: str, published_path: str
) -> DataFrame:
    """Export numbered mart rows as CSV, then read the export back and publish it.

    A truncated or corrupt export fails the job and leaves the previously published table in place.
    """
    spark = snapshot_df.sparkSession
    expected_count, _ = run_concurrently(
        spark,
        snapshot_df.count,
        lambda: write_csv(snapshot_df, export_path, MART_LABELS),
    )
    exported_df, size = checkpoint_and_measure(
        read_csv(spark, export_path, SNAPSHOT_SCHEMA, MART_LABELS)
    )
    reconcile("rows in the export", size.rows, expected_count)
    reconcile("rows published", swap_table(exported_df, published_path), expected_count)
    return read_published(spark, published_path, SNAPSHOT_SCHEMA)


def write_city_marts(marts: DataFrame, path: str) -> None:
    """Overwrite the table of all city marts. Rows are not shuffled, so a large city stays distributed across tasks."""
    bucketed_df = marts.selectExpr(
        "*", f"{_city_bucket_expr('kota')} AS city_folder"
    ).sortWithinPartitions("city_folder", "kota")
    bucketed_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("city_folder").parquet(path)


def read_city_marts(
    spark: SparkSession, path: str, city: str | None = None
) -> DataFrame:
    """Read all city marts, or a single city's mart using partition pruning."""
    marts = spark.read.schema(
        f"kota string, {MART_SCHEMA}, city_folder bigint"
    ).parquet(path)
    if city is not None:
        marts = marts.where(
            f"city_folder = {_city_bucket_expr(literal(city))} AND kota = {literal(city)}"
        )
    return marts.drop("city_folder")


def _city_bucket_expr(city_expr: str) -> str:
    return f"pmod(xxhash64({city_expr}), {_NUM_CITY_BUCKETS})"
