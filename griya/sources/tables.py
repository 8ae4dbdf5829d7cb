"""Read named Parquet input tables from a data folder and overwrite output tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from griya.functions.sql import nested_literal
from griya.runtime import repartition_across_cores
from griya.schemas import INPUT_TABLE_SCHEMAS, UNIQUE_KEYS, field_names
from griya.sources import folders

# By default, a file stream skips files that are more than a week older than the newest file.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    Jobs with expensive per-row work set `spread`, which repartitions across all cores if the files have
    too few splits to occupy half of them. It has no effect on a large table.
    """
    columns = field_names(INPUT_TABLE_SCHEMAS[name])
    df = spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )
    if tuple(df.columns) != columns:
        # Spark puts partition columns last, so restore the declared column order.
        df = df.selectExpr(*columns)
    return _repartition_by_unique_keys(df) if spread and has_few_splits(df) else df


def has_few_splits(df: DataFrame) -> bool:
    """Return whether scanning `df` would leave more than half of the cores idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    if num_cores / 2 <= num_splits <= 4 * num_cores:
        # Row groups are not splittable, so most splits may be empty. Counting the non-empty ones reads no columns.
        num_splits = df.selectExpr("spark_partition_id()").distinct().count()
    return num_splits < num_cores / 2


def _repartition_by_unique_keys(df: DataFrame) -> DataFrame:
    return repartition_across_cores(
        df, *(name for name in df.columns if name in UNIQUE_KEYS)
    )


def scan_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full staging table, repartitioned if needed, for jobs that parse or sort its text."""
    return read_table(spark, data_dir, "staged_listings", spread=True)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    spread: bool = False,
    bytes_per_trigger: int = 1 << 38,
) -> DataFrame:
    """Stream new files from an input table in size-limited micro-batches. See `read_table` for `spread`."""
    path = table_path(data_dir, name)
    if folders.is_file(spark, path):
        # A file stream accepts a folder or a glob pattern, but not a plain file path.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(INPUT_TABLE_SCHEMAS[name]).options(
        maxBytesPerTrigger=bytes_per_trigger, **NO_FILE_AGE_LIMIT_OPTIONS
    )
    df = reader.parquet(path)
    return (
        _repartition_by_unique_keys(df)
        if spread and has_few_splits(read_table(spark, data_dir, name))
        else df
    )


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df`, and return a DataFrame that reads the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def escape_column_names(df: DataFrame) -> DataFrame:
    """Prevent Hadoop variable substitution of `${name}` in Parquet column names, except in the first column.

    Spark passes the schema to Parquet as a Hadoop config value, where variables are expanded up to the first
    undefined one. The first column therefore gets an undefined variable in its metadata, and must be read along
    with the other columns.
    """
    return df.withMetadata(df.columns[0], {"expansion stops at": "${griya.never.set}"})


def create_constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame of literal rows, such as fitted coefficients, that needs no Python worker to read."""
    records = [dict(zip(field_names(schema), row, strict=True)) for row in rows]
    return spark.sql(
        f"SELECT inline({nested_literal(records, f'array<struct<{schema}>>')})"
    )
