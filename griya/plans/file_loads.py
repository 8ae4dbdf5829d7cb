"""Load CSV records into the shared staging table that every mart job reads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from griya.functions.sql import comma_separated, literal, is_in
from griya.operators.ordered import with_row_number
from griya.operators.skew import skew_join
from griya.plans.csv_files import (
    REJECTED_RECORDS_SCHEMA,
    RecordReader,
    widened_crawl_records,
)
from griya.runtime import run_concurrently
from griya.schemas import STAGING_SCHEMA, STAGING_COLUMNS
from griya.sources import folders
from griya.sources.batches import BatchTable
from griya.sources.landing import read_folder, read_landed_files
from griya.sources.tables import create_constant_table, table_path

_LOAD_LOG_SCHEMA = (
    "digest string, batch_id bigint, last_before bigint, last_row_seq bigint"
)


def get_staging_table(
    spark: SparkSession, warehouse: str, schema: str = STAGING_SCHEMA
) -> BatchTable:
    """Return the staging table under `warehouse`, located so that mart jobs can use that folder as their input."""
    return BatchTable(spark, table_path(warehouse, "staged_listings"), schema)


def load_landed_files(
    staging: BatchTable,
    folder: str,
    batches: Sequence[int],
    reader: RecordReader,
    quarantine_path: str,
    history: DataFrame | None = None,
) -> None:
    """Overwrite `batches` in the staging and quarantine tables with the landed files of one delivery.

    `history` seeds staging on the first run.
    """
    spark = staging.spark
    files, size = read_landed_files(spark, folder, batches)

    def seed_and_get_max_row_seq() -> int:
        if history is not None:
            staging.seed(history)
        return (
            staging.read()
            .where(f"NOT {is_in('batch_id', batches)}")
            .agg(F.max("row_seq"))
            .first()[0]
            or 0
        )

    def parse_and_quarantine() -> DataFrame:
        rows, rejected = reader(files, size)
        return run_concurrently(
            spark,
            lambda: assign_row_seq(rows, files, stretch=size.largest_row_bytes),
            lambda: BatchTable(
                spark, quarantine_path, REJECTED_RECORDS_SCHEMA
            ).replace_batches(rejected, batches),
        )[0]

    max_row_seq, numbered = run_concurrently(
        spark, seed_and_get_max_row_seq, parse_and_quarantine
    )
    # Offset past the retained rows to keep `row_seq` unique, unless that could overflow a bigint.
    # The marts rely only on its order within a batch.
    offset = (
        max_row_seq if max_row_seq + size.rows * size.largest_row_bytes < 2**63 else 0
    )
    staging.replace_batches(
        numbered.withColumn("row_seq", F.expr(f"row_seq + {literal(offset)}")), batches
    )


def assign_row_seq(records: DataFrame, files: DataFrame, stretch: int) -> DataFrame:
    """Replace `file_id` and `record_no` with a positive `row_seq` that preserves their order.

    Only the file list is sorted. Each file is allocated a range of `stretch` numbers, which must exceed its record count.
    """
    file_numbers = with_row_number(
        files.selectExpr("file_id"), ["file_id"], "file_no", start=0
    )
    return skew_join(records, file_numbers, ["file_id"]).selectExpr(
        f"file_no * {stretch} + record_no AS row_seq",
        "* EXCEPT (file_id, record_no, file_no)",
    )


def append_folder(folder: str, warehouse: str, history: DataFrame) -> DataFrame:
    """Append the crawler files in `folder` to staging as the next batch, and return that batch read from staging.

    The batch keeps `file_name` and `record_no` alongside the staging columns. The load is idempotent: the batch ID
    and `row_seq` range are logged under a digest of the records before any is written, so reloading the same
    records overwrites the same batch.
    """
    spark = history.sparkSession
    staging = get_staging_table(
        spark, warehouse, f"file_name string, record_no bigint, {STAGING_SCHEMA}"
    )
    (rows, rejected), _ = run_concurrently(
        spark,
        lambda: widened_crawl_records(*read_folder(spark, folder)),
        lambda: staging.seed(history),
    )
    rows = with_row_number(rows, ["file_name", "record_no"], "row_seq")
    hashes = rows.selectExpr(
        "row_seq",
        f"xxhash64(file_name, record_no, to_json(array({comma_separated(STAGING_COLUMNS)})))",
    )
    hashes = hashes.union(
        rejected.selectExpr("0L", "xxhash64(file_name, record_no, record)")
    ).toDF("row_seq", "hash")
    row_count, digest = hashes.selectExpr(
        "nvl(max(row_seq), 0)", "string(nvl(sum(cast(hash AS decimal(28))), 0))"
    ).first()
    batch_id, offset = _reserve_batch(
        staging, f"{warehouse}/folder_loads", digest, row_count
    )

    batch_column = {"batch_id": F.expr(literal(batch_id))}
    rejected = rejected.withColumns(batch_column)
    quarantine = BatchTable(
        spark, f"{warehouse}/rejected_folder_records", rejected.schema.toDDL()
    )
    run_concurrently(
        spark,
        lambda: staging.replace_batches(
            rows.withColumns(batch_column | {"row_seq": rows.row_seq + offset}),
            [batch_id],
        ),
        lambda: quarantine.replace_batches(rejected, [batch_id]),
    )
    return staging.read().where(F.col("batch_id") == batch_id)


def _reserve_batch(
    staging: BatchTable, log_path: str, digest: str, row_count: int
) -> tuple[int, int]:
    """Return the batch ID and `row_seq` offset logged for `digest`, or reserve and log the next available ones."""
    spark = staging.spark
    folders.make_folder(spark, log_path)
    load_log = spark.read.schema(_LOAD_LOG_SCHEMA).parquet(log_path)
    if existing_entry := load_log.where(F.col("digest") == digest).first():
        return existing_entry.batch_id, existing_entry.last_before
    allocated = (
        staging.read()
        .select("batch_id", "row_seq")
        .union(load_log.select("batch_id", "last_row_seq"))
    )
    batch_id, offset = allocated.selectExpr(
        "nvl(max(batch_id), 0) + 1", "nvl(max(row_seq), 0)"
    ).first()
    create_constant_table(
        spark, [(digest, batch_id, offset, offset + row_count)], _LOAD_LOG_SCHEMA
    ).write.mode("append").parquet(log_path)
    return batch_id, offset
