"""Shared scratch storage, checkpoints with size metrics, and the two size thresholds used to select a plan."""

import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any, NamedTuple
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from griya.functions.sql import alias_columns, quote_identifier
from griya.sources import folders

SMALL_TABLE_BYTES_KEY = "spark.griya.smallTableBytes"
MAX_GROUP_ROWS_KEY = "spark.griya.maxGroupRows"


class TableSize(NamedTuple):
    """Size statistics for a table.

    `small` means it can be broadcast. `fits_one_task` means it has too few rows to contain a hot key.
    """

    rows: int = 0
    bytes: int = 0
    largest_row_bytes: int = 0
    small: bool = False
    fits_one_task: bool = False


UNKNOWN_SIZE = TableSize()

_CONTEXTS_WITH_LIBRARY = weakref.WeakSet()


def get_small_table_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes."""
    return int(spark.conf.get(SMALL_TABLE_BYTES_KEY, str(32 << 20)))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, "100000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, where all tasks share one machine and JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`."""
    context = spark.sparkContext
    current_checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or current_checkpoint_dir
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="griya-")
    if (
        not current_checkpoint_dir
        or urlsplit(folder).path.rstrip("/") not in current_checkpoint_dir
    ):
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_folder: str | None) -> str:
    """Return `output_folder` if given, otherwise a unique path under the shared folder."""
    return (
        output_folder.rstrip("/")
        if output_folder
        else f"{get_shared_folder(spark)}/griya-{uuid.uuid4().hex}"
    )


def checkpointed(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` to the shared folder so that the result survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


class Scratch:
    """Context manager for temporary Parquet tables under the shared folder, which are deleted on exit.

    Iterative jobs use these instead of checkpoints. A checkpoint inherits Spark's size estimate, which every
    join multiplies until computing it stalls query planning.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: list[str] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.release()

    def table(self, frame: DataFrame) -> DataFrame:
        """Write `frame` to a temporary Parquet table and return a DataFrame that reads from it."""
        path = resolve_output_folder(self._spark, None)
        self._made.append(path)
        frame.write.parquet(path)
        return self._spark.read.schema(frame.schema).parquet(path)

    def release(self, keep_last: int = 0) -> None:
        """Delete all temporary tables except the `keep_last` most recent."""
        while len(self._made) > keep_last:
            fs, path = folders.resolve(self._spark, self._made.pop(0))
            fs.delete(path, True)


def checkpoint_and_measure(
    frame: DataFrame, materialize: Callable[[DataFrame], DataFrame] = checkpointed
) -> tuple[DataFrame, TableSize]:
    """Materialize `frame` in the shared folder, collecting its row count and estimated size in the same pass."""
    row_bytes_expr = " + ".join(
        _byte_size_expr(quote_identifier(field.name), field.dataType)
        for field in frame.schema
    )
    metric_exprs = {
        "rows": "count(*)",
        "bytes": f"sum({row_bytes_expr})",
        "largest_row_bytes": f"max({row_bytes_expr})",
    }
    observation = Observation()
    materialized_df = materialize(
        frame.observe(observation, *alias_columns(metric_exprs))
    )
    size = TableSize(**{name: value or 0 for name, value in observation.get.items()})
    return materialized_df, size._replace(
        small=size.bytes <= get_small_table_bytes(frame.sparkSession),
        fits_one_task=size.rows <= get_max_group_rows(frame.sparkSession),
    )


def _byte_size_expr(column: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"12L + coalesce(octet_length({column}), 0)"
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return f"32L + 2L * coalesce(octet_length(to_json({column})), 0)"
    return "8L"


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` to the default parallelism.

    Use this for small, compute-heavy inputs that Spark would otherwise put in a single partition based on size.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, waiting for all to finish before raising the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the Python workers, unless it was loaded from an archive they already have."""
    package_dir = Path(__file__).parent
    if spark.sparkContext in _CONTEXTS_WITH_LIBRARY or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    zip_path = f"{get_shared_folder(spark)}/griya-{uuid.uuid4().hex}.zip"
    folders.write_new_file(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(folders.qualify_path(spark, zip_path))
    _CONTEXTS_WITH_LIBRARY.add(spark.sparkContext)
