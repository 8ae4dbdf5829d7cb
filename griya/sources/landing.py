"""Read and write folders of CSV files. Each delivery lands in its own folder as `batch_id=<batch>/<file_id>.csv`.

A load lists only its own delivery folder, so its cost does not grow with the number of previously landed files.
"""

import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from griya.functions.sql import alias_exprs, literal, alias_columns
from griya.runtime import TableSize, repartition_across_cores
from griya.sources import folders
from griya.sources.tables import NO_FILE_AGE_LIMIT_OPTIONS, create_constant_table

LANDED_NAME_EXPR = "'batch_id=' || batch_id || '/' || file_id || '.csv'"
# Replace a file name with its hash if it allows path traversal, would be treated as hidden or is too long.
_INVALID_NAME_PATTERN = literal(r"\A(?:\.|\z)|[/\x00]|\._COPYING_\z")
SAFE_FILE_NAME_EXPR = f"IF(file_name RLIKE {_INVALID_NAME_PATTERN} OR octet_length(file_name) > 255, sha2(file_name, 256), file_name)"

_LANDED_PATH_PATTERN = literal(r"/batch_id=(-?\d+)/(-?\d+)\.csv\z")
_LANDED_READ_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# On local disk, Hadoop looks up a checksum file for each file, which fails if the name contains a colon.
_RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def write_files(
    deliveries: DataFrame, folder: str, name_expr: str = LANDED_NAME_EXPR
) -> int:
    """Write each row's `content` from the executors to the file named by `name_expr`, and return the row count.

    Existing files are skipped. New files are written to a hidden temporary file and then renamed, so readers never
    see a partial file and the write is idempotent under duplicate rows and task retries.
    """
    spark = deliveries.sparkSession
    folders.make_folder(spark, folder)
    uri = _to_arrow_uri(spark, folder)

    def write_partition(batches):
        filesystem, root = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            for relative_path, content in zip(*batch.columns):
                target_path = f"{root}/{relative_path}"
                parent_dir = target_path.rpartition("/")[0]
                if not filesystem.get_file_info(target_path).is_file:
                    filesystem.create_dir(parent_dir)
                    with filesystem.open_output_stream(
                        temp_path := f"{parent_dir}/.{uuid.uuid4().hex}"
                    ) as out:
                        out.write(content.as_py() or b"")
                    filesystem.move(temp_path, target_path)
            yield batch.select(["name"])

    return (
        deliveries.selectExpr(f"{name_expr} AS name", "binary(content)")
        .mapInArrow(write_partition, "name string")
        .count()
    )


def resolve_delivery_folder(
    deliveries: DataFrame, landing_dir: str
) -> tuple[str, list[int]]:
    """Return the delivery's folder under `landing_dir` and its batch IDs. The same files map to the same folder."""
    agg_exprs = {
        "digest": "sum(cast(xxhash64(file_id, batch_id, file_name, content) AS decimal(28)))",
        "batches": "sort_array(collect_set(batch_id))",
    }
    digest, batch_ids = deliveries.agg(*alias_columns(agg_exprs)).first()
    return f"{landing_dir}/delivery-{int(digest or 0) % 2**64:016x}", batch_ids


def land_files(deliveries: DataFrame, landing_dir: str) -> tuple[str, list[int]]:
    """Write delivered files to the landing zone, and return their folder and batch IDs."""
    folder, batch_ids = resolve_delivery_folder(deliveries, landing_dir)
    write_files(deliveries, folder)
    return folder, batch_ids


def read_landed_files(
    spark: SparkSession, folder: str, batch_ids: Iterable[int]
) -> tuple[DataFrame, TableSize]:
    """Read `file_id`, `batch_id` and `content` for each non-empty file of the given batches in a delivery folder."""
    reader = (
        spark.read.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**_LANDED_READ_OPTIONS)
    )
    files = reader.load([f"{folder}/batch_id={batch_id}" for batch_id in batch_ids])
    return _parse_landed_files(files), _size_from_listing(files)


def read_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, TableSize]:
    """Read `file_name` and `content` for each non-empty file in a flat folder, ignoring dotfiles."""
    escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", folder)
    files = (
        spark.read.format("binaryFile")
        .options(**_RAW_LOCAL_FS_OPTIONS)
        .load(escaped_path)
        .select("path", "length", "content")
    )
    if underscore_names := [
        (name,) for name in folders.list_folder(spark, folder) if name.startswith("_")
    ]:
        files = files.union(
            _read_by_name(
                create_constant_table(spark, underscore_names, "name string"), folder
            )
        )
    named_files = files.selectExpr(
        "substring_index(path, '/', -1) AS file_name", "string(content) AS content"
    )
    return named_files, _size_from_listing(files)


def _read_by_name(names_df: DataFrame, folder: str) -> DataFrame:
    """Read files that Spark's built-in sources skip because their names start with an underscore."""
    uri = _to_arrow_uri(names_df.sparkSession, folder)

    def read_partition(batches):
        filesystem, root = pyarrow.fs.FileSystem.from_uri(uri)
        for path in (f"{root}/{name}" for batch in batches for name in batch["name"]):
            if filesystem.get_file_info(path).size:
                with filesystem.open_input_file(path) as file:
                    yield pyarrow.record_batch(
                        {
                            "path": [path],
                            "length": [file.size()],
                            "content": [file.read()],
                        }
                    )

    return repartition_across_cores(names_df, "name").mapInArrow(
        read_partition, "path string, length bigint, content binary"
    )


def stream_landed_files(
    spark: SparkSession, folder: str, files_per_trigger: int = 1_000_000
) -> DataFrame:
    """Stream newly landed files, with the same columns as `read_landed_files`."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**_LANDED_READ_OPTIONS, **NO_FILE_AGE_LIMIT_OPTIONS)
    )
    return _parse_landed_files(
        reader.option("maxFilesPerTrigger", files_per_trigger).load(folder)
    )


@dataclass(frozen=True)
class IngestionLedger:
    """Tracks the IDs of fully ingested files, with one partition per delivery number.

    A file stream holds every file name it has seen on the driver. With this ledger, a stream only needs to last for
    one delivery, and already ingested files are filtered out by a distributed anti join.
    """

    spark: SparkSession
    path: str

    def open_delivery(self) -> int:
        """Return the number of the first delivery that has not been closed."""
        marker_names = folders.list_folder(self.spark, f"{self.path}/_closed")
        return max(map(int, marker_names), default=-1) + 1

    def unseen(self, deliveries: DataFrame) -> DataFrame:
        """Return the delivered files that are not part of any closed delivery."""
        folders.make_folder(self.spark, self.path)
        ingested = self.spark.read.schema("file_id bigint, delivery bigint").parquet(
            self.path
        )
        return deliveries.join(
            ingested.where(f"delivery < {self.open_delivery()}"), "file_id", "left_anti"
        )

    def close(self, delivery_number: int, files: DataFrame) -> None:
        """Record the files as ingested and mark the delivery as closed."""
        files.select("file_id").distinct().write.mode("overwrite").parquet(
            f"{self.path}/delivery={delivery_number}"
        )
        folders.touch(self.spark, f"{self.path}/_closed/{delivery_number}")


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    return folders.qualify_path(spark, folder).replace("s3a://", "s3://", 1)


def _size_from_listing(files: DataFrame) -> TableSize:
    """Compute size statistics from the file listing, without opening any file."""
    return TableSize(
        *(
            stat or 0
            for stat in files.selectExpr(
                "count(*)", "sum(length)", "max(length)"
            ).first()
        )
    )


def _parse_landed_files(files: DataFrame) -> DataFrame:
    error_expr = (
        "raise_error('expected batch_id=<batch>/<file_id>.csv but found ' || path)"
    )
    id_exprs = {
        name: f"coalesce(try_cast(regexp_extract(path, {_LANDED_PATH_PATTERN}, {group}) AS bigint), {error_expr})"
        for name, group in {"file_id": 2, "batch_id": 1}.items()
    }
    return files.selectExpr(*alias_exprs(id_exprs), "string(content) AS content")
