"""Upserts and deletes on plain Parquet, with a cost proportional to the change set rather than the table size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from griya.operators.dedupe import top_n_per_key
from griya.operators.skew import null_safe_join
from griya.runtime import checkpointed
from griya.sources import folders


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table stored as versioned folders of changed rows. Reads return the latest row per key.

    Every `full_every`-th version is a full snapshot, which limits how many deltas a read has to merge. A version
    is committed only once Spark writes its `_SUCCESS` marker, so a partial write leaves the table unchanged.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    full_every: int = 32

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        names = folders.list_folder(self.spark, self.path)
        versions = sorted(
            (
                int(name.partition("=")[2])
                for name in names
                if name.startswith("version=")
            ),
            reverse=True,
        )
        return next(
            (
                v
                for v in versions
                if folders.exists(self.spark, f"{self._folder(v)}/_SUCCESS")
            ),
            -1,
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, defaulting to the latest."""
        version = self.latest_version() if version is None else version
        if version < 0:
            return self.spark.createDataFrame([], self.schema)
        snapshot_version = version - version % self.full_every
        snapshot_df = self._versions([snapshot_version]).drop("deleted", "version")
        if version == snapshot_version:
            return snapshot_df
        changes_df = self._versions(range(snapshot_version + 1, version + 1))
        if version > snapshot_version + 1:
            changes_df = top_n_per_key(changes_df, self.keys, ["version DESC"])
        return self._merged(snapshot_df, changes_df.drop("version"))

    def seed(self, df: DataFrame) -> None:
        """Initialize the table from `df`. This is a no-op if a committed version already exists."""
        if self.latest_version() < 0:
            self.apply(df, version=0)

    def apply(
        self, df: DataFrame, deleted: str = "false", version: int | None = None
    ) -> None:
        """Upsert `df`, deleting the keys of rows that match the SQL condition `deleted`.

        `df` must have at most one row per key. Streaming callers pass their batch ID as `version`, so that a
        replayed batch overwrites the same folder.
        """
        version = self.latest_version() + 1 if version is None else version
        changes_df = df.selectExpr(*self.schema.names, f"{deleted} AS deleted")
        if version % self.full_every == 0:
            changes_df = (
                self._merged(self.read(version - 1), checkpointed(changes_df))
                if version
                else _drop_tombstones(changes_df)
            )
        write_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        changes_df.write.mode("overwrite").options(**write_options).parquet(
            self._folder(version)
        )

    def _merged(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = null_safe_join(
            base_df, changes_df.selectExpr(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.union(_drop_tombstones(changes_df))

    def _versions(self, versions: Sequence[int]) -> DataFrame:
        storage_schema = (
            StructType(list(self.schema))
            .add("deleted", "boolean")
            .add("version", "long")
        )
        return (
            self.spark.read.schema(storage_schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, versions))
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"


def _drop_tombstones(changes_df: DataFrame) -> DataFrame:
    return changes_df.where("NOT deleted").drop("deleted")
