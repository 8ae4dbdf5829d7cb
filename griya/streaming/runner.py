"""Run streaming queries until all available input is processed."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from griya.runtime import is_local_mode
from griya.sources import folders
from griya.sources.keyed import KeyedTable

_QUERY_START_LOCK = threading.Lock()


def run_foreach_batch(
    stream: DataFrame, checkpoint_dir: str, process_batch: Callable[[DataFrame], None]
) -> None:
    """Call `process_batch` on each micro-batch. It must be idempotent, since a micro-batch may be replayed."""
    _start_query(
        stream.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df)),
        checkpoint_dir,
    ).awaitTermination()


def append_to_table(stream: DataFrame, path: str, checkpoint_dir: str) -> DataFrame:
    """Append a stream to a Parquet table with exactly-once semantics, and return the table."""
    spark = stream.sparkSession
    folders.make_folder(spark, path)
    _start_query(
        stream.writeStream.format("parquet").option("path", path), checkpoint_dir
    ).awaitTermination()
    return spark.read.schema(stream.schema).parquet(path)


def upsert_into_table(
    aggregated_df: DataFrame,
    keys: list[str],
    path: str,
    checkpoint_dir: str,
    withdrawn: str = "false",
) -> DataFrame:
    """Upsert the groups changed by each micro-batch into a keyed table, and return the table.

    A group is removed from the table for as long as it matches the `withdrawn` condition.
    """
    table = KeyedTable(aggregated_df.sparkSession, path, aggregated_df.schema, keys)
    writer = aggregated_df.writeStream.outputMode("update")
    with _state_store_defaults(table.spark):
        query = _start_query(
            writer.foreachBatch(
                lambda batch_df, batch_id: table.apply(batch_df, withdrawn, batch_id)
            ),
            checkpoint_dir,
        )
    query.awaitTermination()
    return table.read()


def _start_query(writer: DataStreamWriter, checkpoint_dir: str) -> StreamingQuery:
    return (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, so that a query copies them when it starts.

    State grows with the number of listings, so it is kept in RocksDB rather than on the executor heap.
    """
    conf_prefix = "spark.sql.streaming.stateStore"
    defaults = {
        f"{conf_prefix}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{conf_prefix}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
