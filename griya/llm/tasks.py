"""Helpers for running NumPy code inside Spark tasks on size-bounded batches of text."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from griya.llm.texts import TextBatch, slice_by_bytes
from griya.runtime import ship_library

ColumnBatch = Mapping[str, Any]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields mappings from column names to arrays or lists."""
    ship_library(df.sparkSession)
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(columns, schema=arrow_schema) for columns in func(batches)
        ),
        spark_schema,
    )


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that each hold a bounded amount of `text` or end with one long text."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    )


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], ColumnBatch], schema: str
) -> DataFrame:
    """Map each size-bounded slice of `df` to the columns returned by `func`. `df` must have a `text` column."""
    return map_batches(
        df, lambda batches: map(func, slice_text_batches(batches)), schema
    )


def make_text_udf(
    spark: SparkSession, func: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF over a text column and any additional columns.

    `func` receives a `TextBatch` followed by one array per additional column, and returns one value per row.
    """
    ship_library(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        strings, *extra_columns = columns
        results = (
            func(TextBatch(strings[rows]), *(column[rows] for column in extra_columns))
            for rows in slice_by_bytes(strings)
        )
        return pa.chunked_array(
            [pa.array(result, arrow_type) for result in results], arrow_type
        ).combine_chunks()

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on its result.
    return F.arrow_udf(apply_in_slices, spark_type).asNondeterministic()
