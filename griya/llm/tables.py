"""Read corpus tables from a data directory. The jobs require the following columns; extra columns are allowed:

documents: doc_id, text, source. labels: doc_id, quality, toxic. pages: page_id, url, html.
conversations: conv_id, turn, role, text. embeddings: vec_id, embedding.
"""

from pyspark.sql import DataFrame, SparkSession

from griya.runtime import repartition_across_cores
from griya.sources.tables import has_few_splits, table_path


def read_corpus(
    spark: SparkSession, data_dir: str, name: str, spread_by: str | None = None
) -> DataFrame:
    """Read a table, repartitioning by `spread_by` (if given) when it has too few splits to use all cores."""
    df = spark.read.parquet(table_path(data_dir, name))
    return (
        repartition_across_cores(df, spread_by)
        if spread_by and has_few_splits(df)
        else df
    )
