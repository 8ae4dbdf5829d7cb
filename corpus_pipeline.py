"""Turn raw documents into packed training sequences: `spark-submit corpus_pipeline.py DATA_FOLDER OUT_FOLDER`.

Each stage takes the session, the previous stage's output, and the data directory. All but the last preserve their
input columns, regardless of name, and recompute `n_chars` when they modify the text.
All columns are nullable, and every stage returns an empty table for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from griya.llm import recipe
from griya.llm.near_duplicates import NearDuplicateDetector
from griya.llm.substrings import SubstringDedup
from griya.llm.tables import read_corpus
from griya.runtime import resolve_output_folder
from griya.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in `sf_dir`. Null text is scored as empty."""
    return recipe.train_quality_classifier(spark, sf_dir).keep_good(
        docs, recipe.MIN_QUALITY
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster.

    Identical rows are also deduplicated. Documents with no words are retained.
    """
    return NearDuplicateDetector().keep_one(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of passages of 50 or more words. Drop a row only if all its words are removed."""
    return _refresh_char_count(SubstringDedup().remove(docs))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return one row per document and epoch, containing the words selected for the mixture.

    Ids may repeat across epochs. Documents with no words are dropped.
    """
    return _refresh_char_count(recipe.build_mixture(docs).documents())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ids and source documents.

    Every input row is packed. Null text is treated as empty.
    """
    packer = recipe.build_packer()
    return packer.sequences(packer.pieces(docs))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each writes a new Parquet table to `out_dir` for the next."""
    output_root = resolve_output_folder(spark, out_dir)
    docs = read_corpus(spark, sf_dir, "documents", spread_by="doc_id")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{output_root}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_root}/{name}")
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("out", help="new folder for the table of each stage")
    given = parser.parse_args()
    run(build_session(), given.data, given.out)
