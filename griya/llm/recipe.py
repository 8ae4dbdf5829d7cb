"""Production settings shared by the corpus jobs and the corpus pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession

from griya.llm.mixing import Mixture, mix_sources
from griya.llm.packing import SequencePacker
from griya.llm.quality_classifier import QualityClassifier
from griya.llm.tables import read_corpus

MIN_QUALITY = 0.3
# Hold out 20% of the documents from training to evaluate the classifier's accuracy.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"

TOKENIZER_FILE = "word_bpe_49k.json"


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train the classifier on the labelled documents in `data_dir`, excluding the holdout set."""
    train_labels_df = read_corpus(spark, data_dir, "labels").where(
        f"NOT ({HOLDOUT_CONDITION})"
    )
    return QualityClassifier.fit(
        read_corpus(spark, data_dir, "documents"), train_labels_df, "quality"
    )


def build_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture 1.5 times the corpus size, with source weights cycling 3, 1, 2 and at most two epochs each."""
    return mix_sources(docs, (3, 1, 2), volume=1.5, max_epochs=2)


def build_packer(tokenizer_dir: str | None = None) -> SequencePacker:
    """Build a packer for 2048-token sequences with end-of-document token id 1.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    return SequencePacker(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        end_id=1,
    )
