"""Score document quality with gradient-boosted trees, using only text statistics as features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from griya.llm.boosting import BoostedTrees, BoostingTrainer
from griya.llm.frames import quoted_col, sample_labelled_texts
from griya.llm.statistics import Statistics
from griya.llm.tasks import ColumnBatch, map_text_batches, make_text_udf
from griya.llm.texts import TextBatch

# Model features in addition to the word count, as (numerator, denominator) pairs of statistics.
RATIO_FEATURES = (
    ("word_chars", "n_words"),
    ("word_chars", "n_chars"),
    ("n_symbols", "n_words"),
    ("n_letters", "word_chars"),
    ("n_capitals", "n_letters"),
    ("n_digits", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_stops", "n_words"),
    ("n_short_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_top_word", "n_words"),
    ("n_stutters", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_line_words", "n_words"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_sentence_lines", "n_lines"),
)


def extract_text_features(texts: TextBatch) -> np.ndarray:
    """Return a feature matrix with one row per text. All values are finite, and empty text yields zeros."""
    stats = Statistics(texts)
    ratios = (
        getattr(stats, numerator) / np.maximum(getattr(stats, denominator), 1)
        for numerator, denominator in RATIO_FEATURES
    )
    return np.column_stack((np.log1p(stats.n_words), *ratios))


@dataclass(frozen=True)
class QualityClassifier:
    """Scores each row independently from its full text, without a shuffle.

    Null text is treated as empty, and identical texts get identical scores. No other column is read, so other
    columns may contain nulls or duplicates. Empty input produces empty output.
    """

    trees: BoostedTrees

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        *,
        max_rows: int = 50_000,
        boosting: BoostingTrainer = BoostingTrainer(),
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> "QualityClassifier":
        """Train on at most `max_rows` labelled documents, where label 0 is low quality and anything higher is good.

        Features are computed on the executors, so no text is collected to the driver. Rows with a null id or label
        are ignored, and duplicate rows count once. With no labelled rows, every text scores 0.5.
        """
        sample_df = sample_labelled_texts(
            docs, labels, label_column, max_rows, id_column, text_column
        )
        features_df = map_text_batches(
            sample_df,
            _featurize_batch,
            "id bigint, good boolean, features array<double>",
        )
        train_table = (
            features_df.distinct()
            .orderBy(F.xxhash64("id"), "features")
            .limit(max_rows)
            .toArrow()
        )
        features = (
            train_table["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(RATIO_FEATURES) + 1)
        )
        return cls(boosting.fit(features, train_table["good"].to_numpy().astype(float)))

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace the `score` column with the predicted probability that the text is good."""
        return docs.withColumn("score", self._chance(docs, text_column))

    def keep_good(
        self, docs: DataFrame, threshold: float, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows that score at least `threshold`, preserving the input schema."""
        return docs.where(self._chance(docs, text_column) >= threshold)

    def _chance(self, docs: DataFrame, text_column: str) -> Column:
        predict_udf = make_text_udf(
            docs.sparkSession,
            lambda texts: self.trees.predict(extract_text_features(texts)),
            "double",
        )
        return predict_udf(quoted_col(text_column).cast("string"))


def _featurize_batch(batch: pa.RecordBatch) -> ColumnBatch:
    features = extract_text_features(TextBatch(batch["text"]))
    return {
        "id": batch["id"],
        "good": batch["label"].to_numpy() > 0,
        "features": list(features),
    }
