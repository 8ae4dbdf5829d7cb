"""Score toxicity as an expected severity, using ordinal regression on term presence features."""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from griya.llm.frames import quoted_col, sample_labelled_texts, with_struct_fields
from griya.llm.minhash import CirculantMinHash
from griya.llm.ordinal import OrdinalModel, SparseMatrix
from griya.llm.tasks import ColumnBatch, map_text_batches, make_text_udf
from griya.llm.texts import GOLDEN_RATIO_64, TextBatch, counts_to_offsets
from griya.runtime import checkpointed

# A word's prefix of this length is also used as a term (its stem), so the model generalizes across inflections.
STEM_BYTES = 6

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Sentinel term added to every text during counting, so the totals are computed in the same pass.
_ALL_TEXTS_TERM = 0
# Detects near-duplicate labelled texts. A few bands suffice, since an error only adds or drops a training example.
_DEDUP_MINHASH = CirculantMinHash(band_rows=4, miss_rate=0.01)


@dataclass(frozen=True)
class ToxicityModel:
    """Scores each row independently from its full text, without a shuffle.

    The features are a presence indicator for each of the sorted term hashes in `vocabulary`, plus the text length.
    Indicators are not normalized by length, so a few insults in a long text still count.
    """

    vocabulary: np.ndarray
    regression: OrdinalModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        grade_column: str = "grade",
        *,
        split_top_grade: bool = False,
        max_rows: int = 50_000,
        max_terms: int = 4096,
        min_evidence: float = 12.0,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> "ToxicityModel":
        """Train on at most `max_rows` documents with integer grades, where 0 is non-toxic.

        Spark counts every term in the sample. The `max_terms` terms most associated with toxicity become features,
        provided their G statistic reaches `min_evidence`. Only the sparse feature rows are collected to the driver.
        Exact and near duplicates within a grade count once; otherwise every word of a frequently duplicated toxic
        text would appear predictive.

        Use `split_top_grade` for labels that only flag toxicity. It raises a document of the highest grade by one
        if it contains more vocabulary terms than the median for that grade.

        Rows with a null id or grade are ignored. With no labelled rows, every text gets severity 0. If all labelled
        rows have the same grade, every text gets that grade.
        """
        sample = sample_labelled_texts(
            docs, labels, grade_column, max_rows, id_column, text_column
        )
        sample = _deduplicate_sample(sample).withColumn(
            "text", F.make_valid_utf8("text")
        )
        vocabulary = _select_informative_terms(sample, max_terms, min_evidence)
        schema = "id bigint, label int, words bigint, terms array<int>"
        features = map_text_batches(
            sample, partial(_featurize_batch, vocabulary), schema
        ).distinct()
        table = (
            features.orderBy(F.xxhash64("id"), "words", "terms")
            .limit(max_rows)
            .toArrow()
        )

        terms = table["terms"].combine_chunks()
        grades = table["label"].to_numpy()
        if split_top_grade and grades.any():
            term_counts = terms.value_lengths().to_numpy()
            is_top_grade = grades == grades.max()
            grades = grades + (
                is_top_grade & (term_counts > np.median(term_counts[is_top_grade]))
            )
        rows = terms.value_parent_indices().to_numpy()
        columns = terms.flatten().to_numpy()
        matrix = _build_feature_matrix(
            rows, columns, table["words"].to_numpy(), len(vocabulary)
        )
        return cls(vocabulary, OrdinalModel.fit(matrix, grades))

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add `severity` (expected grade), `grade` (median grade) and `toxic_chance` (probability of a grade above 0).

        Null texts are scored as empty, and identical texts get identical scores. Other columns are not read and may
        contain nulls or duplicates. Existing columns with these names are replaced. Empty input produces empty output.
        """
        return_type = "struct<severity: double, grade: int, toxic_chance: double>"
        predict_udf = make_text_udf(docs.sparkSession, self._predict, return_type)
        return with_struct_fields(
            docs, predict_udf(F.make_valid_utf8(quoted_col(text_column).cast("string")))
        )

    def _predict(self, texts: TextBatch) -> pa.StructArray:
        rows, columns = _lookup_vocabulary_terms(self.vocabulary, texts.strings)
        probabilities = self.regression.chances(
            _build_feature_matrix(
                rows, columns, texts.word_counts, len(self.vocabulary)
            )
        )
        grades = self.regression.grades
        median = grades[(probabilities.cumsum(axis=1) < 0.5).sum(axis=1)].astype(
            np.int32
        )
        fields = [
            (probabilities * grades).sum(axis=1),
            median,
            probabilities[:, grades > 0].sum(axis=1),
        ]
        return pa.StructArray.from_arrays(fields, ["severity", "grade", "toxic_chance"])


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep the distinct rows whose id is the smallest for their grade in each of their LSH buckets.

    The number of broadcast ids is bounded by the sample size.
    """
    representatives = checkpointed(
        map_text_batches(sample, _sketch, "id bigint, label int, buckets array<bigint>")
        .groupBy("id", "label", "buckets")
        .agg(F.expr("count(*) > 1 AS repeated"))
        .selectExpr("id", "label", "repeated", "explode(buckets) AS bucket")
        .groupBy("label", "bucket")
        .agg(F.expr("min(id) AS id"), F.expr("bool_or(repeated) AS repeated"))
        .groupBy("id")
        .agg(F.expr("count(*) AS led"), F.expr("bool_or(repeated) AS repeated"))
        .where(F.col("led") >= _DEDUP_MINHASH.bands)
    )
    unique_rows, duplicated_rows = (
        sample.join(F.broadcast(representatives.where(condition)), "id", "left_semi")
        for condition in ("NOT repeated", "repeated")
    )
    return unique_rows.union(duplicated_rows.distinct())


def _sketch(batch: pa.RecordBatch) -> ColumnBatch:
    buckets = _DEDUP_MINHASH.buckets(_DEDUP_MINHASH.shingle_sets(batch["text"]))
    return {"id": batch["id"], "label": batch["label"], "buckets": list(buckets)}


def _hash_terms(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every lowercased word and stem, treating punctuation as whitespace."""
    texts = TextBatch(pc.utf8_lower(strings), _PUNCTUATION_TO_SPACE)
    starts, ends = texts.words
    has_stem = ends - starts >= STEM_BYTES
    stem_hashes = ~texts.byte_hashes(starts[has_stem], starts[has_stem] + STEM_BYTES)
    text_indices = np.concatenate((texts.word_owners, texts.word_owners[has_stem]))
    return text_indices, np.concatenate((texts.word_hashes, stem_hashes)).view(np.int64)


def _lookup_vocabulary_terms(
    vocabulary: np.ndarray, strings: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, vocabulary index) pairs as two arrays."""
    text_indices, terms = _hash_terms(strings)
    # Nearly all terms are out of vocabulary, and a lookup table on the low bits rejects them faster than binary search.
    prefilter = np.zeros(1 << 18, bool)
    prefilter[vocabulary & (len(prefilter) - 1)] = True
    is_candidate = prefilter[terms & (len(prefilter) - 1)]
    text_indices = text_indices[is_candidate]
    terms = terms[is_candidate]
    vocab_indices = np.searchsorted(vocabulary, terms, "right") - 1
    return np.divmod(
        np.unique(
            (text_indices * len(vocabulary) + vocab_indices)[
                vocabulary[vocab_indices] == terms
            ]
        ),
        len(vocabulary),
    )


def _build_feature_matrix(
    rows: np.ndarray, columns: np.ndarray, word_counts: np.ndarray, vocab_size: int
) -> SparseMatrix:
    """Build a matrix of term indicators with a final length column, which offsets incidental matches in long texts."""
    return SparseMatrix(
        np.concatenate((rows, np.arange(len(word_counts)))),
        np.concatenate((columns, np.full(len(word_counts), vocab_size))),
        np.concatenate((np.ones(len(rows)), np.log1p(word_counts / 1000))),
        (len(word_counts), vocab_size + 1),
    )


def _select_informative_terms(
    sample: DataFrame, max_terms: int, min_evidence: float
) -> np.ndarray:
    counts = checkpointed(
        map_text_batches(
            sample, _count_terms, "term bigint, texts bigint, toxic bigint"
        )
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .where("toxic > 0")
    )
    totals = counts.where(F.col("term") == _ALL_TEXTS_TERM).first()
    if not totals or totals.toxic == totals.texts:
        return np.zeros(0, np.int64)
    base_rate = totals.toxic / totals.texts
    toxic = F.col("toxic")
    texts = F.col("texts")
    non_toxic = texts - toxic
    g_statistic = 2 * (
        toxic * F.log(toxic / (texts * base_rate))
        + F.when(
            non_toxic > 0, non_toxic * F.log(non_toxic / (texts * (1 - base_rate)))
        ).otherwise(0.0)
    )
    ranked_terms = counts.where(
        (toxic > texts * base_rate) & (g_statistic >= min_evidence)
    ).orderBy(g_statistic.desc(), "term")
    return np.sort(ranked_terms.limit(max_terms).toArrow()["term"].to_numpy())


def _count_terms(batch: pa.RecordBatch) -> ColumnBatch:
    text_indices, terms = _hash_terms(batch["text"])
    unique_indices = np.unique(
        terms.view(np.uint64) + text_indices.view(np.uint64) * GOLDEN_RATIO_64,
        return_index=True,
    )[1]
    text_indices = np.append(text_indices[unique_indices], np.arange(len(batch)))
    terms = np.append(terms[unique_indices], [_ALL_TEXTS_TERM] * len(batch))
    unique_terms, inverse, text_counts = np.unique(
        terms, return_inverse=True, return_counts=True
    )
    toxic_counts = np.bincount(
        inverse[batch["label"].to_numpy()[text_indices] > 0],
        minlength=len(unique_terms),
    )
    return {"term": unique_terms, "texts": text_counts, "toxic": toxic_counts}


def _featurize_batch(vocabulary: np.ndarray, batch: pa.RecordBatch) -> ColumnBatch:
    rows, columns = _lookup_vocabulary_terms(vocabulary, batch["text"])
    terms = pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(rows, minlength=len(batch))),
        columns.astype(np.int32),
    )
    return {
        "id": batch["id"],
        "label": batch["label"],
        "words": TextBatch(batch["text"]).word_counts,
        "terms": terms,
    }
