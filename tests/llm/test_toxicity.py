"""Tests for ordinal regression and the toxicity model. All texts are synthetic, with nonsense words as insults."""

import random
import zlib

import numpy as np
import pytest

from griya.llm import jobs
from griya.llm.ordinal import OrdinalModel, SparseMatrix
from griya.llm.tables import read_corpus
from griya.llm.toxicity import ToxicityModel
from tests.llm.corpus import (
    make_edge_case_docs,
    make_edge_case_rows,
    prose,
    read_rows,
    table,
    make_texts_df,
)

INSULTS_BY_GRADE = {
    1: ["zib", "Zog!"],
    2: ["wuzzlewog", "WUZZLEWOGS"],
    3: ["(qyx)", "Ëqq"],
}
GRADES_SCHEMA = "doc_id bigint, grade int"


def test_ordinal_regression_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    dense = rng.random((8000, 5)) < 0.3
    weights = np.array([3, 1.5, 0, -2, 0.5])
    thresholds = np.array([-1, 0.5, 2.5])
    labels = 10 * (
        (dense @ weights + rng.logistic(size=8000))[:, None] > thresholds
    ).sum(axis=1)
    matrix = SparseMatrix(*np.nonzero(dense), np.ones(dense.sum()), dense.shape)
    model = OrdinalModel.fit(matrix, labels)
    assert model.weights == pytest.approx(
        weights, abs=0.15
    ) and model.thresholds == pytest.approx(thresholds, abs=0.15)
    probabilities = model.chances(matrix)
    assert (
        model.grades.tolist() == [0, 10, 20, 30]
        and probabilities.min() >= 0
        and np.allclose(probabilities.sum(axis=1), 1)
    )


def test_predicts_held_out_grades_regardless_of_insult_position(spark):
    rng = random.Random(1)
    grades = rng.choices(range(4), [5, 1, 1, 1], k=800)
    texts = [
        f"{prose(rng, rng.randrange(200))} {rng.choice(INSULTS_BY_GRADE.get(grade, ['']))}"
        for grade in grades
    ]
    docs = make_texts_df(spark, [*texts, prose(rng, 30_000)])
    model = ToxicityModel.fit(
        docs, table(spark, list(enumerate(grades[:600])), GRADES_SCHEMA)
    )
    held_out = sorted(model.score(docs).where("doc_id >= 600").collect())
    assert [row.grade for row in held_out] == [*grades[600:], 0]
    assert [row.severity for row in held_out] == pytest.approx(
        [*grades[600:], 0], abs=0.2
    )


@pytest.mark.parametrize("distinct_ids", [True, False])
def test_duplicate_documents_do_not_displace_insults_from_vocabulary(
    spark, distinct_ids
):
    rng = random.Random(2)
    grades = rng.choices(range(2), [4, 1], k=500)
    spam = f"{prose(rng, 1500)} zib"
    rows = [
        (n, f"{prose(rng, 60)} {rng.choice(INSULTS_BY_GRADE.get(grade, ['']))}")
        for n, grade in enumerate(grades)
    ]
    duplicates = (
        [(1000 + n, f"{spam} {prose(rng, 20)}") for n in range(250)]
        if distinct_ids
        else [(1000, spam)] * 250
    )
    docs = table(spark, rows + duplicates, "doc_id bigint, text string")
    labels = table(
        spark,
        [*enumerate(grades[:400]), *((n, 1) for n, _ in duplicates)],
        GRADES_SCHEMA,
    )
    held_out = (
        ToxicityModel.fit(docs, labels, max_terms=64)
        .score(docs)
        .where("doc_id >= 400")
        .collect()
    )
    assert [row.grade for row in sorted(held_out)] == [
        *grades[400:],
        *[1] * len(duplicates),
    ]


def test_model_trained_on_binary_labels_generalizes_to_held_out_documents(
    spark, sample_dir
):
    larger_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    docs, labels = (
        read_corpus(spark, larger_sample_dir, name, spread_by="doc_id")
        for name in ("documents", "labels")
    )
    model = ToxicityModel.fit(
        docs,
        labels.where("crc32(string(doc_id)) % 5 > 0"),
        "toxic",
        split_top_grade=True,
    )
    assert model.regression.grades.tolist() == [0, 1, 2]
    predictions = dict(model.score(docs).selectExpr("doc_id", "grade > 0").collect())
    held_out_labels = [
        label
        for label in read_rows(larger_sample_dir, "labels")
        if zlib.crc32(b"%d" % label["doc_id"]) % 5 == 0
    ]
    assert (
        np.mean(
            [
                predictions[label["doc_id"]]
                for label in held_out_labels
                if label["toxic"]
            ]
        )
        > 0.8
    )
    assert (
        np.mean(
            [
                predictions[label["doc_id"]]
                for label in held_out_labels
                if not label["toxic"]
            ]
        )
        < 0.01
    )


def test_job_scores_every_document(spark, sample_dir):
    scored = jobs.score_toxicity(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in scored) == sorted(
        doc["doc_id"] for doc in read_rows(sample_dir, "documents")
    )
    assert all(
        0 <= row.severity <= 2 and row.toxic == (row.toxic_chance > 0.5)
        for row in scored
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_docs(spark)
    labels = table(
        spark, [(-2, 0), (4, 0), (10, 2), (10, 1), (11, None), (None, 1)], GRADES_SCHEMA
    )
    scored_df = ToxicityModel.fit(docs, labels, min_evidence=1).score(docs)
    assert scored_df.columns.count("severity") == 1 and "a.b" in scored_df.columns
    rows = scored_df.collect()
    severity_by_text = {row.text: row.severity for row in rows}
    assert (
        len(rows) == len(make_edge_case_rows())
        and severity_by_text[None] == severity_by_text[""] < 1
    )
    assert [row.grade for row in rows if row.doc_id == 10] == [2, 2]
    for label_subset, expected_severity in [
        (labels.limit(0), 0),
        (labels.where("grade = 2"), 2),
    ]:
        assert {
            row.severity
            for row in ToxicityModel.fit(docs, label_subset).score(docs).collect()
        } == {expected_severity}
    assert (
        ToxicityModel.fit(docs.limit(0), labels, split_top_grade=True)
        .score(docs.limit(0))
        .count()
        == 0
    )
