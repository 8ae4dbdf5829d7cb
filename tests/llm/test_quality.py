"""Tests for text statistics, the quality rule cascade and the quality classifier. All texts are synthetic."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from griya.llm import jobs
from griya.llm.boosting import BoostingTrainer, sigmoid
from griya.llm.quality_classifier import QualityClassifier
from griya.llm.quality_rules import (
    DEFAULT_RULES,
    Cascade,
    QualityRule,
    RuleStep,
    order_rules,
)
from griya.llm.statistics import Statistics
from griya.llm.texts import TextBatch
from tests.llm.corpus import (
    assert_columns_preserved,
    to_multiset,
    junk,
    make_edge_case_docs,
    make_edge_case_rows,
    prose,
    read_rows,
    table,
    make_texts_df,
    words_of,
    write_corpus,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counted_plainly(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_implementation():
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b",
        "é",
        "🏠",
        "#",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\x00",
        "\x1c",
        "\xa0",
        "longer-than-8",
    ]
    samples = (
        rng.choices(fragments[: rng.randint(3, 15)], k=rng.randrange(60))
        for _ in range(3000)
    )
    texts = [None, "", *map("".join, samples)]
    statistics = Statistics(TextBatch(pa.array(texts)))
    assert list(zip(*(getattr(statistics, name) for name in COUNT_COLUMNS))) == list(
        map(counted_plainly, texts)
    )
    word_counts = [Counter(words_of(text)) for text in texts]
    assert statistics.n_distinct_words.tolist() == list(map(len, word_counts))
    assert statistics.n_top_word.tolist() == [
        max(counts.values(), default=0) for counts in word_counts
    ]


def test_words_differing_by_one_byte_have_distinct_hashes():
    words = {
        "a" * prefix_len + middle + "a" * suffix_len
        for prefix_len in range(26)
        for suffix_len in range(26)
        for middle in "ab\x00"
    }
    assert len(set(TextBatch(pa.array([" ".join(words)])).word_hashes)) == len(words)


def test_orders_rules_by_marginal_rejection_rate_per_cost():
    expensive, cheap, redundant, noop = rules = [
        QualityRule(name, None) for name in ("dear", "cheap", "echo", "idle")
    ]
    outcome_counts = Counter(
        {
            (True, False, False, False): 40,
            (False, True, True, False): 10,
            (False,) * 4: 50,
        }
    )
    steps = order_rules(rules, [10.0, 1.0, 1.5, 0.1], outcome_counts)
    assert [step.rule for step in steps] == [cheap, expensive, noop, redundant]
    assert [step.rejects for step in steps] == [0.1, 40 / 90, 0, 0]


def test_plan_runs_faster_rule_first_when_selectivity_is_equal(spark):
    slow_rule = QualityRule(
        "slow", lambda s: (s.n_words == 1) & (sum(range(3_000_000)) > 0)
    )
    fast_rule = QualityRule("quick", lambda s: s.n_words == 2)
    cascade = Cascade.plan(
        make_texts_df(spark, ["a", "a b", "a b c"] * 20), [slow_rule, fast_rule]
    )
    assert [step.rule.name for step in cascade.steps] == ["quick", "slow"]


def test_cascade_skips_rows_rejected_by_earlier_rules(spark):
    # The second rule rejects the entire batch if it contains any short text.
    rules = QualityRule("short", lambda s: s.n_words < 2), QualityRule(
        "wary", lambda s: (s.n_words > 2) | (s.n_words < 2).any()
    )
    result_df = Cascade([RuleStep(rule, 0, 0) for rule in rules]).apply(
        make_texts_df(spark, ["a", "a b", "a b c"]).coalesce(1)
    )
    assert sorted(result_df.drop("text").collect()) == [
        (0, False, "short"),
        (1, True, None),
        (2, False, "wary"),
    ]


def test_cascade_matches_evaluating_all_rules_on_sample_corpus(spark, sample_dir):
    docs = read_rows(sample_dir, "documents")
    statistics = Statistics(TextBatch(pa.array([doc["text"] for doc in docs])))
    rejected_mask = np.any([rule.rejects(statistics) for rule in DEFAULT_RULES], axis=0)
    expected = []
    for doc, is_rejected in zip(docs, rejected_mask):
        counts = counted_plainly(doc["text"])
        expected.append(
            (
                doc["doc_id"],
                *counts,
                counts[0] < 20 or 100 * counts[4] > 30 * counts[0],
                not is_rejected,
            )
        )
    actual = {
        row.doc_id: row for row in jobs.apply_quality_rules(spark, sample_dir).collect()
    }
    assert to_multiset(actual.values()) == to_multiset(expected)
    labelled_rows = [
        (actual[label["doc_id"]], label["quality"])
        for label in read_rows(sample_dir, "labels")
    ]
    assert (
        np.mean(
            [
                row.kept == quality
                for row, quality in labelled_rows
                if not row.base_failed
            ]
        )
        > 0.99
    )


def test_rules_handle_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_docs(spark)
    result_df = Cascade.plan(docs, report=COUNT_COLUMNS).apply(docs)
    assert result_df.columns.count("kept") == 1 and "a.b" in result_df.columns
    expected = [
        (row[0], *counted_plainly(row[1]), len(words_of(row[1])) >= 20)
        for row in make_edge_case_rows()
    ]
    assert to_multiset(
        result_df.select("doc_id", *COUNT_COLUMNS, "kept").collect()
    ) == to_multiset(expected)
    default_cascade = Cascade.plan(docs.limit(0))
    assert (
        tuple(step.rule for step in default_cascade.steps) == DEFAULT_RULES
        and default_cascade.apply(docs.limit(0)).count() == 0
    )


def test_boosted_trees_learn_feature_interaction_and_match_recursive_traversal():
    features = np.random.default_rng(1).normal(size=(4000, 4))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 1] > -0.5)).astype(float)
    trees = BoostingTrainer().fit(features[:3000], labels[:3000])
    assert ((trees.predict(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.96

    def traverse(row, tree: int, node: int = 0) -> float:
        if node >= trees.features.shape[1]:
            return trees.leaves[tree, node - trees.features.shape[1]]
        return traverse(
            row,
            tree,
            2 * node
            + (
                2
                if row[trees.features[tree, node]] > trees.thresholds[tree, node]
                else 1
            ),
        )

    expected_logits = [
        trees.base + sum(traverse(row, tree) for tree in range(len(trees.leaves)))
        for row in features[:50]
    ]
    assert trees.predict(features[:50]) == pytest.approx(
        sigmoid(np.array(expected_logits))
    )


def test_classifier_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions = {
        row.doc_id: row for row in jobs.score_quality(spark, sample_dir).collect()
    }
    assert predictions.keys() == {
        doc["doc_id"] for doc in read_rows(sample_dir, "documents")
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions.values()
    )
    held_out_labels = [
        label
        for label in read_rows(sample_dir, "labels")
        if predictions[label["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                predictions[label["doc_id"]].predicted == label["quality"]
                for label in held_out_labels
            ]
        )
        > 0.97
    )


def test_scores_are_independent_of_held_out_labels_and_metadata_columns(
    spark, tmp_path
):
    rng = random.Random(2)
    texts = [(prose if n % 3 else junk)(rng, 60) for n in range(150)]

    def compute_scores(perturb: bool) -> list:
        labels = [
            (n, int(bool(n % 3) ^ (perturb and zlib.crc32(b"%d" % n) % 5 == 0)), 0)
            for n in range(150)
        ]
        docs = [
            (n, text, f"{perturb}", f"{n * perturb}", n * perturb)
            for n, text in enumerate(texts)
        ]
        return sorted(
            jobs.score_quality(
                spark, write_corpus(tmp_path, documents=docs, labels=labels)
            ).collect()
        )

    assert compute_scores(False) == compute_scores(True)


def test_classifier_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_docs(spark)
    label_rows = [
        (-2, 0),
        (-1, 0),
        (3, 0),
        (4, 1),
        (10, 1),
        (10, 0),
        (11, 1),
        (2, None),
        (None, 1),
    ]
    labels = table(spark, label_rows, "doc_id bigint, quality int")
    classifier = QualityClassifier.fit(docs, labels)
    scored = classifier.score(docs).collect()
    score_by_text = {row.text: row.score for row in scored}
    assert len(scored) == len(make_edge_case_rows()) and all(
        row.score == score_by_text[row.text] for row in scored
    )
    assert score_by_text[None] == score_by_text[""] < 0.3
    filtered = assert_columns_preserved(classifier.keep_good(docs, 0.3), docs)
    assert Counter(row.text for row in filtered) == Counter(
        row.text for row in scored if row.score >= 0.3
    )
    assert {
        row.score
        for row in QualityClassifier.fit(docs, labels.limit(0)).score(docs).collect()
    } == {0.5}
    assert (
        QualityClassifier.fit(docs.limit(0), labels).score(docs.limit(0)).count() == 0
    )
