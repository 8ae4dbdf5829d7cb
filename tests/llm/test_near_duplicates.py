"""Near-duplicate clustering tests against a brute-force pairwise comparison. All texts are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from griya.llm import jobs, minhash
from griya.llm.minhash import CirculantMinHash
from griya.llm.near_duplicates import NearDuplicateDetector
from griya.llm.neighbourhoods import SimilarityVerifier
from griya.llm.statements import NEAR_DUPLICATE_CLUSTERS_SQL
from tests.expected import assert_same_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    to_multiset,
    connect_duckdb,
    make_edge_case_docs,
    make_edge_case_rows,
    prose,
    read_rows,
    make_texts_df,
    words_of,
)


def shingles(text: str | None) -> set:
    words = words_of((text or "").encode().lower().decode())
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))} - {()}


def brute_force_clusters(
    texts: dict[int, str | None], threshold_percent: int
) -> list[tuple]:
    shingle_sets = {n: shingles(text) for n, text in texts.items()}
    inverted_index = defaultdict(list)
    parent = {n: n for n in texts}
    for n, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(n)

    def find(n: int) -> int:
        return n if parent[n] == n else find(parent[n])

    for (left, right), overlap in Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    ).items():
        if 100 * overlap >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            low, high = sorted((find(left), find(right)))
            parent[high] = low
    return [(n, len(shingle_sets[n]), find(n), find(n) == n) for n in texts]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = words_of(text)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def test_signature_matches_circulant_definition_and_estimates_jaccard_similarity():
    hasher = CirculantMinHash()
    size = 1 << minhash.POSITION_BITS
    elements = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 1200)
    rng = np.random.RandomState(hasher.seed)
    first_perm = rng.permutation(size)
    second_perm = rng.permutation(size)
    expected = [
        second_perm[(first_perm[elements % size] + k) % size].min()
        for k in range(hasher.bands * hasher.band_rows)
    ]
    assert hasher.signature(elements).tolist() == expected
    assert (
        hasher.signature(elements[:900]) == hasher.signature(elements[300:])
    ).mean() == pytest.approx(0.5, abs=0.1)


def test_sample_corpus_matches_sql_and_brute_force(spark, sample_dir):
    actual_df = jobs.find_near_duplicates(spark, sample_dir)
    assert_same_rows(
        actual_df, connect_duckdb(sample_dir, "documents"), NEAR_DUPLICATE_CLUSTERS_SQL
    )
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(sample_dir, "documents")}
    assert to_multiset(actual_df.collect()) == to_multiset(
        brute_force_clusters(texts, 85)
    )


def test_threshold_is_exact_and_case_folding_is_ascii_only(spark):
    def make_text(prefix: str, shingle_count: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(shingle_count + 4))

    texts = [
        make_text("a", 20),
        make_text("a", 17),
        make_text("b", 1000),
        make_text("b", 849),
    ]
    texts += ["Two  Words", "two\nwords ", "É", "é", "two words more"]
    actual = sorted(
        NearDuplicateDetector(CirculantMinHash(0.85))
        .classes(make_texts_df(spark, texts))
        .collect()
    )
    assert [row.component_id for row in actual] == [0, 0, 2, 3, 4, 4, 6, 7, 8]


def test_large_clusters_chains_and_shared_passages_match_brute_force_with_small_tiles(
    spark, either_plan
):
    rng = random.Random(2)
    base = prose(rng, 120)
    passage = prose(rng, 100)
    chain = [prose(rng, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [apply_random_edits(rng, base, rng.randrange(6)) for _ in range(90)]
    texts = [
        *chain,
        *variants,
        *(apply_random_edits(rng, text, 1) for text in variants[:30]),
        *[base] * 50,
    ]
    texts += [f"{passage} {prose(rng, rng.randrange(5, 40))}" for _ in range(70)]
    for similar_base in (
        apply_random_edits(rng, base, 3),
        apply_random_edits(rng, base, 5),
    ):
        texts += [
            apply_random_edits(rng, similar_base, rng.randrange(3)) for _ in range(40)
        ]
    rng.shuffle(texts)
    actual = (
        NearDuplicateDetector(block_docs=12)
        .classes(make_texts_df(spark, texts))
        .collect()
    )
    assert to_multiset(actual) == to_multiset(
        brute_force_clusters(dict(enumerate(texts)), 80)
    )


def test_verification_cost_scales_linearly_with_cluster_size(spark, monkeypatch):
    rng, tile_row_counts = random.Random(3), []
    base, template = prose(rng, 300), prose(rng, 130)
    similar_base = " ".join(words_of(base)[:240] + words_of(prose(rng, 60)))
    # Two large clusters that share LSH buckets, plus templated documents just below the similarity threshold.
    texts = [
        apply_random_edits(rng, text, 1)
        for text in (base, similar_base)
        for _ in range(1500)
    ]
    texts += [
        f"{template} {' '.join(f'{n}.{field}' for field in range(20))}"
        for n in range(1500)
    ]
    original_in_tiles = SimilarityVerifier._in_tiles

    def spy_in_tiles(self, members):
        tiles = original_in_tiles(self, members)
        tile_row_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(SimilarityVerifier, "_in_tiles", spy_in_tiles)
    actual = (
        NearDuplicateDetector(block_docs=40)
        .classes(make_texts_df(spark, texts))
        .collect()
    )
    assert [row.component_id for row in sorted(actual)] == [0] * 1500 + [
        1500
    ] * 1500 + list(range(3000, 4500))
    assert sum(tile_row_counts) < 4 * len(texts)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_docs(spark)
    duplicate_text = make_edge_case_rows()[10][1]
    expected = [
        (
            n,
            len(shingles(text)),
            11 if text == duplicate_text else n,
            (n, text) != (None, duplicate_text),
        )
        for n, text, *_ in make_edge_case_rows()
    ]
    assert to_multiset(NearDuplicateDetector().classes(docs).collect()) == to_multiset(
        expected
    )
    deduplicated = assert_columns_preserved(
        NearDuplicateDetector().keep_one(docs), docs
    )
    assert to_multiset(row[:5] for row in deduplicated) == to_multiset(
        {row for row in make_edge_case_rows() if row[:2] != (None, duplicate_text)}
    )


def test_handles_empty_input(spark):
    assert (
        NearDuplicateDetector().classes(make_edge_case_docs(spark).limit(0)).count()
        == 0
    )
