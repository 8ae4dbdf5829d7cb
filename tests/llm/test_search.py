"""Pivot-table nearest-neighbour search tests against a brute-force search."""

import math
import operator

import numpy as np
import pytest
from pyspark.sql import functions as F

from griya.llm import jobs
from griya.llm.pivots import PivotTable, choose_pivots, distances
from griya.llm.search import PivotIndex, quantize, choose_query_block_count
from griya.llm.statements import TOP_NEIGHBOURS_SQL
from tests.expected import assert_same_rows
from tests.llm.corpus import to_multiset, connect_duckdb, read_rows, table, write_corpus


def brute_force_search(rows: list[tuple], query_modulus: int, k: int) -> list[tuple]:
    quantized = [
        (vec_id, tuple(math.floor(256 * x) for x in vector))
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    neighbours = []
    for query_id, query in {row for row in quantized if row[0] % query_modulus == 0}:
        ranked = sorted(
            (-sum(map(operator.mul, query, vector)), vec_id)
            for vec_id, vector in quantized
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return neighbours


@pytest.mark.parametrize("scale", [3, 100, 10**5, 10**8])
def test_bounds_prune_most_clustered_vectors_without_losing_neighbours(scale):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 8))
    vectors = (
        (centres[rng.integers(0, 40, 5000)] + rng.normal(0, 0.05, (5000, 8))) * scale
    ).astype(np.int64)
    pivots = choose_pivots(vectors[:500], 32)
    self_matches = [slice(n, n + 1) for n in range(100)]
    results = PivotTable(vectors, pivots, distances(vectors, pivots)).search(
        vectors[:100], self_matches, 5
    )
    for n, (indices, scores, _) in enumerate(results):
        ranked = sorted(
            (-score, index)
            for index, score in enumerate((vectors @ vectors[n]).tolist())
            if index != n
        )
        assert list(zip(-scores, indices)) == ranked[:5]
    assert np.mean([num_scored for *_, num_scored in results]) < 0.1 * len(vectors)


def test_sample_embeddings_match_brute_force_and_sql(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(sample_dir, "embeddings")
    ]
    actual_df = jobs.find_top_neighbours(spark, sample_dir)
    assert to_multiset(actual_df.collect()) == to_multiset(
        brute_force_search(rows, 50, 5)
    )
    assert_same_rows(
        actual_df, connect_duckdb(sample_dir, "embeddings"), TOP_NEIGHBOURS_SQL
    )


def test_handles_ties_duplicates_and_edge_case_vectors_across_blocks(spark):
    rng = np.random.default_rng(2)
    vectors = [
        *(rng.integers(-2, 3, (90, 3)) / 200).tolist(),
        *[[0.01, 0.0, -0.01]] * 50,
    ]
    vectors += [
        None,
        [],
        [0.5],
        [0.0] * 3,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [0.1] * 2000,
        [3e6, -3e6],
    ] * 4
    rows = [*enumerate(vectors, -8), (0, vectors[8]), (None, [1.0])]
    input_df = table(
        spark, [*rows, (999, [1e300])], "key bigint, values array<double>"
    ).withColumn("vector", F.lit(1))
    quantized_df = quantize(input_df, "key", "values", 256)
    actual_df = PivotIndex.build(quantized_df, pivots=4, block_rows=30).search(
        quantized_df.where("id % 4 = 0"), 7, block_rows=10
    )
    assert to_multiset(actual_df.collect()) == to_multiset(
        brute_force_search(rows, 4, 7)
    )


def test_query_blocks_are_full_unless_cores_would_idle():
    assert (
        choose_query_block_count(100 * 16_384, 16_384, index_blocks=5000, cores=4000)
        == 100
    )
    assert choose_query_block_count(16_384, 16_384, index_blocks=4, cores=8) == 8
    assert (
        choose_query_block_count(10, 16_384, index_blocks=1, cores=4000)
        == choose_query_block_count(0, 16_384, 1, 8)
        == 1
    )


@pytest.mark.parametrize("ids", [[], [50], [1, 2], [0, 1, 2]])
def test_handles_small_or_empty_input(spark, tmp_path, ids):
    rows = [(vec_id, [1.0, -0.5]) for vec_id in ids]
    actual_df = jobs.find_top_neighbours(spark, write_corpus(tmp_path, embeddings=rows))
    assert to_multiset(actual_df.collect()) == to_multiset(
        brute_force_search(rows, 50, 5)
    )
