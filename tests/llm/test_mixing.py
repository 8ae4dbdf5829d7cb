"""Tests for source mixing: token targets, block sampling and the mixed output. All text is synthetic."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from griya.llm import jobs
from griya.llm.draws import BlockSampler, allocate_capped_budget, permute
from griya.llm.mixing import mix_sources
from tests.llm.corpus import (
    assert_columns_preserved,
    to_multiset,
    make_edge_case_docs,
    make_edge_case_rows,
    read_rows,
    table,
    words_of,
)
from tests.sizes import session_settings


def make_numbered_word_docs(spark, num_partitions: int = 3):
    """Build documents whose words encode their document ID and position, skewed toward one source."""
    rng = random.Random(1)
    sources = ["hot"] * 4 + ["b", None, "é"]
    rows = [
        (
            doc_id,
            " ".join(f"{doc_id}:{pos}" for pos in range(rng.randrange(70))),
            rng.choice(sources),
        )
        for doc_id in range(200)
    ]
    return rows, table(
        spark, rows, "doc_id bigint, text string, source string", num_partitions
    )


def test_redistributes_excess_budget_until_no_cap_is_exceeded():
    assert allocate_capped_budget(
        100, np.array([3.0, 1, 2, 0]), np.array([10.0, 90, 50, 9])
    ).tolist() == [10, 40, 50, 0]
    assert allocate_capped_budget(100, np.ones(2), np.array([10.0, 0])).tolist() == [
        10,
        0,
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_returns_a_permutation_for_each_key(size):
    keys = (np.full(size, key, np.uint64) for key in (1, 2))
    first, second = (
        permute(np.arange(size), np.full(size, size), key).tolist() for key in keys
    )
    assert sorted(first) == sorted(second) == list(range(size)) and (
        size < 16 or first != second != sorted(second)
    )


def test_shards_are_full_with_multinomial_variance_and_exact_token_totals():
    sampler = BlockSampler(
        np.array([100_003, 0, 60_001, 7]),
        np.array([150_000, 0, 50_005, 14]),
        10,
        100,
        seed=3,
    )
    shards = [sampler.slots(shard) for shard in range(sampler.shards)]
    assert all(sorted(shard["slot"]) == list(range(100)) for shard in shards[:-1])
    counts = [(shard["source_no"] == 2).sum() for shard in shards[:-1]]
    assert np.mean(counts) == pytest.approx(25, abs=0.1) and np.var(
        counts
    ) == pytest.approx(18.75, rel=0.3)
    slots = {
        name: np.concatenate([shard[name] for shard in shards]) for name in shards[0]
    }
    assert (
        np.bincount(slots["source_no"], slots["tokens"]).tolist()
        == sampler.wanted.tolist()
    )
    assert (
        max(Counter(zip(slots["source_no"], slots["epoch"], slots["block"])).values())
        == 1
    )


def test_computes_single_shard_of_large_mixture_independently():
    sampler = BlockSampler(
        np.array([2 * 10**13, 10**12]),
        np.array([10**13, 2 * 10**12]),
        2048,
        4096,
        seed=0,
    )
    assert sampler.shards > 10**6 and len(set(sampler.slots(777_777)["block"])) == 4096


def test_sample_corpus_meets_token_targets(spark, sample_dir):
    docs = {doc["doc_id"]: doc for doc in read_rows(sample_dir, "documents")}
    actual = jobs.mix_to_target_weights(spark, sample_dir).collect()
    rows_by_source = defaultdict(list)
    assert sorted(row[:2] for row in actual) == sorted(
        (doc_id, len(words_of(doc["text"]))) for doc_id, doc in docs.items()
    )
    for row in actual:
        rows_by_source[docs[row.doc_id]["source"]].append(row)
        assert 0 <= row.taken <= 2 * row.size
    uncapped_by_share = {}
    for source_index, (_, rows) in enumerate(sorted(rows_by_source.items())):
        ((size, target),) = {(row.source_size, row.target) for row in rows}
        assert (
            size == sum(row.size for row in rows)
            and sum(row.taken for row in rows) == round(target) <= 2 * size
        )
        uncapped_by_share[round(target / (3, 1, 2)[source_index % 3], 6)] = (
            target < 2 * size
        )
    assert [share for share, uncapped in uncapped_by_share.items() if uncapped] == [
        max(uncapped_by_share)
    ]
    assert sum(rows[0].target for rows in rows_by_source.values()) == pytest.approx(
        1.5 * sum(row.size for row in actual)
    )


def test_blocks_documents_and_usage_have_consistent_word_counts(spark, either_plan):
    rows, docs = make_numbered_word_docs(spark)
    weights = {"hot": 2, "b": 1, None: 5}
    mixture = mix_sources(
        docs, weights, volume=0.9, max_epochs=2.5, block_tokens=16, shard_blocks=8
    )
    blocks = mixture.blocks().collect()
    block_word_counts = Counter(
        word for block in blocks for text in block.texts for word in text.split()
    )
    assert block_word_counts == Counter(
        word for row in mixture.documents().collect() for word in row.text.split()
    )
    tokens_by_doc = Counter(
        int(word.partition(":")[0]) for word in block_word_counts.elements()
    )
    assert (
        +Counter({row.doc_id: row.taken for row in mixture.usage().collect()})
        == tokens_by_doc
    )
    assert max(block_word_counts.values()) == 3 and {
        block.source for block in blocks
    } == {"hot", "b", None}
    assert sorted(8 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert all(
        len(" ".join(block.texts).split()) == block.n_tokens <= 16 for block in blocks
    )
    assert sum(block.n_tokens < 16 for block in blocks) <= 6
    assert all(
        rows[doc_id][2] == block.source for block in blocks for doc_id in block.doc_ids
    )


def test_sampling_depends_on_seed_but_not_on_partitioning(spark):
    def collect_usage(num_partitions: int, seed: int) -> Counter:
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            docs = make_numbered_word_docs(spark, num_partitions)[1]
            return to_multiset(
                mix_sources(docs, [1], block_tokens=16, seed=seed).usage().collect()
            )

    assert collect_usage(2, 0) == collect_usage(7, 0) != collect_usage(7, 1)


def test_handles_edge_cases_and_empty_input_and_rejects_too_many_sources(spark):
    docs = make_edge_case_docs(spark)
    two_epoch_mixture = mix_sources(docs, [1], volume=2, max_epochs=2)
    doc_sizes = [(row[0], len(words_of(row[1]))) for row in make_edge_case_rows()]
    usage_df = two_epoch_mixture.usage().select("doc_id", "size", "taken")
    assert to_multiset(usage_df.collect()) == to_multiset(
        (doc_id, size, 2 * size) for doc_id, size in doc_sizes
    )
    mixed_rows = assert_columns_preserved(two_epoch_mixture.documents(), docs)
    assert to_multiset(row[:5] for row in mixed_rows) == to_multiset(
        row for row in make_edge_case_rows() * 2 if words_of(row[1])
    )
    empty_mixture = mix_sources(docs.limit(0), [1])
    assert empty_mixture.usage().count() == empty_mixture.blocks().count() == 0
    with pytest.raises(ValueError, match="max_sources"):
        mix_sources(docs, [1], max_sources=3)
