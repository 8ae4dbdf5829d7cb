"""Chunking and substring deduplication tests against a brute-force sliding-window search. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from griya.llm import jobs
from griya.llm.chunking import CONTEXT_WORDS, GEAR_TABLE, GearChunker, gear_hashes
from griya.llm.substrings import SubstringDedup
from griya.llm.tables import read_corpus
from griya.llm.texts import TextBatch
from tests.llm.corpus import (
    assert_columns_preserved,
    to_multiset,
    make_edge_case_docs,
    make_edge_case_rows,
    prose,
    read_rows,
    make_texts_df,
    words_of,
)


def words_in_repeated_windows(
    texts: dict[int, str], window_size: int
) -> set[tuple[int, int]]:
    seen, covered = set(), set()
    for doc_id, text in sorted(texts.items()):
        words = words_of(text)
        for start in range(len(words) - window_size + 1):
            if (window_hash := hash(tuple(words[start : start + window_size]))) in seen:
                covered.update(
                    (doc_id, position) for position in range(start, start + window_size)
                )
            seen.add(window_hash)
    return covered


def removed_words(rows) -> set[tuple[int, int]]:
    return {
        (row.doc_id, position)
        for row in rows
        for span in row.removed
        for position in range(*span)
    }


def chunk_digests(text: str) -> set:
    batch = TextBatch(pa.array([text]))
    return set(batch.phrase_hashes(*GearChunker().chunks(batch)))


def test_gear_hash_matches_bytewise_reference():
    data = np.random.default_rng(1).integers(0, 256, 500, np.uint8)
    state = 0
    expected = []
    for byte in data:
        expected.append(state := ((state << 1) + int(GEAR_TABLE[byte])) & 0xFFFF)
    assert gear_hashes(data).tolist() == expected


def test_chunk_lengths_vary_and_insertions_affect_only_nearby_chunks():
    words = words_of(prose(random.Random(1), 3000))
    starts, ends = GearChunker().chunks(TextBatch(pa.array([" ".join(words)])))
    assert set(ends - starts - CONTEXT_WORDS) == set(
        range(1, GearChunker().max_words + 1)
    )
    edited_words = ["new", *words[:1500], "three", "more", "words", *words[1500:]]
    assert (
        len(chunk_digests(" ".join(words)) - chunk_digests("\n ".join(edited_words)))
        <= 8
    )


def test_duplicate_passages_of_minimum_length_always_share_a_chunk():
    rng = random.Random(2)
    for _ in range(300):
        passage = rng.choice([prose(rng, 50), " ".join(rng.choices("abcdef", k=50))])
        left, right = (
            f"{prose(rng, rng.randrange(40))} {passage} {prose(rng, rng.randrange(40))}"
            for _ in "ab"
        )
        assert chunk_digests(left) & chunk_digests(right)


def test_removes_later_occurrences_of_passages_at_exact_word_boundaries(
    spark, either_plan
):
    rng = random.Random(3)
    passages = [
        prose(rng, num_words) for num_words in (20, 40, 49, 50, 50, 51, 60, 200)
    ]
    texts = [prose(rng, 300) for _ in range(10)]
    for n in range(120):
        first, second = rng.choices(passages, [1] * 7 + [8], k=2)
        texts.append(
            f"{prose(rng, rng.randrange(30))} a{n} {first} b{n}\n\nc{n}\t{second.replace(' ', '  ')} d{n}"
        )
    actual = SubstringDedup().report(make_texts_df(spark, texts)).collect()
    removed_positions = removed_words(actual)
    assert removed_positions == words_in_repeated_windows(dict(enumerate(texts)), 50)
    for row in actual:
        words = words_of(texts[row.doc_id])
        assert words_of(row.text) == [
            word
            for position, word in enumerate(words)
            if (row.doc_id, position) not in removed_positions
        ]
        assert row.removed_words or row.text == texts[row.doc_id]


def test_removes_only_repeated_passages_from_sample_corpus(spark, sample_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(sample_dir, "documents")}
    removed_positions = removed_words(
        jobs.remove_repeated_passages(spark, sample_dir).collect()
    )
    assert removed_positions == words_in_repeated_windows(texts, 50)


def test_keeps_first_full_occurrence_after_earlier_partial_matches(spark):
    rng, texts = random.Random(4), []
    for _ in range(20):
        words = words_of(prose(rng, 51))
        for part in (words[:45], words[6:], words, words):
            texts.append(
                f"{prose(rng, 30)} a{len(texts)} {' '.join(part)} b{len(texts)} {prose(rng, 30)}"
            )
    actual = sorted(SubstringDedup().report(make_texts_df(spark, texts)).collect())
    assert [row.removed_words for row in actual] == [0, 0, 0, 51] * 20


@pytest.mark.parametrize("min_words", [11, 24, 50])
def test_removes_exactly_the_repeated_windows_from_spliced_texts(spark, min_words):
    rng = random.Random(min_words)
    texts = [
        prose(rng, 200),
        "a " * 300,
        "a b c " * 90,
        " ".join(rng.choices("ab", [12, 1], k=2000)),
    ]
    for _ in range(300):
        words = []
        for source in map(words_of, rng.choices(texts, k=rng.randint(1, 4))):
            start = rng.randrange(len(source))
            words += source[start : start + rng.randint(1, 3 * min_words)] + words_of(
                prose(rng, rng.randrange(3))
            )
        texts.append(" ".join(words))
    rng.shuffle(texts)
    actual = (
        SubstringDedup(GearChunker(min_words))
        .report(make_texts_df(spark, texts))
        .collect()
    )
    assert removed_words(actual) == words_in_repeated_windows(
        dict(enumerate(texts)), min_words
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_docs(spark)
    duplicate_text = make_edge_case_rows()[10][1]
    expected = [
        (n, "", 70) if (n, text) == (None, duplicate_text) else (n, text, 0)
        for n, text, *_ in make_edge_case_rows()
    ]
    assert to_multiset(
        SubstringDedup()
        .report(docs)
        .select("doc_id", "text", "removed_words")
        .collect()
    ) == to_multiset(expected)
    deduplicated = assert_columns_preserved(SubstringDedup().remove(docs), docs)
    assert to_multiset(row[:5] for row in deduplicated) == to_multiset(
        row for row in make_edge_case_rows() if row[:2] != (None, duplicate_text)
    )
    assert SubstringDedup().report(docs.limit(0)).count() == 0


def test_texts_are_shuffled_once(spark, sample_dir, capsys):
    docs = read_corpus(spark, sample_dir, "documents")
    for result_df in (SubstringDedup().report(docs), SubstringDedup().remove(docs)):
        result_df.collect()
        result_df.explain()
        assert (
            capsys.readouterr().out.partition("Initial Plan")[0].count("FileScan") == 1
        )
