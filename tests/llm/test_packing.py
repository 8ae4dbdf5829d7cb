"""Tests for tokenization, the cutting-stock solver and lossless sequence packing. All texts are synthetic."""

import os
import random
import zlib
from collections import defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from griya.llm import jobs, recipe, tokenizing
from griya.llm.cutting_stock import (
    find_best_patterns,
    generate_integer_patterns,
    solve_relaxation,
)
from griya.llm.packing import SequencePacker
from griya.llm.texts import TextBatch
from tests.llm.corpus import (
    to_multiset,
    make_edge_case_docs,
    make_edge_case_rows,
    read_rows,
    make_texts_df,
)


def encode_texts(
    texts: list[str | None], tokenizer_file: str = recipe.TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpack_sequences(sequences, sequence_length: int) -> list[tuple]:
    """Check each sequence's padding and return all pieces as (doc_id, start, ids) tuples."""
    pieces = []
    for row in sequences:
        ids = np.frombuffer(row.input_ids, "<u4")
        assert (
            len(ids)
            == (row.n_tokens if row.n_tokens.bit_count() == 1 else sequence_length)
            and not ids[row.n_tokens :].any()
        )
        pieces += zip(
            row.doc_ids,
            row.starts,
            map(np.ndarray.tolist, np.split(ids, np.cumsum(row.lengths))),
        )
    return pieces


@pytest.mark.parametrize(
    ("file", "by_word"), [(recipe.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer_even_when_word_cache_overflows(
    monkeypatch, file, by_word
):
    monkeypatch.setattr(tokenizing, "WORD_SLOTS", 64)
    monkeypatch.setattr(tokenizing, "REMEMBERED_IDS", 3000)
    encoder = tokenizing.Encoder(
        Path(os.environ["TOKENIZER_DIR"], file).read_text(encoding="utf-8")
    )
    assert encoder.by_word == by_word
    rng = random.Random(1)
    fragments = [
        *"ab Σİé́ \n\t\r\x0b\x1c\x85\xa0 \x00'1.🏠",
        "'s",
        "<|endoftext|>",
        " the ",
        "ΟΔΟΣ",
    ]
    for batch_size in [0, 1, *[30] * 30, 900]:
        texts = [
            None,
            "",
            *(
                "".join(rng.choices(fragments, k=rng.randrange(20)))
                for _ in range(batch_size)
            ),
        ]
        ids, counts = encoder.encode(TextBatch(pa.array(texts)))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == encode_texts(texts, file)


def test_knapsack_finds_highest_value_pattern_for_each_width():
    widths = np.arange(1, 9)
    feasible = np.array(
        [
            pattern
            for pattern in product(*(range(8 // width + 1) for width in widths))
            if pattern @ widths <= 8
        ]
    )
    for seed in range(20):
        prices = np.random.default_rng(seed).normal(widths / 8, 0.2)
        best_patterns = find_best_patterns(prices)
        assert (best_patterns @ widths <= 8).all() and (
            best_patterns.diagonal() >= 1
        ).all()
        assert best_patterns @ prices == pytest.approx(
            [(feasible[feasible[:, n] > 0] @ prices).max() for n in range(8)]
        )


def test_column_generation_reaches_known_optimum():
    # The worked example in chapter 13 of Chvátal, "Linear Programming" (1983).
    demand = np.zeros(100, np.int64)
    demand[[44, 35, 30, 13]] = 97, 610, 395, 211
    patterns, bins = solve_relaxation(demand)
    assert bins.sum() == pytest.approx(
        452.25, rel=1e-4
    ) and bins @ patterns == pytest.approx(demand, abs=1e-3)


@pytest.mark.parametrize("items", [10**5, 10**11])
def test_integer_patterns_are_feasible_with_minimal_residual_demand(items):
    widths = np.arange(1, 257)
    density = np.exp(-np.log(widths / 70) ** 2 / 1.6) / widths
    demand = np.random.default_rng(1).multinomial(items, density / density.sum())
    patterns, counts = map(np.array, zip(*generate_integer_patterns(demand)))
    residual = demand - counts @ patterns
    assert (
        (patterns @ widths <= 256).all()
        and residual.min() >= 0
        and residual.sum() < 100
    )
    assert counts @ patterns @ widths > 0.999 * 256 * counts.sum()


def test_packs_sample_corpus_losslessly_with_minimal_padding(spark, sample_dir):
    docs = read_rows(sample_dir, "documents")
    ids_by_doc = {
        doc["doc_id"]: [*token_ids, 1]
        for doc, token_ids in zip(docs, encode_texts([doc["text"] for doc in docs]))
    }
    pieces = jobs.pack_documents(spark, sample_dir).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces):
        token_ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 2048 and sum(
        sequence_lengths.values()
    ) > 0.99 * 2048 * len(sequence_lengths)
    assert len(pieces) < 1.03 * sum(
        -(-len(token_ids) // 2048) for token_ids in ids_by_doc.values()
    )


@pytest.mark.parametrize(("min_fill", "most_sequences"), [(0.99, 58), (0.0, 100)])
def test_splits_poorly_fitting_documents_only_when_min_fill_requires_it(
    spark, either_plan, min_fill, most_sequences
):
    texts = [" ".join(random.Random(n).choices("abcdef", k=35)) for n in range(100)]
    packer = SequencePacker(
        recipe.build_packer().tokenizer_file,
        7,
        sequence_length=64,
        length_step=4,
        min_fill=min_fill,
    )
    sequences = packer.sequences(packer.pieces(make_texts_df(spark, texts))).collect()
    pieces = unpack_sequences(sequences, 64)
    reassembled = defaultdict(list)
    for doc_id, _, ids in sorted(pieces):
        reassembled[doc_id] += ids
    assert list(reassembled.values()) == [[*ids, 7] for ids in encode_texts(texts)]
    assert len(sequences) <= most_sequences and (len(pieces) == 100) == (min_fill == 0)


def test_handles_edge_case_rows_and_empty_input(spark):
    packer = recipe.build_packer()
    docs = make_edge_case_docs(spark)
    pieces = unpack_sequences(packer.sequences(packer.pieces(docs)).collect(), 2048)
    actual = to_multiset(
        (doc_id, *token)
        for doc_id, start, ids in pieces
        for token in enumerate(ids, start)
    )
    rows = make_edge_case_rows()
    tokenized = zip(rows, encode_texts([row[1] for row in rows]))
    expected = (
        (row[0], *token) for row, ids in tokenized for token in enumerate([*ids, 1])
    )
    assert actual == to_multiset(expected)
    assert packer.pieces(docs.limit(0)).count() == 0
