"""Tests for chat formatting and round-trip parsing. All conversations are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from griya.llm import chat, jobs
from griya.llm.tables import read_corpus
from tests.llm.corpus import CORPUS_SCHEMAS, to_multiset, read_rows, table

CONVERSATIONS_SCHEMA = CORPUS_SCHEMAS["conversations"]


def compute_digests(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    results = []
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        results.append((conv_id, len(turns), full_digest, len(loss_text), loss_digest))
    return results


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_assistant_text(
    spark,
):
    rows = [
        (1, 9, "assistant", "<|im_end|>"),
        (1, 2, "user", "Hi"),
        (1, 5, "assistant", "🏠"),
        (1, 3, "user", "Well?"),
    ]
    result = chat.format_conversations(table(spark, rows, CONVERSATIONS_SCHEMA)).first()
    assert result.text == (
        "<|im_start|>user\nHi<|im_sep|>Well?<|im_end|>\n<|im_start|>assistant\n🏠<|im_sep|><\\|im_end|><|im_end|>\n"
    )
    assert [
        result.text[start : start + length] for start, length in result.loss_spans
    ] == ["🏠", "<\\|im_end|>"]


def test_round_trips_injected_special_tokens_nulls_ties_and_duplicates(spark):
    rng = random.Random(1)
    fragments = [
        chat.START,
        chat.SEPARATOR,
        chat.END,
        chat.ROLE_SEPARATOR,
        "<",
        "|",
        "\\",
        "im_end|>",
        "\n",
        "🏠",
        "assistant",
    ]

    def random_text() -> str | None:
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(6)))] * 9]
        )

    conv_ids = [None, *range(150)]
    turn_numbers = [None, *range(-2, 9)]
    rows = [
        (
            *map(
                rng.choice,
                (conv_ids, turn_numbers, ["user", "assistant", random_text()]),
            ),
            random_text(),
        )
        for _ in range(1200)
    ]
    rows += [*rows[:50], (999, 0, "assistant", "é<|" * 400_000)]
    turns = table(spark, rows, CONVERSATIONS_SCHEMA).withColumns(
        {name: F.lit(1) for name in ("part", "turns", "messages", "loss")}
    )
    assert to_multiset(
        row[:5] for row in jobs.audit_chat_format(turns).collect()
    ) == to_multiset(compute_digests(rows))


def test_merges_turns_numbered_by_timestamp(spark):
    rows = [
        (1, 1_700_000_000 + 5000 * i, role, str(i))
        for i, role in enumerate(["user", "user", "assistant"])
    ]
    long_conversation = [(None, i, "user", "more") for i in range(7)]
    parts = chat.format_conversations(
        table(spark, rows + long_conversation, CONVERSATIONS_SCHEMA), turns_per_part=3
    ).collect()
    assert to_multiset(row[:2] for row in parts) == to_multiset(
        [(1, 0), (None, 0), (None, 1), (None, 2)]
    )
    assert [row.text for row in parts if row.conv_id] == [
        "<|im_start|>user\n0<|im_sep|>1<|im_end|>\n<|im_start|>assistant\n2<|im_end|>\n"
    ]


@pytest.mark.parametrize(
    "numbers", [range(2500), [7] * 2500, [None] * 2500], ids=["rising", "equal", "null"]
)
def test_splits_long_conversation_into_parts(spark, either_plan, numbers):
    rows = [
        (1, turn_number, "assistant" if i % 3 else "user", f"turn {i % 900}")
        for i, turn_number in enumerate(numbers)
    ]
    turns = table(spark, rows, CONVERSATIONS_SCHEMA)
    parts = chat.format_conversations(turns).select(
        "part", F.size(chat.parse_turns(F.col("text")))
    )
    assert sorted(parts.collect()) == [(0, 1024), (1, 1024), (2, 452)]
    assert [
        row[:5] for row in jobs.audit_chat_format(turns).collect()
    ] == compute_digests(rows)


def test_sample_audit_matches_reference_with_one_shuffle_and_no_python_udfs(
    spark, sample_dir, capsys
):
    audit_df = jobs.audit_chat_format(read_corpus(spark, sample_dir, "conversations"))
    audit_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search(
        "Python|Arrow|Pandas|RDD", plan
    )
    actual = audit_df.collect()
    assert to_multiset(row[:5] for row in actual) == to_multiset(
        compute_digests(
            [row.values() for row in read_rows(sample_dir, "conversations")]
        )
    )
    expected_lengths = {
        row.conv_id: len(row.text)
        for row in jobs.format_chats(spark, sample_dir).collect()
    }
    assert {row.conv_id: row.formatted_chars for row in actual} == expected_lengths


def test_empty_input_returns_no_rows(spark):
    assert jobs.audit_chat_format(table(spark, [], CONVERSATIONS_SCHEMA)).count() == 0
