"""Format conversations as training text with a loss mask, using only native Spark expressions.

    <|im_start|>user\\nHello<|im_sep|>Anyone there?<|im_end|>\\n<|im_start|>assistant\\nYes.<|im_end|>\\n

Consecutive turns with the same role are merged into one message, delimited by `SEPARATOR`. Every special token
starts with `<|`, which is escaped in roles and texts, so content cannot inject a turn and parsing is lossless.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from griya.operators.ordered import OrderedGroups, running_sum
from griya.operators.skew import skew_join_with_size
from griya.runtime import checkpoint_and_measure

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
# Encodes a line feed inside a role, where a literal one would terminate the header.
ROLE_SEPARATOR = "<|im_lf|>"


def escape(text: Column) -> Column:
    """Insert a backslash after each `<` that is followed by a pipe or a backslash."""
    return _replace(_replace(text, "<\\", "<\\\\"), "<|", "<\\|")


def unescape(text: Column) -> Column:
    """Reverse `escape`."""
    return _replace(text, "<\\", "<")


def format_conversations(
    turns_df: DataFrame, loss_role: str = "assistant", turns_per_part: int = 1024
) -> DataFrame:
    """Build each conversation's formatted `text` and `loss_spans` from rows of `conv_id`, `turn`, `role` and `text`.

    The spans cover exactly the texts of `loss_role`, each as a zero-based `start` and a `length` in code points.
    Conversations are split into a numbered `part` every `turns_per_part` turns, regardless of turn numbering, so
    that no task holds an unbounded conversation. Nearly all have only part 0. Long texts are not split or truncated.

    Null roles and texts are treated as empty strings, and rows with a null `conv_id` form one conversation. Null turn
    numbers sort last. Ties are broken by role and text, and duplicate rows are preserved. Other columns are
    ignored, and empty input produces empty output.
    """
    turn_number = F.col("turn").cast("bigint")
    turn = F.struct(
        turn_number.isNull().alias("unnumbered"),
        turn_number.alias("number"),
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    return (
        _assign_turn_parts(
            turns_df.select("conv_id", turn.alias("turn")), int(turns_per_part)
        )
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select(
            "conv_id",
            "part",
            _merge_consecutive_turns(F.col("turns"), loss_role).alias("messages"),
        )
        .select("conv_id", "part", _build_segments(F.col("messages")).alias("segments"))
        .select(
            "conv_id",
            "part",
            F.array_join("segments.text", "").alias("text"),
            _compute_loss_spans(F.col("segments")).alias("loss_spans"),
        )
    )


def parse_turns(formatted_text: Column) -> Column:
    """Parse formatted text into the original `role` and `text` of each turn, reversing merging and escaping."""

    def parse_message(header_and_body: Column) -> Column:
        role = unescape(
            _replace(_replace(header_and_body[0], START, ""), ROLE_SEPARATOR, "\n")
        )
        texts = F.split(header_and_body[1], re.escape(SEPARATOR))
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    messages = F.array_remove(F.split(formatted_text, re.escape(END)), "")
    return F.flatten(
        F.transform(
            F.transform(messages, lambda message: F.split(message, "\n", 2)),
            parse_message,
        )
    )


def extract_loss_texts(formatted_text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substr(formatted_text, span["start"] + 1, span["length"])
        ),
    )


def _assign_turn_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a `part` column. Only multi-part conversations are ranked, with hot keys distributed across tasks."""
    long_ids_df, long_ids_size = checkpoint_and_measure(
        turns_df.groupBy("conv_id")
        .count()
        .where(f"count > {turns_per_part}")
        .drop("count")
    )
    if not long_ids_size.rows:
        return turns_df.selectExpr("*", "0L AS part")
    single_part_df, multi_part_df = (
        skew_join_with_size(turns_df, long_ids_df, long_ids_size, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    ranked_df = (
        OrderedGroups.of(multi_part_df, ["conv_id"], ["turn"])
        .add(position=running_sum("1L"))
        .rows
    )
    split_df = ranked_df.selectExpr(
        "conv_id", "turn", f"(position - 1) div {turns_per_part} AS part"
    )
    return single_part_df.selectExpr("*", "0L AS part").unionByName(split_df)


def _merge_consecutive_turns(turns: Column, loss_role: str) -> Column:
    """Merge sorted turns into messages, starting a new message whenever the role changes."""

    def append_turn(messages: Column, turn: Column) -> Column:
        def build_message(texts: Column) -> Column:
            return F.struct(
                turn["role"].alias("role"),
                (turn["role"] == loss_role).alias("loss"),
                texts.alias("texts"),
            )

        last_message = F.try_element_at(messages, F.lit(-1))
        text = escape(turn["text"])
        previous_messages = F.slice(messages, 1, F.size(messages) - 1)
        merged_messages = F.array_append(
            previous_messages,
            build_message(F.array_append(last_message["texts"], text)),
        )
        return F.when(last_message["role"] == turn["role"], merged_messages).otherwise(
            F.array_append(messages, build_message(F.array(text)))
        )

    return F.aggregate(
        turns,
        F.array().cast(
            "array<struct<role: string, loss: boolean, texts: array<string>>>"
        ),
        append_turn,
    )


def _build_segments(messages: Column) -> Column:
    """Flatten messages into ordered `text` segments, each with a `loss` flag marking whether it counts toward the loss."""

    def build_segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def message_to_segments(message: Column) -> Column:
        header = F.concat(
            F.lit(START),
            _replace(escape(message["role"]), "\n", ROLE_SEPARATOR),
            F.lit("\n"),
        )

        def text_to_segments(text: Column, index: Column) -> Column:
            prefix = F.when(index == 0, header).otherwise(SEPARATOR)
            return F.array(
                build_segment(prefix, F.lit(False)),
                build_segment(text, message["loss"]),
            )

        return F.array_append(
            F.flatten(F.transform(message["texts"], text_to_segments)),
            build_segment(F.lit(END), F.lit(False)),
        )

    return F.flatten(F.transform(messages, message_to_segments))


def _compute_loss_spans(segments: Column) -> Column:
    def build_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("at"), spans.alias("spans"))

    def update_state(acc: Column, segment: Column) -> Column:
        length = F.length(segment["text"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(acc["at"].alias("start"), length.alias("length"))
        )
        return build_state(
            acc["at"] + length,
            F.when(segment["loss"], extended_spans).otherwise(acc["spans"]),
        )

    initial_state = build_state(
        F.lit(0), F.array().cast("array<struct<start: int, length: int>>")
    )
    return F.aggregate(segments, initial_state, update_state, lambda acc: acc["spans"])


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
