"""Pack tokenized documents into training sequences using cutting-stock patterns.

Documents are tokenized once and split into chunks ("pieces") of at most one sequence each. Only the histogram of
chunk lengths is collected to the driver. Its packing patterns (see `cutting_stock`) are converted to rank ranges,
and each chunk is assigned to a sequence by its rank among chunks of the same length. Tokens are therefore not
shuffled until the sequences are assembled.

Token ids are stored as binary arrays of little-endian uint32 values. Decode them with `numpy.frombuffer(ids, "<u4")`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from griya.llm.cutting_stock import generate_integer_patterns
from griya.llm.frames import broadcast_join_if_small, with_doc_key
from griya.llm.tasks import ColumnBatch, map_batches, slice_text_batches
from griya.llm.texts import TextBatch, counts_to_offsets, concat_ranges
from griya.llm.tokenizing import encoder_for
from griya.runtime import resolve_output_folder
from griya.sources.tables import create_constant_table

_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, width int, task int, turn bigint"
_SLOT_SCHEMA = "slot_width int, low bigint, high bigint, origin bigint, abreast bigint"


@dataclass(frozen=True)
class SequencePacker:
    """Packs each document's token ids, followed by `end_id`, into sequences of at most `sequence_length` tokens.

    Lengths are rounded up to multiples of `length_step` for the linear program, which adds half a step of padding
    per chunk on average. Chunks not covered by a pattern with a fill ratio of at least `min_fill` are concatenated
    and split again at sequence boundaries, so padding stays low for any length distribution.

    Null or empty text yields the single token `end_id`. Long text fills whole sequences, and its remainder is packed.
    Every row is packed, including duplicates and rows with null ids. Chunks of equal length are ranked in input order.
    Other columns are ignored, and empty input produces no chunks.
    """

    tokenizer_file: str
    end_id: int
    sequence_length: int = 2048
    length_step: int = 8
    min_fill: float = 0.99
    pad_id: int = 0

    def __post_init__(self):
        if self.sequence_length % self.length_step:
            raise ValueError("sequence_length must be a multiple of length_step")

    @property
    def _capacity(self) -> int:
        return self.sequence_length // self.length_step

    def pieces(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Split documents into chunks and assign each chunk to a sequence.

        Returns `doc_id`, `start`, `length`, `doc_tokens`, `ids`, `sequence_id` and `place`, the chunk's sort key
        within its sequence.
        """
        spark = docs.sparkSession
        capacity = self._capacity
        tokenizer_json = spark.sparkContext.broadcast(
            Path(self.tokenizer_file).read_text(encoding="utf-8")
        )
        texts_df = with_doc_key(docs, id_column, text_column).select("id", "text")
        tokenized_df = map_batches(
            texts_df, partial(self._cut, tokenizer_json), _PIECE_SCHEMA
        )
        # Materialize the chunks so that their per-task numbering stays stable across task retries.
        path = resolve_output_folder(spark, None)
        tokenized_df.write.option("parquet.block.size", 16 << 20).parquet(
            path, compression="zstd"
        )
        chunks_df = spark.read.schema(_PIECE_SCHEMA).parquet(path)

        counts_df = chunks_df.groupBy("width", "task").count()
        demand = np.zeros(capacity, np.int64)
        for width, count in counts_df.groupBy("width").sum("count").collect():
            demand[width - 1] = count
        slots_df = create_constant_table(spark, self._slots(demand), _SLOT_SCHEMA)
        rank_offset_expr = "sum(count) OVER (PARTITION BY width ORDER BY task) - count"
        rank_offsets_df = counts_df.selectExpr(
            "width", "task", f"{rank_offset_expr} AS base"
        )

        # `at` is the chunk's global offset across all concatenated sequences, in units of `length_step`.
        assigned_df = (
            broadcast_join_if_small(chunks_df, rank_offsets_df, ["width", "task"])
            .join(
                F.broadcast(slots_df),
                F.expr(
                    "width = slot_width AND base + turn >= low AND base + turn < high"
                ),
            )
            .selectExpr("*", "base + turn - low AS nth")
            .selectExpr(
                "*",
                f"origin + nth div abreast * {capacity} + nth % abreast * width AS at",
            )
            .selectExpr(
                "*",
                f"least(length, ({capacity} - at % {capacity}) * {self.length_step}) AS fits",
            )
        )
        split_expr = f"stack(2, 0L, fits, 0, at % {capacity}, fits, length - fits, 1, 0L) AS (skipped, taken, later, place)"
        return (
            assigned_df.selectExpr("*", split_expr)
            .where("taken > 0")
            .selectExpr(
                "doc_id",
                "start + skipped AS start",
                "taken AS length",
                "doc_tokens",
                "substring(ids, 4 * skipped + 1, 4 * taken) AS ids",
                f"at div {capacity} + later AS sequence_id",
                "place",
            )
        )

    def sequences(self, pieces: DataFrame) -> DataFrame:
        """Assemble chunks into one row per `sequence_id`.

        Each row has `n_tokens`, `input_ids`, and the `doc_ids`, `starts` and `lengths` of its chunks. `input_ids` is
        padded to `sequence_length` unless the token count is a power of two, which already batches efficiently.
        """
        grouped = pieces.repartition("sequence_id").groupBy("sequence_id")
        grouped = grouped.agg(
            F.expr("sum(length) AS n_tokens"),
            F.expr(
                "sort_array(collect_list(struct(place, doc_id, start, length, ids))) AS parts"
            ),
        )
        pad_length_expr = (
            f"int(IF(bit_count(n_tokens) = 1, 0, {self.sequence_length} - n_tokens))"
        )
        padding_expr = f"unhex(repeat('{self.pad_id.to_bytes(4, 'little').hex()}', {pad_length_expr}))"
        return grouped.selectExpr(
            "sequence_id",
            "n_tokens",
            f"concat(aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)), {padding_expr}) AS input_ids",
            "parts.doc_id AS doc_ids",
            "parts.start AS starts",
            "parts.length AS lengths",
        )

    def _cut(
        self, tokenizer_json: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[ColumnBatch]:
        """Tokenize one partition and split its documents into chunks.

        `width` is the chunk length in units of `length_step`, rounded up. `turn` is the chunk's rank among the
        partition's chunks of the same width.
        """
        encoder = encoder_for(tokenizer_json.value)
        running_counts = np.zeros(self._capacity + 1, np.int64)
        for batch in slice_text_batches(batches):
            ids, token_counts = encoder.encode(TextBatch(batch["text"]))
            ids = np.insert(ids, np.cumsum(token_counts), self.end_id).astype(
                "<u4", copy=False
            )
            token_counts = token_counts + 1
            chunk_counts = -(-token_counts // self.sequence_length)
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            starts = concat_ranges(0, chunk_counts) * self.sequence_length
            lengths = np.minimum(
                token_counts[doc_indices] - starts, self.sequence_length
            )
            widths = -(-lengths // self.length_step)
            width_counts = np.bincount(widths, minlength=len(running_counts))
            ranks = np.empty_like(widths)
            ranks[np.argsort(widths, kind="stable")] = concat_ranges(
                running_counts, width_counts
            )
            running_counts += width_counts
            buffers = [
                None,
                pa.py_buffer(4 * counts_to_offsets(lengths)),
                pa.py_buffer(ids),
            ]
            yield {
                "doc_id": batch["id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
                "ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers),
                "width": widths,
                "task": np.full(len(widths), TaskContext.get().partitionId()),
                "turn": ranks,
            }

    def _slots(self, demand: np.ndarray) -> list[list[int]]:
        """Return the rank ranges for each width, with their global start offset and number of chunks per sequence.

        The row count is bounded by the capacity: a few LP bases of patterns, times the distinct widths per pattern.
        """
        slots, assigned_counts, global_offset = [], np.zeros_like(demand), 0

        def add_slots(pattern: np.ndarray, num_sequences: int) -> None:
            offset = global_offset
            for index in np.flatnonzero(pattern)[::-1]:
                start_rank, chunks_per_sequence = assigned_counts[index], pattern[index]
                assigned_counts[index] += num_sequences * chunks_per_sequence
                slots.append(
                    [
                        int(value)
                        for value in (
                            index + 1,
                            start_rank,
                            assigned_counts[index],
                            offset,
                            chunks_per_sequence,
                        )
                    ]
                )
                offset += chunks_per_sequence * (index + 1)

        for pattern, num_sequences in generate_integer_patterns(demand, self.min_fill):
            add_slots(pattern, num_sequences)
            global_offset += num_sequences * self._capacity
        add_slots(demand - assigned_counts, 1)
        return slots


def with_offsets(pieces: DataFrame) -> DataFrame:
    """Replace `place` with `offset`, the chunk's token offset in its sequence, with no gaps between chunks."""
    offset_expr = (
        "sum(length) OVER (PARTITION BY sequence_id ORDER BY place) - length AS offset"
    )
    return pieces.selectExpr("* EXCEPT (place)", offset_expr)
