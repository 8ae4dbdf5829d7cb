"""Substring deduplication: remove repeated passages from a corpus using content-defined chunks.

Every chunk after the first occurrence of its digest is a duplicate. Adjacent duplicates whose first occurrences are
also adjacent form a *run*, which is known to match earlier text. Passages rarely align with chunk boundaries, so the
`min_words`-word windows that extend beyond a run are hashed, in the run and its first occurrence, and deduplicated too.

This finds every duplicate window. Its earliest occurrence either contains the first occurrence of a chunk, and is
hashed for the run that duplicates that chunk, or contains only duplicate chunks, and so extends beyond a run itself.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from griya.functions.sql import alias_columns
from griya.llm.chunking import GearChunker
from griya.llm.frames import DOC_KEY_TYPE, with_doc_key, replace_row_text
from griya.llm.tasks import ColumnBatch, map_text_batches, make_text_udf
from griya.llm.texts import TextBatch, counts_to_offsets, concat_ranges
from griya.runtime import (
    Scratch,
    checkpointed,
    checkpoint_and_measure,
    get_shuffle_partitions,
)

_REMOVAL_RESULT_TYPE = "struct<text: string, n_words: bigint, removed_words: bigint, removed: array<struct<first: int, end: int>>>"


@dataclass(frozen=True)
class SubstringDedup:
    """Removes exactly the words covered by a duplicate window of `chunker.min_words` words, keeping first occurrences.

    Occurrences are ordered by id (nulls last) and then by position, so duplicates within a text are also removed.
    Words must match exactly, but the whitespace between them may differ. Text around a removed span is unchanged.

    Null texts stay null, texts shorter than a window are unchanged, and long texts are chunked in full. Rows with the
    same id and text count as one document and get the same result; rows that share only an id are different documents.
    Empty input produces empty output.
    """

    chunker: GearChunker = GearChunker()
    id_column: str = "doc_id"
    text_column: str = "text"

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, remaining `text`, original `n_words`, `removed_words` and `removed` ranges."""
        return self._deduplicate(docs, F.col("id")).selectExpr("id AS doc_id", "cut.*")

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate passages, preserving the input columns. Rows that lose every word are dropped."""
        deduplicated = self._deduplicate(docs, replace_row_text(self.text_column, None))
        retained = deduplicated.where(
            "cut.removed_words = 0 OR cut.removed_words < cut.n_words"
        )
        return retained.select(
            replace_row_text(self.text_column, F.col("cut.text"))
        ).select("row.*")

    def _deduplicate(self, docs: DataFrame, passthrough_col: Column) -> DataFrame:
        keyed_docs = with_doc_key(docs, self.id_column, self.text_column).select(
            "doc", "text", passthrough_col
        )
        with Scratch(docs.sparkSession) as scratch:
            schema = f"doc {DOC_KEY_TYPE}, chunks array<struct<digest: bigint, first: int, end: int>>"
            chunked = scratch.table(
                map_text_batches(keyed_docs.select("doc", "text"), self._chunk, schema)
            )
            runs = checkpointed(_find_candidate_spans(chunked, self.chunker))

        # Both joins use the same columns of `keyed_docs` and the same join key, so Spark shuffles the texts only once.
        candidates = keyed_docs.join(_group_spans_by_doc(runs).hint("merge"), "doc")
        windows = map_text_batches(
            candidates,
            self._hash_windows,
            f"doc {DOC_KEY_TYPE}, windows array<struct<digest: bigint, at: int>>",
        )
        runs_by_doc = runs.groupBy("doc").agg(
            F.expr("collect_list(struct(first, end, low, high)) AS runs")
        )
        matches = runs_by_doc.join(
            _find_first_window_occurrences(windows).hint("merge"), "doc", "left"
        )
        annotated = keyed_docs.join(matches.hint("merge"), "doc", "left")
        return annotated.withColumn(
            "cut",
            make_text_udf(docs.sparkSession, self._cut, _REMOVAL_RESULT_TYPE)(
                "text", "runs", "earliest"
            ),
        )

    def _chunk(self, batch: pa.RecordBatch) -> ColumnBatch:
        texts = TextBatch(batch["text"])
        starts, ends = self.chunker.chunks(texts)
        text_indices = texts.word_owners[starts]
        positions = (
            (indices - texts.word_bounds[text_indices]).astype(np.int32)
            for indices in (starts, ends)
        )
        digests = texts.phrase_hashes(starts, ends).view(np.int64)
        chunks = pa.StructArray.from_arrays(
            [digests, *positions], ["digest", "first", "end"]
        )
        chunks_per_text = pa.ListArray.from_arrays(
            counts_to_offsets(np.bincount(text_indices, minlength=len(texts))), chunks
        )
        return {"doc": batch["doc"], "chunks": chunks_per_text}

    def _hash_windows(self, batch: pa.RecordBatch) -> ColumnBatch:
        texts = TextBatch(batch["text"])
        window_size = self.chunker.min_words
        text_indices = batch["asked"].value_parent_indices().to_numpy()
        spans = batch["asked"].flatten()
        first, end, low, high = (
            spans.field(name).to_numpy() for name in ("first", "end", "low", "high")
        )
        low = np.maximum(low, 0)
        high = np.minimum(high, texts.word_counts[text_indices] - window_size + 1)
        # Select the windows that start before a run and those that end after it.
        lows = np.array([low, np.maximum(end - window_size + 1, low)])
        highs = np.array([np.minimum(first, high), high])
        starts = np.unique(
            concat_ranges(
                (texts.word_bounds[text_indices] + lows).ravel(),
                np.maximum(highs - lows, 0).ravel(),
            )
        )
        positions = (starts - texts.word_bounds[texts.word_owners[starts]]).astype(
            np.int32
        )
        digests = texts.phrase_hashes(starts, starts + window_size).view(np.int64)
        windows = pa.StructArray.from_arrays([digests, positions], ["digest", "at"])
        windows_per_text = pa.ListArray.from_arrays(
            np.searchsorted(starts, texts.word_bounds), windows
        )
        return {"doc": batch["doc"], "windows": windows_per_text}

    def _passages(
        self, word_count: int, runs: list[dict], first_occurrences: list[int]
    ) -> list[tuple[int, int]]:
        """Return the word ranges of one text that are covered by duplicate windows."""
        window_size = self.chunker.min_words
        is_duplicate = np.zeros(word_count - window_size + 1, bool)
        for run in runs:
            is_duplicate[run["low"] : run["high"]] = True
        is_duplicate[first_occurrences] = False
        for run in runs:
            is_duplicate[run["first"] : max(run["end"] - window_size + 1, 0)] = True
        starts = np.flatnonzero(is_duplicate)
        groups = np.split(starts, np.flatnonzero(np.diff(starts) > window_size) + 1)
        return [
            (int(group[0]), int(group[-1]) + window_size)
            for group in groups
            if len(group)
        ]

    def _cut(
        self, texts: TextBatch, runs: pa.Array, first_occurrences: pa.Array
    ) -> list[tuple]:
        results = []
        columns = (texts.strings.is_valid(), runs, first_occurrences)
        for index, (is_valid, doc_runs, doc_first_occurrences) in enumerate(
            zip(*(column.to_pylist() for column in columns))
        ):
            word_count = int(texts.word_counts[index])
            passages = (
                self._passages(word_count, doc_runs, doc_first_occurrences or [])
                if doc_runs
                else []
            )
            bounds = [
                0,
                *(bound for passage in passages for bound in passage),
                word_count + 1,
            ]
            remaining = b"".join(
                texts.excerpt(index, start, end)
                for start, end in zip(bounds[::2], bounds[1::2])
            )
            removed_words = sum(end - start for start, end in passages)
            results.append(
                (
                    remaining.decode(errors="replace") if is_valid else None,
                    word_count,
                    removed_words,
                    passages,
                )
            )
        return results


def _with_first_occurrence(chunks: DataFrame) -> DataFrame:
    """Add `earliest`, the position of the first chunk with the same digest, shuffling the chunks only once.

    Sampling identifies hot keys: digests that would fill an eighth of a task, so there are at most eight per task.
    Their first positions are pre-aggregated and broadcast, and their rows are salted. Sampling never affects results.
    """
    position = "struct(rank, print, first)"
    position_hash = "hash(rank, print, first)"
    sample, sample_size = checkpoint_and_measure(
        chunks.where(f"{position_hash} % 32 = 0").select("digest")
    )
    hot_key_threshold = max(
        2, sample_size.rows / (8 * get_shuffle_partitions(chunks.sparkSession))
    )
    hot_keys = (
        sample.groupBy("digest").count().where(F.col("count") >= hot_key_threshold)
    )
    hot_keys = (
        chunks.join(F.broadcast(hot_keys), "digest")
        .groupBy("digest")
        .agg(F.expr(f"min({position}) AS known"))
    )
    salted = chunks.join(F.broadcast(hot_keys), "digest", "left").selectExpr(
        "*", f"IF(known IS NULL, 0, {position_hash}) AS salt"
    )
    earliest = f"coalesce(known, min({position}) OVER (PARTITION BY digest, salt))"
    return salted.selectExpr("* EXCEPT (known, salt)", f"{earliest} AS earliest")


def _find_candidate_spans(chunked: DataFrame, chunker: GearChunker) -> DataFrame:
    """Return one row per run: words [`first`, `end`) of `doc`, which also occur in `origin`, offset by `shift` words.

    A duplicate window found through a chunk of the run starts in [`low`, `high`). It extends less than the maximum
    chunk length beyond the run's `stretch`: the contiguous duplicate chunks around it, wherever they first occurred.
    """
    window_size = chunker.min_words
    margin = chunker.max_words - 1
    over_doc = "OVER (PARTITION BY doc ORDER BY first)"
    over_stretch = "OVER (PARTITION BY doc, stretch)"
    origin_expr = "struct(struct(earliest.rank, earliest.print) AS origin, earliest.first - first AS shift) AS copy"
    run_bounds = {
        "first": "min(first)",
        "end": "max(end)",
        "low": f"min(end) - {window_size}",
        "high": "max(first) + 1",
    }
    return (
        _with_first_occurrence(chunked.selectExpr("doc.*", "inline(chunks)"))
        .where("struct(rank, print, first) != earliest")
        .selectExpr("struct(rank, print) AS doc", "first", "end", origin_expr)
        .selectExpr(
            "*",
            f"first >= lag(end, 1, 0) {over_doc} AS apart",
            f"copy != lag(copy) {over_doc} AS elsewhere",
        )
        .selectExpr(
            "*",
            f"count_if(apart) {over_doc} AS stretch",
            f"count_if(apart OR elsewhere) {over_doc} AS run",
        )
        .groupBy("doc", "stretch", "run", "copy")
        .agg(*alias_columns(run_bounds))
        .selectExpr(
            "doc",
            "first",
            "end",
            "copy.*",
            f"greatest(low, min(first) {over_stretch} - {margin}, 0) AS low",
            f"least(high, max(end) {over_stretch} + {margin} - {window_size} + 1) AS high",
        )
        .where("low < high")
    )


def _group_spans_by_doc(runs: DataFrame) -> DataFrame:
    """Collect the spans to check per `doc` into `asked`: its own runs and the distinct spans it is the origin of."""
    span_columns = ("first", "end", "low", "high")
    origin_spans = runs.selectExpr(
        "origin", *(f"{name} + shift AS {name}" for name in span_columns)
    ).distinct()
    all_spans = runs.select("doc", *span_columns).union(origin_spans)
    return all_spans.groupBy("doc").agg(
        F.collect_list(F.struct(*span_columns)).alias("asked")
    )


def _find_first_window_occurrences(windows: DataFrame) -> DataFrame:
    """Collect into `earliest`, per `doc`, the start positions of windows that are the first occurrence of their digest.

    Listing first occurrences instead of duplicates avoids a join, so partial aggregation reduces a hot digest to one
    row per task before the shuffle.
    """
    return (
        windows.selectExpr("doc.*", "inline(windows)")
        .groupBy("digest")
        .agg(F.expr("min(struct(rank, print, at)) AS place"))
        .groupBy(F.expr("struct(place.rank, place.print) AS doc"))
        .agg(F.expr("collect_list(place.at) AS earliest"))
    )
