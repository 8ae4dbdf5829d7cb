"""Mix sources to target weights in fixed-size token blocks. In this module, a token is a word.

Each source's documents are concatenated in a seeded order and split into blocks. Each shard slot samples a block by
index (see `draws`), and a join on that index maps the slot to word ranges of documents. These steps use only
offsets; text is shuffled only when blocks or documents are requested.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from griya.llm.draws import BlockSampler, allocate_capped_budget
from griya.llm.frames import with_doc_key, replace_row_text
from griya.llm.tasks import ColumnBatch, map_batches, make_text_udf
from griya.llm.texts import WORD_PATTERN, TextBatch
from griya.operators.dedupe import top_n_per_key
from griya.runtime import checkpointed, get_shuffle_partitions


@dataclass(frozen=True)
class Mixture:
    """The result of `mix_sources`.

    `spans` has one row per document, overlapping block and sample of that block. Unsampled blocks get an empty span.
    """

    rows: DataFrame
    spans: DataFrame
    text_column: str

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, the source's `target`, tokens `taken` and `source` per input row."""
        grouped = self.spans.groupBy(
            "doc", "copy", "id", "size", "source_size", "target", "source"
        )
        return grouped.agg(F.expr("sum(end - first) AS taken")).selectExpr(
            "id AS doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled document and epoch, with the input columns and only the sampled words."""
        grouped = self.spans.where("end > first").groupBy("doc", "copy", "epoch")
        excerpts = self._excerpts(
            grouped.agg(F.expr("sort_array(collect_list(array(first, end))) AS ranges"))
        )
        return excerpts.select(
            replace_row_text(self.text_column, F.col("excerpt"))
        ).select("row.*")

    def blocks(self) -> DataFrame:
        """Return `source`, `n_tokens`, `doc_ids` and `texts` per `shard` and `slot`, which define training order."""
        sampled_spans = self.spans.where("end > first").selectExpr(
            "*", "array(array(first, end)) AS ranges"
        )
        excerpts = self._excerpts(
            sampled_spans, "shard", "slot", "position", "end - first AS tokens"
        )
        return (
            excerpts.groupBy("use.shard", "use.slot", "source")
            .agg(
                F.expr("sum(use.tokens) AS n_tokens"),
                F.expr(
                    "sort_array(collect_list(struct(use.position, id, excerpt))) AS parts"
                ),
            )
            .selectExpr(
                "* EXCEPT (parts)", "parts.id AS doc_ids", "parts.excerpt AS texts"
            )
        )

    def _excerpts(self, uses: DataFrame, *field_exprs: str) -> DataFrame:
        """Extract the `excerpt` for each `use` of a document, reading each text only once."""
        uses_agg = F.collect_list(F.struct("ranges", *map(F.expr, field_exprs))).alias(
            "use"
        )
        docs = self.rows.withColumn("row", replace_row_text(self.text_column, None))
        sampled_docs = top_n_per_key(
            docs.join(uses.groupBy("doc").agg(uses_agg).hint("merge"), "doc"),
            ["doc"],
            ["string(row)"],
        )
        excerpt_udf = make_text_udf(self.rows.sparkSession, _cut, "array<string>")
        with_excerpts = sampled_docs.withColumn(
            "excerpt", excerpt_udf("text", F.col("use.ranges"))
        )
        return with_excerpts.selectExpr(
            "id", "source", "row", "inline(arrays_zip(use, excerpt))"
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    volume: float = 1.0,
    max_epochs: float = 4.0,
    block_tokens: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
    max_sources: int = 100_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mixture:
    """Allocate `volume` times the corpus token count across sources, capping each at `max_epochs` times its size.

    `weights` is either a mapping from source to weight (default 0) or a sequence cycled over the sources in code
    point order, nulls last. Each source meets its target to the nearest token, and the result depends only on the
    rows and the seed. One row per source is collected and broadcast; exceeding `max_sources` raises ValueError.

    Null is treated as a regular source. Null texts and texts with no words have size 0 and are never sampled, and
    long texts span multiple blocks. All rows are counted, including duplicates and rows with a null id. Other columns
    pass through `Mixture.documents` regardless of their names. Empty input produces an empty mixture.
    """
    spark = docs.sparkSession
    keyed_docs = with_doc_key(docs, id_column, text_column, source=source_column)
    token_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast(
        "bigint"
    )
    doc_sizes = checkpointed(
        keyed_docs.select(
            "doc", "id", F.col("source").cast("string"), token_count.alias("size")
        )
    )

    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("size"))
    totals = totals.orderBy(F.asc_nulls_last("source")).limit(max_sources + 1).toArrow()
    if len(totals) > max_sources:
        raise ValueError(
            f"{source_column} has more than max_sources={max_sources} values"
        )
    names = totals["source"]
    sizes = totals["size"].to_numpy()
    targets = allocate_capped_budget(
        volume * sizes.sum(),
        _resolve_source_weights(names.to_pylist(), weights),
        max_epochs * sizes,
    )
    sources = pa.table(
        {
            "name": names,
            "source_no": np.arange(len(sizes)),
            "source_size": sizes,
            "target": targets,
        }
    )
    sources = spark.createDataFrame(
        sources, "name string, source_no bigint, source_size bigint, target double"
    )

    sampler = BlockSampler(
        sizes, np.rint(targets).astype(np.int64), block_tokens, shard_blocks, seed
    )
    shards = spark.range(
        0, sampler.shards, 1, max(1, min(sampler.shards, get_shuffle_partitions(spark)))
    )
    schema = "shard bigint, slot bigint, source_no bigint, epoch bigint, block bigint, tokens bigint"
    slots = map_batches(shards, partial(_generate_shard_slots, sampler), schema)

    doc_positions = _assign_source_positions(
        doc_sizes.join(F.broadcast(sources), F.expr("source <=> name")), seed
    )
    block_range = f"sequence(position div {block_tokens}, (position + greatest(size, 1) - 1) div {block_tokens})"
    spans = (
        doc_positions.selectExpr("*", f"explode({block_range}) AS block")
        .join(slots.hint("merge"), ["source_no", "block"], "left")
        .selectExpr("*", f"greatest(block * {block_tokens} - position, 0) AS first")
        .selectExpr(
            "*",
            f"greatest(least(block * {block_tokens} + nvl(tokens, 0) - position, size), first) AS end",
        )
    )
    return Mixture(keyed_docs, spans, text_column)


def _resolve_source_weights(
    sources: list, weights: Mapping[str | None, float] | Sequence[float]
) -> np.ndarray:
    if isinstance(weights, Mapping):
        return np.array([weights.get(source, 0) for source in sources], float)
    return np.fromiter(islice(cycle(weights), len(sources)), float, len(sources))


def _assign_source_positions(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add each row's token offset in its source (`position`) and its row number within its `doc` key (`copy`).

    Each source is range-partitioned into buckets (`lane`), so only the bucket totals go through a single task.
    """
    num_buckets = get_shuffle_partitions(doc_sizes.sparkSession)
    bucketed = doc_sizes.selectExpr(
        "*", f"shiftrightunsigned(xxhash64({int(seed)}L, doc), 32) AS draw"
    ).selectExpr("*", f"shiftright(draw * {num_buckets}, 32) AS lane")
    bucket_offsets = (
        bucketed.groupBy("source_no", "lane")
        .agg(F.sum("size").alias("total"))
        .selectExpr(
            "source_no",
            "lane",
            "sum(total) OVER (PARTITION BY source_no ORDER BY lane) - total AS lane_start",
        )
    )
    bucket_window = "PARTITION BY source_no, lane ORDER BY draw, doc"
    doc_window = "PARTITION BY source_no, lane, draw, doc"
    return (
        bucketed.join(bucket_offsets, ["source_no", "lane"])
        .selectExpr(
            "*",
            f"lane_start + sum(size) OVER ({bucket_window} ROWS UNBOUNDED PRECEDING) - size AS position",
        )
        .selectExpr("*", f"row_number() OVER ({doc_window} ORDER BY position) AS copy")
    )


def _generate_shard_slots(
    draws: BlockSampler, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    return (
        draws.slots(shard) for batch in batches for shard in batch["id"].to_pylist()
    )


def _cut(texts: TextBatch, uses: pa.Array) -> list[list[str]]:
    return [
        [
            b"".join(texts.excerpt(index, *span) for span in ranges).decode(
                errors="replace"
            )
            for ranges in doc_uses
        ]
        for index, doc_uses in enumerate(uses.to_pylist())
    ]
