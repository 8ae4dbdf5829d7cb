"""Exact top-k inner-product search that matches query blocks against the blocks of a pivot index."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from griya.llm.frames import bounded_sample, quoted_col
from griya.llm.pivots import PivotTable, choose_pivots, distances
from griya.llm.texts import concat_ranges
from griya.operators.dedupe import top_n_per_key
from griya.runtime import checkpointed, ship_library

_RESULT_SCHEMA = pa.schema(dict.fromkeys(("query_id", "vec_id", "score"), pa.int64()))
# With fewer queries than this in a block, fetching an index block would take longer than searching it.
_MIN_QUERIES = 512


def quantize(
    df: DataFrame, id_column: str, vector_column: str, scale: float
) -> DataFrame:
    """Return `id` and `vector`, with each component x quantized to floor(scale * x).

    Rows are dropped if the id, the vector or a component is null, if a component is not finite, or if the vector's
    squared norm would overflow a 64-bit integer.
    """
    scaled = F.transform(
        quoted_col(vector_column), lambda component: component.cast("double") * scale
    )
    # The overflow check also filters out vectors with a null, NaN or infinite component.
    return (
        df.select(
            quoted_col(id_column).cast("bigint").alias("id"), scaled.alias("vector")
        )
        .where(
            "id IS NOT NULL AND aggregate(vector, 0D, (total, x) -> total + x * x) < 9.2E18D"
        )
        .selectExpr("id", "transform(vector, x -> floor(x)) AS vector")
    )


@dataclass(frozen=True)
class PivotIndex:
    """An index of vectors and their distances to the pivots, stored as one row per block."""

    blocks: DataFrame
    block_count: int
    pivots: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        pivots: int = 32,
        block_rows: int = 16_384,
        sample_rows: int = 4096,
    ) -> "PivotIndex":
        """Index every row of the output of `quantize`. The sample of `sample_rows` is used only to select pivots."""
        vectors = checkpointed(vectors.select("id", "vector"))
        sample = (
            bounded_sample(vectors, sample_rows, "id", "vector")
            .toArrow()["vector"]
            .combine_chunks()
        )
        pivot_vectors = choose_pivots(_to_matrix(sample), pivots)
        num_blocks = max(1, -(-vectors.count() // block_rows))
        return cls(
            checkpointed(_pack_vector_blocks(vectors, num_blocks, pivot_vectors)),
            num_blocks,
            pivot_vectors,
        )

    def search(self, queries: DataFrame, k: int, block_rows: int = 16_384) -> DataFrame:
        """Return up to `k` highest-scoring matches per query as `query_id`, `rank`, `vec_id` and `score`.

        Rows with the query's own id are excluded, and ties are broken by the smaller id. Shorter vectors are
        zero-padded. Duplicate index rows are separate candidates, duplicate queries are deduplicated, and distinct
        queries with the same id share one ranking. The result is empty if there are no queries or candidates.

        Each (query block, index block) pair is searched independently and returns at most `k` rows per query.
        """
        queries_df = checkpointed(queries.select("id", "vector").distinct())
        cores = queries.sparkSession.sparkContext.defaultParallelism
        num_query_blocks = choose_query_block_count(
            queries_df.count(), block_rows, self.block_count, cores
        )
        num_cells = num_query_blocks * self.block_count
        query_cells_expr = f"sequence(block * {self.block_count}, (block + 1) * {self.block_count} - 1)"
        index_cells_expr = f"sequence(block, {num_cells - 1}, {self.block_count})"
        query_blocks_df = _pack_vector_blocks(
            queries_df, num_query_blocks, self.pivots[:0]
        ).selectExpr("*", f"explode({query_cells_expr}) AS cell", "true AS asking")
        index_blocks_df = self.blocks.selectExpr(
            "*", f"explode({index_cells_expr}) AS cell", "false AS asking"
        )
        num_partitions = min(num_cells, 100 * cores)
        block_pairs_df = query_blocks_df.union(index_blocks_df).selectExpr(
            "*", f"int(cell % {num_partitions}) AS task"
        )
        search_cell = partial(_search_block_pair, self.pivots, k)
        candidates = block_pairs_df.repartitionById(num_partitions, "task").groupBy(
            "task", "cell"
        )
        candidates = candidates.applyInArrow(
            lambda cell: search_cell(cell),
            "query_id bigint, vec_id bigint, score bigint",
        )
        top_k_df = top_n_per_key(
            candidates, ["query_id"], ["score DESC", "vec_id"], k, "rank"
        )
        return top_k_df.select("query_id", "rank", "vec_id", "score")


def choose_query_block_count(
    num_queries: int, block_rows: int, index_blocks: int, cores: int
) -> int:
    """Return the number of blocks to partition the queries into.

    The index is shuffled once per query block, so use as few blocks as will keep the cores busy.
    """
    blocks_for_parallelism = min(
        -(-num_queries // _MIN_QUERIES), -(-4 * cores // index_blocks)
    )
    return max(1, -(-num_queries // block_rows), blocks_for_parallelism)


def _to_matrix(vectors: pa.ListArray, min_width: int = 1) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), np.int64)
    matrix[np.repeat(np.arange(len(vectors)), lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _pad_to_width(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def _pack_vector_blocks(
    vectors: DataFrame, num_blocks: int, pivots: np.ndarray
) -> DataFrame:
    """Hash-partition vectors into `num_blocks` blocks, each serialized as one row using the smallest dtype that fits."""

    def serialize_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        matrix = _to_matrix(block["vector"].combine_chunks(), pivots.shape[1])
        downcast_matrix = matrix.astype(np.min_scalar_type(-1 - np.abs(matrix).max()))
        row = {
            "block": block["block"][0].as_py(),
            "ids": block["id"].to_numpy().tobytes(),
            "vectors": downcast_matrix.tobytes(),
            "kind": downcast_matrix.dtype.str,
            "distances": distances(
                matrix, _pad_to_width(pivots, matrix.shape[1])
            ).tobytes(),
        }
        return pa.Table.from_pylist([row])

    ship_library(vectors.sparkSession)
    grouped = vectors.selectExpr(
        "*", f"pmod(xxhash64(id, vector), {num_blocks}) AS block"
    ).groupBy("block")
    return grouped.applyInArrow(
        serialize_block,
        "block bigint, ids binary, vectors binary, kind string, distances binary",
    )


def _search_block_pair(pivots: np.ndarray, k: int, cell: pa.Table) -> pa.Table:
    if len(cell) < 2:
        return _RESULT_SCHEMA.empty_table()
    index_block, query_block = blocks = sorted(
        cell.to_pylist(), key=lambda block: block["asking"]
    )
    ids, query_ids = (np.frombuffer(block["ids"], np.int64) for block in blocks)
    vectors = np.frombuffer(index_block["vectors"], index_block["kind"]).reshape(
        len(ids), -1
    )
    queries = np.frombuffer(query_block["vectors"], query_block["kind"]).reshape(
        len(query_ids), -1
    )
    width = max(vectors.shape[1], queries.shape[1])
    pivot_distances = np.frombuffer(index_block["distances"], np.float32).reshape(
        len(pivots), len(ids)
    )
    pivot_table = PivotTable(
        _pad_to_width(vectors, width), _pad_to_width(pivots, width), pivot_distances
    )
    self_match_ranges = list(
        map(
            slice,
            np.searchsorted(ids, query_ids),
            np.searchsorted(ids, query_ids, "right"),
        )
    )
    indices, scores, _ = zip(
        *pivot_table.search(_pad_to_width(queries, width), self_match_ranges, k)
    )
    result_columns = (
        np.repeat(query_ids, list(map(len, indices))),
        ids[np.concatenate(indices)],
        np.concatenate(scores),
    )
    return pa.table(list(result_columns), schema=_RESULT_SCHEMA)
