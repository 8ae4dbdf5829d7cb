"""Exact Jaccard verification within candidate groups of any size.

Each group, or *neighbourhood*, is hash-partitioned into blocks, and each pair of blocks to compare is a tile processed
by one task. Nearly all groups fit in a single tile. An oversized group is first split into *strata* in linear time,
which prunes most tiles without losing any edge:

- Members already connected through leaders do not need to be compared with each other.
- Two sets are similar only if their symmetric difference is within a budget, and a shingle unique to one member always
  counts toward it. Members that exceed their half of the budget cannot be similar to each other.
- By the triangle inequality, neither can two members whose distances to the leader differ too much.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from griya.functions.sql import alias_columns
from griya.llm.frames import DOC_KEY_TYPE
from griya.llm.minhash import CirculantMinHash
from griya.operators.components import compute_star_edges
from griya.operators.skew import skew_join
from griya.runtime import Scratch, checkpoint_and_measure, get_shuffle_partitions

# Members of _OPEN may be similar to each other; members of _APART cannot. Any other stratum is a connected component.
_OPEN, _APART = 0, 1
# Up to this many blocks of long texts, verifying all tiles is cheaper than stratifying first.
_SMALL_BLOCK_COUNT = 8


@dataclass(frozen=True)
class SimilarityVerifier:
    """Verifies candidates in blocks limited to roughly `block_docs` documents or `block_shingles` shingles."""

    similarity: CirculantMinHash
    block_docs: int
    block_shingles: int

    def links(self, members: DataFrame, scratch: Scratch) -> DataFrame:
        """Return edges (`one`, `other`) with the same connected components as the similar pairs.

        `members` must have the columns `leader`, `doc` and `shingles`.
        """
        load = f"least(1D, greatest(1 / {self.block_docs}, size(shingles) / {self.block_shingles}))"
        members = members.selectExpr(
            "*", f"{load} AS load", f"{_OPEN}L AS stratum", "0L AS low", "0L AS high"
        )
        is_oversized = F.expr(
            f"count(*) > {self.block_docs} OR sum(load) > {_SMALL_BLOCK_COUNT} AS crowded"
        )
        hot_keys, size = checkpoint_and_measure(
            members.groupBy("leader").agg(is_oversized).where("crowded")
        )
        if not size.rows:
            return self._verify(self._in_tiles(members))

        hot_members = scratch.table(
            self._against_leaders(
                skew_join(members, hot_keys, ["leader"], "left_semi", size)
            )
        )
        star_edges, _ = compute_star_edges(
            hot_members.where("similar"), "leader", "doc"
        )
        components = star_edges.selectExpr(
            "explode(array(high, low)) AS doc", "xxhash64(low) AS component"
        ).distinct()
        stratum = F.expr(f"coalesce(component, IF(low > high, {_APART}, {_OPEN}))")
        stratified = (
            hot_members.join(components, "doc", "left")
            .withColumn("stratum", stratum)
            .select(*members.columns)
        )
        other_members = skew_join(members, hot_keys, ["leader"], "left_anti", size)
        return self._verify(
            self._in_tiles(other_members.union(scratch.table(stratified)))
        ).union(star_edges)

    def _against_leaders(self, members: DataFrame) -> DataFrame:
        """Flag whether each member is `similar` to its leader and add `low` and `high` bounds around their distance.

        Two members can be similar only if neither's `low` exceeds the other's `high`. Members with too many unique
        shingles to match any other member are dropped.
        """
        unique_counts = (
            members.selectExpr("leader", "doc.*", "explode(shingles) AS shingle")
            .groupBy("leader", "shingle")
            .agg(
                *alias_columns(
                    {
                        "holders": "count(*)",
                        "doc": "struct(max(rank) AS rank, max(print) AS print)",
                    }
                )
            )
            .where("holders = 1")
            .groupBy("leader", "doc")
            .agg(F.expr("count(*) AS private"))
        )
        size = F.size("shingles").cast("bigint")
        num_unique = F.zeroifnull("private")
        candidates = members.join(unique_counts, ["leader", "doc"], "left").where(
            self.similarity.reaches(size - num_unique, size)
        )
        leader_shingles = members.where("doc = leader").selectExpr(
            "leader", "shingles AS centre"
        )
        joined = skew_join(candidates, leader_shingles, ["leader"], "inner")
        joined = joined.withColumn(
            "shared", F.size(F.array_intersect("shingles", "centre")).cast("bigint")
        )

        # At a threshold of a / b, similar sets X and Y satisfy (a + b) * |symmetric difference| <= (b - a) * (|X| + |Y|).
        a, b = self.similarity.ratio.as_integer_ratio()
        num_shared = F.col("shared")
        leader_size = F.size("centre")
        budget = (b - a) * size - (a + b) * num_unique
        distance = (a + b) * (
            size - num_unique + leader_size - 2 * F.least(num_shared, size - num_unique)
        )
        is_similar = self.similarity.reaches(
            num_shared, size + leader_size - num_shared
        )
        new_columns = {
            "similar": is_similar,
            "low": distance - budget,
            "high": distance + budget,
        }
        return joined.withColumns(new_columns).select(*members.columns, "similar")

    def _in_tiles(self, members: DataFrame) -> DataFrame:
        """Return one row per member and `tile`, pairing its block with every block of strata that may add an edge."""
        # Use smaller blocks than the limit allows, as long as the tiles do not outnumber the tasks.
        min_blocks = f"least(ceil(8 * count(*) / {self.block_docs}), {math.isqrt(2 * get_shuffle_partitions(members.sparkSession))})"
        stratum_aggs = {
            "blocks": f"greatest(ceil(sum(load)), {min_blocks})",
            "low": "min(low)",
            "high": "max(high)",
        }
        layouts = (
            members.groupBy("leader", "stratum")
            .agg(*alias_columns(stratum_aggs))
            .selectExpr(
                "*",
                "sum(blocks) OVER (PARTITION BY leader ORDER BY stratum) - blocks AS first",
            )
            .groupBy("leader")
            .agg(
                *alias_columns(
                    {
                        "strata": "collect_list(struct(stratum, low, high, first, blocks))",
                        "blocks": "sum(blocks)",
                    }
                )
            )
            .where(f"blocks > 1 OR strata[0].stratum != {_OPEN}")
        )
        own_stratum = "filter(strata, s -> s.stratum = stratum)[0]"
        needs_comparison = f"(s.stratum != stratum OR stratum = {_OPEN})"
        candidate_strata = f"filter(strata, s -> {needs_comparison} AND low <= s.high AND s.low <= high)"
        candidate_blocks = f"flatten(transform({candidate_strata}, s -> sequence(s.first, s.first + s.blocks - 1)))"
        return (
            skew_join(members, layouts.drop("blocks"), ["leader"])
            .selectExpr(
                "*",
                f"nvl({own_stratum}.first + pmod(xxhash64(doc), {own_stratum}.blocks), 0) AS block",
            )
            .selectExpr(
                "leader",
                "doc",
                "shingles",
                "block",
                f"explode(nvl({candidate_blocks}, array(0L))) AS partner",
            )
            .selectExpr("*", "greatest(block, partner) AS later")
            .selectExpr(
                "leader",
                "doc",
                "shingles",
                "later * (later + 1) DIV 2 + least(block, partner) AS tile",
            )
        )

    def _verify(self, tiles: DataFrame) -> DataFrame:
        num_tasks = get_shuffle_partitions(tiles.sparkSession)
        partitioned = tiles.selectExpr(
            "*", f"int(pmod(hash(leader) + tile, {num_tasks})) AS task"
        ).repartitionById(num_tasks, "task")
        grouped = partitioned.groupBy("task", "leader", "tile")
        return grouped.applyInArrow(
            lambda tile: self._forest(tile), f"one {DOC_KEY_TYPE}, other {DOC_KEY_TYPE}"
        )

    def _forest(self, tile: pa.Table) -> pa.Table:
        """Return a spanning forest that links each document to the first one in its component within the tile."""
        sets = tile["shingles"].combine_chunks()
        intersection_sizes = compute_intersection_sizes(sets)
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        adjacency = self.similarity.reaches(
            intersection_sizes, sizes[:, None] + sizes - intersection_sizes
        )
        indices = roots = np.arange(len(sets), dtype=np.int32)
        while (
            (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1))
            < roots
        ).any():
            roots = np.minimum(roots, min_roots)
            roots = roots[roots]
        non_roots = indices[roots != indices]
        return pa.table(
            {
                "one": tile["doc"].take(non_roots),
                "other": tile["doc"].take(roots[non_roots]),
            }
        )


def compute_intersection_sizes(
    sets: pa.ListArray, chunk_size: int = 2048
) -> np.ndarray:
    """Compute pairwise intersection sizes as the incidence matrix times its transpose.

    Only the off-diagonal entries are valid.
    """
    elements = sets.flatten().to_numpy()
    order = np.argsort(elements)
    is_repeat = np.diff(elements[order]) == 0
    equals_prev = np.append(False, is_repeat)
    equals_next = np.append(is_repeat, False)
    is_shared = equals_prev | equals_next
    rows = sets.value_parent_indices().to_numpy()[order[is_shared]]
    columns = np.cumsum(~equals_prev[is_shared]) - 1
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros((len(sets), columns[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        np.add(
            intersection_sizes,
            incidence @ incidence.T,
            out=intersection_sizes,
            casting="unsafe",
        )
    return intersection_sizes
