"""Exact k-nearest-neighbour search on integer coordinates, using Manhattan distance.

1. Keep only the few lowest keys at each point, since the other rows there can never be selected as neighbours.
2. Use each point's neighbours along a Z-order curve to find a radius guaranteed to contain enough rows.
3. Probe the grid cells that cover this radius (at most nine), using a cell size that matches the radius.

A point with a large radius has few rows near it, so each cell is probed by a bounded number of points.
The number of compared pairs is therefore linear in the row count, however dense or sparse a group is.
"""

from bisect import bisect_right
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from griya.functions.sql import comma_separated, is_in
from griya.operators.dedupe import top_n_per_key
from griya.operators.ordered import OrderedGroups
from griya.operators.skew import skew_join
from griya.runtime import (
    TableSize,
    checkpointed,
    checkpoint_and_measure,
    repartition_across_cores,
    get_small_table_bytes,
)

# Exceeds the distance between any two points with coordinates of up to 18 digits.
_UNBOUNDED_DISTANCE = 4 * 10**18
# Estimated size of one search's probe rows. Only used to split levels; `skew_join` measures what it broadcasts.
_BYTES_PER_SEARCH = 640


def nearest_neighbours(
    rows: DataFrame,
    *,
    key: str,
    by: Sequence[str],
    x: str,
    y: str,
    count: int,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Pair each row with the `count` nearest other rows in its group, with no distance limit.

    Adds the rank `place`, `distance` and the struct `neighbour`, which holds the neighbour's unique `key`
    and its `carry` columns. Ties are broken by the lower key. Coordinates must not be null.
    """
    point_keys = [*by, x, y]
    rows = checkpointed(rows)
    # Keep one extra row, because each row also matches itself.
    candidates_df, size = checkpoint_and_measure(
        top_n_per_key(rows, point_keys, [key], count + 1)
    )
    if size.fits_one_task:
        candidates_df = repartition_across_cores(candidates_df, *by)
    searches_df = checkpointed(
        _compute_search_radii(candidates_df, size, key, by, x, y, count)
    )
    neighbour_expr = f"struct({comma_separated([key, *carry])})"
    match_dfs = [
        _join_within_radius(
            candidates_df, searches_df, levels, by, x, y, neighbour_expr
        )
        for levels in _split_levels_by_frequency(searches_df)
    ]
    matches_df = reduce(lambda acc, df: acc.union(df), match_dfs)
    nearest_df = (
        top_n_per_key(
            matches_df, point_keys, ["distance", f"neighbour.{key}"], count + 1
        )
        .groupBy(*point_keys)
        .agg(
            F.expr("sort_array(collect_list(struct(distance, neighbour))) AS _nearest")
        )
    )
    nearest_excluding_self = (
        f"slice(filter(_nearest, found -> found.neighbour.{key} != {key}), 1, {count})"
    )
    return (
        skew_join(rows, nearest_df, point_keys)
        .selectExpr(
            "* EXCEPT (_nearest)",
            f"posexplode({nearest_excluding_self}) AS (_index, _found)",
        )
        .selectExpr("* EXCEPT (_index, _found)", "_index + 1 AS place", "_found.*")
    )


def _compute_search_radii(
    candidates_df: DataFrame,
    size: TableSize,
    key: str,
    by: Sequence[str],
    x: str,
    y: str,
    count: int,
) -> DataFrame:
    """Compute per point a `_radius` containing `count` other rows, and the finest grid `_level` with cells wider than it."""
    z_order = f"2 * {_spread_bits(x)} + {_spread_bits(y)} AS _curve"
    z_ordered_groups = OrderedGroups.of(
        candidates_df.selectExpr("*", z_order), by, ["_curve", key], size
    )
    # Any rows of the group give a valid radius, so the window does not need to span slices.
    window_spec = f"{z_ordered_groups.window} ROWS BETWEEN {2 * count} PRECEDING AND {2 * count} FOLLOWING"
    distances = f"sort_array(transform(_around, other -> abs(other.{x} - {x}) + abs(other.{y} - {y})))"
    return (
        z_ordered_groups.frame.selectExpr(
            *by, x, y, f"collect_list(struct({x}, {y})) OVER ({window_spec}) AS _around"
        )
        .groupBy(*by, x, y)
        .agg(
            F.expr(
                f"coalesce(min(get({distances}, {count})), {_UNBOUNDED_DISTANCE}) AS _radius"
            )
        )
        .selectExpr("*", "length(bin(_radius)) AS _level")
    )


def _split_levels_by_frequency(searches_df: DataFrame) -> list[list[int]]:
    """Split the grid levels in use (at most one per coordinate bit) into rare and frequent levels.

    The rare levels have few enough searches to broadcast, which avoids shuffling candidates for them.
    """
    level_counts = sorted(
        searches_df.groupBy("_level").count().collect(), key=lambda row: row["count"]
    )
    levels = [row["_level"] for row in level_counts]
    cumulative_bytes = accumulate(
        row["count"] * _BYTES_PER_SEARCH for row in level_counts
    )
    split_index = bisect_right(
        list(cumulative_bytes), get_small_table_bytes(searches_df.sparkSession)
    )
    return [
        subset for subset in (levels[:split_index], levels[split_index:]) if subset
    ] or [[0]]


def _join_within_radius(
    candidates_df: DataFrame,
    searches_df: DataFrame,
    levels: list[int],
    by: Sequence[str],
    x: str,
    y: str,
    neighbour_expr: str,
) -> DataFrame:
    """Join each search at the given `levels` to every candidate within its radius."""
    probes_df = (
        searches_df.where(is_in("_level", levels))
        .selectExpr("*", f"explode({_cells_within_radius(x)}) AS _column")
        .selectExpr("*", f"explode({_cells_within_radius(y)}) AS _row")
    )
    candidate_cells_df = (
        candidates_df.selectExpr(
            *by, f"{x} AS _x", f"{y} AS _y", f"{neighbour_expr} AS neighbour"
        )
        .selectExpr(
            "*", f"explode(array({comma_separated(map(str, levels))})) AS _level"
        )
        .selectExpr(
            "*", "shiftright(_x, _level) AS _column", "shiftright(_y, _level) AS _row"
        )
    )
    distance = f"abs({x} - _x) + abs({y} - _y)"
    return (
        skew_join(
            candidate_cells_df, probes_df, [*by, "_level", "_column", "_row"], "inner"
        )
        .where(f"{distance} <= _radius")
        .selectExpr(*by, x, y, f"{distance} AS distance", "neighbour")
    )


def _spread_bits(coordinate: str) -> str:
    """Return SQL that interleaves the low 31 bits with zeros, by parsing the binary digits as base 4."""
    return f"bigint(conv(bin(pmod({coordinate}, {2**31})), 4, 10))"


def _cells_within_radius(coordinate: str) -> str:
    return f"sequence(shiftright({coordinate} - _radius, _level), shiftright({coordinate} + _radius, _level))"
