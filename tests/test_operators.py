"""Test the generic operators against brute-force Python implementations on skewed data."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from itertools import groupby
from pathlib import Path

import pyarrow
import pytest

from griya.operators import neighbours
from griya.operators.components import connected_components
from griya.operators.donors import impute_from_nearest_donors
from griya.operators.neighbours import nearest_neighbours
from griya.operators.ordered import (
    OrderedGroups,
    collapse_runs,
    lead_value,
    with_row_number,
    running_sum,
)
from griya.operators.quantiles import compute_group_medians, compute_tail_bounds
from griya.operators.running_medians import running_medians
from griya.operators.skew import skew_join
from griya.runtime import checkpoint_and_measure
from griya.sources.tables import create_constant_table
from tests.expected import assert_rows_close
from tests.sizes import plans_for_large_tables

LARGE_BIGINT = 10**18 - 1


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so small shuffles span multiple tasks, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def make_skewed_rows(num_rows: int, *column_generators) -> list[tuple]:
    rng = random.Random(num_rows)
    keys = ["hot"] * 12 + ["a", "b", "", None]
    return [
        (
            n,
            rng.choice([*keys, f"rare{n % 40}"]),
            *(gen(rng) for gen in column_generators),
        )
        for n in range(num_rows)
    ]


def frame(spark, rows: list[tuple], value_schema: str):
    return create_constant_table(
        spark, rows, f"id bigint, grp string, {value_schema}"
    ).repartition(3)


def group_rows_by_key(rows: list[tuple]) -> dict:
    return {
        key: [row for row in rows if row[1] == key] for key in {row[1] for row in rows}
    }


def largest_task_share(df) -> float:
    sizes = [
        row[1]
        for row in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_null_safe_join(spark, either_plan, how):
    rows = make_skewed_rows(200, lambda rng: rng.randrange(2))
    lookup_rows = [
        ("hot", 0, "x"),
        ("hot", 0, "y"),
        (None, 1, "null"),
        ("rare3", 1, "z"),
        ("absent", 0, "w"),
    ]
    matches = {
        row: [entry[2] for entry in lookup_rows if entry[:2] == row[1:]] for row in rows
    }
    expected = {
        "inner": [(*row, note) for row in rows for note in matches[row]],
        "left": [(*row, note) for row in rows for note in matches[row] or [None]],
        "left_semi": [row for row in rows if matches[row]],
        "left_anti": [row for row in rows if not matches[row]],
    }
    lookup_df = create_constant_table(
        spark, lookup_rows, "grp string, bit int, note string"
    )
    assert_rows_close(
        skew_join(
            frame(spark, rows, "bit bigint"), lookup_df, ["grp", "bit"], how
        ).collect(),
        expected[how],
    )


def test_hot_key_is_spread_across_partitions(spark, uncoalesced):
    df = frame(spark, [(n, "hot", n) for n in range(2000)], "value bigint")
    with plans_for_large_tables(spark):
        joined_df = skew_join(
            df,
            create_constant_table(spark, [("hot", 1)], "grp string, extra int"),
            ["grp"],
        )
        totals_df = (
            OrderedGroups.of(df, ["grp"], ["id"]).add(total=running_sum("value")).rows
        )
    assert largest_task_share(joined_df) < 0.45
    assert largest_task_share(totals_df.where("total >= 0")) < 0.45


def test_medians_are_exact(spark, either_plan):
    rows = make_skewed_rows(
        600,
        lambda rng: rng.choice(
            [None, 0.0, -0.0, 5.0, rng.random(), rng.gauss(0, 1e12)]
        ),
    )
    checkpointed_df, size = checkpoint_and_measure(frame(spark, rows, "x double"))
    expected = []
    for key, group_rows in group_rows_by_key(rows).items():
        non_null = [row[2] for row in group_rows if row[2] is not None]
        expected.append(
            (
                key,
                len(group_rows),
                len(non_null),
                statistics.median(non_null) if non_null else None,
            )
        )
    assert set(
        compute_group_medians(checkpointed_df, ["grp"], "x", size).collect()
    ) == set(expected)


def test_medians_stay_exact_after_repeated_bound_refinement(spark):
    rng = random.Random(4)
    groups = {
        "spread": [rng.lognormvariate(0, 3) for _ in range(70_000)],
        "odd": [rng.random() for _ in range(901)],
        "tied": [rng.choice([1.0, 1.0, rng.random() * 2]) for _ in range(5000)],
        "gap": [rng.random() + offset for offset in (0, 10**9) for _ in range(2000)],
        "endless": [math.inf] * 700 + [0.0] * 600,
        "few": [3.0, 1.0],
    }
    table = pyarrow.table(
        {
            "grp": [key for key in groups for _ in groups[key]],
            "value": sum(groups.values(), []),
        }
    )
    with plans_for_large_tables(spark, small_table_bytes=1 << 20):
        actual = compute_group_medians(
            spark.createDataFrame(table).repartition(7), ["grp"], "value"
        ).collect()
    expected = [
        (key, len(values), len(values), statistics.median(values))
        for key, values in groups.items()
    ]
    assert_rows_close(actual, expected)


@pytest.mark.parametrize("one_in", [1, 20, 5000])
def test_tail_bounds_match_order_statistics(spark, either_plan, one_in):
    rng = random.Random(5)
    groups = {
        "spread": [rng.gauss(0, 3) for _ in range(70_001)],
        "tied": [rng.choice([-1.0, 1.0, rng.random()]) for _ in range(5000)],
        None: [rng.random() for _ in range(60)],
        "alone": [3.0],
    }
    rows = [
        {"grp": key, "x": value}
        for key, values in groups.items()
        for value in [*values, None]
    ]
    df = spark.createDataFrame(pyarrow.Table.from_pylist(rows)).repartition(7)
    ranks = {key: math.ceil(len(values) / one_in) for key, values in groups.items()}
    expected = {
        (key, sorted(groups[key])[k - 1], sorted(groups[key])[-k])
        for key, k in ranks.items()
    }
    assert set(compute_tail_bounds(df, ["grp"], "x", one_in).collect()) == expected


def test_running_medians_match_cumulative_median_at_each_step(spark, either_plan):
    rows = make_skewed_rows(
        300, lambda rng: rng.randrange(1, 7), lambda rng: rng.choice([None, *range(20)])
    )
    actual = running_medians(
        frame(spark, rows, "step int, value int"),
        ["grp"],
        "value",
        "id",
        8,
        bucket_rows=5,
    )
    expected = {}
    for key, group_rows in group_rows_by_key(
        [row for row in rows if row[3] is not None]
    ).items():
        cumulative_values = (
            [row[3] for row in group_rows if row[2] <= step] for step in range(8)
        )
        expected[key] = [
            statistics.median(values) if values else None
            for values in cumulative_values
        ]
    assert dict(actual.collect()) == expected


def test_approx_medians_stay_within_rank_error(spark):
    df = spark.range(0, 200_000, 1, 4).selectExpr(
        "id % 2 AS grp", "pow(hash(id), 3) AS x"
    )
    values = {
        grp: sorted(row.x for row in df.where(f"grp = {grp}").collect())
        for grp in (0, 1)
    }
    for actual in compute_group_medians(df, ["grp"], "x", accuracy=1000).collect():
        assert bisect_left(values[actual.grp], actual.median) <= 0.501 * actual.known
        assert bisect_right(values[actual.grp], actual.median) >= 0.499 * actual.known


def test_collapse_runs_merges_across_slice_boundaries(spark, either_plan):
    random_rows = make_skewed_rows(500, lambda rng: rng.randrange(2))
    rows = [(n, grp, 7 if 60 < n < 420 else value) for n, grp, value in random_rows]
    expected = []
    for group_rows in group_rows_by_key(rows).values():
        runs = [list(run) for _, run in groupby(group_rows, key=lambda row: row[2])]
        for n, run in enumerate(runs):
            prev_value = runs[n - 1][0][2] if n else None
            next_id = runs[n + 1][0][0] if run is not runs[-1] else None
            expected.append((*run[0], prev_value, n + 1, next_id, len(run)))
    groups = OrderedGroups.of(frame(spark, rows, "value int"), ["grp"], ["id"])
    assert_rows_close(
        collapse_runs(
            groups, "value", number=running_sum("1"), next=lead_value("id")
        ).collect(),
        expected,
    )


def test_row_numbers_are_consecutive_across_partitions(spark, uncoalesced):
    df = spark.range(0, 3000, 1, 5).selectExpr("hash(id) % 3 AS batch", "id")
    numbered_df = with_row_number(df, ["batch", "id"], "line", start=2)
    assert largest_task_share(numbered_df) < 0.45
    assert sorted(numbered_df.collect()) == [
        (n, *row) for n, row in enumerate(sorted(df.collect()), start=2)
    ]


@pytest.mark.parametrize(("by", "count"), [(["grp"], 3), ([], 1)])
def test_nearest_donors_match_brute_force_search(spark, either_plan, by, count):
    rows = make_skewed_rows(
        400,
        lambda rng: rng.choice(
            [None, LARGE_BIGINT, -LARGE_BIGINT, 50, 50, *rng.choices(range(200), k=8)]
        ),
        lambda rng: rng.choice([None, rng.randrange(1000)]),
    )
    expected = []
    for n, grp, x, _ in rows:
        donors = [
            row
            for row in rows
            if None not in (x, *row[2:]) and (not by or row[1] == grp)
        ]
        nearest_values = [
            row[3]
            for row in sorted(donors, key=lambda row: (abs(row[2] - x), row[0]))[:count]
        ]
        expected.append(
            (
                n,
                len(nearest_values),
                statistics.fmean(nearest_values) if nearest_values else None,
            )
        )
    df = frame(spark, rows, "x bigint, y bigint")
    actual = impute_from_nearest_donors(
        df, df, target="y", feature="x", tie_break="id", by=by, count=count
    )
    assert_rows_close(actual.select("id", "donors", "estimate").collect(), expected)


@pytest.mark.parametrize(
    ("count", "bytes_per_search"), [(1, 640), (5, 640), (5, 200_000)]
)
def test_nearest_neighbours_match_brute_force_search(
    spark, either_plan, monkeypatch, count, bytes_per_search
):
    monkeypatch.setattr(neighbours, "_BYTES_PER_SEARCH", bytes_per_search)

    def sample_coordinate(rng):
        return rng.choice(
            [
                64,
                64,
                rng.randrange(-9, 9),
                int(rng.lognormvariate(5, 3)),
                rng.randrange(120, 136),
            ]
        )

    rows = make_skewed_rows(700, sample_coordinate, sample_coordinate)
    rows += [
        (700, "hot", LARGE_BIGINT, -LARGE_BIGINT),
        (701, "far", LARGE_BIGINT, LARGE_BIGINT),
        (702, "far", -LARGE_BIGINT, -LARGE_BIGINT),
        (703, "alone", 0, 0),
    ]
    expected = []
    for group_rows in group_rows_by_key(rows).values():
        for n, _, x, y in group_rows:
            candidates = sorted(
                (abs(x - row[2]) + abs(y - row[3]), row[0])
                for row in group_rows
                if row[0] != n
            )
            expected += [
                (n, rank, *candidate)
                for rank, candidate in enumerate(candidates[:count], start=1)
            ]
    points_df = frame(spark, rows, "x bigint, y bigint")
    actual = nearest_neighbours(
        points_df, key="id", by=["grp"], x="x", y="y", count=count
    )
    assert_rows_close(
        actual.selectExpr("id", "place", "distance", "neighbour.id").collect(), expected
    )


def test_connected_components_of_chain_star_and_cycle_graphs(spark, either_plan):
    nodes = list(range(400))
    random.Random(4).shuffle(nodes)
    chain = nodes[:150]
    star = nodes[150:380]
    cycle = nodes[380:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ] * 2
    actual = connected_components(
        create_constant_table(spark, edges, "a int, b int"), "a", "b"
    )
    assert_rows_close(
        actual.collect(),
        [
            (node, min(component), len(component))
            for component in (chain, star, cycle)
            for node in component
        ],
    )


def test_chain_requiring_many_iterations_forms_one_component(spark):
    actual = connected_components(
        spark.range(20_000).selectExpr("id AS a", "id + 1 AS b"), "a", "b"
    )
    assert actual.groupBy("component", "size").count().collect() == [
        (0, 20_001, 20_001)
    ]


def test_connected_components_cleans_up_intermediate_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("griya-*"))
    assert (
        connected_components(
            spark.range(8).selectExpr("id", "id + 1 AS next"), "id", "next"
        ).count()
        == 9
    )
    assert set(checkpoint_dir.glob("griya-*")) == existing_paths
