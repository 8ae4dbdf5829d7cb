"""Backfill the mart's state after every past load in a single pass instead of one rebuild per load.

An ad's first copy is immutable, so a house is inserted once and never removed. Only its imputed values can change
later, as the class medians shift. A step is the zero-based index of a batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from griya.functions.labels import encode_furnishing
from griya.functions.sql import (
    alias_exprs,
    comma_separated,
    alias_columns,
    nested_literal,
)
from griya.operators.donors import impute_from_nearest_donors
from griya.operators.running_medians import running_medians
from griya.operators.skew import skew_join
from griya.plans.houses import checkpoint_houses
from griya.plans.imputation import IMPUTER_INPUTS
from griya.plans.marts import MART_INPUTS, select_mart_columns, bounds_condition
from griya.rules import DEFAULT_RULES, Rules
from griya.runtime import checkpointed, run_concurrently
from griya.schemas import LISTING_ORDER, MART_COLUMNS
from griya.sources.batches import batch_ids


def build_mart_history(staging: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each mart row with its validity intervals, from `from_batch_id` (inclusive) to `to_batch_id` (exclusive)."""
    if rules.latest_copy:
        raise ValueError(
            "the history can be rebuilt only for marts that keep each ad's first copy"
        )
    spark = staging.sparkSession
    batches, (houses, _) = run_concurrently(
        spark,
        lambda: batch_ids(staging),
        lambda: checkpoint_houses(
            staging,
            rules,
            [*LISTING_ORDER, "price", "luas_tanah", *MART_INPUTS, *IMPUTER_INPUTS],
        ),
    )
    num_steps = len(batches)
    batch_array = nested_literal(batches, "array<bigint>")
    houses = houses.selectExpr(
        "*",
        f"int(array_position({batch_array}, batch_id)) - 1 AS step",
        f"{encode_furnishing('furnishing')} AS code",
    )
    powers, classes = run_concurrently(
        spark,
        lambda: _impute_power_by_step(houses, num_steps),
        lambda: _furnishing_medians_by_step(houses, num_steps),
    )
    houses = skew_join(
        skew_join(houses, powers, ["kota", "luas_bangunan", "daya_listrik"]),
        classes,
        ["kota", "kecamatan"],
    )
    intervals = select_mart_columns(
        _build_validity_intervals(houses, num_steps), "since", "until"
    ).where(bounds_condition(rules))
    batch_range_exprs = {
        "from_batch_id": f"get({batch_array}, since)",
        "to_batch_id": f"get({batch_array}, until)",
    }
    return _merged(intervals).selectExpr(*MART_COLUMNS, *alias_exprs(batch_range_exprs))


def _impute_power_by_step(houses: DataFrame, num_steps: int) -> DataFrame:
    """Return `powers`, the imputed power at each step, per city and building area of the houses with null power."""
    observed = houses.where("daya_listrik IS NOT NULL")
    classes = running_medians(
        observed, ["kota", "daya_listrik"], "luas_bangunan", "row_seq", num_steps
    )
    areas = (
        houses.where("daya_listrik IS NULL")
        .select("kota", "luas_bangunan", "daya_listrik")
        .distinct()
    )
    matched = impute_from_nearest_donors(
        areas.selectExpr(
            "*",
            "double(luas_bangunan) AS median",
            f"explode(sequence(0, {num_steps} - 1)) AS step",
        ),
        classes.selectExpr(
            "kota", "daya_listrik", "posexplode(medians) AS (step, median)"
        ),
        target="daya_listrik",
        feature="median",
        tie_break="daya_listrik",
        by=["kota", "step"],
    )
    aggregations = alias_columns(
        {"powers": "sort_array(collect_list(struct(step, estimate))).estimate"}
    )
    return matched.groupBy(*areas.columns).agg(*aggregations)


def _furnishing_medians_by_step(houses: DataFrame, num_steps: int) -> DataFrame:
    """Return each district's furnishing `classes` (at most two) with their running medians at each step."""
    observed = houses.where("code IS NOT NULL")
    classes = running_medians(
        observed, ["kota", "kecamatan", "code"], "unit_price", "row_seq", num_steps
    )
    districts = classes.groupBy("kota", "kecamatan")
    return checkpointed(
        districts.agg(F.expr("collect_list(struct(code, medians)) AS classes"))
    )


def _build_validity_intervals(houses: DataFrame, num_steps: int) -> DataFrame:
    """Return one row per house and step interval [`since`, `until`) over which its imputed values are constant."""
    distances = "transform(classes, c -> struct(abs(c.medians[now] - unit_price) AS gap, c.code))"
    state_exprs = {
        "since": "now",
        "power": "coalesce(daya_listrik, powers[now])",
        "nearest_code": f"coalesce(code, array_min(filter({distances}, c -> c.gap IS NOT NULL)).code)",
    }
    last_step = f"IF(daya_listrik IS NULL OR code IS NULL, {num_steps} - 1, step)"
    is_unchanged = "s.power <=> states[n - 1].power AND s.nearest_code <=> states[n - 1].nearest_code"
    interval_expr = f"struct(s.since, nvl(get(changes, n + 1).since, {num_steps}) AS until, s.power, s.nearest_code)"
    return (
        houses.selectExpr(
            "*",
            f"transform(sequence(step, {last_step}), now -> struct({comma_separated(alias_exprs(state_exprs))})) AS states",
        )
        .selectExpr(
            "*", f"filter(states, (s, n) -> n = 0 OR NOT ({is_unchanged})) AS changes"
        )
        .selectExpr("*", f"inline(transform(changes, (s, n) -> {interval_expr}))")
    )


def _merged(intervals: DataFrame) -> DataFrame:
    """Merge each mart row's adjacent or overlapping intervals, pre-aggregating by start to keep window partitions small."""
    window_spec = f"PARTITION BY {comma_separated(MART_COLUMNS)} ORDER BY since"
    previous_max_until = f"max(until) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        intervals.groupBy(*MART_COLUMNS, "since")
        .agg(F.expr("max(until) AS until"))
        .selectExpr("*", f"since > {previous_max_until} AS returns")
        .selectExpr("*", f"count_if(returns) OVER ({window_spec}) AS run")
        .groupBy(*MART_COLUMNS, "run")
        .agg(F.expr("min(since) AS since"), F.expr("max(until) AS until"))
    )
