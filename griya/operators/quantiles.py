"""Exact ranks and medians, computed without loading all of a large group's values into one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from griya.functions.sql import alias_exprs, alias_columns
from griya.operators.ordered import OrderedGroups, group_sum, running_sum
from griya.operators.skew import skew_join_with_size
from griya.runtime import (
    UNKNOWN_SIZE,
    TableSize,
    get_max_group_rows,
    checkpoint_and_measure,
)

# The quantile sketch is queried at this many evenly spaced ranks, with an error of at most half a step. A bracket
# extends three steps to either side of the target rank, so it contains less than 1% of the sketched values.
_STEPS = 1000
_SHRINK_FACTOR = 100


def compute_value_distribution(
    df: DataFrame, keys: Sequence[str], value: str, size_hint: TableSize = UNKNOWN_SIZE
) -> DataFrame:
    """Return one row per group and distinct `value`, including null.

    `copies` is the value's frequency, `at_most` the cumulative non-null count, and `known` the group's non-null total.
    """
    counts_df = df.groupBy(*keys, F.expr(f"{value} AS value")).agg(
        F.expr("count(*) AS copies")
    )
    if not size_hint.fits_one_task:
        counts_df, size_hint = checkpoint_and_measure(counts_df)
    non_null_count = "IF(value IS NULL, 0, copies)"
    groups = OrderedGroups.of(counts_df, keys, ["value"], size_hint)
    return groups.add(
        at_most=running_sum(non_null_count), known=group_sum(non_null_count)
    ).rows


def compute_group_medians(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    size_hint: TableSize = UNKNOWN_SIZE,
    accuracy: int | None = None,
) -> DataFrame:
    """Compute each group's row count (`members`), non-null count (`known`) and exact `median`.

    Spark's median keeps a count for each distinct value in a group. For large groups, a quantile sketch therefore
    brackets the median first, and clamping to that bracket reduces cardinality without changing the median.
    If `accuracy` is set, the median is approximated in a single pass, with a relative rank error of at most 1 / accuracy.
    """
    values_df = df.selectExpr(*keys, f"double({value}) AS _value")
    median_expr = "median(_value)"
    if accuracy:
        # Two nearly identical quantiles return both middle values when the group fits entirely in the sketch.
        middle_values = (
            f"percentile_approx(_value, array(0.5D, 0.500000001D), {accuracy})"
        )
        median_expr = f"({middle_values}[0] + {middle_values}[1]) / 2"
    else:
        if size_hint == UNKNOWN_SIZE:
            values_df, size_hint = checkpoint_and_measure(values_df)
        if not size_hint.fits_one_task:
            values_df = _clamp_large_groups(
                values_df, keys, size_hint.rows, 0.5, "(count(_value) + 1) / 2"
            )
    return values_df.groupBy(*keys).agg(
        *alias_columns(
            {"members": "count(*)", "known": "count(_value)", "median": median_expr}
        )
    )


def compute_tail_bounds(
    df: DataFrame, keys: Sequence[str], value: str, tail_divisor: int
) -> DataFrame:
    """Compute each group's exact k-th smallest (`low`) and k-th largest (`high`) non-null value.

    For n non-null values, k is ceil(n / `tail_divisor`). As in `compute_group_medians`, the values of large
    groups are first clamped around that rank.
    """
    non_null_df, size = checkpoint_and_measure(
        df.selectExpr(*keys, f"double({value}) AS _value").where("_value IS NOT NULL")
    )
    tails_df = non_null_df.selectExpr(
        *keys, "stack(2, 1, _value, -1, -_value) AS (_sign, _value)"
    )
    tail_keys = [*keys, "_sign"]
    if not size.fits_one_task:
        tails_df = _clamp_large_groups(
            tails_df,
            tail_keys,
            size.rows,
            1 / tail_divisor,
            f"(count(_value) + {tail_divisor - 1}) DIV {tail_divisor}",
        )
    candidates_df = compute_value_distribution(
        tails_df, tail_keys, "_value", TableSize(fits_one_task=True)
    ).where(f"at_most * {tail_divisor} >= known")
    bound_exprs = {
        "low": "min(value) FILTER (WHERE _sign = 1)",
        "high": "-min(value) FILTER (WHERE _sign = -1)",
    }
    return candidates_df.groupBy(*keys).agg(*alias_columns(bound_exprs))


def _clamp_large_groups(
    values_df: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    quantile: float,
    rank_expr: str,
) -> DataFrame:
    """Clamp `_value` so that no group has more distinct values than the per-task limit.

    Values at the target rank are preserved. `rank_expr` is the SQL aggregate for that rank, which must
    correspond approximately to `quantile`.
    """
    row_limit = get_max_group_rows(values_df.sparkSession)
    # NaN sorts highest, but the sketch cannot order it, so treat it as infinity.
    sortable_value = "nanvl(_value, double('inf'))"
    bracket_quantiles = (
        f"array({max(quantile - 3 / _STEPS, 0)}D, {min(quantile + 3 / _STEPS, 1)}D)"
    )
    bracket_expr = (
        f"percentile_approx({sortable_value}, {bracket_quantiles}, {2 * _STEPS})"
    )
    brackets_df, size = checkpoint_and_measure(
        values_df.groupBy(*keys)
        .agg(*alias_columns({"_sketched": "count(_value)", "marks": bracket_expr}))
        .where(f"_sketched > {row_limit}")
        .selectExpr(*keys, "_sketched", "marks[0] AS _low", "marks[1] AS _high")
    )
    if not size.rows:
        return values_df
    while (
        max_rows > _SHRINK_FACTOR * row_limit
        and not brackets_df.where(f"_sketched > {_SHRINK_FACTOR * row_limit}").isEmpty()
    ):
        brackets_df, size = checkpoint_and_measure(
            _narrow_brackets(
                skew_join_with_size(values_df, brackets_df, size, keys, "inner"),
                keys,
                rank_expr,
            )
        )
    clamp_expr = f"CASE WHEN _value < _low THEN _low WHEN {sortable_value} > _high THEN _high ELSE _value END"
    return skew_join_with_size(values_df, brackets_df, size, keys).selectExpr(
        *keys, f"{clamp_expr} AS _value"
    )


def _narrow_brackets(
    bracketed_df: DataFrame, keys: Sequence[str], rank_expr: str
) -> DataFrame:
    """Narrow each bracket using a sketch of the values strictly inside it and a count of those at or below `_low`."""
    value_in_bracket = "IF(_value > _low AND _value < _high, _value, NULL)"
    quantiles = ", ".join(f"{step / _STEPS}D" for step in range(_STEPS + 1))
    aggregations = {
        "_sketched": f"count({value_in_bracket})",
        "wanted": f"{rank_expr} - count_if(_value <= _low)",
        "marks": f"percentile_approx({value_in_bracket}, array({quantiles}), {2 * _STEPS})",
    }
    lower_index, upper_index = (
        f"{round_func}(try_divide({round_func}(wanted) * {_STEPS}, _sketched))"
        for round_func in ("floor", "ceil")
    )
    bound_exprs = {
        "_low": f"coalesce(get(marks, int(least({lower_index} - 2, {_STEPS}))), _low)",
        "_high": f"coalesce(get(marks, int(greatest({upper_index} + 2, 0))), _high)",
    }
    sketches_df = bracketed_df.groupBy(*keys, "_low", "_high").agg(
        *alias_columns(aggregations)
    )
    clamped_rank_df = sketches_df.withColumn(
        "wanted", F.expr("greatest(least(wanted, _sketched + 1), 0)")
    )
    return clamped_rank_df.selectExpr(*keys, "_sketched", *alias_exprs(bound_exprs))
