"""Exact cumulative medians per group and step, without replicating the rows for each step."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from griya.functions.sql import alias_columns
from griya.operators.ordered import OrderedGroups, group_sum, running_sum
from griya.operators.skew import null_safe_join, skew_join
from griya.runtime import checkpoint_and_measure


def running_medians(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    unique_key: str,
    num_steps: int,
    bucket_rows: int = 1024,
) -> DataFrame:
    """Compute a `medians` array for each group with a non-null `value`, holding the cumulative median at each step.

    Steps before a group's first value are null. `df` needs a `step` column in [0, `num_steps`) and a `unique_key`
    column. Each group's values are sorted once and split into buckets. For each step that adds rows to the group,
    per-bucket counts identify the bucket containing the median, and only that bucket is searched. As a result,
    each step shuffles only one count per `bucket_rows` rows.
    """
    non_null_df = df.selectExpr(
        *keys, f"double({value}) AS value", "step", unique_key
    ).where("value IS NOT NULL")
    non_null_df, size = checkpoint_and_measure(non_null_df)
    ranked_df = (
        OrderedGroups.of(non_null_df, keys, ["value", unique_key], size)
        .add(_rank=running_sum("1L"))
        .rows
    )
    buckets_df, _ = checkpoint_and_measure(
        ranked_df.groupBy(*keys, F.expr(f"_rank DIV {bucket_rows} AS bucket")).agg(
            F.expr("sort_array(collect_list(struct(value, step))) AS entries")
        )
    )
    group_steps_df = non_null_df.groupBy(*keys).agg(
        F.expr("collect_set(step) AS grows_at")
    )
    bucket_counts_df, size = checkpoint_and_measure(
        skew_join(buckets_df, group_steps_df, keys, "inner")
        .selectExpr(
            *keys, "bucket", "entries.step AS arrivals", "explode(grows_at) AS step"
        )
        .selectExpr(
            *keys,
            "step",
            "bucket",
            "size(filter(arrivals, arrival -> arrival <= step)) AS present",
        )
    )
    median_positions_df = (
        OrderedGroups.of(bucket_counts_df, [*keys, "step"], ["bucket"], size)
        .add(so_far=running_sum("present"), total=group_sum("present"))
        .rows.selectExpr(
            "*", "explode(array((total + 1) DIV 2, total DIV 2 + 1)) AS middle"
        )
        .where("middle > so_far - present AND middle <= so_far")
        .groupBy(*keys, "bucket")
        .agg(
            F.expr(
                "collect_list(struct(step, int(middle - so_far + present) AS place)) AS wanted"
            )
        )
    )
    middle_value = (
        "element_at(filter(entries, entry -> entry.step <= step), place).value"
    )
    changes_df = (
        null_safe_join(buckets_df, median_positions_df, [*keys, "bucket"])
        .selectExpr(*keys, "entries", "inline(wanted)")
        .groupBy(*keys, "step")
        .agg(*alias_columns({"median": f"avg({middle_value})"}))
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(struct(step, median))) AS changes"))
    )
    forward_filled = f"transform(changes, (c, n) -> array_repeat(c.median, nvl(get(changes, n + 1).step, {num_steps}) - c.step))"
    return changes_df.selectExpr(
        *keys,
        f"array_repeat(double(NULL), changes[0].step) || flatten({forward_filled}) AS medians",
    )
