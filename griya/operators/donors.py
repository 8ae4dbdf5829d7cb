"""Nearest-donor imputation on a single feature, without a cross join of recipients and donors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from griya.operators.dedupe import top_n_per_key
from griya.operators.ordered import OrderedGroups, running_sum
from griya.operators.skew import skew_join
from griya.runtime import checkpoint_and_measure

DONOR_CLASSES_TYPE = "array<struct<median: double, value: double, members: bigint>>"


def nearest_class_mean(classes: str, feature: str, donor_count: int) -> str:
    """Return SQL for the mean value of the `donor_count` nearest donors, using each donor's class median as its feature.

    `classes` is a small array of type `DONOR_CLASSES_TYPE`. Ties are broken by the lower value.
    """
    class_distances = f"transform({classes}, c -> struct(abs(c.median - {feature}) AS gap, c.value, c.members))"
    if donor_count == 1:
        mean = f"array_min({class_distances}).value"
    else:
        repeated_values = f"array_repeat(c.value, int(least(c.members, {donor_count})))"
        values_by_distance = (
            f"flatten(transform(sort_array({class_distances}), c -> {repeated_values}))"
        )
        mean = (
            f"aggregate(slice({values_by_distance}, 1, {donor_count}), struct(0D AS total, 0 AS taken), "
            "(so_far, value) -> struct(so_far.total + value AS total, so_far.taken + 1 AS taken), "
            "so_far -> try_divide(so_far.total, so_far.taken))"
        )
    return f"IF({feature} IS NULL, NULL, {mean})"


def impute_from_nearest_donors(
    recipients_df: DataFrame,
    donors_df: DataFrame,
    *,
    target: str,
    feature: str,
    tie_break: str,
    by: Sequence[str] = (),
    count: int = 1,
) -> DataFrame:
    """Estimate each recipient's `target` as the mean over the `count` donors in its group nearest by `feature`.

    Adds the mean as `estimate` and the number of donors found as `donors`. Ties are broken by the lower `tie_break`.

    Each group's distinct feature values are sorted and ranked, counting only values that have donors. The
    nearest donors are then within `count` ranks on either side, so an equi-join on the rank finds them.
    """
    group_keys = list(by) or ["_everyone"]
    point_keys = [*group_keys, "_at"]
    key_exprs = (
        [f"{feature} AS _at"] if by else [f"{feature} AS _at", "true AS _everyone"]
    )
    recipients_df = recipients_df.selectExpr("*", *key_exprs)
    eligible_donors_df = top_n_per_key(
        donors_df.where(f"{target} IS NOT NULL").selectExpr("*", *key_exprs),
        point_keys,
        [tie_break],
        count,
    )
    points_df, size = checkpoint_and_measure(
        eligible_donors_df.selectExpr(
            *point_keys,
            f"struct({tie_break} AS _tie, double({target}) AS _target) AS donor",
        )
        .unionByName(recipients_df.selectExpr(*point_keys), allowMissingColumns=True)
        .where("_at IS NOT NULL")
        .groupBy(*point_keys)
        .agg(
            F.expr("collect_list(donor) AS _offers"),
            F.expr("bool_or(donor IS NULL) AS _wanted"),
        )
    )
    ranked_df = (
        OrderedGroups.of(points_df, group_keys, ["_at"], size)
        .add(_rank=running_sum("int(size(_offers) > 0)"))
        .rows
    )
    ranked_df, size = checkpoint_and_measure(ranked_df)

    nearby_ranks = f"explode(sequence(_rank - {count - 1}, _rank + {count})) AS _rank"
    probes_df = ranked_df.where("_wanted").selectExpr(*point_keys, nearby_ranks)
    ranked_donors_df = ranked_df.selectExpr(
        *group_keys, "_rank", "_at AS _donor_at", "inline(_offers)"
    )
    candidates_df = skew_join(
        probes_df, ranked_donors_df, [*group_keys, "_rank"], "inner", size
    )
    estimates_df = (
        top_n_per_key(
            candidates_df, point_keys, ["abs(_at - _donor_at)", "_tie"], count
        )
        .groupBy(*point_keys)
        .agg(F.expr("int(count(*)) AS _found"), F.expr("avg(_target) AS estimate"))
    )
    imputed_df = skew_join(recipients_df, estimates_df, point_keys, within=size)
    return imputed_df.selectExpr("*", "coalesce(_found, 0) AS donors").drop(
        "_at", "_everyone", "_found"
    )
