"""Impute missing power and furnishing from the class with the nearest median.

Every house in a class is represented by the class median, so the nearest donors can be found from one summary
row per class, with no pairwise comparison of houses.
"""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from griya.functions.labels import (
    binarize_furnishing,
    decode_furnishing,
    encode_furnishing,
)
from griya.functions.sql import alias_exprs, nested_literal, stack_rows
from griya.operators.donors import (
    DONOR_CLASSES_TYPE,
    nearest_class_mean,
    impute_from_nearest_donors,
)
from griya.operators.quantiles import compute_group_medians
from griya.operators.skew import skew_join, skew_join_with_size
from griya.plans.houses import checkpoint_houses
from griya.rules import DEFAULT_RULES, Rules
from griya.runtime import (
    UNKNOWN_SIZE,
    TableSize,
    checkpoint_and_measure,
    run_concurrently,
)

POWER_INPUTS = ("kota", "luas_bangunan", "daya_listrik")
FURNISHING_INPUTS = ("kota", "kecamatan", "unit_price", "furnishing")
IMPUTER_INPUTS = (*POWER_INPUTS, *FURNISHING_INPUTS)

# Maximum number of power classes to inline in the query plan as literals. Above this, a join is used.
INLINE_POWER_CLASSES = 500

_STATED_FURNISHING_CODE = encode_furnishing("furnishing")


def compute_power_classes(
    houses: DataFrame, rules: Rules = DEFAULT_RULES, within: TableSize = UNKNOWN_SIZE
) -> DataFrame:
    """Return the house count and median building area per city and observed power."""
    observed = houses.where("daya_listrik IS NOT NULL")
    return compute_group_medians(
        observed,
        ["kota", "daya_listrik"],
        "luas_bangunan",
        within,
        rules.median_accuracy,
    )


def compute_furnishing_classes(
    houses: DataFrame, rules: Rules = DEFAULT_RULES, within: TableSize = UNKNOWN_SIZE
) -> DataFrame:
    """Return the house count and median price per square metre per district and observed furnishing."""
    observed = houses.where("furnishing IS NOT NULL")
    return compute_group_medians(
        observed,
        ["kota", "kecamatan", "furnishing"],
        "unit_price",
        within,
        rules.median_accuracy,
    )


def with_power(
    houses: DataFrame, rules: Rules = DEFAULT_RULES, within: TableSize = UNKNOWN_SIZE
) -> DataFrame:
    """Add `power`: the observed value or, if null, that of the city's class with the nearest median building area."""
    classes = compute_power_classes(houses, rules, within).where("median IS NOT NULL")
    class_rows = classes.take(INLINE_POWER_CLASSES + 1)
    if len(class_rows) > INLINE_POWER_CLASSES:
        matched = impute_from_nearest_donors(
            houses.selectExpr("*", "double(luas_bangunan) AS median"),
            classes,
            target="daya_listrik",
            feature="median",
            tie_break="daya_listrik",
            by=["kota"],
        )
        return matched.selectExpr(
            "* EXCEPT (median, estimate, donors)",
            "coalesce(daya_listrik, estimate) AS power",
        )

    classes_by_city = defaultdict(list)
    for row in class_rows:
        classes_by_city[row.kota].append(
            {"median": row.median, "value": row.daya_listrik, "members": row.members}
        )
    cities = nested_literal(list(classes_by_city), "array<string>")
    donors = nested_literal(
        list(classes_by_city.values()), f"array<{DONOR_CLASSES_TYPE}>"
    )
    city_donors = f"get({donors}, int(array_position({cities}, kota)) - 1)"
    return houses.selectExpr(
        "*",
        f"coalesce(daya_listrik, {nearest_class_mean(city_donors, 'luas_bangunan', 1)}) AS power",
    )


def impute_furnishing(
    houses: DataFrame, rules: Rules = DEFAULT_RULES, within: TableSize = UNKNOWN_SIZE
) -> DataFrame:
    """Add furnishing codes: the observed code or, if null, that of the district's nearest donors by unit price.

    `nearest_code` uses one donor and `mean_code` averages `rules.feature_donors` donors.
    """
    return _with_furnishing_codes(
        houses, rules, *_build_district_donors(houses, rules, within)
    )


def impute(
    houses: DataFrame, rules: Rules = DEFAULT_RULES, within: TableSize = UNKNOWN_SIZE
) -> DataFrame:
    """Add the columns of `with_power` and `impute_furnishing`, computing both sets of classes concurrently."""
    houses_with_power, donors_and_size = run_concurrently(
        houses.sparkSession,
        lambda: with_power(houses, rules, within),
        lambda: _build_district_donors(houses, rules, within),
    )
    return _with_furnishing_codes(houses_with_power, rules, *donors_and_size)


def _build_district_donors(
    houses: DataFrame, rules: Rules, within: TableSize
) -> tuple[DataFrame, TableSize]:
    """Collect each district's furnishing classes (at most two) into one array."""
    districts = (
        compute_furnishing_classes(houses, rules, within)
        .where("median IS NOT NULL")
        .groupBy("kota", "kecamatan")
    )
    return checkpoint_and_measure(
        districts.agg(
            F.expr(
                f"collect_list(struct(median, {_STATED_FURNISHING_CODE} AS value, members)) AS classes"
            )
        )
    )


def _with_furnishing_codes(
    houses: DataFrame, rules: Rules, donors: DataFrame, size: TableSize
) -> DataFrame:
    code_exprs = {
        name: f"coalesce({_STATED_FURNISHING_CODE}, {nearest_class_mean('classes', 'unit_price', num_donors)})"
        for name, num_donors in {
            "nearest_code": 1,
            "mean_code": rules.feature_donors,
        }.items()
    }
    joined = skew_join_with_size(houses, donors, size, ["kota", "kecamatan"])
    return joined.selectExpr("* EXCEPT (classes)", *alias_exprs(code_exprs))


def with_position(
    houses: DataFrame,
    classes: DataFrame,
    fallback_expr: str,
    within: TableSize = UNKNOWN_SIZE,
) -> DataFrame:
    """Add `position`, the feature value the imputer uses: the house's class median, or `fallback_expr` if it has none."""
    join_keys = [name for name in classes.columns if name in houses.columns]
    joined = skew_join(
        houses, classes.selectExpr(*join_keys, "median"), join_keys, within=within
    )
    return joined.selectExpr(
        "* EXCEPT (median)", f"coalesce(median, {fallback_expr}) AS position"
    )


def build_imputed_houses(staging: DataFrame, rules: Rules, *columns: str) -> DataFrame:
    """Return the in-scope houses with price, areas, `columns` and the imputed values. Staging is scanned once."""
    # `row_seq` distinguishes identical reposts, so the skew join with the districts can spread them across tasks.
    houses, size = checkpoint_houses(
        staging, rules, [*columns, "row_seq", "price", "luas_tanah", *IMPUTER_INPUTS]
    )
    return impute(houses, rules, size)


def backtest_imputers(
    staging: DataFrame, rules: Rules = DEFAULT_RULES, holdout_every: int = 5
) -> DataFrame:
    """Mask power and furnishing where `row_seq` is a multiple of `holdout_every`, and score each imputer on those rows."""
    houses, size = checkpoint_houses(staging, rules, ["row_seq", *IMPUTER_INPUTS])
    is_holdout = f"row_seq % {holdout_every} = 0"
    masked = houses.selectExpr(
        "* EXCEPT (daya_listrik, furnishing)",
        f"IF({is_holdout}, NULL, daya_listrik) AS daya_listrik",
        f"IF({is_holdout}, NULL, furnishing) AS furnishing",
        "daya_listrik AS true_power",
        f"{_STATED_FURNISHING_CODE} AS true_code",
    )
    methods = {
        "impute_power": ("true_power", "power"),
        "impute_furnishing_nearest": ("true_code", "nearest_code"),
        "impute_furnishing_knn": (
            "true_code",
            f"IF(mean_code IS NULL, NULL, {binarize_furnishing('mean_code')})",
        ),
    }
    metric_exprs = {
        method: f"""struct(count({actual}) AS tested,
                           count_if({actual} IS NOT NULL AND {predicted} IS NOT NULL) AS answered,
                           count_if({actual} = {predicted}) AS correct)"""
        for method, (actual, predicted) in methods.items()
    }
    return (
        impute(masked, rules, size)
        .where(is_holdout)
        .selectExpr(*alias_exprs(metric_exprs))
        .selectExpr(
            stack_rows(
                ["method", "tally"], [(f"'{method}'", method) for method in methods]
            )
        )
        .selectExpr(
            "method", "tally.*", "try_divide(tally.correct, tally.tested) AS accuracy"
        )
    )


def get_imputed_values(staging: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the `power` and `furnishing` that the mart assigns to each house that is missing either one."""
    return (
        build_imputed_houses(staging, rules, "batch_id", "row_seq")
        .where("daya_listrik IS NULL OR furnishing IS NULL")
        .selectExpr(
            "batch_id",
            "row_seq",
            "kecamatan",
            "power",
            f"{decode_furnishing('nearest_code')} AS furnishing",
        )
    )


def diff_imputed_values(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the houses that appear in both `get_imputed_values` results with different values."""
    joined = before.alias("old").join(after.alias("new"), ["batch_id", "row_seq"])
    return joined.where(
        "NOT (old.power <=> new.power AND old.furnishing <=> new.furnishing)"
    ).selectExpr(
        "batch_id",
        "row_seq",
        "old.kecamatan",
        "old.power AS power_before",
        "new.power AS power_after",
        "old.furnishing AS furnishing_before",
        "new.furnishing AS furnishing_after",
    )
