"""Monitor price model quality and data drift across the reference (`ref`) and current (`curr`) cohorts."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from griya.functions.metrics import ERROR, REGRESSION_METRICS
from griya.functions.numbers import finite_or_null
from griya.functions.sql import alias_exprs, literal, alias_columns, stack_rows
from griya.models.stored import StoredModel
from griya.operators.ordered import OrderedGroups, group_sum, running_sum
from griya.operators.quantiles import compute_group_medians, compute_tail_bounds
from griya.operators.skew import skew_join
from griya.runtime import checkpoint_and_measure
from griya.schemas import MODEL_FEATURES

COHORT_CONDITION = "cohort IN ('ref', 'curr')"

# Columns monitored for drift, grouped by data type, followed by the subset treated as categorical.
_DRIFT_COLUMNS = {
    "whole": ("luas_bangunan", "luas_tanah", "price", "kondisi_perabotan"),
    "real": ("daya_listrik", "prediction"),
    "text": ("kecamatan",),
}
_CATEGORICAL_COLUMNS = ("kecamatan", "kondisi_perabotan")


def filter_valid_scores(score_log_df: DataFrame) -> DataFrame:
    """Return the `ref` and `curr` rows that have a non-null price and a finite prediction."""
    return score_log_df.where(
        f"{COHORT_CONDITION} AND price IS NOT NULL AND {finite_or_null('prediction')} IS NOT NULL"
    )


def compute_quality_metrics(scored_df: DataFrame, *group_keys: str) -> DataFrame:
    """Compute `REGRESSION_METRICS` for each group."""
    return scored_df.groupBy(*group_keys).agg(*alias_columns(REGRESSION_METRICS))


def with_price_bins(df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Add `bin`, `bin_low` and `bin_high` for equal-width bins over the full price range."""
    min_price, max_price = df.selectExpr(
        "coalesce(min(price), 0)", "coalesce(max(price), 0)"
    ).first()
    # Use the lowest integer price of each bin after the first, so that rounding cannot put a price in the wrong bin.
    bin_starts = (
        [
            min_price + math.ceil(Fraction(n, num_bins) * (max_price - min_price))
            for n in range(1, num_bins)
        ]
        if max_price > min_price
        else []
    )
    bin_expr = " + ".join(
        ["1", *(f"int(price >= {literal(start)})" for start in bin_starts)]
    )
    edge_template = f"{literal(min_price)} + {{}} * {literal(float(max_price - min_price))} / {num_bins}"
    edge_exprs = {
        "bin_low": edge_template.format("(bin - 1)"),
        "bin_high": edge_template.format("bin"),
    }
    return df.selectExpr("*", f"{bin_expr} AS bin").selectExpr(
        "*", *alias_exprs(edge_exprs)
    )


def build_model_report(
    features_df: DataFrame,
    score_log_df: DataFrame,
    model: StoredModel,
    num_bins: int = 10,
) -> DataFrame:
    """Evaluate `model` on the logged `ref` cohort and on `features_df`, per price bin and overall (bin 0)."""
    columns = ("price", *MODEL_FEATURES)
    reference_df = score_log_df.where(
        "cohort = 'ref' AND price IS NOT NULL"
    ).selectExpr("cohort", *columns)
    binned_df = with_price_bins(
        reference_df.union(features_df.selectExpr("'curr'", *columns)), num_bins
    )
    return (
        model.score(binned_df)
        .groupingSets([["cohort"], ["cohort", "bin"]], "cohort", "bin")
        .agg(*alias_columns(REGRESSION_METRICS))
        .selectExpr("cohort", "coalesce(bin, 0) AS bin", *REGRESSION_METRICS)
    )


def compare_with_baseline(score_log_df: DataFrame) -> DataFrame:
    """Compare the model's MAE on `curr` with a baseline of the `ref` median price per square metre, per district."""
    area_expr = "double(luas_tanah) + luas_bangunan AS area"
    houses_df = filter_valid_scores(score_log_df).selectExpr(
        "score_id", "cohort", "kecamatan", "price", "prediction", area_expr
    )
    houses_df, size = checkpoint_and_measure(
        houses_df.where("kecamatan IS NOT NULL AND area > 0")
    )
    reference_df = houses_df.where("cohort = 'ref'")
    overall_row = compute_group_medians(
        reference_df, ["cohort"], "price / area", size
    ).first()
    rate_expr = (
        f"coalesce(median, {literal(overall_row.median if overall_row else None)})"
    )
    district_rates_df = compute_group_medians(
        reference_df, ["kecamatan"], "price / area", size
    )
    agg_exprs = {
        "n": "count(*)",
        "rate": f"max({rate_expr})",
        "own_rate": "max(median) IS NOT NULL",
        "model_mae": REGRESSION_METRICS["mae"],
        "baseline_mae": f"avg(abs({rate_expr} * area - price))",
    }
    current_df = skew_join(
        houses_df.where("cohort = 'curr'"),
        district_rates_df,
        ["kecamatan"],
        within=size,
    )
    return current_df.groupBy("kecamatan").agg(*alias_columns(agg_exprs))


def summarize_error_bands(
    score_log_df: DataFrame, num_quantiles: int = 20
) -> DataFrame:
    """Compute per-cohort averages for the most underestimated houses, the most overestimated and the rest."""
    errors_df = filter_valid_scores(score_log_df).selectExpr("*", f"{ERROR} AS error")
    tail_bounds_df = compute_tail_bounds(errors_df, ["cohort"], "error", num_quantiles)
    mean_columns = {
        "mean_error": "error",
        "mean_price": "price",
        "mean_building": "luas_bangunan",
        "mean_land": "luas_tanah",
        "mean_power": "daya_listrik",
    }
    agg_exprs = {
        "n": "count(*)",
        **{
            name: f"avg({finite_or_null(column)})"
            for name, column in mean_columns.items()
        },
        "furnished_share": "avg(IF(kondisi_perabotan = 2, 1, 0))",
    }
    band_expr = "CASE WHEN error <= low THEN 'under' WHEN error >= high THEN 'over' ELSE 'majority' END AS band"
    return (
        skew_join(errors_df, tail_bounds_df, ["cohort"])
        .groupBy("cohort", F.expr(band_expr))
        .agg(*alias_columns(agg_exprs))
    )


def compute_feature_drift(score_log_df: DataFrame) -> DataFrame:
    """Compute the exact distance between the cohorts' distributions for each monitored column.

    Numeric columns use the Kolmogorov-Smirnov statistic and categorical columns use total variation distance.
    """
    value_types = list(_DRIFT_COLUMNS)
    unpivot_rows = [
        (
            literal(name),
            *(
                name if target_type == value_type else "NULL"
                for target_type in value_types
            ),
        )
        for value_type, names in _DRIFT_COLUMNS.items()
        for name in names
    ]
    counts_df, size = checkpoint_and_measure(
        score_log_df.where(COHORT_CONDITION)
        .selectExpr("cohort", stack_rows(["column_name", *value_types], unpivot_rows))
        .where(
            f"whole IS NOT NULL OR {finite_or_null('real')} IS NOT NULL OR text IS NOT NULL"
        )
        .groupBy("column_name", *value_types)
        .agg(
            F.expr("count_if(cohort = 'ref') AS ref"),
            F.expr("count_if(cohort = 'curr') AS curr"),
        )
    )
    cumulative_counts = OrderedGroups.of(
        counts_df, ["column_name"], value_types, size
    ).add(
        ref_so_far=running_sum("ref"),
        curr_so_far=running_sum("curr"),
        n_ref=group_sum("ref"),
        n_curr=group_sum("curr"),
    )
    agg_exprs = {
        "n_ref": "sum(ref)",
        "n_curr": "sum(curr)",
        "ks": "max(abs(try_divide(ref_so_far, n_ref) - try_divide(curr_so_far, n_curr)))",
        "variation": "sum(abs(try_divide(ref, n_ref) - try_divide(curr, n_curr))) / 2",
    }
    measure_rows = [
        (
            literal(name),
            literal("total_variation" if name in _CATEGORICAL_COLUMNS else "ks"),
        )
        for names in _DRIFT_COLUMNS.values()
        for name in names
    ]
    return (
        score_log_df.sparkSession.sql(
            f"SELECT {stack_rows(['column_name', 'measure'], measure_rows)}"
        )
        .join(
            cumulative_counts.rows.groupBy("column_name").agg(
                *alias_columns(agg_exprs)
            ),
            "column_name",
            "left",
        )
        .selectExpr(
            "column_name",
            "measure",
            "coalesce(n_ref, 0) AS n_ref",
            "coalesce(n_curr, 0) AS n_curr",
            "CASE WHEN measure = 'ks' THEN ks WHEN variation > 1 THEN 1 ELSE variation END AS distance",
        )
    )
