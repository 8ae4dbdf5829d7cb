"""Batch scoring and quality monitoring jobs for the stored price model."""

from pyspark.sql import DataFrame, SparkSession

from griya.models.explain import with_shapley_effects
from griya.models.price import load_current_model
from griya.models.stored import StoredModel, partial_dependence
from griya.plans import monitoring
from griya.plans.marts import build_feature_table, house_features
from griya.rules import DEFAULT_RULES, Rules
from griya.runtime import resolve_output_folder
from griya.schemas import MODEL_FEATURES
from griya.sources.tables import overwrite_table, read_table, scan_staging


def score_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    models_dir: str | None = None,
) -> DataFrame:
    """Predict a price for every row of the feature table with the stored model, and write the scored rows.

    If `models_dir` from a retraining run is given, the current model in that directory is used instead.
    """
    model = (
        load_current_model(spark, models_dir, rules)
        if models_dir
        else StoredModel.load(spark, data_dir, rules)
    )
    scored_df = model.score(build_feature_table(scan_staging(spark, data_dir), rules))
    return overwrite_table(
        scored_df, f"{resolve_output_folder(spark, out_dir)}/scored_features"
    )


def model_quality_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score the logged `ref` cohort and current feature table, and report metrics overall (bin 0) and by price bin."""
    output_dir = resolve_output_folder(spark, out_dir)
    model = StoredModel.load(spark, data_dir, rules)
    features_df = overwrite_table(
        build_feature_table(scan_staging(spark, data_dir), rules),
        f"{output_dir}/feature_table",
    )
    report_df = monitoring.build_model_report(
        features_df, read_table(spark, data_dir, "scored_cohorts"), model
    )
    return overwrite_table(report_df, f"{output_dir}/model_quality")


def regression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics on the logged predictions for the `ref` and `curr` cohorts."""
    return monitoring.compute_quality_metrics(
        monitoring.filter_valid_scores(read_table(spark, data_dir, "scored_cohorts")),
        "cohort",
    )


def regression_quality_by_bin(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Compute regression metrics on the logged predictions by price bin, using the same bins for both cohorts."""
    binned_df = monitoring.with_price_bins(
        monitoring.filter_valid_scores(read_table(spark, data_dir, "scored_cohorts")),
        bins,
    )
    return monitoring.compute_quality_metrics(
        binned_df, "cohort", "bin", "bin_low", "bin_high"
    )


def district_quality_against_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logged predictions with a price-per-square-metre baseline in each district."""
    return monitoring.compare_with_baseline(
        read_table(spark, data_dir, "scored_cohorts")
    )


def error_bias_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the 5% most underestimated and 5% most overestimated houses in the prediction log with the rest."""
    return monitoring.summarize_error_bands(
        read_table(spark, data_dir, "scored_cohorts")
    )


def cohort_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift from `ref` to `curr` in each model feature, the price and the prediction."""
    return monitoring.compute_feature_drift(
        read_table(spark, data_dir, "scored_cohorts")
    )


def price_partial_dependence(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the stored model's partial dependence on each numeric feature over the `ref` cohort."""
    model = StoredModel.load(spark, data_dir, rules)
    return partial_dependence(
        read_table(spark, data_dir, "scored_cohorts").where("cohort = 'ref'"), model
    )


def explain_house_prices(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute Shapley values for the stored model's prediction for each house, with `ref` as the background data.

    `baseline` is the `ref` cohort's mean prediction. It and the five feature effects sum to the house's `prediction`.
    """
    model = StoredModel.load(spark, data_dir, rules)
    scored_df = model.score(
        house_features(scan_staging(spark, data_dir), rules, "row_seq").drop("price")
    )
    background_df = read_table(spark, data_dir, "scored_cohorts").where(
        "cohort = 'ref'"
    )
    return with_shapley_effects(scored_df, model, background_df).drop(*MODEL_FEATURES)
