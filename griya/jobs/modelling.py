"""Model training jobs."""

from pyspark.sql import DataFrame, SparkSession

from griya.functions.sql import literal
from griya.models import furnishing, price, segments
from griya.models.least_squares import fit_hedonic_regression
from griya.plans.houses import (
    select_houses_in_scope,
    price_band_condition,
    checkpoint_houses,
)
from griya.plans.marts import build_bi_mart, house_features
from griya.plans.monitoring import COHORT_CONDITION
from griya.rules import DEFAULT_RULES, Rules
from griya.runtime import checkpointed, resolve_output_folder, run_concurrently
from griya.schemas import MODEL_FEATURES
from griya.sources.tables import read_table, scan_staging


def train_price_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Fit the price model on the earlier half of the batches (`ref`), save it, and score all houses with it."""
    houses_df, cutoff_batch_id = run_concurrently(
        spark,
        lambda: checkpointed(
            house_features(scan_staging(spark, data_dir), rules, "row_seq", "batch_id")
        ),
        lambda: price.get_median_batch_id(
            read_table(spark, data_dir, "staged_listings")
        ),
    )
    houses_df = houses_df.selectExpr(
        "*", f"IF(batch_id <= {literal(cutoff_batch_id)}, 'ref', 'curr') AS cohort"
    )
    model = price.PriceModel.fit(houses_df.where("cohort = 'ref'"))
    if model is None:
        return houses_df.selectExpr(
            "row_seq", "cohort", "price", "double(NULL) AS prediction"
        )
    model_path = f"{resolve_output_folder(spark, out_dir)}/price_model"
    model.save(model_path)
    return (
        price.PriceModel.load(spark, model_path)
        .score(houses_df)
        .selectExpr("row_seq", "cohort", "price", "prediction")
    )


def _load_logged_houses(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    score_log_df = read_table(spark, data_dir, "scored_cohorts").where(
        f"{COHORT_CONDITION} AND {price_band_condition(rules)}"
    )
    return score_log_df.selectExpr("score_id", "cohort", "price", *MODEL_FEATURES)


def tune_price_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Tune the price model's tree depth and tree count by cross-validation on `ref`, and save the best model."""
    houses_df = _load_logged_houses(spark, data_dir, rules).where("cohort = 'ref'")
    return price.tune_hyperparameters(
        houses_df, f"{resolve_output_folder(spark, out_dir)}/tuned_price_model"
    )


def retrain_and_promote_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Retrain the price model on newer data, and promote it only if it performs better on the holdout set."""
    return price.retrain_and_promote(
        _load_logged_houses(spark, data_dir, rules),
        held_out="cohort = 'curr' AND score_id % 5 = 0",
        nodes=read_table(spark, data_dir, "price_model_nodes"),
        models_dir=f"{resolve_output_folder(spark, out_dir)}/models",
        rules=rules,
    )


def hedonic_price_regression(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the within-district effects of size, rooms, estate, parking and furnishing on log price."""
    return fit_hedonic_regression(
        build_bi_mart(scan_staging(spark, data_dir), rules),
        min_price=rules.price_band[0],
    )


def learn_missing_furnishing(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict the probability that a house is furnished from its numeric features.

    Also covers districts without imputation donors. One in five labelled houses is held out as `test` for evaluation.
    """
    columns = ["row_seq", "kecamatan", "furnishing", *furnishing.NUMERIC_FEATURES]
    houses_df, _ = checkpoint_houses(scan_staging(spark, data_dir), rules, columns)
    split_expr = "CASE WHEN furnishing IS NULL THEN 'missing' WHEN row_seq % 5 = 0 THEN 'test' ELSE 'train' END AS row_role"
    scored_df = furnishing.with_furnishing_probability(
        houses_df.selectExpr("*", split_expr), "row_role = 'train'"
    )
    return scored_df.selectExpr("row_seq", "row_role", "furnishing", "p_furnished")


def market_segments(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, count: int = 5
) -> DataFrame:
    """Cluster the city's houses into market segments by price and size, cheapest first, for a dashboard filter."""
    inlier_condition = f"{price_band_condition(rules)} AND luas_bangunan BETWEEN 1 AND 1000 AND luas_tanah BETWEEN 1 AND 1000"
    houses_df = select_houses_in_scope(scan_staging(spark, data_dir), rules).where(
        inlier_condition
    )
    return segments.with_segments(
        houses_df.selectExpr("row_seq", *segments.SEGMENT_FEATURES), count
    )
