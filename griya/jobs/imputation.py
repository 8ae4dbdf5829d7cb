"""Jobs that impute missing values in ads and evaluate the imputers."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from griya.functions.labels import binarize_furnishing, decode_furnishing
from griya.functions.sql import alias_exprs
from griya.models.chained import MAX_SWEEPS
from griya.operators.donors import impute_from_nearest_donors
from griya.plans import imputation
from griya.plans.completion import impute_with_chained_equations
from griya.plans.houses import (
    select_houses_in_scope,
    measure_columns,
    deduplicate_ads,
    checkpoint_houses,
)
from griya.plans.imputation import FURNISHING_INPUTS, POWER_INPUTS
from griya.plans.loading import preview_staging_after_load, drop_superseded_batches
from griya.rules import DEFAULT_RULES, Rules
from griya.runtime import checkpointed, run_concurrently
from griya.sources.tables import read_table, scan_staging


def _city_columns(rules: Rules) -> list[str]:
    """Return the city column if the report covers all cities, since classes are computed per city."""
    return ["kota"] if rules.city is None else []


def power_class_medians(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the median building area per electrical power class, which is used to impute missing power."""
    classes = imputation.compute_power_classes(
        select_houses_in_scope(scan_staging(spark, data_dir), rules), rules
    )
    return classes.selectExpr(
        *_city_columns(rules),
        "daya_listrik",
        "members AS houses",
        "median AS median_area",
    )


def furnishing_class_medians(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the median price per square metre by district and furnishing class."""
    classes = imputation.compute_furnishing_classes(
        select_houses_in_scope(scan_staging(spark, data_dir), rules), rules
    )
    return classes.selectExpr(
        *_city_columns(rules),
        "kecamatan",
        "furnishing",
        "members AS houses",
        "median AS median_unit_price",
    )


def approx_furnishing_medians(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate the furnishing class medians in one pass using sketches, with rank error at most 1 / `accuracy`."""
    houses = select_houses_in_scope(scan_staging(spark, data_dir), rules)
    return imputation.compute_furnishing_classes(
        houses, replace(rules, median_accuracy=accuracy)
    ).selectExpr(
        *_city_columns(rules),
        "kecamatan",
        "furnishing",
        "members AS houses",
        "known AS priced",
        "median AS median_unit_price",
    )


def median_area_by_power(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each house's building area and its power class median, falling back to its own area if it has no class."""
    houses, size = checkpoint_houses(
        scan_staging(spark, data_dir), rules, ["row_seq", *POWER_INPUTS]
    )
    with_medians = imputation.with_position(
        houses,
        imputation.compute_power_classes(houses, rules, size),
        "luas_bangunan",
        size,
    )
    return with_medians.selectExpr(
        "row_seq", "daya_listrik", "luas_bangunan", "position AS median_area"
    )


def median_unit_price_by_furnishing(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each house's unit price and the median for its district and furnishing, falling back to its own value."""
    houses, size = checkpoint_houses(
        scan_staging(spark, data_dir), rules, ["row_seq", *FURNISHING_INPUTS]
    )
    with_medians = imputation.with_position(
        houses,
        imputation.compute_furnishing_classes(houses, rules, size),
        "unit_price",
        size,
    )
    return with_medians.selectExpr(
        "row_seq",
        "kecamatan",
        "furnishing",
        "unit_price",
        "position AS median_unit_price",
    )


def impute_power(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Impute missing electrical power using the class with the nearest median building area."""
    houses, size = checkpoint_houses(
        scan_staging(spark, data_dir), rules, ["row_seq", *POWER_INPUTS]
    )
    return imputation.with_power(houses, rules, size).selectExpr(
        "row_seq",
        "power AS daya_listrik",
        "daya_listrik IS NULL AND power IS NOT NULL AS imputed",
    )


def _load_houses_with_imputed_furnishing(
    spark: SparkSession, data_dir: str, rules: Rules
) -> DataFrame:
    houses, size = checkpoint_houses(
        scan_staging(spark, data_dir), rules, ["row_seq", *FURNISHING_INPUTS]
    )
    imputed_df = imputation.impute_furnishing(houses, rules, size)
    return imputed_df.selectExpr(
        "*", "furnishing IS NULL AND nearest_code IS NOT NULL AS imputed"
    )


def impute_furnishing_nearest(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Impute missing furnishing using the class in the same district with the nearest median price per square metre."""
    return _load_houses_with_imputed_furnishing(spark, data_dir, rules).selectExpr(
        "row_seq",
        "kecamatan",
        f"{decode_furnishing('nearest_code')} AS furnishing",
        "imputed",
    )


def impute_furnishing_knn(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Impute missing furnishing codes with the mean of three donor houses from the same district.

    This is not a majority vote: a house is classified as furnished only if all its donors are furnished.
    """
    feature_expr = f"{binarize_furnishing('mean_code')} AS kondisi_perabotan"
    houses = _load_houses_with_imputed_furnishing(spark, data_dir, rules)
    return houses.selectExpr(
        "row_seq", "kecamatan", "mean_code AS code", feature_expr, "imputed"
    )


def impute_area_nearest_donors(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    target: str = "luas_bangunan",
    feature: str = "luas_tanah",
    by: tuple[str, ...] = ("alamat",),
    donors: int = 3,
) -> DataFrame:
    """Impute missing building areas from the nearest neighbours by land area among ads at the same address.

    `target` and `feature` can be any two measure columns, and `by` can be any other staging columns.
    """
    measure_exprs = measure_columns(rules)
    ads = deduplicate_ads(scan_staging(spark, data_dir), rules.latest_copy)
    ads = ads.selectExpr(
        "row_seq",
        *by,
        *alias_exprs({name: measure_exprs[name] for name in (feature, target)}),
    )
    ads = checkpointed(ads.dropna(subset=[*by, feature]))
    imputed_df = impute_from_nearest_donors(
        ads.where(f"{target} IS NULL"),
        ads,
        target=target,
        feature=feature,
        tie_break="row_seq",
        by=by,
        count=donors,
    )
    return imputed_df.selectExpr("row_seq", feature, "donors", f"estimate AS {target}")


def chained_imputation(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    max_sweeps: int = MAX_SWEEPS,
) -> DataFrame:
    """Impute power, furnishing, building area and room counts with chained equations, predicting each from the others.

    Returns one row per in-scope house. Observed values are preserved, and `imputed` lists the imputed columns.
    """
    return impute_with_chained_equations(
        scan_staging(spark, data_dir), rules, max_sweeps
    )


def imputer_backtest(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure the accuracy of each of the marts' three imputers on held-out known values."""
    return imputation.backtest_imputers(scan_staging(spark, data_dir), rules)


def imputation_shift(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find existing houses whose imputed power or furnishing changes because new batches shift the medians."""
    staging = scan_staging(spark, data_dir)
    raw = read_table(spark, data_dir, "raw_listings", spread=True)
    before_df, after_df = run_concurrently(
        spark,
        lambda: drop_superseded_batches(
            imputation.get_imputed_values(staging, rules), raw
        ),
        lambda: imputation.get_imputed_values(
            preview_staging_after_load(staging, raw), rules
        ),
    )
    return imputation.diff_imputed_values(before_df, after_df)
