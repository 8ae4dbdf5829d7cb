"""Jobs that compute market metrics for the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from griya.models.stored import StoredModel
from griya.operators.neighbours import nearest_neighbours
from griya.plans import market
from griya.plans.houses import select_houses_in_scope, deduplicate_ads
from griya.plans.marts import build_bi_mart, house_features
from griya.rules import DEFAULT_RULES, Rules
from griya.runtime import resolve_output_folder
from griya.sources.tables import overwrite_table, read_table, scan_staging


def district_price_summary(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise the mart's supply and asking prices by district."""
    return market.summarize_districts(
        build_bi_mart(scan_staging(spark, data_dir), rules)
    )


def dashboard_cube(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write aggregates for every combination of dashboard filters, since the mart is too large for a spreadsheet.

    `rolled_up` is a bitmask of the unset filters: district (8), furnishing (4), estate (2) and bedrooms (1).
    """
    cube_df = market.build_filter_cube(
        build_bi_mart(scan_staging(spark, data_dir), rules)
    )
    return overwrite_table(
        cube_df, f"{resolve_output_folder(spark, out_dir)}/dashboard_totals"
    )


def weekly_price_trend(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the weekly median price per square metre of newly listed houses in each district."""
    houses_df = select_houses_in_scope(scan_staging(spark, data_dir), rules)
    return market.compute_weekly_medians(
        houses_df, read_table(spark, data_dir, "crawl_batches")
    )


def amenity_price_premium(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each amenity's price premium relative to the district median."""
    return market.compute_amenity_premiums(
        select_houses_in_scope(scan_staging(spark, data_dir), rules)
    )


def amenity_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of advertised amenities, to validate the keywords that identify a housing estate."""
    return market.find_frequent_amenity_sets(
        deduplicate_ads(scan_staging(spark, data_dir))
    )


def mart_correlations(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each numeric mart column's Pearson and Spearman correlation with price, for feature selection."""
    return market.compute_price_correlations(
        build_bi_mart(scan_staging(spark, data_dir), rules)
    )


def comparable_houses(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, count: int = 5
) -> DataFrame:
    """Find each house's nearest neighbours by land and building area within its district, for price comparison."""
    houses_df = select_houses_in_scope(scan_staging(spark, data_dir), rules)
    houses_df = houses_df.selectExpr(
        "row_seq", "kecamatan", "luas_tanah", "luas_bangunan", "price"
    ).dropna()
    return nearest_neighbours(
        houses_df,
        key="row_seq",
        by=["kecamatan"],
        x="luas_tanah",
        y="luas_bangunan",
        count=count,
        carry=["price"],
    ).selectExpr(
        "row_seq",
        "place",
        "neighbour.row_seq AS comparable_row_seq",
        "distance",
        "price",
        "neighbour.price AS comparable_price",
    )


def underpriced_houses(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    per_district: int = 10,
) -> DataFrame:
    """Return the ads in each district that are priced furthest below the stored model's prediction."""
    model = StoredModel.load(spark, data_dir, rules)
    scored_df = model.score(
        house_features(scan_staging(spark, data_dir), rules, "row_seq", "id_iklan")
    )
    return market.find_underpriced_houses(scored_df, per_district).selectExpr(
        "kecamatan",
        "place",
        "row_seq",
        "id_iklan",
        "price",
        "prediction",
        "price_ratio",
    )
