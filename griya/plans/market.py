"""Market analytics for the dashboard: prices by district, week and amenity."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from griya.functions.labels import parse_amenities
from griya.functions.numbers import price_per_m2
from griya.functions.sql import comma_separated, literal, alias_columns
from griya.operators.dedupe import top_n_per_key
from griya.operators.quantiles import compute_value_distribution, compute_group_medians
from griya.operators.skew import skew_join
from griya.plans.history import with_crawl_dates
from griya.runtime import checkpoint_and_measure
from griya.schemas import LISTING_ORDER, MART_LABELS

DASHBOARD_FILTERS = ("Kecamatan", "Kondisi", "komplek", "KT")
PRICE_CORRELATION_COLUMNS = (
    "komplek",
    "Listrik",
    "Lantai",
    "KM",
    "KMP",
    "KP",
    "KT",
    "LB",
    "LT",
    "carport_garage",
)


def summarize_districts(mart_df: DataFrame) -> DataFrame:
    """Return house counts and asking price statistics per district."""
    unit_price_expr = f"{price_per_m2('price', 'LT', 'LB')} AS unit_price"
    houses_df, size = checkpoint_and_measure(
        mart_df.selectExpr("Kecamatan", "price", unit_price_expr, "Kondisi", "komplek")
    )
    agg_exprs = {
        "houses": "count(*)",
        "min_price": "min(price)",
        "max_price": "max(price)",
        "mean_price": "avg(price)",
    }
    share_exprs = {
        "furnished_share": "avg(IF(Kondisi = 'Furnished', 1, 0))",
        "estate_share": "avg(IF(komplek = 1, 1, 0))",
    }
    summary_df = houses_df.groupBy("Kecamatan").agg(
        *alias_columns(agg_exprs | share_exprs)
    )
    for column in ("price", "unit_price"):
        medians_df = compute_group_medians(
            houses_df, ["Kecamatan"], column, size
        ).selectExpr("Kecamatan", f"median AS median_{column}")
        summary_df = summary_df.join(medians_df, "Kecamatan")
    return summary_df.selectExpr(
        "Kecamatan", *agg_exprs, "median_price", "median_unit_price", *share_exprs
    )


def build_filter_cube(mart_df: DataFrame) -> DataFrame:
    """Compute totals for every subset of the dashboard filters.

    Rows are pre-aggregated so that the cube's 16x expansion applies only to the finest-grained totals.
    """
    agg_exprs = {
        "houses": "count(*)",
        "price_sum": "sum(price)",
        "land_sum": "sum(LT)",
        "building_sum": "sum(LB)",
    }
    rollup_exprs = {name: f"sum({name})" for name in agg_exprs}
    return (
        mart_df.groupBy(*DASHBOARD_FILTERS)
        .agg(*alias_columns(agg_exprs))
        .cube(*DASHBOARD_FILTERS)
        .agg(*alias_columns({"rolled_up": "int(grouping_id())", **rollup_exprs}))
        .selectExpr(
            "rolled_up",
            *DASHBOARD_FILTERS,
            *agg_exprs,
            "price_sum / houses AS mean_price",
        )
    )


def compute_weekly_medians(houses_df: DataFrame, run_log_df: DataFrame) -> DataFrame:
    """Compute the current, previous-week and rolling four-week median unit price per district and crawl week."""
    priced_df = houses_df.where("unit_price IS NOT NULL").selectExpr(
        *LISTING_ORDER, "kecamatan", "unit_price"
    )
    dated_df, size = checkpoint_and_measure(
        with_crawl_dates(priced_df, run_log_df).selectExpr(
            "kecamatan", "week_start", "unit_price"
        )
    )
    group_keys = ["kecamatan", "week_start"]
    # Weekly medians cannot be combined, so explode each house into the four rolling windows that contain it.
    exploded_df = dated_df.selectExpr(
        "kecamatan",
        "explode(sequence(week_start, week_start + 21, INTERVAL 7 DAYS)) AS week_start",
        "unit_price",
    )
    rolling_df = compute_group_medians(
        exploded_df, group_keys, "unit_price", size
    ).selectExpr(*group_keys, "median AS median_4_weeks")
    previous_week_window = "PARTITION BY kecamatan ORDER BY unix_date(week_start) RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"
    weekly_df = compute_group_medians(
        dated_df, group_keys, "unit_price", size
    ).selectExpr(
        *group_keys,
        "members AS houses",
        "median AS median_unit_price",
        f"max(median) OVER ({previous_week_window}) AS previous_median",
    )
    return weekly_df.join(rolling_df, group_keys)


def compute_amenity_premiums(houses_df: DataFrame) -> DataFrame:
    """Compute each amenity's share of houses and their median ratio of unit price to the district median."""
    priced_df = houses_df.where("unit_price > 0").selectExpr(
        "row_seq", "kecamatan", "unit_price", "fasilitas"
    )
    priced_df, size = checkpoint_and_measure(priced_df)
    district_medians_df = compute_group_medians(
        priced_df, ["kecamatan"], "unit_price", size
    )
    ratios_df = skew_join(
        priced_df, district_medians_df, ["kecamatan"], within=size
    ).selectExpr(
        "unit_price / median AS ratio",
        f"explode({parse_amenities('fasilitas')}) AS amenity",
    )
    return compute_group_medians(ratios_df, ["amenity"], "ratio", size).selectExpr(
        "amenity",
        "members AS houses",
        f"try_divide(members, {size.rows}) AS share",
        "median AS median_ratio",
    )


def find_frequent_amenity_sets(
    ads_df: DataFrame, min_support: Fraction = Fraction(2, 100), min_ads: int = 5
) -> DataFrame:
    """Mine frequent amenity itemsets with FP-Growth and return their support and lift."""
    baskets_df, size = checkpoint_and_measure(
        ads_df.selectExpr(f"{parse_amenities('fasilitas')} AS items").where(
            "size(items) > 0"
        )
    )
    total = max(size.rows, 1)
    min_count = max(min_ads, math.ceil(total * min_support))
    # Subtract 0.5 from the count so that floating-point error cannot shift the threshold.
    fp_growth = FPGrowth(minSupport=min(1.0, (min_count - 0.5) / total))
    itemsets_df, size = checkpoint_and_measure(
        fp_growth.fit(baskets_df).freqItemsets.where(f"freq >= {min_count}")
    )
    item_support_df = itemsets_df.where("size(items) = 1").selectExpr(
        "items[0] AS item", f"freq / {total} AS own_support"
    )
    exploded_df = itemsets_df.selectExpr(
        "concat_ws(',', sort_array(items)) AS bundle",
        "freq AS ads",
        "explode(items) AS item",
    )
    return (
        skew_join(exploded_df, item_support_df, ["item"], within=size)
        .groupBy("bundle", "ads")
        .agg(
            F.expr("int(count(*)) AS bundle_size"),
            F.product("own_support").alias("by_chance"),
        )
        .selectExpr(
            "bundle",
            "bundle_size",
            "ads",
            f"ads / {total} AS support",
            f"ads / {total} / by_chance AS lift",
        )
    )


def compute_price_correlations(mart_df: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlation of each numeric mart column with price."""
    numeric_df, size = checkpoint_and_measure(
        mart_df.selectExpr(*PRICE_CORRELATION_COLUMNS, "price")
    )
    values_df = numeric_df.selectExpr(
        f"posexplode(array({comma_separated(PRICE_CORRELATION_COLUMNS)}, price)) AS (index, value)",
        "price",
    )
    ranks_df = compute_value_distribution(
        values_df, ["index"], "value", size
    ).selectExpr("index", "value", "at_most - copies / 2 AS rank")
    ranks_df, ranks_size = checkpoint_and_measure(ranks_df)
    price_ranks_df = ranks_df.where(
        f"index = {len(PRICE_CORRELATION_COLUMNS)}"
    ).selectExpr("value AS price", "rank AS price_rank")
    ranked_df = skew_join(
        values_df.where(f"index < {len(PRICE_CORRELATION_COLUMNS)}"),
        ranks_df,
        ["index", "value"],
        within=ranks_size,
    )
    ranked_df = skew_join(ranked_df, price_ranks_df, ["price"], within=ranks_size)

    has_variance = "min(value) < max(value) AND min(price) < max(price)"
    correlation_exprs = {
        name: f"IF({has_variance}, try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"
        for name, (x, y) in {
            "pearson": ("value", "price"),
            "spearman": ("rank", "price_rank"),
        }.items()
    }
    column_labels = comma_separated(
        literal(MART_LABELS.get(name, name)) for name in PRICE_CORRELATION_COLUMNS
    )
    return (
        mart_df.sparkSession.sql(
            f"SELECT posexplode(array({column_labels})) AS (index, column_name)"
        )
        .join(
            ranked_df.groupBy("index").agg(*alias_columns(correlation_exprs)),
            "index",
            "left",
        )
        .selectExpr("column_name", f"{literal(size.rows)} AS n", *correlation_exprs)
    )


def find_underpriced_houses(scored_df: DataFrame, per_district: int = 10) -> DataFrame:
    """Return each district's most underpriced houses, ranked in `place` by ratio of asking to predicted price."""
    underpriced_df = scored_df.where("prediction > price").selectExpr(
        "*", "price / prediction AS price_ratio"
    )
    return top_n_per_key(
        underpriced_df,
        ["kecamatan"],
        ["round(price_ratio, 9)", "row_seq"],
        per_district,
        "place",
    )
