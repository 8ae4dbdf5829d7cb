"""Ad history derived from repeated sightings: price changes, time on the market and reposts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from griya.functions.numbers import parse_price
from griya.functions.sql import (
    all_of,
    digest,
    alias_exprs_once,
    comma_separated,
    alias_columns,
)
from griya.operators.components import connected_components
from griya.operators.ordered import (
    OrderedGroups,
    collapse_runs,
    lead_value,
    running_sum,
)
from griya.operators.skew import skew_join
from griya.rules import DEFAULT_RULES, Rules
from griya.runtime import checkpoint_and_measure
from griya.schemas import LISTING_ORDER, STAGING_COLUMNS

# Sightings that match on all of these columns are treated as the same house.
HOUSE_SIGNATURE_COLUMNS = (
    "alamat",
    "harga",
    "fasilitas",
    "luas_tanah",
    "luas_bangunan",
)

# 2**15 registers give a standard error near 0.6%, at about 16 KB per weekly sketch.
_HLL_LG_CONFIG_K = 15


def with_crawl_dates(df: DataFrame, run_log: DataFrame) -> DataFrame:
    """Add `crawl_date` and `week_start` (that week's Monday), dropping rows whose batch has no crawl date."""
    dates = run_log.where("crawled_at IS NOT NULL").selectExpr(
        "batch_id",
        "date(crawled_at) AS crawl_date",
        "trunc(date(crawled_at), 'week') AS week_start",
    )
    return skew_join(df, dates, ["batch_id"], "inner")


def compact_staging(staging: DataFrame) -> DataFrame:
    """Collapse each ad's consecutive duplicate rows into one, with the number of rows in `sightings`."""
    packed = staging.where("id_iklan IS NOT NULL").selectExpr(
        "row_seq",
        "batch_id",
        "id_iklan",
        f"struct({comma_separated(STAGING_COLUMNS)}) AS content",
    )
    runs = collapse_runs(
        OrderedGroups.of(packed, ["id_iklan"], LISTING_ORDER), "content"
    )
    without_id = staging.where("id_iklan IS NULL").selectExpr("*", "1L AS sightings")
    return runs.selectExpr(
        "row_seq", "batch_id", "content.*", "run_length AS sightings"
    ).unionByName(without_id)


def priced_sightings(staging: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the sightings that have an ad ID and a parseable `price`."""
    priced = staging.selectExpr(
        "id_iklan",
        *LISTING_ORDER,
        alias_exprs_once({"price": parse_price("harga", rules)}),
    )
    return priced.where("id_iklan IS NOT NULL AND price IS NOT NULL")


def build_price_versions(staging: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build an SCD Type 2 price history, with one row per run of an ad's consecutive sightings at the same price."""
    prices, size = checkpoint_and_measure(priced_sightings(staging, rules))
    prices_by_ad = OrderedGroups.of(prices, ["id_iklan"], LISTING_ORDER, size)
    return collapse_runs(
        prices_by_ad,
        "price",
        version=running_sum("1L"),
        to_batch_id=lead_value("batch_id"),
    ).selectExpr(
        "id_iklan",
        "int(version) AS version",
        "price",
        "batch_id AS from_batch_id",
        "to_batch_id",
        "run_length AS sightings",
        "price - previous_value AS price_change",
    )


def compute_ad_lifetimes(
    staging: DataFrame, run_log: DataFrame, grace_days: int = 14
) -> DataFrame:
    """Return when each ad was first and last seen. It is `active` if seen within `grace_days` of any ad's latest sighting."""
    sightings = staging.where("id_iklan IS NOT NULL").selectExpr(
        "id_iklan", *LISTING_ORDER
    )
    sighting_days = with_crawl_dates(sightings, run_log).selectExpr(
        "id_iklan", "unix_date(crawl_date) AS day"
    )
    latest_day = sighting_days.agg(F.max("day")).first()[0] or 0
    aggregations = {
        "first": "min(day)",
        "last": "max(day)",
        "days": "count(DISTINCT day)",
    }
    return (
        sighting_days.groupBy("id_iklan")
        .agg(*alias_columns(aggregations))
        .selectExpr(
            "id_iklan",
            "date_from_unix_date(first) AS first_seen",
            "date_from_unix_date(last) AS last_seen",
            "last - first + 1 AS days_listed",
            "int(days) AS days_seen",
            f"last >= {latest_day - grace_days} AS active",
        )
    )


def build_weekly_sketches(staging: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return the sighting count and a mergeable HyperLogLog `sketch` of ad IDs for each crawl week."""
    sightings = staging.where("id_iklan IS NOT NULL").selectExpr(
        "xxhash64(id_iklan) AS ad", *LISTING_ORDER
    )
    by_week = with_crawl_dates(sightings, run_log).groupBy("week_start")
    return by_week.agg(
        F.expr("count(*) AS sightings"),
        F.expr(f"hll_sketch_agg(ad, {_HLL_LG_CONFIG_K}) AS sketch"),
    )


def estimate_ads_by_week(sketches: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct ad counts. The unpartitioned window covers only one row per week."""
    return sketches.selectExpr(
        "week_start",
        "sightings",
        "hll_sketch_estimate(sketch) AS ads",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY week_start)) AS ads_to_date",
    )


def estimate_distinct_ads(sketches: DataFrame) -> int:
    """Estimate the number of distinct ads across any subset of the rows from `build_weekly_sketches`."""
    return sketches.selectExpr("hll_sketch_estimate(hll_union_agg(sketch))").first()[0]


def cluster_duplicate_ads(staging: DataFrame) -> DataFrame:
    """Cluster ads for the same house, and return each ad with its cluster's lowest ad ID and size.

    Each ad is linked only to the lowest ID with the same signature, which avoids generating all pairs.
    """
    is_complete = all_of(f"{name} IS NOT NULL" for name in HOUSE_SIGNATURE_COLUMNS)
    signatures = staging.where("id_iklan IS NOT NULL").selectExpr(
        "id_iklan",
        f"IF({is_complete}, unhex({digest(HOUSE_SIGNATURE_COLUMNS)}), NULL) AS signature",
    )
    signatures, size = checkpoint_and_measure(signatures.distinct())
    non_null_signatures = signatures.where("signature IS NOT NULL")
    signature_stats = non_null_signatures.groupBy("signature").agg(
        F.expr("min(id_iklan) AS anchor"), F.expr("count(*) AS ads")
    )
    edges = skew_join(
        non_null_signatures,
        signature_stats.where("ads > 1"),
        ["signature"],
        "inner",
        size,
    )
    clusters = connected_components(edges, "id_iklan", "anchor")
    return (
        signatures.selectExpr("id_iklan")
        .distinct()
        .join(clusters, F.expr("id_iklan = node"), "left")
        .selectExpr(
            "id_iklan",
            "coalesce(component, id_iklan) AS cluster_id",
            "coalesce(size, 1) AS cluster_size",
        )
    )
