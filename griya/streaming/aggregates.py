"""Streaming aggregations. Each keeps fixed-size state per key, and its result is independent of arrival order."""

from pyspark.sql import DataFrame

from griya.functions.sql import alias_exprs, comma_separated, alias_columns
from griya.operators.dedupe import deduplicate_by_key
from griya.plans.history import priced_sightings
from griya.plans.monitoring import compute_quality_metrics, filter_valid_scores
from griya.plans.pages import FETCH_SUCCEEDED
from griya.rules import DEFAULT_RULES, Rules
from griya.schemas import LISTING_ORDER


def aggregate_first_sightings(sightings: DataFrame) -> DataFrame:
    """Return each listing's earliest sighting and running sighting count."""
    projected_df = sightings.selectExpr(
        "row_seq", "batch_id", "id_iklan", "harga", "alamat"
    )
    return deduplicate_by_key(
        projected_df, "id_iklan", LISTING_ORDER, copies="count(*)"
    )


def aggregate_price_changes(
    sightings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each listing's first, last and lowest price so far."""
    sighting_struct = f"struct({comma_separated(LISTING_ORDER)}, price)"
    agg_exprs = {
        "first": f"min({sighting_struct})",
        "last": f"max({sighting_struct})",
        "lowest_price": "min(price)",
    }
    return (
        priced_sightings(sightings, rules)
        .groupBy("id_iklan")
        .agg(*alias_columns(agg_exprs))
        .selectExpr(
            "id_iklan",
            "first.price AS first_price",
            "last.price AS last_price",
            "last.price - first.price AS price_change",
            "lowest_price",
            "last.batch_id AS last_batch_id",
        )
    )


def aggregate_daily_quality(scoring_log: DataFrame) -> DataFrame:
    """Compute model quality metrics per cohort and scoring date."""
    scores_df = (
        filter_valid_scores(scoring_log)
        .where("scored_at IS NOT NULL")
        .selectExpr("*", "date(scored_at) AS score_date")
    )
    return compute_quality_metrics(scores_df, "cohort", "score_date")


def aggregate_hourly_fetches(pages: DataFrame) -> DataFrame:
    """Count fetches per hour by outcome. Pages are deduplicated, and their text is dropped before any shuffle."""
    fetch_exprs = {
        "fetch_date": "date(fetched_at)",
        "fetch_hour": "hour(fetched_at)",
        "outcome": f"CASE WHEN {FETCH_SUCCEEDED} THEN 'succeeded' WHEN status = 429 THEN 'throttled' ELSE 'failed' END",
    }
    count_exprs = {
        outcome: f"count_if(outcome = '{outcome}')"
        for outcome in ("succeeded", "throttled", "failed")
    }
    return (
        pages.where("fetched_at IS NOT NULL")
        .selectExpr("page_id", *alias_exprs(fetch_exprs))
        .dropDuplicates(["page_id"])
        .groupBy("fetch_date", "fetch_hour")
        .agg(*alias_columns({"fetches": "count(*)", **count_exprs}))
    )
