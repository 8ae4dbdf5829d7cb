"""Incremental loading of new batches into staging and into the tables that hold one row per ad."""

from pyspark.sql import DataFrame

from griya.operators.dedupe import deduplicate_by_key
from griya.operators.skew import null_safe_join, skew_join
from griya.plans.houses import deduplicate_ads
from griya.plans.widening import widen

# Within a batch, newly crawled rows take precedence over previously staged rows.
_RECENCY_ORDER = ("batch_id", "origin = 'raw'", "row_seq")


def drop_superseded_batches(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the rows of `existing` whose batch does not appear in `incoming`."""
    return skew_join(
        existing, incoming.selectExpr("batch_id").distinct(), ["batch_id"], "left_anti"
    )


def preview_staging_after_load(staging: DataFrame, raw: DataFrame) -> DataFrame:
    """Return staging as it would be after overwriting every batch in `raw`, without writing anything."""
    return drop_superseded_batches(staging, raw).unionByName(widen(raw))


def find_new_ads(known_ads: DataFrame, sightings: DataFrame) -> DataFrame:
    """Return the first sighting of each ad that is not in `known_ads`."""
    return null_safe_join(
        deduplicate_ads(sightings),
        known_ads.selectExpr("id_iklan"),
        ["id_iklan"],
        "left_anti",
    )


def get_current_ads(sightings: DataFrame, origin: str) -> DataFrame:
    """Return the latest sighting of each ad with a non-null ID, with its `origin` and the ad's `first_batch_id`."""
    sightings_with_id = sightings.where("id_iklan IS NOT NULL")
    return _keep_latest_per_ad(
        sightings_with_id.selectExpr(
            "*", f"'{origin}' AS origin", "batch_id AS first_batch_id"
        )
    )


def compute_ad_upserts(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the row to upsert for each ad in `incoming`. Both inputs must be in the format of `get_current_ads`.

    Only the affected ads are compared, and the result does not depend on the order of upserts.
    """
    affected = null_safe_join(
        current, incoming.selectExpr("id_iklan"), ["id_iklan"], "left_semi"
    )
    return _keep_latest_per_ad(affected.unionByName(incoming))


def _keep_latest_per_ad(df: DataFrame) -> DataFrame:
    latest = deduplicate_by_key(
        df, "id_iklan", _RECENCY_ORDER, last=True, earliest_batch="min(first_batch_id)"
    )
    return latest.selectExpr(
        "* EXCEPT (first_batch_id, earliest_batch)", "earliest_batch AS first_batch_id"
    )
