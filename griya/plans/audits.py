"""Data-quality reports on the staging table and on the rows removed by the mart's rules."""

import re
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from griya.functions.labels import housing_estate_flag, parse_amenities, split_address
from griya.functions.numbers import nullify_sentinels, parse_price
from griya.functions.sql import (
    alias_exprs,
    digest,
    comma_separated,
    literal,
    alias_columns,
    stack_rows,
)
from griya.operators.ordered import OrderedGroups, running_max
from griya.operators.skew import skew_join
from griya.plans.houses import (
    select_houses_in_scope,
    measure_columns,
    deduplicate_ads,
    scope_conditions,
)
from griya.plans.imputation import build_imputed_houses
from griya.plans.marts import MART_INPUTS, bounds, select_mart_columns, bounds_condition
from griya.rules import DEFAULT_RULES, Rules
from griya.runtime import checkpoint_and_measure
from griya.schemas import LISTING_ORDER, MART_COLUMNS, STAGING_COLUMNS


def _unparseable_conditions(rules: Rules) -> dict[str, str]:
    """Map each numeric mart input to a SQL condition that is true when parsing fails. Only the price is required."""
    raw_value_overrides = {
        "daya_listrik": nullify_sentinels("daya_listrik", rules.unknown_power)
    }
    conditions = {"harga": f"{parse_price('harga', rules)} IS NULL"}
    for name, parsed_expr in measure_columns(rules).items():
        conditions[name] = (
            f"{raw_value_overrides.get(name, name)} IS NOT NULL AND {parsed_expr} IS NULL"
        )
    return conditions


def count_unparseable_by_batch(
    staging_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the null and unparseable values per batch and numeric column."""
    count_exprs = {
        name: f"struct(count_if({name} IS NULL) AS absent, count_if({name} IS NOT NULL AND {condition}) AS unreadable)"
        for name, condition in _unparseable_conditions(rules).items()
    }
    unpivot_expr = stack_rows(
        ["column_name", "tally"], [(literal(name), name) for name in count_exprs]
    )
    return (
        staging_df.groupBy("batch_id")
        .agg(*alias_columns({"row_count": "count(*)", **count_exprs}))
        .selectExpr("batch_id", unpivot_expr, "row_count")
        .selectExpr(
            "* EXCEPT (tally)",
            "tally.*",
            "tally.unreadable / row_count AS unreadable_share",
        )
    )


def find_unparseable_values(
    staging_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per staged value that the marts need as a number but cannot parse."""
    conditions = _unparseable_conditions(rules)
    unpivot_expr = stack_rows(
        ["column_name", "raw_value", "offends"],
        [(literal(c), c, condition) for c, condition in conditions.items()],
    )
    in_scope_df = select_houses_in_scope(staging_df, rules).selectExpr(
        *LISTING_ORDER, "true AS reached"
    )
    return (
        staging_df.selectExpr(*LISTING_ORDER, unpivot_expr)
        .where("offends")
        .join(in_scope_df, list(LISTING_ORDER), "left")
        .selectExpr(
            "row_seq",
            "column_name",
            "batch_id",
            "raw_value",
            "reached IS NOT NULL AS in_scope",
        )
    )


def profile_columns(staging_df: DataFrame) -> DataFrame:
    """Profile the completeness and cardinality of each staging column, counting all values in a single scan."""
    value_counts_df = (
        staging_df.selectExpr(
            f"posexplode(array({comma_separated(STAGING_COLUMNS)})) AS (index, value)"
        )
        .groupBy("index", "value")
        .agg(F.expr("count(*) AS copies"))
    )
    # Add a placeholder row per column so that every column is reported even when the table is empty.
    placeholders_df = staging_df.sparkSession.range(
        0, len(STAGING_COLUMNS), 1, 1
    ).selectExpr("int(id)", "NULL", "0L")
    metric_exprs = {
        "nulls": "sum(IF(value IS NULL, copies, 0))",
        "empties": "sum(IF(value = '', copies, 0))",
        "distinct_values": "count(value)",
        "max_length": "max(length(value))",
        "top": "min(struct(-copies AS rarity, value)) FILTER (WHERE value IS NOT NULL)",
    }
    return (
        value_counts_df.union(placeholders_df)
        .groupBy("index")
        .agg(*alias_columns(metric_exprs))
        .selectExpr(
            f"array({comma_separated(map(literal, STAGING_COLUMNS))})[index] AS column_name",
            "* EXCEPT (index, top)",
            "top.value AS top_value",
            "coalesce(-top.rarity, 0) AS top_count",
        )
    )


def list_location_spellings(staging_df: DataFrame) -> DataFrame:
    """List each city and district spelling with its ad count and the most common spelling of that location."""
    district, city = split_address("alamat")
    spellings_df, size = checkpoint_and_measure(
        deduplicate_ads(staging_df)
        .where("contains(alamat, ',')")
        .groupBy(F.expr(f"{city} AS kota"), F.expr(f"{district} AS kecamatan"))
        .agg(F.expr("count(*) AS ads"))
        .selectExpr("*", "lower(trim(kota)) || ',' || lower(trim(kecamatan)) AS place")
    )
    locations_df = spellings_df.groupBy("place").agg(
        F.expr("count(*) AS spellings"),
        F.expr("min(struct(-ads, kota, kecamatan)) AS usual"),
    )
    return skew_join(spellings_df, locations_df, ["place"], within=size).selectExpr(
        "kota",
        "kecamatan",
        "ads",
        "spellings",
        "usual.kota AS usual_kota",
        "usual.kecamatan AS usual_kecamatan",
    )


def find_estate_amenities(
    staging_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find amenities containing an estate keyword, ignoring spaces and hyphens, and count their unflagged ads."""
    normalized_rules = replace(
        rules,
        estate_keywords=[
            re.sub("[ -]", "", keyword) for keyword in rules.estate_keywords
        ],
    )
    normalized_match_flag = housing_estate_flag(
        "translate(amenity, ' -', '')", normalized_rules
    )
    return (
        deduplicate_ads(staging_df, rules.latest_copy)
        .selectExpr(
            f"{housing_estate_flag('fasilitas', rules)} AS komplek", "fasilitas"
        )
        .selectExpr("komplek", f"explode({parse_amenities('fasilitas')}) AS amenity")
        .groupBy("amenity")
        .agg(
            F.expr("count(*) AS ads"), F.expr("count_if(komplek = 0) AS unflagged_ads")
        )
        .where(f"{normalized_match_flag} = 1")
        .selectExpr(
            "amenity",
            f"{housing_estate_flag('amenity', rules)} = 1 AS matches_keyword",
            "ads",
            "unflagged_ads",
        )
    )


def reconcile_batches(staging_df: DataFrame, run_log_df: DataFrame) -> DataFrame:
    """Report row and ad counts for each batch in staging or the run log, flagging those loaded out of crawl order."""
    ad_counts_df = staging_df.groupBy("batch_id", "id_iklan").agg(
        F.expr("count(*) AS copies")
    )
    count_exprs = {
        "row_count": "sum(copies)",
        "null_ids": "sum(IF(id_iklan IS NULL, copies, 0))",
        "ads": "count(id_iklan)",
    }
    first_seen_df = (
        staging_df.where("id_iklan IS NOT NULL")
        .groupBy("id_iklan")
        .agg(F.expr("min(batch_id) AS batch_id"))
    )
    log_df, size = checkpoint_and_measure(
        run_log_df.selectExpr("batch_id", "crawled_at", "true AS logged")
    )
    logged_batches_df = (
        OrderedGroups.of(log_df, ["logged"], ["batch_id"], size)
        .add(latest_crawl=running_max("crawled_at"))
        .rows
    )
    return (
        ad_counts_df.groupBy("batch_id")
        .agg(*alias_columns(count_exprs))
        .join(
            first_seen_df.groupBy("batch_id").agg(F.expr("count(*) AS new_ads")),
            "batch_id",
            "left",
        )
        .join(logged_batches_df, "batch_id", "full")
        .selectExpr(
            "batch_id",
            *alias_exprs(
                {name: f"coalesce({name}, 0)" for name in [*count_exprs, "new_ads"]}
            ),
            "logged IS TRUE AS logged",
            "date(crawled_at) AS crawl_date",
            "(crawled_at < latest_crawl) IS TRUE AS late",
        )
    )


def find_duplicate_batches(staging_df: DataFrame) -> DataFrame:
    """Map each batch to the lowest batch ID containing the same multiset of rows.

    A batch's fingerprint is the sum of its rows' SHA-256 digests in four 60-bit parts, which is independent of
    row order and avoids shuffling the rows. Only batches with the same row count as another batch are hashed.
    """
    batch_counts_df, size = checkpoint_and_measure(
        staging_df.groupBy("batch_id").agg(F.expr("count(*) AS row_count"))
    )
    candidates_df = batch_counts_df.selectExpr(
        "batch_id", "count(*) OVER (PARTITION BY row_count) AS alike"
    ).where("alike > 1")
    digest_sums = comma_separated(
        f"sum(cast(conv(substring(digest, {1 + 15 * i}, 15), 16, 10) AS decimal(28)))"
        for i in range(4)
    )
    fingerprints_df = (
        skew_join(staging_df, candidates_df, ["batch_id"], "left_semi", size)
        .selectExpr("batch_id", f"{digest(STAGING_COLUMNS)} AS digest")
        .groupBy("batch_id")
        .agg(F.expr(f"array({digest_sums}) AS fingerprint"))
    )
    original_batch_expr = "min(batch_id) OVER (PARTITION BY row_count, fingerprint)"
    return (
        batch_counts_df.join(fingerprints_df, "batch_id", "left")
        .selectExpr(
            "batch_id", "row_count", f"{original_batch_expr} AS original_batch_id"
        )
        .selectExpr("*", "original_batch_id != batch_id AS is_reload")
    )


def build_cleaning_funnel(
    staging_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows remaining and removed at each cleaning step from staging to the mart."""
    conditions = scope_conditions(rules)
    first_failure_cases = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN {i}"
        for i, condition in enumerate(conditions.values())
    )
    dedupe_func = "max_by" if rules.latest_copy else "min_by"
    ads_df = staging_df.groupBy("id_iklan").agg(
        F.expr("count(*) AS copies"),
        F.expr(
            f"{dedupe_func}(CASE {first_failure_cases} ELSE {len(conditions)} END, struct({comma_separated(LISTING_ORDER)})) AS passed"
        ),
    )
    distinct_houses_df = select_mart_columns(
        build_imputed_houses(staging_df, rules, *MART_INPUTS)
    ).distinct()
    step_count_exprs = {
        "staged": "coalesce(sum(copies), 0)",
        "first_copy": "count(copies)",
        **{name: f"count_if(passed > {i})" for i, name in enumerate(conditions)},
        "distinct": "count(kept)",
        "bounds": "count_if(kept)",
    }
    return (
        ads_df.unionByName(
            distinct_houses_df.selectExpr(f"{bounds_condition(rules)} IS TRUE AS kept"),
            allowMissingColumns=True,
        )
        .selectExpr(f"array({comma_separated(step_count_exprs.values())}) AS counts")
        .selectExpr(
            "counts",
            f"posexplode(array({comma_separated(map(literal, step_count_exprs))})) AS (index, step)",
        )
        .selectExpr(
            "index + 1 AS step_no",
            "step",
            "counts[index] AS remaining",
            "counts[greatest(index - 1, 0)] - counts[index] AS removed",
        )
    )


def find_bound_violations(
    staging_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per house and violated mart bound."""
    key_columns = ("row_seq", "id_iklan")
    checks = [
        (literal(column), column, literal(limit), condition)
        for column, limit, condition in bounds(rules)
    ]
    return (
        select_mart_columns(
            build_imputed_houses(staging_df, rules, *key_columns, *MART_INPUTS),
            *key_columns,
        )
        .selectExpr(
            *key_columns, stack_rows(["column_name", "found", "bound", "holds"], checks)
        )
        .where("holds IS NOT TRUE")
        .selectExpr("row_seq", "column_name", "id_iklan", "found", "bound")
    )


def find_merged_houses(
    staging_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find houses that deduplicate to the same mart row, each with the `row_seq` of the earliest house in its group."""
    key_columns = (*LISTING_ORDER, "id_iklan")
    houses_df = select_mart_columns(
        build_imputed_houses(staging_df, rules, *key_columns, *MART_INPUTS),
        *key_columns,
    ).where(bounds_condition(rules))
    houses_df, size = checkpoint_and_measure(houses_df)
    groups_df = houses_df.groupBy(*map(F.expr, MART_COLUMNS)).agg(
        F.expr(
            f"min(struct({comma_separated(LISTING_ORDER)})).row_seq AS kept_row_seq"
        ),
        F.expr("count(*) AS group_size"),
    )
    duplicates_df = skew_join(
        houses_df, groups_df.where("group_size > 1"), MART_COLUMNS, "inner", size
    )
    return duplicates_df.selectExpr("row_seq", "id_iklan", "kept_row_seq", "group_size")
