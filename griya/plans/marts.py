"""Build the dashboard mart, the feature table and the outputs derived from them."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from griya.functions.labels import binarize_furnishing, decode_furnishing
from griya.functions.sql import (
    alias_exprs,
    all_of,
    comma_separated,
    literal,
    alias_columns,
)
from griya.operators.ordered import with_row_number
from griya.plans.houses import price_band_condition
from griya.plans.imputation import build_imputed_houses
from griya.rules import DEFAULT_RULES, Rules
from griya.schemas import LISTING_ORDER, MART_COLUMNS

# House columns that the mart needs in addition to those `build_imputed_houses` always returns.
MART_INPUTS = (
    "komplek",
    "Lantai",
    "KM",
    "KMP",
    "KP",
    "KT",
    "kondisi_properti",
    "parking",
)

# Source expressions for renamed or derived mart columns. All other columns pass through unchanged.
_MART_EXPRESSIONS = {
    "Kecamatan": "kecamatan",
    "Listrik": "bigint(power)",
    "Kondisi": decode_furnishing("nearest_code"),
    "LB": "luas_bangunan",
    "LT": "luas_tanah",
    "carport_garage": "parking",
}


def bounds(rules: Rules = DEFAULT_RULES) -> Iterator[tuple[str, int, str]]:
    """Yield the name, upper limit and filter condition of each bounded mart column."""
    for comparison, limits in (("<", rules.below), ("<=", rules.at_most)):
        for column, limit in limits.items():
            yield column, limit, f"{column} {comparison} {literal(limit)}"


def bounds_condition(rules: Rules = DEFAULT_RULES) -> str:
    """Return the SQL condition that filters out outliers and rows with a null in any bounded column."""
    return all_of(condition for _, _, condition in bounds(rules))


def select_mart_columns(imputed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `extra_columns` and the mart columns, without filtering outliers or deduplicating."""
    return imputed_df.selectExpr(
        *extra_columns,
        *alias_exprs(
            {name: _MART_EXPRESSIONS.get(name, name) for name in MART_COLUMNS}
        ),
    )


def build_mart_rows(
    imputed_df: DataFrame, rules: Rules = DEFAULT_RULES, *extra_columns: str
) -> DataFrame:
    """Return the mart rows within bounds, deduplicated so that a house posted under several IDs counts once."""
    return (
        select_mart_columns(imputed_df, *extra_columns)
        .where(bounds_condition(rules))
        .distinct()
    )


def build_bi_mart(
    staging_df: DataFrame, rules: Rules = DEFAULT_RULES, *extra_columns: str
) -> DataFrame:
    """Build the dashboard mart from the full staging table, prepending any `extra_columns` such as `kota`."""
    return build_mart_rows(
        build_imputed_houses(staging_df, rules, *extra_columns, *MART_INPUTS),
        rules,
        *extra_columns,
    )


def build_sheet_rows(imputed_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the mart rows with a `sheet_row` number, ordered by each row's earliest source listing.

    Numbering starts at 2 because row 1 is the header.
    """
    deduplicated_df = (
        select_mart_columns(imputed_df, *LISTING_ORDER)
        .where(bounds_condition(rules))
        .groupBy(*map(F.expr, MART_COLUMNS))
        .agg(F.expr(f"min(struct({comma_separated(LISTING_ORDER)})) AS earliest"))
        .selectExpr("* EXCEPT (earliest)", "earliest.*")
    )
    return with_row_number(deduplicated_df, LISTING_ORDER, "sheet_row", start=2).drop(
        *LISTING_ORDER
    )


def _select_model_inputs(imputed_df: DataFrame, *extra_columns: str) -> DataFrame:
    furnishing_expr = f"{binarize_furnishing('mean_code')} AS kondisi_perabotan"
    return imputed_df.selectExpr(
        *extra_columns,
        "price",
        "kecamatan",
        furnishing_expr,
        "luas_bangunan",
        "luas_tanah",
        "power AS daya_listrik",
    )


def build_feature_rows(
    imputed_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the feature table from imputed houses.

    Deduplication runs before the furnishing code is binarized, so the output can still contain duplicates.
    """
    features_df = imputed_df.selectExpr(
        "price", "kecamatan", "mean_code", "luas_bangunan", "luas_tanah", "power"
    )
    return _select_model_inputs(
        features_df.where(price_band_condition(rules)).distinct()
    ).withColumnRenamed("kecamatan", "Kecamatan")


def build_feature_table(
    staging_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the feature table from the full staging table."""
    return build_feature_rows(build_imputed_houses(staging_df, rules), rules)


def house_features(
    staging_df: DataFrame, rules: Rules = DEFAULT_RULES, *extra_columns: str
) -> DataFrame:
    """Return `extra_columns`, price and model features for every house in the price band, without deduplicating."""
    return _select_model_inputs(
        build_imputed_houses(staging_df, rules, *extra_columns).where(
            price_band_condition(rules)
        ),
        *extra_columns,
    )


def compute_control_totals(mart_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Compute control totals per output table and district for reconciling a refresh."""
    combined_df = mart_df.selectExpr(
        "'bi_mart' AS output",
        "Kecamatan",
        "price",
        "LT",
        "LB",
        "Kondisi = 'Furnished' AS furnished",
    ).union(
        features_df.selectExpr(
            "'feature_table'",
            "Kecamatan",
            "price",
            "luas_tanah",
            "luas_bangunan",
            "kondisi_perabotan = 2",
        )
    )
    agg_exprs = {
        "row_count": "count(*)",
        "price_sum": "sum(price)",
        "land_sum": "coalesce(sum(LT), 0)",
        "building_sum": "coalesce(sum(LB), 0)",
        "furnished": "count_if(furnished)",
    }
    return combined_df.groupBy("output", "Kecamatan").agg(*alias_columns(agg_exprs))


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows that occur more (`added`) or less (`removed`) often in `new_df` than in `old_df`.

    Both directions are computed in a single shuffle.
    """
    return (
        old_df.selectExpr("*", "-1 AS side")
        .unionByName(new_df.selectExpr("*", "1 AS side"))
        .groupBy(*map(F.expr, old_df.columns))
        .agg(F.expr("sum(side) AS balance"))
        .where("balance != 0")
        .selectExpr(
            "IF(balance > 0, 'added', 'removed') AS change", "* EXCEPT (balance)"
        )
    )
