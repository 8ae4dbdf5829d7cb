"""The marts' cleaning steps as standalone jobs, for validating a rule or reusing its output."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from griya.functions.numbers import parse_price, extract_price_unit
from griya.functions.sql import alias_exprs
from griya.operators.dedupe import deduplicate_by_key
from griya.plans import houses
from griya.rules import DEFAULT_RULES, Rules
from griya.schemas import LISTING_ORDER
from griya.sources.tables import scan_staging


def dedupe_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ads by id, keeping the first staged row and a `copies` count. Null ids are treated as one ad."""
    return deduplicate_by_key(
        scan_staging(spark, data_dir), "id_iklan", LISTING_ORDER, copies="count(*)"
    )


def parse_listing_prices(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse prices into integer millions of rupiah, using both floating-point (as in the marts) and exact scaling."""
    price_exprs = {
        "unit": extract_price_unit("harga", rules),
        "price": parse_price("harga", replace(rules, exact_prices=False)),
        "price_exact": parse_price("harga", replace(rules, exact_prices=True)),
    }
    return scan_staging(spark, data_dir).selectExpr(
        "row_seq", *alias_exprs(price_exprs)
    )


def parse_listing_measures(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse areas, electrical power and room counts, returning null for unparseable values."""
    return scan_staging(spark, data_dir).selectExpr(
        "row_seq", *alias_exprs(houses.measure_columns(rules))
    )


def normalize_listing_labels(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Derive district, city, estate and parking flags, and normalized furnishing and condition labels."""
    return scan_staging(spark, data_dir).selectExpr(
        "row_seq", *alias_exprs(houses.label_columns(rules))
    )


def fill_room_defaults(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fill missing room counts with defaults and infer missing floor counts for rows that have a land area.

    `lantai_numeric` is the floor count when building and land area are compared numerically rather than as strings.
    """
    room_exprs = houses.room_columns(rules)
    room_exprs["lantai_numeric"] = houses.room_columns(
        replace(rules, numeric_floors=True)
    )["Lantai"]
    with_land_area = scan_staging(spark, data_dir).where(
        houses.scope_conditions(rules)["land_area"]
    )
    return with_land_area.selectExpr("row_seq", *alias_exprs(room_exprs))


def scoped_houses(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the base table for both marts: the city's freehold houses with typed columns and price per square metre."""
    return houses.select_houses_in_scope(
        scan_staging(spark, data_dir), rules
    ).selectExpr(
        "row_seq",
        "batch_id",
        "id_iklan",
        "kecamatan",
        "price",
        "luas_tanah",
        "luas_bangunan",
        "daya_listrik",
        "furnishing",
        "unit_price",
    )
