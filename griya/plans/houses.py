"""Convert staged text to typed house rows: deduplication by ad, scope filters and per-column cleaning rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from griya.functions import labels, numbers
from griya.functions.sql import alias_exprs, all_of, literal
from griya.operators.dedupe import top_n_per_key
from griya.rules import DEFAULT_RULES, Rules
from griya.runtime import TableSize, checkpoint_and_measure
from griya.schemas import LISTING_ORDER

# Maps the mart's room count columns to their source columns in staging.
ROOM_COLUMNS = {
    "KM": "kamar_mandi",
    "KMP": "kamar_mandi_pembantu",
    "KP": "kamar_pembantu",
    "KT": "kamar_tidur",
}


def scope_conditions(rules: Rules = DEFAULT_RULES) -> dict[str, str]:
    """Return the ordered filter conditions that a staged row must meet to count as a house on the market."""
    _, city = labels.split_address("alamat")
    return {
        "city": (
            f"{city} IS NOT NULL"
            if rules.city is None
            else f"{city} = {literal(rules.city)}"
        ),
        "house": f"tipe_properti = {literal(rules.property_type)}",
        "freehold": f"sertifikat = {literal(rules.certificate)}",
        "land_area": "luas_tanah IS NOT NULL",
    }


def price_band_condition(rules: Rules = DEFAULT_RULES) -> str:
    """Return the condition that `price` is strictly within the band used for modeling."""
    low, high = rules.price_band
    return f"price > {literal(low)} AND price < {literal(high)}"


def measure_columns(rules: Rules = DEFAULT_RULES) -> dict[str, str]:
    """Return expressions that parse the staging measure columns as numbers, without filling nulls."""
    return {
        "luas_tanah": numbers.parse_area("luas_tanah", rules),
        "luas_bangunan": numbers.parse_area("luas_bangunan", rules),
        "daya_listrik": numbers.parse_power("daya_listrik", rules),
        **{
            name: numbers.parse_integer(name)
            for name in ("jumlah_lantai", *ROOM_COLUMNS.values())
        },
    }


def label_columns(rules: Rules = DEFAULT_RULES) -> dict[str, str]:
    """Return expressions for the location, flag and categorical columns of a staged row."""
    district, city = labels.split_address("alamat")
    return {
        "kecamatan": district,
        "kota": city,
        "komplek": labels.housing_estate_flag("fasilitas", rules),
        "parking": labels.parking_flag("carport", "garasi"),
        "furnishing": labels.normalize_furnishing("kondisi_perabotan", rules),
        "kondisi_properti": labels.normalize_condition("kondisi_properti", rules),
    }


def room_columns(rules: Rules = DEFAULT_RULES) -> dict[str, str]:
    """Return expressions for the room and floor counts of a staged row, with missing values filled in."""
    room_exprs = {
        name: numbers.fill_default(source_column, rules.room_defaults.get(name))
        for name, source_column in ROOM_COLUMNS.items()
    }
    return {
        **room_exprs,
        "Lantai": numbers.infer_floors(
            "jumlah_lantai", "luas_bangunan", "luas_tanah", rules
        ),
    }


def house_columns(rules: Rules = DEFAULT_RULES) -> dict[str, str]:
    """Return expressions for every house column that can be derived from a single staged row."""
    return {
        "price": numbers.parse_price("harga", rules),
        "luas_tanah": numbers.parse_area("luas_tanah", rules),
        "luas_bangunan": numbers.fill_building_area(
            "luas_bangunan", "luas_tanah", rules
        ),
        "daya_listrik": numbers.parse_power("daya_listrik", rules),
        "fasilitas": "fasilitas",
        **label_columns(rules),
        **room_columns(rules),
    }


def deduplicate_ads(sightings: DataFrame, keep_latest: bool = False) -> DataFrame:
    """Keep each ad's earliest sighting, or its latest if `keep_latest` is set. All rows with a null ID count as one ad."""
    return top_n_per_key(
        sightings,
        ["id_iklan"],
        [f"{name} DESC" if keep_latest else name for name in LISTING_ORDER],
    )


def select_houses_in_scope(
    staging: DataFrame, rules: Rules = DEFAULT_RULES, **overrides: str
) -> DataFrame:
    """Return the deduplicated ads that pass the scope filters, with `house_columns`, `overrides` and `unit_price`.

    Deduplication runs before filtering, so out-of-scope rows must be shuffled too. To keep the shuffle small,
    they carry only their keys, and in-scope rows carry parsed values rather than text.
    """
    key_columns = ("row_seq", "batch_id", "id_iklan")
    typed_exprs = {
        name: f"IF(in_scope, {expr}, NULL)"
        for name, expr in (house_columns(rules) | overrides).items()
    }
    sightings = staging.selectExpr(
        "*", f"{all_of(scope_conditions(rules).values())} AS in_scope"
    )
    deduplicated = deduplicate_ads(
        sightings.selectExpr(*key_columns, "in_scope", *alias_exprs(typed_exprs)),
        rules.latest_copy,
    )
    unit_price = numbers.price_per_m2("price", "luas_tanah", "luas_bangunan")
    return deduplicated.where("in_scope").selectExpr(
        "* EXCEPT (in_scope)", f"{unit_price} AS unit_price"
    )


def checkpoint_houses(
    staging: DataFrame, rules: Rules, columns: Sequence[str]
) -> tuple[DataFrame, TableSize]:
    """Checkpoint and measure the given `columns` of `select_houses_in_scope`, for plans that read them more than once."""
    return checkpoint_and_measure(
        select_houses_in_scope(staging, rules).selectExpr(*dict.fromkeys(columns))
    )
