"""Explicit schemas for every table that the jobs read or publish. Schema inference is never used."""

from collections.abc import Iterable

BASE_COLUMNS = ("harga", "alamat", "fasilitas")

# Attributes that can appear in an ad's specification list, in staging column order.
ATTRIBUTE_COLUMNS = (
    "carport",
    "dapur",
    "daya_listrik",
    "garasi",
    "hadap",
    "hook",
    "id_iklan",
    "jumlah_lantai",
    "kamar_mandi",
    "kamar_mandi_pembantu",
    "kamar_pembantu",
    "kamar_tidur",
    "kondisi_perabotan",
    "kondisi_properti",
    "konsep_dan_gaya_rumah",
    "lebar_jalan",
    "luas_bangunan",
    "luas_tanah",
    "material_bangunan",
    "material_lantai",
    "pemandangan",
    "ruang_makan",
    "ruang_tamu",
    "sertifikat",
    "sumber_air",
    "tahun_di_renovasi",
    "tahun_dibangun",
    "terjangkau_internet",
    "tipe_properti",
)

RAW_COLUMNS = (*BASE_COLUMNS, "spesifikasi")
STAGING_COLUMNS = (*BASE_COLUMNS, *ATTRIBUTE_COLUMNS)

# Rows can arrive late, so `row_seq` (the arrival sequence number) only orders records within a batch.
LISTING_ORDER = ("batch_id", "row_seq")


def string_schema(columns: Iterable[str]) -> str:
    """Return a DDL schema that declares all `columns` as strings."""
    return ", ".join(f"{name} string" for name in columns)


def field_names(schema: str) -> tuple[str, ...]:
    """Return the column names of a flat DDL schema, such as those below."""
    return tuple(field.split()[0] for field in schema.split(","))


RAW_RECORD_SCHEMA = string_schema(RAW_COLUMNS)
RAW_LISTINGS_SCHEMA = f"row_seq bigint, batch_id bigint, {RAW_RECORD_SCHEMA}"
STAGING_SCHEMA = f"row_seq bigint, batch_id bigint, {string_schema(STAGING_COLUMNS)}"
FILE_STAGING_SCHEMA = f"file_id bigint, record_no bigint, batch_id bigint, {string_schema(STAGING_COLUMNS)}"
DELIVERED_FILES_SCHEMA = (
    "file_id bigint, batch_id bigint, file_name string, content string"
)

MART_SCHEMA = (
    "price bigint, Kecamatan string, komplek bigint, Listrik bigint, Lantai bigint, KM bigint, KMP bigint, "
    "KP bigint, KT bigint, Kondisi string, kondisi_properti string, LB bigint, LT bigint, carport_garage bigint"
)
MART_COLUMNS = field_names(MART_SCHEMA)
# Dashboard labels that differ from the mart column name.
MART_LABELS = {"carport_garage": "carport/Garage"}
SNAPSHOT_SCHEMA = f"sheet_row bigint, {MART_SCHEMA}"

FEATURE_TABLE_SCHEMA = (
    "price bigint, Kecamatan string, kondisi_perabotan bigint, luas_bangunan bigint, luas_tanah bigint, "
    "daya_listrik double"
)
NUMERIC_FEATURES = ("kondisi_perabotan", "luas_bangunan", "luas_tanah", "daya_listrik")
MODEL_FEATURES = ("kecamatan", *NUMERIC_FEATURES)

# Input columns whose values are unique within their table.
UNIQUE_KEYS = ("row_seq", "score_id", "node_id")

# Timestamps are stored as UTC in `timestamp_ntz` columns, so results do not depend on the session time zone.
INPUT_TABLE_SCHEMAS = {
    "staged_listings": STAGING_SCHEMA,
    "raw_listings": RAW_LISTINGS_SCHEMA,
    "crawl_files": DELIVERED_FILES_SCHEMA,
    "wide_files": DELIVERED_FILES_SCHEMA,
    "listing_pages": "page_id bigint, batch_id bigint, url string, fetched_at timestamp_ntz, status int, html string",
    "crawl_batches": "batch_id bigint, crawled_at timestamp_ntz, landed_at timestamp_ntz, run_kind string",
    "scored_cohorts": (
        "score_id bigint, scored_at timestamp_ntz, cohort string, kecamatan string, kondisi_perabotan bigint, "
        "luas_bangunan bigint, luas_tanah bigint, daya_listrik double, price bigint, prediction double"
    ),
    "price_model_nodes": (
        "node_id bigint, tree_no bigint, slot bigint, feature string, threshold double, category string, "
        "missing_left boolean, leaf_value double"
    ),
}
