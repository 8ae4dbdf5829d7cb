"""Small input tables for the tests. All ads, pages and malformed text in this module are synthetic."""

import csv
import io
import random
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow
import pyarrow.parquet

from griya.schemas import (
    INPUT_TABLE_SCHEMAS,
    RAW_COLUMNS,
    STAGING_SCHEMA,
    STAGING_COLUMNS,
)
from griya.sources.tables import table_path

_ARROW_TYPES = {
    "bigint": "int64",
    "int": "int32",
    "boolean": "bool",
    "timestamp_ntz": "timestamp[us]",
}
NAN, INFINITY = float("nan"), float("inf")
FREEHOLD = "SHM - Sertifikat Hak Milik"

# Maps each column to (typical values, edge-case values).
_SAMPLE_VALUES = {
    "harga": (
        [f"Rp {n} Juta" for n in range(140, 990, 37)]
        + [f"Rp 2,{n:02} Miliar" for n in range(20)],
        [
            None,
            "",
            "Rp 1.250 Juta",
            "Rp 1.250,5 Juta",
            "rp 5 miliar",
            "Rp - Juta",
            "Rp 0 Juta",
            "Rp 150 Juta",
        ]
        + [
            "Rp 10 Miliar",
            "Rp 1,5 Triliun",
            "Rp\xa01,15\xa0Miliar",
            "Rp 99999999999999 Triliun",
            "Rp ٣ Juta",
            "12",
        ],
    ),
    "alamat": (
        ["Aru, Tangerang"] * 4 + ["Batu, Tangerang", "Céri, Tangerang"],
        [
            None,
            "",
            ",",
            ", Tangerang",
            "aru, Tangerang",
            " Aru , Tangerang",
            "Aru,Tangerang",
            "Aru, Tangerang, X",
        ]
        + [
            "Aru, Kota/Lain=1",
            "Tangerang",
            'A "B"\r\nC\\, Tangerang',
            "#Ma'ru, Tangerang",
            "Aru, ${env:HOME}",
        ],
    ),
    "fasilitas": (
        ["Gym,Taman", "Taman, AC,Kolam", "AC", "taman ,ONE GATE SYSTEM,ac"],
        [
            None,
            "",
            " , ,",
            "Play Ground,Taman,taman",
            'Saung "teduh"\nlantai atas',
            "KAFÉ,kafé",
            "x" * 40_000,
        ],
    ),
    "daya_listrik": (
        ["900 Watt", "1300 Watt", "2200 Watt", "2200 Watt", None],
        [
            "",
            "Lainnya Watt",
            "lainnya Watt",
            "2200 VA",
            "10.600 Watt",
            "20000 Watt",
            "NaN",
            "1e3 Watt",
            " +450\tWatt",
        ],
    ),
    "luas_tanah": (
        [f"{n} m²" for n in range(60, 125, 5)],
        [
            None,
            "",
            "0 m²",
            "-60 m²",
            "72,5 m²",
            "90 m2",
            " 84 ",
            "1000 m²",
            "1001 m²",
            "9" * 15,
            "9" * 19,
        ],
    ),
    "luas_bangunan": (
        [f"{n} m²" for n in range(40, 130, 4)] + [None] * 4,
        ["", "0 m²", "60m²m²", "1.200 m²", "1001 m²", "Bata"],
    ),
    "kondisi_perabotan": (
        ["Unfurnished", "Semi Furnished", "FURNISHED", None],
        ["", "baru ", "Butuh Renovasi", "x"],
    ),
    "kondisi_properti": (
        ["Bagus", "Baru"],
        [None, "", "unfurnished", "BUTUH RENOVASI"],
    ),
    "tipe_properti": (["Rumah"], ["Rumah", None, "rumah", "Ruko"]),
    "sertifikat": ([FREEHOLD], [FREEHOLD, None, "HGB"]),
    "carport": ([None, "1"], ["", "0"]),
    "garasi": ([None], ["", "2"]),
    **dict.fromkeys(
        [
            "jumlah_lantai",
            "kamar_mandi",
            "kamar_mandi_pembantu",
            "kamar_pembantu",
            "kamar_tidur",
        ],
        (
            ["1", "2", None],
            ["", " 2\n", "+1", "-1", "0", "02", "3+1", "2.5", "4", "10", "21"],
        ),
    ),
}

EDGE_CASE_SPEC_LISTS = [
    None,
    "",
    "spesifikasi",
    "memuat",
    "[",
    "[]",
    " [ ] ",
    "[[]]",
    "[(), []]",
    "[,]",
    "[('Hook')]",
    "[('Hook',)]",
    "['Hook', 'Ya']",
    "[('Hook', 'Ya']]",
    "[('Hook', 1)]",
    "[('Hook', 'Ya')] x",
    "[('Hook', 'Ya') ('Dapur', '1')]",
    "[(('Hook', 'Ya'),)]",
    "(('Hook', 'Ya'),)",
    "[('Hook', 'Y\na')]",
    "[('Hook', 'Ya'), ]",
    "[\n ( 'Hook' ,\t'Ya' , ) ,\n [\"Dapur\",None,'x',], ]\n",
    "[(None, 'Ya'), ('', ''), ('None', 'None')]",
    "[('Hook', None), ('HOOK', 'Ya'), ('Hook ', 'Tidak')]",
    "[('Hook', ''), ('hook', 'Ya'), ('Harga', '1'), ('row seq', '2')]",
    "[('a,hook', '1'), ('x.`y`', '2'), ('Hadap', '), (None, ['), ('Dapur', ', ')]",
    r"""[('Hadap', 'a\'b"c\\n\n\t\r\xa0\u200b\ufeff\U0001f3e0🏠'), ("Dapur", "', '"), ('\x48ook', 'Ya')]""",
]


def make_house(row_seq: int, **overrides) -> dict:
    """Return a staging row for a house that passes all filters and bounds, with `overrides` applied."""
    return {
        "row_seq": row_seq,
        "batch_id": 1,
        "id_iklan": f"ad{row_seq}",
        "harga": f"Rp {500 + row_seq} Juta",
        "alamat": "Aru, Tangerang",
        "daya_listrik": "2200 Watt",
        "kondisi_perabotan": "Furnished",
        "luas_bangunan": "50 m²",
        "luas_tanah": "50 m²",
        "sertifikat": FREEHOLD,
        "tipe_properti": "Rumah",
    } | overrides


def make_staging_df(spark, houses: list[dict]):
    """Create a DataFrame with the staging schema from `houses`."""
    return spark.createDataFrame(_to_arrow_table(houses, STAGING_SCHEMA))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each of the named input tables in `data_dir`."""
    for name, rows in tables.items():
        table_dir = Path(table_path(str(data_dir), name))
        table_dir.mkdir(parents=True, exist_ok=True)
        pyarrow.parquet.write_table(
            _to_arrow_table(rows, INPUT_TABLE_SCHEMAS[name]),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)


def _to_arrow_table(rows: list[dict], schema: str) -> pyarrow.Table:
    fields = [
        (name, _ARROW_TYPES.get(data_type, data_type))
        for name, data_type in map(str.split, schema.split(","))
    ]
    return pyarrow.Table.from_pylist(rows, pyarrow.schema(fields))


def make_edge_case_tables(seed: int = 5) -> dict[str, list[dict]]:
    """Generate rows for every input table, including nulls, ties, duplicates, skewed keys and malformed text."""
    rng = random.Random(seed)
    return {
        "staged_listings": _make_staged_listings(rng),
        "raw_listings": _make_raw_listings(rng),
        "crawl_files": _make_crawl_files(rng),
        "wide_files": _make_wide_files(rng),
        "listing_pages": _make_listing_pages(rng),
        "crawl_batches": [
            {
                "batch_id": n,
                "run_kind": "manual",
                "crawled_at": None if n == 4 else _random_timestamp(rng),
            }
            for n in range(2, 15)
        ],
        "scored_cohorts": _make_scored_cohorts(rng),
        "price_model_nodes": _make_price_model_nodes(rng),
    }


def _random_ad(rng: random.Random) -> dict:
    ad = {
        name: rng.choice(edge_cases if rng.random() < 0.15 else typical)
        for name, (typical, edge_cases) in _SAMPLE_VALUES.items()
    }
    ids = rng.choices(
        [["hot"], [None, "", " ad1", "AD1"], [f"ad{n}" for n in range(500)]],
        [30, 4, 66],
    )[0]
    return ad | {"id_iklan": rng.choice(ids)}


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2024, 12, 20) + timedelta(hours=rng.randrange(50 * 24), minutes=59)


def _make_staged_listings(rng: random.Random) -> list[dict]:
    rows = [_random_ad(rng) | {"batch_id": rng.randrange(-1, 11)} for _ in range(800)]
    rows += [
        rng.choice(rows[:40]) | {"id_iklan": f"repost{rng.randrange(80)}"}
        for _ in range(120)
    ]
    batch_3_rows = [row for row in rows if row["batch_id"] == 3]
    rows += [row | {"batch_id": 11} for row in batch_3_rows]
    rows += [
        row | {"batch_id": 12}
        for row in [batch_3_rows[0] | {"hook": ""}, *batch_3_rows[1:]]
    ]
    rng.shuffle(rows)
    return [row | {"row_seq": 3 * n - 100} for n, row in enumerate(rows)]


def _make_raw_records(rng: random.Random, count: int) -> list[dict]:
    records = []
    for ad in (_random_ad(rng) for _ in range(count)):
        base_fields = {name: ad.pop(name) for name in RAW_COLUMNS[:3]}
        pair_type = rng.choice([tuple, list])
        pairs = [
            pair_type([name.replace("_", " ").title(), text])
            for name, text in ad.items()
            if text is not None
        ]
        records.append(base_fields | {"spesifikasi": repr(pairs)})
    return records + [
        records[0] | {"spesifikasi": text} for text in EDGE_CASE_SPEC_LISTS
    ]


def _make_raw_listings(rng: random.Random) -> list[dict]:
    rows = [
        record | {"batch_id": rng.choice([2, 10, 20])}
        for record in _make_raw_records(rng, 150)
    ]
    rows.append({"batch_id": 5, "spesifikasi": "a batch without any good row"})
    return [row | {"row_seq": n} for n, row in enumerate(rows)]


def _make_csv(rng: random.Random, records: list[list]) -> str:
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(record)
        lines.append(
            buffer.getvalue().removesuffix("\r\n")
            + rng.choice(["\n", "\r\n", "\n\r\n"])
        )
    return rng.choice(["", "\n"]) + "".join(lines).rstrip(rng.choice(["", "\r\n"]))


def _make_deliveries(contents: list[str | None], batch_ids: list[int]) -> list[dict]:
    files = [
        {
            "file_id": n - 2,
            "batch_id": batch_id,
            "file_name": "../same name.csv",
            "content": content,
        }
        for n, (content, batch_id) in enumerate(zip(contents, batch_ids, strict=True))
    ]
    return files + files[::2]


def _make_crawl_files(rng: random.Random) -> list[dict]:
    records = [
        [record[name] for name in RAW_COLUMNS] for record in _make_raw_records(rng, 120)
    ]
    records += [
        list(RAW_COLUMNS),
        [""],
        [" "],
        ["#a", "b\\"],
        ["", "", "", "[]", ""],
        ["a\rb", '"', "\r\n", "[]"],
    ]
    rng.shuffle(records)
    contents = [_make_csv(rng, [RAW_COLUMNS, *records[n::5]]) for n in range(5)]
    return _make_deliveries(
        [*contents, ",".join(RAW_COLUMNS), "", None], [2, 30, 2, 30, 31, 31, 6, 7]
    )


def _make_wide_files(rng: random.Random) -> list[dict]:
    reordered_header = [name.title() for name in reversed(STAGING_COLUMNS)]
    malformed_header = ["Luas Tanah", "", "a,harga", "luas_tanah", " harga"]
    contents = []
    for header in [
        STAGING_COLUMNS,
        reordered_header,
        malformed_header,
        [*STAGING_COLUMNS, "Extra"],
    ]:
        records = [
            [_random_ad(rng).get(name.lower(), name) for name in header]
            for _ in range(8)
        ]
        contents.append(
            _make_csv(rng, [header, *records, records[0][:2], [*records[0], ""]])
        )
    return _make_deliveries(
        [*contents, "harga\n", '""\nx', "\n\n", None], [1, 1, 2, 2, 2, 3, 3, 4]
    )


def _make_listing_pages(rng: random.Random) -> list[dict]:
    documents = [
        "<main><p class=harga>Rp 1 Juta</p><dt>Hook</dt><dd>Y'a\\</dd></main>",
        "<main>cut off",
        "",
        None,
    ]
    pages = [
        {
            "page_id": n,
            "batch_id": n % 3,
            "url": f"https://example.invalid/{rng.randrange(30)}",
            "fetched_at": rng.choice(
                [None, datetime(2025, 1, 1, 23, 59), _random_timestamp(rng)]
            ),
            "status": rng.choice([200, 200, 200, 429, 404, None]),
            "html": rng.choice(documents),
        }
        for n in range(60)
    ]
    return pages + pages[:20]


def _make_scored_cohorts(rng: random.Random) -> list[dict]:
    def sample_value(typical, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.1 else typical

    return [
        {
            "score_id": n - 20,
            "scored_at": sample_value(_random_timestamp(rng), None),
            "cohort": (
                cohort := sample_value(rng.choice(["ref", "curr"]), None, "REF")
            ),
            "kecamatan": sample_value(
                rng.choice(["Aru", "Aru", "Batu"]), None, "", f"only {cohort}"
            ),
            "kondisi_perabotan": sample_value(rng.choice([1, 2]), None, 7),
            "luas_bangunan": sample_value(rng.randrange(40, 130), None, 0, -300),
            "luas_tanah": sample_value(rng.randrange(60, 125), None, 0, 10**12),
            "daya_listrik": sample_value(
                rng.choice([900.0, 2200.0]), None, NAN, INFINITY, -0.0
            ),
            "price": (
                price := sample_value(rng.randrange(200, 1200, 50), None, 0, -100, 9900)
            ),
            "prediction": sample_value(
                (price or 0) + rng.randrange(-20, 20) * 7.5, None, NAN, -INFINITY
            ),
        }
        for n in range(400)
    ]


def _make_price_model_nodes(rng: random.Random) -> list[dict]:
    splits = [
        ("luas_tanah", 90.0),
        ("luas_bangunan", 80.0),
        ("daya_listrik", 2200.0),
        ("kondisi_perabotan", 1.5),
    ]
    splits += [("kecamatan", None)] * 2 + [
        ("price", 500.0),
        ("luas_tanah", None),
        ("luas_tanah", NAN),
        (None, 1.0),
    ]
    nodes = []
    for tree_no, slot in (
        (tree_no, slot)
        for tree_no in range(12)
        for slot in range(16)
        if rng.random() < 0.95
    ):
        feature, threshold = rng.choice(splits) if slot < 8 else (None, None)
        node = {
            "node_id": len(nodes),
            "tree_no": tree_no,
            "slot": slot,
            "feature": feature,
            "threshold": threshold,
        }
        node["category"] = rng.choice(["Aru", "#Ma'ru", "", None])
        node["missing_left"] = rng.choice([True, False, None])
        node["leaf_value"] = None if rng.random() < 0.1 else rng.uniform(-50, 350)
        nodes.append(node)
    return nodes
