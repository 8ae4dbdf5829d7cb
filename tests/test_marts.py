"""Test the cleaning and imputation rules on known examples, and check invariants of the marts."""

from dataclasses import replace

import pytest
from griya.jobs.imputation import power_class_medians
from griya.plans import imputation
from griya.plans.history import compact_staging
from griya.plans.houses import select_houses_in_scope
from griya.plans.marts import build_bi_mart, build_feature_table
from griya.rules import Rules
from griya.sources.tables import read_table
from tests.expected import assert_rows_close, connect
from tests.sizes import plans_for_large_tables, session_settings
from tests.tables import make_house, make_staging_df, write_tables


def test_deduplication_runs_before_scope_filter(spark):
    rows = [
        make_house(1, id_iklan="a", batch_id=2),
        make_house(2, id_iklan="a", batch_id=1, sertifikat="HGB"),
        make_house(3, id_iklan=None),
        make_house(4, id_iklan=None),
        make_house(5, alamat="Aru,Tangerang"),
        make_house(6, alamat="Aru, Tangerang Selatan"),
        make_house(7, alamat="Aru, Tangerang, Banten"),
    ]
    for rules, expected in [(Rules(), {3, 7}), (Rules(latest_copy=True), {1, 4, 7})]:
        assert {
            row.row_seq
            for row in select_houses_in_scope(
                make_staging_df(spark, rows), rules
            ).collect()
        } == expected


@pytest.mark.parametrize("inline_classes", [imputation.INLINE_POWER_CLASSES, 0])
def test_power_imputation_uses_nearest_class_median_not_nearest_house(
    spark, monkeypatch, inline_classes
):
    monkeypatch.setattr(imputation, "INLINE_POWER_CLASSES", inline_classes)
    complete_pairs = [
        ("1300 Watt", 40),
        ("1300 Watt", 60),
        ("2200 Watt", 70),
        ("2200 Watt", 120),
        ("2200 Watt", 200),
    ]
    power_area_pairs = [
        *complete_pairs,
        ("900 Watt", "?"),
        (None, 72),
        ("Lainnya Watt", 85),
        (None, 86),
        (None, "?"),
    ]
    rows = [
        make_house(n, daya_listrik=power, luas_bangunan=f"{area} m²")
        for n, (power, area) in enumerate(power_area_pairs)
    ]
    imputed_df = imputation.build_imputed_houses(
        make_staging_df(spark, rows), Rules(), "row_seq"
    ).orderBy("row_seq")
    assert [row.power for row in imputed_df.collect()][5:] == [
        900,
        1300,
        1300,
        2200,
        None,
    ]


def test_furnishing_imputation_averages_available_donors(spark):
    # Keys: (furnished donor count, unfurnished donor count, recipient's unit price).
    # Values: (code of the nearest donor, mean code of up to three nearest donors).
    cases = {
        (3, 3, 9): (2, 2),
        (2, 3, 9): (2, 5 / 3),
        (1, 3, 9): (2, 4 / 3),
        (1, 1, 9): (2, 3 / 2),
        (3, 1, 3): (1, 5 / 3),
        (3, 3, 7): (1, 1),
        (1, 0, 3): (2, 2),
        (0, 0, 9): (None, None),
    }
    rows = []
    for n, (num_furnished, num_unfurnished, recipient_unit_price) in enumerate(cases):
        for label, unit_price in (
            [("Furnished", 10)] * num_furnished
            + [("Unfurnished", 4)] * num_unfurnished
            + [(None, recipient_unit_price)]
        ):
            asking_price = f"{100 * unit_price} Juta"
            rows.append(
                make_house(
                    len(rows),
                    alamat=f"{n}, Tangerang",
                    kondisi_perabotan=label,
                    harga=asking_price,
                )
            )
    imputed_df = (
        imputation.build_imputed_houses(make_staging_df(spark, rows), Rules())
        .where("furnishing IS NULL")
        .orderBy("kecamatan")
    )
    assert imputed_df.select("nearest_code", "mean_code").collect() == list(
        cases.values()
    )


def test_upper_bounds_are_exclusive_or_inclusive_as_configured(spark):
    limits = {
        "harga": ("{} Juta", 9999),
        "daya_listrik": ("{} Watt", 19_999),
        "kamar_mandi": ("{}", 9),
        "jumlah_lantai": ("{}", 4),
        "kamar_mandi_pembantu": ("{}", 2),
        "kamar_pembantu": ("{}", 2),
        "kamar_tidur": ("{}", 20),
        "luas_bangunan": ("{} m²", 1000),
        "luas_tanah": ("{} m²", 1000),
    }
    max_valid = {
        name: template.format(limit) for name, (template, limit) in limits.items()
    }
    out_of_bounds = [
        max_valid | {name: template.format(limit + 1)}
        for name, (template, limit) in limits.items()
    ]
    mart_df = build_bi_mart(
        make_staging_df(
            spark,
            [
                make_house(n, **values)
                for n, values in enumerate([max_valid, *out_of_bounds])
            ],
        )
    )
    assert mart_df.collect() == [
        (9999, "Aru", 0, 19_999, 4, 9, 2, 2, 20, "Furnished", "Bagus", 1000, 1000, 0)
    ]


def test_features_are_deduplicated_before_furnishing_is_binarized(spark):
    labels = ["Unfurnished", "Unfurnished", "Furnished", None]
    rows = [
        make_house(n, harga="Rp 151 Juta", kondisi_perabotan=label)
        for n, label in enumerate(labels)
    ]
    features_df = build_feature_table(
        make_staging_df(
            spark,
            [
                *rows,
                make_house(8, harga="Rp 150 Juta"),
                make_house(9, harga="Rp 10 Miliar"),
            ],
        )
    )
    assert sorted(features_df.select("price", "kondisi_perabotan").collect()) == [
        (151, 1),
        (151, 1),
        (151, 2),
    ]


def test_bi_mart_supports_custom_rules_for_another_market(spark):
    rules = Rules(
        city=" St. John's",
        property_type="House",
        certificate="Freehold",
        price_units={"k": 0, "m": 3},
        area_unit="sqm",
        poor_labels=["bare"],
        estate_keywords=["gated"],
        room_defaults={"KM": 2, "KT": 3},
        default_condition="Unknown",
        below={"price": 2000},
        at_most={},
    )
    overrides = {
        "alamat": "East, St. John's",
        "tipe_properti": "House",
        "sertifikat": "Freehold",
        "fasilitas": "Gated",
    }
    overrides |= {
        "luas_tanah": "5000 sqm",
        "luas_bangunan": None,
        "kondisi_perabotan": "Bare",
    }
    staging_df = make_staging_df(
        spark,
        [
            make_house(1, harga="$1.5m", **overrides),
            make_house(2, harga="$2m", **overrides),
            make_house(3),
        ],
    )
    expected = (
        1500,
        "East",
        1,
        2200,
        1,
        2,
        None,
        None,
        3,
        "Unfurnished",
        "Unknown",
        5000,
        5000,
        0,
    )
    assert build_bi_mart(staging_df, rules).collect() == [expected]


@pytest.mark.parametrize(
    ("correction", "wanted"),
    [
        ("latest_copy", (700, 1)),
        ("exact_prices", (2010, 2)),
        ("numeric_floors", (2009, 1)),
    ],
)
def test_each_correction_flag_applies_independently(spark, correction, wanted):
    first_record = make_house(
        1,
        id_iklan="a",
        harga="Rp 2,01 Miliar",
        luas_bangunan="84 m²",
        luas_tanah="100 m²",
    )
    staging_df = make_staging_df(
        spark, [first_record, make_house(2, id_iklan="a", harga="Rp 700 Juta")]
    )
    assert build_bi_mart(staging_df, replace(Rules(), **{correction: True})).select(
        "price", "Lantai"
    ).collect() == [wanted]


def test_later_duplicates_and_compaction_do_not_change_mart(spark, odd_dir):
    staging_df = read_table(spark, odd_dir, "staged_listings")
    duplicates_df = staging_df.withColumns(
        {"row_seq": staging_df.row_seq + 10_000, "batch_id": staging_df.batch_id + 100}
    )
    expected = build_bi_mart(staging_df).collect()
    assert_rows_close(
        build_bi_mart(duplicates_df.union(staging_df).repartition(7)).collect(),
        expected,
    )

    compacted_df = compact_staging(staging_df).drop("sightings")
    assert_rows_close(build_bi_mart(compacted_df).collect(), expected)
    assert (
        compact_staging(compacted_df).count()
        == compacted_df.count()
        < staging_df.count()
    )


@pytest.mark.parametrize("inline_classes", [500, 0])
def test_very_long_city_name_does_not_affect_other_cities(
    spark, monkeypatch, inline_classes
):
    monkeypatch.setattr(imputation, "INLINE_POWER_CLASSES", inline_classes)
    staging_df = make_staging_df(
        spark,
        [
            make_house(1),
            make_house(2, daya_listrik=None),
            make_house(3, alamat="Aru, " + "x" * 60_000),
        ],
    )
    tangerang_rows = (
        build_bi_mart(staging_df, Rules(city=None), "kota")
        .where("kota = ' Tangerang'")
        .drop("kota")
        .collect()
    )
    assert len(tangerang_rows) == 2
    assert_rows_close(tangerang_rows, build_bi_mart(staging_df).collect())


def test_power_class_medians_include_city_when_unfiltered(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        staged_listings=[
            make_house(1),
            make_house(2, alamat="Aru, Bogor", luas_bangunan="70"),
        ],
    )
    actual = sorted(power_class_medians(spark, data_dir, Rules(city=None)).collect())
    assert actual == [(" Bogor", 2200, 1, 70), (" Tangerang", 2200, 1, 50)]


def test_district_join_avoids_partition_skew_on_identical_houses(spark):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    staging_df = make_staging_df(
        spark, [make_house(n, harga="Rp 500 Juta") for n in range(20_000)]
    )
    with plans_for_large_tables(spark), session_settings(spark, settings):
        joined_df = imputation.build_imputed_houses(staging_df, Rules()).selectExpr(
            "spark_partition_id() AS task", "mean_code"
        )
        assert (
            max(
                row["count"]
                for row in joined_df.groupBy("task", "mean_code").count().collect()
            )
            < 5_000
        )
