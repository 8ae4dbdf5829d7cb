"""Test the output of the load jobs, including after reruns and interrupted writes."""

import random
import tempfile
from pathlib import Path

import pytest

from griya.jobs import ingest
from griya.jobs.sql import load_statements
from griya.plans.csv_files import parse_crawl_records
from griya.plans.widening import widen
from griya.sources import publishing
from griya.sources.keyed import KeyedTable
from griya.sources.landing import land_files, read_landed_files
from griya.sources.tables import create_constant_table, read_table
from tests import tables
from tests.expected import assert_rows_close, assert_same_rows, connect
from tests.pages import parse_ad_from_tree

RAISE_ERROR_EXPR = "raise_error('stopped for the test')"


@pytest.mark.parametrize(
    "job",
    [
        ingest.load_wide_files,
    ],
)
def test_load_is_idempotent(spark, odd_dir, tmp_path, job):
    job(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        job(spark, odd_dir, str(tmp_path)),
        connect(odd_dir),
        load_statements()[job.__name__],
    )


def test_every_raw_record_is_widened_or_rejected(spark, odd_dir, tmp_path):
    widened_df = ingest.widen_listings(spark, odd_dir, str(tmp_path)).select("row_seq")
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_listings").select("row_seq")
    raw_df = read_table(spark, odd_dir, "raw_listings").select("row_seq")
    assert_rows_close(widened_df.union(rejected_df).collect(), raw_df.collect())


def test_extracted_pages_can_be_widened(spark, odd_dir, tmp_path):
    records = ingest.extract_listing_pages(spark, odd_dir, str(tmp_path)).collect()
    pages = {
        page["page_id"]: page
        for page in tables.make_edge_case_tables()["listing_pages"]
    }
    valid_page_ids = [
        n
        for n, page in pages.items()
        if page["status"] == 200 and "</main>" in (page["html"] or "")
    ]
    assert sorted(records) == [
        (n, n % 3, "Rp 1 Juta", None, None, [["Hook", "Y'a\\"]]) for n in valid_page_ids
    ]
    assert spark.read.parquet(f"{tmp_path}/skipped_pages").count() == len(pages) - len(
        valid_page_ids
    )
    widened_df = widen(read_table(spark, str(tmp_path), "raw_listings"))
    assert sorted(widened_df.select("row_seq", "hook").collect()) == [
        (n, "Y'a\\") for n in valid_page_ids
    ]


def test_sample_page_extraction_matches_dom_parser(spark, sample_dir):
    query = "SELECT DISTINCT page_id, batch_id, coalesce(html, '') FROM listing_pages WHERE status = 200"
    pages = connect(sample_dir).sql(query).fetchall()
    expected = [
        (page_id, batch_id, *ad)
        for page_id, batch_id, html in pages
        if (ad := parse_ad_from_tree(html))
    ]
    assert_rows_close(
        ingest.extract_listing_pages(spark, sample_dir).collect(), expected
    )


def test_land_files_deduplicates_and_preserves_content(spark, odd_dir, tmp_path):
    landing_dir = Path(
        land_files(
            read_table(spark, odd_dir, "crawl_files"), f"{tmp_path}/landing zone é"
        )[0]
    )
    landed_files = {
        str(path.relative_to(landing_dir)): path.read_bytes()
        for path in landing_dir.rglob("*")
        if path.is_file()
    }
    source_files = tables.make_edge_case_tables()["crawl_files"]
    path_template = "batch_id={batch_id}/{file_id}.csv"
    assert landed_files == {
        path_template.format(**file): (file["content"] or "").encode()
        for file in source_files
    }


def test_large_file_records_are_distributed_across_partitions(spark, tmp_path):
    prices = [f"Rp {n} Juta" for n in range(100_000)]
    source_file = {
        "file_id": 1,
        "batch_id": 1,
        "file_name": "all.csv",
        "content": "\n".join(["harga", *prices]),
    }
    records_df = ingest.read_crawl_files(
        spark, tables.write_tables(tmp_path, crawl_files=[source_file])
    )
    rows = sorted(
        records_df.selectExpr(
            "record_no", "harga", "spark_partition_id() AS task"
        ).collect()
    )
    assert [row[:2] for row in rows] == list(enumerate(prices, start=1))
    assert len({row.task for row in rows}) == spark.sparkContext.defaultParallelism


def test_invalid_landed_file_name_raises(spark, tmp_path):
    (tmp_path / "batch_id=1").mkdir()
    (tmp_path / "batch_id=1" / "today.csv").write_text("harga\n")
    with pytest.raises(Exception, match="today.csv"):
        parse_crawl_records(*read_landed_files(spark, str(tmp_path), [1]))


def test_discovered_column_names_preserve_special_characters(spark, tmp_path):
    keys = ["Hook", "Hook${x}", "${system:user.home}", "${spark.app.name}", "a.`b`"]
    record = {
        "row_seq": 1,
        "batch_id": 1,
        "spesifikasi": repr([(key, key) for key in keys]),
    }
    data_dir = tables.write_tables(tmp_path, raw_listings=[record])
    report_df = ingest.widen_discovered_keys(spark, data_dir, f"{tmp_path}/out")
    assert {row.column_name: row.filled for row in report_df.collect()} == {
        key.lower(): 1 for key in keys
    }
    output_row = (
        spark.read.parquet(f"{tmp_path}/out/discovered_listings").first().asDict()
    )
    assert output_row.items() > {key.lower(): key for key in keys}.items()
    with pytest.raises(ValueError, match="max_columns"):
        ingest.widen_discovered_keys(spark, data_dir, max_columns=4)


@pytest.mark.parametrize(
    ("job", "table"),
    [(ingest.load_wide_files, "wide_staging")],
)
def test_reloading_batch_overwrites_only_that_batch(spark, tmp_path, job, table):
    def load(*files: tuple[int, int, str]) -> list:
        source_files = [
            {
                "file_id": file_id,
                "batch_id": batch_id,
                "file_name": "a.csv",
                "content": f"harga\n{price}",
            }
            for file_id, batch_id, price in files
        ]
        data_dir = tables.write_tables(
            tmp_path / files[0][2], wide_files=source_files, staged_listings=[]
        )
        job(spark, data_dir, f"{tmp_path}/out")
        return sorted(
            spark.read.parquet(f"{tmp_path}/out/{table}")
            .select("batch_id", "harga")
            .collect()
        )

    assert load((1, 7, "bad"), (5, 8, "other")) == [(7, "bad"), (8, "other")]
    assert load((2, 7, "good")) == [(7, "good"), (8, "other")]
    assert load((2, 7, "mended")) == [(7, "mended"), (8, "other")]


def test_keyed_table_applies_upserts_and_deletes_across_full_snapshots(spark, tmp_path):
    def make_df(changes: dict):
        return create_constant_table(spark, changes.items(), "key string, value int")

    table = KeyedTable(spark, str(tmp_path), make_df({}).schema, ["key"], full_every=3)
    expected = {}
    change_batches = [
        {"a": 1, None: 1, "z": 0},
        {"b": 2, None: 2},
        {"a": 0, "b": 3},
        {"c": 4, None: 0},
        {"a": 5, "c": 0},
    ]
    for changes in change_batches:
        table.apply(make_df(changes), deleted="value = 0")
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_rows_close(table.read().collect(), list(expected.items()))

    # Simulate a write that is interrupted just before the _SUCCESS marker is created.
    uncommitted_writer = make_df({"a": 99}).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(f"{tmp_path}/version=5")
    assert dict(table.read().collect()) == expected
    table.apply(make_df({"d": 6}))
    assert dict(table.read().collect()) == expected | {"d": 6}


def test_swap_table_preserves_data_on_failure_and_allows_empty_overwrite(
    spark, tmp_path
):
    publishing.swap_table(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="stopped for the test"):
        publishing.swap_table(
            spark.range(9).selectExpr(f"IF(id < 8, id, {RAISE_ERROR_EXPR}) AS id"),
            str(tmp_path),
        )
    assert sorted(
        publishing.read_published(spark, str(tmp_path), "id bigint").collect()
    ) == [(0,), (1,), (2,)]
    publishing.swap_table(spark.range(0), str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 0
