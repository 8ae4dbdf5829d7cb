"""Test that streaming jobs match batch results regardless of micro-batch boundaries, restarts or replays."""

import os
import random

import pytest

from griya.jobs import streams
from griya.jobs.sql import load_statements
from griya.schemas import ATTRIBUTE_COLUMNS
from griya.sources.keyed import KeyedTable
from griya.sources.tables import stream_table
from griya.streaming import aggregates
from griya.streaming.runner import upsert_into_table
from tests.expected import assert_rows_close, assert_same_rows, connect
from tests.pages import parse_ad_from_tree
from tests.tables import make_house, make_edge_case_tables, write_tables

STREAMED_TABLES = {
    "stream_ingest_crawl_files": "crawl_files",
    "stream_refresh_mart": "raw_listings",
    "stream_first_seen_ads": "staged_listings",
    "stream_price_changes": "staged_listings",
    "stream_score_new_ads": "raw_listings",
    "stream_daily_quality": "scored_cohorts",
    "stream_crawl_health": "listing_pages",
}


def fail_after(write_fn):
    def write_then_fail(*args):
        write_fn(*args)
        raise RuntimeError("stopped for the test")

    return write_then_fail


def test_redelivered_pages_are_deduplicated(spark, data_dir, tmp_path):
    pages = connect(data_dir).table("listing_pages").to_arrow_table().to_pylist()
    for batch in (pages[::2], pages):
        input_dir = write_tables(tmp_path, listing_pages=batch)
        staged_df = streams.stream_ingest_listing_pages(
            spark, input_dir, f"{tmp_path}/out"
        )

    pages_by_id = {page["page_id"]: page for page in pages}
    expected = []
    for page in pages_by_id.values():
        if page["status"] == 200 and (ad := parse_ad_from_tree(page["html"] or "")):
            attributes = {
                key.lower().replace(" ", "_"): value
                for key, value in reversed(ad[3])
                if key
            }
            expected.append(
                (
                    page["page_id"],
                    page["batch_id"],
                    *ad[:3],
                    *map(attributes.get, ATTRIBUTE_COLUMNS),
                )
            )
    assert_rows_close(staged_df.collect(), expected)
    assert spark.read.parquet(f"{tmp_path}/out/ingested_pages_skipped").count() == len(
        pages_by_id
    ) - len(expected)


def test_price_change_is_retracted_when_ad_reverts_to_first_price(spark, tmp_path):
    def ingest_sighting(batch_id: int, price: int) -> list:
        sighting = make_house(
            batch_id, batch_id=batch_id, id_iklan="a", harga=f"{price} Juta"
        )
        write_tables(tmp_path, staged_listings=[sighting])
        return streams.stream_price_changes(
            spark, str(tmp_path), f"{tmp_path}/out"
        ).collect()

    assert ingest_sighting(2, 500) == []
    assert ingest_sighting(3, 450) == [("a", 500, 450, -50, 450, 3)]
    assert ingest_sighting(4, 500) == []
    assert ingest_sighting(1, 600) == [("a", 600, 500, -100, 450, 4)]


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path):
    data_dir = write_tables(tmp_path, staged_listings=[make_house(2, id_iklan="a")])
    streams.stream_first_seen_ads(spark, data_dir, f"{tmp_path}/out")
    processed_files = set(tmp_path.glob("staged_listings.parquet/*"))
    write_tables(tmp_path, staged_listings=[make_house(1, id_iklan="a")])
    (late_file,) = set(tmp_path.glob("staged_listings.parquet/*")) - processed_files
    os.utime(late_file, (1, 1))
    actual = streams.stream_first_seen_ads(spark, data_dir, f"{tmp_path}/out")
    assert actual.select("row_seq", "copies").collect() == [(1, 2)]


def test_upserts_match_batch_result_across_full_snapshot(spark, odd_dir, tmp_path):
    rows = make_edge_case_tables()["staged_listings"]
    num_batches = KeyedTable.full_every + 2
    for n in range(num_batches):
        write_tables(tmp_path, staged_listings=rows[n::num_batches])
    first_sightings_df = aggregates.aggregate_first_sightings(
        stream_table(spark, str(tmp_path), "staged_listings", bytes_per_trigger=1)
    )
    actual = upsert_into_table(
        first_sightings_df, ["id_iklan"], f"{tmp_path}/table", f"{tmp_path}/checkpoint"
    )
    assert len(list(tmp_path.glob("table/version=*"))) == num_batches
    assert_same_rows(
        actual, connect(odd_dir), load_statements()["stream_first_seen_ads"]
    )


def test_each_run_lands_and_checkpoints_only_new_files(spark, tmp_path):
    def ingest_files(*file_ids: int) -> list:
        files = [
            {
                "file_id": n,
                "batch_id": 1,
                "file_name": "a.csv",
                "content": f"header\n{n},,,[]",
            }
            for n in file_ids
        ]
        staged_df = streams.stream_ingest_crawl_files(
            spark, write_tables(tmp_path, crawl_files=files), f"{tmp_path}/out"
        )
        return sorted(row.file_id for row in staged_df.collect())

    assert ingest_files(5, 6) == [5, 6]
    assert ingest_files(6) == [5, 6]
    assert ingest_files(2, 5) == [2, 5, 6]
    assert [
        path.name for path in tmp_path.glob("out/crawl_landing/stream-1/*/*.csv")
    ] == ["2.csv"]
    source_log = (
        tmp_path / "out/checkpoints/ingested_listings/1/sources/0/0"
    ).read_text()
    assert source_log.count(".csv") == 1
