"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from griya.jobs import audits, cleaning, imputation, market, monitoring
from griya.operators.ordered import OrderedGroups, collapse_runs
from griya.operators.skew import skew_join
from griya.plans.marts import build_bi_mart
from griya.plans.widening import widen
from griya.runtime import checkpointed, get_shared_folder
from griya.sources.tables import read_table
from tests.sizes import plans_for_large_tables
from tests.tables import make_house, write_tables


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_widen_avoids_shuffles_and_python_udfs(spark, sample_dir, plan_of):
    assert not re.search(
        "Exchange|Python|Generate",
        plan_of(widen(read_table(spark, sample_dir, "raw_listings"))),
    )


def test_deduplication_runs_before_shuffle_and_prunes_columns(
    spark, sample_dir, plan_of
):
    plan = plan_of(cleaning.scoped_houses(spark, sample_dir))
    assert re.search(r"row_number\(\), 1, Partial", plan)
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert (
        "harga" in read_schema
        and "fasilitas" not in read_schema
        and "kamar_tidur" not in read_schema
    )


def test_read_table_repartitions_only_when_files_underutilise_cores(
    spark, tmp_path, plan_of
):
    def is_repartitioned() -> bool:
        return "Exchange" in plan_of(
            read_table(spark, str(tmp_path), "staged_listings", spread=True)
        )

    write_tables(tmp_path, staged_listings=[make_house(n) for n in range(100)])
    (parquet_file,) = tmp_path.glob("*/*.parquet")
    # Force several input splits, only one of which contains the file's single row group.
    spark.conf.set(
        "spark.sql.files.maxPartitionBytes", parquet_file.stat().st_size // 4
    )
    try:
        assert is_repartitioned()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for n in range(100, 103):
        write_tables(tmp_path, staged_listings=[make_house(n)])
    assert not is_repartitioned()


def test_cohort_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    assert re.search(
        r"PushedFilters: .*In\(cohort",
        plan_of(monitoring.regression_quality(spark, sample_dir)),
    )


def test_mart_reads_staging_once(spark, sample_dir, plan_of):
    plan = plan_of(build_bi_mart(read_table(spark, sample_dir, "staged_listings")))
    assert not re.search(
        "Scan parquet|Python|Cartesian|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "job",
    [
        imputation.impute_area_nearest_donors,
        market.underpriced_houses,
        audits.repost_groups,
        monitoring.error_bias_table,
    ],
)
def test_jobs_avoid_cross_joins_and_single_partition_shuffles(
    spark, odd_dir, plan_of, job
):
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition", plan_of(job(spark, odd_dir))
    )


def test_broadcast_depends_on_byte_size_not_row_count(spark, plan_of):
    def get_join_plan(text_length: int) -> str:
        lookup_df = spark.range(2).selectExpr(
            "id", f"repeat(string(id), {text_length}) AS text"
        )
        return plan_of(skew_join(spark.range(10), lookup_df, ["id"]))

    with plans_for_large_tables(spark, small_table_bytes=1000):
        assert "BroadcastHashJoin" in get_join_plan(
            10
        ) and "Broadcast" not in get_join_plan(1000)


def test_collapse_runs_on_hot_key_uses_one_sort_and_no_hash_shuffle(spark, plan_of):
    df = spark.range(100).selectExpr(
        "id", "IF(id < 80, 0, id) AS ad", "id DIV 3 AS price"
    )
    with plans_for_large_tables(spark):
        plan = plan_of(collapse_runs(OrderedGroups.of(df, ["ad"], ["id"]), "price"))
    assert (
        len(re.findall(r"^\(\d+\) Sort$", plan, re.MULTILINE)) == 1
        and "hashpartitioning" not in plan
    )


def test_checkpoints_use_configured_checkpoint_dir(spark):
    checkpointed(spark.range(3))
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    assert get_shared_folder(spark) in spark.sparkContext.getCheckpointDir()
