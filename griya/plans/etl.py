"""The daily ETL pipeline: load landed files into staging, then run the dashboard and monitoring branches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from griya.models.stored import StoredModel
from griya.plans.csv_files import widened_crawl_records
from griya.plans.file_loads import load_landed_files, get_staging_table
from griya.plans.imputation import build_imputed_houses
from griya.plans.marts import MART_INPUTS, build_feature_rows, build_sheet_rows
from griya.plans.monitoring import build_model_report
from griya.rules import DEFAULT_RULES, Rules
from griya.runtime import run_concurrently
from griya.schemas import LISTING_ORDER
from griya.sources.publishing import publish_snapshot
from griya.sources.tables import overwrite_table


def run_etl(
    landing_dir: str,
    batches: Sequence[int],
    warehouse: str,
    scoring_log: DataFrame,
    model: StoredModel,
    history: DataFrame | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load `batches` from `landing_dir`, rebuild every table under `warehouse`, and return the published mart.

    `history` seeds staging on the first run. A failure stops its downstream steps and is raised once the
    other steps have finished. Every step overwrites its own output, so a failed run can safely be rerun.
    """
    spark = scoring_log.sparkSession
    staging = get_staging_table(spark, warehouse)
    load_landed_files(
        staging,
        landing_dir,
        batches,
        widened_crawl_records,
        f"{warehouse}/rejected_crawl_records",
        history,
    )
    houses = build_imputed_houses(staging.read(), rules, *LISTING_ORDER, *MART_INPUTS)

    def publish_dashboard() -> DataFrame:
        sheet_rows = build_sheet_rows(houses, rules)
        overwrite_table(sheet_rows.drop("sheet_row"), f"{warehouse}/bi_mart")
        return publish_snapshot(
            sheet_rows, f"{warehouse}/mart_export", f"{warehouse}/published_mart"
        )

    def write_model_report() -> None:
        features = overwrite_table(
            build_feature_rows(houses, rules), f"{warehouse}/feature_table"
        )
        overwrite_table(
            build_model_report(features, scoring_log, model),
            f"{warehouse}/model_quality",
        )

    return run_concurrently(spark, publish_dashboard, write_model_report)[0]
