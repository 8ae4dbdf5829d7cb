"""Parse CSV files into numbered records. The input has each file's `content`; its other columns identify the file.

Opening and splitting many small files is the expensive part of a load, so it is done once and checkpointed with
each record's rejection `reason`, if any. Both the valid and the rejected records are read from that checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from griya.functions.csv_text import (
    fields_to_struct,
    parse_csv_fields,
    csv_header,
    split_csv_records,
)
from griya.functions.labels import column_name
from griya.functions.specs import is_well_formed
from griya.functions.sql import comma_separated, literal
from griya.operators.reshape import select_columns_by_name, build_name_index
from griya.plans.widening import REJECTION_REASON_EXPR, widen
from griya.runtime import (
    UNKNOWN_SIZE,
    TableSize,
    checkpointed,
    repartition_across_cores,
)
from griya.schemas import RAW_COLUMNS, RAW_RECORD_SCHEMA, STAGING_COLUMNS

RECORD_KEY = ("file_id", "record_no")
REJECTED_RECORDS_SCHEMA = (
    "file_id bigint, record_no bigint, batch_id bigint, record string, reason string"
)

# Up to this size, parsing a file in one task is faster than shuffling its records.
QUICK_FILE_BYTES = 1 << 20

# Takes the files and their size, and returns (valid rows, rejected records).
RecordReader = Callable[[DataFrame, TableSize], tuple[DataFrame, DataFrame]]

_HEADER_LABELS = parse_csv_fields(csv_header("content"))
_TOO_MANY_FIELDS_CASE = "WHEN size(fields) > {} THEN 'too_many_fields'"


def _id_columns(files: DataFrame) -> list[str]:
    file_key, *other_columns = (name for name in files.columns if name != "content")
    return [file_key, "record_no", *other_columns]


def _split_into_records(files: DataFrame, size: TableSize) -> DataFrame:
    """Return each non-header `record` with its `fields`, repartitioning if one large file would cause a straggler."""
    exploded = files.selectExpr(
        "* EXCEPT (content)",
        f"posexplode({split_csv_records('content')}) AS (index, record)",
    )
    records = exploded.where("index > 0").selectExpr(
        "* EXCEPT (index)", "bigint(index) AS record_no"
    )
    bytes_per_core = size.bytes / files.sparkSession.sparkContext.defaultParallelism
    if size.largest_row_bytes > max(bytes_per_core, QUICK_FILE_BYTES):
        records = repartition_across_cores(records, *_id_columns(files)[:2])
    return records.selectExpr("*", f"{parse_csv_fields('record')} AS fields")


def _split_valid_and_rejected(
    validated: DataFrame, id_columns: list[str]
) -> tuple[DataFrame, DataFrame]:
    materialized = checkpointed(
        validated.selectExpr(
            "* EXCEPT (record)", "IF(reason IS NULL, NULL, record) AS record"
        )
    )
    rejected = materialized.where("reason IS NOT NULL").select(
        *id_columns, "record", "reason"
    )
    return materialized.where("reason IS NULL").drop("record", "reason"), rejected


def parse_crawl_records(
    files: DataFrame, size: TableSize = UNKNOWN_SIZE, check_specs: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Parse crawler records with the declared schema and return (valid, rejected).

    Records are rejected for having too many fields or, if `check_specs` is set, malformed specs.
    """
    malformed_case = (
        f"WHEN NOT {is_well_formed('spesifikasi')} THEN {REJECTION_REASON_EXPR}"
        if check_specs
        else ""
    )
    reason_expr = f"CASE {_TOO_MANY_FIELDS_CASE.format(len(RAW_COLUMNS))} {malformed_case} END AS reason"
    records = _split_into_records(files, size).selectExpr(
        "*", f"inline(array({fields_to_struct('fields', RAW_RECORD_SCHEMA)}))"
    )
    return _split_valid_and_rejected(
        records.selectExpr(*_id_columns(files), *RAW_COLUMNS, "record", reason_expr),
        _id_columns(files),
    )


def widened_crawl_records(
    files: DataFrame, size: TableSize = UNKNOWN_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Parse and widen crawler records, and return (staging rows, rejected records)."""
    records, rejected = parse_crawl_records(files, size, check_specs=True)
    return widen(records), rejected


def parse_wide_records(
    files: DataFrame, size: TableSize = UNKNOWN_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Parse already widened records by each file's header, and return (staging rows, records with too many fields)."""
    files_with_header = files.selectExpr(
        "*",
        f"{build_name_index(_HEADER_LABELS)} AS header",
        f"size({_HEADER_LABELS}) AS width",
    )
    passthrough_exprs = [
        *_id_columns(files),
        "record",
        f"CASE {_TOO_MANY_FIELDS_CASE.format('width')} END AS reason",
    ]
    validated = select_columns_by_name(
        _split_into_records(files_with_header, size),
        "header",
        "fields",
        STAGING_COLUMNS,
        passthrough_exprs,
    )
    return _split_valid_and_rejected(validated, _id_columns(files))


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Report how each distinct file's header differs from the staging schema."""
    expected_names = f"array({comma_separated(map(literal, STAGING_COLUMNS))})"
    actual_names = f"transform({_HEADER_LABELS}, label -> {column_name('label')})"
    headers = files.selectExpr(
        "file_id", "batch_id", f"coalesce({actual_names}, array()) AS names"
    )
    return headers.selectExpr(
        "file_id",
        "batch_id",
        f"array_join(array_except({expected_names}, names), ',') AS missing",
        f"array_join(filter(names, name -> NOT array_contains({expected_names}, name)), ',') AS unknown",
        f"size(filter(names, (name, index) -> name != get({expected_names}, index))) AS misplaced",
        f"names = {expected_names} AS conforms",
    ).distinct()
