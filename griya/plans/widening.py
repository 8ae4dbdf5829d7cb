"""Pivot raw crawler records into wide format, with one column per attribute."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from griya.functions.labels import column_name
from griya.functions.specs import is_well_formed
from griya.functions.sql import (
    alias_exprs,
    alias_exprs_once,
    comma_separated,
    nested_literal,
    is_in,
)
from griya.operators.reshape import parse_specs, pivot_specs
from griya.schemas import ATTRIBUTE_COLUMNS, BASE_COLUMNS, RAW_COLUMNS, STAGING_COLUMNS

# Rejection reason for a record whose specification list is not well formed.
REJECTION_REASON_EXPR = """CASE WHEN spesifikasi = 'spesifikasi' THEN 'header'
                    WHEN coalesce(spesifikasi, '') = '' THEN 'missing'
                    ELSE 'malformed' END"""


def widen(
    raw_df: DataFrame, attributes: Sequence[str] = ATTRIBUTE_COLUMNS
) -> DataFrame:
    """Pivot each well-formed record into a row of ID columns, base columns and `attributes`, in that order.

    Repeated header rows have no valid specification list, so they are dropped like any other rejected record.
    """
    id_columns = [name for name in raw_df.columns if name not in RAW_COLUMNS]
    base_exprs = alias_exprs({name: f"nullif({name}, '')" for name in BASE_COLUMNS})
    return pivot_specs(
        parse_specs(
            raw_df.selectExpr(*id_columns, *base_exprs, "spesifikasi"), "spesifikasi"
        ),
        attributes,
    )


def get_rejected_records(raw_df: DataFrame) -> DataFrame:
    """Return the original records that `widen` drops, with an added `reason` column."""
    return raw_df.where(f"NOT {is_well_formed('spesifikasi')}").selectExpr(
        "*", f"{REJECTION_REASON_EXPR} AS reason"
    )


def get_repaired_records(raw_df: DataFrame) -> DataFrame:
    """Return the records that `widen` keeps despite an empty specification list or a null or duplicate key."""
    names_expr = f"transform(spec_keys, key -> {column_name('key')})"
    reason_expr = """CASE WHEN size(names) = 0 THEN 'empty_list'
                     WHEN size(array_compact(names)) < size(names) THEN 'null_key'
                     WHEN size(array_distinct(names)) < size(names) THEN 'repeated_key' END"""
    return (
        parse_specs(raw_df.selectExpr("*", "spesifikasi AS text"), "text")
        .selectExpr(
            "* EXCEPT (spec_keys, spec_values)", alias_exprs_once({"names": names_expr})
        )
        .selectExpr("* EXCEPT (names)", f"{reason_expr} AS reason")
        .where("reason IS NOT NULL")
    )


def discover_attributes(
    raw_df: DataFrame, max_columns: int | None = None
) -> dict[str, int]:
    """Map each attribute name, in code point order, to the ID of the first batch that contains it.

    The names define a schema, so they are collected to the driver. Raises `ValueError` if `max_columns` is
    set and the number of names exceeds it.
    """
    reserved_names = ["", *(name for name in raw_df.columns if name != "spesifikasi")]
    attributes_df = (
        parse_specs(raw_df, "spesifikasi")
        .selectExpr("batch_id", "explode_outer(spec_keys) AS key")
        .groupBy(F.expr(f"{column_name('key')} AS name"))
        .agg(F.min("batch_id"))
        .where(f"NOT {is_in('name', reserved_names)}")
    )
    attribute_rows = (
        attributes_df.collect()
        if max_columns is None
        else attributes_df.take(max_columns + 1)
    )
    if max_columns is not None and len(attribute_rows) > max_columns:
        raise ValueError(
            f"more than max_columns={max_columns} attribute names; use the long key/value form"
        )
    return dict(sorted(attribute_rows))


def describe_attributes(
    wide_df: DataFrame, first_batch_ids: dict[str, int]
) -> DataFrame:
    """Profile the attribute columns of `wide_df`, returning one row per attribute.

    `wide_df` must end with the columns returned by `discover_attributes`.
    """
    # Discovered names can contain any character, so read all columns and reference them by position.
    positional_names = [f"c{index}" for index in range(len(wide_df.columns))]
    attribute_offset = len(positional_names) - len(first_batch_ids)
    not_null_flags = (
        f"array({comma_separated(f'{name} IS NOT NULL' for name in positional_names)})"
    )
    name_expr = f"{nested_literal(list(first_batch_ids), 'array<string>')}[index]"
    # Unpivot before counting: one aggregate per column would make planning time quadratic in the column count.
    return (
        wide_df.toDF(*positional_names)
        .selectExpr(
            f"posexplode(slice({not_null_flags}, {attribute_offset + 1}, {len(first_batch_ids)})) AS (index, present)"
        )
        .groupBy("index")
        .agg(F.expr("count_if(present) AS filled"))
        .selectExpr(
            f"{name_expr} AS column_name",
            "index + 1 AS position",
            "filled",
            f"{nested_literal(list(first_batch_ids.values()), 'array<bigint>')}[index] AS first_batch_id",
            f"{is_in(name_expr, STAGING_COLUMNS)} AS known",
        )
    )
