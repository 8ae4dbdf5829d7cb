"""Reshape name and value arrays into columns within each row, avoiding an explode, pivot or shuffle."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from griya.functions.labels import column_name
from griya.functions.specs import is_canonical, is_well_formed, extract_spec_items
from griya.functions.sql import alias_exprs, literal


def build_name_index(labels: str) -> str:
    """Return SQL that converts a label array to a comma-separated string of column names, which is much faster to search.

    Column names never contain spaces, so commas within a name are escaped as spaces.
    """
    return f"array_join(transform({labels}, label -> replace({column_name('label')}, ',', ' ')), ',', '')"


def select_columns_by_name(
    df: DataFrame,
    name_index: str,
    values: str,
    columns: Sequence[str],
    passthrough_columns: Iterable[str],
) -> DataFrame:
    """Select `passthrough_columns`, then each of `columns` from the `values` array at its first position in `name_index`.

    `name_index` comes from `build_name_index`. Missing names, missing values and empty strings yield null.
    """
    normalized_values = f"IF(array_contains({values}, ''), transform({values}, value -> IF(value = '', NULL, value)), {values})"
    lookup_exprs = [
        f"get(_values, find_in_set({literal(name.replace(',', ' '))}, _index) - 1)"
        for name in columns
    ]
    indexed_df = df.selectExpr(
        *passthrough_columns,
        f"{name_index} AS _index",
        f"{normalized_values} AS _values",
    )
    # Scraped names can contain any character, so assign them by position instead of using them as SQL identifiers.
    return indexed_df.selectExpr("* EXCEPT (_index, _values)", *lookup_exprs).toDF(
        *indexed_df.columns[:-2], *columns
    )


def parse_specs(df: DataFrame, column: str) -> DataFrame:
    """Replace a specification list column with the arrays `spec_keys` and `spec_values`, dropping malformed rows."""
    spec_exprs = {
        "spec_keys": extract_spec_items(column, "_plain", 1),
        "spec_values": extract_spec_items(column, "_plain", 2),
    }
    valid_df = df.where(is_well_formed(column)).selectExpr(
        "*", f"{is_canonical(column)} AS _plain"
    )
    return valid_df.selectExpr(f"* EXCEPT ({column}, _plain)", *alias_exprs(spec_exprs))


def explode_specs(parsed_df: DataFrame) -> DataFrame:
    """Explode `parse_specs` output into rows of 1-based `pos`, `key` and `value`. Rows with no pairs get `pos` 0."""
    return parsed_df.selectExpr(
        "* EXCEPT (spec_keys, spec_values)",
        "posexplode_outer(arrays_zip(spec_keys, spec_values)) AS (_index, _pair)",
    ).selectExpr(
        "* EXCEPT (_index, _pair)",
        "coalesce(_index + 1, 0) AS pos",
        "_pair.spec_keys AS key",
        "_pair.spec_values AS value",
    )


def pivot_specs(parsed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot the key-value pairs from `parse_specs` into `columns`, using the first occurrence of a duplicate key."""
    passthrough_columns = ["* EXCEPT (spec_keys, spec_values)"]
    return select_columns_by_name(
        parsed_df,
        build_name_index("spec_keys"),
        "spec_values",
        columns,
        passthrough_columns,
    )
