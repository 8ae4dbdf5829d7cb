"""Helpers for building Spark SQL strings safely. All config and data values are escaped with `literal`."""

import json
import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(value: str | int | float | None) -> str:
    """Render a value as a SQL literal. Integers become bigint and floats become double."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape ${name}, because Spark applies variable substitution to SQL text before parsing it.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
            + "'"
        )
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return f"{int(value)}L"


def nested_literal(value: list | dict, data_type: str) -> str:
    """Render an array, map or struct that Spark constant-folds at planning time. Long map keys raise an error."""
    return f"from_json({literal(json.dumps(value))}, {literal(data_type)}, map('mode', 'FAILFAST'))"


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks.

    Spark still substitutes `${name}` in SQL text, so names that come from data must not be used there.
    """
    return "`" + name.replace("`", "``") + "`"


def comma_separated(expressions: Iterable[str]) -> str:
    """Join expressions with commas."""
    return ", ".join(expressions)


def alias_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Build a select list from a mapping of output column names to expressions."""
    return [
        f"{expression} AS {quote_identifier(name)}"
        for name, expression in expressions.items()
    ]


def alias_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Like `alias_exprs`, but return `Column` objects for APIs such as `agg`."""
    return [F.expr(expression) for expression in alias_exprs(expressions)]


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND. The result is true if there are no conditions."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def is_in(expression: str, values: Iterable[str | int]) -> str:
    """Build an IN predicate, which is false if `values` is empty."""
    in_list = comma_separated(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "false"


def stack_rows(columns: Iterable[str], rows: Iterable[Iterable[str]]) -> str:
    """Build a `stack` generator that expands each input row into one output row per entry in `rows`."""
    row_exprs = [comma_separated(row) for row in rows]
    return f"stack({len(row_exprs)}, {comma_separated(row_exprs)}) AS ({comma_separated(columns)})"


def alias_exprs_once(expressions: Mapping[str, str]) -> str:
    """Like `alias_exprs`, but evaluate expensive expressions only once.

    With a plain projection, predicate pushdown would copy the expression into every downstream filter that uses it.
    """
    return f"inline(array(struct({comma_separated(alias_exprs(expressions))})))"


def digest(columns: Iterable[str]) -> str:
    """Hash string columns to a SHA-256 hex digest that distinguishes null from empty and preserves column boundaries."""
    return f"sha2(to_json(array({comma_separated(columns)})), 256)"
