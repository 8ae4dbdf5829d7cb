"""Imputation by chained equations: each column is regressed on the others until the estimates converge.

An imputed value is always a linear function of the row's observed values, and rows with the same
missingness pattern share that function. One Spark pass therefore aggregates the cross products per pattern,
the regressions iterate on those sums, and a second pass applies the converged functions.
"""

import warnings
from collections.abc import Mapping
from typing import NamedTuple

import numpy
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from griya.functions.sql import alias_exprs, comma_separated, literal, nested_literal
from griya.models.least_squares import symmetric_from_upper

# Keeps a regression solvable when its predictors are constant or collinear.
_RIDGE_PENALTY = 1e-3

MAX_SWEEPS = 1000


class MissingPattern(NamedTuple):
    """Statistics for one missingness pattern: the observed-column mask and the cross-product matrix."""

    stated: numpy.ndarray
    moments: numpy.ndarray


def with_chained_estimates(
    df: DataFrame, variables: Mapping[str, str], max_sweeps: int = MAX_SWEEPS
) -> DataFrame:
    """Add a column for each name and SQL expression in `variables`, with nulls imputed.

    Imputed values are clipped to the observed range. A variable with no observed values stays null.
    Warns if the estimates have not converged after `max_sweeps` iterations over all variables.
    """
    num_vars = len(variables)
    value_cols = [f"_v{i}" for i in range(num_vars)]
    terms = [*(f"coalesce({column}, 0D)" for column in value_cols), "1D"]
    pattern_expr = " + ".join(
        f"IF({column} IS NULL, 0, {1 << i})" for i, column in enumerate(value_cols)
    )
    encoded_df = df.selectExpr(
        "*",
        *(
            f"double({expr}) AS {column}"
            for expr, column in zip(variables.values(), value_cols)
        ),
    )
    encoded_df = encoded_df.selectExpr("*", f"{pattern_expr} AS _pattern")

    agg_exprs = {
        "moments": comma_separated(
            f"sum({terms[i]} * {terms[j]})"
            for i, j in zip(*numpy.triu_indices(num_vars + 1))
        ),
        "lows": comma_separated(f"min({column})" for column in value_cols),
        "highs": comma_separated(f"max({column})" for column in value_cols),
    }
    # One row per missingness pattern, so at most 2**num_vars rows are collected.
    stats = encoded_df.groupBy("_pattern").agg(
        *(F.expr(f"array({exprs}) AS {name}") for name, exprs in agg_exprs.items())
    )
    stats = sorted(stats.collect())
    patterns = [
        MissingPattern(
            (row[0] >> numpy.arange(num_vars)) & 1 == 1,
            symmetric_from_upper(row.moments),
        )
        for row in stats
    ]
    transforms = dict(
        zip((row[0] for row in stats), fit_chained_equations(patterns, max_sweeps))
    )

    imputed_exprs = {}
    for i, name in enumerate(variables):
        observed_stats = [row for row in stats if row.lows[i] is not None]
        if not observed_stats:
            imputed_exprs[name] = value_cols[i]
            continue
        weights = [
            transforms[mask][i].tolist() if mask in transforms else None
            for mask in range(1 << num_vars)
        ]
        row_weights = f"{nested_literal(weights, 'array<array<double>>')}[_pattern]"
        estimate = f"aggregate(zip_with({row_weights}, array({comma_separated(terms)}), (w, x) -> w * x), 0D, (a, b) -> a + b)"
        low = min(row.lows[i] for row in observed_stats)
        high = max(row.highs[i] for row in observed_stats)
        imputed_exprs[name] = (
            f"coalesce({value_cols[i]}, least({literal(high)}, greatest({literal(low)}, {estimate})))"
        )
    return encoded_df.selectExpr(*df.columns, *alias_exprs(imputed_exprs))


def fit_chained_equations(
    patterns: list[MissingPattern],
    max_sweeps: int = MAX_SWEEPS,
    tolerance: float = 1e-7,
) -> list[numpy.ndarray]:
    """Fit one matrix per pattern that maps a row's observed values, plus a trailing 1, to its imputed values."""
    if not patterns:
        return []
    observed = numpy.array([pattern.stated for pattern in patterns])
    moments = numpy.array([pattern.moments for pattern in patterns])
    num_vars = observed.shape[1]
    transforms = numpy.tile(numpy.eye(num_vars + 1), (len(patterns), 1, 1))
    columns_to_impute = [
        i for i in range(num_vars) if observed[:, i].any() and not observed[:, i].all()
    ]
    for i in columns_to_impute:
        transforms[~observed[:, i], i, -1] = (
            moments[:, i, -1].sum() / moments[observed[:, i], -1, -1].sum()
        )

    for _ in range(max_sweeps):
        previous = transforms.copy()
        for i in columns_to_impute:
            is_observed = observed[:, i]
            gram = (
                transforms[is_observed]
                @ moments[is_observed]
                @ transforms[is_observed].transpose(0, 2, 1)
            ).sum(axis=0)
            predictors = numpy.arange(num_vars + 1) != i
            penalty = numpy.diag(
                [_RIDGE_PENALTY * gram[-1, -1]] * (num_vars - 1) + [0.0]
            )
            weights = numpy.linalg.solve(
                gram[numpy.ix_(predictors, predictors)] + penalty, gram[predictors, i]
            )
            transforms[~is_observed, i] = (
                weights @ transforms[~is_observed][:, predictors]
            )
        if numpy.abs(transforms - previous).max() < tolerance:
            break
    else:
        warnings.warn(
            f"the estimates have not settled after max_sweeps={max_sweeps}",
            RuntimeWarning,
            stacklevel=2,
        )
    return list(transforms)
