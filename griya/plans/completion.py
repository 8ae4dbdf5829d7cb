"""Multivariate imputation of a house's missing values, in contrast to the marts' single-column imputers."""

from pyspark.sql import DataFrame

from griya.functions.labels import decode_furnishing, encode_furnishing
from griya.functions.sql import alias_exprs, comma_separated
from griya.models.chained import MAX_SWEEPS, with_chained_estimates
from griya.operators.donors import impute_from_nearest_donors
from griya.plans.houses import (
    ROOM_COLUMNS,
    select_houses_in_scope,
    price_band_condition,
    measure_columns,
)
from griya.rules import DEFAULT_RULES, Rules
from griya.runtime import checkpointed

# Measure columns, keyed by the mart column whose bounds apply to them.
_MEASURE_COLUMNS = {
    "LT": "luas_tanah",
    "LB": "luas_bangunan",
    "Listrik": "daya_listrik",
    "Lantai": "jumlah_lantai",
}
_MEASURE_COLUMNS |= ROOM_COLUMNS


def impute_with_chained_equations(
    staging: DataFrame, rules: Rules = DEFAULT_RULES, max_sweeps: int = MAX_SWEEPS
) -> DataFrame:
    """Return the in-scope houses with missing measures and furnishing imputed by chained regressions.

    Price and land area are used as predictors but are not imputed. Power is sold in fixed ratings, so its estimate
    is rounded to the nearest in-bounds rating observed in any house, however rare.
    """
    measures = measure_columns(rules)
    passthrough_columns = ("row_seq", "kecamatan", "price", "luas_tanah")
    target_columns = [name for name in measures if name not in passthrough_columns]
    houses = checkpointed(
        select_houses_in_scope(staging, rules, **measures).selectExpr(
            *passthrough_columns, *target_columns, "furnishing"
        )
    )

    variables = _regression_variables(rules)
    power_ratings = houses.selectExpr(
        "daya_listrik", f"{variables['log_daya_listrik']} AS log_power"
    ).distinct()
    estimated = with_chained_estimates(houses, variables, max_sweeps)
    estimated = checkpointed(
        estimated.selectExpr(
            "*", "IF(daya_listrik IS NULL, log_daya_listrik, NULL) AS log_power"
        )
    )
    estimated = impute_from_nearest_donors(
        estimated,
        power_ratings,
        target="daya_listrik",
        feature="log_power",
        tie_break="daya_listrik",
    )
    estimates = {name: f"bigint(rint(exp(log_{name}) - 1))" for name in target_columns}
    estimates |= {
        "daya_listrik": "estimate",
        "furnishing": decode_furnishing("rint(code)"),
    }

    imputed_exprs = {
        name: f"coalesce({name}, {estimate})" for name, estimate in estimates.items()
    }
    imputed_names = comma_separated(
        f"IF({name} IS NULL AND {value} IS NOT NULL, '{name}', NULL)"
        for name, value in estimates.items()
    )
    return estimated.selectExpr(
        *passthrough_columns,
        *alias_exprs(imputed_exprs),
        f"concat_ws(',', {imputed_names}) AS imputed",
    )


def _regression_variables(rules: Rules) -> dict[str, str]:
    """Return the regression input expressions. Out-of-bounds values are mostly rents and typos, so they become null."""
    upper_bounds = {**rules.below, **rules.at_most}
    variables = {
        "log_price": f"IF({price_band_condition(rules)}, ln(price), NULL)",
        "code": encode_furnishing("furnishing"),
    }
    for mart_column, name in _MEASURE_COLUMNS.items():
        lower_bound = 0 if mart_column in ROOM_COLUMNS else 1
        variables[f"log_{name}"] = (
            f"IF({name} BETWEEN {lower_bound} AND {upper_bounds.get(mart_column, name)}, ln(1 + {name}), NULL)"
        )
    return variables
