"""Linear price models. Spark aggregates the normal equations, and the driver solves the resulting small systems."""

import math

import numpy
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from griya.functions.sql import comma_separated
from griya.schemas import LISTING_ORDER
from griya.sources.tables import create_constant_table

HEDONIC_TERMS = {
    "ln_building": "ln(LB)",
    "ln_land": "ln(LT)",
    "bedrooms": "KT",
    "bathrooms": "KM",
    "floors": "Lantai",
    "estate": "komplek",
    "parking": "carport_garage",
    "furnished": "IF(Kondisi = 'Furnished', 1, 0)",
}

# Covers all week pairs in about twenty years. Exceeding it indicates invalid dates in the run log.
MAX_WEEK_PAIRS = 500_000


def fit_hedonic_regression(mart: DataFrame, min_price: int = 150) -> DataFrame:
    """Regress log price on `HEDONIC_TERMS` with district fixed effects.

    Demeaning the cross products within each district eliminates the fixed effects, so the system
    has one equation per term regardless of the number of districts.
    """
    exprs = [*HEDONIC_TERMS.values(), "ln(price)"]
    index_pairs = list(zip(*numpy.triu_indices(len(exprs))))
    sums = comma_separated(f"sum(v{i})" for i in range(len(exprs)))
    products = comma_separated(f"sum(v{i} * v{j})" for i, j in index_pairs)
    centred = comma_separated(
        f"coalesce(sum(products[{k}] - sums[{i}] * sums[{j}] / n), 0)"
        for k, (i, j) in enumerate(index_pairs)
    )
    row_count, scatter = (
        mart.where(f"price > {min_price} AND LB > 0 AND LT > 0")
        .selectExpr(
            "Kecamatan", *(f"double({expr}) AS v{i}" for i, expr in enumerate(exprs))
        )
        .groupBy("Kecamatan")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"array({sums}) AS sums"),
            F.expr(f"array({products}) AS products"),
        )
        .selectExpr("coalesce(sum(n), 0) AS n", f"array({centred}) AS scatter")
        .first()
    )
    moments = symmetric_from_upper(scatter)
    # Scale down high-variance terms so that the solver does not treat the others as numerical noise.
    scale = numpy.sqrt(numpy.maximum(moments.diagonal()[:-1], 1.0))
    xtx = moments[:-1, :-1] / numpy.outer(scale, scale)
    xty = moments[:-1, -1] / scale
    coefficients = numpy.linalg.lstsq(xtx, xty, rcond=None)[0] / scale
    report_rows = [
        (term, row_count, value)
        for term, value in zip(HEDONIC_TERMS, coefficients.tolist())
    ]
    return create_constant_table(
        mart.sparkSession, report_rows, "term string, n bigint, coefficient double"
    )


def symmetric_from_upper(upper: list[float]) -> numpy.ndarray:
    """Build a symmetric matrix from its upper triangle in row-major order."""
    size = math.isqrt(2 * len(upper))
    matrix = numpy.zeros((size, size))
    matrix[numpy.triu_indices(size)] = upper
    return matrix + numpy.triu(matrix, 1).T


def compute_repeat_sales_index(
    observations: DataFrame, max_week_pairs: int = MAX_WEEK_PAIRS
) -> DataFrame:
    """Compute a repeat-sales index (Bailey, Muth and Nourse, 1963) from observations with `price` and `week_start`."""
    # The first aggregation deduplicates to one row per listing and week, which bounds the window partitions.
    window = "OVER (PARTITION BY id_iklan ORDER BY week)"
    price_changes = (
        observations.groupBy("id_iklan", F.expr("unix_date(week_start) AS week"))
        .agg(
            F.expr(f"max_by(price, struct({comma_separated(LISTING_ORDER)})) AS price")
        )
        .selectExpr(
            f"lag(week) {window} AS earlier",
            "week AS later",
            f"ln(price / lag(price) {window}) AS move",
        )
        .where("earlier IS NOT NULL")
        .groupBy("earlier", "later")
        .agg(F.expr("count(*) AS pairs"), F.expr("sum(move) AS total"))
        .take(max_week_pairs + 1)
    )
    if len(price_changes) > max_week_pairs:
        raise ValueError(
            f"the sightings span more than max_week_pairs={max_week_pairs} pairs of weeks"
        )
    index_df = create_constant_table(
        observations.sparkSession,
        _solve_weekly_index(price_changes),
        "week int, pairs bigint, price_index double",
    )
    return index_df.selectExpr(
        "date_from_unix_date(week) AS week_start", "pairs", "price_index"
    )


def _solve_weekly_index(price_changes: list) -> list[tuple]:
    weeks = sorted(
        {week for change in price_changes for week in (change.earlier, change.later)}
    )
    week_positions = {week: i for i, week in enumerate(weeks)}
    xtx = numpy.zeros((len(weeks), len(weeks)))
    xty = numpy.zeros(len(weeks))
    for earlier, later, pair_count, total_change in price_changes:
        positions = [week_positions[earlier], week_positions[later]]
        xtx[numpy.ix_(positions, positions)] += [
            [pair_count, -pair_count],
            [-pair_count, pair_count],
        ]
        xty[positions] += [-total_change, total_change]

    reachable = frontier = numpy.arange(len(weeks)) == 0
    while frontier.any():
        frontier = xtx[frontier].any(axis=0) & ~reachable
        reachable = reachable | frontier
    free_positions = numpy.flatnonzero(reachable)[1:]
    effects = numpy.zeros(len(weeks))
    effects[free_positions] = numpy.linalg.solve(
        xtx[numpy.ix_(free_positions, free_positions)], xty[free_positions]
    )
    price_index = [
        100 * math.exp(effect) if is_reachable else None
        for effect, is_reachable in zip(effects, reachable)
    ]
    return list(zip(weeks, map(int, xtx.diagonal()), price_index))
