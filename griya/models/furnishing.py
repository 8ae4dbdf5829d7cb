"""Logistic regression for furnishing status, which also covers districts with no labelled listings."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from griya.functions.sql import alias_exprs, comma_separated, literal
from griya.operators.skew import skew_join
from griya.runtime import checkpoint_and_measure

NUMERIC_FEATURES = (
    "unit_price",
    "price",
    "luas_tanah",
    "luas_bangunan",
    "daya_listrik",
)

# Rents and mistyped units are off by orders of magnitude, so centred log values are clipped to these limits.
_GLOBAL_CLIP_LIMIT = 1.5
_DISTRICT_CLIP_LIMIT = 0.5
# Pseudo-count that shrinks each district's price level towards the global mean.
_SMOOTHING_WEIGHT = 3


def _centre_and_clip(value: str, centre: str, limit: float) -> str:
    return f"greatest({literal(-limit)}, least({literal(limit)}, coalesce({value} - {centre}, 0)))"


def with_furnishing_probability(houses: DataFrame, training_filter: str) -> DataFrame:
    """Add `p_furnished`, trained on rows matching `training_filter`. It is null if they have fewer than two classes."""
    agg_exprs = {
        "classes": "size(collect_set(furnishing))",
        **{name: f"avg(ln({name}))" for name in NUMERIC_FEATURES},
    }
    stats = houses.where(training_filter).selectExpr(*alias_exprs(agg_exprs)).first()
    if stats.classes < 2:
        return houses.selectExpr("*", "double(NULL) AS p_furnished")

    terms = {
        name: _centre_and_clip(f"ln({name})", literal(stats[name]), _GLOBAL_CLIP_LIMIT)
        for name in NUMERIC_FEATURES
    }
    level_expr = f"sum({terms['unit_price']}) / (count(unit_price) + {_SMOOTHING_WEIGHT}) AS district_level"
    districts, size = checkpoint_and_measure(
        houses.where(training_filter).groupBy("kecamatan").agg(F.expr(level_expr))
    )
    district_centre = f"({literal(stats.unit_price)} + coalesce(district_level, 0))"
    feature_exprs = [
        _centre_and_clip("ln(unit_price)", district_centre, _DISTRICT_CLIP_LIMIT),
        *terms.values(),
    ]
    joined_df = skew_join(houses, districts, ["kecamatan"], within=size)
    training_df = joined_df.where(training_filter).select(
        array_to_vector(F.expr(f"array({comma_separated(feature_exprs)})")).alias(
            "features"
        ),
        F.expr("double(furnishing = 'Furnished') AS label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(training_df)
    weighted_terms = (
        f"{literal(weight)} * {term}"
        for weight, term in zip(model.coefficients.toArray(), feature_exprs)
    )
    log_odds = " + ".join([literal(model.intercept), *weighted_terms])
    return joined_df.selectExpr(
        *houses.columns, f"1 / (1 + exp(-({log_odds}))) AS p_furnished"
    )
