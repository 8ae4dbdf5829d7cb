"""Training, tuning and promotion of the price model, using MLlib gradient-boosted trees.

Features are binned on a fixed grid, and each cell is aggregated to its row count and mean price.
Under squared error, training on these weighted cells is equivalent to training on the individual houses,
so the boosting iterations scan a bounded table and the houses are read only to build it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from griya.functions.metrics import RMSE
from griya.functions.numbers import finite_or_null
from griya.functions.sql import comma_separated, literal
from griya.models.stored import StoredModel
from griya.operators.quantiles import compute_value_distribution
from griya.operators.skew import skew_join
from griya.rules import DEFAULT_RULES, Rules
from griya.runtime import TableSize, checkpoint_and_measure, run_concurrently
from griya.schemas import INPUT_TABLE_SCHEMAS, NUMERIC_FEATURES
from griya.sources.tables import create_constant_table, overwrite_table

# Pseudo-count that shrinks each district's price level towards the global mean.
_SMOOTHING_WEIGHT = 10
# Bins per natural-log unit, giving a resolution of about 5% for sizes and price levels.
_STEPS = 20


@dataclass(frozen=True)
class FeatureEncoding:
    """Encodes houses as feature vectors. District cardinality is unbounded, so it is target-encoded via a lookup table."""

    districts: DataFrame
    size: TableSize

    @classmethod
    def fit(cls, houses: DataFrame) -> "FeatureEncoding":
        """Fit each district's smoothed log price per square metre, relative to the global mean."""
        rates = houses.selectExpr(
            "kecamatan",
            "ln(try_divide(price, double(luas_bangunan) + luas_tanah)) AS rate",
        )
        global_mean = literal(rates.agg(F.avg("rate")).first()[0] or 0.0)
        level_expr = f"sum(rate - {global_mean}) / (count(rate) + {_SMOOTHING_WEIGHT}) AS district_level"
        return cls(
            *checkpoint_and_measure(rates.groupBy("kecamatan").agg(F.expr(level_expr)))
        )

    def grid_cells(self, houses: DataFrame) -> DataFrame:
        """Add `cell`, an array of binned features. Missing values get their own bin; unseen districts get the mean."""
        log_exprs = [
            f"coalesce(ln(1D + {finite_or_null(name)}), -1)"
            for name in NUMERIC_FEATURES
        ]
        bin_exprs = comma_separated(
            f"rint({_STEPS} * {expr})"
            for expr in ["coalesce(district_level, 0)", *log_exprs]
        )
        joined_df = skew_join(houses, self.districts, ["kecamatan"], within=self.size)
        return joined_df.selectExpr(
            "* EXCEPT (district_level)", f"array({bin_exprs}) AS cell"
        )


def _with_feature_vector(cells: DataFrame) -> DataFrame:
    return cells.withColumn("features", array_to_vector("cell")).drop("cell")


@dataclass(frozen=True)
class PriceModel:
    """A gradient-boosted tree model and its feature encoding."""

    encoding: FeatureEncoding
    trees: GBTRegressionModel

    @classmethod
    def fit(
        cls, houses: DataFrame, max_depth: int = 4, trees: int = 15, step: float = 0.2
    ) -> "PriceModel | None":
        """Train a model to predict `price` from the five model features. Return None if `houses` is empty."""
        encoding = FeatureEncoding.fit(houses)
        if not encoding.size.rows:
            return None
        cells = encoding.grid_cells(houses).groupBy("cell")
        cells, _ = checkpoint_and_measure(
            cells.agg(F.expr("avg(price) AS price"), F.expr("count(*) AS weight"))
        )
        regressor = GBTRegressor(
            labelCol="price",
            weightCol="weight",
            maxDepth=max_depth,
            maxIter=trees,
            stepSize=step,
            maxBins=64,
            seed=1,
        )
        return cls(encoding, regressor.fit(_with_feature_vector(cells)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        """Load a model written by `save`."""
        districts = spark.read.schema(
            "kecamatan string, district_level double"
        ).parquet(f"{path}/districts")
        return cls(
            FeatureEncoding(*checkpoint_and_measure(districts)),
            GBTRegressionModel.load(f"{path}/trees"),
        )

    def save(self, path: str) -> None:
        """Save the trees and the encoding, overwriting any model at `path`."""
        overwrite_table(self.encoding.districts, f"{path}/districts")
        self.trees.write().overwrite().save(f"{path}/trees")

    def score(self, houses: DataFrame) -> DataFrame:
        """Add `prediction`, which is finite for every house."""
        return self.trees.transform(
            _with_feature_vector(self.encoding.grid_cells(houses))
        ).drop("features")

    def errors_by_tree_count(self, houses: DataFrame) -> list[float]:
        """Return the mean squared error on `houses` after each boosting iteration, computed in one pass."""
        encoded_df = _with_feature_vector(self.encoding.grid_cells(houses)).selectExpr(
            "*", "1D AS weight"
        )
        return list(self.trees.evaluateEachIteration(encoded_df, "squared"))


def get_median_batch_id(staging: DataFrame) -> int | None:
    """Return the lower median of the distinct staged batch IDs."""
    distribution = compute_value_distribution(
        staging.selectExpr("'staged' AS source", "batch_id").distinct(),
        ["source"],
        "batch_id",
    )
    return distribution.where("2 * at_most >= known").agg(F.min("value")).first()[0]


def cross_validate(
    houses: DataFrame,
    depths: Sequence[int],
    tree_counts: Sequence[int],
    folds: int,
    step: float,
) -> dict[tuple[int, int], float | None]:
    """Return the out-of-fold RMSE per depth and tree count, split by `fold`. Scores are None if a fold is empty.

    A smaller ensemble is a prefix of a larger one, so one fit per depth and fold covers all tree counts.
    """
    fold_sizes = dict(houses.groupBy("fold").count().collect())
    if len(fold_sizes) < folds:
        return dict.fromkeys(product(depths, tree_counts))

    def evaluate_fold(depth: int, fold: int) -> list[float]:
        model = PriceModel.fit(
            houses.where(f"fold != {fold}"), depth, max(tree_counts), step
        )
        return model.errors_by_tree_count(houses.where(f"fold = {fold}"))

    runs = list(product(depths, fold_sizes))
    errors = dict(
        zip(
            runs,
            run_concurrently(
                houses.sparkSession, *(partial(evaluate_fold, *run) for run in runs)
            ),
        )
    )
    total_rows = sum(fold_sizes.values())
    return {
        (depth, trees): (
            sum(
                errors[depth, fold][trees - 1] * size
                for fold, size in fold_sizes.items()
            )
            / total_rows
        )
        ** 0.5
        for depth, trees in product(depths, tree_counts)
    }


def tune_hyperparameters(
    houses: DataFrame,
    model_path: str,
    depths: Sequence[int] = (3, 5),
    tree_counts: Sequence[int] = (20, 50),
    folds: int = 3,
    step: float = 0.1,
) -> DataFrame:
    """Run a cross-validated grid search, save the best model refitted on all `houses`, and return all scores."""
    houses, size = checkpoint_and_measure(
        houses.selectExpr("*", f"pmod(score_id, {folds}) AS fold")
    )
    # Boosting runs many small sequential jobs that leave cores idle. The largest configuration is the slowest and
    # usually the best, so refit it speculatively in parallel with the cross-validation.
    largest_params = (max(depths), max(tree_counts))
    scores, model = run_concurrently(
        houses.sparkSession,
        lambda: cross_validate(houses, depths, tree_counts, folds, step),
        lambda: PriceModel.fit(houses, *largest_params, step),
    )
    best_params = min(
        sorted(params for params in scores if scores[params] is not None),
        key=scores.get,
        default=None,
    )
    if best_params:
        (
            model
            if best_params == largest_params
            else PriceModel.fit(houses, *best_params, step)
        ).save(model_path)
    rows = [
        (*params, size.rows, rmse, params == best_params)
        for params, rmse in scores.items()
    ]
    schema = "max_depth int, trees int, n bigint, cv_rmse double, chosen boolean"
    return create_constant_table(houses.sparkSession, rows, schema)


def retrain_and_promote(
    houses: DataFrame,
    held_out: str,
    nodes: DataFrame,
    models_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train on rows outside the `held_out` filter and promote the model if its holdout RMSE beats that of `nodes`.

    Both models are saved before the `current` pointer is updated, so it never refers to a missing model.
    """
    spark = houses.sparkSession
    test_df = houses.where(held_out)

    def compute_rmse(model: StoredModel | PriceModel) -> float | None:
        return model.score(test_df).selectExpr(RMSE).first()[0]

    def retrain_and_evaluate() -> float | None:
        model = PriceModel.fit(houses.where(f"NOT ({held_out})"))
        if model is None:
            return None
        model.save(f"{models_dir}/retrained")
        return compute_rmse(model)

    def save_and_evaluate_stored() -> float | None:
        return compute_rmse(
            StoredModel.from_nodes(
                overwrite_table(nodes, f"{models_dir}/stored"), rules
            )
        )

    test_count, stored_rmse, retrained_rmse = run_concurrently(
        spark, test_df.count, save_and_evaluate_stored, retrain_and_evaluate
    )
    best_name = (
        "retrained"
        if retrained_rmse is not None and retrained_rmse < stored_rmse
        else "stored"
    )
    overwrite_table(
        spark.sql(f"SELECT {literal(best_name)} AS model"), f"{models_dir}/current"
    )
    rows = [
        (name, test_count, rmse, name == best_name)
        for name, rmse in [("stored", stored_rmse), ("retrained", retrained_rmse)]
    ]
    return create_constant_table(
        spark, rows, "model string, n bigint, rmse double, promoted boolean"
    )


def load_current_model(
    spark: SparkSession, models_dir: str, rules: Rules = DEFAULT_RULES
) -> StoredModel | PriceModel:
    """Load the model promoted by the latest retraining run. Both model types implement `score`."""
    name = (
        spark.read.schema("model string").parquet(f"{models_dir}/current").first().model
    )
    if name == "stored":
        nodes = spark.read.schema(INPUT_TABLE_SCHEMAS["price_model_nodes"]).parquet(
            f"{models_dir}/stored"
        )
        return StoredModel.from_nodes(nodes, rules)
    return PriceModel.load(spark, f"{models_dir}/{name}")
