"""The stored price model: an additive ensemble of regression trees, persisted as a table of nodes."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from griya.functions.sql import (
    alias_exprs,
    alias_exprs_once,
    literal,
    nested_literal,
    stack_rows,
)
from griya.rules import DEFAULT_RULES, Rules
from griya.runtime import repartition_across_cores
from griya.schemas import MODEL_FEATURES, NUMERIC_FEATURES
from griya.sources.tables import read_table

# Values at which each feature's partial dependence is evaluated.
FEATURE_GRID = {
    "luas_bangunan": (50, 100, 150, 200, 300, 500),
    "luas_tanah": (50, 100, 150, 200, 300, 500),
    "daya_listrik": (1300, 2200, 3500, 5500),
    "kondisi_perabotan": (1, 2),
}


@dataclass(frozen=True)
class StoredModel:
    """A tree ensemble with nodes keyed by slot. Scoring uses nested SQL conditions, with no join, shuffle or Python worker."""

    trees: Sequence[Mapping[int, Row]]

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
    ) -> "StoredModel":
        """Load the model from the `price_model_nodes` table in `data_dir`."""
        return cls.from_nodes(read_table(spark, data_dir, "price_model_nodes"), rules)

    @classmethod
    def from_nodes(
        cls, nodes: DataFrame, rules: Rules = DEFAULT_RULES
    ) -> "StoredModel":
        """Build the model from a node table, keeping the lowest `node_id` for duplicate slots within a tree."""
        rows = nodes.take(rules.max_model_nodes + 1)
        if len(rows) > rules.max_model_nodes:
            raise ValueError(
                f"the price model has more than max_model_nodes={rules.max_model_nodes} nodes"
            )
        trees = defaultdict(dict)
        for node in sorted(rows, key=lambda node: (node.tree_no, node.node_id)):
            trees[node.tree_no].setdefault(node.slot, node)
        return cls(list(trees.values()))

    def score(self, houses: DataFrame) -> DataFrame:
        """Add a non-null `prediction` column. Also supports streaming DataFrames."""
        # Whole-stage codegen would compile all trees into one method that is too large for the JVM to optimise.
        # This zero-valued term excludes the sum from it, so Spark splits the generated code into many small methods.
        codegen_barrier = "aggregate(array(0D), 0D, (total, nothing) -> total)"
        districts = {
            node.category
            for tree in self.trees
            for node in tree.values()
            if node.feature == "kecamatan"
        }
        district_codes = {
            district: code
            for code, district in enumerate(sorted(districts - {None}), 1)
        }
        sum_expr = _build_chunked_sum(
            [
                codegen_barrier,
                *(_tree_to_sql(tree, 1, district_codes) for tree in self.trees),
            ]
        )
        feature_exprs = _build_feature_exprs(list(district_codes))
        scored_df = houses.selectExpr("*", *alias_exprs(feature_exprs)).selectExpr(
            "*", f"{sum_expr} AS _total"
        )
        return scored_df.selectExpr(
            "*", alias_exprs_once({"prediction": "_total"})
        ).drop("_total", *feature_exprs)


def _build_feature_exprs(districts: list[str]) -> dict[str, str]:
    """Build non-null feature expressions so that each split is a simple comparison."""
    exprs = {
        "_district": f"coalesce(array_position({nested_literal(districts, 'array<string>')}, kecamatan), -1)"
    }
    for name in NUMERIC_FEATURES:
        value = f"nanvl(double({name}), NULL)"
        exprs[f"_{name}_missing"] = f"{value} IS NULL"
        exprs[f"_{name}_or_least"] = f"coalesce({value}, {literal(-math.inf)})"
        exprs[f"_{name}_or_most"] = f"coalesce({value}, {literal(math.inf)})"
    return exprs


def _build_chunked_sum(terms: Sequence[str], chunk_size: int = 64) -> str:
    """Sum the terms in chunks to keep the expression tree shallow enough for the planner."""
    partial_sums = [f"({' + '.join(chunk)})" for chunk in batched(terms, chunk_size)]
    return (
        partial_sums[0]
        if len(partial_sums) == 1
        else _build_chunked_sum(partial_sums, chunk_size)
    )


def _tree_to_sql(
    tree: Mapping[int, Row], slot: int, district_codes: Mapping[str, int]
) -> str:
    node = tree.get(slot)
    if node is None or node.feature is None:
        return literal(node and node.leaf_value or 0.0)
    return f"IF({_left_split_condition(node, district_codes)}, {_tree_to_sql(tree, 2 * slot, district_codes)}, {_tree_to_sql(tree, 2 * slot + 1, district_codes)})"


def _left_split_condition(node: Row, district_codes: Mapping[str, int]) -> str:
    if node.feature == "kecamatan":
        matches_category = (
            "false"
            if node.category is None
            else f"_district = {literal(district_codes[node.category])}"
        )
        return (
            f"_district < 0 OR {matches_category}"
            if node.missing_left
            else matches_category
        )
    if node.feature not in NUMERIC_FEATURES:
        return "true" if node.missing_left else "false"
    # No value is less than a null, NaN or negative infinity threshold.
    if node.threshold is None or not node.threshold > -math.inf:
        return f"_{node.feature}_missing" if node.missing_left else "false"
    return f"_{node.feature}_or_{'least' if node.missing_left else 'most'} < {literal(node.threshold)}"


def partial_dependence(
    houses: DataFrame,
    model: StoredModel,
    grid: Mapping[str, Sequence[int]] = FEATURE_GRID,
) -> DataFrame:
    """Compute the mean prediction over `houses` with one feature at a time set to each of its `grid` values."""
    grid_expr = stack_rows(
        ["feature", "grid_value"],
        [(literal(name), literal(value)) for name in grid for value in grid[name]],
    )
    override_exprs = {
        name: f"IF(feature = '{name}', grid_value, {name})" for name in NUMERIC_FEATURES
    }
    # Score each distinct feature combination once and weight it by its row count.
    expanded_df = repartition_across_cores(
        houses.groupBy(*MODEL_FEATURES).count()
    ).selectExpr("*", grid_expr)
    variants_df = expanded_df.selectExpr(
        "feature", "grid_value", "count", "kecamatan", *alias_exprs(override_exprs)
    )
    means = model.score(variants_df).groupBy("feature", "grid_value")
    means = means.agg(
        F.expr("sum(count) AS n"),
        F.expr("sum(count * prediction) / sum(count) AS mean_prediction"),
    )
    return (
        houses.sparkSession.sql(f"SELECT {grid_expr}")
        .join(means, ["feature", "grid_value"], "left")
        .selectExpr("feature", "grid_value", "coalesce(n, 0) AS n", "mean_prediction")
    )
