"""Exact Shapley values for the stored model's features, computed against a full background dataset.

A hybrid of a house and a background row reaches a leaf if each feature satisfies the splits on the path in the row
it comes from. For each leaf, a row therefore reduces to its *pattern*: the set of features that fail a split. One
pass counts the background patterns to build a small per-leaf lookup table of effects, indexed by the house's pattern,
and a second pass sums those effects. This avoids a cross join between houses and background rows.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial

import numpy
import pyarrow
import pyarrow.compute
from pyspark.sql import DataFrame, Row
from pyspark.sql.types import DoubleType, StructField, StructType

from griya.models.stored import StoredModel
from griya.runtime import ship_library
from griya.schemas import MODEL_FEATURES, NUMERIC_FEATURES

EFFECT_COLUMNS = ("baseline", *(f"effect_{name}" for name in MODEL_FEATURES))

# Each feature subset is a bitmask with one bit per feature.
_FEATURE_SUBSETS = numpy.arange(1 << len(MODEL_FEATURES))


def with_shapley_effects(
    houses: DataFrame, model: StoredModel, background: DataFrame
) -> DataFrame:
    """Add `EFFECT_COLUMNS` to rows containing the model features. The effects are null if `background` is empty."""
    ship_library(houses.sparkSession)
    partial_counts = background.select(*MODEL_FEATURES).mapInArrow(
        partial(_count_patterns, model),
        "leaf bigint, value double, pattern bigint, rows bigint",
    )
    # Safe to collect: at most one row per leaf and pattern, and the model size is validated on load.
    pattern_counts = (
        partial_counts.groupBy("leaf", "value", "pattern").sum("rows").toArrow()
    )
    tables = (
        _build_effect_tables(*(column.to_numpy() for column in pattern_counts.columns))
        if len(pattern_counts)
        else None
    )
    schema = StructType(
        [*houses.schema, *(StructField(name, DoubleType()) for name in EFFECT_COLUMNS)]
    )
    return houses.mapInArrow(partial(_add_effects, model, tables), schema)


def _iter_leaf_patterns(
    model: StoredModel, batch: pyarrow.RecordBatch
) -> Iterator[tuple[float, numpy.ndarray]]:
    """Yield each leaf's value and per-row patterns. A model without trees yields a single zero-valued leaf."""
    numeric_values = {
        name: batch[name].cast("double", safe=False).to_numpy(zero_copy_only=False)
        for name in NUMERIC_FEATURES
    }

    def goes_left(node: Row) -> numpy.ndarray:
        if node.feature == "kecamatan":
            equal = pyarrow.compute.equal(
                batch["kecamatan"], pyarrow.scalar(node.category, pyarrow.string())
            )
            passes = numpy.array(equal.fill_null(False))
            missing = numpy.array(batch["kecamatan"].is_null())
        else:
            values = numeric_values[node.feature]
            passes = values < (math.nan if node.threshold is None else node.threshold)
            missing = numpy.isnan(values)
        return passes | missing if node.missing_left else passes

    def traverse(
        tree: Mapping[int, Row], slot: int, patterns: numpy.ndarray
    ) -> Iterator[tuple[float, numpy.ndarray]]:
        node = tree.get(slot)
        if node is None or node.feature is None:
            yield node and node.leaf_value or 0.0, patterns
        elif node.feature not in MODEL_FEATURES:
            yield from traverse(tree, 2 * slot + (not node.missing_left), patterns)
        else:
            left = goes_left(node)
            bit = numpy.uint8(1 << MODEL_FEATURES.index(node.feature))
            yield from traverse(tree, 2 * slot, patterns | ~left * bit)
            yield from traverse(tree, 2 * slot + 1, patterns | left * bit)

    for tree in model.trees or [{}]:
        yield from traverse(tree, 1, numpy.zeros(len(batch), numpy.uint8))


def _count_patterns(
    model: StoredModel, batches: Iterator[pyarrow.RecordBatch]
) -> Iterator[pyarrow.RecordBatch]:
    values, counts = (), 0
    for batch in batches:
        histograms = (
            (value, numpy.bincount(patterns, minlength=len(_FEATURE_SUBSETS)))
            for value, patterns in _iter_leaf_patterns(model, batch)
        )
        values, batch_counts = map(numpy.array, zip(*histograms))
        counts = counts + batch_counts
    if len(values):
        leaf, pattern = numpy.nonzero(counts)
        columns = {
            "leaf": leaf,
            "value": values[leaf],
            "pattern": pattern,
            "rows": counts[leaf, pattern],
        }
        yield pyarrow.record_batch(columns)


def _build_effect_tables(
    leaf: numpy.ndarray,
    value: numpy.ndarray,
    pattern: numpy.ndarray,
    counts: numpy.ndarray,
):
    """Build a lookup of contributions to `EFFECT_COLUMNS`, indexed by leaf and house pattern."""
    weighted_values = numpy.zeros((leaf.max() + 1, len(_FEATURE_SUBSETS)))
    weighted_values[leaf, pattern] = value * counts / counts[leaf == 0].sum()
    # For a coalition of the house's features, the background row may fail splits only inside it, and the house only outside.
    coalition_values = weighted_values @ (
        _FEATURE_SUBSETS[:, None] & ~_FEATURE_SUBSETS == 0
    )
    return numpy.einsum(
        "ls,ps,sc->lpc",
        coalition_values,
        _FEATURE_SUBSETS[:, None] & _FEATURE_SUBSETS == 0,
        _shapley_weights(),
        optimize=True,
    )


def _shapley_weights() -> numpy.ndarray:
    """Return the weight of each coalition's value in the baseline and in each feature's Shapley value."""
    num_features = len(MODEL_FEATURES)
    weights = numpy.zeros((len(_FEATURE_SUBSETS), num_features + 1))
    weights[0, 0] = 1
    for coalition in _FEATURE_SUBSETS.tolist():
        for feature in range(num_features):
            is_member = coalition >> feature & 1
            weight = 1 / (
                num_features
                * math.comb(num_features - 1, coalition.bit_count() - is_member)
            )
            weights[coalition, feature + 1] = weight if is_member else -weight
    return weights


def _add_effects(
    model: StoredModel,
    tables: numpy.ndarray | None,
    batches: Iterator[pyarrow.RecordBatch],
) -> Iterator[pyarrow.RecordBatch]:
    for batch in batches:
        if tables is None:
            effects = [pyarrow.nulls(len(batch), pyarrow.float64())] * len(
                EFFECT_COLUMNS
            )
        else:
            effects = sum(
                table.take(patterns, axis=0)
                for table, (_, patterns) in zip(
                    tables, _iter_leaf_patterns(model, batch)
                )
            ).T
        yield pyarrow.record_batch(
            [*batch.columns, *effects], [*batch.schema.names, *EFFECT_COLUMNS]
        )
