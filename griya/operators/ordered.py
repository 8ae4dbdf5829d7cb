"""Window functions over groups that may be too large for a single task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from griya.functions.sql import (
    alias_exprs,
    comma_separated,
    alias_columns,
    nested_literal,
)
from griya.operators.skew import find_hot_keys, null_safe_join, with_salt_counts
from griya.runtime import UNKNOWN_SIZE, TableSize, checkpointed, get_shuffle_partitions


@dataclass(frozen=True)
class WindowFunction:
    """SQL templates for evaluating a window function over a group that is range-partitioned into slices.

    `summary` is the partial aggregate of one slice. `carry` derives the state a slice needs from the other
    slices' summaries, and is null if there are none. `result` combines that state with the slice's own rows.
    """

    value: str
    summary: str
    carry: str
    result: str


def running_sum(value: str) -> WindowFunction:
    """Build a cumulative sum of `value`, including the current row."""
    return WindowFunction(
        value,
        summary="sum({value})",
        carry="sum({summary}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        result="coalesce({carry}, 0L) + sum({value}) OVER ({window} ROWS UNBOUNDED PRECEDING)",
    )


def running_max(value: str) -> WindowFunction:
    """Build a cumulative maximum of `value`, including the current row."""
    return WindowFunction(
        value,
        summary="max({value})",
        carry="max({summary}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        result="greatest({carry}, max({value}) OVER ({window} ROWS UNBOUNDED PRECEDING))",
    )


def group_sum(value: str) -> WindowFunction:
    """Build a sum of `value` over the entire group."""
    unbounded_window = (
        "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    return WindowFunction(
        value,
        summary="sum({value})",
        carry="-{summary} + sum({summary}) " + unbounded_window,
        result="coalesce({carry}, 0L) + sum({value}) " + unbounded_window,
    )


def lag_value(value: str) -> WindowFunction:
    """Build a window function that returns `value` from the previous row."""
    return WindowFunction(
        value,
        summary="max_by({value}, {position})",
        carry="lag({summary}) OVER ({window})",
        result="lag({value}, 1, {carry}) OVER ({window})",
    )


def lead_value(value: str) -> WindowFunction:
    """Build a window function that returns `value` from the next row."""
    return WindowFunction(
        value,
        summary="min_by({value}, {position})",
        carry="lead({summary}) OVER ({window})",
        result="lead({value}, 1, {carry}) OVER ({window})",
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted ascending by the `order` columns, which must be unique within a group.

    Regular groups use a standard window. Hot groups are first range-partitioned by `order` into slices,
    each processed by its own task, and only one summary row per slice is exchanged between tasks.
    """

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    hot_rows: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        size_hint: TableSize = UNKNOWN_SIZE,
    ) -> "OrderedGroups":
        """Detect the hot groups in `df` and range-partition them into slices. `df` is scanned more than once."""
        hot_keys_df = None if size_hint.fits_one_task else find_hot_keys(df, keys)
        if hot_keys_df is None:
            return cls(df, keys, order)
        num_partitions = get_shuffle_partitions(df.sparkSession)
        flagged_df = with_salt_counts(df, keys, hot_keys_df)
        # Range boundaries are sampled, so checkpoint to keep them stable for all downstream steps.
        hot_slices_df = checkpointed(
            flagged_df.where("_parts IS NOT NULL")
            .repartitionByRange(
                min(num_partitions, hot_keys_df.agg(F.sum("_parts")).first()[0]),
                *keys,
                *order,
            )
            .selectExpr(
                "* EXCEPT (_parts)", "spark_partition_id() AS _slice", "true AS _hot"
            )
        )
        # The slice ID determines the partition. Regular groups share negative IDs, assigned by key hash.
        hashed_slice_id = (
            f"-1 - pmod(hash({comma_separated(keys)}), {num_partitions}) AS _slice"
        )
        regular_df = flagged_df.where("_parts IS NULL").selectExpr(
            "* EXCEPT (_parts)", hashed_slice_id, "false AS _hot"
        )
        return cls(
            _repartition_by_slice(regular_df.union(hot_slices_df)),
            keys,
            order,
            hot_slices_df,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far, excluding the internal slice columns."""
        return self.frame.drop("_slice", "_hot")

    @property
    def window(self) -> str:
        """The PARTITION BY and ORDER BY clauses of a window limited to one slice."""
        partition_keys = (
            self.keys if self.hot_rows is None else [*self.keys, "_slice", "_hot"]
        )
        return f"PARTITION BY {comma_separated(partition_keys)} ORDER BY {comma_separated(self.order)}"

    def where(self, condition: str) -> "OrderedGroups":
        """Filter the rows. Later window functions see only the remaining rows and need no extra shuffle."""
        return self._over(self.frame.where(condition))

    def add(self, **functions: WindowFunction) -> "OrderedGroups":
        """Add a column for each window function."""
        df, carry_template = self.frame, "NULL"
        if self.hot_rows is not None:
            # Co-partition the carries with their slices so the join does not shuffle the data rows.
            carries_df = _repartition_by_slice(
                checkpointed(self._carries(functions))
            ).hint("shuffle_hash")
            df, carry_template = (
                null_safe_join(
                    df,
                    carries_df,
                    [*self.keys, "_slice"],
                    "left",
                    never_null=["_slice"],
                ),
                "_carry.{}",
            )
        columns = {
            name: func.result.format(
                value=func.value, window=self.window, carry=carry_template.format(name)
            )
            for name, func in functions.items()
        }
        return self._over(df.selectExpr("*", *alias_exprs(columns)).drop("_carry"))

    def _over(self, df: DataFrame) -> "OrderedGroups":
        return replace(
            self, frame=df, hot_rows=None if self.hot_rows is None else df.where("_hot")
        )

    def _carries(self, functions: Mapping[str, WindowFunction]) -> DataFrame:
        summary_exprs, carry_exprs = {}, {}
        for name, func in functions.items():
            summary_exprs[name] = func.summary.format(
                value=func.value, position=f"struct({comma_separated(self.order)})"
            )
            carry_exprs[name] = func.carry.format(
                summary=name,
                window=f"PARTITION BY {comma_separated(self.keys)} ORDER BY _slice",
            )
        return (
            self.hot_rows.groupBy(*self.keys, "_slice")
            .agg(*alias_columns(summary_exprs))
            .selectExpr(
                *self.keys,
                "_slice",
                f"struct({comma_separated(alias_exprs(carry_exprs))}) AS _carry",
            )
        )


def _repartition_by_slice(df: DataFrame) -> DataFrame:
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), "_slice")


def collapse_runs(
    groups: OrderedGroups, value: str, **functions: WindowFunction
) -> DataFrame:
    """Keep the first row of each run of consecutive rows with the same non-null `value`.

    Adds `run_length`, the preceding run's value as `previous_value`, and `functions` evaluated over the kept rows.
    """
    return (
        groups.add(
            previous_value=lag_value(value),
            _position=running_sum("1L"),
            _rows=group_sum("1L"),
        )
        .where(f"NOT ({value} <=> previous_value)")
        .add(_next_run=lead_value("_position"), **functions)
        .rows.selectExpr(
            "* EXCEPT (_position, _rows, _next_run)",
            "coalesce(_next_run, _rows + 1) - _position AS run_length",
        )
    )


def with_row_number(
    df: DataFrame, order: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Prepend a column of consecutive global row numbers, sorted by the unique `order` columns.

    Each task numbers one sorted partition, and only each partition's row count and lowest ID are collected.
    """
    numbered_df = checkpointed(
        df.orderBy(*order).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        )
    )
    partition_stats = sorted(
        numbered_df.groupBy("_range")
        .agg(F.expr("count(*) AS size"), F.expr("min(_id) AS lowest"))
        .collect()
    )
    start_numbers = accumulate((stats.size for stats in partition_stats), initial=start)
    offsets = {
        stats["_range"]: start_number - stats.lowest
        for stats, start_number in zip(partition_stats, start_numbers)
    }
    offset_array = nested_literal(
        [offsets.get(index) for index in range(max(offsets, default=0) + 1)],
        "array<bigint>",
    )
    return numbered_df.selectExpr(
        f"_id + {offset_array}[_range] AS {name}", "* EXCEPT (_range, _id)"
    )
