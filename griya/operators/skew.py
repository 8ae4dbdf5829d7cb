"""Joins that handle data skew by broadcasting small tables or salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from griya.functions.sql import all_of, comma_separated
from griya.runtime import (
    UNKNOWN_SIZE,
    TableSize,
    get_max_group_rows,
    checkpoint_and_measure,
    get_small_table_bytes,
)

# This many hot keys can always be broadcast, regardless of the configured broadcast threshold.
MIN_HOT_KEYS = 10_000


def null_safe_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    never_null: Sequence[str] = (),
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping only the left side's key columns.

    Spark reuses an existing partitioning only for the keys listed in `never_null`.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        all_of(
            f"{key} {'=' if key in never_null else '<=>'} {right_aliases[key]}"
            for key in keys
        )
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), condition, how
    ).drop(*right_aliases.values())


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hash and salt count (`_parts`) of each key with too many rows for one task, or None if there are none.

    If there are more hot keys than can be broadcast (two million by default), only the most frequent are returned.
    """
    spark = df.sparkSession
    row_limit = get_max_group_rows(spark)
    max_hot_keys = max(get_small_table_bytes(spark) // 16, MIN_HOT_KEYS)
    hot_keys_df, size = checkpoint_and_measure(
        df.groupBy(F.expr(f"xxhash64({comma_separated(keys)}) AS _key_hash"))
        .count()
        .where(f"count > {row_limit}")
        .selectExpr("_key_hash", f"ceil(count / {row_limit}) AS _parts")
    )
    if size.rows > max_hot_keys:
        hot_keys_df, size = checkpoint_and_measure(
            hot_keys_df.orderBy(F.desc("_parts"), "_key_hash").limit(max_hot_keys)
        )
    return hot_keys_df if size.rows else None


def with_salt_counts(
    df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    """Add the salt count `_parts` from `find_hot_keys`; it is null for keys that are not hot."""
    return df.join(
        F.broadcast(hot_keys_df),
        F.expr(f"xxhash64({comma_separated(keys)}) = _key_hash"),
        "left",
    ).drop("_key_hash")


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    within: TableSize = UNKNOWN_SIZE,
) -> DataFrame:
    """Join a possibly skewed `df` with a `lookup_df` that has few rows per key.

    A lookup table measured as small is broadcast. Otherwise a shuffle join is used, with each hot key's rows
    salted across several tasks and its lookup rows replicated for every salt. `how` must be `inner` or a left
    join type. The salt is a hash of the row's contents, so `df` needs a column that distinguishes its rows.
    """
    if not within.small:
        lookup_df, within = checkpoint_and_measure(lookup_df)
    return skew_join_with_size(df, lookup_df, within, keys, how)


def skew_join_with_size(
    df: DataFrame,
    lookup_df: DataFrame,
    size: TableSize,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join like `skew_join`, for a lookup table that is already materialized and whose own `size` is known."""
    if size.small:
        return null_safe_join(df, F.broadcast(lookup_df), keys, how)
    typed_keys = [f"cast({key} AS {dtype})" for key, dtype in df.select(*keys).dtypes]
    hot_keys_df = find_hot_keys(df, keys)
    if hot_keys_df is None:
        salted_df = df.selectExpr("*", "0L AS _salt")
        replicated_df = lookup_df.selectExpr("*", "0L AS _salt")
    else:
        # The salt depends only on the row's contents, so it is deterministic across task retries.
        salt_expr = f"pmod(xxhash64({comma_separated(df.columns)}), coalesce(_parts, 1)) AS _salt"
        explode_salts_expr = "explode(sequence(0, coalesce(_parts, 1) - 1)) AS _salt"
        salted_df = with_salt_counts(df, keys, hot_keys_df).selectExpr(
            "* EXCEPT (_parts)", salt_expr
        )
        replicated_df = with_salt_counts(lookup_df, typed_keys, hot_keys_df).selectExpr(
            "* EXCEPT (_parts)", explode_salts_expr
        )
    # With a hash as the first join key, nearly all comparisons in the sort-merge join need only one number.
    hash_key_projection = (
        "* EXCEPT (_salt)",
        f"xxhash64({comma_separated(typed_keys)}, _salt) AS _route",
    )
    salted_df = salted_df.selectExpr(*hash_key_projection)
    replicated_df = replicated_df.selectExpr(*hash_key_projection).hint("merge")
    return null_safe_join(
        salted_df, replicated_df, ["_route", *keys], how, never_null=["_route"]
    ).drop("_route")
