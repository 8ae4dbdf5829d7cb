"""Top-N selection and deduplication by key. Both operators reduce rows map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from griya.functions.sql import comma_separated, alias_columns


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first `n` rows per key, optionally numbered in `rank_col`. Null keys form one group.

    Spark plans this as a window group limit on both sides of the shuffle, so a key's task receives at most
    `n` rows from each input partition, however skewed the key is.
    """
    row_number_col = rank_col or "_place"
    window = (
        f"PARTITION BY {comma_separated(keys)} ORDER BY {comma_separated(order_by)}"
    )
    top_df = df.selectExpr(
        "*", f"row_number() OVER ({window}) AS {row_number_col}"
    ).where(f"{row_number_col} <= {n}")
    return top_df if rank_col else top_df.drop(row_number_col)


def deduplicate_by_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    last: bool = False,
    **agg_exprs: str,
) -> DataFrame:
    """Return the first or last row per key, plus the aggregates in `agg_exprs`. Also supports streaming DataFrames."""
    row_expr = f"{'max_by' if last else 'min_by'}(struct({comma_separated(df.columns)}), struct({comma_separated(order_by)}))"
    deduplicated_df = df.groupBy(key).agg(
        *alias_columns({"picked": row_expr, **agg_exprs})
    )
    return deduplicated_df.selectExpr("picked.*", *agg_exprs)
