"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from griya.functions.sql import quote_identifier
from griya.operators.dedupe import top_n_per_key
from griya.runtime import checkpoint_and_measure

DOC_KEY_TYPE = "struct<rank: bigint, print: bigint>"
NULL_ID_RANK = (1 << 63) - 1


def quoted_col(name: str) -> Column:
    """Return the named column, quoting the name so that it may contain special characters."""
    return F.col(quote_identifier(name))


def with_doc_key(
    docs: DataFrame, id_column: str, text_column: str, **extra_columns: str
) -> DataFrame:
    """Select a document key `doc`, `id`, `text`, any `extra_columns`, and the full input row as the struct `row`.

    The key sorts by id, nulls last, and distinguishes rows that share an id but differ in text or `extra_columns`.
    Nesting the input in `row` avoids name collisions with intermediate columns; Spark prunes it when unused.
    """
    doc_id = quoted_col(id_column).cast("bigint")
    content = {"text": quoted_col(text_column).cast("string")} | {
        alias: quoted_col(name) for alias, name in extra_columns.items()
    }
    fingerprint = F.xxhash64(
        doc_id.isNull(),
        *(expr for col in content.values() for expr in (col.isNull(), col)),
    )
    key = F.struct(
        F.coalesce(doc_id, F.lit(NULL_ID_RANK)).alias("rank"),
        fingerprint.alias("print"),
    )
    columns = {"doc": key, "id": doc_id, **content, "row": F.struct("*")}
    return docs.select(*(col.alias(name) for name, col in columns.items()))


def replace_row_text(text_column: str, text: Column | None) -> Column:
    """Replace the text in the `row` struct from `with_doc_key`. Pass None to avoid shuffling the text twice."""
    return (
        F.col("row")
        .withField(quote_identifier(text_column), F.lit(text).cast("string"))
        .alias("row")
    )


def broadcast_join_if_small(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | list[str] = "doc",
    how: str = "inner",
) -> DataFrame:
    """Join a wide `df` to a narrow `lookup_df`, broadcasting the lookup if it is small to avoid shuffling `df`."""
    lookup_df, size = checkpoint_and_measure(lookup_df)
    return df.join(
        F.broadcast(lookup_df) if size.small else lookup_df.hint("merge"), keys, how
    )


def deduplicate_by_doc_key(df: DataFrame) -> DataFrame:
    """Keep one row per `doc` key (see `with_doc_key`). Only rows with `copies` > 1 are shuffled."""
    deduplicated = top_n_per_key(df.where("copies > 1"), ["doc"], ["string(row)"])
    return df.where("coalesce(copies, 1) = 1").union(deduplicated)


def bounded_sample(df: DataFrame, max_rows: int, *hash_columns: str) -> DataFrame:
    """Return the `max_rows` rows with the lowest hash of `hash_columns`, independent of partitioning."""
    unit_hash = F.shiftrightunsigned(F.xxhash64(*hash_columns), 11) / float(1 << 53)
    # Prefilter so that the sort sees about twice the sample size in total, rather than a full sample per partition.
    candidates = df.where(unit_hash < (2 * max_rows + 100) / max(df.count(), 1))
    return candidates.orderBy(unit_hash, *hash_columns).limit(max_rows)


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return `id`, `text` and `label` for a sample of at most `max_rows` labelled ids, without shuffling any text.

    Null ids and null or negative labels are dropped. An id with multiple labels gets the highest one.
    """
    id_labels = labels.select(
        quoted_col(id_column).alias("id"),
        quoted_col(label_column).cast("int").alias("label"),
    )
    id_labels = (
        id_labels.where("id IS NOT NULL AND label >= 0")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    texts = docs.select(
        quoted_col(id_column).alias("id"),
        quoted_col(text_column).cast("string").alias("text"),
    )
    return texts.join(F.broadcast(bounded_sample(id_labels, max_rows, "id")), "id")


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing input columns with the same names."""
    temp_name = "_" * (1 + max(map(len, docs.columns)))
    with_struct = docs.withColumn(temp_name, struct_col)
    return (
        with_struct.drop(*with_struct.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )
