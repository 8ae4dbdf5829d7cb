"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from griya.llm.texts import WORD_PATTERN

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# Extra columns whose names collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    "doc",
    "id",
    "row",
    "kept",
    "score",
    "severity",
    "copies",
    "size",
    "cut",
    "length",
    "n_words",
    "a.b",
)


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def prose(dice: random.Random, words: int) -> str:
    """Generate text from random pseudo-words mixed with stop words, commas, periods and line breaks."""

    def random_word() -> str:
        if dice.random() < 0.3:
            return dice.choice(["the", "of", "a", "and", "in"])
        return "".join(
            dice.choices(
                "ka ré mi tol un es or bä shi ve".split(), k=dice.randint(2, 5)
            )
        )

    return "".join(
        random_word() + dice.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        for _ in range(words)
    ).strip()


def junk(dice: random.Random, words: int) -> str:
    tokens = words_of(prose(dice, words))
    return dice.choice(
        [
            " | ".join(tokens),
            "$$$ ".join(tokens),
            " ".join(tokens[:3] * words),
            "!! ".join(tokens).upper(),
        ]
    )


def table(spark, rows: list[tuple], schema: str, partitions: int = 3) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema)).repartition(partitions)


def make_texts_df(spark, texts: list[str | None]) -> DataFrame:
    return table(spark, list(enumerate(texts)), "doc_id bigint, text string")


def write_corpus(folder, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(rows, CORPUS_SCHEMAS[name]), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def connect_duckdb(folder: str, name: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.from_arrow(pq.read_table(f"{folder}/{name}.parquet")).create(name)
    return connection


def make_edge_case_rows() -> list[tuple]:
    """Return documents covering nulls in every column, blank and very long texts, duplicate IDs and duplicate rows."""
    rng = random.Random(7)
    duplicate_row_text = prose(rng, 90)
    shared_text = prose(rng, 70)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "nul\x00 and\xa0no-break 🏠",
        "x" * 600_000,
        prose(rng, 90_000),
    ]
    rows = [(i - 2, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    rows += [(10, duplicate_row_text, None, None, None)] * 2
    rows += [
        (11, prose(rng, 60), "de", "books", 1),
        (11, shared_text, "de", "books", 2),
    ]
    return rows + [
        (None, shared_text, "en", "web", 3),
        (None, prose(rng, 55), "en", "", 4),
        (None,) * 5,
    ]


def make_edge_case_docs(spark) -> DataFrame:
    """Return `make_edge_case_rows` as a DataFrame with the `CLASHING_COLUMNS` added, each set to its own name."""
    docs = table(spark, make_edge_case_rows(), CORPUS_SCHEMAS["documents"])
    return docs.selectExpr("*", *(f"'{name}' AS `{name}`" for name in CLASHING_COLUMNS))


def assert_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> list:
    """Assert that `result_df` keeps the input schema and the `CLASHING_COLUMNS` values, and return its rows."""
    rows = result_df.collect()
    assert result_df.dtypes == input_df.dtypes and all(
        row[name] == name for row in rows for name in CLASHING_COLUMNS
    )
    return rows


def to_multiset(rows) -> Counter:
    return Counter(map(tuple, rows))


def _to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
