"""Jobs that run each corpus operator on a full table. Each job takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from griya.llm import chat, recipe
from griya.llm.minhash import CirculantMinHash
from griya.llm.near_duplicates import NearDuplicateDetector
from griya.llm.packing import with_offsets
from griya.llm.quality_rules import MAX_REPEAT_PERCENT, MIN_WORDS, Cascade
from griya.llm.search import PivotIndex, quantize
from griya.llm.substrings import SubstringDedup
from griya.llm.tables import read_corpus
from griya.llm.toxicity import ToxicityModel
from griya.llm.warc import WarcWriter, read_warc, resolve_revisits
from griya.runtime import checkpointed, resolve_output_folder


def mix_to_target_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights and report the number of words sampled from each document."""
    return recipe.build_mixture(_read_documents(spark, data_dir)).usage()


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity from 0 (harmless) to 2 (severe) and flag it if likely `toxic`.

    The labels are binary, so toxic documents are graded 1 or 2 by how many indicative terms they contain.
    """
    docs = _read_documents(spark, data_dir)
    model = ToxicityModel.fit(
        docs, read_corpus(spark, data_dir, "labels"), "toxic", split_top_grade=True
    )
    return model.score(docs).selectExpr(
        "doc_id", "severity", "grade", "toxic_chance", "grade > 0 AS toxic"
    )


def find_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate cluster and mark the smallest id in each cluster as `kept`."""
    return NearDuplicateDetector(CirculantMinHash(threshold)).classes(
        _read_documents(spark, data_dir)
    )


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the assistant's spans as the loss mask."""
    return chat.format_conversations(read_corpus(spark, data_dir, "conversations"))


def audit_chat_format(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the turns and loss text back from the output, and return digests of both.

    Digests cover whole conversations, so a single-part conversation is formatted in the same task that hashes it.
    """
    parts = chat.format_conversations(turns.repartition("conv_id")).select(
        "conv_id",
        F.struct(
            "part",
            chat.parse_turns(F.col("text")).alias("turns"),
            F.array_join(
                chat.extract_loss_texts(F.col("text"), F.col("loss_spans")), ""
            ).alias("loss"),
        ).alias("read"),
        F.length("text").alias("chars"),
    )
    conversations = parts.groupBy("conv_id").agg(
        F.expr("sort_array(collect_list(read)) AS parts"),
        F.expr("sum(chars) AS formatted_chars"),
    )
    return conversations.selectExpr(
        "*", "flatten(parts.turns) AS turns", "array_join(parts.loss, '') AS loss"
    ).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first, and report each document's text and removals."""
    return SubstringDedup().report(_read_documents(spark, data_dir))


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives to a new `warc` folder in `out_dir`, then read back and list the records."""
    warc_dir = f"{resolve_output_folder(spark, out_dir)}/warc"
    WarcWriter().write(
        read_corpus(spark, data_dir, "pages", spread_by="page_id"), warc_dir
    )
    records = resolve_revisits(
        checkpointed(read_warc(spark, warc_dir).drop("payload", "url"))
    )
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def find_top_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """For every `query_every`-th embedding, find the `k` others with the highest inner product at 1/256 precision."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % query_every == 0)
    index = PivotIndex.build(quantize(embeddings, "vec_id", "embedding", 256))
    return index.search(quantize(queries, "vec_id", "embedding", 256), k)


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    docs = _read_documents(spark, data_dir)
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words AS base_failed"
    return (
        Cascade.plan(docs, report=count_columns)
        .apply(docs)
        .selectExpr("doc_id", *count_columns, base_failed, "kept")
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, its predicted label, and its holdout flag."""
    scored = recipe.train_quality_classifier(spark, data_dir).score(
        _read_documents(spark, data_dir)
    )
    predicted = f"int(score >= {recipe.MIN_QUALITY}D) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{recipe.HOLDOUT_CONDITION} AS held_out", "score", predicted
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences and return each piece's position and a checksum of its token ids."""
    pieces = recipe.build_packer(tokenizer_dir).pieces(_read_documents(spark, data_dir))
    return with_offsets(
        pieces.selectExpr(
            "doc_id",
            "start",
            "length",
            "crc32(ids) AS ids_crc32",
            "doc_tokens",
            "sequence_id",
            "place",
        )
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents", spread_by="doc_id")


JOBS = (
    apply_quality_rules,
    score_quality,
    score_toxicity,
    find_near_duplicates,
    remove_repeated_passages,
    mix_to_target_weights,
    pack_documents,
    format_chats,
    archive_pages,
    find_top_neighbours,
)
