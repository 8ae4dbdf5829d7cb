"""End-to-end tests for the corpus pipeline. All texts are synthetic."""

import random
import runpy
from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    assert_columns_preserved,
    junk,
    make_edge_case_docs,
    prose,
    words_of,
    write_corpus,
)
from tests.llm.test_packing import encode_texts


def write_synthetic_corpus(base_dir) -> tuple[str, list[str], str]:
    """Write 90 clean documents, 40 low-quality ones, two duplicates and three that share a passage, in ID order."""
    rng = random.Random(1)
    passage = prose(rng, 51)
    texts = [prose(rng, rng.randrange(40, 400)) for _ in range(90)] + [
        junk(rng, 100) for _ in range(40)
    ]
    texts += [texts[0], f"{texts[1]} more"]
    texts += [f"{prose(rng, 80)} x{n} {passage} y{n} {prose(rng, 80)}" for n in "abc"]
    docs = [
        (n, text, "en", f"source {n % 4}", len(text)) for n, text in enumerate(texts)
    ]
    return (
        write_corpus(
            base_dir, documents=docs, labels=[(n, int(n < 90), 0) for n in range(130)]
        ),
        texts,
        passage,
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir, texts, passage = write_synthetic_corpus(tmp_path)
    sequences = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").collect()
    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/out/{name}").collect()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    filtered, deduplicated, passages_removed, mixed = (
        {row.doc_id: row.text for row in rows} for rows in stage_outputs
    )

    assert filtered == {n: text for n, text in enumerate(texts) if not 90 <= n < 130}
    assert deduplicated == {
        n: text for n, text in filtered.items() if n not in (130, 131)
    }
    assert passages_removed == {
        n: text.replace(f"{passage} ", "") if n > 132 else text
        for n, text in deduplicated.items()
    }
    words_before, words_after = (
        sum(len(words_of(row.text)) for row in rows) for rows in stage_outputs[2:]
    )
    assert (
        abs(words_after - 1.5 * words_before) <= 2
        and mixed.keys() <= passages_removed.keys()
    )
    assert max(Counter(row.doc_id for row in stage_outputs[3]).values()) == 2
    assert all(
        row.n_chars == len(row.text) and len(row) == 5
        for rows in stage_outputs
        for row in rows
    )
    expected_tokens = sum(
        len(ids) + 1 for ids in encode_texts([row.text for row in stage_outputs[3]])
    )
    assert sum(row.n_tokens for row in sequences) == expected_tokens


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    data_dir = write_synthetic_corpus(tmp_path)[0]
    docs = make_edge_case_docs(spark)
    *upstream_stages, (_, final_stage) = corpus_pipeline.STAGES
    for _, stage in upstream_stages:
        assert 4 in {
            row.doc_id
            for row in assert_columns_preserved(stage(spark, docs, data_dir), docs)
        }
    assert None in {
        doc_id
        for row in final_stage(spark, docs, data_dir).collect()
        for doc_id in row.doc_ids
    }


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, documents=[], labels=[])
        ).count()
        == 0
    )


def test_cli_lists_corpus_jobs(monkeypatch, capsys):
    monkeypatch.setattr("sys.argv", ["griya.llm", "list"])
    runpy.run_module("griya.llm", run_name="__main__")
    assert len(capsys.readouterr().out.splitlines()) == 10
