import json
import zlib

import numpy as np
import pytest

import corpus_pipeline
from lanecast.llm.token_shards import read_documents
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)


def write_tables(spark, output_dir, docs_df, labels, items) -> str:
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, plain_ids):
    languages = ["en"] * 120 + ["de"] * 20 + ["fr"] * 20
    clean = {
        100 + i: (generate_text(i, 120, lang), lang) for i, lang in enumerate(languages)
    }
    # Deliberately corrupted text.
    low_quality = {
        300 + i: (" ".join(f"{word.upper()}###" for word in words(i, 90)), "en")
        for i in range(40)
    }
    duplicates = {400: clean[100], 401: (clean[101][0] + " more", "en")}
    contaminated = {
        500: (
            f"{generate_text('a', 50)} {generate_text('item', 25)} {generate_text('b', 50)}",
            "en",
        )
    }
    rows = [
        (doc_id, *rest)
        for doc_id, rest in (clean | low_quality | duplicates | contaminated).items()
    ] + edge_case_rows()
    labels = [(doc_id, int(doc_id in clean)) for doc_id in [*clean, *low_quality][::2]]
    docs_df = with_conflicting_columns(documents(spark, rows))
    tables_dir = write_tables(
        spark, tmp_path, docs_df, labels, [(1, generate_text("item", 25))]
    )

    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, tables_dir).write.parquet(f"{tmp_path}/{name}")
        input_df = docs_df
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        input_rows, output_rows = set(input_df.collect()), set(docs_df.collect())
        assert docs_df.dtypes == input_df.dtypes and output_rows <= input_rows
        dropped_ids[name] = {row.doc_id for row in input_rows - output_rows} - {
            row[0] for row in edge_case_rows()
        }
    assert (dropped_ids["quality"], dropped_ids["near_duplicates"]) == (
        low_quality.keys(),
        duplicates.keys(),
    )
    assert dropped_ids["decontamination"] == contaminated.keys()
    assert sum(clean[doc_id][1] == "en" for doc_id in dropped_ids["mixing"]) > 10

    index_df = corpus_pipeline.write_tokens(
        spark, docs_df, tables_dir, f"{tmp_path}/store"
    )
    stored_rows = read_documents(spark, f"{tmp_path}/store").collect()
    assert index_df.count() == len(output_rows)
    assert sorted(
        np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows
    ) == sorted([*plain_ids(row.text), 0] for row in output_rows)


def test_interrupted_build_resumes_after_last_completed_stage(
    spark, tables, tmp_path, monkeypatch, capsys
):
    def interrupt(*_):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    failing_stages = [(name, interrupt) for name, _ in stages]
    expected = corpus_pipeline.run(spark, tables).collect()
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.build_corpus(spark, tables, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    corpus_pipeline.main(["--tables", tables, "--output", str(tmp_path)])

    stored_rows = read_documents(spark, f"{tmp_path}/token_ids").collect()
    assert sorted((*row[:3], zlib.crc32(row.ids)) for row in stored_rows) == sorted(
        expected
    )
    counts = json.loads(capsys.readouterr().out)
    assert (
        counts["documents"]
        > counts["quality"]
        > counts["near_duplicates"]
        > counts["decontamination"]
    )
    assert counts["mixing"] == counts["token_ids"] == len(expected)


def test_empty_input_returns_no_rows(spark, tmp_path, no_docs):
    result_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, no_docs, [], [])
    )
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.isEmpty()
    )
