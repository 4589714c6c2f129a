"""Tests for the corpus pipeline, from raw documents to token IDs."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderloom.llm.byte_bpe import Vocabulary, decode_tokens
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    prose,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import crash_while_publishing, sort_rows, collect_sorted_rows, table

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_each_stage_removes_only_expected_documents(spark, draw, tmp_path):
    question = prose(draw, 15)
    original = prose(draw, 300)
    clean_docs = {
        n: (prose(draw, 60, lang), lang) for n, lang in enumerate(["aa", "dd"] * 15)
    }
    boilerplate = {"aa": "kaki kuma", "dd": "дани кора"}
    rows = [
        (n, f"{boilerplate[lang]}\n{text}", lang, f"site{n}", 0)
        for n, (text, lang) in clean_docs.items()
    ]
    edge_cases = [
        (40, original),
        (40, original),
        (None, prose(draw, 50)),
        (41, prose(draw, 200_000)),
    ]
    removed_by_stage = {
        "language_id": [(50, None), (51, ""), (52, "1 2 3"), (53, "漢字")],
        "line_dedup": [(54, "kaki kuma\n")],
        "near_dedup": [(55, original), (56, f"{original} kaki"), edge_cases.pop(0)],
        "decontamination": [(57, f"{prose(draw, 99)} {question.upper()}!")],
        "byte_bpe": [],
    }
    rows += edge_cases + sum(removed_by_stage.values(), [])
    corpus_dir = write_corpus(tmp_path, benchmark=[(1, question), (None, None)])
    docs = add_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "score", "n_removed", "kept", "spans"
    )

    expected_ids = [row[0] for row in rows]
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        assert set(collect_sorted_rows(docs, "score", "n_removed", "spans", "doc")) == {
            ("extra",) * 4
        }
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs = spark.read.parquet(f"{corpus_dir}/{name}")
        for doc_id, _ in removed_by_stage[name]:
            expected_ids.remove(doc_id)
        assert collect_sorted_rows(docs, "doc_id") == sort_rows(
            (doc_id,) for doc_id in expected_ids
        ), name

    decoded_df = decode_tokens(docs, Vocabulary.load()).where("lossless")
    expected = [(n, text) for n, (text, _) in clean_docs.items()] + edge_cases
    assert collect_sorted_rows(
        decoded_df.select("doc_id", F.col("decoded").cast("string"))
    ) == sort_rows(expected)
    line_dedup_df = spark.read.parquet(f"{corpus_dir}/line_dedup").where("doc_id < 30")
    assert line_dedup_df.where("n_chars <> length(text)").isEmpty()


def test_heavily_duplicated_article_is_encoded_once_in_full(spark, draw, tmp_path):
    article = "\n".join(prose(draw, 50) for _ in range(8))
    copies = [article] * 12 + [f"{article} {prose(draw, 2)}" for _ in range(3)]
    rows = [(n, text, "aa", f"site{n}", len(text)) for n, text in enumerate(copies)]
    tokens_df = corpus_pipeline.run(spark, write_corpus(tmp_path, rows))
    decoded_df = decode_tokens(tokens_df, Vocabulary.load())
    assert collect_sorted_rows(decoded_df, "doc_id", "decoded") == [
        (0, article.encode())
    ]


def test_all_stages_run_on_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(tmp_path), f"{tmp_path}/out"
    ).isEmpty()
    assert {path.name for path in (tmp_path / "out").iterdir()} == set(STAGE_NAMES)


def test_interrupted_run_resumes_and_rejects_different_input(
    spark, tmp_path, monkeypatch
):
    executed_stages = []

    def make_filter_stage(excluded_id):
        def stage(spark, docs, sf_dir):
            executed_stages.append(excluded_id)
            return docs.where(F.col("doc_id") != excluded_id)

        return f"without_{excluded_id}", stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_filter_stage(0), make_filter_stage(1), make_filter_stage(2)],
    )
    corpus_dir = write_corpus(tmp_path, [(n, "text") for n in range(4)])
    output_dir = f"{tmp_path}/out"
    with crash_while_publishing("without_1"):
        corpus_pipeline.run(spark, corpus_dir, output_dir)
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir, output_dir), "doc_id"
    ) == [(3,)]
    assert executed_stages == [0, 1, 1, 2]

    (tmp_path / "other").mkdir()
    with pytest.raises(FileExistsError, match="was made from"):
        corpus_pipeline.run(spark, write_corpus(tmp_path / "other"), output_dir)
