"""Tests for the predefined queries and the corpus pipeline on the sample corpus."""

import os
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql.classic.dataframe import DataFrame
from tokenizers import Tokenizer

import corpus_pipeline
from marketmill.llm import packing, queries, sql
from marketmill.llm.rows import stored
from tests.llm.corpora import row_counts, make_corpus, edge_case_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.balanced_shards,
        queries.line_quality,
        queries.source_mix,
        queries.pseudonymized_texts,
    ],
)
def test_query_returns_one_row_per_document_without_python_tasks(
    spark, small_dir, monkeypatch, query
):
    monkeypatch.delattr(DataFrame, "rdd")
    monkeypatch.setattr("pyspark.sql.udf._wrap_function", None)
    docs = queries.read(spark, small_dir, "documents")
    assert row_counts(query(spark, small_dir).checkpoint(), "doc_id") == row_counts(
        docs, "doc_id"
    )


def test_shard_sizes_and_checksums(spark, small_dir):
    texts = row_counts(queries.read(spark, small_dir, "documents"), "doc_id", "text")
    expected = {
        (i, len(text.encode()) + 1, zlib.crc32(text.encode())) for i, text in texts
    }
    shards = queries.balanced_shards(spark, small_dir)
    assert set(row_counts(shards, "doc_id", "size", "text_crc32")) == expected


def test_training_sequences_can_be_assembled_from_final_stage_output(spark, small_dir):
    packed = corpus_pipeline.pack_sequences(
        spark, make_corpus(spark, edge_case_rows()), small_dir
    )
    actual = Counter()
    for row in packing.assemble_sequences(packed).collect():
        chunks = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        actual.update(zip(row.doc_ids, map(tuple, chunks)))

    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    seq_len = queries.SEQUENCE_TOKENS
    expected = Counter()
    for doc_id, text in edge_case_rows():
        ids = (
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            queries.END_OF_DOCUMENT,
        )
        expected.update(
            (doc_id, ids[i : i + seq_len]) for i in range(0, len(ids), seq_len)
        )
    assert actual == expected


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["empty", "odd"])
@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_case_input(spark, small_dir, stage, rows):
    docs = make_corpus(spark, [(*row, None, None) for row in rows])
    result = stored(stage(spark, docs, small_dir), "stage")
    assert stage is corpus_pipeline.pack_sequences or result.dtypes == docs.dtypes
    assert result.isEmpty() == (not rows)
    assert set(row_counts(result, "doc_id")) <= set(row_counts(docs, "doc_id"))
