"""Tests for the corpus pipeline on sample documents. The injected cases and the credential are synthetic."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from speclink.llm import sparse_joins
from speclink.llm.pieces import DEFAULT_MODEL_FILE
from speclink.operators.checkpoints import materialize
from speclink.sources import files
from tests.support import to_multiset


@pytest.fixture
def folder_of(tmp_path, sample_dir):
    """Return a factory that writes the sample benchmark and the given documents to a data directory."""

    def write_tables(rows: list[dict]) -> str:
        pq.write_table(
            pq.read_table(f"{sample_dir}/benchmark.parquet"),
            tmp_path / "benchmark.parquet",
        )
        documents = pa.Table.from_pylist(
            rows, pq.read_schema(f"{sample_dir}/documents.parquet")
        )
        pq.write_table(documents, tmp_path / "documents.parquet")
        return str(tmp_path)

    return write_tables


@pytest.mark.parametrize(
    "broadcast_bytes",
    [sparse_joins.MOST_BROADCAST_BYTES, 0],
    ids=["small", "as-if-large"],
)
def test_each_stage_affects_only_its_target_rows(
    spark, sample_dir, sample_documents, folder_of, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(sparse_joins, "MOST_BROADCAST_BYTES", broadcast_bytes)
    words = (
        " ".join(row["text"] for row in sample_documents if row["lang"] == "en")
        .lower()
        .split()
    )
    words = [word for word in words if word.isalpha()]
    clean = {i: " ".join(words[i::997]) for i in range(30)} | {
        30: " ".join(words[::-1])
    }
    leaked_text = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"][2].as_py()
    dropped_by_stage = {
        "language_id": {
            100: None,
            101: "",
            102: "12 34",
            103: "Это совсем другой язык",
        },
        "near_duplicates": {
            110: clean[0],
            111: clean[1].upper() + " more",
            2: clean[2],
        },
        "decontamination": {120: f"{' '.join(words[50::997])} {leaked_text}"},
    }
    secret_template = " ".join(words[60::997]) + " password = {}"
    texts = [
        *clean.items(),
        (None, secret_template.format("n0tArealOne")),
        *(row for rows in dropped_by_stage.values() for row in rows.items()),
    ]
    input_dir = folder_of(
        [
            {"doc_id": doc_id, "text": text, "lang": "en" if doc_id in clean else None}
            for doc_id, text in texts
        ]
    )

    docs = spark.read.parquet(f"{input_dir}/documents.parquet").selectExpr(
        "*", "1 score", "2 kept", "3 token_ids", "4 id"
    )
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage_input = docs
        docs = materialize(stage(spark, docs, input_dir))
        assert to_multiset(stage_input.select("doc_id")) == to_multiset(
            docs.select("doc_id")
        ) + to_multiset(zip(dropped_by_stage.get(name, []))), name

    tokenizer = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE))
    )
    expected = clean | {None: secret_template.format("<SECRET>")}
    for row in docs.collect():
        assert row.token_ids == tokenizer.encode(expected[row.doc_id], add_eos=True)
        assert row.round_trips and row.n_tokens == len(row.token_ids)


def test_no_documents(spark, folder_of):
    assert corpus_pipeline.run(spark, folder_of([])).collect() == []


def test_deletes_intermediate_results(spark, folder_of, monkeypatch):
    input_files = []

    def append_marker(spark, docs, sf_dir):
        input_files.append(docs.inputFiles()[0])
        return docs.selectExpr("doc_id", "text || '!' AS text")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("mark", append_marker)] * 3)
    assert corpus_pipeline.run(
        spark, folder_of([{"doc_id": 1, "text": "a"}])
    ).collect() == [(1, "a!!!")]
    assert [files.exists(spark, path) for path in input_files] == [True, False, False]
