"""Tests that encoding and decoding match the SentencePiece library."""

from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from speclink.llm import pieces, queries


@pytest.fixture(scope="module")
def model_path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL_FILE)


@pytest.fixture(scope="module")
def model() -> pieces.SentencePieceModel:
    return pieces.load_model()


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(model_path))


@pytest.fixture
def assert_like_library(documents_of, model, library):
    def assert_parity(*texts):
        encoded = documents_of(*texts).withColumn("ids", pieces.encode("text", model))
        for row in encoded.withColumn("decoded", pieces.decode("ids", model)).collect():
            expected_ids = library.encode(row.text or "", add_eos=True)
            assert (
                row.ids == expected_ids,
                row.decoded == library.decode(expected_ids),
            ) == (True, True), repr(row.text)[:80]

    return assert_parity


def test_edge_case_texts(assert_like_library):
    assert_like_library(
        None,
        "",
        " ",
        "  a  b ",
        "\u2581x\u2581\u2581",
        "<s></s><unk><0x41>",
        "\0\t\r\n",
        "\ufeff",
        "a",
        "a",
    )


def test_random_texts_with_mixed_scripts_whitespace_and_merge_ties(assert_like_library):
    rng = random.Random(1)
    parts = [
        *"aaab  =-.\n01é中\U0001f9ea\U00013000\u2581\ufffd\u0301",
        "the",
        "ing",
        " " * 15,
        "привет",
    ]
    assert_like_library(
        *("".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(3000))
    )


def test_very_long_texts_and_words(assert_like_library):
    rng = random.Random(2)
    assert_like_library(
        "word " * 400_000,
        "a" * 300_001,
        "x" + " " * 200_003 + "the",
        "abc" * 50_000,
        "".join(rng.choices("ACGT", k=20_000)),
        "".join(
            rng.choices(
                ["the", "re", "ation", "s", "中", "\U00013000", "=" * 9], k=8000
            )
        ),
        *("=" * size for size in range(250, 262)),
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(3)
    candidate_ids = [
        0,
        1,
        2,
        3 + 0x20,
        3 + 0xC3,
        3 + 0xA9,
        3 + 0xE4,
        3 + 0xB8,
        3 + 0xFF,
        259,
        264,
        28705,
        31999,
    ]
    sequences = [(rng.choices(candidate_ids, k=rng.randrange(7)),) for _ in range(2000)]
    for ids, text in (
        spark.createDataFrame(sequences, "ids array<int>")
        .select("*", pieces.decode("ids", model))
        .collect()
    ):
        assert text == (library.decode(ids) if ids else ""), ids


def test_null_and_out_of_vocabulary_ids_decode_as_unknown(spark, model, library):
    sequences = spark.createDataFrame(
        [(None,), ([None],), ([-1],), ([2**40],)], "ids array<long>"
    )
    assert [
        row[0] for row in sequences.select(pieces.decode("ids", model)).collect()
    ] == ["", *[library.decode([0])] * 3]


def test_bos_and_eos_tokens_are_optional(documents_of, model, library):
    ids = pieces.encode("text", model, add_start=True, add_end=False)
    actual = [
        row[0]
        for row in documents_of("", "hello", None).coalesce(1).select(ids).collect()
    ]
    assert actual == library.encode(["", "hello", ""], add_bos=True)


def test_invalid_utf8_bytes_become_replacement_characters(spark, model, library):
    malformed_text = lit(b"a\xffb").cast("string")  # Intentionally invalid UTF-8
    assert spark.range(1).select(
        pieces.encode(malformed_text, model, add_end=False)
    ).first()[0] == library.encode("a\ufffdb")


def test_empty_table(documents_of, model):
    assert (
        documents_of()
        .select(pieces.decode(pieces.encode("text", model), model))
        .collect()
        == []
    )


def test_rejects_model_with_unsupported_normalization(model_path, tmp_path):
    proto = ModelProto.FromString(model_path.read_bytes())
    proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="white space kept"):
        pieces.load_model(str(tmp_path / "other.model"))


def test_round_trip_query(spark, larger_sample_dir, sample_documents, library):
    def build_expected_row(document):
        ids = library.encode(document["text"] or "", add_eos=True)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), library.decode(ids))
        )
        return (document["doc_id"], len(ids), *digests)

    assert sorted(
        queries.tokenizer_round_trip(spark, larger_sample_dir).collect()
    ) == sorted(map(build_expected_row, sample_documents))
