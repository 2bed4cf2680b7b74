"""Tests for secret scanning. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from speclink.llm import queries
from speclink.llm.secret_scan import find_secrets, redact_secrets, with_secret_spans
from tests.support import to_multiset, physical_plan

SCHEMA = "doc_id long, source string, text string"


def make_fake_token(seed: int, prefix: str = "ghp_") -> str:
    return (
        prefix
        + "aZ7"
        + "".join(random.Random(seed).choices("ghjkmnpqGHJKMNPQ23456789", k=22))
    )


def reference_base_spans(text: str) -> list[str]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]


@pytest.fixture
def scan(spark):
    def scan_rows(rows):
        documents = spark.createDataFrame(rows, SCHEMA)
        return documents, find_secrets(documents, "doc_id", "source")

    return scan_rows


def test_base_spans_match_reference_regexes(spark, tmp_path, sample_documents):
    rng = random.Random(1)
    parts = [
        "token",
        "API_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "AKIA",
        "0123456789ab",
        "Q" * 8,
        "é",
        "\U0001f511",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500)]
    texts += [
        None,
        "",
        "\U0001f511 passwd=abcdef " * 30_000,
        "a" * 500_000,
        *(row["text"] for row in sample_documents),
    ]
    rows = [(doc_id, "site", text) for doc_id, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    result = queries.list_secret_spans(spark, str(tmp_path))
    actual = result.collect()
    assert len(actual) == len(texts) and not re.search(
        "Python|Arrow|Pandas", physical_plan(result)
    )
    for row in actual:
        spans = reference_base_spans(texts[row.doc_id] or "")
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert set(spans) <= set(row.spans.split(","))


def test_owner_count_distinguishes_examples_from_live_credentials(scan):
    example_token = make_fake_token(1)
    live_token = make_fake_token(2)
    rows = [
        (doc_id, f"owner{doc_id % 3}", f"use {example_token} or {example_token}")
        for doc_id in range(6)
    ]
    rows += [(doc_id, "owner0", f"ours is {live_token}") for doc_id in range(10, 210)]
    rows += [(300, None, "ghp_" + "x" * 30), (301, None, "password = changeme1")]
    findings = scan(rows)[1].select(
        "kind", "n_repositories", "n_owners", "verdict", "reported"
    )
    assert set(findings.collect()) == {
        ("service", 6, 3, "example", False),
        ("service", 200, 1, "live", True),
        ("service", 1, 1, "placeholder", False),
        ("assign", 1, 1, "placeholder", True),
    }


def test_finding_includes_match_and_secret_offsets(scan):
    text = "é Token: 'abc123' é"
    (finding,) = scan([(1, "a", text)])[1].collect()
    assert (
        text[finding.match_start : finding.end],
        text[finding.start : finding.end],
    ) == ("Token: 'abc123", "abc123")


def test_detects_extended_formats_at_correct_offsets(scan):
    body = make_fake_token(3, prefix="")
    secrets = {
        "web_token": ("", f"eyJ{body}.{body}.{body}", ""),
        "bearer": ("Bearer ", body, ""),
        "url_password": ("db://me:", body, "@host.test"),
        "private_key": (
            "-----BEGIN EC PRIVATE KEY-----",
            f"\n{body}\n{body}\n",
            "-----END",
        ),
        "opaque": ("", body + body, ""),
    }
    text = " é ".join(map("".join, secrets.values()))
    actual = {
        row.kind: text[row.start : row.end]
        for row in scan([(1, "a", text)])[1].where("reported").collect()
    }
    assert actual == {kind: secret for kind, (_, secret, _) in secrets.items()}


def test_redaction_handles_overlaps_nulls_duplicates_and_column_collisions(scan):
    hex_secret = "0a1b2c3d4e5f" * 2
    redacted_by_text = {
        f'é token = "x{hex_secret}y" \U0001f511 {hex_secret}': 'é token = "<SECRET>" \U0001f511 <SECRET>',
        f"{hex_secret} end": "<SECRET> end",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    rows = [
        (doc_id, source, text)
        for text in redacted_by_text
        for doc_id, source in [(1, "a"), (1, "a"), (1, "b"), (None, None)]
    ]
    documents, findings = scan(rows)
    documents = documents.selectExpr("*", "1 AS row_key", "2 AS cuts", "3 AS spans")
    assert to_multiset(redact_secrets(documents, findings)) == to_multiset(
        [(*row[:2], redacted_by_text[row[2]], 1, 2, 3) for row in rows]
    )
    span_counts = with_secret_spans(documents, findings).selectExpr("size(spans)")
    assert to_multiset(span_counts) == {(3,): 4, (1,): 4, (0,): 12}


def test_empty_table(scan):
    documents, findings = scan([])
    assert findings.collect() == redact_secrets(documents, findings).collect() == []
