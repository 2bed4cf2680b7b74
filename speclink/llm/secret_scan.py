"""Detect credentials and distinguish live secrets from examples by how widely they occur in the corpus.

A key from a tutorial appears in the repositories of many unrelated owners, while a leaked key is limited to one owner
however often it is copied. Candidates are therefore hashed and counted over distinct repositories and owners.
Only built-in Spark expressions are used, and stored or shuffled candidates never contain the plaintext secret.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    isnull,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_like,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from speclink.llm.batches import row_key, unused_column_name, sanitize_text
from speclink.llm.skew import salted_lookup_join
from speclink.llm.sparse_joins import join_sparse
from speclink.operators.checkpoints import materialize

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


class Detector(NamedTuple):
    """A Java regex whose capture ``group`` is the secret and must end the match.

    Secrets shorter than ``min_length`` are dropped. Findings from a ``base`` detector are always reported; other
    findings are reported only if classified as live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    base: bool = False


# Base detectors (assignments, access key ids, long hex strings), followed by other published credential formats.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        base=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}", base=True),
    Detector("hex", r"[0-9a-f]{24,}", base=True),
    Detector(
        "service",
        r"(?<![\w-])(?:gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza|npm_)[\w-]{20,}",
    ),
    Detector("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{10,}+\.[\w-]{10,}+\.[\w-]{10,}"),
    Detector("bearer", r"Bearer\x20++([\w.~+/-]{20,}=*)", group=1),
    Detector("url_password", r"://[^\s:/@]++:([^\s/@]{6,}+)(?=@)", group=1),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s\\]{40,}+)(?=-----END)",
        group=1,
    ),
    Detector(
        "opaque",
        r"(?<![^\W_])(?=[^\W_]{32})(?=[A-Za-z]*+\d)(?=[A-Z\d]*+[a-z])(?=[a-z\d]*+[A-Z])[^\W_]+",
    ),
)

# Common dummy values used in place of real credentials.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|password|12345678|abcdefgh|(.)\1{5}"


def _is_plausible_secret(secret: Column) -> Column:
    has_diverse_chars = size(array_distinct(split(secret, ""))) >= 6
    return (
        has_diverse_chars
        & secret.rlike("[A-Za-z]")
        & secret.rlike("[0-9]|[a-z][A-Z]")
        & ~secret.rlike(_PLACEHOLDER_PATTERN)
    )


def _extract_matches(detector: Detector, detector_index: int) -> Column:
    """Extract all matches in ``text``, each with the unmatched text preceding it. Return null if there are none."""
    pattern = lit(detector.pattern)
    matches = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, detector.group).alias("secret"),
    )
    metadata = {
        "detector": detector_index,
        "kind": detector.kind,
        "base": detector.base,
        "min_length": detector.min_length,
    }
    fields = [lit(value).alias(name) for name, value in metadata.items()]
    return when(regexp_like("text", pattern), struct(*fields, matches.alias("matches")))


def _find_candidates(texts: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per match. Offsets are running sums of gap and match lengths, so cost is linear in text size."""
    source_columns = ["row_key", "owner", "repository"]
    detector_matches = explode(
        array(
            *(
                _extract_matches(detector, index)
                for index, detector in enumerate(detectors)
            )
        )
    )
    matches = (
        texts.select(*source_columns, detector_matches.alias("found"))
        .filter("found IS NOT NULL")
        .select(*source_columns, "found.*")
        .select(
            *source_columns,
            "detector",
            "kind",
            "base",
            "min_length",
            posexplode("matches").alias("number", "match"),
        )
        .filter("match.whole IS NOT NULL")
    )
    consumed_text = concat("match.gap", "match.whole")
    secret = col("match.secret")
    derived_columns = {
        "chars_passed": length(consumed_text),
        "bytes_passed": octet_length(consumed_text),
        "match_chars": length("match.whole"),
        "n_chars": length(secret),
        "n_bytes": octet_length(secret),
        "secret_hash": sha2(secret, 256),
        "looks_live": _is_plausible_secret(secret),
    }
    offset_window = Window.partitionBy(*source_columns, "detector").orderBy("number")
    return (
        matches.withColumns(derived_columns)
        .drop("match")
        .distinct()
        .withColumns(
            {
                "end": F.sum("chars_passed").over(offset_window),
                "end_byte": F.sum("bytes_passed").over(offset_window),
            }
        )
        .filter("n_chars >= min_length")
        .withColumns(
            {"start": expr("end - n_chars"), "start_byte": expr("end_byte - n_bytes")}
        )
        .withColumn("match_start", expr("end - match_chars"))
        .drop(
            "min_length",
            "number",
            "chars_passed",
            "bytes_passed",
            "match_chars",
            "n_chars",
            "n_bytes",
        )
    )


def _count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per secret, aggregating in stages to limit skew from common secrets."""
    occurrences = candidates.select("secret_hash", "owner", "repository").distinct()
    per_owner = occurrences.groupBy("secret_hash", "owner").count()
    return per_owner.groupBy("secret_hash").agg(
        F.sum("count").alias("n_repositories"), count("*").alias("n_owners")
    )


def find_secrets(
    documents: DataFrame,
    repository_column: str,
    owner_column: str,
    detectors: Sequence[Detector] = DETECTORS,
    example_owners: int = 3,
    example_repositories: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan the full texts and return one row per candidate secret, with a ``verdict`` and a ``reported`` flag.

    A secret found across at least ``example_owners`` owners and ``example_repositories`` repositories is an
    ``example``. Any other is ``live`` if it looks generated, and otherwise a ``placeholder``. The secret spans
    ``start`` to ``end``; the full match, which may include a prefix such as ``token =``, begins at ``match_start``.
    Offsets are in code points, 0-based and end-exclusive. ``row_key.id`` is the document id.

    Null and empty texts have no candidates. Null counts as one owner and as one repository per owner.
    Candidates from duplicate rows are deduplicated. Columns other than those named are ignored.
    """
    texts = documents.select(
        row_key(id_column, text_column),
        owner_column,
        repository_column,
        sanitize_text(text_column),
    )
    candidates = materialize(
        _find_candidates(
            texts.toDF("row_key", "owner", "repository", "text"), detectors
        )
    )
    is_example = (col("n_owners") >= example_owners) & (
        col("n_repositories") >= example_repositories
    )
    return (
        salted_lookup_join(
            candidates,
            _count_repositories_and_owners(candidates),
            ["secret_hash"],
            spread_by="row_key",
        )
        .withColumn(
            "verdict",
            when(is_example, EXAMPLE)
            .when(col("looks_live"), LIVE)
            .otherwise(PLACEHOLDER),
        )
        .withColumn("reported", col("base") | (col("verdict") == LIVE))
        .drop("looks_live")
    )


def with_secret_spans(
    documents: DataFrame,
    findings: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add or replace ``spans``: each row's reported findings sorted by ``match_start`` and detector, empty if none."""
    span = struct("match_start", "detector", "start", "end", "kind", "base", "verdict")
    spans = (
        findings.filter("reported")
        .groupBy("row_key")
        .agg(sort_array(collect_set(span)))
    )
    key_column = unused_column_name(documents, "row_key")
    spans_column = unused_column_name(documents, "attached")
    joined = documents.withColumn(key_column, row_key(id_column, text_column)).join(
        spans.toDF(key_column, spans_column), key_column, "left"
    )
    return joined.withColumn("spans", coalesce(spans_column, array())).drop(
        key_column, spans_column
    )


def redact_secrets(
    documents: DataFrame,
    findings: DataFrame,
    marker: str = "<SECRET>",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace reported findings with ``marker``, merging adjacent or overlapping spans.

    All rows are preserved. Other columns, and texts without findings (including null texts), are unchanged.
    """
    spans = materialize(
        findings.filter("reported").select("row_key", "start_byte", "end_byte")
    )
    preceding_window = (
        Window.partitionBy("row_key")
        .orderBy("start_byte")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = expr(
        "IF(covered >= start_byte, NULL, struct(ifnull(covered, 0) AS start, start_byte AS end))"
    )
    retained_ranges = (
        spans.withColumn("covered", F.max("end_byte").over(preceding_window))
        .groupBy("row_key")
        .agg(
            struct(
                sort_array(collect_list(gap)).alias("gaps"),
                F.max("end_byte").alias("rest"),
            )
        )
    )
    ranges_column = unused_column_name(documents, "cuts")

    def redact_bytes(text_bytes: Column) -> Column:
        trailing_gap = struct(
            col(ranges_column)["rest"].alias("start"),
            length(text_bytes).cast("long").alias("end"),
        )
        gaps = array_append(col(ranges_column)["gaps"], trailing_gap)
        segments = transform(
            gaps,
            lambda gap: text_bytes.substr(
                gap["start"] + 1, gap["end"] - gap["start"]
            ).cast("string"),
        )
        return array_join(segments, marker)

    # Slicing bytes avoids counting characters from the start. The one-element array ensures the cast runs only once.
    redacted = transform(
        array(sanitize_text(text_column).cast("binary")), redact_bytes
    )[0]
    join_key = row_key(id_column, text_column)
    joined = join_sparse(
        documents,
        join_key,
        retained_ranges.toDF("row_key", ranges_column),
        "left",
        spans.count(),
        row_bytes=40,
    )
    return joined.withColumn(
        text_column, when(isnull(ranges_column), col(text_column)).otherwise(redacted)
    ).drop(ranges_column)
