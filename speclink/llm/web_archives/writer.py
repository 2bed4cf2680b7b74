"""Write pages to WACZ packages, deduplicating payloads.

Each task streams uniquely named packages to shared storage. Spark then commits a manifest listing only packages
from successful task attempts, so orphaned files left by a lost executor are never read.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
)

from speclink.llm.batches import slice_by_size, sanitize_text
from speclink.llm.skew import with_group_aggregates
from speclink.llm.sparse_joins import join_sparse
from speclink.llm.web_archives.reader import MANIFEST, list_packages
from speclink.llm.web_archives.records import (
    PAGE_ID_HEADER,
    RESPONSE,
    REVISIT,
    encode_record,
    payload_digest,
)
from speclink.llm.web_archives.storage import qualify_path, resolve_filesystem
from speclink.operators.checkpoints import materialize
from speclink.sources.tables import SUCCESS_MARKER_OPTIONS

_WARC_FILE = "data.warc.gz"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Profile URI defined by the WARC standard for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URL = re.compile(r"[\s\x00-\x1f\x7f]")
_HOST_AND_REST = re.compile(r"[a-z]+://(?:www\d*\.)?([^/?#]*)/?([^#]*)")


def _surt_key(url: str) -> str:
    """Return the URL's SURT key, with host labels reversed so a sorted index groups entries by site."""
    match = _HOST_AND_REST.match(url.lower())
    return (
        f"{','.join(reversed(quote(match[1], ':').split('.')))})/{match[2]}"
        if match
        else quote(url, ":/")
    )


def _build_record(page: dict, date: str) -> tuple[bytes, dict]:
    """Build a page's WARC record and its index entry, without the filename, offset and length."""
    url = (
        _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), page["url"])
        or page["record_id"][1:-1]
    )
    digest = f"sha1:{payload_digest(page['payload'])}"
    http_head = _HTTP_HEAD % len(page["payload"])
    fields = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields[PAGE_ID_HEADER] = page["page_id"]
    entry = {"url": url, "mime": "text/html", "status": "200", "digest": digest}
    if page["refers_to"] is None:
        return encode_record(fields, http_head + page["payload"]), entry
    revisit_fields = {
        "WARC-Type": REVISIT,
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": page["refers_to"],
    }
    return encode_record(fields | revisit_fields, http_head), entry | {
        "mime": "warc/revisit"
    }


def _add_member(package: zipfile.ZipFile, name: str, chunks: Iterable[bytes]) -> dict:
    """Write an uncompressed ZIP member of any size and return its resource entry for ``datapackage.json``."""
    digest, size = hashlib.sha256(), 0
    with package.open(name, "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    return {
        "name": name.rpartition("/")[2],
        "path": name,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _write_package(
    path: str, pages: Iterator[dict], captured: datetime, max_records: int
) -> int:
    date = f"{captured:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured:%Y%m%d%H%M%S}"
    index_lines = []
    page_lines = [
        json.dumps({"format": "json-pages-1.0", "id": "pages", "title": "All Pages"})
    ]

    def generate_records() -> Iterator[bytes]:
        offset = 0
        for page in islice(pages, max_records):
            record, entry = _build_record(page, date)
            entry |= {
                "filename": _WARC_FILE,
                "offset": str(offset),
                "length": str(len(record)),
            }
            index_lines.append(
                f"{_surt_key(entry['url'])} {timestamp} {json.dumps(entry)}"
            )
            page_lines.append(json.dumps({"url": entry["url"], "ts": date}))
            offset += len(record)
            yield record

    file_system, fs_path = resolve_filesystem(path)
    with file_system.open_output_stream(
        fs_path, buffer_size=1 << 20
    ) as file, zipfile.ZipFile(file, "w") as package:
        resources = [_add_member(package, f"archive/{_WARC_FILE}", generate_records())]
        for name, lines in {
            "indexes/index.cdxj": sorted(index_lines),
            "pages/pages.jsonl": page_lines,
        }.items():
            resources.append(
                _add_member(package, name, ["\n".join([*lines, ""]).encode()])
            )
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _add_member(package, "datapackage.json", [json.dumps(descriptor).encode()])
    return len(index_lines)


def _write_partition(
    output_dir: str,
    captured: datetime,
    max_records: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[span]
        for batch in batches
        for span in slice_by_size(pc.binary_length(batch["payload"]).to_numpy())
    )
    pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    for first_page in pages:
        name = f"{uuid.uuid4().hex}.wacz"
        n_records = _write_package(
            f"{output_dir}/{name}", chain([first_page], pages), captured, max_records
        )
        yield pa.record_batch({"name": [name], "n_records": [n_records]})


def _record_id(captured: datetime, page_id_col: str) -> Column:
    """Build a deterministic, name-based UUID so a revisit can derive its original's record ID without a lookup."""
    digest = md5(
        concat_ws(" ", lit(captured.isoformat()), page_id_col, F.hex("content"))
    )
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def write_packages(
    pages_df: DataFrame,
    output_dir: str,
    captured: datetime,
    min_revisit_bytes: int = 0,
    package_records: int = 100_000,
) -> DataFrame:
    """Write one record per row of integer ``page_id``, ``url`` and ``html``, and return the package paths.

    Among pages sharing a payload of at least ``min_revisit_bytes``, the one with the highest ID is written as a
    response and the rest as revisits of it. Null HTML becomes an empty payload. Whitespace and control characters in
    URLs are percent-encoded, and a missing URL falls back to the record ID. A page without an ID is always a response.
    Duplicate rows are all written, with the same record ID. Other columns are ignored. A naive ``captured`` is
    treated as UTC. The write fails if the output directory already has a manifest.
    """
    spark = pages_df.sparkSession
    captured = captured.astimezone(timezone.utc) if captured.tzinfo else captured
    df = pages_df.select(
        col("page_id").cast("long"),
        sanitize_text("url"),
        sanitize_text("html").cast("binary"),
    )
    df = df.toDF("page_id", "url", "payload").withColumn(
        "content", unhex(sha2("payload", 256))
    )

    eligible_df = df.filter(length("payload") >= min_revisit_bytes).select(
        "page_id", "content"
    )
    id_bounds = F.min("page_id").alias("first"), F.max("page_id").alias("original")
    duplicates_df = with_group_aggregates(
        materialize(eligible_df),
        ["content"],
        "page_id",
        *id_bounds,
        having="first < original",
    )
    join_key = struct("page_id", "content")
    revisits_df = materialize(
        duplicates_df.filter("page_id < original")
        .select(join_key.alias("key"), "original")
        .distinct()
    )

    records_df = join_sparse(
        df, join_key, revisits_df, "left", revisits_df.count(), row_bytes=80
    ).select(
        "page_id",
        "url",
        "payload",
        _record_id(captured, "page_id").alias("record_id"),
        when(isnotnull("original"), _record_id(captured, "original")).alias(
            "refers_to"
        ),
    )
    write_fn = partial(
        _write_partition,
        qualify_path(spark, output_dir),
        captured,
        max(1, package_records),
    )
    manifest_df = records_df.mapInArrow(write_fn, "name string, n_records long")
    manifest_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
        f"{output_dir}/{MANIFEST}", mode="errorifexists"
    )
    return list_packages(spark, output_dir)
