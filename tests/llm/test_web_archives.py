"""Tests for writing and reading WACZ packages. Pages are synthetic, and some packages are deliberately corrupted."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import shutil
import zipfile
from datetime import datetime

import pyarrow as pa
import pytest

from speclink.llm import queries
from speclink.llm.web_archives.reader import (
    list_packages,
    read_index,
    read_records,
    resolve_revisits,
)
from speclink.llm.web_archives.writer import write_packages
from speclink.llm.web_archives.zip_directory import read_directory, stream_member
from tests.support import to_multiset

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURE_TIME = datetime(2020, 1, 2, 3, 4, 5)


def write_third_party_package(
    path, pages, warc="a.warc", index="indexes/i.cdx", warc_method=zipfile.ZIP_STORED
):
    """Write a package as another tool might: uncompressed records and a deflated, optionally gzipped index."""
    warc_data, index_lines = b"", [b"!meta 0 {}\n"]
    for url, body in pages.items():
        block = b"HTTP/1.0 404 Not Found\r\n\r\n" + body
        record = (
            b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n %b\r\n"
            % url.encode()
        )
        record += (
            b"Content-Type: application/http\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
            % (len(block), block)
        )
        entry = {
            "url": url,
            "filename": warc,
            "offset": len(warc_data),
            "length": len(record),
            "status": 404,
        }
        warc_data = warc_data + record
        index_lines = [*index_lines, f"key 2020 {json.dumps(entry)}\n".encode()]
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("archive/a.warc", warc_data, warc_method)
        package.writestr(
            index,
            b"".join(
                map(gzip.compress, index_lines)
                if index.endswith(".gz")
                else index_lines
            ),
            zipfile.ZIP_DEFLATED,
        )


def read_all_records(spark, package_dir):
    return read_records(read_index(list_packages(spark, str(package_dir))))


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 100])
def test_reads_zip_members_written_by_standard_library(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {
        "empty": b"",
        "big": b"PK\x05\x06" * 999,
        "é/small": b"x",
        "deflated": b"ab" * 3_000_000,
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"PK\x05\x06 imitates the end record of the file"
        for name, data in contents.items():
            package.writestr(
                name,
                data,
                zipfile.ZIP_DEFLATED if name == "deflated" else zipfile.ZIP_STORED,
            )
    assert (b"PK\x06\x06" in buffer.getvalue()) == (zip64_from == 100)
    file = pa.BufferReader(buffer.getvalue())
    assert {
        member.name: b"".join(stream_member(file, member))
        for member in read_directory(file)
    } == contents


def test_reads_zip_member_at_offset_beyond_4_gib(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as file:
        file.seek(5 << 30)
        with zipfile.ZipFile(file, "w") as package:
            package.writestr("far", b"away")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        (member,) = read_directory(file)
        assert (
            member.start > 5 << 30 and b"".join(stream_member(file, member)) == b"away"
        )


def test_round_trip_query_returns_response_and_revisit_records(spark, tmp_path):
    bodies = [
        None,
        "",
        "same",
        "é\r\n\r\nWARC/1.1\r\n",
        "same",
        "long " * 1_000_000,
        *["hot"] * 500,
    ]
    rows = [
        (page_id, f"http://a.test/{page_id}", html)
        for page_id, html in enumerate(bodies)
    ]
    spark.createDataFrame(rows, PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    payloads = [(html or "").encode() for html in bodies]
    last_id_by_payload = {payload: page_id for page_id, payload in enumerate(payloads)}
    expected = []
    for page_id, payload in enumerate(payloads):
        type_and_original_id = (
            ("response", None)
            if last_id_by_payload[payload] == page_id
            else ("revisit", last_id_by_payload[payload])
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_original_id,
            )
        )
    assert to_multiset(queries.archive_round_trip(spark, str(tmp_path))) == to_multiset(
        expected
    )


def test_edge_case_rows_round_trip_through_valid_packages(spark, tmp_path):
    rows = [(1, "http://a.test/x y\r\nWARC-Type: z", "large")] * 2 + [
        (2, None, "large"),
        (None, "u", "large"),
    ]
    rows += [(3, "u", "tiny"), (4, "u", "tiny")]
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA).selectExpr(
        "*", "1 content", "2 payload"
    )
    package_dir = tmp_path / "a 100% é"
    write_packages(
        pages_df.coalesce(1),
        str(package_dir),
        CAPTURE_TIME,
        min_revisit_bytes=5,
        package_records=4,
    )

    package_paths = list(package_dir.glob("*.wacz"))
    assert len(package_paths) == 2
    for package in map(zipfile.ZipFile, package_paths):
        assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
            b"WARC/1.1\r\n"
        )
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"]
                == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
            )

    shutil.copy(package_paths[0], package_dir / "left-by-a-lost-task.wacz")
    records_df = resolve_revisits(read_all_records(spark, package_dir))
    assert to_multiset(
        records_df.select("page_id", "record_type", "original_page_id", "payload")
    ) == to_multiset(
        [("1", "revisit", "2", b"large")] * 2
        + [(page_id, "response", None, b"large") for page_id in ("2", None)]
        + [(page_id, "response", None, b"tiny") for page_id in "34"]
    )
    assert (
        records_df.filter("page_id = '1'").first().url
        == "http://a.test/x%20y%0D%0AWARC-Type:%20z"
    )
    assert records_df.filter("stated_digest <> 'sha1:' || payload_digest").isEmpty()


def test_reads_only_requested_records_from_third_party_packages(spark, tmp_path):
    write_third_party_package(
        tmp_path / "one 1%.WACZ",
        {"http://a.test/": b"first", "http://b.test/": b"second"},
    )
    write_third_party_package(
        tmp_path / "two.zip",
        {"http://c.test/": b"\xff", "http://d.test/": b""},
        index="indexes/i.cdx.gz",
    )
    records_df = read_all_records(spark, tmp_path).select("http_status", "payload")
    assert to_multiset(records_df) == to_multiset(
        [(404, body) for body in (b"first", b"second", b"\xff", b"")]
    )

    (tmp_path / "two.zip").write_bytes(
        (tmp_path / "two.zip").read_bytes().replace(b"WARC/1.0", b"damaged!", 1)
    )
    filtered_index_df = read_index(list_packages(spark, str(tmp_path))).filter(
        "url LIKE '%d.test%' AND status = 404"
    )
    assert [
        row.url
        for row in read_records(filtered_index_df.union(filtered_index_df)).collect()
    ] == ["http://d.test/"]
    with pytest.raises(Exception, match="two.zip can't be read: its index points"):
        read_all_records(spark, tmp_path).collect()


@pytest.mark.parametrize(
    "fault, message",
    [
        ({"index": "notes.txt"}, "it has no index"),
        ({"warc": "absent.warc"}, "in no stored WARC file"),
        ({"warc_method": zipfile.ZIP_DEFLATED}, "in no stored WARC file"),
    ],
)
def test_inaccessible_records_fail_the_job(spark, tmp_path, fault, message):
    write_third_party_package(tmp_path / "p.wacz", {"http://a.test/": b"body"}, **fault)
    with pytest.raises(Exception, match=message):
        read_all_records(spark, tmp_path).collect()


@pytest.mark.parametrize("data", [b"", b"PK\x03\x04 cut short" * 9])
def test_rejects_empty_or_truncated_zip_files(data):
    with pytest.raises(ValueError, match="not a complete ZIP file"):
        list(read_directory(pa.BufferReader(data)))


def test_empty_table(spark, tmp_path):
    packages_df = write_packages(
        spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "out"), CAPTURE_TIME
    )
    assert resolve_revisits(read_records(read_index(packages_df))).collect() == []
