"""Tests for web archive I/O. All pages and archives are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import io
import json
import zipfile
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from metercast.llm.archive_reader import describe_captures, list_packages, read_records
from metercast.llm.archive_writer import write_packages
from metercast.llm.queries import archived_pages
from metercast.llm.queries_sql import ARCHIVED_PAGES_WITH_HEX_DIGESTS
from metercast.llm.zip_directory import DamagedArchive, list_members, open_member
from tests.comparison import assert_same_rows, frame, values
from tests.llm.corpora import run_sql, with_conflicting_columns

PAGES = "page_id long, url string, html string"
NOON = datetime(2024, 5, 7, 12, tzinfo=UTC)


def make_zip_archive(
    members: dict[str, tuple[bytes, int]], comment: bytes = b""
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, (data, compression) in members.items():
            archive.writestr(name, data, compression)
    return buffer.getvalue()


def test_archived_pages_match_sql_reference(strained_spark, corpus_dir):
    actual = archived_pages(strained_spark, corpus_dir).toArrow()
    assert actual["error"].null_count == actual.num_rows
    digests = [
        base64.b32decode(digest).hex()
        for digest in actual["payload_digest"].to_pylist()
    ]
    actual_hex = actual.set_column(2, "payload_digest", pa.array(digests)).drop_columns(
        "error"
    )
    assert_same_rows(actual_hex, run_sql(ARCHIVED_PAGES_WITH_HEX_DIGESTS, corpus_dir))


@pytest.mark.parametrize("as_zip64", [False, True])
def test_reads_members_from_zip_and_zip64_archives(monkeypatch, as_zip64):
    if as_zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    members = {
        "a/é.warc": (b"PK\x05\x06" * 50, zipfile.ZIP_STORED),
        "empty": (b"", zipfile.ZIP_STORED),
        "index": (b"line\n" * 600_000, zipfile.ZIP_DEFLATED),
    }
    content = make_zip_archive(members, comment=b"PK\x05\x06" + bytes(30))
    assert (b"PK\x06\x06" in content) == as_zip64
    archive = pa.BufferReader(content)
    actual = {
        member.name: (open_member(archive, member).read(), member.method)
        for member in list_members(archive)
    }
    assert actual == members


def test_detects_truncated_and_corrupted_archives():
    content = make_zip_archive({"a": (b"some bytes", zipfile.ZIP_STORED)})
    for truncated in (b"", content[:-1], content[10:]):
        with pytest.raises(DamagedArchive):
            list_members(pa.BufferReader(truncated))
    corrupted = pa.BufferReader(content.replace(b"some", b"same"))
    with pytest.raises(DamagedArchive, match="checksum"):
        open_member(corrupted, list_members(corrupted)[0]).read()


def test_reads_third_party_packages_and_reports_corruption(spark, tmp_path):
    def make_warc_record(payload: bytes, extra_headers: bytes = b"") -> bytes:
        return (
            b"WARC/1.0\r\nwarc-type: resource\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n"
            % (extra_headers, len(payload), payload)
        )

    def make_index_entry(name: str, offset: int, length: int) -> str:
        return f"org,example)/ 2024 {json.dumps({'filename': name, 'offset': str(offset), 'length': length})}\n"

    valid = make_warc_record(b"hello")
    bad_digest = make_warc_record(
        b"hullo", b"WARC-Payload-Digest: sha1:" + b"A" * 32 + b"\r\n"
    )
    ranges = [
        ("a.warc", 0, len(valid)),
        ("a.warc", len(valid), len(bad_digest)),
        ("a.warc", 3, 9),
        ("a.warc", 0, 999),
    ]
    index = "!meta 0 {}\n" + "".join(
        make_index_entry(*byte_range)
        for byte_range in [*ranges, ("b.warc", 0, len(valid))]
    )
    members = {
        "archive/a.warc": (valid + bad_digest, zipfile.ZIP_STORED),
        "archive/b.warc": (valid, zipfile.ZIP_DEFLATED),
        "archive/c.warc": (valid, zipfile.ZIP_STORED),
        "indexes/index.cdx.gz": (gzip.compress(index.encode()), zipfile.ZIP_STORED),
    }
    (tmp_path / "a package.wacz").write_bytes(make_zip_archive(members))
    (tmp_path / "junk.wacz").write_bytes(b"no package")
    records = read_records(list_packages(spark, str(tmp_path))).collect()
    assert [bytes(row.payload) for row in records if row.error is None] == [b"hello"]
    errors = " ".join(row.error for row in records if row.error)
    assert len(records) == 7
    assert all(
        keyword in errors
        for keyword in (
            "digest",
            "whole WARC",
            "outside",
            "stored",
            "No index",
            "ZIP directory",
        )
    )


def test_writes_small_payloads_and_null_id_pages_as_responses_in_valid_packages(
    spark, tmp_path
):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abé"),
        (3, "u", "abé"),
        (4, "v", "abé"),
        (None, None, "abé"),
    ]
    pages_df = with_conflicting_columns(frame(spark, PAGES, [*rows, (4, "v", "other")]))
    packages_df = write_packages(
        pages_df, str(tmp_path), NOON, min_revisit_bytes=4, package_bytes=1
    )
    assert packages_df.count() == 7
    assert all(
        zipfile.ZipFile(path).testzip() is None for path in tmp_path.glob("*.wacz")
    )
    captures_df = describe_captures(read_records(packages_df.union(packages_df)))
    assert values(
        captures_df.selectExpr(
            "bigint(headers['page-id']) AS id", "record_type", "payload_bytes"
        )
    ) == [
        (None, "response", 4),
        (1, "response", 2),
        (2, "response", 2),
        (3, "response", 4),
        (3, "response", 4),
        (4, "response", 5),
        (4, "revisit", 4),
    ]


def test_empty_input_yields_no_packages_or_records(spark, tmp_path):
    assert describe_captures(
        read_records(write_packages(frame(spark, PAGES, []), str(tmp_path), NOON))
    ).isEmpty()
