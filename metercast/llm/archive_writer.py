"""Write pages as WARC records to indexed ZIP packages, deduplicating identical payloads."""

import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, sha2, struct, xxhash64

from metercast.llm.batches import Batches, map_batches, slice_text_batches
from metercast.llm.expressions import null_to_empty
from metercast.llm.sparse_joins import filter_possible_matches, sparse_anti_join
from metercast.llm.warc_records import (
    IDENTICAL_PAYLOAD_PROFILE,
    escape_header_uri,
    format_index_line,
    serialize_record,
    payload_digest,
)
from metercast.operators.joins import join_balanced
from metercast.sources import filesystem
from metercast.sources.scratch import materialize_as_parquet

ARCHIVE_NAME = "data.warc.gz"
# WARC extension headers that store page IDs.
PAGE_ID_FIELD = "Page-ID"
REFERRED_PAGE_ID_FIELD = "Refers-To-Page-ID"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Each package's index is sorted in memory, so cap the record count as well as the size in bytes.
RECORDS_PER_PACKAGE = 200_000


def write_packages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    package_bytes: int = 1024**3,
) -> DataFrame:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) and return each `package` with its `n_records`.

    The payload is the UTF-8 encoded HTML, or empty if null. When pages share a payload of at least
    `min_revisit_bytes`, the one with the smallest ID becomes a response record and the rest become revisit records.
    Pages with a null ID are always responses, duplicate rows are preserved, and a missing URL becomes `about:blank`.

    Each task attempt writes to new file names, and only the files of the committed attempt are returned. Read
    packages from the returned list, because the directory may also contain orphaned files after an executor is lost.
    """
    page_texts = pages.select(
        col("page_id").cast("long"), "url", null_to_empty("html").alias("text")
    )
    revisits = materialize_as_parquet(_find_revisits(page_texts, min_revisit_bytes))
    keys = [col("page_id"), _payload_hash()]
    revisit_keys = revisits.select("page_id", "quick_hash")
    duplicates = (
        filter_possible_matches(page_texts, keys, revisit_keys)
        .select("*", _payload_hash())
        .join(revisits, revisit_keys.columns)
    )
    records = sparse_anti_join(page_texts, keys, revisit_keys).unionByName(
        duplicates.drop("quick_hash"), allowMissingColumns=True
    )
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    writer = _PackageWriter(
        filesystem.as_uri(pages.sparkSession, output_dir), date, package_bytes
    )
    payloads = records.withColumn("text", col("text").cast("binary"))
    return materialize_as_parquet(
        map_batches(payloads, writer, "package string, n_records long")
    )


def _payload_hash() -> Column:
    """Hash the payload to distinguish rows that share a page ID but differ in content."""
    return xxhash64("text").alias("quick_hash")


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages that duplicate the payload of an `original`. Uses SHA-256, as SHA-1 is open to collision attacks."""
    eligible = pages.filter(
        col("page_id").isNotNull() & (octet_length("text") >= min_bytes)
    )
    digests = materialize_as_parquet(
        eligible.select(
            "page_id", "url", _payload_hash(), sha2("text", 256).alias("sha")
        )
    )
    original = F.min(struct("page_id", "url")).alias("original")
    dup_groups = materialize_as_parquet(
        digests.groupBy("sha")
        .agg(original, count("*").alias("n_rows"))
        .filter(col("n_rows") > 1)
    )
    revisits = join_balanced(digests, dup_groups, ["sha"], sizes=dup_groups).filter(
        col("page_id") != col("original.page_id")
    )
    return revisits.select("page_id", "quick_hash", "original").distinct()


@dataclass(frozen=True)
class _PackageWriter:
    folder: str
    date: str
    package_bytes: int

    def __call__(self, batches: Batches) -> Batches:
        pages = (
            page for batch in slice_text_batches(batches) for page in batch.to_pylist()
        )
        file_system, path = FileSystem.from_uri(self.folder)
        for first_page in pages:
            name = f"{uuid.uuid4().hex}.wacz"
            file_system.create_dir(path)
            with file_system.open_output_stream(
                f"{path}/{name}", buffer_size=1024**2
            ) as stream:
                with zipfile.ZipFile(stream, "w") as package:
                    n_records = self._fill(package, chain([first_page], pages))
            yield pa.record_batch(
                {"package": [f"{self.folder}/{name}"], "n_records": [n_records]}
            )

    def _fill(self, package: zipfile.ZipFile, pages: Iterator[dict[str, Any]]) -> int:
        """Write pages until the package reaches its size or record limit, and return the record count."""
        index_lines = []
        offset = 0
        checksum = hashlib.sha256()
        with package.open(f"archive/{ARCHIVE_NAME}", "w", force_zip64=True) as archive:
            for page in pages:
                headers, payload = self._headers(page), page["text"]
                record = serialize_record(
                    headers,
                    HTTP_HEAD % len(payload) + (b"" if page["original"] else payload),
                )
                index_fields = {
                    "digest": headers["WARC-Payload-Digest"],
                    "filename": ARCHIVE_NAME,
                    "offset": offset,
                }
                index_lines.append(
                    format_index_line(
                        headers["WARC-Target-URI"],
                        self.date,
                        index_fields | {"length": len(record)},
                    )
                )
                offset += archive.write(record)
                checksum.update(record)
                if (
                    offset >= self.package_bytes
                    or len(index_lines) >= RECORDS_PER_PACKAGE
                ):
                    break
        index = "".join(sorted(index_lines)).encode()
        package.writestr(
            "indexes/index.cdxj", index, zipfile.ZIP_DEFLATED, compresslevel=1
        )
        resources = [
            {
                "path": f"archive/{ARCHIVE_NAME}",
                "bytes": offset,
                "hash": f"sha256:{checksum.hexdigest()}",
            },
            {
                "path": "indexes/index.cdxj",
                "bytes": len(index),
                "hash": f"sha256:{hashlib.sha256(index).hexdigest()}",
            },
        ]
        package.writestr(
            "datapackage.json",
            json.dumps({"profile": "data-package", "resources": resources}),
        )
        return len(index_lines)

    def _headers(self, page: dict[str, Any]) -> dict[str, str]:
        digest = payload_digest(page["text"])
        original = page["original"]
        headers = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": self._record_id(page, digest),
            "WARC-Date": self.date,
            "WARC-Target-URI": escape_header_uri(page["url"]),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http; msgtype=response",
        }
        if page["page_id"] is not None:
            headers[PAGE_ID_FIELD] = str(page["page_id"])
        if original:
            headers["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
            headers["WARC-Refers-To"] = self._record_id(original, digest)
            headers["WARC-Refers-To-Target-URI"] = escape_header_uri(original["url"])
            headers["WARC-Refers-To-Date"] = self.date
            headers[REFERRED_PAGE_ID_FIELD] = str(original["page_id"])
        return headers

    def _record_id(self, page: dict[str, Any], digest: str) -> str:
        """Build a deterministic record ID, so that other tasks can recompute it for revisit records."""
        name = json.dumps([self.date, page["page_id"], page["url"], digest])
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
