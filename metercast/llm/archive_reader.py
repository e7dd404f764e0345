"""Read web archives that are packaged as ZIP files, without extracting them.

A package contains WARC files as stored (uncompressed) ZIP members, plus CDXJ indexes with each record's byte range.
Each package's central directory and indexes are read first. The ranges are then repartitioned by offset, so a large
package is split across many tasks and adjacent records are fetched in one read. Only the byte ranges are shuffled.
"""

import gzip
import zlib
from collections.abc import Iterator
from itertools import batched, groupby
from posixpath import basename
from typing import Any, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metercast.llm.batches import Batches, map_batches
from metercast.llm.warc_records import parse_index_line, parse_record, payload_digest
from metercast.llm.zip_directory import (
    STORED,
    DamagedArchive,
    list_members,
    open_member,
)
from metercast.operators.joins import join_balanced
from metercast.session import get_shuffle_partitions
from metercast.sources.scratch import materialize_as_parquet

# Records that start in the same chunk of a package are fetched in a single read.
READ_CHUNK_BYTES = 2 * 1024**2
RANGE_SCHEMA = "package string, member string, start long, length long, error string"
RECORD_SCHEMA = (
    f"{RANGE_SCHEMA}, record_id string, record_type string, target_uri string, refers_to string, "
    "headers map<string, string>, http_headers map<string, string>, payload binary, payload_digest string"
)


class _ByteRange(NamedTuple):
    package: str
    member: str | None = None
    start: int = 0
    length: int = 0
    error: str | None = None


def list_packages(
    spark: SparkSession, folder: str, pattern: str = "*.wacz"
) -> DataFrame:
    """Return the URIs of the packages in a folder as a `package` column."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return files_df.select(col("_metadata.file_path").alias("package"))


def read_records(packages_df: DataFrame) -> DataFrame:
    """Return one row per indexed record of each `package`, a URI that Arrow must be able to open on the executors.

    `payload_digest` is the base32 SHA-1 of the payload as read; revisit records have an empty payload.
    Corrupt input produces a row with `error` set instead of failing the job. This covers invalid ZIP files,
    ZIP-compressed or unindexed archives, invalid ranges or records, and payload digest mismatches.
    Null packages are skipped and duplicates are read only once.
    """
    num_partitions = get_shuffle_partitions(packages_df.sparkSession)
    uris_df = (
        packages_df.select("package")
        .dropna()
        .repartition(num_partitions, "package")
        .distinct()
    )
    range_schema, record_schema = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (RANGE_SCHEMA, RECORD_SCHEMA)
    )

    def list_ranges(batches: Batches) -> Batches:
        rows = (
            r._asdict()
            for batch in batches
            for uri in batch["package"].to_pylist()
            for r in _list_ranges(uri)
        )
        return (
            pa.RecordBatch.from_pylist(list(batch_rows), range_schema)
            for batch_rows in batched(rows, 10_000)
        )

    def fetch_records(batches: Batches) -> Batches:
        ranges = (_ByteRange(**row) for batch in batches for row in batch.to_pylist())
        for uri, package_ranges in groupby(ranges, lambda r: r.package):
            with _open_package(uri) as package:
                for _, chunk_ranges in groupby(
                    package_ranges, lambda r: r.start // READ_CHUNK_BYTES
                ):
                    yield pa.RecordBatch.from_pylist(
                        list(_read_chunk(package, list(chunk_ranges))), record_schema
                    )

    ranges_df = map_batches(uris_df, list_ranges, RANGE_SCHEMA).repartition(
        num_partitions, "package", expr(f"start div {READ_CHUNK_BYTES}")
    )
    return map_batches(
        ranges_df.sortWithinPartitions("package", "start"), fetch_records, RECORD_SCHEMA
    )


def describe_captures(records_df: DataFrame) -> DataFrame:
    """Return record metadata, including `payload_bytes` and `payload_digest`, without payloads or HTTP headers.

    Revisit records inherit both values from the record they refer to, or get nulls if it is not in the input.
    """
    with_size_df = records_df.withColumn(
        "payload_bytes", F.length("payload").cast("long")
    )
    metadata_df = materialize_as_parquet(with_size_df.drop("payload", "http_headers"))
    is_revisit = col("record_type").eqNullSafe("revisit")
    payload_cols = ("payload_bytes", "payload_digest")
    originals_df = (
        metadata_df.where(~is_revisit)
        .select(col("record_id").alias("refers_to"), *payload_cols)
        .distinct()
    )
    revisits_df = join_balanced(
        metadata_df.where(is_revisit).drop(*payload_cols),
        originals_df,
        ["refers_to"],
        "left",
    )
    return metadata_df.where(~is_revisit).unionByName(revisits_df)


def _open_package(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def _list_ranges(uri: str) -> Iterator[_ByteRange]:
    with _open_package(uri) as package:
        try:
            yield from _read_indexed_ranges(uri, package)
        except (DamagedArchive, zlib.error, gzip.BadGzipFile, EOFError) as error:
            yield _ByteRange(uri, error=str(error))


def _read_indexed_ranges(uri: str, package: pa.NativeFile) -> Iterator[_ByteRange]:
    members = list_members(package)
    archives = {
        basename(member.name): member
        for member in members
        if member.name.endswith((".warc", ".warc.gz"))
    }
    unindexed = {name for name, archive in archives.items() if archive.size}
    for index in (
        member
        for member in members
        if member.name.endswith((".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz"))
    ):
        stream = open_member(package, index)
        lines = gzip.open(stream) if index.name.endswith(".gz") else stream
        for name, offset, length in (
            parse_index_line(line)
            for line in lines
            if line.strip() and line[:1] != b"!"
        ):
            archive = archives.get(basename(name))
            unindexed.discard(basename(name))
            if archive is None or archive.method != STORED:
                yield _ByteRange(
                    uri, name, error="The archive is not a stored member of the package"
                )
            elif not 0 <= offset < offset + length <= archive.size:
                yield _ByteRange(
                    uri,
                    archive.name,
                    error=f"The range at {offset} lies outside the archive",
                )
            else:
                yield _ByteRange(uri, archive.name, archive.start + offset, length)
    yield from (
        _ByteRange(uri, archives[name].name, error="No index lists the archive")
        for name in sorted(unindexed)
    )


def _read_chunk(
    package: pa.NativeFile, ranges: list[_ByteRange]
) -> Iterator[dict[str, Any]]:
    offset = ranges[0].start
    chunk = package.read_at(max(r.start + r.length for r in ranges) - offset, offset)
    for r in ranges:
        try:
            fields = (
                {}
                if r.error
                else _parse_record_fields(
                    chunk[r.start - offset : r.start - offset + r.length]
                )
            )
        except DamagedArchive as error:
            fields = {"error": str(error)}
        yield r._asdict() | fields


def _parse_record_fields(content: bytes) -> dict[str, Any]:
    record = parse_record(content)
    record_type = record.headers.get("warc-type")
    digest = payload_digest(record.payload)
    expected = record.headers.get("warc-payload-digest", "").upper()
    can_verify = (
        record_type != "revisit"
        and expected.startswith("SHA1:")
        and len(expected) == len(f"SHA1:{digest}")
    )
    return record._asdict() | {
        "record_id": record.headers.get("warc-record-id"),
        "record_type": record_type,
        "target_uri": record.headers.get("warc-target-uri"),
        "refers_to": record.headers.get("warc-refers-to"),
        "payload_digest": digest,
        "error": (
            "The payload does not match its digest"
            if can_verify and expected[5:] != digest
            else None
        ),
    }
