"""Ingestion sources for actuals files: a drop folder, or a table that holds one file per row."""

from collections.abc import Iterator
from dataclasses import dataclass
from fnmatch import translate
from typing import Protocol

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    lit,
    make_valid_utf8,
    pmod,
    replace,
    shiftleft,
    split,
    unix_millis,
    url_decode,
    xxhash64,
)

from metercast.operators.drop_files import FILE_KEY
from metercast.schemas import TABLE_SCHEMAS
from metercast.session import get_shuffle_partitions
from metercast.sources import filesystem
from metercast.sources.scratch import materialize_as_parquet
from metercast.sources.tables import Tables, file_stream_reader
from metercast.sources.versioned_table import VersionedTable

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# A file ID is the arrival time in milliseconds, followed by this many bits of the name hash.
NAME_HASH_BITS = 20


class Inbox(Protocol):
    """A source that exposes incoming files as rows with the `drop_files` schema."""

    def pending(self) -> DataFrame:
        """Return the unarchived files that match the pattern."""

    def stream(self) -> DataFrame:
        """Stream matching files as they arrive."""

    def completed(self, files_df: DataFrame) -> DataFrame:
        """Return the micro-batch plus any pending files that the stream cannot deliver."""

    def archive(self, files_df: DataFrame, accepted_df: DataFrame) -> None:
        """Idempotently archive the files in `files_df` that have a status row in `accepted_df`."""


@dataclass(frozen=True)
class DropFolder:
    """Inbox for files at `<folder>/<entity_id>/<file_name>`. The archive must be on the same file system."""

    spark: SparkSession
    folder: str
    archive_folder: str
    pattern: str = "*.csv"
    files_per_batch: int | None = 100_000

    def pending(self) -> DataFrame:
        return self.completed(_as_drop_files(self._load(self.spark.read)))

    def stream(self) -> DataFrame:
        return _as_drop_files(
            self._load(file_stream_reader(self.spark, self.files_per_batch))
        )

    def completed(self, files_df: DataFrame) -> DataFrame:
        """Add rows for empty files, which Spark skips but which must still be reported."""
        return files_df.unionByName(
            _as_drop_files(materialize_as_parquet(self._empty_files()))
        )

    def archive(self, files_df: DataFrame, accepted_df: DataFrame) -> None:
        """Move each accepted file to `<archive_folder>/<entity_id>/<file_id>_<file_name>` on the executors."""
        source_uri, target_uri = (
            filesystem.as_uri(self.spark, path)
            for path in (self.folder, self.archive_folder)
        )

        def move_files(rows: Iterator[Row]) -> None:
            fs, source_root = FileSystem.from_uri(source_uri)
            _, target_root = FileSystem.from_uri(target_uri)
            for row in rows:
                source = f"{source_root}/{row.entity_id}/{row.file_name}"
                target = f"{target_root}/{row.entity_id}/{row.file_id}_{row.file_name}"
                file_types = [info.type for info in fs.get_file_info([source, target])]
                if file_types == [FileType.File, FileType.NotFound]:
                    fs.create_dir(f"{target_root}/{row.entity_id}")
                    fs.move(source, target)

        file_names_df = accepted_df.select(*FILE_KEY, "file_name")
        file_names_df.repartition(
            get_shuffle_partitions(self.spark), *FILE_KEY
        ).foreachPartition(move_files)

    def _empty_files(self) -> DataFrame:
        """Find empty files by listing the meter folders in one task, then scanning them in parallel."""
        uri = filesystem.as_uri(self.spark, self.folder)
        pattern = self.pattern

        def list_entries(folder: str) -> list[FileInfo]:
            fs, root = FileSystem.from_uri(uri)
            return fs.get_file_info(
                FileSelector(f"{root}/{folder}", allow_not_found=True)
            )

        def list_meter_folders(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = [
                entry.base_name
                for entry in list_entries("")
                if entry.type == FileType.Directory
            ]
            yield pa.record_batch({"entity_id": pa.array(names, pa.string())})

        def list_empty_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                listings = map(list_entries, batch["entity_id"].to_pylist())
                names = [
                    [entry.base_name for entry in listing if entry.size == 0]
                    for listing in listings
                ]
                yield batch.append_column(
                    "names", pa.array(names, pa.list_(pa.string()))
                )

        meters_df = self.spark.range(1, numPartitions=1).mapInArrow(
            list_meter_folders, "entity_id string"
        )
        repartitioned_df = meters_df.repartition(
            get_shuffle_partitions(self.spark), "entity_id"
        )
        listings_df = repartitioned_df.mapInArrow(
            list_empty_files, "entity_id string, names array<string>"
        )
        null_columns = "timestamp(NULL) AS modificationTime", "binary(NULL) AS content"
        empty_files_df = listings_df.selectExpr(
            "entity_id", "explode(names) AS file_name", *null_columns
        )
        return empty_files_df.filter(
            _file_name_matches(pattern) & ~col("file_name").rlike("^[._]")
        )

    def _load(self, reader) -> DataFrame:
        options = {
            "recursiveFileLookup": True,
            "pathGlobFilter": self.pattern,
            "ignoreMissingFiles": True,
        }
        raw_df = (
            reader.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .options(**options)
            .load(self.folder)
        )
        return raw_df.select(
            *_parse_meter_and_file_name("_metadata.file_path"),
            "modificationTime",
            "content",
        )


@dataclass(frozen=True)
class DropTable:
    """Inbox backed by the `drop_files` table, which avoids millions of small files for a large meter fleet.

    The table is never modified: a file stops being pending once it is in the archive table.
    """

    tables: Tables
    archive_folder: str
    pattern: str = "*.csv"

    @property
    def archived(self) -> VersionedTable:
        return VersionedTable(
            self.tables.spark,
            self.archive_folder,
            TABLE_SCHEMAS["drop_files"],
            "arrived_at",
        )

    def pending(self, archive_version: int | None = None) -> DataFrame:
        df = self.tables["drop_files"].filter(_file_name_matches(self.pattern))
        archived = self.archived.version(archive_version)
        if not archived.number:
            return df
        # Over time most files are archived, so find the pending IDs first to avoid shuffling file contents.
        pending_df = materialize_as_parquet(
            df.select("file_id", "arrived_at").join(archived.read(), "file_id", "anti")
        )
        candidates_df = df.filter(
            self.archived.day().cast("string").isin(self.archived.days_of(pending_df))
        )
        return materialize_as_parquet(candidates_df.join(pending_df, "file_id", "semi"))

    def stream(self) -> DataFrame:
        return self.tables.stream("drop_files").filter(_file_name_matches(self.pattern))

    def completed(self, files_df: DataFrame) -> DataFrame:
        return files_df

    def archive(self, files_df: DataFrame, accepted_df: DataFrame) -> None:
        version = self.archived.version()
        unarchived_df = accepted_df.join(
            version.read(self.archived.days_of(accepted_df)), "file_id", "anti"
        )
        version.append(files_df.join(unarchived_df, "file_id", "semi"))


def _file_name_matches(pattern: str) -> Column:
    return col("file_name").rlike("^" + translate(pattern).removesuffix(r"\Z") + r"\z")


def _parse_meter_and_file_name(uri_column: str) -> list[Column]:
    parts = split(url_decode(replace(uri_column, lit("+"), lit("%2B"))), "/")
    return [
        element_at(parts, -2).alias("entity_id"),
        element_at(parts, -1).alias("file_name"),
    ]


def _as_drop_files(raw_df: DataFrame) -> DataFrame:
    arrival_ms = coalesce(unix_millis("modificationTime"), lit(0))
    name_hash = pmod(xxhash64("entity_id", "file_name"), lit(2**NAME_HASH_BITS))
    return raw_df.select(
        (shiftleft(arrival_ms, NAME_HASH_BITS) + name_hash).alias("file_id"),
        "entity_id",
        "file_name",
        col("modificationTime").cast("timestamp_ntz").alias("arrived_at"),
        make_valid_utf8(col("content").cast("string")).alias("file_text"),
    )
