"""Exact deduplication of an append-only document directory using stateful streaming.

The stream keeps one RocksDB state entry per hash, with no expiry: the id and locator (file and row) of the first
document with that hash. Texts are not stored in the state. When a later document matches an entry, both texts are
read by their locators and compared byte by byte, so a hash collision never merges distinct documents.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    length,
    lit,
    sha2,
    struct,
    substring,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from metercast.llm.expressions import (
    null_to_empty,
    unique_column_name,
    remove_whitespace,
)
from metercast.llm.sparse_joins import sparse_semi_join, sparse_anti_join
from metercast.operators.frames import create_empty_df
from metercast.operators.joins import join_balanced
from metercast.sources import filesystem
from metercast.sources.scratch import (
    create_scratch_folder,
    short_lived_tables,
    materialize_as_parquet,
)
from metercast.sources.tables import file_stream_reader

DOCUMENT_SCHEMA = "doc_id long, text string"
OCCURRENCE_SCHEMA = (
    "doc_id long, n_chars int, text_sha256 string, locator struct<file: string, row: long>, "
    "first_id long, first_locator struct<file: string, row: long>, other_content string"
)
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise each partition's state store preallocates megabytes of disk, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@dataclass(frozen=True)
class StreamingDeduplicator:
    """Finds duplicate texts in the Parquet files of an append-only `source` (`doc_id`, `text`).

    Texts are compared with whitespace removed, and null is treated as empty. `folder` stores the checkpoint and
    results and must be accessible to all executors. Rerunning with the same folder reads only new files.
    State is keyed by the first `key_digits` hex digits of SHA-256; fewer digits shrink it without affecting results.
    """

    spark: SparkSession
    source: str
    folder: str
    key_digits: int = 64
    files_per_batch: int | None = 2000

    def start(self, **trigger) -> StreamingQuery:
        """Start the stream with a trigger such as `processingTime="1 minute"`."""
        writer = (
            self._arrivals_and_state()
            .writeStream.outputMode("update")
            .foreachBatch(self._record)
        )
        with _use_rocksdb_state_store(self.spark):
            return (
                writer.option("checkpointLocation", f"{self.folder}/state")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> "StreamingDeduplicator":
        """Process all currently available files and wait for completion."""
        self.start(availableNow=True).awaitTermination()
        return self

    def sightings(self) -> DataFrame:
        """Return each processed document with its matching state entry. `other_content` is set on hash collisions."""
        marker_dir = f"{self.folder}/batches"
        markers = [
            name
            for name in filesystem.list_names(self.spark, marker_dir)
            if name.endswith(".json")
        ]
        if not markers:
            return create_empty_df(self.spark, OCCURRENCE_SCHEMA)
        paths = (
            filesystem.read_json(self.spark, f"{marker_dir}/{name}") for name in markers
        )
        return self.spark.read.schema(OCCURRENCE_SCHEMA).parquet(
            *(f"{self.folder}/{path}" for path in paths)
        )

    def decisions(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `locator` for each processed document.

        Each duplicate group keeps the longest original text. Ties are broken by smallest id (nulls last), then by
        file and row, so exactly one row per group is `kept`.
        """
        group_keys = ["first_locator", "other_content"]
        occurrences = self.sightings()
        doc_id = col("doc_id")
        sort_key = struct(-col("n_chars"), doc_id.isNull(), doc_id, "locator")
        groups = occurrences.groupBy(*group_keys).agg(
            F.min(sort_key).alias("keeper"), count("*").alias("n_rows")
        )
        dup_groups = materialize_as_parquet(groups.filter(col("n_rows") > 1))
        return join_balanced(
            occurrences,
            dup_groups,
            group_keys,
            "left",
            match_nulls=True,
            sizes=dup_groups,
        ).select(
            doc_id,
            coalesce("keeper.doc_id", doc_id).alias("keep_id"),
            coalesce("n_rows", lit(1)).alias("group_size"),
            coalesce(col("keeper.locator") == col("locator"), lit(True)).alias("kept"),
            "text_sha256",
            "locator",
        )

    def kept_documents(self) -> DataFrame:
        """Return the source rows with all columns, excluding the duplicates found so far."""
        documents = self.spark.read.parquet(self.source)
        locator_col = unique_column_name(documents, "locator")
        with_locator = documents.withColumn(locator_col, _row_locator(documents))
        duplicates = materialize_as_parquet(
            self.decisions().filter(~col("kept")).select("locator")
        )
        return sparse_anti_join(
            with_locator, [with_locator[locator_col]], duplicates
        ).drop(locator_col)

    def _arrivals_and_state(self) -> DataFrame:
        """Return the union of each micro-batch's documents and the state entries they created or updated."""
        parent, _, name = self.source.rstrip("/").rpartition("/")
        # The file stream source rejects a single file path, but accepts a glob matching a file or directory.
        reader = file_stream_reader(self.spark, self.files_per_batch).schema(
            DOCUMENT_SCHEMA
        )
        escaped_name = name.replace(",", r"\,")
        documents = reader.parquet(f"{parent or '.'}/{{{escaped_name}}}")
        digests = documents.select(
            col("doc_id").alias("id"),
            length(null_to_empty("text")).alias("n_chars"),
            sha2(remove_whitespace("text"), 256).alias("text_sha256"),
            _row_locator(documents).alias("locator"),
        )
        # Both branches reuse this exchange, so each text is read and hashed once. The id is aliased across the
        # shuffle because Spark otherwise plans the column differently in each branch and scans the source twice.
        shuffled = digests.repartition("locator").withColumnRenamed("id", "doc_id")
        new_docs = shuffled.withColumn(
            "key", substring("text_sha256", 1, self.key_digits)
        )
        timestamped = new_docs.withColumn("batch_time", current_timestamp())
        sort_key = struct("batch_time", -col("n_chars"), "doc_id", "locator")
        state = timestamped.groupBy("key").agg(
            F.min(sort_key).alias("first"), count("*").alias("n_rows")
        )
        return new_docs.unionByName(state, allowMissingColumns=True)

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's occurrences and commit them with a marker file. A replay only updates the state."""
        marker = f"{self.folder}/batches/{batch_id:012d}.json"
        with short_lived_tables(self.spark):
            materialized = materialize_as_parquet(batch_df, read_by=self.spark)
            if not filesystem.exists(self.spark, marker):
                relative_path = f"sightings/{filesystem.generate_unique_name()}"
                self._checked(materialized).write.parquet(
                    f"{self.folder}/{relative_path}"
                )
                filesystem.create_json(self.spark, marker, relative_path)

    def _checked(self, batch_df: DataFrame) -> DataFrame:
        new_docs = batch_df.filter(col("n_rows").isNull()).drop("first", "n_rows")
        dup_keys = materialize_as_parquet(
            batch_df.filter(col("n_rows") > 1).select("key", "first", "n_rows")
        )
        first_id = when(col("first").isNull(), col("doc_id")).otherwise(
            col("first.doc_id")
        )
        joined = materialize_as_parquet(
            join_balanced(new_docs, dup_keys, ["key"], "left", sizes=dup_keys)
            .withColumns(
                {
                    "first_id": first_id,
                    "first_locator": coalesce("first.locator", "locator"),
                }
            )
            .drop("key", "first", "n_rows")
        )
        is_match = col("locator") != col("first_locator")
        matches = joined.filter(is_match)
        contents = materialize_as_parquet(
            self._contents(
                matches.select(
                    explode(array("locator", "first_locator")).alias("locator")
                )
            )
        )
        compared = join_balanced(
            matches.join(contents, "locator"),
            contents.toDF("first_locator", "first_content"),
            ["first_locator"],
            sizes=dup_keys.select(
                col("first.locator").alias("first_locator"), "n_rows"
            ),
        )
        other_content = when(
            col("content") != col("first_content"), col("content")
        ).alias("other_content")
        return joined.filter(~is_match).unionByName(
            compared.select(*joined.columns, other_content), allowMissingColumns=True
        )

    def _contents(self, locators: DataFrame) -> DataFrame:
        """Return the texts at the given locators with whitespace removed, reading only the referenced files."""
        unique_locators = materialize_as_parquet(locators.distinct())
        files = [
            _escape_glob_path(uri)
            for (uri,) in unique_locators.select("locator.file").distinct().collect()
        ]
        if not files:
            return unique_locators.withColumn("content", lit(""))
        documents = self.spark.read.schema(DOCUMENT_SCHEMA).parquet(*files)
        with_locator = documents.select(
            _row_locator(documents).alias("locator"), "text"
        )
        matched = sparse_semi_join(
            with_locator, [with_locator["locator"]], unique_locators
        )
        return matched.select("locator", remove_whitespace("text").alias("content"))


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate documents using the rules of `StreamingDeduplicator.decisions`, preserving all columns.

    A plain Parquet table is streamed in place and must not change during processing. Any other input is first
    staged in the shared scratch folder.
    """
    spark = documents.sparkSession
    folder = create_scratch_folder(spark, "exact-copies")
    source = _get_source_path(documents)
    if source is None:
        source = f"{folder}/documents"
        documents.withColumn("doc_id", col("doc_id").cast("long")).write.parquet(source)
    return StreamingDeduplicator(spark, source, folder).catch_up().kept_documents()


def _get_source_path(documents: DataFrame) -> str | None:
    """Return the path if `documents` is a plain scan of one unpartitioned Parquet table with long ids, else None."""
    plan = documents._jdf.queryExecution().analyzed()
    is_scan = (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )
    if not is_scan or ("doc_id", "bigint") not in documents.dtypes:
        return None
    path = plan.relation().options().get("path")
    if path.isEmpty() or plan.relation().partitionSchema().nonEmpty():
        return None
    return (
        path.get()
        if documents.sameSemantics(documents.sparkSession.read.parquet(path.get()))
        else None
    )


def _row_locator(documents: DataFrame) -> Column:
    metadata = documents.metadataColumn("_metadata")
    return struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


def _escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape its glob metacharacters."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any RocksDB settings the session has not set. Streams started in the block retain them."""
    missing = {
        name: value
        for name, value in ROCKSDB_STATE_CONFIG.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in missing.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing:
            spark.conf.unset(name)
