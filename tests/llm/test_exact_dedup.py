import pytest
from pyspark.errors import StreamingQueryException

from metercast.llm.exact_dedup import StreamingDeduplicator, drop_exact_duplicates
from metercast.llm.queries import exact_duplicates
from metercast.llm.queries_sql import EXACT_DUPLICATES
from tests.comparison import assert_same_rows, frame, values
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    run_sql,
    with_conflicting_columns,
)


def test_duplicate_groups_match_reference_sql(spark, corpus_dir):
    assert_same_rows(
        exact_duplicates(spark, corpus_dir), run_sql(EXACT_DUPLICATES, corpus_dir)
    )


def test_recovers_state_after_failure_and_handles_hash_collisions(
    strained_spark, tmp_path, monkeypatch
):
    source_dir = str(tmp_path / "new documents")
    original_record = StreamingDeduplicator._record
    deduplicator = StreamingDeduplicator(
        strained_spark, source_dir, str(tmp_path / "state"), key_digits=1
    )

    def record_then_fail(*args) -> None:
        original_record(*args)
        raise RuntimeError("stopped for the test")

    documents(strained_spark, [f"text {i}" for i in range(40)]).write.parquet(
        source_dir
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(StreamingDeduplicator, "_record", record_then_fail)
        deduplicator.catch_up()
    duplicate_rows = [(100 + i, f"text {' ' * (i % 2)}{i}") for i in range(40)]
    frame(strained_spark, DOCUMENTS_SCHEMA, duplicate_rows).write.parquet(
        source_dir, "append"
    )

    keep_ids = [i + 100 * (i % 2) for i in range(40)]
    expected = [(offset + i, keep_ids[i], 2) for offset in (0, 100) for i in range(40)]
    assert (
        values(deduplicator.catch_up().decisions(), "doc_id", "keep_id", "group_size")
        == expected
    )
    assert deduplicator.sightings().filter("first_id >= 100").isEmpty()
    assert not deduplicator.sightings().filter("other_content IS NOT NULL").isEmpty()
    assert list((tmp_path / "state").rglob("*.changelog"))


def test_removes_duplicates_and_preserves_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "b a"),
        (2, "b a"),
        (None, None),
        (None, None),
        (1, "c"),
    ]
    input_df = with_conflicting_columns(frame(spark, DOCUMENTS_SCHEMA, rows))
    deduplicated_df = drop_exact_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, None),
        (1, "a b"),
        (1, "c"),
        (2, "b a"),
    ]


def test_streams_stored_table_in_place_and_deduplicates_file_subset_independently(
    spark, tmp_path
):
    folder = str(tmp_path / "web,books")
    rows = [(1, "a  b"), (2, "a b"), (3, "ab"), (4, "c")]
    frame(spark, DOCUMENTS_SCHEMA, rows).coalesce(1).write.option(
        "maxRecordsPerFile", 1
    ).parquet(folder)
    stored_df = spark.read.schema(DOCUMENTS_SCHEMA).parquet(folder)
    deduplicated_df = drop_exact_duplicates(stored_df)
    assert values(deduplicated_df, "doc_id") == [(1,), (4,)]
    assert set(stored_df.inputFiles()) <= set(deduplicated_df.inputFiles())
    subset_df = spark.read.option("pathGlobFilter", "*c00[1-3].*").parquet(folder)
    assert values(drop_exact_duplicates(subset_df), "doc_id") == [(2,), (4,)]


def test_stream_reads_each_document_once(spark, tmp_path):
    source_dir = str(tmp_path / "documents")
    documents(spark, ["a", "b", "a"]).write.parquet(source_dir)
    query = StreamingDeduplicator(spark, source_dir, str(tmp_path / "state")).start(
        availableNow=True
    )
    query.awaitTermination()
    assert sum(progress["numInputRows"] for progress in query.recentProgress) == 3
