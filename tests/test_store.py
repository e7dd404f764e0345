from datetime import date, datetime

import pytest

from metercast.operators import store_views
from metercast.schemas import TABLE_SCHEMAS
from metercast.session import run_concurrently
from metercast.sources import filesystem
from metercast.sources.commits import CommitLog, ConcurrentChangeError
from metercast.sources.scratch import short_lived_tables, materialize_as_parquet
from tests.comparison import assert_same_rows, frame, values

MONDAY = datetime(2024, 5, 6, 10)
TUESDAY = datetime(2024, 5, 7, 10)
NOW = datetime(2024, 5, 8)
STORED_ROWS = [
    (1, MONDAY, 5.0, "1", "a", "first", MONDAY, 6.0),
    (2, TUESDAY, -1.0, "1", "a", "first", MONDAY, None),
    (9, TUESDAY, 20000.0, "2", "b", "second", MONDAY, 3.0),
]


@pytest.fixture
def stocked(spark, workspace, tmp_path):
    frame(spark, TABLE_SCHEMAS["prediction_store"], STORED_ROWS).write.parquet(
        str(tmp_path / "export")
    )
    workspace.store.start_from(str(tmp_path / "export"))
    return workspace


def make_store_writes(spark, *rows):
    return frame(spark, TABLE_SCHEMAS["store_writes"], list(rows))


def test_rejects_commit_from_stale_version(stocked):
    stale_version = stocked.store.version()
    stale_version.commit()
    with pytest.raises(ConcurrentChangeError):
        stale_version.replace_all(stale_version.read().limit(0))
    assert values(stocked.store.read()) == STORED_ROWS


def test_commit_log_returns_latest_commit_number(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    for commit_number in range(1, 12):
        assert log.last_number() == commit_number - 1
        log.write(commit_number, {})


def test_patches_upsert_and_delete_by_key_before_and_after_compaction(spark, workspace):
    table = workspace.table("levels", "entity_id string, level int", key=["entity_id"])
    initial_rows = [("a", 1), ("b", 1), ("c", 1)]
    updated_rows = [("a", 2), ("b", 2)]
    patch_rows = [("a", 3), ("a", 4)]
    for rows in (initial_rows, updated_rows):
        table.put(frame(spark, table.schema, rows))
    patched = table.version().patch(
        frame(spark, table.schema, patch_rows),
        removed=frame(spark, table.schema, [("b",)]),
    )
    compacted = patched.compacted(max_folders=2)
    assert (
        values(patched.read())
        == values(compacted.read())
        == [("a", 3), ("a", 4), ("c", 1)]
    )
    assert (len(patched.paths()), len(compacted.paths())) == (3, 1)


def test_store_views_apply_sorting_and_filters(spark):
    store_df = frame(spark, TABLE_SCHEMAS["prediction_store"], STORED_ROWS)
    monday_range = store_views.previous_day_range(TUESDAY.date())
    assert [
        row.prediction_id for row in store_views.create_sorted_view(store_df).collect()
    ] == [9, 2, 1]
    assert values(
        store_views.recent_with_actuals(
            store_df, 5000, monday_range, include_prediction=False
        )
    ) == [("a", MONDAY, 1, 6)]
    assert values(
        store_views.missing_actuals(store_df, date(2024, 5, 9), model_version="1"),
        "days_waiting",
    ) == [(2,)]
    assert store_views.missing_actuals(
        store_df, date(2024, 5, 9), between=monday_range
    ).isEmpty()


def test_compaction_preserves_rows_and_marks_old_folders_obsolete(spark, workspace):
    table = workspace.table("log", "at timestamp_ntz", "at")
    df = frame(spark, "at timestamp_ntz", [(MONDAY,), (None,)])
    uncompacted = table.version().append(df).append(df)
    assert table.obsolete_folders() == []
    assert_same_rows(uncompacted.compacted(max_folders=1).read(), df.union(df))
    assert table.obsolete_folders() == sorted(uncompacted.paths())
    assert table.obsolete_folders(kept_versions=2) == []


def test_short_lived_tables_are_deleted_on_context_exit(spark):
    outer_df = materialize_as_parquet(spark.range(1))
    with short_lived_tables(spark):
        (paths,) = run_concurrently(
            spark, lambda: materialize_as_parquet(spark.range(1)).inputFiles()
        )
    assert not filesystem.exists(spark, paths[0])
    assert outer_df.count() == 1


def test_append_casts_columns_to_table_schema(spark, workspace):
    table = workspace.table("numbers", "x double")
    assert values(
        table.version().append(frame(spark, "x string", [("1.5",)])).read()
    ) == [(1.5,)]
