"""Tests for shuffle behavior when no table is small enough to broadcast."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, lit

from metercast.domains import SERVING_WEATHER, TRAINING_WEATHER
from metercast.operators import joins
from metercast.operators.by_day import join_by_day
from metercast.operators.drop_files import aggregate_file_slots, file_status
from metercast.operators.features import merge_history, values_from_readings
from metercast.operators.frames import create_empty_df
from metercast.operators.quality import quality_check
from metercast.operators.weather import with_weather
from metercast.operators.write_ledger import LEDGER_SCHEMA, resolve_write_keys
from metercast.plans import ingestion
from metercast.schemas import STORE_KEY, TABLE_SCHEMAS
from metercast.sources.files import export_csv, read_meter_exports
from metercast.sources.tables import Tables
from metercast.sources.workspace import Workspace
from metercast.streaming.store_streams import stream_actuals
from tests.comparison import assert_same_rows, frame, values

MONDAY = datetime(2024, 5, 6)
TIMES = [MONDAY + timedelta(minutes=30 * slot) for slot in range(48)]
TIMESTAMP_PARTITIONING_PATTERN = re.compile(
    r"hashpartitioning\([^\n]*(?<=[ (])(target_timestamp|horodate|_weather_time)#"
)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def forecasts(strained_spark):
    rows = [
        (1, MONDAY, 5.0, "1", "a"),
        (2, TIMES[1], 5.0, "1", "a"),
        (3, MONDAY, 5.0, "1", "b"),
    ]
    return frame(strained_spark, TABLE_SCHEMAS["prediction_store"], rows)


@pytest.fixture
def files(strained_spark):
    csv_text = "Horodate;Valeur\n2024-05-06 00:00;7\n2024-05-06 01:00;8"
    rows = [(1, "a", "a.csv", MONDAY, csv_text), (2, "c", "c.csv", MONDAY, csv_text)]
    return frame(strained_spark, TABLE_SCHEMAS["drop_files"], rows)


@pytest.fixture
def readings(strained_spark):
    """Return a reading with value 1 and a correction that updates it to 2."""
    df = frame(strained_spark, TABLE_SCHEMAS["meter_readings"], [(2, "a"), (1, "a")])
    return df.withColumns(
        {
            "horodate": lit("2024-05-06 00:00"),
            "valeur": col("reading_id").cast("string"),
        }
    )


@pytest.fixture
def inputs(strained_spark, forecasts, files, tmp_path):
    tables = Tables(strained_spark, str(tmp_path))
    forecasts.write.parquet(tables.path("prediction_store"))
    files.write.parquet(tables.path("drop_files"))
    return tables


@pytest.fixture
def stocked(strained_spark, inputs):
    return Workspace(strained_spark).started_from(inputs)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each subsequent Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_by_day_matches_standard_join(strained_spark, how):
    edge_cases = [
        None,
        MONDAY + timedelta(microseconds=1),
        datetime(2024, 3, 31, 2, 30),
        datetime(2024, 3, 31, 3, 30),
    ]
    rows = [
        (i, ts, entity_id)
        for entity_id in ("a", "b", None)
        for i, ts in enumerate([*edge_cases, *TIMES[:3]])
    ]
    left_df = frame(
        strained_spark,
        "own int, target_timestamp timestamp_ntz, entity_id string",
        rows * 2,
    )
    right_df = left_df.filter("own % 2 = 0 OR entity_id = 'b'").withColumnRenamed(
        "own", "other"
    )
    joined_df = join_by_day(left_df, right_df, STORE_KEY, how)
    assert not TIMESTAMP_PARTITIONING_PATTERN.search(get_physical_plan(joined_df))
    assert_same_rows(joined_df, left_df.join(right_df, list(STORE_KEY), how))


def test_merge_history_deduplicates_and_sorts_with_one_shuffle(strained_spark):
    schema = "entity_id string, horodate timestamp_ntz, valeur double"
    old_df, new_df = (
        frame(strained_spark, schema, [("a", ts, 1.0) for ts in TIMES[::step]])
        for step in (-1, 2)
    )
    merged_df = merge_history(old_df, new_df)
    assert get_physical_plan(merged_df).count("Exchange") == 1
    assert [(row.horodate, row.origin) for row in merged_df.collect()] == list(
        zip(TIMES, ["new", "old"] * 24)
    )


def test_resolve_write_keys_shuffles_only_referenced_rows(strained_spark, capsys):
    store_df = strained_spark.range(5000).selectExpr(
        "id AS prediction_id",
        "string(id) AS entity_id",
        "TIMESTAMP_NTZ '2024-05-06' AS target_timestamp",
    )
    writes_df = frame(
        strained_spark,
        TABLE_SCHEMAS["store_writes"],
        [(1, "delete", 7), (2, "delete", 5000)],
    )
    resolved_df = resolve_write_keys(
        writes_df, store_df, create_empty_df(strained_spark, LEDGER_SCHEMA)
    )
    assert [(row.entity_id, row.deleted_at) for row in resolved_df.collect()] == [
        ("7", 1)
    ]
    resolved_df.explain("formatted")
    assert (
        max(map(float, re.findall(r"rowCount=([^)]+)", capsys.readouterr().out))) < 10
    )


def test_quality_check_detects_duplicates_without_timestamp_partitioning(
    strained_spark,
):
    rows = [("a", ts, 1.0) for ts in (*TIMES[:47], MONDAY, None, None)]
    history_df = frame(
        strained_spark, "entity_id string, horodate timestamp_ntz, valeur double", rows
    )
    quality_df = quality_check(history_df, columns=["horodate", "valeur"])
    assert not TIMESTAMP_PARTITIONING_PATTERN.search(get_physical_plan(quality_df))
    assert values(quality_df, "n_rows", "n_complete", "duplicate_ratio") == [
        (50, 48, 0.04)
    ]


def test_file_status_avoids_timestamp_partitioning(files, forecasts):
    status_df = file_status(files, aggregate_file_slots(files), forecasts)
    assert not TIMESTAMP_PARTITIONING_PATTERN.search(get_physical_plan(status_df))
    assert values(status_df, "file_id", "records_processed", "predictions_updated") == [
        (1, 2, 1),
        (2, 2, 0),
    ]


def test_file_ingestion_avoids_timestamp_partitioning(
    stocked, inputs, files, written_plans
):
    ingestion.ingest_files(
        stocked, ingestion.get_drop_table_inbox(stocked, inputs), files
    )
    assert not any(map(TIMESTAMP_PARTITIONING_PATTERN.search, written_plans))
    assert values(stocked.store.read(), "prediction_id", "actual_value") == [
        (1, 7.0),
        (2, None),
        (3, None),
    ]


def test_store_patch_writes_only_matched_rows_in_one_write(
    strained_spark, stocked, written_plans
):
    schema = "entity_id string, target_timestamp timestamp_ntz, actual_value double"
    base_version = stocked.store.version()
    patched_version = stocked.store.patch(
        frame(strained_spark, schema, [("a", MONDAY, 7.0), ("c", MONDAY, 8.0)])
    )
    assert len(written_plans) == 1
    assert values(patched_version.patches_since(base_version)) == [("a", MONDAY)]
    assert values(patched_version.read(), "prediction_id", "actual_value") == [
        (1, 7.0),
        (2, None),
        (3, None),
    ]


def test_streamed_actuals_avoid_timestamp_partitioning_on_write_and_read(
    stocked, inputs, readings, written_plans
):
    readings.write.parquet(inputs.path("meter_readings"))
    stream_actuals(stocked, inputs.stream("meter_readings")).awaitTermination()
    assert not any(
        map(
            TIMESTAMP_PARTITIONING_PATTERN.search,
            [*written_plans, get_physical_plan(stocked.store.read())],
        )
    )
    assert values(stocked.store.read(), "prediction_id", "actual_value") == [
        (1, 2.0),
        (2, None),
        (3, None),
    ]


def test_daily_ingestion_avoids_timestamp_partitioning(stocked, files, written_plans):
    previous_day_df = ingestion.ingest_daily_actuals(
        stocked, files, MONDAY + timedelta(days=1)
    )
    assert not any(map(TIMESTAMP_PARTITIONING_PATTERN.search, written_plans))
    assert values(previous_day_df, "entity_id", "outcome") == [
        ("a", "unchanged"),
        ("a", "updated"),
        ("b", "unchanged"),
        ("c", "inserted"),
        ("c", "inserted"),
    ]


def test_gzip_csv_export_round_trip(strained_spark, readings, tmp_path):
    export_df = readings.selectExpr("horodate AS Horodate", "valeur AS Valeur")
    export_csv(export_df, str(tmp_path / "exports"), ";", compression="gzip")
    assert {path.suffix for path in tmp_path.glob("exports/part-*")} == {".gz"}
    assert values(
        read_meter_exports(strained_spark, str(tmp_path / "exports")), "valeur"
    ) == [("1",), ("2",)]


def test_join_lookup_uses_sort_merge_only_above_hash_join_threshold(
    strained_spark, monkeypatch
):
    facts_df = strained_spark.range(1000).selectExpr("id % 10 AS key")
    lookup_df = strained_spark.range(10).toDF("key")
    assert "Sort" not in get_physical_plan(
        joins.join_lookup(facts_df, lookup_df, ["key"])
    )
    monkeypatch.setattr(joins, "MAX_HASHED_BYTES", 1)
    assert "SortMergeJoin" in get_physical_plan(
        joins.join_lookup(facts_df, lookup_df, ["key"])
    )


@pytest.mark.parametrize(
    ("rule", "expected"),
    [(TRAINING_WEATHER, [7, 15, 15]), (SERVING_WEATHER, [7, 7, 20])],
)
def test_weather_join_avoids_timestamp_partitioning(strained_spark, rule, expected):
    df = frame(
        strained_spark,
        "location_id bigint, horodate timestamp_ntz",
        [(1, ts) for ts in TIMES[:3]],
    )
    joined_df = with_weather(
        df,
        frame(strained_spark, TABLE_SCHEMAS["weather_hours"], [(1, 1, MONDAY, 7.0)]),
        rule,
    )
    assert not TIMESTAMP_PARTITIONING_PATTERN.search(get_physical_plan(joined_df))
    assert values(joined_df, "horodate", "temperature_2m_mean") == list(
        zip(TIMES, expected)
    )


def test_reading_corrections_avoid_timestamp_partitioning(strained_spark, readings):
    sites_df = frame(
        strained_spark,
        "entity_id string, location_id bigint, school_zone string",
        [("a", None, "C")],
    )
    corrected_df = values_from_readings(readings, sites_df)
    assert not TIMESTAMP_PARTITIONING_PATTERN.search(get_physical_plan(corrected_df))
    assert values(corrected_df) == [("a", None, "C", MONDAY, 2.0)]
