from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, to_date

from metercast.domains import CONSUMPTION, SOLAR
from metercast.operators import calendar
from metercast.operators.columns import MissingColumnsError
from metercast.operators.profiles import informative_columns
from metercast.operators.quality import ValidationError, check_template, quality_check
from metercast.operators.weather import check_weather_quality
from metercast.plans import enrichment, preparation
from metercast.schemas import TABLE_SCHEMAS, WEATHER_FEATURES
from metercast.sources.snapshots import SnapshotCatalog
from metercast.sources.tables import Tables
from tests.comparison import assert_same_rows, frame, values

RUN_DATE = date(2024, 5, 7)


def snapshot_names_by_area(catalog):
    return {
        area: [snapshot.name for snapshot in snapshots]
        for area, snapshots in catalog.areas().items()
    }


def test_nothing_is_published_when_validation_fails(tables, workspace, monkeypatch):
    enrich = preparation.training_features
    monkeypatch.setattr(
        preparation,
        "training_features",
        lambda *args: enrich(*args).replace(0.0, None, ["valeur"]),
    )
    with pytest.raises(ValidationError, match="valeur"):
        preparation.prepare_first_snapshot(workspace, tables, SOLAR)
    assert workspace.snapshots(SOLAR.name).areas() == {}


def test_incremental_run_preserves_reference_and_recovers_from_failure(
    tables, workspace, monkeypatch
):
    catalog = workspace.started_from(tables).snapshots(CONSUMPTION.name)
    reference = catalog.adopt(tables.path("train_history"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SnapshotCatalog, "activate", lambda *_: 1 / 0)
        preparation.prepare_incremental_snapshot(workspace, tables, RUN_DATE)
    assert catalog.latest() == reference

    first_df = preparation.prepare_incremental_snapshot(workspace, tables, RUN_DATE)
    assert_same_rows(
        preparation.prepare_incremental_snapshot(workspace, tables, RUN_DATE), first_df
    )
    snapshot_name = "{}_to_{}_train.parquet".format(
        *first_df.agg(F.min(to_date("horodate")), F.max(to_date("horodate"))).first()
    )
    assert snapshot_names_by_area(catalog) == {
        "reference": [reference.name],
        "prepared": [snapshot_name],
    }
    assert catalog.latest().path.endswith(f"/{snapshot_name}")
    assert workspace.latest_folder("exports", "training_weather")

    next_day_df = preparation.prepare_incremental_snapshot(
        workspace, tables, RUN_DATE + timedelta(1)
    )
    assert_same_rows(
        next_day_df.join(first_df, ["entity_id", "horodate"], "semi").select(
            "entity_id"
        ),
        first_df.select("entity_id"),
    )
    assert snapshot_names_by_area(catalog)["archived"] == [snapshot_name]


def test_all_rows_are_new_without_existing_snapshot(tables, workspace):
    snapshot_df = preparation.prepare_incremental_snapshot(
        workspace.started_from(tables), tables, RUN_DATE
    )
    assert values(snapshot_df.select("origin").distinct()) == [("new",)]


def test_publish_replaces_snapshot_with_same_name(spark, workspace):
    catalog = workspace.snapshots("any")
    df = frame(spark, "entity_id string, horodate date", [("a", RUN_DATE)])
    catalog.publish(df)
    catalog.publish(df.union(df))
    assert catalog.publish(df.limit(0)) is None
    assert values(catalog.inventory(), "area", "n_rows", "n_meters") == [
        ("archived", 1, 1),
        ("prepared", 2, 1),
    ]


def test_check_template_reports_schema_mismatches(tables):
    history_df = tables["train_history"].drop("cloud_cover")
    assert check_template(history_df.withColumn("valeur", lit("1"))) == [
        "Column valeur is string, not numeric",
        "Column solar_radiation is not in the template",
    ]
    with pytest.raises(MissingColumnsError, match="jour_ferie"):
        check_template(history_df.drop("jour_ferie"))


def test_quality_check_computes_missing_and_duplicate_ratios(spark):
    df = frame(
        spark,
        "a double, b string",
        [(1.0, "x"), (1.0, "x"), (float("nan"), ""), (2.0, "y")],
    )
    assert values(
        quality_check(df, [], ["a", "b"]),
        "missing_ratio",
        "duplicate_ratio",
        "is_valid",
    ) == [(0.125, 0.25, False)]


@pytest.mark.parametrize(
    ("n_missing", "humidity", "hours", "findings"),
    [
        (0, 50.0, 1, (0, 0)),
        (0, 110.0, 24, (1, 0)),
        (5, 50.0, 1, (0, 1)),
        (6, 50.0, 1, (1, 0)),
        (0, 50.0, 3, (0, 1)),
    ],
)
def test_weather_quality_counts_errors_and_warnings(
    spark, n_missing, humidity, hours, findings
):
    timestamps = [datetime(2024, 1, 1) + timedelta(hours=hours * i) for i in range(100)]
    rows = [
        (1, ts, None if i < n_missing else 5.0, humidity, 0.0)
        for i, ts in enumerate(timestamps)
    ]
    schema = f"location_id bigint, horodate timestamp_ntz, {', '.join(f'{name} double' for name in WEATHER_FEATURES)}"
    assert values(
        check_weather_quality(frame(spark, schema, rows)), "n_errors", "n_warnings"
    ) == [findings]


def test_weather_jobs_report_invalid_payloads_and_skipped_locations(
    spark, odd_dir, workspace
):
    tables = Tables(spark, odd_dir)
    weather_df = enrichment.ingest_weather(workspace, tables["weather_payloads"])
    invalid_df = workspace.read_report("unsound_weather_payloads")
    assert (
        not invalid_df.isEmpty() and invalid_df.join(weather_df, "payload_id").isEmpty()
    )
    assert (
        workspace.read_report("weather_validation").agg(F.sum("n_records")).first()[0]
        == weather_df.count()
    )
    enrichment.publish_readings_by_location(workspace, tables)
    assert values(workspace.read_report("skipped_locations"), "location_id") == [
        (None,),
        (2,),
        (9,),
    ]


def test_calendar_flags_are_zero_for_range_without_holidays(tables, workspace):
    calendar_df = enrichment.publish_calendar(
        workspace, tables, (date(1990, 1, 1), date(1990, 1, 2)), ["c"]
    )
    assert values(
        calendar_df.groupBy(
            "school_zone", "is_vacances", "nom_vacances", "jour_ferie"
        ).count()
    ) == [("C", 0, "", 0, 49)]
    assert "1990-01-01_to_1990-01-02_calendar.parquet" in calendar_df.inputFiles()[0]


def test_builds_and_filters_school_periods_and_public_holidays(spark):
    days = [date(2023, 12, 30) + timedelta(offset) for offset in range(5)]
    flags = [(day, bool(flag)) for day, flag in zip(days, [0, 1, 1, 0, 1], strict=True)]
    periods_df = calendar.school_periods(
        frame(spark, TABLE_SCHEMAS["school_days"], flags)
    )
    assert values(periods_df, "start_date", "end_date", "still_open") == [
        (days[1], days[3], False),
        (days[4], days[4], True),
    ]
    assert calendar.select_periods(periods_df, "a", ["Vacances"], [2023]).count() == 1

    payloads_df = frame(
        spark,
        TABLE_SCHEMAS["holiday_payloads"],
        [(2023, '{"a": "Noël", "b": "?"}'), (2024, "[")],
    )
    holidays_df = calendar.public_holidays(payloads_df)
    assert values(calendar.count_holiday_parse_errors(payloads_df, holidays_df)) == [
        (1, 1)
    ]
    assert values(
        calendar.select_holidays(holidays_df, [2023], (date(2023, 12, 25), days[0])),
        "holiday_name",
    ) == [("a",)]


def test_informative_columns_excludes_constant_sparse_and_unshared_columns(
    spark, caplog
):
    df = frame(
        spark,
        "flat int, varied int, sparse double, label string",
        [(1, 1, 1.0, "a"), (1, 2, None, "a")],
    )
    assert informative_columns(df, df.withColumn("newcomer", df.varied)) == [
        "varied",
        "label",
    ]
    assert "newcomer" in caplog.text
