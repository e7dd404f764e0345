"""Tests for file readers, drop folder ingestion and column cleaning. Meter IDs and corrupt bytes are synthetic."""

import os
from datetime import datetime
from pathlib import Path

import pytest

from metercast.operators import columns
from metercast.operators.drop_files import absent_columns, filter_csv_files
from metercast.operators.readings import get_latest_per_slot, match_forecasts
from metercast.plans.ingestion import (
    file_status_table,
    ingest_daily_actuals,
    ingest_drop_folder,
    ingest_files,
)
from metercast.sources import files
from metercast.sources.inboxes import DropFolder, DropTable
from metercast.sources.tables import Tables
from metercast.streaming.store_streams import stream_drop_files
from tests.comparison import assert_same_rows, frame, values

SLOT = datetime(2024, 5, 6, 10)


def drop(folder: Path, name: str, text: str, age: int) -> None:
    path = folder / "meter 1" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    os.utime(path, (1_700_000_000 - age,) * 2)


def list_file_names(folder: Path) -> list[str]:
    return sorted(path.name for path in folder.glob("*/*"))


@pytest.fixture
def forecast(spark, workspace):
    workspace.store.upsert(
        frame(
            spark,
            "entity_id string, target_timestamp timestamp_ntz",
            [("meter 1", SLOT)],
        ),
        SLOT,
    )
    return workspace


def test_read_meter_exports_preserves_leading_zeros_and_line_order(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(
        "Valeur;Unité;Identifiant PRM;Horodate\n1;W;007;06/05/2024 10:10\n2;W;007;2024-05-06 10:00\nx;W;007;\n"
    )
    latest = get_latest_per_slot(files.read_meter_exports(spark, str(path)))
    assert values(latest, "entity_id", "slot_start", "valeur", "n_readings") == [
        ("007", SLOT, 2.0, 2)
    ]


def test_missing_value_column_error_lists_available_columns(spark, tmp_path):
    (tmp_path / "export.csv").write_text("Horodate;Puissance\n2024-05-06 10:00;1\n")
    with pytest.raises(
        columns.MissingColumnsError, match="Valeur.*Horodate.*Puissance"
    ):
        files.read_meter_exports(spark, str(tmp_path))


def test_mid_slot_first_reading_matches_only_with_floor_range(spark, forecast):
    readings = frame(
        spark,
        "reading_id bigint, entity_id string, horodate string, valeur string",
        [(1, "meter 1", "2024-05-06 10:10", "1")],
    )
    assert match_forecasts(readings, forecast.store.read()).isEmpty()
    assert (
        match_forecasts(readings, forecast.store.read(), floor_range=True).count() == 1
    )


def test_load_table_infers_format_from_extension(spark, tmp_path, caplog):
    (tmp_path / "a.csv").write_bytes(b"name;value\nd\xe9but;1\n;2\n")
    (tmp_path / "a.txt").write_text("name,value\nd\ufffdbut,1\n,2\n")
    (tmp_path / "empty.csv").touch()
    files.load_table(spark, str(tmp_path / "a.txt")).write.parquet(
        str(tmp_path / "a.parquet")
    )
    for name in ("a.csv", "a.txt", "a.parquet"):
        df = files.load_table(spark, str(tmp_path / name))
        assert values(df) == [(None, 2), ("d\ufffdbut", 1)]
    assert values(files.table_shape(df)) == [(2, 2, 1)]
    assert files.read_columns(
        spark, str(tmp_path / "a.parquet"), ["value", "absent"]
    ).columns == ["value"]
    assert [
        files.load_table(spark, str(tmp_path / name))
        for name in ("empty.csv", "absent.csv")
    ] == [None, None]
    assert caplog.text.count("Nothing to load") == 2


def test_csv_export_round_trips(spark, tmp_path):
    df = frame(
        spark,
        "note string, at timestamp_ntz, x double",
        [(' é;"', SLOT, 0.1 + 0.2), (None, None, None)],
    )
    assert_same_rows(files.export_csv(df.coalesce(1), str(tmp_path / "out"), ";"), df)
    assert next((tmp_path / "out").glob("*.csv")).read_text().startswith("note;at;x\n")


def test_clean_columns_drops_columns_normalizes_names_and_extracts_date_parts(
    spark, caplog
):
    schema = "`Unnamed: 0` int, ` Code  qualité ` string, Pas string, `a.b` string"
    df = frame(
        spark, schema, [(0, "x", "y", "2024-05-05 10:00:00"), (1, "x", "y", "junk")]
    )
    cleaned = columns.clean_columns(df, ["Pas", "Nature"], with_date_parts=True)
    assert cleaned.columns == [
        "Code qualité",
        "a.b_month",
        "a.b_hour",
        "a.b_weekday",
        "a.b_is_weekend",
    ]
    assert [tuple(row) for row in cleaned.collect()] == [
        ("x", 5, 10, 6, 1),
        ("x", None, None, None, 0),
    ]
    assert "Nature" in caplog.text
    with pytest.raises(TypeError):
        columns.drop_columns(df, "Pas")


def test_drop_folder_archives_only_successfully_ingested_files(forecast, tmp_path):
    inbox = tmp_path / "in box"
    archive = tmp_path / "archive"
    drop(inbox, "relevé+1%.csv", "Horodate;Valeur\n2024-05-06 10:00;1\n", age=9)
    drop(inbox, "unmatched.csv", "Horodate;Valeur\n2023-05-06 10:00;1\n", age=8)
    drop(inbox, "commas.csv", "Horodate,Valeur\n2024-05-06 10:00,1\n", age=7)
    drop(inbox, "empty.csv", "", age=6)
    drop(inbox, "other.CSV", "Horodate;Valeur\n2024-05-06 10:00;5\n", age=5)
    missing_columns_df = absent_columns(
        DropFolder(forecast.spark, str(inbox), str(archive)).pending()
    )
    assert values(missing_columns_df, "file_name") == [("commas.csv",), ("empty.csv",)]

    status = ingest_drop_folder(forecast, str(inbox), str(archive))
    assert dict(values(status, "file_name", "error_code")) == {
        "relevé+1%.csv": None,
        "unmatched.csv": "no_match",
        "commas.csv": "unreadable",
        "empty.csv": "unreadable",
    }
    assert list_file_names(inbox) == [
        "commas.csv",
        "empty.csv",
        "other.CSV",
        "unmatched.csv",
    ]
    assert [name.split("_", 1)[1] for name in list_file_names(archive)] == [
        "relevé+1%.csv"
    ]
    assert values(forecast.store.read(), "actual_value") == [(1.0,)]


def test_ingestion_is_idempotent_after_interrupted_archiving(
    forecast, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    archive = tmp_path / "archive"
    archive_fn = DropFolder.archive
    drop(inbox, "older.csv", "Horodate;Valeur\n2024-05-06 10:00;1\n", age=9)
    drop(inbox, "newer.csv", "Horodate;Valeur\n2024-05-06 10:00;2\n", age=1)
    with monkeypatch.context() as patch:
        patch.setattr(
            DropFolder,
            "archive",
            lambda self, df, ok_df: archive_fn(
                self, df, ok_df.filter("file_name < 'o'")
            ),
        )
        ingest_drop_folder(forecast, str(inbox), str(archive))
    assert list_file_names(inbox) == ["older.csv"]
    ingest_drop_folder(forecast, str(inbox), str(archive))
    assert (list_file_names(inbox), len(list_file_names(archive))) == ([], 2)
    assert values(forecast.store.read(), "actual_value") == [(2.0,)]
    assert file_status_table(forecast).read().count() == 2


def test_stream_ingests_late_arriving_file_without_overwriting_newer_value(
    forecast, tmp_path
):
    inbox = DropFolder(
        forecast.spark, str(tmp_path / "inbox"), str(tmp_path / "archive")
    )
    drop(
        tmp_path / "inbox", "newer.csv", "Horodate;Valeur\n2024-05-06 10:00;2\n", age=1
    )
    drop(tmp_path / "inbox", "bad.csv", "nothing of use", age=2)
    stream_drop_files(forecast, inbox).awaitTermination()
    drop(
        tmp_path / "inbox",
        "older.csv",
        "Horodate;Valeur\n2024-05-06 10:00;1\n",
        age=30 * 86400,
    )
    stream_drop_files(forecast, inbox).awaitTermination()
    assert values(forecast.store.read(), "actual_value", "n_files") == [(2.0, 2)]
    assert list_file_names(tmp_path / "inbox") == ["bad.csv"]
    assert file_status_table(forecast).read().count() == 3


def test_drop_table_keeps_only_failed_files_pending(
    spark, odd_dir, workspace, tmp_path
):
    tables = Tables(spark, odd_dir)
    inbox = DropTable(tables, str(tmp_path / "archive"))
    status = ingest_files(workspace.started_from(tables), inbox, inbox.pending())
    assert values(inbox.pending(), "file_id") == values(
        status.filter("NOT success"), "file_id"
    )


def test_daily_ingestion_is_idempotent(spark, odd_dir, workspace):
    incoming = filter_csv_files(Tables(spark, odd_dir)["drop_files"])
    assert not ingest_daily_actuals(
        workspace, incoming, datetime(2024, 5, 7, 3)
    ).isEmpty()
    after_first_run = workspace.store.read()
    ingest_daily_actuals(workspace, incoming, datetime(2024, 5, 7, 9))
    assert_same_rows(workspace.store.read(), after_first_run)
