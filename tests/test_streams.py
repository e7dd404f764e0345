"""Tests that each stream's final result matches its SQL definition regardless of ordering, batching and restarts."""

import shutil
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from metercast.queries.catalog import all_queries
from metercast.schemas import TABLE_SCHEMAS
from metercast.sources.tables import Tables
from metercast.streaming import batches, monitor_streams, request_streams, store_streams
from tests.comparison import frame, values

STREAMED_TABLES = {
    "stream_drop_files": "drop_files",
    "stream_match_upsert": "meter_readings",
    "stream_store_writes": "store_writes",
    "stream_store_metrics": "store_writes",
    "stream_metrics": "prediction_store",
    "stream_reading_outages": "meter_readings",
    "stream_score": "scoring_requests",
    "stream_request_drift": "scoring_requests",
}


def start_and_crash(workspace, name, rows, apply, every):
    """Start a stream that fails after applying a micro-batch but before Spark commits it to the checkpoint."""

    def apply_then_fail(batch_df, batch_key):
        apply(batch_df, batch_key)
        raise RuntimeError("stopped for the test")

    return batches.start_stream(workspace, name, rows, apply_then_fail, every)


@pytest.fixture(scope="module")
def runs(spark, odd_dir, tmp_path_factory):
    """Run each stream on a random half of its input with an injected failure, then add the rest and restart."""
    root = tmp_path_factory.mktemp("streams")

    def write_split_and_run(name: str, split_index: int):
        table_file = f"{STREAMED_TABLES[name]}.parquet"
        data_dir = root / name / "data"
        if split_index == 0:
            shutil.copytree(
                odd_dir, data_dir, ignore=shutil.ignore_patterns(table_file)
            )
            (data_dir / table_file).mkdir()
        source_table = pq.read_table(Path(odd_dir, table_file))
        row_indices = np.random.default_rng(0).permutation(source_table.num_rows)[
            split_index::2
        ]
        pq.write_table(
            source_table.take(row_indices),
            data_dir / table_file / f"{split_index}.parquet",
        )
        return all_queries()[name](spark, str(data_dir), str(root / name / "workspace"))

    def run_all(split_index: int) -> dict[str, Future]:
        with ThreadPoolExecutor(max_workers=4) as pool:
            return {
                name: pool.submit(write_split_and_run, name, split_index)
                for name in STREAMED_TABLES
            }

    with pytest.MonkeyPatch.context() as patch:
        for module in (monitor_streams, request_streams, store_streams):
            patch.setattr(module, "start_stream", start_and_crash)
        failed_runs = run_all(0)
    return failed_runs, run_all(1)


def test_daily_alert_level_is_emitted_once_after_watermark_passes(
    spark, workspace, tmp_path
):
    tables = Tables(spark, str(tmp_path))
    meters_df = frame(spark, TABLE_SCHEMAS["meters"], [("a", "consumption")])

    def append_and_run(*pairs: tuple[int, float]) -> list[tuple]:
        rows = [
            (0, datetime(2024, 5, day, 12), forecast, None, "a", None, None, 1.0)
            for day, forecast in pairs
        ]
        frame(spark, TABLE_SCHEMAS["prediction_store"], rows).write.parquet(
            tables.path("prediction_store"), "append"
        )
        monitor_streams.stream_day_verdicts(
            workspace, tables.stream("prediction_store"), meters_df
        ).awaitTermination()
        return values(
            monitor_streams.day_verdicts_table(workspace).read(),
            "target_date",
            "n_pairs",
            "alert_level",
        )

    assert append_and_run((1, 1.0), (3, 1.0)) == []
    assert (
        append_and_run((1, 5.0), (4, 1.0))
        == append_and_run((1, 1.0))
        == [(date(2024, 5, 1), 2, "critical")]
    )
    append_and_run((11, 1.0))
    assert append_and_run((3, 9.0))[1] == (date(2024, 5, 3), 1, "ok")
    alerts_df = monitor_streams.get_daily_alert_levels(workspace, meters_df)
    assert [
        row[1:]
        for row in values(
            alerts_df, "target_date", "alert_level", "issued_level", "n_late_pairs"
        )
    ] == [
        ("critical", "critical", 1),
        ("critical", "ok", 1),
        ("ok", "ok", 0),
        ("ok", None, 0),
    ]
