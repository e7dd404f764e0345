"""Streams that monitor forecast accuracy and meter outages."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    inline,
    struct,
    timestamp_seconds,
    to_date,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from metercast.functions.statistics import error_metrics
from metercast.functions.times import timestamp_literal
from metercast.operators.accuracy import (
    ERROR_MOMENTS,
    alert_level,
    daily_error_moments,
    metrics_from_moments,
    pairs,
    merge_error_moments,
)
from metercast.operators.outages import (
    RUN_COLUMNS,
    find_covered_runs,
    find_gaps,
    merge_runs,
)
from metercast.operators.readings import valid_readings
from metercast.plans.store_metrics import refresh_store_metrics
from metercast.schemas import METER_KEY, METER_DAY_KEY, STORE_KEY
from metercast.sources.scratch import materialize_as_parquet
from metercast.sources.tables import file_stream_reader
from metercast.sources.versioned_table import VersionedTable
from metercast.sources.workspace import Workspace
from metercast.streaming.batches import start_stream

DAILY_METRICS_SCHEMA = f"""
    entity_id string, target_date date, bias double, mae double, rmse double, r2 double,
    {", ".join(f"{name} {data_type}" for name, data_type in ERROR_MOMENTS.items())}"""
DAY_VERDICTS_SCHEMA = """
    entity_id string, target_date date, n_pairs bigint, r2 double, energy_domain string, alert_level string"""
COVERAGE_SCHEMA = (
    "entity_id string, first_slot bigint, last_slot bigint, next_slot bigint"
)


def daily_metrics_table(workspace: Workspace) -> VersionedTable:
    return workspace.table(
        "daily_metrics", DAILY_METRICS_SCHEMA, "target_date", METER_DAY_KEY
    )


def day_verdicts_table(workspace: Workspace) -> VersionedTable:
    return workspace.table(
        "day_verdicts", DAY_VERDICTS_SCHEMA, "target_date", METER_DAY_KEY
    )


def get_open_gaps(workspace: Workspace) -> DataFrame:
    """Return the gaps in each meter's readings that late data has not yet filled."""
    return find_gaps(_coverage_table(workspace).read())


def stream_metrics(
    workspace: Workspace, store_rows: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain bias, MAE, RMSE and R-squared per meter and day from an append-only stream.

    Each row must arrive only once. For rows that can be updated, use `start_store_metrics_stream`.
    """
    pairs_df = pairs(store_rows).select(*STORE_KEY, "prediction", "actual_value")
    return start_stream(
        workspace,
        "metrics",
        pairs_df,
        partial(_merge_batch_moments, daily_metrics_table(workspace)),
        every,
    )


def start_store_metrics_stream(
    workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Refresh the metrics of the workspace's prediction store whenever any job commits to it."""
    commits_df = file_stream_reader(workspace.spark, None).text(
        workspace.store.commits.folder
    )
    return start_stream(
        workspace,
        "store_metrics",
        commits_df,
        lambda *_: refresh_store_metrics(workspace),
        every,
    )


def stream_day_verdicts(
    workspace: Workspace,
    store_rows: DataFrame,
    meters: DataFrame,
    every: str | None = None,
    patience: str = "2 days",
) -> StreamingQuery:
    """Emit one final alert level per meter and day, using `patience` as the watermark delay.

    Unlike the metrics table, which is updated indefinitely, each alert level is emitted once so it can be used
    for paging. This lets a watermark finalize daily windows and evict their state. Late prediction/actual pairs
    never change an emitted level, but are retained: `get_daily_alert_levels` counts them and recomputes the level.
    """
    # Watermarks require TIMESTAMP, not TIMESTAMP_NTZ. Convert via epoch seconds to avoid the session time zone.
    event_time = timestamp_seconds(
        (col("target_timestamp") - timestamp_literal(date(1970, 1, 1))).cast(
            "decimal(20, 6)"
        )
    )
    r2 = error_metrics(col("actual_value"), col("prediction"))["r2"]
    pairs_df = pairs(store_rows).select(*STORE_KEY, "prediction", "actual_value")
    daily_metrics_df = (
        pairs_df.withColumn("instant", event_time)
        .withWatermark("instant", patience)
        .groupBy("entity_id", window("instant", "1 day"))
        .agg(
            to_date(F.min("target_timestamp")).alias("target_date"),
            count("*").alias("n_pairs"),
            r2.alias("r2"),
        )
    )

    def process_batch(batch: DataFrame, batch_key: str) -> None:
        materialized_df = materialize_as_parquet(batch, read_by=workspace.spark)
        finalized_df = materialized_df.filter(col("target_date").isNotNull()).select(
            *METER_DAY_KEY, "n_pairs", "r2"
        )
        day_verdicts_table(workspace).put(_with_alert_level(finalized_df, meters))
        _merge_batch_moments(_all_pairs_table(workspace), materialized_df, batch_key)

    metrics_and_pairs_df = daily_metrics_df.drop("window").unionByName(
        pairs_df, allowMissingColumns=True
    )
    return start_stream(
        workspace, "day_verdicts", metrics_and_pairs_df, process_batch, every
    )


def get_daily_alert_levels(workspace: Workspace, meters: DataFrame) -> DataFrame:
    """Return the current alert level for each meter and day processed by `stream_day_verdicts`.

    Levels are computed from all pairs, including late ones. `issued_level` is set only for finalized days.
    """
    current_df = _with_alert_level(
        _all_pairs_table(workspace).read().select(*METER_DAY_KEY, "n_pairs", "r2"),
        meters,
    )
    issued_df = (
        day_verdicts_table(workspace)
        .read()
        .selectExpr(*METER_DAY_KEY, "n_pairs AS n_timely", "alert_level AS issued")
    )
    return current_df.join(issued_df, list(METER_DAY_KEY), "left").selectExpr(
        *current_df.columns,
        "issued AS issued_level",
        "coalesce(n_pairs - n_timely, 0) AS n_late_pairs",
    )


def stream_outages(
    workspace: Workspace, raw_readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the coverage table read by `get_open_gaps`.

    The table has one row per gap plus one per meter. Each batch updates only the meters it contains.
    """
    table = _coverage_table(workspace)

    def process_batch(batch: DataFrame, _: str) -> None:
        runs_df = materialize_as_parquet(find_covered_runs(batch))
        table.put(
            merge_runs(
                runs_df.unionByName(
                    table.version().read_matching(runs_df).select(*RUN_COLUMNS)
                )
            )
        )

    reading_times_df = valid_readings(raw_readings).select("entity_id", "horodate")
    return start_stream(workspace, "outages", reading_times_df, process_batch, every)


def _coverage_table(workspace: Workspace) -> VersionedTable:
    return workspace.table("reading_coverage", COVERAGE_SCHEMA, key=METER_KEY)


def _all_pairs_table(workspace: Workspace) -> VersionedTable:
    return workspace.table(
        "day_verdict_pairs", DAILY_METRICS_SCHEMA, "target_date", METER_DAY_KEY
    )


def _with_alert_level(days: DataFrame, meters: DataFrame) -> DataFrame:
    joined_df = days.join(meters.select("entity_id", "energy_domain"), "entity_id")
    return joined_df.withColumn("alert_level", alert_level(col("r2")))


def _merge_batch_moments(
    table: VersionedTable, batch: DataFrame, batch_key: str
) -> None:
    """Merge the batch's error moments into the table by meter and day, skipping batches already committed."""
    current_version = table.version()
    if current_version.includes("batch", batch_key):
        return
    moments_df = daily_error_moments(batch)
    if current_version.paths():
        new_moments_df = materialize_as_parquet(moments_df)
        moments_df = (
            new_moments_df.unionByName(
                current_version.read_matching(new_moments_df).select(
                    *new_moments_df.columns
                )
            )
            .groupBy(*METER_DAY_KEY)
            .agg(collect_list(struct(*ERROR_MOMENTS)).alias("stored_and_added"))
            .select(
                *METER_DAY_KEY,
                inline(array(merge_error_moments(col("stored_and_added")))),
            )
        )
    current_version.patch(
        moments_df.withColumns(metrics_from_moments()), batch=batch_key
    ).compacted()
