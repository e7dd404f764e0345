"""Queries that process all available rows of a table as a stream and return the result.

Rerunning a query with the same `output_dir` resumes its stream from the checkpoint.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from metercast.plans.ingestion import get_drop_table_inbox
from metercast.plans.serving import request_log
from metercast.plans.store_metrics import refresh_store_metrics, store_metrics_table
from metercast.queries.scenario import NOW
from metercast.schemas import METER_DAY_KEY, STORE_KEY
from metercast.sources.tables import Tables
from metercast.sources.workspace import Workspace
from metercast.streaming import monitor_streams, request_streams, store_streams


def stream_drop_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return store rows matched by incoming files, with each actual's source file and the number of matching files."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir).started_from(tables)
    store_streams.stream_drop_files(
        workspace, get_drop_table_inbox(workspace, tables)
    ).awaitTermination()
    matched_df = workspace.store.read_with("file_id bigint, n_files bigint").filter(
        col("file_id").isNotNull()
    )
    return matched_df.select(
        "prediction_id", *STORE_KEY, "actual_value", "file_id", "n_files"
    )


def stream_match_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all raw readings, including late data and corrections, and return the store with source reading IDs."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir).started_from(tables)
    store_streams.stream_actuals(
        workspace, tables.stream("meter_readings")
    ).awaitTermination()
    store_df = workspace.store.read_with("reading_id bigint")
    return store_df.select(
        "prediction_id", *STORE_KEY, "prediction", "actual_value", "reading_id"
    )


def stream_store_writes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Upsert streamed predictions and actuals and return the affected store rows, flagging inserts with `is_new`."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir).started_from(tables)
    is_new = col("prediction_id") > workspace.store.last_id(workspace.store.version(1))
    store_streams.stream_store_writes(
        workspace, tables.stream("store_writes"), now=now
    ).awaitTermination()
    store_df = workspace.store.read_with(
        "prediction_write_id bigint, actual_write_id bigint"
    )
    upserted_df = store_df.filter(
        coalesce("prediction_write_id", "actual_write_id").isNotNull()
    )
    return upserted_df.select(
        *STORE_KEY,
        "prediction",
        "model_version",
        "run_id",
        "actual_value",
        is_new.alias("is_new")
    )


def stream_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return bias, MAE, RMSE and R-squared per meter and day, updated incrementally as store rows arrive."""
    workspace = Workspace(spark, output_dir)
    monitor_streams.stream_metrics(
        workspace, Tables(spark, data_dir).stream("prediction_store")
    ).awaitTermination()
    metrics_df = monitor_streams.daily_metrics_table(workspace).read()
    return metrics_df.select(
        "entity_id", "target_date", "n_pairs", "bias", "mae", "rmse", "r2"
    )


def stream_store_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Return store metrics per meter and day after applying a stream of upserts, corrections and deletes."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir).started_from(tables)
    refresh_store_metrics(workspace)
    store_streams.stream_all_writes(
        workspace, tables.stream("store_writes"), now=now
    ).awaitTermination()
    metrics_table = store_metrics_table(workspace)
    initial_df = (
        metrics_table.version(1)
        .read()
        .select(*METER_DAY_KEY, col("n_pairs").alias("n_pairs_before"))
    )
    return initial_df.join(metrics_table.read(), list(METER_DAY_KEY), "full").fillna(
        0, ["n_pairs_before", "n_pairs"]
    )


def stream_day_verdicts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    patience: str = "2 days",
) -> DataFrame:
    """Return R-squared, the current and issued alert levels, and the late pair count per meter and day.

    `patience` is the allowed lateness before a day's alert level is issued.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    stream_df = tables.stream("prediction_store")
    meters_df = tables["meters"]
    monitor_streams.stream_day_verdicts(
        workspace, stream_df, meters_df, patience=patience
    ).awaitTermination()
    return monitor_streams.get_daily_alert_levels(workspace, meters_df)


def stream_reading_outages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the gaps in each meter's half-hourly readings that are still open when the stream ends."""
    workspace = Workspace(spark, output_dir)
    monitor_streams.stream_outages(
        workspace, Tables(spark, data_dir).stream("meter_readings")
    ).awaitTermination()
    return monitor_streams.get_open_gaps(workspace)


def stream_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score requests as they arrive and return the prediction log, with one row per item of each valid request."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir).started_from(tables)
    request_streams.stream_scores(
        workspace, tables.stream("scoring_requests")
    ).awaitTermination()
    scored_df = request_log(workspace).read().filter(col("status") == "ok")
    return scored_df.select(
        "request_id", "item_no", "entity_id", "horodate", "prediction", "model_version"
    )


def stream_request_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure drift between scoring requests and the training data per day and weather feature."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    requests_df = tables.stream("scoring_requests")
    request_streams.stream_request_drift(
        workspace, requests_df, tables["train_history"]
    ).awaitTermination()
    return request_streams.request_drift_table(workspace).read().drop("counts")
