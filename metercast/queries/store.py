"""Queries that read, update and purge the prediction store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from metercast.operators import purge_filters, store_views
from metercast.operators.store_views import TimeRange
from metercast.plans import store_maintenance
from metercast.queries.scenario import NOW, create_scratch_workspace
from metercast.schemas import POWER_RANGE, STORE_KEY
from metercast.sources.tables import Tables

LAST_WEEK = (datetime(2024, 4, 29), datetime(2024, 5, 6))
PURGE_DATE_RANGE = (datetime(2024, 4, 20), datetime(2024, 4, 22))
FORECAST_COLUMNS = ("prediction", "model_version", "run_id")
LISTING_COLUMNS = (
    "target_timestamp",
    "prediction",
    "model_version",
    "entity_id",
    "run_id",
)


def predictions_by_date(
    spark: SparkSession, data_dir: str, time_range: TimeRange = LAST_WEEK
) -> DataFrame:
    """Return store rows in an inclusive time range, numbered latest first as in `create_sorted_view`."""
    df = store_views.predictions_by_date(
        Tables(spark, data_dir)["prediction_store"], time_range
    )
    return df.select("prediction_id", "sort_position", *LISTING_COLUMNS, "actual_value")


def sorted_predictions_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the store, sorted latest first, as the session's SQL view `predictions_latest_first`."""
    return store_views.create_sorted_view(Tables(spark, data_dir)["prediction_store"])


def previous_day_predictions(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return yesterday's predictions, latest first. Today's ingestion should supply their actuals."""
    return predictions_by_date(
        spark, data_dir, store_views.previous_day_range(now.date())
    )


def recent_predictions(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the latest rows across all meters, as a spot check after an inference run."""
    df = store_views.recent_predictions(
        Tables(spark, data_dir)["prediction_store"], limit
    )
    return df.select("prediction_id", "recency_rank", *LISTING_COLUMNS, "created_at")


def recent_for_drift(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each meter's latest 100 rows with actuals. `options` are passed to `recent_with_actuals`."""
    return store_views.recent_with_actuals(
        Tables(spark, data_dir)["prediction_store"], **options
    )


def predictions_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows with actuals for retraining, ranked latest first per meter."""
    return recent_for_drift(spark, data_dir, limit=None)


def predictions_missing_actuals(
    spark: SparkSession, data_dir: str, now: datetime = NOW, **options
) -> DataFrame:
    """Return past predictions that still have no actual value. `options` are passed to `missing_actuals`."""
    return store_views.missing_actuals(
        Tables(spark, data_dir)["prediction_store"], now.date(), **options
    )


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-meter counts of rows, predictions and actuals, with the time range and prediction statistics."""
    return store_views.prediction_summary(Tables(spark, data_dir)["prediction_store"])


def prediction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the entire store in one row, as a health check after any job that writes to it."""
    return store_views.prediction_summary(
        Tables(spark, data_dir)["prediction_store"], by=()
    )


def outlier_predictions(
    spark: SparkSession, data_dir: str, bounds: tuple[float, float] = POWER_RANGE
) -> DataFrame:
    """Return outlier predictions for review before `purge_predictions` deletes them."""
    return purge_filters.outliers(*bounds).matching(
        Tables(spark, data_dir)["prediction_store"]
    )


def gap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals other than 30 minutes between a meter's predictions, which indicate missed or unexpected runs."""
    return store_views.irregular_steps(Tables(spark, data_dir)["prediction_store"])


def upsert_predictions(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Upsert pending predictions and return the store. Existing rows keep their ID, creation time and actual value."""
    return _get_store_after_upsert(Tables(spark, data_dir), "prediction", now)


def upsert_actuals(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Upsert pending actuals and return the store. Actuals with no matching prediction are inserted as new rows."""
    return _get_store_after_upsert(Tables(spark, data_dir), "actual", now)


def update_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update actuals by prediction ID and return the store."""
    tables = Tables(spark, data_dir)
    df = store_maintenance.update_actuals_by_id(
        create_scratch_workspace(tables), tables["store_writes"]
    )
    was_updated = (col("outcome") == "updated").alias("was_updated")
    return df.select(
        "prediction_id", *STORE_KEY, "prediction", "actual_value", was_updated
    )


def replay_store_writes(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Replay all pending upserts, updates and deletes and return the store. Only original rows have a `kept_id`."""
    tables = Tables(spark, data_dir)
    df = store_maintenance.replay_writes(
        create_scratch_workspace(tables), tables["store_writes"], now
    )
    original_id = when(col("outcome") != "inserted", col("prediction_id")).alias(
        "kept_id"
    )
    return df.select(*STORE_KEY, original_id, *FORECAST_COLUMNS, "actual_value")


def purge_predictions(
    spark: SparkSession, data_dir: str, bounds: tuple[float, float] = POWER_RANGE
) -> DataFrame:
    """Delete outlier predictions from the store and return per-meter row counts before and after."""
    return store_maintenance.purge(
        create_scratch_workspace(Tables(spark, data_dir)),
        purge_filters.outliers(*bounds),
    )


def purge_dry_run(
    spark: SparkSession,
    data_dir: str,
    time_range: TimeRange = PURGE_DATE_RANGE,
    model_version: str = "2",
) -> DataFrame:
    """Count the rows each of the six purge filters would delete, using the oldest run and the IDs pending deletion."""
    tables = Tables(spark, data_dir)
    store_df = tables["prediction_store"]
    oldest_run = (
        store_df.dropna(subset="run_id")
        .orderBy("prediction_id")
        .select("run_id")
        .first()
    )
    filters = [
        purge_filters.by_date_range(time_range),
        purge_filters.by_model_version(model_version),
        purge_filters.by_run_id(oldest_run.run_id if oldest_run else None),
        purge_filters.null_actuals(),
        purge_filters.outliers(*POWER_RANGE),
        purge_filters.by_ids(
            tables["store_writes"].filter(col("write_kind") == "delete")
        ),
    ]
    return purge_filters.count_matches(store_df, filters)


def _get_store_after_upsert(
    tables: Tables, write_kind: str, now: datetime
) -> DataFrame:
    df = store_maintenance.upsert_writes(
        create_scratch_workspace(tables), tables["store_writes"], write_kind, now
    )
    return df.select(
        *STORE_KEY,
        "prediction_id",
        *FORECAST_COLUMNS,
        "created_at",
        "actual_value",
        "outcome"
    )
