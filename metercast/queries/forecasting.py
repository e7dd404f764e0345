"""Queries that score rows and requests with the production models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from metercast.domains import SOLAR
from metercast.functions.times import next_half_hour, timestamp_literal
from metercast.operators.features import forecast_frame, meter_sites
from metercast.operators.scoring import SCORE_COLUMNS
from metercast.operators.weather import current_forecast
from metercast.plans import inference, serving
from metercast.plans.enrichment import build_calendar
from metercast.queries.scenario import NOW, create_scratch_workspace
from metercast.schemas import SOLAR_WEATHER_FEATURES, STORE_KEY
from metercast.sources.tables import Tables
from metercast.sources.workspace import Workspace


def inference_frame(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2024, 5, 7, 23, 45),
    days: int = 3,
    samples_per_day: int = 48,
) -> DataFrame:
    """Build the model input features for every meter, starting at the next half hour."""
    tables = Tables(spark, data_dir)
    start = next_half_hour(timestamp_literal(now))
    sites = meter_sites(tables["meters"])
    weather = current_forecast(tables["weather_payloads"])
    return forecast_frame(
        sites, weather, build_calendar(tables), start, days, samples_per_day
    ).drop("prediction_index")


def forecast_and_store(
    spark: SparkSession, data_dir: str, now: datetime = NOW, **horizon_options
) -> DataFrame:
    """Generate three days of half-hourly forecasts per consumption meter and upsert them into the prediction store."""
    tables = Tables(spark, data_dir)
    forecasts = inference.forecast_and_store(
        create_scratch_workspace(tables), tables, now, **horizon_options
    )
    return forecasts.select(
        *STORE_KEY,
        "prediction_index",
        "prediction",
        "model_version",
        "run_id",
        "kept_id"
    )


def forecast_solar_and_store(
    spark: SparkSession, data_dir: str, now: datetime = NOW, **horizon_options
) -> DataFrame:
    """Generate three days of forecasts per solar meter and upsert them into the prediction store.

    Solar radiation and cloud cover use the latest observation for each hour of the day.
    """
    tables = Tables(spark, data_dir)
    forecasts = inference.forecast_and_store(
        create_scratch_workspace(tables), tables, now, domain=SOLAR, **horizon_options
    )
    return forecasts.select(
        *STORE_KEY,
        *SOLAR_WEATHER_FEATURES,
        "prediction",
        "model_version",
        "run_id",
        "kept_id"
    )


def backfill_forecasts(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-04-29 14:30",
    now: datetime = NOW,
) -> DataFrame:
    """Backfill three days of forecasts using observed weather, then export and store them.

    Return the new predictions alongside the ones they replace.
    """
    tables = Tables(spark, data_dir)
    forecasts = inference.backfill_forecasts(
        create_scratch_workspace(tables), tables, start, now
    )
    return forecasts.select(
        *STORE_KEY, "prediction", "model_version", "old_prediction", "actual_value"
    )


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the training table with each meter's production model and count missing features per row."""
    tables = Tables(spark, data_dir)
    scored = inference.score_table(
        create_scratch_workspace(tables), tables["train_history"]
    )
    return scored.select("row_id", "entity_id", *SCORE_COLUMNS)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each scoring request item and return any rejection reason so it can be reported to the caller."""
    items = serving.screen_requests(
        Workspace(spark), Tables(spark, data_dir)["scoring_requests"]
    )
    return items.select("request_id", "item_no", "verdict")


def score_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request, returning one prediction per item or a single row with the rejection reason."""
    tables = Tables(spark, data_dir)
    responses = serving.score_requests(
        create_scratch_workspace(tables), tables["scoring_requests"]
    ).read()
    return responses.select(
        "request_id",
        "item_no",
        "entity_id",
        "status",
        "horodate",
        "prediction",
        "model_version",
    )
