"""Queries that evaluate the accuracy of stored forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from metercast.operators import accuracy
from metercast.operators.weather import current_weather
from metercast.operators.error_sources import attribute_errors
from metercast.operators.scoring import models_by_alias
from metercast.operators.weather import current_weather, forecast_entries
from metercast.plans.enrichment import build_calendar
from metercast.plans.monitoring import monitor_accuracy
from metercast.schemas import METER_KEY
from metercast.sources.tables import Tables
from metercast.sources.workspace import Workspace


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute production MAE, MSE, RMSE and R-squared per meter and model version."""
    store_df = Tables(spark, data_dir)["prediction_store"].fillna(
        {"model_version": "unknown"}
    )
    return accuracy.regression_metrics(store_df, ["entity_id", "model_version"])


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 per meter, with forecasts and actuals binned into 500 W classes."""
    load_classes = (
        accuracy.load_class(col(name)) for name in ("actual_value", "prediction")
    )
    return accuracy.classification_metrics(
        accuracy.pairs(Tables(spark, data_dir)["prediction_store"]),
        METER_KEY,
        *load_classes
    )


def forecast_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fleet-wide forecasts per day: coverage by actual values, and absolute and percentage errors."""
    return accuracy.daily_error_summary(Tables(spark, data_dir)["prediction_store"])


def error_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forecast errors by domain, 5-degree Celsius bin and rain flag to find where models underperform."""
    tables = Tables(spark, data_dir)
    weather = current_weather(tables["weather_hours"])
    return accuracy.error_by_weather(
        tables["prediction_store"], tables["meters"], weather
    )


def alert_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 7-day R-squared and alert level per meter and day, logging warning and critical alerts."""
    tables = Tables(spark, data_dir)
    return monitor_accuracy(
        Workspace(spark), tables["prediction_store"], tables["meters"]
    )


def attribute_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose errors into weather forecast error and model error, per meter and forecast horizon in days."""
    tables = Tables(spark, data_dir)
    observed_weather = current_weather(tables["weather_hours"])
    forecast_weather = forecast_entries(tables["weather_payloads"])
    models = models_by_alias(tables["model_versions"])
    return attribute_errors(
        tables["meter_readings"],
        tables["meters"],
        models,
        observed_weather,
        forecast_weather,
        build_calendar(tables),
    )
