"""Weather and calendar enrichment queries."""

import logging

from pyspark.sql import DataFrame, SparkSession

from metercast.operators import calendar, weather
from metercast.plans import enrichment
from metercast.sources.tables import Tables
from metercast.sources.workspace import Workspace

logger = logging.getLogger(__name__)


def weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse weather API responses into typed rows, keep the latest per timestamp and write Parquet and CSV."""
    return enrichment.ingest_weather(
        Workspace(spark), Tables(spark, data_dir)["weather_payloads"]
    )


def validate_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report errors and warnings per location for missing values, out-of-range values and unexpected time steps."""
    return weather.check_weather_quality(
        weather.current_weather(Tables(spark, data_dir)["weather_hours"])
    )


def weather_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join readings to weather for locations that pass weather validation and write them partitioned by location."""
    return enrichment.publish_readings_by_location(
        Workspace(spark), Tables(spark, data_dir)
    )


def school_periods(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Return the named school holiday periods for each zone. `filters` are passed to `select_periods`."""
    return calendar.select_periods(
        calendar.school_periods(Tables(spark, data_dir)["school_days"]), **filters
    )


def public_holidays(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Return each year's public holidays with resolved dates. `filters` are passed to `select_holidays`."""
    payloads = Tables(spark, data_dir)["holiday_payloads"]
    holidays = calendar.public_holidays(payloads)
    parse_error_counts = calendar.count_holiday_parse_errors(payloads, holidays).first()
    if any(parse_error_counts):
        logger.warning(
            "%d holiday answers and %d date texts are unreadable", *parse_error_counts
        )
    return calendar.select_holidays(holidays, **filters)


def calendar_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write holiday flags and names for every zone and half hour of the school calendar to Parquet."""
    return enrichment.publish_calendar(Workspace(spark), Tables(spark, data_dir))
