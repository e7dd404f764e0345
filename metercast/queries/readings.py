"""Queries on the raw meter readings."""

from pyspark.sql import DataFrame, SparkSession

from metercast.operators import readings, sketches
from metercast.schemas import METER_KEY
from metercast.sources.tables import Tables


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, typed and deduplicated readings with their 30-minute slot, used by all downstream steps.

    Use `sources.files.read_meter_exports` to load raw export files into a readings table.
    """
    return readings.deduplicate_readings(Tables(spark, data_dir)["meter_readings"])


def latest_reading_per_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded reading per meter and 30-minute slot, so corrections replace earlier values."""
    return readings.get_latest_per_slot(Tables(spark, data_dir)["meter_readings"])


def match_predictions_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to the stored forecast for its 30-minute slot to compare predictions with actuals."""
    tables = Tables(spark, data_dir)
    return readings.match_forecasts(
        tables["meter_readings"], tables["prediction_store"]
    )


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each meter's unparseable, duplicate and out-of-range readings and check that at most 5% are unparseable."""
    return readings.reading_quality(Tables(spark, data_dir)["meter_readings"])


def reading_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's most common reporting interval, its longest interval and its number of gaps."""
    return readings.reading_cadence(Tables(spark, data_dir)["meter_readings"])


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's exact min and max reading and approximate quantiles, for configuring range checks."""
    valid_df = readings.valid_readings(Tables(spark, data_dir)["meter_readings"])
    return sketches.approximate_quantiles(valid_df, METER_KEY, "valeur")


def approx_target_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's approximate target cardinality and inferred problem type (classification or regression)."""
    valid_df = readings.valid_readings(Tables(spark, data_dir)["meter_readings"])
    return sketches.approximate_cardinality(valid_df, METER_KEY, "valeur")
