"""Parse the string fields of raw meter exports into typed readings.

A reading is valid if it has a meter ID and a parseable timestamp and value. Rows with the same
`reading_id` are duplicates, and a higher `reading_id` is considered more recent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from metercast.functions.times import parse_time, slot_start
from metercast.functions.values import outside, parse_number
from metercast.operators.frames import (
    with_columns_no_pushdown,
    get_latest_per_key,
    repartition_if_small,
)
from metercast.operators.ordering import infer_cadence
from metercast.schemas import METER_KEY, POWER_RANGE, STORE_KEY
from metercast.sources.scratch import materialize_as_parquet

READING_COLUMNS = ("reading_id", "entity_id", "horodate", "valeur")


def parse_readings(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse the rows that have a meter ID, keeping `extra_columns`. Unparseable timestamps and values become null."""
    timestamp = parse_time(col("horodate"))
    value = parse_number(col("valeur"))
    parsed = with_columns_no_pushdown(
        repartition_if_small(raw_df), horodate=timestamp, valeur=value
    )
    return parsed.filter(col("entity_id").isNotNull()).select(
        *READING_COLUMNS, *extra_columns
    )


def valid_readings(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid readings, including duplicates."""
    return parse_readings(raw_df, *extra_columns).filter(
        col("horodate").isNotNull() & col("valeur").isNotNull()
    )


def deduplicate_readings(raw_df: DataFrame) -> DataFrame:
    """Deduplicate valid readings and add the start of each reading's half-hour slot."""
    return (
        valid_readings(raw_df)
        .distinct()
        .withColumn("slot_start", slot_start(col("horodate")))
    )


def get_latest_per_slot(raw_df: DataFrame) -> DataFrame:
    """Return the most recently loaded reading and the reading count for each meter and half-hour slot."""
    return get_latest_per_key(
        deduplicate_readings(raw_df),
        ["entity_id", "slot_start"],
        "reading_id",
        n_readings=count("*"),
    )


def match_forecasts(
    raw_df: DataFrame, store: DataFrame, floor_range: bool = False
) -> DataFrame:
    """Join each reading to the stored forecast for its meter and half-hour slot.

    Forecasts before the meter's first reading are excluded, so a first reading at 00:10 does not match the
    00:00 slot. Set `floor_range` to include that slot.
    """
    forecasts = store.select("prediction_id", *STORE_KEY, "prediction")
    slot = slot_start(col("horodate")).alias("target_timestamp")
    parsed = valid_readings(raw_df)
    if not floor_range:
        parsed = materialize_as_parquet(parsed)
        first_timestamps = parsed.groupBy("entity_id").agg(
            F.min("horodate").alias("horodate")
        )
        excluded_slots = first_timestamps.select("*", slot).filter(
            col("target_timestamp") < col("horodate")
        )
        forecasts = forecasts.join(excluded_slots, list(STORE_KEY), "anti")
    readings = parsed.select("reading_id", "entity_id", slot, "valeur").distinct()
    matched = readings.join(forecasts, list(STORE_KEY))
    return matched.select(
        "reading_id", "prediction_id", *STORE_KEY, "prediction", "valeur"
    )


def reading_quality(
    raw_df: DataFrame,
    value_range: tuple[float, float] = POWER_RANGE,
    max_unusable_pct: float = 5.0,
) -> DataFrame:
    """Count unparseable timestamps and values, duplicate timestamps and out-of-range values per meter."""
    timestamp = col("horodate")
    value = col("valeur")
    per_timestamp = (
        parse_readings(raw_df)
        .distinct()
        .groupBy("entity_id", timestamp)
        .agg(
            count("*").alias("n_rows"),
            count_if(timestamp.isNull()).alias("n_bad_time"),
            count_if(value.isNull()).alias("n_bad_value"),
            count_if(timestamp.isNotNull() & value.isNotNull()).alias("n_valid"),
            count_if(timestamp.isNotNull() & outside(value, value_range)).alias(
                "n_out_of_range"
            ),
        )
        .withColumn("n_duplicates", greatest(col("n_valid") - 1, lit(0)))
    )
    count_columns = (
        "n_rows",
        "n_bad_time",
        "n_bad_value",
        "n_valid",
        "n_duplicates",
        "n_out_of_range",
    )
    return (
        per_timestamp.groupBy("entity_id")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .withColumn(
            "unusable_pct", 100.0 * (col("n_rows") - col("n_valid")) / col("n_rows")
        )
        .withColumn("is_valid", col("unusable_pct") <= max_unusable_pct)
    )


def reading_cadence(raw_df: DataFrame) -> DataFrame:
    """Infer each meter's actual reporting interval, regardless of the declared one, and report longer gaps."""
    return infer_cadence(
        valid_readings(raw_df).select("entity_id", "horodate").distinct(),
        METER_KEY,
        "horodate",
    )
