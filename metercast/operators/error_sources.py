"""Decomposition of forecast error into weather forecast error and model error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct

from metercast.domains import CONSUMPTION, WeatherRule
from metercast.functions.times import floor_to_hour, slot_start, whole_days_between
from metercast.functions.values import sum_columns
from metercast.operators.calendar import with_calendar
from metercast.operators.features import meter_sites
from metercast.operators.frames import drop_incomplete_rows, get_latest_per_key
from metercast.operators.joins import join_lookup
from metercast.operators.readings import valid_readings
from metercast.operators.scoring import slope, with_prediction
from metercast.operators.weather import with_weather
from metercast.schemas import METER_KEY, WEATHER_FEATURES

OBSERVED_HOURLY_RULE = WeatherRule(dict.fromkeys(WEATHER_FEATURES), hold_hour=True)


def attribute_errors(
    raw: DataFrame,
    meters: DataFrame,
    models: DataFrame,
    observed_weather: DataFrame,
    forecast_weather: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Compute total, model and weather MAE per consumption meter and lead time in whole days.

    Total error uses forecast weather, model error uses observed weather, and weather error is their difference.
    A case pairs a slot's reading with an earlier weather forecast for it, from `forecast_entries`. Each slot is
    scored once, on observed weather. The models are linear, so each forecast only adds an offset to that score,
    and cases are aggregated directly after the join.
    """
    time = col("horodate")
    readings = valid_readings(raw).withColumn("horodate", slot_start(time))
    slots = get_latest_per_key(readings, [*METER_KEY, "horodate"], "reading_id")
    enriched = join_lookup(
        slots, meter_sites(meters, CONSUMPTION).join(models, "entity_id"), METER_KEY
    )
    # Score the non-weather terms first so each slot carries only the three weather coefficients downstream.
    baseline = with_prediction(with_calendar(enriched, calendar, time)).select(
        *("entity_id", "location_id", "horodate"),
        (col("prediction") - col("valeur")).alias("base_error"),
        *(slope(name).alias(f"{name}_slope") for name in WEATHER_FEATURES),
    )
    observed_slots = drop_incomplete_rows(
        with_weather(baseline, observed_weather, OBSERVED_HOURLY_RULE), WEATHER_FEATURES
    )
    forecasts = drop_incomplete_rows(forecast_weather, WEATHER_FEATURES).select(
        "location_id",
        time.alias("hour"),
        "fetched_at",
        struct(*WEATHER_FEATURES).alias("foretold"),
    )
    cases = observed_slots.withColumn("hour", floor_to_hour(time)).join(
        forecasts, ["location_id", "hour"]
    )

    feature_errors = {
        name: col("foretold")[name] - col(name) for name in WEATHER_FEATURES
    }
    model_error = col("base_error") + sum_columns(
        col(f"{name}_slope") * col(name) for name in WEATHER_FEATURES
    )
    weather_error = sum_columns(
        col(f"{name}_slope") * error for name, error in feature_errors.items()
    )
    lead_days = (
        whole_days_between(col("fetched_at"), time).cast("int").alias("lead_days")
    )
    return (
        cases.filter(time >= col("fetched_at"))
        .groupBy("entity_id", lead_days)
        .agg(
            count("*").alias("n_cases"),
            avg(F.abs(model_error + weather_error)).alias("total_mae"),
            avg(F.abs(model_error)).alias("model_mae"),
            avg(F.abs(weather_error)).alias("weather_mae"),
            avg(F.abs(feature_errors["temperature_2m_mean"])).alias("temperature_mae"),
        )
    )
