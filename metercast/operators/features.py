"""Training and forecasting features: meter values joined with weather and calendar data.

Throughout this module, `weather` has one row per location and timestamp, and `calendar` comes from `calendar_days`.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    map_from_entries,
    sequence,
    struct,
    to_date,
    try_element_at,
    unix_date,
    when,
)

from metercast.domains import OBSERVED_WEATHER, SERVING_WEATHER, Domain, WeatherRule
from metercast.functions.times import (
    DAY,
    HOUR,
    SLOT_DURATION,
    day_bounds,
    hour_and_day,
    floor_to_hour,
    period_index,
    add_interval,
    slot_start,
    timestamp_literal,
)
from metercast.functions.values import alias_columns
from metercast.operators.by_day import get_latest_per_key_by_day
from metercast.operators.calendar import calendar_zone, with_calendar
from metercast.operators.columns import require_columns
from metercast.operators.frames import drop_incomplete_rows, get_latest_per_key
from metercast.operators.joins import join_for_reuse, join_lookup
from metercast.operators.readings import valid_readings
from metercast.operators.weather import with_weather
from metercast.schemas import CALENDAR_COLUMNS, METER_KEY
from metercast.session import get_shuffle_partitions

MAX_FORECAST_DAYS = 16
MINUTES_PER_DAY = 1440
# Calendar defaults for timestamps off the half-hour grid, in domains that do not forward-fill within a slot.
OFF_GRID_CALENDAR = {"is_vacances": 0, "jour_de_la_semaine": "", "jour_ferie": 0}


def meter_sites(meters: DataFrame, domain: Domain | None = None) -> DataFrame:
    """Return each meter's weather location and calendar zone, optionally filtered to one domain."""
    if domain is not None:
        meters = meters.filter(col("energy_domain") == domain.name)
    return meters.select(
        "entity_id",
        "location_id",
        calendar_zone(col("school_zone")).alias("school_zone"),
    )


def with_domain(rows: DataFrame, meters: DataFrame) -> DataFrame:
    """Add `energy_domain` to each row, dropping rows from unregistered meters."""
    return join_lookup(rows, meters.select("entity_id", "energy_domain"), METER_KEY)


def filter_by_domain(rows: DataFrame, meters: DataFrame, domain: Domain) -> DataFrame:
    """Filter rows to the domain's meters. The result can be reused without repeating the join's shuffle."""
    return join_for_reuse(
        rows, meter_sites(meters, domain).select("entity_id"), METER_KEY, "semi"
    ).select(*rows.columns)


def training_features(
    values: DataFrame, weather: DataFrame, calendar: DataFrame, domain: Domain
) -> DataFrame:
    """Add the domain's weather and calendar features to rows of meter, site, timestamp and value."""
    time = col("horodate")
    values_with_weather = with_weather(values, weather, domain.weather)
    features = with_calendar(
        values_with_weather.withColumn("_slot", slot_start(time)),
        calendar,
        col("_slot"),
    )
    if not domain.hold_calendar:
        on_grid = time == col("_slot")
        features = features.withColumns(
            {
                name: when(on_grid, col(name)).otherwise(default)
                for name, default in OFF_GRID_CALENDAR.items()
            }
        )
    return features.select("entity_id", *domain.training_columns)


def values_from_readings(raw: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the last-loaded valid reading per meter and timestamp. Only meters in `sites` are parsed."""
    readings = valid_readings(
        join_lookup(raw, sites, METER_KEY), "location_id", "school_zone"
    )
    return get_latest_per_key_by_day(
        readings, [*sites.columns, "horodate"], "reading_id"
    ).drop("reading_id")


def values_from_store(
    store: DataFrame, sites: DataFrame, history: DataFrame | None, run_date: date
) -> DataFrame:
    """Return the store's actuals before `run_date` for meters whose history is not up to date."""
    midnight = timestamp_literal(run_date)
    if history is not None:
        up_to_date = (
            history.filter(col("horodate") >= add_interval(midnight, -SLOT_DURATION))
            .select("entity_id")
            .distinct()
        )
        sites = sites.join(up_to_date, "entity_id", "anti")
    actuals = drop_incomplete_rows(store, ["actual_value"]).filter(
        col("target_timestamp") < midnight
    )
    values = actuals.selectExpr(
        "entity_id", "target_timestamp AS horodate", "actual_value AS valeur"
    )
    return join_lookup(values, sites, METER_KEY)


def merge_history(history: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """Upsert `new_rows` into `history` by meter and timestamp, tagging each row with its `origin`.

    New rows take precedence; duplicates within the history resolve to the highest `row_id`.
    If a history is given, the result is partitioned by meter and week and sorted, ready for writing.
    """
    if history is None:
        return new_rows.withColumn("origin", lit("new"))
    tiebreaker = col("row_id") if "row_id" in history.columns else lit(0).cast("bigint")
    shared_cols = [name for name in new_rows.columns if name in history.columns]
    existing = history.filter(col("horodate").isNotNull()).select(
        *shared_cols, tiebreaker.alias("_position")
    )
    combined = existing.withColumn("_is_new", lit(False)).unionByName(
        new_rows.withColumn("_is_new", lit(True)), allowMissingColumns=True
    )
    partitioned = combined.withColumn(
        "_week", floor(unix_date(to_date("horodate")) / 7)
    ).repartition("entity_id", "_week")
    merged = get_latest_per_key(
        partitioned, ["entity_id", "_week", "horodate"], "_is_new", "_position"
    )
    return merged.select(
        *new_rows.columns, when(col("_is_new"), "new").otherwise("old").alias("origin")
    )


def readings_with_weather(
    raw: DataFrame, sites: DataFrame, weather: DataFrame
) -> DataFrame:
    """Join valid readings for `sites` to observed weather on the exact timestamp, without filling defaults."""
    readings = valid_readings(
        join_lookup(raw, sites.select("entity_id", "location_id"), METER_KEY),
        "location_id",
    )
    enriched = with_weather(readings.distinct(), weather, OBSERVED_WEATHER)
    return enriched.select(
        "reading_id",
        "location_id",
        "entity_id",
        "horodate",
        "valeur",
        *OBSERVED_WEATHER.defaults,
    )


def forecast_frame(
    sites: DataFrame,
    weather: DataFrame,
    calendar: DataFrame,
    start: Column,
    days: int = 3,
    samples_per_day: int = 48,
    rule: WeatherRule = SERVING_WEATHER,
) -> DataFrame:
    """Build a feature row per meter and timestamp in the forecast horizon, numbered by `prediction_index`.

    Extra columns in `sites`, such as a model, are passed through. Each location's weather is collected into a
    map of at most 385 hourly entries and joined before the explode, so the exploded rows are never shuffled.
    """
    if not 1 <= days <= MAX_FORECAST_DAYS:
        raise ValueError(f"A forecast covers 1 to {MAX_FORECAST_DAYS} days, not {days}")
    if not 1 <= samples_per_day <= MINUTES_PER_DAY:
        raise ValueError(
            f"A day has 1 to {MINUTES_PER_DAY} samples, not {samples_per_day}"
        )
    require_columns(weather.columns, list(rule.defaults))
    time = col("horodate")
    in_horizon = time.between(
        floor_to_hour(start), add_interval(start, timedelta(days))
    ) & (time == floor_to_hour(time))
    hourly_map = map_from_entries(
        collect_list(struct(period_index(time, HOUR), struct(*rule.defaults)))
    )
    weather_lookup = (
        weather.filter(in_horizon)
        .groupBy("location_id")
        .agg(hourly_map.alias("_outlook"))
    )

    # Repartition first: a partition count sized for one row per meter is far too low after the explode.
    repartitioned = sites.repartition(get_shuffle_partitions(sites.sparkSession))
    offset_minutes = floor(
        (col("prediction_index") - 1) * MINUTES_PER_DAY / samples_per_day
    )
    grid = (
        join_lookup(repartitioned, weather_lookup, ["location_id"], "left")
        .withColumn(
            "prediction_index", explode(sequence(lit(1), lit(days * samples_per_day)))
        )
        .withColumn("horodate", start + offset_minutes * expr("INTERVAL 1 MINUTE"))
        .withColumn("_outlook", try_element_at("_outlook", period_index(time, HOUR)))
    )
    return with_calendar(grid, calendar, time).select(
        *sites.drop("location_id", "school_zone").columns,
        "horodate",
        *(
            coalesce(col("_outlook")[name], lit(default)).alias(name)
            for name, default in rule.defaults.items()
        ),
        *CALENDAR_COLUMNS,
        *alias_columns(hour_and_day(time)),
        "prediction_index",
    )


def attach_actuals(
    rows: DataFrame, store: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Left-join the store's confirmed `actual_value` for timestamps between `start` and `end`, inclusive."""
    time = col("target_timestamp")
    confirmed = drop_incomplete_rows(store, ["actual_value"]).filter(
        time.between(timestamp_literal(start), timestamp_literal(end))
    )
    actuals = confirmed.select("entity_id", time.alias("horodate"), "actual_value")
    return rows.join(actuals, ["entity_id", "horodate"], "left").select(
        *rows.columns, "actual_value"
    )


def preparation_range(
    meters: DataFrame, history: DataFrame, store: DataFrame, now: datetime
) -> DataFrame:
    """Return each meter's pending time range (end of history to end of yesterday) and its count of new actuals."""
    end = timestamp_literal(day_bounds(now.date() - DAY)[1])
    last_times = history.groupBy("entity_id").agg(
        F.max("horodate").alias("last_horodate")
    )
    ranges = (
        meters.select("entity_id")
        .join(last_times, "entity_id", "left")
        .withColumn(
            "start_at",
            coalesce(
                add_interval(col("last_horodate"), SLOT_DURATION),
                timestamp_literal(now),
            ),
        )
    )
    actuals = drop_incomplete_rows(store, ["actual_value"]).filter(
        col("target_timestamp") <= end
    )
    new_actuals = join_lookup(actuals, ranges, METER_KEY).filter(
        col("target_timestamp") >= col("start_at")
    )
    return ranges.join(
        new_actuals.groupBy("entity_id").count(), "entity_id", "left"
    ).select(
        *ranges.columns,
        end.alias("end_at"),
        (col("start_at") <= end).alias("has_work"),
        coalesce("count", lit(0)).alias("n_new_actuals"),
    )
