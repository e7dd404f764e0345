"""Weather observations, weather API payload parsing, and data quality checks for both."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    get_json_object,
    hour,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
)

from metercast.domains import WeatherRule
from metercast.functions.documents import parse_json
from metercast.functions.times import floor_to_hour, parse_date, parse_time
from metercast.functions.values import (
    all_of,
    is_true,
    outside,
    parse_number,
    sum_columns,
)
from metercast.operators.by_day import join_by_day
from metercast.operators.columns import require_columns
from metercast.operators.frames import (
    with_columns_no_pushdown,
    get_latest_per_key,
    replace_non_finite_with_null,
    repartition_if_small,
)
from metercast.operators.ordering import infer_cadence
from metercast.schemas import (
    HUMIDITY_RANGE,
    SOLAR_WEATHER_FEATURES,
    TEMPERATURE_RANGE,
    WEATHER_FEATURES,
)

# API array names for time, temperature, humidity and precipitation, keyed by their parent JSON field.
PAYLOAD_ARRAYS = {
    "hourly": ("time", "temperature_2m", "relative_humidity_2m", "precipitation"),
    "daily": (
        "time",
        "temperature_2m_mean",
        "relative_humidity_2m_mean",
        "precipitation_sum",
    ),
}
SERIES_KEY = ("location_id", "payload_kind", "grain")
ENTRY_COLUMNS = ("horodate", *WEATHER_FEATURES)

MAX_MISSING_PCT = 5
USUAL_STEP_SECONDS = [3600, 86400]


def current_weather(weather_hours: DataFrame) -> DataFrame:
    """Return the latest revision for each location and timestamp, with non-finite values replaced by null."""
    value_cols = [
        name
        for name in (*WEATHER_FEATURES, *SOLAR_WEATHER_FEATURES)
        if name in weather_hours.columns
    ]
    df = weather_hours.select("location_id", "horodate", "weather_id", *value_cols)
    return replace_non_finite_with_null(
        get_latest_per_key(df, ["location_id", "horodate"], "weather_id"), value_cols
    ).drop("weather_id")


def with_weather(
    df: DataFrame, weather: DataFrame, rule: WeatherRule, time_col: str = "horodate"
) -> DataFrame:
    """Left join weather on location and timestamp. `weather` must be unique on that join key."""
    require_columns(weather.columns, list(rule.defaults))
    keyed = df.withColumn(
        "_weather_time",
        floor_to_hour(col(time_col)) if rule.hold_hour else col(time_col),
    )
    weather_lookup = weather.select(
        "location_id", col("horodate").alias("_weather_time"), *rule.defaults
    )
    joined = join_by_day(
        keyed, weather_lookup, ["location_id", "_weather_time"], "left"
    ).drop("_weather_time")
    return joined.withColumns(
        {name: coalesce(name, lit(default)) for name, default in rule.defaults.items()}
    )


def decode_payloads(payloads: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each payload into a row with its `grain`, four typed arrays and an `is_sound` validity flag.

    A payload is valid when all arrays are present and of equal length, every timestamp parses and every
    value is a number or null. The daily field is used only when the hourly field is absent.
    """
    fields_ddl = ", ".join(
        f"{grain}: struct<{', '.join(f'{name}: array<string>' for name in names)}>"
        for grain, names in PAYLOAD_ARRAYS.items()
    )
    body = parse_json(col("body_json"), f"struct<{fields_ddl}>")
    parsed = with_columns_no_pushdown(repartition_if_small(payloads), body=body)
    hourly = col("body.hourly")
    daily = col("body.daily")
    is_only_daily = (
        daily.isNotNull() & get_json_object("body_json", "$.hourly").isNull()
    )
    with_grain = with_columns_no_pushdown(
        parsed, grain=when(hourly.isNotNull(), "hourly").when(is_only_daily, "daily")
    )

    is_hourly = col("grain") == "hourly"
    raw_arrays = {
        name: when(is_hourly, hourly[hourly_name]).when(~is_hourly, daily[daily_name])
        for name, hourly_name, daily_name in zip(
            ENTRY_COLUMNS, *PAYLOAD_ARRAYS.values(), strict=True
        )
    }

    def parse_entry_time(text: Column) -> Column:
        return when(is_hourly, parse_time(text)).otherwise(
            parse_date(text).cast("timestamp_ntz")
        )

    typed = with_columns_no_pushdown(
        with_grain,
        horodate=transform(raw_arrays["horodate"], parse_entry_time),
        **{
            name: transform(raw_arrays[name], parse_number) for name in WEATHER_FEATURES
        },
    )
    length = array_size("horodate")
    is_valid = (_count_non_null(col("horodate")) == length) & all_of(
        (array_size(name) == length)
        & (_count_non_null(col(name)) == _count_non_null(raw_arrays[name]))
        for name in WEATHER_FEATURES
    )
    return typed.select(
        "payload_id",
        *SERIES_KEY,
        *ENTRY_COLUMNS,
        is_true(is_valid).alias("is_sound"),
        *passthrough_cols,
    )


def payload_entries(decoded: DataFrame) -> DataFrame:
    """Explode valid payloads and deduplicate by series and timestamp, keeping the latest payload's last entry."""
    return get_latest_per_key(
        _explode_entries(decoded), [*SERIES_KEY, "horodate"], "payload_id", "position"
    ).drop("position")


def forecast_entries(payloads: DataFrame) -> DataFrame:
    """Return the last entry per timestamp in each valid hourly forecast, with the forecast's `fetched_at`."""
    decoded = decode_payloads(
        payloads.filter(col("payload_kind") == "forecast"), "fetched_at"
    )
    entries = _explode_entries(decoded.filter(col("grain") == "hourly"), "fetched_at")
    return get_latest_per_key(
        entries, ["location_id", "horodate", "payload_id"], "position"
    ).drop("position")


def get_last_observed_by_hour(
    weather: DataFrame, columns: Sequence[str], cutoff: Column
) -> DataFrame:
    """Build a `last_seen` map per location from hour of day to each column's latest non-null value before `cutoff`."""
    require_columns(weather.columns, columns)
    timestamp = col("horodate")
    latest_values = (
        max_by(name, when(col(name).isNotNull(), timestamp)).alias(name)
        for name in columns
    )
    hourly = (
        weather.filter(timestamp < cutoff)
        .groupBy("location_id", hour(timestamp).alias("hour"))
        .agg(*latest_values)
    )
    values_by_hour = map_from_entries(collect_list(struct("hour", struct(*columns))))
    return hourly.groupBy("location_id").agg(values_by_hour.alias("last_seen"))


def current_forecast(payloads: DataFrame) -> DataFrame:
    """Return the entries of each location's latest valid hourly forecast. Gaps are not filled from older forecasts."""
    decoded = decode_payloads(payloads.filter(col("payload_kind") == "forecast"))
    valid_hourly = decoded.filter(col("is_sound") & (col("grain") == "hourly"))
    return payload_entries(
        get_latest_per_key(valid_hourly, [*SERIES_KEY, "is_sound"], "payload_id")
    )


def check_weather_values(
    weather: DataFrame, by: Sequence[str] = ("location_id",)
) -> DataFrame:
    """Count errors and warnings for missing and out-of-range values per series, with summary statistics."""
    df, agg_fns = _prepare_check_aggregates(weather)
    return _with_check_results(
        df.groupBy(*by).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items())
        )
    )


def check_weather_quality(
    weather: DataFrame, by: Sequence[str] = ("location_id",)
) -> DataFrame:
    """Run the value checks and add a warning for series that are neither hourly nor daily, in a single pass."""
    df, agg_fns = _prepare_check_aggregates(weather)
    has_unexpected_cadence = is_true(
        ~col("modal_step_seconds").isin(USUAL_STEP_SECONDS)
    )
    return _with_check_results(infer_cadence(df, by, "horodate", **agg_fns)).select(
        *by,
        "n_records",
        col("earliest").alias("first_at"),
        *("last_at", "modal_step_seconds", "n_errors"),
        (col("n_warnings") + has_unexpected_cadence.cast("int")).alias("n_warnings"),
        *(
            "is_valid",
            "temperature_mean",
            "temperature_min",
            "temperature_max",
            "precipitation_total",
        ),
    )


def _prepare_check_aggregates(
    weather: DataFrame,
) -> tuple[DataFrame, dict[str, Callable[[str], Column]]]:
    """Return `weather` with the input columns for the checks, and the aggregate function for each column."""
    require_columns(weather.columns, WEATHER_FEATURES)
    temperature = col("temperature_2m_mean")
    metrics = {
        "n_records": (lit(1), F.sum),
        **{
            f"n_{name}": (col(name).isNotNull().cast("int"), F.sum)
            for name in WEATHER_FEATURES
        },
        "earliest": (col("horodate"), F.min),
        "last_at": (col("horodate"), F.max),
        "has_odd_humidity": (
            is_true(outside(col("relative_humidity_mean"), HUMIDITY_RANGE)),
            F.max,
        ),
        "has_odd_temperature": (
            is_true(outside(temperature, TEMPERATURE_RANGE)),
            F.max,
        ),
        "temperature_total": (temperature, F.sum),
        "temperature_min": (temperature, F.min),
        "temperature_max": (temperature, F.max),
        "precipitation_total": (col("precipitation_sum"), F.sum),
    }
    df = weather.withColumns({name: value for name, (value, _) in metrics.items()})
    return df, {name: agg_fn for name, (_, agg_fn) in metrics.items()}


def _with_check_results(metrics: DataFrame) -> DataFrame:
    n_records = col("n_records")
    null_counts = [n_records - col(f"n_{name}") for name in WEATHER_FEATURES]
    errors = [count * 100 > n_records * MAX_MISSING_PCT for count in null_counts]
    warnings = [
        (count > 0) & ~is_error
        for count, is_error in zip(null_counts, errors, strict=True)
    ]
    n_errors = sum_columns(
        flag.cast("int") for flag in (*errors, col("has_odd_humidity"))
    )
    check_results = {
        "n_errors": n_errors,
        "n_warnings": sum_columns(
            flag.cast("int") for flag in (*warnings, col("has_odd_temperature"))
        ),
        "is_valid": n_errors == 0,
        "temperature_mean": try_divide("temperature_total", "n_temperature_2m_mean"),
    }
    return metrics.withColumns(check_results)


def _explode_entries(decoded: DataFrame, *passthrough_cols: str) -> DataFrame:
    entry = posexplode(arrays_zip(*ENTRY_COLUMNS)).alias("position", "entry")
    entries = decoded.filter("is_sound").select(
        *SERIES_KEY, "payload_id", entry, *passthrough_cols
    )
    return entries.select(
        *SERIES_KEY, "entry.*", "payload_id", "position", *passthrough_cols
    )


def _count_non_null(values: Column) -> Column:
    return array_size(array_compact(values))
