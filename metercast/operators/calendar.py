"""School holidays, public holidays and weekday names.

The inputs have one row per day or year, so they scale with the date range rather than the number of meters.
This bounds the window partitions and makes the calendar safe to broadcast.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    min_by,
    posexplode,
    sequence,
    to_date,
    upper,
    when,
    year,
)

from metercast.functions.documents import parse_json
from metercast.functions.holidays import holiday_date
from metercast.functions.times import (
    DAY,
    SLOT_DURATION,
    day_name,
    period_index,
    period_start,
    timestamp_literal,
)
from metercast.functions.values import array_literal, is_true
from metercast.operators.frames import with_columns_no_pushdown, get_latest_per_key

SCHOOL_ZONES = ("A", "B", "C")
DEFAULT_ZONE = "C"
# Sentinel for unrecognized zones, which have public holidays but no school holidays.
NO_ZONE = ""
DEFAULT_PERIOD_NAME = "Vacances"


def calendar_zone(school_zone: Column) -> Column:
    zone = upper(coalesce(school_zone, lit(DEFAULT_ZONE)))
    return when(zone.isin(*SCHOOL_ZONES), zone).otherwise(NO_ZONE)


def zone_days(school_days_df: DataFrame) -> DataFrame:
    """Unpivot the per-zone holiday flags to one row per day and zone. Null flags are treated as false."""
    flags = [
        is_true(col(f"vacances_zone_{zone.lower()}")).alias(zone)
        for zone in SCHOOL_ZONES
    ]
    wide_df = school_days_df.select("cal_date", "nom_vacances", *flags)
    return wide_df.unpivot(
        ["cal_date", "nom_vacances"], list(SCHOOL_ZONES), "school_zone", "is_holiday"
    )


def school_periods(school_days_df: DataFrame) -> DataFrame:
    """Group each zone's consecutive holiday dates into periods.

    A period ends on the first day back at school, or on the last date in the calendar.
    """
    zone_window = Window.partitionBy("school_zone").orderBy("cal_date")
    runs_df = zone_days(school_days_df).withColumns(
        {
            "run": count_if(~col("is_holiday")).over(zone_window),
            "next_day": lead("cal_date").over(zone_window),
        }
    )
    first_name = min_by("nom_vacances", "cal_date")
    return (
        runs_df.filter("is_holiday")
        .groupBy("school_zone", "run")
        .agg(
            F.min("cal_date").alias("start_date"),
            F.max(coalesce("next_day", "cal_date")).alias("end_date"),
            when(first_name != "", first_name)
            .otherwise(DEFAULT_PERIOD_NAME)
            .alias("period_name"),
            count("*").alias("n_days"),
            bool_or(col("next_day").isNull()).alias("still_open"),
        )
        .drop("run")
    )


def select_periods(
    periods_df: DataFrame,
    zone: str | None = None,
    names: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Filter periods by zone (case-insensitive), name, and start or end year."""
    if zone is not None:
        periods_df = periods_df.filter(col("school_zone") == zone.upper())
    if names is not None:
        periods_df = periods_df.filter(col("period_name").isin(list(names)))
    if years is not None:
        periods_df = periods_df.filter(
            year("start_date").isin(list(years)) | year("end_date").isin(list(years))
        )
    return periods_df


def public_holidays(payloads_df: DataFrame) -> DataFrame:
    """Parse the payloads into one row per year and holiday name. `holiday_date` is null for invalid dates."""
    entries_df = payloads_df.select(
        "cal_year",
        posexplode(_parse_holiday_json()).alias("position", "holiday_name", "text"),
    )
    parsed_date = holiday_date(
        col("text"), when(col("cal_year").between(1, 9999), col("cal_year"))
    )
    parsed_df = with_columns_no_pushdown(
        get_latest_per_key(entries_df, ["cal_year", "holiday_name"], "position"),
        holiday_date=parsed_date,
    )
    return parsed_df.selectExpr(
        "cal_year",
        "holiday_name",
        "holiday_date",
        "int(holiday_date IS NOT NULL) AS is_ferie",
    )


def count_holiday_parse_errors(
    payloads_df: DataFrame, holidays_df: DataFrame
) -> DataFrame:
    """Return one row counting the payloads that are not JSON objects and the dates that failed to parse."""
    invalid_payloads_df = payloads_df.filter(_parse_holiday_json().isNull()).select(
        lit(True).alias("is_body")
    )
    invalid_dates_df = holidays_df.filter(col("holiday_date").isNull()).select(
        lit(False).alias("is_body")
    )
    return invalid_payloads_df.union(invalid_dates_df).agg(
        count_if("is_body").alias("n_bodies"),
        count_if(~col("is_body")).alias("n_texts"),
    )


def select_holidays(
    holidays_df: DataFrame,
    years: Sequence[int] | None = None,
    between: tuple[date, date] | None = None,
) -> DataFrame:
    """Filter holidays by year, by inclusive date range, or both."""
    if years is not None:
        holidays_df = holidays_df.filter(col("cal_year").isin(list(years)))
    if between is not None:
        holidays_df = holidays_df.filter(col("holiday_date").between(*between))
    return holidays_df


def calendar_days(
    school_days_df: DataFrame, holiday_payloads_df: DataFrame
) -> DataFrame:
    """Expand school and public holidays to one row per zone and date, turning the range lookup into an equi-join."""
    vacations_df = school_periods(school_days_df).select(
        "school_zone",
        explode(sequence("start_date", "end_date")).alias("cal_date"),
        col("end_date").cast("timestamp_ntz").alias("period_end"),
        "period_name",
    )
    holidays_df = (
        public_holidays(holiday_payloads_df)
        .select(col("holiday_date").alias("cal_date"), "is_ferie")
        .withColumn("school_zone", explode(array_literal([*SCHOOL_ZONES, NO_ZONE])))
    )
    daily_groups = vacations_df.unionByName(
        holidays_df, allowMissingColumns=True
    ).groupBy("school_zone", "cal_date")
    return daily_groups.agg(
        *(F.max(name).alias(name) for name in ("period_end", "period_name", "is_ferie"))
    )


def with_calendar(
    df: DataFrame,
    calendar_df: DataFrame,
    timestamp: Column,
    language: str = "en",
    inclusive_end: bool = True,
) -> DataFrame:
    """Add the calendar columns for each row's `school_zone` at `timestamp`.

    School holiday periods include 00:00 on their end date unless `inclusive_end` is False.
    """
    with_date_df = df.withColumn("cal_date", to_date(timestamp))
    in_period = is_true(
        timestamp <= col("period_end")
        if inclusive_end
        else timestamp < col("period_end")
    )
    return with_date_df.join(
        broadcast(calendar_df), ["school_zone", "cal_date"], "left"
    ).select(
        *df.columns,
        in_period.cast("int").alias("is_vacances"),
        when(in_period, col("period_name")).otherwise("").alias("nom_vacances"),
        day_name(timestamp, language).alias("jour_de_la_semaine"),
        coalesce("is_ferie", lit(0)).alias("jour_ferie"),
    )


def calendar_grid(
    calendar_df: DataFrame,
    start_date: date,
    end_date: date,
    zones: Sequence[str] = SCHOOL_ZONES,
    include_last_day: bool = False,
    language: str = "en",
) -> DataFrame:
    """Build a half-hourly calendar per zone from `start_date` 00:00 through `end_date` 00:00.

    With `include_last_day`, the grid covers all of `end_date`.
    """
    unknown_zones = sorted({zone.upper() for zone in zones} - set(SCHOOL_ZONES))
    if unknown_zones:
        raise ValueError(
            f"Unknown school zones {unknown_zones}; choose from {SCHOOL_ZONES}"
        )
    n_slots = (end_date - start_date) // SLOT_DURATION + (
        DAY // SLOT_DURATION if include_last_day else 1
    )
    grid_df = calendar_df.sparkSession.range(max(n_slots, 0)).select(
        explode(array_literal(zone.upper() for zone in zones)).alias("school_zone"),
        period_start(
            period_index(timestamp_literal(start_date), SLOT_DURATION) + col("id"),
            SLOT_DURATION,
        ).alias("horodate"),
    )
    return with_calendar(grid_df, calendar_df, col("horodate"), language)


def _parse_holiday_json() -> Column:
    return parse_json(col("body_json"), "map<string, string>")
