"""Column expressions for wall-clock timestamps.

All timestamps are `timestamp_ntz` and every day has 24 hours. Nothing here depends on the session time
zone (unlike `date_trunc` or a `datetime` literal), so daylight saving time never shifts a reading.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    dayofmonth,
    expr,
    floor,
    get,
    hour,
    lit,
    ltrim,
    month,
    weekday,
    when,
)

from metercast.functions.values import array_literal

SLOT_DURATION = timedelta(minutes=30)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

ISO_DATE_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\d *\z"
ISO_TIMESTAMP_PATTERN = r"^ *+(?!0000)\d\d\d\d-\d\d-\d\d[ T]\d\d:\d\d(?::\d\d)?+ *+\z"
DAY_FIRST_TIMESTAMP_PATTERN = (
    r"^ *+\d\d/\d\d/(?!0000)\d\d\d\d \d\d:\d\d(?::\d\d)?+ *+\z"
)
STRICT_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# Weekday names, starting with Monday.
DAY_NAMES = {
    "en": [
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
        "Sunday",
    ],
    "fr": ["Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche"],
}


def timestamp_literal(moment: datetime | date) -> Column:
    """Build a `timestamp_ntz` literal, treating a date as midnight."""
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def day_bounds(day: date) -> tuple[datetime, datetime]:
    """Return the inclusive start and end timestamps of a day."""
    return datetime.combine(day, time.min), datetime.combine(day, time.max)


def parse_time(text: Column) -> Column:
    """Parse a timestamp, returning null if it is invalid.

    Accepts `yyyy-MM-dd HH:mm` (with a space or `T` separator) and `dd/MM/yyyy HH:mm`, both with optional seconds.
    """
    ts_str, dash = ltrim(text), lit("-")
    reordered = concat(
        ts_str.substr(7, 4),
        dash,
        ts_str.substr(4, 2),
        dash,
        ts_str.substr(1, 2),
        ts_str.substr(11, 9),
    )
    day_first = when(text.rlike(DAY_FIRST_TIMESTAMP_PATTERN), reordered)
    iso = when(text.contains("/"), day_first).when(
        text.rlike(ISO_TIMESTAMP_PATTERN), text
    )
    return iso.try_cast("timestamp_ntz")


def parse_strict_timestamp(text: Column) -> Column:
    """Parse a timestamp formatted exactly as `yyyy-MM-dd HH:mm:ss`, returning null if it is invalid."""
    return when(text.rlike(STRICT_TIMESTAMP_PATTERN), text).try_cast("timestamp_ntz")


def parse_date(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` date, returning null if it is invalid."""
    return when(text.rlike(ISO_DATE_PATTERN), text).try_cast("date")


def period_index(moment: Column, duration: timedelta) -> Column:
    """Return the number of whole `duration` periods between the start of year 1 and the timestamp."""
    return call_function(
        "div", moment - timestamp_literal(datetime.min), _interval(duration)
    )


def period_start(index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of a period; the inverse of `period_index`."""
    return timestamp_literal(datetime.min) + index * _interval(duration)


def slot_start(moment: Column) -> Column:
    """Floor the timestamp to the half hour."""
    return period_start(period_index(moment, SLOT_DURATION), SLOT_DURATION)


def floor_to_hour(moment: Column) -> Column:
    """Floor the timestamp to the hour."""
    return period_start(period_index(moment, HOUR), HOUR)


def next_half_hour(moment: Column) -> Column:
    """Return the first half-hour boundary strictly after the timestamp."""
    return period_start(period_index(moment, SLOT_DURATION) + 1, SLOT_DURATION)


def add_interval(moment: Column, duration: timedelta) -> Column:
    return moment + _interval(duration)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("bigint")


def whole_days_between(start: Column, end: Column) -> Column:
    """Return the number of 24-hour periods from `start` to `end`, floored; negative if `end` is earlier."""
    return floor((end - start).cast("decimal(20, 6)") / int(DAY.total_seconds())).cast(
        "bigint"
    )


def day_name(moment: Column, language: str = "en") -> Column:
    return get(array_literal(DAY_NAMES[language]), weekday(moment))


def is_weekend(moment: Column) -> Column:
    return weekday(moment) >= 5


def date_parts(moment: Column, prefix: str) -> dict[str, Column]:
    """Extract the month, hour, weekday (Monday = 0) and weekend flag. The flag is 0 for a null timestamp."""
    return {
        f"{prefix}_month": month(moment),
        f"{prefix}_hour": hour(moment),
        f"{prefix}_weekday": weekday(moment),
        f"{prefix}_is_weekend": when(is_weekend(moment), 1).otherwise(0),
    }


def hour_and_day(moment: Column) -> dict[str, Column]:
    """Extract the `heure` (hour) and `jour` (day of month) features."""
    return {"heure": hour(moment), "jour": dayofmonth(moment)}


def _interval(duration: timedelta) -> Column:
    return expr(f"INTERVAL {int(duration.total_seconds())} SECONDS")
