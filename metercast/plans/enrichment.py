"""Jobs that write the weather and calendar data used to enrich meter readings."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from metercast.operators.calendar import SCHOOL_ZONES, calendar_days, calendar_grid
from metercast.operators.features import readings_with_weather
from metercast.operators.joins import join_lookup
from metercast.operators.quality import ValidationError
from metercast.operators.weather import (
    SERIES_KEY,
    current_weather,
    decode_payloads,
    payload_entries,
    check_weather_quality,
    check_weather_values,
)
from metercast.session import run_concurrently
from metercast.sources.files import (
    cluster_by_key,
    export_csv,
    compute_fingerprint,
    write_by_month,
    write_parquet,
)
from metercast.sources.scratch import checkpoint_rows
from metercast.sources.tables import Tables
from metercast.sources.workspace import Workspace


def build_calendar(tables: Tables) -> DataFrame:
    return calendar_days(tables["school_days"], tables["holiday_payloads"])


def publish_calendar(
    workspace: Workspace,
    tables: Tables,
    date_range: tuple[date, date] | None = None,
    zones: Sequence[str] = SCHOOL_ZONES,
) -> DataFrame:
    """Write and return the half-hourly calendar for `date_range`, which defaults to the school calendar's range."""
    start_date, end_date = (
        date_range
        or tables["school_days"].agg(F.min("cal_date"), F.max("cal_date")).first()
    )
    if start_date is None:
        return calendar_grid(build_calendar(tables), date.max, date.min, zones)
    path = f"{workspace.new_folder('exports', 'calendar')}/{start_date}_to_{end_date}_calendar.parquet"
    return write_parquet(
        calendar_grid(build_calendar(tables), start_date, end_date, zones), path
    )


def ingest_weather(workspace: Workspace, payloads: DataFrame) -> DataFrame:
    """Write the entries of valid weather API payloads to Parquet and CSV, and return them.

    Invalid payloads are reported in `unsound_weather_payloads` and per-series check results in
    `weather_validation`; neither fails the job. Both outputs are read back and their fingerprints must match.
    """
    spark = workspace.spark
    output_dir = workspace.new_folder("exports", "weather")
    decoded = checkpoint_rows(decode_payloads(payloads))
    invalid_payloads = decoded.filter(~col("is_sound")).select(
        "payload_id", *SERIES_KEY
    )
    entries, _ = run_concurrently(
        spark,
        lambda: write_by_month(
            payload_entries(decoded), f"{output_dir}/weather.parquet", "location_id"
        ),
        lambda: workspace.report("unsound_weather_payloads", invalid_payloads),
    )
    parquet_fingerprint, csv_fingerprint, _ = run_concurrently(
        spark,
        lambda: compute_fingerprint(entries),
        lambda: compute_fingerprint(
            export_csv(entries, f"{output_dir}/weather.csv", ";")
        ),
        lambda: workspace.report(
            "weather_validation", check_weather_quality(entries, SERIES_KEY)
        ),
    )
    if parquet_fingerprint != csv_fingerprint:
        raise ValidationError(f"The Parquet and CSV outputs in {output_dir} differ")
    return entries


def publish_readings_by_location(workspace: Workspace, tables: Tables) -> DataFrame:
    """Write and return weather-enriched readings for locations with valid weather data.

    All other locations that have meters are reported in `skipped_locations`.
    """
    meters = tables["meters"]
    weather = checkpoint_rows(current_weather(tables["weather_hours"]))
    checks = check_weather_values(weather).select(
        "location_id", "n_records", "n_errors", "is_valid"
    )
    valid_sites = join_lookup(
        meters, checks.filter("is_valid").select("location_id"), ["location_id"], "semi"
    )
    locations = (
        meters.groupBy("location_id")
        .agg(count("*").alias("n_meters"))
        .join(checks, "location_id", "left")
    )
    enriched = cluster_by_key(
        readings_with_weather(tables["meter_readings"], valid_sites, weather),
        "location_id",
        days=1,
    )
    published, _ = run_concurrently(
        workspace.spark,
        lambda: write_parquet(
            enriched, workspace.new_folder("exports", "located_readings")
        ),
        lambda: workspace.report(
            "skipped_locations", locations.filter(~col("is_valid").eqNullSafe(True))
        ),
    )
    return published
