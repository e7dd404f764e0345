"""Jobs that build a domain's training snapshot."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from metercast.domains import CONSUMPTION, Domain
from metercast.operators.columns import with_standard_names
from metercast.operators.features import (
    merge_history,
    meter_sites,
    filter_by_domain,
    training_features,
    values_from_readings,
    values_from_store,
)
from metercast.operators.joins import join_lookup
from metercast.operators.quality import ValidationError, validate_features
from metercast.operators.weather import current_weather
from metercast.plans.enrichment import build_calendar
from metercast.session import run_concurrently
from metercast.sources.files import cluster_by_key, write_parquet
from metercast.sources.scratch import materialize_as_parquet
from metercast.sources.snapshots import get_date_range, date_range_agg
from metercast.sources.tables import Tables
from metercast.sources.workspace import Workspace


def prepare_first_snapshot(
    workspace: Workspace, tables: Tables, domain: Domain = CONSUMPTION
) -> DataFrame:
    """Build a validated snapshot from the domain's raw readings, publish it and return its rows."""
    actuals = values_from_readings(
        tables["meter_readings"], meter_sites(tables["meters"], domain)
    )
    weather = current_weather(tables["weather_hours"])
    features_df = materialize_as_parquet(
        training_features(actuals, weather, build_calendar(tables), domain)
    )
    catalog = workspace.snapshots(domain.name)
    snapshot = catalog.publish(
        cluster_by_key(features_df, "entity_id"),
        _validate_and_get_date_range(workspace, features_df, domain),
    )
    return catalog.read(snapshot) if snapshot else features_df


def prepare_incremental_snapshot(
    workspace: Workspace,
    tables: Tables,
    run_date: date,
    domain: Domain = CONSUMPTION,
    store_version: int | None = None,
) -> DataFrame:
    """Merge the store's actual values into the latest snapshot, publish the result and return its rows.

    The weather data used is exported to `exports/training_weather`. If the latest snapshot was already
    published for the same run date and store version, it is returned unchanged.
    """
    catalog = workspace.snapshots(domain.name)
    store = workspace.store.version(store_version)
    run_key = f"{run_date} on store version {store.number}"
    previous_snapshot = catalog.latest()
    if catalog.published_by() == run_key:
        return catalog.read(previous_snapshot)

    meters = tables["meters"]
    weather = current_weather(tables["weather_hours"])
    sites = meter_sites(meters, domain)
    history = (
        filter_by_domain(
            with_standard_names(catalog.read(previous_snapshot)), meters, domain
        )
        if previous_snapshot
        else None
    )
    actuals = values_from_store(store.read(), sites, history, run_date)
    incremental_df = materialize_as_parquet(
        training_features(actuals, weather, build_calendar(tables), domain)
    )
    incremental_range, history_range = run_concurrently(
        workspace.spark,
        lambda: _validate_and_get_date_range(workspace, incremental_df, domain),
        lambda: get_date_range(history) if previous_snapshot else None,
    )
    merged_df = merge_history(history, incremental_df)
    date_bounds = [*(incremental_range or ()), *(history_range or ())]
    if not date_bounds:
        return merged_df
    if incremental_range:
        weather_in_range = weather.filter(
            to_date("horodate").between(*incremental_range)
        )
        training_weather = join_lookup(
            weather_in_range,
            sites.select("location_id").distinct(),
            ["location_id"],
            "semi",
        )
        write_parquet(
            training_weather, workspace.new_folder("exports", "training_weather")
        )
    snapshot_df = (
        merged_df if previous_snapshot else cluster_by_key(merged_df, "entity_id")
    )
    return catalog.read(
        catalog.publish(
            snapshot_df, (min(date_bounds), max(date_bounds)), run_key=run_key
        )
    )


def _validate_and_get_date_range(
    workspace: Workspace, rows: DataFrame, domain: Domain
) -> tuple[date, date] | None:
    """Validate the domain's training columns, log their missing-value percentages and return the date range.

    Raises `ValidationError` if a column has too many missing values. Weather columns without a default
    are exempt, because training drops those rows later.
    """
    validation_results = validate_features(
        rows, [], domain.training_columns, span=date_range_agg()
    ).collect()
    optional_columns = {
        name for name, default in domain.weather.defaults.items() if default is None
    }
    errors = {
        row.column_name: row.missing_pct
        for row in validation_results
        if row.severity == "error"
    }
    if errors.keys() - optional_columns:
        raise ValidationError(f"Too many missing values, in percent: {errors}")
    workspace.log_run(
        f"{domain.name}_preparation",
        missing_pct={row.column_name: row.missing_pct for row in validation_results},
    )
    return validation_results[0].span
