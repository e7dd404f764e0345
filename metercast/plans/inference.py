"""Batch inference jobs that generate forecasts with registered models."""

import logging
import re
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_element_at

from metercast.domains import BACKFILL_WEATHER, CONSUMPTION, Domain
from metercast.functions.times import (
    DAY,
    SLOT_DURATION,
    next_half_hour,
    timestamp_literal,
)
from metercast.ml.registered import predictor_of
from metercast.operators.by_day import join_by_day
from metercast.operators.features import forecast_frame, meter_sites
from metercast.operators.joins import join_lookup
from metercast.operators.scoring import (
    PROD,
    Predictor,
    lacking_features,
    models_by_alias,
    score_rows,
    versions_by_alias,
)
from metercast.operators.store_views import recent_predictions
from metercast.operators.weather import (
    current_forecast,
    current_weather,
    get_last_observed_by_hour,
)
from metercast.plans.enrichment import build_calendar
from metercast.schemas import STORE_KEY
from metercast.session import run_concurrently
from metercast.sources.files import export_csv, write_parquet
from metercast.sources.scratch import materialize_as_parquet
from metercast.sources.tables import Tables
from metercast.sources.workspace import Workspace

logger = logging.getLogger(__name__)

START_TIME_PATTERN = re.compile(r"\d{4}-\d\d-\d\d( \d\d:\d\d)?", re.ASCII)
FORECAST_COLUMNS = (*STORE_KEY, "prediction", "model_version", "run_id")


def forecast_and_store(
    workspace: Workspace,
    tables: Tables,
    now: datetime,
    days: int = 3,
    samples_per_day: int = 48,
    alias: str = PROD,
    domain: Domain = CONSUMPTION,
    registry_version: int | None = None,
    run_key: str | None = None,
) -> DataFrame:
    """Generate forecasts for the domain's meters starting at the next half hour, then upsert and return them.

    `kept_id` is the ID of the existing row that a forecast updated. The store's row count and latest rows after the
    upsert are logged to the `inference` run. The merge is skipped if `run_key` is already committed to the store.
    Features the weather service does not forecast, such as radiation, are imputed from the last observation at the
    same hour of day. Model features missing from the input are written to the `lacking_features` report.
    """
    if samples_per_day != DAY // SLOT_DURATION:
        logger.warning(
            "With %d samples per day, forecasts are not 30 minutes apart",
            samples_per_day,
        )
    registry = workspace.registry.version(registry_version)
    imputed_columns = domain.unforetold_weather
    sites = meter_sites(tables["meters"], domain).join(
        models_by_alias(registry.read(), alias), "entity_id"
    )
    if imputed_columns:
        last_observed_df = get_last_observed_by_hour(
            current_weather(tables["weather_hours"]),
            imputed_columns,
            timestamp_literal(now),
        )
        sites = join_lookup(sites, last_observed_df, ["location_id"], "left")
    weather = current_forecast(tables["weather_payloads"])
    start_ts = next_half_hour(timestamp_literal(now))
    features_df = forecast_frame(
        sites,
        weather,
        build_calendar(tables),
        start_ts,
        days,
        samples_per_day,
        domain.serving_weather,
    )
    features_df = features_df.withColumns(
        {name: try_element_at("last_seen", "heure")[name] for name in imputed_columns}
    )
    upserted_df, _ = run_concurrently(
        workspace.spark,
        lambda: _upsert(
            workspace,
            _score(features_df, predictor_of(registry, alias), *imputed_columns),
            now,
            run_key,
        ),
        lambda: _report_lacking_features(
            workspace, features_df, registry.read(), alias
        ),
    )

    store_df = workspace.store.read()
    n_rows, latest_rows = run_concurrently(
        workspace.spark, store_df.count, recent_predictions(store_df, 10).collect
    )
    workspace.log_run(
        "inference",
        now=now,
        n_store_rows=n_rows,
        latest_rows=[row.asDict() for row in latest_rows],
    )
    return upserted_df


def backfill_forecasts(
    workspace: Workspace,
    tables: Tables,
    start: str,
    now: datetime,
    days: int = 3,
    features_only: bool = False,
) -> DataFrame:
    """Backfill forecasts for all meters from `start` using observed weather, then export and upsert them.

    Returns the forecasts with `old_prediction` and the unchanged `actual_value`. With
    `features_only`, exports the features instead, without using a model or the store.
    """
    sites = meter_sites(tables["meters"])
    registry = workspace.registry.version()
    if not features_only:
        sites = sites.join(models_by_alias(registry.read()), "entity_id")
    weather = current_weather(tables["weather_hours"])
    start_ts = timestamp_literal(parse_start(start))
    features_df = forecast_frame(
        sites, weather, build_calendar(tables), start_ts, days, rule=BACKFILL_WEATHER
    )
    if features_only:
        return export_csv(
            features_df, workspace.new_folder("exports", "backfill_features")
        )
    forecasts = _score(features_df, predictor_of(registry))
    upserted_df, _ = run_concurrently(
        workspace.spark,
        lambda: _upsert(workspace, forecasts, now),
        lambda: export_csv(
            forecasts, workspace.new_folder("exports", "backfill_forecasts")
        ),
    )
    return upserted_df


def parse_start(text: str) -> datetime:
    """Parse a start time in `yyyy-MM-dd` or `yyyy-MM-dd HH:mm` format."""
    if not START_TIME_PATTERN.fullmatch(text):
        raise ValueError(
            f"Write the time as yyyy-MM-dd or yyyy-MM-dd HH:mm, not {text!r}"
        )
    return datetime.fromisoformat(text)


def score_table(
    workspace: Workspace, features_df: DataFrame, alias: str = PROD
) -> DataFrame:
    """Score a feature table with each meter's model, write the result to Parquet, and return it.

    Model features missing from the table are written to the `lacking_features` report.
    """
    registry = workspace.registry.version()
    output_dir = workspace.new_folder("exports", "scored")
    scored_df, _ = run_concurrently(
        workspace.spark,
        lambda: write_parquet(
            score_rows(
                features_df, registry.read(), alias, predictor_of(registry, alias)
            ),
            output_dir,
        ),
        lambda: _report_lacking_features(
            workspace, features_df, registry.read(), alias
        ),
    )
    return scored_df


def _report_lacking_features(
    workspace: Workspace, features_df: DataFrame, model_versions: DataFrame, alias: str
) -> None:
    workspace.report(
        "lacking_features",
        lacking_features(features_df, versions_by_alias(model_versions, alias)),
    )


def _score(
    features_df: DataFrame, predict: Predictor, *extra_columns: str
) -> DataFrame:
    scored_df = predict(features_df).withColumnRenamed("horodate", "target_timestamp")
    return materialize_as_parquet(
        scored_df.select(*FORECAST_COLUMNS, "prediction_index", *extra_columns)
    )


def _upsert(
    workspace: Workspace,
    forecasts: DataFrame,
    now: datetime,
    run_key: str | None = None,
) -> DataFrame:
    """Upsert the forecasts into the store and return them joined with the previously stored values."""
    store = workspace.store
    base_version = store.version()
    days = store.days_of(forecasts)
    existing_df = base_version.read(days).select(
        *STORE_KEY,
        col("prediction_id").alias("kept_id"),
        col("prediction").alias("old_prediction"),
        "actual_value",
    )
    joined_df = materialize_as_parquet(
        join_by_day(forecasts, existing_df, STORE_KEY, "left")
    )
    if not base_version.includes("inference", run_key):
        is_new = col("kept_id").isNull()
        updates, inserts = (
            joined_df.filter(condition).select(*FORECAST_COLUMNS)
            for condition in (~is_new, is_new)
        )
        store.merge(
            base_version,
            days,
            updates,
            inserts=inserts,
            inserts_are_new=True,
            now=now,
            inference=run_key,
        )
    return joined_df
