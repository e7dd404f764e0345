"""Jobs that monitor drift and model accuracy and raise alerts."""

import logging
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit

from metercast.domains import CONSUMPTION, Domain, get_domain_setting
from metercast.ml.registered import predictor_of
from metercast.operators.accuracy import alert_levels
from metercast.operators.columns import with_standard_names
from metercast.operators.drift_report import informative_drift
from metercast.operators.drift_verdicts import (
    DEFAULT_LIMITS,
    DriftLimits,
    detect_meter_drift,
)
from metercast.operators.scoring import models_by_alias
from metercast.operators.sides import union_sides
from metercast.schemas import SOLAR_WEATHER_FEATURES
from metercast.session import run_concurrently
from metercast.sources.scratch import checkpoint_rows, materialize_as_parquet
from metercast.sources.workspace import Workspace

logger = logging.getLogger(__name__)

DRIFT_FLAGS = ("data_drift", "concept_drift", "overall_drift")


def monitor_drift(
    workspace: Workspace,
    reference_df: DataFrame,
    current_df: DataFrame,
    now: datetime,
    thresholds: DriftLimits = DEFAULT_LIMITS,
    domain: Domain = CONSUMPTION,
    run_key: str | None = None,
) -> DataFrame:
    """Detect per-meter drift between two training tables; see `monitor_sides`."""
    standardized_dfs = (with_standard_names(df) for df in (reference_df, current_df))
    # Add missing solar weather columns as nulls: a model may use them even if only one dataset has them.
    null_double = lit(None).cast("double")
    aligned_dfs = (
        df.withColumns(
            {
                name: null_double
                for name in SOLAR_WEATHER_FEATURES
                if name not in df.columns
            }
        )
        for df in standardized_dfs
    )
    return monitor_sides(
        workspace, union_sides(*aligned_dfs), now, thresholds, domain, run_key
    )


def monitor_sides(
    workspace: Workspace,
    combined_df: DataFrame,
    now: datetime,
    thresholds: DriftLimits = DEFAULT_LIMITS,
    domain: Domain = CONSUMPTION,
    run_key: str | None = None,
) -> DataFrame:
    """Test each meter's complete rows for data and concept drift, and return one result per meter.

    Drift flags are logged to the production runs in the registry, where the retraining rule reads them.
    Also writes the `drift_columns` and `drift_alerts` reports; report failures are logged rather than raised.
    These writes are all skipped if `run_key` is already committed to the registry.
    """
    registry = workspace.registry.version()
    drift_df = materialize_as_parquet(
        detect_meter_drift(
            combined_df,
            models_by_alias(registry.read()),
            thresholds,
            domain,
            predictor_of(registry),
        )
    )
    if registry.includes("monitoring", run_key):
        return drift_df.drop("model_version", "columns")
    evaluated_df = drift_df.dropna(subset=["model_version", "overall_drift"])
    alerts = drift_df.filter("overall_drift").select(
        lit(now.date()).alias("alert_date"),
        *("entity_id", "mean_psi", "data_drift", "concept_drift"),
        F.filter("columns", lambda column: column["drift_detected"])["feature"].alias(
            "drifted_features"
        ),
    )
    flags = {f"{flag}_detected": col(flag) for flag in DRIFT_FLAGS}
    run_concurrently(
        workspace.spark,
        lambda: workspace.registry.log_metrics(evaluated_df, flags, monitoring=run_key),
        lambda: _try_report(
            workspace, "drift_columns", drift_df.select("entity_id", inline("columns"))
        ),
        lambda: _try_report(workspace, "drift_alerts", alerts),
    )
    return drift_df.drop("model_version", "columns")


def report_drift(
    workspace: Workspace, reference_df: DataFrame, *current_dfs: DataFrame
) -> DataFrame:
    """Write and return the `snapshot_drift` report; see `informative_drift`. `current_dfs` must not share meters."""
    reports = run_concurrently(
        workspace.spark,
        *(partial(informative_drift, reference_df, df) for df in current_dfs),
    )
    return workspace.report("snapshot_drift", reduce(DataFrame.union, reports))


def monitor_accuracy(
    workspace: Workspace, store_df: DataFrame, meters: DataFrame
) -> DataFrame:
    """Return each meter's daily alert level, and write all alerts to the `accuracy_alerts` report."""
    alert_levels_df = checkpoint_rows(alert_levels(store_df, meters))
    alerts = alert_levels_df.filter(col("alert_level") != "ok").select(
        *("entity_id", "report_date", "alert_level"),
        lit("r2").alias("metric_name"),
        col("r2").alias("metric_value"),
        (get_domain_setting("r2_warning") - col("r2")).alias("shortfall"),
    )
    workspace.report("accuracy_alerts", alerts)
    return alert_levels_df


def _try_report(workspace: Workspace, name: str, df: DataFrame) -> None:
    try:
        workspace.report(name, df)
    except Exception:
        logger.exception("The report %s could not be written", name)
