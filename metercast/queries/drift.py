"""Data drift and model drift queries."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from metercast.domains import DOMAINS
from metercast.functions.times import timestamp_literal
from metercast.operators import distances, model_drift, sketches, stability
from metercast.operators.accuracy import pairs
from metercast.operators.features import with_domain
from metercast.operators.frames import drop_incomplete_rows
from metercast.operators.scoring import models_by_alias, score_rows
from metercast.operators.sides import split_at_cutoff
from metercast.operators.weather import current_weather
from metercast.plans.monitoring import monitor_sides, report_drift
from metercast.plans.preparation import prepare_first_snapshot
from metercast.queries.scenario import (
    HISTORY_CUTOFF,
    NOW,
    STORE_CUTOFF,
    create_scratch_workspace,
)
from metercast.schemas import (
    CALENDAR_COLUMNS,
    CORE_COLUMNS,
    BASE_FEATURES,
    METER_KEY,
    NUMERIC_COLUMNS,
    SOLAR_WEATHER_FEATURES,
    WEATHER_FEATURES,
)
from metercast.session import run_concurrently
from metercast.sources.files import read_columns
from metercast.sources.tables import Tables
from metercast.sources.workspace import Workspace


def monitor_drift(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = HISTORY_CUTOFF,
    now: datetime = NOW,
) -> DataFrame:
    """Detect feature and production model drift per meter, and write the flags, report and alerts."""
    tables = Tables(spark, data_dir)
    history = read_columns(
        spark,
        tables.path("train_history"),
        [*METER_KEY, *CORE_COLUMNS, *SOLAR_WEATHER_FEATURES],
    )
    split_history = history.withColumn(
        "is_current", col("horodate") >= timestamp_literal(cutoff)
    )
    return monitor_sides(create_scratch_workspace(tables), split_history, now)


def feature_psi(
    spark: SparkSession, data_dir: str, cutoff: datetime = HISTORY_CUTOFF
) -> DataFrame:
    """Compute the Population Stability Index (PSI) per meter and numeric column to show which columns drifted."""
    return stability.feature_psi(
        _history_sides(Tables(spark, data_dir), cutoff), METER_KEY, NUMERIC_COLUMNS
    )


def data_drift(
    spark: SparkSession, data_dir: str, cutoff: datetime = HISTORY_CUTOFF
) -> DataFrame:
    """Count drifted features and summarize PSI per energy domain, pooling all meters in the domain."""
    tables = Tables(spark, data_dir)
    return stability.detect_domain_drift(
        _history_sides(tables, cutoff), tables["meters"]
    )


def psi_over_time(
    spark: SparkSession, data_dir: str, cutoff: datetime = HISTORY_CUTOFF
) -> DataFrame:
    """Compute daily fleet-wide PSI per feature against the reference period to show when drift began."""
    return stability.psi_over_time(
        _history_sides(Tables(spark, data_dir), cutoff), "horodate", BASE_FEATURES
    )


def dataset_drift_report(
    spark: SparkSession, data_dir: str, cutoff: datetime = HISTORY_CUTOFF
) -> DataFrame:
    """Report drift per meter and column, using a distance metric suited to the column type.

    A meter is flagged for dataset drift when at least half of its columns have drifted.
    """
    split_history = _history_sides(Tables(spark, data_dir), cutoff)
    report = distances.dataset_drift(
        split_history, METER_KEY, ["valeur", *WEATHER_FEATURES], CALENDAR_COLUMNS
    )
    return Workspace(spark).report("dataset_drift", report)


def snapshot_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between the training table and newly prepared snapshots per meter and column.

    Columns excluded from the comparison are reported with the reason.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark)
    snapshots = run_concurrently(
        spark,
        *(
            partial(prepare_first_snapshot, workspace, tables, domain)
            for domain in DOMAINS
        )
    )
    return report_drift(workspace, tables["train_history"], *snapshots)


def approx_ks_drift(
    spark: SparkSession, data_dir: str, cutoff: datetime = HISTORY_CUTOFF
) -> DataFrame:
    """Screen for drift with a single-pass, fleet-wide Kolmogorov-Smirnov estimate per numeric column."""
    return sketches.approximate_ks(
        _history_sides(Tables(spark, data_dir), cutoff), NUMERIC_COLUMNS
    )


def prediction_drift(
    spark: SparkSession, data_dir: str, cutoff: datetime = STORE_CUTOFF
) -> DataFrame:
    """Detect drift in the mean or standard deviation of each meter's predictions. Does not require actuals."""
    return model_drift.prediction_drift(
        _store_sides(Tables(spark, data_dir), cutoff), METER_KEY
    )


def concept_drift(
    spark: SparkSession, data_dir: str, cutoff: datetime = STORE_CUTOFF
) -> DataFrame:
    """Flag meters whose MAE, R-squared, or prediction mean or standard deviation changed by more than 15%."""
    return model_drift.concept_drift(
        _store_sides(Tables(spark, data_dir), cutoff), METER_KEY
    )


def residual_drift(
    spark: SparkSession, data_dir: str, cutoff: datetime = STORE_CUTOFF
) -> DataFrame:
    """Measure residual distribution drift per energy domain to catch shifts that mean errors can hide."""
    tables = Tables(spark, data_dir)
    prediction_actuals = with_domain(
        pairs(_store_sides(tables, cutoff)), tables["meters"]
    )
    return distances.distribution_drift(
        prediction_actuals, ["energy_domain"], col("actual_value") - col("prediction")
    )


def train_serve_skew(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Measure feature and prediction skew per meter caused by different weather lookups in training and serving."""
    tables = Tables(spark, data_dir)
    past_predictions = tables["prediction_store"].filter(
        col("target_timestamp") < timestamp_literal(now.date())
    )
    weather = current_weather(tables["weather_hours"])
    models = models_by_alias(tables["model_versions"])
    return model_drift.train_serve_skew(
        past_predictions, tables["meters"], weather, models
    )


def train_monitoring_metrics(
    spark: SparkSession, data_dir: str, cutoff: datetime = HISTORY_CUTOFF
) -> DataFrame:
    """Log each meter's production model errors before and after the cutoff as name/value run metrics."""
    tables = Tables(spark, data_dir)
    scored = score_rows(
        drop_incomplete_rows(_history_sides(tables, cutoff)), tables["model_versions"]
    )
    return Workspace(spark).report(
        "run_metrics", model_drift.train_test_metrics(scored, METER_KEY)
    )


def _history_sides(tables: Tables, cutoff: datetime) -> DataFrame:
    return split_at_cutoff(tables["train_history"], "horodate", cutoff)


def _store_sides(tables: Tables, cutoff: datetime) -> DataFrame:
    return split_at_cutoff(tables["prediction_store"], "target_timestamp", cutoff)
