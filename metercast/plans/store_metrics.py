"""Daily accuracy metrics kept in sync with the workspace's prediction store, regardless of which job writes to it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from metercast.functions.values import alias_columns
from metercast.operators.accuracy import daily_error_moments, metrics_from_moments
from metercast.schemas import METER_DAY_KEY
from metercast.sources.scratch import materialize_as_parquet
from metercast.sources.versioned_table import TableVersion, VersionedTable
from metercast.sources.workspace import Workspace

STORE_METRICS_SCHEMA = """
    entity_id string, target_date date, n_pairs bigint, bias double, mae double, rmse double, r2 double"""


def store_metrics_table(workspace: Workspace) -> VersionedTable:
    """Return the metrics table, with one row per meter and day that has prediction/actual pairs."""
    return workspace.table(
        "store_metrics", STORE_METRICS_SCHEMA, "target_date", METER_DAY_KEY
    )


def refresh_store_metrics(workspace: Workspace) -> TableVersion:
    """Recompute metrics for the date partitions rewritten and the meter-days patched since the last refresh.

    Metrics are computed from the stored rows rather than from deltas, so corrected rows are counted once,
    deleted or cleared rows are excluded, and the refresh is idempotent.
    """
    metrics_version = store_metrics_table(workspace).version()
    store_version = workspace.store.version()
    last_processed_version = workspace.store.version(
        metrics_version.notes.get("store_version", 0)
    )
    if last_processed_version.number == store_version.number:
        return metrics_version
    if last_processed_version.base != store_version.base:
        return metrics_version.replace_all(
            _compute_daily_metrics(store_version.read()),
            store_version=store_version.number,
        )
    if rewritten_days := store_version.days_rewritten_since(last_processed_version):
        metrics_version = metrics_version.replace_days(
            _compute_daily_metrics(store_version.read(rewritten_days)), rewritten_days
        )
    target_date = to_date("target_timestamp").alias("target_date")
    changed_keys = materialize_as_parquet(
        store_version.patches_since(last_processed_version)
        .select("entity_id", target_date)
        .distinct()
    )
    affected_df = (
        store_version.read(metrics_version.table.days_of(changed_keys))
        .select("*", target_date)
        .join(changed_keys, list(METER_DAY_KEY), "semi")
    )
    return metrics_version.patch(
        _compute_daily_metrics(affected_df),
        removed=changed_keys,
        store_version=store_version.number,
    ).compacted()


def _compute_daily_metrics(df: DataFrame) -> DataFrame:
    return daily_error_moments(df).select(
        *METER_DAY_KEY, "n_pairs", *alias_columns(metrics_from_moments())
    )
