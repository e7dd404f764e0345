"""Jobs that ingest actual values from drop files into the prediction store.

The store records the source `file_id` of each ingested value. In `ingest_files`, an older file never
overwrites a newer one, so files can be processed out of order and safely reprocessed after an interruption.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from metercast.functions.times import DAY
from metercast.operators.drop_files import (
    FILE_KEY,
    aggregate_file_slots,
    file_status,
    get_latest_slot_values,
)
from metercast.operators.joins import join_lookup
from metercast.operators.store_changes import source_col, last_write_wins_rules
from metercast.schemas import METER_KEY
from metercast.session import run_concurrently
from metercast.sources.inboxes import DropFolder, DropTable, Inbox
from metercast.sources.prediction_store import with_outcomes
from metercast.sources.scratch import materialize_as_parquet
from metercast.sources.tables import Tables
from metercast.sources.versioned_table import VersionedTable
from metercast.sources.workspace import Workspace

FILE_STATUS_SCHEMA = """
    file_id bigint, entity_id string, file_name string, arrived_at timestamp_ntz, success boolean,
    records_processed bigint, predictions_updated bigint, archived boolean, error_code string"""


def file_status_table(workspace: Workspace) -> VersionedTable:
    """Return the table that tracks the latest status of every processed file."""
    return workspace.table(
        "drop_file_status", FILE_STATUS_SCHEMA, "arrived_at", FILE_KEY
    )


def get_drop_table_inbox(
    workspace: Workspace, tables: Tables, pattern: str = "*.csv"
) -> DropTable:
    """Return an inbox backed by the `drop_files` table, with its archive in the workspace."""
    return DropTable(tables, workspace.folder("tables", "archived_drop_files"), pattern)


def ingest_drop_folder(
    workspace: Workspace, input_dir: str, archive_dir: str, pattern: str = "*.csv"
) -> DataFrame:
    """Ingest the files under `<input_dir>/<entity_id>/` and return their status. Failed files stay in place."""
    inbox = DropFolder(workspace.spark, input_dir, archive_dir, pattern)
    return ingest_files(workspace, inbox, inbox.pending())


def ingest_files(
    workspace: Workspace, inbox: Inbox, files: DataFrame, batch_key: str | None = None
) -> DataFrame:
    """Update matching store rows with the files' values, record each file's status, and archive successful files.

    Archiving runs last, so an interruption cannot lose a file. Streaming callers deliver each file once and
    pass a `batch_key`; the store then also tracks the number of files that matched each row in `n_files`.
    """
    store = workspace.store
    version = store.version()
    slots = materialize_as_parquet(aggregate_file_slots(files))
    days = store.days_of(slots)

    def update_store() -> None:
        updates = materialize_as_parquet(
            get_latest_slot_values(slots.filter("is_eligible"))
        )
        merge_rules = last_write_wins_rules("file_id", "actual_value")
        if batch_key is None:
            store.merge(version, days, updates.drop("n_files"), rules=merge_rules)
        elif not version.includes("drop_file_batch", batch_key):
            merge_rules["n_files"] = coalesce("n_files", lit(0)) + source_col("n_files")
            store.patch(updates, rules=merge_rules, drop_file_batch=batch_key)

    def compute_file_status() -> DataFrame:
        return materialize_as_parquet(file_status(files, slots, version.read(days)))

    _, status_df = run_concurrently(workspace.spark, update_store, compute_file_status)
    _record_and_archive(workspace, inbox, files, status_df)
    return status_df


def ingest_daily_actuals(
    workspace: Workspace,
    files: DataFrame,
    now: datetime,
    inbox: Inbox | None = None,
    run_key: str | None = None,
) -> DataFrame:
    """Merge the files' latest actual values into the stored forecasts, and return yesterday's rows from the store.

    For meters with no stored rows yesterday, inserts one row per slot reported for that day. Missing slots are
    not imputed. If `inbox` is given, records each file's status and archives the files that contributed a value,
    so later runs do not reprocess them. The merge is skipped if `run_key` is already committed to the store.
    """
    store = workspace.store
    yesterday = (now.date() - DAY).isoformat()
    version = store.version()
    slots = materialize_as_parquet(aggregate_file_slots(files))
    days = store.days_of(slots)
    if not version.includes("daily_actuals", run_key):
        existing_meters = version.read([yesterday]).select("entity_id").distinct()
        unmatched_slots = join_lookup(
            slots.filter(store.day() == yesterday), existing_meters, METER_KEY, "anti"
        )
        version = store.merge(
            version,
            days,
            materialize_as_parquet(
                get_latest_slot_values(slots.filter("is_eligible")).drop("n_files")
            ),
            inserts=materialize_as_parquet(
                get_latest_slot_values(unmatched_slots).drop("n_files")
            ),
            now=now,
            daily_actuals=run_key,
            daily_actuals_version=version.number + 1,
        )
    merged_version = store.version(version.notes["daily_actuals_version"])
    if inbox is not None:
        outcomes_df = with_outcomes(merged_version, days)
        is_accepted = col("is_eligible") | (col("outcome") == "inserted")
        _record_and_archive(
            workspace,
            inbox,
            files,
            materialize_as_parquet(file_status(files, slots, outcomes_df, is_accepted)),
        )
    return with_outcomes(merged_version, [yesterday])


def _record_and_archive(
    workspace: Workspace, inbox: Inbox, files: DataFrame, status_df: DataFrame
) -> None:
    file_status_table(workspace).put(status_df)
    inbox.archive(files, status_df.filter("success"))
