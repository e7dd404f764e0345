"""Streams that incrementally update the prediction store.

Each value is stored with the ID of the file, reading or write that set it, and a lower ID never
overwrites a higher one. Results are therefore independent of arrival order, batching and replays.
Each batch writes only the rows it changes, regardless of fleet size or how late the data arrives.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from metercast.functions.times import slot_start
from metercast.operators.by_day import get_latest_per_key_by_day
from metercast.operators.readings import valid_readings
from metercast.operators.store_changes import (
    KEYED_WRITES,
    keyed_changes,
    latest_write_rules,
    last_write_wins_rules,
)
from metercast.plans.ingestion import ingest_files
from metercast.plans.store_maintenance import replay_writes
from metercast.plans.store_metrics import refresh_store_metrics
from metercast.schemas import STORE_KEY
from metercast.sources.inboxes import Inbox
from metercast.sources.scratch import materialize_as_parquet
from metercast.sources.workspace import Workspace
from metercast.streaming.batches import start_stream


def stream_drop_files(
    workspace: Workspace, inbox: Inbox, every: str | None = None
) -> StreamingQuery:
    """Ingest drop files as they arrive: update the store, record each file's status and archive valid files."""

    def process_batch(files_df: DataFrame, batch_key: str) -> None:
        ingest_files(workspace, inbox, inbox.completed(files_df), batch_key)

    return start_stream(workspace, "drop_files", inbox.stream(), process_batch, every)


def stream_actuals(
    workspace: Workspace, raw_readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update store rows with the most recently loaded reading for their time slot. Unmatched readings add no rows."""
    actuals_df = valid_readings(raw_readings).select(
        "entity_id",
        slot_start(col("horodate")).alias("target_timestamp"),
        col("valeur").alias("actual_value"),
        "reading_id",
    )

    def process_batch(batch: DataFrame, _: str) -> None:
        changes_df = materialize_as_parquet(
            get_latest_per_key_by_day(batch, STORE_KEY, "reading_id")
        )
        workspace.store.patch(
            changes_df, rules=last_write_wins_rules("reading_id", "actual_value")
        )

    return start_stream(workspace, "actuals", actuals_df, process_batch, every)


def stream_store_writes(
    workspace: Workspace,
    writes: DataFrame,
    every: str | None = None,
    now: datetime | None = None,
) -> StreamingQuery:
    """Upsert forecasts and actual values. `now` is the creation time of new rows and defaults to batch processing time."""

    def process_batch(batch: DataFrame, _: str) -> None:
        changes_df = materialize_as_parquet(keyed_changes(batch, *KEYED_WRITES))
        workspace.store.patch(
            changes_df,
            rules=latest_write_rules(),
            inserts=changes_df,
            now=now or datetime.now(),
        )

    return start_stream(workspace, "store_writes", writes, process_batch, every)


def stream_all_writes(
    workspace: Workspace,
    writes: DataFrame,
    every: str | None = None,
    now: datetime | None = None,
) -> StreamingQuery:
    """Apply upserts, updates and deletes in `write_id` order, regardless of arrival order, and refresh store metrics."""

    def process_batch(batch: DataFrame, _: str) -> None:
        replay_writes(workspace, batch, now or datetime.now(), as_patch=True)
        refresh_store_metrics(workspace)

    return start_stream(workspace, "all_writes", writes, process_batch, every)
