"""Run a stream as micro-batch updates to stored tables.

When data can arrive arbitrarily late and must not be dropped, no watermark can safely evict entries from
Spark's state store. These streams keep their state in the day-partitioned tables instead, and each
batch reads and rewrites only the affected partitions.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from metercast.sources import filesystem
from metercast.sources.scratch import short_lived_tables
from metercast.sources.workspace import Workspace


def start_stream(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch(batch, batch_key)` for each micro-batch.

    `every` is the trigger interval. If it is None, the query processes all available data and stops.

    The checkpoint is stored in the workspace under the stream's name. On restart, Spark may replay the last
    batch with the same key, so `process_batch` must be idempotent or commit the key together with its rows.
    """
    checkpoint_dir = workspace.folder("streams", name)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        stream_id = filesystem.read_json(workspace.spark, f"{checkpoint_dir}/metadata")[
            "id"
        ]
        with short_lived_tables(workspace.spark):
            process_batch(batch, f"{stream_id}/{batch_id}")

    writer = stream_df.writeStream.foreachBatch(run_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
