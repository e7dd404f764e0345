"""Store intermediate results in the shared `spark.checkpoint.dir` folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from metercast.sources import filesystem

_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared folder that is deleted on application exit."""
    return filesystem.create_temporary_folder(spark, _get_checkpoint_dir(spark), prefix)


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, fixing its partitioning and row order."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(
    df: DataFrame, read_by: SparkSession | None = None
) -> DataFrame:
    """Write `df` to Parquet and read it back, giving downstream plans column pruning and accurate size statistics.

    Pass `read_by` to read it in another session, e.g. to leave a streaming session, where adaptive execution is off.
    """
    path = f"{_block_folder.get() or create_scratch_folder(df.sparkSession, 'table')}/{filesystem.generate_unique_name()}"
    df.write.parquet(path)
    return (read_by or df.sparkSession).read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete this context's `materialize_as_parquet` tables on exit, so long-running jobs do not accumulate them."""
    with filesystem.folder_for_block(spark, _get_checkpoint_dir(spark)) as folder:
        token = _block_folder.set(folder)
        try:
            yield
        finally:
            _block_folder.reset(token)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="metercast-")
        )
    return context.getCheckpointDir()
