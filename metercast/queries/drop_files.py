"""Queries for drop files, which contain the actual values delivered by meters.

Files are read from the `drop_files` table. `DropFolder.pending` returns equivalent rows for a directory,
and `plans.ingestion.ingest_drop_folder` runs the same ingestion job on that directory.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from metercast.operators import drop_files
from metercast.plans import ingestion
from metercast.queries.scenario import NOW, create_scratch_workspace
from metercast.schemas import DESCRIPTIVE_HEADER, REQUIRED_HEADER, STORE_KEY
from metercast.sources.tables import Tables
from metercast.sources.workspace import Workspace

logger = logging.getLogger(__name__)


def read_drop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parseable rows from all `.csv` files.

    Files missing the timestamp or value column are reported without failing the job.
    """
    files = drop_files.filter_csv_files(Tables(spark, data_dir)["drop_files"])
    Workspace(spark).report(
        "files_without_required_columns",
        drop_files.absent_columns(files, REQUIRED_HEADER),
    )
    return drop_files.drop_readings(files).drop("earliest")


def load_any_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each file's row, column and empty cell counts, inferring the format from its extension.

    Use `sources.files.load_table` to load a single file of any size as a table, including Parquet files.
    """
    return drop_files.file_shapes(Tables(spark, data_dir)["drop_files"])


def clean_file_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each `.csv` file's columns with their inferred types, excluding metadata and unnamed columns."""
    files = drop_files.filter_csv_files(Tables(spark, data_dir)["drop_files"])
    missing_columns = drop_files.absent_columns(files, DESCRIPTIVE_HEADER).select(
        explode("absent_columns").alias("name")
    )
    if missing_column_counts := dict(missing_columns.groupBy("name").count().collect()):
        logger.warning(
            "Columns to drop, by the number of files that lack them: %s",
            missing_column_counts,
        )
    return drop_files.cleaned_columns(files)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and readings received per arrival date, and how many matched a forecast."""
    tables = Tables(spark, data_dir)
    files = drop_files.filter_csv_files(tables["drop_files"])
    status = drop_files.file_status(
        files, drop_files.aggregate_file_slots(files), tables["prediction_store"]
    )
    return drop_files.ingestion_summary(status)


def ingest_drop_files(
    spark: SparkSession, data_dir: str, pattern: str = "*.csv"
) -> DataFrame:
    """Ingest pending files into the prediction store, archive successful files and return each file's status."""
    tables = Tables(spark, data_dir)
    workspace = create_scratch_workspace(tables)
    inbox = ingestion.get_drop_table_inbox(workspace, tables, pattern)
    return ingestion.ingest_files(workspace, inbox, inbox.pending()).drop("arrived_at")


def ingest_daily_actuals(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Upsert actuals into the prediction store and return yesterday's rows marked inserted, updated or unchanged."""
    tables = Tables(spark, data_dir)
    yesterday_rows = ingestion.ingest_daily_actuals(
        create_scratch_workspace(tables),
        drop_files.filter_csv_files(tables["drop_files"]),
        now,
    )
    return yesterday_rows.select(
        *STORE_KEY, "prediction", "model_version", "actual_value", "outcome"
    )
