"""Root directory for all job outputs."""

from collections.abc import Sequence
from typing import Self
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from metercast.sources import filesystem
from metercast.sources.files import write_parquet
from metercast.sources.prediction_store import PredictionStore
from metercast.sources.registry import ModelRegistry
from metercast.sources.scratch import create_scratch_folder
from metercast.sources.snapshots import SnapshotCatalog
from metercast.sources.tables import Tables
from metercast.sources.versioned_table import VersionedTable


class Workspace:
    """Tables, snapshots, models, exports and reports under one root, which defaults to a scratch folder.

    Each run writes to its own folders, so existing output is never overwritten.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            filesystem.qualify_path(spark, root)
            if root
            else create_scratch_folder(spark, "workspace")
        )
        self.store = PredictionStore(spark, f"{self.root}/tables/prediction_store")
        self.registry = ModelRegistry(spark, f"{self.root}/tables/model_registry")

    def started_from(self, tables: Tables) -> Self:
        """Initialize a missing store or registry from the corresponding input table, if available."""
        for table, name in (
            (self.store, "prediction_store"),
            (self.registry, "model_versions"),
        ):
            if filesystem.exists(self.spark, tables.path(name)):
                table.start_from(tables.path(name))
        return self

    def table(
        self,
        name: str,
        schema: str,
        day_column: str | None = None,
        key: Sequence[str] = (),
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.root}/tables/{name}", schema, day_column, key
        )

    def snapshots(self, domain_name: str) -> SnapshotCatalog:
        return SnapshotCatalog(
            self.spark, self.folder("snapshots", f"{domain_name}_snapshots")
        )

    def folder(self, section: str, name: str) -> str:
        """Return the path of a named output. The name is URL-encoded because it may come from data."""
        return f"{self.root}/{section}/{quote(name, safe='')}"

    def new_folder(self, section: str, name: str) -> str:
        return f"{self.folder(section, name)}/{filesystem.generate_unique_name()}"

    def latest_folder(self, section: str, name: str, marker: str = "_SUCCESS") -> str:
        """Return the latest `new_folder` path that contains the completion file `marker`."""
        parent = self.folder(section, name)
        for run in reversed(filesystem.list_names(self.spark, parent)):
            if filesystem.exists(self.spark, f"{parent}/{run}/{marker}"):
                return f"{parent}/{run}"
        raise FileNotFoundError(f"No finished output in {parent}")

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version of a report table and return a DataFrame backed by the written files."""
        return write_parquet(df, self.new_folder("reports", name))

    def read_report(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.latest_folder("reports", name))

    def log_run(self, name: str, **record) -> None:
        """Save a run's parameters and summary metrics as JSON."""
        filesystem.create_json(
            self.spark, f"{self.new_folder('runs', name)}/run.json", record
        )

    def read_run(self, name: str) -> dict:
        return filesystem.read_json(
            self.spark, f"{self.latest_folder('runs', name, 'run.json')}/run.json"
        )
