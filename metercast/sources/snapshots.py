"""Catalog of a domain's dated training snapshots, grouped by area.

Snapshots are immutable. Areas are tracked in a commit log, so archiving and retiring are metadata-only
operations, and the latest snapshot stays readable if a job is interrupted at any point.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, struct, to_date, when

from metercast.operators.frames import create_empty_df
from metercast.sources import filesystem
from metercast.sources.commits import CommitLog

PREPARED = "prepared"
TRAINED = "trained"
# Externally supplied data that bootstraps the first run. It is never archived or retired.
REFERENCE = "reference"
ARCHIVE_BY_AREA = {PREPARED: "archived", TRAINED: "archived_trained"}


@dataclass(frozen=True)
class Snapshot:
    name: str
    path: str

    @property
    def is_dated(self) -> bool:
        return "_to_" in self.name and self.name.endswith("_train.parquet")


def date_range_agg(
    start_column: str = "horodate", end_column: str = "horodate"
) -> Column:
    """Build the (min date, max date) aggregate used to name a snapshot. It is null for empty input."""
    min_date = to_date(F.min(start_column))
    max_date = to_date(F.max(end_column))
    return when(min_date.isNotNull(), struct(min_date, max_date))


def get_date_range(df: DataFrame) -> tuple[date, date] | None:
    return df.agg(date_range_agg()).first()[0]


class SnapshotCatalog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.commits = CommitLog(spark, f"{path}/_commits")

    def areas(self) -> dict[str, list[Snapshot]]:
        entries_by_area = self._state()[1].get("areas", {})
        return {
            area: [Snapshot(*entry) for entry in entries.items()]
            for area, entries in entries_by_area.items()
        }

    def latest(self, area: str = PREPARED) -> Snapshot | None:
        """Return the area's latest snapshot, falling back to the reference area. Dated names take precedence."""
        areas = self.areas()
        candidates = areas.get(area) or areas.get(REFERENCE, [])
        return max(
            candidates,
            key=lambda snapshot: (snapshot.is_dated, snapshot.name),
            default=None,
        )

    def read(self, snapshot: Snapshot) -> DataFrame:
        return self.spark.read.parquet(snapshot.path)

    def inventory(self) -> DataFrame:
        """Return row and meter counts for each registered snapshot, computed from its files."""
        combined_df = create_empty_df(
            self.spark, "area string, snapshot_name string, entity_id string"
        )
        for area, snapshots in self.areas().items():
            for snapshot in snapshots:
                meters_df = self.spark.read.schema("entity_id string").parquet(
                    snapshot.path
                )
                combined_df = combined_df.union(
                    meters_df.select(lit(area), lit(snapshot.name), "entity_id")
                )
        return combined_df.groupBy("area", "snapshot_name").agg(
            count("*").alias("n_rows"), count_distinct("entity_id").alias("n_meters")
        )

    def published_by(self, area: str = PREPARED) -> str | None:
        """Return the key of the last run to publish to the area, so a restarted run can skip completed work."""
        return self._state()[1].get("runs", {}).get(area)

    def adopt(self, path: str, area: str = REFERENCE) -> Snapshot:
        """Register existing Parquet data in an area without copying it."""
        path = filesystem.qualify_path(self.spark, path)
        snapshot = Snapshot(path.rsplit("/", 1)[-1], path)
        commit_number, state = self._state()
        self._commit(
            commit_number,
            state,
            area,
            {**state.get("areas", {}).get(area, {}), snapshot.name: path},
        )
        return snapshot

    def publish(
        self,
        df: DataFrame,
        date_range: tuple[date, date] | None = None,
        area: str = PREPARED,
        run_key: str | None = None,
    ) -> Snapshot | None:
        """Archive the area, write a new snapshot, and only then retire the previous ones. No-op for empty input."""
        date_range = date_range or get_date_range(df)
        if date_range is None:
            return None
        self.archive(area)
        snapshot = self.write(df, date_range)
        self.activate(snapshot, area, run_key)
        return snapshot

    def archive(self, area: str) -> None:
        commit_number, state = self._state()
        areas = state.get("areas", {})
        archive_area = ARCHIVE_BY_AREA[area]
        if areas.get(area):
            self._commit(
                commit_number,
                state,
                archive_area,
                {**areas.get(archive_area, {}), **areas[area]},
            )

    def write(self, df: DataFrame, date_range: tuple[date, date]) -> Snapshot:
        """Write a snapshot without registering it in any area."""
        name = f"{date_range[0]}_to_{date_range[1]}_train.parquet"
        snapshot = Snapshot(
            name, f"{self.path}/{filesystem.generate_unique_name()}/{name}"
        )
        df.write.parquet(snapshot.path)
        return snapshot

    def activate(
        self, snapshot: Snapshot, area: str, run_key: str | None = None
    ) -> None:
        """Make this the only snapshot registered in the area."""
        commit_number, state = self._state()
        runs = {**state.get("runs", {}), area: run_key}
        self._commit(
            commit_number, {**state, "runs": runs}, area, {snapshot.name: snapshot.path}
        )

    def _state(self) -> tuple[int, dict]:
        commit_number = self.commits.last_number()
        return commit_number, self.commits.read(commit_number)

    def _commit(
        self, commit_number: int, state: dict, area: str, entries: dict[str, str]
    ) -> None:
        self.commits.write(
            commit_number + 1,
            {**state, "areas": {**state.get("areas", {}), area: entries}},
        )
