"""A versioned Parquet table, partitioned by day, with atomic commits.

Spark cannot overwrite a table while reading it, and a failed overwrite leaves partial data. Each change
therefore writes the affected partitions to a new folder, then commits a manifest listing the folders of
every partition (copy-on-write). Cost scales with the affected partitions, not with table size. Files are
never modified or deleted, so earlier versions stay readable.

A streaming micro-batch is far smaller than a partition, so it appends only its own rows, as a patch. Readers
take the latest revision of each key (merge-on-read), and a partition is compacted once it has many patches.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, desc, expr, lit
from pyspark.sql.types import StructType

from metercast.operators.by_day import (
    SERIES,
    repartition_by_day,
    join_by_day,
    split_by_matching_days,
)
from metercast.operators.frames import create_empty_df
from metercast.sources import filesystem
from metercast.sources.commits import CommitLog

# Default partition for rows with a null day, and for all rows of a table that has no day column.
UNDATED_PARTITION = "1970-01-01"
PATCH_COLUMNS = "revision bigint, is_removed boolean"


class VersionedTable:
    """A versioned table at `path` that reads as empty until its first commit. Patches require a non-null `key`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        day_column: str | None = None,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.day_column = day_column
        self.key = list(key)
        self.day_sql = (
            f"coalesce(date({day_column or 'NULL'}), DATE '{UNDATED_PARTITION}')"
        )
        self.commits = CommitLog(spark, f"{path}/_commits")

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version, or the latest by default."""
        number = self.commits.last_number() if number is None else number
        return TableVersion(
            self, number, **{"schema": self.schema, **self.commits.read(number)}
        )

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        return self.version().read(days)

    def read_with(self, columns_ddl: str) -> DataFrame:
        """Read the table with additional columns, which are null until a job writes them."""
        return self.version().widened(StructType.fromDDL(columns_ddl)).read()

    def start_from(self, parquet_path: str) -> None:
        """Register existing Parquet data in place as the read-only first version. No-op if the table has commits."""
        version = self.version()
        if version.number == 0:
            replace(
                version, base=filesystem.qualify_path(self.spark, parquet_path)
            ).commit()

    def put(self, rows: DataFrame) -> TableVersion:
        """Upsert rows, replacing existing rows with the same keys."""
        return self.version().patch(rows).compacted()

    def obsolete_folders(self, kept_versions: int = 1) -> list[str]:
        """List partition folders that no retained version references. Delete them only while no job is running."""
        latest = self.commits.last_number()
        retained_versions = (
            self.version(number)
            for number in range(max(latest - kept_versions, 0) + 1, latest + 1)
        )
        referenced_paths = {
            path
            for version in (*retained_versions, self.version(latest))
            for path in version.paths()
        }
        folders = (
            f"{self.path}/{name}"
            for name in filesystem.list_names(self.spark, self.path)
            if name != "_commits"
        )
        all_paths = (
            f"{folder}/day={day}"
            for folder in folders
            for day in _list_day_partitions(self.spark, folder)
        )
        return [path for path in all_paths if path not in referenced_paths]

    def day(self) -> Column:
        return expr(self.day_sql)

    def days_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted partition days of `rows`. With one value per day, the result is safe to collect."""
        days_df = (
            rows.select(self.day().alias("day"))
            .distinct()
            .select(F.col("day").cast("string"))
        )
        return sorted(row.day for row in days_df.collect())


@dataclass(frozen=True)
class TableVersion:
    """A table's state at one commit. Writes return the next version, and fail if this is no longer the latest.

    `folders` and `patches` map each day partition to its folders, `base` is the path of the initial dataset
    and `replaced_days` lists the days for which that dataset is superseded. `notes` is metadata committed
    with the rows and carried forward to later versions, so jobs can use it to record their progress.
    """

    table: VersionedTable
    number: int
    schema: str
    base: str | None = None
    replaced_days: list[str] = field(default_factory=list)
    folders: dict[str, list[str]] = field(default_factory=dict)
    patches: dict[str, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only those of the given days (`yyyy-MM-dd`), pruning other partitions."""
        df = self._scan(self._paths_in(self.folders, days))
        if self.base is not None:
            replaced_days = set(self.replaced_days)
            base_filter = (
                ~self._is_on(replaced_days)
                if days is None
                else self._is_on(set(days) - replaced_days)
            )
            df = df.unionByName(self._scan([self.base]).filter(base_filter))
        if patch_paths := self._paths_in(self.patches, days):
            return _apply_patches(
                df, self._scan(patch_paths, PATCH_COLUMNS), self.table.key
            )
        return df

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows whose key is in `keys_df`."""
        candidates_df = self.read_around(keys_df)
        return join_by_day(candidates_df, keys_df, self.table.key, "semi").select(
            *candidates_df.columns
        )

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read a superset of the rows matching `keys_df`, pruning the scan to its days and meter range."""
        bounds = keys_df.agg(
            collect_set(self.table.day().cast("string")),
            F.min("entity_id"),
            F.max("entity_id"),
        )
        days, min_entity_id, max_entity_id = bounds.first()
        candidates_df = self.read(days).filter(
            F.col("entity_id").between(min_entity_id, max_entity_id)
        )
        return split_by_matching_days(candidates_df, keys_df, self.table.key)[0]

    def paths(self, days: Collection[str] | None = None) -> list[str]:
        return [
            *self._paths_in(self.folders, days),
            *self._paths_in(self.patches, days),
        ]

    def days_rewritten_since(self, earlier: TableVersion) -> list[str]:
        days = {
            day
            for day in (*self.folders, *earlier.folders)
            if self.folders.get(day) != earlier.folders.get(day)
        }
        return sorted(days | (set(self.replaced_days) - set(earlier.replaced_days)))

    def patches_since(self, earlier: TableVersion) -> DataFrame:
        """Return the keys patched since `earlier`, except those whose partition was rewritten afterwards."""
        paths = set(self._paths_in(self.patches)) - set(earlier.paths())
        return self._scan(sorted(paths)).select(*self.table.key)

    def includes(self, job: str, run_key: str | None) -> bool:
        """Return whether `notes` records `run_key` for `job`, so a restarted run can skip its write."""
        return run_key is not None and self.notes.get(job) == run_key

    def append(self, rows: DataFrame, **notes) -> TableVersion:
        return replace(self, folders=self._with_written(self.folders, rows)).commit(
            **notes
        )

    def patch(
        self, rows: DataFrame, removed: DataFrame | None = None, **notes
    ) -> TableVersion:
        """Upsert `rows`, superseding all existing rows whose key is in `rows` or `removed`."""
        if not (self.base or self.folders or self.patches):
            return self.append(rows, **notes)
        rows = rows.withColumn("is_removed", lit(False))
        if removed is not None:
            tombstones_df = removed.select(
                *self.table.key, lit(True).alias("is_removed")
            )
            rows = rows.unionByName(tombstones_df, allowMissingColumns=True)
        patch_df = rows.withColumn("revision", lit(self.number + 1).cast("bigint"))
        return replace(self, patches=self._with_written(self.patches, patch_df)).commit(
            **notes
        )

    def replace_days(
        self, rows: DataFrame, days: Collection[str], **notes
    ) -> TableVersion:
        """Overwrite the given day partitions with `rows`."""
        folders, patches = (
            {day: names for day, names in by_day.items() if day not in days}
            for by_day in (self.folders, self.patches)
        )
        replaced_days = sorted({*self.replaced_days, *days}) if self.base else []
        return replace(
            self, folders=folders, patches=patches, replaced_days=replaced_days
        ).append(rows, **notes)

    def replace_all(self, rows: DataFrame, **notes) -> TableVersion:
        return replace(
            self, base=None, replaced_days=[], folders={}, patches={}
        ).append(rows, **notes)

    def compacted(self, max_folders: int = 100) -> TableVersion:
        """Compact the day partitions whose appends and patches span more than `max_folders` folders."""
        days = [
            day
            for day in self.folders | self.patches
            if len(self.paths([day])) > max_folders
        ]
        return self.replace_days(self.read(days), days) if days else self

    def widened(self, schema: StructType) -> TableVersion:
        """Return this version with any new columns from `schema`. They read as null from files that lack them."""
        existing_names = StructType.fromDDL(self.schema).names
        new_columns = [
            f"{col.name} {col.dataType.simpleString()}"
            for col in schema
            if col.name not in existing_names
        ]
        return replace(self, schema=", ".join([self.schema, *new_columns]))

    def commit(self, **notes) -> TableVersion:
        new_notes = {name: value for name, value in notes.items() if value is not None}
        next_version = replace(
            self, number=self.number + 1, notes={**self.notes, **new_notes}
        )
        state = {
            name: value
            for name, value in vars(next_version).items()
            if name not in ("table", "number")
        }
        self.table.commits.write(next_version.number, state)
        return next_version

    def _in_declared_types(self, rows: DataFrame) -> DataFrame:
        """Cast columns to their declared types, since a file with mismatched types would commit but be unreadable."""
        actual_types = dict(rows.dtypes)
        declared_types = {
            col.name: col.dataType.simpleString()
            for col in StructType.fromDDL(self.schema)
        }
        casts = {
            name: dtype
            for name, dtype in declared_types.items()
            if actual_types.get(name, dtype) != dtype
        }
        return rows.withColumns(
            {name: F.col(name).cast(dtype) for name, dtype in casts.items()}
        )

    def _is_on(self, days: Collection[str]) -> Column:
        date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
        return expr(f"{self.table.day_sql} IN ({date_literals})" if days else "false")

    def _with_written(
        self, manifest: dict[str, list[str]], rows: DataFrame
    ) -> dict[str, list[str]]:
        """Write rows to a new folder and return the manifest with that folder added.

        Rebalancing splits skewed day partitions and keeps small ones in few files.
        """
        folder = filesystem.generate_unique_name()
        path = f"{self.table.path}/{folder}"
        rows = self._in_declared_types(rows).withColumn("day", self.table.day())
        if self.table.day_column:
            sort_columns = [
                name
                for name in ("day", "entity_id", self.table.day_column)
                if name in rows.columns
            ]
            rows = rows.hint("rebalance", "day").sortWithinPartitions(*sort_columns)
        rows.write.partitionBy("day").parquet(path)
        return manifest | {
            day: [*manifest.get(day, []), folder]
            for day in _list_day_partitions(self.table.spark, path)
        }

    def _paths_in(
        self, manifest: dict[str, list[str]], days: Collection[str] | None = None
    ) -> list[str]:
        selected_days = manifest if days is None else days
        return [
            f"{self.table.path}/{folder}/day={day}"
            for day in selected_days
            for folder in manifest.get(day, [])
        ]

    def _scan(self, paths: list[str], *extra_columns: str) -> DataFrame:
        spark = self.table.spark
        schema = ", ".join([self.schema, *extra_columns])
        if paths:
            return (
                spark.read.schema(schema)
                .option("recursiveFileLookup", True)
                .parquet(*paths)
            )
        return create_empty_df(spark, schema)


def _apply_patches(rows: DataFrame, patches: DataFrame, key: list[str]) -> DataFrame:
    rank = F.rank().over(Window.partitionBy(*key, SERIES).orderBy(desc("revision")))
    latest = (
        repartition_by_day(patches, key)
        .withColumn("age", rank)
        .filter((F.col("age") == 1) & ~F.col("is_removed"))
    )
    return (
        join_by_day(rows, patches, key, "anti")
        .select(*rows.columns)
        .union(latest.select(*rows.columns))
    )


def _list_day_partitions(spark: SparkSession, folder: str) -> list[str]:
    return [
        name.removeprefix("day=")
        for name in filesystem.list_names(spark, folder)
        if name.startswith("day=")
    ]
