"""The prediction store: one row per meter and target time, with a forecast, an actual value or both."""

from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from metercast.llm.sparse_joins import sparse_anti_join
from metercast.operators.by_day import join_by_day, split_by_matching_days
from metercast.operators.store_changes import build_insert_rows, apply_updates
from metercast.operators.store_views import in_range
from metercast.schemas import STORE_KEY, TABLE_SCHEMAS
from metercast.sources.scratch import checkpoint_rows, materialize_as_parquet
from metercast.sources.versioned_table import TableVersion, VersionedTable

ROW_IDENTITY = (*STORE_KEY, "prediction_id")


class PredictionStore(VersionedTable):
    """Prediction table with one commit per change. Batch jobs rewrite affected partitions; streams append patches."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            TABLE_SCHEMAS["prediction_store"],
            "target_timestamp",
            STORE_KEY,
        )

    def read_between(self, start: datetime, end: datetime) -> DataFrame:
        """Read the rows in an inclusive time range, scanning only its day partitions."""
        days = (
            start.date() + timedelta(offset)
            for offset in range((end.date() - start.date()).days + 1)
        )
        return self.read([day.isoformat() for day in days]).filter(
            in_range((start, end))
        )

    def update(self, changes_df: DataFrame) -> TableVersion:
        """Update rows matched on meter and time with the columns of `changes_df`, ignoring unmatched changes.

        Keys in `changes_df` must be non-null and unique, as they are after `keyed_changes`.
        """
        changes_df = materialize_as_parquet(changes_df)
        return self.merge(self.version(), self.days_of(changes_df), changes_df)

    def upsert(self, changes_df: DataFrame, now: datetime) -> TableVersion:
        """Like `update`, but insert unmatched changes as new rows with creation time `now`."""
        changes_df = materialize_as_parquet(changes_df)
        return self.merge(
            self.version(),
            self.days_of(changes_df),
            changes_df,
            inserts=changes_df,
            now=now,
        )

    def merge(
        self,
        version: TableVersion,
        days: Collection[str] | None,
        updates: DataFrame,
        *,
        rules: Mapping[str, Column] | None = None,
        deletes: DataFrame | None = None,
        inserts: DataFrame | None = None,
        inserts_are_new: bool = False,
        now: datetime | None = None,
        **notes,
    ) -> TableVersion:
        """Apply `deletes`, `updates` and unmatched `inserts`, in that order, to the `days` partitions of `version`.

        All three are keyed by meter and time; deletes also match on `prediction_id`. New columns are added to
        the store's schema. If `days` is None, the affected rows are appended as a patch and no partition is rewritten.
        Set `inserts_are_new` to skip the anti join when the inserts are already known to be unmatched.
        """
        version = version.widened(updates.schema)
        keys_df = reduce(
            DataFrame.union,
            (df.select(*STORE_KEY) for df in {updates, deletes, inserts} - {None}),
        )
        is_update_only_patch = days is None and deletes is None and inserts is None
        if is_update_only_patch:
            target_df = version.read_around(keys_df)
        elif days is None:
            target_df = materialize_as_parquet(version.read_matching(keys_df))
        else:
            target_df, unchanged_df = split_by_matching_days(
                version.read(days), keys_df, STORE_KEY
            )
        if deletes is not None:
            delete_keys = deletes.select(
                *(
                    col(name).cast(target_df.schema[name].dataType)
                    for name in ROW_IDENTITY
                )
            )
            target_df = sparse_anti_join(
                target_df, [col(name) for name in ROW_IDENTITY], delete_keys.dropna()
            )
        merged = apply_updates(target_df, updates, STORE_KEY, rules)
        if is_update_only_patch:
            merged = merged.filter(col("outcome") == "updated")
        elif days is not None:
            merged = merged.unionByName(
                unchanged_df.withColumn("outcome", lit("unchanged"))
            )
        if inserts is not None:
            last_id = self.last_id(version)
            unmatched_df = (
                inserts
                if inserts_are_new
                else join_by_day(inserts, target_df, STORE_KEY, "anti")
            )
            inserted_df = checkpoint_rows(build_insert_rows(unmatched_df, last_id, now))
            notes["last_id"] = (
                inserted_df.agg(F.max("prediction_id")).first()[0] or last_id
            )
            merged = merged.unionByName(inserted_df, allowMissingColumns=True)
        merged = merged.withColumnRenamed("outcome", f"outcome_{version.number + 1}")
        return (
            version.patch(merged, deletes, **notes)
            if days is None
            else version.replace_days(merged, days, **notes)
        )

    def patch(self, updates: DataFrame, **options) -> TableVersion:
        """Merge a micro-batch as a patch, so that cost scales with batch size rather than fleet size."""
        return self.merge(self.version(), None, updates, **options).compacted()

    def take_over_base(self) -> TableVersion:
        """Copy the base dataset into day partitions. Until then, every read scans the whole base dataset."""
        version = self.version()
        return (
            version.replace_all(version.read(), last_id=self.last_id(version))
            if version.base
            else version
        )

    def last_id(self, version: TableVersion) -> int:
        """Return the highest prediction ID ever assigned, including to deleted rows."""
        if "last_id" in version.notes or version.base is None:
            return version.notes.get("last_id", 0)
        return max(
            self.version(1).read().agg(F.max("prediction_id")).first()[0] or 0, 0
        )


def with_outcomes(
    version: TableVersion, days: Collection[str] | None = None
) -> DataFrame:
    """Read a version with each row's outcome in that version's merge: 'inserted', 'updated' or 'unchanged'.

    Each merge stores its outcomes in a version-specific column, which is absent from other versions' files.
    """
    outcome_column = f"outcome_{version.number}"
    df = replace(version, schema=f"{version.schema}, {outcome_column} string").read(
        days
    )
    return df.withColumn("outcome", coalesce(outcome_column, lit("unchanged"))).drop(
        outcome_column
    )
