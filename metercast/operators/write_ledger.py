"""Apply all four write kinds as if in `write_id` order, regardless of arrival order or batching.

The ledger holds the state needed per meter and timestamp: the ID of the row stored before any write, its first
delete, and the latest write of each other kind. These are min and max aggregates, so late or duplicate writes
merge like any other. Writes by ID apply only to the original row, so it is deleted at most once. Once it is
deleted, the latest forecast and the latest actual value take effect only if they were written after the delete.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when

from metercast.functions.values import is_true, alias_columns
from metercast.llm.sparse_joins import filter_possible_matches
from metercast.operators.store_changes import (
    KEYED_WRITES,
    WRITES_BY_ID,
    accepted_writes,
    keyed_changes,
)
from metercast.schemas import STORE_KEY

LEDGER_SCHEMA = """
    entity_id string, target_timestamp timestamp_ntz, original_id bigint, deleted_at bigint,
    prediction_write_id bigint, prediction double, model_version string, run_id string,
    actual_write_id bigint, actual_value double, by_id_write_id bigint, by_id_value double"""
VALUES_BY_WRITE_ID = {
    **{f"{kind}_write_id": tuple(columns) for kind, columns in KEYED_WRITES.items()},
    "by_id_write_id": ("by_id_value",),
}


def resolve_write_keys(
    writes: DataFrame, store: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Aggregate writes and resolve their meter and timestamp. Writes by ID keep that ID as `addressed_id`.

    IDs are looked up in the store's key columns, or in the ledger for deleted rows. Rows that no write
    references are filtered out during the scan.
    """
    is_delete = col("write_kind") == "delete"
    write_id = col("write_id")
    changes_by_id = (
        accepted_writes(writes, *WRITES_BY_ID)
        .groupBy(col("prediction_id").alias("addressed_id"))
        .agg(
            F.min(when(is_delete, write_id)).alias("deleted_at"),
            F.max(when(~is_delete, write_id)).alias("by_id_write_id"),
            max_by("new_value", when(~is_delete, write_id)).alias("by_id_value"),
        )
    )
    deleted = ledger.filter(col("deleted_at").isNotNull()).select(
        "original_id", *STORE_KEY
    )
    key_lookup = (
        store.select("prediction_id", *STORE_KEY)
        .union(deleted)
        .toDF("addressed_id", *STORE_KEY)
    )
    target_ids = accepted_writes(writes, *WRITES_BY_ID).select(
        col("prediction_id").cast("bigint")
    )
    resolved = changes_by_id.join(
        filter_possible_matches(key_lookup, [col("addressed_id")], target_ids),
        "addressed_id",
    )
    return keyed_changes(writes, *KEYED_WRITES).unionByName(
        resolved, allowMissingColumns=True
    )


def compute_ledger_changes(
    resolved_writes: DataFrame, ledger: DataFrame, store: DataFrame
) -> DataFrame:
    """Return the ledger entries that the writes insert or update, given the `ledger` and `store` rows for their keys."""
    keys = list(STORE_KEY)
    new_keys = (
        resolved_writes.select(*keys)
        .distinct()
        .join(ledger, keys, "anti")
        .join(store, keys, "left")
    )
    original_ids = ledger.select(*keys, "original_id").union(
        new_keys.select(*keys, "prediction_id")
    )
    is_applicable = col("addressed_id").isNull() | (
        col("addressed_id") == col("original_id")
    )
    combined = ledger.unionByName(
        resolved_writes.join(original_ids, keys)
        .filter(is_applicable)
        .drop("addressed_id")
    )

    aggs = {"deleted_at": F.min("deleted_at")}
    for write_id_col, value_cols in VALUES_BY_WRITE_ID.items():
        aggs |= {
            write_id_col: F.max(write_id_col),
            **{name: max_by(name, write_id_col) for name in value_cols},
        }
    return (
        combined.groupBy(*keys, "original_id")
        .agg(*alias_columns(aggs))
        .select(*ledger.columns)
        .subtract(ledger)
    )


def deleted_rows(entries: DataFrame) -> DataFrame:
    return entries.filter(col("deleted_at").isNotNull()).selectExpr(
        *STORE_KEY, "original_id AS prediction_id"
    )


def get_net_changes(entries: DataFrame) -> DataFrame:
    """Return the net store changes in the `keyed_changes` schema. A kind's write ID is null if no write applies."""
    is_deleted = col("deleted_at").isNotNull()
    by_id_write_id = col("by_id_write_id")
    use_actual_by_id = (
        ~is_deleted
        & by_id_write_id.isNotNull()
        & ~is_true(col("actual_write_id") > by_id_write_id)
    )

    def get_effective_write_id(name: str) -> Column:
        return when(~is_deleted | (col(name) > col("deleted_at")), col(name))

    net_cols = {
        "prediction_write_id": get_effective_write_id("prediction_write_id"),
        "actual_write_id": when(use_actual_by_id, by_id_write_id).otherwise(
            get_effective_write_id("actual_write_id")
        ),
        "actual_value": when(use_actual_by_id, col("by_id_value")).otherwise(
            col("actual_value")
        ),
    }
    effective_values = {
        name: when(col(f"{kind}_write_id").isNotNull(), col(name))
        for kind, columns in KEYED_WRITES.items()
        for name in columns
    }
    write_id_cols = [f"{kind}_write_id" for kind in KEYED_WRITES]
    return (
        entries.withColumns(net_cols)
        .select(*STORE_KEY, *write_id_cols, *alias_columns(effective_values))
        .dropna("all", subset=write_id_cols)
    )
