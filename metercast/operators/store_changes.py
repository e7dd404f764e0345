"""Write validation and merge logic for the prediction store.

A *changes* table has one row per key; its other columns are the values to set. Writes are aggregated
into changes first, so the join with the store sees each key once, however many writes target it.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, pmod, row_number, when

from metercast.functions.times import timestamp_literal
from metercast.functions.values import alias_columns
from metercast.operators.by_day import join_by_day
from metercast.operators.frames import get_latest_per_key
from metercast.schemas import STORE_KEY
from metercast.session import get_shuffle_partitions

# Target-to-source column mappings for each write kind that is keyed by meter and timestamp.
KEYED_WRITES = {
    "prediction": {
        "prediction": "new_value",
        "model_version": "model_version",
        "run_id": "run_id",
    },
    "actual": {"actual_value": "new_value"},
}
WRITES_BY_ID = ("actual_by_id", "delete")
# Use several ID buckets per shuffle partition so that hashing distributes rows evenly.
BUCKETS_PER_PARTITION = 8


def rejection_reason() -> Column:
    """Return the reason a write is rejected, or null if it can be applied."""
    kind = col("write_kind")
    return (
        when(kind.isin(*WRITES_BY_ID), when(col("prediction_id").isNull(), "no_id"))
        .when(~kind.isin(*KEYED_WRITES), "unknown_kind")
        .when(col("entity_id").isNull() | col("target_timestamp").isNull(), "no_key")
        .when((kind == "prediction") & col("new_value").isNull(), "no_value")
    )


def accepted_writes(writes: DataFrame, *kinds: str) -> DataFrame:
    return writes.filter(col("write_kind").isin(*kinds) & rejection_reason().isNull())


def rejected_writes(writes: DataFrame) -> DataFrame:
    return (
        writes.withColumn("reason", rejection_reason())
        .filter(col("reason").isNotNull())
        .distinct()
    )


def keyed_changes(writes: DataFrame, *kinds: str) -> DataFrame:
    """Return the latest write's values for each kind, meter and timestamp, with its ID as `<kind>_write_id`."""
    aggs = {}
    for kind in kinds:
        write_id = when(col("write_kind") == kind, col("write_id"))
        aggs[f"{kind}_write_id"] = F.max(write_id)
        aggs |= {
            name: max_by(source, write_id)
            for name, source in KEYED_WRITES[kind].items()
        }
    return accepted_writes(writes, *kinds).groupBy(*STORE_KEY).agg(*alias_columns(aggs))


def actuals_by_id(writes: DataFrame) -> DataFrame:
    """Return the latest actual value written for each `prediction_id`."""
    actual_writes = accepted_writes(writes, "actual_by_id")
    actuals = actual_writes.select(
        "prediction_id", "write_id", col("new_value").alias("actual_value")
    )
    return get_latest_per_key(actuals, ["prediction_id"], "write_id").drop("write_id")


def source_col(name: str) -> Column:
    """Reference a column's incoming (source) value in a merge rule; `F.col(name)` is the target value."""
    return col(f"_incoming_{name}")


def last_write_wins_rules(sequence_col: str, *columns: str) -> dict[str, Column]:
    """Build merge rules that update `columns` and `sequence_col` only if the source sequence number is greater.

    This makes the merge idempotent and independent of the order in which changes arrive.
    """
    is_newer = coalesce(
        source_col(sequence_col) > col(sequence_col),
        source_col(sequence_col).isNotNull(),
    )
    return {
        name: when(is_newer, source_col(name)).otherwise(col(name))
        for name in (sequence_col, *columns)
    }


def apply_updates(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    rules: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Update matched rows and return all target rows with an `outcome`. Columns without a rule are overwritten."""
    value_cols = [name for name in changes.columns if name not in keys]
    source = changes.select(
        *keys,
        lit(True).alias("_is_hit"),
        *(col(c).alias(f"_incoming_{c}") for c in value_cols),
    )
    assignments = {name: source_col(name) for name in value_cols} | dict(rules or {})
    is_matched = col("_is_hit").isNotNull()
    return (
        join_by_day(target, source, keys, "left")
        .withColumns(
            {
                name: when(is_matched, value).otherwise(col(name))
                for name, value in assignments.items()
            }
        )
        .select(
            *target.columns,
            when(is_matched, "updated").otherwise("unchanged").alias("outcome"),
        )
    )


def build_insert_rows(changes: DataFrame, last_id: int, now: datetime) -> DataFrame:
    """Build the rows to insert for unmatched changes, with unique IDs above `last_id`.

    Keys are hashed into buckets whose IDs are interleaved. This avoids a global sort, leaves
    few gaps and is deterministic, so a retried task assigns the same IDs.
    """
    num_buckets = BUCKETS_PER_PARTITION * get_shuffle_partitions(changes.sparkSession)
    bucketed = changes.withColumn("_lane", pmod(F.hash(*STORE_KEY), lit(num_buckets)))
    index_in_bucket = (
        row_number()
        .over(Window.partitionBy("_lane").orderBy(*STORE_KEY))
        .cast("bigint")
        - 1
    )
    return bucketed.select(
        (index_in_bucket * num_buckets + col("_lane") + last_id + 1).alias(
            "prediction_id"
        ),
        *changes.columns,
        timestamp_literal(now).alias("created_at"),
        lit("inserted").alias("outcome"),
    )


def latest_write_rules() -> dict[str, Column]:
    """Build last-write-wins merge rules for both kinds of `keyed_changes`, each sequenced by its own write ID."""
    rules = {}
    for kind, columns in KEYED_WRITES.items():
        rules |= last_write_wins_rules(f"{kind}_write_id", *columns)
    return rules
