"""Row numbers, running totals and lead values for arbitrarily large groups.

A window function processes each group in a single task. These operators instead split the sort order into
ranges, compute results within each partition, and exchange only per-partition summaries.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    to_date,
    when,
)

from metercast.functions.times import seconds_between
from metercast.functions.values import array_literal
from metercast.operators.joins import join_on
from metercast.sources.scratch import checkpoint_rows

# Number of low-order bits in which `monotonically_increasing_id` stores a row's position within its partition.
POSITION_BITS = 33


def position_in_partition() -> Column:
    return monotonically_increasing_id().bitwiseAND(2**POSITION_BITS - 1)


def with_row_numbers(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global row number starting at 1. `order_by` must have no ties."""
    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = checkpoint_rows(
        sorted_rows.withColumns(
            {"_slice": spark_partition_id(), output_col: position_in_partition()}
        )
    )
    row_counts = dict(partitioned.groupBy("_slice").count().collect())
    offsets = accumulate(
        (
            row_counts.get(partition, 0)
            for partition in range(max(row_counts, default=0))
        ),
        initial=1,
    )
    partition_offset = array_literal(offsets)[col("_slice")]
    return partitioned.withColumn(output_col, partition_offset + col(output_col)).drop(
        "_slice"
    )


def with_running_totals(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Compute running totals per group, sorted ascending by `order_by`, which must have no ties.

    Adds `<weight>_upto` (cumulative sum including the current row) and `<weight>_total` for each weight,
    plus `next_value`, the next row's value in the first `order_by` column.
    """
    partitioned = checkpoint_rows(
        rows.repartitionByRange(*by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_window = Window.partitionBy(*by, "_slice").orderBy(*order_by)
    cumulative_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_totals = partitioned.withColumns(
        {
            "next_value": lead(order_by[0]).over(partition_window),
            **{
                f"{weight}_upto": F.sum(weight).over(cumulative_window)
                for weight in weights
            },
            **{
                f"{weight}_total": F.sum(weight).over(full_window) for weight in weights
            },
        }
    )
    offsets = _compute_partition_offsets(partitioned, by, order_by[0], weights)
    adjusted_cols = {"next_value": coalesce("next_value", "_next")}
    for weight in weights:
        adjusted_cols[f"{weight}_upto"] = col(f"{weight}_upto") + coalesce(
            f"_{weight}_before", lit(0)
        )
        adjusted_cols[f"{weight}_total"] = coalesce(
            f"_{weight}_total", f"{weight}_total"
        )
    joined = join_on(
        local_totals, broadcast(offsets), [*by, "_slice"], "left", match_nulls=True
    )
    return joined.withColumns(adjusted_cols).select(
        *local_totals.drop("_slice").columns
    )


def _compute_partition_offsets(
    partitioned: DataFrame, by: Sequence[str], value_col: str, weights: Sequence[str]
) -> DataFrame:
    """Compute per-partition offsets, group totals and next values for groups that span multiple partitions.

    Each partition boundary splits at most one group, so the result averages fewer than two rows per partition.
    """
    subtotals = partitioned.groupBy(*by, "_slice").agg(
        F.min(value_col).alias(value_col), *(F.sum(w).alias(w) for w in weights)
    )
    group_window = Window.partitionBy(*by).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return subtotals.select(
        *by,
        "_slice",
        F.count("*").over(full_window).alias("_n_slices"),
        lead(value_col).over(group_window).alias("_next"),
        *(
            F.sum(weight).over(preceding_window).alias(f"_{weight}_before")
            for weight in weights
        ),
        *(
            F.sum(weight).over(full_window).alias(f"_{weight}_total")
            for weight in weights
        ),
    ).filter(col("_n_slices") > 1)


def count_time_steps(
    rows: DataFrame, by: Sequence[str], time: str, **extra_aggs: Callable[[str], Column]
) -> DataFrame:
    """Count the intervals between consecutive distinct timestamps in each group.

    Returns the count (`n_steps`) and first occurrence (`first_at`) of each `step_seconds`; the last timestamp
    has a null step. Steps are pre-aggregated by day, so the group-level window that fills in the steps across
    midnight sees at most about 400 rows per day.
    `extra_aggs` maps columns to aggregate functions, such as `sum`, that can be reapplied to partial results.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in extra_aggs.items()]
    day = to_date(time).alias("_day")
    first_at = col("first_at")
    next_time_in_day = lead(time).over(Window.partitionBy(*by, "_day").orderBy(time))
    next_day_start = lead(first_at).over(Window.partitionBy(*by).orderBy(first_at))
    return (
        rows.select(*by, day, time, *extra_aggs)
        .withColumn("step_seconds", seconds_between(col(time), next_time_in_day))
        .groupBy(*by, "_day", "step_seconds")
        .agg(F.count("*").alias("n_steps"), F.min(time).alias("first_at"), *agg_exprs)
        .withColumn(
            "step_seconds",
            coalesce("step_seconds", seconds_between(first_at, next_day_start)),
        )
        .groupBy(*by, "step_seconds")
        .agg(
            F.sum("n_steps").alias("n_steps"),
            F.min(first_at).alias("first_at"),
            *agg_exprs,
        )
    )


def infer_cadence(
    rows: DataFrame, by: Sequence[str], time: str, **extra_aggs: Callable[[str], Column]
) -> DataFrame:
    """Infer each group's cadence as the most frequent step between its distinct timestamps.

    Ties resolve to the smallest step. Also returns the longest step and the number of steps exceeding the cadence.
    """
    step = col("step_seconds")
    count = col("n_steps")
    modal_step = min_by(step, when(step.isNotNull(), struct(-count, step))).over(
        Window.partitionBy(*by)
    )
    return (
        count_time_steps(rows, by, time, **extra_aggs)
        .withColumn("modal", modal_step)
        .groupBy(*by)
        .agg(
            F.sum(count).alias("n_times"),
            F.max("modal").alias("modal_step_seconds"),
            F.max(step).alias("longest_step_seconds"),
            F.sum(when(step > col("modal"), count).otherwise(0)).alias(
                "n_longer_steps"
            ),
            *(agg_func(name).alias(name) for name, agg_func in extra_aggs.items()),
        )
    )
