"""Combine reference and current data (the two sides), flagged by `is_current`, to process both in one pass."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit

from metercast.functions.times import timestamp_literal
from metercast.functions.values import quoted
from metercast.operators.columns import common_columns


def split_at_cutoff(df: DataFrame, time_column: str, cutoff: datetime) -> DataFrame:
    """Flag rows before the cutoff as reference and the rest as current. Rows with a null timestamp are dropped."""
    return df.filter(col(time_column).isNotNull()).withColumn(
        "is_current", col(time_column) >= timestamp_literal(cutoff)
    )


def union_sides(reference: DataFrame, current: DataFrame) -> DataFrame:
    """Union the two DataFrames on their common columns and add the `is_current` flag."""
    columns = [quoted(name) for name in common_columns(reference, current)]
    flagged_reference = reference.select(*columns, lit(False).alias("is_current"))
    return flagged_reference.union(
        current.select(*columns, lit(True).alias("is_current"))
    )


def count_by_side(sides: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the `reference` and `current` rows for each key."""
    is_current = col("is_current")
    return sides.groupBy(*keys).agg(
        count_if(~is_current).alias("reference"), count_if(is_current).alias("current")
    )


def pivot_sides(
    summaries: DataFrame, keys: Sequence[str], need_both: bool = True
) -> DataFrame:
    """Pivot one row per key and side into one row per key, with `ref_` and `cur_` columns."""
    value_columns = [
        name for name in summaries.columns if name not in (*keys, "is_current")
    ]
    pivot_exprs = (
        f"first(if({is_side}, {name}, NULL), true) AS {prefix}_{name}"
        for prefix, is_side in (("ref", "NOT is_current"), ("cur", "is_current"))
        for name in value_columns
    )
    pivoted = summaries.groupBy(*keys).agg(
        count("is_current").alias("_n_sides"), *map(expr, pivot_exprs)
    )
    return (pivoted.filter(col("_n_sides") == 2) if need_both else pivoted).drop(
        "_n_sides"
    )
