"""Joins and aggregations on an entity (meter or location) and a timestamp that co-locate each day's rows.

Hash partitioning on the raw timestamp scatters a meter's rows, which hurts compression in this shuffle and all
later stages. Rows are instead partitioned by *series*: same-day timestamps that are multiples of 30 minutes apart.
A series has at most 48 distinct timestamps at any reporting frequency. The last of `keys` is always the timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, to_date

from metercast.functions.times import DAY, SLOT_DURATION, period_index
from metercast.functions.values import all_of, quoted
from metercast.llm.sparse_joins import (
    filter_possible_matches,
    filter_definite_non_matches,
)
from metercast.operators.frames import get_latest_per_key

SERIES = "_series"


def join_by_day(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `left.join(right, keys, how)`, but shuffle by series. `how` must be inner, left, semi or anti."""
    if not _has_timestamp_key(keys, left, right):
        return left.join(right, list(keys), how)
    *entity_keys, time_col = keys
    right_aliases = {name: f"_other_{name}" for name in (*keys, SERIES)}
    same_series = all_of(
        col(name) == col(right_aliases[name]) for name in (*entity_keys, SERIES)
    )
    # Use a range predicate, since an equality would make the timestamp part of the shuffle key.
    same_time = col(time_col).between(
        col(right_aliases[time_col]), col(right_aliases[time_col])
    )
    left, right = (df.withColumn(SERIES, _series(time_col)) for df in (left, right))
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases), same_series & same_time, how
    ).drop(SERIES, *right_aliases.values())
    return joined_df.select(
        *keys, *(quoted(name) for name in joined_df.columns if name not in keys)
    )


def repartition_by_day(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `SERIES` and repartition so that aggregations and windows on `keys` plus `SERIES` need no further shuffle."""
    if not _has_timestamp_key(keys, df):
        return df.withColumn(SERIES, lit(0))
    return df.withColumn(SERIES, _series(keys[-1])).repartition(*keys[:-1], SERIES)


def get_latest_per_key_by_day(
    df: DataFrame, keys: Sequence[str], *order_cols: str, **extra_cols: Column
) -> DataFrame:
    """Return the latest row per key like `get_latest_per_key`, but shuffle by series."""
    return get_latest_per_key(
        repartition_by_day(df, keys), [*keys, SERIES], *order_cols, **extra_cols
    ).drop(SERIES)


def split_by_matching_days(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match `lookup_df` on entity and day, and all other rows."""
    if (
        not _has_timestamp_key(keys, df, lookup_df)
        or df.select(*keys).dtypes != lookup_df.select(*keys).dtypes
    ):
        return df, df.limit(0)
    entity_keys = [col(name) for name in keys[:-1]]
    day = to_date(keys[-1])
    days_df = lookup_df.select(*entity_keys, day.alias("_day"))
    return filter_possible_matches(
        df, [*entity_keys, day], days_df
    ), filter_definite_non_matches(df, [*entity_keys, day], days_df)


def _has_timestamp_key(keys: Sequence[str], *dfs: DataFrame) -> bool:
    return len(keys) > 1 and all(
        dict(df.dtypes).get(keys[-1]) == "timestamp_ntz" for df in dfs
    )


def _series(time_col: str) -> Column:
    """Return the series key: the timestamp shifted back in 30-minute steps into the first half hour of its day."""
    return col(time_col) - period_index(col(time_col), SLOT_DURATION) % (
        DAY // SLOT_DURATION
    ) * expr(f"INTERVAL {SLOT_DURATION.seconds} SECONDS")
