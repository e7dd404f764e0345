"""Joins that handle data skew by broadcasting or salting.

Intended for join keys such as the meter, where one substation can account for a large share of the rows.
Keys that combine a meter or location with a timestamp are already well distributed and mostly use plain joins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from metercast.functions.values import all_of
from metercast.session import (
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)
from metercast.sources.scratch import materialize_as_parquet

# Cap the number of hot keys to bound how many lookup rows salting replicates.
MAX_HOT_KEYS = 1000
# Maximum on-disk lookup size per partition for a shuffle hash join, whose hash table cannot spill.
MAX_HASHED_BYTES = 4 * 1024**2


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a smaller lookup on possibly skewed keys; `how` is inner, left, semi or anti.

    The lookup is broadcast if it is small enough. An aggregate's size is unknown until it is computed, so a
    lookup estimated to be too large is materialized and measured again. If it is still too large, the join is salted.
    `sizes` provides the fact row count (`n_rows`) per key, which avoids the scan for hot keys.
    """
    return join_balanced(
        facts,
        lookup if fits_broadcast(lookup) else materialize_as_parquet(lookup),
        keys,
        how,
        match_nulls,
        sizes,
    )


def join_balanced(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join like `join_lookup`, for a lookup read directly from files, whose size is already known.

    If each lookup partition fits in memory, the salted join uses a shuffle hash join to avoid sorting the facts.
    """
    if fits_broadcast(lookup):
        return join_on(facts, broadcast(lookup), keys, how, match_nulls)
    use_shuffle_hash = estimate_size_bytes(
        lookup
    ) <= MAX_HASHED_BYTES * get_shuffle_partitions(facts.sparkSession)
    facts, lookup = _salt_skewed_keys(facts, lookup, keys, sizes)
    lookup = lookup.hint("shuffle_hash") if use_shuffle_hash else lookup
    return join_on(facts, lookup, [*keys, "_salt"], how, match_nulls).drop("_salt")


def join_for_reuse(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `join_lookup`, materializing non-broadcast joins so repeated reads do not repeat the shuffle."""
    joined = join_lookup(facts, lookup, keys, how)
    return joined if fits_broadcast(lookup) else materialize_as_parquet(joined)


def join_summary(facts: DataFrame, summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join each row to its group's summary. If `by` is empty, the single summary row is added as literals."""
    if by:
        return join_lookup(facts, summary, by, match_nulls=True)
    values = summary.first() or [None] * len(summary.columns)
    return facts.withColumns(
        {
            field.name: lit(value).cast(field.dataType)
            for field, value in zip(summary.schema, values, strict=True)
        }
    )


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, match_nulls: bool
) -> DataFrame:
    """Equi-join on `keys`, keeping the left side's key columns. `match_nulls` enables null-safe equality."""
    if not match_nulls:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def _salt_skewed_keys(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], sizes: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys to distribute their fact rows across all partitions, replicating only their lookup rows.

    The salt is derived from the input partition ID, so even identical rows can be split up, and a retried
    task assigns the same salts as the failed attempt.
    """
    n_partitions = get_shuffle_partitions(facts.sparkSession)
    fact_types = dict(facts.dtypes)
    key_hash = xxhash64(*(col(key).try_cast(fact_types[key]) for key in keys))
    support = max(0.5 / n_partitions, 1 / MAX_HOT_KEYS)
    if sizes is None:
        hot_key_hashes = (
            facts.select(key_hash.alias("key")).freqItems(["key"], support).first()[0]
        )
    else:
        n_facts = sizes.agg(F.sum("n_rows")).first()[0] or 0
        hot_keys = sizes.filter(col("n_rows") > max(support * n_facts, n_partitions))
        hot_key_hashes = [key for (key,) in hot_keys.select(key_hash).collect()]
    n_salt_buckets = (
        when(key_hash.isin(hot_key_hashes), n_partitions).otherwise(1)
        if hot_key_hashes
        else lit(1)
    )
    return (
        facts.withColumn("_salt", spark_partition_id() % n_salt_buckets),
        lookup.withColumn("_salt", explode(sequence(lit(0), n_salt_buckets - 1))),
    )
