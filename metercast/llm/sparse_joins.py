"""Semi and anti joins that select or drop a few rows of a text table without shuffling the rest.

The lookup keys are hashed into a fixed-size bitmap (a single-hash Bloom filter), which is broadcast. Rows that
miss the bitmap are resolved map-side. Only hits go through an exact join, so a saturated bitmap affects
performance but not correctness.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from metercast.functions.values import all_of

# Maximum number of 64-bit words (one per row) in the bitmap, regardless of the number of keys.
BITMAP_WORDS = 2**20


def filter_possible_matches(
    df: DataFrame, keys: Sequence[Column], lookup: DataFrame
) -> DataFrame:
    """Return all rows whose `keys` appear in `lookup`, possibly with false positives.

    `lookup` must have one column per key, of the same data type as that key.
    """
    return _join_on_bitmap(df, keys, lookup, "left_semi")


def filter_definite_non_matches(
    df: DataFrame, keys: Sequence[Column], lookup: DataFrame
) -> DataFrame:
    """Return the rows that `filter_possible_matches` excludes."""
    return _join_on_bitmap(df, keys, lookup, "left_anti")


def sparse_semi_join(
    df: DataFrame, keys: Sequence[Column], lookup: DataFrame
) -> DataFrame:
    """Return the rows whose `keys` appear in `lookup`, using null-safe equality."""
    return _join_on_keys(
        filter_possible_matches(df, keys, lookup), keys, lookup, "left_semi"
    )


def sparse_anti_join(
    df: DataFrame, keys: Sequence[Column], lookup: DataFrame
) -> DataFrame:
    """Return the rows whose `keys` do not appear in `lookup`, using null-safe equality."""
    false_positives = _join_on_keys(
        filter_possible_matches(df, keys, lookup), keys, lookup, "left_anti"
    )
    return _join_on_bitmap(df, keys, lookup, "left_anti").union(false_positives)


def _join_on_keys(
    df: DataFrame, keys: Sequence[Column], lookup: DataFrame, how: str
) -> DataFrame:
    lookup = lookup.toDF(*(f"listed_{name}" for name in lookup.columns))
    join_condition = all_of(
        key.eqNullSafe(lookup[name])
        for key, name in zip(keys, lookup.columns, strict=True)
    )
    return df.join(lookup, join_condition, how)


def _join_on_bitmap(
    df: DataFrame, keys: Sequence[Column], lookup: DataFrame, how: str
) -> DataFrame:
    word_index, bit_mask = _bitmap_position(xxhash64(*lookup.columns))
    bitmap = lookup.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    word_index, bit_mask = _bitmap_position(xxhash64(*keys))
    return df.join(
        broadcast(bitmap),
        (word_index == bitmap["word"]) & (bit_mask.bitwiseAND(bitmap["bits"]) != 0),
        how,
    )


def _bitmap_position(key_hash: Column) -> tuple[Column, Column]:
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    return pmod(shiftright(key_hash, 6), BITMAP_WORDS), bit_mask
