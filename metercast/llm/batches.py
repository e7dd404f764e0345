"""Arrow helpers for processing text in Python workers: size-bounded batches and dictionary-encoded words."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from metercast.sources.package import ship_package

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 2 * 1024**2
# Per-row overhead added to the text size, so that slices of very short texts are also bounded.
ROW_BYTES = 512
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow`, shipping this package so that executors do not need it installed."""
    _configure_session(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run `applyInArrow`, shipping this package to executors. The caller must keep group sizes bounded."""
    _configure_session(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by `keys` and apply `func` to each pair of groups, as in `map_groups`."""
    _configure_session(left_df.sparkSession)
    cogrouped = left_df.groupBy(*keys).cogroup(right_df.groupBy(*keys))
    return cogrouped.applyInArrow(lambda left, right: func(left, right), schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to each slice from `slice_text_batches`. Requires a `text` column."""
    return map_batches(
        df, lambda batches: map(func, slice_text_batches(batches)), schema
    )


def slice_text_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `SLICE_BYTES` of text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        slice_starts = np.flatnonzero(
            np.diff(np.cumsum(sizes) // SLICE_BYTES, prepend=-1)
        )
        for start, end in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, end - start)
            # Arrow's allocator would otherwise retain the freed memory, leaving it unavailable to NumPy.
            pa.default_memory_pool().release_unused()


class Words(NamedTuple):
    """Dictionary-encoded, ASCII-lowercased words for a batch of texts.

    `codes` holds each word's index into `distinct`, flattened across texts. `counts` holds each text's word count.
    """

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        # Replace empty strings with null, since splitting an empty string would yield one empty word.
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        counts = word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners(), values, minlength=len(self.counts)).astype(
            np.float64
        )

    def max_by_text(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum value per text, with a lower bound of 0."""
        max_values = np.zeros(len(self.counts), values.dtype)
        np.maximum.at(max_values, self.owners(), values)
        return max_values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a pseudorandom permutation of the unsigned 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15 * (seed + 1) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def _configure_session(spark: SparkSession) -> None:
    """Ship the package and default the Arrow batch size to about one slice, as larger batches only waste memory."""
    ship_package(spark.sparkContext)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES * 3 // 4)
