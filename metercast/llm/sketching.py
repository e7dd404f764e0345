"""Shingling, fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017) and LSH banding."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from metercast.llm.batches import Words, hash_strings, counts_to_offsets, splitmix64

EMPTY_BIN = np.uint64(2**64 - 1)
# Sketch values store the round index above these bits, so values from earlier rounds are always smaller.
VALUE_BITS = 48


class FingerprintSets(NamedTuple):
    """Sorted sets of 64-bit fingerprints, concatenated into one flat array."""

    elements: np.ndarray
    sizes: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> FingerprintSets:
    """Hash each text's distinct `width`-word shingles. Shorter texts yield one shingle, or none without words."""
    words = Words.of(texts)
    # Zero padding after each text stops shingles from spanning texts and completes a short text's only shingle.
    positions = np.arange(len(words.codes)) + (width - 1) * words.owners()
    padded = np.zeros(len(words.codes) + (width - 1) * len(texts), np.uint64)
    padded[positions] = hash_strings(words.distinct)[words.codes]
    shingles = padded[: len(padded) - width + 1]
    for shift in range(1, width):
        shingles = splitmix64(shingles) ^ padded[shift : shift + len(shingles)]

    n_shingles = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    starts = counts_to_offsets(words.counts + width - 1)[:-1]
    sorted_shingles = np.concatenate(
        [
            np.sort(shingles[start : start + n])
            for start, n in zip(starts, n_shingles, strict=True)
        ]
    )
    is_first = np.ones(len(sorted_shingles), bool)
    is_first[1:] = sorted_shingles[1:] != sorted_shingles[:-1]
    offsets = counts_to_offsets(n_shingles)
    is_first[offsets[:-1][n_shingles > 0]] = True
    return FingerprintSets(
        sorted_shingles[is_first], np.diff(counts_to_offsets(is_first)[offsets])
    )


def compute_similarity_sketches(sets: FingerprintSets, n_bins: int) -> np.ndarray:
    """Compute a sketch of `n_bins` bins per set. Bins match with probability equal to the sets' Jaccard similarity.

    Elements are hashed into bins in rounds, with a new hash each round, until their set has no empty bins.
    Each bin keeps the minimum value from the first round that filled it. After `n_bins` rounds, each further round
    assigns all elements to one fixed bin, which guarantees that every bin of a non-empty set is filled. A round
    assigns each element to just one bin, which gives the fraction of matching bins the Chernoff bounds of MinHash
    at an expected cost of O(elements + n_bins * log n_bins).
    """
    bins = np.full((len(sets.sizes), n_bins), EMPTY_BIN)
    active_sets = np.flatnonzero(sets.sizes)
    elements = sets.elements
    row_offsets = np.repeat(active_sets * n_bins, sets.sizes[active_sets])
    for round_index in range(2 * n_bins):
        hashes = splitmix64(elements, round_index)
        bin_index = (
            ((hashes >> np.uint64(32)).view(np.int64) * n_bins) >> 32
            if round_index < n_bins
            else round_index - n_bins
        )
        values = (hashes & np.uint64(2**VALUE_BITS - 1)) | np.uint64(
            round_index << VALUE_BITS
        )
        np.minimum.at(bins.reshape(-1), row_offsets + bin_index, values)
        has_empty_bin = bins[active_sets].max(axis=1) == EMPTY_BIN
        if not has_empty_bin.any():
            break
        if not has_empty_bin.all():
            active_mask = np.repeat(has_empty_bin, sets.sizes[active_sets])
            active_sets = active_sets[has_empty_bin]
            elements = elements[active_mask]
            row_offsets = row_offsets[active_mask]
    return bins


def compute_band_keys(sketches: np.ndarray, bins_per_band: int) -> np.ndarray:
    """Compute one LSH key per sketch and band. Two sketches share a key if all bins in that band match."""
    n_bands = sketches.shape[1] // bins_per_band
    keys = np.tile(np.arange(n_bands, dtype=np.uint64), (len(sketches), 1))
    for i in range(bins_per_band):
        keys = splitmix64(keys) ^ sketches[:, i * n_bands : (i + 1) * n_bands]
    return keys


def max_band_width(n_bins: int, threshold: float, max_miss_rate: float) -> int:
    """Return the largest band width whose false negative rate at similarity `threshold` is at most `max_miss_rate`."""
    widths = (
        width
        for width in range(1, n_bins + 1)
        if (1 - threshold**width) ** (n_bins // width) <= max_miss_rate
    )
    return max(widths, default=1)
