"""Exchange clustering: reassign each word to the class that maximizes the corpus bigram likelihood.

Uses the objective of Brown et al. (1992) and the exchange algorithm of Kneser and Ney (1993). As in Uszkoreit and
Brants (2008), the vocabulary is sharded, and each round reassigns a subset of the words in parallel against the
same class counts. The counts are then recomputed from all bigrams.

Bigrams and classes are stored as one row of packed arrays per shard. In each round, word shards send their class
assignments to the bigram shards containing those words, and receive counts of each word before and after each class.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from metercast.llm.batches import Batches, map_batches, map_cogroups, map_groups
from metercast.session import get_shuffle_partitions
from metercast.sources.scratch import materialize_as_parquet

BOUNDARY = 0
BIGRAMS_PER_SHARD = 1_500_000
# A task flushes its partial counts after buffering this many bigrams.
MAX_PENDING_BIGRAMS = 1_000_000
# Parallel reassignments do not account for each other, so each sweep is split into this many rounds.
ROUNDS_PER_SWEEP = 3
WORDS_PER_BLOCK = 256
# Gains within this tolerance are treated as ties to allow for floating-point error.
TIE_TOLERANCE = 1e-6
MESSAGE_SCHEMA = "shard int, sender int, arrays binary"
# Sentinel sender id for the message that holds a shard's own state.
SELF_SENDER = -1

Arrays = list[np.ndarray]
Message = tuple[int, int, Arrays]


@dataclass(frozen=True)
class Clustering:
    """Word class assignments and class transition counts. The last class is reserved for the boundary token."""

    classes: DataFrame
    transitions: np.ndarray

    def likelihood(self) -> float:
        """Return the class-dependent part of the corpus log-likelihood."""
        return float(
            _n_log_n(self.transitions).sum()
            - 2 * _n_log_n(self.transitions.sum(axis=1)).sum()
        )


def fit_exchange_clustering(
    texts: DataFrame,
    encode: Callable[[Batches], Iterable[np.ndarray]],
    n_tokens: int,
    n_classes: int,
    n_sweeps: int,
) -> Clustering:
    """Cluster the words in `texts` (about `n_tokens` tokens in total), assigning a `word_class` to each `key`.

    `encode` converts texts to positive keys, with a `BOUNDARY` before, between and after texts. Frequent words should
    have low keys to avoid skew: bigrams are sharded by their higher key, which spreads theirs across all shards.
    """
    n_shards = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_tokens / BIGRAMS_PER_SHARD),
    )
    worker = _ShardWorker(n_shards, n_classes + 1)
    partial_counts = map_batches(
        texts, lambda batches: worker.tallies(encode(batches)), MESSAGE_SCHEMA
    )
    bigrams = _merge_by_shard(partial_counts, worker.bigrams)
    vocab_shards = _merge_by_shard(
        map_batches(bigrams, worker.requests, MESSAGE_SCHEMA), worker.roster
    )
    try:
        classes, best = (
            materialize_as_parquet(
                map_batches(vocab_shards, worker.first_classes, MESSAGE_SCHEMA)
            ),
            None,
        )
        for step in range(n_sweeps * ROUNDS_PER_SWEEP + 1):
            class_messages = materialize_as_parquet(
                _process_messages(classes, vocab_shards, worker.announcements)
            )
            current = Clustering(
                classes, _count_transitions(bigrams, class_messages, worker.size)
            )
            best = max(best or current, current, key=Clustering.likelihood)
            if step < n_sweeps * ROUNDS_PER_SWEEP:
                contexts = _process_messages(
                    class_messages,
                    bigrams,
                    partial(worker.contexts, step % ROUNDS_PER_SWEEP),
                )
                classes = materialize_as_parquet(
                    _process_messages(
                        classes.union(contexts),
                        vocab_shards,
                        partial(_reassign_words, current.transitions),
                    )
                )
        return replace(
            best,
            classes=materialize_as_parquet(
                _build_assignments(vocab_shards, best.classes)
            ),
        )
    finally:
        vocab_shards.unpersist()
        bigrams.unpersist()


@dataclass(frozen=True)
class _ShardWorker:
    """Per-shard operations for `count` shards. `size` is the number of classes, including the boundary class."""

    count: int
    size: int

    def of(self, keys: np.ndarray) -> np.ndarray:
        return (keys // ROUNDS_PER_SWEEP % self.count).astype(
            np.min_scalar_type(self.count)
        )

    def tallies(self, sequences: Iterable[np.ndarray]) -> Batches:
        for sequence in _batch_sequences(sequences):
            keys, codes = _encoded(sequence)
            pairs, n = np.unique(codes[:-1] * len(keys) + codes[1:], return_counts=True)
            left, right = (keys[side] for side in np.divmod(pairs, len(keys)))
            shards = self.of(np.maximum(left, right))
            order = np.argsort(shards, kind="stable")
            yield from _serialize_messages(
                (
                    shard,
                    SELF_SENDER,
                    [column[order[span]] for column in (left, right, n)],
                )
                for shard, span in _group_slices(shards[order])
            ).to_batches()

    def bigrams(self, messages: list[tuple[int, Arrays]]) -> Arrays:
        """Merge partial counts into word keys (by shard), delta-encoded left indices, right indices and counts."""
        left, right, n = (
            np.concatenate(column)
            for column in zip(*(arrays for _, arrays in messages), strict=True)
        )
        messages.clear()
        keys, codes = _encoded(np.concatenate([left, right]))
        order = np.lexsort((keys, self.of(keys)))
        left, right = np.split(np.argsort(order)[codes], 2)
        pairs, n = _sum_by_key(left * len(keys) + right, n)
        left, right = np.divmod(pairs, len(keys))
        return [keys[order], np.diff(left, prepend=0), right, n]

    def requests(self, bigrams: Batches) -> Batches:
        for shard, keys in _keys_by_shard(bigrams):
            yield from _serialize_messages(
                (word_shard, shard, [keys[span]])
                for word_shard, span in _group_slices(self.of(keys))
            ).to_batches()

    def roster(self, requests: list[tuple[int, Arrays]]) -> Arrays:
        """Return a shard's word keys, the bigram shards requesting them, and each request's size and word indices."""
        senders, requested_keys = zip(
            *((sender, keys) for sender, (keys,) in requests), strict=True
        )
        keys, indices = np.unique(np.concatenate(requested_keys), return_inverse=True)
        return [
            keys,
            np.array(senders),
            np.array([len(sender_keys) for sender_keys in requested_keys]),
            indices,
        ]

    def first_classes(self, vocab_shards: Batches) -> Batches:
        for shard, keys in _keys_by_shard(vocab_shards):
            classes = np.where(keys == BOUNDARY, self.size - 1, keys % (self.size - 1))
            yield from _serialize_messages(
                [(shard, SELF_SENDER, [classes])]
            ).to_batches()

    def announcements(
        self, shard: int, roster: Arrays, received: dict[int, Arrays]
    ) -> Iterator[Message]:
        (classes,) = received[SELF_SENDER]
        return (
            (recipient, shard, [classes[indices]])
            for recipient, indices in _build_routing_table(roster).items()
        )

    def contexts(
        self, round_index: int, shard: int, bigrams: Arrays, received: dict[int, Arrays]
    ) -> Iterator[Message]:
        """Yield sparse counts of successor classes, predecessor classes and self-bigrams for this round's words."""
        keys, classes, left, right, n = _attach_classes(bigrams, received)
        is_active = (keys % ROUNDS_PER_SWEEP == round_index) & (keys != BOUNDARY)
        is_self_bigram = left == right
        width = 2 * self.size + 1
        active_left = np.flatnonzero(is_active[left])
        active_right = np.flatnonzero(is_active[right] & ~is_self_bigram)
        after = left[active_left] * width + np.where(
            is_self_bigram[active_left], width - 1, classes[right[active_left]]
        )
        before = right[active_right] * width + self.size + classes[left[active_right]]
        cells, counts = _sum_by_key(
            np.concatenate([after, before]),
            np.concatenate([n[active_left], n[active_right]]),
        )
        for word_shard, span in _group_slices(self.of(keys)):
            start, end = np.searchsorted(cells, [span.start * width, span.stop * width])
            if start < end:
                yield word_shard, shard, [
                    np.diff(cells[start:end], prepend=span.start * width),
                    counts[start:end],
                ]


def _reassign_words(
    transitions: np.ndarray, shard: int, roster: Arrays, received: dict[int, Arrays]
) -> Iterator[Message]:
    """Run one reassignment round. All words are scored against the same clustering, so sharding has no effect."""
    (classes,), routes, n_classes = (
        received.pop(SELF_SENDER),
        _build_routing_table(roster),
        len(transitions),
    )
    width, partial_counts = 2 * n_classes + 1, []
    for sender, (deltas, n) in received.items():
        indices, columns = np.divmod(np.cumsum(deltas), width)
        partial_counts.append((routes[sender][indices] * width + columns, n))
    if partial_counts:
        cells, n = _sum_by_key(*map(np.concatenate, zip(*partial_counts, strict=True)))
        words, rows = np.unique(cells // width, return_inverse=True)
        for block, span in _group_slices(rows // WORDS_PER_BLOCK):
            block_words = words[block * WORDS_PER_BLOCK :][:WORDS_PER_BLOCK]
            counts = np.zeros((len(block_words), width))
            counts[rows[span] % WORDS_PER_BLOCK, cells[span] % width] = n[span]
            gains = _likelihood_gains(
                transitions,
                classes[block_words],
                counts[:, :n_classes],
                counts[:, n_classes:-1],
                counts[:, -1],
            )
            classes[block_words] = _select_target_classes(
                gains[:, :-1], classes[block_words], transitions[:-1].sum(axis=1)
            )
    yield shard, SELF_SENDER, [classes]


def _select_target_classes(
    gains: np.ndarray, classes: np.ndarray, class_sizes: np.ndarray
) -> np.ndarray:
    """Pick each word's best class. Ties prefer the current, then the largest, so unrelated words avoid an empty one."""
    is_best = gains >= gains.max(axis=1, keepdims=True) - TIE_TOLERANCE
    return np.where(
        is_best[np.arange(len(classes)), classes],
        classes,
        np.argmax(is_best * (class_sizes + 1), axis=1),
    )


def _likelihood_gains(
    transitions: np.ndarray,
    classes: np.ndarray,
    after: np.ndarray,
    before: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Return a row per word with the gain from adding it to each class, after removing it from its current class."""
    is_current = classes[:, None] == np.arange(len(transitions))
    n = (after.sum(axis=1) + self_counts)[:, None]
    intra_class = after + before + self_counts[:, None]
    diagonal = transitions.diagonal() - is_current * intra_class
    totals = transitions.sum(axis=1) - is_current * n
    row_gains = _one_sided_gains(transitions.T, classes, after, before, self_counts)
    column_gains = _one_sided_gains(transitions, classes, before, after, self_counts)
    correction = (
        _n_log_n(diagonal + after) + _n_log_n(diagonal + before) - _n_log_n(diagonal)
    )
    return (
        row_gains
        + column_gains
        + _n_log_n(diagonal + intra_class)
        - correction
        - 2 * (_n_log_n(totals + n) - _n_log_n(totals))
    )


def _one_sided_gains(
    transitions: np.ndarray,
    classes: np.ndarray,
    counts: np.ndarray,
    opposite_counts: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Return the gains from the left or right context. Every word has a neighbour there, possibly the boundary."""
    words, neighbours = np.nonzero(counts)
    n = counts[words, neighbours]
    base_counts = transitions[neighbours]
    base_counts[np.arange(len(words)), classes[words]] -= n
    same_class = np.flatnonzero(neighbours == classes[words])
    base_counts[same_class] -= opposite_counts[words[same_class]]
    base_counts[same_class, neighbours[same_class]] -= self_counts[words[same_class]]
    gains = _n_log_n(base_counts + n[:, None]) - _n_log_n(base_counts)
    return np.add.reduceat(gains, np.searchsorted(words, np.arange(len(classes))))


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    values = np.maximum(counts, 1.0)
    return np.multiply(np.log(values, out=values), counts, out=values)


def _count_transitions(
    bigrams: DataFrame, class_messages: DataFrame, n_classes: int
) -> np.ndarray:
    def count_class_bigrams(state: pa.Table, received: pa.Table) -> pa.Table:
        _, classes, left, right, n = _attach_classes(
            _state(state), dict(_deserialize_messages(received))
        )
        counts = np.bincount(classes[left] * n_classes + classes[right], n).astype(
            np.int64
        )
        cells = np.flatnonzero(counts)
        return pa.table({"cell": cells, "n": counts[cells]})

    transitions = np.zeros((n_classes, n_classes))
    partial_counts = map_cogroups(
        bigrams, class_messages, ["shard"], count_class_bigrams, "cell long, n long"
    )
    for cell, n in partial_counts.groupBy("cell").sum("n").collect():
        transitions.flat[cell] = n
    return transitions


def _build_assignments(vocab_shards: DataFrame, classes: DataFrame) -> DataFrame:
    def unpack_assignments(roster: pa.Table, class_state: pa.Table) -> pa.Table:
        return pa.table(
            {
                "key": _state(roster)[0],
                "word_class": _state(class_state)[0].astype(np.int32),
            }
        )

    return map_cogroups(
        vocab_shards, classes, ["shard"], unpack_assignments, "key long, word_class int"
    )


def _attach_classes(bigrams: Arrays, class_messages: dict[int, Arrays]) -> Arrays:
    keys, left_deltas, right, n = bigrams
    return [
        keys,
        np.concatenate([classes for (classes,) in class_messages.values()]),
        np.cumsum(left_deltas),
        right,
        n,
    ]


def _build_routing_table(roster: Arrays) -> dict[int, np.ndarray]:
    _, senders, counts, indices = roster
    return dict(
        zip(senders.tolist(), np.split(indices, np.cumsum(counts)[:-1]), strict=True)
    )


def _merge_by_shard(
    messages: DataFrame, merge: Callable[[list[tuple[int, Arrays]]], Arrays]
) -> DataFrame:
    """Merge each shard's messages into one row, partitioned by shard and persisted to avoid a shuffle every round."""

    def merge_messages(received: pa.Table) -> pa.Table:
        return _serialize_messages(
            [
                (
                    received["shard"][0].as_py(),
                    SELF_SENDER,
                    merge(_deserialize_messages(received)),
                )
            ]
        )

    states = map_groups(messages, ["shard"], merge_messages, MESSAGE_SCHEMA)
    partitioned = states.repartition(
        get_shuffle_partitions(messages.sparkSession), col("shard")
    ).persist(StorageLevel.DISK_ONLY)
    partitioned.count()
    return partitioned


def _process_messages(
    messages: DataFrame,
    states: DataFrame,
    handler: Callable[[int, Arrays, dict[int, Arrays]], Iterable[Message]],
) -> DataFrame:
    def process_shard(state: pa.Table, received: pa.Table) -> pa.Table:
        return _serialize_messages(
            handler(
                state["shard"][0].as_py(),
                _state(state),
                dict(_deserialize_messages(received)),
            )
        )

    return map_cogroups(states, messages, ["shard"], process_shard, MESSAGE_SCHEMA)


def _batch_sequences(sequences: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    pending: Arrays = []
    for sequence in sequences:
        pending.append(sequence[1:] if pending else sequence)
        if sum(map(len, pending)) >= MAX_PENDING_BIGRAMS:
            yield np.concatenate(pending)
            pending = []
    if pending:
        yield np.concatenate(pending)


def _encoded(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(keys).dictionary_encode()
    pa.default_memory_pool().release_unused()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(counts[order], starts)


def _group_slices(sorted_keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    starts = np.flatnonzero(sorted_keys[1:] != sorted_keys[:-1]) + 1
    for start, end in pairwise([0, *starts.tolist(), len(sorted_keys)]):
        yield int(sorted_keys[start]), slice(start, end)


def _serialize_messages(messages: Iterable[Message]) -> pa.Table:
    rows = [
        {
            "shard": shard,
            "sender": sender,
            "arrays": pickle.dumps([_pack_array(values) for values in arrays]),
        }
        for shard, sender, arrays in messages
    ]
    return pa.Table.from_pylist(
        rows,
        pa.schema({"shard": pa.int32(), "sender": pa.int32(), "arrays": pa.binary()}),
    )


def _deserialize_messages(messages: pa.Table) -> list[tuple[int, Arrays]]:
    """Return each message's sender and unpacked arrays, sorted by sender."""
    rows = sorted(
        zip(messages["sender"].to_pylist(), messages["arrays"].to_pylist(), strict=True)
    )
    return [
        (sender, [_unpack_array(*packed) for packed in pickle.loads(arrays)])
        for sender, arrays in rows
    ]


def _state(state_table: pa.Table) -> Arrays:
    ((_, arrays),) = _deserialize_messages(state_table)
    return arrays


def _keys_by_shard(states: Batches) -> Iterator[tuple[int, np.ndarray]]:
    for batch in states:
        for shard, arrays in zip(batch["shard"], batch["arrays"], strict=True):
            yield shard.as_py(), _unpack_array(*pickle.loads(arrays.as_buffer())[0])


def _pack_array(values: np.ndarray) -> tuple[int, int, bytes]:
    """Compress non-negative integers using the smallest dtype, byte-shuffled for a better compression ratio."""
    width = np.min_scalar_type(values.max()).itemsize
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return (
        width,
        len(values),
        pa.compress(np.ascontiguousarray(planes).ravel(), "zstd", asbytes=True),
    )


def _unpack_array(width: int, length: int, packed: bytes) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(packed, width * length, "zstd", asbytes=True), np.uint8
    )
    return (
        np.stack(list(planes.reshape(width, length)), axis=1)
        .view(f"<u{width}")
        .ravel()
        .astype(np.int64)
    )
