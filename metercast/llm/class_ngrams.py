"""A class-based bigram language model: P(word | previous word) = P(class | previous class) * P(word | class).

The vocabulary table stores each training word's exact count and the class learned from its bigrams. Only
out-of-vocabulary (OOV) words are assigned a class by suffix.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    crc32,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    right,
    struct,
)

from metercast.llm.batches import (
    Batches,
    Words,
    to_list_array,
    hash_strings,
    map_batches,
    map_texts,
    counts_to_offsets,
    slice_text_batches,
)
from metercast.llm.exchange import BOUNDARY, fit_exchange_clustering
from metercast.operators.frames import repartition_if_small
from metercast.sources.scratch import materialize_as_parquet

SUFFIX_CHARS = 3
# To bound memory, longer words are never cached. Like rare words, they are looked up in the vocabulary table.
MAX_CACHED_WORD_LENGTH = 40
# A task flushes its partial word counts once it has buffered this many.
MAX_PENDING_COUNTS = 700_000
ROWS_PER_BATCH = 100_000


@dataclass(frozen=True)
class ClassModelSettings:
    """Training settings. Words are clustered into `classes` classes over `sweeps` passes.

    OOV words are hashed by suffix into `ending_groups` buckets, and `added_count` is the additive smoothing constant.
    The counts and classes of up to `held_words` words are cached on executors; the rest are looked up with a join.
    Initial classes are assigned by rank for cached words and by hash for the rest, then all are clustered the same way.
    """

    classes: int = 48
    ending_groups: int = 1000
    sweeps: int = 3
    added_count: float = 0.5
    held_words: int = 400_000


@dataclass(frozen=True)
class _WordKeyEncoder:
    """Encodes words as integer keys for clustering: the frequency rank for cached words, otherwise a 62-bit hash."""

    held_words: pa.Array

    def of(self, words: pa.Array) -> np.ndarray:
        keys = _lookup_word_indices(words, self.held_words).astype(np.int64) + 1
        uncached = np.flatnonzero(keys == 0)
        keys[uncached] = (hash_strings(words.take(uncached)) >> np.uint64(2)).astype(
            np.int64
        ) + 2**62
        return keys

    def sequences(self, batches: Batches) -> Iterator[np.ndarray]:
        for batch in slice_text_batches(batches):
            words = Words.of(batch["text"])
            yield np.insert(
                self.of(words.distinct)[words.codes],
                counts_to_offsets(words.counts),
                BOUNDARY,
            )

    def added(self, vocabulary: Batches) -> Batches:
        return (
            batch.append_column("key", pa.array(self.of(batch["word"])))
            for batch in vocabulary
        )


@dataclass(frozen=True)
class _TextScorer:
    """Computes the score terms that do not need the vocabulary table.

    `log_steps` is log10 of P(class | previous class) divided by the class's smoothed count. A word's lift is the log
    ratio of its smoothed count to that of an OOV word. `path` is a text's sequence of word classes, in which uncached
    words are treated as OOV until the vocabulary join supplies their classes in `found`.
    """

    log_steps: np.ndarray
    ending_classes: np.ndarray
    held_words: pa.Array
    held_classes: np.ndarray
    held_lifts: np.ndarray

    SUMS = "doc_id long, n_words long, n_held long, lift double"
    PARTS = f"{SUMS}, path binary, other_places array<int>, other_words array<string>"
    WALKED = f"{SUMS}, n_others long, other_lift double, steps double"

    def unseen_classes(self, words: pa.Array) -> np.ndarray:
        suffixes = pc.utf8_slice_codeunits(words, -SUFFIX_CHARS).dictionary_encode()
        checksums = np.array(
            [zlib.crc32(suffix.encode()) for suffix in suffixes.dictionary.to_pylist()],
            np.int64,
        )
        return self.ending_classes[
            checksums[suffixes.indices.to_numpy()] % len(self.ending_classes)
        ]

    def parts(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(batch["text"])
        cache_indices = _lookup_word_indices(words.distinct, self.held_words)
        offsets = counts_to_offsets(words.counts)
        classes = self.unseen_classes(words.distinct)
        classes[cache_indices >= 0] = self.held_classes[
            cache_indices[cache_indices >= 0]
        ]
        lifts = np.append(self.held_lifts, 0.0)[cache_indices][words.codes]
        uncached = np.flatnonzero(lifts == 0)
        n_uncached = words.sum_by_text(lifts == 0).astype(np.int64)
        columns = {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_held": words.counts - n_uncached,
            "lift": words.sum_by_text(lifts),
            "path": pa.array(
                [
                    path.tobytes()
                    for path in np.split(classes[words.codes], offsets[1:-1])
                ],
                pa.binary(),
            ),
            "other_places": to_list_array(
                (uncached - np.repeat(offsets[:-1], n_uncached)).astype(np.int32),
                n_uncached,
            ),
            "other_words": to_list_array(
                words.distinct.take(words.codes[uncached]), n_uncached
            ),
        }
        return pa.record_batch(columns)

    def walked(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = batch["n_words"].to_numpy()
        matches = batch["found"].flatten()
        offsets = counts_to_offsets(counts)
        text_indices = np.repeat(np.arange(len(counts)), batch["n_others"].to_numpy())
        classes = np.frombuffer(
            bytearray().join(batch["path"].to_pylist()), self.ending_classes.dtype
        )
        classes[offsets[text_indices] + matches.field("place").to_numpy()] = (
            matches.field("word_class").to_numpy()
        )
        path = np.insert(classes, offsets, len(self.log_steps) - 1)
        transition_scores = np.add.reduceat(
            self.log_steps[path[:-1], path[1:]], counts_to_offsets(counts + 1)[:-1]
        )
        return batch.drop_columns(["path", "found"]).append_column(
            "steps", pa.array(transition_scores)
        )


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. `vocabulary` holds each training `word` with its count `n` and `word_class`.

    Token counts include all words plus one end-of-sequence (EOS) token per text.
    """

    vocabulary: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct_tokens: int
    added_count: float
    scorer: _TextScorer

    def classes_of(self, words: list[str]) -> list[int]:
        class_by_word = dict(
            self.vocabulary.filter(col("word").isin(words))
            .select("word", "word_class")
            .collect()
        )
        return list(
            map(
                class_by_word.get,
                words,
                self.scorer.unseen_classes(pa.array(words, pa.string())).tolist(),
            )
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Score each row of `documents` (`doc_id`, `text`), including rows with null or duplicate IDs.

        `score` is the text's log10 probability and `perplexity` is its per-token perplexity. `base_score` is a unigram
        baseline with the same smoothing, and `n_known` counts the tokens seen in training.
        A null or empty text is scored as a single EOS token.
        """
        scorer = documents.sparkSession.sparkContext.broadcast(self.scorer)
        texts = repartition_if_small(
            documents.select(col("doc_id").cast("long"), "text")
        )
        scored = map_texts(
            texts, lambda batch: scorer.value.parts(batch), _TextScorer.PARTS
        )
        partial_scores = materialize_as_parquet(
            scored.withColumn("row", monotonically_increasing_id())
        )
        uncached_words = partial_scores.select(
            "row",
            inline(arrays_zip("other_places", "other_words")).alias("place", "word"),
        )
        # Frequent training words are cached, so only a new word can skew this join, and AQE splits skewed partitions.
        matches = (
            uncached_words.join(self.vocabulary, "word")
            .groupBy("row")
            .agg(
                count("*").alias("n_others"),
                F.sum(log10(1 + col("n") / self.added_count)).alias("other_lift"),
                collect_list(struct("place", "word_class")).alias("found"),
            )
        )
        joined = partial_scores.join(matches, "row", "left").drop(
            "row", "other_places", "other_words"
        )
        filled = joined.fillna({"n_others": 0, "other_lift": 0.0})
        return self._scores(
            map_batches(
                filled,
                lambda batches: map(scorer.value.walked, batches),
                _TextScorer.WALKED,
            )
        )

    def _scores(self, partial_scores: DataFrame) -> DataFrame:
        pseudocount = self.added_count
        n_tokens = col("n_words") + 1
        log_counts = (
            col("lift") + col("other_lift") + col("n_words") * math.log10(pseudocount)
        )
        log_total = math.log10(
            self.n_tokens + pseudocount * (self.n_distinct_tokens + 1)
        )
        score = log_counts + col("steps")
        return partial_scores.select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (col("n_held") + col("n_others") + min(self.n_texts, 1)).alias("n_known"),
            lit(self.n_tokens).cast("long").alias("train_tokens"),
            (
                log_counts
                + math.log10(self.n_texts + pseudocount)
                - n_tokens * log_total
            ).alias("base_score"),
            score.alias("score"),
            F.pow(10, -score / n_tokens).alias("perplexity"),
        )


def fit_class_model(
    documents: DataFrame, settings: ClassModelSettings = ClassModelSettings()
) -> ClassModel:
    """Fit the model on the ASCII-lowercased `text` column. Empty input gives uniform class probabilities."""
    texts = repartition_if_small(documents.select("text"))
    total_count = F.sum("n").alias("n")
    counts = materialize_as_parquet(
        map_batches(texts, _count_words, "word string, n long")
        .groupBy("word")
        .agg(total_count)
    )
    # Safe to collect: distinct counts sum to at most the corpus size, so there are fewer than sqrt(2 * corpus size).
    histogram = sorted(counts.groupBy("n").count().collect(), reverse=True)
    is_cached = _is_top_word(histogram, settings.held_words)
    corpus_size = sum(n * n_words for n, n_words in histogram)

    cached_words = _collect_by_frequency(counts.filter(is_cached))[
        "word"
    ].combine_chunks()
    encoder = documents.sparkSession.sparkContext.broadcast(
        _WordKeyEncoder(cached_words)
    )
    clustering = fit_exchange_clustering(
        texts,
        lambda batches: encoder.value.sequences(batches),
        corpus_size,
        settings.classes,
        settings.sweeps,
    )
    keyed_counts = map_batches(
        counts,
        lambda batches: encoder.value.added(batches),
        "word string, n long, key long",
    )
    vocabulary = materialize_as_parquet(
        keyed_counts.join(clustering.classes, "key").drop("key")
    )

    member_counts = _count_members_by_suffix(vocabulary, settings)
    log_transitions = _log_transition_scores(
        clustering.transitions, member_counts.sum(axis=0), settings.added_count
    )
    cached = _collect_by_frequency(vocabulary.filter(is_cached))
    cached_lifts = np.log10(1 + cached["n"].to_numpy() / settings.added_count)
    n_texts = int(clustering.transitions[-1].sum())
    return ClassModel(
        vocabulary,
        n_texts,
        n_tokens=n_texts + corpus_size,
        n_distinct_tokens=min(n_texts, 1) + sum(n_words for _, n_words in histogram),
        added_count=settings.added_count,
        scorer=_TextScorer(
            log_transitions,
            _assign_suffix_classes(member_counts),
            cached_words,
            cached["word_class"].to_numpy(),
            cached_lifts,
        ),
    )


def _count_members_by_suffix(
    vocabulary: DataFrame, settings: ClassModelSettings
) -> np.ndarray:
    """Count vocabulary words by suffix bucket and class."""
    bucket_expr = crc32(right("word", lit(SUFFIX_CHARS))) % settings.ending_groups
    member_counts = np.zeros((settings.ending_groups, settings.classes + 1), np.int64)
    for suffix_bucket, word_class, n_words in (
        vocabulary.groupBy(bucket_expr, "word_class").count().collect()
    ):
        member_counts[suffix_bucket, word_class] = n_words
    return member_counts


def _assign_suffix_classes(member_counts: np.ndarray) -> np.ndarray:
    """Assign each suffix bucket its most common class, breaking ties by overall class size."""
    tie_breakers = member_counts.sum(axis=0) / (member_counts.sum() + 1)
    return np.argmax(member_counts + tie_breakers, axis=1).astype(
        np.min_scalar_type(member_counts.shape[1])
    )


def _log_transition_scores(
    transitions: np.ndarray, n_members: np.ndarray, pseudocount: float
) -> np.ndarray:
    """Compute log transition scores smoothed toward the class priors.

    Every class except EOS reserves one pseudocount for OOV words.
    """
    n_classes = len(transitions)
    totals = transitions.sum(axis=1)
    priors = (totals + pseudocount) / (totals.sum() + pseudocount * n_classes)
    transition_probs = (transitions + n_classes * priors) / (
        totals[:, None] + n_classes
    )
    smoothed_totals = np.append((totals + pseudocount * (n_members + 1))[:-1], 1.0)
    return np.log10(transition_probs / smoothed_totals)


def _lookup_word_indices(words: pa.Array, cached_words: pa.Array) -> np.ndarray:
    return pc.index_in(words, cached_words).fill_null(-1).to_numpy()


def _count_words(batches: Batches) -> Batches:
    def merge_counts(partial_counts: list[pa.Table]) -> Batches:
        totals = (
            pa.concat_tables(partial_counts)
            .group_by("word", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return (
            totals.select(["word", "n_sum"])
            .rename_columns(["word", "n"])
            .to_batches(ROWS_PER_BATCH)
        )

    pending: list[pa.Table] = []
    for batch in slice_text_batches(batches):
        words = Words.of(batch["text"])
        pending.append(
            pa.table({"word": words.distinct, "n": np.bincount(words.codes)})
        )
        if sum(map(len, pending)) >= MAX_PENDING_COUNTS:
            yield from merge_counts(pending)
            pending = []
    if pending:
        yield from merge_counts(pending)


def _is_top_word(histogram: list[tuple[int, int]], limit: int) -> Column:
    """Build a predicate matching at most `limit` of the most frequent words, given a histogram of word counts."""
    cumulative_words = np.cumsum([n_words for _, n_words in histogram])
    count_cutoff = next(
        (
            n
            for (n, _), total in zip(histogram, cumulative_words, strict=True)
            if total > limit
        ),
        0,
    )
    return (col("n") > count_cutoff) & (octet_length("word") <= MAX_CACHED_WORD_LENGTH)


def _collect_by_frequency(words: DataFrame) -> pa.Table:
    return words.toArrow().sort_by([("n", "descending"), ("word", "ascending")])
