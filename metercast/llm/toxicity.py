"""Toxic span detection and document scoring with a word-level linear-chain conditional random field (CRF).

The tagger is trained on texts with labelled spans. When only document-level labels are available,
`infer_spans_from_labels` first derives spans from words that are overrepresented in toxic documents.
"""

import re
import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    when,
    xxhash64,
)

from metercast.llm.batches import (
    Words,
    hash_strings,
    map_texts,
    counts_to_offsets,
    splitmix64,
    slice_text_batches,
)
from metercast.llm.crf import (
    continuation_mask,
    fit_linear_chain_crf,
    forward_backward,
    minimise_lbfgs,
)
from metercast.llm.expressions import WORD_PATTERN, null_to_empty
from metercast.llm.sparse_joins import filter_possible_matches
from metercast.operators.frames import repartition_if_small
from metercast.sources.scratch import materialize_as_parquet

SPANS_SCHEMA = "array<struct<start: int, end: int>>"
SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
PUNCTUATION = string.punctuation + "«»‘’“”„…¡¿"
N_HASHED_FEATURES = 2**21
# L2 penalty per feature template: the word, its 5-character prefix, its 4-character suffix and the adjacent words.
L2_PENALTIES = {"word": 0.02, "stem": 0.05, "ending": 1.0, "previous": 1.0, "next": 1.0}
STEM_CHARS, ENDING_CHARS = 5, 4
# A cue word that occurs in fewer toxic texts than this may be spurious.
ESTABLISHED_SUPPORT = 10


@dataclass(frozen=True)
class TaggerSettings:
    """CRF training settings. Each label's sample is capped at `max_documents` texts and `max_characters` in total."""

    max_documents: int = 2000
    max_characters: int = 2_500_000
    iterations: int = 50


@dataclass(frozen=True)
class ToxicityTagger:
    """A fitted CRF. `weights` is indexed by feature hash; `calibration` maps aggregated marginals to a document score."""

    weights: np.ndarray
    bias: float
    bond: float
    calibration: np.ndarray

    def tag(self, documents: DataFrame) -> DataFrame:
        """Tag every row of `documents` (`doc_id`, `text`) based on its text alone, keeping null and duplicate ids.

        `score` is the probability that the document is toxic, and `toxic_words` is the expected toxic word count.
        `spans` are runs of words with a toxic probability above 0.5, as zero-based, end-exclusive code point offsets.
        Null texts and texts without words score 0.
        """
        broadcast_tagger = documents.sparkSession.sparkContext.broadcast(self)
        texts = repartition_if_small(
            documents.select(col("doc_id").cast("long"), "text")
        )
        schema = f"doc_id long, score double, toxic_words double, spans {SPANS_SCHEMA}"
        return map_texts(
            texts, lambda batch: broadcast_tagger.value.tag_batch(batch), schema
        )

    def tag_batch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(batch["text"])
        marginals = self.marginals(words)
        score = _sigmoid(_calibration_features(words, marginals) @ self.calibration) * (
            words.counts > 0
        )
        columns = [
            batch["doc_id"],
            score,
            words.sum_by_text(marginals),
            _tags_to_spans(batch["text"], words, marginals > 0.5),
        ]
        return pa.record_batch(columns, ["doc_id", "score", "toxic_words", "spans"])

    def marginals(self, words: Words) -> np.ndarray:
        scores = self.bias + self.weights[_hash_features(words)].sum(
            axis=0, dtype=np.float64
        )
        return forward_backward(scores, self.bond, words.counts).tagged


def fit_tagger(
    examples: DataFrame, settings: TaggerSettings = TaggerSettings()
) -> ToxicityTagger:
    """Fit a tagger on `examples` with columns `text`, `toxic` (0 or 1; null labels are skipped) and toxic `spans`.

    A word is tagged if it overlaps a span. If there are no examples, the tagger scores every text near 0.
    """
    batches = list(slice_text_batches(_bounded_sample(examples, settings).to_batches()))
    if not batches:
        return ToxicityTagger(
            np.zeros(N_HASHED_FEATURES, np.float32),
            -20.0,
            0.0,
            np.array([-20.0, 0.0, 0.0, 0.0]),
        )
    word_batches = [Words.of(batch["text"]) for batch in batches]
    tags = np.concatenate([_spans_to_tags(batch) for batch in batches])
    features = np.hstack([_hash_features(words) for words in word_batches])

    penalties = np.zeros(N_HASHED_FEATURES)
    for template_buckets, penalty in reversed(
        list(zip(features, L2_PENALTIES.values(), strict=True))
    ):
        penalties[template_buckets] = penalty
    is_active = penalties > 0
    lengths = np.concatenate([words.counts for words in word_batches])
    weights = np.zeros(N_HASHED_FEATURES, np.float32)
    dense_indices = (np.cumsum(is_active) - 1)[features]
    weights[is_active], bias, transition_weight = fit_linear_chain_crf(
        dense_indices, tags, lengths, penalties[is_active], settings.iterations
    )

    tagger = ToxicityTagger(weights, bias, transition_weight, np.zeros(4))
    doc_features = np.vstack(
        [
            _calibration_features(words, tagger.marginals(words))
            for words in word_batches
        ]
    )
    is_toxic = np.concatenate([batch["toxic"].to_numpy() for batch in batches])
    sample_weights = np.concatenate(
        [batch["stands_for"].to_numpy() for batch in batches]
    )
    return replace(
        tagger,
        calibration=_fit_logistic_regression(
            doc_features, is_toxic, sample_weights / sample_weights.mean()
        ),
    )


def join_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Join documents to their labels and return deduplicated (`text`, `toxic`) rows, materialized for reuse.

    Deduplication uses text digests, so the text itself is shuffled only once, for the label join, and never sorted.
    """
    digests = documents.select(
        "doc_id", sha2(null_to_empty("text"), 256).alias("digest")
    )
    labelled = digests.join(labels.select("doc_id", "toxic").dropna(), "doc_id")
    deduplicated = materialize_as_parquet(
        labelled.groupBy("digest", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("digest")
    )
    texts = filter_possible_matches(
        documents.select("doc_id", "text"),
        [col("doc_id")],
        deduplicated.select("doc_id"),
    )
    return materialize_as_parquet(
        texts.join(deduplicated.hint("shuffle_hash"), "doc_id").select("text", "toxic")
    )


def infer_spans_from_labels(labelled: DataFrame, min_odds: float = 8.0) -> DataFrame:
    """Build `fit_tagger` examples from `text` and `toxic` by marking cue words in the toxic texts.

    A cue word occurs in toxic texts at least `min_odds` times as often as in clean ones, after smoothing by counting
    one of its toxic texts as clean. Counts cover all labelled texts, and the number of cues is not capped.
    A low-support cue is not marked in a text that also contains a cue with at least twice its support.
    """
    texts = labelled.filter(col("toxic").isNotNull()).select(
        "text", col("toxic").cast("int")
    )
    label_counts = dict(texts.groupBy("toxic").count().collect())
    partial_counts = map_texts(
        texts, _count_texts_by_word, "word long, toxic long, clean long"
    )
    doc_frequencies = partial_counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    odds = (
        (col("toxic") - 1)
        / (col("clean") + 1)
        * label_counts.get(0, 0)
        / label_counts.get(1, 1)
    )
    cues = materialize_as_parquet(
        doc_frequencies.filter(odds >= min_odds).select(
            "word", col("toxic").alias("support")
        )
    )
    toxic_texts = materialize_as_parquet(
        texts.filter(col("toxic") == 1).withColumn("row", monotonically_increasing_id())
    )
    words = map_texts(toxic_texts, _words_by_row, "row long, digest long")
    matches = filter_possible_matches(words, [col("digest")], cues.select("word")).join(
        cues, col("digest") == col("word")
    )
    cues_by_row = materialize_as_parquet(
        matches.groupBy("row").agg(
            collect_list(struct("word", "support")).alias("cues")
        )
    )
    annotated = map_texts(
        toxic_texts.join(cues_by_row, "row", "left"),
        _add_cue_spans,
        f"text string, toxic int, spans {SPANS_SCHEMA}",
    )
    return annotated.unionByName(
        texts.filter(col("toxic") != 1).withColumn("spans", array().cast(SPANS_SCHEMA))
    )


def _add_cue_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    cues = batch["cues"].flatten()
    cue_indices = (
        pc.index_in(
            hash_strings(_normalize_words(words.distinct)).view(np.int64),
            cues.field("word"),
        )
        .fill_null(-1)
        .to_numpy()
    )
    support = np.append(cues.field("support").to_numpy(), 0)[cue_indices][words.codes]
    is_dominant = 2 * support > np.repeat(words.max_by_text(support), words.counts)
    spans = _tags_to_spans(
        batch["text"], words, is_dominant | (support >= ESTABLISHED_SUPPORT)
    )
    return batch.select(["text", "toxic"]).append_column("spans", spans)


def _bounded_sample(examples: DataFrame, settings: TaggerSettings) -> pa.Table:
    """Sample texts per label in hash order, up to the configured limits. `stands_for` holds the sample weight."""
    text = null_to_empty("text")
    rows = examples.select(
        text.alias("text"), col("toxic").cast("int"), col("spans").cast(SPANS_SCHEMA)
    )
    hashed = rows.filter(length("text") <= settings.max_characters).withColumn(
        "draw", xxhash64("text")
    )
    sizes = materialize_as_parquet(
        hashed.groupBy("toxic", "draw").agg(
            F.max(length("text")).alias("size"), count("*").alias("n")
        )
    )
    in_sample = lit(False)
    for label in (0, 1):
        candidates = (
            sizes.filter(col("toxic") == label)
            .orderBy("draw")
            .take(settings.max_documents)
        )
        n_selected = np.searchsorted(
            np.cumsum([row["size"] for row in candidates]),
            settings.max_characters,
            "right",
        )
        if n_selected:
            in_sample |= (col("toxic") == label) & (
                col("draw") <= candidates[n_selected - 1]["draw"]
            )
    label_counts = dict(sizes.groupBy("toxic").sum("n").collect())
    label_count = when(col("toxic") == 1, label_counts.get(1, 0)).otherwise(
        label_counts.get(0, 0)
    )
    sample = (
        hashed.filter(in_sample)
        .groupBy("toxic", "draw")
        .agg(F.max(struct("text", "spans")).alias("row"))
    )
    sample_weight = label_count / count("*").over(Window.partitionBy("toxic"))
    table = sample.select(
        "draw", "toxic", "row.*", sample_weight.alias("stands_for")
    ).toArrow()
    return table.sort_by(
        [("draw", "ascending"), ("toxic", "ascending")]
    ).combine_chunks()


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), PUNCTUATION)


def _hash_features(words: Words) -> np.ndarray:
    """Return the hash buckets of each token's features, with one row per template in `L2_PENALTIES`."""

    def to_buckets(hashes: np.ndarray, template_index: int) -> np.ndarray:
        return (
            splitmix64(hashes, template_index) % np.uint64(N_HASHED_FEATURES)
        ).astype(np.int32)

    def hash_substrings(start: int, stop: int | None = None) -> np.ndarray:
        substrings = pc.utf8_slice_codeunits(
            normalized, start, stop
        ).dictionary_encode()
        return hash_strings(substrings.dictionary)[substrings.indices.to_numpy()]

    normalized = _normalize_words(words.distinct)
    word_hashes = hash_strings(normalized)
    template_hashes = (
        word_hashes,
        hash_substrings(0, STEM_CHARS),
        hash_substrings(-ENDING_CHARS),
        word_hashes,
        word_hashes,
    )
    current, prefix, suffix, as_previous, as_next = (
        to_buckets(hashes, i)[words.codes] for i, hashes in enumerate(template_hashes)
    )
    has_previous = continuation_mask(words.counts)
    # Buckets 0 and 1 are sentinels for the missing neighbour at the start and end of a text.
    previous = np.where(has_previous, np.roll(as_previous, 1), 0)
    following = np.roll(np.where(has_previous, as_next, 1), -1)
    return np.stack([current, prefix, suffix, previous, following])


def _calibration_features(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Build per-text features: intercept, log expected toxic word count, log scaled word count and maximum marginal."""
    log_expected = np.log1p(words.sum_by_text(marginals))
    max_marginal = words.max_by_text(marginals)
    return np.column_stack(
        [
            np.ones(len(max_marginal)),
            log_expected,
            np.log1p(words.counts / 250),
            max_marginal,
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    l2_penalty = 0.1

    def loss_and_gradient(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefs
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + l2_penalty * coefs @ coefs / 2
        )
        return (
            loss,
            features.T @ (sample_weights * (_sigmoid(logits) - labels))
            + l2_penalty * coefs,
        )

    return minimise_lbfgs(
        loss_and_gradient,
        np.zeros(features.shape[1]),
        sample_weights @ features**2 / 4 + l2_penalty,
        iterations=200,
    )


def _distinct_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique hashes of the normalized words, and the word and row indices of each distinct (word, text) pair."""
    words = Words.of(batch["text"])
    hashes, normalized_codes = np.unique(
        hash_strings(_normalize_words(words.distinct)), return_inverse=True
    )
    pair_keys = pc.unique(
        normalized_codes[words.codes] * batch.num_rows + words.owners()
    ).to_numpy()
    return hashes, *np.divmod(pair_keys, batch.num_rows)


def _words_by_row(batch: pa.RecordBatch) -> pa.RecordBatch:
    hashes, word_indices, row_indices = _distinct_words(batch)
    return pa.record_batch(
        {
            "row": batch["row"].take(row_indices),
            "digest": hashes.view(np.int64)[word_indices],
        }
    )


def _count_texts_by_word(batch: pa.RecordBatch) -> pa.RecordBatch:
    hashes, word_indices, row_indices = _distinct_words(batch)
    is_toxic = batch["toxic"].to_numpy()[row_indices] == 1
    toxic_counts, clean_counts = (
        np.bincount(word_indices[mask], minlength=len(hashes))
        for mask in (is_toxic, ~is_toxic)
    )
    return pa.record_batch(
        {"word": hashes.view(np.int64), "toxic": toxic_counts, "clean": clean_counts}
    )


def _word_offsets(text: str) -> np.ndarray:
    return np.array(
        [match.span() for match in re.finditer(WORD_PATTERN, text)], np.int64
    ).reshape(-1, 2)


def _spans_to_tags(batch: pa.RecordBatch) -> np.ndarray:
    tags = []
    for text, spans in zip(
        batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True
    ):
        in_span = np.zeros(len(text), bool)
        for span in filter(None, spans or []):
            in_span[span["start"] : span["end"]] = True
        prefix_sums = counts_to_offsets(in_span)[_word_offsets(text)]
        tags.append(prefix_sums[:, 1] > prefix_sums[:, 0])
    return np.concatenate(tags)


def _tags_to_spans(texts: pa.Array, words: Words, is_tagged: np.ndarray) -> pa.Array:
    """Merge consecutive tagged words into spans. Word offsets are computed only for texts with a tagged word."""
    text_offsets = counts_to_offsets(words.counts)
    spans = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(words.sum_by_text(is_tagged)):
        word_offsets = _word_offsets(texts[row].as_py())
        run_bounds = np.flatnonzero(
            np.diff(
                is_tagged[text_offsets[row] : text_offsets[row + 1]],
                prepend=False,
                append=False,
            )
        )
        spans[row] = [
            (word_offsets[start, 0], word_offsets[end - 1, 1])
            for start, end in run_bounds.reshape(-1, 2)
        ]
    return pa.array(spans, SPANS_TYPE)
