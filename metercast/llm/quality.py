"""Quality filtering: a document's character and word distributions should match a language in the corpus.

Each text yields two histograms, one over character classes and one over common words. They are compared with the
language references by Jensen-Shannon distance. The nearest language is used, so an incorrect language label is
harmless. Only built-in Spark expressions are used; texts are scanned twice and never shuffled.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    map_from_entries,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from metercast.llm.expressions import (
    WORD_PATTERN,
    array_sum,
    let,
    null_to_empty,
    extract_words,
)
from metercast.llm.sparse_joins import sparse_anti_join
from metercast.operators.frames import with_columns_no_pushdown, repartition_if_small
from metercast.sources.scratch import materialize_as_parquet

# Character histogram bins that follow the a-z and space bins. A final bin counts all other characters.
CHARACTER_CLASSES = {
    "capitals": r"\p{Lu}",
    "other_letters": r"\p{Ll}\p{Lt}\p{Lm}\p{Lo}\p{M}",
    "digits": r"\p{N}",
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#*$%&|<>",
    "line_breaks": r"\x09-\x0D",
}
CHARACTER_BINS = ("small_letters", "spaces", *CHARACTER_CLASSES, "others")
N_CHARACTER_BINS = len(CHARACTER_BINS)
BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW_WORDS = 5
UNDETERMINED_LANGUAGE = "und"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `evaluate_quality`.

    The base rules reject texts with fewer than `min_words` words or more than `max_repeat_percent` of their words
    in repeated n-grams. Histogram checks apply only once a text reaches `min_histogram_chars` or
    `min_histogram_words`, and their thresholds allow for the sampling noise expected at the text's length. Each
    language label gets its own reference over its top `common_words` words; null labels are treated as `und`.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_character_distance: float = 0.22
    max_word_distance: float = 0.30
    min_histogram_chars: int = 200
    min_histogram_words: int = 50
    common_words: int = 20


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions for a language. The last entry of `word_shares` covers out-of-vocabulary words."""

    language: str
    character_shares: Sequence[float]
    common_words: Sequence[str]
    word_shares: Sequence[float]


def evaluate_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    references: Sequence[LanguageReference] | None = None,
) -> DataFrame:
    """Return quality metrics, distances and a `kept` flag for each row of `documents` (`doc_id`, `text`, `lang`).

    If `references` is omitted, they are fitted on all documents. A null text has no words and fails the base
    rules. Null and duplicate IDs pass through. Ties between languages are broken by name. If there are no
    references, the distances are null and only the base rules apply.
    """
    if references is None:
        references, profiles = _fit_references_and_profiles(documents, rules)
    else:
        vocabulary = {
            reference.language: reference.common_words for reference in references
        }
        profiles = materialize_as_parquet(
            _build_profiles(
                documents.select("doc_id", "text", "lang"), vocabulary, rules
            )
        )
    return _apply_quality_rules(profiles, references, rules).select(
        "doc_id",
        *BASE_METRICS,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
        "language",
        "text_hash",
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, preserving all columns."""
    rejected = materialize_as_parquet(
        evaluate_quality(documents, rules)
        .filter(~col("kept"))
        .select("doc_id", "text_hash")
        .distinct()
    )
    return sparse_anti_join(
        documents,
        [documents["doc_id"], xxhash64(null_to_empty(documents["text"]))],
        rejected,
    )


def fit_language_references(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> list[LanguageReference]:
    """Fit language references on a trusted corpus, for use in evaluating other corpora."""
    return _fit_references_and_profiles(documents, rules)[0]


def jensen_shannon_distance(counts: Column, reference_probs: Column) -> Column:
    """Return the distance between a histogram and a distribution over the same bins: 0 if equal, 1 if disjoint."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    def compute_distance(observed: Column, total: Column) -> Column:
        observed_probs = transform(observed, lambda count: count / total)
        terms = zip_with(
            observed_probs, reference_probs, lambda p, q: kl_term(p, q) + kl_term(q, p)
        )
        return when(total > 0, sqrt(greatest(array_sum(terms, "double") / 2, lit(0.0))))

    return let(
        counts,
        lambda observed: let(
            array_sum(observed), lambda total: compute_distance(observed, total)
        ),
    )


def _fit_references_and_profiles(
    documents: DataFrame, rules: QualityRules
) -> tuple[list[LanguageReference], DataFrame]:
    """Fit references on documents that pass the base rules, then refit without the outliers from the first pass."""
    texts = documents.select(
        "doc_id", "text", coalesce("lang", lit(UNDETERMINED_LANGUAGE)).alias("lang")
    )
    vocabulary = _common_words(texts, rules.common_words)
    profiles = materialize_as_parquet(_build_profiles(texts, vocabulary, rules))
    initial_refs = _aggregate_references(
        profiles.filter(~col("base_failed")), vocabulary
    )
    return (
        _aggregate_references(
            _apply_quality_rules(profiles, initial_refs, rules).filter("kept"),
            vocabulary,
        )
        or initial_refs,
        profiles,
    )


def _common_words(texts: DataFrame, top_k: int) -> dict[str, list[str]]:
    """Return the `top_k` most frequent words per language, by exact count. Each gets its own histogram bin.

    All other words fall into the last bin. Spark applies the top-k limit per task before the window shuffle.
    """
    word = explode(extract_words("text")).alias("word")
    counts = (
        repartition_if_small(texts).select("lang", word).groupBy("lang", "word").count()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    vocabulary: dict[str, list[str]] = {}
    top_words = counts.select("lang", rank.alias("place"), "word").filter(
        col("place") <= top_k
    )
    for language, _, word in sorted(top_words.collect()):
        vocabulary.setdefault(language, []).append(word)
    return vocabulary


def _build_profiles(
    texts: DataFrame, vocabulary: Mapping[str, Sequence[str]], rules: QualityRules
) -> DataFrame:
    """Compute the per-document metrics and histograms used by the quality rules."""
    text = col("text")
    words = col("words")
    char_counts = col("character_counts")
    bin_counts = {
        name: char_counts[i].cast("long") for i, name in enumerate(CHARACTER_BINS)
    }
    common_words = sorted(
        {word for language_words in vocabulary.values() for word in language_words}
    )
    filled = repartition_if_small(texts).withColumn("text", null_to_empty("text"))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = with_columns_no_pushdown(
        filled, words=extract_words(text), unusual=regexp_replace(text, "[a-z ]+", "")
    )
    feature_columns = {
        "character_counts": _character_histogram(text, col("unusual")),
        "digests": _window_hashes(words),
    }
    profiles = tokenized.withColumns(feature_columns).select(
        "doc_id",
        "lang",
        xxhash64(text).alias("text_hash"),
        size(words).cast("long").alias("n_words"),
        (
            array_sum(char_counts) - bin_counts["spaces"] - bin_counts["line_breaks"]
        ).alias("word_chars"),
        bin_counts["symbols"].alias("n_symbols"),
        let(lines, lambda arr: size(arr) - size(array_distinct(arr)))
        .cast("long")
        .alias("n_dup_lines"),
        _count_repeated_words(words, col("digests")).alias("n_repeat_words"),
        char_counts,
        let(
            F.filter(words, lambda word: word.isin(common_words)), _frequency_map
        ).alias("word_counts"),
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    return profiles.withColumn(
        "base_failed", (n_words < rules.min_words) | is_repetitive
    )


def _count_matching_chars(text: Column, char_class: str) -> Column:
    return length(regexp_replace(text, f"[^{char_class}]+", ""))


def _character_histogram(text: Column, residual_text: Column) -> Column:
    """Count characters per bin. `residual_text` is `text` without a-z and spaces: usually short and cheap to rescan."""
    space_count = octet_length(text) - octet_length(replace(text, lit(" ")))
    base_counts = let(
        space_count,
        lambda n_spaces: array(
            octet_length(text) - octet_length(residual_text) - n_spaces, n_spaces
        ),
    )
    class_counts = array(
        *(
            _count_matching_chars(residual_text, char_class)
            for char_class in CHARACTER_CLASSES.values()
        )
    )
    return concat(base_counts, _with_remainder(class_counts, length(residual_text)))


def _with_remainder(counts: Column, total: Column) -> Column:
    return let(
        counts, lambda arr: concat(arr, array((total - array_sum(arr)).cast("int")))
    )


def _frequency_map(items: Column) -> Column:
    def build_entry(item: Column) -> Column:
        return struct(item, size(items) - size(array_remove(items, item)))

    return map_from_entries(transform(array_distinct(items), build_entry))


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window of words (n-gram). Equal n-grams have equal hashes; collisions are rare but possible."""
    hashes = transform(words, lambda word: xxhash64(word))
    for offset in (1, 2):
        hashes = _combine_hashes(hashes, offset)
    return F.slice(hashes, 1, greatest(size(words) - WINDOW_WORDS + 1, lit(0)))


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    Most texts have no duplicate hashes and short-circuit to 0. For the rest, sorting the hashes identifies the few
    candidate n-grams, and only those are compared by content.
    """

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start + 1, WINDOW_WORDS)).alias("text"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return array_sum(transform(gaps, lambda gap: least(gap, lit(WINDOW_WORDS))))

    keys = transform(
        hashes, lambda ngram_hash, start: shiftleft(ngram_hash, 32).bitwiseOR(start)
    )
    candidates = _filter_duplicates_by_key(keys, lambda key: shiftright(key, 32))
    ngrams = transform(
        candidates, lambda key: build_ngram(key.bitwiseAND(2**31 - 1).cast("int"))
    )
    starts = sort_array(
        _filter_duplicates_by_key(ngrams, lambda ngram: ngram["text"])["start"]
    )
    return when(
        size(array_distinct(hashes)) < size(hashes), let(starts, count_covered_words)
    ).otherwise(0)


def _combine_hashes(hashes: Column, offset: int) -> Column:
    """Combine each hash with the one `offset` positions ahead."""

    def combine_with_shifted(arr: Column) -> Column:
        shifted = F.slice(arr, offset + 1, size(arr))
        return zip_with(
            arr,
            shifted,
            lambda left, right: left.bitwiseXOR(shiftright(right, 7 * offset)),
        )

    return let(hashes, combine_with_shifted)


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def filter_sorted(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(get(sorted_items, i - 1))) | (
                key(item) == key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), filter_sorted)


def _aggregate_references(
    profiles: DataFrame, vocabulary: Mapping[str, Sequence[str]]
) -> list[LanguageReference]:
    char_sums = array(
        *(F.sum(col("character_counts")[i]) for i in range(N_CHARACTER_BINS))
    )
    max_vocab_size = max(map(len, vocabulary.values()), default=0)
    language_words = try_element_at(
        _typed_literal(vocabulary, "map<string, array<string>>"), col("lang")
    )
    word_sums = array(
        *(F.sum(_lookup_word_count(get("own_words", i))) for i in range(max_vocab_size))
    )
    language_totals = (
        with_columns_no_pushdown(profiles, own_words=language_words)
        .groupBy("lang")
        .agg(char_sums, word_sums, F.sum("n_words"))
    )
    references = []
    for language, char_counts, word_counts, n_words in sorted(
        language_totals.collect()
    ):
        common_words = vocabulary.get(language, [])
        counts = [*word_counts[: len(common_words)], n_words - sum(word_counts)]
        references.append(
            LanguageReference(
                language,
                _normalize_counts(char_counts),
                common_words,
                _normalize_counts(counts),
            )
        )
    return references


def _apply_quality_rules(
    profiles: DataFrame, references: Sequence[LanguageReference], rules: QualityRules
) -> DataFrame:
    def compute_word_distance(reference: Column) -> Column:
        counts = _with_remainder(
            transform(reference["common_words"], _lookup_word_count), col("n_words")
        )
        distance = jensen_shannon_distance(counts, reference["word_shares"])
        return struct(distance.alias("distance"), reference.alias("reference"))

    with_nearest = with_columns_no_pushdown(
        profiles,
        nearest=array_min(
            transform(_references_literal(references), compute_word_distance)
        ),
    )
    char_counts = col("character_counts")
    with_distances = with_columns_no_pushdown(
        with_nearest,
        character_distance=jensen_shannon_distance(
            char_counts, col("nearest.reference.character_shares")
        ),
        word_distance=col("nearest.distance"),
        language=when(col("n_words") > 0, col("nearest.reference.language")),
    ).withColumn(
        "character_distance",
        when(col("nearest").isNotNull(), col("character_distance")),
    )
    is_char_outlier = _exceeds_threshold(
        col("character_distance"), rules.max_character_distance, N_CHARACTER_BINS
    )
    is_word_outlier = _exceeds_threshold(
        col("word_distance"), rules.max_word_distance, rules.common_words + 1
    )
    fails_char_check = (
        array_sum(char_counts) >= rules.min_histogram_chars
    ) & is_char_outlier
    fails_word_check = (col("n_words") >= rules.min_histogram_words) & is_word_outlier
    return with_distances.withColumn(
        "kept", ~(col("base_failed") | fails_char_check | fails_word_check)
    )


def _exceeds_threshold(distance: Column, threshold: float, n_bins: int) -> Column:
    """Check whether `distance` exceeds `threshold` after allowing for sampling noise.

    A sample of size n from the reference itself diverges from it by about (n_bins - 1) / (8 n ln 2) bits.
    Both histograms use the word count as n, because characters within a word are not independent.
    """
    sampling_bias = try_divide(lit((n_bins - 1) / (8 * math.log(2))), col("n_words"))
    return coalesce(distance * distance > threshold**2 + sampling_bias, lit(False))


def _lookup_word_count(word: Column) -> Column:
    return coalesce(try_element_at("word_counts", word), lit(0))


def _normalize_counts(counts: Sequence[int]) -> list[float]:
    total = sum(counts) or 1
    return [count / total for count in counts]


def _typed_literal(value: object, schema: str) -> Column:
    """Build a literal of any size as a single expression, whereas `lit` creates one per element."""
    return from_json(lit(json.dumps(value)), schema)


def _references_literal(references: Sequence[LanguageReference]) -> Column:
    share_fields = "character_shares: array<double>, word_shares: array<double>"
    schema = (
        f"array<struct<language: string, common_words: array<string>, {share_fields}>>"
    )
    return _typed_literal([asdict(reference) for reference in references], schema)
