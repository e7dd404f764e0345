import math
import random
import string
from itertools import product

import pytest
from pyspark.sql.functions import avg, col, lit

from metercast.llm.quality import (
    drop_low_quality,
    jensen_shannon_distance,
    evaluate_quality,
    fit_language_references,
)
from metercast.llm.queries import quality_verdicts, read_table
from metercast.llm.queries_sql import BASE_QUALITY_MEASURES
from tests.comparison import assert_same_rows, frame, values
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    run_sql,
    with_conflicting_columns,
)


def test_base_metrics_match_sql_reference_and_verdicts_match_labels(
    spark, corpus_dir, data_dir
):
    verdicts_df = quality_verdicts(spark, corpus_dir)
    expected = run_sql(BASE_QUALITY_MEASURES, corpus_dir)
    assert_same_rows(verdicts_df.select(*expected.column_names), expected)
    assert verdicts_df.filter("base_failed AND kept").isEmpty()
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.98 and pass_rates[0] <= 0.2


def test_jensen_shannon_distance_matches_known_values(spark):
    cases = [
        ([3, 1], [0.75, 0.25]),
        ([5, 0], [0.0, 1.0]),
        ([2, 0], [0.5, 0.5]),
        ([0, 0], [0.5, 0.5]),
    ]
    distances_df = spark.range(1).select(
        *(jensen_shannon_distance(lit(counts), lit(probs)) for counts, probs in cases)
    )
    assert tuple(distances_df.first()) == pytest.approx(
        (0.0, 1.0, math.sqrt(1.5 - 0.75 * math.log2(3)), None)
    )


def test_rejects_divergent_texts_and_keeps_short_or_mislabelled_texts(spark):
    corpus = [
        (seed, generate_text(300, seed, language), language)
        for seed in range(20)
        for language in ("en", "de")
    ]
    references = fit_language_references(frame(spark, DOCUMENTS_SCHEMA, corpus))
    assert [sum(reference.word_shares) for reference in references] == pytest.approx(
        [1, 1]
    )
    clean = generate_text(400, seed=99)
    # Synthetic low-quality texts: all caps, symbol noise and a keyword list.
    low_quality = [
        clean.upper(),
        clean.replace(" ", " ### "),
        " ".join(word for word in clean.split() if len(word) > 5),
    ]
    texts = [
        clean,
        generate_text(400, 98, "de"),
        " ".join(map(str, range(12))),
        *low_quality,
    ]
    verdicts = values(
        evaluate_quality(documents(spark, texts), references=references),
        "doc_id",
        "kept",
        "language",
    )
    assert [kept for _, kept, _ in verdicts] == [True, True, True, False, False, False]
    assert [language for *_, language in verdicts[:2]] == ["en", "de"]


def test_detects_many_languages_including_mislabelled_text(spark):
    # Synthetic languages, each with its own 20-word vocabulary.
    languages = ["".join(letters) for letters in product("abcdef", "abcdefghij")]
    rng = random.Random(0)
    true_languages = [*languages * 3, languages[-1]]
    labels = [*languages * 3, languages[0]]
    texts = [
        " ".join(language + rng.choice(string.ascii_lowercase[:20]) for _ in range(200))
        for language in true_languages
    ]
    texts[-1] = " ".join(texts[-1].split()[:60])
    verdicts_df = evaluate_quality(
        frame(
            spark,
            DOCUMENTS_SCHEMA,
            list(zip(range(len(texts)), texts, labels, strict=True)),
        )
    )
    assert values(verdicts_df, "doc_id", "kept", "language") == [
        (i, True, language) for i, language in enumerate(true_languages)
    ]


def test_repetition_threshold_is_inclusive_and_base_rules_apply_without_references(
    spark,
):
    texts = [
        f"a b c d e {' '.join(map(str, range(n_unique)))} a b c d e"
        for n_unique in (40, 39)
    ]
    verdicts_df = evaluate_quality(documents(spark, texts), references=[])
    assert values(
        verdicts_df,
        "doc_id",
        "n_repeat_words",
        "kept",
        "word_distance",
        "character_distance",
    ) == [(0, 10, True, None, None), (1, 10, False, None, None)]


def test_filters_rows_by_text_regardless_of_null_or_duplicate_ids(strained_spark):
    clean = generate_text(100, seed=5)
    rows = [(None, clean), (None, "short"), (1, clean), (1, clean), (1, None)]
    input_df = with_conflicting_columns(frame(strained_spark, DOCUMENTS_SCHEMA, rows))
    filtered_df = drop_low_quality(input_df)
    assert filtered_df.columns == input_df.columns
    assert values(filtered_df, "doc_id", "text") == [
        (None, clean),
        (1, clean),
        (1, clean),
    ]


def test_references_include_long_words_and_out_of_vocabulary_bucket(spark):
    # Synthetic language of 30 long words, where the n-th word occurs n times.
    words = [f"longword{i}" for i in range(1, 31) for _ in range(i)]
    random.Random(0).shuffle(words)
    corpus_df = frame(
        spark,
        DOCUMENTS_SCHEMA,
        [(0, generate_text(300, seed=1), "en"), (1, " ".join(words), "xx")],
    )
    references = fit_language_references(corpus_df)
    assert references[1].common_words == [f"longword{i}" for i in range(30, 10, -1)]
    assert references[1].word_shares == pytest.approx(
        [count / 465 for count in (*range(30, 10, -1), 55)]
    )
    verdicts_df = evaluate_quality(
        documents(spark, [generate_text(400, seed=2)]), references=references
    )
    assert values(verdicts_df, "kept", "language") == [(True, "en")]
