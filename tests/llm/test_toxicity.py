"""Tests for toxic span tagging. All insults are synthetic."""

import os
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import avg

from metercast.llm.crf import forward_backward
from metercast.llm.queries import read_table, toxicity_scores
from metercast.llm.toxicity import (
    SPANS_SCHEMA,
    TaggerSettings,
    fit_tagger,
    join_labels,
    infer_spans_from_labels,
)
from tests.comparison import frame, values
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["grubwit", "snarlgob", "utter dunderhead"]
# Code point, byte and UTF-16 offsets all differ after this prefix.
UNICODE_PREFIX = "é\U0001f600"


def make_toxic_sample(seed: int) -> tuple[str, int, list[tuple[int, int]]]:
    text = f"{UNICODE_PREFIX} {generate_text(15, seed)}"
    spans = []
    for i, insult in enumerate(random.Random(seed).sample(INSULTS, 2), 1):
        spans.append((len(text) + 1, len(text) + 1 + len(insult)))
        text += f" {insult} {generate_text(15, seed + 1000 * i)}"
    return text, 1, spans


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (
            make_toxic_sample(seed)
            if seed % 4 == 0
            else (f"{UNICODE_PREFIX} {generate_text(48, seed)}", 0, None)
        )
        for seed in range(300)
    ]
    return frame(
        spark,
        f"text string, toxic int, spans {SPANS_SCHEMA}",
        [*rows, (None, 0, []), ("grubwit", None, [])],
    )


def test_marginals_match_brute_force_enumeration():
    lengths = np.array([1, 0, 6, 3])
    transition_weight = 1.3
    scores = np.random.default_rng(0).normal(0, 3, lengths.sum())
    marginals = forward_backward(scores, transition_weight, lengths)
    for start, length in ((0, 1), (1, 6), (7, 3)):
        doc_slice = slice(start, start + length)
        tag_sequences = np.array(list(product((0, 1), repeat=length)))
        pairs = tag_sequences[:, 1:] * tag_sequences[:, :-1]
        weights = np.exp(
            tag_sequences @ scores[doc_slice] + transition_weight * pairs.sum(axis=1)
        )
        assert marginals.tagged[doc_slice] == pytest.approx(
            weights @ tag_sequences / weights.sum()
        )
        assert marginals.tagged_with_previous[doc_slice] == pytest.approx(
            [0, *(weights @ pairs / weights.sum())]
        )
        assert marginals.log_steps[doc_slice].sum() == pytest.approx(
            np.log(weights.sum())
        )


def test_marginals_stay_finite_on_a_long_text_with_extreme_scores():
    scores = np.random.default_rng(0).choice([-900.0, 900.0], 200_000)
    assert (
        forward_backward(scores, 9.0, np.array([len(scores)])).tagged.round()
        == (scores > 0)
    ).all()


def test_tagger_trained_on_capped_sample_predicts_spans_in_unseen_texts(
    spark, examples
):
    tagger = fit_tagger(
        examples, TaggerSettings(max_documents=60, max_characters=20_000)
    )
    unseen = [make_toxic_sample(seed) for seed in range(500, 510)]
    texts = [*(text for text, *_ in unseen), *EDGE_CASE_TEXTS]
    rows = (
        tagger.tag(with_conflicting_columns(documents(spark, texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.spans)) for row in rows] == [
        spans for *_, spans in unseen
    ] + [[]] * len(EDGE_CASE_TEXTS)
    assert [row.score >= 0.5 for row in rows] == [True] * len(unseen) + [False] * len(
        EDGE_CASE_TEXTS
    )
    blank_docs_df = frame(spark, DOCUMENTS_SCHEMA, [(None, None), (1, ""), (1, "")])
    assert values(tagger.tag(blank_docs_df), "doc_id", "score") == [
        (None, 0.0),
        (1, 0.0),
        (1, 0.0),
    ]
    assert tagger.tag(documents(spark, [])).isEmpty()


def test_infers_spans_from_document_labels(examples):
    inferred_df = infer_spans_from_labels(examples.drop("spans")).filter("toxic = 1")
    assert (
        inferred_df.join(examples, ["text", "spans"]).count()
        >= 0.9 * examples.filter("toxic = 1").count()
    )


def test_span_inference_keeps_lowest_ranked_term_in_large_lexicon(strained_spark):
    long_text = " ".join(f"grub{i}" for i in range(10_001))
    rows = [
        *[(long_text, 1)] * 4,
        *[("you snarlgob", 1)] * 3,
        ("you", 1),
        (None, 1),
        *[("you", 0)] * 60,
    ]
    inferred = infer_spans_from_labels(
        frame(strained_spark, "text string, toxic int", rows)
    ).collect()
    expected_spans = {long_text: [(0, len(long_text))], "you snarlgob": [(4, 12)]}
    assert len(inferred) == len(rows)
    assert [list(map(tuple, row.spans)) for row in inferred] == [
        expected_spans.get(row.text, []) for row in inferred
    ]


def test_join_labels_deduplicates_examples_and_drops_unlabelled_texts(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ["a", "a", "a", None, "b", "c"])
    )
    labels_df = frame(
        spark,
        "doc_id long, toxic int",
        [(0, 1), (1, 1), (2, 0), (3, 0), (4, None), (9, 1), (None, 1)],
    )
    assert values(join_labels(docs_df, labels_df)) == [(None, 0), ("a", 0), ("a", 1)]


def test_tagger_trained_on_empty_input_predicts_non_toxic(spark, examples):
    assert (
        fit_tagger(infer_spans_from_labels(examples.limit(0)))
        .tag(documents(spark, ["grubwit"]))
        .first()
        .score
        < 0.01
    )


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark):
    larger_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    held_out_df = toxicity_scores(spark, larger_dir).filter("held_out")
    labelled_df = held_out_df.join(read_table(spark, larger_dir, "labels"), "doc_id")
    positive_rates = dict(labelled_df.groupBy("toxic").agg(avg("predicted")).collect())
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.02
