import math
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from metercast.llm import exchange
from metercast.llm.class_ngrams import ClassModelSettings, fit_class_model
from metercast.llm.expressions import WORD_PATTERN
from metercast.llm.queries import language_model_scores
from tests.comparison import frame, values
from tests.llm.corpora import DOCUMENTS_SCHEMA, documents, with_conflicting_columns

END = object()
GRAMMAR = (
    ["the", "a", "some"],
    ["cat", "dog", "bird", "fox"],
    ["runs", "sleeps", "eats"],
)


def tokens(text: str | None) -> list:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return [*re.findall(WORD_PATTERN, lowercased), END]


def test_base_scores_match_unigram_model_and_class_model_improves_held_out_scores(
    spark, corpus_dir
):
    tokens_by_doc = {
        row["doc_id"]: tokens(row["text"])
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id, doc_tokens in tokens_by_doc.items()
        if doc_id not in held_out_ids
        for token in doc_tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    rows = language_model_scores(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(tokens_by_doc)
    for row in rows:
        doc_tokens = tokens_by_doc[row.doc_id]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((counts[token] + 0.5) / smoothed_total)
                for token in doc_tokens
            )
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_exchange_clustering_recovers_parts_of_speech_and_scores_match_formula(
    strained_spark,
):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choice(word_group) for _ in range(3) for word_group in GRAMMAR)
        for _ in range(60)
    ]
    settings = ClassModelSettings(classes=3, ending_groups=1, sweeps=3, held_words=4)
    model = fit_class_model(documents(strained_spark, texts), settings)
    assert sorted(
        sorted(set(model.classes_of(word_group))) for word_group in GRAMMAR
    ) == [[0], [1], [2]]

    words = [word for word_group in GRAMMAR for word in word_group]
    classes = dict(
        zip([*words, "unseen"], model.classes_of([*words, "unseen"]), strict=True)
    ) | {END: 3}
    token_counts = Counter(token for text in texts for token in tokens(text))
    transition_counts = Counter(
        (classes[a], classes[b])
        for text in texts
        for a, b in zip([END, *tokens(text)], tokens(text))
    )
    class_counts = Counter(classes[token] for token in token_counts.elements())

    def compute_probability(prev_token, token) -> float:
        prev_class = classes[prev_token]
        token_class = classes[token]
        transition_prob = (
            transition_counts[prev_class, token_class]
            + 4 * (class_counts[token_class] + 0.5) / (token_counts.total() + 2)
        ) / (class_counts[prev_class] + 4)
        n_members = sum(classes[word] == token_class for word in words)
        return transition_prob * (
            1
            if token is END
            else (token_counts[token] + 0.5)
            / (class_counts[token_class] + 0.5 * (n_members + 1))
        )

    test_docs = [
        (None, "The cat RUNS"),
        (7, "runs cat the"),
        (7, "a unseen"),
        (7, "a unseen"),
        (8, None),
    ]
    scores_df = model.score(
        with_conflicting_columns(frame(strained_spark, DOCUMENTS_SCHEMA, test_docs))
    )
    expected = [
        sum(
            map(
                math.log10, map(compute_probability, [END, *tokens(text)], tokens(text))
            )
        )
        for _, text in test_docs
    ]
    assert [score for (score,) in values(scores_df, "score")] == pytest.approx(
        sorted(expected)
    )
    assert expected[0] > expected[1] + 3


def test_gains_match_likelihood_differences():
    rng = np.random.default_rng(0)
    token_ids = np.append(rng.integers(0, 8, 400), 7)
    classes = np.array([0, 1, 2, 0, 1, 2, 0, 3])
    bigrams = np.zeros((8, 8))
    np.add.at(bigrams, (np.roll(token_ids, 1), token_ids), 1)

    def count_transitions(word: int, assigned_class: int) -> np.ndarray:
        membership = np.eye(4)[np.where(np.arange(8) == word, assigned_class, classes)]
        return membership.T @ bigrams @ membership

    self_loops = bigrams.diagonal()
    outgoing, incoming = (
        (counts - np.diag(self_loops))[:7] @ np.eye(4)[classes]
        for counts in (bigrams, bigrams.T)
    )
    gains = exchange._likelihood_gains(
        count_transitions(0, 0), classes[:7], outgoing, incoming, self_loops[:7]
    )
    for word in range(7):
        likelihoods = [
            exchange.Clustering(classes, count_transitions(word, target)).likelihood()
            for target in range(3)
        ]
        assert np.diff(gains[word, :3]) == pytest.approx(np.diff(likelihoods))


def test_rare_words_with_same_suffix_are_clustered_by_context(spark):
    nouns, verbs = ([f"{stem}{i}ing" for i in range(2000)] for stem in ("n", "v"))
    texts = [
        *(f"the {noun} sleeps" for noun in nouns),
        *(f"we {verb} often" for verb in verbs),
    ]
    model = fit_class_model(documents(spark, texts), ClassModelSettings(held_words=4))
    assert not set(model.classes_of(nouns)) & set(model.classes_of(verbs))
    scores_df = model.score(
        documents(spark, [f"the {nouns[-1]} sleeps", f"the {verbs[-1]} sleeps"])
    )
    (_, grammatical_score), (_, ungrammatical_score) = values(
        scores_df, "doc_id", "score"
    )
    assert grammatical_score > ungrammatical_score + 1


def test_model_trained_on_empty_corpus_scores_documents(spark):
    model = fit_class_model(documents(spark, []), ClassModelSettings(sweeps=1))
    assert model.score(documents(spark, [])).isEmpty()
    row = model.score(documents(spark, ["some words"])).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert (row.base_score, row.perplexity) == pytest.approx((0, 49))
