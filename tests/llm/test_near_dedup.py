import random

import numpy as np
import pyarrow as pa
import pytest

from metercast.llm import near_dedup
from metercast.llm.components import connected_components
from metercast.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from metercast.llm.queries import near_duplicates
from metercast.llm.queries_sql import NEAR_DUPLICATES
from metercast.llm.sketching import (
    EMPTY_BIN,
    FingerprintSets,
    build_shingle_sets,
    compute_similarity_sketches,
    max_band_width,
)
from tests.comparison import assert_same_rows, frame, values
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    apply_random_edits,
    generate_text,
    run_sql,
    with_conflicting_columns,
)


def brute_force_clusters(texts: list[str]) -> list[tuple[int, int]]:
    tokenized = [text.split() for text in texts]
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(len(words) - 4)}
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for i, shingles in enumerate(shingle_sets):
        for j in range(i):
            if 5 * len(shingles & shingle_sets[j]) >= 4 * len(
                shingles | shingle_sets[j]
            ):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return list(enumerate(labels))


def test_clusters_match_all_pairs_sql_reference(spark, corpus_dir):
    assert_same_rows(
        near_duplicates(spark, corpus_dir), run_sql(NEAR_DUPLICATES, corpus_dir)
    )


def test_tiling_skewed_buckets_preserves_clusters(strained_spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_LOAD", 8000)
    monkeypatch.setattr(near_dedup, "CROWDED_BUCKET", 10)
    base = generate_text(200, seed=3)
    edit_chain = [generate_text(200, seed=4)]
    unique_words = [f"w{i}" for i in range(104)]
    for step in range(30):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, step))
    variants = [apply_random_edits(base, 7 - i % 7, i) for i in range(120)]
    threshold_cases = [
        " ".join(words)
        for words in (unique_words, unique_words[:84], unique_words[21:])
    ]
    texts = [
        *variants,
        *(apply_random_edits(text, 2, 0) for text in variants[:30]),
        *edit_chain,
        *[base] * 50,
        *threshold_cases,
    ]
    expected = brute_force_clusters(texts)
    assert [label for _, label in expected[-3:]] == [
        len(texts) - 3,
        len(texts) - 3,
        len(texts) - 1,
    ]
    docs_df = documents(strained_spark, texts)
    assert values(
        cluster_near_duplicates(docs_df.union(docs_df)), "doc_id", "component_id"
    ) == sorted(expected * 2)


def test_dedup_keeps_null_ids_and_blank_texts_and_treats_duplicate_ids_as_one_document(
    spark,
):
    rows = [
        (None, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (3, "a b"),
        (3, "a b"),
        (4, None),
        (5, None),
        (6, " "),
    ]
    input_df = with_conflicting_columns(frame(spark, DOCUMENTS_SCHEMA, rows))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert values(deduplicated_df, "doc_id") == [(None,), (2,), (2,), (4,), (5,), (6,)]


@pytest.mark.parametrize("n_elements", [3, 30, 3000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(n_elements):
    elements = (
        np.random.default_rng(0)
        .integers(0, 2**63, (100, n_elements * 4 // 3))
        .astype(np.uint64)
    )
    left, right = (
        compute_similarity_sketches(
            FingerprintSets(subset.reshape(-1), np.full(100, n_elements)), 256
        )
        for subset in (elements[:, :n_elements], elements[:, -n_elements:])
    )
    estimates = (left == right).mean(axis=1)
    assert (left != EMPTY_BIN).all()
    assert (
        estimates.mean() == pytest.approx(0.5, abs=0.01)
        and estimates.std() < 1.2 * (0.25 / 256) ** 0.5
    )


def test_short_texts_yield_one_shingle_and_blank_texts_yield_none():
    assert build_shingle_sets(
        pa.array([None, " ", "a", "a b", "a b c", "a a a a a"]), 3
    ).sizes.tolist() == [0, 0, 1, 1, 1, 1]
    assert build_shingle_sets(pa.array([""]), 5).sizes.tolist() == [0]


def test_max_band_width_respects_false_negative_bound():
    assert [max_band_width(256, threshold, 1e-5) for threshold in (0.8, 0.85, 1.0)] == [
        6,
        7,
        256,
    ]


def test_connected_components_on_path_and_star_graphs(strained_spark):
    edges = (
        [(node, node + 1) for node in range(-5, 150)]
        + [(900, leaf) for leaf in range(200, 500)]
        + [(600, 600)]
    )
    random.Random(0).shuffle(edges)
    components_df = connected_components(
        frame(strained_spark, "one long, other long", edges).repartition(4)
    )
    assert values(components_df.groupBy("component").count()) == [
        (-5, 156),
        (200, 301),
        (600, 1),
    ]
