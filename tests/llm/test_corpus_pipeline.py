from collections import Counter

import pytest

import corpus_pipeline
from metercast.llm.queries import read_table
from metercast.sources.scratch import materialize_as_parquet
from tests.comparison import frame
from tests.llm.corpora import documents, apply_random_edits, with_conflicting_columns


def test_stages_filter_deduplicate_mix_and_pack_documents(spark, data_dir):
    sample_df = read_table(spark, data_dir, "documents")
    clean_df = sample_df.join(
        read_table(spark, data_dir, "labels").filter("quality = 1"), "doc_id", "semi"
    )
    # Inject synthetic documents built from the words of a clean document.
    text = " ".join(
        reversed(
            clean_df.filter("n_chars > 2000").orderBy("doc_id").first().text.split()
        )
    )
    synthetic_docs = {
        -4: text + " ",
        -3: text,
        -2: apply_random_edits(text, 1, seed=0),
        -1: text.upper(),
    }
    synthetic_df = frame(
        spark,
        sample_df.schema.toDDL(),
        [(*entry, "en", "src0") for entry in synthetic_docs.items()],
    )
    docs_df, ids_by_stage = with_conflicting_columns(sample_df.union(synthetic_df)), {}
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_as_parquet(stage(spark, docs_df, data_dir))
        assert docs_df.columns == columns
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )

    retained_ids = [
        sorted(synthetic_docs.keys() & ids_by_stage[name].keys())
        for name in ("quality_rules", "exact_dedup", "near_dedup")
    ]
    assert retained_ids == [[-4, -3, -2], [-4, -2], [-4]]
    assert ids_by_stage["mix_sources"].keys() <= ids_by_stage[
        "near_dedup"
    ].keys() and set(ids_by_stage["mix_sources"].values()) == {1, 2}
    word_counts = {
        row.doc_id: len(row.text.split())
        for row in sample_df.union(synthetic_df).collect()
    }
    words_before, words_after = (
        sum(word_counts[doc_id] for doc_id in ids_by_stage[name].elements())
        for name in ("near_dedup", "mix_sources")
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.05)
    first_chunks = (
        corpus_pipeline.pack(spark, docs_df, data_dir)
        .filter("start = 0")
        .select("doc_id")
        .collect()
    )
    assert (
        Counter(chunk.doc_id for chunk in first_chunks) == ids_by_stage["mix_sources"]
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
