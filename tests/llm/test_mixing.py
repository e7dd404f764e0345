import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from metercast.llm.mixing import plan_mix
from metercast.llm.queries import source_mix
from metercast.llm.queries_sql import MIX_TARGETS
from tests.comparison import assert_same_rows, frame, values
from tests.llm.corpora import run_sql, with_conflicting_columns

UNITS = "doc_id long, source string, size long, preference double"
WEIGHTS = "source string, weight double"


def test_targets_match_reference_sql_and_are_met_within_half_max_document_size(
    spark, corpus_dir
):
    mix = source_mix(spark, corpus_dir).toArrow()
    expected = run_sql(MIX_TARGETS, corpus_dir)
    assert_same_rows(mix.select(expected.column_names), expected)
    for _, group in mix.to_pandas().groupby("source", dropna=False):
        assert (
            abs(group.taken.sum() - group.target.iloc[0])
            <= group["size"].max() / 2 + 1e-6
        )
        assert (
            group.copies.isin([0, 1, 2]).all()
            and (group.taken == group.copies * group["size"]).all()
        )


def test_sample_has_exact_size_and_is_weighted_by_preference(strained_spark):
    preferences = 1.0, 3.0, 6.0, 40.0
    units_df = frame(
        strained_spark,
        UNITS,
        [(doc_id, "a", 1, preferences[doc_id % 4]) for doc_id in range(8000)],
    )
    mix = plan_mix(units_df, frame(strained_spark, WEIGHTS, [("a", 1.0)]), volume=1.0)
    decisions_df = mix.decisions(units_df)
    summary_df = decisions_df.groupBy(col("doc_id") % 4).agg(
        F.min("copies"), F.max("copies"), F.sum("copies")
    )
    _, min_copies, max_copies, total_copies = zip(*values(summary_df), strict=True)
    assert (min_copies, max_copies, sum(total_copies)) == (
        (0, 0, 1, 2),
        (1, 1, 2, 2),
        8000,
    )
    assert total_copies == pytest.approx((400, 1200, 2400, 4000), abs=60)
    assert_same_rows(mix.decisions(units_df.repartition(5)), decisions_df)


def test_copy_counts_for_edge_case_rows_and_sources(spark):
    rows = [
        (None, None, 5, 1.0),
        (1, None, 5, 1.0),
        (1, None, 5, 1.0),
        (2, None, None, 1.0),
        (3, None, 0, None),
    ]
    rows += [(4, "unweighted", 5, 1.0), (5, "empty", 0, 1.0), (6, "unwanted", 5, 1.0)]
    weights_df = frame(
        spark,
        WEIGHTS,
        [(None, 1.0), ("empty", 1.0), ("unwanted", 0.0), ("absent", 9.0)],
    )
    units_df = frame(spark, UNITS, rows)
    input_df = with_conflicting_columns(
        units_df.withColumnRenamed("preference", "liking")
    )
    sample_df = plan_mix(units_df, weights_df, volume=3.0).sample(
        input_df, col("liking")
    )
    assert sample_df.columns == input_df.columns
    assert values(sample_df.groupBy("doc_id").count()) == [(None, 2), (1, 4), (2, 2)]
