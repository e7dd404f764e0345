import numpy as np
import pyarrow as pa
import pytest

from metercast.operators import sketches
from metercast.operators.readings import valid_readings
from metercast.queries import drift, readings
from metercast.sources.tables import Tables
from tests.comparison import frame, values

RNG = np.random.default_rng(5)
GROUPS = {
    "wide": RNG.lognormal(size=60_000),
    "mostly_zero": np.where(RNG.random(5000) < 0.9, 0.0, RNG.random(5000)),
    "nineteen": np.array([-0.0, *range(19)] * 3, dtype=float),
    "twenty": np.arange(20.0),
    "single": np.array([3.0]),
}


@pytest.fixture(scope="module")
def rows(spark):
    names = [name for name, sample in GROUPS.items() for _ in sample]
    return spark.createDataFrame(
        pa.table({"name": names, "x": np.concatenate(list(GROUPS.values()))})
    ).repartition(5)


def exact_ks_statistic(reference, current):
    points = np.concatenate([reference, current])
    ref_cdf, cur_cdf = (
        np.searchsorted(np.sort(sample), points, "right") / len(sample)
        for sample in (reference, current)
    )
    return np.abs(ref_cdf - cur_cdf).max()


def assert_within_rank_error(summary, sample):
    assert (summary.n_values, summary.min_value, summary.max_value) == (
        len(sample),
        sample.min(),
        sample.max(),
    )
    for name, probability in sketches.RANGE_QUANTILES.items():
        tolerance = 0.002 + 1 / len(sample)
        assert summary[name] in sample
        assert (
            (sample < summary[name]).mean() - tolerance
            <= probability
            <= (sample <= summary[name]).mean() + tolerance
        )


def test_approximate_quantiles_are_within_rank_error(rows):
    for summary in sketches.approximate_quantiles(rows, ["name"], "x").collect():
        assert_within_rank_error(summary, GROUPS[summary.name])


def test_cardinality_is_within_tolerance_and_problem_type_is_exact(rows):
    for name, n_values, estimate, problem_type in sketches.approximate_cardinality(
        rows, ["name"], "x"
    ).collect():
        n_distinct = len(np.unique(GROUPS[name]))
        assert n_values == len(GROUPS[name])
        assert estimate == pytest.approx(n_distinct, rel=0.04)
        assert problem_type == ("classification" if n_distinct < 20 else "regression")


@pytest.mark.parametrize(
    ("reference", "current"),
    [("wide", "mostly_zero"), ("nineteen", "twenty"), ("single", "wide")],
)
def test_approximate_ks_is_within_tolerance(rows, reference, current):
    samples_df = rows.where(rows.name.isin(reference, current)).withColumn(
        "is_current", rows.name == current
    )
    expected_ks = pytest.approx(
        exact_ks_statistic(GROUPS[reference], GROUPS[current]), abs=0.004
    )
    assert values(sketches.approximate_ks(samples_df, ["x"])) == [
        ("x", len(GROUPS[reference]), len(GROUPS[current]), expected_ks)
    ]


def test_approximate_ks_skips_feature_with_no_valid_values_in_one_sample(spark):
    samples_df = frame(
        spark, "is_current boolean, x double", [(False, 1.0), (True, float("nan"))]
    )
    assert sketches.approximate_ks(samples_df, ["x"]).isEmpty()


def test_sketch_queries_on_edge_case_data(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    values_by_meter = (
        valid_readings(tables["meter_readings"])
        .toArrow()
        .to_pandas()
        .groupby("entity_id")
        .valeur
    )
    for summary in readings.approx_reading_quantiles(spark, odd_dir).collect():
        assert_within_rank_error(
            summary, values_by_meter.get_group(summary.entity_id).to_numpy()
        )
    assert values(
        readings.approx_target_cardinality(spark, odd_dir),
        "entity_id",
        "approx_distinct",
    ) == [(entity_id, len(np.unique(sample))) for entity_id, sample in values_by_meter]
    history_pdf = (
        tables["train_history"].dropna(subset="horodate").toArrow().to_pandas()
    )
    for row in drift.approx_ks_drift(spark, odd_dir).collect():
        finite_pdf = history_pdf[np.isfinite(history_pdf[row.feature])]
        samples = (
            group[row.feature]
            for _, group in finite_pdf.groupby(finite_pdf.horodate >= "2024-04-01")
        )
        assert row.ks_estimate == pytest.approx(exact_ks_statistic(*samples), abs=0.004)
