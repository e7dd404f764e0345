import math
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_trunc,
    format_string,
    lit,
    to_date,
    when,
)

from metercast.domains import CONSUMPTION, SOLAR, domain_named
from metercast.ml import external
from metercast.ml.fleet_models import FleetModel, rank_features
from metercast.ml.level_classifier import LevelClassifier
from metercast.ml.meter_models import (
    FAMILIES,
    LIGHT_RIDGE,
    fit_hourly_models,
    predict_walk_forward,
)
from metercast.ml.preprocessing import Preprocessor
from metercast.ml.split import split_complete_rows, with_random_split
from metercast.operators.frames import drop_incomplete_rows
from metercast.operators.quality import ValidationError
from metercast.plans import experiments
from metercast.queries import training
from metercast.schemas import CORE_COLUMNS, BASE_FEATURES, TABLE_SCHEMAS
from metercast.sources.tables import Tables
from metercast.sources.workspace import Workspace
from tests.comparison import assert_same_rows, frame, values


def local(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def r2(pdf: pd.DataFrame) -> float:
    return (
        1
        - ((pdf.valeur - pdf.prediction) ** 2).sum()
        / ((pdf.valeur - pdf.valeur.mean()) ** 2).sum()
    )


def held_out(pdf: pd.DataFrame) -> pd.DataFrame:
    test_pdf = pdf[pdf.split_name == "test"]
    assert 0.17 <= len(test_pdf) / len(pdf) <= 0.23
    return test_pdf


def with_altered_test_labels(history):
    altered_label = when(col("split_name") == "test", col("valeur") * 3 + 1).otherwise(
        col("valeur")
    )
    return (
        with_random_split(history)
        .withColumn("valeur", altered_label)
        .drop("split_name")
    )


@pytest.fixture(scope="module")
def odd_history(strained_spark, odd_dir):
    return Tables(strained_spark, odd_dir)["train_history"]


@pytest.fixture(scope="module")
def lab(spark, tmp_path_factory):
    return Workspace(spark, str(tmp_path_factory.mktemp("lab")))


@pytest.fixture(scope="module")
def fitted(spark, data_dir, odd_dir, tables, odd_history, lab):
    """Run the slow training jobs concurrently and return their futures keyed by job name."""
    history = tables["train_history"]
    meters = tables["meters"]
    relabelled = with_altered_test_labels(history)
    year_truncated = relabelled.withColumn("horodate", date_trunc("year", "horodate"))
    jobs = {
        "forest": (training.train_forest_fleet, spark, data_dir),
        "relabelled_forest": (experiments.train_forest, lab, relabelled, meters),
        "selection": (experiments.select_models, lab, history, meters),
        "odd_forest": (training.train_forest_fleet, spark, odd_dir),
        "odd_solar": (training.train_solar_model, spark, odd_dir),
        "odd_weeks": (training.walk_forward_backtest, spark, odd_dir),
        "solar": (training.train_solar_model, spark, data_dir),
        "timeless_solar": (experiments.train_solar_model, lab, year_truncated, meters),
        "levels": (training.train_level_classifier, spark, data_dir),
        "odd_levels": (experiments.train_level_classifier, lab, odd_history),
        "importance": (training.feature_importance_rank, spark, data_dir),
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(*job) for name, job in jobs.items()}


@pytest.mark.parametrize(("share", "per_hundred"), [(0.2, 20), (0.07, 7)])
def test_split_is_exact_and_independent_of_partitioning(
    odd_history, share, per_hundred
):
    split = split_complete_rows(odd_history, test_share=share)
    for _, n_rows, n_test in (
        split.groupBy("entity_id")
        .agg(count("*"), count_if(split.split_name == "test"))
        .collect()
    ):
        assert n_test == math.ceil(n_rows * per_hundred / 100)
    assert split.count() == drop_incomplete_rows(odd_history).count()
    assert_same_rows(
        split_complete_rows(odd_history.repartition(7), test_share=share), split
    )


def test_split_is_uniform_over_time_and_value_and_depends_on_seed(spark, data_dir):
    pdf = local(training.train_test_split(spark, data_dir)).sort_values("row_id")
    for sort_col in ("row_id", "valeur"):
        test_fractions = (
            (pdf.sort_values(sort_col, kind="stable").split_name == "test")
            .rolling(2000)
            .mean()
            .dropna()
        )
        assert test_fractions.between(0.15, 0.25).all()
    reseeded_pdf = local(
        training.train_test_split(spark, data_dir, seed=1)
    ).sort_values("row_id")
    assert list(reseeded_pdf.split_name) != list(pdf.split_name)


def test_split_fails_without_complete_rows(odd_history):
    with pytest.raises(ValidationError):
        split_complete_rows(
            odd_history.withColumn("label", lit("none")), target="label"
        )


def test_reloaded_preprocessor_matches_known_values(spark, tmp_path):
    schema = "x double, flat int, blank double, day string"
    Preprocessor.fit(
        frame(spark, schema, [(1, 3, None, "b"), (2, 3, None, "a"), (4, 3, None, "c")])
    ).save(spark, str(tmp_path))
    preprocessor = Preprocessor.load(spark, str(tmp_path))
    encoded = preprocessor.transform_raw(
        frame(spark, schema, [(None, 5, 1.0, "d"), (4, 3, 1.0, "c")]).toDF(
            " x", "flat", "blank", "day"
        )
    )
    assert (
        encoded.columns
        == preprocessor.feature_names
        == ["x", "flat", "blank", "day_b", "day_c"]
    )
    assert values(encoded) == [
        (0.0, 2.0, None, 0, 0),
        (pytest.approx((4 - 7 / 3) / 1.247219), 0.0, None, 0, 1),
    ]


def test_linear_models_match_numpy_with_collinear_features(odd_history, workspace):
    history = odd_history.withColumns(
        {"is_vacances": col("jour_ferie"), "precipitation_sum": lit(0.3)}
    )
    fits = {
        row.entity_id: row
        for row in experiments.train_linear_models(
            workspace, history, min_rows=1
        ).collect()
    }
    groups = local(drop_incomplete_rows(history)).groupby("entity_id")
    assert fits.keys() == groups.groups.keys()
    for meter, pdf in groups:
        time = pdf.horodate.dt
        weekday_dummies = pd.get_dummies(pdf.jour_de_la_semaine)
        design = np.column_stack(
            [
                pdf[list(BASE_FEATURES)],
                time.hour,
                time.day,
                weekday_dummies,
                np.ones(len(pdf)),
            ]
        )
        weights = np.linalg.lstsq(design.astype(float), pdf.valeur, rcond=None)[0]
        residuals = pdf.valeur - design @ weights
        expected = (
            len(pdf),
            residuals.abs().mean(),
            np.sqrt((residuals**2).mean()),
            weights[0],
        )
        fit = fits[meter]
        assert (fit.n_rows, fit.mae, fit.rmse, fit.temperature_weight) == pytest.approx(
            expected, rel=1e-9, abs=1e-9
        )
    assert fits["flat"].r2 == 1.0


def test_linear_models_require_at_least_1000_rows(spark, data_dir, odd_dir):
    assert training.train_linear_models(spark, odd_dir).isEmpty()
    assert (local(training.train_linear_models(spark, data_dir)).n_rows >= 1000).all()


def test_walk_forward_matches_expanding_window_ridge_regression(fitted, odd_history):
    forecasts = local(fitted["odd_weeks"].result()).set_index("row_id").prediction
    pdf = local(drop_incomplete_rows(odd_history)).set_index("row_id")
    time = pdf.horodate.dt
    pdf = pdf.assign(
        week=time.to_period("W"), cell=time.hour + 24 * (time.weekday >= 5)
    )
    design = pd.get_dummies(pdf.cell).join(pdf[list(BASE_FEATURES)]).astype(float)
    penalty = np.diag(
        [LIGHT_RIDGE * (name in BASE_FEATURES) for name in design.columns]
    )
    n_forecast = 0
    for (meter, week), test_pdf in pdf.groupby(["entity_id", "week"]):
        train_pdf = pdf[(pdf.entity_id == meter) & (pdf.week < week)]
        if len(train_pdf) >= 96:
            x_train = design.loc[train_pdf.index].to_numpy()
            test_ids = test_pdf[test_pdf.cell.isin(train_pdf.cell)].index
            weights = (
                np.linalg.pinv(x_train.T @ x_train + penalty)
                @ x_train.T
                @ train_pdf.valeur.to_numpy()
            )
            assert list(forecasts[test_ids]) == pytest.approx(
                list(design.loc[test_ids].to_numpy() @ weights), abs=1e-5
            )
            n_forecast += len(test_pdf)
    assert np.isfinite(forecasts).sum() == len(forecasts) == n_forecast > 0


@pytest.mark.parametrize(
    ("job", "domain"), [("odd_forest", CONSUMPTION), ("odd_solar", SOLAR)]
)
def test_all_complete_edge_case_rows_get_finite_predictions(
    spark, odd_dir, fitted, job, domain
):
    edge_case_tables = Tables(spark, odd_dir)
    scored = local(fitted[job].result())
    complete_df = drop_incomplete_rows(
        edge_case_tables["train_history"], [*CORE_COLUMNS, *domain.training_columns]
    )
    domain_df = complete_df.join(
        edge_case_tables["meters"].where(col("energy_domain") == domain.name),
        "entity_id",
    )
    assert sorted(scored.row_id) == sorted(local(domain_df).row_id)
    assert np.isfinite(scored.prediction).all()


@pytest.mark.parametrize("family", FAMILIES)
def test_single_row_fit_gives_same_intercept_for_every_hour(tables, family):
    sample_df = drop_incomplete_rows(tables["train_history"]).orderBy("row_id").limit(1)
    model = fit_hourly_models(sample_df, BASE_FEATURES, FAMILIES[family]).first()
    assert model.hour_levels == model.weekend_levels == [sample_df.first().valeur] * 24
    assert [tuple(term) for term in model.weights] == [
        (name, 0.0) for name in BASE_FEATURES if FAMILIES[family].has_slopes
    ]


def test_walk_forward_is_accurate_without_lookahead_bias(spark, data_dir, tables):
    scored = training.walk_forward_backtest(spark, data_dir)
    history = drop_incomplete_rows(tables["train_history"])
    scored_pdf = local(scored)
    history_pdf = local(history)
    assert r2(scored_pdf) >= 0.8
    for (meter, cutoff, n_train), _ in scored_pdf.groupby(
        ["entity_id", "week_start", "n_train"]
    ):
        assert (
            n_train
            == (
                (history_pdf.entity_id == meter)
                & (history_pdf.horodate < pd.Timestamp(cutoff))
            ).sum()
            >= 96
        )

    altered_label = when(to_date("horodate") >= "2024-04-01", 1.0).otherwise(
        col("valeur")
    )
    early_forecasts = (
        df.where("week_start <= '2024-04-01'")
        for df in (
            predict_walk_forward(history.withColumn("valeur", altered_label)),
            scored,
        )
    )
    assert_same_rows(*(df.select("row_id", "prediction") for df in early_forecasts))


def test_fleet_forest_is_accurate_without_label_leakage(fitted, lab):
    scored = fitted["forest"].result()
    altered_scored = fitted["relabelled_forest"].result()
    assert r2(held_out(local(scored))) >= 0.85
    assert_same_rows(
        altered_scored.select("row_id", "prediction"),
        scored.select("row_id", "prediction"),
    )
    assert lab.read_run("consumption_forest")["metrics"].keys() >= {
        "mae",
        "mse",
        "rmse",
        "r2",
    }


def test_solar_model_is_accurate_without_label_leakage_or_time_features(fitted):
    scored = fitted["solar"].result()
    altered_scored = fitted["timeless_solar"].result()
    assert r2(held_out(local(scored))) >= 0.92
    assert_same_rows(
        altered_scored.select("row_id", "prediction"),
        scored.select("row_id", "prediction"),
    )


def test_level_classifier_is_accurate(fitted):
    test_pdf = held_out(local(fitted["levels"].result()))
    assert (test_pdf.predicted_level == test_pdf.valeur).mean() >= 0.93


def test_level_classifier_handles_single_class_and_unseen_meters(
    fitted, odd_history, lab
):
    scored = fitted["odd_levels"].result()
    assert values(scored.select("entity_id", "predicted_level").distinct()) == [
        ("flat", 0.1)
    ]
    run = lab.read_run("level_classifier")
    assert run["metrics"]["f1_weighted"] == 1.0
    unseen = LevelClassifier.load(lab.spark, run["model"]).predict(
        drop_incomplete_rows(odd_history).where("entity_id = 'hot'")
    )
    assert values(unseen.select("predicted_level").distinct()) == [(None,)]


def test_selection_saves_model_with_lowest_validation_rmse(spark, tables, fitted, lab):
    leaderboard = local(fitted["selection"].result())
    run = lab.read_run("model_selection")
    assert len(run["candidates"]) == 2 * len(leaderboard)
    for _, candidates in leaderboard.groupby("energy_domain"):
        best = candidates.sort_values(["validation_rmse", "family"]).iloc[0]
        assert sorted(candidates.family) == ["boosted_trees", "linear", "random_forest"]
        assert (
            candidates.is_chosen.sum() == 1 and best.is_chosen and best.test_r2 >= 0.85
        )

    model = FleetModel.load(spark, run["models"][best.energy_domain])
    meters = tables["meters"].where(col("energy_domain") == best.energy_domain)
    df = with_random_split(
        drop_incomplete_rows(tables["train_history"]).join(meters, "entity_id", "semi")
    )
    scored = experiments.score_with_selected(
        lab, df, tables["meters"], domain_named(best.energy_domain)
    )
    assert r2(held_out(local(scored))) == pytest.approx(best.test_r2)
    assert (
        np.isfinite(
            local(model.predict(df.withColumn("entity_id", lit("unseen")))).prediction
        ).sum()
        == best.n_rows
    )


def test_hour_has_highest_feature_importance(fitted):
    ranking = local(fitted["importance"].result()).sort_values("importance_rank")
    assert (len(ranking), ranking.feature.iloc[0]) == (8, "heure")
    assert (
        ranking.importance.is_monotonic_decreasing
        and ranking.importance.sum() == pytest.approx(1)
    )


def test_forests_split_on_small_precipitation_values(spark, caplog):
    noon = datetime(2024, 5, 1, 12)
    samples = enumerate([0.0, 0.2] * 100)
    rows = [
        (row_id, "a", noon, 100 + 1000 * rain, 15.0, 70.0, rain, None, None, 0, "", 0)
        for row_id, rain in samples
    ]
    history = frame(spark, TABLE_SCHEMAS["train_history"], rows)
    meters = frame(spark, TABLE_SCHEMAS["meters"], [("a", "consumption")])
    assert (
        r2(local(experiments.train_forest(Workspace(spark), history, meters))) >= 0.85
    )
    assert tuple(rank_features(history).first()) == ("precipitation_sum", 1.0, 1)
    rank_features(history.withColumn("valeur", lit(1.0)))
    assert "No tree found a split" in caplog.text


def test_one_hot_encoding_supports_high_cardinality(spark):
    df = spark.range(12_000).select(format_string("%05d", "id").alias("day"))
    encoded = Preprocessor.fit(df).with_one_hot(
        df.where("day IN ('00000', '11999')"), "day", "code"
    )
    assert values(encoded, "code") == [([0] * 11_999,), ([0] * 11_998 + [1],)]


def test_external_model_receives_features_in_specified_order(spark, tmp_path):
    class DifferenceModel:
        def predict(self, features):
            return np.nan_to_num(features.to_numpy()) @ [1.0, -1.0]

    artifact = tmp_path / "model.pickle"
    artifact.write_bytes(cloudpickle.dumps(DifferenceModel()))
    df = frame(
        spark,
        "a int, note string, b double",
        [(1, "x", 5.0), (None, "y", 2.0), (3, None, float("inf"))],
    )
    scored = external.score_with_artifact(
        df, str(artifact), ["b", "absent", "note", "a"]
    )
    assert values(scored, "prediction") == [(-3.0,), (2.0,), (4.0,)]
    with pytest.raises(ValueError, match="bytes"):
        external.score_with_artifact(df, str(artifact), ["b", "a"], max_bytes=10)
