import numpy as np
import pytest
from pyspark.ml.regression import (
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql.functions import expr

from metercast.domains import CONSUMPTION
from metercast.ml import fleet_models
from metercast.ml.fleet_models import (
    FleetModel,
    fit_pipeline,
    fit_regressor,
    random_forest,
    rank_features,
)
from metercast.ml.selection import VALIDATION_SHARE, try_candidates
from metercast.ml.split import TEST_SHARE, with_random_split
from metercast.operators.features import filter_by_domain
from metercast.operators.frames import drop_incomplete_rows
from metercast.plans.experiments import train_forest
from metercast.sources.scratch import checkpoint_rows
from metercast.sources.workspace import Workspace
from tests.comparison import assert_same_rows

FEATURES = ("a", "b", "c")


@pytest.fixture
def only_blocks(monkeypatch):
    """Force block-based training for any input size and fail if MLlib's built-in tree training is used."""
    monkeypatch.setattr(fleet_models, "FEWEST_EXAMPLES_FOR_BLOCKS", 0)
    for estimator_cls in (RandomForestRegressor, GBTRegressor):
        monkeypatch.setattr(
            estimator_cls,
            "_fit",
            lambda *_: pytest.fail("Trees were fitted example by example"),
        )


@pytest.fixture(scope="module")
def history(tables):
    return filter_by_domain(
        drop_incomplete_rows(tables["train_history"]), tables["meters"], CONSUMPTION
    )


@pytest.mark.parametrize(
    ("kind", "settings"),
    [
        (GBTRegressor, {"maxIter": 3, "maxDepth": 2, "stepSize": 0.2}),
        (
            RandomForestRegressor,
            {
                "numTrees": 1,
                "maxDepth": 5,
                "featureSubsetStrategy": "all",
                "bootstrap": False,
            },
        ),
    ],
)
def test_block_trees_match_mllib_without_sampling(spark, monkeypatch, kind, settings):
    monkeypatch.setattr(fleet_models, "FEWEST_EXAMPLES_FOR_BLOCKS", 0)
    df = spark.range(3000).selectExpr(
        "id % 7 AS a", "1 + rand(1) AS b", "id % 31 - 9.5D AS c"
    )
    train_df = checkpoint_rows(
        df.withColumn("label", expr("if(a < 2, 0, 5 + a * b + sin(c / 5) + rand(2))"))
    )
    estimator = kind(maxBins=64, **settings)
    models = fit_regressor(train_df, FEATURES, estimator, 3000), fit_pipeline(
        train_df, FEATURES, estimator
    )
    actual, expected = (
        model.transform(train_df).select("prediction").toArrow()[0].to_numpy()
        for model in models
    )
    np.testing.assert_allclose(actual, expected, atol=1e-9)
    np.testing.assert_allclose(
        *(model.stages[-1].featureImportances.toArray() for model in models), atol=1e-9
    )


def test_candidates_use_block_training_on_large_inputs(history, only_blocks):
    grid = {
        "random_forest": [{"max_depth": 4, "n_trees": 10}],
        "boosted_trees": [{"maxDepth": 4, "maxIter": 2}],
    }
    candidates = try_candidates(
        with_random_split(history, TEST_SHARE, VALIDATION_SHARE), CONSUMPTION, grid
    )
    assert [candidate.n_rows for candidate in candidates] == [history.count()] * 2
    assert min(candidate.test_r2 for candidate in candidates) >= 0.85
    trees = candidates[0].model.pipeline.stages[-1].trees
    assert len({tree.toDebugString.partition("\n")[2] for tree in trees}) == 10


def test_block_forest_is_deterministic_and_reloadable(
    spark, history, only_blocks, tmp_path
):
    first, second = (
        FleetModel.fit(history, CONSUMPTION, random_forest(2, 5)) for _ in range(2)
    )
    first.save(str(tmp_path / "forest"))
    loaded = FleetModel.load(spark, str(tmp_path / "forest"))
    assert loaded.pipeline.stages[-1].getNumTrees == 5
    assert_same_rows(
        *(
            model.predict(history).select("row_id", "prediction")
            for model in (loaded, second)
        )
    )


def test_fleet_forest_is_accurate_with_block_training(
    workspace, tables, history, only_blocks
):
    scored = train_forest(workspace, tables["train_history"], tables["meters"])
    assert drop_incomplete_rows(scored, ["prediction"]).count() == history.count()
    assert workspace.read_run("consumption_forest")["metrics"]["r2"] >= 0.85


def test_block_forest_ranks_hour_as_most_important_feature(history, only_blocks):
    ranking = rank_features(history).orderBy("importance_rank").collect()
    assert (len(ranking), ranking[0].feature) == (8, "heure")
    assert sum(row.importance for row in ranking) == pytest.approx(1)


def test_large_fleet_is_scored_in_blocks_without_repeating_hot_key_detection(
    strained_spark, only_blocks, monkeypatch, tmp_path
):
    # Synthetic readings for five meters, skewed so that the first has most of the rows.
    df = strained_spark.range(3000).selectExpr(
        "id AS row_id",
        "string(greatest(id % 10 - 5, 0)) AS entity_id",
        "timestampadd(MINUTE, 30 * int(id / 10), TIMESTAMP_NTZ '2024-03-04 00:00:00') AS horodate",
        "100 + 5D * (id % 17) + id % 3 AS valeur",
        "double(id % 17) AS temperature_2m_mean",
        "double(id % 89) AS relative_humidity_mean",
        "0D AS precipitation_sum",
        "int(id % 2) AS is_vacances",
        "'Monday' AS jour_de_la_semaine",
        "0 AS jour_ferie",
    )
    meters = strained_spark.range(5).selectExpr(
        "string(id) AS entity_id",
        "'consumption' AS energy_domain",
        "id AS location_id",
        "'A' AS school_zone",
    )
    workspace = Workspace(strained_spark, str(tmp_path / "workspace"))
    calls = []
    original_freq_items = type(df).freqItems
    with monkeypatch.context() as patch:
        patch.setattr(
            RandomForestRegressionModel,
            "_transform",
            lambda *_: pytest.fail("Rows were scored one by one"),
        )
        patch.setattr(
            type(df),
            "freqItems",
            lambda *args: calls.append(1) or original_freq_items(*args),
        )
        scored = train_forest(workspace, df, meters, max_depth=3)
    assert (
        len(calls) == 1
    ), "Only the choice of the domain's rows comes before the meters are counted"
    model = FleetModel.load(
        strained_spark, workspace.read_run("consumption_forest")["model"]
    )
    expected = model.pipeline.transform(model.statistics.with_features(df)).selectExpr(
        "row_id", "prediction * scale"
    )
    assert sorted(
        map(tuple, scored.select("row_id", "prediction").collect())
    ) == sorted(map(tuple, expected.collect()))
