"""Tests for the workspace state written by training, inference, monitoring and the daily cycle."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit
from metercast.domains import CONSUMPTION
from metercast.operators.promotion import promotion_decisions
from metercast.operators.scoring import latest_metric_value, versions_by_alias
from metercast.plans import inference, monitoring, training
from metercast.plans.daily_cycle import STAGES, CycleError, DailyCycle
from metercast.queries.lifecycle_sql import DAILY_CYCLE
from metercast.queries.scenario import NOW
from metercast.schemas import TABLE_SCHEMAS
from metercast.sources.snapshots import PREPARED, TRAINED
from tests.comparison import assert_same_rows, frame, run_sql, values


@pytest.fixture
def started(workspace, tables):
    return workspace.started_from(tables)


def test_training_registers_models_that_inference_can_use(started, tables):
    history = tables["train_history"]
    registry_before = started.registry.read()
    sample_df = (
        history.dropna(subset=history.drop("solar_radiation", "cloud_cover").columns)
        .orderBy("row_id")
        .limit(1)
    )
    single_df, dup_df = (
        sample_df.withColumn("entity_id", lit(name)) for name in ("lone", "repeated")
    )
    results = training.train_and_register(
        started, history.union(single_df).union(dup_df).union(dup_df), NOW
    )

    untrained = results.where(col("entity_id").isin("lone", "repeated"))
    assert values(untrained) == [
        ("lone", "no_data", *[None] * 9),
        ("repeated", "invalid", *[None] * 9),
    ]
    trained = (
        results.where("status = 'trained'").toArrow().to_pandas().set_index("entity_id")
    )
    latest_versions = dict(
        registry_before.groupBy("entity_id").max("version_no").collect()
    )
    prod_mae = dict(
        versions_by_alias(registry_before)
        .select("entity_id", latest_metric_value("mae"))
        .collect()
    )
    assert trained.r2.median() >= 0.8
    for meter, result in trained.iterrows():
        assert (
            result.n_test == -((result.n_train + result.n_test) // -5)
            and result.mae <= result.rmse
        )
        assert result.new_version == latest_versions.get(meter, 0) + 1
        assert result.promoted == (
            prod_mae.get(meter) is None or prod_mae[meter] > result.mae
        )

    promoted = trained[trained.promoted]
    prod_df = (
        started.registry.read()
        .where(col("entity_id").isin(list(promoted.index)))
        .where("stage_alias = 'prod'")
    )
    assert values(prod_df, "entity_id", "version_no") == sorted(
        promoted.new_version.items()
    )
    catalog = started.snapshots(CONSUMPTION.name)
    scored = inference.score_table(
        started, catalog.read(catalog.latest(TRAINED)).where("split_name = 'test'")
    )
    test_mae = dict(
        scored.groupBy("entity_id")
        .agg(avg(F.abs(scored.valeur - scored.prediction)))
        .collect()
    )
    assert [test_mae[meter] for meter in promoted.index] == pytest.approx(
        list(promoted.mae)
    )


def test_training_without_valid_meters_registers_nothing(started, tables):
    dup_df = tables["train_history"].union(tables["train_history"])
    assert values(
        training.train_and_register(started, dup_df, NOW).select("status").distinct()
    ) == [("invalid",)]
    assert started.registry.version().number == 1
    with pytest.raises(ValueError, match="family"):
        training.train_and_register(started, dup_df, NOW, "unknown")


def test_promotion_leaves_one_prod_version_per_meter(started):
    decisions = training.promote_models(started)
    prod_df = started.registry.read().where("stage_alias = 'prod'")
    assert values(prod_df, "entity_id", "version_no") == values(
        decisions, "entity_id", "prod_after"
    )
    assert (
        started.read_report("model_aliases").where("stage_alias = 'prod'").count()
        == decisions.count()
    )


@pytest.mark.parametrize(
    ("metric", "new_value", "accept_ties", "winner"),
    [
        ("mape", 1.0, False, 2),
        ("r2", 1.0, False, 1),
        ("r2", 2.0, False, 1),
        ("r2", 2.0, True, 2),
    ],
)
def test_promotion_respects_metric_direction_and_accept_ties(
    spark, metric, new_value, accept_ties, winner
):
    rows = [
        ("first", "a", 1, NOW, "prod", [(metric, 2.0)]),
        ("second", "a", 2, NOW, None, [(metric, new_value)]),
    ]
    versions = frame(spark, TABLE_SCHEMAS["model_versions"], rows)
    assert (
        promotion_decisions(versions, metrics=[metric], accept_ties=accept_ties)
        .first()
        .prod_after
        == winner
    )


def test_inference_creates_store_and_is_idempotent(workspace, tables, caplog):
    workspace.registry.start_from(tables.path("model_versions"))
    first_run = inference.forecast_and_store(
        workspace, tables, NOW, days=1, samples_per_day=7
    )
    assert "not 30 minutes apart" in caplog.text
    assert values(first_run.select("target_timestamp").distinct())[:2] == [
        (NOW.replace(minute=30),),
        (datetime(2024, 5, 7, 6, 55),),
    ]
    stored = workspace.store.read()
    second_run = inference.forecast_and_store(
        workspace, tables, NOW, days=1, samples_per_day=7
    )
    assert_same_rows(workspace.store.read(), stored)
    assert values(second_run, "kept_id") == values(stored, "prediction_id")
    assert workspace.read_run("inference")["n_store_rows"] == first_run.count()


def test_backfill_keeps_actual_values(started, tables):
    preserved_cols = (
        "prediction_id",
        "entity_id",
        "target_timestamp",
        "created_at",
        "actual_value",
    )
    before = tables["prediction_store"].select(*preserved_cols)
    forecasts = inference.backfill_forecasts(started, tables, "2024-04-29", NOW, days=1)
    assert_same_rows(
        started.store.read()
        .join(before, "prediction_id", "semi")
        .select(*preserved_cols),
        before,
    )
    exported = started.spark.read.csv(
        started.latest_folder("exports", "backfill_forecasts"), header=True
    )
    assert exported.count() == forecasts.count()


def test_backfill_supports_features_only_and_validates_arguments(workspace, tables):
    features = inference.backfill_forecasts(
        workspace, tables, "2024-04-29 14:30", NOW, features_only=True
    )
    assert features.count() == 144 * tables["meters"].count()
    assert workspace.store.version().number == 0
    for start, days in (
        ("29/04/2024", 1),
        ("2024-04-31", 1),
        ("2024-04-29T14:30", 1),
        ("2024-04-29", 17),
    ):
        with pytest.raises(ValueError):
            inference.backfill_forecasts(workspace, tables, start, NOW, days)


def test_scoring_accepts_column_aliases_and_reports_missing_features(started, tables):
    history = tables["train_history"].drop("relative_humidity_mean")
    renamed = history.withColumnsRenamed(
        {
            "horodate": "timestamp",
            "is_vacances": "is_vacation",
            "jour_ferie": "jour férié",
        }
    )
    assert_same_rows(
        inference.score_table(started, renamed), inference.score_table(started, history)
    )
    assert ("relative_humidity_mean",) in values(
        started.read_report("lacking_features"), "feature"
    )


def test_cycle_retries_skips_and_resumes_without_duplicate_writes(
    started, tables, data_dir, monkeypatch
):
    started.snapshots(CONSUMPTION.name).adopt(tables.path("train_history"), PREPARED)
    cycle = DailyCycle(started, tables, NOW)

    def inject_failures_after_stage(stage: str, n_failures: int) -> None:
        run_stage = getattr(cycle, stage)
        failures = iter(range(n_failures))

        def run_flaky_stage() -> dict:
            result = run_stage()
            if next(failures, None) is not None:
                raise RuntimeError("stopped for the test")
            return result

        monkeypatch.setattr(cycle, stage, run_flaky_stage)

    for stage, n_failures in {
        "ingest": 1,
        "prepare": 2,
        "monitor": 1,
        "train": 1,
        "infer": 1,
    }.items():
        inject_failures_after_stage(stage, n_failures)
    with pytest.raises(CycleError):
        cycle.run()
    assert cycle.statuses() == dict(
        zip(
            STAGES,
            ["done", "done", "failed", "skipped", "skipped", "done"],
            strict=True,
        )
    )

    summary = cycle.run()
    assert_same_rows(summary, run_sql(DAILY_CYCLE, data_dir))
    assert_same_rows(DailyCycle(started, tables, NOW).run(), summary)
    assert (started.store.version().number, started.registry.version().number) == (3, 3)
    new_versions = started.registry.read().join(
        tables["model_versions"], "run_id", "anti"
    )
    assert values(new_versions, "entity_id") == values(
        summary.where("retrain"), "entity_id"
    )
    store = started.store.read()
    assert (
        not store.where("file_id IS NOT NULL").isEmpty()
        and not store.where("target_timestamp > '2024-05-10'").isEmpty()
    )
