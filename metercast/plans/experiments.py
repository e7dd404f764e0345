"""Training and evaluation jobs for experimental models outside the model registry.

Each job saves its model under `models/` in the workspace and logs its parameters and holdout metrics.
"""

from collections.abc import Sequence
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from metercast.domains import CONSUMPTION, SOLAR, Domain, domain_named
from metercast.ml.fleet_models import N_TREES, FleetModel, random_forest
from metercast.ml.level_classifier import LevelClassifier, filter_low_cardinality_meters
from metercast.ml.meter_models import (
    fit_linear_models,
    fit_solar_models,
    predict_linear,
    predict_solar,
    predict_walk_forward,
)
from metercast.ml.preprocessing import Preprocessor
from metercast.ml.selection import (
    SEARCH_SPACE,
    VALIDATION_SHARE,
    Candidate,
    SearchSpace,
    select_best_candidates,
    try_candidates,
)
from metercast.ml.split import SEED, TEST_SHARE, filter_by_split, with_random_split
from metercast.operators.accuracy import classification_metrics, regression_metrics
from metercast.operators.features import filter_by_domain
from metercast.operators.frames import drop_incomplete_rows
from metercast.operators.joins import join_for_reuse
from metercast.schemas import (
    CORE_COLUMNS,
    BASE_FEATURES,
    METER_KEY,
    SOLAR_WEATHER_FEATURES,
)
from metercast.session import run_concurrently
from metercast.sources.files import write_parquet
from metercast.sources.scratch import checkpoint_rows, materialize_as_parquet
from metercast.sources.workspace import Workspace

LEADERBOARD_SCHEMA = pa.schema(
    {
        "energy_domain": pa.string(),
        "family": pa.string(),
        "n_rows": pa.int64(),
        "validation_rmse": pa.float64(),
        "test_rmse": pa.float64(),
        "test_r2": pa.float64(),
        "is_chosen": pa.bool_(),
    }
)


def fit_preprocessor(
    workspace: Workspace, train_df: DataFrame, columns: Sequence[str]
) -> Preprocessor:
    """Fit a preprocessor on the given columns, save it, and return the reloaded instance."""
    model_dir = workspace.new_folder("models", "preprocessor")
    Preprocessor.fit(train_df.select(*columns)).save(workspace.spark, model_dir)
    return Preprocessor.load(workspace.spark, model_dir)


def train_linear_models(
    workspace: Workspace, history: DataFrame, min_rows: int = 1000
) -> DataFrame:
    """Fit one linear regression per meter with enough complete rows, and return the in-sample metrics."""
    complete_df = drop_incomplete_rows(history)
    models = write_parquet(
        fit_linear_models(complete_df, min_rows),
        workspace.new_folder("models", "linear_models"),
    )
    weights = models.groupBy("entity_id").agg(
        F.max(col("slopes")[0]).alias("temperature_weight")
    )
    metrics_df = regression_metrics(
        predict_linear(complete_df, models), METER_KEY, "valeur"
    ).withColumnRenamed("n_pairs", "n_rows")
    return metrics_df.join(weights, "entity_id")


def train_forest(
    workspace: Workspace,
    history: DataFrame,
    meters: DataFrame,
    domain: Domain = CONSUMPTION,
    max_depth: int = 6,
) -> DataFrame:
    """Train and save one random forest for the domain, then score both splits with the reloaded model."""
    split_df = with_random_split(
        filter_by_domain(drop_incomplete_rows(history), meters, domain)
    )
    train_df = filter_by_split(split_df, "train")
    if train_df.isEmpty():
        return _select_output_columns(
            split_df.withColumn("prediction", lit(0.0)), "prediction"
        )
    model_dir = workspace.new_folder("models", f"{domain.name}_forest")
    FleetModel.fit(train_df, domain, random_forest(max_depth)).save(model_dir)
    model = FleetModel.load(workspace.spark, model_dir)
    scored_df = materialize_as_parquet(
        _select_output_columns(
            model.predict(split_df, sizes=model.statistics.table), "prediction"
        )
    )
    _log_test_errors(
        workspace,
        f"{domain.name}_forest",
        scored_df,
        domain,
        model_dir,
        n_trees=N_TREES,
        max_depth=max_depth,
    )
    return scored_df


def train_solar_model(
    workspace: Workspace, history: DataFrame, meters: DataFrame
) -> DataFrame:
    """Train the solar meters' models on rows with solar weather features, and return predictions for those rows."""
    split_df = with_random_split(
        filter_by_domain(
            drop_incomplete_rows(history, [*CORE_COLUMNS, *SOLAR_WEATHER_FEATURES]),
            meters,
            SOLAR,
        )
    )
    model_dir = workspace.new_folder("models", SOLAR.model_name)
    models = write_parquet(
        fit_solar_models(filter_by_split(split_df, "train")), model_dir
    )
    scored_df = _select_output_columns(predict_solar(split_df, models), "prediction")
    _log_test_errors(workspace, SOLAR.model_name, scored_df, SOLAR, model_dir)
    return scored_df


def train_level_classifier(workspace: Workspace, history: DataFrame) -> DataFrame:
    """Train a classifier for meters with low-cardinality readings, and return their rows with `predicted_level`."""
    split_df = checkpoint_rows(
        with_random_split(filter_low_cardinality_meters(history))
    )
    train_df = filter_by_split(split_df, "train")
    if train_df.isEmpty():
        return _select_output_columns(
            split_df.withColumn("predicted_level", lit(None).cast("double")),
            "predicted_level",
        )
    model = LevelClassifier.fit(train_df)
    model_dir = workspace.new_folder("models", "level_classifier")
    model.save(model_dir)
    scored_df = checkpoint_rows(
        _select_output_columns(model.predict(split_df), "predicted_level")
    )
    metrics_df = classification_metrics(
        filter_by_split(scored_df, "test"), [], col("valeur"), col("predicted_level")
    )
    parameters = {"n_trees": N_TREES, "seed": SEED}
    workspace.log_run(
        "level_classifier",
        model=model_dir,
        parameters=parameters,
        metrics=metrics_df.first().asDict(),
    )
    return scored_df


def select_models(
    workspace: Workspace,
    history: DataFrame,
    meters: DataFrame,
    space: SearchSpace = SEARCH_SPACE,
    min_rows: int = 1000,
) -> DataFrame:
    """Tune models for each domain with enough complete rows, save its best model, and return the best per family."""
    complete_df = join_for_reuse(
        drop_incomplete_rows(history),
        meters.select("entity_id", "energy_domain"),
        METER_KEY,
    )
    split_df = with_random_split(complete_df, TEST_SHARE, VALIDATION_SHARE)
    search_tasks = (
        partial(
            try_candidates,
            split_df.filter(col("energy_domain") == name),
            domain_named(name),
            space,
        )
        for name, n_rows in sorted(
            complete_df.groupBy("energy_domain").count().collect()
        )
        if n_rows >= min_rows
    )
    candidates = list(
        chain.from_iterable(run_concurrently(workspace.spark, *search_tasks))
    )
    best_by_domain = {
        candidate.energy_domain: candidate
        for candidate in select_best_candidates(candidates, "energy_domain")
    }
    model_dirs = {
        name: workspace.new_folder("models", f"{name}_selected")
        for name in best_by_domain
    }
    for name, candidate in best_by_domain.items():
        candidate.model.save(model_dirs[name])

    def to_record(candidate: Candidate) -> dict:
        fields = {
            name: value for name, value in vars(candidate).items() if name != "model"
        }
        return {
            **fields,
            "is_chosen": best_by_domain[candidate.energy_domain] is candidate,
        }

    workspace.log_run(
        "model_selection",
        models=model_dirs,
        candidates=[to_record(entry) for entry in candidates],
    )
    leaderboard = [
        to_record(entry)
        for entry in select_best_candidates(candidates, "energy_domain", "family")
    ]
    return workspace.spark.createDataFrame(
        pa.Table.from_pylist(leaderboard, LEADERBOARD_SCHEMA)
    )


def score_with_selected(
    workspace: Workspace, df: DataFrame, meters: DataFrame, domain: Domain
) -> DataFrame:
    """Score the domain's rows that have a timestamp and all features, using the latest model from `select_models`."""
    model = FleetModel.load(
        workspace.spark,
        workspace.latest_folder("models", f"{domain.name}_selected", "model.json"),
    )
    return model.predict(
        filter_by_domain(
            drop_incomplete_rows(df, ["horodate", *BASE_FEATURES]), meters, domain
        )
    )


def backtest_weekly_cycle(workspace: Workspace, history: DataFrame) -> DataFrame:
    """Run a weekly walk-forward backtest and write metrics per meter and week to the `weekly_backtest` report."""
    scored_df = checkpoint_rows(
        _select_output_columns(
            predict_walk_forward(drop_incomplete_rows(history)),
            "week_start",
            "n_train",
            "prediction",
        )
    )
    workspace.report(
        "weekly_backtest",
        regression_metrics(scored_df, ["entity_id", "week_start"], "valeur"),
    )
    return scored_df


def _select_output_columns(scored_df: DataFrame, *result_columns: str) -> DataFrame:
    """Select the available key, label and split columns plus `result_columns`, dropping the features."""
    base_columns = (
        name
        for name in ("row_id", "entity_id", "horodate", "valeur", "split_name")
        if name in scored_df.columns
    )
    return scored_df.select(*base_columns, *result_columns)


def _log_test_errors(
    workspace: Workspace,
    run_name: str,
    scored_df: DataFrame,
    domain: Domain,
    model_dir: str,
    **parameters,
) -> None:
    metrics = (
        regression_metrics(filter_by_split(scored_df, "test"), [], "valeur")
        .first()
        .asDict()
    )
    meets_target = metrics["r2"] is not None and metrics["r2"] >= domain.r2_target
    parameters["seed"] = SEED
    workspace.log_run(
        run_name,
        model=model_dir,
        parameters=parameters,
        metrics=metrics,
        meets_target=meets_target,
    )
