"""Queries that split and encode the training table, and fit models on it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from metercast.domains import CONSUMPTION, domain_named
from metercast.functions.times import date_parts, hour_and_day, timestamp_literal
from metercast.functions.values import alias_columns
from metercast.ml.fleet_models import rank_features
from metercast.ml.meter_models import DEFAULT_FAMILY
from metercast.ml.preprocessing import with_label_codes
from metercast.ml.split import split_complete_rows
from metercast.operators.columns import clean_columns
from metercast.operators.features import filter_by_domain
from metercast.operators.frames import drop_incomplete_rows
from metercast.plans import experiments, training
from metercast.queries.scenario import HISTORY_CUTOFF, NOW, create_scratch_workspace
from metercast.schemas import BASE_FEATURES
from metercast.sources.tables import Tables
from metercast.sources.workspace import Workspace

SPLIT_COLUMNS = ("row_id", "entity_id", "valeur", "split_name")
STANDARDIZED_NAMES = (
    "temperature_z",
    "humidity_z",
    "precipitation_z",
    "is_vacances_z",
    "jour_ferie_z",
)


def train_test_split(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Split each meter's complete rows 80/20 into train and test. `options` are passed to `split_complete_rows`."""
    return split_complete_rows(
        Tables(spark, data_dir)["train_history"], **options
    ).select(*SPLIT_COLUMNS)


def preprocess_features(
    spark: SparkSession, data_dir: str, cutoff: datetime = HISTORY_CUTOFF
) -> DataFrame:
    """Impute, standardize and one-hot encode all rows using a preprocessor fitted on rows before the cutoff."""
    history_df = Tables(spark, data_dir)["train_history"]
    train_df = history_df.filter(col("horodate") < timestamp_literal(cutoff))
    preprocessor = experiments.fit_preprocessor(
        Workspace(spark), train_df, [*BASE_FEATURES, "jour_de_la_semaine"]
    )
    standardized_cols = dict(
        zip(
            STANDARDIZED_NAMES,
            map(preprocessor.standardized, BASE_FEATURES),
            strict=True,
        )
    )
    encoded_df = preprocessor.with_one_hot(
        history_df, "jour_de_la_semaine", "day_onehot"
    )
    return encoded_df.select("row_id", *alias_columns(standardized_cols), "day_onehot")


def transform_new_data(
    spark: SparkSession, data_dir: str, cutoff: datetime = HISTORY_CUTOFF
) -> DataFrame:
    """Extract date parts and scale features for rows at or after the cutoff, using statistics from earlier rows."""
    df = Tables(spark, data_dir)["train_history"].select(
        "row_id", "horodate", *BASE_FEATURES
    )
    is_new = col("horodate") >= timestamp_literal(cutoff)
    train_df = clean_columns(df.filter(~is_new), ["row_id"], with_date_parts=True)
    preprocessor = experiments.fit_preprocessor(
        Workspace(spark), train_df, train_df.columns
    )
    return preprocessor.transform_raw(df.filter(is_new), keep=["row_id"])


def date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract numeric date features from each row's timestamp and label-encode its day of the week."""
    encoded_df = with_label_codes(
        Tables(spark, data_dir)["train_history"], "jour_de_la_semaine", "day_code"
    )
    time_col = col("horodate")
    date_cols = {
        **date_parts(time_col, "horodate"),
        "jour": hour_and_day(time_col)["jour"],
    }
    return encoded_df.select("row_id", *alias_columns(date_cols), "day_code")


def train_and_register(
    spark: SparkSession,
    data_dir: str,
    family: str = DEFAULT_FAMILY,
    now: datetime = NOW,
) -> DataFrame:
    """Train and register per-meter models, returning training status, holdout errors, version and promotion status."""
    tables = Tables(spark, data_dir)
    # The table contains all domains, so train every meter on the features they share.
    fleet_domain = domain_named("fleet")
    results_df = training.train_and_register(
        create_scratch_workspace(tables),
        tables["train_history"],
        now,
        family,
        fleet_domain,
    )
    return results_df.drop("decision")


def train_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression per meter with 1000+ complete rows; return metrics and temperature weight (W/degree)."""
    results_df = experiments.train_linear_models(
        Workspace(spark), Tables(spark, data_dir)["train_history"]
    )
    return results_df.select(
        "entity_id", "n_rows", "mae", "rmse", "r2", "temperature_weight"
    )


def train_forest_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one random forest for all consumption meters, then score their complete rows."""
    tables = Tables(spark, data_dir)
    scored_df = experiments.train_forest(
        Workspace(spark), tables["train_history"], tables["meters"]
    )
    return scored_df.select(*SPLIT_COLUMNS, "prediction")


def train_solar_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on solar and weather features, excluding time of day, and score all usable solar rows."""
    tables = Tables(spark, data_dir)
    scored_df = experiments.train_solar_model(
        Workspace(spark), tables["train_history"], tables["meters"]
    )
    return scored_df.select(*SPLIT_COLUMNS, "prediction")


def train_level_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and predict the load level of each complete row, for meters with fewer than 20 levels."""
    scored_df = experiments.train_level_classifier(
        Workspace(spark), Tables(spark, data_dir)["train_history"]
    )
    return scored_df.select(*SPLIT_COLUMNS, "predicted_level")


def auto_select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each domain's best linear, random forest and boosted models, and the one selected on validation data."""
    tables = Tables(spark, data_dir)
    return experiments.select_models(
        Workspace(spark), tables["train_history"], tables["meters"]
    )


def feature_importance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank weather, calendar and time features by their importance for predicting consumption."""
    tables = Tables(spark, data_dir)
    return rank_features(
        filter_by_domain(
            drop_incomplete_rows(tables["train_history"]), tables["meters"], CONSUMPTION
        )
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly retraining by scoring each row with its meter's model as of the preceding Monday."""
    scored_df = experiments.backtest_weekly_cycle(
        Workspace(spark), Tables(spark, data_dir)["train_history"]
    )
    return scored_df.select(
        "row_id", "entity_id", "week_start", "n_train", "valeur", "prediction"
    )
