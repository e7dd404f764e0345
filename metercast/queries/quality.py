"""Data quality queries for the training table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from metercast.operators import profiles, quality
from metercast.operators.columns import available_columns, with_standard_names
from metercast.operators.sides import split_at_cutoff
from metercast.queries.scenario import HISTORY_CUTOFF
from metercast.schemas import METER_KEY, NUMERIC_COLUMNS
from metercast.sources.tables import Tables
from metercast.sources.workspace import Workspace


def quality_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check whether each meter has under 10% missing values and under 5% duplicate rows."""
    tables = Tables(spark, data_dir)
    column_types = dict(tables.as_stored("train_history").dtypes)
    Workspace(spark, output_dir).log_run("quality_check", column_types=column_types)
    return quality.quality_check(tables["train_history"]).drop("n_complete")


def validate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values and their severity for each meter and expected column."""
    validation_df = quality.validate_features(
        with_standard_names(Tables(spark, data_dir).as_stored("train_history"))
    )
    return validation_df.withColumnRenamed("is_valid", "meter_valid")


def target_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's exact target cardinality and inferred problem type (classification or regression)."""
    return quality.target_cardinality(Tables(spark, data_dir)["train_history"])


def validation_report(
    spark: SparkSession, data_dir: str, cutoff: datetime = HISTORY_CUTOFF
) -> DataFrame:
    """Report summary statistics with exact quartiles for each numeric column in the reference and current data."""
    split_df = split_at_cutoff(
        Tables(spark, data_dir)["train_history"], "horodate", cutoff
    )
    period_label = (
        when(col("is_current"), "current").otherwise("reference").alias("side")
    )
    summary_df = (
        profiles.describe(split_df, ["is_current"], NUMERIC_COLUMNS)
        .select(period_label, "*")
        .drop("is_current")
    )
    return Workspace(spark).report("validation_report", summary_df)


def column_profile(
    spark: SparkSession, data_dir: str, cutoff: datetime = HISTORY_CUTOFF
) -> DataFrame:
    """Profile each meter's numeric columns in the reference and current data and flag those usable for drift tests."""
    split_df = split_at_cutoff(
        Tables(spark, data_dir)["train_history"], "horodate", cutoff
    )
    return profiles.column_profile(
        split_df, METER_KEY, available_columns(NUMERIC_COLUMNS, split_df)
    )
