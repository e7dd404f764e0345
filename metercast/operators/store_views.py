"""Queries and views over the prediction store."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    datediff,
    desc,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    to_date,
)

from metercast.functions.statistics import sample_std, stable_mean
from metercast.functions.times import DAY, SLOT_DURATION, day_bounds, timestamp_literal
from metercast.functions.values import finite_or_null
from metercast.operators.ordering import (
    count_time_steps,
    with_row_numbers,
    with_running_totals,
)
from metercast.schemas import METER_KEY, STORE_KEY

TimeRange = tuple[datetime, datetime]


def latest_first() -> list[Column]:
    return [desc("target_timestamp"), desc("prediction_id")]


def in_range(between: TimeRange) -> Column:
    """Return whether the target timestamp is within the inclusive range."""
    return col("target_timestamp").between(
        timestamp_literal(between[0]), timestamp_literal(between[1])
    )


def previous_day_range(day: date) -> TimeRange:
    return day_bounds(day - DAY)


def predictions_by_date(store: DataFrame, between: TimeRange) -> DataFrame:
    """Return the rows in an inclusive time range, numbered latest first in `sort_position`."""
    return with_row_numbers(
        store.filter(in_range(between)), latest_first(), "sort_position"
    )


def create_sorted_view(
    store: DataFrame, name: str = "predictions_latest_first"
) -> DataFrame:
    """Register and return a temporary view of the whole store, sorted latest first."""
    store.orderBy(*latest_first()).createOrReplaceTempView(name)
    return store.sparkSession.table(name)


def recent_predictions(store: DataFrame, limit: int = 100) -> DataFrame:
    """Return the latest rows across all meters. Each task keeps a local top N; only the global top N are ranked."""
    row = struct(
        "target_timestamp",
        "prediction_id",
        *store.drop("target_timestamp", "prediction_id").columns
    )
    top_rows = (
        store.orderBy(*latest_first()).limit(limit).agg(collect_list(row).alias("rows"))
    )
    ranked = top_rows.select(
        posexplode(sort_array("rows", asc=False)).alias("position", "row")
    )
    return ranked.select("row.*", (col("position") + 1).alias("recency_rank"))


def recent_with_actuals(
    store: DataFrame,
    limit: int | None = 100,
    between: TimeRange | None = None,
    include_prediction: bool = True,
) -> DataFrame:
    """Return each meter's latest `limit` rows that have actuals (all if None), with their `recency_rank`."""
    value_cols = (
        ["prediction", "actual_value"] if include_prediction else ["actual_value"]
    )
    df = store.filter(col("actual_value").isNotNull()).select(*STORE_KEY, *value_cols)
    if between is not None:
        df = df.filter(in_range(between))
    # Up to this threshold, Spark applies the per-meter limit before the shuffle, so a hot key cannot overload a task.
    group_limit_threshold = int(
        store.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit is not None and limit <= group_limit_threshold:
        rank = row_number().over(
            Window.partitionBy("entity_id").orderBy(desc("target_timestamp"))
        )
    else:
        with_age = df.withColumns(
            {
                "age": timestamp_literal(datetime.max) - col("target_timestamp"),
                "rows": lit(1),
            }
        )
        df = with_running_totals(with_age, METER_KEY, ["age"], ["rows"])
        rank = col("rows_upto").cast("int")
    ranked = df.select(*STORE_KEY, rank.alias("recency_rank"), *value_cols)
    return ranked if limit is None else ranked.filter(col("recency_rank") <= limit)


def missing_actuals(
    store: DataFrame,
    today: date,
    between: TimeRange | None = None,
    model_version: str | None = None,
) -> DataFrame:
    """Return forecasts for days before `today` that have no actual value yet, with the days elapsed since."""
    is_missing_actual = col("actual_value").isNull() & col("prediction").isNotNull()
    df = store.filter(
        is_missing_actual & (col("target_timestamp") < timestamp_literal(today))
    )
    if between is not None:
        df = df.filter(in_range(between))
    if model_version is not None:
        df = df.filter(col("model_version") == model_version)
    days_waiting = datediff(lit(today), to_date("target_timestamp")).alias(
        "days_waiting"
    )
    return df.select(
        "prediction_id", *STORE_KEY, "prediction", "model_version", days_waiting
    )


def prediction_summary(store: DataFrame, by: tuple[str, ...] = METER_KEY) -> DataFrame:
    """Compute forecast counts, time span and summary statistics per meter, or for the whole store if `by` is empty."""
    predicted = finite_or_null(col("prediction"))
    return store.groupBy(*by).agg(
        count("*").alias("n_rows"),
        count(predicted).alias("n_predictions"),
        count(finite_or_null(col("actual_value"))).alias("n_actuals"),
        F.min("target_timestamp").alias("first_target"),
        F.max("target_timestamp").alias("last_target"),
        F.min(predicted).alias("min_prediction"),
        F.max(predicted).alias("max_prediction"),
        stable_mean(predicted).alias("mean_prediction"),
        sample_std(predicted).alias("std_prediction"),
    )


def irregular_steps(store: DataFrame) -> DataFrame:
    """Return each meter's time steps between forecasts other than 30 minutes, with count and first occurrence."""
    steps = count_time_steps(
        store.filter(col("prediction").isNotNull()), METER_KEY, "target_timestamp"
    )
    return steps.filter(col("step_seconds") != SLOT_DURATION.seconds)
