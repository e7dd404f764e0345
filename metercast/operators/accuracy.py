"""Forecast accuracy metrics. A pair is a row with both a prediction and an actual value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    to_date,
    try_divide,
    try_multiply,
    unix_date,
    var_pop,
    when,
)

from metercast.domains import WeatherRule, get_domain_setting
from metercast.functions.statistics import error_metrics, r_squared
from metercast.functions.values import alias_columns
from metercast.operators.frames import drop_incomplete_rows, is_complete
from metercast.operators.joins import join_lookup
from metercast.operators.weather import with_weather
from metercast.schemas import METER_KEY

# Summary statistics for a set of pairs. Two summaries can be merged without the underlying rows.
ERROR_MOMENTS = {
    "n_pairs": "bigint",
    "error_sum": "double",
    "absolute_error": "double",
    "squared_error": "double",
    "actual_mean": "double",
    "squared_deviation": "double",
    "actual_min": "double",
    "actual_max": "double",
}


def pairs(forecasts_df: DataFrame) -> DataFrame:
    return drop_incomplete_rows(forecasts_df, ["prediction", "actual_value"])


def regression_metrics(
    df: DataFrame,
    group_cols: Sequence[str],
    actual_col: str = "actual_value",
    prediction_col: str = "prediction",
) -> DataFrame:
    """Compute the pair count, MAE, MSE, RMSE and R-squared for each group."""
    metrics = {
        "n_pairs": count("*"),
        **error_metrics(col(actual_col), col(prediction_col)),
    }
    return (
        drop_incomplete_rows(df, [actual_col, prediction_col])
        .groupBy(*group_cols)
        .agg(*alias_columns(metrics))
    )


def load_class(value: Column, bin_width: float = 500.0, n_classes: int = 10) -> Column:
    """Return the zero-based bin of a power value, clamping out-of-range values to the first or last bin."""
    return floor(least(greatest(value / bin_width, lit(0.0)), lit(n_classes - 1.0)))


def classification_metrics(
    df: DataFrame, group_cols: Sequence[str], actual: Column, predicted: Column
) -> DataFrame:
    """Compute accuracy, balanced accuracy and weighted precision, recall and F1. Division by zero yields 0."""
    confusion_df = df.groupBy(
        *group_cols, actual.alias("actual"), predicted.alias("predicted")
    ).count()
    flagged_df = confusion_df.withColumn("is_right", col("actual") == col("predicted"))
    unpivoted_df = flagged_df.unpivot(
        [*group_cols, "count", "is_right"], ["actual", "predicted"], "role", "label"
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_actual = col("role") == "actual"
    class_counts_df = unpivoted_df.groupBy(*group_cols, "label").agg(
        count_where(is_actual).alias("n_actual"),
        count_where(~is_actual).alias("n_predicted"),
        count_where(is_actual & col("is_right")).alias("n_right"),
    )
    n_actual = col("n_actual")
    n_predicted = col("n_predicted")
    n_correct = col("n_right")

    def weighted_average(score: Column) -> Column:
        return F.sum(coalesce(score, lit(0.0)) * n_actual) / F.sum(n_actual)

    accuracy = F.sum(n_correct) / F.sum(n_actual)
    return class_counts_df.groupBy(*group_cols).agg(
        F.sum(n_actual).alias("n_pairs"),
        accuracy.alias("accuracy"),
        avg(try_divide(n_correct, n_actual)).alias("balanced_accuracy"),
        weighted_average(try_divide(n_correct, n_predicted)).alias(
            "precision_weighted"
        ),
        accuracy.alias("recall_weighted"),
        weighted_average(2 * n_correct / (n_actual + n_predicted)).alias("f1_weighted"),
    )


def daily_error_summary(forecasts_df: DataFrame) -> DataFrame:
    """Compute daily fleet-wide coverage of actuals, mean values, and absolute and percentage errors.

    `relative_error_pct` divides by the signed forecast, and `mape` by the absolute actual value.
    """
    is_pair = is_complete(forecasts_df, ["prediction", "actual_value"])
    predicted = when(is_pair, col("prediction"))
    actual = when(is_pair, col("actual_value"))
    abs_error = F.abs(predicted - actual)
    return forecasts_df.groupBy(to_date("target_timestamp").alias("target_date")).agg(
        count("*").alias("n_rows"),
        count(actual).alias("n_pairs"),
        avg(predicted).alias("mean_prediction"),
        avg(actual).alias("mean_actual"),
        avg(abs_error).alias("mae"),
        avg(try_divide(100 * abs_error, predicted)).alias("relative_error_pct"),
        avg(try_divide(100 * abs_error, F.abs(actual))).alias("mape"),
    )


def error_by_weather(
    forecasts_df: DataFrame,
    meters_df: DataFrame,
    weather_df: DataFrame,
    bin_width: int = 5,
) -> DataFrame:
    """Compute bias, MAE and RMSE by domain, observed temperature bin and precipitation flag."""
    rule = WeatherRule(
        {"temperature_2m_mean": None, "precipitation_sum": None}, hold_hour=True
    )
    error = col("error")
    errors_df = pairs(forecasts_df).select(
        "entity_id",
        "target_timestamp",
        (col("prediction") - col("actual_value")).alias("error"),
    )
    with_location_df = join_lookup(
        errors_df,
        meters_df.select("entity_id", "energy_domain", "location_id"),
        METER_KEY,
    )
    with_weather_df = drop_incomplete_rows(
        with_weather(with_location_df, weather_df, rule, "target_timestamp"),
        list(rule.defaults),
    )
    return with_weather_df.groupBy(
        "energy_domain",
        try_multiply(
            floor(col("temperature_2m_mean") / bin_width), lit(bin_width)
        ).alias("band_from"),
        (col("precipitation_sum") > 0).alias("is_wet"),
    ).agg(
        count("*").alias("n_pairs"),
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
    )


def daily_error_moments(forecasts_df: DataFrame) -> DataFrame:
    """Compute `ERROR_MOMENTS` for each meter and `target_date` with at least one pair."""
    actual = col("actual_value")
    error = col("prediction") - col("actual_value")
    daily_groups = pairs(forecasts_df).groupBy(
        "entity_id", to_date("target_timestamp").alias("target_date")
    )
    return daily_groups.agg(
        count("*").alias("n_pairs"),
        F.sum(error).alias("error_sum"),
        F.sum(F.abs(error)).alias("absolute_error"),
        F.sum(error * error).alias("squared_error"),
        avg(actual).alias("actual_mean"),
        (var_pop(actual) * count("*")).alias("squared_deviation"),
        F.min(actual).alias("actual_min"),
        F.max(actual).alias("actual_max"),
    )


def merge_error_moments(moments: Column) -> Column:
    """Merge a short, non-empty array of error moments into a single struct.

    Deviations are merged around their means (Chan, Golub and LeVeque, 1979). Raw sums of squares would
    suffer catastrophic cancellation for a meter with a high mean and low variance.
    """

    def merge(acc: Column, x: Column) -> Column:
        merged = {name: acc[name] + x[name] for name in ERROR_MOMENTS}
        delta = x["actual_mean"] - acc["actual_mean"]
        weight = x["n_pairs"] / merged["n_pairs"]
        merged["actual_mean"] = acc["actual_mean"] + delta * weight
        merged["squared_deviation"] += delta * delta * acc["n_pairs"] * weight
        merged["actual_min"] = least(acc["actual_min"], x["actual_min"])
        merged["actual_max"] = greatest(acc["actual_max"], x["actual_max"])
        return struct(*alias_columns(merged))

    return aggregate(F.slice(moments, 2, array_size(moments)), moments[0], merge)


def metrics_from_moments() -> dict[str, Column]:
    """Return expressions for bias, MAE, RMSE and R-squared based on the `ERROR_MOMENTS` columns."""
    n_pairs = col("n_pairs")
    squared_error = col("squared_error")
    return {
        "bias": col("error_sum") / n_pairs,
        "mae": col("absolute_error") / n_pairs,
        "rmse": sqrt(squared_error / n_pairs),
        "r2": r_squared(
            squared_error,
            col("squared_deviation"),
            col("actual_min") == col("actual_max"),
        ),
    }


def alert_levels(
    forecasts_df: DataFrame, meters_df: DataFrame, window_days: int = 7
) -> DataFrame:
    """Compute rolling R-squared per meter and day, and assign an alert level from the domain's thresholds.

    The window runs over pre-aggregated daily moments rather than individual pairs.
    """
    rolling_window = (
        Window.partitionBy("entity_id")
        .orderBy(unix_date("target_date"))
        .rangeBetween(1 - window_days, 0)
    )
    rolling_moments_df = (
        daily_error_moments(forecasts_df)
        .withColumn("days", collect_list(struct(*ERROR_MOMENTS)).over(rolling_window))
        .select(
            "entity_id", "target_date", inline(array(merge_error_moments(col("days"))))
        )
    )
    metrics_df = rolling_moments_df.join(meters_df, "entity_id").select(
        "entity_id",
        col("target_date").alias("report_date"),
        "energy_domain",
        "n_pairs",
        metrics_from_moments()["r2"].alias("r2"),
    )
    return metrics_df.withColumn("alert_level", alert_level(col("r2")))


def alert_level(r2: Column) -> Column:
    """Classify `r2` as 'critical', 'warning' or 'ok' using the thresholds for the row's `energy_domain`."""
    is_critical = r2 < get_domain_setting("r2_critical")
    is_warning = r2 < get_domain_setting("r2_warning")
    return when(is_critical, "critical").when(is_warning, "warning").otherwise("ok")
