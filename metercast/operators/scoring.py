"""Score rows with per-meter models from the registry.

A model is an intercept (level) for each hour of the day plus a weighted sum of features; versions trained
here have separate weekend intercepts. A term with an unknown feature or a missing weight or value adds 0.
Weights are matched to features once per model, so scoring a row is plain arithmetic in the JVM.
A version may instead reference a shared model's directory, which requires the predictor from `ml.registered`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    hour,
    lit,
    try_element_at,
    when,
)

from metercast.functions.times import is_weekend
from metercast.functions.values import clip_positive, finite_or_null, quoted
from metercast.operators.columns import require_columns, with_standard_names
from metercast.operators.frames import get_latest_per_key
from metercast.operators.joins import join_lookup
from metercast.schemas import BASE_FEATURES, METER_KEY, SOLAR_WEATHER_FEATURES

Predictor = Callable[[DataFrame], DataFrame]

PROD = "prod"
# Features that a weight can refer to. `jour` is the day of month of the row's timestamp.
SCORED_FEATURES = (*BASE_FEATURES, *SOLAR_WEATHER_FEATURES, "jour")
MODEL_COLUMNS = ("hour_levels", "weekend_levels", "model_path")
SCORE_COLUMNS = (
    "model_version",
    "prediction",
    "clipped_prediction",
    "n_features_lacking",
)


def versions_by_alias(versions: DataFrame, alias: str = PROD) -> DataFrame:
    """Return each meter's latest version with the given alias."""
    return get_latest_per_key(
        versions.filter(col("stage_alias") == alias), METER_KEY, "version_no"
    )


def latest_metric_value(metric: str) -> Column:
    """Return the last finite value that a version logged for `metric`."""
    entries = F.filter(
        "run_metrics",
        lambda entry: (entry["metric_name"] == metric)
        & finite_or_null(entry["metric_value"]).isNotNull(),
    )
    return try_element_at(entries, lit(-1))["metric_value"]


def compile_models(models: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Prepare models for scoring by summing their weights per feature into `slopes`, in `SCORED_FEATURES` order."""
    slopes = _sum_per_feature(
        _zero_if_missing("term.weight", "term.weight"), zero="0D"
    ).alias("slopes")
    return models.select(
        *extra_columns,
        *(name for name in MODEL_COLUMNS if name in models.columns),
        slopes,
    )


def models_by_alias(
    versions: DataFrame, alias: str = PROD, *extra_columns: Column
) -> DataFrame:
    """Return each meter's compiled model for the given alias, with its `model_version` and `run_id`."""
    model_version = col("version_no").cast("string").alias("model_version")
    return compile_models(
        versions_by_alias(versions, alias),
        "entity_id",
        model_version,
        "run_id",
        *extra_columns,
    )


def slope(feature: str) -> Column:
    return expr(f"slopes[{SCORED_FEATURES.index(feature)}]")


def with_prediction(rows: DataFrame) -> DataFrame:
    """Add the unclipped `prediction` to rows that contain a compiled model, `horodate` and feature columns."""
    timestamp = col("horodate")
    levels = col("hour_levels")
    if "weekend_levels" in rows.columns:
        weekend_levels = col("weekend_levels")
        levels = when(
            weekend_levels.isNotNull() & is_weekend(timestamp), weekend_levels
        ).otherwise(levels)
    intercept = coalesce(finite_or_null(get(levels, hour(timestamp))), lit(0.0))
    terms = (
        _zero_if_missing(value, f"slopes[{index}] * {value}")
        for index, value in _feature_exprs(rows).items()
    )
    return rows.withColumn("prediction", intercept + expr(" + ".join(terms)))


def score_rows(
    rows: DataFrame,
    versions: DataFrame,
    alias: str = PROD,
    predict: Predictor = with_prediction,
) -> DataFrame:
    """Score rows that have a timestamp and a model for their meter, using the features common to row and model.

    `n_features_lacking` counts the model weights that have no corresponding value in the row.
    """
    rows = with_standard_names(rows).drop(*SCORE_COLUMNS)
    require_columns(rows.columns, ["entity_id", "horodate"])
    counts = _sum_per_feature("1", zero="0").alias("term_counts"), expr(
        "coalesce(array_size(weights), 0) AS n_terms"
    )
    models = models_by_alias(versions, alias, *counts).drop("run_id")
    scored = predict(
        join_lookup(rows.filter("horodate IS NOT NULL"), models, METER_KEY)
    )
    matched_counts = (
        _zero_if_missing(value, f"term_counts[{index}]")
        for index, value in _feature_exprs(rows).items()
    )
    return scored.withColumns(
        {
            "clipped_prediction": clip_positive(col("prediction")),
            "n_features_lacking": expr(" - ".join(["n_terms", *matched_counts])),
        }
    ).select(*map(quoted, rows.columns), *SCORE_COLUMNS)


def lacking_features(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the model features missing from `rows`, with the number of versions that use each."""
    available = [
        SCORED_FEATURES[index] for index in _feature_exprs(with_standard_names(rows))
    ]
    expected = versions.select(
        explode(array_distinct("weights.feature")).alias("feature")
    )
    return (
        expected.filter(~col("feature").isin(available))
        .groupBy("feature")
        .agg(count("*").alias("n_models"))
    )


def _feature_exprs(rows: DataFrame) -> dict[int, str]:
    """Return the SQL expression for each available feature, keyed by its index in `SCORED_FEATURES`."""
    available = {name: f"try_cast({name} AS double)" for name in rows.columns} | {
        "jour": "dayofmonth(horodate)"
    }
    return {
        index: available[name]
        for index, name in enumerate(SCORED_FEATURES)
        if name in available
    }


def _zero_if_missing(value_expr: str, result_expr: str) -> str:
    return f"if(abs({value_expr}) < double('inf'), {result_expr}, 0)"


def _sum_per_feature(term_expr: str, zero: str) -> Column:
    """Sum `term_expr` over the `weights` entries of each scored feature. Each entry is bound to `term`."""
    sum_expr = f"aggregate(weights, {zero}, (total, term) -> total + if(term.feature = name, {term_expr}, {zero}))"
    return expr(
        f"transform(array{SCORED_FEATURES}, name -> coalesce({sum_expr}, {zero}))"
    )
