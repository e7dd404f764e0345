"""Champion/challenger rules for promoting a model version to the production alias."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    explode,
    get,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from metercast.functions.statistics import error_metrics
from metercast.functions.values import is_true
from metercast.operators.frames import drop_incomplete_rows, repartition_if_small
from metercast.operators.joins import join_lookup
from metercast.operators.scoring import (
    PROD,
    Predictor,
    compile_models,
    latest_metric_value,
    versions_by_alias,
    with_prediction,
)
from metercast.schemas import METER_KEY
from metercast.sources.scratch import checkpoint_rows

# A version is compared on its primary metric: the first in this list that it logged.
METRIC_PRIORITY = ("mae", "rmse", "accuracy")
LOWER_IS_BETTER = ("mae", "mse", "rmse", "mape", "error")
# Identical models can differ in the last digits of R-squared because floating-point summation order varies.
R2_TIE_TOLERANCE = 1e-12


def contender(metrics: Sequence[str] = METRIC_PRIORITY) -> Column:
    """Build the struct used to compare versions: `version_no`, `losses` and the index of the primary `metric`.

    A loss is the logged metric value, negated if higher is better.
    """
    losses = array(*(latest_metric_value(name) * _sign(name) for name in metrics))
    metric_index = array_min(
        transform(losses, lambda loss, index: when(loss.isNotNull(), index))
    )
    return struct("version_no", losses.alias("losses"), metric_index.alias("metric"))


def beats_champion(
    challenger: Column, champion: Column, accept_ties: bool = False
) -> Column:
    """Return true if there is no champion, or if it lacks the challenger's primary metric or scores worse on it."""
    challenger_loss = get(challenger["losses"], challenger["metric"])
    champion_loss = get(champion["losses"], challenger["metric"])
    is_better = (
        challenger_loss <= champion_loss
        if accept_ties
        else challenger_loss < champion_loss
    )
    return champion.isNull() | (
        challenger_loss.isNotNull() & (champion_loss.isNull() | is_better)
    )


def promotion_decision(
    challenger: Column,
    champion: Column,
    min_improvement: Column,
    metrics: Sequence[str],
    accept_ties: bool = False,
) -> Column:
    """Return 'promoted', or the reason `challenger` does not replace `champion`."""
    return (
        when(~beats_champion(challenger, champion, accept_ties), "model_not_better")
        .when(
            _improvements(challenger, champion, metrics)[1] < min_improvement,
            "insufficient_improvement",
        )
        .otherwise("promoted")
    )


def promotion_decisions(
    versions: DataFrame,
    min_improvements: Sequence[float] = (0,),
    metrics: Sequence[str] = METRIC_PRIORITY,
    accept_ties: bool = False,
) -> DataFrame:
    """Compare each meter's latest version with production, once per minimum improvement percentage."""
    version_no = col("version_no")
    challenger = col("new")
    champion = col("prod")
    version_pairs = (
        versions.withColumn("contender", contender(metrics))
        .groupBy("entity_id")
        .agg(
            max_by("contender", version_no).alias("new"),
            max_by("contender", when(col("stage_alias") == PROD, version_no)).alias(
                "prod"
            ),
        )
    )
    improvement, improvement_pct = _improvements(challenger, champion, metrics)
    decision = promotion_decision(
        challenger, champion, col("min_improvement"), metrics, accept_ties
    )
    return version_pairs.withColumn(
        "min_improvement", explode(lit(list(min_improvements)))
    ).select(
        "entity_id",
        "min_improvement",
        challenger["version_no"].alias("new_version"),
        champion["version_no"].alias("prod_version"),
        get(lit(list(metrics)), challenger["metric"]).alias("metric_used"),
        improvement.alias("improvement"),
        improvement_pct.alias("improvement_pct"),
        decision.alias("decision"),
        when(decision == "promoted", challenger["version_no"])
        .otherwise(champion["version_no"])
        .alias("prod_after"),
    )


def backtest_challengers(
    df: DataFrame, versions: DataFrame, predict: Predictor = with_prediction
) -> DataFrame:
    """Score every version on its meter's complete rows and accept those whose R-squared is at least production's.

    Predictions from hourly models are aggregated directly after the join, so rows are never materialized
    or shuffled once per version. Versions that reference a shared model need a `predict` that has loaded it.
    """
    models = compile_models(versions, "entity_id", "version_no")
    scored = predict(
        join_lookup(repartition_if_small(drop_incomplete_rows(df)), models, METER_KEY)
    )
    metrics = error_metrics(col("valeur"), col("prediction"))
    results = checkpoint_rows(
        scored.groupBy("entity_id", "version_no").agg(
            count("*").alias("n_rows"),
            metrics["mae"].alias("mae"),
            metrics["r2"].alias("r2"),
        )
    )
    prod_versions = versions_by_alias(versions).select("entity_id", "version_no")
    prod_results = results.join(
        prod_versions, ["entity_id", "version_no"], "semi"
    ).select(
        "entity_id", col("version_no").alias("prod_version"), col("r2").alias("prod_r2")
    )
    r2_threshold = col("prod_r2") - R2_TIE_TOLERANCE * (1 - col("prod_r2"))
    return join_lookup(results, prod_results, METER_KEY, "left").select(
        *results.columns,
        is_true(col("version_no") == col("prod_version")).alias("is_prod"),
        (r2_threshold.isNull() | (col("r2") >= r2_threshold)).alias("accepted"),
    )


def _improvements(
    challenger: Column, champion: Column, metrics: Sequence[str]
) -> tuple[Column, Column]:
    """Return the change in the primary metric, as a difference and as a percentage of the champion's value."""
    sign = get(lit([_sign(name) for name in metrics]), challenger["metric"])
    new_value, prod_value = (
        get(version["losses"], challenger["metric"]) * sign
        for version in (challenger, champion)
    )
    signed_pct = when(prod_value == 0, 0.0).otherwise(
        100 * (new_value - prod_value) / F.abs(prod_value)
    )
    return new_value - prod_value, when(sign > 0, F.abs(signed_pct)).otherwise(
        signed_pct
    )


def _sign(metric: str) -> int:
    return 1 if metric.endswith(LOWER_IS_BETTER) else -1
