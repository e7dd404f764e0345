"""Per-meter data drift and concept drift detection in two passes over the data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, bool_or, col, collect_list, expr, struct, when

from metercast.domains import CONSUMPTION, Domain
from metercast.functions.values import alias_columns
from metercast.operators.columns import available_columns, require_columns
from metercast.operators.frames import drop_incomplete_rows, is_complete
from metercast.operators.joins import join_balanced, join_lookup
from metercast.operators.model_drift import (
    CONCEPT_DRIFT_THRESHOLD,
    forecast_measures,
    has_changed,
)
from metercast.operators.scoring import Predictor, with_prediction
from metercast.operators.sides import pivot_sides
from metercast.operators.stability import (
    PSI_THRESHOLD,
    psi_in_ranges,
    range_columns,
    range_aggregates,
)
from metercast.schemas import METER_KEY
from metercast.sources.scratch import materialize_as_parquet

# Meters without a model use the actual value multiplied by this factor as their forecast.
FALLBACK_FORECAST_FACTOR = 0.95


@dataclass(frozen=True)
class DriftLimits:
    """PSI and relative change thresholds above which drift is flagged.

    Meters with fewer than `min_current_rows` current rows are not tested.
    """

    psi: float = PSI_THRESHOLD
    relative_change: float = CONCEPT_DRIFT_THRESHOLD
    min_current_rows: int = 96


DEFAULT_LIMITS = DriftLimits()


def detect_meter_drift(
    sides: DataFrame,
    models: DataFrame,
    limits: DriftLimits = DEFAULT_LIMITS,
    domain: Domain = CONSUMPTION,
    predict: Predictor = with_prediction,
) -> DataFrame:
    """Return each meter's data, concept and overall drift flags, `model_version` and per-feature PSI (`columns`).

    Rows with a missing value in any available training column are ignored. Untested meters have null flags.
    """
    require_columns(sides.columns, ["entity_id", "horodate", "valeur"])
    training_cols = available_columns(domain.training_columns, sides)
    features = [name for name in domain.numeric_features if name in training_cols]
    if not features:
        require_columns(sides.columns, domain.numeric_features)
    scored = predict(join_lookup(sides, models, METER_KEY, "left"))
    summary = materialize_as_parquet(
        _concept_drift_and_ranges(scored, training_cols, features, limits)
    )

    feature_ranges = summary.filter("concept_drift IS NOT NULL").select(
        "entity_id", *range_columns(features)
    )
    psi = psi_in_ranges(
        join_balanced(
            drop_incomplete_rows(sides, training_cols), feature_ranges, METER_KEY
        ),
        METER_KEY,
        features,
        limits.psi,
    )
    data_drift = psi.groupBy("entity_id").agg(
        avg("psi").alias("mean_psi"),
        bool_or("drift_detected").alias("data_drift"),
        collect_list(struct("feature", "psi", "drift_detected")).alias("columns"),
    )
    return summary.join(data_drift, "entity_id", "left").selectExpr(
        *(
            "entity_id",
            "n_reference",
            "n_current",
            "mean_psi",
            "data_drift",
            "concept_drift",
        ),
        "data_drift OR concept_drift AS overall_drift",
        "model_version",
        "columns",
    )


def _concept_drift_and_ranges(
    scored: DataFrame,
    training_cols: Sequence[str],
    features: Sequence[str],
    limits: DriftLimits,
) -> DataFrame:
    fallback_forecast = col("valeur") * FALLBACK_FORECAST_FACTOR
    forecast = when(col("model_version").isNull(), fallback_forecast).otherwise(
        col("prediction")
    )
    # Group incomplete rows under a null side so their meter stays in the result without affecting its metrics.
    side = when(is_complete(scored, training_cols), col("is_current")).alias(
        "is_current"
    )
    aggregates = forecast_measures(col("valeur"), col("prediction")) | range_aggregates(
        features
    )
    model_keys = ["entity_id", "model_version"]
    per_side = (
        scored.withColumn("prediction", forecast)
        .groupBy(*model_keys, side)
        .agg(*alias_columns(aggregates))
    )

    has_enough_rows = expr(f"ref_n > 0 AND cur_n >= {limits.min_current_rows}")
    has_drifted = when(
        has_enough_rows,
        has_changed(["mean", "std", "mae", "r2"], limits.relative_change),
    )
    pivoted = pivot_sides(per_side, model_keys, need_both=False)
    return pivoted.withColumn("concept_drift", has_drifted).selectExpr(
        *model_keys,
        "concept_drift",
        "coalesce(ref_n, 0) AS n_reference",
        "coalesce(cur_n, 0) AS n_current",
        *(f"least(ref_{name}_low, cur_{name}_low) AS {name}_low" for name in features),
        *(
            f"greatest(ref_{name}_high, cur_{name}_high) AS {name}_high"
            for name in features
        ),
    )
