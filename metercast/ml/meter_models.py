"""Per-meter regression models. All of them expect input rows without missing values."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    date_sub,
    explode,
    expr,
    greatest,
    lit,
    map_from_entries,
    percentile_approx,
    sequence,
    struct,
    to_date,
    transform,
    transform_values,
    try_element_at,
    weekday,
)

from metercast.domains import SOLAR
from metercast.functions.times import DAY_NAMES, hour_and_day, is_weekend
from metercast.functions.values import array_literal
from metercast.ml.least_squares import (
    sufficient_stat_exprs,
    cell_intercept,
    cell_means,
    compute_sufficient_stats,
    linear_term,
    solve_slopes,
)
from metercast.operators.frames import with_columns_no_pushdown
from metercast.operators.joins import join_lookup, join_summary
from metercast.operators.scoring import compile_models, with_prediction
from metercast.schemas import BASE_FEATURES, METER_KEY
from metercast.sources.scratch import checkpoint_rows

HOURS = 24
LINEAR_FEATURES = (*BASE_FEATURES, "heure", "jour")
SOLAR_FEATURES = (*SOLAR.numeric_features, "heated_radiation", "is_weekend")
# This penalty only matters for features with near-zero variance, such as precipitation in a dry first week.
LIGHT_RIDGE = 2.0


@dataclass(frozen=True)
class ModelFamily:
    """Hourly model configuration: one intercept per weekday and weekend hour, and optionally one slope per feature."""

    has_slopes: bool
    ridge: float = 0.0


FAMILIES = {
    "hourly_ridge": ModelFamily(has_slopes=True, ridge=LIGHT_RIDGE),
    "hourly_linear": ModelFamily(has_slopes=True),
    "hourly_profile": ModelFamily(has_slopes=False),
}
DEFAULT_FAMILY = "hourly_ridge"


def fit_hourly_models(
    df: DataFrame,
    features: Sequence[str] = BASE_FEATURES,
    family: ModelFamily = FAMILIES[DEFAULT_FAMILY],
) -> DataFrame:
    """Fit one model per meter in the registry format: `hour_levels`, `weekend_levels` and `weights`.

    `target_size` is the root mean square of the training targets.
    """
    features = features if family.has_slopes else ()
    stats_df = compute_sufficient_stats(
        df.withColumn("cell", hour_cell()), ["entity_id", "cell"], features
    )
    return _solve_hourly_models(stats_df, METER_KEY, features, family.ridge)


def remove_outliers(df: DataFrame, tail: float = 0.02) -> DataFrame:
    """Drop values outside the meter's [tail, 1 - tail] quantile range by more than half the width of that range."""
    quantiles_df = df.groupBy("entity_id").agg(
        percentile_approx("valeur", [tail, 1 - tail], 1000).alias("usual")
    )
    low, high = col("usual")[0], col("usual")[1]
    is_inlier = col("valeur").between(low - (high - low) / 2, high + (high - low) / 2)
    return join_lookup(df, quantiles_df, METER_KEY).filter(is_inlier).drop("usual")


def predict_walk_forward(
    df: DataFrame, min_rows: int = 96, features: Sequence[str] = BASE_FEATURES
) -> DataFrame:
    """Predict each week (starting Monday) with a model trained on all of the meter's earlier rows.

    Sufficient statistics are aggregated once per week. Their cumulative sums cover each week's expanding
    training window without duplicating rows into later weeks.
    """
    weekly_df = df.withColumn(
        "week_start", date_sub(to_date("horodate"), weekday("horodate"))
    )
    week_key = ["entity_id", "week_start"]
    additive_stats = sufficient_stat_exprs(len(features))
    stats_df = compute_sufficient_stats(
        weekly_df.withColumn("cell", hour_cell()), [*week_key, "cell"], features
    )
    # From here on each meter has 48 rows per week, regardless of its number of readings.
    stats_by_cell = map_from_entries(
        collect_list(struct("cell", struct(*additive_stats, "lowest", "highest")))
    )
    dense_stats_df = (
        stats_df.repartition("entity_id")
        .groupBy(*week_key)
        .agg(stats_by_cell.alias("sums"))
        .withColumn("cell", explode(sequence(lit(0), lit(2 * HOURS - 1))))
        .withColumn("sums", try_element_at("sums", "cell"))
        .select(*week_key, "cell", "sums.*")
    )
    history_window = (
        Window.partitionBy("entity_id", "cell")
        .orderBy("week_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_df = dense_stats_df.select(
        *week_key,
        "cell",
        *(F.sum(name).over(history_window).alias(name) for name in additive_stats),
        F.min("lowest").over(history_window).alias("lowest"),
        F.max("highest").over(history_window).alias("highest"),
    )
    fitted_df = _solve_hourly_models(
        cumulative_df.filter(col("n").isNotNull()), week_key, features, LIGHT_RIDGE
    )
    models_df = compile_models(
        fitted_df.filter(col("n_train") >= min_rows), *week_key, "n_train"
    )
    scored_df = with_prediction(join_lookup(weekly_df, models_df, week_key))
    return scored_df.select(*weekly_df.columns, "n_train", "prediction")


def fit_linear_models(df: DataFrame, min_rows: int = 1) -> DataFrame:
    """Fit OLS per meter on `LINEAR_FEATURES`, returning one row per meter and day of week with its intercept."""
    stats_df = compute_sufficient_stats(
        df.withColumns(hour_and_day(col("horodate"))),
        [*METER_KEY, "jour_de_la_semaine"],
        LINEAR_FEATURES,
    )
    cell_stats_df = checkpoint_rows(stats_df)
    slopes_df = solve_slopes(
        cell_stats_df, METER_KEY, len(LINEAR_FEATURES), n_rows=F.sum("n")
    ).filter(col("n_rows") >= min_rows)
    return join_lookup(cell_stats_df, slopes_df, METER_KEY).select(
        *("entity_id", "jour_de_la_semaine", "slopes"),
        cell_intercept(cell_means(len(LINEAR_FEATURES))).alias("level"),
        array_literal(LINEAR_FEATURES).alias("features"),
    )


def predict_linear(df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Add `prediction`, keeping only rows that have a model for their meter and day of week."""
    features_df = df.withColumns(hour_and_day(col("horodate")))
    joined_df = join_lookup(
        features_df, models_df.drop("features"), [*METER_KEY, "jour_de_la_semaine"]
    )
    prediction = col("level") + linear_term([col(name) for name in LINEAR_FEATURES])
    return joined_df.select(*df.columns, prediction.alias("prediction"))


def fit_solar_models(df: DataFrame) -> DataFrame:
    """Fit one regression per meter on solar, weather and calendar features. Time of day is not a feature."""
    stats_df = compute_sufficient_stats(
        _with_solar_features(df), METER_KEY, SOLAR_FEATURES
    )
    n_features = len(SOLAR_FEATURES)
    return solve_slopes(
        stats_df,
        METER_KEY,
        n_features,
        LIGHT_RIDGE,
        means=any_value(cell_means(n_features)),
    ).select(
        "entity_id",
        "slopes",
        cell_intercept(col("means")).alias("level"),
        array_literal(SOLAR_FEATURES).alias("features"),
    )


def predict_solar(df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Add `prediction`, clipped at zero. Meters without a model fall back to the mean coefficients of all models."""
    mean_slopes = array(
        *(avg(col("slopes")[index]) for index in range(len(SOLAR_FEATURES)))
    )
    fallback_df = models_df.agg(
        avg("level").alias("typical_level"), mean_slopes.alias("typical_slopes")
    )
    with_models_df = join_lookup(
        _with_solar_features(df),
        models_df.select("entity_id", "level", "slopes"),
        METER_KEY,
        "left",
    )
    joined_df = join_summary(with_models_df, fallback_df, []).withColumn(
        "slopes", coalesce("slopes", "typical_slopes")
    )
    prediction = coalesce("level", "typical_level") + linear_term(
        [col(name) for name in SOLAR_FEATURES]
    )
    return joined_df.select(
        *df.columns, greatest(prediction, lit(0.0)).alias("prediction")
    )


def hour_cell() -> Column:
    """Return the hour bucket of `horodate`: 0 to 23 on weekdays, 24 to 47 on weekends."""
    return F.hour("horodate") + is_weekend(col("horodate")).cast("int") * HOURS


def _solve_hourly_models(
    stats_df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    ridge: float,
) -> DataFrame:
    """Solve one hourly model per group from its sufficient statistics.

    An hour with no data falls back to the same hour of the other day type (weekday or weekend), then to
    the median intercept.
    """
    n_features = len(features)
    slopes_df = solve_slopes(
        stats_df,
        group_cols,
        n_features,
        ridge,
        n_train=F.sum("n"),
        target_size=expr(f"sqrt(sum(product_{n_features}_{n_features}) / sum(n))"),
        cells=map_from_entries(collect_list(struct("cell", cell_means(n_features)))),
    )
    intercepts_df = with_columns_no_pushdown(
        slopes_df,
        levels=transform_values("cells", lambda _, means: cell_intercept(means)),
    )
    with_median_df = intercepts_df.withColumn(
        "middle_level", expr("sort_array(map_values(levels))[int(size(levels) / 2)]")
    )

    def build_hourly_intercepts(primary_offset: int, fallback_offset: int) -> Column:
        def get_intercept(hour: Column) -> Column:
            return coalesce(
                *(
                    try_element_at("levels", hour + offset)
                    for offset in (primary_offset, fallback_offset)
                ),
                "middle_level",
            )

        return transform(sequence(lit(0), lit(HOURS - 1)), get_intercept)

    feature_names = array_literal(features).cast("array<string>")
    return with_median_df.select(
        *group_cols,
        "n_train",
        "target_size",
        build_hourly_intercepts(0, HOURS).alias("hour_levels"),
        build_hourly_intercepts(HOURS, 0).alias("weekend_levels"),
        arrays_zip(feature_names.alias("feature"), col("slopes").alias("weight")).alias(
            "weights"
        ),
    )


def _with_solar_features(df: DataFrame) -> DataFrame:
    """Add a weekend flag and a radiation-temperature interaction term, since panels lose efficiency as they heat up."""
    weekend_names = [name for names in DAY_NAMES.values() for name in names[5:]]
    return df.withColumns(
        {
            "heated_radiation": col("solar_radiation")
            * col("temperature_2m_mean")
            / 1000,
            "is_weekend": col("jour_de_la_semaine").isin(weekend_names).cast("int"),
        }
    )
