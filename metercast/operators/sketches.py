"""One-pass estimates for data too large to sort. Only sketches of bounded size are shuffled."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    when,
)

from metercast.functions.values import array_literal, finite_or_null
from metercast.operators.frames import aggregate_per_column
from metercast.operators.quality import CLASS_LIMIT

RANGE_QUANTILES = {"q01": 0.01, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}
# The rank error of a quantile sketch is at most 1 / accuracy.
QUANTILE_ACCURACY = 1000
# A distinct-count sketch keeps 2**13 hashes. It is exact up to that count, with a 1.1% standard error above it.
DISTINCT_SKETCH_BITS = 13
# Each side's sketches are merged into SKETCH_BUCKETS buckets, each summarized by SKETCH_POINTS quantile points.
SKETCH_BUCKETS = 64
SKETCH_POINTS = 500


def approximate_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float] = RANGE_QUANTILES,
) -> DataFrame:
    """Compute approximate quantiles and the exact count, min and max per group.

    Each quantile is an actual value from the group, with a rank error of at most 0.001.
    """
    summary = df.groupBy(*by).agg(
        count(value_column).alias("n_values"),
        F.min(value_column).alias("min_value"),
        percentile_approx(
            value_column, list(quantiles.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
        F.max(value_column).alias("max_value"),
    )
    estimates = (
        col("quantiles")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return summary.select(*by, "n_values", "min_value", *estimates, "max_value")


def approximate_cardinality(
    df: DataFrame, by: Sequence[str], value_column: str
) -> DataFrame:
    """Estimate the number of distinct values per group and infer the problem type.

    A theta sketch only starts estimating once it is full. Near `CLASS_LIMIT` it still holds the 64-bit
    hash of every distinct value, so the problem type is based on an exact count.
    """
    # Adding 0.0 normalizes -0.0 to 0.0.
    n_distinct = theta_sketch_estimate(
        theta_sketch_agg(col(value_column) + 0.0, DISTINCT_SKETCH_BITS)
    )
    return df.groupBy(*by).agg(
        count(value_column).alias("n_values"),
        n_distinct.alias("approx_distinct"),
        when(n_distinct < CLASS_LIMIT, "classification")
        .otherwise("regression")
        .alias("problem_type"),
    )


def approximate_ks(sides: DataFrame, features: Sequence[str]) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov statistic of each feature over all rows, to within 0.004.

    Each side is approximated by quantile points, equally weighted within each bucket. The sketch and the
    point spacing each add at most 0.001 of error to that side's CDF.
    """
    probabilities = array_literal(
        (index + 0.5) / SKETCH_POINTS for index in range(SKETCH_POINTS)
    )

    def build_sketch(value: Column) -> dict[str, Column]:
        value = finite_or_null(value.cast("double"))
        return {
            "n": count(value),
            "points": percentile_approx(value, probabilities, QUANTILE_ACCURACY),
        }

    bucketed = sides.withColumn("_lane", spark_partition_id() % SKETCH_BUCKETS)
    sketches = aggregate_per_column(
        bucketed, ["is_current", "_lane"], features, build_sketch, "feature"
    )
    points = sketches.select(
        "feature",
        when(col("is_current"), 0).otherwise(col("n")).alias("reference"),
        when(col("is_current"), col("n")).otherwise(0).alias("current"),
        explode("points").alias("value"),
    )
    # A feature has at most 2 * SKETCH_BUCKETS * SKETCH_POINTS points, regardless of the input size.
    cumulative_window = Window.partitionBy("feature").orderBy("value")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cdfs = [
        try_divide(F.sum(side).over(cumulative_window), F.sum(side).over(full_window))
        for side in ("reference", "current")
    ]
    return (
        points.withColumn("gap", F.abs(cdfs[0] - cdfs[1]))
        .filter(col("gap").isNotNull())
        .groupBy("feature")
        .agg(
            expr(f"sum(reference) div {SKETCH_POINTS}").alias("n_reference"),
            expr(f"sum(current) div {SKETCH_POINTS}").alias("n_current"),
            F.max("gap").alias("ks_estimate"),
        )
    )
