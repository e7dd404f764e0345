"""Exact distances between the reference and current distributions.

Rows are aggregated by value before sorting, and the CDFs are computed as running totals across
partitions, so a single group can be as large as the whole table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, greatest, lit, ln, sqrt, when

from metercast.functions.values import finite_or_null, quoted
from metercast.operators.frames import name_at_index, unpivot_by_index
from metercast.operators.ordering import with_running_totals
from metercast.operators.sides import count_by_side

# Keeps the normalized Wasserstein distance finite when the reference is constant.
MIN_REFERENCE_STD = 0.001
# Critical value of the two-sample Kolmogorov-Smirnov test at the 5% significance level.
KS_CRITICAL_VALUE = 1.358


def distribution_distances(
    counts: DataFrame, by: Sequence[str], order_by: Sequence[str] = ("value",)
) -> DataFrame:
    """Compute Kolmogorov-Smirnov, Wasserstein-1 and Jensen-Shannon distances for each group.

    `counts` is the output of `count_by_side` per `value`. Groups that lack reference or current rows are excluded.
    """
    value = col("value")
    n_reference = col("reference_total")
    n_current = col("current_total")
    weighted = counts.withColumn("mass", col("reference") * value)
    cumulative = with_running_totals(
        weighted, by, order_by, ["reference", "current", "mass"]
    )

    cdf_diff = F.abs(
        col("reference_upto") / n_reference - col("current_upto") / n_current
    )
    probabilities = col("reference") / n_reference, col("current") / n_current
    mixture = (probabilities[0] + probabilities[1]) / 2
    divergence = (
        sum(when(p > 0, p * ln(p / mixture)).otherwise(0.0) for p in probabilities) / 2
    )
    deviation = value - col("mass_total") / n_reference
    return (
        cumulative.filter((n_reference > 0) & (n_current > 0))
        .groupBy(*by)
        .agg(
            F.sum("reference").alias("n_reference"),
            F.sum("current").alias("n_current"),
            F.max(cdf_diff).alias("ks"),
            coalesce(F.sum(cdf_diff * (col("next_value") - value)), lit(0.0)).alias(
                "wasserstein"
            ),
            sqrt(greatest(F.sum(divergence), lit(0.0))).alias("jensen_shannon"),
            sqrt(F.sum(probabilities[0] * deviation * deviation)).alias(
                "reference_std"
            ),
        )
    )


def distribution_drift(sides: DataFrame, by: Sequence[str], value: Column) -> DataFrame:
    """Compute reference-to-current distances per group and flag drift with the Kolmogorov-Smirnov test."""
    distances = distribution_distances(
        count_by_side(sides.withColumn("value", value), [*by, "value"]), by
    )
    n = col("n_reference").cast("double")
    m = col("n_current").cast("double")
    is_significant = col("ks") > KS_CRITICAL_VALUE * sqrt((n + m) / (n * m))
    return distances.drop("jensen_shannon", "reference_std").withColumn(
        "drift_detected", is_significant
    )


def dataset_drift(
    sides: DataFrame,
    by: Sequence[str],
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    column_threshold: float = 0.1,
    share_threshold: float = 0.5,
) -> DataFrame:
    """Test each column for drift and flag groups whose share of drifted columns reaches `share_threshold`.

    Numeric columns use the Wasserstein distance normalized by the reference standard deviation.
    Categorical columns use the Jensen-Shannon distance.
    """
    null_value = lit(None).cast("double")
    null_label = lit(None).cast("string")
    values = [
        {"value": finite_or_null(quoted(name).cast("double")), "label": null_label}
        for name in numeric_cols
    ]
    labels = [
        {"value": null_value, "label": quoted(name).cast("string")}
        for name in categorical_cols
    ]
    keys = [*by, "index"]
    counts = count_by_side(
        unpivot_by_index(sides, [*by, "is_current"], values + labels),
        [*keys, "value", "label"],
    )
    non_null_counts = counts.filter(col("value").isNotNull() | col("label").isNotNull())

    is_numeric = col("index") < len(numeric_cols)
    normalized_wasserstein = col("wasserstein") / greatest(
        "reference_std", lit(MIN_REFERENCE_STD)
    )
    return (
        distribution_distances(non_null_counts, keys, ["value", "label"])
        .select(
            *by,
            name_at_index([*numeric_cols, *categorical_cols]).alias("column_name"),
            when(is_numeric, col("ks")).alias("ks"),
            when(is_numeric, normalized_wasserstein)
            .otherwise(col("jensen_shannon"))
            .alias("distance"),
        )
        .withColumn("column_drift", col("distance") >= column_threshold)
        .withColumn(
            "drift_share",
            avg(col("column_drift").cast("int")).over(Window.partitionBy(*by)),
        )
        .withColumn("dataset_drift", col("drift_share") >= share_threshold)
    )
