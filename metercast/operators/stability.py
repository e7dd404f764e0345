"""Data drift detection using the Population Stability Index (PSI).

All features are processed together in two passes over the data, one for the bin ranges and one for the
histograms. Only aggregates are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    bool_or,
    col,
    count,
    count_if,
    expr,
    to_date,
    when,
)

from metercast.domains import CONSUMPTION, SOLAR, get_domain_setting
from metercast.functions.statistics import (
    PSI_BINS,
    array_total,
    bin_index,
    bin_proportions,
    population_stability_index,
)
from metercast.functions.values import quote_identifier, alias_columns, quoted
from metercast.operators.features import with_domain
from metercast.operators.frames import (
    drop_incomplete_rows,
    replace_non_finite_with_null,
    name_at_index,
    unpivot_by_index,
)
from metercast.operators.joins import join_lookup, join_summary
from metercast.operators.sides import count_by_side
from metercast.schemas import METER_KEY

PSI_THRESHOLD = 0.1
RANGE_BOUNDS = {"low": F.min, "high": F.max}


def range_columns(features: Sequence[str]) -> list[str]:
    return [f"{name}_{bound}" for name in features for bound in RANGE_BOUNDS]


def range_aggregates(features: Sequence[str]) -> dict[str, Column]:
    """Return the min and max aggregates for `range_columns`, which determine each feature's bin edges."""
    return {
        f"{name}_{bound}": agg_fn(quoted(name))
        for name in features
        for bound, agg_fn in RANGE_BOUNDS.items()
    }


def bin_ranges(df: DataFrame, by: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Compute the range of each feature's finite values per group."""
    return (
        replace_non_finite_with_null(df, features)
        .groupBy(*by)
        .agg(*alias_columns(range_aggregates(features)))
    )


def histograms(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute bin `counts` for each key and `feature` with values. `df` must include its `bin_ranges`."""
    bin_counts = _assign_bins(df, keys, features).groupBy(*keys, "index", "bin").count()
    return bin_counts.groupBy(*keys, name_at_index(features).alias("feature")).agg(
        _histogram("count").alias("counts")
    )


def psi_in_ranges(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    threshold: float = PSI_THRESHOLD,
) -> DataFrame:
    """Compute PSI per group and feature with both reference and current values. `df` must include its `bin_ranges`."""
    bin_counts = count_by_side(
        _assign_bins(df, [*by, "is_current"], features), [*by, "index", "bin"]
    )
    # Each group now has at most ten rows per feature. Later per-group steps reuse this partitioning.
    grouped = (bin_counts.repartition(*by) if by else bin_counts).groupBy(
        *by, name_at_index(features).alias("feature")
    )
    sizes = {side: F.sum(side) for side in ("reference", "current")}
    psi = population_stability_index(
        *(bin_proportions(_histogram(side), size) for side, size in sizes.items())
    )
    psi_df = grouped.agg(
        *(size.alias(f"n_{side}") for side, size in sizes.items()), psi.alias("psi")
    )
    return psi_df.filter("n_reference > 0 AND n_current > 0").withColumn(
        "drift_detected", col("psi") > threshold
    )


def feature_psi(
    samples: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    threshold: float = PSI_THRESHOLD,
) -> DataFrame:
    """Compute PSI per group and feature, binning over the combined reference and current range."""
    return psi_in_ranges(
        join_summary(samples, bin_ranges(samples, by, features), by),
        by,
        features,
        threshold,
    )


def summarize_feature_drift(psi_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate `feature_psi` results per group, flagging drift if any feature has drifted."""
    return psi_df.groupBy(*by).agg(
        count("*").alias("n_features"),
        count_if("drift_detected").alias("n_drifted"),
        avg("psi").alias("mean_psi"),
        F.max("psi").alias("max_psi"),
        bool_or("drift_detected").alias("drift_detected"),
    )


def detect_domain_drift(
    samples: DataFrame, meters: DataFrame, threshold: float = PSI_THRESHOLD
) -> DataFrame:
    """Detect drift per `energy_domain`, using the features configured for that domain.

    Ranges are computed per meter and then rolled up, so the samples are joined to the meter table only once.
    """
    features = list(
        dict.fromkeys(CONSUMPTION.numeric_features + SOLAR.numeric_features)
    )
    aggs = {
        f"{name}_{bound}": agg_fn(f"{name}_{bound}")
        for name in features
        for bound, agg_fn in RANGE_BOUNDS.items()
    }
    ranges = (
        bin_ranges(samples, METER_KEY, features)
        .join(meters, "entity_id")
        .groupBy("energy_domain")
        .agg(*alias_columns(aggs))
    )
    samples_with_ranges = join_lookup(
        with_domain(samples, meters), ranges, ["energy_domain"]
    )
    psi_df = psi_in_ranges(samples_with_ranges, ["energy_domain"], features, threshold)
    is_configured = array_contains(
        get_domain_setting("numeric_features"), col("feature")
    )
    return summarize_feature_drift(psi_df.filter(is_configured), ["energy_domain"])


def psi_over_time(
    samples: DataFrame,
    time_col: str,
    features: Sequence[str],
    threshold: float = PSI_THRESHOLD,
) -> DataFrame:
    """Compute PSI for each current day against the full reference sample, using the same bins for all days."""
    dated = samples.withColumn(
        "report_date", when(col("is_current"), to_date(time_col))
    )
    bin_counts = histograms(
        join_summary(dated, bin_ranges(samples, [], features), []),
        ["report_date"],
        features,
    )
    # Both windows run over aggregated histograms, one row per day and feature.
    reference = F.max(when(col("report_date").isNull(), col("counts"))).over(
        Window.partitionBy("feature")
    )
    daily_counts = bin_counts.withColumn("reference", reference).dropna(
        subset=["report_date", "reference"]
    )
    return daily_counts.select(
        "report_date",
        "feature",
        array_total(col("counts")).alias("n_values"),
        population_stability_index(
            bin_proportions(col("reference")), bin_proportions(col("counts"))
        ).alias("psi"),
    ).withColumns(
        {
            "drift_detected": col("psi") > threshold,
            "day_mean_psi": avg("psi").over(Window.partitionBy("report_date")),
        }
    )


def _assign_bins(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    def build_bin_fields(name: str) -> dict[str, Column]:
        value, low, high = (
            f"double({quote_identifier(name + suffix)})"
            for suffix in ("", "_low", "_high")
        )
        return {
            "value": expr(value),
            "low": expr(low),
            "width": expr(f"({high} - {low}) / {PSI_BINS}"),
        }

    unpivoted = drop_incomplete_rows(
        unpivot_by_index(df, keys, [build_bin_fields(name) for name in features]),
        ["value"],
    )
    return unpivoted.withColumn(
        "bin", bin_index(col("value"), col("low"), col("width"))
    )


def _histogram(count_col: str) -> Column:
    return expr(
        f"array({', '.join(f'sum(if(bin = {index}, {count_col}, 0))' for index in range(PSI_BINS))})"
    )
