"""Descriptive statistics of numeric columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    map_from_arrays,
    when,
)

from metercast.functions.statistics import sample_std, stable_mean
from metercast.functions.values import finite_or_null, is_true, quoted
from metercast.operators.columns import feature_types
from metercast.operators.frames import (
    replace_non_finite_with_null,
    name_at_index,
    aggregate_per_column,
    unpivot_by_index,
)
from metercast.operators.joins import join_on
from metercast.operators.ordering import with_running_totals
from metercast.operators.sides import pivot_sides, union_sides

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
# A column can show drift if its standard deviation exceeds this on either side and it is mostly non-null on both.
MIN_INFORMATIVE_STD = 1e-6
MAX_INFORMATIVE_MISSING_PCT = 50


def exact_quantiles(
    df: DataFrame, by: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of `value` per group.

    Spark's `percentile` collects a group's distinct values in a single task. This instead counts and ranks
    them across tasks, keeping only the values at the required ranks.
    """
    ranked = with_running_totals(
        df.groupBy(*by, "value").count(), by, ["value"], ["count"]
    )

    def value_at(position: Column) -> Column:
        contains_position = (col("count_upto") - col("count") <= position) & (
            position < col("count_upto")
        )
        return F.max(when(contains_position, col("value")))

    def quantile(probability: float) -> Column:
        position = (col("count_total") - 1) * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return ranked.groupBy(*by).agg(
        *(quantile(probability).alias(name) for name, probability in quantiles.items())
    )


def describe(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and exact quartiles per group and column."""

    def build_aggregates(value: Column) -> dict[str, Column]:
        value = value.cast("double")
        return {
            "n_values": count(value),
            "n_missing": count("*") - count(value),
            "mean_value": stable_mean(value),
            "std_value": sample_std(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }

    stats = aggregate_per_column(
        replace_non_finite_with_null(df, columns), by, columns, build_aggregates
    )
    value_exprs = [
        {"value": finite_or_null(quoted(name).cast("double"))} for name in columns
    ]
    values = unpivot_by_index(df, by, value_exprs).dropna(subset="value")
    quartiles = exact_quantiles(values, [*by, "index"]).withColumn(
        "column_name", name_at_index(columns)
    )
    summary = join_on(stats, quartiles, [*by, "column_name"], "left", match_nulls=True)
    return summary.select(*stats.drop("max_value").columns, *QUARTILES, "max_value")


def column_profile(
    sides: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute mean, standard deviation and missing percentage per side, and flag columns worth testing for drift."""

    def build_aggregates(value: Column) -> dict[str, Column]:
        missing_pct = 100.0 * (count("*") - count(value)) / count("*")
        return {
            "mean": stable_mean(value),
            "std": sample_std(value),
            "missing_pct": missing_pct,
        }

    summaries = aggregate_per_column(
        replace_non_finite_with_null(sides, columns),
        [*by, "is_current"],
        columns,
        build_aggregates,
    )
    has_variance = is_true(greatest("ref_std", "cur_std") > MIN_INFORMATIVE_STD)
    is_populated = (
        greatest("ref_missing_pct", "cur_missing_pct") < MAX_INFORMATIVE_MISSING_PCT
    )
    return pivot_sides(summaries, [*by, "column_name"]).withColumn(
        "is_informative", has_variance & is_populated
    )


def column_statuses(
    sides: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `n_rows` and a map of column `statuses` for each group with both reference and current rows.

    A status is 'sparse', 'constant' or 'kept'. Non-numeric columns and those that `column_profile`
    flags as informative are 'kept'.
    """
    numeric_columns = [name for name in columns if name in feature_types(sides)[0]]

    def classify_column(name: str) -> Column:
        is_sparse = 100 * count_if(
            quoted(name).isNull()
        ) >= MAX_INFORMATIVE_MISSING_PCT * count("*")
        has_variance = sample_std(quoted(name)) > MIN_INFORMATIVE_STD
        return (
            when(is_sparse, "sparse")
            .when(has_variance, "kept")
            .otherwise("constant")
            .alias(name)
        )

    # Taking the max across sides relies on alphabetical order for precedence: 'sparse' > 'kept' > 'constant'.
    statuses = array(
        *(
            F.max(quoted(name)) if name in numeric_columns else lit("kept")
            for name in columns
        )
    )
    per_side = replace_non_finite_with_null(sides, numeric_columns).groupBy(
        *by, "is_current"
    )
    per_group = (
        per_side.agg(count("*").alias("n_rows"), *map(classify_column, numeric_columns))
        .groupBy(*by)
        .agg(
            count("*").alias("n_sides"),
            F.sum("n_rows").alias("n_rows"),
            map_from_arrays(lit(list(columns)), statuses).alias("statuses"),
        )
    )
    return per_group.filter(col("n_sides") == 2).drop("n_sides")


def informative_columns(reference: DataFrame, current: DataFrame) -> list[str]:
    """Return the columns common to both DataFrames that are worth testing for drift, based on all rows."""
    sides = union_sides(reference, current)
    columns = sides.drop("is_current").columns
    status_row = column_statuses(sides, [], columns).first()
    return [
        name
        for name in columns
        if status_row is None or status_row.statuses[name] == "kept"
    ]
