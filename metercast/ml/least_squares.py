"""Distributed least squares fitting for millions of small models.

Each model has one intercept per *cell* (a group of rows, such as an hour or a weekday label) and one shared
slope per feature. Fitting needs only sufficient statistics, which Spark aggregates before the shuffle, so no task
holds a meter's rows in memory. Centring within cells eliminates the intercepts from the normal equations
(Frisch and Waugh, 1933), leaving a system small enough to solve with Spark array functions.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, col, expr, transform, when, zip_with

from metercast.functions.values import alias_columns, sum_columns
from metercast.operators.frames import with_columns_no_pushdown

# A feature is treated as constant or collinear when its pivot is at most this fraction of its sum of squares.
DEPENDENCE_TOLERANCE = 1e-10


def sufficient_stat_exprs(n_features: int) -> dict[str, str]:
    """Map each additive column of `compute_sufficient_stats` to its SQL. Variables are zero-indexed, with the target last."""
    variables = range(n_features + 1)
    return {
        "n": "count(*)",
        **{f"sum_{i}": f"sum(x{i})" for i in variables},
        **{
            f"product_{i}_{j}": f"sum(x{i} * x{j})"
            for i, j in combinations_with_replacement(variables, 2)
        },
    }


def compute_sufficient_stats(
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str = "valeur",
) -> DataFrame:
    """Compute the count, sums, cross products and target min/max for each model and cell, identified by `keys`."""
    variables = (
        col(name).cast("double").alias(f"x{i}")
        for i, name in enumerate([*features, target])
    )
    target_index = len(features)
    agg_exprs = {
        **sufficient_stat_exprs(target_index),
        "lowest": f"min(x{target_index})",
        "highest": f"max(x{target_index})",
    }
    return (
        rows.select(*keys, *variables)
        .groupBy(*keys)
        .agg(*(expr(sql).alias(name) for name, sql in agg_exprs.items()))
    )


def solve_slopes(
    stats: DataFrame,
    by: Sequence[str],
    n_features: int,
    ridge: float = 0.0,
    **extra_aggs: Column,
) -> DataFrame:
    """Solve for the `slopes` of each model, identified by the `by` columns, and compute `extra_aggs` over its cells.

    `ridge` is the L2 penalty on the slopes. Constant or collinear features get a slope of 0, which does not
    change the fitted values.
    """

    def scatter_sql(i: int, j: int) -> str:
        i, j = sorted((i, j))
        return f"sum(product_{i}_{j} - sum_{i} * sum_{j} / n) + {ridge if i == j else 0.0}D"

    feature_indices = range(n_features)
    equations = [
        f"array({', '.join(scatter_sql(i, j) for j in range(n_features + 1))})"
        for i in feature_indices
    ]
    pivot_thresholds = [
        f"sum(product_{i}_{i}) * {DEPENDENCE_TOLERANCE}D" for i in feature_indices
    ]
    systems = stats.groupBy(*by).agg(
        array(*map(expr, equations)).cast("array<array<double>>").alias("equations"),
        array(*map(expr, pivot_thresholds)).cast("array<double>").alias("floors"),
        expr("bool_and(lowest = highest) AS is_flat"),
        *alias_columns(extra_aggs),
    )
    solved = aggregate(
        transform("floors", lambda _, index: index),
        col("equations"),
        _gauss_jordan_step,
    )
    slopes = transform(
        solved, lambda row: when(col("is_flat"), 0.0).otherwise(row[n_features])
    )
    return with_columns_no_pushdown(systems, slopes=slopes).select(
        *by, "slopes", *extra_aggs
    )


def cell_means(n_features: int) -> Column:
    """Return a cell's target and feature means. A constant target is used directly to avoid rounding error."""
    target = f"if(lowest = highest, lowest, sum_{n_features} / n)"
    features = ", ".join(f"sum_{i} / n" for i in range(n_features))
    return expr(
        f"struct({target} AS target, CAST(array({features}) AS array<double>) AS features)"
    )


def cell_intercept(means: Column) -> Column:
    """Compute a cell's intercept from its `cell_means` and the row's `slopes`."""
    terms = zip_with("slopes", means["features"], lambda slope, mean: slope * mean)
    return aggregate(terms, means["target"], lambda acc, term: acc - term)


def linear_term(values: Sequence[Column]) -> Column:
    """Return the dot product of `values` and the row's `slopes`."""
    return sum_columns(
        col("slopes")[index] * value for index, value in enumerate(values)
    )


def _gauss_jordan_step(equations: Column, step: Column) -> Column:
    """Apply one Gauss-Jordan step. If the pivot is at or below its threshold, zero its row and skip elimination."""
    pivot_row = equations[step]
    inverse_pivot = when(
        pivot_row[step] > col("floors")[step], 1 / pivot_row[step]
    ).otherwise(0.0)

    def reduce_row(row: Column, index: Column) -> Column:
        eliminated = zip_with(
            row,
            pivot_row,
            lambda value, pivot_value: value - row[step] * pivot_value * inverse_pivot,
        )
        return when(
            index == step, transform(row, lambda value: value * inverse_pivot)
        ).otherwise(eliminated)

    return transform(equations, reduce_row)
