"""Aggregates and formulas for accuracy and drift metrics.

Only built-in aggregates are used, so Spark can apply partial aggregation before the shuffle and
compute shared aggregates only once.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    greatest,
    lit,
    ln,
    sqrt,
    stddev_pop,
    stddev_samp,
    transform,
    try_divide,
    var_pop,
    when,
    zip_with,
)

# Keeps a relative change finite when the reference is 0.
RELATIVE_CHANGE_FLOOR = 1e-10
# Population Stability Index: the number of bins and the proportion substituted for an empty bin.
PSI_BINS = 10
EMPTY_BIN_SHARE = 0.0001


def is_constant(value: Column) -> Column:
    return F.min(value) == F.max(value)


def stable_mean(value: Column) -> Column:
    """Return the mean, avoiding floating-point error for a constant column."""
    return when(is_constant(value), F.min(value)).otherwise(avg(value))


def population_std(value: Column) -> Column:
    """Return the population standard deviation.

    The result is exactly 0 for a constant column, where floating-point noise would look like a large relative change.
    """
    return when(is_constant(value), 0.0).otherwise(stddev_pop(value))


def sample_std(value: Column) -> Column:
    """Return the sample standard deviation: null for fewer than two values, exactly 0 for a constant column."""
    return when(is_constant(value) & (F.count(value) > 1), 0.0).otherwise(
        stddev_samp(value)
    )


def r_squared(
    ss_residual: Column, ss_total: Column, has_constant_actuals: Column
) -> Column:
    """Return R-squared, `1 - ss_residual / ss_total`. For constant actuals, return 1 for a perfect fit, else 0."""
    is_undefined = has_constant_actuals | (ss_total == 0)
    return when(is_undefined, (ss_residual == 0).cast("double")).otherwise(
        1 - ss_residual / ss_total
    )


def error_metrics(actual: Column, predicted: Column) -> dict[str, Column]:
    """Return the mae, mse, rmse and r2 aggregates over rows where `actual` is not null."""
    error = actual - predicted
    count = F.count(actual)
    ss_residual = F.sum(error * error)
    mae = try_divide(F.sum(F.abs(error)), count)
    mse = try_divide(ss_residual, count)
    return {
        "mae": mae,
        "mse": mse,
        # Enforce RMSE >= MAE, which floating-point rounding can violate when all errors are equal.
        "rmse": greatest(sqrt(mse), mae),
        "r2": r_squared(ss_residual, var_pop(actual) * count, is_constant(actual)),
    }


def relative_change(reference: Column, current: Column) -> Column:
    return F.abs(current - reference) / (F.abs(reference) + RELATIVE_CHANGE_FLOOR)


def bin_index(
    value: Column, low: Column, width: Column, first: int = 0, last: int = PSI_BINS - 1
) -> Column:
    """Return the equal-width bin index of a non-null value.

    Values on an edge fall in the upper bin, and out-of-range values are clamped to the first or last bin.
    Uses binary search over the edges `low + i * width`, because dividing by the width can misplace edge values.
    """
    if first == last:
        return lit(first)
    middle = (first + last + 1) // 2
    lower = bin_index(value, low, width, first, middle - 1)
    upper = bin_index(value, low, width, middle, last)
    return when(value >= low + width * middle, upper).otherwise(lower)


def array_total(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("bigint"), lambda acc, count: acc + count)


def bin_proportions(counts: Column, total: Column | None = None) -> Column:
    """Convert a non-empty histogram to nonzero proportions. Pass `total` to avoid recomputing the sum."""
    total = array_total(counts) if total is None else total
    return transform(
        counts, lambda count: when(count > 0, count / total).otherwise(EMPTY_BIN_SHARE)
    )


def population_stability_index(reference: Column, current: Column) -> Column:
    """Return the Population Stability Index between two `bin_proportions` arrays."""
    terms = zip_with(reference, current, lambda ref, cur: (cur - ref) * ln(cur / ref))
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)
