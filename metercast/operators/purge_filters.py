"""Filters for deleting corrupt rows from the prediction store. Comparisons with null never match."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from metercast.functions.values import any_of, is_true
from metercast.operators.frames import aggregate_per_column
from metercast.operators.store_views import TimeRange, in_range


@dataclass(frozen=True)
class PurgeFilter:
    """A filter on store rows, defined by a predicate or an arbitrarily large DataFrame of `prediction_id` values."""

    name: str
    selector: Column | DataFrame

    def mark(self, store: DataFrame, flag_column: str) -> DataFrame:
        """Add `flag_column` to the store, set to true for matching rows and false otherwise."""
        if isinstance(self.selector, Column):
            return store.withColumn(flag_column, is_true(self.selector))
        flagged_ids = self.selector.select(
            "prediction_id", lit(True).alias(flag_column)
        ).distinct()
        return store.join(flagged_ids, "prediction_id", "left").withColumn(
            flag_column, col(flag_column).isNotNull()
        )

    def matching(self, store: DataFrame) -> DataFrame:
        return self.mark(store, "_is_match").filter("_is_match").select(*store.columns)


def by_date_range(time_range: TimeRange) -> PurgeFilter:
    """Match a time range. Bounds are timestamps, so an end at midnight includes only that day's first slot."""
    return PurgeFilter("date_range", in_range(time_range))


def by_model_version(model_version: str) -> PurgeFilter:
    return PurgeFilter("model_version", col("model_version") == model_version)


def by_run_id(run_id: str | None) -> PurgeFilter:
    return PurgeFilter("run_id", col("run_id") == lit(run_id))


def null_actuals() -> PurgeFilter:
    return PurgeFilter("null_actuals", col("actual_value").isNull())


def outliers(minimum: float | None = None, maximum: float | None = None) -> PurgeFilter:
    """Match forecasts strictly outside the bounds. NaN is treated as greater than any maximum."""
    conditions = []
    if minimum is not None:
        conditions.append(col("prediction") < minimum)
    if maximum is not None:
        conditions.append(col("prediction") > maximum)
    if not conditions:
        raise ValueError("The outlier filter needs a minimum, a maximum or both")
    return PurgeFilter("outliers", any_of(conditions))


def by_ids(ids: DataFrame) -> PurgeFilter:
    return PurgeFilter("prediction_ids", ids)


def count_matches(store: DataFrame, filters: Sequence[PurgeFilter]) -> DataFrame:
    """Count the rows each filter would delete on its own, in a single pass over the store."""
    for purge_filter in filters:
        store = purge_filter.mark(store, f"_{purge_filter.name}")
    names = [purge_filter.name for purge_filter in filters]
    flagged = store.select(
        "target_timestamp", *(col(f"_{name}").alias(name) for name in names)
    )

    def build_aggregates(is_match: Column) -> dict[str, Column]:
        matched_timestamp = when(is_match, col("target_timestamp"))
        return {
            "n_matched": count_if(is_match),
            "n_left": count_if(~is_match),
            "first_target": F.min(matched_timestamp),
            "last_target": F.max(matched_timestamp),
        }

    return aggregate_per_column(flagged, [], names, build_aggregates, "filter_name")
