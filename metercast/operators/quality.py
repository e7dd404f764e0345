"""Data quality checks for training tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, try_divide, when

from metercast.functions.values import all_of, alias_columns
from metercast.operators.by_day import SERIES, repartition_by_day
from metercast.operators.columns import feature_types, require_columns
from metercast.operators.frames import (
    drop_incomplete_rows,
    is_complete,
    replace_non_finite_with_null,
)
from metercast.schemas import CORE_COLUMNS, METER_KEY, NUMERIC_COLUMNS

logger = logging.getLogger(__name__)

MAX_MISSING_PCT = 5.0
# A target with fewer distinct values than this is treated as a classification target.
CLASS_LIMIT = 20
IDENTIFYING_COLUMNS = ("row_id", "entity_id")


class ValidationError(ValueError):
    """Raised when data fails validation and must not be used or published."""


def quality_check(
    df: DataFrame,
    by: Sequence[str] = METER_KEY,
    columns: Sequence[str] = CORE_COLUMNS,
    missing_limit: float = 0.1,
    duplicate_limit: float = 0.05,
    **extra_aggs: Column,
) -> DataFrame:
    """Check that each group's missing-value and duplicate-row ratios are strictly below the limits.

    Rows are compared by value rather than by hash, and all missing values are treated as equal.
    `extra_aggs` are computed over the group's distinct rows.
    """
    require_columns(df.columns, columns)
    n_occurrences = col("count")
    n_rows = F.sum("count")
    repartitioned = repartition_by_day(
        replace_non_finite_with_null(df.select(*by, *columns), columns),
        [*by, "horodate"],
    )
    row_counts = repartitioned.groupBy(*by, SERIES, *columns).count()
    missing_per_row = sum(col(name).isNull().cast("int") for name in columns)
    ratios = row_counts.groupBy(*by).agg(
        n_rows.alias("n_rows"),
        F.sum(when(is_complete(row_counts, columns), n_occurrences).otherwise(0)).alias(
            "n_complete"
        ),
        (F.sum(n_occurrences * missing_per_row) / (n_rows * len(columns))).alias(
            "missing_ratio"
        ),
        ((n_rows - count("*")) / n_rows).alias("duplicate_ratio"),
        *alias_columns(extra_aggs),
    )
    missing_ok = col("missing_ratio") < missing_limit
    duplicates_ok = col("duplicate_ratio") < duplicate_limit
    return ratios.withColumns(
        {
            "missing_ok": missing_ok,
            "duplicates_ok": duplicates_ok,
            "is_valid": missing_ok & duplicates_ok,
        }
    )


def check_template(df: DataFrame, columns: Sequence[str] = CORE_COLUMNS) -> list[str]:
    """Raise if a template column is missing. Log and return warnings for extra columns and unexpected types."""
    require_columns(df.columns, columns)
    numeric_columns, _ = feature_types(df)
    warnings = []
    for name, dtype in df.dtypes:
        if name not in columns:
            if name not in IDENTIFYING_COLUMNS:
                warnings.append(f"Column {name} is not in the template")
        elif name in NUMERIC_COLUMNS:
            if name not in numeric_columns:
                warnings.append(f"Column {name} is {dtype}, not numeric")
        elif not dtype.startswith("timestamp" if name == "horodate" else "string"):
            warnings.append(f"Column {name} has the unexpected type {dtype}")
    for warning in warnings:
        logger.warning(warning)
    return warnings


def validate_features(
    df: DataFrame,
    by: Sequence[str] = METER_KEY,
    columns: Sequence[str] = CORE_COLUMNS,
    target: str = "valeur",
    **extra_aggs: Column,
) -> DataFrame:
    """Report missing values per group and template column.

    More than 5% missing, or any missing target, is an error; other missing values are a warning.
    `extra_aggs` are computed per group in the same pass.
    """
    check_template(df, columns)

    def check_missing(name: str) -> Column:
        n_missing = count_if(col(name).isNull())
        missing_pct = try_divide(100.0 * n_missing, count("*"))
        is_error = n_missing > 0 if name == target else missing_pct > MAX_MISSING_PCT
        severity = (
            when(is_error, "error").when(n_missing > 0, "warning").otherwise("ok")
        )
        return struct(
            n_missing.alias("n_missing"),
            missing_pct.alias("missing_pct"),
            severity.alias("severity"),
        )

    findings = {name: check_missing(name) for name in columns}
    wide_df = (
        replace_non_finite_with_null(df, columns)
        .groupBy(*by)
        .agg(*alias_columns(findings), *alias_columns(extra_aggs))
    )
    return (
        wide_df.withColumn(
            "is_valid", all_of(col(name)["severity"] != "error" for name in columns)
        )
        .unpivot(
            [*by, "is_valid", *extra_aggs], list(columns), "column_name", "finding"
        )
        .select(*by, "column_name", "finding.*", "is_valid", *extra_aggs)
    )


def target_cardinality(
    df: DataFrame, by: Sequence[str] = METER_KEY, target: str = "valeur"
) -> DataFrame:
    """Compute the exact distinct count of the target over each group's complete rows and infer the problem type."""
    value_counts = drop_incomplete_rows(df).groupBy(*by, target).count()
    return value_counts.groupBy(*by).agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_distinct"),
        when(count("*") < CLASS_LIMIT, "classification")
        .otherwise("regression")
        .alias("problem_type"),
    )
