"""DataFrame transformations shared across operators."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, max_by, stack, struct
from pyspark.sql.types import BooleanType, NumericType, TimestampNTZType

from metercast.functions.values import (
    quote_identifier,
    array_literal,
    finite_or_null,
    alias_columns,
    quoted,
)
from metercast.operators.columns import require_columns
from metercast.schemas import CORE_COLUMNS
from metercast.session import estimate_size_bytes

FIXED_WIDTH_TYPES = (NumericType, BooleanType, TimestampNTZType)
SMALL_INPUT_BYTES_PER_CORE = 2 * 1024**2


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune joins and unions with it."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>))").limit(
        0
    )


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown on them to avoid re-evaluation.

    Spark inlines a projected expression into every downstream filter, repeating expensive work such as parsing.
    Filters on a generator's output are not pushed down; filters on other columns still are.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.select(
        *passthrough_cols, stack(lit(1), *columns.values()).alias(*columns)
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores ahead of expensive per-row work.

    Text compresses so well that a few megabytes, too little for Spark to split, can take seconds to parse.
    Large or streaming DataFrames are returned unchanged.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = (
        not rows.isStreaming
        and estimate_size_bytes(rows) < n_cores * SMALL_INPUT_BYTES_PER_CORE
    )
    return rows.repartition(n_cores) if is_small else rows


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], *order_by: str, **extra_aggs: Column
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `order_by` values.

    `extra_aggs` are computed over all rows of each key. Tied rows must be exact duplicates.
    Fixed-width types use a hash aggregation; strings and arrays are faster with a top-1 window.
    Either way, Spark keeps one row per key and task before the shuffle.
    """
    value_types = {
        field.name: field.dataType for field in rows.schema if field.name not in keys
    }
    if extra_aggs or (
        len(order_by) == 1
        and all(isinstance(dtype, FIXED_WIDTH_TYPES) for dtype in value_types.values())
    ):
        sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
        return rows.groupBy(*keys).agg(
            *(max_by(name, sort_key).alias(name) for name in value_types),
            *alias_columns(extra_aggs),
        )
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    )
    return (
        rows.withColumn("_place", row_number)
        .filter(col("_place") == 1)
        .select(*keys, *value_types)
    )


def replace_non_finite_with_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinities with null, so that null is the only missing value in `columns`."""
    float_cols = _floating_columns(rows)
    return rows.withColumns(
        {name: finite_or_null(quoted(name)) for name in columns if name in float_cols}
    )


def is_complete(rows: DataFrame, columns: Sequence[str] = CORE_COLUMNS) -> Column:
    """Build a predicate that none of `columns` is null, NaN or infinite, suitable for Parquet pushdown."""
    require_columns(rows.columns, columns)
    float_cols = _floating_columns(rows)
    finite_template = "{0} > double('-inf') AND {0} < double('inf')"
    not_null_checks = [f"{quote_identifier(name)} IS NOT NULL" for name in columns]
    return expr(
        " AND ".join(
            not_null_checks
            + [
                finite_template.format(quote_identifier(name))
                for name in columns
                if name in float_cols
            ]
        )
    )


def drop_incomplete_rows(
    rows: DataFrame, columns: Sequence[str] = CORE_COLUMNS
) -> DataFrame:
    return rows.filter(is_complete(rows, columns))


def aggregate_per_column(
    rows: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    build_aggs: Callable[[Column], Mapping[str, Column]],
    label_col: str = "column_name",
) -> DataFrame:
    """Compute the same aggregates for several columns in one pass, returning one row per group and column."""
    wide = rows.groupBy(*by).agg(
        *(
            struct(*alias_columns(build_aggs(quoted(name)))).alias(name)
            for name in columns
        )
    )
    long = wide.unpivot(
        list(by), [quoted(name) for name in columns], label_col, "_measures"
    )
    return long.select(*by, label_col, "_measures.*")


def unpivot_by_index(
    rows: DataFrame, keys: Sequence[str], column_groups: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Unpivot to one row per input row and column group.

    Each column group is identified by its `index`, which is much cheaper to group by than a name.
    """
    stack_args = (
        value
        for index, group in enumerate(column_groups)
        for value in (lit(index), *group.values())
    )
    return rows.select(
        *keys,
        stack(lit(len(column_groups)), *stack_args).alias("index", *column_groups[0]),
    )


def name_at_index(names: Sequence[str]) -> Column:
    return array_literal(names)[col("index")]


def unpivot_metrics(
    rows: DataFrame, keys: Sequence[str], metrics: Mapping[str, Column]
) -> DataFrame:
    """Unpivot metrics into `metric_name` and `metric_value`; booleans become 0 or 1."""
    wide = rows.select(
        *keys, *(value.cast("double").alias(name) for name, value in metrics.items())
    )
    return wide.unpivot(list(keys), list(metrics), "metric_name", "metric_value")


def _floating_columns(rows: DataFrame) -> set[str]:
    return {name for name, dtype in rows.dtypes if dtype in ("double", "float")}
