"""File readers and writers for meter exports, generic tables, CSV exports and clustered Parquet."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    shiftleft,
    to_date,
    trunc,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from metercast.functions.values import alias_columns, quoted, sum_columns
from metercast.operators.columns import (
    available_columns,
    require_columns,
    with_standard_names,
)
from metercast.operators.frames import replace_non_finite_with_null
from metercast.operators.joins import join_lookup
from metercast.operators.ordering import (
    POSITION_BITS,
    position_in_partition,
    with_row_numbers,
)
from metercast.schemas import EXPORT_HEADER, REQUIRED_HEADER
from metercast.sources import filesystem

logger = logging.getLogger(__name__)

CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"'}
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def read_meter_exports(
    spark: SparkSession, path: str, entity_id: str | None = None
) -> DataFrame:
    """Read semicolon-delimited exports with a common header into the `meter_readings` schema.

    `reading_id` increases with file modification time, then line order. `entity_id` is the fallback
    for files that have no meter ID column.
    """
    header = spark.read.options(**CSV_OPTIONS, sep=";").csv(path).columns
    require_columns(header, REQUIRED_HEADER)
    schema = StructType([StructField(name, StringType()) for name in header])
    raw_df = (
        spark.read.options(**CSV_OPTIONS, sep=";", enforceSchema=False)
        .schema(schema)
        .csv(path)
    )
    fields = {
        name: (
            quoted(header_name)
            if header_name in header
            else lit(entity_id if name == "entity_id" else None).cast("string")
        )
        for header_name, name in EXPORT_HEADER.items()
    }
    split_cols = {
        name: col(f"_metadata.{name}")
        for name in ("file_modification_time", "file_path", "file_block_start")
    }
    df = raw_df.select(
        *alias_columns(fields),
        *alias_columns(split_cols),
        position_in_partition().alias("position"),
    )
    # Only the file splits need sorting, because Spark reads the lines within each split in order.
    splits_df = with_row_numbers(
        raw_df.select(*alias_columns(split_cols)).distinct(),
        list(split_cols),
        "split_no",
    )
    return join_lookup(df, splits_df, list(split_cols)).select(
        (shiftleft("split_no", POSITION_BITS) + col("position")).alias("reading_id"),
        *fields,
        col("file_modification_time").cast("timestamp_ntz").alias("received_at"),
    )


def load_table(spark: SparkSession, path: str) -> DataFrame | None:
    """Load `.parquet` as Parquet, `.csv` as semicolon-delimited CSV and anything else as comma-delimited CSV.

    Undecodable bytes are replaced. Logs a warning and returns None if the file is missing or empty.
    """
    if not filesystem.exists(spark, path) or filesystem.size_in_bytes(spark, path) == 0:
        logger.warning("Nothing to load at %s", path)
        return None
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    df = spark.read.options(
        **CSV_OPTIONS, sep=";" if path.endswith(".csv") else ",", inferSchema=True
    ).csv(path)
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    return df.withColumns(
        {name: quoted(name).cast("timestamp_ntz") for name in timestamp_cols}
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row, column and missing value counts."""
    n_non_null = sum_columns(count(quoted(name)) for name in df.columns)
    return replace_non_finite_with_null(df, df.columns).agg(
        count("*").alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
        (count("*") * len(df.columns) - n_non_null).alias("n_missing_cells"),
    )


def read_columns(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the requested columns that exist in a Parquet table under any known alias, pruning all others."""
    df = with_standard_names(spark.read.parquet(path))
    return df.select(*available_columns(columns, df))


def export_csv(
    df: DataFrame, path: str, separator: str = ",", compression: str | None = None
) -> DataFrame:
    """Write UTF-8 CSV with a header to a new directory and read it back."""
    options = {**CSV_OPTIONS, "sep": separator, "timestampNTZFormat": CSV_TIME_FORMAT}
    writer = df.write.options(
        **options, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    writer.csv(path, compression=compression)
    return df.sparkSession.read.options(**options).schema(df.schema).csv(path)


def cluster_by_key(
    df: DataFrame, key_col: str, time_col: str = "horodate", days: int = 7
) -> DataFrame:
    """Repartition by key and time bucket of `days` days, then sort within partitions for writing.

    This lets readers skip row groups by key without a directory for each of millions of keys, and makes
    partial aggregation by key effective before the shuffle. Skewed keys are split by time bucket, then by size.
    """
    period_df = df.withColumn("_period", floor(unix_date(to_date(time_col)) / days))
    return (
        period_df.hint("rebalance", key_col, "_period")
        .drop("_period")
        .sortWithinPartitions(key_col, time_col)
    )


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet to a new directory and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_by_month(
    df: DataFrame, path: str, key_col: str, time_col: str = "horodate"
) -> DataFrame:
    """Write Parquet partitioned by `month=yyyy-MM-01` and clustered with `cluster_by_key`, and read it back."""
    clustered_df = cluster_by_key(df, key_col, time_col).withColumn(
        "month", trunc(to_date(time_col), "month")
    )
    clustered_df.sortWithinPartitions("month", key_col, time_col).write.partitionBy(
        "month"
    ).parquet(path)
    return df.sparkSession.read.schema(clustered_df.schema).parquet(path).drop("month")


def compute_fingerprint(df: DataFrame) -> Row:
    """Return the row count and an order-independent checksum."""
    return df.agg(
        count("*"), F.sum(xxhash64(*df.columns).cast("decimal(20, 0)"))
    ).first()
