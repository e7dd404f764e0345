"""Training snapshot discovery from storage keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract, struct, when

from metercast.functions.times import parse_date
from metercast.functions.values import is_true

DATED_SNAPSHOT = r"\d{4}-\d\d-\d\d_to_(\d{4}-\d\d-\d\d)_train\.parquet\z"


def latest_snapshots(storage_keys: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the latest snapshot `key` for each group, with the end date parsed from it.

    Prefer prepared snapshots over reference ones, then dated names over undated ones, then the greatest key.
    """
    key = col("key")
    is_prepared = key.contains("/prepared/")
    is_snapshot = (
        (is_prepared | key.contains("/reference/"))
        & key.contains("train")
        & key.endswith(".parquet")
    )
    is_dated = key.contains("_to_") & key.contains("_train.parquet")
    sort_key = struct(is_prepared.alias("is_prepared"), is_dated.alias("is_dated"), key)
    return (
        storage_keys.groupBy(*by)
        .agg(F.max(when(is_snapshot, sort_key)).alias("best"))
        .select(
            *by,
            col("best.key").alias("snapshot_key"),
            is_true(~col("best.is_prepared")).alias("from_reference"),
            parse_date(regexp_extract("best.key", DATED_SNAPSHOT, 1)).alias("end_date"),
        )
    )
