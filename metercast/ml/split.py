"""Deterministic train/test splits.

Random splits use a seeded hash of each row's key, so the result depends on neither the order nor the
partitioning of the input.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    lit,
    log2,
    row_number,
    signum,
    when,
    xxhash64,
)

from metercast.functions.values import parse_number
from metercast.operators.frames import drop_incomplete_rows
from metercast.operators.joins import join_lookup
from metercast.operators.ordering import with_running_totals
from metercast.operators.quality import ValidationError
from metercast.schemas import CORE_COLUMNS, METER_KEY

SEED = 42
TEST_SHARE = 0.2


def with_random_split(
    rows: DataFrame,
    test_share: float = TEST_SHARE,
    validation_share: float = 0.0,
    seed: int = SEED,
) -> DataFrame:
    """Assign `split_name` to each row independently. This avoids a shuffle, but split sizes are approximate."""
    hash_fraction = _hash_to_fraction(_row_hash(rows, seed))
    split_name = when(hash_fraction < test_share, "test").when(
        hash_fraction < test_share + validation_share, "validation"
    )
    return rows.withColumn("split_name", split_name.otherwise("train"))


def with_temporal_split(rows: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    """Add `split_name`, assigning each meter's latest ceil(n * test_share) rows to 'test'.

    Only meters with at least two distinct timestamps are split.
    """
    counted_df = with_running_totals(
        rows.withColumn("rows", lit(1)), METER_KEY, ["horodate"], ["rows"]
    )
    n_rows = col("rows_total")
    is_test = n_rows - col("rows_upto") < n_rows * lit(Decimal(str(test_share)))
    split_name = when(is_test, "test").otherwise("train")
    return counted_df.filter(n_rows > 1).select(
        *rows.columns, split_name.alias("split_name")
    )


def compute_split_cutoffs(
    rows: DataFrame,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return each meter's test cutoff: the k-th smallest of its n row hashes, where k = ceil(n * test_share).

    To avoid a full sort per meter, hashes are counted in buckets that halve in width towards the expected
    cutoff. Only the bucket containing the actual cutoff, roughly sqrt(n) hashes, is ranked.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")
    offset = _hash_to_fraction(col("ticket")) - test_share
    # 1100 exceeds the magnitude of any negative double exponent, so buckets sort in the same order as their hashes.
    bucket = coalesce(
        signum(offset) * (floor(log2(F.abs(offset))) + 1100), lit(0)
    ).cast("int")
    hashes_df = rows.select(
        "entity_id", _row_hash(rows, seed).alias("ticket")
    ).withColumn("ring", bucket)

    meter_window = Window.partitionBy("entity_id")
    bucket_size = col("count")
    n_test = ceil(
        F.sum(bucket_size).over(meter_window) * lit(Decimal(str(test_share)))
    ).cast("bigint")
    rank_in_bucket = n_test - (
        F.sum(bucket_size).over(meter_window.orderBy("ring")) - bucket_size
    )
    buckets_df = (
        hashes_df.groupBy("entity_id", "ring")
        .count()
        .withColumn("wanted", rank_in_bucket)
    )
    cutoff_buckets_df = buckets_df.filter(
        col("wanted").between(1, bucket_size)
    ).selectExpr("entity_id", "ring AS last_ring", "wanted")
    return (
        join_lookup(hashes_df, cutoff_buckets_df, METER_KEY, sizes=sizes)
        .filter("ring = last_ring")
        .withColumn("place", row_number().over(meter_window.orderBy("ticket")))
        .filter("place = wanted")
        .selectExpr("entity_id", "ticket AS _cutoff")
    )


def with_exact_split(
    rows: DataFrame,
    cutoffs_df: DataFrame,
    seed: int = SEED,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add `split_name`, keeping only the meters in `cutoffs_df`. `sizes` is passed to `join_lookup`."""
    split_name = when(_row_hash(rows, seed) <= col("_cutoff"), "test").otherwise(
        "train"
    )
    return (
        join_lookup(rows, cutoffs_df, METER_KEY, sizes=sizes)
        .withColumn("split_name", split_name)
        .drop("_cutoff")
    )


def split_complete_rows(
    rows: DataFrame,
    target: str = "valeur",
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Drop incomplete rows and apply an exact split stratified by meter. A string target is parsed first."""
    if dict(rows.dtypes)[target] == "string":
        rows = rows.withColumn(target, parse_number(col(target)))
    complete_df = drop_incomplete_rows(
        rows, [target, *(name for name in CORE_COLUMNS if name in rows.columns)]
    )
    if complete_df.isEmpty():
        raise ValidationError("No complete row is left to split")
    return with_exact_split(
        complete_df, compute_split_cutoffs(complete_df, test_share, seed), seed
    )


def filter_by_split(rows: DataFrame, split_name: str) -> DataFrame:
    return rows.filter(col("split_name") == split_name)


def get_row_key_columns(rows: DataFrame) -> list[str]:
    return ["row_id"] if "row_id" in rows.columns else ["entity_id", "horodate"]


def _row_hash(rows: DataFrame, seed: int) -> Column:
    return xxhash64(lit(seed), *get_row_key_columns(rows))


def _hash_to_fraction(row_hash: Column) -> Column:
    return row_hash / 2.0**64 + 0.5
