"""Detect outages: half-hour slots in which a meter sent no readings.

Coverage is stored as runs of consecutive slots, indexed by `period_index`. Merging runs is
order-independent and idempotent, so late and duplicate readings are handled correctly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_get,
    bitwise_not,
    col,
    count_if,
    expr,
    inline,
    lead,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    transform,
)

from metercast.functions.times import SLOT_DURATION, period_index, period_start

RUN_COLUMNS = ("entity_id", "first_slot", "last_slot")
WORD_BITS = 64


def find_covered_runs(readings: DataFrame) -> DataFrame:
    """Return runs of consecutive slots that have a reading. Adjacent runs may still need merging.

    Slots are packed into 64-bit bitmaps before the shuffle, regardless of the number of readings per slot.
    """
    slots = readings.select(
        "entity_id", period_index(col("horodate"), SLOT_DURATION).alias("slot")
    )
    bitmaps = slots.groupBy(
        "entity_id", (col("slot") - col("slot") % WORD_BITS).alias("origin")
    ).agg(expr(f"bit_or(shiftleft(1L, int(slot % {WORD_BITS})))").alias("covered"))

    def find_boundary_slots(neighbour_mask: Column) -> Column:
        edges = col("covered").bitwiseAND(bitwise_not(neighbour_mask))
        bits = F.filter(
            sequence(lit(0), lit(WORD_BITS - 1)), lambda bit: bit_get(edges, bit) == 1
        )
        return transform(bits, lambda bit: col("origin") + bit)

    starts = find_boundary_slots(shiftleft("covered", 1))
    ends = find_boundary_slots(shiftrightunsigned("covered", 1))
    return bitmaps.select(
        "entity_id",
        inline(arrays_zip(starts.alias("first_slot"), ends.alias("last_slot"))),
    )


def merge_runs(runs: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent runs and add `next_slot`, the first slot of the following run.

    The number of runs per meter is bounded by the time span, not by the number of readings.
    """
    window = Window.partitionBy("entity_id").orderBy("first_slot", "last_slot")
    prev_max_slot = F.max("last_slot").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("is_apart", col("first_slot") > prev_max_slot + 1)
        .withColumn("run", count_if("is_apart").over(window))
        .groupBy("entity_id", "run")
        .agg(
            F.min("first_slot").alias("first_slot"),
            F.max("last_slot").alias("last_slot"),
        )
        .select(*RUN_COLUMNS, lead("first_slot").over(window).alias("next_slot"))
    )


def find_gaps(merged_runs: DataFrame) -> DataFrame:
    """Return the first and last uncovered slot between each pair of consecutive merged runs."""
    return merged_runs.filter(col("next_slot").isNotNull()).select(
        "entity_id",
        period_start(col("last_slot") + 1, SLOT_DURATION).alias("gap_start"),
        period_start(col("next_slot") - 1, SLOT_DURATION).alias("gap_end"),
        (col("next_slot") - col("last_slot") - 1).alias("n_slots"),
    )
