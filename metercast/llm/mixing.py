"""Mix sources to target weights using Pareto order sampling.

A source's target determines the expected number of copies of each document. The integer part is always included,
and the fractional part is the inclusion probability of one extra copy. Documents are ranked by their random odds
divided by their inclusion odds, then selected in rank order until the sample reaches its target size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from metercast.operators.frames import with_columns_no_pushdown
from metercast.operators.joins import join_balanced, join_on, join_summary
from metercast.operators.ordering import with_row_numbers, with_running_totals
from metercast.sources.scratch import materialize_as_parquet

RANDOM_BITS = 52


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. `sources` holds each source's `source_size`, `target` and rank cutoff.

    A document's copy count depends only on its own row and its source's, so texts need no document-level join.
    """

    sources: DataFrame
    max_copies: int
    seed: int

    def decisions(self, units: DataFrame) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken`, `copies` and `source` for each planned unit."""
        with_copies = self._with_copies(
            units.select("doc_id", "source", "size", "preference")
        )
        sampled_size = (col("copies") * col("size")).alias("taken")
        return with_copies.select(
            "doc_id", "size", "source_size", "target", sampled_size, "copies", "source"
        )

    def sample(self, documents: DataFrame, preference: Column) -> DataFrame:
        """Return one row per sampled copy, with all columns. `preference` must match the one used for planning."""
        nested = documents.select(
            "doc_id",
            "source",
            struct("*").alias("document"),
            preference.alias("preference"),
        )
        copies = self._with_copies(nested).select(
            "document", explode(array_repeat(lit(0), col("copies")))
        )
        return copies.select("document.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        ranked = _add_pareto_ranks(df, self.sources, self.max_copies, self.seed)
        is_selected = coalesce(col("rank") <= col("last_rank"), lit(False))
        return with_columns_no_pushdown(
            ranked, copies=col("whole_copies") + is_selected.cast("int")
        )


def plan_mix(
    units: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Plan a sample of `volume` times the total size of `units`, allocated across sources by `weights`.

    `units` has `doc_id`, `source`, `size` and a positive `preference`, and is scanned several times. Within a source,
    expected copies are proportional to the preference, capped at `max_copies`. The sample size is fixed in units
    of `size`: a size of 1 gives an exact document count, while word counts put each source within half a document
    of its target. `weights` has `source` and `weight`. Each target is capped at `max_copies` times the source size,
    and the excess is redistributed to the other sources by weight.

    A null source is treated as a regular source. Sources without a positive weight or size, and documents without
    a positive preference, are not sampled. A null size counts as 0. The random odds depend only on the seed and id,
    so reruns are deterministic, and rows with duplicate or null ids are selected together if their preferences match.
    """
    units = units.select(
        "doc_id", "source", coalesce("size", lit(0)).alias("size"), "preference"
    )
    aggs = F.sum("size").alias("size"), count("*").alias("n_rows")
    groups = materialize_as_parquet(units.groupBy("source", "preference").agg(*aggs))
    sizes = groups.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum("n_rows").alias("n_rows")
    )
    targets = materialize_as_parquet(
        _compute_targets(sizes, weights, volume, max_copies)
    )

    size = col("size")
    capacities = join_balanced(
        groups, targets.select("source", "target"), ["source"], match_nulls=True
    ).select(
        "source",
        "target",
        (size * col("preference")).alias("weight"),
        (max_copies * size).alias("capacity"),
    )
    levels = materialize_as_parquet(
        join_on(
            targets,
            _solve_water_filling(capacities, ["source"]),
            ["source"],
            "left",
            match_nulls=True,
        )
    )
    cutoffs = _compute_rank_cutoffs(_add_pareto_ranks(units, levels, max_copies, seed))
    return MixPlan(
        materialize_as_parquet(
            join_on(levels, cutoffs, ["source"], "left", match_nulls=True)
        ),
        max_copies,
        seed,
    )


def cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling through `pattern` over the sources, sorted by code point with nulls last."""
    numbered = with_row_numbers(
        documents.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weights = lit([float(weight) for weight in pattern])
    return numbered.select(
        "source",
        weights[((col("place") - 1) % len(pattern)).cast("int")].alias("weight"),
    )


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    weighted = join_on(
        sizes, weights.select("source", "weight"), ["source"], "left", match_nulls=True
    )
    capacities = materialize_as_parquet(
        weighted.withColumn("capacity", max_copies * col("source_size"))
    )
    total = capacities.agg((volume * F.sum("source_size")).alias("target"))
    with_level = join_summary(
        capacities, _solve_water_filling(join_summary(capacities, total, []), []), []
    )
    share = greatest(col("level") * col("weight"), lit(0.0))
    return with_level.select(
        "source", "source_size", "n_rows", least(share, col("capacity")).alias("target")
    )


def _solve_water_filling(capacities: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """For each group, find the `level` at which min(capacity, level * weight) sums to the group's `target`.

    Rows saturate in order of capacity / weight. Assuming too few or too many saturated rows underestimates the
    level, so the solution is the maximum candidate level.
    """
    saturation_level = (col("capacity") / col("weight")).alias("brim")
    aggs = F.sum("capacity").alias("capacity"), F.sum("weight").alias("weight")
    breakpoints = (
        capacities.filter(col("weight") > 0)
        .groupBy(*group_keys, "target", saturation_level)
        .agg(*aggs)
    )
    cumulative = with_running_totals(
        breakpoints, group_keys, ["brim"], ["capacity", "weight"]
    )
    remaining_target = col("target") - (col("capacity_upto") - col("capacity"))
    unsaturated_weight = col("weight_total") - col("weight_upto") + col("weight")
    return cumulative.groupBy(*group_keys).agg(
        F.max(remaining_target / unsaturated_weight).alias("level")
    )


def _add_pareto_ranks(
    df: DataFrame, sources: DataFrame, max_copies: int, seed: int
) -> DataFrame:
    """Add the source columns, guaranteed `whole_copies` and Pareto `rank` (null if there is no fractional copy)."""
    uncapped = greatest(col("level") * col("preference"), lit(0.0))
    expected = least(uncapped, lit(float(max_copies)))
    probability = expected - floor(expected)
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), col("doc_id")), 64 - RANDOM_BITS)
    uniform = (hash_bits + 0.5) / 2**RANDOM_BITS
    rank = when(
        probability > 0, (uniform / (1 - uniform)) / (probability / (1 - probability))
    )
    joined = join_balanced(
        df, sources, ["source"], "left", match_nulls=True, sizes=sources
    )
    return joined.withColumns(
        {"whole_copies": floor(expected).cast("int"), "rank": rank}
    )


def _compute_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Find the rank cutoff that brings each source's sample size, including whole copies, closest to its target."""
    size = col("size")
    sizes_by_rank = ranked.groupBy("source", "target", "rank").agg(
        F.sum(when(col("rank").isNotNull(), size).otherwise(0)).alias("drawn"),
        F.sum(size * col("whole_copies")).alias("certain"),
    )
    cumulative = with_running_totals(
        sizes_by_rank, ["source"], ["rank"], ["drawn", "certain"]
    )
    reduces_error = col("certain_total") + col("drawn_upto") - col("drawn") / 2 < col(
        "target"
    )
    return (
        cumulative.filter(reduces_error)
        .groupBy("source")
        .agg(F.max("rank").alias("last_rank"))
    )
