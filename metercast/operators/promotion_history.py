"""Replay the promotion rule over version histories of any length.

Each version is compared with the champion resulting from all earlier versions. A parallel prefix scan
avoids looping over a meter's entire history. Each segment of history is summarized by its transitions
(the `upsets` column). A transition pairs a version that could be the first to beat an incoming champion
(`opener`) with the resulting champion at the end of the segment (`closer`). Only a version with the best
value so far for its metric can start a transition, so there are few of them.

Segments are combined in blocks up a tree, and champions are propagated back down. No task holds more
than one block per row, and a history that fits in one block needs a single shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    exists,
    forall,
    get,
    inline,
    lit,
    shiftright,
    sort_array,
    struct,
    transform,
)

from metercast.functions.values import is_true
from metercast.operators.promotion import METRIC_PRIORITY, beats_champion, contender

BLOCK_BITS = 7
CONTENDER_TYPE = "struct<version_no: bigint, losses: array<double>, metric: int>"
TRANSITIONS_TYPE = f"array<struct<opener: {CONTENDER_TYPE}, closer: {CONTENDER_TYPE}>>"


def replay_promotions(
    versions: DataFrame,
    metrics: Sequence[str] = METRIC_PRIORITY,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Return whether each version is promoted, along with the champion before and after it."""
    min_version, max_version = versions.agg(
        F.min("version_no"), F.max("version_no")
    ).first()
    min_version = min_version or 0
    max_version = max_version or 0
    leaf_transitions = array(
        struct(col("contender").alias("opener"), col("contender").alias("closer"))
    )
    segments = versions.withColumn("contender", contender(metrics)).select(
        "entity_id",
        (col("version_no") - min_version).alias("position"),
        leaf_transitions.cast(TRANSITIONS_TYPE).alias("upsets"),
    )
    version = col("upsets")[0]["opener"]
    champion = col("champion")
    return _with_champions(
        segments, (max_version - min_version).bit_length(), block_bits
    ).select(
        "entity_id",
        version["version_no"].alias("version_no"),
        get(lit(list(metrics)), version["metric"]).alias("metric_used"),
        champion["version_no"].alias("champion_before"),
        beats_champion(version, champion).alias("promoted"),
        _apply_transitions(champion, col("upsets"))["version_no"].alias(
            "champion_after"
        ),
    )


def _with_champions(
    segments: DataFrame, position_bits: int, block_bits: int
) -> DataFrame:
    """Add the incoming `champion` to each segment."""
    blocks = segments.groupBy(
        "entity_id", shiftright("position", block_bits).alias("block")
    ).agg(sort_array(collect_list(struct("position", "upsets"))).alias("members"))
    if position_bits <= block_bits:
        blocks = blocks.withColumn("champion", lit(None).cast(CONTENDER_TYPE))
    else:
        block_transitions = aggregate(
            "members.upsets", array().cast(TRANSITIONS_TYPE), _compose_transitions
        )
        parents = blocks.select(
            "entity_id",
            col("block").alias("position"),
            block_transitions.alias("upsets"),
        )
        block_champions = _with_champions(
            parents, position_bits - block_bits, block_bits
        )
        blocks = blocks.join(
            block_champions.drop("upsets").withColumnRenamed("position", "block"),
            ["entity_id", "block"],
        )

    def append_next_champion(champions: Column, upsets: Column) -> Column:
        return array_append(
            champions, _apply_transitions(element_at(champions, -1), upsets)
        )

    all_but_last = F.slice("members.upsets", 1, array_size("members") - 1)
    champions = aggregate(all_but_last, array("champion"), append_next_champion).alias(
        "champion"
    )
    member_fields = (
        col("members")[name].alias(name) for name in ("position", "upsets")
    )
    return blocks.select("entity_id", inline(arrays_zip(*member_fields, champions)))


def _apply_transitions(champion: Column, upsets: Column) -> Column:
    return coalesce(
        get(
            F.filter(
                upsets,
                lambda transition: beats_champion(transition["opener"], champion),
            ),
            0,
        )["closer"],
        champion,
    )


def _compose_transitions(earlier: Column, later: Column) -> Column:
    """Compose the transitions of two consecutive segments."""
    updated = transform(
        earlier,
        lambda transition: transition.withField(
            "closer", _apply_transitions(transition["closer"], later)
        ),
    )
    non_dominated = F.filter(
        later,
        lambda transition: ~exists(
            earlier, lambda other: _dominates(other, transition)
        ),
    )
    return aggregate(
        concat(updated, non_dominated),
        array().cast(TRANSITIONS_TYPE),
        _append_transition,
    )


def _append_transition(upsets: Column, last: Column) -> Column:
    """Append `last` and prune redundant transitions.

    A transition is redundant if `last` dominates it and shares its `closer` with it and every later transition.
    """

    def has_same_outcome(transition: Column) -> Column:
        return transition["closer"]["version_no"] == last["closer"]["version_no"]

    def is_needed(transition: Column, index: Column) -> Column:
        return ~(
            _dominates(last, transition)
            & forall(F.slice(upsets, index + 1, array_size(upsets)), has_same_outcome)
        )

    return array_append(F.filter(upsets, is_needed), last)


def _dominates(first: Column, second: Column) -> Column:
    """Return whether the first transition's `opener` beats every champion that the second's does."""
    first, second = first["opener"], second["opener"]
    is_no_worse = get(first["losses"], second["metric"]) <= get(
        second["losses"], second["metric"]
    )
    return second["metric"].isNull() | is_true(
        (first["metric"] == second["metric"]) & is_no_worse
    )
