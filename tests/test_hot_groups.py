"""Test that skew-handling operators split large groups across tasks and match their single-task equivalents."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lead, spark_partition_id, when

from metercast.operators.joins import join_lookup, join_summary
from metercast.operators.ordering import with_row_numbers, with_running_totals
from metercast.operators.profiles import exact_quantiles
from metercast.operators.promotion_history import replay_promotions
from tests.comparison import assert_same_rows, frame, values


@pytest.fixture
def facts(strained_spark):
    """Return a skewed fact table where half the rows have key 0 and a tenth have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 10 != 1, col("id") % 97)
    return strained_spark.range(0, 8000, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(strained_spark, facts, how):
    lookup = strained_spark.range(60).select(
        (col("id") % 50).cast("int").alias("key"), col("id").alias("detail")
    )
    assert_same_rows(
        join_lookup(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


def test_salted_join_distributes_hot_key_without_broadcast(strained_spark, facts):
    joined = join_lookup(
        facts, strained_spark.range(97).toDF("key"), ["key"]
    ).withColumn("task", spark_partition_id())
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.filter("key = 0").select("task").distinct().count() > 1


def test_join_summary_is_null_safe(facts):
    joined = join_summary(facts, facts.groupBy("key").count(), ["key"])
    assert_same_rows(
        joined, facts.withColumn("count", count("*").over(Window.partitionBy("key")))
    )


def test_row_numbers_are_consecutive_across_partitions(facts):
    numbered = with_row_numbers(facts, [desc("id")], "number")
    assert_same_rows(numbered, facts.withColumn("number", 8000 - col("id")))
    assert with_row_numbers(facts.limit(0), ["id"], "number").isEmpty()


@pytest.mark.parametrize("by", [["key"], []])
def test_running_totals_match_window_functions(facts, by):
    df = facts.withColumn("weight", col("id") % 7)
    window = Window.partitionBy(*by)
    expected = df.withColumns(
        {
            "next_value": lead("id").over(window.orderBy("id")),
            "weight_upto": F.sum("weight").over(window.orderBy("id")),
            "weight_total": F.sum("weight").over(window),
        }
    )
    assert_same_rows(with_running_totals(df, by, ["id"], ["weight"]), expected)


def test_exact_quantiles_match_numpy(strained_spark):
    groups = {
        "many": np.random.default_rng(1).normal(size=2000).round(2),
        "one": [4.0],
        "two": [1.0, 2.0],
    }
    df = frame(
        strained_spark,
        "name string, value double",
        [(name, x) for name, data in groups.items() for x in data],
    )
    for name, *quartiles in exact_quantiles(df, ["name"]).collect():
        assert quartiles == pytest.approx(np.quantile(groups[name], [0.25, 0.5, 0.75]))


@pytest.mark.parametrize("block_bits", [2, 4, 10])
def test_promotion_replay_matches_sequential_implementation(spark, block_bits):
    rng = random.Random(3)
    metric_names = ("mae", "rmse", "accuracy")

    def generate_metrics(probabilities, trend):
        pairs = zip(metric_names, probabilities, strict=True)
        return {
            name: float(rng.randrange(30) + trend)
            for name, probability in pairs
            if rng.random() < probability
        }

    histories = {
        f"{probabilities} {slope}": {
            version: generate_metrics(probabilities, slope * version)
            for version in sorted(rng.sample(range(250), 120))
        }
        for probabilities in [
            (0.9, 0.9, 0.1),
            (0.3, 0.6, 0.6),
            (0.05, 0.3, 0.9),
            (0, 0, 0),
        ]
        for slope in (-1, 0, 1)
    }
    expected = []
    for meter, history in histories.items():
        champion = None
        for version, run in history.items():
            name = next(iter(run), None)
            baseline = history.get(champion, {}).get(name)
            sign = -1 if name == "accuracy" else 1
            promoted = champion is None or (
                name is not None
                and (baseline is None or sign * run[name] < sign * baseline)
            )
            expected.append(
                (
                    meter,
                    version,
                    name,
                    champion,
                    promoted,
                    version if promoted else champion,
                )
            )
            champion = expected[-1][-1]

    rows = [
        (meter, version, list(run.items()))
        for meter, history in histories.items()
        for version, run in history.items()
    ]
    schema = "entity_id string, version_no bigint, run_metrics array<struct<metric_name: string, metric_value: double>>"
    assert values(
        replay_promotions(frame(spark, schema, rows), block_bits=block_bits)
    ) == sorted(expected)
