import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from metercast.functions import times
from metercast.functions.documents import first_line, parse_json, text_lines
from metercast.functions.statistics import bin_index, error_metrics, population_std
from metercast.functions.values import clip_positive, alias_columns, parse_number
from metercast.operators.sides import union_sides
from metercast.operators.stability import feature_psi
from tests.comparison import frame


def assert_maps(spark, data_type, column_fn, cases):
    df = frame(spark, f"x {data_type}", [(value,) for value in cases])
    assert dict(df.select("x", column_fn(col("x"))).collect()) == cases


def test_parse_number(spark):
    valid = {
        " 7 ": 7.0,
        "+.5": 0.5,
        "1e3": 1000.0,
        "5.": 5.0,
        "-12.25": -12.25,
        "1" + "0" * 20: 1e20,
    }
    invalid = dict.fromkeys(
        [
            None,
            "",
            ".",
            "12,5",
            "1d",
            "NaN",
            "inf",
            "1e999",
            "9" * 400,
            "7\n",
            "1 000",
            "٣",
        ]
    )
    assert_maps(spark, "string", parse_number, valid | invalid)


def test_parse_time_is_day_first_and_ignores_daylight_saving(strained_spark):
    valid = {
        " 03/05/2024 10:00 ": datetime(2024, 5, 3, 10),
        "03/05/2024 10:00:09": datetime(2024, 5, 3, 10, 0, 9),
        "2024-03-31T02:30": datetime(2024, 3, 31, 2, 30),
    }
    invalid = dict.fromkeys(
        [
            "2023-02-29 10:00",
            "2024-05-03 10:00Z",
            "2024-05-03",
            "0000-01-01 00:00",
            None,
        ]
    )
    assert_maps(strained_spark, "string", times.parse_time, valid | invalid)


def test_half_hour_slot_boundaries(strained_spark):
    def ts(hour, minute, *args):
        return datetime(2024, 3, 31, hour, minute, *args)

    slot_starts = {
        ts(2, 0): ts(2, 0),
        ts(2, 29, 59, 999999): ts(2, 0),
        ts(2, 30): ts(2, 30),
    }
    assert_maps(strained_spark, "timestamp_ntz", times.slot_start, slot_starts)
    next_slots = {
        ts(10, 0): ts(10, 30),
        ts(10, 29): ts(10, 30),
        ts(10, 30): ts(11, 0),
        ts(23, 45): datetime(2024, 4, 1),
    }
    assert_maps(strained_spark, "timestamp_ntz", times.next_half_hour, next_slots)


def test_day_names(spark):
    assert_maps(
        spark,
        "date",
        lambda day: times.day_name(day, "fr"),
        {date(2024, 5, 6): "Lundi", None: None},
    )


def test_clip_positive_keeps_null(spark):
    assert_maps(spark, "double", clip_positive, {-1.0: 0.0, 2.0: 2.0, None: None})


def test_parse_json_returns_null_for_malformed_input_or_schema_mismatch(spark):
    cases = {" [1, 2]\n": [1, 2], "[]": []} | dict.fromkeys(
        ["[1", "[1] more", "[1]]", "1", "{}", "", None]
    )
    assert_maps(spark, "string", lambda text: parse_json(text, "array<int>"), cases)


def test_line_parsing_skips_bom_and_empty_lines(spark):
    cases = {
        "\ufeff\r\n\na;b\r\n\nc\r": ["a;b", "c\r"],
        "a\r\r\nb": ["a\r", "b"],
        "only": ["only"],
        "\n": [],
    }
    assert_maps(spark, "string", text_lines, cases)
    assert_maps(
        spark,
        "string",
        first_line,
        {text: "".join(lines[:1]) for text, lines in cases.items()},
    )


def test_bin_index_matches_numpy_at_bin_edges(spark):
    edges = np.linspace(0.1, 0.8, 11)
    cases = {
        float(value): min(int(np.searchsorted(edges, value, "right")) - 1, 9)
        for value in [*edges, *edges[1:] - 1e-16]
    }
    assert_maps(
        spark,
        "double",
        lambda value: bin_index(value, lit(0.1), lit((0.8 - 0.1) / 10)),
        cases,
    )


@pytest.mark.parametrize(
    ("reference", "current", "expected"),
    [
        (range(10), range(10), 0.0),
        ([5, 5], [5], 0.0),
        (range(10), [*range(9), 8], 0.0999 * math.log(1000) + 0.1 * math.log(2)),
    ],
)
def test_psi_matches_known_values(spark, reference, current, expected):
    df = union_sides(
        *(
            frame(spark, "x double", [(value,) for value in sample])
            for sample in (reference, current)
        )
    )
    assert feature_psi(df, [], ["x"]).first().psi == pytest.approx(expected)


@pytest.mark.parametrize(
    ("pairs", "r2"),
    [
        ([(1, 1.1), (2, 2.2), (3, 2.7)], 0.93),
        ([(0.1, 0.1)] * 3, 1.0),
        ([(0.1, 0.1), (0.1, 0.2)], 0.0),
    ],
)
def test_r2_matches_known_values(spark, pairs, r2):
    metrics = frame(spark, "y double, p double", pairs).agg(
        *alias_columns(error_metrics(col("y"), col("p")))
    )
    assert metrics.first().r2 == pytest.approx(r2)


def test_population_std_of_constant_is_zero_across_partitions(spark):
    assert (
        spark.range(0, 1000, numPartitions=7)
        .agg(population_std(col("id") * 0 + 0.1))
        .first()[0]
        == 0.0
    )
