"""Edge-case tests for the built-in queries, using small synthetic datasets and hand-computed expected results."""

import json
import math
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metercast.operators.columns import MissingColumnsError
from metercast.operators.drift_report import informative_drift
from metercast.queries.catalog import all_queries
from metercast.schemas import TABLE_SCHEMAS
from tests.comparison import frame, values

NAN, INF = math.nan, math.inf
# Timestamps in the reference and current periods, respectively, for both the training table and the prediction store.
EARLY = datetime(2024, 3, 20)
LATE = datetime(2024, 4, 24)
METERS = [
    {"entity_id": "a", "energy_domain": "consumption"},
    {"entity_id": "s", "energy_domain": "solar_production"},
]


@pytest.fixture
def check(spark, tmp_path):
    def run_and_compare(
        query: str, expected: list[tuple], **tables: list[dict]
    ) -> None:
        for name, rows in tables.items():
            schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet"
            )
        expected_approx = [
            [pytest.approx(cell) if isinstance(cell, float) else cell for cell in row]
            for row in expected
        ]
        assert (
            list(map(list, values(all_queries()[query](spark, str(tmp_path)))))
            == expected_approx
        )

    return run_and_compare


def stored(start: datetime, *pairs: tuple, entity_id: str = "a") -> list[dict]:
    """Build prediction store rows from (prediction, actual value) pairs at one-minute intervals."""
    return [
        {
            "entity_id": entity_id,
            "target_timestamp": start + timedelta(minutes=n),
            "prediction": p,
            "actual_value": a,
        }
        for n, (p, a) in enumerate(pairs)
    ]


def make_history_rows(
    timestamp: datetime, entity_id: str = "a", **columns: list
) -> list[dict]:
    rows = (
        dict(zip(columns, row_values, strict=True))
        for row_values in zip(*columns.values(), strict=True)
    )
    return [{"entity_id": entity_id, "horodate": timestamp, **row} for row in rows]


def test_drift_is_computed_only_for_informative_columns(spark):
    schema = "entity_id string, valeur double, precipitation_sum double, is_vacances int, cloud_cover double"
    reference_df = frame(
        spark,
        schema,
        [("a", 0, 1, 0, 5), ("a", 20, NAN, 0, 6), ("one-sided", 1, 1, 1, 1)],
    )
    current_df = frame(spark, schema, [("a", 5, 1, 1, 5), ("a", 5, 2, 1, 6)]).drop(
        "cloud_cover"
    )
    report_df = informative_drift(reference_df, current_df).where(
        "status <> 'not_shared' OR column_name = 'cloud_cover'"
    )
    assert values(report_df) == [
        ("a", "cloud_cover", "not_shared", None, None, None, 1.0, True),
        ("a", "is_vacances", "constant", None, None, None, 1.0, True),
        ("a", "precipitation_sum", "sparse", None, None, None, 1.0, True),
        ("a", "valeur", "kept", 0.5, 1.0, True, 1.0, True),
    ]
    with pytest.raises(MissingColumnsError, match="share no column"):
        informative_drift(reference_df.select("entity_id", "cloud_cover"), current_df)
