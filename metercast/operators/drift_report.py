"""Drift report comparing two training tables, skipping columns that are not shared, sparse or constant."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, try_element_at, when

from metercast.operators.columns import (
    MissingColumnsError,
    available_columns,
    with_standard_names,
)
from metercast.operators.distances import dataset_drift
from metercast.operators.joins import join_lookup
from metercast.operators.profiles import column_statuses
from metercast.operators.sides import union_sides
from metercast.schemas import CALENDAR_COLUMNS, METER_KEY, NUMERIC_COLUMNS
from metercast.sources.scratch import materialize_as_parquet

REPORTED_COLUMNS = (*NUMERIC_COLUMNS, "jour_de_la_semaine")


def informative_drift(reference: DataFrame, current: DataFrame) -> DataFrame:
    """Return drift results per meter and reported column, for meters present in both tables.

    Columns whose `status` for the meter is 'not_shared', 'sparse' or 'constant' are skipped; 'kept' columns
    are tested with `dataset_drift`. Only tested columns count towards the meter-level drift flag.
    """
    reference = with_standard_names(reference)
    current = with_standard_names(current)
    shared_cols = available_columns(REPORTED_COLUMNS, reference, current)
    if not shared_cols:
        raise MissingColumnsError(
            f"The tables share no column to compare: {reference.columns}, {current.columns}"
        )
    sides = union_sides(
        reference.select(*METER_KEY, *shared_cols),
        current.select(*METER_KEY, *shared_cols),
    )
    statuses = materialize_as_parquet(column_statuses(sides, METER_KEY, shared_cols))
    status_map = col("statuses")

    masked_cols = {
        name: when(status_map[name] == "kept", col(name)) for name in shared_cols
    }
    numeric_cols = [name for name in shared_cols if name not in CALENDAR_COLUMNS]
    categorical_cols = [name for name in shared_cols if name in CALENDAR_COLUMNS]
    masked = materialize_as_parquet(
        join_lookup(sides, statuses, METER_KEY, sizes=statuses)
        .withColumns(masked_cols)
        .select(*sides.columns)
    )
    drift_results = dataset_drift(masked, METER_KEY, numeric_cols, categorical_cols)

    report_rows = statuses.withColumn(
        "column_name", explode(lit(list(REPORTED_COLUMNS)))
    )
    return report_rows.join(drift_results, [*METER_KEY, "column_name"], "left").select(
        *METER_KEY,
        "column_name",
        coalesce(try_element_at(status_map, "column_name"), lit("not_shared")).alias(
            "status"
        ),
        *("ks", "distance", "column_drift"),
        *(
            F.max(name).over(Window.partitionBy(*METER_KEY)).alias(name)
            for name in ("drift_share", "dataset_drift")
        ),
    )
