"""Column cleaning and schema alignment."""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from metercast.functions.times import date_parts, parse_strict_timestamp
from metercast.functions.values import quoted

logger = logging.getLogger(__name__)

# Accepted aliases for each canonical column name, in order of precedence.
COLUMN_ALIASES = {
    "entity_id": ("Identifiant PRM",),
    "horodate": ("Horodate", "timestamp", "target_timestamp"),
    "valeur": ("Valeur",),
    "is_vacances": ("is_vacation",),
    "jour_de_la_semaine": ("jour de la semaine",),
    "jour_ferie": ("jour férié",),
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(actual_cols: Sequence[str], required_cols: Sequence[str]) -> None:
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise MissingColumnsError(
            f"Required columns {missing_cols} are absent; found {list(actual_cols)}"
        )


def with_standard_names(
    df: DataFrame, among: Collection[str] = COLUMN_ALIASES
) -> DataFrame:
    """Rename column aliases to their canonical names. `among` limits which canonical names are resolved."""
    rename_map = {}
    for name in among:
        aliases = (name, *COLUMN_ALIASES.get(name, ()))
        rename_map[next((alias for alias in aliases if alias in df.columns), name)] = (
            name
        )
    return df.toDF(*(rename_map.get(name, name) for name in df.columns))


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim column names and replace double spaces with single spaces."""
    return df.toDF(*(name.strip(" ").replace("  ", " ") for name in df.columns))


def drop_columns(df: DataFrame, drop_cols: Sequence[str]) -> DataFrame:
    """Drop `drop_cols` and any unnamed columns. Missing columns only log a warning."""
    if isinstance(drop_cols, str):
        raise TypeError("Pass the columns to drop as a list")
    missing_cols = [name for name in drop_cols if name not in df.columns]
    if missing_cols:
        logger.warning("Columns to drop are absent: %s", missing_cols)
    return df.drop(
        *(name for name in df.columns if name in drop_cols or _is_unnamed(name))
    )


def expand_dates(df: DataFrame, keep_original: bool = False) -> DataFrame:
    """Replace timestamp columns with month, hour, weekday and weekend flag columns.

    A string column is included if any value parses as a full timestamp. All string columns are checked in one pass.
    """
    timestamp_cols = {
        name: quoted(name) for name, dtype in df.dtypes if dtype.startswith("timestamp")
    }
    parsed_cols = {
        name: parse_strict_timestamp(quoted(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    if parsed_cols:
        counts = df.agg(*(F.count(parsed) for parsed in parsed_cols.values())).first()
        timestamp_cols |= {
            name: parsed
            for (name, parsed), count in zip(parsed_cols.items(), counts, strict=True)
            if count
        }
    for name, timestamp in timestamp_cols.items():
        df = df.withColumns(date_parts(timestamp, name))
    return df if keep_original else df.drop(*timestamp_cols)


def clean_columns(
    df: DataFrame, drop_cols: Sequence[str] = (), with_date_parts: bool = False
) -> DataFrame:
    """Drop `drop_cols` and unnamed columns, normalize the remaining names and optionally extract date parts."""
    cleaned_df = normalize_column_names(drop_columns(df, drop_cols))
    return expand_dates(cleaned_df) if with_date_parts else cleaned_df


def feature_types(df: DataFrame) -> tuple[list[str], list[str]]:
    """Return the numeric and categorical column names. All non-numeric columns are treated as categorical."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return numeric_cols, [name for name in df.columns if name not in numeric_cols]


def available_columns(expected_cols: Sequence[str], *dfs: DataFrame) -> list[str]:
    """Return the expected columns present in every DataFrame, preserving order. Log a warning for the rest."""
    available_cols = [
        name for name in expected_cols if all(name in df.columns for df in dfs)
    ]
    if len(available_cols) < len(expected_cols):
        logger.warning(
            "Expected columns are absent: %s",
            [name for name in expected_cols if name not in available_cols],
        )
    return available_cols


def common_columns(left: DataFrame, right: DataFrame) -> list[str]:
    """Return the columns present in both DataFrames. Log a warning for those found in only one."""
    return available_columns(
        list(dict.fromkeys(left.columns + right.columns)), left, right
    )


def _is_unnamed(name: str) -> bool:
    """Check whether a name is blank or auto-generated for a blank header (`Unnamed: 0` in pandas, `_c0` in Spark)."""
    return (
        not name.strip()
        or name.startswith("Unnamed")
        or (name.startswith("_c") and name[2:].isdigit())
    )
