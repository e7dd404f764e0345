"""Column helpers for missing values and numeric parsing.

A value is missing when it is null, NaN or infinite. An empty string does not count as missing.
"""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

NUMBER_PATTERN = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
# Fast path for the common format: too short to overflow, so no finiteness check is needed after the cast.
PLAIN_NUMBER_PATTERN = r"^\d{1,15}+(?:\.\d*+)?+\z"


def finite_or_null(value: Column) -> Column:
    """Return the value if finite, else null. Spark orders NaN above infinity, so one comparison covers both."""
    return when(F.abs(value) < float("inf"), value)


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal as a double, returning null for anything else.

    A plain cast would also accept '7d', 'NaN' and 'inf', which are invalid in exported data.
    """
    number = text.try_cast("double")
    return when(text.rlike(PLAIN_NUMBER_PATTERN), number).when(
        text.rlike(NUMBER_PATTERN), finite_or_null(number)
    )


def clip_positive(value: Column) -> Column:
    """Clip negative values to 0, preserving nulls."""
    return when(value < 0, 0.0).otherwise(value)


def outside(value: Column, bounds: tuple[float, float]) -> Column:
    """Return whether the value is outside the inclusive bounds, or null for null input."""
    return (value < bounds[0]) | (value > bounds[1])


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(add, columns, lit(0))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def array_literal(values: Iterable[str | int | float]) -> Column:
    """Build an array literal in a single JVM call, whereas `lit` needs several per element."""

    def to_sql_literal(value: str | int | float) -> str:
        if isinstance(value, str):
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        return f"{value}D" if isinstance(value, float) else str(value)

    return expr(f"array({', '.join(map(to_sql_literal, values))})")


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quoted(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col(quote_identifier(name))
