"""Parsing helpers for entire JSON payloads and delimited files stored in a string column."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    regexp_extract,
    replace,
    split,
    substr,
    trim,
    when,
)

BYTE_ORDER_MARK = "\ufeff"


def parse_json(text: Column, data_type: str) -> Column:
    """Parse JSON as `data_type`, returning null on truncated input, a type mismatch or trailing content.

    Plain `from_json` stops after the first value and coerces an object to a single-element array. Wrapping the
    input in an envelope makes both cases errors, and a final sentinel field confirms that all input was consumed.
    Input that injects fields into the envelope or closes it early is rejected by also requiring it to parse as
    exactly one array element.
    """
    envelope = concat(lit('{"value":'), text, lit(',"is_whole":true}'))
    parsed = from_json(
        envelope, f"value {data_type}, is_whole boolean", {"allowSingleQuotes": "false"}
    )
    as_array = concat(lit("["), text, lit("]"))
    # json_array_length is faster but rejects NaN, so fall back to from_json when it returns null.
    is_single_value = (
        coalesce(
            json_array_length(as_array),
            array_size(from_json(as_array, "array<string>")),
        )
        == 1
    )
    return get(
        F.filter(
            array(parsed), lambda document: document["is_whole"] & is_single_value
        ),
        0,
    )["value"]


def text_lines(text: Column) -> Column:
    """Split text on LF or CRLF, dropping empty lines and any leading byte order mark."""
    without_bom = when(
        text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    return array_remove(split(replace(without_bom, lit("\r\n"), lit("\n")), "\n"), "")


def first_line(text: Column) -> Column:
    """Return the first element of `text_lines`, or '' if there is none, without splitting the whole text."""
    return regexp_extract(
        text, rf"^{BYTE_ORDER_MARK}?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)", 1
    )


def normalize_column_name(name: Column) -> Column:
    """Trim a column name and replace double spaces with single spaces."""
    return replace(trim(name), lit("  "), lit(" "))
