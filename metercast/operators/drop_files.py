"""Parsing and validation of incoming actuals files, loaded as one row per file with its full text.

Each file has its own header, and Spark's CSV reader cannot handle headers that vary between files.
The text is therefore parsed within its row using array functions, so lines are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_except,
    array_min,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    exists,
    forall,
    get,
    inline,
    lit,
    max_by,
    posexplode_outer,
    split,
    struct,
    to_date,
    transform,
    trim,
    when,
)

from metercast.functions.documents import first_line, text_lines, normalize_column_name
from metercast.functions.times import parse_strict_timestamp, parse_time, slot_start
from metercast.functions.values import is_true, parse_number
from metercast.operators.by_day import join_by_day, get_latest_per_key_by_day
from metercast.operators.frames import with_columns_no_pushdown, repartition_if_small
from metercast.schemas import DESCRIPTIVE_HEADER, REQUIRED_HEADER, STORE_KEY

FILE_KEY = ("file_id", "entity_id")


def filter_csv_files(files: DataFrame) -> DataFrame:
    return files.filter(col("file_name").endswith(".csv"))


def drop_readings(files: DataFrame) -> DataFrame:
    """Parse drop files into readings, keeping lines with a valid timestamp and value.

    `earliest` is the timestamp of the file's earliest valid reading.
    """
    time_index, value_index = (
        (array_position("header", name) - 1).cast("int") for name in REQUIRED_HEADER
    )
    indexed = with_columns_no_pushdown(
        _split_into_lines(files, lit(";")), time_at=time_index, value_at=value_index
    )

    def parse_reading(fields: Column) -> Column:
        time = parse_time(get(fields, "time_at"))
        value = parse_number(get(fields, "value_at"))
        return struct(time.alias("horodate"), value.alias("valeur"))

    parsed = indexed.filter((col("time_at") >= 0) & (col("value_at") >= 0)).select(
        *FILE_KEY, transform(_fields_of_lines(), parse_reading).alias("readings")
    )
    valid_times = transform(
        "readings",
        lambda reading: when(reading["valeur"].isNotNull(), reading["horodate"]),
    )
    return (
        parsed.withColumn("earliest", array_min(valid_times))
        .select(
            *FILE_KEY,
            "earliest",
            posexplode_outer("readings").alias("position", "reading"),
        )
        .selectExpr(
            "file_id", "position + 1L AS line_no", "entity_id", "reading.*", "earliest"
        )
        .filter(col("horodate").isNotNull() & col("valeur").isNotNull())
    )


def aggregate_file_slots(files: DataFrame) -> DataFrame:
    """Return the last value (by line number) and the reading count per file and half-hour slot.

    A slot that starts before the file's earliest reading is only partially covered and is not eligible
    to confirm a forecast.
    """
    return (
        drop_readings(files)
        .repartition(*FILE_KEY)
        .groupBy(
            *FILE_KEY, "earliest", slot_start(col("horodate")).alias("target_timestamp")
        )
        .agg(
            max_by("valeur", "line_no").alias("actual_value"),
            count("*").alias("n_readings"),
        )
        .withColumn("is_eligible", col("target_timestamp") >= col("earliest"))
        .drop("earliest")
    )


def get_latest_slot_values(slots: DataFrame) -> DataFrame:
    """Return the value from the latest file and the file count per meter and half-hour slot."""
    values = slots.select(*STORE_KEY, "actual_value", "file_id")
    return get_latest_per_key_by_day(values, STORE_KEY, "file_id", n_files=count("*"))


def file_status(
    files: DataFrame,
    slots: DataFrame,
    store: DataFrame,
    match_filter: Column | None = None,
) -> DataFrame:
    """Return each file's ingestion status: readings parsed, readings matched to the store and any error code.

    A file succeeds and is marked for archiving if at least one reading matches. A slot joined to a store row
    counts as a match only if it satisfies `match_filter`, which defaults to `is_eligible`.
    """
    store_rows = store.drop("file_id", "actual_value").withColumn(
        "is_stored", lit(True)
    )
    is_match = (col("is_eligible") if match_filter is None else match_filter) & col(
        "is_stored"
    )
    counts = (
        join_by_day(slots, store_rows, STORE_KEY, "left")
        .groupBy(*FILE_KEY)
        .agg(
            F.sum("n_readings").alias("n_read"),
            F.sum(when(is_match, col("n_readings"))).alias("n_matched"),
        )
    )
    error_code = when(col("n_read").isNull(), "unreadable").when(
        col("n_matched").isNull(), "no_match"
    )
    return files.join(counts, list(FILE_KEY), "left").select(
        *FILE_KEY,
        "file_name",
        "arrived_at",
        error_code.isNull().alias("success"),
        coalesce("n_read", lit(0)).alias("records_processed"),
        coalesce("n_matched", lit(0)).alias("predictions_updated"),
        error_code.isNull().alias("archived"),
        error_code.alias("error_code"),
    )


def ingestion_summary(statuses: DataFrame) -> DataFrame:
    """Aggregate file statuses by arrival date."""
    return statuses.groupBy(to_date("arrived_at").alias("arrival_date")).agg(
        count("*").alias("n_files"),
        count_if("success").alias("n_successful"),
        count_if(~col("success")).alias("n_failed"),
        F.sum("records_processed").alias("n_records"),
        F.sum("predictions_updated").alias("n_updates"),
        (count_if("success") / count("*")).alias("success_rate"),
    )


def absent_columns(
    files: DataFrame, expected_cols: Sequence[str] = REQUIRED_HEADER
) -> DataFrame:
    """Return the files whose header is missing expected columns, along with the missing names."""
    header = split(coalesce(first_line(col("file_text")), lit("")), ";")
    checked = with_columns_no_pushdown(
        files, absent_columns=array_except(lit(list(expected_cols)), header)
    )
    return checked.filter(array_size("absent_columns") > 0).select(
        *FILE_KEY, "file_name", "absent_columns"
    )


def file_shapes(files: DataFrame) -> DataFrame:
    """Count rows, columns and empty cells per file. The separator is `;` for `.csv` files and `,` otherwise."""
    separator = when(col("file_name").endswith(".csv"), ";").otherwise(",")
    n_columns = array_size("header")
    is_loaded = col("header").isNotNull()

    def add_empty_cells(acc: Column, fields: Column) -> Column:
        return (
            acc
            + n_columns
            - array_size(array_remove(F.slice(fields, 1, n_columns), ""))
        )

    n_empty_cells = aggregate(
        _fields_of_lines(), lit(0).cast("bigint"), add_empty_cells
    )
    return _split_into_lines(files, separator).select(
        "file_id",
        "field_separator",
        is_loaded.alias("is_loaded"),
        when(is_loaded, array_size("lines")).cast("bigint").alias("n_rows"),
        n_columns.cast("bigint").alias("n_columns"),
        when(is_loaded, n_empty_cells).alias("n_empty_cells"),
    )


def cleaned_columns(
    files: DataFrame, excluded_cols: Sequence[str] = DESCRIPTIVE_HEADER
) -> DataFrame:
    """Return the normalized name, non-empty cell count and inferred type of each file's retained columns."""

    def build_column_struct(name: Column, index: Column) -> Column:
        is_dropped = (
            name.isin(list(excluded_cols))
            | name.startswith("Unnamed")
            | (trim(name) == "")
        )
        non_empty = F.filter(
            transform("cells", lambda fields: get(fields, index)),
            lambda cell: is_true(cell != ""),
        )
        column = struct(
            (index + 1).alias("column_no"),
            normalize_column_name(name).alias("clean_name"),
            non_empty.alias("filled"),
        )
        return when(~is_dropped, column)

    parsed = with_columns_no_pushdown(
        _split_into_lines(files, lit(";")), cells=_fields_of_lines()
    )
    columns = parsed.select(
        "file_id", inline(array_compact(transform("header", build_column_struct)))
    )
    n_non_empty = array_size("filled").cast("bigint")
    inferred_type = (
        when(
            exists("filled", lambda cell: parse_strict_timestamp(cell).isNotNull()),
            "datetime",
        )
        .when(
            (n_non_empty > 0)
            & forall("filled", lambda cell: parse_number(cell).isNotNull()),
            "numeric",
        )
        .otherwise("categorical")
    )
    return columns.select(
        "file_id",
        "column_no",
        "clean_name",
        n_non_empty.alias("n_filled"),
        inferred_type.alias("column_kind"),
    )


def _split_into_lines(files: DataFrame, separator: Column) -> DataFrame:
    """Split each file's text into `header` fields (null if there is no header) and data `lines`."""
    with_lines = with_columns_no_pushdown(
        repartition_if_small(files),
        lines=text_lines(col("file_text")),
        field_separator=separator,
    )
    return with_lines.drop("file_text").withColumns(
        {
            "header": split(get("lines", 0), col("field_separator")),
            "lines": F.slice("lines", 2, array_size("lines")),
        }
    )


def _fields_of_lines() -> Column:
    return transform("lines", lambda line: split(line, col("field_separator")))
