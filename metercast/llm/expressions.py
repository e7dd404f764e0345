"""Column expressions for text and arrays. All of them run inside the JVM."""

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    crc32,
    floor,
    get,
    lit,
    log2,
    regexp_extract_all,
    replace,
    sequence,
    size,
    transform,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def extract_words(text: Column | str) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return size(extract_words(text)).cast("long")


def remove_whitespace(text: Column | str) -> Column:
    """Remove all ASCII whitespace. Literal replacements operate on bytes and are faster than a single regex."""
    return reduce(
        lambda acc, char: replace(acc, lit(char)), WHITESPACE, null_to_empty(text)
    )


def assign_fold(doc_id: Column, n_folds: int = 5) -> Column:
    """Assign a fold that other tools can reproduce: the CRC-32 of the document id as a string, modulo `n_folds`."""
    return crc32(doc_id.cast("string")) % n_folds


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it repeatedly or inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def array_sum(values: Column, data_type: str = "long") -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def cumulative_sums(values: Column) -> Column:
    """Return inclusive prefix sums. Doubling the offset at each step is O(n log n), versus O(n^2) for appending."""

    def scan_step(sums: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - offset), lit(0)),
        )

    def compute_prefix_sums(items: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(items) + 1))), items, scan_step
        )

    return let(values, compute_prefix_sums)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{base_name}_{suffix}") not in existing_names
    )
