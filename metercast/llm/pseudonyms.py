"""Format-preserving pseudonymisation of PII using a keyed Feistel network.

Each validated value is permuted within its format. For a given key, the mapping is deterministic across documents
and collision-free, with no lookup table to store or shuffle. Anyone with the key can reverse it.
All logic uses built-in, row-level Spark expressions.
"""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    pmod,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from metercast.llm.expressions import let, cumulative_sums
from metercast.llm.private_formats import FORMATS, PiiFormat, replace_matches
from metercast.operators.frames import with_columns_no_pushdown

FEISTEL_ROUNDS = 10
# A match must not be part of a word or a longer numeric sequence. Only an ISO 8601 time suffix may follow directly.
LEFT_BOUNDARY_PATTERN = r"(?<![0-9A-Za-z_])(?<!\d[./-])"
RIGHT_BOUNDARY_PATTERN = r"(?:(?![0-9A-Za-z_]|[./-]\d)|(?=T\d\d:))"


def pseudonymise(
    documents: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] = FORMATS,
    reverse: bool = False,
) -> DataFrame:
    """Return the pseudonymised `text`, `n_replaced` and `replacements` for each row of `documents` (`doc_id`, `text`).

    Each replacement has a `kind`, a `pseudonym`, and zero-based `start` and `end` code point offsets, which are the
    same in the input and output text. Matches that fail validation, such as a card number with a wrong check digit,
    are left unchanged. Null texts stay null; null and duplicate ids pass through. Set `reverse` to restore the originals.
    A digest of the key is part of the query plan, so protect Spark's event logs like the key itself.
    """
    if not key:
        raise ValueError("The key must not be empty")
    secret = hashlib.sha256(key.encode()).hexdigest()
    text = col("text")
    pattern = f"{LEFT_BOUNDARY_PATTERN}(?:{'|'.join(fmt.pattern for fmt in formats)}){RIGHT_BOUNDARY_PATTERN}"
    # Prefilter before the full regex: every format contains a digit or an @, and most texts have neither.
    candidates = regexp_extract_all(
        when(text.rlike("[0-9@]"), text).otherwise(""), lit(pattern), 0
    )
    matches = transform(
        candidates, lambda value: _build_replacement(value, formats, secret, reverse)
    )
    with_matches = with_columns_no_pushdown(
        documents.select("doc_id", "text"), found=matches
    )

    has_matches = size("found") > 0
    gaps = split(when(has_matches, text).otherwise(""), pattern)
    end_offsets = cumulative_sums(
        zip_with(gaps, "found", lambda gap, value: length(gap) + length(value["text"]))
    )
    replacements = F.filter(
        zip_with("found", end_offsets, _with_offsets),
        lambda value: value["kind"].isNotNull(),
    )
    return with_columns_no_pushdown(with_matches, replacements=replacements).select(
        "doc_id",
        when(has_matches, replace_matches(text, pattern, col("found.text")))
        .otherwise(text)
        .alias("text"),
        size("replacements").cast("long").alias("n_replaced"),
        "replacements",
    )


def feistel_permute(
    positions: Column, tweak: Column, secret: str, reverse: bool = False
) -> Column:
    """Apply a keyed Feistel permutation to an array of (number, radix) and return the new numbers.

    The even and odd positions form the two halves. Rounds alternate between them, shifting each number in one half,
    modulo its radix, by a keyed SHA-256 of the other half. Every round is invertible for any radices.
    """

    def apply_round(numbers: Column, round_index: Column) -> Column:
        other_half = F.filter(numbers, lambda _, index: index % 2 != round_index % 2)
        hash_inputs = (
            part.cast("string")
            for part in (round_index, positions["radix"], other_half)
        )

        def shift_number(digest: Column, number: Column, index: Column) -> Column:
            shift = conv(sha2(concat(digest, index), 256).substr(1, 15), 16, 10).cast(
                "long"
            )
            shifted = pmod(
                number - shift if reverse else number + shift, positions[index]["radix"]
            )
            return when(index % 2 == round_index % 2, shifted.cast("int")).otherwise(
                number
            )

        round_digest = sha2(concat_ws("|", lit(secret), tweak, *hash_inputs), 256)
        return let(
            round_digest,
            lambda digest: transform(
                numbers, lambda number, index: shift_number(digest, number, index)
            ),
        )

    rounds = sorted(range(FEISTEL_ROUNDS), reverse=reverse)
    return aggregate(lit(rounds), positions["number"].cast("array<int>"), apply_round)


def _build_replacement(
    value: Column, formats: Sequence[PiiFormat], secret: str, reverse: bool
) -> Column:
    """Return the `kind` and new `text` from the first format that validates, or a null kind and the original value."""
    format_matches = (
        when(value.rlike(f"^(?:{fmt.pattern})$"), when(fmt.is_valid(value), index))
        for index, fmt in enumerate(formats)
    )

    def replace_value(format_index: Column) -> Column:
        def dispatch(expression: Callable[[PiiFormat], Column]) -> Column:
            return coalesce(
                *(
                    when(format_index == index, expression(fmt))
                    for index, fmt in enumerate(formats)
                )
            )

        kind = dispatch(lambda fmt: lit(fmt.kind))
        permuted = let(
            dispatch(lambda fmt: fmt.places(value)),
            lambda positions: feistel_permute(positions, kind, secret, reverse),
        )
        pseudonym = let(
            permuted,
            lambda numbers: dispatch(lambda fmt: fmt.rewritten(value, numbers)),
        )
        return struct(
            kind.alias("kind"),
            when(format_index.isNull(), value).otherwise(pseudonym).alias("text"),
        )

    return let(coalesce(*format_matches), replace_value)


def _with_offsets(value: Column, end: Column) -> Column:
    start = (end - length(value["text"])).alias("start")
    pseudonym = value["text"].alias("pseudonym")
    return struct(value["kind"].alias("kind"), start, end.alias("end"), pseudonym)
