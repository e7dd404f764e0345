"""PII formats for pseudonymisation: how each is detected, validated, decomposed and rewritten.

A value is decomposed into mixed-radix positions. Substituting any numbers below the respective radices yields a valid
value of the same kind, length and layout, because check digits are excluded from the positions and recomputed.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    format_string,
    instr,
    length,
    lit,
    lpad,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from metercast.llm.expressions import array_sum, let

FIRST_DAY = "1900-01-01"
# The years 1900 through 2099 contain exactly 17 * 4297 days.
DAY_RADICES = (17, 4297)
ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
LOCAL_PART_CHAR_PATTERN = "[0-9A-Za-z](?=.*@)"
OCTET_PATTERN = r"(?:0|[1-9]\d{0,2})"
# Country calling codes: match 1 and 7, then the two-digit codes, and fall back to three digits.
COUNTRY_CODE_PATTERN = (
    r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{2,3})"
)


@dataclass(frozen=True)
class PiiFormat:
    """A PII format. `places` returns an array of (number, radix); `rewritten` substitutes new numbers into a value."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    places: Callable[[Column], Column]
    rewritten: Callable[[Column, Column], Column]


def replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of `pattern` in `value` with the corresponding element of `replacements`."""
    gaps = split(value, pattern)
    return concat_ws(
        "",
        zip_with(
            gaps,
            replacements.cast("array<string>"),
            lambda gap, replacement: concat_ws("", gap, replacement),
        ),
    )


def _place(number: Column, radix: Column | int) -> Column:
    return struct(
        number.cast("int").alias("number"), lit(radix).cast("int").alias("radix")
    )


def _extract_matches(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _extract_numbers(value: Column, pattern: str = r"\d") -> Column:
    return _extract_matches(value, pattern).cast("array<int>")


def _decimal_positions(value: Column) -> Column:
    return transform(_extract_numbers(value), lambda digit: _place(digit, 10))


def _luhn_remainder(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return array_sum(transform(reverse(_extract_numbers(number)), weight_digit)) % 10


def _account_digits(card: Column) -> Column:
    """Strip the first digit (card network) and the last digit (check digit)."""
    return card.substr(lit(2), length(card) - 2)


def _rewrite_card(card: Column, digits: Column) -> Column:
    payload = concat(
        card.substr(1, 1), replace_matches(_account_digits(card), r"\d", digits)
    )
    return let(
        payload,
        lambda prefix: concat(
            prefix, pmod(-_luhn_remainder(concat(prefix, lit("0"))), 10)
        ),
    )


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = concat(substr(iban, lit(5)), iban.substr(1, 4))
    return aggregate(_extract_matches(rotated, "[0-9A-Z]"), lit(0), update_remainder)


def _rewrite_iban(iban: Column, digits: Column) -> Column:
    with_zero_checksum = concat(
        iban.substr(1, 2),
        lit("00"),
        replace_matches(substr(iban, lit(5)), r"\d", digits),
    )
    return let(
        with_zero_checksum,
        lambda value: overlay(
            value, lpad((98 - _iban_remainder(value)).cast("string"), 2, "0"), 3
        ),
    )


def _ssn_positions(ssn: Column) -> Column:
    area, group, serial = (_extract_numbers(ssn, r"\d+")[index] for index in range(3))
    return array(
        _place(area - 1 - (area > 666).cast("int"), 898),
        _place(serial - 1, 9999),
        _place(group - 1, 99),
    )


def _rewrite_ssn(_: Column, numbers: Column) -> Column:
    area = numbers[0] + 1 + (numbers[0] + 1 >= 666).cast("int")
    return format_string("%03d-%02d-%04d", area, numbers[2] + 1, numbers[1] + 1)


def _octet_lower_bound(octet: Column) -> Column:
    return when(octet >= 100, 100).when(octet >= 10, 10).otherwise(0)


def _ip_address_positions(address: Column) -> Column:
    def encode_octet(octet: Column) -> Column:
        radix = when(octet >= 100, 156).when(octet >= 10, 90).otherwise(10)
        return _place(octet - _octet_lower_bound(octet), radix)

    return transform(_extract_numbers(address, r"\d+"), encode_octet)


def _rewrite_ip_address(address: Column, numbers: Column) -> Column:
    octets = zip_with(
        _extract_numbers(address, r"\d+"),
        numbers,
        lambda octet, number: _octet_lower_bound(octet) + number,
    )
    return array_join(octets.cast("array<string>"), ".")


def _national_number(phone: Column) -> Column:
    return regexp_replace(phone, COUNTRY_CODE_PATTERN, "")


def _rewrite_phone(phone: Column, digits: Column) -> Column:
    return concat(
        regexp_extract(phone, COUNTRY_CODE_PATTERN, 0),
        replace_matches(_national_number(phone), r"\d", digits),
    )


def _alphabet_of(char: Column) -> Column:
    return coalesce(
        *(when(lit(alphabet).contains(char), alphabet) for alphabet in ALPHABETS)
    )


def _email_positions(address: Column) -> Column:
    """Encode the local part's letters and digits. Case is treated as formatting and does not affect the encoding."""

    def encode_char(char: Column) -> Column:
        return _place(instr(_alphabet_of(char), char) - 1, length(_alphabet_of(char)))

    return transform(_extract_matches(address, LOCAL_PART_CHAR_PATTERN), encode_char)


def _rewrite_email(address: Column, numbers: Column) -> Column:
    old_chars = _extract_matches(address, LOCAL_PART_CHAR_PATTERN)
    new_chars = zip_with(
        old_chars,
        numbers,
        lambda char, number: _alphabet_of(char).substr(number + 1, lit(1)),
    )
    return replace_matches(address, LOCAL_PART_CHAR_PATTERN, new_chars)


def _date_format(pattern: str, layout: str) -> PiiFormat:
    """Build a date format. All layouts share one encoding, so a date maps to the same pseudonym in each."""
    low_radix, high_radix = DAY_RADICES

    def to_day_offset(value: Column) -> Column:
        parts = (
            value.substr(layout.index(field) + 1, len(field))
            for field in ("yyyy", "MM", "dd")
        )
        return datediff(concat_ws("-", *parts).try_cast("date"), lit(FIRST_DAY))

    def encode_date(value: Column) -> Column:
        return array(
            _place(to_day_offset(value) % low_radix, low_radix),
            _place(to_day_offset(value) / low_radix, high_radix),
        )

    def rewrite_date(_: Column, numbers: Column) -> Column:
        iso_date = date_add(lit(FIRST_DAY), numbers[1] * low_radix + numbers[0]).cast(
            "string"
        )
        template = layout.replace("yyyy", "$1").replace("MM", "$2").replace("dd", "$3")
        return regexp_replace(iso_date, r"(\d+)-(\d+)-(\d+)", template)

    return PiiFormat(
        "date",
        pattern,
        lambda value: to_day_offset(value).between(0, low_radix * high_radix - 1),
        encode_date,
        rewrite_date,
    )


EMAIL = PiiFormat(
    "email",
    r"[0-9A-Za-z][0-9A-Za-z._%+-]{0,63}+@(?:[0-9A-Za-z-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
    lambda address: length(address) <= 254,
    _email_positions,
    _rewrite_email,
)
CARD = PiiFormat(
    "card",
    r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    lambda card: _luhn_remainder(card) == 0,
    lambda card: _decimal_positions(_account_digits(card)),
    _rewrite_card,
)
IBAN = PiiFormat(
    "iban",
    r"[A-Z]{2}\d{2}(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: \d{1,3})?)",
    lambda iban: iban.substr(3, 2).between("02", "98") & (_iban_remainder(iban) == 1),
    lambda iban: _decimal_positions(substr(iban, lit(5))),
    _rewrite_iban,
)
SSN = PiiFormat(
    "ssn",
    r"\d{3}-\d{2}-\d{4}",
    lambda ssn: ~ssn.rlike("^(000|666|9)|-00-|-0000"),
    _ssn_positions,
    _rewrite_ssn,
)
IP_ADDRESS = PiiFormat(
    "ip_address",
    rf"{OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}",
    lambda address: array_max(_extract_numbers(address, r"\d+")) <= 255,
    _ip_address_positions,
    _rewrite_ip_address,
)
PHONE = PiiFormat(
    "phone",
    r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}|\+[2-9]\d{0,2}(?:[ .-]?\d){7,12}",
    lambda phone: size(_extract_numbers(_national_number(phone))) >= 7,
    lambda phone: _decimal_positions(_national_number(phone)),
    _rewrite_phone,
)
DATES = (
    _date_format(r"\d{4}-\d{2}-\d{2}", "yyyy-MM-dd"),
    _date_format(r"\d{2}/\d{2}/\d{4}", "dd/MM/yyyy"),
    _date_format(r"\d{2}\.\d{2}\.\d{4}", "dd.MM.yyyy"),
)
# Use instead of `DATES[1]` for locales that write the month first.
MONTH_FIRST_DATE = _date_format(r"\d{2}/\d{2}/\d{4}", "MM/dd/yyyy")
FORMATS = (EMAIL, IBAN, CARD, SSN, IP_ADDRESS, PHONE, *DATES)
