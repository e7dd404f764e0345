"""Tests for PII pseudonymisation. All keys, numbers, dates and addresses are synthetic."""

import re
from datetime import date, timedelta

import pytest

from metercast.llm.private_formats import DATES, IP_ADDRESS, MONTH_FIRST_DATE
from metercast.llm.pseudonyms import pseudonymise
from metercast.llm.queries import EXAMPLE_KEY, pseudonymised_documents, read_table
from tests.comparison import assert_same_rows, frame, values
from tests.llm.corpora import DOCUMENTS_SCHEMA, documents, with_conflicting_columns

PII_SAMPLES = {
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "GB82WEST12345698765432": "iban",
    "DE89 3704 0044 0532 0130 00": "iban",
    "667-01-0001": "ssn",
    "192.0.2.17": "ip_address",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+33 1 99 00 12 34": "phone",
    "2024-02-29": "date",
    "29/02/2024": "date",
    "29.02.2024": "date",
    "Jo.Doe7@mail.example.com": "email",
    "jo.doe7@mail.example.com": "email",
}
PII_NEAR_MISSES = (
    "4111111111111112 x4111111111111111 GB83WEST12345698765432 666-01-0001 256.1.1.1 1.2.3.4.5 2023-02-29 "
    "31/04/2024 1899-12-31 version 2.0 12345 a@b"
)


@pytest.fixture(scope="module")
def replaced(spark):
    texts = [
        *(f"é\U0001f600 {PII_NEAR_MISSES}, ({value})." for value in PII_SAMPLES),
        "; ".join(PII_SAMPLES),
    ]
    return pseudonymise(documents(spark, texts), "key").orderBy("doc_id").collect()


def test_preserves_format_and_ignores_near_misses(replaced):
    def to_format_mask(text: str) -> str:
        return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))

    for (value, kind), row in zip(PII_SAMPLES.items(), replaced, strict=False):
        (span,) = row.replacements
        assert (span.kind, to_format_mask(span.pseudonym)) == (
            kind,
            to_format_mask(value),
        ) and span.pseudonym != value
        assert row.text == f"é\U0001f600 {PII_NEAR_MISSES}, ({span.pseudonym})."
        assert row.text[span.start : span.end] == span.pseudonym


def test_pseudonyms_are_valid_and_consistent_across_documents_and_formats(replaced):
    pseudonyms = {
        value: row.replacements[0].pseudonym
        for value, row in zip(PII_SAMPLES, replaced, strict=False)
    }
    assert replaced[-1].text == "; ".join(pseudonyms.values())
    assert [
        replaced[-1].text[span.start : span.end] for span in replaced[-1].replacements
    ] == list(pseudonyms.values())
    card = pseudonyms["4111111111111111"]
    iban = pseudonyms["GB82WEST12345698765432"]
    assert (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(card[::-1])
        )
        % 10
        == 0
    )
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert pseudonyms["4111-1111-1111-1111"].replace("-", "") == card
    assert re.sub(r"\D", "", pseudonyms["+1 (202) 555-0143"]) == "1" + pseudonyms[
        "202.555.0143"
    ].replace(".", "")
    assert (
        f"{date.fromisoformat(pseudonyms['2024-02-29']):%d/%m/%Y}"
        == pseudonyms["29/02/2024"]
    )
    assert (
        pseudonyms["Jo.Doe7@mail.example.com"].lower()
        == pseudonyms["jo.doe7@mail.example.com"]
    )


def test_permutes_entire_format_domain_in_one_long_text(spark):
    addresses = [".".join(f"{i:04d}") for i in range(10_000)]
    row = pseudonymise(
        documents(spark, [" ".join(addresses)]), "key", [IP_ADDRESS]
    ).first()
    assert sorted(row.text.split()) == addresses
    assert (
        sum(old == new for old, new in zip(addresses, row.text.split(), strict=True))
        < 10
    )
    assert [span.start for span in row.replacements] == list(range(0, 80_000, 8))


def test_date_pseudonyms_depend_on_key_and_stay_in_supported_range(spark):
    days = [date(1900, 1, 1) + timedelta(offset) for offset in range(0, 73_049, 397)]
    docs_df = documents(spark, [f"{day}T10:00 {day:%m/%d/%Y}" for day in days])
    first_result, second_result = (
        values(pseudonymise(docs_df, key, [DATES[0], MONTH_FIRST_DATE]), "text")
        for key in ("one", "other")
    )
    new_days = [date.fromisoformat(text[:10]) for (text,) in first_result]
    assert first_result != second_result and first_result == [
        (f"{day}T10:00 {day:%m/%d/%Y}",) for day in new_days
    ]
    assert (
        len(set(new_days)) == len(days)
        and days[0] <= min(new_days)
        and max(new_days) <= days[-1]
    )


def test_pseudonymisation_is_reversible_and_avoids_python_udfs_and_shuffles(
    spark, corpus_dir
):
    pseudonymised_df = pseudonymised_documents(spark, corpus_dir)
    assert not re.search(
        "Python|Arrow|Exchange",
        pseudonymised_df._jdf.queryExecution().executedPlan().toString(),
    )
    pseudonymised_df = spark.createDataFrame(
        pseudonymised_df.select("doc_id", "text", "n_replaced").toArrow()
    )
    assert not pseudonymised_df.filter("n_replaced > 0").isEmpty()
    restored_df = pseudonymise(pseudonymised_df, EXAMPLE_KEY, reverse=True).select(
        "doc_id", "text"
    )
    assert_same_rows(
        restored_df, read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )


def test_null_and_empty_inputs_pass_through_and_empty_key_is_rejected(spark):
    docs_df = with_conflicting_columns(
        frame(spark, DOCUMENTS_SCHEMA, [(None, None), (1, ""), (1, "")])
    )
    assert values(pseudonymise(docs_df, "key", DATES)) == [
        (None, None, 0, []),
        (1, "", 0, []),
        (1, "", 0, []),
    ]
    assert pseudonymise(docs_df.limit(0), "key", DATES).isEmpty()
    with pytest.raises(ValueError, match="key"):
        pseudonymise(docs_df, "")
