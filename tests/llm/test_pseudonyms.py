"""Tests for Feistel permutations and pseudonymisation. All PII, keys and passwords here are synthetic."""

import re
from datetime import date, datetime, timedelta

import pytest

from ledgerlake.llm.feistel import Cipher
from ledgerlake.llm.pseudonyms import pseudonymise, restore
from tests.builders import collect_sorted
from tests.llm.corpora import (
    assert_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)

KEY = b"a key made up for the test"
PII_VALUES = {
    "card": ["4111 1111 1111 1111", "4111111111111111", "3782 822463 10005"],
    "iban": ["GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432"],
    "phone": [
        "+1 (212) 555-0187",
        "+12125550187",
        "212.555.0187",
        "(091) 555-0187",
        "+44 20 7946 0958",
    ],
    "date": ["2024-02-29", "29.02.2024", "02/29/2024"],
    "ssn": ["123-45-6789"],
    "ip_address": ["192.0.2.17"],
    "email": ["Jo.Doe+7@mail.example.com"],
    "access_key": ["AKIA" + "MADEUP0FOR0TESTS"],
}


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", text)))


@pytest.mark.parametrize("size", [2, 10, 257, 1000])
def test_cipher_is_reversible_permutation_without_fixed_points(size):
    encrypted = [Cipher(KEY).number(value, size, "test") for value in range(size)]
    assert sorted(encrypted) == list(range(size)) and all(
        output != value for value, output in enumerate(encrypted)
    )
    assert [
        Cipher(KEY, -1).number(output, size, "test") for output in encrypted
    ] == list(range(size))


def test_pseudonyms_are_format_preserving_consistent_and_reversible(spark):
    values = [
        (pii_type, value)
        for pii_type, examples in PII_VALUES.items()
        for value in examples
    ]
    documents = table(
        spark, [(doc_id, f"é {value}.") for doc_id, (_, value) in enumerate(values)]
    )
    masked_df = pseudonymise(documents, KEY)
    pseudonyms = {}
    for (pii_type, value), (_, text, spans) in zip(
        values, collect_sorted(masked_df, "doc_id", "text", "spans"), strict=True
    ):
        assert [tuple(span) for span in spans] == [(pii_type, 2, 2 + len(value))]
        assert value not in text and shape(text) == shape(f"é {value}.")
        pseudonyms.setdefault(pii_type, []).append(text[2:-1])
    for pii_type in ("card", "iban", "phone"):
        assert (
            len({re.sub(r"\W", "", variant) for variant in pseudonyms[pii_type][:2]})
            == 1
        )
    assert (
        len(
            set(
                map(
                    datetime.strptime,
                    pseudonyms["date"],
                    ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"],
                )
            )
        )
        == 1
    )
    assert collect_sorted(restore(masked_df, KEY), "doc_id", "text") == collect_sorted(
        documents
    )
    assert not set(collect_sorted(pseudonymise(documents, KEY + b"!"), "text")) & set(
        collect_sorted(masked_df, "text")
    )


def test_each_date_maps_to_one_unique_pseudonym_across_formats(spark):
    def format_date_variants(day: date) -> list[str]:
        slash_separated = f"{day:%d/%m/%Y}" if day.day > 12 else f"{day:%m/%d/%Y}"
        unpadded = [
            f"{day.month}/{day.day}/{day:%Y}",
            f"{day.day}.{day.month}.{day:%Y}",
        ]
        with_month_name = [
            f"{day.day} {day:%B %Y}",
            f"{day:%B} {day.day}, {day:%Y}",
            f"{day:%d-%b-%Y}",
        ]
        return [day.isoformat(), slash_separated, *unpadded, *with_month_name]

    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(366)]
    documents = table(
        spark, enumerate(" or ".join(format_date_variants(day)) for day in days)
    )
    masked_df = pseudonymise(documents, KEY)
    masked_days = set()
    for day, (_, text, spans) in zip(
        days, collect_sorted(masked_df, "doc_id", "text", "spans"), strict=True
    ):
        masked_day = date.fromisoformat(text[:10])
        assert masked_day != day and [
            text[span.start : span.end] for span in spans
        ] == format_date_variants(masked_day)
        masked_days.add(masked_day)
    assert len(masked_days) == len(days)
    assert collect_sorted(restore(masked_df, KEY), "doc_id", "text") == collect_sorted(
        documents
    )


def test_edge_case_rows_and_invalid_values_are_unchanged(spark):
    invalid = "4111111111111112, 2023-02-29, 300.1.2.3, 1.2.3.4.5, 666-45-6789, GB00WEST12345698765432"
    long_text = generate_text(1, 200_000)
    unchanged = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (2, "a secret: something"),
        (3, invalid),
        (3, invalid),
    ]
    masked_df = pseudonymise(
        with_conflicting_columns(
            table(
                spark, [*unchanged, (4, long_text + ' db_password = "hunter2hunter2"')]
            )
        ),
        KEY,
    )
    *other_rows, (_, text, n_replaced) = collect_sorted(
        masked_df, "doc_id", "text", "n_replaced"
    )
    assert other_rows == [(*row, 0) for row in unchanged]
    assert (
        n_replaced == 1
        and text.startswith(long_text + ' db_password = "')
        and "hunter" not in text
    )
    assert_columns_preserved(masked_df, "spans")
    assert pseudonymise(table(spark, []), KEY).collect() == []


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    malformed_df = spark.sql("select string(unhex('61FF62')) as text")
    assert pseudonymise(malformed_df, KEY).first().text == "a�b"


def test_rejects_short_key(spark):
    with pytest.raises(ValueError, match="16 bytes"):
        pseudonymise(table(spark, []), b"short")
