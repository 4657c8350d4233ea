"""Test Feistel permutations and reversible pseudonymization. All keys and PII are synthetic."""

import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeworks.llm import queries
from lakeworks.llm.corpus import read_documents
from lakeworks.llm.feistel import Permutation
from lakeworks.llm.pseudonyms import pseudonymize, depseudonymize, rewrite_pii
from lakeworks.session import setting
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support.builders import assert_rows, collect_rows

SECRET_KEY = b"key for the tests"
SENSITIVE_VALUES = {
    "4111111111111111": "card",
    "5500-0000-0000-0004": "card",
    "3782 822463 10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "123-45-6789": "ssn",
    "192.0.2.45": "ipv4",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "29/02/2024": "date",
    "1.2.2024": "date",
    "Zoë.Doe+7@mail.example.org": "email",
}


def get_pseudonym(value, key=SECRET_KEY):
    return rewrite_pii(value, key)[0]


def shape(value):
    return re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", value)))


@pytest.mark.parametrize("size", [1, 2, 3, 10, 17, 156, 1_000])
def test_permutation_is_bijective_and_rotation_has_no_fixed_points(size):
    permutation = Permutation(SECRET_KEY, "test", size)
    numbers = list(range(size))
    permuted = list(map(permutation.forward, numbers))
    assert sorted(permuted) == list(map(permutation.backward, permuted)) == numbers
    assert size == 1 or all(
        permutation.rotate(number, 1) != number for number in numbers
    )


@pytest.mark.parametrize(("value", "kind"), SENSITIVE_VALUES.items())
@settings(max_examples=30, deadline=None, database=None)
@given(key=st.binary(min_size=1))
def test_pseudonym_is_valid_format_preserving_and_reversible(value, kind, key):
    text = f"😀 ({value})."
    pseudonymized, spans = rewrite_pii(text, key)
    assert spans == [(kind, 3, 3 + len(value))]
    assert pseudonymized != text and shape(pseudonymized) == shape(text)
    assert rewrite_pii(pseudonymized, key, steps=-1) == (text, spans)


def test_card_pseudonym_passes_luhn_check():
    digits = list(map(int, get_pseudonym("4111111111111111")))
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    assert (sum(digits[1::2]) + sum(doubled[digit] for digit in digits[::2])) % 10 == 0


@pytest.mark.parametrize("first", SENSITIVE_VALUES)
def test_pseudonym_is_independent_of_adjacent_values(first):
    for second in SENSITIVE_VALUES:
        assert (
            get_pseudonym(f"{first} {second}")
            == f"{get_pseudonym(first)} {get_pseudonym(second)}"
        )


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112 x4111111111111111 DE88370400440532013000 666-45-6789 123-00-6789",
        "256.1.1.1 1.02.3.4 1.2.3.4.5 2023-02-29 31.04.2024 1899-12-31 +12345 version 2.0, a@b",
    ],
)
def test_invalid_values_are_unchanged(text):
    assert rewrite_pii(text, SECRET_KEY) == (text, [])


def test_adjacent_character_group_does_not_prevent_detection():
    _, spans = rewrite_pii(
        "2024 4111 1111 1111 1111, BE68 5390 0754 7034 BANK", SECRET_KEY
    )
    assert spans == [("card", 5, 24), ("iban", 26, 45)]


def test_pseudonym_is_consistent_across_formats_but_differs_across_keys():
    def pseudonym_digits(value):
        return re.sub("[^0-9]", "", get_pseudonym(value))

    assert pseudonym_digits("4111 1111 1111 1111") == pseudonym_digits(
        "4111111111111111"
    )
    assert pseudonym_digits("+1 (202) 555-0143") == "1" + pseudonym_digits(
        "202.555.0143"
    )
    assert get_pseudonym("AB@EXAMPLE.ORG") == get_pseudonym("ab@example.org").upper()
    pseudonym_date = datetime.fromisoformat(get_pseudonym("2024-02-29T00:00"))
    assert get_pseudonym("29.02.2024") == f"{pseudonym_date:%d.%m.%Y}"
    assert get_pseudonym("4111111111111111", b"another key") != get_pseudonym(
        "4111111111111111"
    )


def test_edge_case_rows_without_pii_are_unchanged(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *[(None, "at 192.0.2.45")] * 2])
    )
    result_df = pseudonymize(docs_df, SECRET_KEY).selectExpr(
        "doc_id", "text", "size(pii_spans)"
    )
    pseudonymized_rows = [(None, get_pseudonym("at 192.0.2.45"), 1)] * 2
    assert_rows(
        result_df, [*((*row, 0) for row in EDGE_CASE_ROWS), *pseudonymized_rows]
    )
    assert_rows(pseudonymize(documents(spark, []), SECRET_KEY), [])


def test_query_pseudonymizes_all_contact_details_and_is_reversible(spark, data):
    with setting(spark, queries.PSEUDONYM_KEY_SETTING, SECRET_KEY.decode()):
        result_df = queries.pseudonymized_documents(spark, data["sf0.01"])
    original_rows = collect_rows(
        read_documents(spark, data["sf0.01"]), "doc_id", "text"
    )
    assert_rows(
        depseudonymize(result_df, SECRET_KEY).select("doc_id", "text"), original_rows
    )

    pseudonymized_texts = dict(collect_rows(result_df, "doc_id", "text"))
    for doc_id, text in original_rows:
        contacts = re.findall(r"\S+@\S+|555-\d{4}|(?:\d+\.){3}\d+", text)
        assert not any(contact in pseudonymized_texts[doc_id] for contact in contacts)
