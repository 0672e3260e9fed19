import ipaddress
import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.llm import queries
from reelkin.llm.feistel import FeistelCipher
from reelkin.llm.pseudonyms import MIN_DATE, MAX_DATE, pseudonymise, replace_pii
from reelkin.session import session_options
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

# The key and all PII in this file are synthetic test data.
KEY = b"key for tests"
PII_VALUES = [
    ("card", "4111111111111111"),
    ("card", "5500-0000-0000-0004"),
    ("card", "3782 822463 10005"),
    ("iban", "GB82WEST12345698765432"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("iban", "BE68 5390 0754 7034"),
    ("ssn", "123-45-6789"),
    ("phone", "+1 (212) 555-0123"),
    ("phone", "(012) 155-0123"),
    ("phone", "212.555.0123"),
    ("phone", "+44 20 7946 0958"),
    ("ip", "192.0.2.33"),
    ("date", "1984-02-29"),
    ("email", "Kim.Doe7+x@mail.example.com"),
]
NON_PII_VALUES = [
    "4111111111111112",
    "GB82WEST12345698765433",
    "666-45-6789",
    "123-00-6789",
    "100 200 3000",
    "192.0.2.256",
    "1.2.3.4.5",
    "1983-02-29",
    "1850-01-01",
    "Version 2.0, page 17 of 2024",
    "a4111111111111111b",
    "me@home",
]


def replaced(text, key=KEY):
    return replace_pii(text, FeistelCipher(key))[0]


def shape(text):
    return re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


@pytest.mark.parametrize("bound", [2, 10, 97, 1000])
def test_cipher_is_invertible_permutation_without_fixed_points(bound):
    ciphertexts = [
        FeistelCipher(KEY).permute(value, bound, "test") for value in range(bound)
    ]
    assert sorted(ciphertexts) == list(range(bound))
    assert all(ciphertext != value for value, ciphertext in enumerate(ciphertexts))
    assert [
        FeistelCipher(KEY, True).permute(ciphertext, bound, "test")
        for ciphertext in ciphertexts
    ] == sorted(ciphertexts)


@pytest.mark.parametrize("kind, value", PII_VALUES)
def test_pseudonym_is_valid_format_preserving_and_reversible(kind, value):
    text = f"é, see {value}. End"
    pseudonymised, findings = replace_pii(text, FeistelCipher(KEY))
    assert findings == [(kind, 7, 7 + len(value))]
    assert value not in pseudonymised and shape(pseudonymised) == shape(text)
    assert pseudonymised != replaced(text, b"another key")
    assert replace_pii(pseudonymised, FeistelCipher(KEY, backwards=True)) == (
        text,
        findings,
    )


@pytest.mark.parametrize("text", NON_PII_VALUES)
def test_values_failing_validation_are_unchanged(text):
    assert replace_pii(text, FeistelCipher(KEY)) == (text, [])


def test_pseudonyms_are_consistent_across_formats():
    def pseudonym_digits(text):
        return re.sub(r"\D", "", replaced(text))

    assert pseudonym_digits("4111 1111 1111 1111") == pseudonym_digits(
        "4111111111111111"
    )
    assert pseudonym_digits("+1 (212) 555-0123") == "1" + pseudonym_digits(
        "212-555-0123"
    )
    assert replaced("KIM@example.com").lower() == replaced("kim@example.com")
    new_date = date.fromisoformat(replaced("1984-03-25T10:30")[:10])
    assert replaced("25.03.1984") == f"{new_date:%d.%m.%Y}"
    assert replaced("3/25/1984") == f"{new_date.month}/{new_date.day}/{new_date.year}"
    assert replaced("25/03/1984") == f"{new_date:%d/%m/%Y}"
    assert (
        replaced("March 25, 1984") == f"{new_date:%B} {new_date.day}, {new_date.year}"
    )


@settings(deadline=None)
@given(st.dates(MIN_DATE, MAX_DATE), st.ip_addresses(v=4), st.integers(0, 3000))
def test_dates_and_ip_addresses_are_detected_at_any_offset(
    original_date, original_ip, padding_length
):
    text = f"1 {'x' * padding_length} {original_date} {original_ip}"
    pseudonymised = replaced(text)
    *_, new_date, new_ip = pseudonymised.split()
    assert (
        date.fromisoformat(new_date) != original_date
        and ipaddress.ip_address(new_ip) != original_ip
    )
    assert replace_pii(pseudonymised, FeistelCipher(KEY, backwards=True))[0] == text


def test_adjacent_values_are_all_replaced():
    for _, first in PII_VALUES:
        for _, second in PII_VALUES:
            assert (
                replaced(f"{first} {second}") == f"{replaced(first)} {replaced(second)}"
            )


def test_pseudonymise_handles_edge_case_rows_and_long_text(spark):
    long_text = "word 7 " * 50_000 + "192.0.2.33"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "192.0.2.33"),
        (20, long_text),
        (20, long_text),
    ]
    pseudonymised_df = pseudonymise(make_documents_df(spark, rows), KEY)
    results = pseudonymised_df.collect()
    assert [(row.text, row.replaced) for row in results[:-3]] == [
        (text, []) for text in EDGE_CASE_TEXTS
    ]
    assert {row.text[-10:] for row in results[-3:]} == {replaced("192.0.2.33")}
    restored_df = pseudonymise(pseudonymised_df, KEY, restore=True).select(
        "doc_id", "text", "`a.b`"
    )
    assert restored_df.collect() == [(*row, "extra") for row in rows]
    assert pseudonymise(make_documents_df(spark, []), KEY).collect() == []


def test_query_uses_configured_key_and_is_reversible(spark, data_dirs):
    table = pq.read_table(f"{data_dirs['sf0.01']}/documents.parquet").to_pydict()
    texts = dict(zip(table["doc_id"], table["text"]))
    with session_options(spark, {queries.PSEUDONYM_KEY_SETTING: KEY.decode()}):
        pseudonymised_df = queries.pseudonymised_documents(spark, data_dirs["sf0.01"])
    rows = pseudonymised_df.collect()
    assert {finding.kind for row in rows for finding in row.replaced} >= {
        "card",
        "email",
        "ip",
        "phone",
    }
    assert all((row.text != texts[row.doc_id]) == (row.n_replaced > 0) for row in rows)
    restored_df = pseudonymise(pseudonymised_df, KEY, restore=True)
    assert dict(restored_df.select("doc_id", "text").collect()) == texts


def test_warns_when_key_is_missing(spark):
    with pytest.warns(UserWarning, match="not set"):
        queries.get_pseudonym_key(spark)
