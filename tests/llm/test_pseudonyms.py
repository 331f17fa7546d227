"""Tests that pseudonyms are format-preserving, consistent and reversible only with the key."""

import re
from datetime import date
from ipaddress import ip_address
from unicodedata import category

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanatlas.llm import plans
from loanatlas.llm.feistel import FeistelCipher
from loanatlas.llm.pseudonyms import pseudonymise, depseudonymise, rewrite_text
from tests import support
from tests.llm.support import (
    assert_preserves_extra_columns,
    make_corpus_df,
    make_edge_case_documents,
    get_query_plan,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows

# The key and all numbers, addresses and credentials in this file are synthetic test data.
KEY = b"made up"
VALUES = [
    ("card", "", "4111 1111 1111 1111"),
    ("card", "", "378282246310005"),
    ("iban", "", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "", "BE68 5390 0754 7034"),
    ("ssn", "", "123-45-6789"),
    ("phone", "", "+1 (202) 555-0143"),
    ("phone", "", "+62 812-5550-0199"),
    ("ip_address", "", "192.0.2.17"),
    ("ip_address", "", "2001:db8:85a3::8a2e:370:7334"),
    ("mac_address", "", "00:00:5E:00:53:AF"),
    ("mac_address", "", "aa-bb-cc-dd-ee-ff"),
    ("email", "", "Jo.Doe7@mail.example.com"),
    ("secret", 'token = "', "0123456789abcdef0123456789abcdef01234567"),
    ("secret", "AKIA", "MADEUPFORTHETEST"),
    ("date", "", "1984-02-29"),
    ("ssn", "", "123 45 6789"),
    ("phone", "", "202 555 0143"),
    ("phone", "", "081255500199"),
]


def pseudonym(text, key=KEY):
    return rewrite_text(text, FeistelCipher(key))[0]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_feistel_cipher_is_invertible_permutation(size):
    encrypted = [FeistelCipher(KEY).number(value, size, "t") for value in range(size)]
    assert sorted(encrypted) == list(range(size)) and (
        size < 10 or encrypted != sorted(encrypted)
    )
    assert [
        FeistelCipher(KEY, inverse=True).number(v, size, "t") for v in encrypted
    ] == list(range(size))


@pytest.mark.parametrize("kind, lead, value", VALUES)
def test_pseudonym_preserves_format_and_round_trips(kind, lead, value):
    prefix = f"Voilà 🙂 {lead}"
    suffix = '"!! More text.'
    text, spans = rewrite_text(prefix + value + suffix, FeistelCipher(KEY))
    assert spans == [(kind, len(prefix), len(prefix + value))]
    assert text.startswith(prefix) and text.endswith(suffix) and value not in text
    assert shape(text) == shape(prefix + value + suffix)
    assert text != pseudonym(prefix + value + suffix, b"another")
    assert rewrite_text(text, FeistelCipher(KEY, inverse=True)) == (
        prefix + value + suffix,
        spans,
    )


@pytest.mark.parametrize(
    "lead, value, rest",
    [
        ("token=", "a1b2c3d4e5" * 500, " next"),
        ("token: ", "onlyletters" * 30_000, "\n"),
        ("Bearer ", "madeup0123456789/andmore+" * 200, ", next"),
        ('password = "', "correct horse battery", '" next'),
        ("passphrase: '", r"stable \'quoted\' horses", "' next"),
        ("password=", "first1'second", " next"),
        ("postgres://admin:", "secret@words", "@localhost/db"),
        ("-----BEGIN PRIVATE KEY-----", "\nMadeUp+Lines\nSecond/Lines==\n", "-----END"),
        ("Write to ", "dall'angelo@example", ".org"),
        ("", "local.parts." * 20 + "close@example", ".org"),
    ],
    ids=lambda text: text[:12],
)
def test_long_or_quoted_values_leak_no_plaintext(lead, value, rest):
    pseudonymised = pseudonym(lead + value + rest)
    assert pseudonymised.startswith(lead) and pseudonymised.endswith(rest)
    assert shape(pseudonymised) == shape(lead + value + rest)
    for match in re.finditer(r"\w{5,10}", value):
        assert not pseudonymised.startswith(match[0], len(lead) + match.start())
    assert (
        rewrite_text(pseudonymised, FeistelCipher(KEY, inverse=True))[0]
        == lead + value + rest
    )


def test_every_block_of_long_value_depends_on_first_and_last_character():
    baseline, *variants = (
        pseudonym(f"token={a}{'x' * 2000}{b}") for a, b in ("11", "21", "12")
    )
    for start in range(10, 2000, 100):
        assert all(
            baseline[start : start + 20] != variant[start : start + 20]
            for variant in variants
        )


def test_ordinal_and_abbreviated_month_formats_map_to_same_date():
    mapped_date = date.fromisoformat(pseudonym("1984-03-22"))
    ordinal_suffix = {21: "st", 22: "nd", 23: "rd", 31: "st"}.get(mapped_date.day, "th")
    assert (
        pseudonym("22nd March 1984")
        == f"{mapped_date.day}{ordinal_suffix} {mapped_date:%B %Y}"
    )
    assert (
        pseudonym("Mar. 22, 1984")
        == f"{mapped_date:%b}. {mapped_date.day}, {mapped_date.year}"
    )


def test_pseudonyms_have_valid_check_digits():
    card_digits = [int(digit) for digit in pseudonym("4111111111111111")]
    assert (
        sum(card_digits[1::2]) + sum(2 * d - 9 * (d > 4) for d in card_digits[::2])
    ) % 10 == 0
    iban = pseudonym("DE89370400440532013000")
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def test_pseudonyms_are_consistent_across_formats():
    assert pseudonym("4111-1111-1111-1111").replace("-", "") == pseudonym(
        "4111111111111111"
    )
    assert pseudonym("JO@EXAMPLE.COM").lower() == pseudonym("jo@example.com")
    phones = ("+1 (202) 555-0143", "202.555.0143", "+12025550143")
    assert len({re.sub(r"\D", "", pseudonym(phone))[-10:] for phone in phones}) == 1
    compressed = "2001:db8::7:1a"
    expanded = "2001:0DB8:0000:0000:0000:0000:0007:001A"
    assert (
        ip_address(pseudonym(compressed))
        == ip_address(pseudonym(expanded))
        != ip_address(compressed)
    )


@pytest.mark.parametrize("iban", ["BE68539007547034", "AT61 1904 3002 3457 3201"])
@pytest.mark.parametrize("after", [" BIC MADEUP22", " EUR", " 2500 euros"])
def test_detects_iban_followed_by_text_resembling_iban_groups(iban, after):
    assert pseudonym(iban + after) == pseudonym(iban) + after != iban + after


@pytest.mark.parametrize(
    "country, number", [("+44", "20 7946 0958"), ("+62", "812-5550-0199")]
)
def test_national_and_international_phone_formats_map_to_same_number(country, number):
    pseudonymised = pseudonym(f"0{number}")
    assert (
        pseudonymised != f"0{number}"
        and pseudonym(f"{country} {number}") == f"{country} {pseudonymised[1:]}"
    )
    assert (
        rewrite_text(pseudonymised, FeistelCipher(KEY, inverse=True))[0] == f"0{number}"
    )


@pytest.mark.parametrize(
    "text, private",
    [
        ("Иван.Петров@пример.com", "Петров"),
        ("иванов@пример.испытание", "иванов"),
        ("山田太郎@example.jp", "山田太郎"),
        ('password: "κωδικός"', "κωδικός"),
    ],
)
def test_pseudonymises_non_latin_scripts(text, private):
    pseudonymised = pseudonym(text)
    assert private not in pseudonymised and list(map(category, pseudonymised)) == list(
        map(category, text)
    )
    assert rewrite_text(pseudonymised, FeistelCipher(KEY, inverse=True))[0] == text


@settings(deadline=None, database=None)
@given(st.text(st.characters(categories=["L", "N"]), min_size=1, max_size=30))
def test_unicode_email_address_round_trips(name):
    address = f"{name}@{name}.org"
    assert (
        rewrite_text(pseudonym(address), FeistelCipher(KEY, inverse=True))[0] == address
    )


@settings(deadline=None, database=None)
@given(st.dates(date(1900, 1, 1), date(2099, 12, 31)))
def test_date_pseudonym_is_valid_and_consistent_across_formats(input_date):
    mapped_date = date.fromisoformat(pseudonym(input_date.isoformat()))
    assert pseudonym(f"{input_date:%d.%m.%Y}") == f"{mapped_date:%d.%m.%Y}"
    assert (
        pseudonym(f"{input_date:%B} {input_date.day}, {input_date.year}")
        == f"{mapped_date:%B} {mapped_date.day}, {mapped_date.year}"
    )
    assert pseudonym(f"{input_date.day} {input_date:%b} {input_date.year}").startswith(
        f"{mapped_date.day} {mapped_date:%b}"
    )
    us_date = f"{input_date:%m/%d/%Y}"
    assert input_date.day <= 12 or pseudonym(us_date) == f"{mapped_date:%m/%d/%Y}"
    assert (
        rewrite_text(pseudonym(us_date), FeistelCipher(KEY, inverse=True))[0] == us_date
    )


@pytest.mark.parametrize(
    "text",
    [
        "order 4111111111111112",
        "GB83 WEST 1234 5698 7654 32",
        "order 0123 4567 8901 2345 or 1234-0567-8901-2345",
        "666-45-6789",
        "300.1.2.3 or 1.2.3.4.5",
        "2023-02-29",
        "pi is 3.4111111111111111",
        "Version 2.0, a token: something small, @home",
        "token = tokenizer.next()",
        "at 12:30:45, items[1::2] or Face::Add::Bed",
    ],
)
def test_no_false_positives_on_text_resembling_pii(text):
    assert rewrite_text(text, FeistelCipher(KEY)) == (text, [])


def test_adjacent_values_are_detected_independently():
    examples = [
        (kind, lead + value + '"' * lead.endswith('"')) for kind, lead, value in VALUES
    ]
    for first_kind, first in examples:
        for second_kind, second in examples:
            text, spans = rewrite_text(f"{first} {second}", FeistelCipher(KEY))
            assert text == f"{pseudonym(first)} {pseudonym(second)}"
            assert [kind for kind, _, _ in spans] == [first_kind, second_kind]


def test_corpus_with_edge_cases_round_trips_without_shuffle(spark, capsys):
    texts = [f"See {lead}{value} now." for _, lead, value in VALUES * 2]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    pseudonymised_df = pseudonymise(make_corpus_df(spark, rows), KEY)
    expected = [(doc_id, text and pseudonym(text)) for doc_id, text in rows]
    assert_same_rows(pseudonymised_df.select("doc_id", "text").collect(), expected)
    assert_same_rows(
        depseudonymise(pseudonymised_df, KEY).select("doc_id", "text").collect(), rows
    )
    assert_preserves_extra_columns(pseudonymised_df)
    assert "hashpartitioning" not in get_query_plan(pseudonymised_df, capsys)
    assert pseudonymise(make_corpus_df(spark, []), KEY).collect() == []


def test_replaces_pii_in_sample_corpus_and_preserves_clean_texts(
    spark, small_sample, sample_documents
):
    with support.settings(spark, {plans.PSEUDONYM_KEY_SETTING: KEY.decode()}):
        result = support.collect_by_key(
            plans.pseudonymised_documents(spark, small_sample), "text"
        )
    pii_pattern = r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|[0-9a-fA-F]{40}"
    assert any(re.search(pii_pattern, text) for _, text in sample_documents)
    for doc_id, text in sample_documents:
        assert result[doc_id] == pseudonym(text)
        assert not any(
            value in result[doc_id] for value in re.findall(pii_pattern, text)
        )
        assert re.search(r"\d", text) or result[doc_id] == text


def test_replaces_injected_pii_consistently_and_preserves_surrounding_text(
    spark, tmp_path
):
    cases = [
        (
            kind,
            f"{generate_text(n, 20)} {lead}",
            value,
            '"' * lead.endswith('"') + f"; {generate_text(-n, 20)}",
        )
        for n, (kind, lead, value) in enumerate(VALUES * 2, 1)
    ]
    corpus_dir = write_corpus(
        tmp_path, [(n, "".join(parts[1:])) for n, parts in enumerate(cases)]
    )
    with support.settings(spark, {plans.PSEUDONYM_KEY_SETTING: KEY.decode()}):
        report_rows = plans.pseudonymised_documents(spark, corpus_dir).collect()
    pseudonyms_by_value = {}
    for row in report_rows:
        kind, prefix, value, suffix = cases[row.doc_id]
        replacement = row.text.removeprefix(prefix).removesuffix(suffix)
        assert (row.n_replaced, row.kinds, shape(replacement)) == (
            1,
            kind,
            shape(value),
        )
        assert (
            pseudonyms_by_value.setdefault(value, replacement) == replacement != value
        )
    assert len(report_rows) == 2 * len(set(pseudonyms_by_value.values())) == len(cases)


def test_warns_when_key_is_missing(spark):
    with pytest.warns(UserWarning, match="anyone can undo"):
        plans.pseudonym_key(spark)
