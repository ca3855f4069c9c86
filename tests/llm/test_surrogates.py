"""All names, addresses, numbers and credentials in this module are synthetic test data."""

import re

import pytest

from pulsefold.llm.person_names import GIVEN_NAMES
from pulsefold.llm.surrogates import replace_personal_data
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

TEXTS = {
    "email": "Ask jo.doe42@mail.example.com, or JO.DOE42@mail.example.com.",
    "phone": "+1 (446) 555-0162 or 446-555-0162 or +49 30 5550123456",
    "card": "4111 1111 1111 1111 / 4111111111111111",
    "iban": "DE89 3704 0044 0532 0130 00",
    "ip": "from 192.0.2.17.",
    "ssn": "SSN 078-05-1120",
    "secret": 'token = "69760a67bd64a3a7" and password=Hunter2Two',
    "latin": "Anna Meier met Dr. Okafor and Peter. Meier left.",
    "cyrillic": "Ольга Петрова и Иван Соколов",
    "elsewhere": "jo.doe42@mail.example.com",
    "clean": "Version 4.0 of 2024-03-10 costs 1,299.00; the token: none. Anne's 1.2.3.4.5 ask-me",
    "long": "x" * 200_000 + " 192.0.2.17",
    "crowd": " ".join(f"{a}@{b}.org" for a in "aeiou" for b in "aeiou"),
}


def collect_pseudonymized(spark, secret, partitions=3):
    rows = [
        *enumerate(TEXTS.values()),
        (0, TEXTS["email"]),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    return replace_personal_data(documents(spark, rows, partitions), secret).collect()


@pytest.fixture(scope="module")
def result(spark):
    return collect_pseudonymized(spark, "test key")


@pytest.fixture(scope="module")
def new(result):
    return {
        list(TEXTS)[row.doc_id]: row.text for row in result if row.doc_id is not None
    }


@pytest.mark.parametrize(
    ("name", "shape"),
    [
        (
            "email",
            r"Ask ([a-z]{2}\.[a-z]{3}\d\d)(@\w{4}\.\w{7}\.com), or (?=[A-Z])(?i:\1)\2\.",
        ),
        ("phone", r"\+1 \((\d{3})\) (\d{3}-\d{4}) or \1-\2 or \+49 \d\d \d{10}"),
        ("card", r"(4\d{3}) (\d{4}) (\d{4}) (\d{4}) / \1\2\3\4"),
        ("iban", r"DE\d\d( \d{4}){4} \d\d"),
        ("ip", r"from (\d{1,3}\.){4}"),
        ("ssn", r"SSN \d{3}-\d\d-\d{4}"),
        ("secret", r'token = "[\da-f]{16}" and password=[A-Z][a-z]{5}\d[A-Z][a-z]{2}'),
        ("latin", r"\w+ ([A-Z][a-z]{4}) met Dr\. [A-Z][a-z]{5} and \w+\. \1 left\."),
        ("cyrillic", r"\w+ [А-Я][а-я]{3}ова и \w+ [А-Я][а-я]{4}ов"),
    ],
)
def test_surrogates_preserve_format_and_coreference(new, name, shape):
    assert re.fullmatch(shape, new[name])
    unchanged_words = set(re.findall(r"\w{4,}", new[name])) & set(
        re.findall(r"\w{4,}", TEXTS[name])
    )
    assert unchanged_words <= {"from", "token", "password", "left"}
    assert new[name] != TEXTS[name]


def test_given_names_preserve_gender_and_script(new):
    latin = re.findall(r"\w+", new["latin"])
    cyrillic = new["cyrillic"].split()
    assert latin[0] in GIVEN_NAMES["Latin", "female"]
    assert latin[6] in GIVEN_NAMES["Latin", "male"]
    assert cyrillic[0] in GIVEN_NAMES["Cyrillic", "female"]
    assert cyrillic[3] in GIVEN_NAMES["Cyrillic", "male"]


def test_card_and_iban_check_digits_are_valid(new):
    digits = [int(digit) for digit in new["card"][-16:]]
    assert (
        sum(digits[1::2] + [sum(divmod(2 * digit, 10)) for digit in digits[::2]]) % 10
        == 0
    )
    iban = new["iban"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def test_surrogates_are_consistent_across_documents(new):
    assert new["elsewhere"] in new["email"]
    assert new["long"] == "x" * 200_000 + new["ip"][4:-1]


def test_surrogates_stay_unique_when_format_space_is_exhausted(new):
    surrogates = set(new["crowd"].split())
    assert len(surrogates) == 25
    assert not surrogates & set(TEXTS["crowd"].split())


def test_texts_without_pii_are_unchanged(result, new):
    assert new["clean"] == TEXTS["clean"]
    edge_case_rows = [
        (row.text, row.n_replaced) for row in result if row.doc_id is None
    ]
    assert sorted(edge_case_rows) == sorted((text or "", 0) for text in EDGE_CASE_TEXTS)
    assert [row[1:] for row in result if row.doc_id == 0] == [
        (new["email"], 2, ["email"])
    ] * 2


def test_surrogates_depend_on_secret_key_but_not_partitioning(spark, result, new):
    assert sorted(
        map(repr, collect_pseudonymized(spark, "test key", partitions=1))
    ) == sorted(map(repr, result))
    assert new["email"] not in {
        row.text for row in collect_pseudonymized(spark, "another key")
    }
