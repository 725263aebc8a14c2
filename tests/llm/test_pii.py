"""Tests that surrogates mask PII, preserve its format and never collide.

All names, numbers and keys in this module are synthetic.
"""

import ipaddress
import re
import time
import unicodedata

import pytest

from carbontally.llm.jobs import SURROGATE_KEY_SETTING, pseudonymized_texts
from carbontally.llm.pii import pseudonymize
from carbontally.llm.pii_detection import (
    GIVEN_NAMES,
    find_mentions,
    iban_remainder,
    passes_luhn,
)
from carbontally.llm.pii_surrogates import generate_surrogate, match_mention_format
from tests.comparison import assert_same_table
from tests.conftest import CLUSTER_LIKE_SETTINGS
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    read_document_texts,
    with_conflicting_columns,
)

KEY = b"a key for the tests"
SAMPLE_IBAN = "DE89370400440532013000"
SIGNED_TOKEN = "madeUpHead.madeUpBody.madeUpSeal"
KEY_LINES = "madeUpKeyMaterial+/madeUp\n" * 2
PII_PATTERN = re.compile(
    r"[\w.]+@[\w.]+|\d+(?:\.\d+){3}|\(\d{3}\) \d{3}-\d{4}|\d{16}|AKIA\w{16}|[0-9a-fA-F]{40}"
)


def make_surrogates(text, key=KEY):
    return [
        match_mention_format(m, generate_surrogate(m.entity, 0, key))
        for m in find_mentions(text)
    ]


def get_format_mask(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def test_replaces_only_pii_in_sample_data(spark, configure, medium_dir):
    configure({SURROGATE_KEY_SETTING: "sample"})
    original_texts = read_document_texts(medium_dir)
    num_changed = 0
    rows = pseudonymized_texts(spark, medium_dir).collect()
    pii_values = {
        value for text in original_texts.values() for value in PII_PATTERN.findall(text)
    }
    # Long numbers that fail the Luhn check are not card numbers.
    pii_values -= {
        value for value in pii_values if value.isdigit() and not passes_luhn(value)
    }
    for row in rows:
        assert pii_values.isdisjoint(PII_PATTERN.findall(row.text))
        assert PII_PATTERN.split(row.text) == PII_PATTERN.split(
            original_texts[row.doc_id]
        )
        assert bool(row.replacements) == (row.text != original_texts[row.doc_id])
        num_changed += bool(row.replacements)
    assert len(rows) == len(original_texts) and num_changed > 30


@pytest.mark.parametrize(
    ("text", "kind", "value", "is_valid"),
    [
        (
            "to Jo.Doe7@example.org.",
            "email",
            "Jo.Doe7@example.org",
            lambda v: ".org" in v,
        ),
        ("call +1 (202) 555-0143!", "phone", "(202) 555-0143", bool),
        ("call +49 30 1234 5678", "phone", "30 1234 5678", bool),
        ("card 4111 1111 1111 1111", "card", "4111 1111 1111 1111", passes_luhn),
        ("4111111111111111###", "card", "4111111111111111", passes_luhn),
        ("from 192.0.2.17.", "ipv4", "192.0.2.17", ipaddress.ip_address),
        ("from 2001:db8::7a", "ipv6", "2001:db8::7a", ipaddress.ip_address),
        ("id 900-12-3456", "ssn", "900-12-3456", bool),
        (SAMPLE_IBAN, "iban", SAMPLE_IBAN, lambda v: iban_remainder(v) == 1),
        ("AKIA" + "MADEUP0000000000", "secret", "MADEUP0000000000", bool),
        ('Password = "made-up-42"', "secret", "made-up-42", bool),
        ("use sk-" + "madeup" * 4, "secret", "madeup" * 4, bool),
        ("Bearer " + "madeup" * 4, "secret", "madeup" * 4, bool),
        (f"token=eyJ{SIGNED_TOKEN}", "secret", SIGNED_TOKEN, bool),
        ("ftp://guest:madeup@files.example/", "secret", "madeup", bool),
        (f"PRIVATE KEY-----\n{KEY_LINES}-----END", "secret", KEY_LINES, bool),
        (
            "at 00:00:5E:00:53:AF.",
            "mac",
            "00:00:5E:00:53:AF",
            re.compile("[0-9A-F:]+").fullmatch,
        ),
    ],
)
def test_surrogate_preserves_entity_type_and_format(text, kind, value, is_valid):
    assert [(m.kind, m.value) for m in find_mentions(text)] == [(kind, value)]
    [surrogate] = make_surrogates(text)
    assert (
        surrogate != value
        and get_format_mask(surrogate) == get_format_mask(value)
        and is_valid(surrogate)
    )
    assert make_surrogates(text, b"another key") != [surrogate]


@pytest.mark.parametrize(
    "text",
    [
        "Apache License, Version 2.0. The General Public License",
        "4111111111111112 on 2024-05-17 at 12:30:45, 300.1.2.3 and 1.2.3.4.5",
        "pi is 3.1415926535897931; the secret: patience",
        "We met Emily. Then came der Herr. Er ging 3 km down the Road to http://a.example:8080/b",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert find_mentions(text) == []


def test_name_surrogates_preserve_gender_script_and_coreference():
    given_name, surname, repeated_surname, upper_surname = make_surrogates(
        "Emily Okafor left. Ms. Okafor wrote OKAFOR"
    )
    assert given_name in GIVEN_NAMES["Latin", "female"] and given_name != "Emily"
    assert (
        surname == repeated_surname == upper_surname.capitalize() != "Okafor"
        and upper_surname.isupper()
    )
    given_name, surname = make_surrogates("Ольга Смирнова")
    assert given_name in GIVEN_NAMES["Cyrillic", "female"] and re.fullmatch(
        "[А-Я][а-я]{4}ова", surname
    )
    for pool in GIVEN_NAMES.values():
        surrogates = [make_surrogates(f"Dr. {name}")[0] for name in pool]
        assert sorted(surrogates) == sorted(pool) and not any(
            map(str.__eq__, surrogates, pool)
        )


@pytest.mark.parametrize(
    ("text", "parts"),
    [
        ("Mr. Chidi Emeka Okafor spoke. Chidi left", "Chidi Emeka Okafor Chidi"),
        ("Emily K. Okafor-Vane and Okafor's friend", "Emily Okafor Vane Okafor"),
        ("Prof. Dr. J.R. O'Tallow", "Tallow"),
        ("Klaus van der Molenbeek", "Klaus Molenbeek"),
        ("Ms McVane signed as MCVANE", "McVane MCVANE"),
    ],
)
def test_detects_all_parts_of_full_name(text, parts):
    assert [mention.value for mention in find_mentions(text)] == parts.split()


def test_rare_given_name_surrogate_preserves_gender_suffix():
    suffixes = [
        make_surrogates(f"Dr. {name} Vane")[0][-1]
        for name in ("Ludovica", "Ludovico", "Дарья")
    ]
    assert suffixes == ["a", "o", "я"]


@pytest.mark.parametrize(
    ("text", "name"),
    [
        ("قالت السيدة جميلة نعم", "جميلة"),
        ("श्रीमती कमला आईं", "कमला"),
        ("这是王小明先生的书", "王小明"),
        ("これは山田太郎さんの本", "山田太郎"),
        ("어제 홍길동 씨가 왔다", "홍길동"),
    ],
)
def test_name_surrogates_preserve_caseless_scripts(text, name):
    assert [mention.value for mention in find_mentions(text)] == [name]
    [surrogate] = make_surrogates(text)
    scripts = [
        [unicodedata.name(c).split()[0] for c in word] for word in (name, surrogate)
    ]
    assert surrogate != name and scripts[0] == scripts[1]


@pytest.mark.parametrize(
    ("address", "kept"),
    [
        ("214B Old Tallow Street", " Street"),
        ("12, rue de la Chandelle", ", rue de la "),
        ("Calle del Sebo, 31", "Calle del "),
        ("Talgstraße 17a", "straße "),
    ],
)
def test_address_surrogate_preserves_format_and_street_type(address, kept):
    [surrogate] = make_surrogates(f"write to {address} today")
    assert (
        surrogate != address
        and get_format_mask(surrogate) == get_format_mask(address)
        and kept in surrogate
    )
    assert [(m.kind, m.value) for m in find_mentions(surrogate)] == [
        ("address", surrogate)
    ]


@pytest.mark.parametrize(
    "unit", ["A", "Aa-", "1 Aa ", "eyJ", "://a:", "Mr ", "0:", "a.", "山"]
)
def test_repeated_near_matches_do_not_cause_catastrophic_backtracking(unit):
    start_time = time.process_time()
    find_mentions("1 " + unit * 100_000)
    assert time.process_time() - start_time < 5


def test_name_matching_is_case_insensitive_in_non_latin_scripts():
    mentions = find_mentions("Γεώργιος Yılmaz, ΓΕΏΡΓΙΟΣ")
    assert len(mentions) == 3 and mentions[0].entity == mentions[2].entity


def test_surrogates_are_consistent_across_documents_and_formats(spark):
    docs = make_documents_df(
        spark, ["é (202) 555-0143 or A@b.example", "a@B.example, 202.555.0143"]
    )
    first_surrogates, second_surrogates = (
        [row.text[start : start + length] for _, start, length in row.replacements]
        for row in sorted(pseudonymize(docs, KEY).collect())
    )
    assert (
        re.findall(r"\d+", first_surrogates[0])
        == second_surrogates[1].split(".")
        != ["202", "555", "0143"]
    )
    assert first_surrogates[1].lower() == second_surrogates[0].lower() != "a@b.example"


@pytest.mark.parametrize(
    "settings", [{}, CLUSTER_LIKE_SETTINGS], ids=["broadcast", "salted"]
)
def test_surrogates_stay_unique_when_format_space_is_exhausted(
    spark, configure, settings
):
    configure(settings)
    emails = [f"{a}@{b}.example" for a in "aeiou" for b in "aeioubcdfg"]
    rows = sorted(
        pseudonymize(
            make_documents_df(spark, [*emails, " ".join(emails)]), KEY
        ).collect()
    )
    surrogates = [row.text for row in rows[:-1]]
    assert len(set(surrogates)) == len(emails) and set(surrogates).isdisjoint(emails)
    assert rows[-1].text.split() == surrogates


def test_edge_case_rows_without_pii_are_unchanged(spark):
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    assert_same_table(pseudonymize(docs, KEY).drop("replacements"), docs)


def test_empty_input(spark):
    assert pseudonymize(make_documents_df(spark, []), KEY).isEmpty()
