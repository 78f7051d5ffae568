"""Tests for PII replacement. All names, addresses and numbers are synthetic."""

import ipaddress
import re

import pytest
import regex

from tests.llm.corpora import (
    clutter_is_intact,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from topupflow.llm import mentions, names
from topupflow.llm.pii import replace_personal_data
from topupflow.llm.surrogates import (
    SAME_FORMAT_ATTEMPTS,
    SurrogateGenerator,
    format_like_original,
)
from topupflow.operators import reuse

SECRET = b"made up"
TEXTS = {
    "values": "Jo.Doe7@Mail.example.com, +1 (212) 555-0147 10.20.130.4 4111-1111-1111-1111; 078-05-1120",
    "values again": "😀 jo.doe7@mail.example.com or 212-555-0147\nand 4111111111111111",
    "more values": "DE89 3704 0044 0532 0130 00 at 2001:db8::8a2e:7334, call +49 30 1234567 or 030 1234567.",
    "people": "Maria Vanterpool met Mr. John O'Quill. Vanterpool said that Maria and Ms. Vanterpool are one.",
    "scripts": "Анна Тихонова и Сергей Тихонов; Ελένη Παππά; 王芳女士; Mrs. Zelda Fitch",
    "forms": "Mary Ann Lisle; my name is Helen; Пётр Уткин, Уткину, Ольга Горская; 李明先生说李明; 202 555 0100",
    "untitled": "From: Zelda Fitch <zelda.fitch@example.org>. Dr. Zelda Fitch signs ZELDA FITCH. Kind Regards",
    "clean": "Version 2.0.1 of 2024-03-05 12:30:45 costs 1,234.50; 4111111111111112, 999.1.1.1, a@b, Maria left.",
}


def run_pii_replacement(spark, rows, secret=SECRET):
    return sorted(
        replace_personal_data(create_documents_df(spark, rows), secret).collect(),
        key=lambda row: row.doc_id,
    )


def extract_surrogates(row):
    return [row.text[span.start : span.end] for span in row.replacements]


@pytest.fixture(scope="module")
def results(spark):
    return dict(zip(TEXTS, run_pii_replacement(spark, enumerate(TEXTS.values()))))


def test_surrogates_preserve_format_and_validity(results):
    assert [span.kind for span in results["values"].replacements] == [
        "email",
        "phone",
        "ipv4",
        "card",
        "ssn",
    ]
    email_phone_pattern = r"[A-Z][a-z]\.[A-Z][a-z]{2}\d@[A-Z][a-z]{3}\.[a-z]{7}\.com, \+1 \(\d{3}\) \d{3}-\d{4} "
    assert re.fullmatch(
        email_phone_pattern
        + r"\d\d\.\d\d\.\d{3}\.\d 4\d{3}(-\d{4}){3}; \d{3}-\d\d-\d{4}",
        results["values"].text,
    )
    _, _, address, card, _ = extract_surrogates(results["values"])
    assert (
        ipaddress.ip_address(address)
        and mentions.luhn_remainder(card.replace("-", "")) == 0
    )
    iban, address, international_phone, national_phone = extract_surrogates(
        results["more values"]
    )
    assert (
        re.fullmatch(r"DE\d\d( \d{4}){4} \d\d", iban)
        and mentions.iban_remainder(iban.replace(" ", "")) == 1
    )
    assert ipaddress.ip_address(address).version == 6
    assert international_phone == "+49 " + national_phone.removeprefix("0")


def test_surrogates_differ_from_originals_and_clean_text_is_unchanged(results):
    for name, text in TEXTS.items():
        assert not any(
            surrogate in text for surrogate in extract_surrogates(results[name])
        )
    assert (results["clean"].text, results["clean"].replacements) == (
        TEXTS["clean"],
        [],
    )


def test_entity_maps_to_same_surrogate_across_formats(results):
    email, phone, _, card, _ = extract_surrogates(results["values"])
    assert extract_surrogates(results["values again"]) == [
        email.lower(),
        f"{phone[4:7]}-{phone[9:]}",
        card.replace("-", ""),
    ]
    maria, vanterpool, john, quill, *later_mentions = extract_surrogates(
        results["people"]
    )
    assert (
        later_mentions == [vanterpool, maria, vanterpool]
        and len({maria, vanterpool, john, quill}) == 4
    )


def test_handles_middle_names_inflections_and_unspaced_text(results):
    (
        _,
        ann,
        lisle,
        _,
        _,
        utkin,
        utkin_dative,
        _,
        feminine_surname,
        *chinese_names,
        phone,
    ) = extract_surrogates(results["forms"])
    assert ann != lisle and results["forms"].replacements[3].kind == "given_name"
    assert (
        utkin_dative == utkin + "у"
        and feminine_surname.endswith("а")
        and chinese_names[:2] == chinese_names[2:]
    )
    assert re.fullmatch(r"\d{3} \d{3} \d{4}", phone)


def test_name_surrogate_is_consistent_in_email_header_uppercase_and_without_gender(
    results,
):
    zelda, fitch = extract_surrogates(results["scripts"])[-2:]
    *header, _, given, surname, signed_given, signed_surname = extract_surrogates(
        results["untitled"]
    )
    assert header == [given, surname] == [zelda, fitch]
    assert (signed_given, signed_surname) == (zelda.upper(), fitch.upper())


def test_detects_name_from_matching_email_address():
    text = "Ask Ingrid Solvang <ingrid_solvang7@example.org> or Sales Team <sales.team@example.org>. Solvang knows."
    name_mentions = sorted(mentions.find_names(text))
    assert [text[mention.start : mention.end] for mention in name_mentions] == [
        "Ingrid",
        "Solvang",
        "Solvang",
    ]
    assert re.search(mentions.NAME_PREFILTER, text)


def test_name_surrogates_preserve_gender_and_script(results):
    def matches_script_and_gender(name, script, gender):
        return name in script.given_names[gender].split() or name.endswith(
            tuple(script.given_endings[gender].split())
        )

    maria, _, john, *_ = extract_surrogates(results["people"])
    (
        anna,
        feminine_surname,
        sergei,
        masculine_surname,
        eleni,
        pappa,
        wang,
        fang,
        zelda,
        _,
    ) = extract_surrogates(results["scripts"])
    assert (
        matches_script_and_gender(maria, names.LATIN, "f")
        and matches_script_and_gender(zelda, names.LATIN, "f")
        and matches_script_and_gender(john, names.LATIN, "m")
    )
    assert (
        matches_script_and_gender(anna, names.CYRILLIC, "f")
        and matches_script_and_gender(sergei, names.CYRILLIC, "m")
        and feminine_surname == masculine_surname + "а"
    )
    assert matches_script_and_gender(eleni, names.GREEK, "f") and regex.fullmatch(
        r"\p{Greek}+", pappa
    )
    assert wang in names.HAN.surnames and fang in names.HAN.given_names["f"]


def test_surrogates_depend_on_secret_but_not_on_join_strategy(
    spark, results, monkeypatch
):
    assert (
        run_pii_replacement(spark, enumerate(TEXTS.values()), b"another")[0].text
        != results["values"].text
    )
    monkeypatch.setattr(reuse, "BROADCAST_MAX_BYTES", 0)
    assert run_pii_replacement(spark, list(enumerate(TEXTS.values()))[::-1]) == list(
        results.values()
    )


def test_surrogates_are_unique_and_disjoint_from_originals_in_small_value_space(spark):
    addresses = [
        f"{a}.{b}.{c}.{d}"
        for a in (1, 2)
        for b in range(1, 10)
        for c in range(1, 10)
        for d in range(1, 10)
    ]
    texts = [
        row.text
        for row in run_pii_replacement(
            spark, enumerate([*addresses, *[addresses[0]] * 700])
        )
    ]
    assert len(set(texts)) == len(addresses) and not set(texts) & set(addresses)
    assert set(texts[-700:]) == {texts[0]} and all(
        re.fullmatch(r"\d(\.\d){3}", text) for text in texts
    )


def test_falls_back_to_tag_when_same_format_attempts_are_exhausted():
    tag = SurrogateGenerator(SECRET).propose("ssn", "078051120", SAME_FORMAT_ATTEMPTS)
    assert re.fullmatch(
        "<ssn-[0-9a-f]{16}>",
        format_like_original("078-05-1120", "ssn", "078051120", tag),
    )


@pytest.mark.parametrize(
    "unit",
    ["1", "a", "a.", "1 ", "Dr. ", "a@", "Ab", "+1", "Maria ", "A", "Ab Cd ab.ef@"],
)
def test_long_runs_of_near_matches_take_linear_time(unit):
    text = f"@ {unit * 50_000}"
    assert (
        len(
            mentions.without_overlaps(
                mentions.find_structured_pii(text) + mentions.find_names(text)
            )
        )
        <= 50_000
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "ab@c.org"),
        (3, "ab@c.org"),
        (3, "other"),
        (None, "to ab@c.org"),
        (4, f"{long_text} ab@c.org"),
    ]
    replaced_rows = replace_personal_data(
        add_conflicting_columns(
            create_documents_df(spark, rows), "replacements", "entity"
        ),
        SECRET,
    ).collect()
    (surrogate,) = {
        surrogate for row in replaced_rows for surrogate in extract_surrogates(row)
    }
    expected = [
        (doc_id, text and text.replace("ab@c.org", surrogate)) for doc_id, text in rows
    ]
    assert sorted(
        ((row.doc_id, row.text) for row in replaced_rows), key=repr
    ) == sorted(expected, key=repr)
    assert all(map(clutter_is_intact, replaced_rows))


def test_empty_input_returns_no_rows(spark):
    assert run_pii_replacement(spark, []) == []
