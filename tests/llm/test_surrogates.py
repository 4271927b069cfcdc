"""Tests for PII pseudonymisation. All names, addresses and numbers are synthetic."""

import ipaddress
import re

import pytest

from riskloom.llm import queries
from riskloom.llm.names import SCRIPTS
from riskloom.llm.surrogates import assign_surrogates, replace_personal_data
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, make_df, prose
from tests.support import collect_by_key, get_physical_plan

LATIN, CYRILLIC, GREEK = SCRIPTS
TEXTS = {
    "people": "Mary Stone met Dr. Brook and John Stone. Later Mary wrote to Brook. Stone agreed.",
    "elsewhere": "Mrs Stone",
    "scripts": "Ольга Иванова, Иван Петров, Ελένη Παπαδάκη",
    "emails": "😀 Ann.Lee7@mail.example.com or ann.lee7@MAIL.example.com or иван@пример.рф.",
    "phones": "+1 (202) 555-0143, 202-555-0143, +49 30 1234567",
    "cards": "4111 1111 1111 1111, 4111111111111111, order 4111111111111112",
    "numbers": "192.0.2.17, 078-05-1120",
    "harmless": "version 1.2.3.4.5, 300.1.1.1, 2020-01-02, 1+2 3, @home, Mary had a lamb, Big Ben",
    "long": f"{prose(100_000)} {'x' * 100_000} " + "192.0.2.17, " * 5000,
}


def shape(text):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


def passes_luhn(number):
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(number))
    )
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0


@pytest.fixture(scope="module")
def rewritten(spark):
    result_df = replace_personal_data(
        make_documents(spark, [*TEXTS.values(), *EDGE_CASE_TEXTS]), "a secret"
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    return collect_by_key(result_df, "doc_id")


@pytest.fixture(scope="module")
def new(rewritten):
    return {name: rewritten[doc_id]["text"] for doc_id, name in enumerate(TEXTS)}


def test_name_surrogates_are_consistent_within_and_across_documents(new):
    match = re.fullmatch(
        r"(\S+) (\S+) met Dr\. (\S+) and (\S+) \2\. Later \1 wrote to \3\. \2 agreed\.",
        new["people"],
    )
    assert len({*match.groups(), "Mary", "Stone", "Brook", "John"}) == 8
    assert (
        match[1] in LATIN.stand_ins[0].split()
        and match[4] in LATIN.stand_ins[1].split()
    )
    assert new["elsewhere"] == f"Mrs {match[2]}"


def test_name_surrogates_preserve_script_and_gender(new):
    first, second, third = (name.split() for name in new["scripts"].split(", "))
    assert first[0] in CYRILLIC.stand_ins[0].split() and re.fullmatch(
        "[А-Я][а-я]+ова", first[1]
    )
    assert second[0] in CYRILLIC.stand_ins[1].split() and re.fullmatch(
        "[А-Я][а-я]+ов", second[1]
    )
    assert third[0] in GREEK.stand_ins[0].split() and re.fullmatch(
        "[Α-Ω][α-ω]+ου", third[1]
    )


@pytest.mark.parametrize("name", ["emails", "phones", "cards", "numbers"])
def test_replaces_original_values_and_preserves_format(rewritten, new, name):
    assert shape(new[name]) == shape(TEXTS[name])
    replaced_spans = rewritten[list(TEXTS).index(name)]["replaced"]
    assert len(replaced_spans) == (3 if name in ("emails", "phones") else 2)
    assert not any(
        TEXTS[name][span.start : span.end] in new[name] for span in replaced_spans
    )


def test_entity_variants_map_to_same_valid_surrogate(new):
    first, second, cyrillic = new["emails"][2:].split(" or ")
    assert first.lower() == second.lower() and re.fullmatch(
        r"[а-я]+@[а-я]+\.рф\.", cyrillic
    )
    us_international, us_national, german = (
        re.sub(r"\D", "", phone) for phone in new["phones"].split(", ")
    )
    assert us_international == "1" + us_national and german.startswith("49")
    spaced_card, plain_card, order = new["cards"].split(", ")
    assert (
        spaced_card.replace(" ", "") == plain_card
        and plain_card[0] == "4"
        and passes_luhn(plain_card)
    )
    assert order == "order 4111111111111112"
    address = ipaddress.IPv4Address(new["numbers"].split(", ")[0])
    assert new["long"] == TEXTS["long"].replace("192.0.2.17", str(address))


def test_texts_without_pii_are_unchanged(rewritten, new):
    assert new["harmless"] == TEXTS["harmless"]
    rows = [rewritten[doc_id] for doc_id in range(len(TEXTS), len(rewritten))]
    assert [(row["text"], row["replaced"]) for row in rows] == [
        (t, []) for t in EDGE_CASE_TEXTS
    ]


def test_surrogates_are_deterministic_per_secret(spark, new):
    docs_df = make_documents(spark, [(None, TEXTS["phones"])] * 2)
    same_key_rows, other_key_rows = (
        replace_personal_data(docs_df, key).collect() for key in ("a secret", "another")
    )
    assert (
        [row.text for row in same_key_rows]
        == [new["phones"]] * 2
        != [row.text for row in other_key_rows]
    )


def test_surrogates_are_unique_and_disjoint_from_originals_in_dense_value_spaces(spark):
    entities = [
        ("ipv4", f"1.{a}.{b}.{c}")
        for a in range(10)
        for b in range(10)
        for c in range(10)
    ]
    entities += [("email", f"{a}@{b}.org") for a in "aeiou" for b in "aeiou"]
    entities += [("given_name", name) for name in LATIN.given_names[0].split()]
    rows = assign_surrogates(
        make_df(spark, entities, "kind string, entity string"), "key"
    ).collect()
    surrogates = {(row.kind, row.surrogate) for row in rows}
    assert sorted((row.kind, row.entity) for row in rows) == sorted(entities)
    assert len(surrogates) == len(entities) and surrogates.isdisjoint(entities)


def test_pseudonymisation_query_replaces_all_pii_and_preserves_other_text(
    spark, data_dir, sample_texts
):
    pii_pattern = (
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|\b\d{16}\b"
    )
    rows = queries.pseudonymised_documents(spark, data_dir).collect()
    assert len(rows) == len(sample_texts) and any(row.n_replaced for row in rows)
    for doc_id, text, n_replaced in rows:
        original = sample_texts[doc_id]
        pii_values = [
            v
            for v in re.findall(pii_pattern, original)
            if not v.isdigit() or passes_luhn(v)
        ]
        assert n_replaced == len(pii_values) and not any(
            value in text for value in pii_values
        )
        assert re.sub(pii_pattern, "", text) == re.sub(pii_pattern, "", original)
