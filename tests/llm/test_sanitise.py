"""Test PII detection against reference regexes and disclosure risk against hand-computed counts.

All personal data is synthetic.
"""

import random
import re
from collections import Counter
from hashlib import sha256
from math import log

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skillgrade.llm import sanitise as sanitising
from skillgrade.llm.identifiers import find_identifiers
from skillgrade.llm.sanitise import _has_identifier, personal_data_spans, sanitise
from skillgrade.operators import joins
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_random_text,
    build_rows_with_edge_cases,
    words,
)
from tests.support import list_scratch_tables

FRAGMENTS = [
    *"@.-_+ ()aé0195",
    "a@b.c",
    "10.0.0.",
    "256",
    "4111 1111 1111 1111",
    "+1 (555) 010",
    "0000",
]


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def is_luhn_valid(digits: list[int]) -> bool:
    return (
        sum(
            d if position % 2 == 0 else 2 * d - 9 * (d > 4)
            for position, d in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda candidate: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda candidate: 16 <= len(extract_digits(candidate)) <= 19
        and is_luhn_valid(extract_digits(candidate)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda candidate: 8 <= len(extract_digits(candidate)) <= 15,
    ),
}


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(max_examples=2000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=3, max_size=30).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert [
        identifier[:3] for identifier in find_identifiers(text)
    ] == reference_pii_spans(text)
    assert _has_identifier(pa.array([text]))[0].as_py() == bool(
        reference_pii_spans(text)
    )


def test_scans_long_character_runs_in_one_pass():
    text = f"{'a' * 500_000} {'7' * 500_000} {'@' * 100_000} {'0' * 5000}1.2.3.4"
    assert [identifier[0] for identifier in find_identifiers(text)] == ["ip"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    texts_without_pii = {
        doc_id: f"The depot in the north {generate_random_text(rng, 8)}"
        for doc_id in range(10, 210)
    }
    return (
        texts_without_pii
        | dict(enumerate(EDGE_CASE_TEXTS, 300))
        | {
            1: "The deputy’s desk, Zyxworth: ana@example.org",
            2: "Write to the DEPUTY of zyxworth at Ana@example.org",
            3: "The quvelle sent 4111 1111 1111 1111 from 10.0.0.7",
            4: "The quvelle sent 4111 1111 1111 1111 from 10.0.0.7",
            5: "😀 10.1.2.3@example.org",
            6: f"{generate_random_text(rng, 200_000)} +1 (555) 010-9999",
        }
    )


@pytest.fixture(scope="module")
def sanitised(spark, texts):
    return (
        sanitise(
            create_documents_df(spark, build_rows_with_edge_cases(texts)), discount=0
        )
        .toArrow()
        .to_pylist()
    )


def get_document_text(rows: list[dict], doc_id: int) -> str:
    return next(row["text"] for row in rows if row["doc_id"] == doc_id)


def test_quasi_identifiers_are_generalised_or_removed(sanitised):
    # The masked terms only occur with the email address. Other words share the prefixes "dep" and "des", but not "zyx".
    assert (
        get_document_text(sanitised, 1) == "The dep*’[REMOVED] des*, [REMOVED]: [EMAIL]"
    )
    assert (
        get_document_text(sanitised, 2)
        == "[REMOVED] to the DEP* of [REMOVED] at [EMAIL]"
    )


def test_masks_quasi_identifiers_when_identifier_occurs_in_one_distinct_text(
    spark, sanitised
):
    assert (
        get_document_text(sanitised, 3)
        == get_document_text(sanitised, 4)
        == "The [REMOVED] sen* [CARD] fro* [IP]"
    )
    # The name and email address are synthetic.
    rows = [
        (0, "write to Quvelle at q@example.org"),
        *((n, "write to us at home") for n in range(1, 32)),
    ]
    assert (
        collect_by_doc_id(sanitise(create_documents_df(spark, rows)))[0]["text"]
        == "write to [REMOVED] at [EMAIL]"
    )


def test_overlapping_spans_are_merged_when_masking(sanitised):
    (row,) = (row for row in sanitised if row["doc_id"] == 5)
    assert [tuple(span.values()) for span in row["spans"]] == [
        ("email", 2, 22),
        ("ip", 2, 10),
    ]
    assert row["text"] == "😀 [EMAIL]"


def test_rows_without_pii_are_unchanged(sanitised, texts):
    assert len(sanitised) == len(texts) + 1 and get_document_text(
        sanitised, 6
    ).endswith(" [PHONE]")
    rows_without_pii = [row for row in sanitised if row["doc_id"] >= 10]
    assert all(
        row["text"] == (texts[row["doc_id"]] or "") and not row["spans"]
        for row in rows_without_pii
    )


def test_threshold_is_fraction_of_information_content(spark):
    # The email address occurs in 2 of 32 documents and in half of those containing the term,
    # so the term discloses 3 of the address's 4 bits of information.
    rows = [
        (0, "okapi a@b.co"),
        (1, "a@b.co okapi"),
        (2, "okapi"),
        (3, "okapi"),
        *((n, "x") for n in range(4, 32)),
    ]
    assert (
        collect_by_doc_id(sanitise(create_documents_df(spark, rows), 0.74, discount=0))[
            0
        ]["text"]
        == "[REMOVED] [EMAIL]"
    )
    assert (
        collect_by_doc_id(sanitise(create_documents_df(spark, rows), 0.76, discount=0))[
            0
        ]["text"]
        == "okapi [EMAIL]"
    )


def test_sample_corpus_spans_match_reference(spark, medium_dir):
    rows_by_id = collect_by_doc_id(personal_data_spans(spark, medium_dir))
    for doc in spark.read.parquet(f"{medium_dir}/documents.parquet").collect():
        spans, row = reference_pii_spans(doc.text), rows_by_id[doc.doc_id]
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row["base_sha256"] == sha256(
            serialised_spans.encode()
        ).hexdigest() and row["spans"].startswith(serialised_spans)
        assert [row[f"n_{kind}"] for kind in REFERENCE_PII_RULES] == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        ]


def test_masks_name_regardless_of_distance_from_email(spark):
    # The name and email address are synthetic. Some texts contain the name only as part of the address.
    filler = "and so on " * 20
    rows = [(n, f"Zyxworth {filler * n}zyxworth@example.org") for n in range(6)]
    rows += [(n, f"{filler * n}zyxworth@example.org") for n in range(6, 20)]
    rows_by_id = collect_by_doc_id(
        sanitise(
            create_documents_df(spark, [*rows, *((n, filler) for n in range(20, 200))])
        )
    )
    assert [rows_by_id[n]["text"] for n in range(6)] == [
        f"[REMOVED] {filler * n}[EMAIL]" for n in range(6)
    ]


def test_masking_lowercase_word_requires_repeated_cooccurrence(spark):
    rows = [
        (0, "okapi Quvelle b52 q@example.org"),
        *((n, f"tapir {'so ' * n}z@example.org") for n in range(1, 5)),
    ]
    rows_by_id = collect_by_doc_id(
        sanitise(
            create_documents_df(spark, [*rows, *((n, "so") for n in range(5, 500))])
        )
    )
    assert [rows_by_id[n]["text"] for n in (0, 1)] == [
        "okapi [REMOVED] [REMOVED] [EMAIL]",
        "[REMOVED] so [EMAIL]",
    ]


def test_common_footer_materialises_no_pairs_and_only_masked_table_remains(
    spark, monkeypatch
):
    rng = random.Random(4)
    row_counts = {}
    original_store = sanitising.store
    vocabulary = sorted(set(words(rng, 300)))
    rows = [
        (n, " ".join(rng.sample(vocabulary, 100)) + " desk@example.org" * (n % 3 == 0))
        for n in range(900)
    ]

    def store_spy(df, purpose):
        stored_df = original_store(df, purpose)
        row_counts[purpose] = stored_df.count()
        return stored_df

    monkeypatch.setattr(sanitising, "store", store_spy)
    existing_tables = list_scratch_tables(spark)
    assert (
        sanitise(create_documents_df(spark, rows))
        .where("endswith(text, '[EMAIL]')")
        .count()
        == 300
    )
    assert max(row_counts.values()) < 1000
    assert [
        name.partition("-")[0] for name in list_scratch_tables(spark) - existing_tables
    ] == ["masked"]


@pytest.mark.parametrize(
    ("discount", "broadcast_rows"), [(0, joins.BROADCAST_ROWS), (0.9, 0)]
)
def test_masked_terms_match_brute_force(
    spark, medium_dir, monkeypatch, discount, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    texts = {doc.doc_id: doc.text for doc in docs_df.collect()}
    doc_terms = {
        doc_id: {m.span(): m[0].lower() for m in re.finditer(r"[^\W_]+", text)}
        for doc_id, text in texts.items()
    }
    doc_entities = {
        doc_id: {identifier[3] for identifier in find_identifiers(text)}
        for doc_id, text in texts.items()
    }
    term_doc_freq = Counter(
        term
        for terms_by_span in doc_terms.values()
        for term in set(terms_by_span.values())
    )
    entity_doc_freq = Counter(
        entity for entities in doc_entities.values() for entity in entities
    )
    cooccurrence_counts = Counter(
        (entity, term)
        for doc_id in texts
        for entity in doc_entities[doc_id]
        for term in set(doc_terms[doc_id].values())
    )
    undiscounted_pairs = {
        (entity, term)
        for doc_id, text in texts.items()
        for entity in doc_entities[doc_id]
        for (start, end), term in doc_terms[doc_id].items()
        if text[start:end] != term or not term.isalpha()
    }

    def is_quasi_identifier(term: str, entity: str) -> bool:
        discounted_count = cooccurrence_counts[entity, term] - discount * (
            (entity, term) not in undiscounted_pairs
        )
        return (
            1
            + log(discounted_count / term_doc_freq[term])
            / log(len(texts) / entity_doc_freq[entity])
            >= 0.9
        )

    expected = {
        (doc_id, start, end)
        for doc_id, text in texts.items()
        for (start, end), term in doc_terms[doc_id].items()
        if any(is_quasi_identifier(term, entity) for entity in doc_entities[doc_id])
        and not any(
            pii_start < end and start < pii_end
            for _, pii_start, pii_end in reference_pii_spans(text)
        )
    }
    spans = (
        sanitise(docs_df, discount=discount)
        .selectExpr("doc_id", "inline(spans)")
        .collect()
    )
    assert (
        {
            (span.doc_id, span.start, span.end)
            for span in spans
            if span.kind not in REFERENCE_PII_RULES
        }
        == expected
        != set()
    )


def test_empty_table(spark):
    assert sanitise(create_documents_df(spark, [])).collect() == []
