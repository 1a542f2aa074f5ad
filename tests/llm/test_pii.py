"""Test PII detection, scoring and masking. All addresses and numbers are synthetic."""

import time
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetspark.llm.pii import (
    RECOGNIZERS,
    find_personal_data,
    find_spans,
    mask_personal_data,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.llm.plain import base_spans

FRAGMENTS = [
    *"ab@@..  --+()0159é🛴",
    "255",
    "256",
    "1.2.3",
    "x@y.z",
    "4111 1111",
    "11111111",
    "+1 (555) ",
]
# Boundary cases for PII types with a prefilter: the shortest forms and the longest prefixes.
IDENTIFIERS = [
    "1.2.3.4",
    "4111 1111 1111 1111",
    "GB82 WEST 1234 5698 7654 32",
    "1 85 05 78 006 084 91",
    "X1234567-L",
    "219-09-9999",
    "046 454 286",
    "943 476 5919",
    "123456780",
    "(202) 555-0143",
    "030/1234567",
    "a:b::c",
    "fe80::abcd:ef01",
    "123456",
    "AB123456",
    "1/2/1980",
]
SEPARATORS = [*" ,.-:+(\naZ7é🛴", "1999", " word" * 22, " word" * 30]
RECOGNIZERS_WITHOUT_PREFILTER = [
    replace(recognizer, outline=None) for recognizer in RECOGNIZERS
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert [span[:3] for span in find_spans(text) if span.is_base] == base_spans(text)


@pytest.mark.parametrize(
    ("kind", "template", "valid", "invalid"),
    [
        ("card", "x {} y", "4111-1111-1111-1111", "4111-1111-1111-1112"),
        ("ip", "x {} y", "192.0.2.000255", "192.0.2.256"),
        ("phone", "x {} y", "+1 (202) 555-0143", "+1 555-01"),
        (
            "iban",
            "x {} y",
            "GB82 WEST 1234 5698 7654 32",
            "GB83 WEST 1234 5698 7654 32",
        ),
        ("iban", "x {} y", "DE89370400440532013000", "DE89370400440532013001"),
        ("fr_nir", "x {} y", "1 85 05 78 006 084 91", "1 85 05 78 006 084 92"),
        ("es_dni", "x {} y", "12345678Z", "12345678A"),
        ("us_ssn", "x {} y", "219-09-9999", "666-09-9999"),
        ("ca_sin", "SIN: {}", "046 454 286", "046 454 287"),
        ("uk_nhs", "NHS number {}", "943 476 5919", "943 476 5918"),
        ("bank_routing", "routing {}", "123456780", "123456781"),
        ("local_phone", "call {}", "(202) 555-0143", "55 01"),
        ("ipv6", "x {} y", "2001:db8::8a2e:370", "12:30:45"),
        ("passport", "{} is my passport", "X1234567", "X123"),
        ("birth_date", "born {}", "31.12.1980", "31.12.3980"),
    ],
)
def test_recognizers_accept_valid_and_reject_invalid_values(
    kind, template, valid, invalid
):
    text = template.format(valid)
    matches = [(span.kind, text[span.start : span.end]) for span in find_spans(text)]
    assert matches == [(kind, valid)]
    assert find_spans(template.format(invalid)) == []


def test_context_adjusts_scores_without_dropping_base_spans():
    texts = ["version 10.0.0.1", "see 10.0.0.1", "server 10.0.0.1"]
    assert [find_spans(text)[0].score for text in texts] == pytest.approx(
        [0.3, 0.6, 0.95]
    )
    assert (
        find_spans("invoice 219-09-9999")
        == find_spans("on 31.12.1980, 123456780 birds")
        == []
    )


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(IDENTIFIERS + SEPARATORS), max_size=20).map("".join))
def test_prefiltered_scan_matches_full_text_scan(text):
    assert find_spans(text, 0) == find_spans(text, 0, RECOGNIZERS_WITHOUT_PREFILTER)


def test_patterns_search_only_near_long_numbers():
    candidates = []
    spy_recognizers = [
        replace(recognizer, confirm=candidates.append) for recognizer in RECOGNIZERS
    ]
    filler = generate_text(0, 200)
    find_spans(
        f"In 1999, {filler} 4111111111111111, {filler} page 42",
        recognizers=spy_recognizers,
    )
    assert candidates == ["4111111111111111"]


def test_edge_case_results_match_with_and_without_prefilter(spark):
    pii_text = f" passport, born, call {generate_text(0, 40)} ".join(IDENTIFIERS)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (1, pii_text),
        (1, pii_text),
        (None, pii_text),
        (None, None),
    ]
    docs_df = make_documents(spark, rows).select("doc_id", "text")
    for transform in (find_personal_data, mask_personal_data):
        assert (
            transform(docs_df).collect()
            == transform(docs_df, recognizers=RECOGNIZERS_WITHOUT_PREFILTER).collect()
        )


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a@", "+1", "+1 ", "a:", "AB12 "]
)
def test_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(f"@ +0 : {unit * 200_000}")
    assert time.process_time() - start_time < 20


def test_edge_case_rows_are_scanned_and_masked(spark):
    long_text = generate_text(1, 100_000)
    masked_by_text = {
        f"{long_text} 🛴 kim@example.org": f"{long_text} 🛴 <EMAIL>",
        "a@10.0.0.1 or +4111111111119, b@c.de": "<EMAIL> or <PHONE>, <EMAIL>",
    }
    rows = [*enumerate([*EDGE_CASE_TEXTS, *masked_by_text, "clean"])]
    rows += [rows[-2], (None, "no id")]
    docs_df = make_documents(spark, rows)
    spans_df = find_personal_data(docs_df).select(
        "doc_id", "spans.kind", "spans.start", "spans.end"
    )
    expected = [(doc_id, base_spans(text)) for doc_id, text in rows]
    assert_same_rows(
        spans_df,
        [
            (doc_id, *([span[n] for span in spans] for n in range(3)))
            for doc_id, spans in expected
        ],
    )

    masked_df = mask_personal_data(docs_df)
    assert masked_df.columns == docs_df.columns
    assert_same_rows(
        masked_df.select("doc_id", "text"),
        [(doc_id, masked_by_text.get(t, t)) for doc_id, t in rows],
    )


def test_empty_input(spark):
    empty_df = make_documents(spark, [])
    assert (
        find_personal_data(empty_df).collect()
        == mask_personal_data(empty_df).collect()
        == []
    )
