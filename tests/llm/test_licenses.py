"""Test that license statements get the most specific label and the keyword prefilter drops none."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetspark.llm.licenses import LicenseScanner, read_rules, scan_licenses
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.llm.plain import base_phrases

RULES = read_rules()
FRAGMENTS = [
    *" \n-é_ ",
    "cc",
    "CC ",
    "by ",
    "General Public ",
    "license",
    "licence",
    "all rights reserved",
]


def scan_labels(text, rules=RULES):
    return [
        match.label
        for match in LicenseScanner(rules).scan(text)[1]
        if match.kind != "base"
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Licensed under CC BY-NC-SA 4.0.", ["cc-by-nc-sa"]),
        ("https://creativecommons.org/licenses/by-nd/3.0/", ["cc-by-nd"]),
        ("Creative Commons Attribution-NonCommercial 4.0", ["cc-by-nc"]),
        ("the GNU General Public License, version 3", ["gpl-3.0"]),
        ("the GNU Lesser General Public License, version 2.1", ["lgpl-2.1"]),
        ("GNU Affero General Public Licence v3", ["agpl-3.0"]),
        (
            "// SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0",
            ["gpl-2.0", "classpath-exception"],
        ),
        ("Licensed under the Apache License,\n * Version 2.0", ["apache-2.0"]),
        (
            "Released under the MIT License or the 3-clause BSD license",
            ["mit", "bsd-3-clause"],
        ),
        ("BSD-3-Clause-Clear", ["bsd-3-clause-clear"]),
        ("Copyright (c) 2021. Tous droits réservés.", ["copyright", "reserved"]),
        ("This is not licensed under the GPL v3, but is GPL-compatible.", []),
        ("She studied at MIT, saw an Apache helicopter und kam mit.", []),
    ],
)
def test_labels_license_statements(text, expected):
    assert scan_labels(text) == expected


def test_overlaps_resolve_by_containment_then_priority_then_rule_order():
    rules = read_rules(
        "late family B c\nfirst name A b\nsecond name A b\nlong family x A b y"
    )
    labels = [scan_labels(text, rules) for text in ("a b c", "x a b y", "b c")]
    assert labels == [["first"], ["long"], ["late"]]


def test_rejects_rule_without_keyword():
    with pytest.raises(ValueError, match="keyword"):
        read_rules("label name no capitals")


def test_every_rule_match_contains_a_rule_keyword():
    assert len(RULES) > 300
    matches_strategy = st.tuples(
        *(st.from_regex(re.compile(r.pattern), fullmatch=True) for r in RULES)
    )

    @settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
    @given(matches_strategy)
    def assert_matches_contain_keywords(matches):
        for rule, match in zip(RULES, matches):
            assert rule.keywords & set(match.split(b" ")), (rule, match)

    assert_matches_contain_keywords()


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_base_phrases_are_never_suppressed(text):
    n_words, matches = LicenseScanner(RULES).scan(text)
    base_matches = [
        (match.start, match.label) for match in matches if match.kind == "base"
    ]
    assert (n_words, base_matches) == base_phrases(text)


def test_scan_licenses_handles_edge_cases_and_empty_input(spark):
    text_with_trailing_license = f"{generate_text(1, 100_000)} CC BY-SA"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, text_with_trailing_license),
        (20, text_with_trailing_license),
        (None, "no id"),
    ]
    result_df = scan_licenses(make_documents(spark, rows)).select(
        "doc_id", "n_words", "labels", "score"
    )
    assert_same_rows(
        result_df,
        [
            (
                doc_id,
                base_phrases(text)[0],
                *((["cc-by", "cc-by-sa"], 0.9) if doc_id == 20 else ([], 0.0)),
            )
            for doc_id, text in rows
        ],
    )
    assert scan_licenses(make_documents(spark, [])).collect() == []
