"""Detection of licence and rights statements using prioritized signature rules.

The rules and their format are defined in ``license_rules.txt``. They are matched against the text's
words joined by single spaces, so matching ignores case, punctuation, line breaks and comment
markers.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from importlib.resources import files
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.texts import map_texts

SCAN_TYPE = (
    "struct<n_words long, "
    "detections array<struct<label string, kind string, start long, end long, confidence double>>>"
)
# Match confidence for each rule kind, in descending order of priority.
CONFIDENCE = {
    "denial": 0.0,
    "text": 0.99,
    "tag": 0.95,
    "name": 0.9,
    "family": 0.7,
    "base": 0.5,
}
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
WORD_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
KEYWORD_PATTERN = re.compile(r"\b[0-9]*[A-Z][A-Z0-9]*\b")


class Rule(NamedTuple):
    """A signature rule. Every match of ``pattern`` contains one of ``keywords`` as a whole word."""

    label: str
    kind: str
    keywords: frozenset[bytes]
    pattern: bytes


class Detection(NamedTuple):
    """A rule match. ``start`` and ``end`` are zero-based word offsets; ``end`` is exclusive."""

    label: str
    kind: str
    start: int
    end: int
    confidence: float


def read_rules(rules_text: str | None = None) -> list[Rule]:
    """Parse ``rules_text`` (default: the built-in rules) and return the rules in priority order."""
    if rules_text is None:
        rules_text = (files(__package__) / "license_rules.txt").read_text("utf-8")
    rules = []
    for line in rules_text.splitlines():
        if line.strip() and not line.startswith("#"):
            label, kind, pattern = line.split(maxsplit=2)
            keywords = frozenset(
                word.lower().encode() for word in KEYWORD_PATTERN.findall(pattern)
            )
            if kind not in CONFIDENCE or not keywords:
                raise ValueError(
                    f"a rule needs a known kind and a keyword in capitals: {line}"
                )
            rules.append(Rule(label, kind, keywords, pattern.lower().encode()))
    return sorted(rules, key=lambda rule: list(CONFIDENCE).index(rule.kind))


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] | None = None, *, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``detections`` (see ``Detection``), their sorted ``labels`` and a ``score``.

    The score is the highest detection confidence, or 0 if there are none. Each row's full text is
    scanned independently, so duplicate rows get identical results and nulls in other columns have
    no effect. Null and empty texts have no words and no detections. Existing columns with these
    four names are replaced, and empty input produces empty output.
    """
    scan_result = map_texts(
        text_col,
        LicenseScanner(read_rules() if rules is None else rules).scan,
        SCAN_TYPE,
    )
    scanned = docs.withColumns(
        {"n_words": scan_result["n_words"], "detections": scan_result["detections"]}
    )
    return scanned.withColumns(
        {
            "labels": F.array_sort(F.array_distinct("detections.label")),
            "score": F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)),
        }
    )


class LicenseScanner:
    """Applies rules to texts. A rule runs only on texts that contain one of its keywords."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        self.gates: dict[bytes, list[int]] = defaultdict(list)
        for index, rule in enumerate(rules):
            for keyword in rule.keywords:
                self.gates[keyword].append(index)

    def scan(self, text: str) -> tuple[int, list[Detection]]:
        """Return the word count and the detections left after overlap resolution, in text order."""
        words = text.encode().translate(WORD_NORMALIZATION_TABLE).split()
        rule_indices = sorted(
            {index for word in self.gates.keys() & words for index in self.gates[word]}
        )
        if not rule_indices:
            return len(words), []
        matches = list(_matches([self.rules[index] for index in rule_indices], words))
        return len(words), sorted(
            _resolve_overlaps(matches, len(words)), key=lambda match: match[2:4]
        )


def _matches(rules: Sequence[Rule], words: list[bytes]) -> Iterator[Detection]:
    joined_text = b" %b " % b" ".join(words)
    normalized_text = joined_text.replace(b"licenc", b"licens")
    space_offsets = np.flatnonzero(np.frombuffer(joined_text, np.uint8) == ord(" "))
    for label, kind, _, pattern in rules:
        search_text = joined_text if kind == "base" else normalized_text
        for match in re.finditer(b" (?:%b)(?= )" % pattern, search_text):
            yield Detection(
                label,
                kind,
                *space_offsets.searchsorted(match.span()).tolist(),
                CONFIDENCE[kind],
            )


def _resolve_overlaps(matches: list[Detection], n_words: int) -> Iterator[Detection]:
    """Resolve overlapping matches, which must be in rule priority order.

    A match contained in a longer one is part of that statement and is suppressed. For other
    overlaps, the earlier rule takes precedence. Denials suppress other matches but are never
    reported, and base phrases are always reported.
    """
    yield from (match for match in matches if match.kind == "base")
    candidates = [match for match in matches if match.kind != "base"]
    outermost, max_end = set(), 0
    for match in sorted(candidates, key=lambda match: (match.start, -match.end)):
        if match.end > max_end:
            outermost.add(match)
            max_end = match.end
    covered = np.zeros(n_words, bool)
    for match in candidates:
        if match in outermost and not covered[match.start : match.end].any():
            covered[match.start : match.end] = True
            if match.kind != "denial":
                yield match
