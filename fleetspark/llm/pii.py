"""Detection and masking of personally identifiable information (PII).

Regular expressions find candidate spans, checksums validate them, and context words raise or lower
each span's score. Every pattern runs in time linear in the text length. A single prefilter pass
finds passages with long numbers, and the many numeric patterns search only those passages.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm import checksums
from fleetspark.llm.texts import map_texts

SPANS_TYPE = (
    "array<struct<kind string, start long, end long, score double, is_base boolean>>"
)
CONTEXT_CHARACTERS = 40
SUPPORT, DOUBT = 0.35, 0.3
# Context words suggesting that a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn model order part ref reference release serial sku tracking version".split()
)
WORD_PATTERN = regex.compile(r"\p{L}+")
DIGITS = "0123456789"
# Prefilter patterns that match every valid number from its first digit, and an IPv6 address from
# its first colon.
LONG_NUMBER_PATTERN = r"[0-9][0-9A-Z ()./-]{5,}+"
HEX_GROUPS_PATTERN = r":[0-9A-Fa-f]{0,4}:[0-9A-Fa-f:]*+"
# Padding around a passage for prefixes, such as country codes, and for pattern boundary checks.
PASSAGE_MARGIN = 8
# Searching through a gap of this many characters costs about as much as starting a new search.
PASSAGE_GAP = 100


class Span(NamedTuple):
    """A PII match. ``start`` and ``end`` (exclusive) are zero-based code point offsets."""

    kind: str
    start: int
    end: int
    score: float
    is_base: bool


@dataclass(frozen=True)
class Recognizer:
    """Detects one kind of PII. A valid match scores ``prior``, adjusted by ``context`` words.

    A text is searched only if it contains one of the characters in ``needs``, and only around
    matches of the ``outline`` prefilter if one is given. That cheaper pattern must cover every
    valid match, except for a prefix shorter than ``PASSAGE_MARGIN``. Matches of a base kind are
    always reported; others must meet the minimum score.
    """

    kind: str
    pattern: str
    confirm: Callable[[str], bool]
    prior: float
    context: str
    needs: str = DIGITS
    is_base: bool = False
    outline: str | None = None

    @cached_property
    def _compiled(
        self,
    ) -> "regex.Pattern":  # Quoted because regex.Pattern cannot be pickled.
        return regex.compile(self.pattern)

    def spans(
        self, text: str, pos: int = 0, endpos: int | None = None
    ) -> Iterator[Span]:
        """Yield the leftmost non-overlapping matches, skipping those that fail validation.

        Only the text from ``pos`` to ``endpos`` is searched, but context words may lie outside.
        """
        for match in self._compiled.finditer(text, pos, endpos):
            if self.confirm(match[0]):
                start, end = match.span()
                before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
                after = text[end : end + CONTEXT_CHARACTERS]
                context_words = set(WORD_PATTERN.findall(f"{before} {after}".lower()))
                score = self.prior + SUPPORT * bool(
                    context_words.intersection(self.context.split())
                )
                score -= DOUBT * bool(context_words & NEGATIVE_CONTEXT_WORDS)
                yield Span(
                    self.kind, start, end, min(max(score, 0.0), 1.0), self.is_base
                )


PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)
RECOGNIZERS = (
    Recognizer(
        "email",
        # If matching fails at the start of a word, it also fails at every later position in it.
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        0.8,
        "contact correo courriel email mail write",
        needs="@",
        is_base=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        checksums.is_ipv4,
        0.6,
        "address client host ip server",
        is_base=True,
        outline=LONG_NUMBER_PATTERN,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]++)++",
        checksums.is_card,
        0.65,
        "amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
        is_base=True,
        outline=LONG_NUMBER_PATTERN,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        checksums.is_phone,
        0.65,
        PHONE_CONTEXT_WORDS,
        needs="+",
        is_base=True,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        checksums.is_iban,
        0.85,
        "account bank compte cuenta iban konto transfer",
        outline=LONG_NUMBER_PATTERN,
    ),
    Recognizer(
        "fr_nir",
        r"\b[12] ?[0-9]{2} ?(?:0[1-9]|1[0-2]) ?[0-9]{2}(?: ?[0-9]{3}){2} ?[0-9]{2}\b",
        checksums.is_french_nir,
        0.6,
        "insee nir sociale sécurité vitale",
        outline=LONG_NUMBER_PATTERN,
    ),
    Recognizer(
        "es_dni",
        r"\b[0-9XYZ][0-9]{7}-?[A-Z]\b",
        checksums.is_spanish_dni,
        0.6,
        "dni documento identidad nie nif",
        outline=LONG_NUMBER_PATTERN,
    ),
    Recognizer(
        "us_ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        checksums.is_us_ssn,
        0.55,
        "security social ssn taxpayer",
        outline=LONG_NUMBER_PATTERN,
    ),
    Recognizer(
        "ca_sin",
        r"\b[0-9]{3}([ -]?)[0-9]{3}\1[0-9]{3}\b",
        checksums.passes_luhn,
        0.3,
        "assurance insurance sin",
        outline=LONG_NUMBER_PATTERN,
    ),
    Recognizer(
        "uk_nhs",
        r"\b[0-9]{3}([ -]?)[0-9]{3}\1[0-9]{4}\b",
        checksums.is_nhs_number,
        0.3,
        "health nhs patient",
        outline=LONG_NUMBER_PATTERN,
    ),
    Recognizer(
        "bank_routing",
        r"\b[0-9]{9}\b",
        checksums.is_routing_number,
        0.3,
        "aba routing",
        outline=LONG_NUMBER_PATTERN,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}\b",
        checksums.is_phone,
        0.3,
        PHONE_CONTEXT_WORDS,
        outline=LONG_NUMBER_PATTERN,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        checksums.is_ipv6,
        0.6,
        "address client host ip ipv server",
        needs=":",
        outline=HEX_GROUPS_PATTERN,
    ),
    Recognizer(
        "passport",
        r"\b[A-Z]{0,2}[0-9]{6,9}\b",
        bool,
        0.2,
        "pasaporte passeport passport reisepass",
        outline=LONG_NUMBER_PATTERN,
    ),
    Recognizer(
        "birth_date",
        r"\b(?:[0-3]?[0-9][./][0-3]?[0-9][./](?:19|20)[0-9]{2}"
        r"|(?:19|20)[0-9]{2}(?:-[0-9]{2}){2})\b",
        bool,
        0.2,
        "birth birthday born dob geboren geburtsdatum nacimiento naissance",
        outline=LONG_NUMBER_PATTERN,
    ),
)


def find_personal_data(
    docs: DataFrame,
    *,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    text_col: str = "text",
) -> DataFrame:
    """Add ``spans``, the PII in the full text (see ``Span``), ordered by start, then recognizer.

    Rows are processed independently, so duplicate rows get identical spans and nulls in other
    columns have no effect. Null and empty texts have no spans. An existing ``spans`` column is
    replaced, and empty input produces empty output.
    """
    detect = partial(find_spans, min_score=min_score, recognizers=recognizers)
    return docs.withColumn("spans", map_texts(text_col, detect, SPANS_TYPE))


def mask_personal_data(
    docs: DataFrame,
    *,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    text_col: str = "text",
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``<EMAIL>``, leaving other text unchanged.

    Overlapping spans are merged into one placeholder with the first span's kind. Nulls stay null.
    """

    def mask(text: str) -> str | None:
        parts, cursor = [], 0
        for span in find_spans(text, min_score, recognizers):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]]) if parts else None

    return docs.withColumn(
        text_col, F.coalesce(map_texts(text_col, mask, "string"), text_col)
    )


def find_spans(
    text: str, min_score: float = 0.5, recognizers: Sequence[Recognizer] = RECOGNIZERS
) -> list[Span]:
    """Return all base spans, plus others that meet ``min_score`` and are not yet fully covered."""
    passages = {
        key: _find_candidate_passages(text, *key)
        for key in {(r.needs, r.outline) for r in recognizers}
    }
    if not any(passages.values()):
        return []
    candidates = (
        span
        for recognizer in recognizers
        for passage in passages[recognizer.needs, recognizer.outline]
        for span in recognizer.spans(text, *passage)
    )
    accepted, covered = [], bytearray(len(text))
    for span in candidates:
        if span.is_base or (
            span.score >= min_score and 0 in covered[span.start : span.end]
        ):
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
            accepted.append(span)
    return sorted(accepted, key=lambda span: span.start)


def _find_candidate_passages(
    text: str, trigger_chars: str, prefilter: str | None
) -> list[tuple[int, int]]:
    """Return the non-overlapping (start, end) ranges of the text that may contain a match."""
    if not any(map(text.__contains__, trigger_chars)):
        return []
    if prefilter is None:
        return [(0, len(text))]
    passages = []
    for match in regex.finditer(prefilter, text):
        start = max(match.start() - PASSAGE_MARGIN, 0)
        if passages and start - passages[-1][1] < PASSAGE_GAP:
            start, _ = passages.pop()
        passages.append((start, match.end() + PASSAGE_MARGIN))
    return passages
