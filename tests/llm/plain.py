"""Naive Python reference implementations of the operators."""

import math
import re
from collections.abc import Iterable, Mapping
from itertools import combinations

import xxhash

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return {node: min(group) for node, group in groups.items()}


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    starts = range(max(len(words) - shingle_words, 0) + 1) if words else ()
    shingles = [" ".join(words[start : start + shingle_words]) for start in starts]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        2**bit
        for bit in range(64)
        if sum(h >> bit & 1 for h in hashes) > len(hashes) / 2
    )


def close_pairs(
    fingerprints: Mapping[int, int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (id_a, id_b)
        for (id_a, hash_a), (id_b, hash_b) in combinations(
            sorted(fingerprints.items()), 2
        )
        if ((hash_a ^ hash_b) % 2**64).bit_count() <= max_distance
    ]


def is_finite(vector: list | None) -> bool:
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid_match(kind: str, matched_text: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", matched_text)][::-1]
        doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in matched_text.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def base_phrases(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    """Return the word count, and the starting word index and label of each base phrase match."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases = [(phrase.split(), label) for phrase, label in BASE_PHRASES.items()]
    return len(words), [
        (start, label)
        for start in range(len(words))
        for phrase, label in phrases
        if words[start : start + len(phrase)] == phrase
    ]
