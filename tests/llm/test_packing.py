"""Test that sequence packing preserves tokens, respects capacity and minimises sequence count."""

import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetspark.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_sizes,
)
from fleetspark.llm.bpe import ID_TYPE
from fleetspark.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tests.compare import assert_same_rows, to_records
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text


def optimal_bin_count(sizes, capacity, loads=()):
    if not sizes:
        return len(loads)
    first, rest = sizes[0], sizes[1:]
    candidates = {
        tuple(sorted((*loads[:n], load + first, *loads[n + 1 :])))
        for n, load in enumerate((*loads, 0))
        if load + first <= capacity
    }
    return min(optimal_bin_count(rest, capacity, candidate) for candidate in candidates)


def assert_valid_packing(bins, sizes, capacity):
    assert Counter(size for bin_items in bins for size in bin_items) == Counter(sizes)
    assert all(0 < sum(bin_items) <= capacity for bin_items in bins)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(5, 16) | st.integers(1, 30), max_size=9))
def test_bin_completion_is_optimal(sizes):
    bins = pack_sizes(sizes, 30, 10**6)
    assert_valid_packing(bins, sizes, 30)
    assert bin_count_lower_bound(sizes, 30) <= len(bins) == optimal_bin_count(sizes, 30)


def test_bin_completion_beats_best_fit_and_falls_back_to_it():
    sizes = [44, 44, 32, 32, 24, 24]
    assert [len(pack_sizes(sizes, 100, max_steps)) for max_steps in (0, 1000)] == [3, 2]


def test_search_returns_best_packing_found_at_step_limit():
    rng = random.Random(0)
    sizes = [rng.randint(300, 1100) for _ in range(2000)] + [1] * 3000
    bin_counts = []
    for max_steps in (0, 3_000, 200_000):
        assert_valid_packing(bins := pack_sizes(sizes, 2048, max_steps), sizes, 2048)
        bin_counts.append(len(bins))
    assert (
        len(best_fit_decreasing(sizes, 2048))
        == bin_counts[0]
        >= bin_counts[1]
        >= bin_counts[2]
        != bin_counts[0]
    )


def test_packed_sequences_preserve_all_document_tokens(spark, bpe, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * n for n in (62, 63, 64, 127, 128)),
        generate_text(0, 5000),
    ]
    texts += [generate_text(seed, seed % 40) for seed in range(150)] + [
        "the same text"
    ] * 80
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    pieces_df = tokenize_and_split(make_documents(spark, rows), bpe, 64, end_id=7)
    packed_df = pack_pieces(pieces_df, len(rows), 64, pool_documents=100)

    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for piece, end in enumerate(range(len(ids), 0, -64)[::-1]):
            start = max(end - 64, 0)
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    np.array(ids[start:end], ID_TYPE).tobytes(),
                )
            )
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)

    sequences = defaultdict(bytes)
    for piece in sorted(to_records(packed_df), key=lambda piece: piece["offset"]):
        assert len(sequences[piece["sequence_id"]]) == 4 * piece["offset"]
        sequences[piece["sequence_id"]] += piece["ids"]
    assert max(map(len, sequences.values())) == 4 * 64
    assert len(sequences) <= 1.02 * bin_count_lower_bound(
        [row[3] for row in expected], 64
    )
    assert_same_rows(
        assemble_sequences(packed_df).select("sequence_id", "ids"), sequences.items()
    )


def test_packing_is_independent_of_partitioning_and_preserves_extra_columns(spark):
    rows = [(n, 0, 1 + n * n % 9, "kept", "replaced") for n in range(60)]
    pieces_df = spark.createDataFrame(
        rows, "doc_id long, piece int, length long, pool string, offset string"
    )
    baseline_df, repartitioned_df = (
        pack_pieces(pieces_df.repartition(n), 60, 10, pool_documents=25) for n in (1, 5)
    )
    assert_same_rows(baseline_df, repartitioned_df)
    assert baseline_df.columns == [
        "doc_id",
        "piece",
        "length",
        "pool",
        "sequence_id",
        "offset",
    ]


def test_empty_input(spark, bpe):
    assert (
        pack_pieces(tokenize_and_split(make_documents(spark, []), bpe), 0).collect()
        == []
    )
