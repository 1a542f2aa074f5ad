"""Test connected components and SimHash/embedding deduplication against brute-force results."""

import math
import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

from fleetspark.llm import embedding_dedup
from fleetspark.llm.components import connected_components
from fleetspark.llm.embedding_dedup import (
    PASSES_PER_SORT,
    near_duplicate_vectors,
    estimate_required_passes,
)
from fleetspark.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    near_duplicates,
)
from fleetspark.session import configured
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_embeddings,
    generate_text,
)


def test_connected_components_of_chains_stars_and_cycles(spark):
    shuffled = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled, shuffled[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        *[(-7, -8), (-8, -7), (500, 500)],
    ]
    expected = plain.components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        spark.createDataFrame([*edges, (None, 600)], "a long, b long")
    )
    assert_same_rows(
        result_df, [(node, root) for node, root in expected.items() if node != root]
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_limit"), [(2, 1000), (2, 12), (3, 60), (0, 5)]
)
def test_pigeonhole_blocking_finds_each_close_pair_once(
    spark, max_distance, bucket_limit
):
    rng = random.Random(max_distance)
    values = {rng.getrandbits(64) for _ in range(50)} | {0, 1, 2**63, 2**64 - 1}
    centre = rng.getrandbits(64)
    noisy_bits = [63, 0, 4, 8, *rng.sample(range(9, 63), 7)]
    values |= {
        centre ^ sum(rng.getrandbits(1) << bit for bit in noisy_bits)
        for _ in range(500)
    }
    fingerprints = dict(enumerate(value - 2**63 for value in values))
    fingerprints_df = spark.createDataFrame(
        list(fingerprints.items()), "node long, fingerprint long"
    )
    result_df = find_close_pairs(fingerprints_df, max_distance, bucket_limit)
    assert_same_rows(result_df, plain.close_pairs(fingerprints, max_distance))


def test_simhash_groups_match_reference_for_duplicates_and_edge_cases(spark):
    original = generate_text(1, 700)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 60) for seed in range(10, 30)),
        *[original] * 30,
        *(f"{original} edit{i}" for i in range(20)),
        *(
            "Same  WORDS\tin\nother case",
            "same words in other CASE",
            "a b a b",
            generate_text(2, 40_000),
        ),
    ]
    fingerprints = {
        doc_id: plain.fingerprint(text) for doc_id, text in enumerate(texts)
    }
    groups = plain.components(fingerprints, plain.close_pairs(fingerprints, 2))
    assert max(Counter(groups.values()).values()) > 40

    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    actual = to_sorted_tuples(near_duplicates(make_documents(spark, rows)))
    assert sorted(
        (doc_id, value % 2**64, root) for doc_id, value, root in actual
    ) == [(doc_id, fingerprints[doc_id], groups[doc_id]) for doc_id in fingerprints]


def test_heavily_duplicated_text_is_grouped_with_its_near_duplicates(spark):
    original = generate_text(1, 300)
    texts = [f"{original} edit{i}" for i in range(20)] + [original] * 300
    fingerprint_by_text = {text: plain.fingerprint(text) for text in set(texts)}
    fingerprints = dict(enumerate(map(fingerprint_by_text.get, texts)))
    groups = plain.components(fingerprints, plain.close_pairs(fingerprints, 2))
    assert len(set(groups.values())) < len(set(fingerprints.values()))

    docs_df = make_documents(spark, enumerate(texts))
    assert_same_rows(near_duplicates(docs_df).drop("fingerprint"), groups.items())
    assert_same_rows(
        drop_near_duplicates(docs_df).select("doc_id"), zip(set(groups.values()))
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = make_documents(
        spark, [(5, "a b c"), (2, "A b c"), (2, "A b c"), (9, "x y z"), (None, "p q")]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(deduped_df.select("doc_id", "text"), [(2, "A b c"), (9, "x y z")])


def brute_force_similar_pairs(rows, min_cosine=0.9):
    ids = np.array([vec_id for vec_id, _ in rows])
    matrix = np.array([vector for _, vector in rows])
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return ids[
        np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= min_cosine, 1))
    ].tolist()


def make_vector_at_cosine(vector, cosine, rng):
    """Return a random unit vector with the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_similar_pairs_are_counted_once_across_passes(spark):
    rng = np.random.default_rng(2)
    vectors = list(rng.normal(size=(200, 24)))
    vectors += [make_vector_at_cosine(vectors[0], 0.99, rng) for _ in range(25)] + [
        vectors[0]
    ] * 100
    vectors += [
        make_vector_at_cosine(vectors[n], cosine, rng)
        for n, cosine in [(1, 0.97), (2, 0.8999), (3, 0.95)]
    ]
    vectors += [make_vector_at_cosine(vectors[-1], 0.93, rng), 3 * vectors[4]]
    rows = [
        (vec_id, vector.tolist())
        for vec_id, vector in zip(rng.permutation(999).tolist(), vectors)
    ]
    pairs = brute_force_similar_pairs(rows)
    degrees = Counter(np.ravel(pairs).tolist())
    groups = plain.components(dict(rows), pairs)
    assert_same_rows(
        near_duplicate_vectors(make_embeddings(spark, rows), window=16),
        [
            (vec_id, degrees[vec_id], root, vec_id == root)
            for vec_id, root in groups.items()
        ],
    )


def test_recall_near_threshold_and_in_cluster_larger_than_window(spark):
    rng = np.random.default_rng(3)
    vectors = list(rng.normal(size=(3000, 48)))
    vectors += [make_vector_at_cosine(vector, 0.901, rng) for vector in vectors[:400]]
    vectors += [make_vector_at_cosine(vectors[2999], 0.99, rng) for _ in range(1500)]
    rows = [(vec_id, vector.tolist()) for vec_id, vector in enumerate(vectors)]
    actual = sorted(
        to_sorted_tuples(
            near_duplicate_vectors(make_embeddings(spark, rows), window=16)
        )
    )
    degrees = Counter(np.ravel(brute_force_similar_pairs(rows)).tolist())
    assert all(n_links <= degrees[vec_id] for vec_id, n_links, _, _ in actual)
    assert (
        sum(root == vec_id - 3000 for vec_id, _, root, _ in actual[3000:3400])
        >= 0.97 * 400
    )
    assert {(n_links, root) for _, n_links, root, _ in actual[3400:]} == {(1500, 2999)}


@pytest.mark.parametrize("cosines", [(0.98, 0.98), (0.93, 0.99)], ids=["all", "some"])
def test_counts_all_similar_pairs_in_loose_clusters(spark, cosines):
    rng = np.random.default_rng(5)
    vectors = list(rng.normal(size=(300, 64)))
    vectors += [make_vector_at_cosine(vector, 0.98, rng) for vector in vectors[:100]]
    for centre, size in zip(rng.normal(size=(2, 64)), (1500, 400)):
        vectors += [
            make_vector_at_cosine(centre, rng.uniform(*cosines), rng)
            for _ in range(size)
        ]
    vectors += vectors[::7]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [(vec_id, vector.tolist()) for vec_id, vector in zip(ids, vectors)]
    actual = sorted(
        to_sorted_tuples(
            near_duplicate_vectors(make_embeddings(spark, rows), window=16)
        )
    )
    n_links = [n_links for _, n_links, _, _ in actual]
    expected = np.bincount(
        np.ravel(brute_force_similar_pairs(rows)), minlength=len(rows)
    ).tolist()
    assert sum(n_links) == sum(expected)
    assert n_links == expected


def measure_cluster_recall(spark, mutual, window):
    """Return pair recall when a third of the rows have pairwise cosine similarity near ``mutual``."""
    rng = np.random.default_rng(6)
    residuals = [
        residual / np.linalg.norm(residual) for residual in rng.normal(size=(2600, 95))
    ]
    for residual, cosine in zip(residuals[:400], rng.uniform(0.9, 0.92, 400)):
        residuals.append(
            make_vector_at_cosine(residual, (cosine - mutual) / (1 - mutual), rng)
        )
    vectors = [
        np.append(math.sqrt(1 - mutual) * residual, math.sqrt(mutual))
        for residual in residuals
    ]
    vectors += list(rng.normal(size=(6000, 96)))
    ids = rng.permutation(len(vectors)).tolist()
    rows = [(vec_id, vector.tolist()) for vec_id, vector in zip(ids, vectors)]
    actual = to_sorted_tuples(
        near_duplicate_vectors(make_embeddings(spark, rows), window=window)
    )
    roots = {vec_id: root for vec_id, _, root, _ in actual}
    pairs = brute_force_similar_pairs(rows)
    degrees = Counter(np.ravel(pairs).tolist())
    assert len(pairs) >= 400 and all(
        n_links <= degrees[vec_id] for vec_id, n_links, _, _ in actual
    )
    return sum(roots[a] == roots[b] for a, b in pairs) / len(pairs)


def test_recall_meets_target_in_dense_cluster(spark):
    assert measure_cluster_recall(spark, mutual=0.8, window=4) >= 0.99


def test_cluster_too_large_for_all_pairs_comparison_triggers_extra_passes(
    spark, monkeypatch
):
    candidate_ranks_spy = Mock(wraps=embedding_dedup._candidate_ranks)
    monkeypatch.setattr(embedding_dedup, "_candidate_ranks", candidate_ranks_spy)
    assert measure_cluster_recall(spark, mutual=0.6, window=1) >= 0.99
    assert candidate_ranks_spy.call_count > 1


def test_embedding_groups_do_not_depend_on_partitions_or_batches(spark):
    rng = np.random.default_rng(4)
    vectors = list(rng.normal(size=(1500, 32)))
    vectors += [make_vector_at_cosine(vectors[n % 40], 0.93, rng) for n in range(400)]
    embeddings_df = make_embeddings(
        spark, [(vec_id, vector.tolist()) for vec_id, vector in enumerate(vectors)]
    )
    assert estimate_required_passes(len(vectors), 0.9, 2, 0.9999) > PASSES_PER_SORT
    expected = to_sorted_tuples(
        near_duplicate_vectors(embeddings_df, window=2, recall=0.9999)
    )
    conf_overrides = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "333",
    }
    with configured(spark, conf_overrides):
        assert_same_rows(
            near_duplicate_vectors(embeddings_df, window=2, recall=0.9999), expected
        )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    valid_vector_rows = [
        (20, [1e200, 0.0]),
        (21, [1e-200]),
        (21, [1e-200]),
        (22, [-1.0, 0.0]),
        (None, [1.0]),
    ]
    assert_same_rows(
        near_duplicate_vectors(
            make_embeddings(spark, [*enumerate(invalid_vectors), *valid_vector_rows])
        ),
        [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22)]
        + [(20, 1, 20, True), (21, 1, 20, False)],
    )


def test_required_passes_increase_with_row_count():
    passes = [
        estimate_required_passes(count, 0.9, 256, 0.99) for count in (0, 10**6, 10**9)
    ]
    assert passes[0] < passes[1] < passes[2] < 200


def test_empty_input(spark):
    assert near_duplicates(make_documents(spark, [])).collect() == []
    assert near_duplicate_vectors(make_embeddings(spark, [])).collect() == []
