"""Test that top-k search on the bit-sliced index exactly matches brute-force search."""

import math

import numpy as np
import pytest

from fleetspark.llm.top_k import BitSlicedIndex, build_index, top_k
from tests.compare import assert_same_rows
from tests.llm.corpus import make_embeddings
from tests.llm.plain import is_finite


def brute_force_top_k(rows, queries, k, scale=256):
    def quantise(pairs):
        return {
            key: [math.floor(scale * x) for x in v] for key, v in pairs if is_finite(v)
        }

    for query_id, query in quantise(queries).items():
        negated_scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in quantise(rows).items()
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(negated_scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("scale", [256, 1], ids=["fine", "many ties"])
def test_matches_brute_force_across_blocks_and_batches(spark, scale):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(400, 7)).tolist(), -50))
    index = build_index(make_embeddings(spark, rows), scale, block_rows=90)
    result_df = top_k(index, make_embeddings(spark, rows[::9]), 5, batch_rows=16)
    assert_same_rows(result_df, brute_force_top_k(rows, rows[::9], 5, scale))


def test_scores_are_exact_for_small_weights_and_mismatched_dimensions(spark):
    rows = list(enumerate(np.random.default_rng(2).normal(0, 300, (70, 2)).tolist()))
    index = build_index(make_embeddings(spark, rows), 1)
    for dim in (1, 3):
        queries = [
            (1000 + weight, [float(weight)] * dim) for weight in range(-130, 131)
        ]
        result_df = top_k(index, make_embeddings(spark, queries), 3)
        assert_same_rows(result_df, brute_force_top_k(rows, queries, 3, 1))


def test_edge_case_vectors_and_fewer_than_k_candidates(spark):
    vectors = [
        *(None, [None, 1.0], [math.nan, 1.0], [1.0, -math.inf]),
        *(
            [],
            [0.0, -0.0],
            [0.5],
            [0.5, -0.001, 3.0],
            [0.5, 0.25],
            [0.5, 0.25],
            [1e9, -1e3],
        ),
    ]
    rows = list(enumerate(vectors))
    embeddings_df = make_embeddings(
        spark, [*rows, *rows, (None, [9.0, 9.0]), (8, [0.75, 0.75])]
    )
    assert_same_rows(
        top_k(build_index(embeddings_df), embeddings_df, 20),
        brute_force_top_k(rows, rows, 20),
    )


def test_scores_saturate_on_int64_overflow(spark):
    embeddings_df = make_embeddings(
        spark, [(1, [1e300]), (2, [1e30]), (3, [-1e300]), (4, [0.0])]
    )
    result_df = top_k(build_index(embeddings_df), embeddings_df.filter("vec_id = 1"))
    assert_same_rows(
        result_df, [(1, 1, 2, 2**63 - 1), (1, 2, 4, 0), (1, 3, 3, 1 - 2**63)]
    )


def test_reloaded_index_supports_external_queries(spark, tmp_path):
    index = build_index(make_embeddings(spark, [(1, [1.0, 0.0]), (2, [0.0, 1.0])]), 4)
    index.blocks.write.parquet(str(tmp_path / "index"))
    reloaded_index = BitSlicedIndex(
        spark.read.parquet(str(tmp_path / "index")), index.block_count, 4
    )
    result_df = top_k(
        reloaded_index,
        make_embeddings(spark, [(1, [0.5, -0.25])]),
        exclude_own_id=False,
    )
    assert_same_rows(result_df, [(1, 1, 1, 8), (1, 2, 2, -4)])


def test_returns_no_rows_without_queries_or_candidates(spark):
    empty_df = make_embeddings(spark, [])
    single_row_df = make_embeddings(spark, [(1, [1.0])])
    for corpus_df, queries_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert top_k(build_index(corpus_df), queries_df).collect() == []
