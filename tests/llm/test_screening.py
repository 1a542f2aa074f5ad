"""Test that sketch screening prunes most rows without dropping any that have a close neighbour."""

import numpy as np
import pyarrow as pa
import pytest

from fleetspark.llm.prefix_sums import filter_with_global_ranks
from fleetspark.llm.screening import screen, sketch_vectors


def get_candidate_rows(matrix, window, batch_rows, min_cosine=0.9):
    sketches, error_bounds = sketch_vectors(matrix)
    table = pa.table(
        {"row": np.arange(len(matrix)), "sketch": sketches, "blur": error_bounds}
    )
    candidate_batches = screen(iter(table.to_batches(batch_rows)), window, min_cosine)
    return [row for batch in candidate_batches for row in batch["row"].to_pylist()]


@pytest.mark.parametrize("batch_rows", [1, 5, 8, 77, 1000])
@pytest.mark.parametrize(
    ("width", "min_cosine"), [(1, 0.9), (3, 0.99), (7, 0.9), (64, 0.5)]
)
def test_screening_has_no_false_negatives(width, min_cosine, batch_rows):
    # Heavy tails let one component dominate, which is the worst case for sketch error.
    matrix = np.random.default_rng(width).standard_cauchy((300, width))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    pairs = np.argwhere(
        np.triu(np.tril(unit_vectors @ unit_vectors.T >= min_cosine, 8), 1)
    )
    candidates = get_candidate_rows(matrix, 8, batch_rows, min_cosine)
    assert len(pairs) and candidates == sorted(set(candidates))
    assert {*pairs.ravel(), *range(8), *range(292, 300)} <= set(candidates)


@pytest.mark.parametrize("batch_rows", [3, 101, 1000])
def test_keeps_only_similar_rows_and_partition_boundary_rows(batch_rows):
    matrix = np.random.default_rng(0).normal(size=(500, 64))
    matrix[104] = 3 * matrix[100]
    assert get_candidate_rows(matrix, 4, batch_rows) == [
        *range(4),
        100,
        104,
        *range(496, 500),
    ]


def test_keeps_all_rows_when_partition_is_smaller_than_window():
    assert get_candidate_rows(np.eye(3), 8, 2) == [0, 1, 2]
    assert list(screen(iter([]), 8, 0.9)) == []


def test_global_ranks_count_filtered_out_rows(spark):
    def keep_every_tenth_and_last(batches):
        for batch in batches:
            is_last = np.arange(len(batch)) == len(batch) - 1
            yield batch.filter((batch["id"].to_numpy() % 10 == 0) | is_last)

    ranked_rows = filter_with_global_ranks(
        spark.range(1000).repartition(5),
        ["id"],
        lambda df: df.mapInArrow(keep_every_tenth_and_last, df.schema),
    ).collect()
    assert 100 < len(ranked_rows) < 200
    assert all(row.id == row.rows_before for row in ranked_rows)
