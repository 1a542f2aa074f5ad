"""Test that shards are contiguous, balanced and numbered without gaps."""

import random
from collections import Counter, defaultdict
from itertools import groupby
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetspark.llm import sharding
from fleetspark.llm.sharding import assign_shards, write_shards
from tests.compare import assert_same_rows, to_records
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents


def test_row_is_assigned_to_shard_containing_its_midpoint(spark):
    df = spark.createDataFrame(
        list(enumerate([4, 4, 6, 1, 9, 6])), "doc_id long, size long"
    )
    assert_same_rows(
        assign_shards(df, 3, F.col("size")).drop("size"),
        [(0, 0, 0), (1, 0, 1), (2, 1, 0), (3, 1, 1), (4, 1, 2), (5, 2, 0)],
    )


@pytest.mark.parametrize("stretch", [2, sharding.STRETCH_ROWS])
def test_balances_skewed_data_without_splitting_small_groups(
    spark, monkeypatch, stretch
):
    monkeypatch.setattr(sharding, "STRETCH_ROWS", stretch)
    rng = random.Random(0)
    texts = [
        f"{n}{'x' * rng.randrange(100)}" for n in range(300) for _ in range(1 + n % 3)
    ]
    texts += ["hot" * 20] * 300 + ["long" * 100]
    sharded_df = assign_shards(
        make_documents(spark, enumerate(texts)),
        30,
        F.length("text"),
        group=F.md5("text"),
    )
    rows_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in to_records(sharded_df):
        rows_by_shard[row["shard"]].append(row)
        shards_by_text[row["text"]].add(row["shard"])

    assert sorted(rows_by_shard) == list(range(30))
    for rows in rows_by_shard.values():
        assert (
            abs(sum(len(row["text"]) for row in rows) - len("".join(texts)) / 30) <= 400
        )
        assert sorted(row["slot"] for row in rows) == list(range(len(rows)))
    assert [
        text for text, shard_ids in shards_by_text.items() if len(shard_ids) > 1
    ] == ["hot" * 20]


def test_edge_case_rows_get_unique_shard_slots(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (3, "one"),
        (9, "x" * 10**6),
    ]
    docs_df = make_documents(spark, rows)
    for group in (None, F.col("text")):
        sharded_df = assign_shards(docs_df, 40, F.length("text") - 1, group=group)
        assert sorted(sharded_df.columns) == sorted(docs_df.columns)
        assert_same_rows(sharded_df.select("doc_id", "text"), rows)
        assignments_df = sharded_df.filter("shard BETWEEN 0 AND 39").select(
            "shard", "slot"
        )
        assert assignments_df.distinct().count() == len(rows)


def test_each_input_row_is_computed_once(spark):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def get_text_length(text):
        call_count.add(1)
        return None if text is None else len(text)

    rows = [(None, "ab"), (1, None), (2, ""), (3, "cd"), (3, "cd"), (4, "ef")]
    sizes_df = make_documents(spark, rows).select(
        "doc_id", get_text_length("text").alias("size")
    )
    assert_same_rows(
        assign_shards(sizes_df, 2, F.col("size")).drop("size"),
        [(None, 0, 0), (1, 0, 1), (2, 0, 2), (3, 0, 3), (3, 1, 0), (4, 1, 1)],
    )
    assert call_count.value == len(rows)


def reference_shard_assignments(rows: list[tuple], num_shards: int) -> list[tuple]:
    """Append a shard and slot to each (id, size, group) row by scanning all rows in sorted order."""

    def get_weight(row: tuple) -> int:
        return max(row[1] or 0, 0)

    total_weight = sum(map(get_weight, rows)) or 1
    max_weight = max(map(get_weight, rows))
    sorted_rows = sorted(
        rows, key=lambda row: [(row[n] is not None, row[n] or 0) for n in (2, 0)]
    )
    assignments = []
    slot_counts = Counter()
    offset = 0
    for group, group_rows in groupby(sorted_rows, lambda row: row[2]):
        members = list(group_rows)
        is_small_group = (
            group is not None and sum(map(get_weight, members)) <= max_weight
        )
        for unit in [members] if is_small_group else [[row] for row in members]:
            size = sum(map(get_weight, unit))
            shard = min(
                (2 * offset + size) * num_shards // (2 * total_weight), num_shards - 1
            )
            assignments += [
                (*row, shard, slot_counts[shard] + n) for n, row in enumerate(unit)
            ]
            slot_counts[shard] += len(unit)
            offset += size
    return assignments


@pytest.mark.parametrize(
    ("shards", "scale"), [(1, 1), (23, 1), (23, 10**14 + 1), (5000, 1)]
)
def test_shard_assignments_match_sequential_reference(spark, shards, scale):
    rng = random.Random(shards)
    sizes = [None, *(size * scale for size in (-1, 0, 1, 1, 2, 2, 3, 12))]
    groups = [None] * 150 + [
        n for n in range(150) for _ in range(rng.choice([1, 2, 5, 9, 30]))
    ]
    rows = [
        (n, rng.choice(sizes), group) for n, group in enumerate(groups + [70] * 400)
    ]
    rows += [*rows[::20], (None, scale, 3), (None, None, None)]
    sizes_df = spark.createDataFrame(rows, "doc_id long, size long, kind long")
    sharded_df = assign_shards(sizes_df, shards, F.col("size"), group=F.col("kind"))
    assert_same_rows(sharded_df, reference_shard_assignments(rows, shards))


def test_regroups_only_boundary_rows_and_uses_broadcast_join(spark, capsys):
    df = spark.range(5000).selectExpr("id AS doc_id", "id % 9 AS size")
    with patch.object(
        sharding, "_merge_small_groups", wraps=sharding._merge_small_groups
    ) as merge_spy:
        sharded_df = assign_shards(
            df, 4, F.col("size"), group=F.expr("greatest(doc_id DIV 2, 900)")
        )
    regrouped_df = merge_spy.call_args.args[0]
    assert regrouped_df.count() < 50 and "row" not in regrouped_df.columns

    sharded_df.explain()
    plan = capsys.readouterr().out
    assert (
        "BroadcastHashJoin" in plan
        and "Window" not in plan
        and "NestedLoop" not in plan
    )


def test_empty_input_or_zero_total_size(spark):
    assert (
        assign_shards(
            make_documents(spark, []), 4, F.lit(1), group=F.col("text")
        ).collect()
        == []
    )
    zero_size_df = assign_shards(
        make_documents(spark, [(1, ""), (2, None)]), 4, F.length("text")
    )
    assert_same_rows(
        zero_size_df.select("doc_id", "shard", "slot"), [(1, 0, 0), (2, 0, 1)]
    )


def test_written_shards_read_back_in_order(spark, tmp_path):
    docs_df = make_documents(spark, [(n * 37 % 100, "text") for n in range(100)])
    write_shards(assign_shards(docs_df, 3, F.length("text")), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert ids == list(range(100))
