"""Tests that scans, medians and as-of joins match reference implementations and handle key skew."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from fleetspark.operators import ordered
from fleetspark.operators.ranking import join_as_of, middle_values
from tests.brute_force import group_by
from tests.compare import assert_same_rows
from tests.rows import make_df


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    """Generate rows with two hot keys, one of them null, whose values are null for entire blocks."""
    rng = random.Random(1)
    return [
        {
            "k": rng.choice(["hot", "hot", None, f"cold{rng.randrange(50)}"]),
            "t": rng.choice([None, 7, rng.randrange(100)]),
            "id": row_id,
            "v": rng.randrange(-9, 9) if rng.random() < 0.02 else None,
        }
        for row_id in range(3_000)
    ]


@pytest.fixture(scope="module")
def table(spark, rows):
    return make_df(spark, "k string, t int, id int, v int", rows).repartition(3)


@pytest.mark.parametrize("keys", [["k"], [], ["k", "t"], ["id"]])
def test_scans_match_window_functions(table, keys):
    scanned = (
        ordered.order_within_keys(table, keys, ["t", "id"])
        .scan(
            a=ordered.previous_non_null("v"),
            b=ordered.next_non_null("v"),
            c=ordered.running_sum("v"),
            d=ordered.running_min("v"),
            e=ordered.running_max("v"),
            f=ordered.row_number(),
            g=ordered.partition_sum("v"),
        )
        .scan(h=ordered.running_count(F.expr("a < b")))
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    over_clause = f"OVER ({partition_clause} ORDER BY t, id)"
    window_functions = ["lag(v) IGNORE NULLS", "lead(v) IGNORE NULLS"]
    window_functions += ["sum(v)", "min(v)", "max(v)", "count(*)"]
    expected_df = table.selectExpr(
        "*",
        *(
            f"{function} {over_clause} AS {name}"
            for name, function in zip("abcdef", window_functions)
        ),
        f"sum(v) OVER ({partition_clause}) AS g",
    ).selectExpr("*", f"count_if(a < b) {over_clause} AS h")
    assert_same_rows(scanned.rows, expected_df)


def test_hot_key_is_split_when_all_timestamps_tie(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS k", "0 AS t", "id"
    )
    blocks_df = ordered.order_within_keys(skewed_df, ["k"], ["t", "id"]).blocks
    assert (
        blocks_df.groupBy("k", "_block").count().agg(F.max("count")).first()[0]
        < 60_000 / 8
    )


def test_middle_values_match_exact_medians(table, rows):
    rows_by_key = group_by(
        (row for row in rows if row["t"] is not None), lambda row: row["k"]
    )
    times_by_key = {
        key: [row["t"] for row in group] for key, group in rows_by_key.items()
    }
    expected = [
        (
            key,
            statistics.median_low(values),
            statistics.median_high(values),
            len(values),
        )
        for key, values in times_by_key.items()
    ]
    assert_same_rows(middle_values(table, ["k"], "t"), expected)


def test_as_of_join_returns_latest_record_at_or_before_probe_time(spark, table, rows):
    probes = [
        (key, time)
        for key in ("hot", "cold1", "unknown")
        for time in (-1, 6, 7, 7, 500)
    ]
    facts = [(row["k"], row["t"], row["id"]) for row in rows if row["t"] is not None]
    expected = [
        (
            key,
            time,
            max((f for f in facts if f[0] == key and f[1] <= time), default=[None])[-1],
        )
        for key, time in probes
    ]
    facts_df = table.filter("t IS NOT NULL")
    joined_df = join_as_of(
        make_df(spark, "k string, t int", probes), facts_df, ["k"], "t", "id"
    )
    assert_same_rows(joined_df, expected)
