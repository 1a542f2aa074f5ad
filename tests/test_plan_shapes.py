"""Tests for physical plan properties that affect scalability."""

import re
from datetime import date
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from fleetspark import session
from fleetspark.operators import joins
from tests.compare import assert_same_rows


@pytest.fixture
def explain(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_is_salted_when_lookup_exceeds_broadcast_threshold(
    spark, monkeypatch, explain, how
):
    skewed_df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 1, nullif(id % 50, 7)) AS key", "id"
    )
    lookup_df = spark.range(40).selectExpr("id AS key", "-id AS value")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    joined_df = joins.join_lookup(skewed_df, lookup_df, ["key"], how)
    assert re.search(r"keys \[2\]: \[key#\w+, _salt", explain(joined_df))
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))


def test_salting_replicates_only_hot_keys_and_distributes_duplicate_rows(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "20")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    skewed_df = session.range(0, 30_000, 1, 30).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    lookup_df = session.range(1000).selectExpr("id AS key", "-id AS value")
    with patch.object(
        type(skewed_df), "join", autospec=True, side_effect=type(skewed_df).join
    ) as join_spy:
        joined_df = joins.join_lookup(skewed_df, lookup_df, ["key"])

    replica_counts_df = join_spy.call_args.args[1].groupBy("key").count()
    assert_same_rows(replica_counts_df.filter("count > 1").select("key"), [(0,)])
    partition_sizes = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(count for _, count in partition_sizes)
        == 30_000
        > 6 * max(count for _, count in partition_sizes)
    )


def test_iterative_joins_do_not_inflate_size_estimates(spark):
    df = spark.range(3)
    for _ in range(12):
        df = session.materialize(df.join(df, "id"))
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert df.count() == 3 and int(str(estimated_bytes)) <= session.RUNAWAY_BYTES


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    assert session.scratch_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
