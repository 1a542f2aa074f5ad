"""Test the command-line interface end to end."""

from datetime import date

import pytest

from fleetspark import cli, schemas
from fleetspark.plans import reports
from fleetspark.sources.store import TELEMETRY
from tests.compare import to_sorted_tuples
from tests.rows import make_df, make_reading, make_telemetry_df, make_uuid


@pytest.fixture
def call(spark, store):
    return lambda command: cli.main([*command.split(), "--store", store.path], spark)


def test_streaming_commands_read_parquet_directories(call, store, tmp_path):
    rows = [
        make_reading(1, anomaly_type="topple"),
        make_reading(2, anomaly_type="topple"),
    ]
    for name, schema, count in (
        ("devices", schemas.DEVICE_READINGS, 2),
        ("stored", schemas.TELEMETRY, 2),
        ("indexed", schemas.SEARCH_DOCUMENTS, 1),
    ):
        make_df(store.spark, schema, rows[:count]).write.parquet(str(tmp_path / name))
    path_args = f"--source {tmp_path}/devices --log {tmp_path}/log"
    call(f"stream-ingest {path_args} --checkpoint {tmp_path}/a")
    path_args = f"--source {tmp_path}/stored --documents {tmp_path}/indexed"
    call(f"stream-undelivered {path_args} --checkpoint {tmp_path}/b")
    assert store.read("telemetry").count() == 2
    assert to_sorted_tuples(store.read("undelivered_alerts").select("event_id")) == [
        (make_uuid(2),)
    ]


def test_missing_jdbc_url_error_names_config_key(call):
    with pytest.raises(SystemExit, match="spark.fleetspark.jdbc.url"):
        call("load-database --table readings")
