"""Tests for reading, writing and routing the JSON Lines log. Malformed lines are synthetic."""

import json
import random

from fleetspark import schemas
from fleetspark.sources import jsonl
from tests.compare import to_sorted_tuples
from tests.rows import parse_utc, make_df, make_log_line, make_reading


def test_rotated_logs_are_read_with_file_names(spark, tmp_path):
    file_names = ["log.jsonl", "log.jsonl.1", "old log+%41.jsonl"]
    for i, name in enumerate(file_names):
        (tmp_path / name).write_text(f"{make_log_line(make_reading(i))}\r\n\n")
    result_df = jsonl.read_jsonl(spark, str(tmp_path)).select("file_name", "event_id")
    assert to_sorted_tuples(result_df) == [
        (name, make_reading(n)["event_id"]) for n, name in enumerate(file_names)
    ]


def test_restore_log_preserves_byte_order_mark(spark, tmp_path):
    log_dir = str(tmp_path / "log")
    jsonl.restore_log(make_df(spark, schemas.LOG_LINES, [("a", 1, "﻿{}")]), log_dir)
    assert to_sorted_tuples(jsonl.read_jsonl(spark, log_dir).select("raw_line")) == [
        ("﻿{}",)
    ]
