"""Tests for the named corpus queries and the pipeline, on a full corpus and on edge cases."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fleetspark.llm import queries
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, is_empty):
    # The insults and the email address are synthetic test data.
    rows = [
        (20, "you stupid idiot"),
        (21, "Write to a@b.example."),
        (22, generate_text(1, 50_000)),
        (None, "no id"),
    ]
    rows = [] if is_empty else [*enumerate(EDGE_CASE_TEXTS), *rows, *rows, (23, "ONE")]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame(
        [(None, None, None)], "doc_id long, quality int, toxic int"
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    output_doc_ids = (
        corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0").select("doc_id")
    )
    assert_same_rows(output_doc_ids, zip([] if is_empty else [3, 4, 5, 6, 7, 21, 22]))
