"""Shared tokenizer fixtures for the LLM tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fleetspark.llm.bpe import DEFAULT_FILE, ByteBpe


@pytest.fixture(scope="session")
def bpe(spark: SparkSession) -> ByteBpe:
    return ByteBpe.load(spark)


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))
