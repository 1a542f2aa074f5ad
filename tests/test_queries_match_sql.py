"""Tests that queries expressible in SQL match their reference statements."""

import pytest

from fleetspark.queries import sql
from fleetspark.queries.catalog import all_queries

STATEMENTS = sql.load_statements()


def test_every_sql_statement_has_a_registered_query():
    assert STATEMENTS.keys() <= all_queries().keys()
