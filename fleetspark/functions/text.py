"""Predicates for string columns."""

from pyspark.sql import Column

from fleetspark.functions.basic import ColumnOrName, column


def is_present(text: ColumnOrName) -> Column:
    """Check that a string is not null, empty or all ASCII whitespace. Never returns null."""
    text = column(text)
    return text.isNotNull() & text.rlike(r"\S")
