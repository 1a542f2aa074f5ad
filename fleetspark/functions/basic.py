"""General-purpose column expression helpers."""

from collections.abc import Hashable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark does not inline it into filters."""
    return F.explode(F.array(expr))


def look_up(mapping: Mapping[Hashable, object], key: Column) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[key]


def sort_key(cols: Iterable[ColumnOrName]) -> Column:
    """Build a struct that sorts by the given columns in order, ascending with nulls first."""
    return F.struct(*(column(col).alias(f"by_{i}") for i, col in enumerate(cols)))


def nulls_last(*cols: ColumnOrName) -> list[Column]:
    """Return ascending, nulls-last sort keys for cases that require ordering by a struct."""
    return [key for col in map(column, cols) for key in (col.isNull(), col)]


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Divide and round once, half away from zero. Return null if the denominator is 0.

    Decimal division and ``avg`` round implicitly, and double rounding can be off by one in the
    last digit. Truncating the quotient to ``scale + 1`` decimal places avoids that.
    """
    scaled = column(numerator) * F.expr(f"{10 ** (scale + 1)}BD")
    quotient = F.call_function("div", scaled, F.nullifzero(denominator))
    return F.round(quotient * F.expr(f"1E-{scale + 1}BD"), scale)


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return rounded_ratio(column(part) * 100, total, 2).cast("decimal(5,2)")
