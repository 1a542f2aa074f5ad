"""Trip distance, duration and fare calculations using exact decimal arithmetic."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetspark.functions.basic import ColumnOrName, column, rounded_ratio
from fleetspark.functions.times import HOUR, MICROS_PER_SECOND, MINUTE, micros_between

# Pricing in Turkish lira: an unlock fee plus a per-kilometre rate.
BASE_FARE_TL = 5.0
PER_KM_TL = 3.5


def _decimal_literal(value: float) -> Column:
    return F.lit(Decimal(str(value)))


def fare(
    km: ColumnOrName, base: float = BASE_FARE_TL, per_km: float = PER_KM_TL
) -> Column:
    """Compute the fare to two decimal places. A null or negative distance costs the base fare."""
    price = F.greatest(km, F.lit(0)) * _decimal_literal(per_km) + _decimal_literal(base)
    return price.cast("decimal(12,2)")


def odometer_distance(min_km: ColumnOrName, max_km: ColumnOrName) -> Column:
    """Return the distance in kilometres between two odometer readings."""
    return (column(max_km) - column(min_km)).cast("decimal(12,3)")


def duration_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed minutes to two decimal places, accounting for fractional seconds."""
    minutes = rounded_ratio(
        micros_between(start, end), F.lit(MINUTE * MICROS_PER_SECOND), 2
    )
    return minutes.cast("decimal(14,2)")


def speed_to_km(speed_sum: ColumnOrName, sample_seconds: float = 1) -> Column:
    """Convert a sum of km/h samples to kilometres, assuming each lasts ``sample_seconds``."""
    km = rounded_ratio(
        column(speed_sum) * _decimal_literal(sample_seconds), F.lit(HOUR), 3
    )
    return km.cast("decimal(12,3)")
