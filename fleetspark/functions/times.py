"""UTC date and time helpers, independent of the session and system time zones."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetspark.functions.basic import ColumnOrName

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# The UTC hour at which the nightly job summarises the previous day.
NIGHTLY_HOUR = 2


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal from a datetime."""
    return F.lit(as_utc(dt).isoformat()).cast("timestamp")


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time.min, UTC)


def report_day(run_time: datetime) -> date:
    """Return the reporting date for a nightly run, which is the previous UTC day."""
    return as_utc(run_time).date() - timedelta(days=1)


def nightly_run_time(day: ColumnOrName) -> Column:
    """Return the scheduled time of the nightly run that processes ``day``."""
    return F.timestamp_seconds(
        F.unix_date(day).cast("bigint") * DAY + (DAY + NIGHTLY_HOUR * HOUR)
    )


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / DAY).cast("int"))


def format_utc(ts: ColumnOrName, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format a timestamp in UTC. ``date_format`` would use the session time zone."""
    return F.to_csv(F.struct(ts), {"timestampFormat": pattern, "timeZone": "UTC"})


def bucket_start(ts: ColumnOrName, bucket_seconds: Column | int) -> Column:
    """Truncate ``ts`` to the start of its epoch-aligned bucket of width ``bucket_seconds``."""
    epoch_seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(bucket_seconds))
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def exact_seconds(micros: Column) -> Column:
    """Convert microseconds to decimal seconds without losing precision."""
    return (micros * F.expr("0.000001BD")).cast("decimal(20,6)")
