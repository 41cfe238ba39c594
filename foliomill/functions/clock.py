"""UTC date and timestamp helpers, independent of the session and system time zones."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default value for "now". Jobs never read the system clock, so reruns are deterministic.
DEFAULT_AS_OF = datetime(2024, 1, 30, 12, tzinfo=UTC)

_SECONDS_PER_DAY = 86_400


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.lit(to_utc(dt).isoformat()).cast("timestamp")


def start_of_day(day: date) -> Column:
    """Return a timestamp literal for 00:00 UTC on ``day``."""
    return timestamp_literal(datetime.combine(day, time.min))


def is_within_day(ts: Column, day: date) -> Column:
    """Check whether ``ts`` falls on the UTC day, using a range predicate that supports pushdown."""
    return (ts >= start_of_day(day)) & (ts < start_of_day(day + timedelta(days=1)))


def yesterday_and_today(as_of: datetime) -> tuple[date, date]:
    """Return the previous calendar day (not necessarily a trading day) and ``as_of``'s UTC date."""
    today = to_utc(as_of).date()
    return today - timedelta(days=1), today


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(ts: Column | str) -> Column:
    """Format a timestamp's UTC hour as a path-safe string, such as 2024-01-30T09."""
    hour = F.floor(F.pmod(F.unix_seconds(ts), F.lit(_SECONDS_PER_DAY)) / 3600).cast(
        "string"
    )
    return F.concat(utc_day(ts).cast("string"), F.lit("T"), F.lpad(hour, 2, "0"))


def interval_start(ts: Column | str, duration: timedelta) -> Column:
    """Floor a timestamp to the start of its epoch-aligned interval of the given duration."""
    epoch_seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(int(duration.total_seconds())))
    )


def seconds_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return the elapsed time from ``start_ts`` to ``end_ts`` in fractional seconds."""
    return (F.unix_micros(end_ts) - F.unix_micros(start_ts)) / 1_000_000
