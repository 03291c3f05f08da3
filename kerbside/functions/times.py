"""Timestamp parsing and bucketing, independent of the session and system time zones."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE, HOUR, DAY = 60, 3_600, 86_400
MICROS = 1_000_000

# Timestamps outside this year range indicate a reset or corrupted clock.
PLAUSIBLE_YEARS = (2000, 2049)

_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?+)?+"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_WITHOUT_OFFSET = rf"\A\s*+{_DATE}(?:{_TIME})?+\s*+\z"
_WITH_OFFSET = rf"\A\s*+{_DATE}{_TIME}{_OFFSET}\s*+\z"
_UTC_ALIASES = ("UTC", "Etc/UTC", "GMT")


def parse_time(text: Column, zone: str = "UTC") -> Column:
    """Parse an ISO-8601 string into a timestamp, returning null for invalid input.

    Strings without an offset are treated as local time in `zone`: a time in a DST gap shifts
    forward by the gap, and an ambiguous time resolves to the earlier instant. A plain cast is
    too lenient, because it parses "10:00" as a time today and "2025" as January 1.
    """
    parsed_as_utc = _parse_as_utc(text)
    parsed_in_zone = (
        parsed_as_utc
        if zone in _UTC_ALIASES
        else F.to_utc_timestamp(parsed_as_utc, zone)
    )
    # The cast only accepts an offset if seconds are present.
    with_seconds = F.regexp_replace(text, r"([T ]\d\d:\d\d)([Z+-])", "$1:00$2")
    return F.when(text.rlike(_WITHOUT_OFFSET), parsed_in_zone).when(
        text.rlike(_WITH_OFFSET), with_seconds.try_cast("timestamp_ltz")
    )


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counting from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the hour in UTC."""
    return F.timestamp_seconds(time_bucket(timestamp, HOUR) * HOUR)


def local_hour_start(timestamp: Column | str, zone: str) -> Column:
    """Truncate the timestamp to the hour in `zone`. Supports fractional-hour UTC offsets."""
    seconds_into_hour = F.pmod(
        F.unix_seconds(F.from_utc_timestamp(timestamp, zone)), HOUR
    )
    return F.timestamp_seconds(F.unix_seconds(timestamp) - seconds_into_hour)


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date in UTC."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def is_plausible_date(date: Column | str) -> Column:
    """Return true if the date falls within `PLAUSIBLE_YEARS`; null for null input."""
    return F.year(date).between(*PLAUSIBLE_YEARS)


def plausible_time_or_null(column: str) -> Column:
    """Return the timestamp, or null if its UTC date falls outside `PLAUSIBLE_YEARS`."""
    return F.when(is_plausible_date(utc_date(column)), F.col(column))


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp at the start of the given UTC date."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * DAY)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour as an integer from 0 to 23."""
    return F.pmod(time_bucket(timestamp, HOUR), 24).cast("int")


def to_local_time(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Convert the timestamp to local time in `zone`, as a `timestamp_ntz`."""
    utc_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), _epoch())
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ntz)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add the given number of elapsed seconds to the timestamp."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * MICROS
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS


def _parse_as_utc(text: Column) -> Column:
    """Parse a timestamp string as UTC.

    UTC sessions use a direct cast, which is several times faster. The optimizer prunes the
    unused branch.
    """
    epoch_seconds = (text.try_cast("timestamp_ntz") - _epoch()).cast("decimal(18, 6)")
    is_utc_session = F.current_timezone().isin(*_UTC_ALIASES)
    return F.when(is_utc_session, text.try_cast("timestamp_ltz")).otherwise(
        F.timestamp_seconds(epoch_seconds)
    )


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
