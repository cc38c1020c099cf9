"""Timestamp parsing and arithmetic that never depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
# Twitter's created_at layout, e.g. 'Wed Feb 26 08:33:06 +0000 2025'.
TWEET_PATTERN = r"^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) \+0000 ([0-9]{4})\z"


def parse_iso_ntz(text: Column) -> Column:
    """``YYYY-MM-DD`` then a space or ``T``, ``HH:MM:SS`` and an optional fraction.

    Any other text, or an impossible calendar value, gives NULL.
    """
    return F.when(text.rlike(ISO_PATTERN), text.try_cast("timestamp_ntz"))


def parse_tweet_time(text: Column) -> Column:
    """Parse a status creation time in UTC into a timestamp without zone."""
    rebuilt = F.concat_ws(" ",
                          F.regexp_extract(text, TWEET_PATTERN, 4),
                          F.regexp_extract(text, TWEET_PATTERN, 1),
                          F.regexp_extract(text, TWEET_PATTERN, 2),
                          F.regexp_extract(text, TWEET_PATTERN, 3))
    return F.when(text.rlike(TWEET_PATTERN),
                  F.try_to_timestamp(rebuilt, F.lit("yyyy MMM dd HH:mm:ss")).cast("timestamp_ntz"))


def minute_ordinal(ts_ntz: Column) -> Column:
    """Minutes since 1970-01-01 00:00 of a wall-clock timestamp, ignoring seconds."""
    return (F.unix_date(F.to_date(ts_ntz)).cast("bigint") * 1440
            + F.hour(ts_ntz) * 60 + F.minute(ts_ntz))


def micros_ordinal(ts_ntz: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp."""
    seconds = F.date_part(F.lit("SECOND"), ts_ntz)
    return minute_ordinal(ts_ntz) * 60_000_000 + (seconds * 1_000_000).cast("bigint")


def ntz_from_micros(micros: Column) -> Column:
    """The wall-clock timestamp that lies so many microseconds after 1970-01-01 00:00."""
    seconds = (micros.cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def minutes_crossed(start: Column, end: Column) -> Column:
    """Number of minute boundaries crossed from ``start`` to ``end`` (negative if reversed)."""
    return minute_ordinal(end) - minute_ordinal(start)


def utc_to_zone(ts_utc_ntz: Column, zone: Column | str) -> Column:
    """Wall-clock time in an IANA zone of a UTC wall-clock timestamp (daylight saving applied)."""
    z = F.lit(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(F.lit("UTC"), z, ts_utc_ntz)


def format_millis(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS.fff`` text of a timestamp without zone."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSS")


def utc_instant(year: int, month: int, day: int, hour: int = 0, minute: int = 0,
                second: int = 0) -> Column:
    """A TIMESTAMP literal for a UTC wall-clock time, independent of the session zone."""
    return F.make_timestamp(F.lit(year), F.lit(month), F.lit(day), F.lit(hour),
                            F.lit(minute), F.lit(second), F.lit("UTC"))
