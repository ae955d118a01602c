"""Date arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    regexp_like,
    regexp_replace,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    when,
)

from tagloom.functions.arrays import ColumnOrName

_SECONDS_PER_DAY = 86_400

_ISO_DAY = r"\d{4}-\d\d-\d\d"
_ISO_TIME = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_ISO_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def recency_cutoff(as_of: ColumnOrName, max_age_days: int) -> Column:
    """Return the inclusive recency cutoff: midnight UTC, ``max_age_days`` before ``as_of``."""
    epoch_days = unix_date(date_sub(as_of, max_age_days)).cast("long")
    return timestamp_seconds(epoch_days * _SECONDS_PER_DAY)


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 date or datetime as a timestamp, defaulting to UTC. Return null if invalid."""

    def append_if_matches(pattern: str, suffix: str) -> Column:
        return when(regexp_like(text, lit(rf"^{pattern}\z")), concat(text, lit(suffix)))

    with_zone = coalesce(
        append_if_matches(_ISO_DAY + _ISO_TIME + _ISO_ZONE, ""),
        append_if_matches(_ISO_DAY + _ISO_TIME, "Z"),
        append_if_matches(_ISO_DAY, "T00:00Z"),
    )
    # Spark only parses a time zone that follows seconds, so add them if missing.
    return regexp_replace(with_zone, r"^(.{16})(?!:)", "$1:00").try_cast("timestamp")
