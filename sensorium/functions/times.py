"""Event-time parsing for the three dataset kinds.

Each parser is strict: text that does not match the kind's format, or names a
date that does not exist, gives NULL instead of a guess.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with optional fraction and a zone of Z or +hh:mm / -hh:mm.
ISO8601_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"
# Taxi trip times: yyyy-MM-dd HH:mm:ss in UTC.
TAXI_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Whole epoch seconds.
EPOCH_SECONDS_PATTERN = r"^[+-]?[0-9]+$"


def _prepare(text: Column | str, allow_spaces: bool) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    return F.trim(text) if allow_spaces else text


def parse_iso8601(text: Column | str, allow_spaces: bool = False) -> Column:
    """ISO-8601 text (``2015-01-15T00:00:01.000Z``, ``...+08:00``) as a TIMESTAMP."""
    t = _prepare(text, allow_spaces)
    return F.when(t.rlike(ISO8601_PATTERN), t.try_cast("timestamp"))


def parse_taxi_time(text: Column | str, allow_spaces: bool = False) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text, read as UTC, as a TIMESTAMP."""
    t = _prepare(text, allow_spaces)
    # The explicit zone makes the result independent of the session time zone.
    return F.when(t.rlike(TAXI_TIME_PATTERN),
                  F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))


def parse_epoch_seconds(text: Column | str, allow_spaces: bool = False) -> Column:
    """Whole epoch seconds, as text, as a TIMESTAMP."""
    t = _prepare(text, allow_spaces)
    return F.when(t.rlike(EPOCH_SECONDS_PATTERN), F.timestamp_seconds(t.try_cast("bigint")))
