"""Parsing of capture ids and scheduled start times.

Both texts carry an explicit ``Z``; they are parsed as UTC instants whatever
the session time zone, and anything that is not exactly such a valid time
(``manual_upload``, ``20250230T120000Z``, a missing ``Z``) gives NULL rather
than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Capture id layout, e.g. 20250115T120000Z.
CAPTURE_ID_PATTERN = r"^[0-9]{8}T[0-9]{6}Z$"
CAPTURE_ID_FORMAT = "yyyyMMdd'T'HHmmssX"
CAPTURE_ID_TEXT_FORMAT = "yyyyMMdd'T'HHmmss'Z'"

# Scheduled start layout, e.g. 2025-01-15T19:30:00Z.
COMMENCE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
COMMENCE_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"

# Epoch used as the high-water mark of an empty fact.
EPOCH = "1970-01-01 00:00:00"

# Calendar of the date dimension.
CALENDAR_START = "2025-01-01"
CALENDAR_END = "2027-12-31"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def capture_ts(snapshot_time: Column | str) -> Column:
    """The capture id as a UTC timestamp (whole seconds), NULL when it is not a valid one."""
    s = _c(snapshot_time)
    return F.when(s.rlike(CAPTURE_ID_PATTERN), F.try_to_timestamp(s, F.lit(CAPTURE_ID_FORMAT)))


def commence_ts(commence_time: Column | str) -> Column:
    """A ``YYYY-MM-DDTHH:MM:SSZ`` start time as a UTC timestamp, NULL when invalid."""
    s = _c(commence_time)
    return F.when(s.rlike(COMMENCE_PATTERN), F.try_to_timestamp(s, F.lit(COMMENCE_FORMAT)))


def epoch() -> Column:
    return F.to_timestamp(F.lit(EPOCH))


def utc_date(ts: Column | str) -> Column:
    """Calendar day of an instant; the session zone is UTC (see :func:`oddsforge.session.prepare`)."""
    return F.to_date(_c(ts))
