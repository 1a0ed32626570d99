"""Parsing of load times stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted load-time forms, both read as UTC:
#   2026-03-04T12:33:10.123456+00:00  (fraction optional, 1 to 6 digits)
#   2026-03-04 12:33:10
LOAD_TIME = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
             r"(?:T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\+00:00| [0-9]{2}:[0-9]{2}:[0-9]{2})\z")


def parse_utc_text(c: Column | str) -> Column:
    """Timestamp without zone from a UTC load-time text; null when the text
    has another form or names no real time (month 13, hour 99, Feb 30,
    second 60).

    One anchored pattern check fixes the form; Spark's own string to
    timestamp cast then reads it (the zone, always +00:00 here, is dropped)
    and yields null for a calendar-invalid value.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(LOAD_TIME), c.try_cast("timestamp_ntz"))
