"""Milestone text to wall-clock timestamps, and span arithmetic.

Trackers hand out milestone values as text such as
``2024-03-05T09:12:33.120+0100``. A value is read as the wall-clock date-time
before any offset: the offset (``+hhmm``, ``-hhmm``, ``Z``, ...) is ignored,
never applied, so spans are differences of local clock readings. Everything
here is a built-in column expression and does not depend on the session time
zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted milestone form: 4-digit year, then month, day, hour, minute and
# second of 1-2 digits, then a 1-6 digit fraction; optionally followed by any
# text starting with '+', '-' or 'Z', which is ignored.
MILESTONE_FORM = (
    r"(?s)^(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6})(?:[-+Z].*)?\z"
)

_FORM_FROM_YEAR_ONE = MILESTONE_FORM.replace("^(", "^(?!0000)(", 1)

# Nothing but white space, no-break spaces and the like included.
BLANK_FORM = r"(?U)^\s*\z"

# Outcomes of reading one milestone value.
REASON_NULL = "null"
REASON_EMPTY = "empty"
REASON_INVALID_DATE = "invalid_date"
REASON_BAD_FORM = "bad_form"


def _timestamp_of(raw: Column) -> Column:
    """Wall-clock time of a well-formed value; null when it names no real
    date-time (Feb 30, hour 24, second 60, year 0). The text is matched once and
    named once, as nothing named twice is shared inside ``transform_values``."""
    return F.regexp_extract(raw, _FORM_FROM_YEAR_ONE, 1).try_cast("timestamp_ntz")


def parse_milestone(raw: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` of a milestone text, null when malformed."""
    return _timestamp_of(raw)


def milestone_reason(raw: Column) -> Column:
    """Why a milestone value does not parse; null when it parses."""
    return (
        F.when(raw.isNull(), F.lit(REASON_NULL))
        .when(raw.rlike(BLANK_FORM), F.lit(REASON_EMPTY))
        .when(~raw.rlike(MILESTONE_FORM), F.lit(REASON_BAD_FORM))
        .when(_timestamp_of(raw).isNull(), F.lit(REASON_INVALID_DATE))
    )


def is_blank(raw: Column) -> Column:
    """True for a missing, null, empty or white-space-only value."""
    return raw.isNull() | raw.rlike(BLANK_FORM)


def elapsed(start_ts: Column, end_ts: Column) -> Column:
    """Exact duration from start to end as a day-time interval."""
    return end_ts - start_ts


def whole_days(duration: Column) -> Column:
    """Complete 24-hour periods in a duration, truncated toward zero."""
    return F.extract(F.lit("DAY"), duration).cast("int")


def longer_than(duration: Column, min_days: int = 5) -> Column:
    """Strictly longer than ``min_days`` exact days (5 days is not, 5 days
    plus 1 ms is)."""
    return duration > F.make_dt_interval(F.lit(min_days))


def exact_seconds(duration: Column) -> Column:
    """A duration in seconds, to the microsecond. Sums of it don't overflow
    as sums of intervals do after a million spans."""
    def part(name: str) -> Column:
        return F.extract(F.lit(name), duration)

    return (part("DAY") * 86400 + part("HOUR") * 3600 + part("MINUTE") * 60 + part("SECOND")).cast("decimal(18,6)")


def week_of(ts: Column) -> Column:
    """The Monday of a wall-clock time's week."""
    return F.trunc(ts.cast("date"), "week")
