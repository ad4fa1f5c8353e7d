"""Text and time column expressions used by validation and the writers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a message: the characters Python's
# str.strip() treats as whitespace, U+0009-000D, U+001C-0020, U+0085, U+00A0,
# U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000.
OUTER_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Accepted event-time text: date, 'T' or space, time, optional fraction of up
# to six digits, optional 'Z' or +HH:MM / -HH:MM offset.
EVENT_TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
OFFSET_PATTERN = r"([+-])(\d{2}):(\d{2})\z"

# Text layout of a timestamp rendered in UTC, e.g. 2025-07-01T00:36:52.692641+00:00.
UTC_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"


def strip_outer_whitespace(col: Column) -> Column:
    """Remove the outer whitespace characters from a string column."""
    return F.btrim(col, F.lit(OUTER_WHITESPACE))


def as_utc(ts: Column) -> Column:
    """Shift an instant so that rendering it in the session zone shows UTC wall time."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_text(ts: Column) -> Column:
    """Render a timestamp as ISO text in UTC with microseconds and '+00:00'."""
    return F.date_format(as_utc(ts), UTC_TEXT_FORMAT)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.to_date(as_utc(ts))


def parse_event_time(text: Column) -> Column:
    """Read client event-time text; null unless it has the ISO form and a valid date.

    Text without an offset is read as UTC, whatever the session time zone. The offset is
    subtracted here, since Spark itself reads none beyond 18 hours.
    """
    part = lambda i: F.regexp_extract(text, OFFSET_PATTERN, i)
    minutes = F.when(part(1) == "", 0).otherwise(
        F.concat(part(1), part(2)).try_cast("int") * 60 + F.concat(part(1), part(3)).try_cast("int"))
    local = F.concat(F.regexp_replace(text, r"(Z|[+-]\d{2}:\d{2})\z", ""), F.lit("+00:00")).try_cast("timestamp")
    return F.when(text.rlike(EVENT_TIME_PATTERN), F.timestamp_add("MINUTE", -minutes, local))


def stable_uuid(namespace: str, key: Column) -> Column:
    """A UUID-shaped id from md5(namespace:key), identical on every rerun."""
    h = F.md5(F.concat(F.lit(namespace + ":"), key.cast("string")))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
