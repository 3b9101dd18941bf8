"""The source's 12-hour date text in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, then hours 12, 01 .. 11, minutes and seconds, then AM or PM.
TWELVE_HOUR_TEXT = r"^(\d{4})-(\d{2})-(\d{2}) (0[1-9]|1[0-2]):(\d{2}):(\d{2}) (AM|PM)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_12h(ts) -> Column:
    """Format a timestamp as 'yyyy-MM-dd hh:mm:ss AM/PM', seconds truncated."""
    seconds = F.unix_seconds(_col(ts))
    day = F.floor(seconds / 86400)
    rest = (seconds - day * 86400).cast("int")
    hour = F.floor(rest / 3600).cast("int")
    two = lambda n: F.lpad(n.cast("int").cast("string"), 2, "0")
    clock = F.concat_ws(":", two((hour + 11) % 12 + 1), two(F.floor(rest / 60) % 60), two(rest % 60))
    date = F.date_from_unix_date(day.cast("int")).cast("string")
    return F.concat(date, F.lit(" "), clock, F.when(hour < 12, " AM").otherwise(" PM"))


def parse_12h(text) -> Column:
    """Parse the 12-hour text back to a timestamp; null when it does not match."""
    part = lambda i: F.regexp_extract(_col(text), TWELVE_HOUR_TEXT, i)
    number = lambda i: part(i).try_cast("int")
    hour = number(4) % 12 + F.when(part(7) == "PM", 12).otherwise(0)
    return F.try_make_timestamp(number(1), number(2), number(3), hour, number(5), number(6), F.lit("UTC"))
