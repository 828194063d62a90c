"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_as_utc(ts: Column | str) -> Column:
    """Read a wall-clock ``timestamp_ntz`` as a UTC instant."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                            F.date_part(F.lit("SECOND"), c), F.lit("UTC"))


def utc_text(ts: Column | str) -> Column:
    """An instant as UTC wall-clock text to the second, whatever the session time zone.

    The text is that of a timestamp without a zone, so no zone's daylight-saving gap can shift it.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    since = F.make_dt_interval(secs=F.unix_seconds(c).cast("decimal(18,6)"))
    return F.substring((F.expr("timestamp_ntz'1970-01-01 00:00:00'") + since).cast("string"), 1, 19)


_UNITS = {"microsecond": 1, "millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000,
          "hour": 3_600_000_000, "day": 86_400_000_000}


def duration_us(text: str) -> int:
    """``"30 seconds"`` -> 30000000 (microseconds)."""
    m = re.fullmatch(r"\s*(\d+)\s*(microsecond|millisecond|second|minute|hour|day)s?\s*", text)
    if not m:
        raise ValueError(f"not a duration: {text!r}")
    return int(m.group(1)) * _UNITS[m.group(2)]
