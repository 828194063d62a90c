"""JSON messages for the attention dashboard topic.

A message has a key ``{"window":W,"key":G}`` and a value
``{"window":W,"key":G,"avg":A,"now":S}``.  Every member is a string, members keep this
order, there are no spaces, and ``to_json`` applies standard escaping.  ``W`` is
``[yyyy-MM-dd HH:mm:ss, yyyy-MM-dd HH:mm:ss]`` in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickguard.functions.time import utc_text


def window_text(start: Column | str, end: Column | str) -> Column:
    """``[start, end]`` as UTC text."""
    return F.concat(F.lit("["), utc_text(start), F.lit(", "), utc_text(end), F.lit("]"))


def decimal_text(x: Column | str) -> Column:
    """A double as plain decimal text, never in exponent form.

    Values between 1e-3 and 1e7 use the shortest text that reads back to the same double
    (``5.0``, ``7.733333333333333``); others are written with enough fixed digits.
    """
    c = F.col(x) if isinstance(x, str) else x
    fixed = F.regexp_replace(F.regexp_replace(F.format_string("%.20f", c), "0+$", ""), r"\.$", ".0")
    plain = (F.abs(c) >= F.lit(1e-3)) & (F.abs(c) < F.lit(1e7)) | (c == F.lit(0.0))
    return F.when(plain, c.cast("string")).otherwise(fixed)


def encode_message(start: Column | str, end: Column | str, key: Column | str,
                   avg: Column | str, now: Column | str) -> tuple[Column, Column]:
    """The (key, value) JSON strings for one product and window."""
    w = window_text(start, end)
    g = F.col(key) if isinstance(key, str) else key
    k = F.to_json(F.struct(w.alias("window"), g.alias("key")))
    v = F.to_json(F.struct(w.alias("window"), g.alias("key"),
                           decimal_text(avg).alias("avg"), decimal_text(now).alias("now")))
    return k, v
