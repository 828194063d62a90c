"""Text splitting and strict number parsing, as JVM-side column expressions.

Line formats in this domain split on a fixed separator and then drop trailing empty
fields, so ``"5 dave "`` is two fields and ``"a,b,,"`` is two words.  An empty line is
one empty field; a line made only of separators has no field at all.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters up to U+0020 count as surrounding whitespace when a number is read.
_BLANKS = "".join(chr(code) for code in range(0x21))
# Accepted number texts: optional sign and ASCII digits; doubles may add a fraction and an
# exponent.  Words such as inf or NaN and hexadecimal forms are not numbers here.  Either
# may be padded with characters up to U+0020, which Spark's casts strip.  ``\z`` anchors at
# the very end (``$`` would also match before a final line terminator).
_PAD = r"[\x00-\x20]*"
_INTEGER = rf"^{_PAD}[+-]?[0-9]+{_PAD}\z"
_DECIMAL = rf"^{_PAD}[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?{_PAD}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(value: Column | str, sep: str) -> Column:
    """Split ``value`` at every ``sep`` and drop trailing empty fields."""
    value = _col(value)
    pattern = re.escape(sep)
    if len(sep) == 1:
        # One-character separator: trailing empty fields are exactly trailing separators.
        body = F.rtrim(value, F.lit(sep))
        return (F.when(value == "", F.array(F.lit("")))
                .when(body == "", F.array().cast("array<string>"))
                .otherwise(F.split(body, pattern, -1)))
    parts = F.split(value, pattern, -1)
    last = F.array_max(F.transform(parts, lambda x, i: F.when(x == "", F.lit(0)).otherwise(i + 1)))
    return F.when(value == "", parts).otherwise(F.slice(parts, F.lit(1), last))


def exact_fields(value: Column | str, sep: str, n: int) -> tuple[Column, Column]:
    """``(ok, parts)``: whether ``value`` has exactly ``n`` fields once trailing empty fields
    are dropped, and its raw parts (fields ``0 .. n-1`` are ``parts[i]`` when ``ok``).

    Equivalent to ``size(split_fields(value, sep)) == n``, but checks the n-th part and
    what follows it instead of rebuilding the array.
    """
    value = _col(value)
    parts = F.split(value, re.escape(sep), -1)
    tail = F.slice(parts, F.lit(n + 1), F.greatest(F.size(parts) - F.lit(n), F.lit(0)))
    ok = (F.size(parts) >= n) & (F.get(parts, n - 1) != "") & (F.array_join(tail, "") == "")
    return ok, parts


def java_trim(text: Column | str) -> Column:
    """Strip characters up to U+0020 from both ends."""
    return F.btrim(_col(text), F.lit(_BLANKS))


def is_integer_text(text: Column | str) -> Column:
    """Whether ``text`` is a decimal integer, possibly padded with whitespace."""
    return _col(text).rlike(_INTEGER)


def is_decimal_text(text: Column | str) -> Column:
    """Whether ``text`` is a decimal number (sign, fraction, exponent), possibly padded."""
    return _col(text).rlike(_DECIMAL)


def int_or_null(text: Column | str) -> Column:
    """The 32-bit integer written by ``text`` (padding stripped), else null."""
    return F.when(is_integer_text(text), _col(text).try_cast("int"))


def long_or_null(text: Column | str) -> Column:
    """The 64-bit integer written by ``text`` (padding stripped), else null."""
    return F.when(is_integer_text(text), _col(text).try_cast("bigint"))


def decimal_or_null(text: Column | str) -> Column:
    """The double written by ``text`` (padding stripped), else null."""
    return F.when(is_decimal_text(text), _col(text).try_cast("double"))
