"""Parsing raw visit lines, word lines and product-topic records into typed rows.

Every parser is a projection of native column expressions, so it runs inside
whole-stage code generation and works on streams as on tables.  A parser either drops
malformed input (``on_error="drop"``), stops the job on the first one
(``on_error="fail"``), or, through the ``*_problems`` functions, lists it with a reason
for a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickguard.functions.text import (
    decimal_or_null,
    exact_fields,
    int_or_null,
    long_or_null,
    split_fields,
)

VISIT_SEPARATOR = " "
WORD_SEPARATOR = ","
PRODUCT_SEPARATOR = "::"
PRODUCT_FIELDS = ("goodID", "browNum", "stayTime", "isColl", "buyNum", "times")

# A whole valid product payload: the product id up to the first "::", four padded decimal
# numbers and a padded integer, then nothing but empty fields.
_PAD = r"[\x00-\x20]*"
_NUM = rf"{_PAD}[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?{_PAD}"
_INT = rf"{_PAD}[+-]?[0-9]+{_PAD}"
VALID_PRODUCT_LINE = rf"^(?:[^:]++|:(?!:))*+::{_NUM}::{_NUM}::{_NUM}::{_NUM}::{_INT}(?:::)*\z"


def _around(df: DataFrame, value_col: str, new: list[Column]) -> list[Column]:
    """Input columns with ``value_col`` replaced by ``new``."""
    out: list[Column] = []
    for c in df.columns:
        out.extend(new if c == value_col else [F.col(c)])
    return out


def _check(valid: Column, what: str, value: Column, on_error: str) -> Column:
    if on_error == "drop":
        return valid
    if on_error == "fail":
        return F.when(valid, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit(f"malformed {what}: "), F.coalesce(value, F.lit("null")))))
    raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")


# ---------------------------------------------------------------- visits

def _visit_parts(value: Column) -> tuple[Column, Column, Column]:
    fields = split_fields(value, VISIT_SEPARATOR)
    return F.size(fields), int_or_null(F.get(fields, 0)), F.get(fields, 1)


def parse_visits(lines: DataFrame, value_col: str = "value", on_error: str = "drop") -> DataFrame:
    """Lines ``<id> <name>`` to ``id int, name string`` in place of ``value``.

    A line splits at each single space; after dropping trailing empty fields exactly two
    must remain.  The first, stripped of whitespace, must be a 32-bit integer; the second
    is the name, unchanged.  Other columns (``line_no``, ``timestamp``) pass through.

    Validity is checked on the raw line and the projection only casts, so the cheap
    filter runs first and the typed columns are built once, for kept lines only.
    """
    value = F.col(value_col)
    two, parts = exact_fields(value, VISIT_SEPARATOR, 2)
    valid = two & int_or_null(F.get(parts, 0)).isNotNull()
    kept = lines.where(_check(valid, "visit line", value, on_error))
    typed = [F.get(parts, 0).try_cast("int").alias("id"), F.get(parts, 1).alias("name")]
    return kept.select(_around(lines, value_col, typed))


def visit_line_reason(value: Column) -> Column:
    """Why a visit line is malformed ('field_count' or 'bad_id'), or null when it is valid."""
    n, uid, _ = _visit_parts(value)
    return F.when(n != 2, F.lit("field_count")).when(uid.isNull(), F.lit("bad_id"))


def visit_line_problems(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """The malformed visit lines, with ``reason`` 'field_count' or 'bad_id'."""
    return (lines.select(*lines.columns, visit_line_reason(F.col(value_col)).alias("reason"))
            .where(F.col("reason").isNotNull()))


# ---------------------------------------------------------------- words

def tokenize(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per word of comma-separated lines, with its 1-based ``position``.

    Words stay as written: no trimming, case folding or Unicode normalization.  An empty
    line gives one empty word; a line of commas gives none.
    """
    rest = [c for c in lines.columns if c != value_col]
    exploded = lines.select(*rest, F.posexplode(split_fields(F.col(value_col), WORD_SEPARATOR))
                            .alias("_pos", "word"))
    out: list[Column] = []
    for c in lines.columns:
        if c == value_col:
            out += [(F.col("_pos") + 1).cast("int").alias("position"), F.col("word")]
        else:
            out.append(F.col(c))
    return exploded.select(out)


# ---------------------------------------------------------------- product events

def decode_payload(records: DataFrame, value_col: str = "value") -> DataFrame:
    """The message payload as UTF-8 text, in place of the bytes."""
    return records.withColumn(value_col, F.col(value_col).cast("string"))


def _product_parts(text: Column) -> tuple[Column, list[Column]]:
    fields = split_fields(text, PRODUCT_SEPARATOR)
    typed = [F.get(fields, 0)]
    typed += [decimal_or_null(F.get(fields, i)) for i in range(1, 5)]
    typed.append(long_or_null(F.get(fields, 5)))
    return F.size(fields), typed


def parse_product_events(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset"),
                         value_col: str = "value", on_error: str = "drop") -> DataFrame:
    """Topic records to product events ``goodID, browNum, stayTime, isColl, buyNum, times``.

    The payload (bytes or text) splits at ``::``; after dropping trailing empty fields it
    must have six.  Fields 2 to 5 are decimal numbers read as doubles, field 6 a 64-bit
    count of epoch milliseconds; numbers may carry surrounding whitespace.  ``goodID`` is
    kept exactly as written.  No range checks: negative values stay.  With ``on_error="null"`` an invalid record
    stays as a row whose fields are all null.
    """
    text = F.col(value_col).cast("string")
    parts = F.split(text, PRODUCT_SEPARATOR, -1)
    valid = _valid_product(text)
    if on_error == "null":
        parts = F.when(valid, parts)
        kept = records
    else:
        kept = records.where(_check(F.coalesce(valid, F.lit(False)), "product event", text, on_error))
    numbers = [F.get(parts, i).try_cast("double").alias(name)
               for i, name in enumerate(PRODUCT_FIELDS[1:5], start=1)]
    millis = F.get(parts, 5).try_cast("bigint")
    times = F.timestamp_micros(F.try_multiply(millis, F.lit(1000)))
    return kept.select(*[F.col(k) for k in keep], F.get(parts, 0).alias("goodID"), *numbers,
                       times.alias("times"))


def _valid_product(text: Column) -> Column:
    """Whether a product payload (as text) is a valid event; null for a null payload."""
    millis = F.get(F.split(text, PRODUCT_SEPARATOR, -1), 5)
    return text.rlike(VALID_PRODUCT_LINE) & millis.try_cast("bigint").isNotNull()


def product_record_reason(text: Column) -> Column:
    """Why a product payload (as text) is not a valid event, or null when it is valid:
    'null_value', 'field_count' (other than six fields) or 'bad_number'."""
    n, typed = _product_parts(text)
    numbers_ok = typed[1].isNotNull()
    for c in typed[2:]:
        numbers_ok = numbers_ok & c.isNotNull()
    return (F.when(text.isNull(), F.lit("null_value"))
            .when(n != 6, F.lit("field_count"))
            .when(~numbers_ok, F.lit("bad_number")))


def product_record_problems(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset"),
                            value_col: str = "value") -> DataFrame:
    """Records that are not valid product events, with ``value`` as text and a ``reason``:
    'null_value', 'field_count' (other than six fields) or 'bad_number'.

    Valid records are left out by their whole line first, so only the others are taken apart."""
    text = F.col(value_col).cast("string")
    invalid = records.where(~F.coalesce(_valid_product(text), F.lit(False)))
    return (invalid.select(*[F.col(k) for k in keep], text.alias(value_col),
                           product_record_reason(text).alias("reason"))
            .where(F.col("reason").isNotNull()))
