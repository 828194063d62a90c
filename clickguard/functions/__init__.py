"""Column expressions shared by the operators."""

from clickguard.functions.messages import decimal_text, encode_message, window_text
from clickguard.functions.text import (
    decimal_or_null,
    exact_fields,
    int_or_null,
    is_decimal_text,
    is_integer_text,
    java_trim,
    long_or_null,
    split_fields,
)
from clickguard.functions.time import duration_us, ntz_as_utc, utc_text

__all__ = [
    "decimal_or_null",
    "decimal_text",
    "duration_us",
    "encode_message",
    "exact_fields",
    "int_or_null",
    "is_decimal_text",
    "is_integer_text",
    "java_trim",
    "long_or_null",
    "ntz_as_utc",
    "split_fields",
    "utc_text",
    "window_text",
]
