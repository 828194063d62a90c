import pytest
from pyspark.sql import functions as F

from clickguard.functions import (
    decimal_text,
    duration_us,
    int_or_null,
    java_trim,
    long_or_null,
    utc_text,
)
from tests.helpers import at


def test_number_checks(spark):
    # "\xa07" starts with a no-break space, which is not padding.
    texts = ["7", " +7 ", "\t-0007\n", "7.0", "1e3", "", " ", "9223372036854775807", "9223372036854775808",
             "2147483647", "2147483648", "\xa07", "7\u0085"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", int_or_null("t").alias("i"), long_or_null("t").alias("l"), java_trim("t").alias("j")).collect()
    got = {r.t: (r.i, r.l, r.j) for r in rows}
    assert got[" +7 "] == (7, 7, "+7") and got["\t-0007\n"] == (-7, -7, "-0007")
    assert got["7.0"][:2] == (None, None) and got["1e3"][:2] == (None, None)
    assert got["9223372036854775807"] == (None, 9223372036854775807, "9223372036854775807")
    assert got["9223372036854775808"][:2] == (None, None)
    assert got["2147483647"][0] == 2147483647 and got["2147483648"][0] is None
    assert got["\xa07"][:2] == (None, None) and got["7\u0085"][:2] == (None, None)


def test_decimal_text_and_utc_text(spark):
    df = spark.createDataFrame([(5.0,), (7.733333333333333,), (1e7,), (2.5e-7,), (-0.0,), (123456789.125,)], "x double")
    texts = [r.t for r in df.select(decimal_text("x").alias("t")).collect()]
    assert texts[:2] == ["5.0", "7.733333333333333"]
    assert all("E" not in t for t in texts)
    assert [float(t) for t in texts] == pytest.approx([5.0, 7.733333333333333, 1e7, 2.5e-7, 0.0, 123456789.125])
    ts = spark.createDataFrame([(at(3661.5),)], "ts timestamp").select(utc_text("ts").alias("u")).first().u
    assert ts == "2024-01-01 01:01:01"


def test_duration_us():
    assert duration_us("30 seconds") == 30_000_000 and duration_us("1 minute") == 60_000_000
    assert duration_us("5 minutes") == 300_000_000 and duration_us("250 milliseconds") == 250_000
    with pytest.raises(ValueError):
        duration_us("soon")
