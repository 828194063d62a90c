"""Small input builders shared by the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
PRODUCT_DAY = datetime(2018, 6, 7, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def visits(spark, rows):
    """Typed visits from ``(id, name, second)`` tuples."""
    data = [(i, uid, name, at(sec)) for i, (uid, name, sec) in enumerate(rows)]
    return spark.createDataFrame(data, "line_no long, id int, name string, timestamp timestamp")


def names(spark, values):
    return spark.createDataFrame([(v,) for v in values], "blackName string")


def table(spark, rows):
    return spark.createDataFrame(rows, "black_id int, black_name string")


def hm(hour: int, minute: int, second: int = 0) -> datetime:
    return PRODUCT_DAY.replace(hour=hour, minute=minute, second=second)
