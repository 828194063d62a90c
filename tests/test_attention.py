import json

import pytest
from pyspark.sql import functions as F

from clickguard.operators import attention, parsing
from tests.helpers import hm

# The worked example: three batches of product events on 2018-06-07 (UTC).
BATCHES = [
    ["g1::3::10::1::2::1528376520000", "g1::1::5::0::0::1528376510000", "g2:: 5 ::0::0::1::1528376530000"],
    ["g1::5::5::1::0::1528376400000"],
    ["g2::0::2.5::1::0::1528376700000", "g1::0::0::0::1::1528376710000"],
]


def scored(spark):
    rows = [(b, i, line.encode()) for b, lines in enumerate(BATCHES) for i, line in enumerate(lines)]
    records = spark.createDataFrame(rows, "batch long, offset long, value binary")
    return attention.score(parsing.parse_product_events(records, keep=("batch", "offset")), keep=("batch", "offset"))


def test_scores(spark):
    got = {(r.batch, r.offset): r.rank for r in scored(spark).collect()}
    expected = {(0, 0): 11.4, (0, 1): 3.8, (0, 2): 5.0, (1, 0): 8.0, (2, 0): 2.5, (2, 1): 1.0}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v)


def test_history_and_totals(spark):
    hist = attention.attention_history(scored(spark), "batch").orderBy("batch", "goodID").collect()
    got = [(r.batch, r.goodID, round(r.nowData, 6), round(r.total, 6), r.times.strftime("%H:%M:%S")) for r in hist]
    assert got == [(0, "g1", 15.2, 15.2, "13:01:50"), (0, "g2", 5.0, 5.0, "13:02:10"),
                   (1, "g1", 8.0, 23.2, "13:01:50"),
                   (2, "g1", 1.0, 24.2, "13:01:50"), (2, "g2", 2.5, 7.5, "13:02:10")]
    totals = {r.goodID: (round(r.total, 6), r.batches) for r in attention.attention_totals(scored(spark), "batch").collect()}
    assert totals == {"g1": (24.2, 3), "g2": (7.5, 2)}


def test_windows_tumbling_and_sliding(spark):
    five = attention.windowed_attention(scored(spark), "5 minutes").collect()
    got = {(r.window_start.strftime("%H:%M"), r.goodID): (round(r.avg, 4), round(r.sum, 4)) for r in five}
    assert got == {("13:00", "g1"): (7.7333, 23.2), ("13:00", "g2"): (5.0, 5.0),
                   ("13:05", "g1"): (1.0, 1.0), ("13:05", "g2"): (2.5, 2.5)}
    sliding = attention.windowed_attention(scored(spark), "5 minutes", "1 minute")
    per_product = {r.goodID: r.s for r in sliding.groupBy("goodID").agg(F.sum("sum").alias("s")).collect()}
    assert per_product["g1"] == pytest.approx(5 * 24.2) and per_product["g2"] == pytest.approx(5 * 7.5)


def plan_of(df):
    """The nodes of the plan in order, the last step first."""
    return df._jdf.queryExecution().executedPlan().toString()


def test_sliding_windows_match_a_loop_and_are_not_grouped(spark):
    minutes = [("a", m) for m in (0, 0, 1, 4, 5, 11, 30)] + [("b", m) for m in (2, 7)]
    rows = [(good, float(i + 1), hm(13, m, 59)) for i, (good, m) in enumerate(minutes)]
    sliding = attention.windowed_attention(spark.createDataFrame(rows, "goodID string, rank double, times timestamp"), "5 minutes", "1 minute")
    want = {}
    for good, rank, times in rows:
        for back in range(5):
            want.setdefault((good, (times.minute - back) % 60), []).append(rank)
    got = {(r.goodID, r.window_start.minute): (r.avg, r.sum) for r in sliding.collect()}
    assert got == {k: (sum(v) / len(v), sum(v)) for k, v in want.items()} and sliding.count() == len(want)
    plan = plan_of(sliding)
    assert -1 < plan.index("Generate explode") < plan.index("Aggregate")


def test_curve_messages_are_made_from_windows_that_are_not_grouped(spark):
    plan = plan_of(attention.window_messages(attention.windowed_attention(scored(spark), "5 minutes", "1 minute")))
    assert -1 < plan.index("Generate explode") < plan.index("Aggregate")


def test_curve_sums_only_after_events_are_dealt_out(spark):
    """No task may hold sums for all the products and minutes in its share of the table."""
    plan = plan_of(attention.window_messages(attention.windowed_attention(scored(spark), "5 minutes", "1 minute")))
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange"):]


def test_message_format_and_escaping(spark):
    rows = [(hm(13, 0), hm(13, 5), "g2", 5.0, 5.0), (hm(13, 0), hm(13, 5), 'sku-"7', 7.733333333333333, 23.2),
            (hm(13, 0), hm(13, 5), "big", 1.0e7, 2.5e-7)]
    windowed = spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, goodID string, avg double, sum double")
    msgs = {json.loads(r.key)["key"]: (r.key, r.value) for r in attention.window_messages(windowed).collect()}
    key, value = msgs["g2"]
    assert key == '{"window":"[2018-06-07 13:00:00, 2018-06-07 13:05:00]","key":"g2"}'
    assert value == '{"window":"[2018-06-07 13:00:00, 2018-06-07 13:05:00]","key":"g2","avg":"5.0","now":"5.0"}'
    quoted_key, quoted_value = msgs['sku-"7']
    assert '"key":"sku-\\"7"' in quoted_key
    assert json.loads(quoted_value)["avg"] == "7.733333333333333"
    big = json.loads(msgs["big"][1])
    assert big["avg"] == "10000000.0" and float(big["now"]) == pytest.approx(2.5e-7)
    assert "E" not in big["now"]


def test_state_messages_share_the_first_seen_window(spark):
    hist = attention.attention_history(scored(spark), "batch")
    msgs = attention.state_messages(hist, "batch").collect()
    g1 = {json.loads(r.value)["window"] for r in msgs if json.loads(r.key)["key"] == "g1"}
    assert g1 == {"[2018-06-07 13:01:50, 2018-06-07 13:06:50]"}
    last = [json.loads(r.value) for r in msgs if r.batch == 2 and json.loads(r.key)["key"] == "g1"][0]
    assert float(last["avg"]) == pytest.approx(24.2) and float(last["now"]) == pytest.approx(1.0)
