"""Streaming jobs over folders of replay files, one file per micro-batch."""

import time

import pytest
from pyspark.sql import functions as F

from clickguard.plans.bans import seed_table
from clickguard.streaming import jobs
from tests.helpers import at, names
from tests.test_attention import BATCHES

LINES = "value string, timestamp timestamp"


def add_file(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def replay(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def run_to_end(query):
    query.awaitTermination()
    assert query.exception() is None


def test_append_mode_drops_late_lines(spark, scratch):
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    add_file(spark, src, [("3 carol", at(s)) for s in range(9)], LINES)
    add_file(spark, src, [("5 erin", at(60))], LINES)
    add_file(spark, src, [("5 erin", at(61))], LINES)
    add_file(spark, src, [("3 carol", at(9))], LINES)
    q = jobs.offenders_stream(replay(spark, src, LINES), names(spark, []), out, ckpt, threshold=1,
                              trigger={"availableNow": True})
    run_to_end(q)
    assert [(r.name, r["count"]) for r in spark.read.parquet(out).collect()] == [("carol", 9)]


def test_ban_feedback_appends_each_pair_once(spark, scratch):
    src = f"{scratch}/in"
    table_path = seed_table(spark.createDataFrame([(2, "bob")], "black_id int, black_name string"), f"{scratch}/bl")
    add_file(spark, src, [("1 alice", at(s)) for s in range(10)] + [("2 bob", at(s)) for s in range(12)], LINES)
    add_file(spark, src, [("5 erin", at(60))], LINES)
    add_file(spark, src, [("1 alice", at(70 + s)) for s in range(10)] + [("5 erin", at(130))], LINES)

    def start():
        return jobs.ban_visitors(replay(spark, src, LINES), table_path, f"{scratch}/bans", f"{scratch}/ckpt",
                                 trigger={"availableNow": True})

    for q in start():
        run_to_end(q)
    rows = sorted((r.black_id, r.black_name) for r in spark.read.parquet(table_path).collect())
    assert rows == [(1, "alice"), (2, "bob")]
    for q in start():
        run_to_end(q)
    assert spark.read.parquet(table_path).count() == 2


def test_fresh_list_is_read_every_batch(spark, scratch):
    src, lists, out = f"{scratch}/in", f"{scratch}/lists", f"{scratch}/out"
    spark.createDataFrame([("nobody",)], "value string").write.text(f"{lists}/a")
    add_file(spark, src, [("1 ann", at(0)), ("2 bo", at(1))], LINES)

    def read_list():
        return spark.read.option("recursiveFileLookup", "true").text(lists).select(F.col("value").alias("blackName"))

    def run():
        run_to_end(jobs.filter_visits_fresh_list(replay(spark, src, LINES), read_list, out, f"{scratch}/ckpt",
                                                 trigger={"availableNow": True}))

    run()
    spark.createDataFrame([("ann",)], "value string").write.text(f"{lists}/b")
    add_file(spark, src, [("1 ann", at(2)), ("2 bo", at(3))], LINES)
    run()
    got = sorted((r.name, r.epoch) for r in spark.read.parquet(out).collect())
    assert got == [("ann", 0), ("bo", 0), ("bo", 1)]


PRODUCTS = "value binary"


def product_folder(spark, folder, batches):
    for lines in batches:
        add_file(spark, folder, [(line.encode(),) for line in lines], PRODUCTS)


@pytest.mark.parametrize("mode", ["update", "append"])
def test_tracker_follows_the_worked_example(spark, scratch, mode):
    src, out = f"{scratch}/in", f"{scratch}/out"
    product_folder(spark, src, BATCHES)
    q = jobs.track_attention(replay(spark, src, PRODUCTS), out, f"{scratch}/ckpt", expiry="none",
                             trigger={"availableNow": True}, output_mode=mode)
    run_to_end(q)
    rows = spark.read.parquet(out).orderBy("epoch", "goodID").collect()
    got = [(r.epoch, r.goodID, round(r.nowData, 6), round(r.total, 6), r.times.strftime("%H:%M:%S")) for r in rows]
    assert got == [(0, "g1", 15.2, 15.2, "13:01:50"), (0, "g2", 5.0, 5.0, "13:02:10"),
                   (1, "g1", 8.0, 23.2, "13:01:50"),
                   (2, "g1", 1.0, 24.2, "13:01:50"), (2, "g2", 2.5, 7.5, "13:02:10")]


def wait_for(predicate, seconds):
    deadline = time.time() + seconds
    while time.time() < deadline:
        if predicate():
            return True
        time.sleep(0.5)
    return False


@pytest.mark.parametrize("expiry, expired", [("first_batch", {"once"}), ("lifetime", {"once", "twice"})])
def test_expiry_policies(spark, scratch, expiry, expired):
    src, out = f"{scratch}/in", f"{scratch}/out"
    line = "{}::1::0::0::0::1528376520000"
    add_file(spark, src, [(line.format("once").encode(),), (line.format("twice").encode(),)], PRODUCTS)
    q = jobs.track_attention(replay(spark, src, PRODUCTS), out, f"{scratch}/ckpt", timeout="3 seconds",
                             expiry=expiry, trigger={"processingTime": "500 milliseconds"})
    try:
        assert wait_for(lambda: q.lastProgress is not None and q.lastProgress["batchId"] >= 0, 60)
        add_file(spark, src, [(line.format("twice").encode(),)], PRODUCTS)

        def zero_rows():
            try:
                rows = spark.read.parquet(out).where(F.col("times").isNull()).collect()
            except Exception:
                return set()
            return {r.goodID for r in rows}

        wait_for(lambda: zero_rows() >= expired, 30)
        time.sleep(4)
        assert zero_rows() == expired
    finally:
        q.stop()
    for r in spark.read.parquet(out).where(F.col("times").isNull()).collect():
        assert (r.nowData, r.total) == (0.0, 0.0)


def test_sliding_stream_emits_changed_windows_only(spark, scratch):
    """Products are made up for the test; the late event comes two days after its window began."""
    src, out = f"{scratch}/in", f"{scratch}/out"
    first = 1528329590000  # ten seconds before midnight
    for turn, events in enumerate(([("a", 0), ("b", 0), ("a", 172_800_000)], [("a", 60_000)])):
        product_folder(spark, src, [[f"{good}::10::0::0::0::{first + ms}" for good, ms in events]])
        query = jobs.windowed_attention(replay(spark, src, PRODUCTS), out, f"{scratch}/ckpt", "5 minutes", "1 minute", trigger={"availableNow": True})
        run_to_end(query)
        assert not query.lastProgress["stateOperators"]
    rows = spark.read.parquet(out).where("epoch = 1").orderBy("window_start").collect()
    assert [(r.goodID, r.sum, r.avg) for r in rows] == [("a", 16.0, 8.0)] * 4 + [("a", 8.0, 8.0)]


def test_scripted_ban_scenario(spark, scratch):
    src = f"{scratch}/in"
    table_path = seed_table(spark.createDataFrame([(2, "bob")], "black_id int, black_name string"), f"{scratch}/bl")

    def visit(uid, name, seconds):
        return [(f"{uid} {name}", at(s)) for s in seconds]

    steps = [
        visit(1, "alice", range(10)) + visit(3, "carol", range(9)) + visit(4, "dave", range(25, 35))
        + visit(2, "bob", range(12)),
        visit(2, "bob", [300]),                       # blocked: moves no watermark
        visit(5, "erin", [59]),
        visit(5, "erin", [60]),                       # closes [0, 30): alice has exactly 10
        visit(3, "carol", [9]) + visit(1, "alice", range(60, 72)) + visit(9, "alice", range(60, 72)),
        visit(5, "erin", [150]),
    ]
    for rows in steps:                                # each step is processed before the next arrives
        add_file(spark, src, rows, LINES)
        for q in jobs.ban_visitors(replay(spark, src, LINES), table_path, f"{scratch}/bans", f"{scratch}/ckpt",
                                   trigger={"availableNow": True}):
            run_to_end(q)
    rows = sorted((r.black_id, r.black_name) for r in spark.read.parquet(table_path).collect())
    assert rows == [(1, "alice"), (2, "bob")]


def test_tracker_replay_totals_equal_table_scores(spark):
    from clickguard.plans import attention as attention_plans
    from clickguard.plans import streams as stream_plans
    from tests.conftest import data_folder

    folder = data_folder("0.001")
    tracked = stream_plans.attention_expiry_stream(spark, folder).where(F.col("times").isNotNull())
    last = {r.goodID: r.total for r in tracked.groupBy("goodID").agg(F.max("total").alias("total")).collect()}
    scores = attention_plans.attention_score(spark, folder).groupBy("goodID").agg(F.sum("rank").alias("s"))
    want = {r.goodID: r.s for r in scores.collect()}
    assert last.keys() == want.keys()
    for g, total in last.items():
        assert total == pytest.approx(want[g], rel=1e-9, abs=1e-6)


def test_combine_batches_sums_per_product():
    import pandas as pd

    from clickguard.streaming.state import combine_batches

    t = pd.Timestamp("2024-01-01 00:00:00")
    chunks = [pd.DataFrame({"goodID": ["a", "b", "a"], "rank": [1.0, 2.0, 3.0],
                            "times": [t + pd.Timedelta(seconds=5), t, t]}),
              pd.DataFrame({"goodID": [], "rank": [], "times": pd.Series([], dtype="datetime64[ns]")}),
              pd.DataFrame({"goodID": ["a"], "rank": [-0.5], "times": [t - pd.Timedelta(seconds=1)]})]
    out = pd.concat(list(combine_batches(iter(chunks))))
    assert list(out.columns) == ["goodID", "rank", "times"]
    assert out.groupby("goodID")["rank"].sum().to_dict() == {"a": 3.5, "b": 2.0}
    assert out.groupby("goodID")["times"].min()["a"] == t - pd.Timedelta(seconds=1)


def test_fail_mode_stops_the_stream(spark, scratch):
    # Made-up lines for the test; the second is deliberately malformed.
    src = f"{scratch}/in"
    add_file(spark, src, [("1 ann", at(0)), ("not a visit", at(1))], LINES)
    q = jobs.filter_visits_by_list(replay(spark, src, LINES), names(spark, []), f"{scratch}/out", f"{scratch}/ckpt",
                                   trigger={"availableNow": True}, on_error="fail")
    with pytest.raises(Exception):
        q.awaitTermination()
    assert q.exception() is not None


def test_file_filter_resumes_without_losing_or_repeating_rows(spark, scratch):
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    listed = names(spark, ["bo"])

    def run():
        run_to_end(jobs.filter_visits_by_list(replay(spark, src, LINES), listed, out, ckpt,
                                              trigger={"availableNow": True}))

    add_file(spark, src, [("1 ann", at(0)), ("2 bo", at(1)), ("1 ann", at(2))], LINES)
    run()
    run()
    add_file(spark, src, [("3 cy", at(3)), ("1 ann", at(4))], LINES)
    run()
    got = sorted((r.id, r.name) for r in spark.read.parquet(out).collect())
    assert got == [(1, "ann"), (1, "ann"), (1, "ann"), (3, "cy")]
