"""Product attention: score events, track running state, window it, and encode messages.

The score of one event is ``0.8*browNum + 0.6*stayTime + 1.0*isColl + 1.0*buyNum``, in
double arithmetic evaluated left to right, with no range checks.  It is a weighted
engagement score, not a position.

The table forms here mirror the streaming tracker of ``clickguard.streaming.state`` with
an explicit batch column standing in for micro-batches: per product and batch the
batch's score (``nowData``), the running ``total`` since the product was first seen, and
``times``, the earliest event time of the product's first batch, frozen afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickguard.functions.messages import encode_message
from clickguard.functions.time import duration_us

# Weights of views, dwell seconds, favouriting and purchases in the attention score.
DEFAULT_WEIGHTS = (0.8, 0.6, 1.0, 1.0)
DEFAULT_TIMEOUT = "5 minutes"
PANE_SUMS = "goodID string, pane long, s double, n long"


def score(events: DataFrame, weights: tuple[float, float, float, float] = DEFAULT_WEIGHTS,
          keep: tuple[str, ...] = ()) -> DataFrame:
    """``goodID, rank, times`` (after any ``keep`` columns) for parsed product events."""
    wb, ws, wi, wu = (F.lit(float(w)) for w in weights)
    rank = F.col("browNum") * wb + F.col("stayTime") * ws + F.col("isColl") * wi + F.col("buyNum") * wu
    return events.select(*keep, "goodID", rank.alias("rank"), "times")


def batch_summary(scored: DataFrame, batch_col: str) -> DataFrame:
    """Per product and batch: ``nowData`` (sum of rank) and ``first`` (earliest times).

    This is the only pass over the events; the hot product's rows are combined map-side.
    """
    return scored.groupBy("goodID", batch_col).agg(F.sum("rank").alias("nowData"),
                                                   F.min("times").alias("first"))


def attention_history(scored: DataFrame, batch_col: str) -> DataFrame:
    """``batch, goodID, nowData, total, times``, one row per product and batch with events.

    The running total and the frozen first-seen time are window functions over the
    pre-aggregated batch rows, whose number per product is bounded by the batches, not by
    the events.
    """
    per = batch_summary(scored, batch_col)
    w = Window.partitionBy("goodID").orderBy(batch_col).rowsBetween(Window.unboundedPreceding, 0)
    return per.select(batch_col, "goodID", "nowData",
                      F.sum("nowData").over(w).alias("total"),
                      F.first("first").over(w).alias("times"))


def attention_totals(scored: DataFrame, batch_col: str) -> DataFrame:
    """``goodID, total, times, batches``: the final tracker state of each product."""
    per = batch_summary(scored, batch_col)
    return per.groupBy("goodID").agg(F.sum("nowData").alias("total"),
                                     F.min_by("first", batch_col).alias("times"),
                                     F.count(F.lit(1)).alias("batches"))


def windowed_attention(scored: DataFrame, length: str = "30 seconds", slide: str | None = None,
                       time_col: str = "times", flat: bool = True) -> DataFrame:
    """Mean and sum of rank per product in tumbling (or, with ``slide``, sliding) windows
    of event time: ``window_start, window_end, goodID, avg, sum``.

    On a table, sliding windows are built from panes: events are first summed per
    product and ``slide``-long pane, and a window adds up the panes in it.  Every event is
    then aggregated once instead of once per window.  Streams (and ``flat=False``) use Spark's sliding
    ``window``, since a streaming query allows one aggregation.
    """
    if slide and flat and not scored.isStreaming:
        step, span = duration_us(slide), duration_us(length)
        if span % step == 0 and span > step:
            # A fixed number of parts, not merged into larger ones, keeps the memory of a task small while it sorts its products.
            panes = pane_sums(scored, step, time_col, spread=True).repartition(_shuffle_partitions(scored), "goodID")
            return windows_of_panes(panes, step, span)
    win = F.window(time_col, length, slide) if slide else F.window(time_col, length)
    agg = scored.groupBy(win.alias("window"), "goodID").agg(F.avg("rank").alias("avg"),
                                                            F.sum("rank").alias("sum"))
    if not flat:
        return agg
    return agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "goodID", "avg", "sum")


def leaderboard(scored: DataFrame, top: int = 10) -> DataFrame:
    """The products with the most attention in each hour of event time, with their place in the hour before.

    ``hour, goodID, position, score, previous``.  Equal scores, to three decimals, share a
    position, so ties may give more than ``top`` rows.  ``previous`` is null if the product had no
    events in the hour just before.  Only sums per product and hour are ranked.
    """
    sums = scored.groupBy(F.window("times", "1 hour").start.alias("hour"), "goodID") \
        .agg(F.round(F.sum("rank"), 3).alias("score"))
    place = F.rank().over(Window.partitionBy("hour").orderBy(F.desc("score"))).cast("bigint")
    before = Window.partitionBy("goodID").orderBy(F.unix_seconds("hour")).rangeBetween(-3600, -3600)
    return sums.withColumn("position", place).withColumn("previous", F.first("position").over(before)) \
        .where(F.col("position") <= top).select("hour", "goodID", "position", "score", "previous")


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def pane_sums(scored: DataFrame, step: int, time_col: str = "times", spread: bool = False) -> DataFrame:
    """``goodID, pane, s, n``: sum and number of ranks per product and pane of ``step`` microseconds, counted from 1970.

    Most panes hold a single event, so summing before the shuffle saves little, yet keeps a task's whole share of the table in
    memory.  With ``spread``, events are first dealt over all shuffle partitions, and each task sums only its own panes.
    """
    start = F.unix_micros(F.window(time_col, f"{step} microseconds").start)
    events = scored.where(F.col(time_col).isNotNull()).select("goodID", F.call_function("div", start, F.lit(step)).alias("pane"), "rank")
    if spread:
        events = events.repartition(_shuffle_partitions(scored), "goodID", "pane")
    return events.groupBy("goodID", "pane").agg(F.sum("rank").alias("s"), F.count("rank").alias("n"))


def windows_of_panes(panes: DataFrame, step: int, span: int) -> DataFrame:
    """The sliding windows over panes of ``pane_sums``, of which each product has every pane once.

    A window is made by the first pane in it, from the product's panes that follow, so no task
    has to hold or group all windows, of which there are ``span / step`` times as many as panes.
    If panes have a flag ``new``, only windows with a new pane are given.
    """
    flag = "new" if "new" in panes.columns else F.lit(True).alias("new")
    length = span // step
    order = Window.partitionBy("goodID").orderBy("pane")
    follow = F.collect_list(F.struct("pane", "s", "n", flag)).over(order.rangeBetween(0, length - 1))
    fresh = F.least(F.coalesce(F.col("pane") - F.lag("pane").over(order), F.lit(length)), F.lit(length))
    made = (panes.select("goodID", "pane", follow.alias("follow"), fresh.alias("fresh"))
            .select("goodID", "follow", F.explode(F.sequence(F.col("pane") - F.col("fresh") + 1, "pane")).alias("first"))
            .select("goodID", "first", F.filter("follow", lambda p: p["pane"] < F.col("first") + length).alias("held"))
            .where(F.exists("held", lambda p: p["new"]))
            .select("goodID", (F.col("first") * step).alias("start"),
                    F.aggregate("held", F.lit(0.0), lambda total, p: total + p["s"]).alias("sum"),
                    F.aggregate("held", F.lit(0).cast("long"), lambda total, p: total + p["n"]).alias("n")))
    return made.select(F.timestamp_micros("start").alias("window_start"), F.timestamp_micros(F.col("start") + span).alias("window_end"),
                       "goodID", (F.col("sum") / F.col("n")).alias("avg"), "sum")


def window_messages(windowed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``key, value`` JSON messages from ``window_start, window_end, goodID, avg, sum``."""
    k, v = encode_message("window_start", "window_end", "goodID", "avg", "sum")
    return windowed.select(*keep, k.alias("key"), v.alias("value"))


def state_messages(history: DataFrame, batch_col: str | None, timeout: str = DEFAULT_TIMEOUT) -> DataFrame:
    """Messages for tracker rows: window ``[times, times + timeout)``, avg = total, now = nowData.

    Rows without a first-seen time (expiry rows of the stream) carry no window and are
    skipped.
    """
    rows = history.where(F.col("times").isNotNull())
    end = F.col("times") + F.expr(f"INTERVAL {timeout}")
    k, v = encode_message(F.col("times"), end, "goodID", "total", "nowData")
    return rows.select(*([batch_col] if batch_col else []), k.alias("key"), v.alias("value"))
