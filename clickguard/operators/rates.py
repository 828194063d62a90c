"""Visit rates per user and the offenders that visit too often.

Counting is per id **and** name in tumbling, epoch-aligned windows ``[start, end)``.
The grouping key includes the window, so even an account with a large share of all
visits spreads over many groups, and partial aggregation shrinks each task's rows to one
per key before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickguard.functions.time import duration_us

DEFAULT_WINDOW = "30 seconds"
DEFAULT_THRESHOLD = 10


def windowed_visit_counts(visits: DataFrame, window: str = DEFAULT_WINDOW,
                          time_col: str = "timestamp") -> DataFrame:
    """``window, id, name, count`` with the window as a struct, as streams need it."""
    return visits.groupBy(F.window(time_col, window).alias("window"), "id", "name").count()


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with ``window_start`` and ``window_end``."""
    rest = [c for c in df.columns if c != "window"]
    return df.select(F.col("window.start").alias("window_start"),
                     F.col("window.end").alias("window_end"), *rest)


def visit_counts(visits: DataFrame, window: str = DEFAULT_WINDOW, time_col: str = "timestamp") -> DataFrame:
    """``window_start, window_end, id, name, count`` per user and window."""
    return flatten_window(windowed_visit_counts(visits, window, time_col))


def offenders(visits: DataFrame, window: str = DEFAULT_WINDOW, threshold: int = DEFAULT_THRESHOLD,
              time_col: str = "timestamp") -> DataFrame:
    """Window counts of at least ``threshold`` visits (inclusive).

    A burst split across a window boundary may stay under the threshold in both windows.
    """
    return visit_counts(visits, window, time_col).where(F.col("count") >= threshold)


def split_bursts(visits: DataFrame, window: str = DEFAULT_WINDOW, threshold: int = DEFAULT_THRESHOLD,
                 time_col: str = "timestamp") -> DataFrame:
    """Users who reach ``threshold`` within some span of one window's length, but in no aligned window.

    ``id, name, most, first_start``: the most visits in any span, and the start of the first
    span that reaches the threshold.  A span covers two aligned windows at most, so each
    visit is counted with its own window and the one before.  A busy user's visits thus
    spread over many groups.
    """
    length = duration_us(window)
    at = F.unix_micros(time_col)
    own = F.floor(at / length)
    placed = visits.select("id", "name", at.alias("at"), own.alias("own"), F.explode(F.array(own, own - 1)).alias("slot"))
    slot = Window.partitionBy("id", "name", "slot")
    counted = placed.select("id", "name", "at", "own", "slot",
                            F.count("*").over(slot.orderBy("at").rangeBetween(0, length - 1)).alias("span"),
                            F.count_if(F.col("own") == F.col("slot")).over(slot).alias("aligned"))
    per_user = counted.where("own = slot").groupBy("id", "name").agg(
        F.max("span").alias("most"), F.max("aligned").alias("aligned"),
        F.min(F.when(F.col("span") >= threshold, F.col("at"))).alias("first"))
    return per_user.where((F.col("most") >= threshold) & (F.col("aligned") < threshold)) \
        .select("id", "name", "most", F.timestamp_micros("first").alias("first_start"))


def arrival_counts(visits: DataFrame, window: str = DEFAULT_WINDOW, batch: str = "1 minute") -> DataFrame:
    """Visits per user and window, apart for each ``batch`` of arrival (``received``): the input of ``missed_offenders``."""
    at, length = F.unix_micros("timestamp"), duration_us(window)
    turn = F.floor(F.unix_micros("received") / duration_us(batch))
    start = F.floor(at / length) * length
    return visits.groupBy(turn.alias("turn"), F.timestamp_micros(start).alias("window_start"),
                          F.timestamp_micros(start + length).alias("window_end"), "id", "name") \
        .agg(F.count("*").alias("n"), F.max(at).alias("latest"))


def missed_offenders(counts: DataFrame, threshold: int = DEFAULT_THRESHOLD, delay: str = "30 seconds") -> DataFrame:
    """Offenders that a stream missed because their visits arrived after their window had closed.

    The stream takes each batch of ``arrival_counts`` together; before it, its watermark is the latest
    visit of all earlier batches less ``delay``.  Visits are late if their window ends at or
    before that.  Columns: the window, ``id, name``, the ``count`` of all visits and of the ``late`` ones.
    """
    # One row per batch: grows with the time covered, not with the visits.
    earlier = Window.orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    marks = counts.groupBy("turn").agg(F.max("latest").alias("latest")) \
        .select("turn", (F.max("latest").over(earlier) - duration_us(delay)).alias("mark"))
    late = F.when(F.unix_micros("window_end") <= F.col("mark"), F.col("n")).otherwise(0)
    found = counts.join(marks, "turn").groupBy("window_start", "window_end", "id", "name") \
        .agg(F.sum("n").alias("count"), F.sum(late).alias("late"))
    return found.where((F.col("count") >= threshold) & (F.col("count") - F.col("late") < threshold))


def judge_lateness(visits: DataFrame, latest: int | None, turn: str = "1 minute", window: str = DEFAULT_WINDOW,
                   delay: str = "30 seconds") -> tuple[DataFrame, DataFrame]:
    """Add ``late``: whether a visit's window had closed when its ``turn`` of ``received`` began.

    A window closes once a visit of an earlier turn is ``delay`` or more past its end; ``latest`` is the latest visit (in
    microseconds) of the turns before these visits.  Also returns one row with the ``latest`` after them.
    """
    at, length = F.unix_micros("timestamp"), duration_us(window)
    before = F.lit(latest).cast("long")
    numbered = visits.withColumn("_turn", F.floor(F.unix_micros("received") / duration_us(turn)))
    earlier = Window.orderBy("_turn").rowsBetween(Window.unboundedPreceding, -1)
    # One row per turn, not per visit.
    marks = numbered.groupBy("_turn").agg(F.max(at).alias("_latest")) \
        .select("_turn", F.greatest(before, F.max("_latest").over(earlier)).alias("_mark"))
    end = (F.floor(at / length) + 1) * length
    judged = numbered.join(F.broadcast(marks), "_turn").withColumn("late", F.coalesce(end <= F.col("_mark") - duration_us(delay), F.lit(False)))
    return judged.drop("_turn", "_mark"), visits.agg(F.greatest(before, F.max(at)).alias("latest"))


def lenient_bans(visits: DataFrame, names: DataFrame, window: str = DEFAULT_WINDOW, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Listed names (``blackName``) none of whose visitors reaches ``threshold`` visits in a window.

    ``black_name``, the number of ``visits`` under the name, their ``peak`` for one user and window, and ``last_visit``.
    """
    counts = visits.groupBy(F.window("timestamp", window), "id", "name").agg(F.count("*").alias("n"), F.max("timestamp").alias("last"))
    per_name = counts.groupBy("name").agg(F.sum("n").alias("visits"), F.max("n").alias("peak"), F.max("last").alias("last_visit"))
    listed = names.select(F.col("blackName").alias("black_name")).dropna().distinct()
    return listed.join(per_name, listed["black_name"] == per_name["name"], "left") \
        .select("black_name", F.coalesce("visits", F.lit(0)).alias("visits"), F.coalesce("peak", F.lit(0)).alias("peak"), "last_visit") \
        .where(F.col("peak") < threshold)


def new_bans(offending: DataFrame, table: DataFrame) -> DataFrame:
    """Distinct offending (id, name) pairs not yet rows of the table, as table rows."""
    pairs = offending.select(F.col("id").alias("black_id"), F.col("name").alias("black_name")).distinct()
    existing = table.select("black_id", "black_name")
    cond = ((pairs["black_id"] == existing["black_id"])
            & pairs["black_name"].eqNullSafe(existing["black_name"]))
    return pairs.join(existing, cond, "left_anti")


def ban_then_filter(visits: DataFrame, names: DataFrame, cutoff, window: str = "1 day",
                    threshold: int = 6, time_col: str = "timestamp", list_col: str = "blackName") -> DataFrame:
    """Two rounds of feedback: ban by name the offenders among visits before ``cutoff``,
    then keep the visits from ``cutoff`` on whose name is on neither list.

    ``cutoff`` is a timestamp column or literal; the two rounds read disjoint time ranges.
    """
    from clickguard.operators.blacklist import exclude_blacklisted

    before = visits.where(F.col(time_col) < cutoff)
    after = visits.where(F.col(time_col) >= cutoff)
    listed = names.select(F.col(list_col).alias("blackName"))
    found = offenders(exclude_blacklisted(before, listed), window, threshold, time_col)
    grown = listed.unionByName(found.select(F.col("name").alias("blackName")))
    return exclude_blacklisted(after, grown)
