"""The streaming jobs.

Each job takes a streaming DataFrame from ``clickguard.sources`` (Kafka, text files, a
socket or a Parquet replay) and the folders it writes to, starts its queries and returns
them.  Every query has its own checkpoint, so a stopped job resumes where it left off.

Visit inputs are lines ``(value, timestamp[, ...])``; product inputs are topic records
with a ``value`` payload.  Malformed input is skipped, or with ``on_error="fail"`` stops
the query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickguard.functions.time import duration_us
from clickguard.operators import attention, blacklist, long_lists, parsing, rates, words
from clickguard.session import run_folder
from clickguard.sources.blacklists import BanTable, ban_table, list_names
from clickguard.streaming import sinks
from clickguard.streaming.bursts import ALERT_STATE, ALERTS, VISITS, burst_alerts, until_alert
from clickguard.streaming.frequent_words import PARTIAL_COUNTS, SUMMARY_ROWS, SUMMARY_STATE, combine_words, frequent_words
from clickguard.streaming.pane_ring import PANES, RING_STATE, WINDOW_ROWS, combine_panes, pane_ring
from clickguard.streaming.product_timers import TIMED_INPUT, TIMED_OUTPUT, TIMED_STATE, combine_minutes, timed_attention
from clickguard.streaming.state import (
    MINUTE_OUTPUT_SCHEMA,
    MINUTE_STATE_SCHEMA,
    OUTPUT_SCHEMA,
    PARTIAL_SCHEMA,
    STATE_SCHEMA,
    combine_batches,
    minute_tracker,
    tracker,
)

FIVE_SECONDS = {"processingTime": "5 seconds"}
#: Streams exclude before they count, since blocked visits must not move the watermark; so a hot name is salted.
SALT_BUCKETS = 16
#: Products and users share keyed state in so many groups: a call of a Python state function costs far more than a row.
STATE_GROUPS = 128
#: Timers and large state need this store.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ARCHIVE = "digest binary, partition int, offset long, goodID string, browNum double, stayTime double, isColl double, buyNum double, times timestamp"
KEPT_VISITS = "id int, name string, timestamp timestamp"


def duration_ms(text: str) -> int:
    """``"30 seconds"`` -> 30000."""
    return duration_us(text) // 1000


def _start(df: DataFrame, mode: str, checkpoint: str, trigger: dict | None, name: str | None,
           sink: Callable | str, path: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"processingTime": "0 seconds"}))
    if callable(sink):
        return writer.foreachBatch(sink).start()
    if sink == "console":
        return writer.foreachBatch(sinks.print_rows).start()
    return writer.format(sink).option("path", path).start()


def _state_group(*columns: str) -> Column:
    """The number of the state group of a product or user."""
    return F.pmod(F.xxhash64(*columns), F.lit(STATE_GROUPS)).cast("int").alias("part")


def _as_of_now(names: DataFrame) -> DataFrame:
    """A list as it stands, written to a folder of its own, which later changes of its source do not reach."""
    path = run_folder(names.sparkSession, "start_lists")
    names.write.parquet(path)
    return names.sparkSession.read.schema(names.schema).parquet(path)


# ---------------------------------------------------------------- visits and blacklists

def filter_visits_by_list(lines: DataFrame, names: DataFrame, out: str | None, checkpoint: str,
                          trigger: dict | None = FIVE_SECONDS, on_error: str = "drop") -> StreamingQuery:
    """Deliver ``id, name`` of every valid visit whose name is not on ``names``.

    ``names`` (``blackName``) is a static DataFrame, typically the blacklist files.  It is
    read once, at start, into a folder of the job's own.  Output goes to a Parquet folder (exactly once) or, with
    ``out=None``, to the console.
    """
    snapshot = _as_of_now(names)
    kept = blacklist.exclude_blacklisted(parsing.parse_visits(lines, on_error=on_error), snapshot).select("id", "name")
    return _start(kept, "append", checkpoint, trigger, None, "console" if out is None else "parquet", out)


def filter_visits_fresh_list(lines: DataFrame, read_names: Callable[[], DataFrame], out: str,
                             checkpoint: str, trigger: dict | None = FIVE_SECONDS,
                             columns: tuple[str, ...] = ("id", "name", "timestamp"),
                             on_error: str = "drop") -> StreamingQuery:
    """Like ``filter_visits_by_list``, but the list is read again for every micro-batch.

    ``read_names`` returns the current list as ``blackName``: a blacklist table read
    through JDBC or Parquet, or a folder of list files that gains files while the query
    runs.  Each epoch's rows land in ``out/epoch=<id>``.
    """
    parsed = parsing.parse_visits(lines, on_error=on_error).select(*columns)

    def each(batch: DataFrame, epoch_id: int) -> None:
        kept = blacklist.exclude_blacklisted(batch, read_names())
        sinks.epoch_writer(out)(kept, epoch_id)

    return _start(parsed, "append", checkpoint, trigger, None, each)


def filter_visits_long_list(lines: DataFrame, names: DataFrame, out: str, checkpoint: str, trigger: dict | None = FIVE_SECONDS,
                            columns: tuple[str, ...] = ("id", "name", "timestamp"), on_error: str = "drop") -> StreamingQuery:
    """Like ``filter_visits_by_list``, for a list that is too long to broadcast.

    ``names`` and its filter (see ``operators.long_lists``) are made once, at start.  Each micro-batch then shuffles only
    visits whose name may be listed.  Each epoch's rows land in ``out/epoch=<id>``.
    """
    snapshot = _as_of_now(names)
    listed = long_lists.name_filter(snapshot)
    listed.table = _as_of_now(listed.table)

    def each(batch: DataFrame, epoch_id: int) -> None:
        split = long_lists.split_by_filter(batch, listed).persist()
        try:
            sinks.epoch_writer(out)(long_lists.exclude_split(split, snapshot), epoch_id)
        finally:
            split.unpersist()

    return _start(parsing.parse_visits(lines, on_error=on_error).select(*columns), "append", checkpoint, trigger, None, each)


def count_visits(lines: DataFrame, names: DataFrame, out: str, checkpoint: str,
                 window: str = rates.DEFAULT_WINDOW, delay: str = "30 seconds",
                 trigger: dict | None = None, on_error: str = "drop") -> StreamingQuery:
    """Keep per-user window counts of unblocked visits as a live table (complete mode).

    Complete mode keeps every window, so the watermark drops nothing; each trigger writes
    the full result to ``out`` (see ``sinks.latest_epoch``).  ``names`` is read once, at start.
    """
    snapshot = _as_of_now(names)
    visits = blacklist.exclude_blacklisted(parsing.parse_visits(lines, on_error=on_error), snapshot,
                                           salt_buckets=SALT_BUCKETS)
    counts = rates.windowed_visit_counts(visits.withWatermark("timestamp", delay), window)
    return _start(rates.flatten_window(counts), "complete", checkpoint, trigger, None,
                  sinks.epoch_writer(out))


def _offending(visits: DataFrame, window: str, threshold: int, delay: str) -> DataFrame:
    counts = rates.windowed_visit_counts(visits.withWatermark("timestamp", delay), window)
    return rates.flatten_window(counts.where(F.col("count") >= threshold))


def offenders_stream(lines: DataFrame, names: DataFrame, out: str, checkpoint: str,
                     window: str = rates.DEFAULT_WINDOW, threshold: int = rates.DEFAULT_THRESHOLD,
                     delay: str = "30 seconds", trigger: dict | None = None,
                     on_error: str = "drop") -> StreamingQuery:
    """Emit each user with at least ``threshold`` visits in a window once the watermark
    closes the window (append mode); lines later than the watermark are dropped.
    ``names`` is read once, at start."""
    snapshot = _as_of_now(names)
    visits = blacklist.exclude_blacklisted(parsing.parse_visits(lines, on_error=on_error), snapshot, salt_buckets=SALT_BUCKETS)
    found = _offending(visits, window, threshold, delay)
    return _start(found, "append", checkpoint, trigger, None, "parquet", out)


def ban_visitors(lines: DataFrame, table_path: BanTable | str, bans_out: str, checkpoint: str,
                 window: str = rates.DEFAULT_WINDOW, threshold: int = rates.DEFAULT_THRESHOLD,
                 delay: str = "30 seconds", trigger: dict | None = None,
                 live_view_checkpoint: str | None = None, on_error: str = "drop") -> list[StreamingQuery]:
    """Filter visits by the blacklist table, find offenders and append them to that table.

    Two queries close the loop.  The first drops visits whose name is on the table, read
    afresh for every micro-batch, and hands the others on in a folder next to ``bans_out``.  The
    second counts these and appends the offenders of each closed window, so a ban holds from the next
    micro-batch on, and a banned user's visits no longer move the watermark.  Only (id, name)
    pairs not yet in the table are appended, and bans never expire.  ``bans_out`` logs the bans
    of each epoch; a replayed epoch keeps its log and appends what the table still lacks.

    With ``live_view_checkpoint``, a further query shows the offender table in complete
    mode on the console as well.  Under an ``availableNow`` trigger the filter ends before the counting starts.
    """
    spark = lines.sparkSession
    store, kept = ban_table(table_path), f"{bans_out}-kept"
    spark.createDataFrame([], KEPT_VISITS).write.mode("ignore").parquet(f"{kept}/start")
    filtering = filter_visits_fresh_list(lines, lambda: list_names(store.read(spark)), kept,
                                         f"{checkpoint}/filter", trigger, on_error=on_error)
    if trigger and "availableNow" in trigger:
        filtering.awaitTermination()

    def visits() -> DataFrame:
        return spark.readStream.schema(KEPT_VISITS).option("recursiveFileLookup", "true").parquet(kept)

    def ban(batch: DataFrame, epoch_id: int) -> None:
        log, table = f"{bans_out}/{sinks.EPOCH}={epoch_id}", store.read(spark)
        sinks.write_once(rates.new_bans(blacklist.exclude_blacklisted(batch, list_names(table)), table), log)
        store.append(rates.new_bans(spark.read.parquet(log).toDF("id", "name"), table))

    queries = [filtering, _start(_offending(visits(), window, threshold, delay), "append", f"{checkpoint}/bans", trigger, None, ban)]
    if live_view_checkpoint:
        queries.append(_start(_offending(visits(), window, threshold, delay), "complete", live_view_checkpoint,
                              trigger, None, "console"))
    return queries


def alert_bursts(lines: DataFrame, names: DataFrame, out: str, checkpoint: str, span: str = rates.DEFAULT_WINDOW,
                 threshold: int = rates.DEFAULT_THRESHOLD, memory: str | None = None, trigger: dict | None = None,
                 on_error: str = "drop") -> StreamingQuery:
    """Raise an alert as soon as a user has made ``threshold`` visits within any ``span``, also across window boundaries.

    ``lines`` also has ``received``, and arrives in that order.  Writes ``id, name, raised`` once per user, with the time
    at which the visit that completed the burst was received.  Late visits count by their own time, however
    late; with ``memory``, visits older than that before a user's latest are forgotten, which bounds the state.
    ``names`` is read once, at start.
    """
    visits = parsing.parse_visits(lines.select("received", "value", "timestamp"), on_error=on_error)
    kept = blacklist.exclude_blacklisted(visits, _as_of_now(names), salt_buckets=SALT_BUCKETS).select(
        "id", "name", F.unix_micros("timestamp").alias("at"), F.unix_micros("received").alias("received")).dropna()
    length = duration_us(span)
    grouped = kept.mapInPandas(until_alert(threshold, length), VISITS).select(_state_group("id", "name"), "*").groupBy("part")
    alerts = grouped.applyInPandasWithState(
        burst_alerts(threshold, length, duration_us(memory) if memory else None), ALERTS, ALERT_STATE, "append", "NoTimeout")
    return _start(alerts.withColumn("raised", F.timestamp_micros("raised")), "append", checkpoint, trigger, None, "parquet", out)


def keep_late_visits(lines: DataFrame, names: DataFrame, late_out: str, counts_out: str, checkpoint: str, turn: str = "1 minute",
                     window: str = rates.DEFAULT_WINDOW, delay: str = "30 seconds", trigger: dict | None = None,
                     on_error: str = "drop") -> StreamingQuery:
    """Count visits per user and window, and keep those that arrive after their window has closed.

    Each ``turn`` of ``received`` is judged by the latest visit of all earlier turns, less ``delay``, so the result doesn't depend
    on how the stream is cut into batches, if these don't divide a turn.  Late visits go to ``late_out`` with all columns of
    ``lines`` but ``value``; ``counts_out`` gets the counts of the others, to be added up over its epochs.
    Every epoch notes the latest visit so far for the next one, next to ``counts_out``.  ``names`` is read once, at start.
    """
    visits, listed, marks = parsing.parse_visits(lines, on_error=on_error), _as_of_now(names), f"{counts_out}-marks"

    def each(batch: DataFrame, epoch_id: int) -> None:
        kept = blacklist.exclude_blacklisted(batch, listed).persist()
        try:
            before = batch.sparkSession.read.parquet(f"{marks}/{sinks.EPOCH}={epoch_id - 1}").first().latest if epoch_id else None
            judged, latest = rates.judge_lateness(kept, before, turn, window, delay)
            sinks.write_once(judged.where("late").select(*visits.columns), f"{late_out}/{sinks.EPOCH}={epoch_id}")
            sinks.write_once(rates.visit_counts(judged.where("not late"), window), f"{counts_out}/{sinks.EPOCH}={epoch_id}")
            sinks.write_once(latest, f"{marks}/{sinks.EPOCH}={epoch_id}")
        finally:
            kept.unpersist()

    return _start(visits, "append", checkpoint, trigger, None, each)


# ---------------------------------------------------------------- words

def count_words(lines: DataFrame, out: str | None, checkpoint: str, window: str | None = words.DEFAULT_WINDOW,
                trigger: dict | None = FIVE_SECONDS) -> StreamingQuery:
    """Keep word counts (per window, or since the start with ``window=None``) in complete
    mode; nothing is dropped for lateness.  ``out=None`` prints to the console."""
    counted = words.word_counts(parsing.tokenize(lines), window=window)
    sink = "console" if out is None else sinks.epoch_writer(out)
    return _start(counted, "complete", checkpoint, trigger, None, sink)


def summarize_words(lines: DataFrame, out: str, checkpoint: str, share: float = 0.001, parts: int = 16,
                    trigger: dict | None = None) -> StreamingQuery:
    """Keep the words that make up at least ``share`` of all, with approximate counts, in state of fixed size.

    Each of ``parts`` groups of words holds ``4 / share`` counters.  ``words.frequent`` picks the frequent ones from ``sinks.latest_parts``.
    """
    dealt = parsing.tokenize(lines).select(F.pmod(F.xxhash64("word"), F.lit(parts)).cast("int").alias("part"), "word")
    summary = dealt.mapInPandas(combine_words, PARTIAL_COUNTS).groupBy("part").applyInPandasWithState(
        frequent_words(int(4 / share), share), SUMMARY_ROWS, SUMMARY_STATE, "update", "NoTimeout")
    return _start(summary, "update", checkpoint, trigger, None, sinks.epoch_writer(out))


# ---------------------------------------------------------------- product attention

def _scored(records: DataFrame, on_error: str = "drop") -> DataFrame:
    return attention.score(parsing.parse_product_events(records, keep=(), on_error=on_error))


def windowed_attention(records: DataFrame, out: str, checkpoint: str, length: str = "30 seconds",
                       slide: str | None = None, trigger: dict | None = None,
                       on_error: str = "drop") -> StreamingQuery:
    """Keep mean and sum of scores per product and window up to date (update mode, no
    watermark, so late events still update their window).

    Sliding windows that are made of whole slides are computed from sums per product and slide (see ``_sliding_attention``)."""
    if slide and duration_us(length) % duration_us(slide) == 0 and length != slide:
        return _sliding_attention(_scored(records, on_error), out, checkpoint, duration_us(slide), duration_us(length), trigger)
    agg = attention.windowed_attention(_scored(records, on_error), length, slide, flat=False)
    flat = agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "goodID", "avg", "sum")
    return _start(flat, "update", checkpoint, trigger, None, sinks.epoch_writer(out))


def _sliding_attention(scored: DataFrame, out: str, checkpoint: str, step: int, span: int, trigger: dict | None) -> StreamingQuery:
    """Emit the sliding windows that each micro-batch changes.

    Every epoch keeps its sums per product and pane of ``step`` microseconds next to ``out``, divided by day. Later ones read
    those of their own products and days, so the job holds no windows, which are several times as many as the events.
    """
    kept, reach = f"{out}-panes", span // step - 1
    day = F.floor(F.col("pane") * step / 86_400_000_000)

    def each(batch: DataFrame, epoch_id: int) -> None:
        spark, path = batch.sparkSession, f"{kept}/{sinks.EPOCH}={epoch_id}"
        sinks.write_once(attention.pane_sums(batch, step).withColumn("day", day), path, "day")
        panes = new = spark.read.schema(f"{attention.PANE_SUMS}, day long").parquet(path)
        if epoch_id:
            near = F.explode(F.array(F.col("day"), *[F.floor((F.col("pane") + back) * step / 86_400_000_000) for back in (-reach, reach)]))
            days = [r.day for r in new.select(near.alias("day")).distinct().collect()]
            known = spark.read.schema(f"{attention.PANE_SUMS}, {sinks.EPOCH} long, day long").parquet(kept) \
                .where((F.col(sinks.EPOCH) < epoch_id) & F.col("day").isin(days)).join(new.select("goodID").distinct(), "goodID", "left_semi")
            panes = new.withColumn("new", F.lit(True)).unionByName(known.drop(sinks.EPOCH).withColumn("new", F.lit(False))) \
                .groupBy("goodID", "pane").agg(F.sum("s").alias("s"), F.sum("n").alias("n"), F.max("new").alias("new"))
        sinks.epoch_writer(out)(attention.windows_of_panes(panes, step, span), epoch_id)

    return _start(scored, "append", checkpoint, trigger, None, each)


def attention_curve(records: DataFrame, out: str, checkpoint: str, length: str = "5 minutes", slide: str = "1 minute",
                    memory: str = "1 day", trigger: dict | None = None, on_error: str = "drop") -> StreamingQuery:
    """Like ``windowed_attention`` with sliding windows, from one sum per product and ``slide`` in state of fixed size.

    ``length`` and ``memory`` are multiples of ``slide``.  An event still updates its windows if it is less than
    ``memory`` older than the product's latest; older ones are dropped.
    """
    step = duration_us(slide)
    if duration_us(length) % step or duration_us(memory) % step:
        raise ValueError("length and memory must be multiples of slide")
    panes = _scored(records, on_error).select("goodID", F.floor(F.unix_micros("times") / step).alias("pane"), "rank") \
        .mapInPandas(combine_panes, PANES)
    windows = panes.select(_state_group("goodID"), "*").groupBy("part").applyInPandasWithState(
        pane_ring(duration_us(length) // step, duration_us(memory) // step), WINDOW_ROWS, RING_STATE, "update", "NoTimeout")
    start = F.col("first") * step
    flat = windows.select(F.timestamp_micros(start).alias("window_start"), F.timestamp_micros(start + duration_us(length)).alias("window_end"),
                          "goodID", "avg", "sum")
    return _start(flat, "update", checkpoint, trigger, None, sinks.epoch_writer(out))


def publish_attention(records: DataFrame, checkpoint: str, servers: str | None = None,
                      topic: str | None = None, path: str | None = None, length: str = "30 seconds",
                      slide: str | None = None, trigger: dict | None = None,
                      on_error: str = "drop") -> StreamingQuery:
    """Publish a JSON key and value message per product and window, updated each
    micro-batch, to a Kafka topic (or a folder standing in for it)."""
    agg = attention.windowed_attention(_scored(records, on_error), length, slide, flat=False)
    flat = agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "goodID", "avg", "sum")
    return sinks.topic_writer(attention.window_messages(flat), checkpoint, servers, topic, path,
                              "update", trigger)


def track_attention(records: DataFrame, out: str | None, checkpoint: str, timeout: str = "30 seconds",
                    expiry: str = "first_batch", trigger: dict | None = None,
                    output_mode: str = "update", on_error: str = "drop") -> StreamingQuery:
    """Per product and micro-batch emit ``nowData, total, goodID, times`` from state that
    expires by processing time (see ``clickguard.streaming.state``).  ``out=None`` prints
    to the console.  ``output_mode="append"`` suits sinks that only take appends; the
    tracker emits each row once either way."""
    tracked = _tracked(records, timeout, expiry, output_mode, on_error)
    sink = "console" if out is None else sinks.epoch_writer(out)
    return _start(tracked, output_mode, checkpoint, trigger, None, sink)


def _tracked(records: DataFrame, timeout: str, expiry: str, output_mode: str, on_error: str) -> DataFrame:
    scored = _scored(records, on_error).select("goodID", "rank", F.unix_micros("times").alias("times"))
    combined = scored.mapInPandas(combine_batches, PARTIAL_SCHEMA)
    conf = "NoTimeout" if expiry == "none" else "ProcessingTimeTimeout"
    tracked = combined.select(_state_group("goodID"), "*").groupBy("part").applyInPandasWithState(
        tracker(duration_ms(timeout), expiry), OUTPUT_SCHEMA, STATE_SCHEMA, output_mode, conf)
    return tracked.withColumn("times", F.timestamp_micros("times"))


def publish_tracked_attention(records: DataFrame, checkpoint: str, servers: str | None = None,
                              topic: str | None = None, path: str | None = None, timeout: str = "5 minutes",
                              expiry: str = "first_batch", trigger: dict | None = None,
                              on_error: str = "drop") -> StreamingQuery:
    """Publish each tracked state as a JSON message over the window from first sight to the
    timeout, to a Kafka topic or a folder standing in for it.  Expiry publishes nothing."""
    messages = attention.state_messages(_tracked(records, timeout, expiry, "update", on_error), None, timeout)
    return sinks.topic_writer(messages, checkpoint, servers, topic, path, "update", trigger)


def publish_attention_by_minute(records: DataFrame, checkpoint: str, servers: str | None = None,
                                topic: str | None = None, path: str | None = None, timeout_minutes: int = 5,
                                trigger: dict | None = None, on_error: str = "drop") -> StreamingQuery:
    """Like ``publish_tracked_attention``, but a batch is a minute of broker time (``timestamp``), and so is the timeout's clock.

    The messages then depend on the records alone, not on when the job ran.  A folder also
    gets ``batch_start``, the start of the minute.
    """
    events = parsing.parse_product_events(records, keep=("timestamp",), on_error=on_error)
    minute = F.floor(F.unix_seconds("timestamp") / 60).alias("minute")
    scored = attention.score(events, keep=("timestamp",)).select("goodID", minute, "rank", F.unix_micros("times").alias("times"))
    tracked = scored.mapInPandas(combine_batches, "goodID string, minute long, rank double, times long") \
        .select(_state_group("goodID"), "*").groupBy("part").applyInPandasWithState(minute_tracker(timeout_minutes), MINUTE_OUTPUT_SCHEMA,
                                                  MINUTE_STATE_SCHEMA, "update", "NoTimeout")
    states = tracked.withColumn("batch_start", F.timestamp_seconds(F.col("minute") * 60)).withColumn("times", F.timestamp_micros("times"))
    messages = attention.state_messages(states, None if servers else "batch_start", f"{timeout_minutes} minutes")
    return sinks.topic_writer(messages, checkpoint, servers, topic, path, "update", trigger)


def track_attention_by_timer(records: DataFrame, out: str, checkpoint: str, timeout_minutes: int = 5,
                             trigger: dict | None = None) -> StreamingQuery:
    """Per product and minute of broker time emit ``goodID, minute, nowData, total, times``; idle products expire by a timer.

    Expiry gives a row of zeros.  Malformed records are skipped, but move the clock.  Once the job has stopped,
    ``product_timers.saved_attention`` lists the products it still tracks.  The state needs the RocksDB store, which this sets.
    """
    spark = records.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    events = parsing.parse_product_events(records, keep=("timestamp",), on_error="null")
    scored = attention.score(events, keep=("timestamp",)).select(
        "goodID", F.floor(F.unix_seconds("timestamp") / 60).alias("minute"), "rank", F.unix_micros("times").alias("times"),
        F.unix_micros("timestamp").alias("clock"))
    timed = scored.mapInPandas(combine_minutes, TIMED_INPUT).withColumn("clock", F.timestamp_micros("clock")).withWatermark("clock", "0 seconds")
    tracked = timed.select(_state_group("goodID"), "*").groupBy("part").applyInPandasWithState(
        timed_attention(timeout_minutes), TIMED_OUTPUT, TIMED_STATE, "update", "EventTimeTimeout")
    return _start(tracked.withColumn("times", F.timestamp_micros("times")), "update", checkpoint, trigger, None, sinks.epoch_writer(out))


def archive_products(records: DataFrame, out: str, rejected_out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each event once, however often its producer sent it, in a table divided by ``event_day``; set invalid records aside.

    Records with equal keys and values are copies of one event; the first by broker time, partition and offset stays.
    Copies name the same day, so each batch is compared only with what the table has of its own days.
    Records must arrive in order of broker time for the earliest copy to stay.
    """
    digest = F.unhex(F.sha2(F.concat(F.when(F.col("key").isNull(), F.lit(b"0")).otherwise(F.concat(F.lit(b"1"), F.sha2("key", 256).cast("binary"))), "value"), 256))
    columns = ("partition", "offset", "timestamp", "digest")

    def each(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        events = parsing.parse_product_events(batch.withColumn("digest", digest), keep=columns)
        days = events.withColumn("event_day", F.expr("date_from_unix_date(cast(floor(unix_micros(times) / 86400000000) AS int))"))
        rest = [c for c in days.columns if c != "digest"]
        first = days.groupBy("digest").agg(F.min_by(F.struct(*rest), F.struct("timestamp", "partition", "offset")).alias("first")).select("digest", "first.*")
        if epoch_id:
            own_days = [r.event_day for r in days.select("event_day").distinct().collect()]
            known = spark.read.schema(f"{ARCHIVE}, {sinks.EPOCH} int, event_day date").parquet(out) \
                .where((F.col(sinks.EPOCH) < epoch_id) & F.col("event_day").isin(own_days))
            first = first.join(known.select("event_day", "digest"), ["event_day", "digest"], "left_anti")
        sinks.write_once(first.selectExpr(*[c.split()[0] for c in ARCHIVE.split(", ")], "event_day"), f"{out}/{sinks.EPOCH}={epoch_id}", "event_day")
        sinks.write_once(parsing.product_record_problems(batch), f"{rejected_out}/{sinks.EPOCH}={epoch_id}")

    return _start(records, "append", checkpoint, trigger, None, each)


def relay_products(records: DataFrame, checkpoint_root: str, servers: str | None = None,
                   topic: str | None = None, path: str | None = None, console: bool = True,
                   trigger: dict | None = None) -> list[StreamingQuery]:
    """Copy every payload unchanged, as text, to a second topic and to the console.

    One query reads each micro-batch once for both.  A folder that stands in for the topic keeps what a
    replayed batch has completed; a Kafka topic may get a batch again if the job stopped while writing it.
    """
    decoded = records.select("partition", "offset", F.col("value").cast("string").alias("value"))

    def each(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            if servers:
                batch.select("value").write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
            else:
                sinks.epoch_writer(path)(batch, epoch_id)
            if console:
                sinks.print_rows(batch, epoch_id)
        finally:
            batch.unpersist()

    if not servers and path is None:
        raise ValueError("give Kafka servers and a topic, or a folder")
    return [_start(decoded, "append", f"{checkpoint_root}/topic", trigger, None, each)]
