"""The streaming jobs run over a folder of recorded input.

Each function replays a table of the folder as a stream, runs the job until the
available input is processed (``availableNow``), and returns the job's final result read
back from what it wrote.  A later call with the same checkpoint would resume; these
functions take a fresh run folder each time.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickguard.plans.attention import ATTENTION_SLIDING_SQL, ATTENTION_TUMBLING_SQL, window_messages_sql
from clickguard.plans.bans import seed_table
from clickguard.plans.sql import SCORED_SQL, TABLE_NAMES_SQL, VISITS_SQL
from clickguard.plans.visits import (
    BLACKLIST_EXCLUDE_FILE_SQL,
    BLACKLIST_EXCLUDE_TABLE_SQL,
    VISIT_COUNTS_SQL,
    file_list,
    table_list,
)
from clickguard.plans.words import RUNNING_WORD_COUNTS_SQL, WINDOWED_WORD_COUNTS_SQL
from clickguard.operators import parsing, words
from clickguard.session import run_folder, ship_package
from clickguard.sources.replay import replay_in_steps
from clickguard.sources.streams import table_stream
from clickguard.sources.tables import read_table
from clickguard.streaming import jobs, product_timers, sinks

TO_END = {"availableNow": True}
# Files per micro-batch when a table is replayed into a job that drops nothing for lateness:
# bounds the batch size for tables of many files; a one-file table is one batch.
REPLAY_FILES_PER_TRIGGER = 256
# Time covered by a step of a replay of lines; most late ones then still meet an open window, but not all.
REPLAY_HOURS = 12


def finish(*queries: StreamingQuery) -> None:
    """Wait for queries started with ``availableNow`` and surface their failures."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _caught_up(q: StreamingQuery) -> bool:
    """The last batch read nothing and no input is waiting: all input is processed."""
    progress = q.lastProgress
    if not progress or q.status["isDataAvailable"]:
        return False
    return all(src.get("numInputRows", 0) == 0 for src in progress["sources"])


def catch_up(query: StreamingQuery) -> None:
    """Let a query run on its own trigger until it has processed all input there is, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _replay_lines(spark: SparkSession, folder: str, path: str, start: Callable[[DataFrame], list | StreamingQuery],
                 hours: int = REPLAY_HOURS) -> None:
    """Replay ``visit_lines`` in order of its sequence number, in as many equal steps as it covers spans of ``hours``."""
    rows = read_table(spark, folder, "visit_lines").select("value", "timestamp", "line_no")
    first, last, seconds = rows.agg(F.min("line_no"), F.max("line_no"), F.max(F.unix_seconds("timestamp")) - F.min(F.unix_seconds("timestamp"))).first()
    steps = (seconds or 0) // (hours * 3600) + 1
    width = ((last or 0) - (first or 0)) // steps + 1
    replay_in_steps(rows, F.floor((F.col("line_no") - (first or 0)) / width), path, start)


def _replay_feed(spark: SparkSession, folder: str, path: str, start: Callable[[DataFrame], list | StreamingQuery], minutes: int = 15) -> None:
    """Replay ``visit_feed`` in order of receipt, some minutes at a time."""
    rows = read_table(spark, folder, "visit_feed")
    replay_in_steps(rows, F.floor(F.unix_seconds("received") / (60 * minutes)), path, start)


def drain(*queries: StreamingQuery, poll_seconds: float = 0.2) -> None:
    """Process everything available now, then stop.

    For queries that keep running batches with no input, such as processing-time state
    timeouts, under which neither ``availableNow`` nor ``processAllAvailable`` returns:
    a query is done once a batch finds no new input.
    """
    try:
        for q in queries:
            while q.isActive and not _caught_up(q):
                time.sleep(poll_seconds)
            if q.exception() is not None:
                raise q.exception()
    finally:
        for q in queries:
            q.stop()


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per 5-second window, complete mode; the final table."""
    run = run_folder(spark, "word_count_job")
    lines = table_stream(spark, folder, "word_lines", REPLAY_FILES_PER_TRIGGER).select("value", "timestamp")
    catch_up(jobs.count_words(lines, f"{run}/out", f"{run}/checkpoint"))
    return sinks.latest_epoch(spark, f"{run}/out")


def running_word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts since the start, complete mode; the final table."""
    run = run_folder(spark, "running_word_count_stream")
    lines = table_stream(spark, folder, "word_lines", REPLAY_FILES_PER_TRIGGER).select("value", "timestamp")
    finish(jobs.count_words(lines, f"{run}/out", f"{run}/checkpoint", window=None, trigger=TO_END))
    return sinks.latest_epoch(spark, f"{run}/out")


def visit_filter_file_job(spark: SparkSession, folder: str) -> DataFrame:
    """Visits not on the blacklist files, delivered to an output folder."""
    run = run_folder(spark, "visit_filter_file_job")
    lines = table_stream(spark, folder, "visit_lines", REPLAY_FILES_PER_TRIGGER).select("value", "timestamp")
    catch_up(jobs.filter_visits_by_list(lines, file_list(spark, folder), f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


def visit_filter_table_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Visits not in the blacklist table, the table read afresh for every micro-batch."""
    run = run_folder(spark, "visit_filter_table_stream")
    lines = table_stream(spark, folder, "visit_lines", REPLAY_FILES_PER_TRIGGER).select("value", "timestamp")
    finish(jobs.filter_visits_fresh_list(lines, lambda: table_list(spark, folder), f"{run}/out",
                                         f"{run}/checkpoint", trigger=TO_END))
    return sinks.all_rows(spark, f"{run}/out").drop(sinks.EPOCH)


def returning_visitors_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of the latest day by names that weren't there the day before, whose visitors make a list too long to broadcast."""
    run = run_folder(spark, "returning_visitors_stream")
    seen = parsing.parse_visits(read_table(spark, folder, "visit_lines")).select("name", _day("timestamp").alias("day"))
    latest = seen.agg(F.max("day")).first()[0]
    before = seen.where(F.col("day") == F.lit(latest) - 1).select(F.col("name").alias("blackName")).distinct()
    lines = table_stream(spark, folder, "visit_lines", REPLAY_FILES_PER_TRIGGER).select("value", "timestamp").where(_day("timestamp") == F.lit(latest))
    finish(jobs.filter_visits_long_list(lines, before, f"{run}/out", f"{run}/checkpoint", trigger=TO_END))
    return sinks.all_rows(spark, f"{run}/out").drop(sinks.EPOCH)


def _day(time: str) -> Column:
    """The UTC day of an instant, as a number."""
    return F.floor(F.unix_micros(time) / 86_400_000_000)


def visit_counts_complete_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Live per-user 30-second visit counts after table exclusion; the final table."""
    run = run_folder(spark, "visit_counts_complete_stream")
    lines = table_stream(spark, folder, "visit_lines", REPLAY_FILES_PER_TRIGGER).select("value", "timestamp")
    finish(jobs.count_visits(lines, table_list(spark, folder), f"{run}/out", f"{run}/checkpoint",
                             trigger=TO_END))
    return sinks.latest_epoch(spark, f"{run}/out")


def offenders_append_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Offenders emitted as the watermark closes their windows; lines that come later are dropped."""
    run = run_folder(spark, "offenders_append_stream")
    _replay_lines(spark, folder, f"{run}/arrivals",
                 lambda lines: jobs.offenders_stream(lines, table_list(spark, folder), f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


def visit_ban_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream visits, ban offenders into a copy of the blacklist table; the rows added."""
    run = run_folder(spark, "visit_ban_job")
    seed = read_table(spark, folder, "blacklist_rows")
    table_path = seed_table(seed, f"{run}/blacklist")
    _replay_lines(spark, folder, f"{run}/arrivals",
                 lambda lines: jobs.ban_visitors(lines, table_path, f"{run}/bans", f"{run}/checkpoint"))
    return sinks.all_rows(spark, f"{run}/bans").drop(sinks.EPOCH)


def burst_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    """An alert for each user at the tenth visit within any 30 seconds, streamed from ``visit_feed``."""
    ship_package(spark)
    run = run_folder(spark, "burst_alert_job")
    _replay_feed(spark, folder, f"{run}/arrivals",
                lambda lines: jobs.alert_bursts(lines, table_list(spark, folder), f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


def late_visit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of ``visit_feed`` that arrive after their window has closed, kept while the others are counted."""
    run = run_folder(spark, "late_visit_job")
    _replay_feed(spark, folder, f"{run}/arrivals", lambda lines: jobs.keep_late_visits(
        lines, table_list(spark, folder), f"{run}/late", f"{run}/counts", f"{run}/checkpoint"))
    return sinks.all_rows(spark, f"{run}/late").select("feed_no", "received", "timestamp", "id", "name")


def frequent_words_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Words with at least a thousandth of all occurrences, with approximate counts, from state of fixed size."""
    ship_package(spark)
    run = run_folder(spark, "frequent_words_stream")
    lines = table_stream(spark, folder, "word_lines", REPLAY_FILES_PER_TRIGGER).select("value")
    finish(jobs.summarize_words(lines, f"{run}/out", f"{run}/checkpoint", trigger=TO_END))
    return words.frequent(sinks.latest_parts(spark, f"{run}/out"))


def attention_tumbling_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sum per product and 30-second window, updated per micro-batch; the
    latest row per window and product."""
    run = run_folder(spark, "attention_tumbling_stream")
    records = table_stream(spark, folder, "product_messages", REPLAY_FILES_PER_TRIGGER).select("value")
    finish(jobs.windowed_attention(records, f"{run}/out", f"{run}/checkpoint", "30 seconds", trigger=TO_END))
    return sinks.latest_rows(spark, f"{run}/out", ["window_start", "goodID"])


def attention_curve_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The 5-minute attention curve sliding by one minute, updated per micro-batch."""
    run = run_folder(spark, "attention_curve_stream")
    records = table_stream(spark, folder, "product_messages", REPLAY_FILES_PER_TRIGGER).select("value")
    finish(jobs.windowed_attention(records, f"{run}/out", f"{run}/checkpoint", "5 minutes", "1 minute",
                                   trigger=TO_END))
    return sinks.latest_rows(spark, f"{run}/out", ["window_start", "goodID"])


def attention_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """JSON messages per product and 30-second window, published in update mode; the
    latest message per key."""
    run = run_folder(spark, "attention_publish_job")
    records = table_stream(spark, folder, "product_messages", REPLAY_FILES_PER_TRIGGER).select("value")
    finish(jobs.publish_attention(records, f"{run}/checkpoint", path=f"{run}/topic", trigger=TO_END))
    return sinks.latest_rows(spark, f"{run}/topic", ["key"])


def _tracked(spark: SparkSession, folder: str, job: str, timeout: str, expiry: str) -> DataFrame:
    ship_package(spark)  # the tracker's state function runs in Python workers
    run = run_folder(spark, job)
    records = table_stream(spark, folder, "product_messages", REPLAY_FILES_PER_TRIGGER).select("value")
    drain(jobs.track_attention(records, f"{run}/out", f"{run}/checkpoint", timeout, expiry,
                               trigger={"processingTime": "250 milliseconds"}))
    return sinks.all_rows(spark, f"{run}/out").withColumnRenamed(sinks.EPOCH, "batch")


def attention_console_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tracker rows per product and micro-batch, state expiring 30 s after first sight."""
    return _tracked(spark, folder, "attention_console_job", "30 seconds", "first_batch")


def attention_expiry_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Tracker rows with state expiring 5 minutes after first sight (unless seen again)."""
    return _tracked(spark, folder, "attention_expiry_stream", "5 minutes", "first_batch")


def attention_lifetime_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Tracker rows with a fixed 5-minute state lifetime from first sight."""
    return _tracked(spark, folder, "attention_lifetime_expiry", "5 minutes", "lifetime")


def attention_tracker_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """A JSON message for each product and minute with its records, from state with a 5-minute timeout."""
    ship_package(spark)
    run = run_folder(spark, "attention_tracker_publish_job")
    _replay_topic(spark, folder, f"{run}/arrivals",
                  lambda records: jobs.publish_attention_by_minute(records, f"{run}/checkpoint", path=f"{run}/topic"))
    return sinks.all_rows(spark, f"{run}/topic").drop(sinks.EPOCH)


def _replay_topic(spark: SparkSession, folder: str, path: str, start: Callable[[DataFrame], list | StreamingQuery], hours: int = 24) -> None:
    """Replay the topic in order of broker time, some hours at a time; no minute is divided."""
    rows = read_table(spark, folder, "product_messages").select("offset", "partition", "timestamp", "key", "value")
    replay_in_steps(rows, F.floor(F.unix_seconds("timestamp") / (3600 * hours)), path, start)


def tracked_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products that the attention tracker still holds after the whole topic, read from the state it saved."""
    ship_package(spark)
    run = run_folder(spark, "tracked_products")
    _replay_topic(spark, folder, f"{run}/arrivals", lambda records: jobs.track_attention_by_timer(records, f"{run}/out", f"{run}/checkpoint"))
    return product_timers.saved_attention(spark, f"{run}/checkpoint")


def attention_ring_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The 5-minute attention curve sliding by one minute, streamed a day at a time from a ring of one-minute sums per product."""
    ship_package(spark)
    run = run_folder(spark, "attention_ring_stream")
    _replay_topic(spark, folder, f"{run}/arrivals", lambda records: jobs.attention_curve(records, f"{run}/out", f"{run}/checkpoint"))
    return sinks.latest_rows(spark, f"{run}/out", ["window_start", "goodID"])


def product_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid product event once, despite producer retries, from a table divided by event day."""
    run = run_folder(spark, "product_archive_job")
    _replay_topic(spark, folder, f"{run}/arrivals",
                  lambda records: jobs.archive_products(records, f"{run}/events", f"{run}/rejected", f"{run}/checkpoint"))
    return sinks.all_rows(spark, f"{run}/events").select(
        "partition", "offset", F.col("event_day").cast("date").alias("event_day"), "goodID", "browNum", "stayTime", "isColl", "buyNum", "times")


def product_relay_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every payload relayed unchanged as text; the rows of the second topic."""
    run = run_folder(spark, "product_relay_job")
    records = table_stream(spark, folder, "product_messages", REPLAY_FILES_PER_TRIGGER)
    finish(*jobs.relay_products(records, f"{run}/checkpoint", path=f"{run}/topic", console=True,
                                trigger=TO_END))
    return sinks.all_rows(spark, f"{run}/topic").drop(sinks.EPOCH)


# Final results of the streams, stated over the recorded tables.
WORD_COUNT_JOB_SQL = WINDOWED_WORD_COUNTS_SQL
RUNNING_WORD_COUNT_STREAM_SQL = RUNNING_WORD_COUNTS_SQL
VISIT_FILTER_FILE_JOB_SQL = f"SELECT id, name FROM ({BLACKLIST_EXCLUDE_FILE_SQL})"
VISIT_FILTER_TABLE_STREAM_SQL = f'SELECT id, name, "timestamp" FROM ({BLACKLIST_EXCLUDE_TABLE_SQL})'
VISIT_COUNTS_COMPLETE_STREAM_SQL = VISIT_COUNTS_SQL
ATTENTION_TUMBLING_STREAM_SQL = ATTENTION_TUMBLING_SQL
ATTENTION_CURVE_STREAM_SQL = ATTENTION_SLIDING_SQL
ATTENTION_RING_STREAM_SQL = ATTENTION_SLIDING_SQL
ATTENTION_PUBLISH_JOB_SQL = window_messages_sql(ATTENTION_TUMBLING_SQL)
PRODUCT_RELAY_JOB_SQL = 'SELECT "partition", "offset", decode(value) AS value FROM product_messages'

RETURNING_VISITORS_STREAM_SQL = f"""
WITH v AS (SELECT id, name, "timestamp", epoch_us("timestamp") // 86400000000 AS day FROM ({VISITS_SQL}))
SELECT id, name, "timestamp" FROM v
WHERE day = (SELECT max(day) FROM v) AND name NOT IN (SELECT name FROM v WHERE day = (SELECT max(day) FROM v) - 1)
"""

# Unblocked visits of visit_feed.
FEED_VISITS_SQL = f"""
SELECT f.feed_no, f.received, v."timestamp", v.id, v.name
FROM ({VISITS_SQL.replace('line_no', 'feed_no').replace('visit_lines', 'visit_feed')}) v JOIN visit_feed f USING (feed_no)
WHERE NOT EXISTS (SELECT 1 FROM ({TABLE_NAMES_SQL}) b WHERE b.black_name = v.name)
"""

# A span that starts at some visit holds ten visits once the tenth of them has been received.
BURST_ALERT_JOB_SQL = f"""
WITH v AS ({FEED_VISITS_SQL})
SELECT id, name, min(tenth) AS raised
FROM (SELECT a.id, a.name, list_sort(list(b.received))[10] AS tenth
      FROM v a JOIN v b ON a.id = b.id AND a.name = b.name
           AND b."timestamp" >= a."timestamp" AND b."timestamp" < a."timestamp" + INTERVAL 30 SECOND
      GROUP BY a.id, a.name, a.feed_no)
WHERE tenth IS NOT NULL GROUP BY id, name
"""

LATE_VISIT_JOB_SQL = f"""
WITH v AS (SELECT *, epoch_us(received) // 60000000 AS turn, epoch_us("timestamp") AS us FROM ({FEED_VISITS_SQL})),
marks AS (SELECT turn, max(max(us)) OVER (ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM v GROUP BY turn)
SELECT feed_no, received, "timestamp", id, name FROM v JOIN marks USING (turn)
WHERE (us // 30000000 + 1) * 30000000 <= mark - 30000000
"""

# A product is kept from its first minute that has another within five minutes; without one, only its last minute can still count.
TRACKED_PRODUCTS_SQL = f"""
WITH minutes AS (SELECT goodID, epoch_us("timestamp") // 60000000 AS minute, sum(rank) AS now, min(times) AS first FROM ({SCORED_SQL}) GROUP BY ALL),
states AS (SELECT goodID, coalesce(min(minute) FILTER (WHERE met), max(minute)) AS start, coalesce(bool_or(met), false) AS kept
           FROM (SELECT *, lead(minute) OVER (PARTITION BY goodID ORDER BY minute) - minute <= 5 AS met FROM minutes) GROUP BY goodID)
SELECT m.goodID, arg_max(now, minute) AS nowData, sum(now) AS total, arg_min(first, minute) AS times
FROM states s JOIN minutes m ON m.goodID = s.goodID AND m.minute >= s.start
WHERE kept OR start + 5 > (SELECT max(epoch_us("timestamp")) // 60000000 FROM product_messages)
GROUP BY m.goodID
"""

PRODUCT_ARCHIVE_JOB_SQL = f"""
SELECT "partition", "offset", CAST(make_timestamp(epoch_us(times)) AS DATE) AS event_day, goodID, browNum, stayTime, isColl, buyNum, times
FROM (SELECT s.*, row_number() OVER (PARTITION BY m.key, m.value ORDER BY m."timestamp", m."partition", m."offset") AS copy
      FROM ({SCORED_SQL}) s JOIN product_messages m ON s."partition" = m."partition" AND s."offset" = m."offset")
WHERE copy = 1
"""
