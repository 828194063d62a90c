"""Product attention queries over the table ``product_messages``.

Micro-batches of the live tracker are stood in for by epoch-aligned one-minute buckets
of the broker time ``timestamp``, so the table forms give the rows the stream would give
when each minute of records arrives as one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.operators import attention, parsing
from clickguard.plans.sql import PRODUCT_FIELDS_SQL, SCORED_SQL, bucket_sql, utc_text_sql
from clickguard.session import run_folder
from clickguard.sources.tables import read_table

BATCH = "1 minute"


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_messages")


def scored_events(spark: SparkSession, folder: str, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    events = parsing.parse_product_events(_records(spark, folder).select(*keep, "value"), keep=keep)
    return attention.score(events, keep=keep)


def _batched(spark: SparkSession, folder: str) -> DataFrame:
    scored = scored_events(spark, folder, keep=("timestamp",))
    return scored.select(F.window("timestamp", BATCH).start.alias("batch_start"), "goodID", "rank", "times")


def parse_product_events(spark: SparkSession, folder: str) -> DataFrame:
    """Valid product events with their topic coordinates."""
    return parsing.parse_product_events(_records(spark, folder).select("partition", "offset", "value"))


PARSE_PRODUCT_EVENTS_SQL = f"""
SELECT "partition", "offset", goodID, browNum, stayTime, isColl, buyNum, times
FROM ({SCORED_SQL})
"""


def product_message_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Invalid product records with their reason, written to a quarantine table and read back."""
    problems = parsing.product_record_problems(_records(spark, folder).select("partition", "offset", "value"))
    path = out or f"{run_folder(spark, 'product_message_quarantine')}/quarantine"
    problems.write.mode("append").parquet(path)
    return spark.read.parquet(path)


PRODUCT_MESSAGE_QUARANTINE_SQL = f"""
SELECT "partition", "offset", v AS value,
       CASE WHEN v IS NULL THEN 'null_value' WHEN n <> 6 THEN 'field_count' ELSE 'bad_number' END AS reason
FROM ({PRODUCT_FIELDS_SQL})
WHERE v IS NULL OR n <> 6 OR browNum IS NULL OR stayTime IS NULL OR isColl IS NULL
   OR buyNum IS NULL OR ms IS NULL
"""


def attention_score(spark: SparkSession, folder: str) -> DataFrame:
    """``partition, offset, goodID, rank, times`` per valid event."""
    return scored_events(spark, folder)


ATTENTION_SCORE_SQL = f'SELECT "partition", "offset", goodID, rank, times FROM ({SCORED_SQL})'


def attention_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and one-minute batch: nowData, running total, frozen first-seen time."""
    return attention.attention_history(_batched(spark, folder), "batch_start")


_BATCHES_SQL = f"""
SELECT {bucket_sql('"timestamp"', 60)} AS batch_start, goodID, sum(rank) AS nowData, min(times) AS first
FROM ({SCORED_SQL}) GROUP BY ALL
"""

ATTENTION_HISTORY_SQL = f"""
SELECT batch_start, goodID, nowData,
       sum(nowData) OVER (PARTITION BY goodID ORDER BY batch_start) AS total,
       first(first) OVER (PARTITION BY goodID ORDER BY batch_start) AS times
FROM ({_BATCHES_SQL})
"""


def attention_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Final tracker state per product: total, first-seen time, batches with events."""
    return attention.attention_totals(_batched(spark, folder), "batch_start")


ATTENTION_TOTALS_SQL = f"""
SELECT goodID, sum(nowData) AS total, arg_min(first, batch_start) AS times, count(*)::BIGINT AS batches
FROM ({_BATCHES_SQL}) GROUP BY goodID
"""


def attention_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sum of rank per product and 30-second window of event time."""
    return attention.windowed_attention(scored_events(spark, folder, keep=()), "30 seconds")


ATTENTION_TUMBLING_SQL = f"""
SELECT {bucket_sql('times', 30)} AS window_start, {bucket_sql('times', 30)} + INTERVAL 30 SECOND AS window_end,
       goodID, avg(rank) AS avg, sum(rank) AS sum
FROM ({SCORED_SQL}) GROUP BY ALL
"""


def attention_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """The attention curve: 5-minute windows sliding by one minute."""
    return attention.windowed_attention(scored_events(spark, folder, keep=()), "5 minutes", "1 minute")


ATTENTION_SLIDING_SQL = f"""
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, goodID, avg(rank) AS avg, sum(rank) AS sum
FROM (SELECT {bucket_sql('times', 60)} - to_minutes(k) AS window_start, goodID, rank
      FROM ({SCORED_SQL}) CROSS JOIN range(5) r(k))
GROUP BY ALL
"""


def attention_curve_messages(spark: SparkSession, folder: str) -> DataFrame:
    """JSON key and value messages for each row of the attention curve."""
    return attention.window_messages(attention_sliding(spark, folder))


def _message_sql(source: str, start: str, end: str, avg: str, now: str, keep: str = "") -> str:
    w = f"'[' || {utc_text_sql(start)} || ', ' || {utc_text_sql(end)} || ']'"
    return f"""
SELECT {keep} json_object('window', {w}, 'key', goodID)::VARCHAR AS key,
       json_object('window', {w}, 'key', goodID, 'avg', {avg}::VARCHAR, 'now', {now}::VARCHAR)::VARCHAR AS value
FROM ({source})
"""


def window_messages_sql(windowed_sql: str) -> str:
    """Messages for the rows of a windowed-attention query."""
    return _message_sql(windowed_sql, "window_start", "window_end", "avg", "sum")


ATTENTION_CURVE_MESSAGES_SQL = window_messages_sql(ATTENTION_SLIDING_SQL)


def attention_state_messages(spark: SparkSession, folder: str) -> DataFrame:
    """JSON messages for each tracker row, over the window [times, times + 5 minutes)."""
    return attention.state_messages(attention_history(spark, folder), "batch_start")


ATTENTION_STATE_MESSAGES_SQL = _message_sql(
    ATTENTION_HISTORY_SQL, "times", "times + INTERVAL 5 MINUTE", "total", "nowData", keep="batch_start,")


def attention_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the most attention in each hour, with their positions in the hour before."""
    return attention.leaderboard(scored_events(spark, folder, keep=()))


ATTENTION_LEADERBOARD_SQL = f"""
WITH s AS (SELECT {bucket_sql('times', 3600)} AS hour, goodID, round(sum(rank), 3) AS score FROM ({SCORED_SQL}) GROUP BY ALL),
     p AS (SELECT *, rank() OVER (PARTITION BY hour ORDER BY score DESC) AS position FROM s)
SELECT p.hour, p.goodID, p.position, p.score, q.position AS previous
FROM p LEFT JOIN p q ON q.goodID = p.goodID AND q.hour = p.hour - INTERVAL 1 HOUR
WHERE p.position <= 10
"""


def product_record_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of broker time: valid product records and invalid ones by reason.

    One pass over ``product_messages`` with conditional counts, combined map-side.
    """
    records = _records(spark, folder).select("timestamp", "value")
    reason = parsing.product_record_reason(F.col("value").cast("string"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    counts = [F.count_if(F.col("reason").isNull()).alias("valid")]
    counts += [F.count_if(F.col("reason") == r).alias(r) for r in ("null_value", "field_count", "bad_number")]
    return records.select(day.alias("day"), reason.alias("reason")).groupBy("day").agg(*counts)


PRODUCT_RECORD_HEALTH_SQL = f"""
SELECT DATE '1970-01-01' + CAST(epoch_us("timestamp") // 86400000000 AS INTEGER) AS day,
       count(*) FILTER (WHERE reason IS NULL)::BIGINT AS valid,
       count(*) FILTER (WHERE reason = 'null_value')::BIGINT AS null_value,
       count(*) FILTER (WHERE reason = 'field_count')::BIGINT AS field_count,
       count(*) FILTER (WHERE reason = 'bad_number')::BIGINT AS bad_number
FROM (SELECT "timestamp",
             CASE WHEN v IS NULL THEN 'null_value' WHEN n <> 6 THEN 'field_count'
                  WHEN browNum IS NULL OR stayTime IS NULL OR isColl IS NULL OR buyNum IS NULL OR ms IS NULL
                  THEN 'bad_number' END AS reason
      FROM ({PRODUCT_FIELDS_SQL}))
GROUP BY ALL
"""
