"""Visit and blacklist queries over the tables ``visit_lines``, ``blacklist_lines`` and
``blacklist_rows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.operators import blacklist, parsing, rates
from clickguard.plans.sql import TABLE_NAMES_SQL, VISITS_SQL, bucket_sql
from clickguard.session import run_folder
from clickguard.sources.blacklists import list_names
from clickguard.sources.tables import read_table


def visits(spark: SparkSession, folder: str) -> DataFrame:
    """Valid visits ``line_no, id, name, timestamp``; malformed lines are skipped."""
    lines = read_table(spark, folder, "visit_lines").select("line_no", "value", "timestamp")
    return parsing.parse_visits(lines)


def table_list(spark: SparkSession, folder: str) -> DataFrame:
    """Names blocked by the blacklist table."""
    return list_names(read_table(spark, folder, "blacklist_rows"))


def file_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the blacklist files, unchanged, as ``blackName``."""
    return read_table(spark, folder, "blacklist_lines").select(F.col("value").alias("blackName"))


def parse_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Typed visits ``line_no, id, name, timestamp`` from ``visit_lines``; every valid line,
    repeated lines included, nothing trimmed or case-folded."""
    return visits(spark, folder)


PARSE_VISITS_SQL = VISITS_SQL


def visit_line_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Malformed visit lines with their reason, written to a quarantine table and read back."""
    lines = read_table(spark, folder, "visit_lines").select("line_no", "value", "timestamp")
    path = out or f"{run_folder(spark, 'visit_line_quarantine')}/quarantine"
    parsing.visit_line_problems(lines).write.mode("append").parquet(path)
    return spark.read.parquet(path)


VISIT_LINE_QUARANTINE_SQL = f"""
SELECT line_no, value, "timestamp",
       CASE WHEN n <> 2 THEN 'field_count' ELSE 'bad_id' END AS reason
FROM (
  SELECT line_no, value, "timestamp", len(f) AS n,
         CASE WHEN regexp_full_match(regexp_replace(f[1], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(f[1], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS INTEGER) END AS id
  FROM (SELECT line_no, value, "timestamp",
               CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(value, ' '), ' ') END AS f
        FROM visit_lines)
)
WHERE n <> 2 OR id IS NULL
"""


def blacklist_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Each visit with the matching blacklist file line, or null."""
    return blacklist.flag_blacklisted(visits(spark, folder), file_list(spark, folder))


BLACKLIST_FLAG_SQL = f"""
SELECT v.line_no, v.id, v.name, v."timestamp", b.value AS blackName
FROM ({VISITS_SQL}) v LEFT JOIN blacklist_lines b ON v.name = b.value
"""


def blacklist_exclude_file(spark: SparkSession, folder: str) -> DataFrame:
    """Visits whose name is on none of the blacklist files."""
    return blacklist.exclude_blacklisted(visits(spark, folder), file_list(spark, folder))


BLACKLIST_EXCLUDE_FILE_SQL = f"""
SELECT * FROM ({VISITS_SQL}) v
WHERE NOT EXISTS (SELECT 1 FROM blacklist_lines b WHERE b.value = v.name)
"""


def blacklist_exclude_table(spark: SparkSession, folder: str) -> DataFrame:
    """Visits whose name is not in the blacklist table."""
    return blacklist.exclude_blacklisted(visits(spark, folder), table_list(spark, folder))


EXCLUDED_BY_TABLE_SQL = f"""
SELECT * FROM ({VISITS_SQL}) v
WHERE NOT EXISTS (SELECT 1 FROM ({TABLE_NAMES_SQL}) b WHERE b.black_name = v.name)
"""
BLACKLIST_EXCLUDE_TABLE_SQL = EXCLUDED_BY_TABLE_SQL


def blocked_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits the blacklist table removes, once each."""
    return blacklist.blocked_visits(visits(spark, folder), table_list(spark, folder))


BLOCKED_VISITS_SQL = f"""
SELECT * FROM ({VISITS_SQL}) v
WHERE EXISTS (SELECT 1 FROM ({TABLE_NAMES_SQL}) b WHERE b.black_name = v.name)
"""


def blacklist_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed name: blocked visits and distinct ids."""
    return blacklist.blacklist_hits(visits(spark, folder), read_table(spark, folder, "blacklist_rows"))


BLACKLIST_HITS_SQL = f"""
SELECT n.black_name, count(v.id)::BIGINT AS visits, count(DISTINCT v.id)::BIGINT AS ids
FROM (SELECT DISTINCT black_name FROM blacklist_rows WHERE black_name IS NOT NULL) n
LEFT JOIN ({VISITS_SQL}) v ON v.name = n.black_name
GROUP BY n.black_name
"""


def namesake_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Users blocked only through a namesake on the blacklist table."""
    return blacklist.namesake_blocks(visits(spark, folder), read_table(spark, folder, "blacklist_rows"))


NAMESAKE_BLOCKS_SQL = f"""
SELECT v.id, v.name, count(*)::BIGINT AS visits
FROM ({VISITS_SQL}) v
WHERE EXISTS (SELECT 1 FROM blacklist_rows b WHERE b.black_name = v.name)
  AND NOT EXISTS (SELECT 1 FROM blacklist_rows b WHERE b.black_name = v.name AND b.black_id = v.id)
GROUP BY v.id, v.name
"""


def _counts_sql(source: str, seconds: int, threshold: int | None) -> str:
    having = f"HAVING count(*) >= {threshold}" if threshold else ""
    return f"""
SELECT {bucket_sql('"timestamp"', seconds)} AS window_start,
       {bucket_sql('"timestamp"', seconds)} + INTERVAL ({seconds}) SECOND AS window_end,
       id, name, count(*)::BIGINT AS count
FROM ({source}) GROUP BY ALL {having}
"""


def visit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per id, name and 30-second window, after table exclusion."""
    return blacklist.exclude_blacklisted(rates.visit_counts(visits(spark, folder)), table_list(spark, folder))


VISIT_COUNTS_SQL = _counts_sql(EXCLUDED_BY_TABLE_SQL, 30, None)


def offenders(spark: SparkSession, folder: str) -> DataFrame:
    """Users with at least 10 visits in a 30-second window, after table exclusion."""
    return blacklist.exclude_blacklisted(rates.offenders(visits(spark, folder)), table_list(spark, folder))


OFFENDERS_SQL = _counts_sql(EXCLUDED_BY_TABLE_SQL, 30, 10)


def offenders_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Users with at least 10 visits in a one-minute window, after table exclusion."""
    return blacklist.exclude_blacklisted(rates.offenders(visits(spark, folder), window="1 minute"), table_list(spark, folder))


OFFENDERS_PER_MINUTE_SQL = _counts_sql(EXCLUDED_BY_TABLE_SQL, 60, 10)


def offenders_by_file_list(spark: SparkSession, folder: str) -> DataFrame:
    """Users with at least 10 visits in a 30-second window, after file-list exclusion."""
    return blacklist.exclude_blacklisted(rates.offenders(visits(spark, folder)), file_list(spark, folder))


OFFENDERS_BY_FILE_LIST_SQL = _counts_sql(BLACKLIST_EXCLUDE_FILE_SQL, 30, 10)


def missed_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Users with at least 10 visits within 30 seconds whom ``offenders`` misses, as a window boundary splits each burst."""
    return blacklist.exclude_blacklisted(rates.split_bursts(visits(spark, folder)), table_list(spark, folder))


MISSED_BURSTS_SQL = f"""
SELECT id, name, max(n)::BIGINT AS most, min("timestamp") FILTER (WHERE n >= 10) AS first_start
FROM (SELECT *, count(*) OVER (PARTITION BY id, name ORDER BY epoch_us("timestamp")
                               RANGE BETWEEN CURRENT ROW AND 29999999 FOLLOWING) AS n
      FROM ({EXCLUDED_BY_TABLE_SQL})) v
WHERE NOT EXISTS (SELECT 1 FROM ({OFFENDERS_SQL}) o WHERE o.id = v.id AND o.name = v.name)
GROUP BY id, name HAVING max(n) >= 10
"""


def late_offenders(spark: SparkSession, folder: str) -> DataFrame:
    """Offenders in ``visit_feed`` that a stream misses, as too many of their visits arrive after the window has closed."""
    lines = read_table(spark, folder, "visit_feed")
    parsed = parsing.parse_visits(lines.select("received", "value", "timestamp"))
    kept = blacklist.exclude_blacklisted(rates.arrival_counts(parsed), table_list(spark, folder))
    return rates.missed_offenders(kept)


def ban_review(spark: SparkSession, folder: str) -> DataFrame:
    """Names on the blacklist table that could be released, as no visitor under them visits too often."""
    return rates.lenient_bans(visits(spark, folder), table_list(spark, folder))


BAN_REVIEW_SQL = f"""
SELECT n.black_name, coalesce(sum(w.n), 0)::BIGINT AS visits, coalesce(max(w.n), 0)::BIGINT AS peak, max(w.last) AS last_visit
FROM (SELECT DISTINCT black_name FROM blacklist_rows WHERE black_name IS NOT NULL) n
LEFT JOIN (SELECT name, id, count(*) AS n, max("timestamp") AS last
           FROM ({VISITS_SQL}) GROUP BY name, id, {bucket_sql('"timestamp"', 30)}) w ON w.name = n.black_name
GROUP BY n.black_name HAVING coalesce(max(w.n), 0) < 10
"""


def blacklist_near_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Blacklist file lines that fail to block a visitor only because case or surrounding spaces differ."""
    return blacklist.near_misses(visits(spark, folder), file_list(spark, folder))


BLACKLIST_NEAR_MISSES_SQL = f"""
SELECT l.value AS listed, v.name, v.visits
FROM (SELECT DISTINCT value FROM blacklist_lines) l
JOIN (SELECT name, count(*)::BIGINT AS visits FROM ({BLACKLIST_EXCLUDE_FILE_SQL}) GROUP BY name) v
  ON lower(trim(l.value, ' ')) = lower(trim(v.name, ' '))
"""


def visit_line_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of line time: valid visit lines and malformed ones by reason.

    One pass over ``visit_lines`` with conditional counts, combined map-side; a rising
    share of malformed lines points at a broken line source.
    """
    lines = read_table(spark, folder, "visit_lines").select("line_no", "value", "timestamp")
    reason = parsing.visit_line_reason(F.col("value"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    return (lines.select(day.alias("day"), reason.alias("reason")).groupBy("day")
            .agg(F.count_if(F.col("reason").isNull()).alias("valid"),
                 F.count_if(F.col("reason") == "field_count").alias("field_count"),
                 F.count_if(F.col("reason") == "bad_id").alias("bad_id")))


VISIT_LINE_HEALTH_SQL = f"""
SELECT DATE '1970-01-01' + CAST(epoch_us(l."timestamp") // 86400000000 AS INTEGER) AS day,
       count(*) FILTER (WHERE q.reason IS NULL)::BIGINT AS valid,
       count(*) FILTER (WHERE q.reason = 'field_count')::BIGINT AS field_count,
       count(*) FILTER (WHERE q.reason = 'bad_id')::BIGINT AS bad_id
FROM visit_lines l
LEFT JOIN (SELECT DISTINCT line_no, value, "timestamp", reason FROM ({VISIT_LINE_QUARANTINE_SQL})) q
  ON l.line_no = q.line_no AND l.value = q.value AND l."timestamp" = q."timestamp"
GROUP BY ALL
"""
