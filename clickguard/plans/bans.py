"""Banning jobs: append offenders to the blacklist table, once per (id, name).

The blacklist table is a Parquet table in a folder the job may write to; a new table is
seeded from an existing list of ``(black_id, black_name)`` rows.  Each run reads the
table afresh, so bans written by one run or one day block visits in the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.operators import blacklist, rates
from clickguard.plans.sql import VISITS_SQL
from clickguard.plans.visits import OFFENDERS_SQL, file_list, visits
from clickguard.session import run_folder
from clickguard.sources.blacklists import BanTable, ban_table, list_names
from clickguard.sources.tables import read_table

DAY_SECONDS = 86_400


def seed_table(seed: DataFrame, table_path: str) -> str:
    """Write ``seed``'s ``(black_id, black_name)`` rows as a new blacklist table."""
    seed.select(F.col("black_id").cast("int"), F.col("black_name").cast("string")) \
        .write.mode("errorifexists").parquet(table_path)
    return table_path


def append_new_bans(spark: SparkSession, visits_df: DataFrame, table_path: BanTable | str, out_path: str,
                    window: str = rates.DEFAULT_WINDOW, threshold: int = rates.DEFAULT_THRESHOLD) -> DataFrame:
    """One round of banning over ``visits_df``; returns the rows appended to the table.

    Visits whose name the table lists are excluded; pairs with a window of at least
    ``threshold`` visits that are not yet rows of the table are written to ``out_path``
    (a new folder) and then appended to the table from there, so the result is stable
    and a rerun appends nothing.
    """
    store = ban_table(table_path)
    table = store.read(spark)
    found = blacklist.exclude_blacklisted(rates.offenders(visits_df, window, threshold), list_names(table))
    rates.new_bans(found, table).write.mode("errorifexists").parquet(out_path)
    appended = spark.read.parquet(out_path)
    store.append(appended)
    return appended


def ban_writer_job(spark: SparkSession, folder: str, table_path: BanTable | str | None = None) -> DataFrame:
    """Ban users with at least 10 visits in a 30-second window, appending each new
    ``(black_id, black_name)`` once to the blacklist table.

    Without ``table_path`` the table is a fresh copy of ``blacklist_rows`` in the shared
    folder.
    """
    run = run_folder(spark, "ban_writer_job")
    if table_path is None:
        table_path = seed_table(read_table(spark, folder, "blacklist_rows"), f"{run}/blacklist")
    return append_new_bans(spark, visits(spark, folder), table_path, f"{run}/appended")


def import_names(spark: SparkSession, visits_df: DataFrame, names: DataFrame, table_path: BanTable | str,
                 work_path: str) -> DataFrame:
    """Move listed names into the blacklist table; returns the ``(black_id, black_name)`` rows appended.

    Every id that visits under a listed name gets a row, unless the table has it, so a rerun
    appends nothing.  Names that no visit bears have no id: they go to ``work_path/unclaimed``.
    """
    store, listed = ban_table(table_path), names.distinct()
    users = blacklist.blocked_visits(visits_df.select("id", "name").distinct(), listed)
    rates.new_bans(users, store.read(spark)).write.mode("errorifexists").parquet(f"{work_path}/appended")
    listed.join(visits_df.select(F.col("name").alias("blackName")).distinct(), "blackName", "left_anti") \
        .write.mode("errorifexists").parquet(f"{work_path}/unclaimed")
    appended = spark.read.parquet(f"{work_path}/appended")
    store.append(appended)
    return appended


def blacklist_import_job(spark: SparkSession, folder: str) -> DataFrame:
    """Move the blacklist files into a copy of the blacklist table, with user ids taken from the visits."""
    run = run_folder(spark, "blacklist_import_job")
    table_path = seed_table(read_table(spark, folder, "blacklist_rows"), f"{run}/blacklist")
    return import_names(spark, visits(spark, folder), file_list(spark, folder), table_path, run)


BLACKLIST_IMPORT_JOB_SQL = f"""
SELECT DISTINCT id AS black_id, name AS black_name FROM ({VISITS_SQL}) v
WHERE EXISTS (SELECT 1 FROM blacklist_lines l WHERE l.value = v.name)
  AND NOT EXISTS (SELECT 1 FROM blacklist_rows b WHERE b.black_id = v.id AND b.black_name = v.name)
"""


def replay_daily_bans(spark: SparkSession, visits_df: DataFrame, table_path: BanTable | str, work_path: str,
                      window: str = rates.DEFAULT_WINDOW, threshold: int = rates.DEFAULT_THRESHOLD) -> DataFrame:
    """Replay visits one UTC day at a time, banning each day's offenders by name.

    Before a day is processed, the earlier days' bans are appended to the table, so they
    block that name, namesakes included, from then on.  Returns the ban log
    ``id, name, ban_day``.

    Exclusion is by name, so it commutes with counting per (id, name): the visits are
    read and counted once, excluding the names listed at the start, and only the
    offending windows are kept, per day, in a small table under ``work_path``.  Each day
    then only checks its offending windows against the table as it stands.
    """
    store = ban_table(table_path)
    start_table = store.read(spark)
    day = F.floor(F.unix_seconds("timestamp") / DAY_SECONDS).cast("int").alias("day")
    counted = visits_df.groupBy(day, F.window("timestamp", window).alias("window"), "id", "name").count()
    found = counted.where(F.col("count") >= threshold).select("day", "id", "name")
    (blacklist.exclude_blacklisted(found, list_names(start_table)).repartition("day")
     .write.mode("errorifexists").partitionBy("day").parquet(f"{work_path}/offending"))
    offending = spark.read.parquet(f"{work_path}/offending")
    days = sorted(r["day"] for r in offending.select("day").distinct().collect())
    for d in days:
        table = store.read(spark)
        today = offending.where(F.col("day") == d)
        fresh = blacklist.exclude_blacklisted(today, list_names(table))
        out = f"{work_path}/bans/day={d}"
        rates.new_bans(fresh, table).write.mode("errorifexists").parquet(out)
        store.append(spark.read.parquet(out))
    if not days:
        return spark.createDataFrame([], "id int, name string, ban_day date")
    return spark.read.parquet(f"{work_path}/bans").select(
        F.col("black_id").alias("id"), F.col("black_name").alias("name"),
        F.date_from_unix_date("day").alias("ban_day"))


def ban_feedback_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Replay ``visit_lines`` one UTC day at a time from a copy of ``blacklist_rows``; each
    day's offenders are banned by name from the next day on.  ``id, name, ban_day``."""
    run = run_folder(spark, "ban_feedback_daily")
    table_path = seed_table(read_table(spark, folder, "blacklist_rows"), f"{run}/blacklist")
    return replay_daily_bans(spark, visits(spark, folder), table_path, f"{run}/work")


# Offending pairs not yet rows of the table: what one round appends.
BAN_WRITER_JOB_SQL = f"""
SELECT DISTINCT id AS black_id, name AS black_name FROM ({OFFENDERS_SQL}) o
WHERE NOT EXISTS (SELECT 1 FROM blacklist_rows b WHERE b.black_id = o.id AND b.black_name = o.name)
"""

# Daily feedback in closed form.  Bans block by name from the next day on, so a pair is
# banned on its first offending day exactly when no pair of its name offended earlier.
BAN_FEEDBACK_DAILY_SQL = f"""
WITH f AS (SELECT id, name, min(epoch_us(window_start) // 86400000000) AS d FROM ({OFFENDERS_SQL}) GROUP BY id, name),
     n AS (SELECT name, min(d) AS dn FROM f GROUP BY name)
SELECT f.id, f.name, DATE '1970-01-01' + CAST(f.d AS INTEGER) AS ban_day
FROM f JOIN n ON f.name = n.name
WHERE f.d = n.dn
"""
