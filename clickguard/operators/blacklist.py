"""Blacklist joins: tag, exclude, audit and explain blocked visits.

Names match exactly (binary comparison: case, spaces and Unicode form count) and a null
name never matches.  Lists are the small side of every join: Spark broadcasts a list
whose measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (AQE re-checks the
size at run time, also for sources without statistics such as JDBC) and otherwise runs a
sort-merge join.  Spark splits a hot visitor name across tasks there, but not if a later
step groups by name: so exclude by name *after* counting visits wherever the order does not
matter, or give ``salt_buckets``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _names(names: DataFrame, list_col: str, broadcast: bool) -> DataFrame:
    side = names.select(F.col(list_col).alias("blackName"))
    return F.broadcast(side) if broadcast else side


def _join(visits: DataFrame, names: DataFrame, how: str, list_col: str, name_col: str,
          broadcast: bool, salt_buckets: int | None) -> DataFrame:
    side = _names(names, list_col, broadcast)
    if not salt_buckets or broadcast:
        return visits.join(side, visits[name_col] == side["blackName"], how)
    # Salted sort-merge join: each visit goes to one of ``salt_buckets`` sub-keys of its
    # name and every list entry is copied to all of them, so a name carried by a large
    # share of the visits spreads over that many tasks.  Each visit still meets every
    # entry of its name exactly once.
    salted = visits.withColumn("_salt", F.pmod(F.xxhash64(*visits.columns), F.lit(salt_buckets)))
    copies = side.select("blackName", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))).alias("_salt"))
    cond = (salted[name_col] == copies["blackName"]) & (salted["_salt"] == copies["_salt"])
    joined = salted.join(copies, cond, how)
    keep = [salted[c] for c in visits.columns] + ([copies["blackName"]] if how == "left" else [])
    return joined.select(keep)


def flag_blacklisted(visits: DataFrame, names: DataFrame, list_col: str = "blackName",
                     name_col: str = "name", broadcast: bool = False,
                     salt_buckets: int | None = None) -> DataFrame:
    """Each visit with ``blackName``: one row per matching list entry, or one null row.

    A name listed k times gives k rows.  ``broadcast=True`` is for lists whose size the
    caller has bounded; ``salt_buckets`` spreads hot names when the list is joined by
    sort-merge.
    """
    return _join(visits, names, "left", list_col, name_col, broadcast, salt_buckets)


def exclude_blacklisted(visits: DataFrame, names: DataFrame, list_col: str = "blackName",
                        name_col: str = "name", broadcast: bool = False,
                        salt_buckets: int | None = None) -> DataFrame:
    """The visits whose name equals no list entry; repeated visits stay.

    Equal to ``flag_blacklisted`` followed by ``blackName IS NULL``, written as an anti
    join so no visit is ever multiplied.
    """
    return _join(visits, names, "left_anti", list_col, name_col, broadcast, salt_buckets)


def blocked_visits(visits: DataFrame, names: DataFrame, list_col: str = "blackName",
                   name_col: str = "name", broadcast: bool = False,
                   salt_buckets: int | None = None) -> DataFrame:
    """The visits a list removes, once each however often the name is listed."""
    return _join(visits, names, "left_semi", list_col, name_col, broadcast, salt_buckets)


def blacklist_hits(visits: DataFrame, table: DataFrame) -> DataFrame:
    """Per distinct listed name: the visits it blocks and the distinct ids behind them.

    Visits are counted per (name, id) before they meet the list, so a crawler account with a
    large share of all visits shrinks to one row per task before any shuffle.
    """
    names = table.where(F.col("black_name").isNotNull()).select("black_name").distinct()
    per_pair = visits.groupBy("name", "id").agg(F.count(F.lit(1)).alias("n"))
    per_pair = per_pair.join(names, per_pair["name"] == names["black_name"], "left_semi")
    per_name = per_pair.groupBy("name").agg(F.sum("n").alias("visits"), F.count(F.lit(1)).alias("ids"))
    return (names.join(per_name, names["black_name"] == per_name["name"], "left")
            .select("black_name",
                    F.coalesce(F.col("visits"), F.lit(0)).cast("bigint").alias("visits"),
                    F.coalesce(F.col("ids"), F.lit(0)).cast("bigint").alias("ids")))


def namesake_blocks(visits: DataFrame, table: DataFrame) -> DataFrame:
    """Users (id, name) blocked only because another id with their name is on the table.

    Offenders are found per id and name, but bans apply by name, so a namesake of a
    banned user loses access too.  ``visits`` counts the pair's visits.
    """
    names = table.where(F.col("black_name").isNotNull()).select("black_name").distinct()
    pairs = visits.groupBy("id", "name").agg(F.count(F.lit(1)).alias("visits"))
    pairs = pairs.join(names, pairs["name"] == names["black_name"], "left_semi")
    rows = table.where(F.col("black_name").isNotNull() & F.col("black_id").isNotNull())
    rows = rows.select("black_id", "black_name")
    return pairs.join(rows, (pairs["id"] == rows["black_id"]) & (pairs["name"] == rows["black_name"]),
                      "left_anti")


def near_misses(visits: DataFrame, names: DataFrame) -> DataFrame:
    """Listed names that fail to block a visitor only through case or surrounding spaces.

    ``listed, name, visits``: one row per distinct list entry and visitor name that no entry
    equals, if both are equal without outer spaces and in lower case.  Accents count.
    """
    listed = names.select(F.col("blackName").alias("listed")).distinct()
    counts = visits.groupBy("name").agg(F.count("*").alias("visits"))
    unblocked = exclude_blacklisted(counts, names)
    same = F.lower(F.trim("listed")) == F.lower(F.trim("name"))
    return listed.join(unblocked, same).select("listed", "name", "visits")
