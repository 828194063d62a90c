"""Exclusion by lists that are too long to broadcast.

Visits would have to be shuffled by name to meet such a list.  A Bloom filter of bounded size spares most of
them that: it is broadcast in the list's place and tells which names can't be listed.  Only visits
with other names, the possible hits, are joined with the list itself, so the result is exact.

The filter is a table.  A name's hash chooses one of its rows and a bit in each of the row's four numbers, and
a name may be listed only if all four bits are set.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickguard.operators.blacklist import exclude_blacklisted

WORDS = ("w0", "w1", "w2", "w3")
#: About a name in a hundred that isn't listed passes a filter with so many names a row.
NAMES_PER_ROW = 24
#: About 100 MB in each executor.  Lists of over 25 million names give more possible hits, but the same result.
MAX_ROWS = 1 << 20


@dataclass
class NameFilter:
    """``table`` has at most ``rows`` rows, numbered by ``place``; places without a listed name have none."""

    rows: int
    table: DataFrame


def _place(name: str, rows: int) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(rows))


def _bits(name: str) -> list[Column]:
    """A number with one bit set for each of the four words."""
    own = F.xxhash64(F.lit(1), name)
    shifts = [F.shiftrightunsigned(own, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(len(WORDS))]
    return [F.call_function("shiftleft", F.lit(1).cast("long"), shift) for shift in shifts]


def name_filter(names: DataFrame, list_col: str = "blackName", max_rows: int = MAX_ROWS) -> NameFilter:
    """The filter of a list; null entries are left out."""
    listed = names.where(F.col(list_col).isNotNull()).select(list_col)
    rows = min(max_rows, 1 + listed.count() // NAMES_PER_ROW)
    bits = listed.select(_place(list_col, rows).alias("place"), *[b.alias(w) for b, w in zip(_bits(list_col), WORDS)])
    return NameFilter(rows, bits.groupBy("place").agg(*[F.bit_or(w).alias(w) for w in WORDS]))


def split_by_filter(visits: DataFrame, listed: NameFilter, name_col: str = "name") -> DataFrame:
    """The visits with ``possible``: whether their name may be on the list.  Nothing is shuffled."""
    side = listed.table.select(F.struct(*WORDS).alias("_words"), F.col("place").alias("_place"))
    joined = visits.join(F.broadcast(side), _place(name_col, listed.rows) == F.col("_place"), "left")
    hit = F.lit(True)
    for bit, word in zip(_bits(name_col), WORDS):
        hit = hit & (F.col(f"_words.{word}").bitwiseAND(bit) != 0)
    possible = F.col(name_col).isNotNull() & F.coalesce(hit, F.lit(False))
    return joined.select(*[visits[c] for c in visits.columns], possible.alias("possible"))


def exclude_split(split: DataFrame, names: DataFrame, list_col: str = "blackName", name_col: str = "name") -> DataFrame:
    """The visits of ``split_by_filter`` whose name equals no list entry; repeated visits stay.

    ``split`` is read twice, so persist it if it is costly to make.
    """
    unsure = exclude_blacklisted(split.where("possible"), names, list_col, name_col)
    return split.where("not possible").unionByName(unsure).drop("possible")
