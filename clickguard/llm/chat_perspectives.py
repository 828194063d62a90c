"""Dialogues rendered once per participant, with that participant in the assistant's place.

A model that is to speak as any party of a conversation learns from each of them in turn.
For every speaker the dialogue is written out with the speaker's turns as the assistant's and
everybody else's as those of a named user.  Masks mark the assistant's words, the only
ones to learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_PER_PART = 256
#: Turns that a part repeats from the end of the one before.
CARRIED_TURNS = 64


def _plain(speaker: Column) -> Column:
    """A name without spaces and signs that markers use; different names stay different."""
    for sign in "%_\t\n\x0b\f\r<>|":
        speaker = F.replace(speaker, F.lit(sign), F.lit(f"%{ord(sign):02X}"))
    return F.replace(speaker, F.lit(" "), F.lit("_"))


def _head(speaker: Column, me: Column, narrators: tuple[str, ...]) -> Column:
    user = F.concat(F.lit("user name="), _plain(speaker))
    role = F.when(speaker.isin(*narrators), speaker).when(speaker == me, "assistant").otherwise(user)
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"))


def rotate_perspectives(turns: DataFrame, narrators: tuple[str, ...] = ("system",)) -> DataFrame:
    """``conv_id, speaker, part, text, mask, n_turns``: each dialogue as seen by each of its speakers.

    ``turns`` has ``conv_id, turn, role, text``, the role being the speaker's name.  ``narrators``
    address everybody, keep their own role and get no perspective.  ``mask`` lists the spans of
    ``text`` (``start``, exclusive ``end``, in code points) that the speaker said, with the mark
    that ends a turn.  Markers inside a turn's text are broken up so that they cannot end it.

    Repeated rows count once.  Turns of one number follow each other by speaker and text.  A row without a speaker is
    one by ``unknown``; a null text is an empty turn; turns without a number come last.  A dialogue
    of over 256 turns is cut into parts by turn number, so no task has to hold a long one; each
    part has its own text and positions.  It begins with the last 64 turns of the part before, as context: these are
    neither masked nor counted in ``n_turns``, so every turn is learned once.  Over 256 turns without a number get parts
    of their own, after the others.  Further columns of ``turns`` are ignored; an empty table gives an empty result.
    """
    said = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|", "< |")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), said.alias("text"))
    numbered = rows.where("turn is not null").withColumn("part", F.floor(F.col("turn") / TURNS_PER_PART))
    loose = rows.where("turn is null").distinct()
    counts = loose.groupBy(F.col("conv_id").alias("c")).agg(F.count("*").alias("loose"))
    lasts = numbered.groupBy(F.col("conv_id").alias("d")).agg(F.max("part").alias("last"))
    ends = counts.join(lasts, F.col("c").eqNullSafe(F.col("d")), "left").select("c", "loose", F.coalesce("last", F.lit(0)).alias("last"))
    own = F.col("last") + 1 + F.pmod(F.xxhash64("role", "text"), F.ceil(F.col("loose") / TURNS_PER_PART))
    loose = loose.join(ends, F.col("conv_id").eqNullSafe(F.col("c"))) \
        .withColumn("part", F.when(F.col("loose") > TURNS_PER_PART, own).otherwise(F.col("last"))).select(numbered.columns)
    rows = numbered.unionByName(loose)
    carries = F.col("turn").isNotNull() & (F.pmod("turn", F.lit(TURNS_PER_PART)) >= TURNS_PER_PART - CARRIED_TURNS)
    places = F.when(carries, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    order = F.struct(F.col("turn").isNull().alias("loose"), "turn", "role", "text", (F.col("ahead") == 1).alias("carried"))
    parts = rows.withColumn("ahead", F.explode(places)).groupBy("conv_id", (F.col("part") + F.col("ahead")).alias("part")) \
        .agg(F.array_sort(F.collect_set(order)).alias("turns")).where(F.exists("turns", lambda t: ~t["carried"]))
    speakers = rows.where(~F.col("role").isin(*narrators)).select(F.col("conv_id").alias("c"), F.col("role").alias("speaker")).distinct()
    views = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("c"))).drop("c")

    me, end = F.col("speaker"), "<|im_end|>\n"
    pieces = F.transform("turns", lambda t: F.struct(
        _head(t["role"], me, narrators).alias("head"), F.concat(t["text"], F.lit(end)).alias("body"), ((t["role"] == me) & ~t["carried"]).alias("own")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))

    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["head"])
        stop = begin + F.length(piece["body"])
        span = F.struct(begin.alias("start"), (stop - 1).alias("end"))
        return F.struct(stop.alias("at"), F.when(piece["own"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return views.select("conv_id", "speaker", "part", pieces.alias("pieces"), F.size(F.filter("turns", lambda t: ~t["carried"])).alias("n_turns")).select(
        "conv_id", "speaker", "part",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
        F.aggregate("pieces", start, add, lambda s: s["spans"]).alias("mask"), "n_turns")
