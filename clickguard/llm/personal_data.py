"""Personal data in whole texts: fixed patterns, and identifiers found by their context.

E-mail addresses, IP addresses, payment cards and phone numbers have fixed forms.  Other
identifiers (member numbers, account names) do not, but people write them after the same
words.  Starting from the fixed forms as seeds:

1. every span of fixed form is a *seed* for its context: the word before it with the signs
   in between.  After contexts with at least three distinct seeds, every other token is a
   candidate, with or without digits;
2. contexts and values form a graph.  A context's confidence is the mean belief in its
   distinct values, counted as if it had one more value that is not personal; the belief
   in a value that is no seed is the chance that at least one of its trusted contexts is right,
   times the share of its uses that follow trusted contexts, so ordinary words earn little;
3. after ``ROUNDS`` exchanges, contexts with a confidence of 0.8 and at least three seeds mark
   their other values as personal data too.  A value without digits is left alone if most of
   its uses are elsewhere: it is an ordinary word;
4. the values found become seeds themselves, so they can reveal contexts that no fixed form follows.

Only tokens after contexts with enough seeds are shuffled, and without a trusted context the search ends.
All of this is DataFrame functions; only contexts and values are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.session import run_folder

#: Each starts only where a run of its characters starts, so a long run is read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9](?:[ ().-]*+[0-9])++",
}
KINDS = [*PATTERNS, "identifier"]
_IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
#: Stands in for each character of a span of fixed form, so that other tokens keep their positions.
_TAKEN = "\0"
_BEFORE = r"\p{L}{1,40}+[^\p{L}\p{N}\x00]{1,6}+"
_CONTEXT = rf"({_BEFORE})$"
_TOKEN = r"[\p{L}\p{N}]++(?:[._@+-]++[\p{L}\p{N}]++)*+"
_MENTION = rf"({_BEFORE})(?=({_TOKEN}))"
CONFIDENCE = 0.8
SEEDS = 3
ROUNDS = 3
#: How often found values may teach new contexts.
DISCOVERIES = 2
#: So many values, eight bytes each, may be sent to every task.
FEW_VALUES = 200_000
_SPAN = "start: int, kind: int, end: int"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$"),
        "card": F.length(digits).between(14, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(10, 15),
    }[kind]


def _located(text: Column, found: Column, pattern: str) -> Column:
    """``start, end, value, before`` of each match, from the pieces of text between the matches."""
    pieces = F.split(text, pattern, -1)
    step = F.arrays_zip(found.alias("value"), F.slice(pieces, 1, F.size(found)).alias("piece"))
    empty = F.array().cast("array<struct<start: int, end: int, value: string, before: string>>")

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["piece"])
        end = start + F.length(match["value"])
        one = F.struct(start.alias("start"), end.alias("end"), match["value"].alias("value"),
                       F.right(match["piece"], F.lit(48)).alias("before"))
        return F.struct(end.alias("at"), F.array_append(state["out"], one).alias("out"))

    spans = F.aggregate(step, F.struct(F.lit(0).alias("at"), empty.alias("out")), add, lambda s: s["out"])
    return F.when(F.size(found) > 0, spans).otherwise(empty)


def _spans_of(kind: str) -> Column:
    """The valid matches of a kind as spans."""
    return F.transform(F.filter(kind, lambda m: _valid(kind, m["value"])), lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end")))


def _seeds_of(kind: str) -> Column:
    """The valid matches of a kind that follow a word, as ``context, value``."""
    return F.transform(F.filter(kind, lambda m: _valid(kind, m["value"]) & m["before"].rlike(_CONTEXT)), lambda m: F.struct(
        F.xxhash64(F.lower(F.regexp_extract(m["before"], _CONTEXT, 1))).alias("context"), F.xxhash64(m["value"]).alias("value")))


def _scan(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Per row its key, the spans of fixed form, these as seeds with their contexts, and the rest of the text."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(id_column, text).alias("key"), text.alias("text"))
    rows = rows.select("*", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"{k}_found") for k, p in PATTERNS.items()])
    rows = rows.select("id", "key", "text", *[_located(F.col("text"), F.col(f"{k}_found"), p).alias(k) for k, p in PATTERNS.items()])
    rows = rows.select("id", "key", "text", F.array_sort(F.concat(*map(_spans_of, PATTERNS))).alias("base"),
                       F.concat(*map(_seeds_of, PATTERNS)).alias("seeds"))
    rest = F.aggregate("base", F.col("text"), lambda t, s: F.overlay(
        t, F.repeat(F.lit(_TAKEN), s["end"] - s["start"]), s["start"] + 1))
    return rows.select("id", "key", "base", "seeds", F.when(F.size("base") > 0, rest).otherwise(F.col("text")).alias("rest"))


def _tokens(rows: DataFrame) -> DataFrame:
    """``rows`` once per token that follows a word: ``place`` in the row, ``context`` as a hash, and ``token``."""
    found = [F.regexp_extract_all("rest", F.lit(_MENTION), F.lit(group)).alias(name) for group, name in ((1, "before"), (2, "token"))]
    return rows.select("*", *found).select(*rows.columns, F.posexplode(F.arrays_zip("before", "token")).alias("place", "m")) \
        .select(*rows.columns, "place", F.xxhash64(F.lower("m.before")).alias("context"), F.col("m.token").alias("token"))


def _saved(table: DataFrame) -> DataFrame:
    """The table written and read again, so that it is computed once and joins know its size."""
    path = run_folder(table.sparkSession, "personal_data")
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.parquet(path)


def _values(rows: DataFrame) -> DataFrame:
    """``context, value`` of every token that follows a word."""
    return _tokens(rows.select("rest")).select("context", F.xxhash64("token").alias("value"))


def _edges(rows: DataFrame, seeds: DataFrame) -> DataFrame:
    """``context, value, known, times`` after the contexts that have enough distinct seeds; no other token is shuffled.

    Most of a context's values must be seeds for it to be trusted, so common words, which also precede
    a few seeds, are told by a rough count of all their values.  Found values may make up for it later.
    """
    taught = _saved(seeds.groupBy("context").agg(F.count_distinct("value").alias("n")).where(F.col("n") >= SEEDS))
    others = _values(rows).join(taught.select("context"), "context").groupBy("context").agg(F.approx_count_distinct("value").alias("others"))
    asked = _saved(taught.join(others, "context", "left").where("others is null or others <= 2 * n").select("context"))
    every = _values(rows).withColumn("known", F.lit(False)).unionByName(seeds.withColumn("known", F.lit(True)))
    return _saved(every.join(asked, "context").groupBy("context", "value").agg(F.max("known").alias("known"), F.count("*").alias("times")))


def _uses(rows: DataFrame, values: DataFrame) -> DataFrame:
    """``value, uses``: how often each of the values follows a word, whatever the word."""
    found = _values(rows)
    if values.count() <= FEW_VALUES:
        found = found.join(F.broadcast(values), "value", "left_semi")
    return found.groupBy("value").agg(F.count("*").alias("uses")).join(values, "value", "left_semi")


def _near(edges: DataFrame, contexts: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """``value, found, share`` of the values after trusted contexts that are no seeds: the chance that one of
    these contexts is right, and the share of the value's uses that follow them.  Uses are counted in ``rows``, or else in ``edges``."""
    near = _saved(edges.where("not known").join(contexts, "context").groupBy("value").agg(
        (1 - F.exp(F.sum(F.log(1 - F.least("confidence", F.lit(0.999)))))).alias("found"), F.sum("times").alias("near")))
    uses = edges.groupBy("value").agg(F.sum("times").alias("uses")) if rows is None else _uses(rows, near.select("value"))
    return _saved(near.join(uses, "value").select("value", "found", F.least(F.lit(1.0), F.col("near") / F.col("uses")).alias("share")))


def trusted_contexts(edges: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """``context, confidence`` of the contexts that mark personal data.

    ``edges`` has ``context, value, known``, each context and value once, and may have ``times``,
    the number of such uses.  How often a value is used after other words is counted in ``rows``.
    """
    if "times" not in edges.columns:
        edges = edges.withColumn("times", F.lit(1))
    counts = _saved(edges.groupBy("context").agg(F.count_if("known").alias("seeds"), F.count("*").alias("values")).where(F.col("seeds") >= SEEDS))
    belief, contexts = F.col("seeds"), counts
    for turn in range(ROUNDS):
        contexts = _saved(contexts.withColumn("confidence", belief / (F.col("values") + 1))
                          .where(F.col("confidence") >= CONFIDENCE).select("context", "confidence"))
        if turn == ROUNDS - 1 or contexts.isEmpty():
            return contexts
        gained = edges.where("not known").join(_near(edges, contexts, rows), "value").groupBy("context") \
            .agg(F.sum(F.col("found") * F.col("share")).alias("gained"))
        belief, contexts = F.col("seeds") + F.coalesce("gained", F.lit(0.0)), counts.join(gained, "context", "left")


def find_personal_data(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """``id, key, base, spans`` for every row: spans of fixed form, and all spans with the discovered ones.

    A span is ``start, kind, end``: ``kind`` is its place in ``KINDS``, positions are code points,
    the end is exclusive, and both lists are sorted.  ``key`` is a hash of id and text.  A null
    text has no spans; a repeated row gives a row for each copy.
    """
    rows = _saved(_scan(docs, id_column, text_column))
    seeds = _saved(rows.select(F.inline("seeds")))
    for turn in range(DISCOVERIES):
        edges = _edges(rows, seeds)
        contexts = trusted_contexts(edges, rows)
        if contexts.isEmpty():
            return rows.select("id", "key", "base", F.col("base").alias("spans"))
        near = _near(edges, contexts, rows)
        new = near.where("share >= 0.5").select("value")
        if turn == DISCOVERIES - 1 or new.isEmpty():
            break
        # Values found by their context are seeds for the other contexts in which they occur.
        seeds = _saved(seeds.unionByName(_values(rows).join(new, "value", "left_semi").select("context", "value").distinct()))

    pieces = rows.select("key", "rest", F.split("rest", _MENTION, -1).alias("pieces"),
                         F.regexp_extract_all("rest", F.lit(_MENTION), F.lit(1)).alias("befores"))
    start = sum(F.length(F.array_join(F.slice(c, F.lit(1), F.col("place") + 1), "")) for c in ("pieces", "befores"))
    marked = _tokens(pieces).join(contexts.select("context"), "context") \
        .select("key", start.cast("int").alias("start"), "token", F.xxhash64("token").alias("value"))
    words = near.where("share < 0.5").select("value", F.lit(True).alias("ordinary"))
    found = marked.join(words, "value", "left").where(F.col("ordinary").isNull() | F.col("token").rlike(r"\p{N}")) \
        .groupBy("key").agg(F.collect_set(F.struct("start", F.lit(KINDS.index("identifier")).alias("kind"),
                                                   (F.col("start") + F.length("token")).alias("end"))).alias("more"))
    return rows.select("id", "key", "base").join(found, "key", "left") \
        .select(F.col("id"), "key", "base", F.array_sort(F.concat("base", F.coalesce(
            "more", F.array().cast(f"array<struct<{_SPAN}>>")))).alias("spans"))


def count_of(kind: str, spans: str = "base") -> Column:
    """Number of spans of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_personal_data(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """The same rows with each span of personal data replaced by its kind, as in ``<email>``.

    Spans that overlap are replaced together, under the first one's kind.
    """
    found = find_personal_data(spark, docs, id_column, text_column).where(F.size("spans") > 0) \
        .groupBy("key").agg(F.first("spans").alias("_spans"))
    text, kinds = F.col(text_column), F.array(*[F.lit(f"<{k}>") for k in KINDS])

    def cut(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
            fresh, F.concat(state["out"], between, F.element_at(kinds, span["kind"] + 1))).otherwise(state["out"]).alias("out"))

    masked = F.aggregate("_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                         lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return docs.withColumn("key", F.xxhash64(id_column, F.coalesce(text, F.lit("")))).join(found, "key", "left") \
        .withColumn(text_column, F.when(F.col("_spans").isNotNull(), masked).otherwise(text)).select(docs.columns)
