"""Near copies among texts, by order min-hash and an alignment of shingles.

**Sketches.** A text is its sequence of five-word shingles, repeats told apart by their
occurrence.  Each of ``TABLES`` hash orders picks the text's three smallest shingles and
keeps them in text order; their joint hash is the text's key.  Texts share a key if they
share these shingles *and* their order, so the chance falls with every edit or move.

**Candidates.** Texts of the same words are one node from the start.  In a bucket of a few
texts all pairs are candidates.  In a larger one every text is paired with a few leaders of
the bucket, so a group of many copies costs a few pairs a text.  The first leader is the
text whose keys are the most common: it is the closest to what the copies were made from.
The others come first under fixed orders.  Leaders are chosen alike in all buckets, so
copies meet the same few.

**Second look.** Texts of a large bucket that end up in different classes may still be alike
without being like a leader.  These are joined by a prefix filter: two texts at least 0.8
alike share one of their rarest shingles, a ninth of them if they are equally long.  It
misses no such pair.  Texts that only share a common passage do not meet, nor do copies
with too many edits, as their own shingles are rarer.

**Verification.** Two texts are linked if the shingles that an alignment matches in order
are at least 0.8 of all their shingles (matched ones counted once).  As no labelled shingle
repeats, the longest common subsequence is the longest rising run of matched places.  At
that similarity, places cannot drift apart by more than a ninth of both lengths, which is
the width of the band searched.

Classes are the connected components of the links.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickguard.llm.components import connected_components
from clickguard.llm.word_arrays import SHINGLE, labelled_shingles, mix, word_hashes
from clickguard.session import run_folder

TABLES = 12
KEPT = 3
SMALL_BUCKET = 6
#: Under this many words, a changed word can make a text another one.
SHORT_TEXT = 64
_ORDERS = np.random.default_rng(11).integers(1, 1 << 63, TABLES, dtype=np.uint64) | np.uint64(1)
_PLACES = np.random.default_rng(12).integers(1, 1 << 63, KEPT, dtype=np.uint64) | np.uint64(1)


def order_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per hash order: the smallest shingles, in text order."""
    ranked = mix(shingles[None, :] * _ORDERS[:, None])
    kept = min(KEPT, len(shingles))
    places = np.sort(np.argpartition(ranked, kept - 1, axis=1)[:, :kept], axis=1)
    return mix((shingles[places] * _PLACES[:kept]).sum(axis=1, dtype=np.uint64) + _ORDERS)


def aligned_share(a: np.ndarray, b: np.ndarray, least: float = 0.8) -> float:
    """Shingles matched in order over all shingles of both; 0 if it cannot reach ``least``."""
    total = len(a) + len(b)
    needed = int(np.ceil(least / (1 + least) * total))
    if not total or min(len(a), len(b)) < needed:
        return 0.0
    order = np.argsort(b)
    at = np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)
    places, found = order[at], b[order[at]] == a
    found &= np.abs(places - np.arange(len(a))) <= total - 2 * needed
    places = places[found]
    if len(places) < needed:
        return 0.0
    if (np.diff(places) > 0).all():
        matched = len(places)
    else:
        ends: list[int] = []
        for p in places.tolist():
            at = bisect_left(ends, p)
            ends[at:at + 1] = [p]
        matched = len(ends)
    share = matched / (total - matched)
    return share if share >= least else 0.0


def pack_words(words: np.ndarray) -> bytes:
    """Word hashes as bytes: whole ones for a short text, halves for others, where one word more or less decides nothing."""
    return b"\0" + words.tobytes() if len(words) < SHORT_TEXT else words.astype(np.uint32).tobytes()


def unpack_words(packed: bytes, whole: bool = False) -> np.ndarray:
    """Word hashes of ``pack_words``: halves, which compare with those of any text, or what there is."""
    words = np.frombuffer(packed, np.uint64, offset=1) if len(packed) % 4 else np.frombuffer(packed, np.uint32)
    return words if whole else words.astype(np.uint32)


def _sketch(batches):
    for batch in batches:
        words = [word_hashes(t) for t in batch["text"]]
        yield pd.DataFrame({
            "id": batch["id"],
            "same": [hashlib.md5(w.tobytes()).digest() if len(w) else None for w in words],
            "words": [pack_words(w) for w in words],
            "keys": [order_keys(labelled_shingles(w.astype(np.uint32))).view(np.int64) if len(w) >= SHINGLE else None for w in words],
        })


def _verify(batches):
    for batch in batches:
        shingled: dict = {}

        # Whole hashes only where both texts have them.
        whole = [len(a) % 4 > 0 and len(b) % 4 > 0 for a, b in zip(batch["words_a"], batch["words_b"])]

        def of(side, batch=batch, shingled=shingled, whole=whole):
            for i, words, both in zip(batch[side], batch[f"words_{side}"], whole):
                if (i, both) not in shingled:
                    shingled[i, both] = labelled_shingles(unpack_words(words, both))
                yield shingled[i, both]

        alike = [aligned_share(x, y) > 0 for x, y in zip(of("a"), of("b"))]
        yield batch.loc[alike, ["a", "b"]]


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Distinct pairs ``a, b`` to verify, from rows ``id, key`` whose key occurs more than once."""
    sized = members.join(members.groupBy("key").agg(F.count("*").alias("size")), "key")
    common = sized.groupBy("id").agg(F.sum("size").alias("common"))
    orders = [F.struct(order.alias("order"), "id") for order in (-F.col("common"), F.col("id"), F.xxhash64("id"))]
    buckets = members.join(common, "id").groupBy("key").agg(F.array(*[F.min(o)["id"] for o in orders]).alias("leaders"))
    members = sized.join(buckets, "key")
    large = members.where(F.col("size") > SMALL_BUCKET).select("id", F.explode("leaders").alias("other"))
    small = members.where(F.col("size") <= SMALL_BUCKET).groupBy("key").agg(F.collect_list("id").alias("ids"))
    small = small.select(F.explode("ids").alias("id"), "ids").select("id", F.explode("ids").alias("other"))
    pairs = large.union(small).where("id != other")
    return pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _shingle_rows(batches):
    for batch in batches:
        for start in range(0, len(batch), 100):
            part = batch.iloc[start:start + 100]
            shingles = [labelled_shingles(unpack_words(w)).view(np.int64) for w in part["words"]]
            sizes = [len(s) for s in shingles]
            yield pd.DataFrame({"id": np.repeat(part["id"].to_numpy(), sizes), "class": np.repeat(part["class"].to_numpy(), sizes),
                                "size": np.repeat(sizes, sizes), "shingle": np.concatenate(shingles)})


def unsettled_texts(members: DataFrame, classes: DataFrame) -> DataFrame:
    """``id, class`` of the texts in large buckets that hold more than one class."""
    placed = members.join(classes.withColumnRenamed("node", "id"), "id", "left") \
        .select("key", "id", F.coalesce("component", "id").alias("class"))
    mixed = placed.groupBy("key").agg(F.count("*").alias("size"), F.min("class").alias("low"), F.max("class").alias("high")) \
        .where((F.col("size") > SMALL_BUCKET) & (F.col("low") != F.col("high")))
    return placed.join(mixed.select("key"), "key", "left_semi").select("id", "class").distinct()


def rare_shingle_pairs(texts: DataFrame) -> DataFrame:
    """Distinct pairs ``a, b`` of different classes that can be 0.8 alike, from ``id, class, words``."""
    shingles = texts.mapInPandas(_shingle_rows, "id long, class long, size long, shingle long")
    held = shingles.groupBy("shingle").agg(F.count("*").alias("texts"))
    rarest = Window.partitionBy("id").orderBy("texts", "shingle")
    prefix = shingles.join(held, "shingle").withColumn("place", F.row_number().over(rarest)) \
        .where("place <= floor(size / 5) + 1 and texts > 1").drop("texts")
    # Of two texts of different classes, one is outside the class that holds a shingle most often.
    main = prefix.groupBy("shingle", "class").agg(F.count("*").alias("texts")).groupBy("shingle") \
        .agg(F.max(F.struct("texts", "class"))["class"].alias("main"), F.count("*").alias("classes")).where("classes > 1")
    prefix = prefix.join(main, "shingle")
    other = prefix.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("id", "class", "size", "place")])
    # The rarest shingle they share leaves room for all others that they must have in common.
    room = "least(size - place, size_b - place_b) + 1 >= ceil((size + size_b) * 4 / 9 - 1e-6)"
    return prefix.where("class != main").join(other, "shingle").where(f"class != class_b and {room}") \
        .select(F.least("id", "id_b").alias("a"), F.greatest("id", "id_b").alias("b")).distinct()


def alike(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose texts are near copies."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    # Candidates grow with the corpus, so they are matched by sorting both sides, never sent to every task.
    words = sketches.select("id", "words").join(ends.hint("merge"), "id", "left_semi")
    held = pairs.join(words.toDF("a", "words_a"), "a").join(words.toDF("b", "words_b"), "b")
    return held.mapInPandas(_verify, "a long, b long")


def duplicate_classes(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """``doc_id, class_id`` for every document: the smallest id among its near copies.

    Ids must be whole numbers.  Repeated rows share a class.  A null text, or one
    without words, is a class of its own.  Other columns are ignored.
    """
    folder = run_folder(spark, "near_duplicates")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    texts.mapInPandas(_sketch, "id long, same binary, words binary, keys array<long>").write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")

    nodes = sketches.where("same is not null").groupBy("same").agg(F.min("id").alias("node"))
    first = sketches.join(nodes.select(F.col("node").alias("id")).distinct(), "id", "left_semi")
    keys = first.select("id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").count().where("count > 1").select("key")
    keys.join(shared, "key", "left_semi").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    candidate_pairs(members).write.parquet(f"{folder}/pairs")
    classes = connected_components(spark, alike(spark.read.parquet(f"{folder}/pairs"), sketches))

    unsettled_texts(members, classes).write.parquet(f"{folder}/unsettled")
    unsettled = spark.read.parquet(f"{folder}/unsettled")
    rare_shingle_pairs(sketches.select("id", "words").join(unsettled.hint("merge"), "id")).write.parquet(f"{folder}/more_pairs")
    more = alike(spark.read.parquet(f"{folder}/more_pairs"), sketches)
    class_of = unsettled.select("id", "class")
    bridges = more.join(class_of.toDF("a", "class_a"), "a").join(class_of.toDF("b", "class_b"), "b") \
        .select(F.col("class_a").alias("a"), F.col("class_b").alias("b"))
    joined = connected_components(spark, bridges).toDF("class", "joined")

    named = nodes.join(classes, nodes.node == classes.node, "left") \
        .select("same", F.coalesce("component", nodes.node).alias("class")).join(joined, "class", "left") \
        .select("same", F.coalesce("joined", "class").alias("class_id"))
    return sketches.select("id", "same").join(named, "same", "left") \
        .select(F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"))
