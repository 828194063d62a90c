"""Alignment of the tokens that two tokenizers cut the same text into.

One is a byte-level model of the tokenizers library, the other a sentencepiece model with
byte fallback.  Each library's spans give the coarse cuts.  Where several tokens share a character,
the bytes that they stand for place the cuts inside it.

Neither model joins characters across a single space between two visible characters.  A text is
split there, and each distinct part is encoded and aligned once for many texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.llm.piece_merges import MARK, chunks
from clickguard.session import run_folder

#: A single space between visible characters.
CUT = re.compile(r" (?=\S)(?<=\S )")
#: Parts that are encoded as one text, for speed.
TOGETHER = 400
TOKEN_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
GROUPS = "array<struct<a:array<int>,b:array<int>,start:long,end:long>>"


def _byte_characters() -> dict[str, int]:
    """Byte-level vocabularies write a printable byte as its own character and the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


@dataclass
class Links:
    """Tokens of several parts, by link: a pair of tokens whose bytes overlap.

    ``a`` and ``b`` are the ids, ``a_at`` and ``b_at`` the tokens' places, ``ends`` the byte at which
    the overlap ends, and ``closes`` tells whether both tokens end there.  ``starts`` holds each part's
    first link, with one more entry at the end.  ``broken`` marks parts whose tokens don't give their bytes back.
    """

    a: np.ndarray
    b: np.ndarray
    a_at: np.ndarray
    b_at: np.ndarray
    ends: np.ndarray
    closes: np.ndarray
    starts: np.ndarray
    broken: np.ndarray


class TokenAligner:
    """Both tokenizers, with the bytes of their tokens."""

    def __init__(self, byte_model: str, piece_model: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.byte_level = Tokenizer.from_file(byte_model)
        self.byte_level.encode_special_tokens = True
        byte_of, size = _byte_characters(), self.byte_level.get_vocab_size()
        names = [self.byte_level.id_to_token(i) or "" for i in range(size)]
        self.a_bytes = [bytes(byte_of.get(c, 0x3F) for c in name) for name in names]
        self.pieces = SentencePieceProcessor(model_file=piece_model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        if any(MARK in p.lstrip(MARK) for p in names):
            raise ValueError("pieces of this vocabulary hold a space after another character")
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self.pieces.is_byte(i) else p.replace(MARK, " ").encode()
                        for i, p in enumerate(names)]
        self.b_size = len(self.b_bytes)
        self.a_lengths, self.b_lengths = (np.array([len(b) for b in x], np.int64) for x in (self.a_bytes, self.b_bytes))

    def align(self, parts: list[str]) -> Links:
        """The links of each part, read as a space and the part."""
        joined, found = [], []
        edge = [not p or p[0].isspace() or p[-1].isspace() for p in parts]
        inner = [i for i, e in enumerate(edge) if not e]
        groups = [inner[i:i + TOGETHER] for i in range(0, len(inner), TOGETHER)] + [[i] for i, e in enumerate(edge) if e]
        while groups:
            texts = [" ".join([parts[i] for i in g]) for g in groups]
            ours = self.byte_level.encode_batch([" " + t for t in texts], add_special_tokens=False)
            theirs = self.pieces.encode(texts, return_type="proto", num_threads=1)
            again = []
            for group, text, a, b in zip(groups, texts, ours, theirs):
                links = self._links(" " + text, a, b, [parts[i] for i in group])
                if links is None and len(group) > 1:
                    again += [[i] for i in group]
                else:
                    joined += group
                    found.append(links)
            groups = again
        return _in_order(joined, found, len(parts))

    def _links(self, text: str, a, b, parts: list[str]):
        """Link arrays of one text and the place of each part's first link; None if the bytes differ."""
        raw, a_ids = text.encode(), a.ids
        b_ids, b_ends = np.fromiter((x for p in b.pieces for x in (p.id, p.end)), np.int64).reshape(-1, 2).T
        if b"".join(map(self.a_bytes.__getitem__, a_ids)) != raw or b"".join(map(self.b_bytes.__getitem__, b_ids.tolist())) != raw:
            return None
        a_ids, spans = np.array(a_ids, np.int64), np.fromiter(chain.from_iterable(a.offsets), np.int64).reshape(-1, 2)
        if len(raw) != len(text):
            points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            widths = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
            spans = np.r_[0, np.cumsum(widths)][spans]
        a_ends = _refined(spans[:, 1], np.r_[spans[1:, 0] < spans[:-1, 1], False], self.a_lengths[a_ids])
        # A piece without text of its own is one of several bytes of a character, or the space put before the text.
        b_ends = _refined(b_ends + 1, np.r_[0, b_ends[:-1]] == b_ends, self.b_lengths[b_ids])
        ends = np.union1d(a_ends, b_ends)
        a_at, b_at = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        part_ends = np.cumsum([1 + len(p.encode()) for p in parts])
        starts = np.searchsorted(ends, np.r_[0, part_ends], side="right")
        return a_ids[a_at], b_ids[b_at], a_at, b_at, ends, (a_ends[a_at] == ends) & (b_ends[b_at] == ends), starts


def _refined(ends: np.ndarray, inside: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Ends of tokens in bytes: where one lies ``inside`` a character, measured back from the next whole one."""
    if not inside.any():
        return ends
    whole, reached = np.flatnonzero(~inside), np.cumsum(lengths)
    after = whole[np.searchsorted(whole, np.arange(len(ends)))]
    return ends[after] - (reached[after] - reached)


def _in_order(owners: list[int], found: list, count: int) -> Links:
    """Put the links of all texts in the order of the parts."""
    if not owners:
        nothing = np.zeros(0, np.int64)
        return Links(nothing, nothing, nothing, nothing, nothing, nothing.astype(bool), np.zeros(1, np.int64), nothing.astype(bool))
    sizes, broken, arrays, shift = [], np.zeros(count, bool), [[] for _ in range(6)], np.zeros(6, np.int64)
    for links in found:
        if links is None:
            broken[owners[len(sizes)]] = True
            sizes.append(0)
            continue
        sizes += np.diff(links[6]).tolist()
        for k in range(6):
            arrays[k].append(links[k] + shift[k] if k in (2, 3) else links[k])
        shift[2:4] += links[2][-1] + 1, links[3][-1] + 1
    sizes, owners = np.array(sizes), np.array(owners)
    first, order = np.cumsum(sizes) - sizes, np.argsort(owners)
    take = spread(first[order], sizes[order])
    columns = [np.concatenate(x)[take] if x else np.zeros(0, np.int64) for x in arrays]
    return Links(*columns[:5], columns[5].astype(bool), np.r_[0, np.cumsum(sizes[order])], broken)


def spread(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``first, first + 1, ...`` of each run, one run after another."""
    return np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


class PartMemo:
    """What each distinct part has, kept for a bounded number of parts.

    ``describe`` turns links into one row of numbers and one text per part, and an array of items with each part's first place.
    """

    def __init__(self, aligner: TokenAligner, describe, most_parts: int = 150_000):
        self.aligner, self.describe, self.most_parts = aligner, describe, most_parts
        self._clear()

    def _clear(self) -> None:
        self.known, self.texts, self.numbers, self.items = {}, [], None, np.zeros(0, np.int64)
        self.starts, self.broken = np.zeros(1, np.int64), np.zeros(0, bool)

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place in the memo of every part of the texts, the text that each belongs to, and which texts are usable.

        The others, empty or not given back by their tokens, have no parts.
        """
        split = [CUT.split(t) if t else [] for t in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > self.most_parts and self.known:
            self._clear()
            new = set().union(*split)
        if new:
            parts = sorted(new)
            links = self.aligner.align(parts)
            numbers, described, items, starts = self.describe(links)
            self.known.update(zip(parts, range(len(self.known), len(self.known) + len(parts))))
            self.texts += described
            self.numbers = numbers if self.numbers is None else np.concatenate([self.numbers, numbers])
            self.starts = np.r_[self.starts[:-1], starts + len(self.items)]
            self.items = np.concatenate([self.items, items])
            self.broken = np.r_[self.broken, links.broken]
        at = np.array([self.known[p] for parts in split for p in parts], np.int64)
        owner = np.repeat(np.arange(len(texts)), [len(parts) for parts in split])
        usable = np.array([bool(t) for t in texts], bool)
        usable[owner[self.broken[at]]] = False
        return at[usable[owner]], owner[usable[owner]], usable

    def items_of(self, at: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct items of each text, as texts, items and how often each occurs."""
        sizes = self.starts[at + 1] - self.starts[at]
        items = self.items[spread(self.starts[at], sizes)]
        keys, times = np.unique(np.repeat(owner, sizes) << 40 | items, return_counts=True)
        return keys >> 40, keys & ((1 << 40) - 1), times


_loaded: dict[tuple[str, str], TokenAligner] = {}


def aligner(byte_model: str, piece_model: str) -> TokenAligner:
    """The aligner of two model files, built once per Python process."""
    if (key := (byte_model, piece_model)) not in _loaded:
        _loaded[key] = TokenAligner(*key)
    return _loaded[key]


def align_tokens(docs: DataFrame, byte_model: str, piece_model: str, text_column: str = "text") -> DataFrame:
    """Add ``groups``: the smallest runs of tokens of both models that cover the same bytes.

    Each has the ids ``a`` of the byte-level model and ``b`` of the sentencepiece model, and its place in
    bytes of the text with a space before it, which both models see.  A null or empty text has none, nor has one
    that either model's tokens don't give back, such as one with the sign that stands for a space in pieces.
    Other columns stay, but for one named ``groups``.
    """

    def groups(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = aligner(byte_model, piece_model)
        for texts in batches:
            out = []
            for text in texts:
                links = tokens.align([text]) if text else None
                out.append(_groups(links) if links and not links.broken[0] else [])
            yield pd.Series(out, index=texts.index)

    return docs.withColumn("groups", F.pandas_udf(groups, GROUPS)(F.col(text_column)))


def _groups(links: Links) -> list[dict]:
    """The groups of one part."""
    out, start, first = [], 0, 0
    for last in np.flatnonzero(links.closes):
        run = slice(first, last + 1)
        ids = [_once(x[run], at[run]) for x, at in ((links.a, links.a_at), (links.b, links.b_at))]
        out.append({"a": ids[0], "b": ids[1], "start": start, "end": int(links.ends[last])})
        start, first = int(links.ends[last]), last + 1
    return out


def _once(ids: np.ndarray, places: np.ndarray) -> list[int]:
    """The id of each token, however many links it has."""
    return ids[np.r_[True, places[1:] != places[:-1]]].tolist()


def token_links(spark: SparkSession, docs: DataFrame, byte_model: str, piece_model: str, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Encode and align every text once, and keep its links in the shared folder.

    Columns: ``row`` (a number of its own), the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups_sha256``, and
    the distinct ``pairs`` of linked ids, as ``a * pieces + b``, with the ``times`` that each is linked.
    """

    def link(batches: Iterator[pa.RecordBatch]):
        tokens = aligner(byte_model, piece_model)
        numerals = [b"%b%d" % (mark, i) for mark in (b",", b";", b"|") for i in range(max(len(tokens.a_bytes), tokens.b_size))]

        def describe(links: Links):
            first_a, first_b = (np.r_[True, x[1:] != x[:-1]][:len(x)] for x in (links.a_at, links.b_at))
            marks = np.stack([first_a, first_b, links.closes, np.ones(len(links.a), bool)], 1).astype(np.int64)
            return _sums(marks, links.starts), _group_texts(links, first_a, first_b, numerals), links.a * tokens.b_size + links.b, links.starts

        memo = PartMemo(tokens, describe)
        for batch in batches:
            done = 0
            for texts in chunks(batch["text"].to_pylist()):
                at, owner, usable = memo.of(texts)
                starts = np.searchsorted(owner, np.arange(len(texts) + 1))
                numbers = _sums(memo.numbers[at], starts) if len(at) else np.zeros((len(texts), 4), np.int64)
                names, places = [memo.texts[i] for i in at.tolist()], starts.tolist()
                digests = [hashlib.sha256(b";".join(names[i:j])).hexdigest() if ok else ""
                           for i, j, ok in zip(places[:-1], places[1:], usable.tolist())]
                rows, pairs, times = memo.items_of(at, owner)
                ends = pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (pairs, times)]
                yield pa.record_batch([batch["id"].slice(done, len(texts)), *map(pa.array, numbers.T), pa.array(digests, pa.string()), *lists], columns)
                done += len(texts)

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    columns = ["id", *TOKEN_COUNTS, "groups_sha256", "pairs", "times"]
    kind, path = rows.schema["id"].dataType.simpleString(), f"{run_folder(spark, 'token_links')}/texts"
    schema = f"id {kind}, {', '.join(f'{c} long' for c in TOKEN_COUNTS)}, groups_sha256 string, pairs array<long>, times array<long>"
    rows.mapInArrow(link, schema).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def link_frequencies(spark: SparkSession, links: DataFrame, most_held: int = 1_000_000) -> DataFrame:
    """In how many texts of ``token_links`` each pair occurs (``texts``), and whether that is the most for its byte-level id (``best``).

    Each task adds up its texts' pairs, about ``most_held`` at a time, before they are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]):
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def total() -> tuple[np.ndarray, np.ndarray]:
            pairs, texts = (np.concatenate(x) for x in zip(*held))
            pairs, place = np.unique(pairs, return_inverse=True)
            return pairs, np.bincount(place, texts).astype(np.int64)

        for batch in batches:
            held.append(np.unique(batch["pairs"].flatten().to_numpy(), return_counts=True))
            if sum(len(pairs) for pairs, _ in held) > most_held:
                held[:] = [total()]
                if len(held[0][0]) > most_held // 2:
                    yield pa.record_batch(list(map(pa.array, held.pop())), ["pair", "texts"])
        if held:
            yield pa.record_batch(list(map(pa.array, total())), ["pair", "texts"])

    path = f"{run_folder(spark, 'token_links')}/pairs"
    links.select("pairs").mapInArrow(count, "pair long, texts long").groupBy("pair").agg(F.sum("texts").alias("texts")).write.parquet(path)
    return spark.read.parquet(path)


def alignment_digests(spark: SparkSession, docs: DataFrame, byte_model: str, piece_model: str, id_column: str = "doc_id",
                      text_column: str = "text", most_common: int = 2_000_000) -> DataFrame:
    """Per text its tokens, groups and links, and how common its links are in all texts.

    ``n_best`` counts links whose pair of ids is linked in at least as many texts as any other pair of
    the same byte-level id, and ``count_sum`` adds up these numbers of texts.  ``groups_sha256`` digests the
    ids of all groups, as ``a1,a2|b1;a3|b2,b3``.  Texts without groups (see ``align_tokens``) have zeros and an empty digest.
    Repeated rows give a row each; other columns are ignored.

    About ``most_common`` of the most common pairs are sent to every task; the others, few in any text, are
    looked up by a join.
    """
    links, b_size = token_links(spark, docs, byte_model, piece_model, id_column, text_column), aligner(byte_model, piece_model).b_size
    found = link_frequencies(spark, links)
    first = F.expr(f"pair div {b_size}")
    # One row per id of the vocabulary.
    most = F.broadcast(found.groupBy(first.alias("a")).agg(F.max("texts").alias("most")))
    found = found.withColumn("a", first).join(most, "a").select("pair", "texts", (F.col("texts") == F.col("most")).alias("best"))
    total, is_common = found.count(), F.lit(True)
    if total > most_common:
        is_common = F.col("texts") > found.select(F.percentile_approx("texts", 1 - most_common / total, 10_000)).first()[0]
    table = found.where(is_common).toArrow().sort_by("pair")
    common = spark.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "texts", "best")])

    def look_up(batches: Iterator[pa.RecordBatch]):
        known, texts, best = (np.r_[x, x.dtype.type(0)] for x in common.value)
        for batch in batches:
            pairs, times = (batch[c].flatten().to_numpy() for c in ("pairs", "times"))
            ends = np.r_[0, np.cumsum(pa.compute.fill_null(pa.compute.list_value_length(batch["pairs"]), 0).to_numpy())]
            at = np.searchsorted(known[:-1], pairs)
            hit = (known[at] == pairs) & (at < len(known) - 1)
            sums = _sums(np.stack([times * (best[at] & hit), times * texts[at] * hit], 1), ends)
            kept = [batch[c] for c in ("row", "id", *TOKEN_COUNTS, "groups_sha256")]
            rare = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(~hit)][ends], pa.int32()),
                                            pa.StructArray.from_arrays([pa.array(pairs[~hit]), pa.array(times[~hit])], ["pair", "times"]))
            yield pa.record_batch([*kept, *map(pa.array, sums.T), rare], names)

    names = ["row", "id", *TOKEN_COUNTS, "groups_sha256", "n_best", "count_sum", "rare"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in links.select(*names[:-3]).schema)
    rows = links.mapInArrow(look_up, f"{schema}, n_best long, count_sum long, rare array<struct<pair:long,times:long>>")
    if total > most_common:
        times = F.col("rare.times")
        sums = rows.select("row", F.explode("rare").alias("rare")).join(found.where(~is_common), F.col("rare.pair") == F.col("pair")) \
            .groupBy("row").agg(F.sum(times * F.col("best").cast("long")).alias("more_best"), F.sum(times * F.col("texts")).alias("more_texts"))
        rows = rows.join(sums, "row", "left").withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0))) \
            .withColumn("count_sum", F.col("count_sum") + F.coalesce("more_texts", F.lit(0)))
    return rows.select(F.col("id").alias(id_column), *TOKEN_COUNTS, "n_best", "count_sum", "groups_sha256")


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of consecutive rows, from each start to the next."""
    reached = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0)])
    return reached[starts[1:]] - reached[starts[:-1]]


def _group_texts(links: Links, first_a: np.ndarray, first_b: np.ndarray, numerals: list[bytes]) -> list[bytes]:
    """The ids of each part's groups as text; ``numerals`` are all ids after a comma, then after a semicolon, then after a bar."""
    group = np.cumsum(links.closes) - links.closes
    ids = np.concatenate([links.a[first_a], links.b[first_b]])
    side = np.concatenate([2 * group[first_a], 2 * group[first_b] + 1])
    order = np.argsort(side, kind="stable")
    ids, side = ids[order], side[order]
    opens = np.r_[True, side[1:] != side[:-1]][:len(side)]
    texts = list(map(numerals.__getitem__, (ids + np.where(opens, 1 + side % 2, 0) * (len(numerals) // 3)).tolist()))
    ends = _sums(first_a.astype(np.int64) + first_b, links.starts).cumsum().tolist()
    return [b"".join(texts[i:j])[1:] for i, j in zip([0, *ends], ends)]
