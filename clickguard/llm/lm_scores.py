"""Probabilities of whole texts under word counts and under a log-bilinear model of the whole corpus.

Word counts cover every training text.  The model starts from a bounded sample; then every task goes
on training over all of its texts, and the parameters are averaged, weighted by the tokens seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.llm.log_bilinear import CLASSES, END, ENDING, BilinearModel, Trainer, ending_class, new_model, predecessors, tokens_of
from clickguard.llm.piece_merges import chunks
from clickguard.session import run_folder

SMOOTHING = 0.1


def count_words(spark: SparkSession, texts: DataFrame, most_held: int = 400_000) -> DataFrame:
    """``word, n`` over all texts, each text's end included, in a table of the shared folder.

    Each task adds up its words, about ``most_held`` different ones at a time, before they are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]):
        held: Counter = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                held.update(tokens_of(text))
            if len(held) > most_held:
                yield _counted(held)
                held = Counter()
        yield _counted(held)

    path = f"{run_folder(spark, 'word_counts')}/counts"
    texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(path)
    return spark.read.parquet(path)


def _counted(held: Counter) -> pa.RecordBatch:
    return pa.record_batch([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], ["word", "n"])


class WordTable:
    """The most common words with their counts, and totals over all words."""

    def __init__(self, counts: DataFrame, most_common: int, vocabulary: int):
        self.total, self.distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
        #: Whether every word of the training texts is in the table.
        self.complete = self.distinct <= most_common
        self.is_common = F.lit(True)
        if not self.complete:
            self.is_common = F.col("n") > counts.select(F.percentile_approx("n", 1 - most_common / self.distinct, 100_000)).first()[0]
        table = counts.where(self.is_common).toArrow()
        words, n = table["word"].to_pylist(), table["n"].to_numpy()
        order = sorted(range(len(words)), key=lambda i: (-n[i], words[i]))
        self.words, self.n = [words[i] for i in order], n[order].astype(np.int64)
        self.vocabulary = self.words[:vocabulary]
        outside = counts.join(F.broadcast(counts.sparkSession.createDataFrame([(w,) for w in self.vocabulary], "word binary")), "word", "left_anti")
        ending = F.expr(f"crc32(lpad(substring(word, -{ENDING}, {ENDING}), {ENDING}, X'5E')) % {CLASSES}")
        rows = outside.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
        by_class = np.zeros((2, CLASSES), np.int64)
        for r in rows:
            by_class[:, r.ending] = r.n, r.words
        #: Smoothed count of each class, with one place for words never seen.
        self.class_mass = by_class[0] + SMOOTHING * (by_class[1] + 1)
        self.symbol_counts = np.concatenate([by_class[0], self.n[:len(self.vocabulary)]]).astype(float)


def fit_model(spark: SparkSession, texts: DataFrame, words: WordTable, sample: int = 3000, sample_chars: int = 20_000) -> BilinearModel:
    """Train on all texts: about ``sample`` of at most ``sample_chars`` characters first, then every one in its task."""
    trainer = Trainer(new_model(words.vocabulary, words.symbol_counts), words.symbol_counts)
    short = texts.where(F.length("text").between(1, sample_chars))
    share = min(1.0, sample / max(1, short.count()))
    rows = short.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)).select("text").distinct().toArrow()["text"].to_pylist()
    for _ in range(2):
        learn_texts(trainer, sorted(rows))
    start = spark.sparkContext.broadcast(trainer)

    def learn(batches: Iterator[pa.RecordBatch]):
        own, seen = start.value.resumed(), 0
        for batch in batches:
            seen += learn_texts(own, batch["text"].to_pylist())
        if seen:
            lines = own.lines()
            yield pa.record_batch([pa.array(np.arange(len(lines))), pa.array(list(lines * seen)), pa.array(np.full(len(lines), seen))], ["line", "sums", "seen"])

    width = trainer.lines().shape[1]
    mean = F.array(*[F.sum(F.col("sums")[i]) / F.sum("seen") for i in range(width)])
    # A bounded table: one line per symbol.
    lines = texts.select("text").mapInArrow(learn, "line long, sums array<double>, seen long").groupBy("line").agg(mean.alias("mean")).toArrow().sort_by("line")
    if lines.num_rows:
        trainer.take(lines["mean"].combine_chunks().flatten().to_numpy().reshape(-1, width))
    return trainer.trained()


def learn_texts(trainer: Trainer, texts: list[str]) -> int:
    """One pass over the texts; returns their tokens."""
    seen = 0
    for chunk in chunks(texts):
        symbols, near, far, _ = _flat(trainer.model, [tokens_of(t) for t in chunk])
        trainer.learn(symbols, near, far)
        seen += len(symbols)
    return seen


def _flat(model: BilinearModel, texts: list[list[bytes]]):
    """Symbols of all texts in a row, their predecessors, and where each text starts."""
    starts = np.cumsum([0, *map(len, texts)])
    symbols = model.symbols([w for words in texts for w in words])
    return symbols, *predecessors(symbols, starts[:-1], model.end), starts


def score_texts(spark: SparkSession, docs: DataFrame, training: DataFrame, text_column: str = "text", most_common: int = 200_000,
                vocabulary: int = 1920) -> DataFrame:
    """Add the log10 probability of each whole text under word counts (``base_score``) and under the model (``score``).

    Tokens are words between ASCII white space, A-Z in lower case, and one end.  Counts and model come from the
    ``text`` of ``training``.  Further columns: ``n_tokens``, ``n_known`` (tokens that occur in training) and ``train_tokens``.
    A null text is an empty one, which has only its end.  Without training texts every word is as likely as any other unseen one.
    Other columns stay; those with these names are replaced.

    About ``most_common`` words are sent to every task; rarer ones, few in any text, are looked up by a join.
    """
    training = training.select(F.coalesce("text", F.lit("")).alias("text"))
    counts = count_words(spark, training)
    words = WordTable(counts, most_common, vocabulary)
    shared = spark.sparkContext.broadcast((fit_model(spark, training, words), words.words, words.n, words.class_mass))
    unseen = np.log10(SMOOTHING)

    def score(batches: Iterator[pa.RecordBatch]):
        model, names, n, mass = shared.value
        place = dict(zip(names, range(len(names))))
        classes = np.array([ending_class(w) for w in names], np.int64)
        inside = np.arange(len(names)) < len(model.words)
        symbol_of = np.where(inside, CLASSES + np.arange(len(names)), classes)
        base_of, known_of, mass = np.log10(n + SMOOTHING), n > 0, np.log10(mass)
        within_of = np.where(inside, 0.0, base_of - mass[classes])
        for batch in batches:
            done = 0
            for texts in chunks(batch["text"].to_pylist()):
                tokens = [tokens_of(t) for t in texts]
                starts = np.cumsum([0, *map(len, tokens)])
                flat = [w for ws in tokens for w in ws]
                at = np.fromiter((place.get(w, -1) for w in flat), np.int64, len(flat))
                rare = np.flatnonzero(at < 0)
                symbols, base, within, known = (np.append(x, 0)[at] for x in (symbol_of, base_of, within_of, known_of))
                if len(rare):
                    other = np.fromiter((ending_class(flat[i]) for i in rare.tolist()), np.int64, len(rare))
                    symbols[rare], within[rare] = other, -mass[other]
                near, far = predecessors(symbols, starts[:-1], model.end)
                chance = model.log_probabilities(symbols, near, far) / np.log(10) + within
                sums = [np.add.reduceat(x, starts[:-1]) for x in (base, chance, known.astype(np.int64))]
                owners = np.searchsorted(rare, starts)
                lists = pa.ListArray.from_arrays(pa.array(owners, pa.int32()), pa.array([flat[i] for i in rare.tolist()], pa.binary()))
                kept = [batch[c].slice(done, len(texts)) for c in docs_columns]
                yield pa.record_batch([*kept, pa.array(np.diff(starts)), *map(pa.array, sums), lists], names_out)
                done += len(texts)

    added = ["n_tokens", "base", "chance", "known", "rare"]
    final = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    others = [c for c in docs.columns if c not in final]
    docs_columns = [f"_{i}" for i in range(len(others))]
    names_out = [*docs_columns, *added]
    rows = docs.select(*[docs[c].alias(n) for c, n in zip(others, docs_columns)], F.coalesce(docs[text_column], F.lit("")).alias("text"))
    schema = ", ".join([*[f"{f.name} {f.dataType.simpleString()}" for f in rows.select(*docs_columns).schema],
                        "n_tokens long, base double, chance double, known long, rare array<binary>"])
    scored = rows.mapInArrow(score, schema)
    if words.complete:  # then no other word occurs in training
        more, times = F.size("rare") * F.lit(float(unseen)), F.lit(0)
    else:
        scored = _with_rare_words(spark, scored, counts.where(~words.is_common))
        more, times = F.col("more"), F.col("more_known")
    whole = float(np.log10(words.total + SMOOTHING * (words.distinct + 1)))
    return scored.select(*[F.col(n).alias(c) for c, n in zip(others, docs_columns)], "n_tokens", (F.col("known") + times).alias("n_known"),
                         F.lit(words.total).cast("long").alias("train_tokens"), (F.col("base") + more - F.col("n_tokens") * whole).alias("base_score"),
                         (F.col("chance") + more).alias("score"))


def _with_rare_words(spark: SparkSession, scored: DataFrame, rare: DataFrame) -> DataFrame:
    """Add ``more``, the smoothed log10 counts of each text's rare words, and ``more_known``, how many of them occur in training."""
    path = f"{run_folder(spark, 'text_scores')}/scored"
    scored.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    # Unseen words may be common in texts outside training; one text counts each of its words once before the shuffle.
    found = rows.select("row", F.explode("rare").alias("word")).join(rare, "word", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("more"), F.count("n").alias("more_known"))
    return rows.join(found, "row", "left").fillna({"more": 0.0, "more_known": 0})
