"""Nearest vectors by an inverted multi-index.

Vectors are cut in two halves, each quantised by its own centroids, so ``k`` centroids a half
make ``k * k`` cells.  A query visits cells in the order of the summed distance of their two
centroids, taken from a heap, until they hold a set number of vectors; the vectors visited
are ranked by their exact distance.  The number is the smallest that finds 97 % of the
neighbours of some probes, which are known by brute force over the whole table.

The number of cells grows with the table, so that the vectors visited needn't.  Cells with near centroids form groups of about
equal size at every scale, and queries meet vectors by group: a vector is sent to one task, and a query to
those of the groups it visits.  Large groups are split into blocks.

Equal vectors share one entry of the index with their smallest ids, so a vector that
makes up much of the table neither fills a cell nor is searched more than once.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickguard.session import run_folder

SAMPLE = 10_000
PROBES, PROBE_RECALL = 200, 0.97
ENTRIES_PER_GROUP, MOST_GROUPS_A_HALF = 2048, 256
ENTRIES_PER_BLOCK, QUERIES_PER_BLOCK = 8192, 4096


def usable(vector: str) -> Column:
    """Whether a vector has length, is not all zeros and holds finite numbers only."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``a`` to each row of ``b``, summed column by column."""
    out = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T):
        out += (x[:, None] - y) ** 2
    return out


def _centroids(points: np.ndarray, count: int) -> np.ndarray:
    """Means of ``count`` groups of near points."""
    draw = np.random.default_rng(3)
    centres = points[draw.choice(len(points), count, replace=False)].copy()
    for _ in range(10):
        nearest = ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=count)
        sums = np.stack([np.bincount(nearest, column, count) for column in points.T], axis=1)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _near_groups(centres: np.ndarray, count: int) -> np.ndarray:
    """A number under ``count`` for each centroid, the same for near ones."""
    count = min(count, len(centres))
    return distances(centres, _centroids(centres, count)).argmin(axis=1) if count > 1 else np.zeros(len(centres), int)


@dataclass
class MultiIndex:
    """Centroids of both halves and the groups they belong to, the vectors in each cell, and how many of them to visit."""

    left: np.ndarray
    right: np.ndarray
    groups: int = 1
    visits: int = 0
    counts: np.ndarray | None = None

    def __post_init__(self):
        self.left_group, self.right_group = _near_groups(self.left, self.groups), _near_groups(self.right, self.groups)

    @classmethod
    def fit(cls, sample: np.ndarray, centroids: int, groups: int) -> "MultiIndex":
        half, count = sample.shape[1] // 2, min(centroids, len(sample))
        return cls(_centroids(sample[:, :half], count), _centroids(sample[:, half:], count), groups)

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.left.shape[1]
        return distances(vectors[:, :half], self.left), distances(vectors[:, half:], self.right)

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        to_left, to_right = self.halves(vectors)
        return to_left.argmin(axis=1), to_right.argmin(axis=1)

    def group(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self.left_group[a] * self.groups + self.right_group[b]

    def needed(self, vector: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many vectors a query visits up to and with each of the given cells."""
        to_left, to_right = self.halves(vector[None])
        reach = to_left[0][:, None] + to_right[0]
        return np.array([self.counts[reach <= limit].sum() for limit in reach[a, b]])

    def visit(self, to_left: np.ndarray, to_right: np.ndarray, least: int) -> tuple[list[int], float]:
        """The groups visited, and the summed distance of the last cell."""
        lefts, rights = np.argsort(to_left), np.argsort(to_right)
        near, far = to_left[lefts].tolist(), to_right[rights].tolist()
        wanted, seen, limit, groups = max(least, self.visits), 0, 0.0, set()
        heap = [(near[0] + far[0], 0, 0)]
        while heap and seen < wanted:
            limit, i, j = heapq.heappop(heap)
            a, b = lefts[i], rights[j]
            if held := int(self.counts[a, b]):
                seen += held
                groups.add(int(self.group(a, b)))
            if j + 1 < len(far):
                heapq.heappush(heap, (near[i] + far[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(near):
                heapq.heappush(heap, (near[i + 1] + far[0], i + 1, 0))
        return sorted(groups), limit


def _matrix(vectors) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _nearest_pairs(asked: np.ndarray, held: np.ndarray, unseen: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and squared distance of the ``count`` nearest of ``held`` to each row of ``asked``, but for ``unseen`` pairs.

    A matrix product gives all distances up to rounding; only pairs that may be among the nearest are then computed exactly.
    """
    sizes = (asked ** 2).sum(axis=1)[:, None] + (held ** 2).sum(axis=1)
    rough = sizes - 2 * asked @ held.T
    rough[unseen] = np.inf
    last = np.partition(rough, count - 1, axis=1)[:, count - 1:count] if rough.shape[1] > count else np.inf
    rows, columns = np.nonzero((rough <= last + 1e-9 * sizes.max()) & np.isfinite(rough))
    exact = np.zeros(len(rows))
    for x, y in zip(asked.T, held.T):
        exact += (x[rows] - y[columns]) ** 2
    order = np.lexsort((ids[columns], exact, rows))
    rows, columns, exact = rows[order], columns[order], exact[order]
    first = np.arange(len(rows)) - np.searchsorted(rows, rows) < count
    return rows[first], columns[first], exact[first]


def _visits_needed(cells: DataFrame, index: MultiIndex, ids: np.ndarray, probes: np.ndarray, neighbours: int) -> int:
    """The vectors a query must visit to find ``PROBE_RECALL`` of its neighbours, by brute force for some probes."""
    def nearest(batches):
        for batch in batches:
            held, entries = _matrix(batch["embedding"]), batch["entry"].to_numpy()
            rows, columns, near = _nearest_pairs(probes, held, ids[:, None] == entries, entries, neighbours)
            yield pd.DataFrame({"probe": rows, "far": near, "a": batch["a"].to_numpy()[columns], "b": batch["b"].to_numpy()[columns]})

    place = F.row_number().over(Window.partitionBy("probe").orderBy("far"))
    found = cells.mapInPandas(nearest, "probe int, far double, a int, b int").withColumn("place", place).where(F.col("place") <= neighbours).toPandas()
    needed = [index.needed(probes[probe], part["a"].to_numpy(), part["b"].to_numpy()) for probe, part in found.groupby("probe")]
    return int(np.quantile(np.concatenate(needed), PROBE_RECALL)) if needed else 0


def nearest_vectors(spark: SparkSession, vectors: DataFrame, queries: Column, neighbours: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest other vectors of each row where ``queries`` holds.

    ``vectors`` has ``vec_id, embedding``.  The score is the Euclidean distance in double precision; ties go to
    the smaller id, and a query with fewer candidates returns them all.  Vectors that are
    null, all zeros, or hold a null or non-finite number take no part, and neither do those of
    another length than most.
    """
    folder = run_folder(spark, "vectors")
    rows = vectors.where(usable("embedding")).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if length is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("embedding") == length.n) \
        .withColumn("same", F.struct(F.xxhash64("embedding").alias("h"), F.xxhash64(F.lit(1), "embedding").alias("g")))

    # The first ids of each distinct vector are enough: first within parts of the table, then over all.
    kept = neighbours + 1
    first = rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(16)))
    for keys in (["same", "part"], ["same"]):
        order = Window.partitionBy(*keys).orderBy("vec_id")
        first = first.withColumn("place", F.row_number().over(order)).where(F.col("place") <= kept)
    first.groupBy("same").agg(F.min("vec_id").alias("entry"), F.array_sort(F.collect_list("vec_id")).alias("ids"),
                              F.first("embedding").alias("embedding")).write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    asked = rows.where(queries).select(F.col("vec_id").alias("query_id"), "same") \
        .join(entries.select("same", "entry"), "same").select("query_id", F.col("entry").alias("query"))

    total = entries.count()
    part = F.pmod(F.xxhash64("entry"), F.lit(1 << 20)) < min(1.0, SAMPLE / total) * (1 << 20)
    sample = entries.where(part).select("entry", "embedding").toPandas()
    if length.n < 2 or len(sample) < 2:
        index = MultiIndex(np.zeros((1, length.n // 2)), np.zeros((1, length.n - length.n // 2)))
    else:
        groups = int(np.clip((total / ENTRIES_PER_GROUP) ** 0.5, 1, MOST_GROUPS_A_HALF))
        index = MultiIndex.fit(_matrix(sample["embedding"]), int(np.clip(2 ** round(np.log2(total ** 0.5 / 4)), 2, 1024)), groups)

    def place(batches):
        for batch in batches:
            a, b = index.cells(_matrix(batch["embedding"]))
            yield batch.assign(a=a, b=b, group=index.group(a, b))

    entries.select("entry", "embedding").mapInPandas(place, "entry long, embedding array<float>, a int, b int, group int") \
        .write.parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")
    index.counts = np.zeros((len(index.left), len(index.right)), np.int64)
    for cell in cells.groupBy("a", "b").count().collect():
        index.counts[cell.a, cell.b] = cell["count"]
    if index.counts.size > 1:
        index.visits = _visits_needed(cells, index, sample["entry"].to_numpy()[:PROBES], _matrix(sample["embedding"][:PROBES]), neighbours)

    def probe(batches):
        for batch in batches:
            found = [index.visit(x, y, kept) for x, y in zip(*index.halves(_matrix(batch["embedding"])))]
            out = batch.loc[batch.index.repeat([len(groups) for groups, _ in found])]
            yield out.assign(group=[g for groups, _ in found for g in groups], limit=[limit for groups, limit in found for _ in groups])

    def rank(key, queries, entries):
        out = [pd.DataFrame({"query": [], "entry": [], "score": []}, dtype=float)]
        if not len(entries):
            return out[0]
        held, ids = _matrix(entries["embedding"]), entries["entry"].to_numpy()
        for start in range(0, len(queries), 256):
            part = queries[start:start + 256]
            asked = _matrix(part["embedding"])
            to_left, to_right = index.halves(asked)
            unseen = to_left[:, entries["a"]] + to_right[:, entries["b"]] > part["limit"].to_numpy()[:, None]
            rows, columns, near = _nearest_pairs(asked, held, unseen, ids, kept)
            out.append(pd.DataFrame({"query": part["entry"].to_numpy()[rows], "entry": ids[columns], "score": np.sqrt(near)}))
        return pd.concat(out[1:] or out)

    wanted = asked.select(F.col("query").alias("entry")).distinct()
    cells.join(wanted, "entry", "left_semi").select("entry", "embedding") \
        .mapInPandas(probe, "entry long, embedding array<float>, group int, limit double").write.parquet(f"{folder}/probes")
    probes = spark.read.parquet(f"{folder}/probes")

    def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy("group").agg((1 + F.floor(F.count("*") / size)).cast("int").alias(name))

    def block(count: str) -> Column:
        return F.pmod(F.xxhash64("entry"), F.col(count)).cast("int")

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    # At most MOST_GROUPS_A_HALF ** 2 rows.
    split = F.broadcast(blocks(cells, ENTRIES_PER_BLOCK, "es").join(blocks(probes, QUERIES_PER_BLOCK, "qs"), "group"))
    queries = probes.join(split, "group").withColumn("q", block("qs")).withColumn("e", each("es")).drop("es", "qs")
    held = cells.join(split, "group").withColumn("e", block("es")).withColumn("q", each("qs")).drop("es", "qs")
    found = queries.groupBy("group", "e", "q").cogroup(held.groupBy("group", "e", "q")) \
        .applyInPandas(rank, "query long, entry long, score double")
    best = Window.partitionBy("query").orderBy("score", "entry")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= kept) \
        .join(entries.select("entry", "ids"), "entry").select("query", "score", F.explode("ids").alias("vec_id"))
    found = found.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id"))) \
        .where(F.col("place") <= kept).groupBy("query").agg(F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias("found"))

    answers = asked.join(found, "query") \
        .withColumn("found", F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, neighbours))
    return answers.select("query_id", F.posexplode("found").alias("rank", "x")) \
        .select("query_id", (F.col("rank") + 1).alias("rank"), "x.vec_id", "x.score")
