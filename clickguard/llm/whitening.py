"""Whitening of embedding vectors by the covariance of their distinct values.

Entries are put on an integer grid, so sums and distances are exact and many vectors coincide.
Equal vectors are grouped first.  Mean and covariance weigh each distinct vector by the number of
its copies, every distinct vector is projected once, and the result is joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.session import run_folder

SCALE, OFFSET = 64, 1_000_000
#: A vector with at least this share of all rows is sent to every task; there are few enough of these.
COMMON_SHARE = 0.001
#: Variance below this share of the largest is rounding, not spread.
LEAST_VARIANCE = 1e-12


def on_grid(vectors: DataFrame, vector_column: str) -> DataFrame:
    """Add ``x``, the vector on the integer grid; drop vectors that are null, empty or hold a null or non-finite entry."""
    entries = F.col(vector_column)
    usable = F.size(entries) > 0
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    grid = F.transform(entries, lambda c: F.floor(c.cast("double") * SCALE) + OFFSET)
    return vectors.where(usable & finite).withColumn("x", grid)


def _matrix(batch: pa.RecordBatch, name: str = "x") -> np.ndarray:
    """A list column as a matrix."""
    column = batch[name]
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _weighted_moments(distinct: DataFrame, column: str, mean: np.ndarray) -> np.ndarray:
    """Weighted sums of products of the centred vectors, added up task by task: a matrix."""

    def products(batches: Iterator[pa.RecordBatch]):
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = _matrix(batch, column) - mean
            total += (centred * batch["copies"].to_numpy()[:, None]).T @ centred
        yield pa.record_batch([pa.array(np.arange(len(mean))), pa.array(list(total))], ["line", "sums"])

    width = len(mean)
    lines = distinct.select(column, "copies").mapInArrow(products, "line long, sums array<double>").groupBy("line") \
        .agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums")).collect()
    return np.array([r.sums for r in sorted(lines)]).reshape(width, width)


def whiten(spark: SparkSession, vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
           components: int = 32) -> DataFrame:
    """Whitened coordinates of every usable vector: a row for each of its first ``components`` components.

    Columns: the id, ``component`` (from 1, by falling variance), ``n`` (usable vectors), ``deviation``
    (squared distance from the mean on the grid, times ``n`` squared, exact), ``whitened``, ``explained`` (the component's share
    of the variance), and ``identity_error`` (the largest difference between the covariance of the result and
    the identity, one value).  Directions without spread have no component, so equal vectors throughout give no rows.

    Vectors that are null, empty or hold a null or non-finite entry are left out.  Rows that repeat are
    rows of their own, also for mean and covariance; other columns are ignored.  Vectors of different lengths
    are an error, and so is a ``deviation`` beyond 64 bits.
    """
    folder = run_folder(spark, "whitening")
    on_grid(vectors, vector_column).groupBy("x").agg(F.count("*").alias("copies")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    n, short, width = distinct.agg(F.sum("copies"), F.min(F.size("x")), F.max(F.size("x"))).first()
    schema = f"{id_column} {vectors.schema[id_column].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not n:
        return spark.createDataFrame([], schema)
    if short != width:
        raise ValueError(f"vectors have {short} to {width} entries")
    sums = [int(s) for s in distinct.agg(*[F.sum(F.col("x")[i].cast("decimal(38,0)") * F.col("copies")) for i in range(width)]).first()]
    mean = np.array([s / n for s in sums])
    covariance = _weighted_moments(distinct, "x", mean) / n
    variances, axes = np.linalg.eigh(covariance)
    order = [i for i in np.argsort(-variances, kind="stable") if variances[i] > LEAST_VARIANCE * variances.max()][:components]
    axes, spread, share = axes[:, order], np.sqrt(variances[order]), variances[order] / np.trace(covariance)

    def project(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            x = _matrix(batch)
            far = n * x.astype(object) - np.array(sums, object) if _may_overflow(x, n, sums) else n * x - np.array(sums, np.int64)
            deviation = [int(d) for d in (far * far).sum(axis=1)]
            columns = [batch["x"], batch["copies"], pa.array(deviation, pa.int64()), pa.array(list((x - mean) @ axes / spread), pa.list_(pa.float64()))]
            yield pa.record_batch(columns, ["x", "copies", "deviation", "coordinates"])

    distinct.mapInArrow(project, "x array<long>, copies long, deviation long, coordinates array<double>").write.parquet(f"{folder}/whitened")
    whitened = spark.read.parquet(f"{folder}/whitened")
    middle = whitened.agg(*[F.sum(F.col("coordinates")[i] * F.col("copies")) / n for i in range(len(order))]).first() if order else []
    error = float(np.abs(_weighted_moments(whitened, "coordinates", np.array(middle)) / n - np.eye(len(order))).max()) if order else 0.0

    common = whitened.where(F.col("copies") >= COMMON_SHARE * n)
    named = on_grid(vectors, vector_column).select(F.col(id_column).alias("id"), "x")
    # Under a thousandth of the rows share any vector that is not broadcast, so no task of the join gets a large group.
    held = named.join(F.broadcast(common.select("x", F.lit(True).alias("is_common"), "deviation", "coordinates")), "x", "left")
    rest = held.where("is_common is null").select("id", "x").join(whitened.where(F.col("copies") < COMMON_SHARE * n), "x")
    rows = held.where("is_common").select("id", "deviation", "coordinates").unionByName(rest.select("id", "deviation", "coordinates"))
    return rows.select("id", "deviation", F.posexplode("coordinates").alias("place", "whitened")).select(
        F.col("id").alias(id_column), (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*[F.lit(float(s)) for s in share])[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"))


def _may_overflow(x: np.ndarray, n: int, sums: list[int]) -> bool:
    """Whether squared distances may leave 64 bits on the way."""
    farthest = max(max(abs(n * int(high) - s), abs(n * int(low) - s)) for low, high, s in zip(x.min(axis=0), x.max(axis=0), sums))
    return farthest ** 2 * x.shape[1] >= 1 << 62
