"""Whitening of embeddings: new coordinates with unit variance that don't vary together.

The centred vectors are reduced to one small triangle by QR, block by block and then level by level, so no task holds more
than a few triangles and no product of large sums loses digits.  The triangle has the singular values and directions of all
the vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcycles.llm.lineage import saved
from cellcycles.llm.singular import top_singular

COMPONENTS = 16
#: Entries are taken as whole numbers of this many to one, moved up by ``OFFSET``.
STEPS = 64
OFFSET = 1_000_000
#: Entries beyond this size count as this size, so that sums stay exact.
LARGEST = 1 << 24
#: Most triangles that one task puts together.
FAN_IN = 16


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _each_task(frame: DataFrame, start: Callable, add: Callable) -> DataFrame:
    """One row (``part``, ``total``) per task: ``add`` applied to ``start()`` and each batch of vectors, as a flat list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                total = add(start() if total is None else total, _matrix(batch.column("x")))
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": [total.ravel().tolist()]})

    kind = "bigint" if start().dtype == np.int64 else "double"
    found = frame.select("x").mapInArrow(run, f"total array<{kind}>")
    return found.select(F.spark_partition_id().alias("part"), "total")


def _summed(totals: DataFrame, size: int) -> np.ndarray:
    """The sum of the tasks' lists, entry by entry."""
    sums = totals.select(F.posexplode("total").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    found = np.zeros(size, object)
    for row in sums.collect():
        found[row["at"]] = row["value"]
    return found


def _triangle(triangles: DataFrame, dims: int) -> np.ndarray:
    """The triangle of all rows from those of the tasks, put together ``FAN_IN`` at a time."""

    def merge(rows: pa.Table) -> pa.Table:
        total = np.zeros((0, dims))
        for chunk in rows.column("total").chunks:
            for one in range(len(chunk)):
                total = np.linalg.qr(np.vstack([total, _matrix(chunk[one : one + 1]).reshape(-1, dims)]), mode="r")
        return pa.table({"part": rows.column("part")[:1].cast(pa.int32()), "total": [total.ravel().tolist()]})

    triangles = saved(triangles)
    while triangles.agg(F.max("part")).first()[0] > 0:
        numbered = triangles.withColumn("part", F.floor(F.col("part") / FAN_IN).cast("int"))
        triangles = saved(numbered.groupBy("part").applyInArrow(merge, "part int, total array<double>"))
    return np.array(triangles.first()["total"]).reshape(-1, dims)


def _one_length(rows: DataFrame, dims: int, components: int) -> DataFrame:
    """``whitened`` for vectors of one length: ``id`` and ``x``, lists of ``dims`` whole numbers."""
    context = rows.sparkSession.sparkContext
    fit = saved(rows.select("x").distinct())

    def count(total: np.ndarray, x: np.ndarray) -> np.ndarray:
        return total + np.concatenate([[len(x)], x.sum(axis=0)])

    n, *sums = (int(v) for v in _summed(_each_task(fit, lambda: np.zeros(dims + 1, np.int64), count), dims + 1))
    sums = np.array(sums, np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n  # exact up to the division

    def reduced(total: np.ndarray, x: np.ndarray) -> np.ndarray:
        return np.linalg.qr(np.vstack([total, centred(x)]), mode="r")

    triangle = _triangle(_each_task(fit, lambda: np.zeros((0, dims)), reduced), dims)
    square = np.zeros((dims, dims))
    square[: len(triangle)] = triangle
    values, directions = top_singular(square, components)
    explained = values / max((triangle**2).sum(), np.finfo(float).tiny)
    sent = context.broadcast(directions / np.sqrt(values / n))
    k = len(values)

    def products(total: np.ndarray, x: np.ndarray) -> np.ndarray:
        y = np.column_stack([centred(x) @ sent.value, np.ones(len(x))])
        return total + y.T @ y

    moments = _summed(_each_task(fit, lambda: np.zeros((k + 1, k + 1)), products), (k + 1) ** 2)
    moments = moments.astype(float).reshape(k + 1, k + 1) / n
    means = moments[-1, :-1]
    error = float(np.abs(moments[:-1, :-1] - np.outer(means, means) - np.eye(k)).max(initial=0.0))

    @F.arrow_udf("struct<deviation:bigint,whitened:array<double>>")
    def project(lists: pa.Array) -> pa.Array:
        if not len(lists):
            return pa.array([], pa.struct({"deviation": pa.int64(), "whitened": pa.list_(pa.float64())}))
        x = _matrix(lists)
        apart = n * x - sums
        # Whole numbers wrap around in sums, so a total that fits is exact.
        fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**62
        deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
        y = (apart / n) @ sent.value
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(y) + 1, dtype=np.int32) * k), pa.array(y.ravel()))
        return pa.StructArray.from_arrays([deviation, lists], ["deviation", "whitened"])

    found = rows.select("id", project("x").alias("found"))
    found = found.select("id", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened"))
    shares = F.array(*(F.lit(float(v)) for v in explained)) if k else F.array(F.lit(0.0))
    return found.select(
        "id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, "at").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened(
    vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """One row per vector and component: (``vec_id``, ``component``, ``n``, ``deviation``, ``whitened``, ``explained``,
    ``identity_error``).

    Entries are rounded down to steps of 1/64.  Directions are fitted on the ``n`` different vectors that this leaves, and
    numbered from 1 by falling share of the variance, ``explained``.  ``deviation`` is the sum of the squares of ``n`` times
    the vector minus the sum of all, and null beyond 62 bits.  ``identity_error`` is how far the coordinates of the
    fitted vectors are from unit variance without covariance, at most.

    Vectors that are null, empty or hold a null, NaN or infinite entry have no rows.  Repeated rows and rows without id are
    kept.  Vectors of each length are whitened on their own.  Directions without variance are left out, so a table of
    equal vectors gives no rows.
    """
    finite = F.forall(embedding, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    whole = F.transform(
        embedding,
        lambda c: F.floor(F.greatest(F.least(c.cast("double") * STEPS, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))) + OFFSET,
    )
    rows = vectors.where(finite & (F.size(embedding) > 0)).select(F.col(vec_id).alias("id"), whole.alias("x"))
    lengths = [r.n for r in rows.select(F.size("x").alias("n")).distinct().orderBy("n").collect()]
    parts = [_one_length(rows.where(F.size("x") == n), n, components) for n in lengths]
    if not parts:
        parts = [_empty(rows)]
    return reduce(DataFrame.unionByName, parts).withColumnRenamed("id", vec_id)


def _empty(rows: DataFrame) -> DataFrame:
    return rows.limit(0).selectExpr(
        "id", "0 component", "0L n", "0L deviation", "0D whitened", "0D explained", "0D identity_error"
    )


def embedding_whitening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each embedding's coordinates along the 16 directions of most variance, scaled to unit variance."""
    return whitened(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
