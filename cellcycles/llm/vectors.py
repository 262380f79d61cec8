"""Near-duplicate embeddings by product quantization: inverted lists, short codes, and exact cosines at the end.

Vectors of unit length are dealt to the lists of their nearest centroids; what is left of each is coded per subspace.  A
vector is compared with the codes in each list where near copies are likely, by table look-up.  The error of each code is known,
so no pair within reach is lost there, and only pairs that may link get an exact cosine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcycles.llm.components import components
from cellcycles.llm.lineage import saved

MIN_COSINE = 0.93
#: Most vectors that centroids and codes are fitted on; all vectors are indexed and searched.
TRAINING_ROWS = 20_000
MAX_LISTS = 4096
#: Standard deviations that a near copy may be off towards another list.
SPREAD = 3.5
SUBSPACES = 8
CODES = 64
#: Most vectors of a list that are compared at once; larger lists are dealt to blocks.
BLOCK = 2048


def _centroids(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centroids of at most ``k`` clusters."""
    found = x[np.random.default_rng(3).choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        near = _nearest(x, found)
        sums = np.zeros_like(found)
        np.add.at(sums, near, x)
        sizes = np.bincount(near, minlength=len(found))
        found = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], found)
    return found


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two matrices."""
    return np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * x @ y.T, 0)


def _nearest(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.concatenate([_distances(x[i : i + 1024], y).argmin(1) for i in range(0, len(x), 1024)])


@dataclass
class Quantizer:
    """Centroids of the lists, and of each subspace of what they leave."""

    lists: np.ndarray
    codes: list[np.ndarray]
    reach: float
    #: Reach towards another list: near copies differ in many directions, so by little in any one of them.
    margin: float

    @classmethod
    def fit(cls, x: np.ndarray, n_lists: int, reach: float) -> Quantizer:
        lists = _centroids(x, n_lists)
        rest = x - lists[_nearest(x, lists)]
        parts = np.array_split(rest, min(SUBSPACES, x.shape[1]), axis=1)
        # The largest share of the variance in one direction tells how uneven the directions are.
        variances = np.linalg.eigvalsh(np.cov(x.T)) if len(x) > 1 and x.shape[1] > 1 else np.ones(1)
        uneven = np.sqrt(variances[-1] / max(variances.sum(), 1e-30))
        return cls(lists, [_centroids(part, CODES) for part in parts], reach, reach * min(1.0, SPREAD * uneven))

    def split(self, rest: np.ndarray) -> list[np.ndarray]:
        return np.array_split(rest, len(self.codes), axis=1)

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of what the centroids leave, and the distance by which each code is off."""
        parts = self.split(rest)
        codes = np.stack([_nearest(part, own) for part, own in zip(parts, self.codes)], axis=1)
        off = sum(((part - own[code]) ** 2).sum(1) for part, own, code in zip(parts, self.codes, codes.T))
        return codes, np.sqrt(off)

    def probes(self, x: np.ndarray) -> np.ndarray:
        """Which lists may hold neighbours of each row.

        A neighbour lies in another list only if it is beyond the plane half way between the two centroids, so a list is
        left out if that plane is further away than ``margin``.
        """
        distances = _distances(x, self.lists)
        near = distances.argmin(1)
        apart = np.sqrt(_distances(self.lists[near], self.lists))
        beyond = (distances - distances[np.arange(len(x)), near][:, None]) / np.maximum(2 * apart, 1e-9)
        return beyond <= self.margin + 1e-6

    def candidates(self, queries: np.ndarray, centroid: np.ndarray, codes: np.ndarray, off: np.ndarray) -> np.ndarray:
        """Pairs of a query and a coded member of the list of ``centroid`` that may lie within reach, by table look-up."""
        total = np.zeros((len(queries), len(codes)), np.float32)
        for part, own, code in zip(self.split(queries - centroid), self.codes, codes.T):
            total += _distances(part, own).astype(np.float32)[:, code]
        return np.sqrt(total) <= (self.reach + off + 1e-4).astype(np.float32)


def _unit(rows: pa.Array) -> np.ndarray:
    flat = np.asarray(rows.flatten().to_numpy(zero_copy_only=False), np.float64)
    x = flat.reshape(len(rows), -1)
    return x / np.sqrt((x * x).sum(1))[:, None]


def _connected(linked: np.ndarray) -> list[tuple[int, int]]:
    """(row, column) pairs that connect what the true cells of a matrix connect, at most one per row and column."""
    found, rows, columns = [], linked.any(axis=1), linked.any(axis=0)
    for first in np.flatnonzero(rows):
        reached = np.array([first]) if rows[first] else np.zeros(0, int)
        rows[first] = False
        while len(reached):
            more = []
            for row in reached:
                new = np.flatnonzero(linked[row] & columns)
                columns[new] = False
                found += [(row, c) for c in new]
                for c in new:
                    fresh = np.flatnonzero(linked[:, c] & rows)
                    rows[fresh] = False
                    found += [(r, c) for r in fresh]
                    more.append(fresh)
            reached = np.concatenate([*more, np.zeros(0, int)])
    return found


def near_vectors(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    min_cosine: float = MIN_COSINE,
    max_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """(``vec_id``, ``n_links``, ``component_id``) of every row of ``vectors``.

    Vectors of the same label and length link if their cosine is ``min_cosine`` or more.  ``n_links`` counts the other rows
    that a row links with, and the component is named by the smallest id that can be reached.  Rows without id or label, and vectors
    that are null, empty, zero or hold a null, NaN or infinite component link with nothing.  Equal vectors are one class,
    which is searched once.  Centroids and codes are those of the most frequent length; vectors of other lengths are
    compared in blocks.
    """
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = F.col(vec_id).isNotNull() & F.col(label).isNotNull() & finite & F.exists(embedding, lambda x: x != 0)
    rows = vectors.select(
        F.col(vec_id).alias("vec_id"),
        F.when(usable, F.xxhash64(label, embedding)).alias("class"),
        F.struct(F.col(label).alias("label"), F.size(embedding).alias("length")).alias("label"),
        F.col(embedding).alias("vector"),
    )
    lengths = rows.where("class is not null").groupBy(F.size("vector").alias("n")).count()
    usual = lengths.orderBy(F.desc("count"), "n").first()
    if usual is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    classes = saved(
        rows.where("class is not null")
        .groupBy("class")
        .agg(
            F.first("label").alias("label"),
            F.first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("low"),
        )
    )
    sample = classes.where(F.size("vector") == usual.n).orderBy(F.xxhash64("class")).limit(max_rows)
    sample = sample.select("vector").toPandas()["vector"]
    sizes = classes.groupBy("label").count().agg(F.sum("count").alias("all"), F.max("count").alias("most")).first()
    n_lists = int(np.clip(np.sqrt(sizes["all"]), 1, MAX_LISTS))
    # Short lists share a shelf, so that a vector is sent to few places.
    n_shelves = min(n_lists, -(-sizes["most"] // BLOCK))
    known = np.stack(sample.to_numpy()).astype(np.float64)
    known /= np.sqrt((known * known).sum(1))[:, None]
    reach = float(np.sqrt(2 - 2 * min_cosine))
    sent = vectors.sparkSession.sparkContext.broadcast(Quantizer.fit(known, n_lists, reach))

    @F.arrow_udf("struct<own:int,shelf:int,probes:array<int>,codes:array<int>,off:double>")
    def listed(batch: pa.Array) -> pa.Array:
        quantizer = sent.value
        shelf_of = np.arange(len(quantizer.lists)) * n_shelves // len(quantizer.lists)
        own, probes = np.zeros(len(batch), np.int32), [[0]] * len(batch)
        codes, off = np.zeros((len(batch), len(quantizer.codes)), np.int32), np.zeros(len(batch))
        usual_length = np.flatnonzero(np.asarray(batch.value_lengths()) == quantizer.lists.shape[1])
        for i in range(0, len(usual_length), 1024):
            at = usual_length[i : i + 1024]
            part = _unit(batch.take(pa.array(at)))
            own[at] = _nearest(part, quantizer.lists)
            codes[at], off[at] = quantizer.encode(part - quantizer.lists[own[at]])
            for k, p in zip(at, quantizer.probes(part)):
                probes[k] = np.unique(shelf_of[p]).tolist()
        offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * codes.shape[1])
        columns = [
            pa.array(own),
            pa.array(shelf_of[own], pa.int32()),
            pa.array(probes, pa.list_(pa.int32())),
            pa.ListArray.from_arrays(offsets, pa.array(codes.ravel())),
            pa.array(off),
        ]
        return pa.StructArray.from_arrays(columns, ["own", "shelf", "probes", "codes", "off"])

    placed = saved(classes.withColumn("at", listed("vector")).select("class", "label", "vector", "copies", "at.*"))
    blocks = F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")
    blocks = placed.groupBy("label", "shelf").agg(blocks)
    # Every member of a shelf is in one block; a query meets each block of each shelf that it probes.
    members = placed.join(blocks, ["label", "shelf"])
    members = members.withColumn("block", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
    queries = placed.withColumn("shelf", F.explode("probes")).join(blocks, ["label", "shelf"])
    queries = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    columns = ["label", "shelf", "block", "own", "class", "vector", "copies", "codes", "off"]
    # A shelf that many probe has its queries dealt, too, with the members of the block sent to each part.
    parts = F.ceil(F.count("*") / F.first("blocks") / BLOCK).cast("int")
    asked = queries.groupBy("label", "shelf").agg(parts.alias("parts"))
    part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    members = members.join(asked, ["label", "shelf"]).select(*columns, part)
    queries = queries.join(asked, ["label", "shelf"]).select(
        *(F.col(c).alias(c) for c in columns), F.pmod(F.hash("class"), "parts").cast("int").alias("part")
    )

    def compare(key: tuple, asking: pa.Table, held: pa.Table) -> pa.Table:
        quantizer, found = sent.value, []
        if len(asking) and len(held):
            q, m = (_unit(t.column("vector").combine_chunks()) for t in (asking, held))
            q_class, m_class = (t.column("class").to_numpy() for t in (asking, held))
            near = np.ones((len(q), len(m)), bool)
            if m.shape[1] == quantizer.lists.shape[1]:
                near[:], probes, lists = False, quantizer.probes(q), held.column("own").to_numpy()
                codes = np.stack(held.column("codes").to_numpy())
                off = held.column("off").to_numpy()
                for k in np.unique(lists):
                    rows, columns = np.flatnonzero(probes[:, k]), np.flatnonzero(lists == k)
                    near[np.ix_(rows, columns)] = quantizer.candidates(q[rows], quantizer.lists[k], codes[columns], off[columns])
            some, other = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
            linked = near[np.ix_(some, other)] & (q[some] @ m[other].T >= min_cosine)
            linked &= q_class[some][:, None] != m_class[other]
            copies = linked @ held.column("copies").to_numpy()[other]
            found = [(q_class[some[k]], None, int(copies[k])) for k in np.flatnonzero(copies)]
            found += [(q_class[some[r]], m_class[other[c]], 0) for r, c in _connected(linked)]
        a, b, n = zip(*found) if found else ((), (), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "n": pa.array(n, pa.int64())})

    group = ["label", "shelf", "block", "part"]
    links = saved(
        queries.groupBy(*group).cogroup(members.groupBy(*group)).applyInArrow(compare, "a bigint, b bigint, n bigint")
    )
    counts = links.where("b is null").groupBy(F.col("a").alias("class")).agg(F.sum("n").alias("others"))
    roots = components(links.where("b is not null").select("a", "b")).withColumnRenamed("node", "class")
    rooted = classes.join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
    names = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    found = rooted.join(names, "root").join(counts, "class", "left")
    found = found.select("class", "component_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    return rows.join(found, "class", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


def embedding_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vector's number of near copies, the smallest id among all it is connected with, and whether it is that one."""
    found = near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
