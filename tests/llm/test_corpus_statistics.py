"""Whitening, source divergence and sharding against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellcycles.llm import divergence
from cellcycles.llm.divergence import source_divergence
from cellcycles.llm.shards import sharded, write_shards
from cellcycles.llm.singular import top_singular
from cellcycles.llm.whitening import whitened

DRAW = np.random.default_rng(4)
TURNED = np.linalg.qr(DRAW.normal(size=(12, 12)))[0]


@pytest.mark.parametrize(
    "matrix",
    [
        np.linalg.qr(DRAW.normal(size=(300, 20)), mode="r"),
        np.linalg.qr(DRAW.normal(size=(300, 20)) * np.logspace(0, -6, 20), mode="r"),
        np.diag([3.0] * 4 + [2.0] * 7 + [0.0]) @ TURNED,  # equal values, and one direction without any
        np.eye(5),
        np.ones((1, 1)),
        np.zeros((4, 4)),
    ],
)
def test_singular_directions(matrix):
    values, vectors = top_singular(matrix, len(matrix))
    known = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert len(values) == (known > 1e-20).sum()
    assert np.allclose(values, known[: len(values)], rtol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-10)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * values, atol=1e-12 * known.max(initial=1))


def test_whitening_matches_a_plain_version(spark):
    x = DRAW.normal(size=(200, 6)) @ DRAW.normal(size=(6, 6))
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(7, x[7].tolist(), 1), (None, x[8].tolist(), 1)]
    odd = [(900, None, 1), (901, [], 1), (902, [None] * 6, 1), (903, [float("nan")] * 6, 1), (904, [float("inf")] * 6, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, x int").repartition(40)
    found = whitened(table, components=4).toPandas()
    assert len(found) == 4 * len(rows) and set(found.vec_id.dropna()) == set(range(200))
    whole = np.floor(64 * x).astype(np.int64) + 1_000_000
    fit = np.unique(whole, axis=0)
    n, mean = len(fit), fit.sum(axis=0) / len(fit)
    values, directions = np.linalg.eigh(np.cov((fit - mean).T, bias=True))
    want = ((whole - mean) @ directions[:, ::-1] / np.sqrt(values[::-1]))[:, :4]
    got = found.dropna().drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened")
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-8)
    assert np.allclose(sorted(found.explained.unique()), (values / values.sum())[2:]) and found.identity_error.max() < 1e-10
    deviations = dict(zip(found.vec_id, found.deviation))
    assert all(deviations[i] == sum(int(d) ** 2 for d in n * whole[i] - fit.sum(axis=0)) for i in range(200))


def test_whitening_takes_odd_tables(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitened(spark.createDataFrame([], schema)).columns[0] == "vec_id"
    assert whitened(spark.createDataFrame([], schema)).count() == 0
    assert whitened(spark.createDataFrame([(i, [0.5, 0.5]) for i in range(5)], schema)).count() == 0
    mixed = [(i, [float(i), 1.0]) for i in range(5)] + [(i, [float(i)]) for i in range(5, 8)] + [(9, [1e30, 0.0])]
    found = whitened(spark.createDataFrame(mixed, schema)).groupBy("vec_id").agg(F.max("n").alias("n")).collect()
    assert {r.vec_id: r.n for r in found} == {**dict.fromkeys([0, 1, 2, 3, 4, 9], 6), 5: 3, 6: 3, 7: 3}


def plain_divergence(rows, min_docs, top):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = []
    for lang, seen in docs.items():
        common = [term for term, n in seen.items() if n >= min_docs]
        own = {source: c for (of, source), c in counts.items() if of == lang}

        def shares(count):
            total = sum(count[t] for t in common) + 5 * len(common)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in common}

        whole = shares(sum(own.values(), Counter()))
        share = {source: shares(c) for source, c in own.items()}
        for one, p in share.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in common), two.encode()) for two, q in share.items() if two != one]
            terms = [(whole[t] - p[t], t.encode()) for t in common if own[one][t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, one, part, item.decode(), -value, k) for k, (value, item) in enumerate(items, 1)]
    return sorted(found)


def test_divergence_matches_a_plain_version(spark, monkeypatch):
    words = [f"W{chr(97 + i)}{chr(97 + i // 3)}" for i in range(26)] + ["É", "日本", "it's", "x9y"]
    rows = [
        (f"l{i % 2}", f"s{i % 7}", " ".join(DRAW.choice(words[i % 5 :], DRAW.integers(0, 30)))) for i in range(300)
    ]
    rows += [(None, None, None), ("l0", "", ""), ("l0", None, "wbb " * 5000), ("l1", "empty", None), rows[0], rows[0]]
    table = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("share", F.lit(1))
    monkeypatch.setattr(divergence, "_PIECE", 1000)
    for groups, terms in ((64, 8192), (3, 4)):
        monkeypatch.setattr(divergence, "GROUPS_PER_CELL", groups)
        monkeypatch.setattr(divergence, "TERMS_PER_CELL", terms)
        found = source_divergence(table, min_docs=20, top_terms=5).collect()
        assert sorted(tuple(r) for r in found) == plain_divergence(rows, 20, 5)
    assert source_divergence(table.limit(0)).count() == 0


def test_shards_are_even_and_slots_gapless(spark, tmp_path):
    rows = [(i, "x" * int(DRAW.integers(0, 400))) for i in range(3000)] + [(i, "a copy") for i in range(3000, 5000)]
    rows += [(None, "no id"), (None, None), (5000, None), (5001, ""), (5002, "é" * 9000), (5003, "twice"), (5003, "twice")]
    table = spark.createDataFrame([(*r, 5, 6) for r in rows], "doc_id long, text string, shard int, size int")
    found = sharded(table, 6).toPandas()
    sizes = [len((text or "").encode()) + 1 for _, text in rows]
    assert sorted(found["size"]) == sorted(sizes)
    assert Counter(found.text_crc32) == Counter(zlib.crc32((text or "").encode()) for _, text in rows)
    held = found.groupby("shard")["size"].sum()
    assert len(held) == 6 and held.max() - held.min() < 2 * max(sizes)
    for _, slots in found.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    write_shards(table, str(tmp_path / "shards"), 6)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(str, written.select("doc_id", "text").collect())) == sorted(map(str, table.select("doc_id", "text").collect()))
    assert {r.shard: r["count"] for r in written.groupBy("shard").count().collect()} == found.groupby("shard").size().to_dict()


def test_shards_of_few_documents(spark):
    schema = "doc_id long, text string"
    assert sharded(spark.createDataFrame([], schema)).count() == 0
    one = sharded(spark.createDataFrame([(1, None)], schema)).first()
    assert (one["size"], one.text_crc32, one.slot) == (1, 0, 0)
