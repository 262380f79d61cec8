"""Distributed operators agree with their single-task counterparts."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from cellcycles.operators.quantiles import exact_medians
from cellcycles.operators.ranking import ordinal
from cellcycles.operators.sequences import with_previous


def _values(seed):
    rnd = random.Random(seed)
    rows = []
    # One hot group holds most rows; some groups are tiny; NULL and NaN appear.
    for g, n in [(0, 3000), (1, 1), (2, 2), (3, 7), (4, 40)]:
        for _ in range(n):
            r = rnd.random()
            v = None if r < 0.05 else float("nan") if r < 0.08 else round(rnd.gauss(3.7, 0.2), rnd.choice([1, 3, 9]))
            w = rnd.choice([None, 1.0, 2.0, 2.0, 5.5])
            rows.append((g, v, w))
    rows.append((5, None, None))
    return rows


def test_exact_medians_match_spark_median(spark):
    df = spark.createDataFrame(_values(7), "g int, v double, w double").repartition(5)
    got = exact_medians(df, ["g"], {"mv": "v", "mw": "w"})
    want = df.groupBy("g").agg(F.median("v").alias("mv"), F.median("w").alias("mw"))
    a = {r.g: (r.mv, r.mw) for r in got.collect()}
    b = {r.g: (r.mv, r.mw) for r in want.collect() if r.mv is not None or r.mw is not None}
    assert set(a) == set(b)
    for g in b:
        for x, y in zip(a[g], b[g]):
            assert (x is None and y is None) or (x != x and y != y) or x == y, (g, a[g], b[g])


def test_exact_medians_shuffle_only_aggregated_rows(spark):
    df = spark.createDataFrame(_values(3), "g int, v double, w double")
    got = exact_medians(df, ["g"], {"mv": "v"})
    got.collect()
    final = got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].splitlines()
    below = [final[i + 1] for i, line in enumerate(final) if "Exchange hashpartitioning" in line]
    assert below and all("HashAggregate" in line for line in below)


def test_ordinal_is_dense_and_ordered(spark):
    names = [f"{random.Random(i).randrange(10**6):07d}-{i}" for i in range(500)]
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(7)
    got = {r.name: r.pos for r in ordinal(df, ["name"], "pos").collect()}
    assert got == {n: i for i, n in enumerate(sorted(names))}


def test_with_previous_matches_lag_across_blocks(spark):
    rnd = random.Random(11)
    rows = [("a" if i % 3 else "b", i, rnd.random()) for i in range(400) if rnd.random() > 0.2]
    df = spark.createDataFrame(rows, "p string, line long, t double")
    got = with_previous(df, ["p"], ["line"], ["line", "t"], block=F.floor(F.col("line") / 16))
    w = Window.partitionBy("p").orderBy("line")
    want = df.select("p", "line", F.lag("line").over(w).alias("prev_line"), F.lag("t").over(w).alias("prev_t"))
    a = sorted((r.p, r.line, r.prev_line, r.prev_t) for r in got.collect())
    b = sorted((r.p, r.line, r.prev_line, r.prev_t) for r in want.collect())
    assert a == b


def test_results_do_not_depend_on_partitioning(spark):
    base = spark.createDataFrame(_values(5), "g int, v double, w double")
    outs = []
    for parts in (1, 4, 13):
        df = base.repartition(parts)
        med = sorted((r.g, repr(r.mv), repr(r.mw)) for r in exact_medians(df, ["g"], {"mv": "v", "mw": "w"}).collect())
        pos = sorted(tuple(map(repr, r)) for r in ordinal(df.select("g", "v").where("v IS NOT NULL").distinct(), ["g", "v"], "p").collect())
        outs.append((med, pos))
    assert outs[0] == outs[1] == outs[2]
