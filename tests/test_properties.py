"""Property tests: parse what we format, and exact medians agree with NumPy."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellcycles.functions.complex import complex_parts_lenient, complex_parts_strict
from cellcycles.operators.quantiles import exact_medians

finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(finite, finite), min_size=1, max_size=40))
def test_formatted_complex_parses_back(spark, pairs):
    texts = [f"({a!r}{'+' if b >= 0 else '-'}{abs(b)!r}j)" for a, b in pairs]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    re_l, im_l = complex_parts_lenient(F.col("t"))
    re_s, im_s = complex_parts_strict(F.col("t"))
    rows = df.select("t", re_l.alias("rl"), im_l.alias("il"), re_s.alias("rs"), im_s.alias("is_")).collect()
    for (a, b), r in zip(pairs, rows):
        assert r.rl == a and r.il == abs(b) * (1 if b >= 0 else -1), r.t
        if "e" not in r.t:
            assert r.rs == a and r.is_ == r.il, r.t
        else:
            # repr writes signed exponents, which the strict rule rejects once 'e' is deleted.
            assert r.rs is None and r.is_ is None, r.t


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(min_value=0, max_value=4), st.one_of(st.none(), finite, st.just(float("nan")))),
        min_size=1,
        max_size=120,
    )
)
def test_exact_medians_agree_with_numpy(spark, rows):
    df = spark.createDataFrame(rows, "g int, v double").repartition(3)
    got = {r.g: r.m for r in exact_medians(df, ["g"], {"m": "v"}).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        finite_vals = sorted(x for x in vals if not math.isnan(x))
        ordered = finite_vals + [x for x in vals if math.isnan(x)]
        n = len(ordered)
        lo, hi = ordered[(n - 1) // 2], ordered[n // 2]
        if math.isnan(lo) or math.isnan(hi):
            assert math.isnan(got[g])
            continue
        assert lo <= got[g] <= hi
        if not any(math.isnan(x) for x in vals):
            assert math.isclose(got[g], float(np.median(vals)), rel_tol=1e-12, abs_tol=1e-9)
