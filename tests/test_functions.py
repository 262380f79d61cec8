"""Golden cases of the column functions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cellcycles.functions import (
    clean_numeric_text,
    complex_parts_lenient,
    complex_parts_strict,
    magnitude,
    normalize_whitespace,
    null_missing_tokens,
    phase,
    temperature_badge,
    temperature_band,
    temperature_digits,
    temperature_signed,
)
from cellcycles.functions.text import apply_where


def one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_normalize_whitespace(spark):
    assert one(spark, ["  a   b ", "a\tb", "a \t\nb", None, "x"], normalize_whitespace) == ["a b", "a\tb", "a b", None, "x"]


def test_normalize_whitespace_is_idempotent(spark):
    values = ["  a   b ", " \t a", "a\t\t", "\t x \t"]
    once = one(spark, values, normalize_whitespace)
    assert one(spark, once, normalize_whitespace) == once


def test_null_missing_tokens(spark):
    values = ["NA", "Unknown", "unavailable", "null", "", " ", "n/a", "nan", " na", "  ", "B0001"]
    assert one(spark, values, null_missing_tokens) == [None] * 6 + ["n/a", "nan", " na", "  ", "B0001"]


def test_guarded_null_tokens(spark):
    df = spark.createDataFrame([("na", False), ("na", True), ("unknown", None)], "x string, g boolean")
    out = df.select(apply_where("x", null_missing_tokens, F.col("g"))).collect()
    assert [r[0] for r in out] == ["na", None, "unknown"]


def test_clean_numeric_text(spark):
    values = [" 1,234.5 V", "-2.5E-3", "1.5e-3", "1.5e3", "ERROR", "unknown", None, " 1.8423 Ah", "1.8423e+00", "NA", ""]
    expected = ["1234.5", "-2.5E-3", "1.5e-3", "1.5e3", None, None, None, "1.8423", "1.8423e+00", None, None]
    assert one(spark, values, clean_numeric_text) == expected


def test_temperature_labels(spark):
    labels = ["05C", "T-25", "-5C", "25.5C", "room", "35 °C", "40.5C", "-10C"]
    assert one(spark, labels, temperature_digits) == [5, 25, 5, 255, None, 35, 405, 10]
    assert one(spark, labels, temperature_signed) == [5, 25, -5, 26, None, 35, 40, -10]


LENIENT = {
    "(3.0+4.0j)": (3.0, 4.0, 5.0, 0.927295),
    " (-3.0 - 4.0j) ohm": (-3.0, -4.0, 5.0, -2.214297),
    "(1.5e-05+2.0j)": (0.000015, 2.0, 2.0, 1.570789),
    "(1.5e3+2.0j)": (1500.0, 2.0, 1500.001333, 0.001333),
    "(1+2j)": (1.0, 2.0, 2.236068, 1.107149),
    "( (3.0+4.0j)": (3.0, 4.0, 5.0, 0.927295),
    "(nan+nanj)": None,
    "2j": None,
    "1.234j": None,
    "": None,
}


def _parts(spark, parser):
    df = spark.createDataFrame([(k,) for k in LENIENT] + [(None,)], "x string")
    re_, im = parser(F.col("x"))
    rows = df.select("x", re_.alias("r"), im.alias("i"), magnitude(re_, im).alias("m"), phase(re_, im).alias("p"))
    return {r.x: (r.r, r.i, r.m, r.p) for r in rows.collect()}


def test_lenient_complex(spark):
    got = _parts(spark, complex_parts_lenient)
    assert got[None] == (None, None, None, None)
    for text, want in LENIENT.items():
        if want is None:
            assert got[text] == (None, None, None, None), text
        else:
            assert all(math.isclose(a, b, abs_tol=1e-6) for a, b in zip(got[text], want)), text


def test_strict_complex(spark):
    got = _parts(spark, complex_parts_strict)
    assert got["(3.0+4.0j)"][:2] == (3.0, 4.0)
    assert got[" (-3.0 - 4.0j) ohm"][:2] == (-3.0, -4.0)
    for text in ["(1.5e-05+2.0j)", "(1+2j)", "( (3.0+4.0j)", "(nan+nanj)", "2j", ""]:
        assert got[text] == (None, None, None, None), text
    # The exponent marker is deleted first, so an unsigned exponent reads as more digits.
    assert got["(1.5e3+2.0j)"][:2] == (1.53, 2.0)


def test_published_impedance_sample(spark):
    text = "(929.0427856445312-49.546653747558594j)"
    df = spark.createDataFrame([(text,)], "x string")
    re_, im = complex_parts_strict(F.col("x"))
    m, p = df.select(magnitude(re_, im), phase(re_, im)).first()
    assert round(m, 6) == 930.36303 and round(p, 6) == -0.05328


@pytest.mark.parametrize(
    "t,colour,label",
    [
        (0.25, "FFFB10", "0"),
        (8.5, "FFFB10", "8"),
        (9.25, "FFFB10", "9"),
        (9.5, "FFB710", "10"),
        (15.0, "FFB710", "15"),
        (15.25, "FF4A10", "15"),
        (80.0, "FF4A10", "80"),
        (80.25, "10C5FF", "80"),
    ],
)
def test_badge(spark, t, colour, label):
    badge = one(spark, [t], temperature_badge, "double")[0]
    assert badge == f'<div style="background-color:#{colour};  text-align:center;"> {label}</div>'


def test_band_drops_cold_and_missing(spark):
    assert one(spark, [None, -1.0, 0.0, float("nan")], temperature_band, "double") == [None, None, None, "10C5FF"]
