"""Differences between two versions of a summary table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Doubles closer than this (relative) count as equal.
RELATIVE_TOLERANCE = 1e-9


def _same(a: Column, b: Column, numeric: bool) -> Column:
    both_null = a.isNull() & b.isNull()
    if not numeric:
        return both_null | (a == b)
    close = F.abs(a - b) <= F.lit(RELATIVE_TOLERANCE) * F.greatest(F.abs(a), F.abs(b))
    return both_null | (a == b) | (F.isnan(a) & F.isnan(b)) | F.coalesce(close, F.lit(False))


def table_change_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Keys inserted, deleted or updated from ``old`` to ``new``; unchanged keys are omitted.

    NULL equals NULL, NaN equals NaN and doubles within a small relative
    tolerance are equal.
    """
    cols = [c for c in new.columns if c != key]
    kinds = dict(new.dtypes)
    o = old.select(F.col(key), *[F.col(c).alias(f"o_{c}") for c in cols], F.lit(True).alias("_in_old"))
    n = new.select(F.col(key), *[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("_in_new"))
    joined = o.join(n, key, "full_outer")
    same = F.lit(True)
    for c in cols:
        numeric = kinds[c] in ("double", "float")
        same = same & F.coalesce(_same(F.col(f"o_{c}"), F.col(f"n_{c}"), numeric), F.lit(False))
    change = (
        F.when(F.col("_in_old").isNull(), "insert")
        .when(F.col("_in_new").isNull(), "delete")
        .when(~same, "update")
    )
    return joined.select(F.col(key), change.alias("change")).where(F.col("change").isNotNull())
