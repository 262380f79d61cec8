"""Helpers for readings that may be NULL or NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_number(c: Column | str) -> Column:
    """True when the reading is neither NULL nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c: Column | str) -> Column:
    """The reading with NaN turned into NULL, so aggregates skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def finite(c: Column | str) -> Column:
    """The reading with NaN and infinities turned into NULL."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) < float("inf")), c)
