"""Text cleaners for metadata columns.

All cleaners are native Spark expressions, so they stay inside whole-stage
code generation.  Each takes and returns a Column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that stand for a missing value, compared in lower case.
MISSING_TOKENS = ("unknown", "unavailable", "null", "na")

# One number inside free text: optional minus, digits with an optional
# decimal part (or a bare decimal part), optional exponent.
NUMBER_PATTERN = r"-?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_whitespace(c: Column | str) -> Column:
    """Collapse every run of two or more whitespace characters to one space, then trim spaces.

    A lone tab or newline inside the text is kept; NULL stays NULL.
    """
    return F.trim(F.regexp_replace(_col(c), r"\s{2,}", " "))


def null_missing_tokens(c: Column | str) -> Column:
    """NULL for placeholder texts (unknown, unavailable, null, na in any case, '' or one space)."""
    c = _col(c)
    missing = F.lower(c).isin(*MISSING_TOKENS) | (c == "") | (c == " ")
    return F.when(~missing, c)


def strip_pattern(c: Column | str, pattern: str) -> Column:
    """Delete every match of a Java regular expression."""
    return F.regexp_replace(_col(c), pattern, "")


def clean_numeric_text(c: Column | str) -> Column:
    """The first number in a measured-value text, as text.

    Spaces and thousands separators are removed first, so ' 1,234.5 Ah'
    gives '1234.5' and '1.8e+00' keeps its exponent.  NULL when no digit
    is present, which covers the placeholder texts.
    """
    squeezed = F.regexp_replace(_col(c), "[ ,]", "")
    found = F.regexp_extract(squeezed, NUMBER_PATTERN, 0)
    return F.when(found != "", found)


def apply_where(
    c: Column | str,
    fn,
    cond: Column | None = None,
    when_true: bool = True,
) -> Column:
    """Apply ``fn`` only on rows selected by a boolean guard.

    With ``when_true`` the rows whose guard is true are rewritten, otherwise
    those whose guard is false.  A NULL guard keeps the value, and no guard
    rewrites every row.
    """
    c = _col(c)
    if cond is None:
        return fn(c)
    selected = cond if when_true else ~cond
    return F.when(selected, fn(c)).otherwise(c)
