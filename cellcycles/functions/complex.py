"""Complex readings stored as text such as '(0.1144-0.0038j)'.

Two parsers are offered.  The strict one accepts exactly the form the
silver tables have always accepted: after deleting stray characters the text
must start with '(', a real part with a decimal point, a signed imaginary
part with a decimal point and 'j)'.  The lenient one also accepts integers,
exponents and a leading stray '(' and searches the whole text.  Both are
regular-expression column expressions, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept before the strict parse.
STRICT_KEEP = r"[^0-9.+\-()j]"
STRICT_PATTERN = r"^\((-?\d+\.\d+)([+-]\d+\.\d+)j\)"

# Characters kept before the lenient parse (exponents survive).
LENIENT_KEEP = r"[^0-9.+\-()jeE]"
_NUM = r"(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
LENIENT_PATTERN = r"\(([+-]?" + _NUM + r")([+-]" + _NUM + r")j\)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parts(c: Column, keep: str, pattern: str) -> tuple[Column, Column]:
    cleaned = F.regexp_replace(c, keep, "")
    real = F.regexp_extract(cleaned, pattern, 1)
    imag = F.regexp_extract(cleaned, pattern, 2)
    matched = real != ""
    return (
        F.when(matched, real).try_cast("double"),
        F.when(matched, imag).try_cast("double"),
    )


def complex_parts_strict(c: Column | str) -> tuple[Column, Column]:
    """(real, imag) under the strict rule; both NULL when the text does not match."""
    return _parts(_col(c), STRICT_KEEP, STRICT_PATTERN)


def complex_parts_lenient(c: Column | str) -> tuple[Column, Column]:
    """(real, imag) under the lenient rule; both NULL when no number pair is found."""
    return _parts(_col(c), LENIENT_KEEP, LENIENT_PATTERN)


def magnitude(real: Column, imag: Column) -> Column:
    """Modulus sqrt(re² + im²)."""
    return F.sqrt(real * real + imag * imag)


def phase(real: Column, imag: Column) -> Column:
    """Angle in radians in (-π, π]; a negative zero imaginary part counts as zero."""
    return F.atan2(imag + F.lit(0.0), real)
