"""Column-level building blocks: text cleaning, temperature labels, complex numbers."""

from cellcycles.functions.complex import (
    complex_parts_lenient,
    complex_parts_strict,
    magnitude,
    phase,
)
from cellcycles.functions.numeric import nan_to_null, valid_number
from cellcycles.functions.temperature import (
    temperature_badge,
    temperature_band,
    temperature_digits,
    temperature_signed,
)
from cellcycles.functions.text import (
    apply_where,
    clean_numeric_text,
    normalize_whitespace,
    null_missing_tokens,
    strip_pattern,
)

__all__ = [
    "apply_where",
    "clean_numeric_text",
    "complex_parts_lenient",
    "complex_parts_strict",
    "magnitude",
    "nan_to_null",
    "normalize_whitespace",
    "null_missing_tokens",
    "phase",
    "strip_pattern",
    "temperature_badge",
    "temperature_band",
    "temperature_digits",
    "temperature_signed",
    "valid_number",
]
