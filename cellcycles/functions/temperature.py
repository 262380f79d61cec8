"""Temperature folder labels and the temperature badge of the dashboards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signed number in a folder label: a minus counts only as the first character.
SIGNED_LABEL_PATTERN = r"(?:^-)?\d+(?:\.\d+)?"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def temperature_digits(label: Column | str) -> Column:
    """Integer made of all digits of a label: '-10C' gives 10 and '40.5C' gives 405."""
    digits = F.regexp_replace(_col(label), r"[^0-9]", "")
    return F.when(digits != "", digits).try_cast("int")


def temperature_signed(label: Column | str) -> Column:
    """Signed, half-even rounded number of a label: '-10C' gives -10 and '40.5C' gives 40."""
    found = F.regexp_extract(_col(label), SIGNED_LABEL_PATTERN, 0)
    value = F.when(found != "", found).try_cast("double")
    return F.bround(value, 0).try_cast("int")


def temperature_band(t: Column | str) -> Column:
    """Badge colour of a peak temperature; NULL when the temperature is NULL or not above 0.

    The first band tests the temperature rounded half-even to a whole degree,
    the other two test the raw value; NaN counts as hottest.
    """
    t = _col(t)
    return (
        F.when(t.isNull() | (~F.isnan(t) & (t <= 0)), None)
        .when(F.isnan(t), "10C5FF")
        .when(F.bround(t, 0).between(0, 9), "FFFB10")
        .when(t.between(9, 15), "FFB710")
        .when(t.between(15, 80), "FF4A10")
        .otherwise("10C5FF")
    )


def temperature_badge(t: Column | str) -> Column:
    """HTML cell coloured by the band and labelled with the whole-degree temperature."""
    t = _col(t)
    return F.concat(
        F.lit('<div style="background-color:#'),
        temperature_band(t),
        F.lit(';  text-align:center;"> '),
        F.format_number(t, 0),
        F.lit("</div>"),
    )
