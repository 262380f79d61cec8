"""Silver stage: bronze rows cleaned, never filtered or deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcycles.functions.complex import complex_parts_strict, magnitude, phase
from cellcycles.functions.numeric import finite
from cellcycles.functions.temperature import temperature_digits
from cellcycles.operators.bronze import IMPEDANCE_COLUMNS

SILVER_PROFILE_ORDER = [
    "Id",
    "VoltageMeasured",
    "CurrentMeasured",
    "TemperatureMeasured",
    "CurrentCharge",
    "VoltageCharge",
    "CurrentLoad",
    "VoltageLoad",
    "Duration",
    "Profile",
    "Idx",
    "FileName",
    "AmbientTemperature",
]
#: Readings whose values that aren't numbers become NULL.
CLEANED_READINGS = ("VoltageMeasured", "CurrentMeasured", "TemperatureMeasured", "CurrentCharge", "VoltageCharge", "Duration")
COMPLEX_COLUMNS = list(IMPEDANCE_COLUMNS.values())
PART_SUFFIXES = ("Real", "Imag", "Magnitude", "Phase")


def silver_profile_samples(charge: DataFrame, discharge: DataFrame) -> DataFrame:
    """Charge and discharge bronze rows together, unchanged; the other profile's columns are NULL."""
    both = charge.unionByName(discharge, allowMissingColumns=True)
    return both.select(*SILVER_PROFILE_ORDER)


def complex_columns(df: DataFrame, text_cols: list[str], parser=complex_parts_strict) -> list:
    """Real, imaginary, magnitude and phase columns for each complex text column."""
    out = []
    for c in text_cols:
        re_, im = parser(F.col(c))
        out += [
            re_.alias(f"{c}_Real"),
            im.alias(f"{c}_Imag"),
            magnitude(re_, im).alias(f"{c}_Magnitude"),
            phase(re_, im).alias(f"{c}_Phase"),
        ]
    return out


def silver_impedance(bronze: DataFrame) -> DataFrame:
    """Each complex text reading replaced by four doubles under the strict parse."""
    return bronze.select(
        "Id", "Profile", "Idx", "FileName", "AmbientTemperature", *complex_columns(bronze, COMPLEX_COLUMNS)
    )


def silver_cell_samples(bronze: DataFrame) -> DataFrame:
    """Bronze cell rows with the temperature folder label read as its digits."""
    return bronze.withColumn("Temperature", temperature_digits("Temperature"))


def clean_numeric_columns(silver: DataFrame) -> DataFrame:
    """Silver charge and discharge rows with NaN and infinite readings as NULL.

    The load readings stay as they are, and so do numbers that can't be right; doing it twice changes nothing more.
    """
    return silver.withColumns({c: finite(c) for c in CLEANED_READINGS})
