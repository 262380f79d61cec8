"""Jobs that clean metadata text and parse complex readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcycles.functions.text import normalize_whitespace as _normalize
from cellcycles.functions.text import null_missing_tokens as _null_tokens
from cellcycles.operators import quality, silver
from cellcycles.plans.pipeline import Pipeline
from cellcycles.plans.reference_views import lenient_imag, lenient_real, stages, strict_parts
from cellcycles.plans.store import Store
from cellcycles.sources.metadata import capacity_values


def normalize_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Battery ids with whitespace runs collapsed and trimmed."""
    meta = Pipeline(spark, root).source.run_metadata()
    return meta.select("seq", _normalize(F.col("battery_id")).alias("battery_id_clean"))


def null_missing_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Battery id and capacity with placeholder texts turned into NULL."""
    meta = Pipeline(spark, root).source.run_metadata()
    return meta.select("seq", _null_tokens("battery_id").alias("battery_id"), _null_tokens("capacity").alias("capacity"))


def clean_numeric_text(spark: SparkSession, root: str) -> DataFrame:
    """Measured capacity text cleaned to a number, as text and as a double."""
    return capacity_values(Pipeline(spark, root).source.run_metadata())


def complex_text_values(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct complex reading text parsed leniently."""
    return quality.complex_text_values(Pipeline(spark, root).source.impedance_samples())


def impedance_parse_failures(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Readings with text that the silver parse turns into NULL; writes the quarantine table."""
    found = quality.impedance_parse_failures(Pipeline(spark, root).source.impedance_samples())
    return (store or Store(spark)).overwrite("Quarantine_impedance_readings", found)


def clean_numeric_columns(spark: SparkSession, root: str) -> DataFrame:
    """Silver charge and discharge readings with NaN and infinite values as NULL."""
    return silver.clean_numeric_columns(Pipeline(spark, root).silver_profiles())


# --- reference SQL (DuckDB, raw tables as views) ---------------------------

NORMALIZE_WHITESPACE_SQL = r"""
SELECT seq, trim(regexp_replace(battery_id, '[ \t\n\r\f\v]{2,}', ' ', 'g')) AS battery_id_clean FROM run_metadata"""

NULL_MISSING_TOKENS_SQL = r"""
SELECT seq,
  CASE WHEN lower(battery_id) IN ('unknown', 'unavailable', 'null', 'na') OR battery_id IN ('', ' ') THEN NULL
       ELSE battery_id END AS battery_id,
  CASE WHEN lower(capacity) IN ('unknown', 'unavailable', 'null', 'na') OR capacity IN ('', ' ') THEN NULL
       ELSE capacity END AS capacity
FROM run_metadata"""

CAPACITY_TEXT_CTE = r"""
cap AS (
  SELECT seq, NULLIF(regexp_extract(regexp_replace(capacity, '[ ,]', '', 'g'),
                                    '-?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?', 0), '') AS capacity_text
  FROM run_metadata
)"""

CLEAN_NUMERIC_TEXT_SQL = (
    "WITH " + CAPACITY_TEXT_CTE + "\nSELECT seq, capacity_text, TRY_CAST(capacity_text AS DOUBLE) AS capacity_ah FROM cap"
)

COMPLEX_TEXT_VALUES_SQL = f"""
WITH texts AS (
  SELECT DISTINCT t AS text FROM (
    SELECT unnest([sense_current, battery_current, current_ratio, battery_impedance, rectified_impedance]) AS t
    FROM impedance_samples) WHERE t IS NOT NULL
),
parsed AS (SELECT text, {lenient_real('text')} AS real, {lenient_imag('text')} AS imag FROM texts)
SELECT text, real, imag, sqrt(real * real + imag * imag) AS magnitude, atan2(imag + 0.0, real) AS phase FROM parsed"""

IMPEDANCE_PARSE_FAILURES_SQL = f"""
WITH readings AS (
  SELECT source_path, line_no, "column", text FROM (
    UNPIVOT (SELECT source_path, line_no, sense_current, battery_current, current_ratio, battery_impedance,
                    rectified_impedance FROM impedance_samples)
    ON sense_current, battery_current, current_ratio, battery_impedance, rectified_impedance
    INTO NAME "column" VALUE text)
  WHERE text IS NOT NULL
),
parsed AS (SELECT *, {strict_parts('text', 'x')} FROM readings)
SELECT source_path, line_no, "column", text, count(*) AS occurrences,
       {lenient_real('text')} IS NOT NULL AS recoverable
FROM parsed WHERE x_Real IS NULL GROUP BY source_path, line_no, "column", text"""

CLEAN_NUMERIC_COLUMNS_SQL = stages() + """
SELECT * REPLACE (
  CASE WHEN isfinite(VoltageMeasured) THEN VoltageMeasured END AS VoltageMeasured,
  CASE WHEN isfinite(CurrentMeasured) THEN CurrentMeasured END AS CurrentMeasured,
  CASE WHEN isfinite(TemperatureMeasured) THEN TemperatureMeasured END AS TemperatureMeasured,
  CASE WHEN isfinite(CurrentCharge) THEN CurrentCharge END AS CurrentCharge,
  CASE WHEN isfinite(VoltageCharge) THEN VoltageCharge END AS VoltageCharge,
  CASE WHEN isfinite(Duration) THEN Duration END AS Duration)
FROM (SELECT * FROM bcharge UNION ALL BY NAME SELECT * FROM bdischarge)"""
