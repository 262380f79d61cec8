"""Jobs that check raw readings: plausibility, repeats, late rows, clock faults, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcycles.operators import quality
from cellcycles.plans.pipeline import Pipeline
from cellcycles.plans.reference_views import DEDUP
from cellcycles.plans.store import Store


def _arrivals(pipe: Pipeline) -> DataFrame:
    src = pipe.source
    cols = ["source_path", "ingested_at"]
    return (
        src.profile_samples()
        .select(*cols)
        .unionByName(src.impedance_samples().select(*cols))
        .unionByName(src.cell_samples().select(*cols))
    )


def sample_quarantine(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Readings failing a plausibility check, with the first failed check.

    Failing rows go to the quarantine table and passing rows to the clean table.
    """
    store = store or Store(spark)
    checked = quality.with_quarantine_reason(Pipeline(spark, root).source.profile_samples())
    store.overwrite("Clean_profile_samples", checked.where(F.col("reason").isNull()))
    return store.overwrite("Quarantine_profile_samples", checked.where(F.col("reason").isNotNull()))


def duplicate_sample_report(spark: SparkSession, root: str) -> DataFrame:
    """Per file, exact repeat rows and lines delivered more than once."""
    src = Pipeline(spark, root).source
    parts = [
        quality.duplicate_counts(src.profile_samples(), "line_no"),
        quality.duplicate_counts(src.impedance_samples(), "line_no"),
        quality.duplicate_counts(src.cell_samples(), "row_no"),
    ]
    return quality.duplicate_sample_report(parts)


def late_sample_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Files that received rows more than a day after their first rows."""
    return quality.late_sample_arrivals(_arrivals(Pipeline(spark, root)))


def time_order_violations(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose elapsed time steps backwards within their file."""
    return quality.time_order_violations(Pipeline(spark, root).dedup_samples())


def sampling_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive lines of a file more than 60 seconds apart."""
    return quality.sampling_gaps(Pipeline(spark, root).dedup_samples())


# --- reference SQL (DuckDB, raw tables as views) ---------------------------

SAMPLE_QUARANTINE_SQL = r"""
WITH checked AS (
  SELECT source_path, line_no, ingested_at,
    CASE WHEN time IS NULL OR isnan(time) OR time < 0 THEN 'bad_time'
         WHEN voltage_measured IS NULL OR isnan(voltage_measured) OR voltage_measured <= 0 OR voltage_measured > 5
           THEN 'bad_voltage'
         WHEN temperature_measured IS NULL OR isnan(temperature_measured) OR temperature_measured < -40
           OR temperature_measured > 100 THEN 'bad_temperature'
         WHEN current_measured IS NULL OR isnan(current_measured) OR abs(current_measured) > 10 THEN 'bad_current'
    END AS reason
  FROM profile_samples
)
SELECT * FROM checked WHERE reason IS NOT NULL"""

_DUPLICATES = r"""
SELECT source_path, sum(c) AS rows, sum(c) - count(*) AS exact_repeats FROM (
  SELECT *, count(*) AS c FROM {t} GROUP BY ALL) GROUP BY source_path"""
_REDELIVERED = r"""
SELECT source_path, count(*) FILTER (WHERE k >= 2) AS redelivered_lines FROM (
  SELECT source_path, {line}, count(DISTINCT ingested_at) AS k FROM {t} GROUP BY source_path, {line})
GROUP BY source_path"""

DUPLICATE_SAMPLE_REPORT_SQL = (
    "WITH d AS ("
    + " UNION ALL ".join(
        f"SELECT a.source_path, a.rows, a.exact_repeats, b.redelivered_lines FROM ({_DUPLICATES.format(t=t)}) a "
        f"JOIN ({_REDELIVERED.format(t=t, line=line)}) b USING (source_path)"
        for t, line in (("profile_samples", "line_no"), ("impedance_samples", "line_no"), ("cell_samples", "row_no"))
    )
    + r""")
SELECT source_path, sum(rows)::BIGINT AS rows, sum(exact_repeats)::BIGINT AS exact_repeats,
       sum(redelivered_lines)::BIGINT AS redelivered_lines
FROM d GROUP BY source_path HAVING sum(exact_repeats) > 0 OR sum(redelivered_lines) > 0"""
)

LATE_SAMPLE_ARRIVALS_SQL = r"""
WITH a AS (
  SELECT source_path, ingested_at FROM profile_samples UNION ALL SELECT source_path, ingested_at FROM impedance_samples
  UNION ALL SELECT source_path, ingested_at FROM cell_samples
),
f AS (SELECT source_path, min(ingested_at) AS first_ingest, max(ingested_at) AS last_ingest FROM a GROUP BY source_path)
SELECT f.source_path, f.first_ingest, count(*) AS late_rows, f.last_ingest
FROM a JOIN f USING (source_path)
WHERE a.ingested_at > f.first_ingest + INTERVAL 24 HOURS
GROUP BY f.source_path, f.first_ingest, f.last_ingest"""

_WALK = (
    "WITH "
    + DEDUP
    + r""",
walk AS (
  SELECT source_path, line_no, time,
    lag(time) OVER (PARTITION BY source_path ORDER BY line_no) AS prev_time,
    lag(line_no) OVER (PARTITION BY source_path ORDER BY line_no) AS prev_line_no
  FROM dedup WHERE time IS NOT NULL AND NOT isnan(time)
)"""
)

TIME_ORDER_VIOLATIONS_SQL = _WALK + (
    "\nSELECT source_path, line_no, time, prev_time, prev_time - time AS step_back_s FROM walk WHERE time < prev_time"
)

SAMPLING_GAPS_SQL = _WALK + (
    "\nSELECT source_path, line_no, prev_line_no, time - prev_time AS gap_s FROM walk WHERE time - prev_time > 60"
)
