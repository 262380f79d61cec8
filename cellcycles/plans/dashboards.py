"""Dashboard queries and roll-ups over the cycle summaries."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcycles.operators import changes, dashboards, gold
from cellcycles.operators.bronze import bronze_profile_samples
from cellcycles.plans.pipeline import Pipeline
from cellcycles.plans.reference_views import stages

# Earlier load of ``table_change_rows``: rows ingested before this instant (UTC).
DEFAULT_CHANGE_CUTOFF = "2021-01-15 00:00:00"


def dashboard_cycle_temperature(spark: SparkSession, root: str) -> DataFrame:
    """First 400 charge cycles that peak above 0 °C, with a coloured temperature badge."""
    return dashboards.dashboard_cycle_temperature(Pipeline(spark, root).peak_temperatures("charge"))


def dashboard_profile_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Charge cycles: id, median current, voltage and temperature, duration and profile."""
    return dashboards.dashboard_profile_cycles(Pipeline(spark, root).gold_charge())


def dashboard_cell_cycles(spark: SparkSession, root: str) -> DataFrame:
    """NMC cell-test cycles: id, median current, voltage and temperature, duration, chemistry."""
    return dashboards.dashboard_cell_cycles(Pipeline(spark, root).gold_cells("NMC"))


def distinct_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cycle numbers of the NMC cell-test summaries."""
    runs = Pipeline(spark, root).bronze_cells()
    return dashboards.distinct_cycles(runs.selectExpr("Idx CycleNumber", "Chemistry Manufacture"))


def temperature_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Charge cycles per colour band of the temperature badge."""
    return dashboards.temperature_band_counts(Pipeline(spark, root).peak_temperatures("charge"))


def hottest_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 charge and discharge cycles by peak temperature."""
    return dashboards.hottest_cycles(Pipeline(spark, root).peak_temperatures("charge", "discharge"))


def ambient_profile_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cycle counts, median duration and mean peak temperature per ambient and profile, with subtotals."""
    return dashboards.ambient_profile_summary(Pipeline(spark, root).gold_profiles())


def chemistry_temperature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Median surface temperature of the cell-test cycles, chamber temperature by chemistry."""
    return dashboards.chemistry_temperature_matrix(Pipeline(spark, root).gold_cells())


def cycle_count_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Cell-test runs and samples per chemistry and label, with subtotals and a total."""
    return dashboards.cycle_count_rollup(Pipeline(spark, root).bronze_cells())


def dense_cycle_renumber(spark: SparkSession, root: str) -> DataFrame:
    """Charge summaries renumbered 1..n without gaps."""
    return dashboards.dense_cycle_renumber(Pipeline(spark, root).peak_temperatures("charge"))


def utc_instant(text: str):
    """A timestamp literal for 'YYYY-MM-DD HH:MM:SS' read in UTC, whatever the session zone."""
    moment = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(int(moment.timestamp() * 1_000_000)))


def table_change_rows(spark: SparkSession, root: str, cutoff: str = DEFAULT_CHANGE_CUTOFF) -> DataFrame:
    """Charge cycle summaries inserted, deleted or updated since the load before ``cutoff``."""
    pipe = Pipeline(spark, root)
    samples = pipe.source.profile_samples()

    def summaries(rows: DataFrame) -> DataFrame:
        return gold.gold_charge_cycles(bronze_profile_samples(rows, pipe.runs, "charge"))

    early = samples.where(F.col("ingested_at") < utc_instant(cutoff))
    return changes.table_change_rows(summaries(early), summaries(samples), "CycleNumber")


# --- reference SQL (DuckDB, raw tables as views) ---------------------------
_BAND = r"""CASE WHEN t IS NULL OR (NOT isnan(t) AND t <= 0) THEN NULL WHEN isnan(t) THEN '10C5FF'
  WHEN round_even(t, 0) BETWEEN 0 AND 9 THEN 'FFFB10' WHEN t BETWEEN 9 AND 15 THEN 'FFB710'
  WHEN t BETWEEN 15 AND 80 THEN 'FF4A10' ELSE '10C5FF' END"""

DASHBOARD_CYCLE_TEMPERATURE_SQL = stages() + f"""
SELECT CycleNumber,
  '<div style="background-color:#' || ({_BAND}) || ';  text-align:center;"> ' || CASE WHEN isnan(t) THEN 'NaN' ELSE format('{{:,.0f}}', t) END || '</div>'
    AS "Cycle Temperature"
FROM (SELECT CycleNumber, CycleTemperatue_Max AS t FROM gcharge) WHERE t > 0
ORDER BY CycleNumber LIMIT 400"""

DASHBOARD_PROFILE_CYCLES_SQL = stages() + r"""
SELECT CycleNumber AS Id, CycleCurrent_Median AS Current, CycleVoltage_Median AS Voltage,
  CycleTemperatue_Median AS Temperature, CycleDuration AS Duration, Profile FROM gcharge"""

DASHBOARD_CELL_CYCLES_SQL = stages() + r"""
SELECT CycleNumber AS Id, CycleCurrent_Median AS Current, CycleVoltage_Median AS Voltage,
  CycleTemperatue_Median AS Temperature, CycleDuration AS Duration, Manufacture FROM gcells WHERE Manufacture = 'NMC'"""

DISTINCT_CYCLES_SQL = stages() + "SELECT DISTINCT CycleNumber FROM gcells WHERE Manufacture = 'NMC'"

TEMPERATURE_BAND_COUNTS_SQL = stages() + f"""
SELECT coalesce({_BAND}, 'none') AS band, count(*) AS cycles, min(CycleNumber) AS lowest_cycle
FROM (SELECT CycleNumber, CycleTemperatue_Max AS t FROM gcharge) GROUP BY 1"""

HOTTEST_CYCLES_SQL = stages() + r"""
SELECT (row_number() OVER (ORDER BY CycleTemperatue_Max DESC, CycleNumber))::INTEGER AS rank, CycleNumber, Profile,
  CycleTemperatue_Max, CycleAmbientTemperature, CycleTemperatue_Max - CycleAmbientTemperature AS rise
FROM gprofiles WHERE CycleTemperatue_Max IS NOT NULL AND NOT isnan(CycleTemperatue_Max)
QUALIFY rank <= 20"""

AMBIENT_PROFILE_SUMMARY_SQL = stages() + r"""
SELECT CASE GROUPING(CycleAmbientTemperature, Profile) WHEN 0 THEN 'detail' WHEN 1 THEN 'ambient' ELSE 'total' END
    AS level,
  CycleAmbientTemperature, Profile, count(*) AS cycles, median(CycleDuration::DOUBLE) AS median_duration_h,
  avg(CASE WHEN NOT isnan(CycleTemperatue_Max) THEN CycleTemperatue_Max END) AS mean_peak_temp
FROM gprofiles GROUP BY ROLLUP (CycleAmbientTemperature, Profile)"""

CHEMISTRY_TEMPERATURE_MATRIX_SQL = stages() + r"""
SELECT CycleStaticTemperatue,
  median(x) FILTER (WHERE Manufacture = 'LFP') AS LFP, median(x) FILTER (WHERE Manufacture = 'NCA') AS NCA,
  median(x) FILTER (WHERE Manufacture = 'NMC') AS NMC
FROM (SELECT *, CASE WHEN NOT isnan(CycleTemperatue_Median) THEN CycleTemperatue_Median END AS x FROM gcells)
GROUP BY CycleStaticTemperatue"""

CYCLE_COUNT_ROLLUP_SQL = stages() + r"""
SELECT CASE GROUPING(Chemistry, Temperature) WHEN 0 THEN 'detail' WHEN 1 THEN 'chemistry' ELSE 'total' END AS level,
  Chemistry, Temperature, count(DISTINCT Chemistry || '|' || Idx::VARCHAR) AS runs, count(*) AS samples
FROM bcells GROUP BY ROLLUP (Chemistry, Temperature)"""

DENSE_CYCLE_RENUMBER_SQL = stages() + r"""
SELECT CycleNumber AS OldIdx, (dense_rank() OVER (ORDER BY CycleNumber))::INTEGER AS NewIdx, CycleTemperatue_Max
FROM gcharge"""
