"""Jobs that analyse runs: capacity, heating, charge phases, ageing of batteries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcycles.functions.temperature import temperature_signed
from cellcycles.operators import analysis
from cellcycles.plans.pipeline import Pipeline
from cellcycles.plans.cleaning import CAPACITY_TEXT_CTE
from cellcycles.plans.listing import BATTERY_CYCLES_CTE
from cellcycles.plans.reference_views import BRONZE, CELL_INDEX, DEDUP, PROFILE_RUNS, lenient_imag, lenient_real, with_ctes
from cellcycles.sources import metadata


def _fade(pipe: Pipeline) -> DataFrame:
    meta = pipe.source.run_metadata()
    cycles = metadata.battery_cycle_index(pipe.profile_index, meta)
    return analysis.capacity_fade(cycles, metadata.capacity_values(meta))


def discharge_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Charge and energy delivered by each discharge run, next to the metadata's capacity."""
    pipe = Pipeline(spark, root)
    rows = pipe.deduped_profile_rows("discharge")
    return analysis.discharge_capacity(rows, metadata.capacity_values(pipe.source.run_metadata()))


def cell_discharge_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Charge delivered by each workbook and its discharge rate against nominal capacity."""
    pipe = Pipeline(spark, root)
    workbooks = pipe.cell_index.select("path", "chemistry")
    return analysis.cell_discharge_capacity(pipe.source.cell_samples(), workbooks, pipe.source.cell_specs())


def _tempered_workbooks(pipe: Pipeline) -> DataFrame:
    return pipe.cell_index.select("path", "chemistry", temperature_signed("temperature_label").alias("temperature"))


def rate_temperature_performance(spark: SparkSession, root: str) -> DataFrame:
    """Capacity and specific energy of each chemistry by discharge rate and chamber temperature, against 25 °C."""
    pipe = Pipeline(spark, root)
    return analysis.rate_temperature_performance(pipe.source.cell_samples(), _tempered_workbooks(pipe), pipe.source.cell_specs())


def discharge_voltage_map(spark: SparkSession, root: str) -> DataFrame:
    """Voltage of each chemistry by depth of discharge, rate and chamber temperature, the lookup table of battery models."""
    pipe = Pipeline(spark, root)
    return analysis.discharge_voltages(pipe.source.cell_samples(), _tempered_workbooks(pipe), pipe.source.cell_specs())


def impedance_resistance_fit(spark: SparkSession, root: str) -> DataFrame:
    """Resistances of each impedance run estimated from its spectrum, next to those in the metadata."""
    pipe = Pipeline(spark, root)
    runs = pipe.run_dim("impedance").select("source_path", "Idx", "seq")
    return analysis.impedance_fit(pipe.source.impedance_samples(), runs, pipe.source.run_metadata())


def incremental_capacity_curve(spark: SparkSession, root: str) -> DataFrame:
    """Charge delivered per 50 mV of each discharge run, the curve whose peaks show how a battery ages."""
    return analysis.incremental_capacity(Pipeline(spark, root).deduped_profile_rows("discharge"))


def temperature_rise(spark: SparkSession, root: str) -> DataFrame:
    """Heating of each charge or discharge run above its start and above the chamber."""
    return analysis.temperature_rise(Pipeline(spark, root).deduped_profile_rows("charge", "discharge"))


def end_of_discharge_time(spark: SparkSession, root: str) -> DataFrame:
    """When each discharge run fell below the cut-off voltage, and its lowest voltage."""
    return analysis.end_of_discharge_time(Pipeline(spark, root).deduped_profile_rows("discharge"))


def charge_cc_cv_split(spark: SparkSession, root: str) -> DataFrame:
    """Constant-current and constant-voltage phases of each charge run."""
    return analysis.charge_cc_cv_split(Pipeline(spark, root).deduped_profile_rows("charge"))


def resample_run_grid(spark: SparkSession, root: str) -> DataFrame:
    """Mean readings of every run per one-minute bucket."""
    return analysis.resample_run_grid(Pipeline(spark, root).dedup_samples())


def capacity_fade(spark: SparkSession, root: str) -> DataFrame:
    """State of health of each battery over its discharge cycles."""
    return _fade(Pipeline(spark, root))


def end_of_life_cycle(spark: SparkSession, root: str) -> DataFrame:
    """First discharge cycle of each battery at or below the end-of-life capacity."""
    return analysis.end_of_life_cycle(_fade(Pipeline(spark, root)))


def rul_linear_extrapolation(spark: SparkSession, root: str) -> DataFrame:
    """Remaining cycles of each battery from its straight-line capacity trend."""
    return analysis.rul_linear_extrapolation(_fade(Pipeline(spark, root)))


def capacity_fade_fit(spark: SparkSession, root: str) -> DataFrame:
    """Exponential capacity-fade curve of each battery and the cycle it reaches end of life."""
    return analysis.capacity_fade_fit(_fade(Pipeline(spark, root)))


def resistance_trend(spark: SparkSession, root: str) -> DataFrame:
    """Electrolyte and charge-transfer resistance of each battery across its impedance runs."""
    pipe = Pipeline(spark, root)
    cycles = metadata.battery_cycle_index(pipe.profile_index, pipe.source.run_metadata())
    return analysis.resistance_trend(cycles)


def rest_periods(spark: SparkSession, root: str) -> DataFrame:
    """Rest time between consecutive runs of each battery."""
    pipe = Pipeline(spark, root)
    cycles = metadata.battery_cycle_index(pipe.profile_index, pipe.source.run_metadata())
    return analysis.rest_periods(cycles, pipe.profile_index, pipe.source.profile_samples())


def cell_step_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per workbook and program step: duration, mean current, voltage range, peak temperature."""
    return analysis.cell_step_summary(Pipeline(spark, root).bronze_cells())


# --- reference SQL (DuckDB, raw tables as views) ---------------------------

_RUNS_DEDUP = with_ctes(PROFILE_RUNS, DEDUP) + r""",
rows AS (SELECT d.*, r.Idx, r.type AS profile, r.ambient_temperature, r.seq FROM dedup d JOIN runs r ON d.source_path = r.path)
"""

DISCHARGE_CAPACITY_SQL = with_ctes(PROFILE_RUNS, DEDUP, CAPACITY_TEXT_CTE) + r""",
k AS (
  SELECT d.source_path, r.Idx, r.seq, d.line_no, d.time AS t, d.current_measured AS i, d.voltage_measured AS v
  FROM dedup d JOIN runs r ON d.source_path = r.path
  WHERE r.type = 'discharge' AND d.time IS NOT NULL AND NOT isnan(d.time) AND d.current_measured IS NOT NULL
    AND NOT isnan(d.current_measured) AND d.voltage_measured IS NOT NULL AND NOT isnan(d.voltage_measured)
),
w AS (
  SELECT *, lag(t) OVER o AS pt, lag(i) OVER o AS pi, lag(i * v) OVER o AS pp
  FROM k WINDOW o AS (PARTITION BY source_path ORDER BY t, line_no)
)
SELECT source_path AS path, Idx, count(*) AS samples,
  coalesce(sum((t - pt) * (-(i + pi) / 2) / 3600), 0) AS capacity_ah,
  coalesce(sum((t - pt) * (-(i * v + pp) / 2) / 3600), 0) AS energy_wh,
  (SELECT TRY_CAST(capacity_text AS DOUBLE) FROM cap WHERE cap.seq = w.seq) AS label_ah
FROM w GROUP BY source_path, Idx, seq"""

CELL_DISCHARGE_CAPACITY_SQL = with_ctes(CELL_INDEX) + r""",
k AS (
  SELECT DISTINCT s.* , c.chemistry FROM cell_samples s JOIN cidx c ON s.source_path = c.path
),
k2 AS (SELECT * FROM k WHERE test_time_s IS NOT NULL AND NOT isnan(test_time_s) AND current_a IS NOT NULL AND NOT isnan(current_a)),
w AS (
  SELECT *, lag(test_time_s) OVER o AS pt, lag(current_a) OVER o AS pi
  FROM k2 WINDOW o AS (PARTITION BY source_path ORDER BY test_time_s, row_no, ingested_at, current_a, voltage_v NULLS FIRST,
    step_index NULLS FIRST, step_time_s NULLS FIRST, surface_temp_degc NULLS FIRST, date_time NULLS FIRST,
    manufacturer NULLS FIRST)
)
SELECT w.source_path AS path, w.chemistry,
  coalesce(sum((test_time_s - pt) * (-(current_a + pi) / 2) / 3600), 0) AS capacity_ah,
  any_value(s.nominal_capacity_ah) AS nominal_ah,
  coalesce(sum((test_time_s - pt) * (-(current_a + pi) / 2) / 3600), 0) / any_value(s.nominal_capacity_ah)
    AS capacity_ratio,
  abs(median(current_a) FILTER (WHERE current_a < 0)) / any_value(s.nominal_capacity_ah) AS c_rate
FROM w LEFT JOIN cell_specs s ON s.chemistry = w.chemistry
GROUP BY w.source_path, w.chemistry"""

RATE_TEMPERATURE_PERFORMANCE_SQL = with_ctes(CELL_INDEX) + f""",
runs AS ({CELL_DISCHARGE_CAPACITY_SQL}),
k AS (
  SELECT DISTINCT * FROM cell_samples WHERE test_time_s IS NOT NULL AND NOT isnan(test_time_s) AND current_a IS NOT NULL
    AND NOT isnan(current_a) AND voltage_v IS NOT NULL AND NOT isnan(voltage_v)
),
e AS (
  SELECT source_path, test_time_s - lag(test_time_s) OVER o AS dt,
    current_a * voltage_v + lag(current_a * voltage_v) OVER o AS power
  FROM k WINDOW o AS (PARTITION BY source_path ORDER BY test_time_s, row_no, ingested_at, current_a, voltage_v)
),
energy AS (SELECT source_path AS path, sum(-dt * power / 2 / 3600) AS wh FROM e GROUP BY 1),
t AS (
  SELECT chemistry, floor(c_rate * 2 + 0.5) / 2 AS rate, count(*) AS workbooks, avg(capacity_ratio) AS capacity_ratio,
    CAST(round_even(TRY_CAST(nullif(regexp_extract(label, '(^-)?[0-9]+([.][0-9]+)?'), '') AS DOUBLE), 0) AS INTEGER) AS temperature,
    avg(coalesce(wh, 0)) AS wh
  FROM runs JOIN (SELECT path, label FROM cidx) USING (path) LEFT JOIN energy USING (path) WHERE c_rate IS NOT NULL
  GROUP BY ALL
)
SELECT t.chemistry, t.temperature, t.rate, t.workbooks, t.capacity_ratio, t.wh / s.cell_weight_kg AS energy_wh_kg,
  t.capacity_ratio / nullif(r.capacity_ratio, 0) AS retention
FROM t JOIN cell_specs s USING (chemistry)
LEFT JOIN t r ON r.chemistry = t.chemistry AND r.rate = t.rate AND r.temperature = 25"""

DISCHARGE_VOLTAGE_MAP_SQL = with_ctes(CELL_INDEX) + f""",
runs AS ({CELL_DISCHARGE_CAPACITY_SQL}),
k AS (
  SELECT DISTINCT * FROM cell_samples WHERE test_time_s IS NOT NULL AND NOT isnan(test_time_s) AND current_a IS NOT NULL
    AND NOT isnan(current_a)
),
steps AS (
  SELECT *, row_number() OVER o AS n,
    -(test_time_s - lag(test_time_s) OVER o) * (current_a + lag(current_a) OVER o) / 2 / 3600 AS ah
  FROM k WINDOW o AS (PARTITION BY source_path ORDER BY test_time_s, row_no, ingested_at, current_a, voltage_v NULLS FIRST)
),
charged AS (SELECT source_path AS path, n, voltage_v, coalesce(sum(ah) OVER (PARTITION BY source_path ORDER BY n), 0) AS ah FROM steps),
found AS (
  SELECT path, depth, arg_min(voltage_v, n) AS voltage
  FROM charged JOIN runs USING (path), (SELECT unnest(range(5, 100, 5)) AS depth)
  WHERE capacity_ah > 0 AND ah >= depth / 100 * capacity_ah AND voltage_v IS NOT NULL AND NOT isnan(voltage_v)
  GROUP BY path, depth
)
SELECT runs.chemistry, depth, floor(c_rate * 2 + 0.5) / 2 AS rate, count(*) AS workbooks, avg(voltage) AS voltage,
  CAST(round_even(TRY_CAST(nullif(regexp_extract(label, '(^-)?[0-9]+([.][0-9]+)?'), '') AS DOUBLE), 0) AS INTEGER) AS temperature
FROM found JOIN runs USING (path) JOIN (SELECT path, label FROM cidx) USING (path) WHERE c_rate IS NOT NULL
GROUP BY ALL"""

IMPEDANCE_RESISTANCE_FIT_SQL = with_ctes(PROFILE_RUNS) + f""",
k AS (
  SELECT DISTINCT s.* EXCLUDE (ingested_at) FROM impedance_samples s JOIN runs r ON r.path = s.source_path WHERE r.type = 'impedance'
),
p AS (SELECT source_path AS path, {lenient_real('battery_impedance')} AS x, {lenient_imag('battery_impedance')} AS y FROM k),
m AS (SELECT path, median(sqrt(x * x + y * y)) AS middle FROM p GROUP BY path),
kept AS (SELECT path, x, y, x * x + y * y AS s FROM p JOIN m USING (path) WHERE sqrt(x * x + y * y) <= 10 * middle),
sums AS (
  SELECT path, count(*) AS readings, avg(x) AS mx, avg(y) AS my, avg(s) AS ms, var_pop(x) AS xx, var_pop(y) AS yy,
    covar_pop(x, y) AS xy, covar_pop(x, s) AS xs, covar_pop(y, s) AS ys
  FROM kept GROUP BY path
),
centre AS (
  SELECT *, (xs * yy - ys * xy) / (xx * yy - xy * xy) / 2 AS cx, (ys * xx - xs * xy) / (xx * yy - xy * xy) / 2 AS cy
  FROM sums WHERE xx * yy - xy * xy > 1e-12 * (xx + yy) ** 2
),
cut AS (SELECT path, cx, cx * cx + ms - 2 * cx * mx - 2 * cy * my AS h FROM centre)
SELECT m.path, r.Idx, coalesce(readings, 0) AS readings, cx - sqrt(h) AS re_fit, 2 * sqrt(h) AS rct_fit,
  {lenient_real('d.re')} AS re_ohm, {lenient_real('d.rct')} AS rct_ohm
FROM m JOIN runs r USING (path) JOIN run_metadata d ON d.seq = r.seq LEFT JOIN sums USING (path)
LEFT JOIN (SELECT * FROM cut WHERE h >= 0) c USING (path)"""

INCREMENTAL_CAPACITY_CURVE_SQL = _RUNS_DEDUP + r"""
, k AS (
  SELECT * FROM rows WHERE profile = 'discharge' AND time IS NOT NULL AND NOT isnan(time) AND current_measured IS NOT NULL
    AND NOT isnan(current_measured) AND voltage_measured IS NOT NULL AND NOT isnan(voltage_measured)
),
w AS (
  SELECT source_path, Idx, voltage_measured AS v, current_measured + lead(current_measured) OVER o AS i,
    lead(time) OVER o - time AS dt
  FROM k WINDOW o AS (PARTITION BY source_path ORDER BY time, line_no)
)
SELECT source_path AS path, Idx, floor(20 * v)::BIGINT AS step, sum(-dt * i / 2 / 3600) AS charge_ah,
  sum(-dt * i / 2 / 3600) / 0.05 AS ah_per_v
FROM w WHERE dt IS NOT NULL GROUP BY ALL"""

TEMPERATURE_RISE_SQL = _RUNS_DEDUP + r"""
, k AS (
  SELECT * FROM rows WHERE profile IN ('charge', 'discharge') AND time IS NOT NULL AND NOT isnan(time)
    AND temperature_measured IS NOT NULL AND NOT isnan(temperature_measured)
),
s AS (
  SELECT source_path, Idx, profile, ambient_temperature,
    max(temperature_measured) AS peak_temp
  FROM k GROUP BY ALL
),
st AS (
  SELECT source_path, temperature_measured AS start_temp FROM (
    SELECT source_path, temperature_measured,
      row_number() OVER (PARTITION BY source_path ORDER BY time, line_no) AS rn FROM k) WHERE rn = 1
)
SELECT s.source_path AS path, Idx, profile, start_temp, peak_temp, peak_temp - start_temp AS rise,
  peak_temp - ambient_temperature AS over_ambient
FROM s JOIN st USING (source_path)"""

END_OF_DISCHARGE_TIME_SQL = _RUNS_DEDUP + r"""
SELECT source_path AS path, Idx,
  min(time) FILTER (WHERE voltage_measured < 2.7 AND NOT isnan(voltage_measured)) AS eod_s,
  min(voltage_measured) FILTER (WHERE NOT isnan(voltage_measured)) AS min_voltage,
  max(time) AS total_s
FROM rows WHERE profile = 'discharge' AND time IS NOT NULL AND NOT isnan(time)
GROUP BY source_path, Idx"""

CHARGE_CC_CV_SPLIT_SQL = _RUNS_DEDUP + r"""
, k AS (SELECT * FROM rows WHERE profile = 'charge' AND time IS NOT NULL AND NOT isnan(time)),
s AS (
  SELECT source_path, Idx,
    min(time) FILTER (WHERE voltage_measured >= 4.2 AND NOT isnan(voltage_measured)) AS cc_end_s,
    max(time) AS total_s
  FROM k GROUP BY source_path, Idx
)
SELECT source_path AS path, Idx, cc_end_s, total_s, total_s - cc_end_s AS cv_s,
  coalesce(cc_end_s IS NOT NULL AND EXISTS (
    SELECT 1 FROM k WHERE k.source_path = s.source_path AND k.time > s.cc_end_s
      AND k.current_measured <= 0.02 AND NOT isnan(k.current_measured)), false) AS taper_reached
FROM s"""

RESAMPLE_RUN_GRID_SQL = "WITH " + DEDUP + r"""
SELECT source_path, floor(time / 60)::BIGINT AS bucket, count(*) AS n,
  avg(CASE WHEN NOT isnan(voltage_measured) THEN voltage_measured END) AS voltage,
  avg(CASE WHEN NOT isnan(current_measured) THEN current_measured END) AS current,
  avg(CASE WHEN NOT isnan(temperature_measured) THEN temperature_measured END) AS temperature
FROM dedup WHERE time IS NOT NULL AND NOT isnan(time) AND time >= 0
GROUP BY source_path, floor(time / 60)::BIGINT"""

FADE_CTE = r"""
fade AS (
  SELECT b.battery, b.seq, b.cycle_no, TRY_CAST(c.capacity_text AS DOUBLE) AS capacity_ah
  FROM bci b JOIN cap c ON b.seq = c.seq
  WHERE b.type = 'discharge' AND TRY_CAST(c.capacity_text AS DOUBLE) IS NOT NULL
),
fade2 AS (
  SELECT *, capacity_ah / first_value(capacity_ah) OVER (
      PARTITION BY battery ORDER BY cycle_no, seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS soh,
    100 * (1 - capacity_ah / 2.0) AS fade_pct
  FROM fade
)"""

_FADE = with_ctes(PROFILE_RUNS, BATTERY_CYCLES_CTE, CAPACITY_TEXT_CTE, FADE_CTE)

CAPACITY_FADE_SQL = _FADE + "SELECT battery, seq, cycle_no, capacity_ah, soh, fade_pct FROM fade2"

END_OF_LIFE_CYCLE_SQL = _FADE + r"""
SELECT battery, count(*) AS measured_cycles,
  arg_min(capacity_ah, cycle_no * 1e12 + seq) AS first_capacity_ah,
  arg_max(capacity_ah, cycle_no * 1e12 + seq) AS last_capacity_ah,
  min(cycle_no) FILTER (WHERE capacity_ah <= 1.4) AS eol_cycle
FROM fade2 GROUP BY battery"""

RUL_LINEAR_EXTRAPOLATION_SQL = _FADE + r"""
, fit AS (
  SELECT battery, count(*) AS points, regr_slope(capacity_ah, cycle_no) AS slope,
    regr_intercept(capacity_ah, cycle_no) AS intercept, max(cycle_no) AS last_cycle
  FROM fade2 GROUP BY battery HAVING count(*) >= 3
)
SELECT battery, points, slope, intercept,
  CASE WHEN slope < 0 THEN (1.4 - intercept) / slope END AS eol_cycle_est, last_cycle,
  CASE WHEN slope < 0 THEN (1.4 - intercept) / slope END - last_cycle AS remaining_cycles
FROM fit"""

RESISTANCE_TREND_SQL = with_ctes(PROFILE_RUNS, BATTERY_CYCLES_CTE) + f""",
imp AS (
  SELECT battery, seq, cycle_no, run_no, {lenient_real('re')} AS re_ohm, {lenient_real('rct')} AS rct_ohm
  FROM bci WHERE type = 'impedance'
)
SELECT battery, seq, cycle_no, re_ohm, rct_ohm,
  rct_ohm - first_value(rct_ohm IGNORE NULLS) OVER (
    PARTITION BY battery ORDER BY run_no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS growth
FROM imp"""

REST_PERIODS_SQL = with_ctes(PROFILE_RUNS, BATTERY_CYCLES_CTE) + r""",
longest AS (
  SELECT source_path, max(time) FILTER (WHERE NOT isnan(time)) AS t FROM profile_samples GROUP BY source_path
),
r AS (
  SELECT b.battery, b.seq, b.run_no, b.start_time,
    CASE WHEN b.type = 'impedance' THEN 0 ELSE coalesce(l.t, 0) END AS len
  FROM bci b LEFT JOIN pf ON pf.Idx = b.Idx LEFT JOIN longest l ON l.source_path = pf.path
),
n AS (
  SELECT *, lead(seq) OVER (PARTITION BY battery ORDER BY run_no) AS next_seq,
    lead(start_time) OVER (PARTITION BY battery ORDER BY run_no) AS next_start
  FROM r
)
SELECT battery, seq, next_seq, (epoch_us(next_start) - epoch_us(start_time)) / 1e6 - len AS rest_s
FROM n WHERE next_seq IS NOT NULL"""

CELL_STEP_SUMMARY_SQL = with_ctes(PROFILE_RUNS, CELL_INDEX, BRONZE) + r"""
SELECT Chemistry, FileName, min(Idx) AS Idx, StepIndex, count(*) AS rows, max(StepTime) AS duration_s,
  avg(Current) FILTER (WHERE NOT isnan(Current)) AS mean_current,
  min(Voltage) FILTER (WHERE NOT isnan(Voltage)) AS min_voltage,
  max(Voltage) FILTER (WHERE NOT isnan(Voltage)) AS max_voltage,
  max(SurfaceTemperature) FILTER (WHERE NOT isnan(SurfaceTemperature)) AS max_surface_temp
FROM bcells GROUP BY Chemistry, FileName, StepIndex"""
