"""Common table expressions for the DuckDB reference SQL of the jobs.

This SQL states each job's result independently of the Spark plan;
tests run it in DuckDB over the raw tables registered as views under their
names and compare.  These fragments are the shared definitions: profile files
and their run index, metadata line positions, runs, and the workbook index.
"""

# Profile CSVs with their run index, metadata lines with their position, and runs.
PROFILE_RUNS = r"""
pf AS (
  SELECT path, name, (row_number() OVER (ORDER BY name, path) - 1)::INTEGER AS Idx
  FROM source_files
  WHERE starts_with(path, 'profiles/data/') AND suffix(name, '.csv')
),
meta AS (SELECT *, row_number() OVER (ORDER BY seq) - 1 AS pos FROM run_metadata),
runs AS (
  SELECT pf.path, pf.name, pf.Idx, m.type, m.ambient_temperature, m.filename, m.seq
  FROM pf LEFT JOIN meta m ON m.pos = pf.Idx
)"""

# First delivery of every profile file line.
DEDUP = r"""
dedup AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_path, line_no
      ORDER BY ingested_at, voltage_measured NULLS FIRST, current_measured NULLS FIRST,
               temperature_measured NULLS FIRST, current_charge NULLS FIRST, voltage_charge NULLS FIRST,
               current_load NULLS FIRST, voltage_load NULLS FIRST, time NULLS FIRST) AS _rn
    FROM profile_samples)
  WHERE _rn = 1
)"""

# Workbooks of a known chemistry with folder position, file position and composite index.
CELL_INDEX = r"""
ce AS (
  SELECT path, name, string_split(path, '/') AS p FROM source_files
  WHERE starts_with(path, 'cells/') AND len(string_split(path, '/')) = 4
),
ce2 AS (SELECT path, name, p[2] AS chemistry, p[3] AS label FROM ce WHERE p[2] IN ('LFP', 'NCA', 'NMC')),
cfp AS (
  SELECT *, (dense_rank() OVER (PARTITION BY chemistry ORDER BY label) - 1)::INTEGER AS folder_pos,
         (row_number() OVER (PARTITION BY chemistry, label ORDER BY name, path) - 1)::INTEGER AS file_pos
  FROM ce2
),
cidx AS (
  SELECT path, name, chemistry, label, folder_pos, file_pos,
         TRY_CAST(folder_pos::VARCHAR || file_pos::VARCHAR AS INTEGER) AS Idx
  FROM cfp WHERE suffix(name, '.xlsx')
)"""

# Bronze rows of the three profiles and of the cell tests (without Id).
BRONZE = r"""
bcharge AS (
  SELECT s.voltage_measured AS VoltageMeasured, s.current_measured AS CurrentMeasured,
         s.temperature_measured AS TemperatureMeasured, s.current_charge AS CurrentCharge,
         s.voltage_charge AS VoltageCharge, s.time AS Duration, 'charge' AS Profile, r.Idx,
         r.name AS FileName, r.ambient_temperature AS AmbientTemperature
  FROM profile_samples s JOIN runs r ON s.source_path = r.path WHERE r.type = 'charge'
),
bdischarge AS (
  SELECT s.voltage_measured AS VoltageMeasured, s.current_measured AS CurrentMeasured,
         s.temperature_measured AS TemperatureMeasured, s.current_load AS CurrentLoad,
         s.voltage_load AS VoltageLoad, s.time AS Duration, 'discharge' AS Profile, r.Idx,
         r.name AS FileName, r.ambient_temperature AS AmbientTemperature
  FROM profile_samples s JOIN runs r ON s.source_path = r.path WHERE r.type = 'discharge'
),
bimpedance AS (
  SELECT s.sense_current AS SenseCurrent, s.battery_current AS BatteryCurrent, s.current_ratio AS CurrentRatio,
         s.battery_impedance AS BatteryImpedance, s.rectified_impedance AS RectifiedImpedance,
         'impedance' AS Profile, r.Idx, r.name AS FileName, r.ambient_temperature AS AmbientTemperature
  FROM impedance_samples s JOIN runs r ON s.source_path = r.path WHERE r.type = 'impedance'
),
bcells AS (
  SELECT c.chemistry AS Chemistry, s.date_time AS Time, s.test_time_s AS TestTime, s.step_time_s AS StepTime,
         s.step_index AS StepIndex, s.voltage_v AS Voltage, s.current_a AS Current,
         s.surface_temp_degc AS SurfaceTemperature, c.label AS Temperature, c.Idx, c.name AS FileName
  FROM cell_samples s JOIN cidx c ON s.source_path = c.path
)"""


# Gold cycle summaries of charge, discharge and cell-test runs.
GOLD = r"""
gcharge AS (
  SELECT Idx AS CycleNumber, median(CurrentMeasured) AS CycleCurrent_Median, sum(CurrentMeasured) AS CycleCurrent_Total,
    median(VoltageMeasured) AS CycleVoltage_Median, median(CurrentCharge) AS CycleChargeCurrent_Median,
    median(VoltageCharge) AS CycleChargeVoltage_Median, min(TemperatureMeasured) AS CycleTemperatue_Min,
    max(TemperatureMeasured) AS CycleTemperatue_Max, median(TemperatureMeasured) AS CycleTemperatue_Median,
    (max(Duration) / 3600)::FLOAT AS CycleDuration, min(AmbientTemperature) AS CycleAmbientTemperature,
    'charge' AS Profile
  FROM bcharge GROUP BY Idx
),
gdischarge AS (
  SELECT Idx AS CycleNumber, median(CurrentMeasured) AS CycleCurrent_Median, sum(CurrentMeasured) AS CycleCurrent_Total,
    median(VoltageMeasured) AS CycleVoltage_Median, median(CurrentLoad) AS CycleLoadCurrent_Median,
    median(VoltageLoad) AS CycleLoadVoltage_Median, min(TemperatureMeasured) AS CycleTemperatue_Min,
    max(TemperatureMeasured) AS CycleTemperatue_Max, median(TemperatureMeasured) AS CycleTemperatue_Median,
    (max(Duration) / 3600)::FLOAT AS CycleDuration, min(AmbientTemperature) AS CycleAmbientTemperature,
    'discharge' AS Profile
  FROM bdischarge GROUP BY Idx
),
gcells AS (
  SELECT Idx AS CycleNumber, median(Current) AS CycleCurrent_Median, median(Voltage) AS CycleVoltage_Median,
    min(SurfaceTemperature) AS CycleTemperatue_Min, max(SurfaceTemperature) AS CycleTemperatue_Max,
    median(SurfaceTemperature) AS CycleTemperatue_Median,
    ((max(floor(epoch_us(Time) / 1000000)) - min(floor(epoch_us(Time) / 1000000))) / 3600)::FLOAT AS CycleDuration,
    min(TRY_CAST(NULLIF(regexp_replace(Temperature, '[^0-9]', '', 'g'), '') AS INTEGER)) AS CycleStaticTemperatue,
    Chemistry AS Manufacture
  FROM bcells GROUP BY Chemistry, Idx
),
gprofiles AS (
  SELECT CycleNumber, CycleTemperatue_Max, CycleDuration, CycleAmbientTemperature, Profile FROM gcharge
  UNION ALL
  SELECT CycleNumber, CycleTemperatue_Max, CycleDuration, CycleAmbientTemperature, Profile FROM gdischarge
)"""


def strict_parts(col: str, name: str) -> str:
    """SELECT items for real, imaginary, magnitude and phase of a complex text column (strict rule)."""
    cleaned = f"regexp_replace({col}, '[^0-9.+\\-()j]', '', 'g')"
    pat = r"'^\((-?\d+\.\d+)([+-]\d+\.\d+)j\)'"
    re_ = f"TRY_CAST(NULLIF(regexp_extract({cleaned}, {pat}, 1), '') AS DOUBLE)"
    im = f"CASE WHEN regexp_extract({cleaned}, {pat}, 1) <> '' THEN TRY_CAST(regexp_extract({cleaned}, {pat}, 2) AS DOUBLE) END"
    return (
        f"{re_} AS {name}_Real, {im} AS {name}_Imag, "
        f"sqrt(({re_}) * ({re_}) + ({im}) * ({im})) AS {name}_Magnitude, atan2(({im}) + 0.0, {re_}) AS {name}_Phase"
    )


def lenient_real(col: str) -> str:
    """Real part of a complex text column under the lenient rule, as a SQL expression."""
    cleaned = f"regexp_replace({col}, '[^0-9.+\\-()jeE]', '', 'g')"
    num = r"(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
    pat = f"'\\(([+-]?{num})([+-]{num})j\\)'"
    return f"TRY_CAST(NULLIF(regexp_extract({cleaned}, {pat}, 1), '') AS DOUBLE)"


def lenient_imag(col: str) -> str:
    cleaned = f"regexp_replace({col}, '[^0-9.+\\-()jeE]', '', 'g')"
    num = r"(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
    pat = f"'\\(([+-]?{num})([+-]{num})j\\)'"
    return f"CASE WHEN regexp_extract({cleaned}, {pat}, 1) <> '' THEN TRY_CAST(regexp_extract({cleaned}, {pat}, 2) AS DOUBLE) END"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


def stages(*extra: str) -> str:
    """WITH clause holding runs, workbook index, bronze rows, gold summaries and ``extra`` fragments."""
    return with_ctes(PROFILE_RUNS, CELL_INDEX, BRONZE, GOLD, *extra)
