"""Jobs that load and rebuild the store's tables from a folder of raw tables.

Each job writes its table(s) into a ``Store`` (default: the ``battery``
database under the session's warehouse) and returns what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcycles.operators import bronze as bronze_ops
from cellcycles.operators import silver as silver_ops
from cellcycles.plans import refresh
from cellcycles.plans.pipeline import Pipeline
from cellcycles.plans.store import Store
from cellcycles.plans.reference_views import DEDUP, stages, strict_parts
from cellcycles.schemas import CHEMISTRY_TABLES


def _store(spark: SparkSession, store: Store | None) -> Store:
    return store or Store(spark)


def bronze_charge_samples(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Charge readings renamed and stamped with run index, file, profile and ambient; writes Bronze_NASA_charge."""
    return _store(spark, store).overwrite("Bronze_NASA_charge", Pipeline(spark, root).bronze_profile("charge"))


def bronze_discharge_samples(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Discharge readings stamped with their run; writes Bronze_NASA_discharge."""
    return _store(spark, store).overwrite("Bronze_NASA_discharge", Pipeline(spark, root).bronze_profile("discharge"))


def bronze_impedance_samples(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Impedance readings kept as raw text and stamped with their run; writes Bronze_NASA_impedance."""
    return _store(spark, store).overwrite("Bronze_NASA_impedance", Pipeline(spark, root).bronze_profile("impedance"))


def _write_cells(pipe: Pipeline, store: Store, cells: DataFrame, prefix: str) -> DataFrame:
    present = refresh.chemistries_present(pipe)

    def write(chem):
        store.overwrite(f"{prefix}_{chem}_discharge", cells.where(F.col("Chemistry") == chem).drop("Chemistry"))

    refresh.in_parallel(write, [c for c in CHEMISTRY_TABLES if c in present])
    parts = [
        store.read(f"{prefix}_{chem}_discharge").select(F.lit(chem).alias("Chemistry"), "*")
        for chem in CHEMISTRY_TABLES
        if chem in present
    ]
    out = parts[0] if parts else cells.limit(0)
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bronze_cell_samples(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Workbook rows with unit-free names, folder label and composite Idx; writes one table per chemistry."""
    pipe = Pipeline(spark, root)
    return _write_cells(pipe, _store(spark, store), pipe.bronze_cells(), "Bronze_Stf")


def silver_profile_samples(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Charge and discharge bronze rows carried over unchanged into the two silver tables."""
    store = _store(spark, store)
    pipe = Pipeline(spark, root)
    pipe.runs.agg(F.count("Profile")).collect()

    def load(profile):
        b = store.overwrite(f"Bronze_NASA_{profile}", pipe.bronze_profile(profile))
        return store.overwrite(f"Silver_NASA_{profile}", b)

    charge, discharge = refresh.in_parallel(load, ["charge", "discharge"])
    return silver_ops.silver_profile_samples(charge, discharge)


def silver_impedance(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Impedance rows with each complex reading split into real, imaginary, magnitude and phase."""
    store = _store(spark, store)
    b = store.overwrite("Bronze_NASA_impedance", Pipeline(spark, root).bronze_profile("impedance"))
    return store.overwrite("Silver_NASA_impedance", silver_ops.silver_impedance(b))


def silver_cell_samples(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Cell-test rows with the temperature folder label read as an integer; one silver table per chemistry."""
    store = _store(spark, store)
    pipe = Pipeline(spark, root)
    bronze = _write_cells(pipe, store, pipe.bronze_cells(), "Bronze_Stf")
    return _write_cells(pipe, store, silver_ops.silver_cell_samples(bronze), "Silver_Stf")


def gold_charge_cycles(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """One row of statistics per charge run; writes Gold_NASA_charge_cycles."""
    return _store(spark, store).overwrite("Gold_NASA_charge_cycles", Pipeline(spark, root).gold_charge())


def gold_discharge_cycles(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """One row of statistics per discharge run; writes Gold_NASA_discharge_cycles."""
    return _store(spark, store).overwrite("Gold_NASA_discharge_cycles", Pipeline(spark, root).gold_discharge())


def gold_cell_cycles(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """One row per cell-test run and chemistry; writes one gold table per chemistry."""
    store = _store(spark, store)
    pipe = Pipeline(spark, root)
    present = refresh.chemistries_present(pipe)
    cycles = pipe.gold_cells()

    def write(chem):
        return store.overwrite(f"Gold_Stf_{chem}_discharge_cycles", cycles.where(F.col("Manufacture") == chem))

    parts = refresh.in_parallel(write, [c for c in CHEMISTRY_TABLES if c in present])
    out = parts[0] if parts else cycles.limit(0)
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gold_impedance_cycles(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """One row of impedance statistics per impedance run; writes Gold_NASA_impedance_cycles."""
    return _store(spark, store).overwrite("Gold_NASA_impedance_cycles", Pipeline(spark, root).gold_impedance())


def dedup_profile_samples(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """One row per file line of the profile readings, its first delivery; writes the dedup table."""
    return _store(spark, store).overwrite("Bronze_profile_samples_dedup", Pipeline(spark, root).dedup_samples())


def assign_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every raw profile reading with a unique 64-bit row id."""
    samples = Pipeline(spark, root).source.profile_samples().select("source_path", "line_no", "ingested_at")
    return bronze_ops.assign_row_ids(samples)


def refresh_bronze_profiles(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Load the three profile bronze tables and report rows and runs written to each."""
    return refresh.refresh_bronze_profiles(Pipeline(spark, root), _store(spark, store))


def refresh_bronze_cells(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Load the three chemistry bronze tables and report rows and runs written to each."""
    return refresh.refresh_bronze_cells(Pipeline(spark, root), _store(spark, store))


def _load_bronze(spark: SparkSession, root: str, store: Store) -> set[str]:
    pipe = Pipeline(spark, root)
    refresh.refresh_bronze_profiles(pipe, store, report=False)
    refresh.refresh_bronze_cells(pipe, store, report=False)
    return refresh.chemistries_present(pipe)


def compact_bronze(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Load bronze, then rewrite each bronze table into fewer files; report row counts."""
    store = _store(spark, store)
    _load_bronze(spark, root, store)
    return refresh.compact_bronze(store)


def refresh_silver(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Load bronze, then build the six silver tables from it; report their sizes."""
    store = _store(spark, store)
    present = _load_bronze(spark, root, store)
    return refresh.refresh_silver(store, present)


def refresh_gold(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Load bronze and silver, then build the five gold tables; report their sizes."""
    store = _store(spark, store)
    present = _load_bronze(spark, root, store)
    refresh.refresh_silver(store, present, report=False)
    return refresh.refresh_gold(store, present)


def full_refresh(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Rebuild the whole store from the raw tables; report each table's tier and row count."""
    return refresh.full_refresh(Pipeline(spark, root), _store(spark, store))


def row_count_reconciliation(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Full refresh, then check silver keeps bronze's rows and gold has one row per run."""
    store = _store(spark, store)
    refresh.full_refresh(Pipeline(spark, root), store)
    return refresh.row_count_reconciliation(store)


# --- reference SQL (DuckDB, raw tables as views); Id values are open and not stated

_STAGES = stages()

BRONZE_CHARGE_SAMPLES_SQL = _STAGES + "SELECT * FROM bcharge"
BRONZE_DISCHARGE_SAMPLES_SQL = _STAGES + "SELECT * FROM bdischarge"
BRONZE_IMPEDANCE_SAMPLES_SQL = _STAGES + "SELECT * FROM bimpedance"
BRONZE_CELL_SAMPLES_SQL = _STAGES + "SELECT * FROM bcells"
SILVER_PROFILE_SAMPLES_SQL = _STAGES + r"""
SELECT VoltageMeasured, CurrentMeasured, TemperatureMeasured, CurrentCharge, VoltageCharge,
       NULL::DOUBLE AS CurrentLoad, NULL::DOUBLE AS VoltageLoad, Duration, Profile, Idx, FileName, AmbientTemperature
FROM bcharge
UNION ALL
SELECT VoltageMeasured, CurrentMeasured, TemperatureMeasured, NULL::DOUBLE, NULL::DOUBLE, CurrentLoad, VoltageLoad,
       Duration, Profile, Idx, FileName, AmbientTemperature
FROM bdischarge"""
SILVER_IMPEDANCE_SQL = _STAGES + "SELECT Profile, Idx, FileName, AmbientTemperature, " + ", ".join(
    strict_parts(c, c)
    for c in ("SenseCurrent", "BatteryCurrent", "CurrentRatio", "BatteryImpedance", "RectifiedImpedance")
) + " FROM bimpedance"
SILVER_CELL_SAMPLES_SQL = _STAGES + r"""
SELECT Chemistry, Time, TestTime, StepTime, StepIndex, Voltage, Current, SurfaceTemperature,
       TRY_CAST(NULLIF(regexp_replace(Temperature, '[^0-9]', '', 'g'), '') AS INTEGER) AS Temperature, Idx, FileName
FROM bcells"""

GOLD_CHARGE_CYCLES_SQL = _STAGES + "SELECT * FROM gcharge"

GOLD_DISCHARGE_CYCLES_SQL = _STAGES + "SELECT * FROM gdischarge"

GOLD_CELL_CYCLES_SQL = _STAGES + "SELECT * FROM gcells"

GOLD_IMPEDANCE_CYCLES_SQL = _STAGES + f"""
, simp AS (SELECT Idx, AmbientTemperature, {strict_parts('BatteryImpedance', 'BatteryImpedance')},
                  {strict_parts('RectifiedImpedance', 'RectifiedImpedance')} FROM bimpedance)
SELECT Idx AS CycleNumber, count(*) AS rows, count(*) FILTER (WHERE BatteryImpedance_Real IS NULL) AS unparsed,
  median(BatteryImpedance_Real) AS BatteryImpedance_Real_Median,
  median(BatteryImpedance_Magnitude) AS BatteryImpedance_Magnitude_Median,
  median(RectifiedImpedance_Real) AS RectifiedImpedance_Real_Median,
  median(RectifiedImpedance_Magnitude) AS RectifiedImpedance_Magnitude_Median,
  min(AmbientTemperature) AS CycleAmbientTemperature
FROM simp GROUP BY Idx"""

DEDUP_PROFILE_SAMPLES_SQL = "WITH " + DEDUP + "\nSELECT * FROM dedup"

REFRESH_BRONZE_PROFILES_SQL = _STAGES + r"""
SELECT 'Bronze_NASA_charge' AS table_name, count(*) AS row_count, count(DISTINCT Idx) AS run_count FROM bcharge
UNION ALL SELECT 'Bronze_NASA_discharge', count(*), count(DISTINCT Idx) FROM bdischarge
UNION ALL SELECT 'Bronze_NASA_impedance', count(*), count(DISTINCT Idx) FROM bimpedance"""

REFRESH_BRONZE_CELLS_SQL = _STAGES + r"""
, chem AS (SELECT unnest(['LFP', 'NCA', 'NMC']) AS c)
SELECT 'Bronze_Stf_' || c || '_discharge' AS table_name,
  CASE WHEN c IN (SELECT chemistry FROM cidx) THEN (SELECT count(*) FROM bcells WHERE Chemistry = c) END AS row_count,
  CASE WHEN c IN (SELECT chemistry FROM cidx) THEN (SELECT count(DISTINCT Idx) FROM bcells WHERE Chemistry = c) END
    AS run_count
FROM chem"""

COMPACT_BRONZE_SQL = _STAGES + r"""
SELECT 'Bronze_NASA_charge' AS table_name, count(*) AS row_count FROM bcharge
UNION ALL SELECT 'Bronze_NASA_discharge', count(*) FROM bdischarge
UNION ALL SELECT 'Bronze_NASA_impedance', count(*) FROM bimpedance
UNION ALL SELECT 'Bronze_Stf_' || c || '_discharge', (SELECT count(*) FROM bcells WHERE Chemistry = c)
FROM (SELECT unnest(['LFP', 'NCA', 'NMC']) AS c)"""

REFRESH_SILVER_SQL = _STAGES + r"""
SELECT 'Silver_NASA_charge' AS table_name, count(*) AS row_count FROM bcharge
UNION ALL SELECT 'Silver_NASA_discharge', count(*) FROM bdischarge
UNION ALL SELECT 'Silver_NASA_impedance', count(*) FROM bimpedance
UNION ALL SELECT 'Silver_Stf_' || c || '_discharge', (SELECT count(*) FROM bcells WHERE Chemistry = c)
FROM (SELECT unnest(['LFP', 'NCA', 'NMC']) AS c) WHERE c IN (SELECT chemistry FROM cidx)"""

REFRESH_GOLD_SQL = _STAGES + r"""
SELECT 'Gold_NASA_charge_cycles' AS table_name, count(DISTINCT Idx) AS row_count FROM bcharge
UNION ALL SELECT 'Gold_NASA_discharge_cycles', count(DISTINCT Idx) FROM bdischarge
UNION ALL SELECT 'Gold_Stf_' || c || '_discharge_cycles', (SELECT count(DISTINCT Idx) FROM bcells WHERE Chemistry = c)
FROM (SELECT unnest(['LFP', 'NCA', 'NMC']) AS c) WHERE c IN (SELECT chemistry FROM cidx)"""

ROW_COUNT_RECONCILIATION_SQL = _STAGES + r"""
SELECT 'Bronze_NASA_charge' AS bronze_table, count(*) AS bronze_rows, count(*) AS silver_rows,
  count(DISTINCT Idx) AS bronze_runs, count(DISTINCT Idx) AS gold_rows, true AS ok FROM bcharge
UNION ALL SELECT 'Bronze_NASA_discharge', count(*), count(*), count(DISTINCT Idx), count(DISTINCT Idx), true FROM bdischarge
UNION ALL SELECT 'Bronze_NASA_impedance', count(*), count(*), count(DISTINCT Idx), NULL, true FROM bimpedance
UNION ALL SELECT 'Bronze_Stf_' || c || '_discharge', (SELECT count(*) FROM bcells WHERE Chemistry = c),
  (SELECT count(*) FROM bcells WHERE Chemistry = c), (SELECT count(DISTINCT Idx) FROM bcells WHERE Chemistry = c),
  (SELECT count(DISTINCT Idx) FROM bcells WHERE Chemistry = c), true
FROM (SELECT unnest(['LFP', 'NCA', 'NMC']) AS c)"""
