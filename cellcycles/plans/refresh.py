"""Refresh stages that write the store, each returning a small report frame.

Order of a full refresh: declare the 17 tables, load the three profile bronze
tables, load the three cell-test bronze tables, compact bronze, build silver
from the bronze tables, build gold from the silver tables.  A stage that
fails raises, so later stages do not run; rerunning starts from scratch.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcycles.operators import gold, silver
from cellcycles.plans.pipeline import Pipeline
from cellcycles.plans.store import Store
from cellcycles.schemas import CHEMISTRY_TABLES, TABLES, bronze_tables

PROFILE_TABLES = {
    "charge": "Bronze_NASA_charge",
    "discharge": "Bronze_NASA_discharge",
    "impedance": "Bronze_NASA_impedance",
}


# Independent per-table writes of one stage are submitted together, up to this many at once.
PARALLEL_TABLE_JOBS = 6


def in_parallel(fn, items: list) -> list:
    """``fn`` applied to every item as concurrent Spark jobs; results in item order.

    The first failure is raised once every submitted job has finished, so a
    failing stage stops the refresh before its next stage starts.
    """
    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(PARALLEL_TABLE_JOBS, len(items))) as pool:
        futures = [pool.submit(fn, i) for i in items]
        return [f.result() for f in futures]


def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


_COUNTS = "table_name string, row_count bigint"
_COUNTS_RUNS = "table_name string, row_count bigint, run_count bigint"


def _table_counts(store: Store, table: str, runs: bool) -> tuple:
    """(table, rows) or (table, rows, distinct Idx) of a written table."""
    if runs:
        return (table, store.count(table), store.read(table).agg(F.count_distinct("Idx")).first()[0])
    return (table, store.count(table))


def declare_tables(store: Store) -> DataFrame:
    """Create or reset the 17 tables, each tagged with its tier."""
    in_parallel(store.declare, list(TABLES))
    return _report(store.spark, [(t, tier) for t, (tier, _) in TABLES.items()], "table_name string, tier string")


def refresh_bronze_profiles(pipe: Pipeline, store: Store, report: bool = True) -> DataFrame | None:
    """Load the charge, discharge and impedance bronze tables; report rows and runs written.

    The run dimension is computed and checked first (every file has a
    metadata line with a known profile), so a bad listing writes nothing.
    """
    pipe.runs.agg(F.count("Profile")).collect()

    def load(item):
        profile, table = item
        store.overwrite(table, pipe.bronze_profile(profile))
        return _table_counts(store, table, runs=True) if report else None

    rows = in_parallel(load, list(PROFILE_TABLES.items()))
    return _report(store.spark, rows, _COUNTS_RUNS) if report else None


def chemistries_present(pipe: Pipeline) -> set[str]:
    """Chemistries with at least one indexed workbook (at most three values)."""
    return {r[0] for r in pipe.cell_index.select("chemistry").distinct().collect()}


def refresh_bronze_cells(pipe: Pipeline, store: Store, report: bool = True) -> DataFrame | None:
    """Load one bronze table per chemistry; a chemistry without workbooks keeps its table untouched."""
    present = chemistries_present(pipe)
    cells = pipe.bronze_cells()

    def load(chem):
        table = f"Bronze_Stf_{chem}_discharge"
        if chem not in present:
            return (table, None, None)
        store.overwrite(table, cells.where(F.col("Chemistry") == chem).drop("Chemistry"))
        return _table_counts(store, table, runs=True) if report else None

    rows = in_parallel(load, list(CHEMISTRY_TABLES))
    return _report(store.spark, rows, _COUNTS_RUNS) if report else None


def compact_bronze(store: Store) -> DataFrame:
    """Rewrite each bronze table into fewer files; report its row count afterwards."""
    def compact(table):
        store.ensure(table)
        return (table, store.compact(table))

    rows = in_parallel(compact, bronze_tables())
    return _report(store.spark, rows, "table_name string, row_count bigint")


def _write_all(store: Store, jobs: list[tuple[str, object]], report: bool, runs: bool = False):
    """Write every (table, frame builder) pair concurrently; optionally count each table afterwards."""

    def write(job):
        table, build = job
        store.overwrite(table, build())
        return _table_counts(store, table, runs=runs) if report else None

    return in_parallel(write, jobs)


def refresh_silver(store: Store, chemistries: set[str] | None = None, report: bool = True) -> DataFrame | None:
    """Build the six silver tables from the bronze tables; Ids carry over unchanged."""
    jobs = [
        ("Silver_NASA_charge", lambda: store.read("Bronze_NASA_charge")),
        ("Silver_NASA_discharge", lambda: store.read("Bronze_NASA_discharge")),
        ("Silver_NASA_impedance", lambda: silver.silver_impedance(store.read("Bronze_NASA_impedance"))),
    ]
    for chem in CHEMISTRY_TABLES:
        if chemistries is None or chem in chemistries:
            jobs.append(
                (
                    f"Silver_Stf_{chem}_discharge",
                    lambda chem=chem: silver.silver_cell_samples(store.read(f"Bronze_Stf_{chem}_discharge")),
                )
            )
    rows = _write_all(store, jobs, report)
    return _report(store.spark, rows, _COUNTS) if report else None


def refresh_gold(
    store: Store,
    chemistries: set[str] | None = None,
    report: bool = True,
) -> DataFrame | None:
    """Build the five gold tables from the silver tables; impedance gets no gold table here."""
    jobs = [
        ("Gold_NASA_charge_cycles", lambda: gold.gold_charge_cycles(store.read("Silver_NASA_charge"))),
        (
            "Gold_NASA_discharge_cycles",
            lambda: gold.gold_discharge_cycles(store.read("Silver_NASA_discharge")),
        ),
    ]
    for chem in CHEMISTRY_TABLES:
        if chemistries is None or chem in chemistries:
            jobs.append(
                (
                    f"Gold_Stf_{chem}_discharge_cycles",
                    lambda chem=chem: gold.gold_cell_cycles(
                        store.read(f"Silver_Stf_{chem}_discharge").withColumn("Chemistry", F.lit(chem)),
                    ),
                )
            )
    rows = _write_all(store, jobs, report)
    return _report(store.spark, rows, _COUNTS) if report else None


def full_refresh(pipe: Pipeline, store: Store) -> DataFrame:
    """Rebuild all 17 tables from the raw inputs and report each table's tier and row count.

    Chemistry tables left untouched (no workbooks) report a NULL row count.
    """
    declare_tables(store)
    refresh_bronze_profiles(pipe, store, report=False)
    present = chemistries_present(pipe)
    refresh_bronze_cells(pipe, store, report=False)
    compact_bronze(store)
    refresh_silver(store, present, report=False)
    refresh_gold(store, present, report=False)
    absent = set(CHEMISTRY_TABLES) - present

    def count(item):
        table, (tier, _) = item
        untouched = any(f"_{c}_" in table for c in absent)
        return (table, tier, None if untouched else store.count(table))

    rows = in_parallel(count, list(TABLES.items()))
    return _report(store.spark, rows, "table_name string, tier string, row_count bigint")


def row_count_reconciliation(store: Store) -> DataFrame:
    """Per bronze table: its rows and runs against its silver rows and gold rows."""
    rows = []
    for table in bronze_tables():
        silver_t = table.replace("Bronze_", "Silver_")
        gold_t = None if "impedance" in table else table.replace("Bronze_", "Gold_") + "_cycles"
        b = store.read(table).agg(F.count(F.lit(1)), F.count_distinct("Idx")).collect()[0]
        silver_rows = store.count(silver_t)
        gold_rows = None if gold_t is None else store.count(gold_t)
        ok = silver_rows == b[0] and (gold_rows is None or gold_rows == b[1])
        rows.append((table, b[0], silver_rows, b[1], gold_rows, ok))
    return _report(
        store.spark,
        rows,
        "bronze_table string, bronze_rows bigint, silver_rows bigint, bronze_runs bigint, gold_rows bigint, ok boolean",
    )
