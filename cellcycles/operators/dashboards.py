"""Dashboard queries and roll-ups over the gold cycle summaries.

Gold tables hold one row per run, but most runs may share a chemistry or an
ambient temperature, so medians here don't gather a group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcycles.functions.numeric import nan_to_null
from cellcycles.functions.temperature import temperature_badge, temperature_band
from cellcycles.operators.quantiles import exact_medians
from cellcycles.operators.ranking import dense_rank_values
from cellcycles.operators.sizing import materialize
from cellcycles.sources.manifest import CHEMISTRIES

# Number of cycles shown on the temperature dashboard.
DASHBOARD_CYCLE_LIMIT = 400
# Cycles listed by the thermal-outlier report.
HOTTEST_LIMIT = 20


def dashboard_cycle_temperature(gold_charge: DataFrame, limit: int = DASHBOARD_CYCLE_LIMIT) -> DataFrame:
    """The first ``limit`` charge cycles whose peak temperature is above 0, with a coloured badge."""
    peaks = gold_charge.groupBy("CycleNumber").agg(F.first("CycleTemperatue_Max").alias("temperature"))
    hot = peaks.where(F.col("temperature") > 0)
    return (
        hot.orderBy("CycleNumber")
        .limit(limit)
        .select("CycleNumber", temperature_badge("temperature").alias("Cycle Temperature"))
    )


def dashboard_profile_cycles(gold_charge: DataFrame) -> DataFrame:
    """Charge cycles with their median current, voltage and temperature, duration and profile."""
    return gold_charge.select(
        F.col("CycleNumber").alias("Id"),
        F.col("CycleCurrent_Median").alias("Current"),
        F.col("CycleVoltage_Median").alias("Voltage"),
        F.col("CycleTemperatue_Median").alias("Temperature"),
        F.col("CycleDuration").alias("Duration"),
        "Profile",
    )


def dashboard_cell_cycles(gold_cells: DataFrame, chemistry: str = "NMC") -> DataFrame:
    """Cell-test cycles of one chemistry with their medians, duration and chemistry."""
    return gold_cells.where(F.col("Manufacture") == chemistry).select(
        F.col("CycleNumber").alias("Id"),
        F.col("CycleCurrent_Median").alias("Current"),
        F.col("CycleVoltage_Median").alias("Voltage"),
        F.col("CycleTemperatue_Median").alias("Temperature"),
        F.col("CycleDuration").alias("Duration"),
        "Manufacture",
    )


def distinct_cycles(gold_cells: DataFrame, chemistry: str = "NMC") -> DataFrame:
    """Distinct cycle numbers of one chemistry's cell-test summaries."""
    return gold_cells.where(F.col("Manufacture") == chemistry).select("CycleNumber").distinct()


def temperature_band_counts(gold_charge: DataFrame) -> DataFrame:
    """Charge cycles per badge colour; cycles without a positive peak go to 'none'."""
    band = F.coalesce(temperature_band("CycleTemperatue_Max"), F.lit("none"))
    return gold_charge.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("cycles"), F.min("CycleNumber").alias("lowest_cycle")
    )


def hottest_cycles(gold_profiles: DataFrame, limit: int = HOTTEST_LIMIT) -> DataFrame:
    """Top ``limit`` charge and discharge cycles by peak temperature, ranked 1..limit."""
    t = F.col("CycleTemperatue_Max")
    top = (
        gold_profiles.where(t.isNotNull() & ~F.isnan(t))
        .orderBy(t.desc(), F.col("CycleNumber").asc())
        .limit(limit)
    )
    # At most ``limit`` rows remain, so a global window is cheap here.
    rank = F.row_number().over(Window.orderBy(t.desc(), F.col("CycleNumber").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "CycleNumber",
        "Profile",
        "CycleTemperatue_Max",
        "CycleAmbientTemperature",
        (t - F.col("CycleAmbientTemperature")).alias("rise"),
    )


def _with_medians(rows: DataFrame, found: DataFrame, keys: list[str], columns: dict[str, str]) -> DataFrame:
    """``found``, one row per group of ``rows``, with exact medians; no task holds all values of a large group."""
    medians = exact_medians(rows, keys, columns).select(*(F.col(k).alias(f"_{k}") for k in keys), *columns)
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return found.join(medians, same, "left").drop(*(f"_{k}" for k in keys))


def ambient_profile_summary(gold_profiles: DataFrame) -> DataFrame:
    """Cycles, median duration and mean peak temperature per ambient and profile, with subtotals."""
    ambient, profile = "CycleAmbientTemperature", "Profile"
    levels = [
        F.struct(F.lit(level).alias("level"), *((F.col(c) if c in kept else F.lit(None)).alias(c) for c in (ambient, profile)))
        for level, kept in {"detail": (ambient, profile), "ambient": (ambient,), "total": ()}.items()
    ]
    cycles = materialize(gold_profiles.select(ambient, profile, "CycleDuration", "CycleTemperatue_Max"))
    rows = cycles.select("CycleDuration", "CycleTemperatue_Max", F.inline(F.array(*levels)))
    keys = ["level", ambient, profile]
    found = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("cycles"), F.avg(nan_to_null("CycleTemperatue_Max")).alias("mean_peak_temp")
    )
    return _with_medians(rows, found, keys, {"median_duration_h": "CycleDuration"}).select(
        *keys, "cycles", "median_duration_h", "mean_peak_temp"
    )


def chemistry_temperature_matrix(gold_cells: DataFrame) -> DataFrame:
    """Median of per-cycle median surface temperature, chamber temperature by chemistry."""
    keys = ["CycleStaticTemperatue", "Manufacture"]
    values = materialize(gold_cells.select(*keys, nan_to_null("CycleTemperatue_Median").alias("_t")))
    found = _with_medians(values, values.select(*keys).distinct(), keys, {"_median": "_t"})
    return (
        found.groupBy("CycleStaticTemperatue")
        .pivot("Manufacture", list(CHEMISTRIES))
        .agg(F.max("_median"))
        .select("CycleStaticTemperatue", *list(CHEMISTRIES))
    )


def cycle_count_rollup(bronze_cells: DataFrame) -> DataFrame:
    """Runs and samples per chemistry and temperature label, with chemistry subtotals and a total.

    Samples are first counted per run, so the roll-up works on one row per run.
    """
    per_run = bronze_cells.groupBy("Chemistry", "Temperature", "Idx").agg(F.count(F.lit(1)).alias("_rows"))
    level = F.when(F.grouping_id() == 0, "detail").when(F.grouping_id() == 1, "chemistry").otherwise("total")
    out = per_run.rollup("Chemistry", "Temperature").agg(
        F.count_distinct("Chemistry", "Idx").alias("runs"),
        F.sum("_rows").alias("samples"),
        level.alias("level"),
    )
    return out.select("level", "Chemistry", "Temperature", "runs", "samples")


def dense_cycle_renumber(gold_charge: DataFrame) -> DataFrame:
    """Gap-free cycle numbers 1..n for the charge summaries, in ascending order of the old ones."""
    mapping = dense_rank_values(gold_charge, "CycleNumber", "NewIdx").withColumnRenamed("CycleNumber", "_old")
    joined = gold_charge.join(mapping, gold_charge["CycleNumber"] == mapping["_old"], "left")
    return joined.select(
        F.col("CycleNumber").alias("OldIdx"),
        F.coalesce(F.col("NewIdx").cast("int"), F.col("CycleNumber")).alias("NewIdx"),
        "CycleTemperatue_Max",
    )
