"""Gold stage: one row of statistics per run.

Medians are exact and computed by ``exact_medians``, which spreads a huge run
over many tasks.  Sums, extremes and counts are plain partial aggregates.
Spark's ordering puts NaN above every number: NaN wins ``max``, makes a sum
NaN and sorts last for medians.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcycles.operators.quantiles import exact_medians

CHARGE_GOLD_ORDER = [
    "CycleNumber",
    "CycleCurrent_Median",
    "CycleCurrent_Total",
    "CycleVoltage_Median",
    "CycleChargeCurrent_Median",
    "CycleChargeVoltage_Median",
    "CycleTemperatue_Min",
    "CycleTemperatue_Max",
    "CycleTemperatue_Median",
    "CycleDuration",
    "CycleAmbientTemperature",
    "Profile",
]
DISCHARGE_GOLD_ORDER = [
    c.replace("ChargeCurrent", "LoadCurrent").replace("ChargeVoltage", "LoadVoltage") for c in CHARGE_GOLD_ORDER
]
CELL_GOLD_ORDER = [
    "CycleNumber",
    "CycleCurrent_Median",
    "CycleVoltage_Median",
    "CycleTemperatue_Min",
    "CycleTemperatue_Max",
    "CycleTemperatue_Median",
    "CycleDuration",
    "CycleStaticTemperatue",
    "Manufacture",
]
IMPEDANCE_GOLD_ORDER = [
    "CycleNumber",
    "rows",
    "unparsed",
    "BatteryImpedance_Real_Median",
    "BatteryImpedance_Magnitude_Median",
    "RectifiedImpedance_Real_Median",
    "RectifiedImpedance_Magnitude_Median",
    "CycleAmbientTemperature",
]


def _profile_cycles(silver: DataFrame, profile: str, order: list[str]) -> DataFrame:
    pair = ("CurrentCharge", "VoltageCharge") if profile == "charge" else ("CurrentLoad", "VoltageLoad")
    tag = "Charge" if profile == "charge" else "Load"
    medians = exact_medians(
        silver,
        ["Idx"],
        {
            "CycleCurrent_Median": "CurrentMeasured",
            "CycleVoltage_Median": "VoltageMeasured",
            f"Cycle{tag}Current_Median": pair[0],
            f"Cycle{tag}Voltage_Median": pair[1],
            "CycleTemperatue_Median": "TemperatureMeasured",
        },
    )
    stats = silver.groupBy("Idx").agg(
        F.sum("CurrentMeasured").alias("CycleCurrent_Total"),
        F.min("TemperatureMeasured").alias("CycleTemperatue_Min"),
        F.max("TemperatureMeasured").alias("CycleTemperatue_Max"),
        (F.max("Duration") / 3600).cast("float").alias("CycleDuration"),
        F.min("AmbientTemperature").alias("CycleAmbientTemperature"),
    )
    return (
        stats.join(medians, "Idx", "left")
        .withColumn("CycleNumber", F.col("Idx").cast("int"))
        .withColumn("Profile", F.lit(profile))
        .select(*order)
    )


def gold_charge_cycles(silver_charge: DataFrame) -> DataFrame:
    """One row per charge run: five medians, current total, temperature range, duration, ambient."""
    return _profile_cycles(silver_charge, "charge", CHARGE_GOLD_ORDER)


def gold_discharge_cycles(silver_discharge: DataFrame) -> DataFrame:
    """One row per discharge run, with load current and voltage medians."""
    return _profile_cycles(silver_discharge, "discharge", DISCHARGE_GOLD_ORDER)


def peak_temperatures(rows: DataFrame) -> DataFrame:
    """CycleNumber, Profile, highest temperature and ambient of each run, from readings with their run's columns."""
    return rows.groupBy(F.col("Idx").cast("int").alias("CycleNumber"), "Profile").agg(
        F.max("temperature_measured").alias("CycleTemperatue_Max"),
        F.min("AmbientTemperature").alias("CycleAmbientTemperature"),
    )


def gold_cell_cycles(silver_cells: DataFrame) -> DataFrame:
    """One row per (chemistry, Idx) of the cell tests; colliding runs are pooled.

    Duration is the wall-clock span with both ends cut to whole epoch seconds.
    """
    keys = ["Chemistry", "Idx"]
    medians = exact_medians(
        silver_cells,
        keys,
        {
            "CycleCurrent_Median": "Current",
            "CycleVoltage_Median": "Voltage",
            "CycleTemperatue_Median": "SurfaceTemperature",
        },
    )
    seconds = F.unix_seconds(F.col("Time"))
    stats = silver_cells.groupBy(*keys).agg(
        F.min("SurfaceTemperature").alias("CycleTemperatue_Min"),
        F.max("SurfaceTemperature").alias("CycleTemperatue_Max"),
        ((F.max(seconds) - F.min(seconds)) / 3600).cast("float").alias("CycleDuration"),
        F.min("Temperature").alias("CycleStaticTemperatue"),
    )
    return (
        stats.join(medians, keys, "left")
        .withColumn("CycleNumber", F.col("Idx").cast("int"))
        .withColumn("Manufacture", F.col("Chemistry"))
        .select(*CELL_GOLD_ORDER)
    )


def gold_impedance_cycles(silver_impedance: DataFrame) -> DataFrame:
    """One row per impedance run: row count, unparsed rows, four impedance medians, ambient."""
    medians = exact_medians(
        silver_impedance,
        ["Idx"],
        {
            "BatteryImpedance_Real_Median": "BatteryImpedance_Real",
            "BatteryImpedance_Magnitude_Median": "BatteryImpedance_Magnitude",
            "RectifiedImpedance_Real_Median": "RectifiedImpedance_Real",
            "RectifiedImpedance_Magnitude_Median": "RectifiedImpedance_Magnitude",
        },
    )
    stats = silver_impedance.groupBy("Idx").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("BatteryImpedance_Real").isNull(), 1)).alias("unparsed"),
        F.min("AmbientTemperature").alias("CycleAmbientTemperature"),
    )
    return (
        stats.join(medians, "Idx", "left")
        .withColumn("CycleNumber", F.col("Idx").cast("int"))
        .select(*IMPEDANCE_GOLD_ORDER)
    )
