"""Bronze stage: raw sample rows renamed and stamped with their run.

Sample rows are matched to their run by full path with one equi-join against
the run dimension (one row per file), broadcast when its size is proven
small.  Row ids come from ``monotonically_increasing_id`` on the sample scan,
before any shuffle, so they are unique over a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Raw CSV column -> bronze column, per profile, in table order.
CHARGE_COLUMNS = {
    "voltage_measured": "VoltageMeasured",
    "current_measured": "CurrentMeasured",
    "temperature_measured": "TemperatureMeasured",
    "current_charge": "CurrentCharge",
    "voltage_charge": "VoltageCharge",
    "time": "Duration",
}
DISCHARGE_COLUMNS = {
    "voltage_measured": "VoltageMeasured",
    "current_measured": "CurrentMeasured",
    "temperature_measured": "TemperatureMeasured",
    "current_load": "CurrentLoad",
    "voltage_load": "VoltageLoad",
    "time": "Duration",
}
IMPEDANCE_COLUMNS = {
    "sense_current": "SenseCurrent",
    "battery_current": "BatteryCurrent",
    "current_ratio": "CurrentRatio",
    "battery_impedance": "BatteryImpedance",
    "rectified_impedance": "RectifiedImpedance",
}
# Workbook column -> bronze column.
CELL_COLUMNS = {
    "date_time": "Time",
    "test_time_s": "TestTime",
    "step_time_s": "StepTime",
    "step_index": "StepIndex",
    "voltage_v": "Voltage",
    "current_a": "Current",
    "surface_temp_degc": "SurfaceTemperature",
}
PROFILE_COLUMNS = {"charge": CHARGE_COLUMNS, "discharge": DISCHARGE_COLUMNS, "impedance": IMPEDANCE_COLUMNS}
RUN_TAIL = ["Profile", "Idx", "FileName", "AmbientTemperature"]


def assign_row_ids(df: DataFrame, name: str = "Id") -> DataFrame:
    """Add a unique 64-bit row id; values are open and need not repeat between runs."""
    return df.withColumn(name, F.monotonically_increasing_id())


def bronze_profile_samples(samples: DataFrame, runs: DataFrame, profile: str) -> DataFrame:
    """Bronze rows of one profile: renamed readings, Id, Profile, Idx, FileName, AmbientTemperature.

    ``runs`` comes from ``profile_runs``; rows of unlisted paths are dropped,
    repeated and late rows are kept.
    """
    mapping = PROFILE_COLUMNS[profile]
    dim = runs.where(F.col("Profile") == profile).select("path", *RUN_TAIL)
    stamped = assign_row_ids(samples.select(F.col("source_path").alias("path"), *mapping))
    return stamped.join(dim, "path").select(
        "Id", *[F.col(src).alias(dst) for src, dst in mapping.items()], *RUN_TAIL
    )


def cell_workbook_runs(cell_index: DataFrame) -> DataFrame:
    """Run dimension of the cell tests: path, Chemistry, Temperature label, Idx, FileName."""
    return cell_index.select(
        "path",
        F.col("chemistry").alias("Chemistry"),
        F.col("temperature_label").alias("Temperature"),
        "Idx",
        F.col("name").alias("FileName"),
    )


def bronze_cell_samples(samples: DataFrame, cell_index: DataFrame) -> DataFrame:
    """Bronze rows of every indexed workbook, with unit-free names, label and composite Idx."""
    dim = cell_workbook_runs(cell_index)
    stamped = assign_row_ids(samples.select(F.col("source_path").alias("path"), *CELL_COLUMNS))
    return stamped.join(dim, "path").select(
        "Chemistry",
        "Id",
        *[F.col(src).alias(dst) for src, dst in CELL_COLUMNS.items()],
        "Temperature",
        "Idx",
        "FileName",
    )
