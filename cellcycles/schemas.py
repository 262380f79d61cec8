"""Declared tables of the store: name -> (tier, column DDL in declared order).

Bronze tables hold raw readings renamed and stamped with their run; silver
tables hold cleaned readings; gold tables hold one row per run.  Column names
keep the historical spelling (``CycleTemperatue``, ``Manufacture``) that the
dashboards depend on.
"""

from __future__ import annotations

_RUN_TAIL = "Profile STRING, Idx INT, FileName STRING, AmbientTemperature INT"
_READINGS = "Id BIGINT, VoltageMeasured DOUBLE, CurrentMeasured DOUBLE, TemperatureMeasured DOUBLE"
_CHARGE = f"{_READINGS}, CurrentCharge DOUBLE, VoltageCharge DOUBLE, Duration DOUBLE, {_RUN_TAIL}"
_DISCHARGE = f"{_READINGS}, CurrentLoad DOUBLE, VoltageLoad DOUBLE, Duration DOUBLE, {_RUN_TAIL}"
_IMPEDANCE = (
    "Id BIGINT, SenseCurrent STRING, BatteryCurrent STRING, CurrentRatio STRING, "
    f"BatteryImpedance STRING, RectifiedImpedance STRING, {_RUN_TAIL}"
)
_COMPLEX = ("SenseCurrent", "BatteryCurrent", "CurrentRatio", "BatteryImpedance", "RectifiedImpedance")
_SILVER_IMPEDANCE = "Id BIGINT, " + _RUN_TAIL + ", " + ", ".join(
    f"{c}_{p} DOUBLE" for c in _COMPLEX for p in ("Real", "Imag", "Magnitude", "Phase")
)
_CELL = (
    "Id BIGINT, Time TIMESTAMP, TestTime DOUBLE, StepTime DOUBLE, StepIndex BIGINT, Voltage DOUBLE, "
    "Current DOUBLE, SurfaceTemperature DOUBLE, Temperature {t}, Idx INT, FileName STRING"
)
_GOLD_PROFILE = (
    "CycleNumber INT, CycleCurrent_Median DOUBLE, CycleCurrent_Total DOUBLE, CycleVoltage_Median DOUBLE, "
    "Cycle{x}Current_Median DOUBLE, Cycle{x}Voltage_Median DOUBLE, CycleTemperatue_Min DOUBLE, "
    "CycleTemperatue_Max DOUBLE, CycleTemperatue_Median DOUBLE, CycleDuration FLOAT, "
    "CycleAmbientTemperature INT, Profile STRING"
)
_GOLD_CELL = (
    "CycleNumber INT, CycleCurrent_Median DOUBLE, CycleVoltage_Median DOUBLE, CycleTemperatue_Min DOUBLE, "
    "CycleTemperatue_Max DOUBLE, CycleTemperatue_Median DOUBLE, CycleDuration FLOAT, "
    "CycleStaticTemperatue INT, Manufacture STRING"
)

CHEMISTRY_TABLES = ("LFP", "NCA", "NMC")

# The seventeen tables of a full refresh, in declaration order.
TABLES: dict[str, tuple[str, str]] = {
    "Bronze_NASA_charge": ("bronze", _CHARGE),
    "Bronze_NASA_discharge": ("bronze", _DISCHARGE),
    "Bronze_NASA_impedance": ("bronze", _IMPEDANCE),
    **{f"Bronze_Stf_{c}_discharge": ("bronze", _CELL.format(t="STRING")) for c in CHEMISTRY_TABLES},
    "Silver_NASA_charge": ("silver", _CHARGE),
    "Silver_NASA_discharge": ("silver", _DISCHARGE),
    "Silver_NASA_impedance": ("silver", _SILVER_IMPEDANCE),
    **{f"Silver_Stf_{c}_discharge": ("silver", _CELL.format(t="INT")) for c in CHEMISTRY_TABLES},
    "Gold_NASA_charge_cycles": ("gold", _GOLD_PROFILE.format(x="Charge")),
    "Gold_NASA_discharge_cycles": ("gold", _GOLD_PROFILE.format(x="Load")),
    **{f"Gold_Stf_{c}_discharge_cycles": ("gold", _GOLD_CELL) for c in CHEMISTRY_TABLES},
}

_RAW_PROFILE = (
    "source_path STRING, line_no BIGINT, voltage_measured DOUBLE, current_measured DOUBLE, "
    "temperature_measured DOUBLE, current_charge DOUBLE, voltage_charge DOUBLE, current_load DOUBLE, "
    "voltage_load DOUBLE, time DOUBLE, ingested_at TIMESTAMP"
)

# Side tables written by reports and incremental jobs.
SIDE_TABLES: dict[str, tuple[str, str]] = {
    "Gold_NASA_impedance_cycles": (
        "gold",
        "CycleNumber INT, rows BIGINT, unparsed BIGINT, BatteryImpedance_Real_Median DOUBLE, "
        "BatteryImpedance_Magnitude_Median DOUBLE, RectifiedImpedance_Real_Median DOUBLE, "
        "RectifiedImpedance_Magnitude_Median DOUBLE, CycleAmbientTemperature INT",
    ),
    "Bronze_profile_samples_dedup": ("bronze", _RAW_PROFILE),
    "Raw_profile_samples": ("raw", _RAW_PROFILE),
    "Raw_impedance_samples": (
        "raw",
        "source_path STRING, line_no BIGINT, sense_current STRING, battery_current STRING, current_ratio STRING, "
        "battery_impedance STRING, rectified_impedance STRING, ingested_at TIMESTAMP",
    ),
    "Raw_cell_samples": (
        "raw",
        "source_path STRING, row_no BIGINT, date_time TIMESTAMP, test_time_s DOUBLE, step_time_s DOUBLE, "
        "step_index BIGINT, voltage_v DOUBLE, current_a DOUBLE, surface_temp_degc DOUBLE, manufacturer STRING, "
        "ingested_at TIMESTAMP",
    ),
    "Battery_ageing": (
        "gold",
        "battery STRING, seq BIGINT, cycle_no INT, capacity_ah DOUBLE, delivered_ah DOUBLE, charged_ah DOUBLE, "
        "efficiency DOUBLE, rest_s DOUBLE, rct_ohm DOUBLE, peak_temp DOUBLE",
    ),
    "Quarantine_profile_samples": (
        "quarantine",
        "source_path STRING, line_no BIGINT, ingested_at TIMESTAMP, reason STRING",
    ),
    "Clean_profile_samples": ("silver", _RAW_PROFILE),
    "Quarantine_impedance_readings": (
        "quarantine",
        "source_path STRING, line_no BIGINT, column STRING, text STRING, occurrences BIGINT, recoverable BOOLEAN",
    ),
    "Alerts_late_arrivals": (
        "alerts",
        "source_path STRING, first_ingest TIMESTAMP, late_rows BIGINT, last_ingest TIMESTAMP",
    ),
    "Quarantine_impedance_stream": (
        "quarantine",
        "source_path STRING, line_no BIGINT, column STRING, text STRING, occurrences BIGINT, recoverable BOOLEAN",
    ),
    "Quarantine_header_layout": (
        "quarantine",
        "path STRING, Idx INT, profile STRING, missing_column STRING",
    ),
}

ALL_TABLES = {**TABLES, **SIDE_TABLES}


def columns(table: str) -> list[str]:
    """Column names of a declared table, in declared order."""
    ddl = ALL_TABLES[table][1]
    return [part.strip().split(" ")[0] for part in ddl.split(",")]


def bronze_tables() -> list[str]:
    return [t for t, (tier, _) in TABLES.items() if tier == "bronze"]
