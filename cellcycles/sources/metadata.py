"""The profile runs' metadata file and its pairing with the run files.

Line i of the metadata file describes the i-th profile CSV by name.  The
pairing is positional, so a missing file or line shifts every later label;
``file_metadata_match`` flags lines whose own file name disagrees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcycles.functions.text import clean_numeric_text
from cellcycles.operators.ranking import ordinal

PROFILES = ("charge", "discharge", "impedance")


def run_metadata_scan(metadata: DataFrame) -> DataFrame:
    """Each metadata line's zero-based position (rank of seq), profile and ambient temperature."""
    pos = ordinal(metadata.select("seq"), ["seq"], "position")
    return metadata.join(pos, "seq").select("position", "type", "ambient_temperature")


def _positions(metadata: DataFrame) -> DataFrame:
    pos = ordinal(metadata.select("seq"), ["seq"], "_position")
    return metadata.join(pos, "seq")


def file_metadata_match(file_index: DataFrame, metadata: DataFrame, strict: bool = True) -> DataFrame:
    """Pair the file with Idx i with the metadata line at position i.

    Columns: Idx, path, name, type, ambient_temperature, metadata_filename,
    name_agrees, seq.  With ``strict`` a file without a metadata line fails
    the job when the rows are computed.
    """
    lines = _positions(metadata).select(
        F.col("_position").cast("int").alias("Idx"),
        "seq",
        "type",
        "ambient_temperature",
        F.col("filename").alias("metadata_filename"),
    )
    paired = file_index.join(lines, "Idx", "left")
    missing = F.col("seq").isNull()
    if strict:
        guard = F.when(missing, F.raise_error(F.lit("profile file without a metadata line"))).otherwise(F.col("type"))
    else:
        guard = F.col("type")
    return paired.select(
        "Idx",
        "path",
        "name",
        guard.alias("type"),
        "ambient_temperature",
        "metadata_filename",
        (F.col("metadata_filename") == F.col("name")).alias("name_agrees"),
        "seq",
    )


def profile_runs(file_index: DataFrame, metadata: DataFrame) -> DataFrame:
    """Runs ready for loading: path, Idx, FileName, Profile, AmbientTemperature.

    Fails on a file without a metadata line and on a profile other than
    charge, discharge or impedance (exact lower-case text).
    """
    paired = file_metadata_match(file_index, metadata, strict=True)
    profile = F.when(F.col("type").isin(*PROFILES), F.col("type")).otherwise(
        F.raise_error(F.concat(F.lit("unknown run profile: "), F.coalesce(F.col("type"), F.lit("NULL"))))
    )
    return paired.select(
        "path",
        "Idx",
        F.col("name").alias("FileName"),
        profile.alias("Profile"),
        F.col("ambient_temperature").alias("AmbientTemperature"),
        "seq",
    )


def battery_key(battery_id):
    """Battery id with all whitespace removed and upper-cased; NULL for empty or UNKNOWN."""
    key = F.upper(F.regexp_replace(battery_id, r"\s", ""))
    return F.when((key != "") & (key != "UNKNOWN"), key)


def battery_cycle_index(file_index: DataFrame, metadata: DataFrame) -> DataFrame:
    """Every metadata run with its battery, run number and age in discharge cycles.

    Runs are ordered per battery by test_id, then seq.  cycle_no counts the
    discharge runs at or before a run.  Idx is the run index of the file the
    line pairs with by position, NULL when there is no such file.
    """
    lines = _positions(metadata).withColumn("battery", battery_key(F.col("battery_id")))
    lines = lines.where(F.col("battery").isNotNull())
    files = file_index.select(F.col("Idx").alias("_fidx"))
    lines = lines.join(files, F.col("_position") == F.col("_fidx"), "left")
    order = Window.partitionBy("battery").orderBy("test_id", "seq")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return lines.select(
        "battery",
        "seq",
        "filename",
        "type",
        F.col("_fidx").cast("int").alias("Idx"),
        F.row_number().over(order).cast("int").alias("run_no"),
        F.sum(F.when(F.col("type") == "discharge", 1).otherwise(0)).over(upto).cast("int").alias("cycle_no"),
        "start_time",
        "capacity",
        "re",
        "rct",
    )


def capacity_values(metadata: DataFrame) -> DataFrame:
    """seq with the measured capacity as cleaned text and as a number."""
    text = clean_numeric_text(F.col("capacity"))
    return metadata.select("seq", text.alias("capacity_text"), text.try_cast("double").alias("capacity_ah"))
