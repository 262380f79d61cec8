"""Bronze, silver and gold frames built from the raw tables of one folder.

``Pipeline`` wires the operators together without writing anything; the
refresh jobs in ``cellcycles.plans.refresh`` write its frames into a store.
The run dimensions (one row per file) are computed and written once per
pipeline; Spark broadcasts them where their size allows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcycles.operators import bronze, gold, silver
from cellcycles.operators.quality import dedup_samples, first_delivery
from cellcycles.operators.sizing import materialize
from cellcycles.sources import manifest, metadata
from cellcycles.sources.raw import LabSource


class Pipeline:
    """Lazy frames of every stage over ``LabSource(spark, root)``, or over any object with
    the same table methods (for example ``TreeSource`` for a tree of CSV and XLSX files)."""

    def __init__(self, spark: SparkSession, root: str, source=None):
        self.spark = spark
        self.source = source if source is not None else LabSource(spark, root)

    # --- listing and metadata -------------------------------------------
    @cached_property
    def profile_index(self) -> DataFrame:
        return manifest.profile_file_index(self.source.source_files())

    @cached_property
    def cell_index(self) -> DataFrame:
        return materialize(manifest.cell_file_index(self.source.source_files()))

    @cached_property
    def runs(self) -> DataFrame:
        """path, Idx, FileName, Profile, AmbientTemperature, seq of every profile file.

        Computing it fails on a file without a metadata line or an unknown profile.
        """
        return materialize(metadata.profile_runs(self.profile_index, self.source.run_metadata()))

    def run_dim(self, *profiles: str) -> DataFrame:
        """The run dimension of some profiles, keyed by source_path."""
        return self.runs.where(F.col("Profile").isin(*profiles)).select(
            F.col("path").alias("source_path"), "Idx", "Profile", "AmbientTemperature", "seq"
        )

    # --- bronze ----------------------------------------------------------
    def bronze_profile(self, profile: str) -> DataFrame:
        samples = self.source.impedance_samples() if profile == "impedance" else self.source.profile_samples()
        return bronze.bronze_profile_samples(samples, self.runs, profile)

    def bronze_cells(self) -> DataFrame:
        return bronze.bronze_cell_samples(self.source.cell_samples(), self.cell_index)

    # --- silver ----------------------------------------------------------
    def silver_profiles(self) -> DataFrame:
        return silver.silver_profile_samples(self.bronze_profile("charge"), self.bronze_profile("discharge"))

    def silver_impedance(self) -> DataFrame:
        return silver.silver_impedance(self.bronze_profile("impedance"))

    def silver_cells(self) -> DataFrame:
        return silver.silver_cell_samples(self.bronze_cells())

    # --- gold ------------------------------------------------------------
    def gold_charge(self) -> DataFrame:
        return gold.gold_charge_cycles(self.bronze_profile("charge"))

    def gold_discharge(self) -> DataFrame:
        return gold.gold_discharge_cycles(self.bronze_profile("discharge"))

    def gold_cells(self, *chemistries: str) -> DataFrame:
        """Cell-test summaries, of all chemistries or of the given ones."""
        cells = self.silver_cells()
        return gold.gold_cell_cycles(cells.where(F.col("Chemistry").isin(*chemistries)) if chemistries else cells)

    def gold_impedance(self) -> DataFrame:
        return gold.gold_impedance_cycles(self.silver_impedance())

    def gold_profiles(self) -> DataFrame:
        """Charge and discharge summaries together, with the columns both share."""
        cols = [
            "CycleNumber",
            "CycleCurrent_Median",
            "CycleCurrent_Total",
            "CycleVoltage_Median",
            "CycleTemperatue_Min",
            "CycleTemperatue_Max",
            "CycleTemperatue_Median",
            "CycleDuration",
            "CycleAmbientTemperature",
            "Profile",
        ]
        return self.gold_charge().select(*cols).unionByName(self.gold_discharge().select(*cols))

    def peak_temperatures(self, *profiles: str) -> DataFrame:
        """The columns on peak temperature of the summaries, without the work for all others."""
        rows = self.source.profile_samples().select("source_path", "temperature_measured")
        return gold.peak_temperatures(rows.join(self.run_dim(*profiles), "source_path"))

    # --- deduplicated readings ------------------------------------------
    def dedup_samples(self) -> DataFrame:
        return dedup_samples(self.source.profile_samples())

    def deduped_profile_rows(self, *profiles: str) -> DataFrame:
        """Deduplicated readings of listed files of the given profiles, with Idx, Profile, ambient and seq.

        The run dimension is joined before deduplicating, so readings of other
        profiles and of unlisted files are dropped before the shuffle; its
        columns are constant per file and do not change which delivery is kept.
        """
        stamped = self.source.profile_samples().join(self.run_dim(*profiles), "source_path")
        return first_delivery(stamped, ["source_path", "line_no"])
