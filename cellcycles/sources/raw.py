"""The raw inputs of a battery test lab, as Parquet tables in one folder.

``source_files``      listing of the source tree (profile CSVs, cell workbooks, notes)
``run_metadata``      the profile runs' metadata file, one row per line
``profile_samples``   rows of charge and discharge CSVs, with their file path
``impedance_samples`` rows of impedance CSVs, with their file path
``cell_samples``      first-sheet rows of the cell-test workbooks, with their path
``cell_specs``        nominal figures of each cell chemistry
``run_files``         newly delivered run files with their bytes
``life_cycles``       cycle log of cells run towards end of life
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "source_files",
    "run_metadata",
    "profile_samples",
    "impedance_samples",
    "cell_samples",
    "cell_specs",
)


@dataclass(frozen=True)
class LabSource:
    """Raw tables stored as ``<root>/<name>.parquet``."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def source_files(self) -> DataFrame:
        return self.table("source_files")

    def run_metadata(self) -> DataFrame:
        return self.table("run_metadata")

    def profile_samples(self) -> DataFrame:
        return self.table("profile_samples")

    def impedance_samples(self) -> DataFrame:
        return self.table("impedance_samples")

    def cell_samples(self) -> DataFrame:
        return self.table("cell_samples")

    def cell_specs(self) -> DataFrame:
        return self.table("cell_specs")

    def run_files(self) -> DataFrame:
        return self.table("run_files")

    def life_cycles(self) -> DataFrame:
        return self.table("life_cycles")


class TreeSource:
    """The same raw tables read straight from a source tree of CSV and XLSX files.

    ``root`` holds ``profiles/metadata.csv``, ``profiles/data/*.csv`` and
    ``cells/<chemistry>/<temperature>/*.xlsx``; ``cell_specs`` is read from a
    Parquet table since the tree carries no specification sheet.
    """

    def __init__(self, spark: SparkSession, root: str, cell_specs_path: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.cell_specs_path = cell_specs_path
        self._runs = None

    def _run_tables(self):
        from cellcycles.sources.files import scan_run_csvs

        if self._runs is None:
            self._runs = scan_run_csvs(self.spark, self.root, f"{self.root}/profiles/data/*.csv")
        return self._runs

    def source_files(self) -> DataFrame:
        from cellcycles.sources.files import scan_source_tree

        return scan_source_tree(self.spark, self.root)

    def run_metadata(self) -> DataFrame:
        from cellcycles.sources.files import scan_run_metadata

        return scan_run_metadata(self.spark, f"{self.root}/profiles/metadata.csv")

    def profile_samples(self) -> DataFrame:
        return self._run_tables()[0]

    def impedance_samples(self) -> DataFrame:
        return self._run_tables()[1]

    def cell_samples(self) -> DataFrame:
        from pyspark.sql import functions as F

        from cellcycles.sources.workbooks import scan_cell_workbooks

        rows = scan_cell_workbooks(self.spark, f"{self.root}/cells")
        return rows.withColumn("source_path", F.concat(F.lit("cells/"), F.col("source_path")))

    def cell_specs(self) -> DataFrame:
        if self.cell_specs_path is None:
            raise ValueError("cell_specs_path is needed for jobs that use the chemistry specifications")
        return self.spark.read.parquet(self.cell_specs_path)
