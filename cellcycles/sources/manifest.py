"""The file listing of the source tree and what each entry is.

Profile runs live flat in ``profiles/data/<name>.csv``; cell-test workbooks
live in ``cells/<chemistry>/<temperature folder>/<name>.xlsx``.  Notes, logs
and upper-case ``.XLSX`` names sit among them and are not loaded.  Suffix
tests are case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcycles.operators.ranking import ordinal

PROFILE_PREFIX = "profiles/data/"
CELL_PREFIX = "cells/"
# Chemistries with their own bronze, silver and gold tables.
CHEMISTRIES = ("LFP", "NCA", "NMC")


def is_profile_csv() -> Column:
    return F.col("path").startswith(PROFILE_PREFIX) & F.col("name").endswith(".csv")


def is_workbook() -> Column:
    return F.col("path").startswith(CELL_PREFIX) & F.col("name").endswith(".xlsx")


def file_manifest(files: DataFrame) -> DataFrame:
    """Data-tree entries with their kind (profile_csv, workbook, other) and an empty flag."""
    tree = files.where(F.col("path").startswith(PROFILE_PREFIX) | F.col("path").startswith(CELL_PREFIX))
    kind = F.when(is_profile_csv(), "profile_csv").when(is_workbook(), "workbook").otherwise("other")
    return tree.select(
        "path",
        "name",
        kind.alias("kind"),
        "size_bytes",
        (F.col("size_bytes") == 0).alias("empty"),
    )


def profile_file_index(files: DataFrame) -> DataFrame:
    """Run index of each profile CSV: zero-based position among all of them by name.

    Empty files take a position too; other entries take none.  Names compare
    in binary order; the path breaks ties so the order is total.
    """
    profiles = files.where(is_profile_csv()).select("path", "name")
    pos = ordinal(profiles, ["name", "path"], "_pos")
    return pos.select("path", "name", F.col("_pos").cast("int").alias("Idx"))


def _cell_entries(files: DataFrame) -> DataFrame:
    """Entries of the form cells/<C>/<T>/<name>, with C and T split out."""
    parts = F.split(F.col("path"), "/", -1)
    return (
        files.where(F.col("path").startswith(CELL_PREFIX) & (F.size(parts) == 4))
        .withColumn("chemistry", parts.getItem(1))
        .withColumn("temperature_label", parts.getItem(2))
    )


def cell_path_attributes(files: DataFrame) -> DataFrame:
    """Chemistry and temperature label of each workbook, read from its two parent folders."""
    return (
        _cell_entries(files)
        .where(F.col("name").endswith(".xlsx"))
        .select(
            "path",
            "chemistry",
            "temperature_label",
            F.col("chemistry").isin(*CHEMISTRIES).alias("known"),
        )
    )


def cell_file_index(files: DataFrame) -> DataFrame:
    """Composite run index of each workbook of a known chemistry.

    folder_pos ranks the temperature folder among the chemistry's folders,
    file_pos ranks the entry among all entries of its folder (notes and logs
    included), and Idx is the integer spelled by the digits of folder_pos
    followed by those of file_pos.  Different pairs can spell the same Idx;
    see ``cell_index_collisions``.
    """
    entries = _cell_entries(files).where(F.col("chemistry").isin(*CHEMISTRIES))
    folders = entries.select("chemistry", "temperature_label").distinct()
    folder_pos = folders.withColumn(
        "folder_pos",
        (F.dense_rank().over(_by("chemistry", "temperature_label")) - 1).cast("int"),
    )
    file_pos = entries.select("path", "name", "chemistry", "temperature_label").withColumn(
        "file_pos",
        (F.row_number().over(_by(["chemistry", "temperature_label"], ["name", "path"])) - 1).cast("int"),
    )
    indexed = file_pos.join(folder_pos, ["chemistry", "temperature_label"])
    idx = F.concat(F.col("folder_pos").cast("string"), F.col("file_pos").cast("string")).cast("int")
    return indexed.where(F.col("name").endswith(".xlsx")).select(
        "path",
        "chemistry",
        "folder_pos",
        "file_pos",
        idx.alias("Idx"),
        "name",
        "temperature_label",
    )


def _by(part, order):
    from pyspark.sql import Window

    part = [part] if isinstance(part, str) else part
    order = [order] if isinstance(order, str) else order
    return Window.partitionBy(*part).orderBy(*order)


def cell_index_collisions(index: DataFrame) -> DataFrame:
    """(chemistry, Idx) pairs carried by two or more workbooks, with their sorted paths.

    A collision group is bounded by the number of ways to split Idx's digits,
    so collecting its paths is safe.
    """
    return (
        index.groupBy("chemistry", "Idx")
        .agg(F.count(F.lit(1)).alias("workbooks"), F.sort_array(F.collect_list("path")).alias("paths"))
        .where(F.col("workbooks") >= 2)
    )


def temperature_label_values(attributes: DataFrame) -> DataFrame:
    """Each distinct folder label read two ways: all its digits, and as a signed rounded number."""
    from cellcycles.functions.temperature import temperature_digits, temperature_signed

    labels = attributes.select(F.col("temperature_label").alias("label")).distinct()
    return labels.select(
        "label",
        temperature_digits("label").alias("digits_value"),
        temperature_signed("label").alias("signed_value"),
    )
