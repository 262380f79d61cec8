"""Readers for the lab's raw inputs: file listing, run metadata and sample rows."""

from cellcycles.sources.raw import RAW_TABLES, LabSource

__all__ = ["RAW_TABLES", "LabSource"]
