"""Spark jobs for lithium-ion battery test data.

Raw readings of profile runs (charge, discharge, impedance) and cell-test
workbooks are loaded into bronze tables, cleaned into silver tables and
reduced to one row of statistics per run in gold tables.  Quality reports,
degradation analyses, dashboard queries and streaming ingest work on the
same data.  Everything is a DataFrame transformation planned by Catalyst.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
