"""Structured Streaming jobs: ingest readings as they land and keep summaries current.

Every job writes through ``foreachBatch`` into folders partitioned by the
micro-batch id, overwriting only its own batch's partitions, so a batch that
is replayed after a failure replaces its earlier output instead of adding to
it.  Progress and operator state live in the query's checkpoint location.
"""
