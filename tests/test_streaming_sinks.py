"""Micro-batch sinks are idempotent: a replayed batch replaces its own output."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cellcycles.plans.store import Store
from cellcycles.streaming import upsert
from cellcycles.streaming.ingest import PROFILE_SCHEMA


def test_many_runs_share_files_of_the_received_log(spark, tmp_path):
    runs = spark.range(300).selectExpr(
        "concat(id, '.csv') AS path", "cast(id AS int) AS Idx", "'charge' AS Profile", "24 AS AmbientTemperature"
    )
    names = [f.split(" ") for f in PROFILE_SCHEMA.split(", ")]
    values = {"source_path": "concat(id % 300, '.csv')", "line_no": "id", "ingested_at": "timestamp'2021-01-01'"}
    rows = spark.range(0, 1200, 1, 4).selectExpr(*(f"cast({values.get(c, 'id')} AS {kind}) AS {c}" for c, kind in names))
    rows.write.parquet(str(tmp_path / "landing"))
    received = upsert.BatchLog(str(tmp_path / "received"), upsert.RECEIVED_PARTITIONS)
    summaries = {p: upsert.BatchLog(str(tmp_path / p)) for p in upsert.GOLD_TABLES}
    store = Store(spark, str(tmp_path / "store"), database="many_runs")
    stream = spark.readStream.schema(PROFILE_SCHEMA).parquet(str(tmp_path / "landing"))
    upsert.start_gold_upsert(stream, runs, received, summaries, store, str(tmp_path / "checkpoint")).awaitTermination()
    found = {r.CycleNumber: r.CycleCurrent_Median for r in store.read(upsert.GOLD_TABLES["charge"]).collect()}
    assert found == {k: k + 450.0 for k in range(300)}
    assert len(list((tmp_path / "received").rglob("*.parquet"))) <= 8


def test_summaries_are_recomputed_from_files_of_their_own_profile(spark, tmp_path):
    runs = spark.createDataFrame(
        [(f"{i}.csv", i, ["charge", "discharge"][i % 2], 24) for i in range(6)],
        "path string, Idx int, Profile string, AmbientTemperature int",
    )
    names = [f.split(" ")[0] for f in PROFILE_SCHEMA.split(", ")]
    # Run 2 and 3 have only NULL readings, line 1 of every run comes twice, and 9.csv is no known run.
    lines = [(i, n, None if i in (2, 3) else float(i + n)) for i in (*range(6), 9) for n in (1, 1, 2)]
    values = [{"source_path": f"{i}.csv", "line_no": n, "current_measured": v, "ingested_at": datetime(2021, 1, 1)} for i, n, v in lines]
    received = upsert.BatchLog(str(tmp_path / "received"), upsert.RECEIVED_PARTITIONS)
    for batch in range(2):
        rows = spark.createDataFrame([tuple(v.get(c) for c in names) for v in values[batch::2]], PROFILE_SCHEMA)
        received.write(upsert.stamp_runs(rows, runs), batch)
    log = received.read(spark)
    per_file = log.groupBy(F.input_file_name()).agg(F.count_distinct("Profile").alias("profiles")).collect()
    assert {r.profiles for r in per_file} == {1}
    for profile, want in {"charge": {0: 4.0, 2: None, 4: 16.0}, "discharge": {1: 7.0, 3: None, 5: 19.0}}.items():
        found = upsert.recompute(log, log.select("RunGroup", "Idx", "Profile").distinct(), profile)
        assert {r.CycleNumber: r.CycleCurrent_Total for r in found.collect()} == want
