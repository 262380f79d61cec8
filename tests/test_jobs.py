"""Laws and failure cases of the jobs, on small tables built by the tests."""

from __future__ import annotations

import math
import os
from datetime import datetime

import pytest

from cellcycles.operators import gold
from cellcycles.operators.changes import table_change_rows
from cellcycles.operators.dashboards import dashboard_cycle_temperature
from cellcycles.plans import dashboards, tables
from cellcycles.plans.pipeline import Pipeline
from cellcycles.plans.store import Store
from tests.conftest import data_dir

SF = "sf0.01"


def root(folder=SF):
    return os.path.join(data_dir(), folder)


def write_tables(spark, folder, **frames):
    for name, (rows, schema) in frames.items():
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


FILES = "file_id bigint, path string, name string, size_bytes bigint, modified_at timestamp"
META = (
    "seq bigint, type string, start_time timestamp, ambient_temperature int, battery_id string, test_id int, "
    "filename string, capacity string, re string, rct string"
)
T0 = datetime(2021, 1, 1)


def tree(spark, tmp_path, types, files=2):
    listing_rows = [(i, f"profiles/data/{i:05d}.csv", f"{i:05d}.csv", 10, T0) for i in range(files)]
    listing_rows.append((99, "profiles/data/notes.txt", "notes.txt", 5, T0))
    meta = [(i, t, T0, 24, "B0001", i + 1, f"{i:05d}.csv", None, None, None) for i, t in enumerate(types)]
    return write_tables(spark, str(tmp_path), source_files=(listing_rows, FILES), run_metadata=(meta, META))


def test_unknown_profile_fails_before_writing(spark, tmp_path):
    folder = tree(spark, tmp_path, ["charge", "rest"], files=2)
    store = Store(spark, str(tmp_path / "store"), database="failing")
    with pytest.raises(Exception, match="unknown run profile"):
        tables.refresh_bronze_profiles(spark, folder, store)
    assert not store.exists("Bronze_NASA_charge")


def test_charge_summary_golden_row(spark):
    rows = [
        (3.5, 1.5, 6.0, 1.5, 4.5, 900.0),
        (3.75, 1.5, 8.0, 1.5, 4.5, 1800.0),
        (4.0, 1.0, 9.25, 1.0, 4.75, 3600.0),
        (4.25, 0.5, None, 0.5, 5.0, 5400.0),
    ]
    df = spark.createDataFrame(
        [(i, *r, "charge", 2, "00003.csv", 4) for i, r in enumerate(rows)],
        "Id bigint, VoltageMeasured double, CurrentMeasured double, TemperatureMeasured double, "
        "CurrentCharge double, VoltageCharge double, Duration double, Profile string, Idx int, FileName string, "
        "AmbientTemperature int",
    )
    got = tuple(gold.gold_charge_cycles(df).first())
    assert got == (2, 1.25, 4.5, 3.875, 1.25, 4.625, 6.0, 9.25, 8.0, 1.5, 4, "charge")


def test_cell_duration_cuts_to_whole_seconds(spark):
    df = spark.createDataFrame(
        [
            ("NMC", 0, datetime(2022, 3, 8, 0, 0, 0, 900000), 1.0, 3.0, 25.0, 35),
            ("NMC", 0, datetime(2022, 3, 8, 0, 30, 0, 100000), 1.0, 3.0, 26.0, 35),
        ],
        "Chemistry string, Idx int, Time timestamp, Current double, Voltage double, SurfaceTemperature double, "
        "Temperature int",
    )
    assert gold.gold_cell_cycles(df).first().CycleDuration == 0.5


def test_dashboard_keeps_the_first_400_cycles(spark):
    df = spark.createDataFrame([(i, 20.0 if i % 2 else -1.0) for i in range(900)], "CycleNumber int, CycleTemperatue_Max double")
    out = [r.CycleNumber for r in dashboard_cycle_temperature(df).collect()]
    assert len(out) == 400 and out == sorted(out) and out[0] == 1 and out[-1] == 799


def test_row_ids_are_unique(spark):
    df = tables.assign_row_ids(spark, root())
    raw = Pipeline(spark, root()).source.profile_samples()
    assert df.count() == raw.count() == df.select("Id").distinct().count()
    assert df.drop("Id").exceptAll(raw.select("source_path", "line_no", "ingested_at")).count() == 0


def test_dedup_is_idempotent(spark):
    from cellcycles.operators.quality import dedup_samples

    once = Pipeline(spark, root("odd")).dedup_samples()
    twice = dedup_samples(once)
    assert once.count() == twice.count() and once.exceptAll(twice).count() == 0


def test_silver_keeps_bronze_ids(spark):
    store = Store(spark, database="silver_law")
    tables.refresh_silver(spark, root("odd"), store)
    for t in ("charge", "discharge", "impedance"):
        b = store.read(f"Bronze_NASA_{t}").select("Id")
        s = store.read(f"Silver_NASA_{t}").select("Id")
        assert b.count() == s.count() and b.exceptAll(s).count() == 0


def test_full_refresh_reruns_to_the_same_rows(spark):
    store = Store(spark, database="rerun")
    first = {r.table_name: r.row_count for r in tables.full_refresh(spark, root("odd"), store).collect()}
    gold1 = _snapshot(store, "Gold_NASA_charge_cycles")
    second = {r.table_name: r.row_count for r in tables.full_refresh(spark, root("odd"), store).collect()}
    gold2 = store.read("Gold_NASA_charge_cycles")
    assert first == second and len(first) == 17
    assert gold1.count() == gold2.count() and gold1.exceptAll(gold2).count() == 0
    props = store.spark.sql(f"SHOW TBLPROPERTIES {store.name('Gold_NASA_charge_cycles')}").collect()
    assert ("quality", "gold") in [(r.key, r.value) for r in props]


def _snapshot(store, table):
    """The table's current rows, copied so later writes to the table do not change them."""
    rows = store.read(table).collect()
    return store.spark.createDataFrame(rows, store.read(table).schema)


def test_compaction_keeps_rows_and_switches_location(spark):
    store = Store(spark, database="compacting")
    tables.refresh_bronze_profiles(spark, root(), store)
    before = _snapshot(store, "Bronze_NASA_charge")
    loc = store.current_location("Bronze_NASA_charge")
    store.compact("Bronze_NASA_charge")
    after = store.read("Bronze_NASA_charge")
    assert before.count() == after.count() and before.exceptAll(after).count() == 0
    assert store.current_location("Bronze_NASA_charge") != loc
    store.compact("Bronze_NASA_charge")
    again = store.read("Bronze_NASA_charge")
    assert again.count() == before.count() and before.exceptAll(again).count() == 0


def _rank_ok(values, v, q, slack):
    s = sorted(values)
    lo = sum(1 for x in s if x < v) + 1
    hi = sum(1 for x in s if x <= v)
    target = q * len(s)
    return v in s and (lo - slack <= target <= hi + slack)


def test_changes_since_an_earlier_load(spark, tmp_path):
    """A run without earlier rows is inserted, one with later rows may be updated, and files and metadata are the same for both."""
    folder = tree(spark, tmp_path, ["charge"] * 4, files=4)
    early, late = datetime(2021, 1, 10), datetime(2021, 1, 20)
    names = "source_path string, line_no bigint, voltage_measured double, current_measured double, temperature_measured double, current_charge double, voltage_charge double, current_load double, voltage_load double, time double, ingested_at timestamp"
    rows = [(f"profiles/data/{f:05d}.csv", n, v, 1.0, 20.0, 1.0, 4.0, None, None, float(n), at) for f, n, v, at in [
        (0, 1, 4.0, early), (0, 2, float("nan"), early), (1, 1, 4.0, late), (2, 1, 4.0, early), (2, 2, 4.1, late),
        (3, 1, 4.0, early), (3, 1, 4.0, late),  # delivered again: the sum of currents changes
    ]]
    write_tables(spark, folder, profile_samples=(rows, names))
    found = {r.CycleNumber: r.change for r in dashboards.table_change_rows(spark, folder).collect()}
    assert found == {1: "insert", 2: "update", 3: "update"}
    assert dashboards.table_change_rows(spark, folder, "2021-02-01 00:00:00").count() == 0


def test_deleted_keys_are_changes(spark):
    old, new = (spark.createDataFrame(rows, "k int, x double") for rows in ([(1, 1.0), (2, None), (3, 2.0)], [(2, None), (3, 2.0 + 1e-12)]))
    assert [tuple(r) for r in table_change_rows(old, new, "k").collect()] == [(1, "delete")]
