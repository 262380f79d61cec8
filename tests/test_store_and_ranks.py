"""Medians and positions on cached input, and table writes that fail or overlap."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from cellcycles.operators.quantiles import exact_medians
from cellcycles.operators.ranking import ordinal
from cellcycles.plans import refresh
from cellcycles.plans.store import Store
from cellcycles.schemas import ALL_TABLES

ROWS = 300_000


@pytest.mark.parametrize("reuse", ["true", "false"])
@pytest.mark.parametrize("cached", [True, False])
def test_medians_and_positions_do_not_depend_on_the_plan(spark, cached, reuse):
    value = F.pmod(F.xxhash64("id"), F.lit(9973)).cast("double")
    df = spark.range(0, ROWS, 1, 16).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 300).alias("run"),
        F.xxhash64("id").alias("key"),
        F.when(F.col("id") % 50 == 7, float("nan")).when(F.col("id") % 50 != 8, value).alias("v"),
        F.lit(2.5).alias("same"),
    )
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        df = df.cache() if cached else df
        got = {r.run: str((r.m, r.s)) for r in exact_medians(df, ["run"], {"m": "v", "s": "same"}).collect()}
        medians = df.groupBy("run").agg(F.median("v").alias("m"), F.median("same").alias("s"))
        want = {r.run: str((r.m, r.s)) for r in medians.collect()}
        assert got == want
        ranks = ordinal(df, ["key"], "pos").agg(F.count_distinct("pos"), F.min("pos"), F.max("pos")).first()
        assert tuple(ranks) == (ROWS, 0, ROWS - 1)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
        df.unpersist()


def _rows(spark, n):
    table = "Gold_NASA_charge_cycles"
    one = spark.createDataFrame([tuple([None] * ALL_TABLES[table][1].count(",") + [None])], ALL_TABLES[table][1])
    return table, one.crossJoin(spark.range(n)).withColumn("CycleNumber", F.col("id").cast("int")).drop("id")


def test_failed_write_keeps_the_old_rows(spark, tmp_path):
    store = Store(spark, str(tmp_path), database="kept_rows")
    table, rows = _rows(spark, 3)
    store.overwrite(table, rows)
    broken = rows.withColumn("CycleNumber", F.raise_error(F.lit("made up for this test")).cast("int"))
    with pytest.raises(Exception, match="made up for this test"):
        store.overwrite(table, broken)
    assert store.read(table).count() == 3
    assert Store(spark, str(tmp_path), database="kept_rows").read(table).count() == 3


def test_overlapping_writes_return_their_own_rows(spark, tmp_path):
    table, _ = _rows(spark, 1)

    def write(n):
        store = Store(spark, str(tmp_path), database=f"writer_{n % 2}")
        return [store.overwrite(table, _rows(spark, n)[1]).count() for _ in range(3)]

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(write, range(1, 5))) == [[n] * 3 for n in range(1, 5)]


def test_rows_are_counted_while_they_are_written(spark, tmp_path, monkeypatch):
    store = Store(spark, str(tmp_path), database="counted")
    table, rows = _rows(spark, 3)
    store.declare(table)
    assert store.count(table) == 0
    store.overwrite(table, rows)
    with monkeypatch.context() as patched:
        patched.setattr(store, "read", None)  # the number is known without reading the table
        assert store.count(table) == 3
    store.append(table, rows)
    assert store.count(table) == 6 == store.compact(table) == store.count(table)
    store.overwrite(table, rows.where("CycleNumber IS NULL"))
    assert store.count(table) == 0
    other = Store(spark, str(tmp_path), database="counted")
    assert other.count(table) == 0


def test_reconciliation_reads_only_bronze_and_finds_lost_rows(spark, tmp_path, monkeypatch):
    store = Store(spark, str(tmp_path), database="reconciled")
    refresh.declare_tables(store)

    def write(table, column, *values):
        names = [f.name for f in store.read(table).schema]
        rows = spark.createDataFrame([tuple(v if c == column else None for c in names) for v in values], store.read(table).schema)
        store.overwrite(table, rows)

    write("Bronze_NASA_charge", "Idx", 1, 1, 2, None)
    write("Silver_NASA_charge", "Idx", 1, 1, 2, None)
    write("Gold_NASA_charge_cycles", "CycleNumber", 1, 2)
    write("Bronze_NASA_impedance", "Idx", 3, 4)
    write("Silver_NASA_impedance", "Idx", 3)
    opened, read = [], store.read
    monkeypatch.setattr(store, "read", lambda table: opened.append(table) or read(table))
    found = {r.bronze_table: tuple(r)[1:] for r in refresh.row_count_reconciliation(store).collect()}
    assert found.pop("Bronze_NASA_charge") == (4, 4, 2, 2, True)
    assert found.pop("Bronze_NASA_impedance") == (2, 1, 2, None, False)
    assert set(found.values()) == {(0, 0, 0, 0, True)}
    assert all(table.startswith("Bronze_") for table in opened)
