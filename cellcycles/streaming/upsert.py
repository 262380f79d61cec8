"""Keep the charge and discharge cycle summaries current while readings stream in.

Each micro-batch appends its readings (stamped with their run) to a received
log partitioned by profile and groups of neighbouring run indexes, so its files
are few and large however many runs there are.  Runs that received readings are
recomputed over everything received so far — the log is read only for their
profile and groups, pruned by partition — and the recomputed summaries are
logged per batch.  The gold tables are then rewritten with the latest logged
summary of every run that has streamed in; rows of all other runs are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcycles.operators import gold
from cellcycles.operators.bronze import CHARGE_COLUMNS, DISCHARGE_COLUMNS
from cellcycles.plans.store import Store
from cellcycles.schemas import ALL_TABLES, columns
from cellcycles.streaming.sinks import BATCH_COLUMN, BatchLog

GOLD_TABLES = {"charge": "Gold_NASA_charge_cycles", "discharge": "Gold_NASA_discharge_cycles"}
_READINGS = {**CHARGE_COLUMNS, **DISCHARGE_COLUMNS}
GOLD_SCHEMAS = {
    profile: ", ".join(
        f"{c} {t}"
        for c, t in zip(columns(table), [part.strip().split(" ")[1] for part in ALL_TABLES[table][1].split(",")])
    )
    for profile, table in GOLD_TABLES.items()
}
RECEIVED_SCHEMA = (
    "Profile string, VoltageMeasured double, CurrentMeasured double, TemperatureMeasured double, "
    "CurrentCharge double, VoltageCharge double, CurrentLoad double, VoltageLoad double, Duration double, "
    "AmbientTemperature int, Idx int, RunGroup int"
)
# Runs of a profile whose readings share a folder of the received log.
RUNS_PER_GROUP = 1000
RECEIVED_PARTITIONS = ("Profile", "RunGroup")


def stamp_runs(batch: DataFrame, runs_dim: DataFrame) -> DataFrame:
    """Readings of charge and discharge files with bronze names, profile, ambient, run index and its group."""
    dim = runs_dim.where(F.col("Profile").isin(*GOLD_TABLES)).select(
        F.col("path").alias("source_path"), "Idx", "Profile", "AmbientTemperature"
    )
    return batch.join(dim, "source_path").select(
        "Profile",
        *[F.col(src).alias(dst) for src, dst in _READINGS.items()],
        "AmbientTemperature",
        "Idx",
        F.floor(F.col("Idx") / RUNS_PER_GROUP).cast("int").alias("RunGroup"),
    )


def recompute(received: DataFrame, touched: DataFrame, profile: str) -> DataFrame:
    """Summaries of the touched runs of ``profile`` over all their received readings.

    The received log is partitioned by profile and groups of runs, so Spark skips the folders of the
    other profile and can skip those of other groups.
    """
    mine = touched.where(F.col("Profile") == profile).select("RunGroup", "Idx")
    rows = received.where(F.col("Profile") == profile).join(mine, ["RunGroup", "Idx"], "left_semi")
    return (gold.gold_charge_cycles if profile == "charge" else gold.gold_discharge_cycles)(rows)


def start_gold_upsert(
    stream: DataFrame,
    runs_dim: DataFrame,
    received: BatchLog,
    summaries: dict[str, BatchLog],
    store: Store,
    checkpoint: str,
    available_now: bool = True,
):
    """Start the upsert query; ``runs_dim`` is the static run dimension (path, Idx, Profile, ambient).

    ``received`` is a log with ``RECEIVED_PARTITIONS``.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Each folder's readings are brought together first, or every task would write a file for every folder.
        stamped = stamp_runs(batch, runs_dim)
        received.write(stamped.hint("rebalance", *[F.col(c) for c in RECEIVED_PARTITIONS]), batch_id)
        everything = received.read(spark, RECEIVED_SCHEMA)
        arrived = everything.where(F.col(BATCH_COLUMN) == batch_id)
        touched = arrived.select("RunGroup", "Idx", "Profile").distinct().persist()
        for profile, table in GOLD_TABLES.items():
            summaries[profile].write(recompute(everything, touched, profile), batch_id)
            streamed = summaries[profile].latest(spark, ["CycleNumber"], GOLD_SCHEMAS[profile])
            store.ensure(table)
            kept = store.read(table).join(streamed.select("CycleNumber"), "CycleNumber", "left_anti")
            store.overwrite(table, streamed.unionByName(kept, allowMissingColumns=True))
        touched.unpersist()

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
