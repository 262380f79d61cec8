"""Jobs that predict: remaining life and charge, capacity without a label, and unusual cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcycles.operators import analysis, gold, prognosis
from cellcycles.operators.ageing import counted_cycles
from cellcycles.plans.pipeline import Pipeline
from cellcycles.plans.refresh import in_parallel
from cellcycles.sources import metadata

CLUSTER_FEATURES = [
    "CycleCurrent_Median", "CycleVoltage_Median", "CycleTemperatue_Max", "CycleTemperatue_Median", "CycleDuration",
]


def rul_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Cycles left to each battery, every 25 cycles of its life, from its capacity until then.

    Lifetimes are learned from the cells that the cycle log follows towards their end, and predicted for these and for the
    batteries of the profile runs.
    """
    pipe = Pipeline(spark, root)
    lines = pipe.source.run_metadata()
    fade = analysis.capacity_fade(metadata.battery_cycle_index(pipe.profile_index, lines), metadata.capacity_values(lines))
    logged = counted_cycles(pipe.source.life_cycles())
    cells = logged.select(F.col("cell_id").cast("string").alias("cell"), "cycle_no", F.col("discharge_ah").alias("capacity_ah"))
    return prognosis.remaining_life(cells.unionByName(fade.select(F.col("battery").alias("cell"), "cycle_no", "capacity_ah")))


def remaining_charge_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Charge left in each discharge run, every five minutes, from its readings until then."""
    return prognosis.remaining_charge(Pipeline(spark, root).deduped_profile_rows("discharge"))


def capacity_from_cycle_features(spark: SparkSession, root: str) -> DataFrame:
    """Capacity of each discharge run estimated from its summary, learned from the runs of other batteries."""
    pipe = Pipeline(spark, root)
    lines = pipe.source.run_metadata()
    runs = metadata.battery_cycle_index(pipe.profile_index, lines).where("Idx is not null")
    labels = runs.join(metadata.capacity_values(lines), "seq").select(F.col("Idx").alias("CycleNumber"), "battery", "capacity_ah")
    return prognosis.capacity_from_features(pipe.gold_discharge(), labels)


def cycle_feature_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Charge cycles and discharge cycles in groups of alike ones; the far ones of a group are unusual."""
    pipe = Pipeline(spark, root)
    summaries = [
        (gold.gold_charge_cycles, pipe.bronze_profile("charge")),
        (gold.gold_discharge_cycles, pipe.bronze_profile("discharge")),
    ]
    charge, discharge = in_parallel(lambda s: prognosis.cycle_clusters(s[0](s[1]), CLUSTER_FEATURES), summaries)
    return charge.unionByName(discharge)
