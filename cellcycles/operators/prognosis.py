"""Predictions for batteries: remaining life, remaining charge, capacity without a label, and groups of alike cycles.

Features come from a few rows per run or per 25 cycles, so models see far fewer rows than there are readings.  Each
prediction says whether its battery or run was kept out of training (``held_out``), so errors can be measured on those.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import AFTSurvivalRegression, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcycles.functions.numeric import finite
from cellcycles.operators.analysis import END_OF_LIFE_AH, charge_by_time
from cellcycles.operators.sizing import materialize

#: Cycles between two predictions of remaining life, and over which capacity is averaged.
LIFE_STEP = 25
#: Seconds between two predictions of remaining charge.
CHARGE_STEP_S = 300.0
CLUSTERS = 4


def held_out(*key: str):
    """Whether a row's battery or run belongs to the third that no model learns from."""
    return F.pmod(F.crc32(F.concat_ws("/", *key)), F.lit(3)) == 1


def _assembled(rows: DataFrame, features: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="features").transform(rows)


def life_checkpoints(history: DataFrame) -> DataFrame:
    """What is known of each cell every ``LIFE_STEP`` cycles, from no later cycle, and how long it went on.

    ``history``: cell, cycle_no and capacity_ah.  ``remaining`` are the cycles to the first at or below the end-of-life capacity,
    or with ``ended`` 0 the cycles that it has run since.
    """
    rows = history.select("cell", "cycle_no", finite("capacity_ah").alias("capacity_ah")).where("capacity_ah > 0")
    lives = rows.groupBy("cell").agg(
        F.min(F.when(F.col("capacity_ah") <= END_OF_LIFE_AH, F.col("cycle_no"))).alias("eol"), F.max("cycle_no").alias("last")
    )
    point = (F.ceil(F.col("cycle_no") / LIFE_STEP) * LIFE_STEP).cast("int").alias("cycle_no")
    blocks = rows.groupBy("cell", point).agg(F.avg("capacity_ah").alias("capacity_ah"))
    so_far = Window.partitionBy("cell").orderBy("cycle_no")
    blocks = blocks.select(
        "*",
        (F.col("capacity_ah") - F.lag("capacity_ah").over(so_far)).alias("recent_fade"),
        (F.col("capacity_ah") - F.first("capacity_ah").over(so_far)).alias("total_fade"),
        F.log("cycle_no").alias("log_cycle"),
    )
    # The last block may not be full, so it has no prediction of its own unless it is.
    end = F.coalesce("eol", "last")
    known = blocks.join(lives, "cell").where(F.col("recent_fade").isNotNull() & (F.col("cycle_no") <= end))
    left = F.greatest(end - F.col("cycle_no"), F.lit(0)).cast("double")
    return known.select(*blocks.columns, left.alias("remaining"), F.col("eol").isNotNull().cast("double").alias("ended"))


def remaining_life(history: DataFrame) -> DataFrame:
    """Predicted cycles to end of life for each cell at each of its checkpoints.

    The model is a Weibull regression of lifetimes, in which cells that still run count as living at least so long.
    ``remaining`` is what came true; NULL for cells still running.  Without any ended cell to learn from, predictions are NULL.
    """
    points = materialize(life_checkpoints(history).withColumn("held_out", held_out("cell")))
    features = ["capacity_ah", "recent_fade", "total_fade", "log_cycle"]
    training = points.where("not held_out and remaining > 0")
    if training.where("ended = 1").isEmpty():
        predicted = points.withColumn("median", F.lit(None).cast("double"))
    else:
        model = AFTSurvivalRegression(labelCol="remaining", censorCol="ended", quantileProbabilities=[0.5], maxIter=60)
        fitted = model.fit(_assembled(training, features))
        # The median of a Weibull lifetime, from its scale and shape.
        half = math.log(2) ** fitted.scale
        predicted = fitted.transform(_assembled(points, features)).withColumn("median", F.col("prediction") * half)
    return predicted.select(
        "cell",
        "cycle_no",
        "capacity_ah",
        F.col("median").alias("remaining_pred"),
        F.when(F.col("ended") == 1, F.col("remaining")).cast("int").alias("remaining"),
        "held_out",
    )


def remaining_charge(readings: DataFrame) -> DataFrame:
    """Predicted charge (Ah) left in each discharge run, every five minutes of it, from its readings until then.

    ``readings`` are deduplicated rows of discharge runs.  A forest learns from two thirds of the runs; with no run among those, predictions are NULL.
    """
    steps = charge_by_time(readings, CHARGE_STEP_S)
    so_far = Window.partitionBy("path").orderBy("step")
    steps = steps.select(
        "path",
        "Idx",
        ((F.col("step") + 1) * CHARGE_STEP_S).alias("elapsed_s"),
        F.sum("charge_ah").over(so_far).alias("delivered_ah"),
        "voltage",
        "current",
        (F.col("voltage") - F.coalesce(F.lag("voltage").over(so_far), F.col("voltage"))).alias("voltage_change"),
        F.sum("charge_ah").over(Window.partitionBy("path")).alias("total_ah"),
    )
    points = steps.withColumn("remaining_ah", F.col("total_ah") - F.col("delivered_ah")).withColumn("held_out", held_out("path"))
    points = materialize(points)
    features = ["elapsed_s", "delivered_ah", "voltage", "current", "voltage_change"]
    training = points.where("not held_out")
    if training.isEmpty():
        predicted = points.withColumn("prediction", F.lit(None).cast("double"))
    else:
        forest = RandomForestRegressor(labelCol="remaining_ah", numTrees=30, maxDepth=8, seed=5)
        predicted = forest.fit(_assembled(training, features)).transform(_assembled(points, features))
    return predicted.select(
        "path", "Idx", "elapsed_s", "delivered_ah", F.col("prediction").alias("remaining_pred"), "remaining_ah", "held_out"
    )


def capacity_from_features(gold_discharge: DataFrame, labels: DataFrame, folds: int = 3) -> DataFrame:
    """Capacity of each discharge run, estimated from its summary; for runs without a label, too.

    ``labels``: CycleNumber, battery and capacity_ah.  Each battery is in one of ``folds`` parts, and estimated by a model of the
    others (``held_out``); where the others have no label, the model has seen it.  Without any label, estimates are NULL.
    """
    current = -F.col("CycleCurrent_Median")
    rows = gold_discharge.join(labels, "CycleNumber", "left").select(
        "CycleNumber",
        "battery",
        finite("capacity_ah").alias("capacity_ah"),
        F.pmod(F.crc32(F.coalesce("battery", F.lit(""))), F.lit(folds)).cast("int").alias("fold"),
        (current * F.col("CycleDuration")).alias("charge"),
        F.col("CycleDuration").cast("double").alias("duration"),
        F.col("CycleVoltage_Median").alias("voltage"),
        F.col("CycleTemperatue_Median").alias("temperature"),
    )
    features = ["charge", "duration", "voltage", "temperature"]
    rows = materialize(rows.select("*", *(finite(c).isNotNull().alias(f"has_{c}") for c in features)))
    usable = " and ".join(f"has_{c}" for c in features)
    known = rows.where(usable)
    parts = [rows.where(f"not ({usable})").select("CycleNumber", F.lit(None).cast("double").alias("prediction"), F.lit(False).alias("held_out"))]
    sizes = {r.fold: r["count"] for r in known.where("capacity_ah is not null").groupBy("fold").count().collect()}
    for fold in range(folds):
        apart = any(sizes.get(other) for other in range(folds) if other != fold)
        training = known.where("capacity_ah is not null")
        training = training.where(F.col("fold") != fold) if apart else training
        own = _assembled(known.where(F.col("fold") == fold), features)
        if sizes:
            # A little shrinking keeps a few labels from fixing five numbers.
            model = LinearRegression(labelCol="capacity_ah", regParam=1e-4, solver="normal")
            own = model.fit(_assembled(training, features)).transform(own)
        else:
            own = own.withColumn("prediction", F.lit(None).cast("double"))
        parts.append(own.select("CycleNumber", "prediction", F.lit(apart).alias("held_out")))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return rows.select("CycleNumber", "battery", "capacity_ah").join(every, "CycleNumber").select(
        "CycleNumber", "battery", F.col("prediction").alias("capacity_pred"), "capacity_ah", "held_out"
    )


def cycle_clusters(gold: DataFrame, features: list[str], clusters: int = CLUSTERS, rounds: int = 30) -> DataFrame:
    """Cycles of one profile in groups of alike ones, with the distance of each from the middle of its group.

    Features are measured from their median in units of their middle half's width, so single odd readings don't set the scale.
    Groups start at quantiles of the features and are numbered by size, so the same rows give the same groups.  Missing features
    count as the median.
    """
    values = gold.select("CycleNumber", "Profile", *(finite(F.col(c).cast("double")).alias(c) for c in features))
    marks = [0.25, 0.5, 0.75]
    quartiles = values.agg(*(F.percentile(c, F.array(*map(F.lit, marks))).alias(c) for c in features)).first()

    def scaled(c: str):
        low, middle, high = quartiles[c] or (0.0, 0.0, 0.0)
        # At most 10 widths, so that one broken run is no group of its own.
        apart = (F.col(c) - middle) / ((high - low) or 1.0)
        return F.coalesce(F.greatest(F.least(apart, F.lit(10.0)), F.lit(-10.0)), F.lit(0.0)).alias(c)

    points = materialize(values.select("CycleNumber", "Profile", *map(scaled, features)))
    starts = [(k + 0.5) / clusters for k in range(clusters)]
    first = points.agg(*(F.percentile(c, F.array(*map(F.lit, starts))).alias(c) for c in features)).first()
    centres = [[(first[c] or [0.0] * clusters)[k] for c in features] for k in range(clusters)]

    def nearest(centres: list[list[float]]):
        away = [sum(((F.col(c) - at) ** 2 for c, at in zip(features, centre)), F.lit(0.0)) for centre in centres]
        return F.array_min(F.array(*(F.struct(F.sqrt(d).alias("distance"), F.lit(k).alias("k")) for k, d in enumerate(away))))

    for _ in range(rounds):
        means = points.groupBy(nearest(centres)["k"].alias("k")).agg(*(F.avg(c).alias(c) for c in features)).collect()
        moved = list(centres)
        for row in means:
            moved[row.k] = [round(row[c], 9) for c in features]  # the order of a sum doesn't show in nine digits
        if moved == centres:
            break
        centres = moved
    found = points.select("CycleNumber", "Profile", nearest(centres).alias("near"))
    sizes = found.groupBy("near.k").agg(F.count(F.lit(1)).alias("cycles"))
    sizes = sizes.withColumn("cluster", F.row_number().over(Window.orderBy(F.desc("cycles"), "k")))  # a row per group
    found = found.select("CycleNumber", "Profile", F.col("near.k").alias("k"), F.col("near.distance").alias("distance"))
    return found.join(F.broadcast(sizes), "k").select("CycleNumber", "Profile", "cluster", "cycles", "distance")
