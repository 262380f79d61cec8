"""How batteries age: per discharge cycle, and as lifetimes of many cells.

Inputs of the per-cycle table have one row per run, and lifetimes one row per cell, so windows here are short.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcycles.functions.numeric import finite
from cellcycles.operators.analysis import END_OF_LIFE_AH
from cellcycles.operators.sizing import materialize

#: Cycles on each side of a knee that a line needs.
KNEE_SIDE = 10
#: What may shorten a cell's life, and the first cycles over which it is averaged.
AGEING_FACTORS = ["charge_min", "rest_min", "temp_max"]
FACTOR_CYCLES = 100


def battery_ageing(
    cycles: DataFrame, capacities: DataFrame, charge: DataFrame, rests: DataFrame, resistances: DataFrame, heating: DataFrame
) -> DataFrame:
    """One row per discharge run with all that is known of it and of what came before it.

    ``cycles`` are all runs of each battery in order; the others are results of ``capacity_values``, ``delivered_charge``,
    ``rest_periods``, ``resistance_trend`` and ``temperature_rise``.  Charge put in is that of the runs since the
    discharge before, and resistance that of the latest impedance run with a value.  What has no source is NULL.
    """
    resistance = resistances.select("seq", F.col("rct_ohm").alias("_rct"))
    delivered = charge.select("Idx", F.col("capacity_ah").alias("delivered_ah"))
    runs = cycles.select("battery", "seq", "type", "Idx", "run_no", "cycle_no")
    runs = runs.join(resistance, "seq", "left").join(delivered, "Idx", "left")
    earlier = Window.partitionBy("battery").orderBy("run_no").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("rct_ohm", F.last("_rct", ignorenulls=True).over(earlier))
    # A run before the n-th discharge, and after the one before, has n - 1 discharges so far.
    charged = runs.where(F.col("type") == "charge").groupBy("battery", (F.col("cycle_no") + 1).alias("cycle_no")).agg(
        (-F.sum("delivered_ah")).alias("charged_ah")
    )
    found = (
        runs.where(F.col("type") == "discharge")
        .join(charged, ["battery", "cycle_no"], "left")
        .join(capacities.select("seq", "capacity_ah"), "seq", "left")
        .join(rests.select(F.col("next_seq").alias("seq"), "rest_s"), "seq", "left")
        .join(heating.select("Idx", "peak_temp"), "Idx", "left")
    )
    efficiency = F.when(F.col("charged_ah") > 0, F.col("delivered_ah") / F.col("charged_ah"))
    return found.select(
        "battery", "seq", "cycle_no", "capacity_ah", "delivered_ah", "charged_ah", efficiency.alias("efficiency"), "rest_s",
        "rct_ohm", "peak_temp",
    )


def counted_cycles(life: DataFrame) -> DataFrame:
    """Rows of the cycle log with a measured capacity, exact repeats once."""
    return life.where(finite("discharge_ah").isNotNull()).distinct()


def cell_lives(counted: DataFrame, *more) -> DataFrame:
    """Per cell: ``eol_cycle``, the first cycle at or below the end-of-life capacity, if any, and ``observed_to``, that cycle
    or else the last one."""
    ended = F.min(F.when(F.col("discharge_ah") <= END_OF_LIFE_AH, F.col("cycle_no")))
    return counted.groupBy("cell_id").agg(
        ended.alias("eol_cycle"), F.coalesce(ended, F.max("cycle_no")).alias("observed_to"), *more
    )


def protocol_lifetime(life: DataFrame) -> DataFrame:
    """Median lifetime and mean charging time per charging protocol, and whether no other protocol is a better trade-off.

    Cells still running count as alive up to their last cycle (Kaplan-Meier), so they lengthen the estimate instead of
    being left out.  Cells without any protocol are.
    """
    counted = counted_cycles(life)
    name = F.nullif(F.upper(F.regexp_replace("protocol", r"\s", "")), F.lit(""))
    minutes = finite("charge_min")
    cells = cell_lives(
        counted, F.min(name).alias("protocol"), F.sum(minutes).alias("minutes"), F.count(minutes).alias("charges")
    ).where(F.col("protocol").isNotNull())

    # Cells by the cycle up to which they were observed; at risk are all that got there.
    ends = cells.groupBy("protocol", "observed_to").agg(F.count(F.lit(1)).alias("n"), F.count("eol_cycle").alias("ended"))
    by_cycle = Window.partitionBy("protocol").orderBy("observed_to")
    at_risk = F.sum("n").over(by_cycle.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    steps = ends.select("protocol", "observed_to", "ended", (1 - F.col("ended") / at_risk).alias("step"))
    survival = F.product("step").over(by_cycle.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    medians = steps.withColumn("alive", survival).where("ended > 0 and alive <= 0.5 + 1e-9")
    medians = medians.groupBy("protocol").agg(F.min("observed_to").alias("median_life"))

    found = cells.groupBy("protocol").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count("eol_cycle").alias("ended"),
        F.try_divide(F.sum("minutes"), F.sum("charges")).alias("charge_min"),
    ).join(medians, "protocol", "left")
    # One row per protocol from here on.
    longer = Window.orderBy(F.desc("median_life")).rangeBetween(Window.unboundedPreceding, -1)
    as_long = Window.partitionBy("median_life")
    beaten = (F.min("charge_min").over(longer) <= F.col("charge_min")) | (F.min("charge_min").over(as_long) < F.col("charge_min"))
    known = F.col("median_life").isNotNull() & F.col("charge_min").isNotNull()
    return found.select(
        "protocol", "cells", "ended", "median_life", "charge_min", F.when(known, ~F.coalesce(beaten, F.lit(False))).alias("best")
    )


def fade_knee(life: DataFrame) -> DataFrame:
    """The cycle from which each cell's capacity falls faster: where two straight lines fit its capacities best.

    Every cycle with at least ``KNEE_SIDE`` cycles up to it and after it is tried; of equally good ones, the first is taken.
    Knee and slopes are NULL where there is none, or where capacity falls no faster after it.  Both lines of every cycle come
    from running sums, so a cell's log is sorted once.
    """
    cell = Window.partitionBy("cell_id")
    x, y = F.col("cycle_no"), F.col("discharge_ah")
    # Measured from the cell's means, so that little is lost in differences of sums.
    rows = counted_cycles(life).select(
        "cell_id", "cycle_no", (x - F.avg(x).over(cell)).alias("x"), (y - F.avg(y).over(cell)).alias("y")
    )
    terms = {"n": "1D", "x": "x", "y": "y", "xx": "x * x", "xy": "x * y", "yy": "y * y"}
    cycles = rows.groupBy("cell_id", "cycle_no").agg(*(F.sum(F.expr(term)).alias(c) for c, term in terms.items()))
    up_to = cell.orderBy("cycle_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cycles = cycles.select(
        "cell_id",
        "cycle_no",
        F.row_number().over(cell.orderBy("cycle_no")).alias("before"),
        F.count(F.lit(1)).over(cell).alias("cycles"),
        F.sum("yy").over(cell).alias("spread"),
        *(F.sum(c).over(up_to).alias(f"{c}_0") for c in terms),
        *((F.sum(c).over(cell) - F.sum(c).over(up_to)).alias(f"{c}_1") for c in terms),
    )

    def line(side: int):
        """Slope and sum of squared residuals of the line on one side."""
        n, x, y, xx, xy, yy = (F.col(f"{c}_{side}") for c in terms)
        slope = (xy - x * y / n) / (xx - x * x / n)
        return slope, (yy - y * y / n) - slope * (xy - x * y / n)

    (slope_before, rest_before), (slope_after, rest_after) = line(0), line(1)
    allowed = (F.col("before") >= KNEE_SIDE) & (F.col("cycles") - F.col("before") >= KNEE_SIDE)
    tried = cycles.select(
        "cell_id",
        "cycles",
        "spread",
        F.when(allowed, rest_before + rest_after).alias("rest"),
        F.when(allowed, F.struct("cycle_no", slope_before.alias("slope_before"), slope_after.alias("slope_after"))).alias("knee"),
    )
    # Sums count as equal within a relative 1e-9, or within what rounding leaves of a perfect fit.
    least = F.min("rest").over(cell) * (1 + 1e-9) + F.col("spread") * 1e-14
    tried = tried.withColumn("best", F.when(F.col("rest") <= least, F.col("knee")))
    best = tried.groupBy("cell_id", "cycles").agg(F.min("best").alias("knee"))
    faster = F.col("knee.slope_after") < F.col("knee.slope_before")
    return best.select(
        "cell_id",
        "cycles",
        F.when(faster, F.col("knee.cycle_no")).alias("knee_cycle"),
        F.when(faster, F.col("knee.slope_before")).alias("slope_before"),
        F.when(faster, F.col("knee.slope_after")).alias("slope_after"),
    )


def factor_effects(life: DataFrame, steps: int = 40) -> DataFrame:
    """How strongly each of ``AGEING_FACTORS`` shortens cell life (a hazard ratio above 1) or lengthens it.

    Proportional hazards (Cox) over the cells' mean factors in their first cycles, per standard deviation; cells still running
    count as at risk up to their last cycle, and cells without one of the factors are left out.  Effects are NULL if a factor is
    the same for all cells, or if the likelihood has no single finite maximum, as when one factor alone tells which cell ends next.
    """
    early = [F.avg(F.when(F.col("cycle_no") <= FACTOR_CYCLES, finite(c))).alias(c) for c in AGEING_FACTORS]
    cells = materialize(cell_lives(counted_cycles(life), *early).dropna(subset=AGEING_FACTORS))
    spread = [f(c).alias(f"{k}_{c}") for c in AGEING_FACTORS for k, f in (("mean", F.avg), ("sd", F.stddev_pop))]
    whole = cells.agg(F.count(F.lit(1)).alias("cells"), F.count("eol_cycle").alias("ended"), *spread).first()
    means, sds = ([whole[f"{k}_{c}"] or 0.0 for c in AGEING_FACTORS] for k in ("mean", "sd"))
    effects = None
    if whole.ended and all(sd > 1e-12 * abs(mean) for mean, sd in zip(means, sds)):
        z = [((F.col(c) - mean) / sd).alias(c) for c, mean, sd in zip(AGEING_FACTORS, means, sds)]
        effects = _highest_likelihood(cells.select("observed_to", F.col("eol_cycle").isNotNull().alias("ended"), *z), steps)
    effects = [None] * len(AGEING_FACTORS) if effects is None else [float(b) for b in effects]
    rows = [(c, b, whole.cells, whole.ended) for c, b in zip(AGEING_FACTORS, effects)]
    found = life.sparkSession.createDataFrame(rows, "factor string, effect double, cells bigint, ended bigint")
    return found.select("factor", "effect", F.exp("effect").alias("hazard_ratio"), "cells", "ended")


def _highest_likelihood(cells: DataFrame, steps: int) -> np.ndarray | None:
    """Newton's method on the partial likelihood; None if it has no single finite maximum.

    Each step sums the cells by the cycle up to which they were observed, and these few rows from the last cycle down.
    """
    size = len(AGEING_FACTORS)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    z = [F.col(c) for c in AGEING_FACTORS]
    later = Window.orderBy(F.desc("observed_to")).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def likelihood(b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        score = sum((float(w) * v for w, v in zip(b, z)), F.lit(0.0))
        hazard = F.exp(score)
        ends = cells.groupBy("observed_to").agg(
            F.count_if("ended").alias("d"),
            F.sum(F.when(F.col("ended"), score).otherwise(0.0)).alias("score"),
            *(F.sum(F.when(F.col("ended"), v).otherwise(0.0)).alias(f"z{i}") for i, v in enumerate(z)),
            F.sum(hazard).alias("h"),
            *(F.sum(hazard * v).alias(f"h{i}") for i, v in enumerate(z)),
            *(F.sum(hazard * z[i] * z[j]).alias(f"h{i}{j}") for i, j in pairs),
        )
        sums = ["h", *(f"h{i}" for i in range(size)), *(f"h{i}{j}" for i, j in pairs)]
        risk = ends.select("d", "score", *(f"z{i}" for i in range(size)), *(F.sum(c).over(later).alias(c) for c in sums))
        risk = risk.where("d > 0")
        found = risk.agg(
            F.sum(F.expr("score - d * ln(h)")).alias("value"),
            *(F.sum(F.expr(f"z{i} - d * h{i} / h")).alias(f"g{i}") for i in range(size)),
            *(F.sum(F.expr(f"d * (h{i}{j} / h - h{i} / h * h{j} / h)")).alias(f"c{i}{j}") for i, j in pairs),
        ).first()
        curvature = np.array([[found[f"c{min(i, j)}{max(i, j)}"] for j in range(size)] for i in range(size)])
        return found.value, np.array([found[f"g{i}"] for i in range(size)]), curvature

    b = np.zeros(size)
    value, slope, curvature = likelihood(b)
    flat = 1e-10 * np.trace(curvature)
    for _ in range(steps):
        if not np.isfinite(curvature).all() or np.linalg.eigvalsh(curvature)[0] <= flat:
            return None  # no bend in some direction: the maximum lies at infinity, or on a whole line
        step = np.linalg.solve(curvature, slope)
        if np.abs(step).max() < 1e-10:
            return b + step
        new = likelihood(b + step)
        while not new[0] >= value - 1e-9 * abs(value):  # too far, or not a number
            step = step / 2
            new = likelihood(b + step)
        b = b + step
        value, slope, curvature = new
    return None
