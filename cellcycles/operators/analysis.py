"""Run-level analyses of the readings: capacity, heating, phases, ageing.

Per-file statistics are partial aggregates.  Integrals over consecutive
readings use ``with_previous``, which walks a file in blocks so a very long
logger file is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcycles.functions.complex import complex_parts_lenient, magnitude
from cellcycles.functions.numeric import nan_to_null, valid_number
from cellcycles.operators.quantiles import exact_medians
from cellcycles.operators.sequences import with_previous

# Seconds of elapsed time per block when walking a run in time order.
TIME_BLOCK_S = 6 * 3600.0
# Rated capacity of the profile cells and their end-of-life limit (30 % fade), Ah.
RATED_CAPACITY_AH = 2.0
END_OF_LIFE_AH = 1.4
# Charge phases: constant current until this voltage, constant voltage until this current.
CC_END_VOLTAGE = 4.2
CV_TAPER_CURRENT = 0.02
# Discharge cut-off voltage.
DISCHARGE_CUTOFF_V = 2.7
# Order of a workbook's rows; what follows time and row number only breaks ties, so that the order is total.
CELL_ROW_ORDER = [
    "test_time_s", "row_no", "ingested_at", "current_a", "voltage_v", "step_index", "step_time_s", "surface_temp_degc", "date_time",
    "manufacturer",
]
# Readings of an impedance run this many times above its median magnitude are faults.
IMPEDANCE_OUTLIER = 10


def _trapezoid(dt, a, b):
    """Charge (Ah) delivered between two readings of current a and b, dt seconds apart."""
    return dt * (-(a + b) / 2) / 3600


def _walked(rows: DataFrame) -> DataFrame:
    """Readings with time ``t``, current ``i``, voltage ``v`` and power ``p``, and those of the reading before in time.

    ``rows``: deduplicated readings with Idx and seq of their run; readings without one of the values are left out.
    """
    kept = rows.where(valid_number("time") & valid_number("current_measured") & valid_number("voltage_measured"))
    kept = kept.select(
        "source_path",
        "Idx",
        "seq",
        "line_no",
        F.col("time").alias("t"),
        F.col("current_measured").alias("i"),
        F.col("voltage_measured").alias("v"),
    ).withColumn("p", F.col("i") * F.col("v"))
    return with_previous(
        kept, ["source_path"], ["t", "line_no"], ["t", "i", "v", "p"], block=F.floor(F.col("t") / TIME_BLOCK_S)
    )


def _pair_charge():
    """Charge delivered since the reading before."""
    return _trapezoid(F.col("t") - F.col("prev_t"), F.col("i"), F.col("prev_i"))


def delivered_charge(rows: DataFrame) -> DataFrame:
    """Readings, charge (Ah) and energy (Wh) delivered per file by the trapezoid rule; negative while charging."""
    energy = _trapezoid(F.col("t") - F.col("prev_t"), F.col("p"), F.col("prev_p"))
    return _walked(rows).groupBy("source_path", "Idx", "seq").agg(
        F.count(F.lit(1)).alias("samples"),
        F.coalesce(F.sum(_pair_charge()), F.lit(0.0)).alias("capacity_ah"),
        F.coalesce(F.sum(energy), F.lit(0.0)).alias("energy_wh"),
    )


def discharge_capacity(rows: DataFrame, capacities: DataFrame) -> DataFrame:
    """Charge and energy of each discharge file, with the label of its metadata line.

    ``capacities``: seq with capacity_ah, the label.
    """
    labels = capacities.select("seq", F.col("capacity_ah").alias("label_ah"))
    return delivered_charge(rows).join(labels, "seq", "left").select(
        F.col("source_path").alias("path"), "Idx", "samples", "capacity_ah", "energy_wh", "label_ah"
    )


def incremental_capacity(rows: DataFrame, steps_per_volt: int = 20) -> DataFrame:
    """Charge delivered per voltage step of each file; its peaks move and shrink as a battery ages.

    The charge between two readings counts for the step of the earlier one.
    """
    step = F.floor(F.col("prev_v") * steps_per_volt).alias("step")
    curve = _walked(rows).where(F.col("prev_t").isNotNull()).groupBy("source_path", "Idx", step).agg(
        F.sum(_pair_charge()).alias("charge_ah")
    )
    per_volt = (F.col("charge_ah") / (1 / steps_per_volt)).alias("ah_per_v")
    return curve.select(F.col("source_path").alias("path"), "Idx", "step", "charge_ah", per_volt)


def charge_by_time(rows: DataFrame, step_s: float) -> DataFrame:
    """Charge delivered per ``step_s`` seconds of each file, with the last voltage and current of each step.

    The charge between two readings counts for the step of the later one.
    """
    step = F.floor(F.col("t") / step_s).alias("step")
    last = F.max(F.struct("t", "line_no", "v", "i"))
    return _walked(rows).groupBy(F.col("source_path").alias("path"), "Idx", step).agg(
        F.coalesce(F.sum(_pair_charge()), F.lit(0.0)).alias("charge_ah"),
        last.getField("v").alias("voltage"),
        last.getField("i").alias("current"),
    )


def _cell_rows(samples: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Rows of indexed workbooks with time and current, exact repeats once, with the workbook's chemistry."""
    rows = samples.where(valid_number("test_time_s") & valid_number("current_a"))
    return rows.join(workbooks.select(F.col("path").alias("source_path"), "chemistry"), "source_path").distinct()


def _walked_cells(rows: DataFrame, carried: str) -> DataFrame:
    """Rows with ``test_time_s`` and ``carried`` of the row before in time."""
    return with_previous(
        rows,
        ["source_path"],
        CELL_ROW_ORDER,
        ["test_time_s", carried],
        block=F.floor(F.col("test_time_s") / TIME_BLOCK_S),
    )


def cell_discharge_capacity(samples: DataFrame, workbooks: DataFrame, specs: DataFrame) -> DataFrame:
    """Charge delivered by each workbook, against its chemistry's nominal capacity.

    ``samples``: raw cell rows of indexed workbooks; exact repeats collapse.
    ``workbooks``: path and chemistry of each indexed workbook.
    """
    rows = _cell_rows(samples, workbooks)
    walked = _walked_cells(rows, "current_a")
    dt = F.col("test_time_s") - F.col("prev_test_time_s")
    per_file = walked.groupBy("source_path", "chemistry").agg(
        F.coalesce(F.sum(_trapezoid(dt, F.col("current_a"), F.col("prev_current_a"))), F.lit(0.0)).alias("capacity_ah")
    )
    discharging = rows.where(F.col("current_a") < 0)
    medians = exact_medians(discharging, ["source_path"], {"_i_median": "current_a"})
    nominal = F.broadcast(specs.select("chemistry", F.col("nominal_capacity_ah").alias("nominal_ah")))
    return (
        per_file.join(medians, "source_path", "left")
        .join(nominal, "chemistry", "left")
        .select(
            F.col("source_path").alias("path"),
            "chemistry",
            "capacity_ah",
            "nominal_ah",
            (F.col("capacity_ah") / F.col("nominal_ah")).alias("capacity_ratio"),
            (F.abs(F.col("_i_median")) / F.col("nominal_ah")).alias("c_rate"),
        )
    )


def _rounded_rate():
    """Discharge rate rounded to the nearest half, ties upward."""
    return (F.floor(F.col("c_rate") * 2 + 0.5) / 2).alias("rate")


def rate_temperature_performance(
    samples: DataFrame, workbooks: DataFrame, specs: DataFrame, reference_temperature: int = 25
) -> DataFrame:
    """Capacity and specific energy per chemistry, chamber temperature and discharge rate, rounded to halves.

    ``workbooks``: path, chemistry and ``temperature`` of each indexed workbook.  ``retention`` is the capacity against that at
    the reference temperature with the same chemistry and rate; NULL where that is missing or 0.
    """
    measured = _cell_rows(samples, workbooks).where(valid_number("voltage_v"))
    walked = _walked_cells(measured.withColumn("power", F.col("current_a") * F.col("voltage_v")), "power")
    dt = F.col("test_time_s") - F.col("prev_test_time_s")
    energy = walked.groupBy(F.col("source_path").alias("path")).agg(
        F.sum(_trapezoid(dt, F.col("power"), F.col("prev_power"))).alias("energy_wh")
    )
    runs = cell_discharge_capacity(samples, workbooks, specs).where(F.col("c_rate").isNotNull())
    runs = runs.join(workbooks.select("path", "temperature"), "path").join(energy, "path", "left")
    found = runs.groupBy("chemistry", "temperature", _rounded_rate()).agg(
        F.count(F.lit(1)).alias("workbooks"),
        F.avg("capacity_ratio").alias("capacity_ratio"),
        F.avg(F.coalesce("energy_wh", F.lit(0.0))).alias("energy_wh"),
    )
    same = Window.partitionBy("chemistry", "rate")
    reference = F.max(F.when(F.col("temperature") == reference_temperature, F.col("capacity_ratio"))).over(same)
    return found.join(F.broadcast(specs.select("chemistry", "cell_weight_kg")), "chemistry").select(
        "chemistry",
        "temperature",
        "rate",
        "workbooks",
        "capacity_ratio",
        (F.col("energy_wh") / F.col("cell_weight_kg")).alias("energy_wh_kg"),
        F.try_divide("capacity_ratio", reference).alias("retention"),
    )


def discharge_voltages(samples: DataFrame, workbooks: DataFrame, specs: DataFrame, step: int = 5) -> DataFrame:
    """Mean voltage per chemistry, chamber temperature, discharge rate and depth of discharge, every ``step`` percent.

    ``workbooks``: path, chemistry and ``temperature`` of each indexed workbook.  A workbook gives a depth the voltage of its first
    row with at least so much of its charge delivered.  A sheet has at most 1,048,576 rows, so each is walked in one piece.
    """
    runs = cell_discharge_capacity(samples, workbooks, specs).where("capacity_ah > 0 and c_rate is not null")
    runs = runs.join(workbooks.select("path", "temperature"), "path")
    runs = runs.select(
        F.col("path").alias("source_path"), "chemistry", "temperature", _rounded_rate(), F.col("capacity_ah").alias("total")
    )
    order = Window.partitionBy("source_path").orderBy(*CELL_ROW_ORDER)
    dt = F.col("test_time_s") - F.lag("test_time_s").over(order)
    rows = _cell_rows(samples, workbooks).withColumn("pair", _trapezoid(dt, F.col("current_a"), F.lag("current_a").over(order)))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("charge", F.coalesce(F.sum("pair").over(so_far), F.lit(0.0)))
    # Only rows with a voltage can give one, so the most that was reached before is that of such rows.
    measured = F.when(valid_number("voltage_v"), F.col("charge"))
    rows = rows.withColumn("reached", F.max(measured).over(order.rowsBetween(Window.unboundedPreceding, -1)))
    rows = rows.where(measured.isNotNull() & (F.col("reached").isNull() | (F.col("charge") > F.col("reached"))))
    rows = rows.select("source_path", "voltage_v", "charge", "reached").join(runs, "source_path")

    def first_at(depth):
        due = depth / 100 * F.col("total")
        return (due <= F.col("charge")) & (F.col("reached").isNull() | (due > F.col("reached")))

    depths = F.filter(F.array(*map(F.lit, range(step, 100, step))), first_at)
    return rows.select("chemistry", "temperature", "rate", F.explode(depths).alias("depth"), "voltage_v").groupBy(
        "chemistry", "temperature", "rate", "depth"
    ).agg(F.count(F.lit(1)).alias("workbooks"), F.avg("voltage_v").alias("voltage"))


def impedance_fit(samples: DataFrame, runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Electrolyte and charge-transfer resistance of each impedance run, from the circle along its measured spectrum.

    ``runs``: source_path, Idx and seq of impedance files; ``lines``: the metadata, whose own values stand beside.  The circle
    meets the real axis at the electrolyte resistance and, further on, at the sum of both.  Where it doesn't, or the readings lie on
    a line, both are NULL.
    """
    x, y = complex_parts_lenient(F.col("battery_impedance"))
    known = x.isNotNull() & y.isNotNull()
    rows = samples.join(runs.select("source_path"), "source_path").drop("ingested_at").distinct()
    rows = rows.select("source_path", F.when(known, x).alias("x"), F.when(known, y).alias("y"))
    rows = rows.withColumn("size", magnitude(F.col("x"), F.col("y")))
    medians = exact_medians(rows, ["source_path"], {"middle": "size"})
    counts = F.col("size") <= IMPEDANCE_OUTLIER * F.col("middle")
    rows = rows.join(medians, "source_path", "left").select("source_path", *(F.when(counts, F.col(c)).alias(c) for c in ("x", "y")))
    rows = rows.withColumn("square", F.expr("x * x + y * y"))
    # Least squares of square + d x + e y + f, by the readings' variances.
    sums = rows.groupBy("source_path").agg(
        F.count("x").alias("readings"),
        F.var_pop("x").alias("xx"),
        F.var_pop("y").alias("yy"),
        F.covar_pop("x", "y").alias("xy"),
        F.covar_pop("x", "square").alias("xs"),
        F.covar_pop("y", "square").alias("ys"),
        *(F.avg(c).alias(f"mean_{c}") for c in ("x", "y", "square")),
    )
    bend = F.expr("xx * yy - xy * xy")
    on_a_line = bend <= 1e-12 * F.expr("(xx + yy) * (xx + yy)")
    fit = sums.withColumn("bend", F.when(~on_a_line, bend)).select(
        "*", F.expr("(ys * xy - xs * yy) / bend").alias("d"), F.expr("(xs * xy - ys * xx) / bend").alias("e")
    )
    inside = F.expr("d * d / 4 + mean_square + d * mean_x + e * mean_y")
    fit = fit.withColumn("half", F.when(inside >= 0, F.sqrt(inside)))
    labels = lines.select("seq", *(complex_parts_lenient(F.col(c))[0].alias(f"{c}_ohm") for c in ("re", "rct")))
    return fit.join(runs, "source_path").join(labels, "seq", "left").select(
        F.col("source_path").alias("path"),
        "Idx",
        "readings",
        F.expr("-d / 2 - half").alias("re_fit"),
        F.expr("2 * half").alias("rct_fit"),
        "re_ohm",
        "rct_ohm",
    )


def temperature_rise(rows: DataFrame) -> DataFrame:
    """Heating of each run above its first reading and above the chamber."""
    kept = rows.where(valid_number("time") & valid_number("temperature_measured"))
    per_file = kept.groupBy("source_path", "Idx", "Profile", "AmbientTemperature").agg(
        F.min(F.struct("time", "line_no", "temperature_measured")).getField("temperature_measured").alias("start_temp"),
        F.max("temperature_measured").alias("peak_temp"),
    )
    return per_file.select(
        F.col("source_path").alias("path"),
        "Idx",
        F.col("Profile").alias("profile"),
        "start_temp",
        "peak_temp",
        (F.col("peak_temp") - F.col("start_temp")).alias("rise"),
        (F.col("peak_temp") - F.col("AmbientTemperature")).alias("over_ambient"),
    )


def end_of_discharge_time(rows: DataFrame) -> DataFrame:
    """First time below the cut-off voltage, lowest voltage and run length of each discharge file."""
    kept = rows.where(valid_number("time"))
    v = F.col("voltage_measured")
    return kept.groupBy("source_path", "Idx").agg(
        F.min(F.when(~F.isnan(v) & (v < DISCHARGE_CUTOFF_V), F.col("time"))).alias("eod_s"),
        F.min(nan_to_null(v)).alias("min_voltage"),
        F.max("time").alias("total_s"),
    ).withColumnRenamed("source_path", "path")


def charge_cc_cv_split(rows: DataFrame) -> DataFrame:
    """Constant-current and constant-voltage phases of each charge file.

    The taper is reached when a reading after the end of the constant-current
    phase has a current at or below the taper current; that equals comparing
    the last such reading's time with the phase end, so one pass suffices.
    """
    kept = rows.where(valid_number("time"))
    v, i, t = F.col("voltage_measured"), F.col("current_measured"), F.col("time")
    per_file = kept.groupBy("source_path", "Idx").agg(
        F.min(F.when(~F.isnan(v) & (v >= CC_END_VOLTAGE), t)).alias("cc_end_s"),
        F.max(t).alias("total_s"),
        F.max(F.when(~F.isnan(i) & (i <= CV_TAPER_CURRENT), t)).alias("_last_taper"),
    )
    reached = F.when(F.col("cc_end_s").isNull(), F.lit(False)).otherwise(
        F.coalesce(F.col("_last_taper") > F.col("cc_end_s"), F.lit(False))
    )
    return per_file.select(
        F.col("source_path").alias("path"),
        "Idx",
        "cc_end_s",
        "total_s",
        (F.col("total_s") - F.col("cc_end_s")).alias("cv_s"),
        reached.alias("taper_reached"),
    )


def resample_run_grid(deduped: DataFrame, step_s: float = 60.0) -> DataFrame:
    """Mean readings of each file per ``step_s``-second bucket of elapsed time."""
    kept = deduped.where(valid_number("time") & (F.col("time") >= 0))
    return kept.groupBy("source_path", F.floor(F.col("time") / step_s).cast("bigint").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(nan_to_null("voltage_measured")).alias("voltage"),
        F.avg(nan_to_null("current_measured")).alias("current"),
        F.avg(nan_to_null("temperature_measured")).alias("temperature"),
    )


def capacity_fade(cycles: DataFrame, capacities: DataFrame) -> DataFrame:
    """State of health per discharge run of each battery, against its first measured capacity."""
    rows = (
        cycles.where(F.col("type") == "discharge")
        .join(capacities.select("seq", "capacity_ah"), "seq")
        .where(F.col("capacity_ah").isNotNull())
    )
    first = Window.partitionBy("battery").orderBy("cycle_no", "seq").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.select(
        "battery",
        "seq",
        "cycle_no",
        "capacity_ah",
        (F.col("capacity_ah") / F.first("capacity_ah").over(first)).alias("soh"),
        (100 * (1 - F.col("capacity_ah") / RATED_CAPACITY_AH)).alias("fade_pct"),
    )


def end_of_life_cycle(fade: DataFrame) -> DataFrame:
    """First discharge cycle at or below the end-of-life capacity, per battery."""
    order = F.struct("cycle_no", "seq")
    return fade.groupBy("battery").agg(
        F.count(F.lit(1)).alias("measured_cycles"),
        F.min_by("capacity_ah", order).alias("first_capacity_ah"),
        F.max_by("capacity_ah", order).alias("last_capacity_ah"),
        F.min(F.when(F.col("capacity_ah") <= END_OF_LIFE_AH, F.col("cycle_no"))).cast("int").alias("eol_cycle"),
    )


def rul_linear_extrapolation(fade: DataFrame, min_points: int = 3) -> DataFrame:
    """Remaining cycles until the straight-line capacity trend reaches end of life."""
    fit = fade.groupBy("battery").agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope("capacity_ah", "cycle_no").alias("slope"),
        F.regr_intercept("capacity_ah", "cycle_no").alias("intercept"),
        F.max("cycle_no").cast("int").alias("last_cycle"),
    )
    fit = fit.where(F.col("points") >= min_points)
    est = F.when(F.col("slope") < 0, (F.lit(END_OF_LIFE_AH) - F.col("intercept")) / F.col("slope"))
    return fit.select(
        "battery",
        "points",
        "slope",
        "intercept",
        est.alias("eol_cycle_est"),
        "last_cycle",
        (est - F.col("last_cycle")).alias("remaining_cycles"),
    )


def capacity_fade_fit(fade: DataFrame, min_points: int = 3) -> DataFrame:
    """Exponential fade C(n) = C0 * exp(-k n) per battery, fitted by least squares on log capacity.

    Also reports the cycle at which the fitted curve reaches end of life.
    """
    pts = fade.where(F.col("capacity_ah") > 0).withColumn("_ln", F.log(F.col("capacity_ah")))
    fit = pts.groupBy("battery").agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope("_ln", "cycle_no").alias("_b"),
        F.regr_intercept("_ln", "cycle_no").alias("_a"),
        F.regr_r2("_ln", "cycle_no").alias("r2_log"),
        F.max("cycle_no").cast("int").alias("last_cycle"),
    ).where(F.col("points") >= min_points)
    k = -F.col("_b")
    eol = F.when(k > 0, (F.col("_a") - F.log(F.lit(END_OF_LIFE_AH))) / k)
    return fit.select(
        "battery",
        "points",
        F.exp("_a").alias("c0_ah"),
        k.alias("fade_rate"),
        "r2_log",
        eol.alias("eol_cycle_est"),
        "last_cycle",
        (eol - F.col("last_cycle")).alias("remaining_cycles"),
    )


def resistance_trend(cycles: DataFrame) -> DataFrame:
    """Electrolyte and charge-transfer resistance per impedance run, and growth since the first."""
    rows = cycles.where(F.col("type") == "impedance")
    re_ohm, _ = complex_parts_lenient(F.col("re"))
    rct_ohm, _ = complex_parts_lenient(F.col("rct"))
    rows = rows.select("battery", "seq", "cycle_no", "run_no", re_ohm.alias("re_ohm"), rct_ohm.alias("rct_ohm"))
    first = Window.partitionBy("battery").orderBy("run_no").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    base = F.first("rct_ohm", ignorenulls=True).over(first)
    return rows.select("battery", "seq", "cycle_no", "re_ohm", "rct_ohm", (F.col("rct_ohm") - base).alias("growth"))


def rest_periods(cycles: DataFrame, file_index: DataFrame, samples: DataFrame) -> DataFrame:
    """Seconds between the end of each run and the start of the battery's next run.

    A run ends at its start time plus its largest non-NaN elapsed time among
    the readings of its paired file; impedance runs end at their start.
    """
    longest = samples.groupBy("source_path").agg(F.max(nan_to_null("time")).alias("_longest"))
    files = file_index.select("Idx", F.col("path").alias("source_path"))
    runs = cycles.join(files, "Idx", "left").join(longest, "source_path", "left")
    length = F.when(F.col("type") == "impedance", F.lit(0.0)).otherwise(F.coalesce(F.col("_longest"), F.lit(0.0)))
    order = Window.partitionBy("battery").orderBy("run_no")
    runs = runs.select(
        "battery",
        "seq",
        "start_time",
        length.alias("_len"),
        F.lead("seq").over(order).alias("next_seq"),
        F.lead("start_time").over(order).alias("_next_start"),
    ).where(F.col("next_seq").isNotNull())
    gap = (F.unix_micros(F.col("_next_start")) - F.unix_micros(F.col("start_time"))) / 1e6 - F.col("_len")
    return runs.select("battery", "seq", "next_seq", gap.alias("rest_s"))


def cell_step_summary(bronze_cells: DataFrame) -> DataFrame:
    """Per workbook and program step: rows, step duration, mean current, voltage range, peak temperature."""
    return bronze_cells.groupBy("Chemistry", "FileName", "StepIndex").agg(
        F.min("Idx").cast("int").alias("Idx"),
        F.count(F.lit(1)).alias("rows"),
        F.max("StepTime").alias("duration_s"),
        F.avg(nan_to_null("Current")).alias("mean_current"),
        F.min(nan_to_null("Voltage")).alias("min_voltage"),
        F.max(nan_to_null("Voltage")).alias("max_voltage"),
        F.max(nan_to_null("SurfaceTemperature")).alias("max_surface_temp"),
    ).select(
        "Chemistry", "FileName", "Idx", "StepIndex", "rows", "duration_s", "mean_current", "min_voltage",
        "max_voltage", "max_surface_temp",
    )
