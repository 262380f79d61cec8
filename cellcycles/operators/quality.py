"""Data-quality jobs over raw sample rows.

Every report here aggregates on fine keys (file and line) or pre-aggregates
before grouping by file, so a file holding a large share of all rows does not
end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcycles.functions.complex import complex_parts_lenient, complex_parts_strict
from cellcycles.functions.numeric import valid_number
from cellcycles.operators.sequences import with_previous

# Lines per block when walking a file in line order (see ``with_previous``).
LINE_BLOCK = 1 << 16

# Readings a profile run must carry, per profile.
REQUIRED_COLUMNS = {
    "charge": ["voltage_measured", "current_measured", "temperature_measured", "current_charge", "voltage_charge", "time"],
    "discharge": ["voltage_measured", "current_measured", "temperature_measured", "current_load", "voltage_load", "time"],
}
IMPEDANCE_TEXT_COLUMNS = ["sense_current", "battery_current", "current_ratio", "battery_impedance", "rectified_impedance"]


def first_delivery(df: DataFrame, key: list[str], order: str = "ingested_at") -> DataFrame:
    """One row per key: the row with the least ``order``; ties go to the least remaining values.

    A ``min`` over a struct led by ``order`` is a partial aggregate, so
    repeated deliveries collapse before the shuffle.
    """
    others = [c for c in df.columns if c not in key and c != order]
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_first")
    picked = df.groupBy(*key).agg(first)
    return picked.select(*[F.col(c) if c in key else F.col("_first").getField(c).alias(c) for c in df.columns])


def dedup_samples(samples: DataFrame) -> DataFrame:
    """One row per (source_path, line_no), keeping the earliest delivery; idempotent."""
    return first_delivery(samples, ["source_path", "line_no"])


def valid_time_rows(rows: DataFrame, col: str = "time") -> DataFrame:
    return rows.where(valid_number(col))


def _walk_lines(rows: DataFrame) -> DataFrame:
    return with_previous(
        rows,
        ["source_path"],
        ["line_no"],
        ["line_no", "time"],
        block=F.floor(F.col("line_no") / LINE_BLOCK),
    )


def time_order_violations(deduped: DataFrame) -> DataFrame:
    """Readings whose time is below that of the previous kept line of the same file."""
    walked = _walk_lines(valid_time_rows(deduped).select("source_path", "line_no", "time"))
    return walked.where(F.col("time") < F.col("prev_time")).select(
        "source_path",
        "line_no",
        "time",
        "prev_time",
        (F.col("prev_time") - F.col("time")).alias("step_back_s"),
    )


def sampling_gaps(deduped: DataFrame, max_gap_s: float = 60.0) -> DataFrame:
    """Consecutive kept lines of a file more than ``max_gap_s`` seconds apart."""
    walked = _walk_lines(valid_time_rows(deduped).select("source_path", "line_no", "time"))
    gap = F.col("time") - F.col("prev_time")
    return walked.where(gap > max_gap_s).select(
        "source_path", "line_no", "prev_line_no", gap.alias("gap_s")
    )


def quarantine_reason(df: DataFrame) -> Column:
    """First failed plausibility check of a reading, NULL when it passes."""
    t, v = F.col("time"), F.col("voltage_measured")
    temp, i = F.col("temperature_measured"), F.col("current_measured")

    def bad(c):
        return c.isNull() | F.isnan(c)

    return (
        F.when(bad(t) | (t < 0), "bad_time")
        .when(bad(v) | (v <= 0) | (v > 5), "bad_voltage")
        .when(bad(temp) | (temp < -40) | (temp > 100), "bad_temperature")
        .when(bad(i) | (F.abs(i) > 10), "bad_current")
    )


def with_quarantine_reason(samples: DataFrame) -> DataFrame:
    return samples.withColumn("reason", quarantine_reason(samples))


def late_sample_arrivals(arrivals: DataFrame, late_after: str = "24 hours") -> DataFrame:
    """Files with rows ingested more than ``late_after`` after their first row.

    ``arrivals`` has source_path and ingested_at, one row per sample row.
    Rows are first counted per (file, ingested_at), which collapses the rows
    that landed together.
    """
    per_time = arrivals.groupBy("source_path", "ingested_at").agg(F.count(F.lit(1)).alias("_n"))
    bounds = per_time.groupBy("source_path").agg(
        F.min("ingested_at").alias("first_ingest"), F.max("ingested_at").alias("last_ingest")
    )
    late = per_time.join(bounds, "source_path").where(
        F.col("ingested_at") > F.col("first_ingest") + F.expr(f"INTERVAL {late_after}")
    )
    return late.groupBy("source_path", "first_ingest", "last_ingest").agg(F.sum("_n").alias("late_rows")).select(
        "source_path", "first_ingest", "late_rows", "last_ingest"
    )


def duplicate_counts(samples: DataFrame, line_col: str) -> DataFrame:
    """Per file: rows, exact repeats and lines delivered at two or more distinct times."""
    cols = samples.columns
    distinct_rows = samples.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    per_path = distinct_rows.groupBy("source_path").agg(
        F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("_distinct")
    )
    deliveries = (
        distinct_rows.select("source_path", line_col, "ingested_at")
        .distinct()
        .groupBy("source_path", line_col)
        .agg(F.count(F.lit(1)).alias("_k"))
    )
    redelivered = deliveries.groupBy("source_path").agg(
        F.count(F.when(F.col("_k") >= 2, 1)).alias("redelivered_lines")
    )
    return per_path.join(redelivered, "source_path").select(
        "source_path",
        "rows",
        (F.col("rows") - F.col("_distinct")).alias("exact_repeats"),
        "redelivered_lines",
    )


def duplicate_sample_report(parts: list[DataFrame]) -> DataFrame:
    """Files with exact repeats or redelivered lines, from per-table ``duplicate_counts``."""
    allparts = parts[0]
    for p in parts[1:]:
        allparts = allparts.unionByName(p)
    merged = allparts.groupBy("source_path").agg(
        F.sum("rows").alias("rows"),
        F.sum("exact_repeats").alias("exact_repeats"),
        F.sum("redelivered_lines").alias("redelivered_lines"),
    )
    return merged.where((F.col("exact_repeats") > 0) | (F.col("redelivered_lines") > 0))


def orphan_sample_files(files: DataFrame, manifest_df: DataFrame, sample_paths: DataFrame) -> DataFrame:
    """Paths with rows but no listing entry (unlisted) and listed data files without rows (no_rows)."""
    counts = sample_paths.groupBy("source_path").agg(F.count(F.lit(1)).alias("rows"))
    listed = files.select(F.col("path").alias("source_path"))
    unlisted = counts.join(listed, "source_path", "left_anti").select(
        F.col("source_path").alias("path"), F.lit("unlisted").alias("issue"), "rows"
    )
    data_files = manifest_df.where(F.col("kind").isin("profile_csv", "workbook")).select("path")
    with_rows = counts.select(F.col("source_path").alias("path"))
    no_rows = data_files.join(with_rows, "path", "left_anti").select(
        "path", F.lit("no_rows").alias("issue"), F.lit(0).cast("bigint").alias("rows")
    )
    return unlisted.unionByName(no_rows)


def header_layout_check(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """(file, column) pairs where a required column is NULL on every row of a file.

    ``runs`` has path, Idx and Profile.  NaN counts as present.
    """
    columns = sorted({c for cols in REQUIRED_COLUMNS.values() for c in cols})
    counts = samples.groupBy("source_path").agg(*[F.count(c).alias(c) for c in columns])
    dim = runs.where(F.col("Profile").isin(*REQUIRED_COLUMNS)).select(
        F.col("path").alias("source_path"), "Idx", "Profile"
    )
    joined = counts.join(dim, "source_path")

    def pairs(profile):
        return F.array(
            *[F.struct(F.lit(c).alias("missing_column"), F.col(c).alias("_present")) for c in REQUIRED_COLUMNS[profile]]
        )

    per_profile = F.when(F.col("Profile") == "charge", pairs("charge")).otherwise(pairs("discharge"))
    return (
        joined.select("source_path", "Idx", "Profile", F.inline(per_profile))
        .where(F.col("_present") == 0)
        .select(F.col("source_path").alias("path"), "Idx", F.col("Profile").alias("profile"), "missing_column")
    )


def impedance_parse_failures(impedance: DataFrame) -> DataFrame:
    """Readings with text that the strict parse turns into NULL, with occurrence counts.

    ``recoverable`` tells whether the lenient parse finds a real part.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("text")) for c in IMPEDANCE_TEXT_COLUMNS])
    readings = impedance.select("source_path", "line_no", F.inline(pairs)).where(F.col("text").isNotNull())
    strict_real, _ = complex_parts_strict(F.col("text"))
    failed = readings.where(strict_real.isNull())
    counted = failed.groupBy("source_path", "line_no", "column", "text").agg(F.count(F.lit(1)).alias("occurrences"))
    lenient_real, _ = complex_parts_lenient(F.col("text"))
    return counted.withColumn("recoverable", lenient_real.isNotNull())


def complex_text_values(impedance: DataFrame) -> DataFrame:
    """Every distinct non-NULL complex reading text, parsed leniently into four doubles."""
    from cellcycles.functions.complex import magnitude, phase

    pairs = F.array(*[F.col(c) for c in IMPEDANCE_TEXT_COLUMNS])
    texts = impedance.select(F.explode(pairs).alias("text")).where(F.col("text").isNotNull()).distinct()
    re_, im = complex_parts_lenient(F.col("text"))
    return texts.select(
        "text",
        re_.alias("real"),
        im.alias("imag"),
        magnitude(re_, im).alias("magnitude"),
        phase(re_, im).alias("phase"),
    )
