"""Global positions without funnelling all rows through one task.

A window with ``orderBy`` and no ``partitionBy`` sorts everything in a
single partition.  ``ordinal`` instead range-partitions the rows, numbers
them inside each sorted partition with ``monotonically_increasing_id`` and
adds the row count of all earlier partitions, taken from a one-row-per-
partition table.  The numbered keys are written once, so counting and numbering
see the same partitions whatever plan computes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcycles.operators.sizing import materialize

_LOCAL_MASK = (1 << 33) - 1


def ordinal(df: DataFrame, order_cols: list[str], name: str = "ordinal", partitions: int | None = None) -> DataFrame:
    """Zero-based position of each row in ascending ``order_cols`` order.

    ``order_cols`` must identify a row (no two rows equal on all of them), so
    the position is a function of the data and repeats on recomputation.
    Returns the order columns plus ``name``; join back for other columns.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = df.select(*order_cols)
    ranged = materialize(
        keys.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_rid", 33))
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition: always small enough to broadcast.
    return ranged.join(F.broadcast(offsets), "_pid").select(
        *order_cols,
        (F.col("_off") + F.col("_rid").bitwiseAND(F.lit(_LOCAL_MASK))).alias(name),
    )


def dense_rank_values(df: DataFrame, col: str, name: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` numbered 1..n in ascending order."""
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    return ordinal(values, [col], "_pos").select(col, (F.col("_pos") + 1).alias(name))
