"""Previous-row values in a long ordered sequence, without one task per sequence.

A ``lag`` window partitioned by file puts a whole file in one task, which
stalls when one logger file holds a large share of all rows.  Here each
sequence is cut into blocks of a monotone function of the order key; ``lag``
runs per block, and the first row of a block takes the last row of the
nearest earlier non-empty block from a small one-row-per-block table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    part_cols: list[str],
    order_cols: list[str],
    carry_cols: list[str],
    block: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each carried column: its value on the previous row.

    ``order_cols`` must give a total order within a sequence and ``block``
    must never decrease along that order.  The first row of each sequence
    gets NULLs.  Rows and block edges are two branches over the input; where it
    comes from a shuffle, both read the same one.
    """
    blocked = df.withColumn("_blk", block)
    in_block = Window.partitionBy(*part_cols, "_blk").orderBy(*order_cols)
    fields = list(dict.fromkeys([*order_cols, *carry_cols]))
    rows = blocked.withColumn("_rn", F.row_number().over(in_block))
    for c in carry_cols:
        rows = rows.withColumn(prefix + c, F.lag(c).over(in_block))
    last = blocked.groupBy(*part_cols, "_blk").agg(F.max(F.struct(*[F.col(c) for c in fields])).alias("_last"))
    last = last.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy(*part_cols).orderBy("_blk"))
    ).select(*part_cols, "_blk", "_carry")
    joined = rows.join(last, [*part_cols, "_blk"], "left")
    for c in carry_cols:
        joined = joined.withColumn(
            prefix + c,
            F.when(F.col("_rn") == 1, F.col("_carry").getField(c)).otherwise(F.col(prefix + c)),
        )
    return joined.drop("_blk", "_rn", "_carry")
