"""Exact medians per group that stay exact and parallel when one group is huge.

Spark's ``median`` keeps every distinct value of a group in one task, which
breaks when a single run holds a large share of all rows.  Here a first pass
takes a quantile sketch per group, whose size is fixed and whose error is
bounded, and brackets each median between two values.  A second pass counts
the values below the bracket and by value those inside it, both before the
shuffle, and finds the middle ranks among them.  Nothing depends on how rows
lie in partitions.

NaN sorts above every number, as in Spark's ordering, and NULLs are skipped.
An even count gives the midpoint of the two middle values, computed as
``0.5 * low + 0.5 * high`` like Spark's own percentile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcycles.operators.sizing import materialize

# The sketch is off by at most 1 in ACCURACY of a group's rows; the bracket is three times as wide to either side.
ACCURACY = 1000
MARGIN = 3 / ACCURACY


def exact_medians(df: DataFrame, keys: list[str], columns: dict[str, str]) -> DataFrame:
    """Exact median of each source column per group.

    ``columns`` maps an output name to a source column.  Returns one row per
    group that has at least one non-NULL value in some column, with keys and
    the outputs (NULL for a column without values in that group).
    """
    names = list(columns)
    values = [F.col(source).cast("double") for source in columns.values()]
    # Sketches know no NaN; infinity takes its place there and opens the bracket upwards.
    finite = [F.when(F.isnan(v), float("inf")).otherwise(v) for v in values]
    brackets = materialize(
        df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(
            *[F.percentile_approx(v, [0.5 - MARGIN, 0.5 + MARGIN], ACCURACY).alias(f"_b{i}") for i, v in enumerate(finite)],
            *[F.count(v).alias(f"_n{i}") for i, v in enumerate(values)],
        )
    )
    same_keys = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    joined = df.select(*keys, *[F.col(c) for c in dict.fromkeys(columns.values())]).join(brackets, same_keys).select(
        *keys,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_m"),
                        v.alias("_v"),
                        F.col(f"_b{i}")[0].alias("_from"),
                        F.col(f"_b{i}")[1].alias("_to"),
                        F.col(f"_n{i}").alias("_n"),
                    )
                    for i, v in enumerate(values)
                ]
            )
        ),
    )
    inside = (F.col("_v") <= F.col("_to")) | (F.col("_to") == float("inf"))
    counts = (
        joined.where(F.col("_v").isNotNull() & inside)
        .withColumn("_v", F.when(F.col("_v") >= F.col("_from"), F.col("_v")))  # all values below count as one NULL
        .groupBy(*keys, "_m", "_n", "_v")
        .agg(F.count(F.lit(1)).alias("_count"))
    )
    upwards = Window.partitionBy(*keys, "_m").orderBy(F.col("_v").asc_nulls_first())
    ranked = counts.withColumn("_last", F.sum("_count").over(upwards))

    def holds(rank):
        return (F.col("_last") >= rank) & (F.col("_last") - F.col("_count") < rank)

    picked = ranked.groupBy(*keys, "_m").agg(
        F.max(F.when(holds(F.floor((F.col("_n") + 1) / 2)), F.col("_v"))).alias("_lo"),
        F.max(F.when(holds(F.floor(F.col("_n") / 2) + 1), F.col("_v"))).alias("_hi"),
    )
    # Every group here has values, so a missing middle means that it lies outside the bracket.
    missed = F.col("_lo").isNull() | F.col("_hi").isNull()
    median = (
        F.when(missed, F.raise_error(F.lit("a median lies outside the bracket of its quantile sketch")).cast("double"))
        .when(F.col("_lo") == F.col("_hi"), F.col("_lo"))
        .otherwise(0.5 * F.col("_lo") + 0.5 * F.col("_hi"))
    )
    # NaN == NaN is true in Spark, so a NaN pair keeps NaN.
    return picked.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_m") == i, median)).alias(name) for i, name in enumerate(names)]
    )
