"""Live summaries of running tests: per-file statistics and late-arrival alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcycles.functions.numeric import nan_to_null
from cellcycles.plans.store import Store
from cellcycles.streaming.sinks import BATCH_COLUMN, BatchLog

LATE_AFTER = timedelta(hours=24)
ARRIVAL_SCHEMA = "source_path string, ingested_at timestamp, arrived bigint"


def cycle_stats(deduped: DataFrame) -> DataFrame:
    """Lines, temperature range, last time and last ingest per file of deduplicated readings."""
    return deduped.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(nan_to_null("temperature_measured")).alias("min_temp"),
        F.max(nan_to_null("temperature_measured")).alias("max_temp"),
        F.max(nan_to_null("time")).alias("last_time"),
        F.max("ingested_at").alias("last_ingest"),
    )


def merged_stats(parts: DataFrame) -> DataFrame:
    """Statistics per file from those of disjoint parts of its readings."""
    ways = {"lines": F.sum, "min_temp": F.min, "max_temp": F.max, "last_time": F.max, "last_ingest": F.max}
    return parts.groupBy("source_path").agg(*(way(c).alias(c) for c, way in ways.items()))


def start_cycle_stats(
    ingested: BatchLog, schema: str, parts: BatchLog, results_path: str, checkpoint: str, available_now: bool = True
):
    """Keep a per-file statistics table current with what ``start_first_delivery_ingest`` appends to ``ingested``.

    ``parts`` has the statistics of each ingest batch.  An ingest batch that is written again, after a failure, replaces
    its own, so no reading counts twice; only batches with new files are read.
    """
    spark = SparkSession.active()
    arrivals = spark.readStream.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(ingested.path)

    def sink(new: DataFrame, _: int) -> None:
        session = new.sparkSession
        for row in new.select(BATCH_COLUMN).distinct().collect():
            batch = ingested.read(session).where(F.col(BATCH_COLUMN) == row[0])
            parts.write(cycle_stats(batch), row[0])
        merged_stats(parts.read(session)).write.mode("overwrite").parquet(results_path)

    writer = arrivals.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_late_arrivals(
    arrivals_stream: DataFrame,
    log: BatchLog,
    checkpoint: str,
    available_now: bool = True,
    store: Store | None = None,
):
    """Log how many rows of each file arrived at each time, batch by batch.

    A replayed batch replaces its own counts.  With a ``store`` the alerts table is republished after every batch.
    """

    def sink(arrivals: DataFrame, batch_id: int) -> None:
        log.write(arrivals.groupBy("source_path", "ingested_at").agg(F.count(F.lit(1)).alias("arrived")), batch_id)
        if store is not None:
            publish_alerts(log, store)

    writer = arrivals_stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def late_alerts(log: BatchLog, spark) -> DataFrame:
    """Files with rows that arrived more than a day after the file's first, in whatever order they were logged."""
    arrivals = log.read(spark, ARRIVAL_SCHEMA)
    spans = arrivals.groupBy("source_path").agg(
        F.min("ingested_at").alias("first_ingest"), F.max("ingested_at").alias("last_ingest")
    )
    late = arrivals.join(spans, "source_path").where(F.col("ingested_at") > F.col("first_ingest") + F.lit(LATE_AFTER))
    return (
        late.groupBy("source_path", "first_ingest", "last_ingest")
        .agg(F.sum("arrived").alias("late_rows"))
        .select("source_path", "first_ingest", "late_rows", "last_ingest")
    )


def publish_alerts(log: BatchLog, store: Store) -> DataFrame:
    """Write the current alerts into the store's alerts table."""
    return store.overwrite("Alerts_late_arrivals", late_alerts(log, store.spark))
