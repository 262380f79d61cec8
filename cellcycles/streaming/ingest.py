"""Exactly-once ingest of readings that may be delivered more than once.

Readings arrive in ``ingested_at`` order; a file line may arrive again later
(a redelivery) or twice in one delivery (an exact repeat).  Per micro-batch
the earliest delivery of each line is chosen, and lines that earlier batches
have appended to the bronze log are dropped.  So the log holds one row per
line, its first delivery, and is itself the record of the lines seen: nothing
is kept in memory between batches, however many lines there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcycles.streaming.sinks import BATCH_COLUMN, BatchLog

PROFILE_SCHEMA = (
    "source_path string, line_no bigint, voltage_measured double, current_measured double, "
    "temperature_measured double, current_charge double, voltage_charge double, current_load double, "
    "voltage_load double, time double, ingested_at timestamp"
)
CELL_SCHEMA = (
    "source_path string, row_no bigint, date_time timestamp, test_time_s double, step_time_s double, "
    "step_index bigint, voltage_v double, current_a double, surface_temp_degc double, manufacturer string, "
    "ingested_at timestamp"
)


def new_lines(batch: DataFrame, seen: DataFrame, key: list[str], order: str = "ingested_at") -> DataFrame:
    """The earliest delivery of each line of ``batch`` that isn't in ``seen``."""
    # As a struct, keys with nulls match each other, too.
    line = F.struct(*key).alias("_line")
    others = [c for c in batch.columns if c not in key and c != order]
    first = batch.groupBy(line).agg(F.min(F.struct(order, *others)).alias("_first"))
    fresh = first.join(seen.select(line), "_line", "left_anti")
    return fresh.select(*[F.col("_line" if c in key else "_first").getField(c).alias(c) for c in batch.columns])


def start_first_delivery_ingest(
    stream: DataFrame,
    key: list[str],
    log: BatchLog,
    checkpoint: str,
    available_now: bool = True,
    query_name: str | None = None,
):
    """Start the ingest query: first deliveries of new lines appended to ``log``."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stream.schema)

    def sink(batch: DataFrame, batch_id: int) -> None:
        earlier = log.read(batch.sparkSession, schema).where(F.col(BATCH_COLUMN) != batch_id)
        log.write(new_lines(batch, earlier, key), batch_id)

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
