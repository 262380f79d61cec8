"""Dealing documents to shards of equal size by sampled splitters.

Documents are put in order of a hash of their text, so that copies lie together.  A sample in which a document stands for
its bytes gives the boundaries of many small ranges; ranges that turn out too full, such as those of one text with very many copies,
are cut further.  The sizes of all ranges then tell where each shard begins, to the document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellcycles.operators.sizing import materialize

SHARDS = 8
#: Ranges per shard, at least, and documents per range, at most.
RANGES_PER_SHARD = 16
RANGE_ROWS = 2_000_000
#: Mean number of sampled keys per range.
SAMPLES_PER_RANGE = 100


def _splitters(keyed: DataFrame, total: int, ranges: int) -> list[int]:
    """Keys that divide the bytes of all documents into ``ranges`` about equal parts."""
    # A document is drawn once for each full step of bytes, and for the rest of a step by chance of its hash.
    chance = F.pmod(F.xxhash64("key", "row", F.lit("draw")), F.lit(1 << 20)) / F.lit(1 << 20)
    drawn = F.floor(F.col("size") * (ranges * SAMPLES_PER_RANGE / total) + chance).cast("int")
    sample = keyed.select("key", drawn.alias("drawn")).where("drawn > 0")
    sample = sample.select("key", F.explode(F.sequence(F.lit(1), "drawn")))
    parts = [k / ranges for k in range(1, ranges)]
    found = sample.agg(F.percentile_approx("key", parts, 10 * ranges).alias("keys")).first()["keys"]
    return sorted(set(found or []))


def _range_of(key, splitters: list[int]):
    """The number of splitters up to ``key``, by binary search."""
    steps = [1 << k for k in reversed(range(len(splitters).bit_length()))]
    keys = F.lit(splitters) if splitters else F.array().cast("array<bigint>")

    def halved(at, step):
        # Beyond the last splitter, the array has no element and the comparison is null.
        return F.when(F.get(keys, at + step - 1) <= key, at + step).otherwise(at)

    return F.aggregate(F.array(*(F.lit(s) for s in steps or [1])), F.lit(0), halved)


def sharded(docs: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``).

    ``size`` is the UTF-8 length of the text plus one, so null and empty texts count one.  Shards are numbered from 0, and
    the slots of each shard from 0 without gaps.  The sizes of two shards differ by less than two documents of the largest size.
    Copies of a text have neighbouring slots, mostly in one shard.  Repeated rows and rows without id are documents of their own.
    A table with fewer documents than shards leaves some shards empty.
    """
    bytes_of = F.coalesce(F.col(text), F.lit(""))
    # The only pass over the texts.  The row number makes equal rows different; it is written, so it stays.
    keyed = materialize(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            (F.octet_length(bytes_of).cast("bigint") + 1).alias("size"),
            F.crc32(bytes_of).alias("text_crc32"),
            F.xxhash64(bytes_of).alias("key"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    total, rows = keyed.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    ranges = max(shards * RANGES_PER_SHARD, -(-rows // RANGE_ROWS))
    splitters = _splitters(keyed, total, ranges) if rows else []
    placed = keyed.withColumn("range", _range_of(F.col("key"), splitters))

    full = placed.groupBy("range").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
    # This table and those below have a few rows per range, so they are always small enough to broadcast.
    # A range with more than its share of documents or bytes is cut into parts that have no more.
    parts = F.ceil(F.greatest(F.col("rows") * ranges / max(rows, 1), F.col("bytes") * ranges / max(total, 1)) / 2)
    placed = placed.join(F.broadcast(full.select("range", parts.cast("int").alias("parts"))), "range")
    placed = placed.withColumn("part", F.pmod(F.xxhash64("row"), "parts").cast("int"))

    where = ["range", "part"]
    before = Window.orderBy(*where).rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    starts = placed.groupBy(*where).agg(F.sum("size").alias("bytes")).select(
        *where, F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start")
    )
    upto = Window.partitionBy(*where).orderBy("key", "row")
    middle = F.col("start") + F.sum("size").over(upto) - F.col("size") / 2
    shard = F.least(F.floor(middle / F.lit(float(max(total, 1))) * shards), F.lit(shards - 1)).cast("int")
    placed = placed.join(F.broadcast(starts), where).withColumn("shard", shard)

    earlier = Window.partitionBy("shard").orderBy(*where).rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy(*where, "shard").agg(F.count("*").alias("rows"))
    counts = counts.select(*where, "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first"))
    own = Window.partitionBy(*where, "shard").orderBy("key", "row")
    slot = F.col("first") + F.row_number().over(own) - 1
    return placed.join(F.broadcast(counts), [*where, "shard"]).select(
        F.col("doc_id").alias(doc_id), "size", "text_crc32", "shard", slot.cast("bigint").alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write ``docs`` to a new folder ``path`` as Parquet, with a folder ``shard=k`` for each shard and files in slot order.

    Columns of ``docs`` named ``shard`` or ``slot`` are replaced.
    """
    bytes_of = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.struct(*(c for c in docs.columns if c not in ("shard", "slot"))).alias("document"),
        F.col(doc_id).alias("id"),
        (F.octet_length(bytes_of) + 1).alias("size"),
        F.crc32(bytes_of).alias("text_crc32"),
    )
    same = ["id", "size", "text_crc32"]
    copy = F.row_number().over(Window.partitionBy(*same).orderBy("size")).alias("copy")  # equal rows can change places
    rows = rows.select("*", copy)
    placed = sharded(docs, shards, doc_id, text).withColumnRenamed(doc_id, "id").select("*", copy)
    on = [rows[c].eqNullSafe(placed[c]) for c in (*same, "copy")]
    found = rows.join(placed, on).select("document.*", "shard", "slot")
    found.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of each document and its place there, with about equal bytes in each of eight shards."""
    found = sharded(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
