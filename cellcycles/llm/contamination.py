"""Benchmark decontamination: which documents hold passages of benchmark items, found by winnowing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcycles.llm.spans import covered, index_of, seeds_of, windows_of
from cellcycles.llm.words import LETTERS_AND_DIGITS, words

WINDOW_WORDS = 10


def _counts(lengths: list[int]):
    @F.arrow_udf("struct<n_words:bigint,n_hit:bigint>")
    def counts(texts: pa.Array, hits: pa.Array) -> pa.Array:
        n_words, n_hit = [], []
        for run in words(texts, LETTERS_AND_DIGITS, fold=True):
            rows, hit = run.rows, np.concatenate([[0], np.cumsum(covered(run, hits, lengths))])
            n_words.append(np.diff(rows))
            n_hit.append(hit[rows[1:]] - hit[rows[:-1]])
        columns = [pa.array(np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64)) for x in (n_words, n_hit)]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_hit"])

    return counts


def contamination(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", name: str = "contamination"
) -> DataFrame:
    """``docs`` with the struct ``name``: ``n_words``, ``n_hit`` (words in shared windows) and ``items`` (their ids).

    Words are runs of letters and digits, without regard to the case of A-Z.  A window is ten consecutive words of
    an item, or a whole shorter item.  Documents and items are joined on winnowed seeds first, so only text around
    a shared seed is compared; every shared window is found.  A null or empty text has no words and no hits, items
    without words match nothing, items without id count as hits but aren't listed, and repeated rows each get their
    own result.  An existing column ``name`` is replaced.
    """
    index = items.select(
        F.col(item_id).alias("item"), index_of(WINDOW_WORDS, LETTERS_AND_DIGITS, True)(text).alias("index")
    )
    # At most ten window lengths: the full one, and those of shorter items.
    sizes = items.select(_counts([])(text, F.lit(None).cast("array<bigint>"))["n_words"].alias("n"))
    lengths = sorted(r.n for r in sizes.select(F.least("n", F.lit(WINDOW_WORDS)).alias("n")).distinct().collect() if r.n)
    seeds = index.select(F.explode("index.seeds").alias("seed")).distinct()
    windows = index.select(F.explode("index.windows").alias("window"), "item").distinct()

    rows = docs.drop(name).select(F.struct("*").alias("row"))
    texts = rows.select("row", F.col("row")[text].alias("text"), F.xxhash64("row").alias("key"))
    suspects = (
        texts.select("key", F.explode(seeds_of(lengths, LETTERS_AND_DIGITS, True)("text")).alias("seed"))
        .join(seeds, "seed")
        .groupBy("key")
        .agg(F.collect_set("seed").alias("seeds"))
    )
    hits = (
        texts.select("key", "text")
        .join(suspects, "key")
        .select("key", F.explode(windows_of(lengths, LETTERS_AND_DIGITS, True)("text", "seeds")).alias("window"))
        .join(windows, "window")
        .groupBy("key")
        .agg(F.collect_set("window").alias("hits"), F.collect_set("item").alias("items"))
    )
    found = texts.join(hits, "key", "left").withColumn("counts", _counts(lengths)("text", "hits"))
    items_found = F.coalesce("items", F.array().cast(hits.schema["items"].dataType))
    return found.select("row.*", F.struct("counts.*", items_found.alias("items")).alias(name))


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's words within passages of the benchmark, and a digest of the items they stem from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    ids = F.array_sort(F.transform("contamination.items", lambda x: x.cast("string")))
    return found.select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.col("contamination.n_hit") > 0).alias("contaminated"),
    )
