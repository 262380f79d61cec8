"""Substring deduplication: passages that an earlier document already holds are cut out of later ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcycles.llm.lineage import saved
from cellcycles.llm.spans import covered, seeds_of, windows_of
from cellcycles.llm.words import NOT_SPACE, words

PASSAGE_WORDS = 13


def _cut(length: int):
    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,kept:string>")
    def cut(texts: pa.Array, repeats: pa.Array, copies: pa.Array) -> pa.Array:
        n_words, n_removed, kept = [], [], []
        copies = copies.to_numpy(zero_copy_only=False)
        for run in words(texts, NOT_SPACE):
            sizes, data = np.diff(run.rows), run.data.tobytes()
            copied = copies[run.first : run.first + len(sizes)] & (sizes >= length)
            gone = covered(run, repeats, [length]) | np.repeat(copied, sizes)
            removed = np.concatenate([[0], np.cumsum(gone)])[run.rows]
            n_words.append(sizes)
            n_removed.append(np.diff(removed))
            stays = np.flatnonzero(~gone)
            pieces = [data[a:b] for a, b in zip(run.starts[stays].tolist(), run.ends[stays].tolist())]
            at = (run.rows - removed).tolist()
            kept += [b" ".join(pieces[a:b]) for a, b in zip(at[:-1], at[1:])]
        numbers = [pa.array(np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64)) for x in (n_words, n_removed)]
        return pa.StructArray.from_arrays(
            [*numbers, pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "kept"]
        )

    return cut


def without_repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = PASSAGE_WORDS
) -> DataFrame:
    """(``doc_id``, ``n_words``, ``n_removed``, ``kept``) of every row of ``docs``; ``kept`` has the words that stay.

    Words are runs of characters other than white space.  A word goes if it lies in ``length`` consecutive words
    that also occur in a document with a smaller id; repeats within one document stay.  Documents are joined on
    winnowed seeds, and only the windows around seeds of two or more documents are compared, each with the smallest
    id that has it, so a passage costs as many rows as it has copies.  Whole texts that repeat are found first, by their
    hash, and cost one row each.  Null and empty texts have no words, rows without id keep all their words and take none
    from others, and rows with the same id don't affect each other.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("content"))
    texts = rows.where("id is not null")
    # A copy of an earlier document's whole text has nothing of its own, so none of its windows are compared.
    contents = texts.groupBy("content").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    copies = saved(texts.join(contents, "content").where("id > low").select("id", F.col("content").alias("copy")))
    seeds = F.explode(seeds_of([length], NOT_SPACE, False)("text"))
    found = texts.select("id", seeds.alias("seed"))
    spread = found.groupBy("seed").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    # Seeds that later documents have may take words from these, seeds that earlier ones have may cost words here.
    suspects = saved(
        found.join(spread, "seed")
        .unionByName(copies, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.collect_set(F.when(F.col("id") < F.col("high"), F.col("seed"))).alias("given"),
            F.collect_set(F.when(F.col("id") > F.col("low"), F.col("seed"))).alias("taken"),
            F.collect_set("copy").alias("copies"),
        )
    )
    # All three joins have the same texts on their left, so Spark shuffles the texts once.
    is_copy = F.coalesce(F.array_contains("copies", F.col("content")), F.lit(False))
    seeded = texts.join(suspects, "id", "left").where(~is_copy)
    windows = windows_of([length], NOT_SPACE, False)
    firsts = (
        seeded.select("id", F.explode(windows("text", "given")).alias("window"))
        .groupBy("window")
        .agg(F.min("id").alias("first"))
    )
    repeats = (
        seeded.select("id", F.explode(windows("text", "taken")).alias("window"))
        .join(firsts, "window")
        .where("first < id")
        .select("id", "window")
        .unionByName(copies, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.collect_set("window").alias("repeats"), F.collect_set("copy").alias("copies"))
    )
    none = F.array().cast("array<bigint>")
    unnamed = rows.where("id is null").select("*", none.alias("repeats"), none.alias("copies"))
    judged = texts.join(repeats, "id", "left").unionByName(unnamed)
    cut = judged.select("id", _cut(length)("text", "repeats", is_copy).alias("cut"))
    return cut.select(F.col("id").alias("doc_id"), "cut.*")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's number of words, of words cut as repeats of earlier documents, and a digest of the rest."""
    found = without_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
