"""Cleaning a text corpus for training, stage by stage.

``STAGES`` names each stage with its function of (session, documents, folder of tables).  All but the last return the
columns of ``documents``; each stage's result is written before the next one reads it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcycles.llm.contamination import contamination
from cellcycles.llm.lineage import saved, shared_folder
from cellcycles.llm.secret_scan import redacted
from cellcycles.llm.simhash import near_copies
from cellcycles.llm.tokens import round_trip, vocabulary_path
from cellcycles.llm.toxicity import REJECT_SCORE, toxicity_scorer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity score for rejection.  Documents without text stay."""
    score = toxicity_scorer(spark, docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(score("text") < REJECT_SCORE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id, once.

    Different texts with the same id are documents of their own, as are those without id, which come before all others.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("content"))
    found = near_copies(docs.select(key.alias("key"), "text"), doc_id="key").where("doc_id = component_id")
    kept = saved(found.groupBy(F.col("doc_id").alias("key")).count())
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    # Keys are hashed and texts pass by, so no task sorts or holds texts.
    once = rows.join(kept.where("count = 1").hint("shuffle_hash"), "key", "left_semi")
    repeated = kept.where("count > 1")
    if not repeated.isEmpty():
        once = once.union(rows.join(repeated, "key", "left_semi").dropDuplicates(["key"]))
    return once.select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark.  Documents without words stay, and repeated rows each do."""
    name = "contamination"
    while name in docs.columns:
        name += "_"
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), name=name)
    return found.where(F.col(name)["n_hit"] == 0).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with ``[secret]`` in place of each secret, and their new length."""
    clean = docs.withColumn("text", redacted("text"))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as ids: ``doc_id``, ``lang``, ``source``, ``ids``, ``n_tokens`` and ``decoded``, the text of the ids.

    Null and empty texts have no ids; repeated rows are each encoded, and other columns are left out.
    """
    coded = docs.select("doc_id", "lang", "source", round_trip(spark, vocabulary_path())("text").alias("coded"))
    return coded.select("doc_id", "lang", "source", "coded.ids", F.size("coded.ids").alias("n_tokens"), "coded.decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("contamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the documents; results between stages lie in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(k))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
