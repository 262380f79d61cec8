"""Language identification in two steps: the language's family first, then the language within the family.

Both steps use linear support vector machines over shares of hashed letter sequences.  One machine per family tells it
from the rest; within a family, one machine for each pair of languages votes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcycles.llm.toxicity import held_out
from cellcycles.llm.words import text_buffers

#: Number of hashed letter sequences; a machine has a weight for each.
FEATURES = 4096
#: Most labelled rows that the machines learn from.
TRAINING_ROWS = 6_000
#: Texts of each language that they learn from, if it has so many, however many languages there are.
LEAST_ROWS = 30
UNKNOWN = "und"
#: Texts whose profiles a task holds at once.
BLOCK = 128

#: Families of closely related languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}

_BYTE = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)
_BYTE[65:91] += 32


def _family(lang: str) -> str:
    return next((family for family, langs in FAMILIES.items() if lang in langs), lang)


def _profile(data: np.ndarray) -> np.ndarray:
    """Shares of hashed sequences of one to four bytes, with every run of non-letters as one space, in unit length."""
    data = _BYTE[data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    data, counts, gram = data[keep], np.zeros(FEATURES), np.zeros(1, np.uint32)
    for n in range(4):
        if len(data) <= n:
            break
        gram = data if n == 0 else gram[:-1] * np.uint32(257) + data[n:]
        hashed = (gram * np.uint32(0x9E3779B1) + np.uint32(n)) >> np.uint32(20)
        counts += np.bincount(hashed, minlength=FEATURES)
    counts = np.sqrt(counts)
    return counts / max(np.sqrt(counts @ counts), 1e-9)


def profiles(texts: pa.Array) -> Iterator[np.ndarray]:
    """The profile of every text, as rows of matrices of ``BLOCK`` rows at most."""
    offsets, data = text_buffers(texts)
    for start in range(0, len(texts), BLOCK):
        own = offsets[start : start + BLOCK + 1]
        yield np.array([_profile(data[a:b]) for a, b in zip(own[:-1], own[1:])])


def _shares(counts: dict[str, int], max_rows: int) -> dict[str, float]:
    """The share of each language's texts to learn from: rare languages whole, the others in equal numbers."""
    shares, left = {}, max_rows
    for k, (lang, n) in enumerate(sorted(counts.items(), key=lambda x: x[1])):
        rows = min(n, max(LEAST_ROWS, left // (len(counts) - k)))
        shares[lang] = rows / n
        left = max(0, left - rows)
    return shares


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", max_rows: int = TRAINING_ROWS):
    """Machines by task, each with weights and intercept, and the languages.

    They learn from about ``max_rows`` different texts, chosen by a hash, with some of every language.  Rows without language or text are left
    out.  A task is a family against the rest, or a pair of languages of one family.
    """

    @F.arrow_udf("array<float>")
    def profile(texts: pa.Array) -> pa.Array:
        found = np.concatenate([np.zeros((0, FEATURES), np.float32), *(p.astype(np.float32) for p in profiles(texts))])
        offsets = pa.array(np.arange(len(found) + 1, dtype=np.int32) * FEATURES)
        return pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))

    known = (
        labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
        .select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(text, lang).alias("order"))
    )
    counts = {r.lang: r["count"] for r in known.select("lang", "order").distinct().groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for name, part in _shares(counts, max_rows).items():
        share = F.when(F.col("lang") == name, part).otherwise(share)
    bounded = known.where(F.col("order") / 2.0**64 + 0.5 <= share).dropDuplicates(["order"])
    rows = bounded.repartition(8).select("lang", array_to_vector(profile("text")).alias("features")).persist()
    langs = sorted(r.lang for r in rows.select("lang").distinct().collect())
    families = sorted({_family(x) for x in langs})
    # Two families need one machine, more need one each.
    tasks = {(f, None): ([x for x in langs if _family(x) == f], langs) for f in families[: 1 if len(families) == 2 else None]}
    if len(families) < 2:
        tasks = {}
    for one, two in combinations(langs, 2):
        if _family(one) == _family(two):
            tasks[one, two] = ([one], [one, two])
    machines = {}
    for task, (positive, among) in tasks.items():
        part = rows.where(F.col("lang").isin(among))
        part = part.select("features", F.col("lang").isin(positive).cast("double").alias("label"))
        model = LinearSVC(maxIter=25, regParam=1e-4, standardization=False).fit(part)
        machines[task] = (model.coefficients.toArray(), model.intercept)
    rows.unpersist()
    return langs, machines


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(2 * x, -30, 30)))


def predict(texts: pa.Array, langs: list[str], machines: dict) -> tuple[np.ndarray, np.ndarray]:
    """The language of each text and a score from 0 to 1; texts aren't checked for letters."""
    tasks, (weights, biases) = list(machines), zip(*machines.values()) if machines else ((), ())
    weights = np.array(weights).reshape(-1, FEATURES).T
    found = np.concatenate([np.zeros((0, len(tasks))), *(p @ weights + np.array(biases) for p in profiles(texts))])
    margins = dict(zip(tasks, found.T))
    families = sorted({_family(x) for x in langs})
    known = {f: margins[f, None] for f in families if (f, None) in margins}
    if len(families) == 2:
        known[families[1]] = -known[families[0]]
    total = np.stack([_sigmoid(known[f]) if f in known else np.ones(len(found)) for f in families], axis=1)
    best_family = total.argmax(axis=1)
    scores = np.zeros((len(found), len(langs)))
    for k, lang in enumerate(langs):
        rivals = [x for x in langs if x != lang and _family(x) == _family(lang)]
        votes = [margins[lang, x] if lang < x else -margins[x, lang] for x in rivals]
        wins = sum(((v > 0).astype(float) for v in votes), np.zeros(len(found)))
        sure = np.min([_sigmoid(v) for v in votes], axis=0) if votes else np.ones(len(found))
        own = best_family == families.index(_family(lang))
        scores[:, k] = np.where(own, wins + sure * total[:, families.index(_family(lang))] * 0.999, -1)
    best = scores.argmax(axis=1)
    return best, np.clip(scores[np.arange(len(best)), best] % 1, 0, 1)


def identifier(spark: SparkSession, langs: list[str], machines: dict):
    """Column function: text to ``lang``, a learned language, and ``score``.

    A null text, and one without any letter, has language ``und`` and score 0; so has every text if none was learned.
    """
    sent = spark.sparkContext.broadcast((langs, machines))

    @F.arrow_udf("struct<lang:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        langs, machines = sent.value
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
        if not langs or not len(texts):
            best, score, lettered = np.zeros(len(texts), int), np.zeros(len(texts)), pa.array([False] * len(texts))
        else:
            best, score = predict(texts, langs, machines)
        names = pa.array([*langs, UNKNOWN]).take(pa.array(best))
        columns = [pc.if_else(lettered, names, UNKNOWN), pc.if_else(lettered, pa.array(score), 0.0)]
        return pa.StructArray.from_arrays(columns, ["lang", "score"])

    return identify


def document_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language, as learned from the documents outside the held-out third."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    identify = identifier(spark, *train(docs.where(~held_out("doc_id"))))
    found = docs.select("doc_id", held_out("doc_id").alias("held_out"), identify("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
