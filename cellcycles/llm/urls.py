"""URL filters: allow and block rules, and for all other URLs gradient-boosted trees on lexical features."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most URLs with a rule that the trees learn from.
TRAINING_ROWS = 20_000
#: Rows by which the share of blocked URLs of a rare suffix is drawn to the overall share.
PRIOR_ROWS = 5.0

#: (host, path, verdict); a rule holds for its host and all subdomains, and for paths that start with its own.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column | str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null and for text without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1), F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    host, path = (F.coalesce(x, F.lit("")) for x in found)
    return F.translate(host, *_LOWER), path


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null where none does."""
    name = verdict = F.lit(None).cast("string")
    for rule_host, rule_path, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = F.when(fits, rule_host + rule_path).otherwise(name)
        verdict = F.when(fits, says).otherwise(verdict)
    return name, verdict


def _lexical(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Length, depth, digits, entropy and parameters of a URL."""
    length = F.greatest(F.length(url), F.lit(1))

    def share(text: Column, char: Column) -> Column:
        return (F.length(text) - F.length(F.replace(text, char, F.lit("")))) / F.greatest(F.length(text), F.lit(1))

    entropy = F.aggregate(
        F.array_distinct(F.split(url, "")),
        F.lit(0.0),
        lambda total, char: total - F.when(char == "", 0.0).otherwise(share(url, char) * F.log2(share(url, char))),
    )
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "host_depth": F.size(F.split(host, r"\.")),
        "path_depth": F.size(F.split(path, "/")),
        "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / length,
        "hyphens": F.length(F.regexp_replace(host, "[^-]", "")),
        "entropy": entropy,
        "parameters": F.when(F.instr(url, "?") > 0, F.size(F.split(url, "[?&]")) - 1).otherwise(0),
    }


def judged(
    pages: DataFrame, url: str = "url", rules: list[tuple[str, str, str]] = RULES, max_rows: int = TRAINING_ROWS
) -> DataFrame:
    """``pages`` as column ``row``, with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) of each URL.

    URLs that a rule covers have its verdict, and label the rest: the share of blocked URLs by last part of the host, by
    its last two parts and by first part of the path is counted over all of them; the trees learn from at most
    ``max_rows`` different ones, chosen by a hash.  A null URL has empty parts and is judged as an empty one.  If rules
    block and allow nothing between them, or only one of both, all other URLs are allowed.
    """
    host, path = url_parts(F.col("row")[url])
    parts = pages.select(F.struct("*").alias("row")).select("row", host.alias("host"), path.alias("path"))
    rule, says = rule_for(F.col("host"), F.col("path"), rules)
    text = F.coalesce(F.col("row")[url], F.lit(""))
    keys = {
        "suffix": F.substring_index("host", ".", -1),
        "domain": F.substring_index("host", ".", -2),
        "folder": F.substring_index(F.substring_index("path", "/", 2), "/", -1),
    }
    rows = parts.select("*", rule.alias("rule"), says.alias("says"), text.alias("text")).select(
        "*", *(key.alias(name) for name, key in keys.items())
    )
    known = rows.where("says is not null").withColumn("blocked", (F.col("says") == "block").cast("double"))
    overall = known.agg(F.avg("blocked")).first()[0]
    if overall is None or overall in (0.0, 1.0):
        verdict = F.coalesce("says", F.lit("allow"))
        return rows.select("row", "host", "path", "rule", verdict.alias("verdict"))

    def with_shares(frame: DataFrame) -> DataFrame:
        for name in keys:
            share = (F.sum("blocked") + PRIOR_ROWS * overall) / (F.count("*") + PRIOR_ROWS)
            frame = frame.join(known.groupBy(name).agg(share.alias(f"{name}_share")), name, "left")
        return frame.fillna(overall, [f"{name}_share" for name in keys])

    lexical = _lexical(F.col("text"), F.col("host"), F.col("path"))
    names = [*lexical, *(f"{name}_share" for name in keys)]

    def assembled(frame: DataFrame) -> DataFrame:
        featured = with_shares(frame).select("*", *(x.cast("double").alias(name) for name, x in lexical.items()))
        return VectorAssembler(inputCols=names, outputCol="features").transform(featured)

    sample = known.drop("row").distinct().orderBy(F.xxhash64("text"), "text").limit(max_rows)
    trees = GBTClassifier(labelCol="blocked", maxIter=10, maxDepth=4, seed=7).fit(assembled(sample))
    scored = trees.transform(assembled(rows)).withColumn("blocked", vector_to_array("probability")[1])
    verdict = F.coalesce("says", F.when(F.col("blocked") >= 0.5, "block").otherwise("allow"))
    return scored.select("row", "host", "path", "rule", verdict.alias("verdict"), "blocked")


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the rule that says so, if any."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judged(pages).select("row.page_id", "host", "path", "rule", "verdict")
