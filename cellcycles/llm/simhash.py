"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in a few bits, and what they connect."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcycles.llm.components import components
from cellcycles.llm.lineage import saved

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BLOCK = 4096

_FOLD = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _fingerprint(text: bytes, n: int) -> int:
    words = text.translate(_FOLD).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = (np.concatenate([[0], ends[:-1]])[: max(1, len(words) - n + 1)]).tolist()
    ends = (ends[min(n, len(words)) - 1 :] - 1).tolist()
    ones = np.zeros(64, np.int64)
    for k in range(0, len(starts), 1 << 16):
        part = zip(starts[k : k + (1 << 16)], ends[k : k + (1 << 16)])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in part], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprint_of(shingle_words: int):
    """Column function: text to its SimHash fingerprint."""

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t or b"", shingle_words) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return fingerprint


def _posting_positions(shared: int) -> list[tuple[int, ...]]:
    """Sets of byte positions, at least one of which lies within any ``shared`` of the 8 positions.

    From four shared bytes on, 20 triples suffice: with the positions dealt to three groups in a circle, those within
    a group, and those with two positions in a group and one in the next.
    """
    if shared < 4:
        return list(combinations(range(8), shared))
    return [triple for triple in combinations(range(8), 3) if _two_then_next([p % 3 for p in triple])]


def _two_then_next(groups: list[int]) -> bool:
    """Whether all three are in one group, or two in a group and one in the group after it."""
    twice = max(groups, key=groups.count)
    return all(g in (twice, (twice + 1) % 3) for g in groups)


def _near(one: np.ndarray, many: np.ndarray, max_bits: int) -> np.ndarray:
    """Which fingerprints share enough bytes by position and, verified, differ in no more than ``max_bits``."""
    differing = one ^ many
    enough = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1) >= 8 - max_bits
    enough[enough] = np.bitwise_count(differing[enough]) <= max_bits
    return enough


def links_within(max_bits: int):
    """Column function: fingerprints of one posting to links that connect what is connected among them."""

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def links(postings: pa.Array) -> pa.Array:
        a, b, counts = [], [], [0]
        for posting in postings:
            left, found = posting.values.to_numpy().view(np.uint64), 0
            while len(left):
                reached, left = left[:1], left[1:]
                while len(reached) and len(left):  # each fingerprint is compared with those not reached so far
                    near = _near(reached[0], left, max_bits)
                    new, left = left[near], left[~near]
                    a.append(np.full(len(new), reached[0]))
                    b.append(new)
                    found += len(new)
                    reached = np.concatenate([reached[1:], new])
            counts.append(found)
        a, b = (pa.array(np.concatenate([*x, np.zeros(0, np.uint64)]).view(np.int64)) for x in (a, b))
        return pa.ListArray.from_arrays(
            pa.array(np.cumsum(counts).astype(np.int32)), pa.StructArray.from_arrays([a, b], ["a", "b"])
        )

    return links


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``-``b`` between distinct values of ``fingerprint`` that connect all those within ``max_bits`` bits.

    Two 64-bit values that differ in d bits share at least 8 - d of their 8 bytes by position, so each value is posted
    under sets of positions with its bytes there, chosen so that every such pair meets in a posting.  Within a posting,
    pairs are tallied and verified, but only links to values not yet reached are returned, never all pairs.  A posting
    of more than ``BLOCK`` values is dealt to blocks, and every two blocks meet in a group of their own.
    """
    if not 0 <= max_bits < 8:
        raise ValueError("max_bits must be between 0 and 7")
    value = F.col("fingerprint")
    postings = []
    for k, positions in enumerate(_posting_positions(8 - max_bits)):
        key = F.lit(k).cast("long")
        for p in positions:
            key = F.shiftleft(key, 8).bitwiseOR(F.shiftright(value, 8 * p).bitwiseAND(F.lit(255)))
        postings.append(key)
    posted = prints.select("fingerprint", F.explode(F.array(*postings)).alias("posting"))
    large = posted.groupBy("posting").count().where(F.col("count") > BLOCK)
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("int")
    dealt = (
        posted.join(large, "posting", "left")
        .select("posting", "fingerprint", blocks.alias("blocks"))
        .select("*", F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int").alias("own"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    )
    groups = (
        dealt.groupBy("posting", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
        .agg(F.collect_list("fingerprint").alias("values"))
        .where(F.size("values") > 1)
    )
    return groups.select(F.explode(links_within(max_bits)("values")).alias("link")).select("link.*")


def near_copies(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """(``doc_id``, ``fingerprint``, ``component_id``) of every row of ``docs``.

    The fingerprint has a bit set where more than half of the shingles' hashes have it.  Words are runs of characters
    other than white space, A-Z as a-z; a text of fewer words than a shingle is one shingle, and null and empty texts
    have fingerprint 0, which links like any other.  The component is named by the smallest id that can be reached
    over fingerprints ``max_bits`` apart or less; it is null only if no row of the component has an id.  Exact copies
    are one fingerprint, whose links are made once.
    """
    prints = saved(
        docs.select(F.col(doc_id).alias("doc_id"), fingerprint_of(shingle_words)(text).alias("fingerprint"))
    )
    classes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low")))
    roots = components(fingerprint_links(classes.select("fingerprint"), max_bits))
    rooted = classes.join(roots, F.col("node") == F.col("fingerprint"), "left").select(
        "fingerprint", "low", F.coalesce("root", "fingerprint").alias("root")
    )
    names = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    return prints.join(rooted.join(names, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint, and the smallest id among the near copies that it belongs to."""
    found = near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
