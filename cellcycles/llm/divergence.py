"""How far the words of each source of a language are from those of its other sources.

Each group, a language and a source, gives every common term a share in whole billionths.  The sum of the differences is
taken in a cube of cells (block of groups, other block of groups, block of terms): each gets only the shares of its terms in its groups, so its
size is bounded however large a source or a vocabulary is, and the parts are added along the terms.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellcycles.operators.sizing import materialize

#: Documents of a language that a term must occur in.
MIN_DOCS = 30
#: Groups and terms, at most and on average, along a side of a cell.
GROUPS_PER_CELL = 64
TERMS_PER_CELL = 8192
TOP_TERMS = 50
#: Added to each count, so that no share is zero.
PRIOR = 5
SCALE = 1_000_000_000

#: Terms that a task counts before it hands them on.
_HELD = 200_000
_PIECE = 1 << 20
# Letters and all bytes of characters beyond ASCII stay, A-Z as a-z; the rest divides terms.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a piece of it at a time."""
    text, at = text.translate(_TERM_BYTES), 0
    while at < len(text):
        end = text.find(b" ", at + _PIECE) if len(text) - at > _PIECE else -1
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term in each group, as far as the task has seen them; null for the group itself."""
    counts: dict[tuple[str, str], Counter] = {}
    docs: dict[tuple[str, str], Counter] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for group, found in counts.items():
            terms = [None, *found]
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([group[0]] * len(terms), pa.string()),
                "source": pa.array([group[1]] * len(terms), pa.string()),
                "term": pa.array(terms, pa.binary()).cast(pa.string()),
                "count": pa.array([0, *found.values()], pa.int64()),
                "docs": pa.array([0, *map(docs[group].__getitem__, found)], pa.int64()),
            })
        counts.clear()
        docs.clear()

    for batch in batches:
        langs, sources, texts = (batch.column(c) for c in ("lang", "source", "text"))
        for k in range(len(batch)):
            group = langs[k].as_py(), sources[k].as_py()
            own, seen = counts.setdefault(group, Counter()), set()
            for terms in _terms(texts[k].as_py()):
                own.update(terms)
                seen.update(terms)
            docs.setdefault(group, Counter()).update(seen)
            if k % 64 == 0 and sum(map(len, counts.values())) > _HELD:
                yield from rows()
    yield from rows()


def _share(count: str, total: str, terms: str):
    """1 plus the whole part of ``SCALE`` (count + ``PRIOR``) / (total + ``PRIOR`` terms), in exact arithmetic."""
    above = f"cast({SCALE} as decimal(10)) * cast({count} + {PRIOR} as decimal(19))"
    return F.expr(f"1 + ({above}) div cast({total} + {PRIOR} * {terms} as decimal(19))")


def _cell(rows: pa.Table, same_block: bool) -> pa.Table:
    """For each two groups of a cell, the sum over its terms of the difference of their shares, less that of terms in neither.

    ``one`` and ``two`` are numbers of groups, ``one`` the smaller.  Side 0 has the groups of the first block and side 1
    those of the other, if that is another.
    """
    term = rows.column("term").combine_chunks().dictionary_encode().indices
    known = np.asarray(term.is_valid())
    group, side = rows.column("group").to_numpy(), rows.column("side").to_numpy()
    share, base = rows.column("share").to_numpy(), rows.column("base").to_numpy()
    at = term.fill_null(0).to_numpy()
    matrices = []
    for k in (0, 1):
        here = side == k
        groups, first, number = np.unique(group[here], return_index=True, return_inverse=True)
        bases = base[here][first]
        shares = np.repeat(bases[:, None], at.max(initial=0) + 1, axis=1)
        inside = known[here]
        shares[number[inside], at[here][inside]] = share[here][inside]
        matrices.append((groups, bases, shares))
    (ones, base_one, own), (twos, base_two, others) = matrices[:1] * 2 if same_block else matrices
    found = []
    for k, one in enumerate(ones):
        apart = np.abs(others - own[k]).sum(axis=1) - np.abs(base_two - base_one[k]) * own.shape[1]
        later = twos > one
        found.append((np.full(later.sum(), one), twos[later], apart[later]))
    one, two, apart = (np.concatenate(x) for x in zip(*found))
    return pa.table({"one": one, "two": two, "apart": apart})


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``) for every source of every language in ``docs``.

    A language's terms are runs of letters, and of any characters beyond ASCII, with A-Z in lower case, that ``min_docs`` of its documents hold.
    Each source, and the language as a whole, gives each of these terms a share in billionths.  Part ``pair`` has the other sources of the
    language as items, with the sum of the differences of all shares; part ``term`` has the ``top_terms`` terms whose share in the
    source is most above that in the language.  Ranks count from 1, by falling value and then by item.

    Null text, language and source count as empty ones; repeated rows count each time.  A source without terms, and one of a language without common terms,
    still has its pairs.  An empty table gives no rows.
    """
    columns = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]
    texts = docs.select(*columns, F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counted = texts.mapInArrow(_counted, "lang string, source string, term string, count bigint, docs bigint")
    counts = materialize(
        counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    )

    # A language's common terms, with their number and occurrences.
    common = counts.where("term is not null").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("count").alias("in_lang")
    )
    common = common.where(F.col("docs") >= min_docs).drop("docs")
    langs = common.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    kept = counts.join(common, ["lang", "term"])
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("bigint").alias("group")
    groups = counts.where("term is null").select("lang", "source", number)  # one row per group
    groups = groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["total", "terms", "lang_total"])
    base = F.when(F.col("terms") > 0, _share("0L", "total", "terms")).otherwise(F.lit(0))
    blocks = F.ceil(F.max("group").over(Window.partitionBy("lang")) / GROUPS_PER_CELL).cast("int")
    groups = materialize(groups.select("*", base.alias("base"), blocks.alias("blocks")))

    shares = kept.join(groups, ["lang", "source"]).withColumn("share", _share("count", "total", "terms"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    above = shares.select(
        "lang",
        "source",
        F.lit("term").alias("part"),
        F.col("term").alias("item"),
        (F.col("share") - _share("in_lang", "lang_total", "terms")).alias("value"),
    )
    above = above.where("value > 0").select("*", rank.alias("rank")).where(F.col("rank") <= top_terms)

    # A share goes to the cells of its term's block; a row without term brings each group to all cells of its block.
    slices = F.ceil(F.greatest("terms", F.lit(1)) / TERMS_PER_CELL).cast("int")
    columns = ["lang", "group", "blocks", "base"]
    members = shares.select(*columns, "term", "share", F.pmod(F.xxhash64("term"), slices).cast("int").alias("term_block"))
    present = F.explode(F.sequence(F.lit(0), slices - 1)).alias("term_block")
    members = members.unionByName(groups.select(*columns, present), allowMissingColumns=True).fillna(0, ["share"])
    own = F.floor((F.col("group") - 1) / GROUPS_PER_CELL).cast("int").alias("own")
    members = members.select("*", own, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    members = members.select(
        "lang",
        F.least("own", "other").alias("block"),
        F.greatest("own", "other").alias("other_block"),
        "term_block",
        (F.col("own") > F.col("other")).cast("int").alias("side"),
        *("group", "base", "term", "share"),
    )
    cell = ["lang", "block", "other_block", "term_block"]

    def apart(key: tuple, rows: pa.Table) -> pa.Table:
        found = _cell(rows, key[1] == key[2])
        return found.add_column(0, "lang", pa.array([key[0].as_py()] * len(found), pa.string()))

    parts = members.groupBy(*cell).applyInArrow(apart, "lang string, one bigint, two bigint, apart bigint")
    pairs = parts.groupBy("lang", "one", "two").agg(F.sum("apart").alias("apart"))
    sides = [
        groups.select("lang", F.col("group").alias(name), F.struct("source", "base", "terms").alias(f"group_{name}"))
        for name in ("one", "two")
    ]
    pairs = pairs.join(sides[0], ["lang", "one"]).join(sides[1], ["lang", "two"])
    # Terms in neither group differ by the shares of absent terms.
    value = F.col("apart") + F.abs(F.col("group_one.base") - F.col("group_two.base")) * F.col("group_one.terms")
    both = F.inline(F.array(*(
        F.struct(F.col(f"group_{a}.source").alias("source"), F.lit("pair").alias("part"), F.col(f"group_{b}.source").alias("item"), value.alias("value"))
        for a, b in (("one", "two"), ("two", "one"))
    )))
    return pairs.select("lang", both).select("*", rank.alias("rank")).unionByName(above)


def document_source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each source of the documents is from the others of its language, and the terms that set it apart."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
