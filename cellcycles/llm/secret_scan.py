"""Secret scans: credentials in texts, found by known forms and by lexing assignments.

Known forms are a sensitive name with a long value, access key ids and long hexadecimal strings.  Beyond them, a text is
read as source or configuration: each assignment is a name with a literal or with another name, constants are
followed through such names, and a literal counts as a secret if the names that it reaches are sensitive and the
literal itself looks random enough.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "literal")
MIN_LITERAL = 8
MIN_SCORE = 1.0
ROWS_AT_ONCE = 256

_NAMED = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_NAMED_HINT = re.compile(r"(?ai:passw|secret|token|api_?key)")

# An assignment: a name, perhaps quoted or dotted; `=`, `:`, `:=` or `=>`; a quoted literal, or the first character of a
# name or a bare value.  A backslash escapes a quote, unless no other quote follows on the line.
_ASSIGNMENT = re.compile(
    r"""(?<![\w$.-])["']?(?P<name>[A-Za-z_$][\w$.-]*+)["']?[\x20\t]*(?::=|=>|=(?!=)|:(?!:|//))[\x20\t]*"""
    r"""(?:"(?P<double>(?:[^"\\\n]++|\\(?:\r?\n|.))++(?=")|[^"\n]++)"""
    r""""|'(?P<single>(?:[^'\\\n]++|\\(?:\r?\n|.))++(?=')|[^'\n]++)'"""
    r"""|(?P<bare>[^\s"'`,;(){}\[\]<>]))""",
    re.ASCII,
)
_BARE = re.compile(r"""[^\s"'`,;(){}\[\]<>]++""", re.ASCII)
_NAME = re.compile(r"[A-Za-z_$][\w$]*(?:\.[A-Za-z_$][\w$]*)*", re.ASCII)
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# How much a part of a name says that its value is secret.
_SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "token": 0.9, "credential": 0.9,
    "credentials": 0.9, "apikey": 1.0, "private": 0.5, "auth": 0.5, "access": 0.4, "api": 0.4, "client": 0.2,
    "signing": 0.5, "encryption": 0.5, "key": 0.5,
}


def _sensitivity(name: str) -> float:
    return sum(_SENSITIVE.get(part.lower(), 0.0) for part in set(_NAME_PARTS.findall(name)))


def _randomness(counts: Counter) -> float:
    """Bits per character relative to three bits, at most 1; a word of letters alone counts half."""
    n = counts.total()
    bits = -sum(c / n * math.log2(c / n) for c in counts.values() if c)
    return min(1.0, bits / 3) * (0.5 if all(x.isalpha() for x, c in counts.items() if c) else 1.0)


def _literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals that sensitive names hold, directly or through other names.

    A literal that is no secret itself is read for assignments, too, as in a URL.
    """
    held: dict[str, tuple[int, int]] = {}
    scores: dict[tuple[int, int], float] = {}
    counts, counted = Counter(), (0, 0)
    at = bare_end = inside = 0
    while found := _ASSIGNMENT.search(text, at):
        kind = found.lastgroup or ""
        name, span = found["name"], found.span(kind)
        if kind == "bare":
            if span[0] >= bare_end:
                bare_end = _BARE.match(text, span[0]).end()
            span = span[0], bare_end
        at, end = span
        if kind == "bare" and _NAME.fullmatch(text, *span):
            span = held.get(text[slice(*span)], span)  # a constant keeps the place of its literal
        if at < inside:
            held.setdefault(name, span)  # what a literal says doesn't replace a constant
        else:
            held[name] = span
        inside = max(inside, end)
        weight = _sensitivity(name)
        if weight >= MIN_SCORE / 2 and span[1] - span[0] >= MIN_LITERAL:
            if span[1] == counted[1] and span[0] >= counted[0]:  # the rest of a value that was counted
                counts.subtract(text[counted[0] : span[0]])
            else:
                counts = Counter(text[slice(*span)])
            counted = span
            scores[span] = max(scores.get(span, 0.0), weight * _randomness(counts))
            if scores[span] >= MIN_SCORE / 2:
                at = end
    return [span for span, score in scores.items() if score >= MIN_SCORE / 2]


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's place in ``KINDS``, end) of every secret, in order; positions count characters."""
    spans = []
    if _NAMED_HINT.search(text):
        spans += [(m.start(), 0, m.end()) for m in _NAMED.finditer(text) if m.end(1) - m.start(1) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        spans += [(start, 3, end) for start, end in _literals(text)]
    return sorted(spans)


def _secrets(texts: pa.Array) -> pa.Array:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    found = [[(KINDS[k], a, b) for a, k, b in secret_spans(text or "")] for text in texts.to_pylist()]
    return pa.array([[dict(zip(("kind", "start", "end"), span)) for span in spans] for spans in found], pa.list_(kind))


def _redacted(texts: pa.Array, secrets: pa.Array) -> pa.Array:
    out = []
    for text, spans in zip(texts.to_pylist(), secrets.to_pylist()):
        if text is not None and spans:
            pieces, at = [], 0
            for span in spans:
                if span["end"] > at:
                    pieces += [text[at : span["start"]], "[secret]" if span["start"] >= at else ""]
                    at = span["end"]
            text = "".join([*pieces, text[at:]])
        out.append(text)
    return pa.array(out, texts.type)


def secrets_in(text: Column | str) -> Column:
    """The secrets in a text: ``kind``, ``start`` and ``end`` (exclusive) in characters, by start, then kind.

    Kinds: ``assign`` (a sensitive name with a value of 12 characters or more), ``access`` (access key ids), ``hex`` (16
    or more hexadecimal digits) and ``literal`` (literals that reach a sensitive name through assignments).  Spans of
    different kinds may overlap.  Null and empty texts hold none.
    """
    return F.arrow_udf(_secrets, "array<struct<kind:string,start:bigint,end:bigint>>")(text)


def _without_secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        for k in range(0, len(texts), ROWS_AT_ONCE):
            part = texts.slice(k, ROWS_AT_ONCE)
            yield _redacted(part, _secrets(part))


def redacted(text: Column | str, secrets: Column | str | None = None) -> Column:
    """The text with every span of ``secrets`` (ordered by start) replaced by ``[secret]``; null stays null.

    Without ``secrets``, those of ``secrets_in`` are found and replaced in the same worker, a few texts at a time, so
    texts aren't held by two workers, nor the spans of a whole batch by any.
    """
    if secrets is None:
        return F.arrow_udf(_without_secrets, "string")(text)
    return F.arrow_udf(_redacted, "string")(text, secrets)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's number of secrets by known form, a digest of their places, and all places as text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", secrets_in("text").alias("secrets"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return docs.select(
        "doc_id",
        *(count(kind) for kind in KINDS[:3]),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != KINDS[3])), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
