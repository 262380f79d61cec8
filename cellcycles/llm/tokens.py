"""Byte-pair encoding and decoding with a given vocabulary.

Each word starts as a doubly linked list of byte symbols.  Its neighbouring pairs wait in a priority queue by merge
rank; the best pair is merged, its new neighbours enter the queue, and entries whose symbols have changed since are
skipped.  Words repeat, so every worker remembers the pieces of text it has met lately, up to a fixed number.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REMEMBERED_PIECES = 200_000
#: Texts that a worker encodes and decodes before it hands them on.
ROWS_AT_ONCE = 250
#: Letters new in Unicode 16.
LATE_LETTERS = re.compile(
    "[\u1c89-\u1c8a\ua7cb-\ua7cd\ua7da-\ua7dc\U000105c0-\U000105f3\U00010d4a-\U00010d65\U00010d6f-\U00010d85"
    "\U00010ec2-\U00010ec4\U00011380-\U00011389\U0001138b\U0001138e\U00011390-\U000113b5\U000113b7\U000113d1\U000113d3"
    "\U00011bc0-\U00011be0\U00013460-\U000143fa\U00016100-\U0001611d\U00016d40-\U00016d6c\U00018cff"
    "\U0001e5d0-\U0001e5ed\U0001e5f0]"
)
#: Lower case of letters new in Unicode 16 and 17.
LATE_LOWER = {
    0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x19B,
    **{c: c + 0x20 for c in range(0x10D50, 0x10D66)},
    **{c: c + 0x1B for c in range(0x16EA0, 0x16EB9)},
}


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Codec:
    """Encoder and decoder for a byte-level BPE vocabulary file with word ends, lower-cased text and split words."""

    def __init__(self, vocabulary: dict) -> None:
        model = vocabulary["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"] or ""
        pairs = [tuple(p.split(" ") if isinstance(p, str) else p) for p in model["merges"]]
        # Symbols are ids throughout; a pair is one number, and its rank tells what it merges to.
        self.ranks = {self.ids[a] << 32 | self.ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [self.ids[a + b] for a, b in pairs]
        self.inner = [self.ids[s] for s in _byte_symbols()]
        self.last = [self.ids[s + self.end] for s in _byte_symbols()]
        steps = vocabulary["pre_tokenizer"]["pretokenizers"]
        split = next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split")
        self.words = regex.compile(split)
        self.special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        strings = {i: s for s, i in (self.ids | self.special).items()}
        self.strings = pa.array([strings.get(i) for i in range(max(strings) + 1)])
        self.word = lru_cache(REMEMBERED_PIECES)(self._word)
        self.piece = lru_cache(REMEMBERED_PIECES)(self._piece)

    def _piece(self, piece: str) -> bytes:
        """Ids, as 32-bit integers, of a piece of text between spaces."""
        text = lowered(unicodedata.normalize("NFC", piece))
        return b"".join([self.word(text[w.start() : w.end()]) for w in self.words.finditer(shape(text))])

    def _word(self, word: str) -> bytes:
        """Ids of one word, by merging its best-ranked neighbours first; of equal pairs, the first."""
        data, rank_of, merged = word.encode(), self.ranks.get, self.merged
        symbols = [self.inner[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        size = len(symbols)
        left, right = list(range(-1, size - 1)), list(range(1, size + 1))
        ranks = [rank_of(a << 32 | b) for a, b in zip(symbols, symbols[1:])]
        queue = [rank * size + i for i, rank in enumerate(ranks) if rank is not None]
        heapify(queue)
        while queue:
            rank, i = divmod(heappop(queue), size)
            j = right[i]
            if j == size or rank_of(symbols[i] << 32 | symbols[j]) != rank:
                continue  # one of the two has been merged since
            symbols[i] = new = merged[rank]
            symbols[j] = -1
            before, after = left[i], right[j]
            right[i] = after
            if after < size:
                left[after] = i
                if (rank := rank_of(new << 32 | symbols[after])) is not None:
                    heappush(queue, rank * size + i)
            if before >= 0 and (rank := rank_of(symbols[before] << 32 | new)) is not None:
                heappush(queue, rank * size + before)
        return array("i", [s for s in symbols if s >= 0]).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; the strings of special tokens become those tokens."""
        ids = []
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.special:
                ids.append(np.int32(self.special[part]).tobytes())
            else:
                ids += map(self.piece, part.replace("\n", " ").split(" "))
        return np.frombuffer(b"".join(ids), np.int32)

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text of a column."""
        ids = [self.encode(text.as_py() or "") for text in texts]
        offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*ids, np.zeros(0, np.int32)])))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts of lists of ids: their vocabulary strings, with a space between them, as vocabularies without a
        decoder of their own have it."""
        strings = pc.take(self.strings, ids.flatten())
        offsets = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())])
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), strings), " ")


def lowered(text: str) -> str:
    """Lower case by character, without regard to its neighbours."""
    if not text.isprintable():
        text = text.translate(LATE_LOWER)
    return text.lower() if "Σ" not in text else "".join([c.lower() for c in text])


def shape(text: str) -> str:
    """The text with a plain symbol for each character that is no letter up to Unicode 16.

    The expression that splits words may know newer letters, and Python's tables older ones only.
    """
    if text.isprintable():
        return text
    return "".join(["\ufffd" if unicodedata.category(c) == "Cn" and not LATE_LETTERS.match(c) else c for c in text])


@lru_cache(4)
def _codec(vocabulary: str) -> Codec:
    return Codec(json.loads(vocabulary))


def _vocabulary(spark: SparkSession, path: str):
    """The vocabulary file's text, read where the session runs and sent to each executor once; a few megabytes."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encoder(spark: SparkSession, path: str):
    """Column function: text to its token ids by the vocabulary file at ``path``; null counts as empty."""
    vocabulary = _vocabulary(spark, path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _codec(vocabulary.value).encode_all(texts)

    return encode


def decoder(spark: SparkSession, path: str):
    """Column function: token ids to text by the vocabulary file at ``path``; null counts as no ids."""
    vocabulary = _vocabulary(spark, path)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _codec(vocabulary.value).decode(ids)

    return decode


def round_trip(spark: SparkSession, path: str):
    """Column function: text to its token ``ids`` and the ``decoded`` text of these ids; null counts as empty.

    Both steps run in the same worker, a few texts at a time, so it never holds the ids and strings of a whole batch.
    """
    vocabulary = _vocabulary(spark, path)

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(vocabulary.value)
        for texts in batches:
            for k in range(0, len(texts), ROWS_AT_ONCE):
                ids = codec.encode_all(texts.slice(k, ROWS_AT_ONCE))
                yield pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

    return both


def vocabulary_path() -> str:
    """The vocabulary file for words in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's number of tokens, and digests of its ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    coded = docs.select("doc_id", round_trip(spark, vocabulary_path())("text").alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("coded.ids", " "), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
