"""Words of whole text columns as positions and 64-bit hashes, computed with numpy on Arrow buffers.

Texts are handled in runs of about a quarter of a megabyte, so memory stays bounded by the longest text.
Word classes are sets of ASCII characters; every character beyond ASCII belongs to words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 1 << 18

_PRIME = 0x9E3779B97F4A7C15
_INVERSE = pow(_PRIME, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20210401).integers(1, 1 << 63, 256, dtype=np.uint64)

LETTERS_AND_DIGITS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
NOT_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


class _Powers:
    """Powers of an odd multiplier and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, RUN_BYTES + 1)
            self.up, self.down = np.full(size, _PRIME, np.uint64), np.full(size, _INVERSE, np.uint64)
            for powers in (self.up, self.down):
                powers[0] = 1
                np.cumprod(powers, out=powers)
        return self.up, self.down


_powers = _Powers()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class Spans:
    """Hashes of any spans of a sequence of 64-bit codes, the same wherever a span stands."""

    def __init__(self, codes: np.ndarray) -> None:
        up, self.down = _powers.to(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[: len(codes)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])


@dataclass
class Words:
    """The words of consecutive rows: ``rows`` holds each row's first word and, at the end, the number of words."""

    first: int
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    spans: Spans
    hashes: np.ndarray

    @property
    def row_of(self) -> np.ndarray:
        """Row of each word, counted from ``first``."""
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))

    def grams(self, n: int) -> np.ndarray:
        """Hash of the ``n`` words from each word on, rows not regarded."""
        if len(self.hashes) < n:
            return np.zeros(0, np.uint64)
        starts = np.arange(len(self.hashes) - n + 1)
        return Spans(self.hashes)(starts, starts + n)

    def whole(self, n: int) -> np.ndarray:
        """Words from which ``n`` words follow in the same row."""
        last = np.repeat(self.rows[1:], np.diff(self.rows)) - n
        return np.flatnonzero(np.arange(len(last)) <= last)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets and bytes of a string column; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return offsets, np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def words(texts: pa.Array, in_word: np.ndarray, fold: bool = False) -> Iterator[Words]:
    """Words of every row, in runs of rows; ``fold`` makes A-Z count as a-z."""
    if not len(texts):
        return
    codes = _BYTE_CODES.copy()
    if fold:
        codes[65:91] = codes[97:123]
    offsets, data = text_buffers(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, "right")) - 1)
        last = min(last, len(texts))
        own = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        inside = in_word[part]
        before, after = np.zeros(len(part), bool), np.zeros(len(part), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = own[(own > 0) & (own < len(part))]
        before[edges], after[edges - 1] = False, False
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        spans = Spans(codes[part])
        yield Words(first, np.searchsorted(starts, own), starts, ends, part, spans, spans(starts, ends))
        first = last


def long_lists(runs: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """A column of lists of 64-bit integers, from each run's flat values and the length of each row's list."""
    flat = np.concatenate([*(values for values, _ in runs), np.zeros(0, np.uint64)]).view(np.int64)
    counts = np.concatenate([[0], *(counts for _, counts in runs)])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(counts).astype(np.int32)), pa.array(flat))
