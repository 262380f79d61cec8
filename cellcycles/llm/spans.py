"""Finding long runs of words that texts share, by winnowed seeds that are extended to whole windows.

A seed is the smallest hash of ``k`` consecutive words within a window of ``n`` words.  Equal windows have equal
seeds, so joining texts on their few seeds misses no shared window; the windows around a shared seed are then
compared as a whole, and overlapping windows that match make up the maximal shared passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from cellcycles.llm.words import Words, long_lists, mixed, words

SEED_WORDS = 5


def _windows(run: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and seed of every window of ``n`` words."""
    k = min(SEED_WORDS, (n + 1) // 2)
    low, width, span = run.grams(k), n - k + 1, 1
    while span < width:  # the minimum over a longer span, from two shorter ones
        step = min(span, width - span)
        low = np.minimum(low[: max(0, len(low) - step)], low[step:])
        span += step
    at = run.whole(n)
    return at, mixed(low[at] + np.uint64(n))


def _hashes(run: Words, n: int, at: np.ndarray) -> np.ndarray:
    """Hash of the window of ``n`` words at each start."""
    return mixed(run.grams(n)[at] + np.uint64(n))


def _by_row(found: list[np.ndarray], rows: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Values in row order, and how many each row has."""
    row = np.concatenate([*rows, np.zeros(0, np.int64)])
    order = np.argsort(row, kind="stable") if len(rows) > 1 else slice(None)
    return np.concatenate([*found, np.zeros(0, np.uint64)])[order], np.bincount(row, minlength=size)


def _in_row(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Values that are equal only if the row is equal, too."""
    return values + mixed(rows.astype(np.uint64) + np.uint64(1))


def _row_values(lists: pa.Array, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Flat values of the lists in a range of rows, and the row of each, counted from ``first``."""
    part = lists.slice(first, last - first)
    offsets = part.offsets.to_numpy()
    counts = np.where(part.is_null().to_numpy(zero_copy_only=False), 0, np.diff(offsets))
    flat = part.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    return flat, np.repeat(np.arange(last - first), counts)


def seeds_of(lengths: list[int], in_word: np.ndarray, fold: bool):
    """Column function: text to the seeds of its windows of the given lengths."""

    @F.arrow_udf("array<bigint>")
    def seeds(texts: pa.Array) -> pa.Array:
        lists = []
        for run in words(texts, in_word, fold):
            row_of, found, rows = run.row_of, [], []
            for n in lengths:
                at, seed = _windows(run, n)
                row = row_of[at]
                new = np.ones(len(at), bool)  # neighbouring windows often share their seed
                new[1:] = (seed[1:] != seed[:-1]) | (row[1:] != row[:-1])
                found.append(seed[new])
                rows.append(row[new])
            lists.append(_by_row(found, rows, len(run.rows) - 1))
        return long_lists(lists)

    return seeds


def windows_of(lengths: list[int], in_word: np.ndarray, fold: bool):
    """Column function: text and shared seeds to the hashes of the windows that have such a seed."""

    @F.arrow_udf("array<bigint>")
    def windows(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        lists = []
        for run in words(_where(texts, seeds), in_word, fold):
            size = len(run.rows) - 1
            shared, _ = _row_values(seeds, run.first, run.first + size)
            row_of, found, rows = run.row_of, [], []
            for n in lengths if len(run.hashes) else []:
                at, seed = _windows(run, n)
                at = at[np.isin(seed, shared)]
                found.append(_hashes(run, n, at))
                rows.append(row_of[at])
            lists.append(_by_row(found, rows, size))
        return long_lists(lists)

    return windows


def index_of(length: int, in_word: np.ndarray, fold: bool):
    """Column function: text to the seeds and hashes of its windows; a shorter text is one window."""

    @F.arrow_udf("struct<seeds:array<bigint>,windows:array<bigint>>")
    def index(texts: pa.Array) -> pa.Array:
        seeds, windows = [], []
        for run in words(texts, in_word, fold):
            row_of, sizes = run.row_of, np.minimum(np.diff(run.rows), length)
            found, hashes, rows = [], [], []
            for n in range(1, length + 1):
                at, seed = _windows(run, n)
                own = sizes[row_of[at]] == n
                found.append(seed[own])
                hashes.append(_hashes(run, n, at[own]))
                rows.append(row_of[at[own]])
            seeds.append(_by_row(found, rows, len(sizes)))
            windows.append(_by_row(hashes, rows, len(sizes)))
        return pa.StructArray.from_arrays([long_lists(seeds), long_lists(windows)], ["seeds", "windows"])

    return index


def _where(texts: pa.Array, lists: pa.Array) -> pa.Array:
    """Texts of the rows that have values in their list; null elsewhere."""
    return pc.if_else(pc.greater(pc.list_value_length(lists), 0), texts, pa.scalar(None, texts.type))


def covered(run: Words, hits: pa.Array, lengths: list[int]) -> np.ndarray:
    """Whether each word lies in a window that is among its row's hits."""
    size = len(run.rows) - 1
    own, rows = _row_values(hits, run.first, run.first + size)
    depth = np.zeros(len(run.hashes) + 1, np.int64)
    if len(own):
        own, row_of = _in_row(own, rows), run.row_of
        busy = np.bincount(rows, minlength=size) > 0
        for n in lengths:
            at = run.whole(n)
            at = at[busy[row_of[at]]]
            at = at[np.isin(_in_row(_hashes(run, n, at), row_of[at]), own)]
            depth[at] += 1
            depth[at + n] -= 1
    return np.cumsum(depth[:-1]) > 0
