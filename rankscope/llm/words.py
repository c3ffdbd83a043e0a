"""Whole texts as bytes, words and word n-grams, a batch at a time with numpy.

A word is a run of characters other than ASCII white space (space, tab to
carriage return); A-Z count as a-z. Texts are read as the UTF-8 bytes that
Arrow holds, a part of a megabyte at a time: arrays made from them are many
times as large, and every worker keeps the memory of its largest ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one pass of numpy works on.
SLICE = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
NOT_SPACE = ~_SPACE
_BASE = 0x9E3779B97F4A7C15
#: A random 64-bit value for each byte, and the same with one value for a letter and its capital.
EXACT = np.random.default_rng(20240902).integers(0, 1 << 64, 256, dtype=np.uint64)
CASELESS = EXACT.copy()
CASELESS[65:91] = CASELESS[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_BASE, SLICE + 4096)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), SLICE + 4096)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset at which each begins; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def by_parts(texts: pa.Array, work: Callable[[pa.Array], pa.Array], size: int = 2 * SLICE) -> pa.Array:
    """``work`` on runs of whole texts of about ``size`` bytes each, its results as one array."""
    _, offsets = text_bytes(texts)
    out, at = [], 0
    while at < len(texts) or not out:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size))) if len(texts) else 0
        out.append(work(texts.slice(at, to - at)))
        at = to
        if not len(texts):
            break
    return pa.concat_arrays(out)


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of true values that doesn't cross from one text to the next."""
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(inside)]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    ends[last] = inside[last]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def run_hashes(data: np.ndarray, at: np.ndarray, to: np.ndarray, values: np.ndarray = CASELESS) -> np.ndarray:
    """A 64-bit hash of the bytes of each run, the runs being in order and apart."""
    out = np.empty(len(at), np.uint64)
    i = 0
    while i < len(at):
        begin = at[i]
        j = max(i + 1, int(np.searchsorted(to, begin + SLICE, side="right")))
        n = int(to[j - 1] - begin)
        up, down = (_UP, _DOWN) if n <= len(_UP) else (_powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data[begin : begin + n]] * up[:n], out=sums[1:], dtype=np.uint64)
        a, b = at[i:j] - begin, to[i:j] - begin
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return mix(out)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts, and the index of each text's first word.

    The second array has one more entry than there are texts: text ``i`` has
    the words from ``first[i]`` to ``first[i + 1]``.
    """
    data, offsets = text_bytes(texts)
    at, to = runs(NOT_SPACE[data], offsets)
    return run_hashes(data, at, to), np.searchsorted(at, offsets)


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its windows of ``n`` words.

    A text of fewer words has one window, the whole of it; one without words has none.
    """
    words, first = word_hashes(texts)
    weights = _powers(0xD6E8FEB86659FD93, n + 1)[1:]
    for a, b in zip(first[:-1], first[1:]):
        own = words[a:b]
        size = min(n, len(own))
        if not size:
            yield own
            continue
        rows = len(own) - size + 1
        total = np.full(rows, size, np.uint64)
        for k in range(size):
            total += own[k : k + rows] * weights[k]
        yield np.unique(mix(total))
