"""Vectorised word and shingle hashes over Arrow batches of texts.

Words are the runs between ASCII white space (``[^\\x20\\x09-\\x0D]+``), compared
with A-Z lower-cased.  A batch is cut into slices of a few hundred kilobytes, so
the working memory does not depend on the batch; each slice is hashed with NumPy
on its UTF-8 bytes, without a Python step per word.  The hashes are 64-bit and the
same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_MIX = np.random.default_rng(20240501).integers(1, 2**63, size=512, dtype=np.uint64) | np.uint64(1)
_BASE = int(_MIX[300])
_INVERSE = pow(_BASE, -1, 1 << 64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FOLDED = _MIX[_LOWER]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Every byte that is neither a letter, a digit nor part of a non-ASCII character.
_NOT_WORD = np.ones(256, dtype=bool)
_NOT_WORD[48:58] = _NOT_WORD[65:91] = _NOT_WORD[97:123] = _NOT_WORD[128:] = False


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_FORWARD, _BACK = _powers(_BASE, SLICE_BYTES), _powers(_INVERSE, SLICE_BYTES)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, row offsets into them)`` per slice of a batch.
    A slice holds at least one row, however long its text is; nulls count as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end
    pa.default_memory_pool().release_unused()  # workers live on, and so would what a large batch took


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = _SPACE,
               ) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of every word of a slice."""
    if len(data) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~breaks[data]
    edges = inside[1:] & ~inside[:-1]
    starts_at = edges[:-1].copy()
    # A word also starts where a row starts, and ends where a row ends.
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts_at[cuts] = inside[1:-1][cuts]
    starts = np.flatnonzero(starts_at)
    ends_at = np.zeros(len(data) + 1, dtype=bool)
    ends_at[np.flatnonzero(inside[:-1] & ~inside[1:])] = True
    ends_at[cuts[inside[cuts]]] = True
    return starts, np.flatnonzero(ends_at)


def _sums(values: np.ndarray) -> np.ndarray:
    """Running sums of at most ``SLICE_BYTES`` values, each times its power of the base."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _FORWARD[:len(values)], out=out[1:])
    return out


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                fold_case: bool = True) -> np.ndarray:
    """Hash of every span of bytes, in rising order; with ``fold_case`` A-Z count as a-z.

    Long data are hashed a slice at a time, with the same result."""
    table, out, first = _FOLDED if fold_case else _MIX[:256], np.zeros(len(starts), np.uint64), 0
    while first < len(starts):
        begin = int(starts[first])
        last = int(np.searchsorted(ends, begin + SLICE_BYTES, side="right"))
        if last > first:
            sums = _sums(table[data[begin:int(ends[last - 1])]])
            own = starts[first:last] - begin
            out[first:last] = (sums[ends[first:last] - begin] - sums[own]) * _BACK[own]
        else:  # one span longer than a slice
            last = first + 1
            for part in range(begin, int(ends[first]), SLICE_BYTES):
                power = np.uint64(pow(_BASE, part - begin, 1 << 64))
                out[first:last] += _sums(table[data[part:min(part + SLICE_BYTES, int(ends[first]))]])[-1:] * power
        first = last
    return scramble(out + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = _SPACE,
          ) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a slice in text order, and for each row the index of its first
    word (with the total at the end)."""
    starts, ends = word_spans(data, offsets, breaks)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def alphanumeric_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`words`, for runs of letters, digits and non-ASCII characters."""
    return words(data, offsets, _NOT_WORD)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; a shorter, not empty text is one run."""
    n = len(hashes)
    if n == 0:
        return hashes
    span = min(size, n)
    out = np.full(n - span + 1, span, dtype=np.uint64)
    for i in range(span):
        out += hashes[i:n - span + 1 + i] * _MIX[256 + i]
    return scramble(out)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text, in row order."""
    for first, end, data, offsets in slices(texts):
        hashes, at = words(data, offsets)
        for i in range(end - first):
            found = windows(hashes[at[i]:at[i + 1]], size)
            found.sort()
            yield found[np.concatenate(([True], found[1:] != found[:-1]))] if len(found) else found
