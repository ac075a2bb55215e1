"""Words, shingles and hashes of many texts at once, computed on Arrow's string buffers with numpy.

A word is a run of bytes other than the space and the controls 0x09 to 0x0D. Texts are handled in
blocks of half a megabyte, so memory stays bounded whatever the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
BLOCK_BYTES = 500_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = 0x5851F42D4C957F2D
_BYTE = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64 - 1, 256, dtype=np.uint64) | np.uint64(1)


@dataclass
class Words:
    """Words of a block of texts: byte ranges in ``data`` and, per text, the range of its words."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # word number at which each text starts, with the total at the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes each; a longer text gets a range of its own."""
    offsets = _offsets(texts)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield row, stop
        row = stop


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def text_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One string array in which NULL is the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.fill_null("") if column.null_count else column


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of every text; ``lower`` maps A-Z to a-z and leaves other letters alone."""
    offsets = _offsets(texts)
    if not len(texts) or offsets[-1] == offsets[0]:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), none, none, np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # a text's edge also ends a word
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(_LOWER[data] if lower else data, start, end, np.searchsorted(start, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    global _TABLES
    if len(_TABLES[0]) >= n:
        return _TABLES
    step = np.full(max(n, BLOCK_BYTES + 1), _BASE, np.uint64)
    back = np.full(len(step), pow(_BASE, -1, 2**64), np.uint64)
    step[0] = back[0] = 1
    tables = np.multiply.accumulate(step), np.multiply.accumulate(back)
    if n <= BLOCK_BYTES + 1:  # those for a single longer word are not kept
        _TABLES = tables
    return tables


_TABLES = np.zeros(0, np.uint64), np.zeros(0, np.uint64)


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each range (in order, without overlap), from running sums over the data."""
    if not len(start):
        return np.zeros(0, np.uint64)
    if len(data) > BLOCK_BYTES and len(start) > 1:
        parts, low = [], 0
        while low < len(start):
            high = max(int(np.searchsorted(end, start[low] + BLOCK_BYTES, side="right")), low + 1)
            parts.append(range_hashes(data[start[low]:end[high - 1]], start[low:high] - start[low], end[low:high] - start[low]))
            low = high
        return np.concatenate(parts)
    power, inverse = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of every word's bytes, the same in every process."""
    return range_hashes(words.data, words.start, words.end)


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` items from each position on, over one sequence (across texts too)."""
    n = max(len(hashes) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += hashes[k:k + n] * _BYTE[k]
    return mix(total)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the text number of each.

    A text with fewer words gives one hash of its whole word sequence; one without words none.
    """
    hashes, counts = word_hashes(words), words.counts
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), n)
    position = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + words.first[:-1][owner]
    runs = run_hashes(np.concatenate([hashes, np.zeros(size - 1, np.uint64)]), size)
    out = runs[position]
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        own = hashes[words.first[text]:words.first[text + 1]]
        out[np.searchsorted(owner, text)] = run_hashes(own, len(own))[0] + np.uint64(len(own))
    return out, owner


def gather(data: np.ndarray, start: np.ndarray, length: np.ndarray, step: int = 50_000) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of many ranges one after the other, and the offset of each range.

    Positions take eight times the memory of bytes, so those of ``step`` ranges are held at once.
    """
    offsets = np.concatenate([[0], np.cumsum(length)])
    out = np.empty(int(offsets[-1]), data.dtype)
    for low in range(0, len(length), step):
        high = min(low + step, len(length))
        begin, end = int(offsets[low]), int(offsets[high])
        out[begin:end] = data[np.arange(begin, end) + np.repeat(start[low:high] - offsets[low:high], length[low:high])]
    return out, offsets


def joined_by_space(words: Words) -> Words:
    """The same words, each followed by exactly one space."""
    length = words.end - words.start + 1
    padded = np.append(words.data, np.uint8(0x20))
    data, offsets = gather(padded, words.start, length)
    data[offsets[1:] - 1] = 0x20
    return Words(data, offsets[:-1], offsets[1:] - 1, words.first)


def equal_ranges(data: np.ndarray, left: np.ndarray, right: np.ndarray, length: np.ndarray, step: int = 20_000) -> np.ndarray:
    """Whether the bytes of two ranges of the same length agree, for many pairs of ranges."""
    same = np.ones(len(length), bool)
    for at in range(0, len(length), step):
        part = slice(at, at + step)
        a, offsets = gather(data, left[part], length[part])
        b, _ = gather(data, right[part], length[part])
        if len(a):
            same[part] = np.logical_and.reduceat(np.append(a == b, True), offsets[:-1]) | (length[part] == 0)
    return same
