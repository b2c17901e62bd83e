"""Words of many texts at once, as numpy arrays of 64-bit hashes.

Operators that compare texts by their words do not need the words themselves.
These helpers find the words of a whole Arrow batch with array operations and
name each word by a hash, so a task never loops over single words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_CHUNK_BYTES = 1 << 20


def _word_bytes() -> np.ndarray:
    """True for bytes that belong to words: ASCII letters and digits and all bytes of longer characters."""
    table = np.zeros(256, dtype=bool)
    for first, last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
        table[first : last + 1] = True
    return table


WORD_BYTES = _word_bytes()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2^64, grown when a longer chunk comes."""

    def __init__(self) -> None:
        self.up = np.ones(1, dtype=np.uint64)
        self.down = self.up

    def reach(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
            self.up, self.down = (
                np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, x, np.uint64)]))
                for x in (_BASE, inverse)
            )
        return self.up, self.down


_POWERS = _Powers()


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal ranges get equal hashes wherever they stand."""
    up, down = _POWERS.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def column_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, end to end, and the offsets of its rows. A null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    rows = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(rows):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[rows[0] : rows[-1]], rows - rows[0]


@dataclass
class Words:
    """Words of a batch in text order: ``row`` of the text, byte ``start`` and ``end``, ``hash``.

    ``first[r]`` is the index of row r's first word; ``first[-1]`` is the number of words.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def grams(self, k: int, places: Iterable[int] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word and hash of each run of ``k`` words within one text, or of the words at ``places`` in it."""
        n = len(self.hash) - k + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        out = np.zeros(n, dtype=np.uint64)
        for j in range(k) if places is None else places:
            out = out * _BASE + self.hash[j : j + n]
        at = np.flatnonzero(self.row[:n] == self.row[k - 1 :])
        return at, mix(out[at])


def split_words(texts: pa.Array, lower: bool = True, letters: np.ndarray = WORD_BYTES) -> Words:
    """Find the words of each text: longest runs of bytes that ``letters`` marks.

    By default these are letters, digits and non-ASCII characters, so punctuation
    and white space only separate words. Case is ignored unless ``lower`` is
    false. An empty or null text has no words.
    """
    if lower:
        texts = pc.utf8_lower(texts)
    data, rows = column_bytes(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = letters[data]
    is_start = inside[1:] & ~inside[:-1]
    is_end = ~inside[1:] & inside[:-1]
    cuts = rows[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    is_start[cuts] = True
    starts = np.flatnonzero(is_start)
    is_end[cuts] = True
    ends = np.flatnonzero(is_end)
    hashes = np.zeros(len(starts), dtype=np.uint64)
    begin = 0
    while begin < len(starts):
        stop = max(begin + 1, int(np.searchsorted(ends, starts[begin] + _CHUNK_BYTES)))
        low, high = starts[begin], ends[stop - 1]
        hashes[begin:stop] = span_hashes(data[low:high], starts[begin:stop] - low, ends[begin:stop] - low)
        begin = stop
    first = np.searchsorted(starts, rows)
    return Words(np.repeat(np.arange(len(rows) - 1), np.diff(first)), starts, ends, hashes, first)


def small_batches(batches: Iterator[pa.RecordBatch], column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64))
        begin = 0
        while begin < batch.num_rows:
            before = sizes[begin - 1] if begin else 0
            stop = max(begin + 1, int(np.searchsorted(sizes, before + limit, side="right")))
            yield batch.slice(begin, stop - begin)
            begin = stop
