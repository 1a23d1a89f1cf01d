"""Words and word n-grams of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a maximal run of characters other than the space and the control characters 9 to 13. All
of these are single bytes in UTF-8, so words can be found without decoding a text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of text handled at once; bounds the memory of the arrays derived from them.
SLICE_BYTES = 4_000_000
#: Bytes of text hashed at once, for the same reason.
HASH_BYTES = 1_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (an invertible mixing function)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def multipliers(n: int, seed: int = 0) -> np.ndarray:
    """The first n fixed odd 64-bit multipliers of a seed."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64((seed + 1) << 32)) | np.uint64(1)


BYTE_CODES = multipliers(256, seed=77)


@dataclass
class Words:
    """Words of several texts: byte ranges in ``data`` and the row of the text that holds each."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end)

    def per_row(self, values: np.ndarray | None = None) -> np.ndarray:
        """Number of words of each row, or the sum of the words' values."""
        return np.bincount(self.row, values, minlength=len(self.offsets) - 1)

    def first(self) -> np.ndarray:
        """Index of each row's first word."""
        return np.searchsorted(self.row, np.arange(len(self.offsets) - 1))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets between them; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.cast(pa.large_string()).combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def texts_from(data: np.ndarray, offsets: np.ndarray, nulls: pa.Array | None = None) -> pa.Array:
    """String array of UTF-8 bytes cut at the offsets; ``nulls`` marks rows to be null."""
    array = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)),
                                             pa.py_buffer(np.ascontiguousarray(data)))
    if nulls is not None:
        array = pc.if_else(nulls, pa.scalar(None, pa.large_string()), array)
    return array.cast(pa.string())


def find_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Words of each text, in order; ``lower`` maps A-Z to a-z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first, last = inside & edge[:-1], inside & edge[1:]
    first[1:] |= inside[1:] & ~inside[:-1]
    last[:-1] |= inside[:-1] & ~inside[1:]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, offsets, start, end, np.searchsorted(offsets, start, side="right") - 1)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range; the ranges are in order and don't overlap."""
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        stop = max(at + 1, int(np.searchsorted(start, start[at] + HASH_BYTES)))
        low, high = start[at], end[stop - 1]
        begins, ends = start[at:stop] - low, end[at:stop] - low
        place = np.arange(high - low) - np.repeat(begins, np.diff(np.append(begins, high - low)))
        sums = np.append(BYTE_CODES[data[low:high]] * multipliers(int(place.max()) + 1)[place], np.uint64(0))
        out[at:stop] = np.add.reduceat(sums, np.stack([begins, ends], axis=1).ravel())[::2]
        at = stop
    return mix(out)


def ngrams(hashes: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each run of n words in one text, the index of its first word and a 64-bit hash."""
    m = len(hashes) - n + 1
    if m <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(m, np.uint64)
    for k, factor in enumerate(multipliers(n, seed=n)):
        total += hashes[k: k + m] * factor
    whole = np.flatnonzero(row[:m] == row[n - 1:])
    return whole, mix(total[whole])


def covered(n: int, start: np.ndarray, length: int) -> np.ndarray:
    """Which of n places lie in one of the ranges of equal length that begin at ``start``."""
    steps = np.bincount(start, minlength=n + 1)[: n + 1] - np.bincount(
        np.minimum(start + length, n), minlength=n + 1)[: n + 1]
    return np.cumsum(steps)[:n] > 0


def gather(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Places of several runs, one after another."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + count, count)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text; a longer text comes alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(at, stop - at)
            at = stop
