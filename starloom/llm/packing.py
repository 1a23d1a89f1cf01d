"""Pack tokenised documents into training sequences of nearly equal length.

Documents longer than a sequence fill whole sequences first. What is left of each document goes to
windows by multiway differencing (Karmarkar and Karp): partial partitions are merged, the most uneven
first, so that the fullest windows of one meet the emptiest of the other. If the fullest window ends
up beyond the capacity, the number of windows rises and the merge starts again.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import SPACE, slices, span_hashes, text_bytes

#: Tokens that a task gathers before it packs them. Its last sequence may stay short.
BLOCK_TOKENS = 2_000_000
#: Windows that are balanced against each other.
GROUP_WINDOWS = 128
#: Share of a group that is cut into small parts, which even the windows out, and their number per window.
FINE_SHARE, FINE_PARTS = 0.04, 64
#: Share of a group's room that stays free, so that even windows don't exceed the capacity.
FREE_SHARE = 0.002
#: Distinct words with their tokens that a Python worker remembers; then it starts anew.
REMEMBERED = 1_500_000


#: How a byte-level BPE splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and ids of a byte-level BPE, from the JSON file of the ``tokenizers`` library.

    The file writes each byte as a printable character: its own, or one from 256 upwards.
    """
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    return {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if all(c in byte for c in token)}


def added_tokens(path: str) -> dict[str, int]:
    """Texts that the JSON file of the ``tokenizers`` library gives ids of their own, wherever they stand."""
    with open(path, encoding="utf-8") as file:
        tokens = json.load(file).get("added_tokens") or []
    for token in tokens:
        if any(token.get(k) for k in ("single_word", "lstrip", "rstrip", "normalized")) or SPACE[list(token["content"].encode())].any():
            raise ValueError(f"added token {token['content']!r} depends on the text around it, which is not supported")
    return {token["content"]: token["id"] for token in tokens}


class Encoder:
    """Token ids of many texts. Each distinct word, with the white space before it, is encoded once.

    A byte-level BPE splits text before white space that follows other characters, and never merges
    across such a place, so the ids of the parts are the ids of the text.
    """

    def __init__(self, path: str):
        import tiktoken

        ranks = byte_ranks(path)
        self.added = added_tokens(path)
        for token in self.added:
            ranks.pop(token.encode(), None)
        self.tokenizer = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.added)
        self.forget()

    def forget(self) -> None:
        self.keys, self.start, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool: list[np.ndarray] = []
        self.size = 0

    def encode_part(self, part: str) -> list[int]:
        if any(token in part for token in self.added):
            return self.tokenizer.encode(part, allowed_special="all")
        return self.tokenizer.encode_ordinary(part)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and their number for each text. Null texts are empty."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        cut = np.zeros(len(data) + 1, bool)
        space = SPACE[data]
        cut[1:-1] = space[1:] & ~space[:-1] & (data[:-1] < 128)
        cut[offsets] = True
        start = np.flatnonzero(cut[:-1])
        end = np.append(start[1:], len(data))
        distinct, first, back = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.keys, distinct)
        new = np.append(self.keys, np.uint64(0))[at] != distinct if len(self.keys) else np.ones(len(distinct), bool)
        new |= at == len(self.keys)
        if new.any():
            raw = data.tobytes()
            parts = [raw[a:b].decode() for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist())]
            ids = list(map(self.encode_part, parts))
            count = np.fromiter(map(len, ids), np.int64, len(ids))
            self.pool.append(np.fromiter(chain.from_iterable(ids), np.uint32, int(count.sum())))
            self.keys = np.insert(self.keys, at[new], distinct[new])
            self.start = np.insert(self.start, at[new], self.size + np.cumsum(count) - count)
            self.count = np.insert(self.count, at[new], count)
            self.size += int(count.sum())
            self.pool = [np.concatenate(self.pool)]
        at = np.searchsorted(self.keys, distinct)[back]
        count = self.count[at]
        ends = np.cumsum(count)
        ids = self.pool[0][np.arange(ends[-1]) + np.repeat(self.start[at] - ends + count, count)]
        edges = np.append(0, ends)[np.searchsorted(start, offsets)]
        return ids, np.diff(edges)


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder for all tasks of a Python worker, so that words stay known."""
    return Encoder(path)


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Window of each item, so that the windows' sums come out nearly equal."""
    above = np.arange(len(sizes))
    heap = [(-int(size), k, None, None) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    made = len(sizes)

    def opened(entry):
        """Sums in falling order, and an item that stands for each window's items (-1: none)."""
        if entry[2] is not None:
            return entry[2], entry[3]
        total, item = np.zeros(windows, np.int64), np.full(windows, -1)
        total[0], item[0] = -entry[0], entry[1]
        return total, item

    while len(heap) > 1:
        one, other = heapq.heappop(heap), heapq.heappop(heap)
        total, item = opened(one)
        if other[2] is None:  # a single item goes to the emptiest window
            total, item = total.copy(), item.copy()
            total[-1] -= other[0]
            if item[-1] < 0:
                item[-1] = other[1]
            else:
                above[other[1]] = item[-1]
        else:
            both, joined = total + other[2][::-1], other[3][::-1]
            meet = (item >= 0) & (joined >= 0)
            above[joined[meet]] = item[meet]
            total, item = both, np.where(item >= 0, item, joined)
        order = np.argsort(-total, kind="stable")
        total, item = total[order], item[order]
        heapq.heappush(heap, (int(total[-1] - total[0]), made, total, item))
        made += 1
    _, item = opened(heap[0])
    window = np.full(len(sizes), -1)
    window[item[item >= 0]] = np.flatnonzero(item >= 0)
    while (above[above] != above).any():
        above = above[above]
    return window[above]


def fill(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Window of each item; no window exceeds the capacity, and few are needed."""
    windows = -(-int(sizes.sum()) // capacity)
    while True:
        window = difference(sizes, windows)
        if np.bincount(window, sizes).max() <= capacity:
            return window
        windows += max(1, windows // 400)


def cut(counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, length and group of each piece, where documents of ``counts`` tokens follow each other.

    A group holds as many tokens as its windows have room for, so a document may end in the next group.
    In a group, documents fill whole windows first; the rest is cut into equal parts of at most a
    quarter window, and the group's last tokens into small ones.
    """
    room = int(GROUP_WINDOWS * capacity * (1 - FREE_SHARE))
    ends = np.cumsum(counts)
    starts = np.arange(0, ends[-1], room)
    edges = np.unique(np.concatenate([ends, starts, np.minimum(starts + int(room * (1 - FINE_SHARE)), ends[-1]), ends[-1:]]))
    begin, size = edges[:-1], np.diff(edges)
    fine = begin % room >= int(room * (1 - FINE_SHARE))
    full = np.where(fine, 0, size // capacity)
    rest = size - full * capacity
    parts = -(-rest // np.where(fine, max(1, capacity // FINE_PARTS), max(1, capacity // 4)))
    segment = np.repeat(np.arange(len(size)), full + parts)
    number = np.arange(len(segment)) - np.repeat(np.cumsum(full + parts) - full - parts, full + parts) - full[segment]
    share, extra = np.divmod(rest, np.maximum(parts, 1))
    length = np.where(number < 0, capacity, share[segment] + (number < extra[segment]))
    return np.searchsorted(ends, begin, side="right")[segment], length, begin[segment] // room


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document: its place in the document and in a sequence, and its ids.

    ``ids`` holds little-endian unsigned 32-bit ids. ``end_id`` follows each document. Pieces of one
    sequence lie without gaps from ``offset`` 0. Null and empty texts have the end id alone. Rows with
    the same id are packed each on its own. ``tokenizer_path`` must be readable on every executor.
    """

    def block(docs_of: list[pa.Array], ids_of: list[np.ndarray], counts: list[np.ndarray], at: int) -> pa.RecordBatch:
        ids, count = np.concatenate(ids_of), np.concatenate(counts)
        doc, length, group = cut(count, capacity)
        window, used = np.empty(len(doc), np.int64), at
        for k in range(group[-1] + 1):
            low, high = np.searchsorted(group, [k, k + 1])
            whole = length[low:high] == capacity
            mine = np.cumsum(whole) - 1
            if not whole.all():
                mine[~whole] = whole.sum() + fill(length[low:high][~whole], capacity)
            window[low:high] = used + mine
            used += int(mine.max()) + 1
        begin = np.cumsum(length) - length
        order = np.argsort(window, kind="stable")
        ends = np.cumsum(length[order])
        first = np.append(True, window[order][1:] != window[order][:-1])
        offset = np.empty(len(doc), np.int64)
        offset[order] = ends - length[order] - np.repeat((ends - length[order])[first], np.diff(np.append(np.flatnonzero(first), len(doc))))
        binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [
            None, pa.py_buffer(np.append(begin, len(ids)) * 4), pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.chunked_array(docs_of).combine_chunks().take(pa.array(doc)), pa.array(begin - (np.cumsum(count) - count)[doc]),
             pa.array(length), binary, pa.array(count[doc]), pa.array(window), pa.array(offset)],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer_path)
        at = TaskContext.get().partitionId() << 36
        docs_of, ids_of, counts = [], [], []
        for piece in slices(batches):
            ids, count = known.encode(piece["text"])
            ends = np.cumsum(count)
            docs_of.append(piece["doc_id"])
            ids_of.append(np.insert(ids, ends, np.uint32(end_id)))
            counts.append(count + 1)
            if sum(map(len, ids_of)) >= BLOCK_TOKENS:
                yield (rows := block(docs_of, ids_of, counts, at))
                at = int(rows["sequence_id"].to_numpy().max()) + 1
                docs_of, ids_of, counts = [], [], []
        if docs_of:
            yield block(docs_of, ids_of, counts, at)

    return docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        pack, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
