"""Encode texts into the pieces of a SentencePiece model, with the n best segmentations, and back.

All pieces that match somewhere in a text form a lattice. A forward pass (Viterbi) gives the best score
up to each place. A search from the end backwards takes these scores as exact estimates of what is
still to come (A*), so it finds the best path first, then the second best, and so on.
"""

from __future__ import annotations

import heapq
from bisect import insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import BYTE_CODES, gather, multipliers, slices, span_hashes, text_bytes

#: Stands for a space in pieces. Pieces hold it only at their start, so a text can be cut before it.
SPACE = "▁"
#: What a character costs that no piece covers, below the worst piece; its bytes are written instead.
BYTES_PENALTY = 10.0
#: Distinct parts that a Python worker remembers; then it starts anew.
REMEMBERED = 1_000_000
#: Parts searched at once.
LEARNED = 40_000
#: Factor of the hashes of byte strings.
BASE = int(multipliers(1, seed=99)[0])

Path = tuple[float, tuple[int, ...]]


@dataclass
class Lattice:
    """Pieces as edges between places, in the order of ``target``, and the first and last place of each part."""

    source: np.ndarray
    target: np.ndarray
    ids: list[tuple[int, ...]]
    value: np.ndarray
    best: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def levels(depth: np.ndarray) -> list[np.ndarray]:
    """Indices of equal depth together, the smallest depth first."""
    order = np.argsort(depth, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)


class Segmenter:
    """The pieces of a model file with their scores, and the parts of texts segmented so far.

    In pieces and texts alike, a space is the byte 32, so places are those of UTF-8 bytes.
    """

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces: dict[str, tuple[float, int]] = {}
        self.bytes: dict[int, int] = {}
        self.raw: list[bytes] = [b""] * model.vocab_size()
        for i in range(model.vocab_size()):
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:-1], 16)
                self.bytes[value], self.raw[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.pieces[model.id_to_piece(i)] = (model.get_score(i), i)
                self.raw[i] = model.id_to_piece(i).replace(SPACE, " ").encode()
        self.fallback = min((s for s, _ in self.pieces.values()), default=0.0) - BYTES_PENALTY
        self.single = [(i,) for i in range(len(self.raw))]
        self.prefixes = self.by_length()
        self.forget()

    def by_length(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each length, the hashes of all beginnings of pieces in order, with id (-1: no whole piece) and score."""
        found: list[dict[int, tuple[int, float]]] = []
        for score, i in self.pieces.values():
            code = 0
            for k, byte in enumerate(self.raw[i]):
                if k == len(found):
                    found.append({})
                code = (code * BASE + int(BYTE_CODES[byte])) % 2**64
                if k == len(self.raw[i]) - 1:
                    found[k][code] = i, score
                else:
                    found[k].setdefault(code, (-1, 0.0))
        out = []
        for of_length in found:
            codes = np.array(sorted(of_length), np.uint64)
            out.append((codes, np.array([of_length[c][0] for c in codes.tolist()]), np.array([of_length[c][1] for c in codes.tolist()])))
        return out

    def forget(self) -> None:
        self.keys, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        # Score of the best path, what the second best loses, and the best path's place and length in the pool.
        self.best, self.loss = np.zeros(0), np.zeros(0)
        self.start, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.int32)

    def lattice(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, ...]], np.ndarray]:
        """All pieces in parts that end at ``ends``: begin, end, ids and score, by their end."""
        limit = np.repeat(ends, np.diff(ends, prepend=0))
        at, code = np.arange(len(data)), np.zeros(len(data), np.uint64)
        begin, end, piece, score = [], [], [], []
        for length, (codes, ids, scores) in enumerate(self.prefixes, 1):
            inside = at + length <= limit[at]
            at, code = at[inside], code[inside]
            code = code * np.uint64(BASE) + BYTE_CODES[data[at + length - 1]]
            place = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
            hit = codes[place] == code
            at, code, place = at[hit], code[hit], place[hit]
            whole = ids[place] >= 0
            begin.append(at[whole]), end.append(at[whole] + length), piece.append(ids[place[whole]]), score.append(scores[place[whole]])
            if not len(at):
                break
        begin, end, piece, score = map(np.concatenate, (begin, end, piece, score))
        # Characters that are no piece of their own get their bytes.
        first = np.flatnonzero((data & 0xC0) != 0x80)
        after = np.append(first[1:], len(data))
        following, covered = np.zeros(len(data), np.int64), np.zeros(len(data), bool)
        following[first] = after
        covered[begin[end == following[begin]]] = True
        first, after = first[~covered[first]], after[~covered[first]]
        spelled = [tuple(self.bytes[b] for b in data[i:j].tolist()) for i, j in zip(first.tolist(), after.tolist())]
        begin, end, score = np.append(begin, first), np.append(end, after), np.append(score, np.full(len(first), self.fallback))
        order = np.argsort(end, kind="stable")
        names = np.append(piece, len(self.raw) + np.arange(len(spelled)))[order].tolist()
        ids = self.single + spelled
        return begin[order], end[order], [ids[k] for k in names], score[order]

    def scored(self, parts: list[bytes]) -> Lattice:
        """The lattice of several parts with the best score up to each place, from a forward pass."""
        data = np.frombuffer(b"".join(parts), np.uint8)
        part_end = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
        begin, end, ids, value = self.lattice(data, part_end)
        number = np.arange(len(parts))
        part_begin, part = part_end - np.diff(part_end, prepend=0), np.searchsorted(part_end, begin, side="right")
        # Each part has a place of its own for its start, so places are shifted by the parts before them.
        best = np.full(len(data) + len(parts), -np.inf)
        best[part_begin + number] = 0.0
        source, target = begin + part, end + part
        for level in levels(end - part_begin[part]):
            np.maximum.at(best, target[level], best[source[level]] + value[level])
        return Lattice(source, target, ids, value, best, part_begin + number, part_end + number)

    def paths(self, parts: list[bytes], n: int) -> list[list[Path]]:
        """The n best segmentations of each part of a text, the best first; ties by the order of ids."""
        if not parts:
            return []
        found_in = self.scored(parts)
        # Edges into each place.
        first = np.searchsorted(found_in.target, np.arange(len(found_in.best) + 1)).tolist()
        best, source, value, ids = found_in.best.tolist(), found_in.source.tolist(), found_in.value.tolist(), found_in.ids
        out = []
        for start, stop in zip(found_in.start.tolist(), found_in.stop.tolist()):
            # Estimates are exact, so of all open paths only the best can matter, as many as are still to be found.
            open_: list[tuple[float, tuple[int, ...], int, float]] = [(-best[stop], (), stop, 0.0)]
            found: list[Path] = []
            while open_ and len(found) < n:
                _, path, at, score = open_.pop(0)
                if at == start:
                    found.append((score, path))
                    continue
                room = n - len(found)
                for k in range(first[at], first[at + 1]):
                    i, new = source[k], score + value[k]
                    estimate = -(new + best[i])
                    if len(open_) < room or estimate <= open_[room - 1][0]:
                        insort(open_, (estimate, ids[k] + path, i, new))
            out.append(found)
        return out

    def learn(self, parts: list[bytes]) -> None:
        """Find the best segmentation of new parts, and what their second best loses.

        With exact estimates, the search for the best path never turns back, so all parts are searched at
        once, a piece a step. Where several paths are equally good, :meth:`paths` decides.
        """
        lattice = self.scored(parts)
        best, source, target, value = lattice.best, lattice.source, lattice.target, lattice.value
        into = np.zeros(len(best), np.int64)
        winners = np.flatnonzero(best[source] + value == best[target])[::-1]
        into[target[winners]] = winners
        steps, part, at = [], np.arange(len(parts)), lattice.stop
        while len(part):
            steps.append((part, into[at]))
            at = source[into[at]]
            going = at != lattice.start[part]
            part, at = part[going], at[going]
        part, edge = (np.concatenate(x)[::-1] for x in zip(*steps))
        edge = edge[np.argsort(part, kind="stable")]
        chosen = np.zeros(len(source), bool)
        chosen[edge] = True

        # The second best path is the best one through an edge that isn't on the best path.
        ahead = np.full(len(best), -np.inf)
        ahead[lattice.stop] = 0.0
        of = np.searchsorted(lattice.stop, target)
        for level in levels(lattice.stop[of] - source):
            np.maximum.at(ahead, source[level], value[level] + ahead[target[level]])
        second = np.full(len(parts), -np.inf)
        np.maximum.at(second, of[~chosen], (best[source] + value + ahead[target])[~chosen])
        top = best[lattice.stop]
        own = np.bincount(part, minlength=len(parts))
        ids = [lattice.ids[k] for k in edge.tolist()]
        ends = np.cumsum(own).tolist()
        tied = np.flatnonzero(second == top)
        spelled = [tuple(chain.from_iterable(ids[e - n:e])) for e, n in zip(ends, own.tolist())]
        for k, found in zip(tied.tolist(), self.paths([parts[k] for k in tied.tolist()], 1)):
            spelled[k] = found[0][1]
        count = np.fromiter(map(len, spelled), np.int64, len(spelled))
        self.start = np.append(self.start, len(self.pool) + np.cumsum(count) - count)
        self.count, self.best, self.loss = np.append(self.count, count), np.append(self.best, top), np.append(self.loss, top - second)
        self.pool = np.append(self.pool, np.fromiter(chain.from_iterable(spelled), np.int32))

    def encode_all(self, texts: pa.Array, n: int) -> Iterator[tuple[int, int, float, np.ndarray]]:
        """Row, rank, score and ids of the n best segmentations of each text, or as many as there are."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
        data, offsets = text_bytes(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")))
        if len(self.keys) > REMEMBERED:
            self.forget()
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
        raw = data.tobytes()
        cut[offsets] = True
        start = np.flatnonzero(cut[:-1])
        end = np.append(start[1:], len(data))
        distinct, first, back = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self.keys, assume_unique=True)
        if new.any():
            known = len(self.best)
            for some in np.array_split(first[new], 1 + len(first) // LEARNED):
                self.learn([raw[i:j] for i, j in zip(start[some].tolist(), end[some].tolist())])
            place = np.searchsorted(self.keys, distinct[new])
            self.at = np.insert(self.at, place, np.arange(known, len(self.best)))
            self.keys = np.insert(self.keys, place, distinct[new])
        at = self.at[np.searchsorted(self.keys, distinct)][back]
        count = self.count[at]
        ids = self.pool[gather(self.start[at], count)]
        begin = np.append(0, np.cumsum(count))
        loss, edges = self.loss[at], np.searchsorted(start, offsets).tolist()
        # The n best paths of a text leave all parts at their best but those n - 1 that lose least.
        open_ = []
        for low, high in zip(edges[:-1], edges[1:]):
            least = loss[low:high].argmin(keepdims=True) if n == 2 and low < high else np.argsort(loss[low:high], kind="stable")[:n - 1]
            open_.append([k for k in (least + low).tolist() if loss[k] < np.inf])
        wanted = list({at[k]: k for k in chain.from_iterable(open_)}.values())
        paths_of = dict(zip(at[wanted].tolist(), self.paths([raw[start[k]:end[k]] for k in wanted], n))) if wanted else {}
        for row, (low, high) in enumerate(zip(edges[:-1], edges[1:])):
            plain, total = ids[begin[low]:begin[high]], float(self.best[at[low:high]].sum())
            choices: list[tuple[float, dict[int, int]]] = [(0.0, {})]
            for k in open_[row]:
                paths = paths_of[int(at[k])]
                more = [(lost + paths[0][0] - path[0], {**chosen, k: r}) for lost, chosen in choices for r, path in enumerate(paths)]
                choices = heapq.nsmallest(n, more, key=lambda c: c[0])
            for rank, (lost, chosen) in enumerate(choices, 1):
                parts, done = [], begin[low]
                for k in sorted(k for k, r in chosen.items() if r):
                    parts += [ids[done:begin[k]], np.array(paths_of[int(at[k])][chosen[k]][1], np.int32)]
                    done = begin[k + 1]
                yield row, rank, total - lost, np.concatenate([*parts, ids[done:begin[high]]]) if parts else plain

    def encode(self, text: str, n: int) -> list[tuple[float, np.ndarray]]:
        """Score and ids of the n best segmentations of one text."""
        return [(score, ids) for _, _, score, ids in self.encode_all(pa.array([text], pa.string()), n)]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a segmentation; bytes that are no valid text become replacement characters."""
        return b"".join([self.raw[i] for i in ids]).decode(errors="replace")[1:]


@lru_cache(maxsize=1)
def segmenter(path: str) -> Segmenter:
    """One segmenter for all tasks of a Python worker, so that parts stay known."""
    return Segmenter(path)


def encode_documents(docs: DataFrame, model_path: str, n: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``rank`` from 1, ``score`` and ``ids`` of each text's n best segmentations.

    ``restored`` tells whether the ids give the text back. It is false only for texts with the character
    U+2581, which comes back as a space. Null and empty texts have one segmentation, without ids. Rows that
    repeat an id are segmented each on its own. An empty table gives no rows.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = segmenter(model_path)
        for part in slices(batches):
            found = list(own.encode_all(part["text"], n))
            if not found:
                continue
            row, rank, score, ids = zip(*found)
            texts = part["text"].to_pylist()
            restored = [own.decode(i.tolist()) == (texts[k] or "") for k, i in zip(row, ids)]
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
            yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(row, pa.int64())), pa.array(rank, pa.int32()),
                                              pa.array(score, pa.float64()), lists, pa.array(restored)],
                                             ["doc_id", "rank", "score", "ids", "restored"])

    docs = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    return docs.mapInArrow(encode, "doc_id bigint, rank int, score double, ids array<int>, restored boolean")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` (column ``ids``) with the text of the ids in ``text``; null ids give a null text."""
    encoded = encoded.drop("text")
    schema = encoded.select("*", F.lit("").alias("text")).schema

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = segmenter(model_path)
        for batch in batches:
            texts = [None if ids is None else own.decode(ids) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return encoded.mapInArrow(decode, schema)
