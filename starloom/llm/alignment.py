"""Line up the tokens that two tokenizers make of the same texts.

Where tokens of both end at the same byte, the text falls into groups. Most groups are one token of each
with the same bytes. An array from each id to the other vocabulary's id with the same bytes covers these:
how many documents hold them is counted in vectors as long as the vocabulary. Only the pairs of the other
groups are counted by a shuffle.

Neither tokenizer merges across a space that follows another character, so each distinct word is lined
up once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.exchange import saved, squeeze, unsqueeze
from starloom.llm.packing import SPLIT, added_tokens, byte_ranks
from starloom.llm.words import SPACE, gather, slices, span_hashes, text_bytes

#: Distinct words that a Python worker remembers; then it starts anew.
REMEMBERED = 250_000
#: Bytes of text in a slice of documents. Lining them up takes about 50 times as much memory.
SLICE_BYTES = 1_000_000
#: A pair of ids is one number: the first id above these bits, plus one. Smaller numbers are ids whose partner has the same bytes.
SHIFT = 32

#: Slices that one task rates. Python gets them in one batch.
SLICES_PER_TASK = 8

#: Columns of a slice of documents: lists over its documents, over their distinct links, and over its distinct ids and pairs.
#: Links are by far the most, so their lists (``code`` and ``times``) are compressed.
NAMES = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "codes", "code", "times", "plain", "plain_docs", "pair", "pair_docs"]
SLICE = ("slice bigint, doc_id array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, n_links array<bigint>, "
         "groups_sha256 array<string>, codes array<bigint>, code binary, times binary, plain array<int>, "
         "plain_docs array<int>, pair array<bigint>, pair_docs array<int>")


class Aligner:
    """A byte-level BPE and a SentencePiece model with byte fallback, and the words lined up so far."""

    def __init__(self, byte_path: str, piece_path: str):
        import sentencepiece
        import tiktoken

        ranks = byte_ranks(byte_path)
        for token in added_tokens(byte_path):
            ranks.pop(token.encode(), None)
        self.first = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.first_bytes[i] = token
        self.second_bytes = [bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                             for i, p in enumerate(map(self.second.id_to_piece, range(self.second.vocab_size())))]
        partner = {token: i for i, token in reversed(list(enumerate(self.second_bytes)))
                   if not (self.second.is_control(i) or self.second.is_unknown(i))}
        # A byte that is also a piece is written as the piece.
        partner |= {token: i for i, token in enumerate(self.second_bytes) if token in partner and not self.second.is_byte(i)
                    and not (self.second.is_control(i) or self.second.is_unknown(i))}
        self.same = np.array([partner.get(token, -1) if token else -1 for token in self.first_bytes])
        self.number = [b"%d" % i for i in range(max(len(self.first_bytes), len(self.second_bytes)))]
        self.shown_plain = [b"%d|%d" % pair for pair in enumerate(self.same.tolist())]
        self.sizes = np.array(list(map(len, self.first_bytes))), np.array(list(map(len, self.second_bytes)))
        self.forget()

    def forget(self) -> None:
        self.keys, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.shown: list[bytes] = []
        # Tokens of both, groups and links of each word, its entries in the pool and their place; -1 tokens: the bytes don't come back.
        self.counts = np.zeros((0, 6), np.int64)
        self.links = np.zeros((0, 2), np.int64)
        self.codes = self.sorted_codes = self.code_number = np.zeros(0, np.int64)

    def encode(self, words: list[bytes]) -> tuple[list[int], list[int]] | None:
        """Ids of both for words that follow each other, or none if they don't give the words back."""
        joined = b"".join(words)
        one = self.first.encode_ordinary(joined.decode())
        # The letter before the space keeps the model from adding a space of its own.
        parts = self.second.encode(["a" + w.decode() for w in words], num_threads=1)
        other = [i for ids in parts for i in ids[1:]]
        same = b"".join([self.first_bytes[i] for i in one]) == joined == b"".join([self.second_bytes[i] for i in other])
        return (one, other) if same else None

    def learn(self, words: list[bytes]) -> None:
        """Line up new words and append them to those known."""
        # Words that end in a printable ASCII character don't change what follows, so they are encoded together.
        closed = [32 < w[-1] < 127 for w in words]
        together = self.encode([w for w, c in zip(words, closed) if c])
        found = [(k, e) for k, c in enumerate(closed) if not (c and together) and (e := self.encode([words[k]]))]
        known = ([k for k, c in enumerate(closed) if c] if together else []) + [k for k, _ in found]
        encoded = [together or ([], []), *(e for _, e in found)]
        counts = np.full((len(words), 6), -1)
        counts[:, 4:] = 0
        shown = np.full(len(words), b"", object)
        if known:
            a, b = (np.fromiter(chain.from_iterable(e[side] for e in encoded), np.int64) for side in (0, 1))
            end_a, end_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
            end = np.cumsum([len(words[k]) for k in known])
            n_a, n_b = (np.diff(np.searchsorted(e, end, side="right"), prepend=0) for e in (end_a, end_b))
            common = np.intersect1d(end_a, end_b, assume_unique=True)
            group_a, group_b = np.searchsorted(common, end_a), np.searchsorted(common, end_b)
            in_a, in_b = np.bincount(group_a), np.bincount(group_b)
            word_end = np.searchsorted(common, end) + 1
            n_groups = np.diff(word_end, prepend=0)
            word = np.repeat(np.arange(len(known)), n_groups)
            start_a, start_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
            plain = (in_a == 1) & (in_b == 1) & (self.same[a[start_a]] == b[start_b])

            groups = [self.shown_plain[i] for i in a[start_a].tolist()]
            text_a, text_b = [self.number[i] for i in a.tolist()], [self.number[i] for i in b.tolist()]
            rest = np.flatnonzero(~plain)
            for k, i, n, j, m in zip(rest.tolist(), *(x[rest].tolist() for x in (start_a, in_a, start_b, in_b))):
                groups[k] = b",".join(text_a[i:i + n]) + b"|" + b",".join(text_b[j:j + m])
            shown[known] = [b";".join(groups[e - n:e]) for e, n in zip(word_end.tolist(), n_groups.tolist())]

            odd_word, odd_code, odd_times = self.pairs(a, group_a, b, group_b, plain, word)
            where = np.append(word[plain], odd_word)
            order = np.argsort(where, kind="stable")
            code, times = np.append(a[start_a[plain]], odd_code)[order], np.append(np.ones(plain.sum(), np.int64), odd_times)[order]
            own = np.bincount(where, minlength=len(known))
            counts[known] = np.stack([n_a, n_b, n_groups, np.add.reduceat(in_a * in_b, word_end - n_groups), own,
                                     len(self.links) + np.cumsum(own) - own], axis=1)
            self.links = np.concatenate([self.links, np.stack([self.numbered(code), times], axis=1)])
        self.shown += shown.tolist()
        self.counts = np.concatenate([self.counts, counts])

    def numbered(self, code: np.ndarray) -> np.ndarray:
        """Small numbers for codes, in the order of their first use."""
        distinct, back = np.unique(code, return_inverse=True)
        place = np.searchsorted(self.sorted_codes, distinct)
        new = np.append(self.sorted_codes, -1)[place] != distinct
        self.sorted_codes = np.insert(self.sorted_codes, place[new], distinct[new])
        self.code_number = np.insert(self.code_number, place[new], len(self.codes) + np.arange(new.sum()))
        self.codes = np.append(self.codes, distinct[new])
        return self.code_number[np.searchsorted(self.sorted_codes, distinct)][back]

    def pairs(self, a, group_a, b, group_b, plain, word) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word, code and number of links of all pairs in groups that aren't ``plain``; each distinct pair once a group."""
        sides = []
        for ids, group in ((a, group_a), (b, group_b)):
            keep = ~plain[group]
            distinct, times = np.unique(group[keep] << SHIFT | ids[keep], return_counts=True)
            own = np.bincount(distinct >> SHIFT, minlength=len(plain))
            sides.append((distinct & (1 << SHIFT) - 1, times, own, np.cumsum(own) - own))
        (ids_a, times_a, own_a, start_a), (ids_b, times_b, own_b, start_b) = sides
        group = np.repeat(np.arange(len(plain)), own_a * own_b)
        place = gather(np.zeros(len(plain), np.int64), own_a * own_b)
        i, j = start_a[group] + place // np.maximum(own_b[group], 1), start_b[group] + place % np.maximum(own_b[group], 1)
        code = np.where(self.same[ids_a[i]] == ids_b[j], ids_a[i], ids_a[i] + 1 << SHIFT | ids_b[j])
        return word[group], code, times_a[i] * times_b[j]

    def align(self, texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Counts and digest of each text, and its links: row of the text, code and number, each code once a text."""
        texts = pc.fill_null(texts, "")
        data, offsets = text_bytes(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")))
        none = np.zeros(0, np.int64)
        if not len(data):
            return np.zeros((len(texts), 4), np.int64), [""] * len(texts), none, none, none
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (data[1:] == 32) & ~SPACE[data[:-1]] & (data[:-1] < 128)
        cut[offsets] = True
        start = np.flatnonzero(cut[:-1])
        end = np.append(start[1:], len(data))
        distinct, first, back = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self.forget()
        new = ~np.isin(distinct, self.keys, assume_unique=True)
        if new.any():
            raw, known = data.tobytes(), len(self.shown)
            self.learn([raw[i:j] for i, j in zip(start[first[new]].tolist(), end[first[new]].tolist())])
            place = np.searchsorted(self.keys, distinct[new])
            self.at = np.insert(self.at, place, np.arange(known, len(self.shown)))
            self.keys = np.insert(self.keys, place, distinct[new])
        at = self.at[np.searchsorted(self.keys, distinct)][back]
        edges = np.searchsorted(start, offsets)
        row = np.repeat(np.arange(len(texts)), np.diff(edges))
        counts = self.counts[at]
        lost = np.bincount(row, counts[:, 0] < 0, minlength=len(texts)) > 0
        keep = ~lost[row]
        sums = np.stack([np.bincount(row[keep], counts[keep, k], minlength=len(texts)) for k in range(4)], axis=1).astype(np.int64)
        shown, order = self.shown, at.tolist()
        digests = ["" if bad or i == j else hashlib.sha256(b";".join([shown[k] for k in order[i:j]])).hexdigest()
                   for i, j, bad in zip(edges[:-1].tolist(), edges[1:].tolist(), lost.tolist())]
        link = self.links[gather(counts[keep, 5], counts[keep, 4])]
        key, back = np.unique(np.repeat(row[keep], counts[keep, 4]) * len(self.codes) + link[:, 0], return_inverse=True)
        times = np.bincount(back, link[:, 1], minlength=len(key)).astype(np.int64)
        own, code = np.divmod(key, max(len(self.codes), 1))
        return sums, digests, own, self.codes[code], times


@lru_cache(maxsize=1)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """One aligner for all tasks of a Python worker, so that words stay known."""
    return Aligner(byte_path, piece_path)


def align_documents(docs: DataFrame, byte_path: str, piece_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How each text's tokens line up, and how common its pairs of ids are.

    ``n_a`` and ``n_b`` count the tokens of the two tokenizers, ``n_groups`` the groups and ``n_links`` the pairs
    of tokens that share one. A pair of ids is as common as the documents that hold it: ``count_sum`` adds
    this up over the links, and ``n_best`` counts the links whose pair is the most common one of its first id
    (ties included). ``groups_sha256`` is the digest of the groups as ``a1,a2|b1;a3|b2,b3``.

    The first tokenizer gets a space before the text, as the second adds one. Texts that are null or empty,
    or that the second can't give back byte by byte, have no tokens: zeros and an empty digest. Rows that
    repeat an id count as documents of their own. An empty table gives no rows. Other columns don't matter.
    Both paths must be readable on every executor.
    """
    spark = docs.sparkSession

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, number = aligner(byte_path, piece_path), TaskContext.get().partitionId() << 33
        for part in slices(batches, most=SLICE_BYTES):
            sums, digests, row, code, times = both.align(part["text"])
            codes, at = np.unique(code, return_inverse=True)
            plain = int(np.searchsorted(codes, 1 << SHIFT))
            docs_with = np.bincount(at, minlength=len(codes))
            lists = [part["doc_id"], *(pa.array(sums[:, k]) for k in range(4)), pa.array(digests, pa.string()),
                     pa.array(np.bincount(row, minlength=len(part))), squeeze(at.astype(np.int32)), squeeze(times.astype(np.int64)),
                     pa.array(codes[:plain].astype(np.int32)), pa.array(docs_with[:plain].astype(np.int32)),
                     pa.array(codes[plain:]), pa.array(docs_with[plain:].astype(np.int32))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), *(pa.array([x], pa.binary()) if isinstance(x, bytes) else
                                       pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists)],
                ["slice", *NAMES])
            number += 1

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner.cache_clear()  # All words are lined up, and the worker lives on.
        total = np.zeros(0, np.int64)
        for batch in batches:
            ids, n = batch["plain"].flatten().to_numpy(), batch["plain_docs"].flatten().to_numpy()
            more = np.bincount(ids, n, minlength=len(total)).astype(np.int64)
            more[:len(total)] += total
            total = more
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["a", "n"])

    docs = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    parts = saved(docs.mapInArrow(align, SLICE), "aligned-slices")
    alike = parts.select("plain", "plain_docs").mapInArrow(add_up, "a bigint, n bigint").groupBy("a").agg(F.sum("n").alias("n"))
    asked = parts.select("slice", F.explode(F.arrays_zip("pair", "pair_docs")).alias("p")).select("slice", "p.pair", F.col("p.pair_docs").alias("n"))
    pairs = saved(asked.groupBy("pair").agg(F.sum("n").alias("n")), "aligned-pairs")
    top = pairs.groupBy((F.shiftright("pair", SHIFT) - 1).alias("a")).agg(F.max("n").alias("odd"))
    # One row for each id of the first vocabulary, at most.
    best = {r.a: (r.n or 0, max(r.n or 0, r.odd or 0)) for r in alike.join(top, "a", "full").collect()}
    count, most = np.zeros((2, max(best, default=0) + 1), np.int64)
    count[list(best)], most[list(best)] = [c for c, _ in best.values()], [m for _, m in best.values()]

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner.cache_clear()
        for batch in batches:
            for k in range(len(batch)):
                part = {name: batch[name].slice(k, 1).flatten() for name in (*NAMES[:7], "plain", "pair")}
                plain, pair = part["plain"].to_numpy(), part["pair"].to_numpy()
                answer = batch["answer"].slice(k, 1).flatten().to_numpy()
                n = np.append(count[plain], answer)
                is_best = n == most[np.append(plain, (pair >> SHIFT) - 1)]
                row = np.repeat(np.arange(len(part["doc_id"])), part["codes"].to_numpy())
                at, times = (unsqueeze(batch[name][k].as_py(), len(row), kind) for name, kind in (("code", np.int32), ("times", np.int64)))
                sums = []
                for values in (times * is_best[at], times * n[at]):
                    total = np.append(0, np.cumsum(values))
                    edges = np.searchsorted(row, np.arange(len(part["doc_id"]) + 1))
                    sums.append(pa.array(np.diff(total[edges])))
                yield pa.RecordBatch.from_arrays([*(part[name] for name in NAMES[:5]), *sums, part["groups_sha256"]],
                                                 [*NAMES[:5], "n_best", "count_sum", "groups_sha256"])

    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-parts.count() // SLICES_PER_TASK))
    answers = asked.select("slice", "pair").join(pairs, "pair").repartition(tasks, "slice").groupBy("slice").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pair", "n"))), lambda x: x["n"]).alias("answer"))
    rated = parts.drop("plain_docs", "pair_docs").repartition(tasks, "slice").join(answers, "slice", "left").withColumn(
        "answer", F.coalesce("answer", F.array().cast("array<bigint>")))
    return rated.mapInArrow(rate, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                                  "count_sum bigint, groups_sha256 string")
