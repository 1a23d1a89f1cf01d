"""Link documents whose word n-grams overlap, exactly, and find the groups that links form.

A document is the set of its n-grams ("shingles"); two documents link when their sets' Jaccard
similarity reaches a threshold. The search runs in these steps:

1. Equal sets are one item from here on, so that copies cost nothing more.
2. A set's n-grams are put into one order for all sets, rare ones first. Two sets that link share one
   of their first few n-grams, so only these prefixes are compared.
3. Similar sets are gathered into groups: each set is checked against the set of a shared n-gram that
   stands out least from the others. What links, belongs to one group.
4. A matrix of n-grams and groups holds the union of each group's prefixes. A set is looked up in the
   groups that it isn't part of; the n-grams found there bound its overlap with any member. Only
   groups that pass this bound are opened. There, short signatures bound the overlap with each member,
   and the members left are compared.

Members of a group are connected already, so a large group of near copies is never compared pair by
pair with itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import exchange
from starloom.llm.components import components
from starloom.llm.words import find_words, mix, ngrams, slices

#: An n-gram is frequent if this share of the sets of some slice of the texts has it. There are at
#: most (n-grams of a mean set) / share of them at once, whatever the number of documents.
FREQUENT = 0.004
LEAST_FREQUENT = 4
#: Bits of the filter that picks the texts to compare. Its size is fixed; if it fills up, more texts
#: are read than are needed, with the same result.
FILTER_BITS = 2**25
#: 64-bit words of a set's signature, and sets of an opened group whose signatures meet at once.
SIGNATURE_WORDS = 8
SIGNATURE_BLOCK = 512


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and code of each distinct n-gram, by row and code, and their number in each row.

    A text with fewer words than ``size`` has its whole word sequence as only n-gram.
    """
    words = find_words(texts, lower=True)
    hashes, count = words.hashes(), words.per_row()
    found = []
    for n in range(1, size + 1):
        start, code = ngrams(hashes, words.row, n)
        row = words.row[start]
        if n < size:
            short = count[row] == n
            row, code = row[short], code[short]
        found.append((row, code))
    row, code = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((code, row))
    row, code = row[order], code[order]
    new = np.append(True, (row[1:] != row[:-1]) | (code[1:] != code[:-1]))[: len(row)]
    return row[new], code[new], np.bincount(row[new], minlength=len(count))


def digests(code: np.ndarray, count: np.ndarray) -> np.ndarray:
    """One 64-bit value per row for its set of codes; 0 for an empty set."""
    out = np.zeros(len(count), np.uint64)
    if len(code):
        full = count > 0
        out[full] = mix(np.add.reduceat(mix(code), (np.cumsum(count) - count)[full]) + count[full].astype(np.uint64))
    return out


def signatures(code: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A row of ``SIGNATURE_WORDS`` words for each set; every n-gram flips one of its bits.

    Two signatures differ in at most as many bits as there are n-grams in only one of the two sets.
    """
    out = np.zeros((len(count), SIGNATURE_WORDS), np.uint64)
    if len(code):
        full = count > 0
        begins = (np.cumsum(count) - count)[full]
        mark = np.uint64(1) << (code & np.uint64(63))
        word = (code >> np.uint64(6)) % np.uint64(SIGNATURE_WORDS)
        for k in range(SIGNATURE_WORDS):
            out[full, k] = np.bitwise_xor.reduceat(np.where(word == k, mark, np.uint64(0)), begins)
    return out


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Rows link when 100 * shared n-grams >= ``percent`` * n-grams of both. A component is named by the
    smallest id that links reach. Null and empty texts have no n-grams and link with nothing. A row
    with a null id has a null component unless it links with others.
    """
    buckets = exchange.bucket_count(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            _, code, count = shingles(part["text"], size)
            marks = pa.ListArray.from_arrays(pa.array(np.arange(len(count) + 1) * SIGNATURE_WORDS, pa.int32()),
                                             pa.array(signatures(code, count).ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(count, pa.int64()),
                                              pa.array(digests(code, count).view(np.int64)), marks],
                                             ["doc_id", "n", "item", "signature"])

    sets = exchange.saved(docs.mapInArrow(digest, "doc_id bigint, n bigint, item bigint, signature array<bigint>"), "sets")
    first = sets.where("n > 0").groupBy("item").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"))
    links = _links(docs, sets.select("item", "signature"), first, size, percent, buckets)
    groups = components(links).withColumnsRenamed({"node": "item", "component": "head"})
    named = first.join(groups, "item", "left").select("item", "doc_id", F.coalesce("head", "item").alias("head"))
    lowest = named.groupBy("head").agg(F.min("doc_id").alias("component_id"))
    named = named.join(lowest, "head").select("item", "component_id")
    joined = sets.where("n > 0").join(named, "item").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return joined.union(sets.where("n = 0").select("doc_id", "n", "doc_id"))


def _frequent(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Frequent n-grams in order of their code, and their rank: the more frequent, the higher."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            row, code, number = shingles(part["text"], size)
            _, one = np.unique(digests(code, number), return_index=True)
            code = np.sort(code[np.isin(row, one)])
            begins = np.flatnonzero(np.append(True, code[1:] != code[:-1])[: len(code)])
            times = np.diff(np.append(begins, len(code)))
            often = times >= max(LEAST_FREQUENT, FREQUENT * len(one))
            yield pa.RecordBatch.from_arrays([pa.array(code[begins[often]].view(np.int64)), pa.array(times[often]),
                                              pa.array(np.full(often.sum(), len(one)))], ["code", "times", "sets"])

    found = docs.select("text").mapInArrow(count, "code bigint, times bigint, sets bigint")
    found = found.groupBy("code").agg(F.sum("times").alias("times"), F.sum("sets").alias("sets"))
    rows = found.orderBy(F.desc("times"), "code").limit(round(1000 / FREQUENT)).toArrow()
    code, times = rows["code"].to_numpy(), rows["times"].to_numpy()
    order = np.argsort(code)
    return code[order].copy(), times[order].copy()


def _prefixes(docs: DataFrame, size: int, percent: int, buckets: int) -> DataFrame:
    """``code``, ``item`` and ``n`` for the n-grams that the prefixes of several sets share."""
    known, times = _frequent(docs, size)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            row, code, count = shingles(part["text"], size)
            item = digests(code, count)
            _, one = np.unique(item, return_index=True)
            keep = np.zeros(len(count), bool)
            keep[one] = True
            row, code = row[keep[row]], code[keep[row]]
            rank = np.zeros(len(code), np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, code.view(np.int64)), len(known) - 1)
                rank = np.where(known[at] == code.view(np.int64), times[at], 0)
            order = np.lexsort((code, rank, row))
            row, code = row[order], code[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            near = place <= count[row] - -(-percent * count[row] // 100)
            row, code = row[near], code[near]
            yield exchange.pack(((code >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64), "bucket",
                                codes=code.view(np.int64), items=item[row].view(np.int64), sizes=count[row].astype(np.int32))

    def meet(table: pa.Table) -> pa.Table:
        code, item, n = (exchange.flat(table, c) for c in ("codes", "items", "sizes"))
        order = np.lexsort((item, code))
        code, item, n = code[order], item[order], n[order]
        new = np.append(True, (code[1:] != code[:-1]) | (item[1:] != item[:-1]))[: len(code)]
        code, item, n = code[new], item[new], n[new]
        same = code[1:] == code[:-1]
        shared = np.append(same, False)[: len(code)] | np.append(False, same)[: len(code)]
        return pa.table({"code": code[shared], "item": item[shared], "n": n[shared]})

    sent = docs.select("text").mapInArrow(send, "bucket int, codes array<bigint>, items array<bigint>, sizes array<int>")
    return sent.groupBy("bucket").applyInArrow(meet, "code bigint, item bigint, n int")


def _links(docs: DataFrame, marks: DataFrame, first: DataFrame, size: int, percent: int, buckets: int) -> DataFrame:
    """Links (a, b) between different sets; those inside a group are only as many as connect it."""
    shared = exchange.saved(_prefixes(docs, size, percent, buckets), "shared")

    def passes(n, low, high, found):
        """Whether ``found`` common prefix n-grams allow a link with a set of ``low`` to ``high`` n-grams.

        The set whose prefix ends first has at most its remaining n-grams in common besides.
        """
        needed = F.ceil(percent * (n + F.greatest(low, F.ceil(percent * n / 100))) / (100 + percent))
        rest = F.greatest(F.ceil(percent * n / 100), F.ceil(percent * F.least(high, F.floor(100 * n / percent)) / 100)) - 1
        return found + rest >= needed

    def fits(n, low, high):
        return (100 * n >= percent * low) & (100 * high >= percent * n)

    # The set of a shared n-gram that has the most n-grams in common with others speaks for them.
    ties = shared.groupBy("item").agg(F.count("*").alias("ties"))
    heads = (shared.join(ties, "item").groupBy("code")
             .agg(F.max(F.struct("ties", "item", "n")).alias("head")).select("code", "head.item", "head.n"))
    near = (shared.alias("q").join(heads.alias("h"), "code")
            .where((F.col("q.item") != F.col("h.item")) & fits(F.col("q.n"), F.col("h.n"), F.col("h.n")))
            .groupBy(F.col("q.item").alias("a"), F.col("h.item").alias("b"))
            .agg(F.count("*").alias("found"), F.first("q.n").alias("n"), F.first("h.n").alias("m")))
    near = near.where(passes(F.col("n"), F.col("m"), F.col("m"), F.col("found"))).select("a", "b")

    def check(pairs: DataFrame) -> DataFrame:
        """Those pairs (a, b) whose sets are similar enough."""
        pairs = exchange.saved(pairs.distinct(), "pairs")
        ids = first.join(pairs.select(F.explode(F.array("a", "b")).alias("item")).distinct(), "item").select("doc_id")
        contents = exchange.saved(_contents(docs, ids, size), "contents")
        a = contents.select(F.col("item").alias("a"), F.col("codes").alias("x"))
        b = contents.select(F.col("item").alias("b"), F.col("codes").alias("y"))
        both = F.size(F.array_intersect("x", "y"))
        return (pairs.join(a, "a").join(b, "b")
                .where(100 * both >= percent * (F.size("x") + F.size("y") - both)).select("a", "b"))

    links = exchange.saved(check(near), "links")
    group = components(links).withColumnsRenamed({"node": "item", "component": "head"})
    placed = shared.join(group, "item", "left").select("code", "item", "n", F.coalesce("head", "item").alias("head"))
    placed = exchange.saved(placed, "placed")
    bounds = placed.groupBy("head").agg(F.min("n").alias("low"), F.max("n").alias("high"), F.countDistinct("item").alias("members"))
    matrix = placed.select("code", "head").distinct().join(bounds, "head")
    queries = placed.join(bounds.select("head", F.col("members").alias("own_members")), "head").withColumnRenamed("head", "own")
    # Of two groups, the smaller one's members ask.
    asks = F.struct("own_members", "own") < F.struct("members", "head")
    opened = (queries.join(matrix, "code").where(asks & fits(F.col("n"), F.col("low"), F.col("high")))
              .groupBy("item", "head").agg(F.count("*").alias("found"), *(F.first(c).alias(c) for c in ("n", "low", "high")))
              .where(passes(F.col("n"), F.col("low"), F.col("high"), F.col("found")))
              .select("item", "head", "n"))
    opened = exchange.saved(opened, "opened")
    return links.union(check(_candidates(opened, placed.select("head", "item", "n").distinct(), marks, percent, buckets)))


def _candidates(opened: DataFrame, members: DataFrame, marks: DataFrame, percent: int, buckets: int) -> DataFrame:
    """Pairs (a, b) of a set ``item`` and a member of a group ``head`` opened for it that may link.

    Sets and members of a group meet in blocks of bounded size, however large the group is.
    """

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("head").agg(F.ceil(F.count("*") / SIGNATURE_BLOCK).alias(name))

    rows = (opened.select("head", "item", "n", F.lit(True).alias("asks"))
            .union(members.join(opened.select("head").distinct(), "head", "left_semi").select("head", "item", "n", F.lit(False))))
    marks = marks.join(rows.select("item").distinct(), "item", "left_semi").groupBy("item").agg(F.first("signature").alias("signature"))
    rows = rows.join(marks, "item").join(blocks(opened, "asking").join(blocks(members, "asked"), "head"), "head")
    own, others = (F.when(F.col("asks"), F.col(a)).otherwise(F.col(b)) for a, b in (("asking", "asked"), ("asked", "asking")))
    rows = rows.select("head", "asks", "item", "n", "signature", F.pmod(F.xxhash64("item"), own).alias("own"),
                       F.explode(F.sequence(F.lit(0).cast("bigint"), others - 1)).alias("other"))
    block = F.xxhash64("head", F.when(F.col("asks"), F.col("own")).otherwise(F.col("other")), F.when(F.col("asks"), F.col("other")).otherwise(F.col("own")))

    def meet(table: pa.Table) -> pa.Table:
        block, item, n, asks = (table[c].to_numpy() for c in ("block", "item", "n", "asks"))
        mark = exchange.flat(table, "signature").view(np.uint64).reshape(-1, SIGNATURE_WORDS)
        order = np.lexsort((~asks, block))
        block, item, n, asks, mark = block[order], item[order], n[order].astype(np.int64), asks[order], mark[order]
        begins = np.flatnonzero(np.append(True, block[1:] != block[:-1])[: len(block)])
        found = [np.zeros((0, 2), np.int64)]
        for begin, end in zip(begins, np.append(begins[1:], len(block))):
            middle = begin + np.count_nonzero(asks[begin:end])
            apart = np.bitwise_count(mark[begin:middle, None] ^ mark[None, middle:end]).sum(axis=2, dtype=np.int64)
            both = n[begin:middle, None] + n[None, middle:end]
            common = np.minimum((both - apart) // 2, np.minimum(n[begin:middle, None], n[None, middle:end]))
            a, b = np.nonzero(100 * common >= percent * (both - common))
            found.append(np.stack([item[begin + a], item[middle + b]], axis=1))
        pairs = np.concatenate(found)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return (rows.select("asks", "item", "n", "signature", block.alias("block"))
            .groupBy(F.pmod("block", F.lit(buckets)).alias("bucket")).applyInArrow(meet, "a bigint, b bigint"))


def _contents(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``item`` and ``codes`` of the documents with these ids, and of a few others."""
    bit = F.pmod(F.xxhash64(F.col("doc_id").cast("bigint")), F.lit(FILTER_BITS))
    mark = F.call_function("shiftleft", F.lit(1).cast("bigint"), (bit % 32).cast("int"))
    words = ids.groupBy(F.floor(bit / 32).alias("word")).agg(F.bit_or(mark).alias("bits"))
    found = words.toArrow()
    wanted = np.zeros(FILTER_BITS // 32, np.uint32)
    wanted[found["word"].to_numpy()] = found["bits"].to_numpy().astype(np.uint32)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch["bit"].to_numpy()
            batch = batch.filter(pa.array((wanted[place // 32] >> (place % 32).astype(np.uint32)) & 1 == 1))
            for part in slices([batch]):
                _, code, count = shingles(part["text"], size)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(count)), pa.int32()), pa.array(code.view(np.int64)))
                item, one = np.unique(digests(code, count), return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(item.view(np.int64)), lists.take(pa.array(one))], ["item", "codes"])

    return docs.select(bit.alias("bit"), "text").mapInArrow(read, "item bigint, codes array<bigint>")
