"""Remove passages that another document already has, word for word.

A window of W consecutive words is repeated if the same words also start in a document with a
smaller id. Every word that a repeated window covers is removed. To find repeats without sending
every window over the network, short anchors are hashed only where their word position modulo a
period lies in a difference cover. For any two positions there is a shift below the period that
moves both onto the cover, so two equal windows always share an anchor at the same place in both.
Only windows around shared anchors are then compared as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starloom.llm import exchange
from starloom.llm.words import Words, covered, find_words, ngrams, texts_from

#: Difference covers: every difference modulo the period occurs between two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
#: Words in an anchor, where the window is long enough; shorter ones are shared by chance.
LEAST_ANCHOR = 7
LAST = np.iinfo(np.int64).max


def anchor_plan(window: int) -> tuple[int, int]:
    """Period and anchor length for a window: anchor + period - 1 words fit into it."""
    period = max(p for p in COVERS if p == 1 or window - p + 1 >= LEAST_ANCHOR)
    return period, window - period + 1


def remove_repeats(docs: DataFrame, window: int = 13, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """All columns of ``docs`` with repeated passages cut from the text, plus ``n_words`` and ``n_removed``.

    A text without repeats stays as it is. A removed word takes the white space after it along.
    Null and empty texts stay and have no words. Rows with a null id count as later than all others;
    rows with the same id don't remove each other's words. Columns named like the two new ones are
    replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    names = [*docs.columns, "n_words", "n_removed"]
    blocks = exchange.in_blocks(docs, id_column, text_column)
    buckets = exchange.bucket_count(docs.sparkSession)
    period, anchor = anchor_plan(window)
    cover = np.isin(np.arange(period), COVERS[period])

    def read(table: pa.Table) -> tuple[Words, np.ndarray, np.ndarray, pa.StructArray]:
        records = table["record"].combine_chunks()
        words = find_words(records.field(text_column))
        ids = records.field(id_column).cast(pa.int64()).fill_null(LAST).to_numpy(zero_copy_only=False)
        return words, words.hashes(), ids, records

    def anchors(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start, code = ngrams(hashes, words.row, anchor)
        on = cover[(start - words.first()[words.row[start]]) % period]
        return start[on], code[on]

    def ask(block: int, code: np.ndarray, ids: np.ndarray, name_first: bool) -> pa.Table:
        """One row per bucket: each distinct code and whether several documents have it.

        ``firsts`` holds the smallest id, or only the block's number where no id is needed.
        """
        order, begins = exchange.runs(code)
        low = np.minimum.reduceat(ids[order], begins) if len(begins) else ids[:0]
        several = np.maximum.reduceat(ids[order], begins) != low if len(begins) else np.zeros(0, bool)
        code = code[order][begins]
        if not name_first:
            low = np.full(len(low), block)
        rows = exchange.pack(((code >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64), "bucket",
                             codes=code.view(np.int64), firsts=low, several=several)
        return pa.table([rows["bucket"], pa.array(np.full(len(rows), block, np.int32)), *rows.columns[1:]],
                        ["bucket", "block", "codes", "firsts", "several"])

    def send_anchors(key: tuple, table: pa.Table) -> pa.Table:
        words, hashes, ids, _ = read(table)
        start, code = anchors(words, hashes)
        return ask(key[0].as_py(), code, ids[words.row[start]], name_first=False)

    def answer(table: pa.Table) -> pa.Table:
        """To each block, those of its codes that several documents have, with the smallest id."""
        codes, firsts = exchange.flat(table, "codes"), exchange.flat(table, "firsts")
        order, begins = exchange.runs(codes)
        if not len(begins):
            return answers.empty_table()
        low = np.minimum.reduceat(firsts[order], begins)
        many = (np.maximum.reduceat(firsts[order], begins) != low) | np.logical_or.reduceat(
            exchange.flat(table, "several")[order], begins)
        low, shared = exchange.spread(begins, order, low), exchange.spread(begins, order, many)
        if not shared.any():
            return answers.empty_table()
        blocks_of = table["block"].to_numpy()[exchange.row_numbers(table, "codes")][shared]
        rows = exchange.pack(blocks_of, "block", codes=codes[shared], firsts=low[shared])
        return pa.Table.from_batches([rows]).cast(answers)

    def send_windows(key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        words, hashes, ids, _ = read(table)
        start, code = anchors(words, hashes)
        start = start[np.isin(code.view(np.int64), exchange.flat(shared, "codes"))]
        begins = np.maximum(start - (window - anchor), 0)
        near = covered(len(hashes), begins, window - anchor + 1)
        start, code = ngrams(hashes, words.row, window)
        start, code = start[near[start]], code[near[start]]
        return ask(key[0].as_py(), code, ids[words.row[start]], name_first=True)

    def cut(key: tuple, table: pa.Table, repeats: pa.Table) -> pa.Table:
        words, hashes, ids, records = read(table)
        start, code = ngrams(hashes, words.row, window)
        known, firsts = exchange.flat(repeats, "codes"), exchange.flat(repeats, "firsts")
        order = np.argsort(known)
        gone = np.zeros(len(hashes), bool)
        if len(known):
            known, firsts, code = known[order], firsts[order], code.view(np.int64)
            at = np.minimum(np.searchsorted(known, code), len(known) - 1)
            hit = (known[at] == code) & (firsts[at] < ids[words.row[start]])
            gone = covered(len(hashes), start[hit], window)
        until = np.append(words.start[1:], len(words.data))
        until = np.minimum(until, words.offsets[words.row + 1])
        steps = np.bincount(words.start[gone], minlength=len(words.data) + 1) - np.bincount(
            until[gone], minlength=len(words.data) + 1)
        stay = np.cumsum(steps[:-1]) == 0
        offsets = np.append(0, np.cumsum(stay))[words.offsets]
        text = texts_from(words.data[stay], offsets, records.field(text_column).is_null())
        columns = [text if f.name == text_column else records.field(i) for i, f in enumerate(records.type)]
        return pa.table([*columns, pa.array(words.per_row(), pa.int64()),
                         pa.array(words.per_row(gone), pa.int64(), safe=False)], names)

    questions = "bucket int, block int, codes array<bigint>, firsts array<bigint>, several array<boolean>"
    replies = "block int, codes array<bigint>, firsts array<bigint>"
    listed = pa.list_(pa.field("element", pa.int64()))
    answers = pa.schema([("block", pa.int32()), ("codes", listed), ("firsts", listed)])
    by_block = blocks.groupBy("block")
    shared = by_block.applyInArrow(send_anchors, questions).groupBy("bucket").applyInArrow(answer, replies)
    repeats = (by_block.cogroup(shared.groupBy("block")).applyInArrow(send_windows, questions)
               .groupBy("bucket").applyInArrow(answer, replies))
    result = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    return by_block.cogroup(repeats.groupBy("block")).applyInArrow(cut, result)
