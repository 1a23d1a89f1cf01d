"""Repeated passages against a plain comparison of all windows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from starloom.llm.substrings import COVERS, remove_repeats

SCHEMA = "doc_id long, text string, block string, n_words string"


def expected(docs, window):
    """Kept words of each text, by looking every window up."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in docs]
    first = {}
    for (doc_id, _), ws in zip(docs, words):
        for i in range(len(ws) - window + 1):
            key = tuple(ws[i:i + window])
            first[key] = min(first.get(key, doc_id), doc_id)
    out = {}
    for (doc_id, _), ws in zip(docs, words):
        gone = set()
        for i in range(len(ws) - window + 1):
            if first[tuple(ws[i:i + window])] < doc_id:
                gone |= set(range(i, i + window))
        out[doc_id] = [w for i, w in enumerate(ws) if i not in gone]
    return out


def test_every_cover_reaches_all_differences():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [3, 13, 50])
def test_same_words_as_a_plain_search(spark, window):
    rng = random.Random(window)
    passages = [[rng.choice("abcdefgh") + str(rng.randrange(50)) for _ in range(rng.randrange(5, 90))] for _ in range(8)]
    docs = [(0, None), (1, ""), (2, " \n\t "), (3, "x " * 400)]
    for doc_id in range(4, 120):
        parts = []
        for _ in range(rng.randrange(0, 4)):
            parts += [f"é{rng.randrange(10 ** 9)}" for _ in range(rng.randrange(0, 30))] + rng.choice(passages)
        docs.append((doc_id, rng.choice(["", "\n"]) + rng.choice([" ", "\n", "  "]).join(parts)))
    docs += [(200 + k, docs[50][1]) for k in range(30)]
    rows = [(i, t, "own column", "clash") for i, t in docs]
    got = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(rows, SCHEMA), window).collect()}
    want = expected(docs, window)
    assert len(got) == len(docs)
    for doc_id, text in docs:
        row = got[doc_id]
        assert re.findall(r"[^\x20\x09-\x0D]+", row.text or "") == want[doc_id]
        assert row.n_words - row.n_removed == len(want[doc_id])
        assert row.block == "own column"
        if not row.n_removed:
            assert row.text == text


def test_empty_table_and_null_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(empty).collect() == []
    text = " ".join(map(str, range(20)))
    rows = spark.createDataFrame([(None, text), (None, text), (5, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(rows).select(F.col("doc_id"), "n_removed").collect())
    assert got == [(0, 20), (0, 20), (5, 0)]
