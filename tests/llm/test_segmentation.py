"""Segmentations against all paths of short texts, and exact round trips."""

from __future__ import annotations

import os

import pytest

from starloom.llm.segmentation import SPACE, Segmenter, decode_documents, encode_documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def all_paths(segmenter, part):
    if not part:
        return [(0.0, ())]
    out = []
    for j in range(1, len(part) + 1):
        if part[:j] in segmenter.pieces:
            score, i = segmenter.pieces[part[:j]]
            out += [(score + s, (i, *ids)) for s, ids in all_paths(segmenter, part[j:])]
    return out


def test_n_best_are_the_best_of_all_paths(path):
    segmenter = Segmenter(path)
    for text in ["a", "the cat", "hello", "un été", "a  b"]:
        want = sorted((-s for s, _ in all_paths(segmenter, SPACE + text.replace(" ", SPACE))))[:4]
        assert [-s for s, _ in segmenter.encode(text, 4)] == pytest.approx(want)


def test_round_trip(spark, path):
    texts = [None, "", " ", "Hello  world\n", "été 日本語 👍🏽", "x" * 3000, "tab\tand\r\nlines ", "many words " * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = decode_documents(encode_documents(docs, path, n=3), path).collect()
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    assert all(r.text == (texts[r.doc_id] or "") for r in rows)
    assert all(r.rank == 1 for r in rows if not texts[r.doc_id])
    assert all(r.restored for r in rows)


def test_repeated_rows_and_no_rows(spark, path):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "x▁y")], "doc_id long, text string")
    rows = encode_documents(docs, path, n=1).collect()
    assert sorted((r.doc_id, r.restored) for r in rows) == [(1, True), (1, True), (2, False)]
    assert encode_documents(docs.limit(0), path).collect() == []
