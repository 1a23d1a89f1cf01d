"""Packed sequences give every document's tokens back and leave little room unused."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from starloom.llm.packing import Encoder, difference, pack_documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def reference(path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


ODD = ["", " ", "a", " a", "a ", "a  b", "a\n\nb", "a  b", "a  b", "é   è", "été à  là", "x  y　　 z", "don't we'll 's",
       "\t\tint x = 12345;\r\n", "日本語 テキスト", "<|endoftext|> a", "a<|endoftext|>b", "a  <|endoftext|>  b<|endoftext|><|endoftext|>\n", "a" * 5000, "👍🏽 ok", "é x", " \n \n x"]


def test_ids_are_those_of_the_tokenizer(path):
    import pyarrow as pa

    encode = reference(path)
    ids, count = Encoder(path).encode(pa.array([*ODD, None, "".join(ODD)]))
    parts = np.split(ids, np.cumsum(count)[:-1])
    assert [p.tolist() for p in parts] == [*map(encode, ODD), [], encode("".join(ODD))]


def test_differencing_balances_windows():
    sizes = np.random.default_rng(1).integers(1, 500, 400)
    sums = np.bincount(difference(sizes, 50), sizes, minlength=50)
    assert sums.sum() == sizes.sum() and sums.max() - sums.min() < 20


@pytest.mark.parametrize("capacity", [64, 2048])
def test_round_trip(spark, path, capacity):
    rng = random.Random(capacity)
    docs = [(0, None), (1, ""), *((i + 2, t) for i, t in enumerate(ODD))]
    docs += [(100 + k, " ".join(f"word{rng.randrange(999)}" for _ in range(rng.choice([3, 50, 400, 5000])))) for k in range(150)]
    rows = pack_documents(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, length int")
                          .coalesce(1), path, capacity).collect()
    pieces, sequences, encode = defaultdict(list), defaultdict(list), reference(path)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in docs:
        ids = []
        for start, part, total in sorted(pieces[doc_id]):
            assert start == len(ids)
            ids += part
        assert ids == encode(text or "") + [1] and total == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    total = sum(r.length for r in rows)
    assert len(sequences) <= 1.02 * total / capacity + 1


def test_empty_table(spark, path):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []
