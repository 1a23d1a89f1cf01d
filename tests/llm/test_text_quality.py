"""Line cleaning, toxicity and nearest vectors on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from starloom.llm import cleaning, neighbours, toxicity


def test_line_counts_match_plain_counting(spark):
    rng = random.Random(2)
    lines = ["one two three", "one two three", " ", "", "a | b | c", "été x#y", "###", "one two three four five", "Licensed under X"]
    texts = [None, "", "\n", *("\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 12))) for _ in range(200))]
    rows = cleaning.clean_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    for r in rows:
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        full = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(again)), text
        assert r.base_failed == (len(words) < 50 or 2 * len(again) > len(words))


def test_toxicity_separates_labelled_texts(spark):
    rng = random.Random(4)

    def text(toxic):  # made-up words; "badword" forms stand for insults
        return " ".join(f"badword{rng.randrange(9)}" if toxic and rng.random() < 0.05 else f"w{rng.randrange(300)}" for _ in range(150))

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame([*rows, (900, None, 0), (901, "", None)], "doc_id int, text string, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit(docs.where("doc_id < 600"), docs)).collect()
    right = [(r.toxicity >= 0.5) == (r.toxic == 1) for r in scored if 600 <= r.doc_id < 900]
    assert len(scored) == 802 and sum(right) > 0.97 * len(right)
    assert toxicity.fit(docs.limit(0), docs).words.size == 0


def test_toxic_phrases_and_rare_words(spark):
    rng = random.Random(8)

    def text(k):  # made-up words; "w1 w2" in this order stands for an insult of ordinary words
        words = [f"w{rng.randrange(3, 300)}" for _ in range(100)]
        for _ in range(4):
            words[(at := rng.randrange(49) * 2): at + 2] = ["w1", "w2"] if k % 10 == 0 else ["w2", "w1"]
        return " ".join([*words, *["rareinsult"] * (k in rare)])

    rare = {10, 20, 30, 40, 50, 60, 70}
    rows = [(k, text(k), int(k % 10 == 0)) for k in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.fit(docs.where("doc_id < 1000"), docs)
    scored = toxicity.score_toxicity(docs.where("doc_id >= 1000"), model).collect()
    assert sum((r.toxicity >= 0.5) == (r.toxic == 1) for r in scored) > 0.97 * len(scored)
    rare_word, ordinary = model.evidence(pa.array(["rareinsult", "w7"]))
    assert rare_word > 0.3 > abs(ordinary)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(6)
    x = rng.standard_normal((600, 16)).astype("float32").astype(float)
    x[100:300] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    queries = vectors.where("vec_id % 50 = 0")
    want = {(q, v) for q in range(0, 600, 50) for v in sorted((i for i in range(600) if i != q), key=lambda i: (-round(float(x[q] @ x[i]), 9), i))[:20]}
    full = neighbours.nearest(vectors, queries, reach=1.01, tables=1).collect()
    assert {(r.query_id, r.vec_id) for r in full} == want
    some = {(r.query_id, r.vec_id) for r in neighbours.nearest(vectors, queries).collect()}
    assert len(some & want) >= 0.9 * len(want)
