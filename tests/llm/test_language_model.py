"""The language model against plain counts, and against single words on held-out texts."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

from starloom.llm.language_model import score_texts


def test_counts_are_exact_and_context_helps(spark):
    rng = random.Random(5)
    docs = [(0, None), (1, ""), (7, "The THE été")]
    for k in range(10, 400):
        words = ["a b c d e f".split(), "u v w x y z".split()][k % 2]
        docs.append((k, " ".join(rng.choice(words) if rng.random() < 0.9 else f"rare{rng.randrange(10 ** 6)}" for _ in range(60))))
    rows = {r.doc_id: r for r in score_texts(spark.createDataFrame(docs, "doc_id long, text string"), "doc_id % 5 = 0").collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)), None] for i, t in docs}
    count = Counter(w for i, ws in tokens.items() if i % 5 for w in ws)
    n, v = sum(count.values()), len(count)
    assert len(rows) == len(docs)
    for i, ws in tokens.items():
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 5 == 0, len(ws), sum(count[w] > 0 for w in ws), n)
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 1) / (n + v + 1)) for w in ws), rel_tol=1e-9)
        assert r.score < 0
    held = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)


def test_rare_words_follow_each_other(spark):
    """Which word follows which is learned for all words, not for frequent ones alone."""
    rng = random.Random(6)
    follower = list(range(3000))
    rng.shuffle(follower)
    docs = []
    for k in range(500):
        walk = [rng.randrange(3000)]
        while len(walk) < 80:
            walk.append(follower[walk[-1]] if rng.random() < 0.9 else rng.randrange(3000))
        docs.append((k, " ".join(f"w{n}" for n in walk)))
    rows = score_texts(spark.createDataFrame(docs, "doc_id long, text string"), "doc_id % 5 = 0").where("held_out").collect()
    assert sum(r.score for r in rows) > 0.5 * sum(r.base_score for r in rows)


def test_probabilities_add_up_to_one(spark):
    """All texts of up to three words, where one unknown word stands for all of its spelling."""
    training = ["a", "b", "a b", "", "b", "a", "b a", "a"] * 30
    unknown = [stem + end for stem in ("q", "qqqqq", "q" * 9, "é", "éqqqq", "é" + "q" * 8) for end in ("", ".", ",")]
    vocabulary = ["a", "b", *unknown]
    texts = [" ".join(words) for n in range(4) for words in itertools.product(vocabulary, repeat=n)]
    docs = [(-1 - k, t) for k, t in enumerate(training)] + list(enumerate(texts))
    scored = score_texts(spark.createDataFrame(docs, "doc_id long, text string"), "doc_id >= 0").where("held_out")
    total = sum(10 ** r.score for r in scored.collect())
    assert 0.95 < total < 1 + 1e-6


def test_odd_rows(spark):
    """Repeated rows score alike and each comes back; a very long text and further columns do no harm."""
    docs = [(1, "a b c", "x"), (1, "a b c", "x"), (2, "a b " * 200_000, None), (None, "a", "y"), (3, None, "z")]
    rows = score_texts(spark.createDataFrame(docs, "doc_id long, text string, score string"), "doc_id = 3").collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.held_out) for r in rows) == [
        (0, 2, True), (1, 4, False), (1, 4, False), (2, 400_001, False), (3, 1, True)]
    assert len({r.score for r in rows if r.doc_id == 1}) == 1
    assert all(math.isfinite(r.score) for r in rows)


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), "doc_id = 1").collect() == []
