"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from starloom.llm import similar_sets
from starloom.llm.components import components
from starloom.llm.similar_sets import similar_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def grams(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(docs, size, percent):
    sets = {i: grams(t, size) for i, t in docs}
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {i: (len(sets[i]), root(i)) for i in ids}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return words


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80), (1, 50)])
def test_same_groups_as_all_pairs(spark, size, percent):
    rng = random.Random(size)

    def word():
        return f"w{rng.randrange(5000)}"

    docs = [(0, None), (1, ""), (2, "  \n"), (3, "One"), (4, "one"), (5, "one two"), (6, "ONE  Two"), (7, "été"), (8, "ÉTÉ")]
    passage = [word() for _ in range(60)]
    for _ in range(25):
        docs.append((len(docs), " ".join([word() for _ in range(rng.randrange(5, 200))] + passage)))
    for family in range(6):
        base = [word() for _ in range(rng.choice([30, 80, 150, 400]))]
        for _ in range(rng.randrange(2, 30)):
            docs.append((len(docs), " ".join(edited(rng, base, rng.randrange(0, 8)))))
            if rng.random() < 0.2:
                base = edited(rng, base, 2)
    docs += [(1000 + k, docs[60][1]) for k in range(20)]
    rng.shuffle(docs)
    rows = [(i, t, "x") for i, t in docs]
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string, item string"), size, percent).collect()
    assert len(got) == len(docs)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(docs, size, percent)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 150)] + [(1000, 1000 + i) for i in range(1, 50)] + [(5, 5), (1, 0)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(151)}, **{1000 + i: 1000 for i in range(50)}}


def test_signatures_bound_what_two_sets_have_apart():
    rng = np.random.default_rng(5)
    pool = rng.integers(0, 2**63, 600).astype(np.uint64)
    sets = [np.sort(rng.choice(pool, n, replace=False)) for n in (1, 40, 300, 590)] + [pool[:0]]
    marks = similar_sets.signatures(np.concatenate(sets), np.array([len(s) for s in sets]))
    for a, x in zip(sets, marks):
        for b, y in zip(sets, marks):
            assert np.bitwise_count(x ^ y).sum() <= len(np.setxor1d(a, b))


def test_blocks_of_a_large_group_find_every_link(spark, monkeypatch):
    """Made-up copies of one text with a few words changed, more of them than a block holds."""
    monkeypatch.setattr(similar_sets, "SIGNATURE_BLOCK", 4)
    rng = np.random.default_rng(1)
    texts = []
    for _ in range(60):
        words = [f"w{i}" for i in range(120)]
        for at in rng.choice(120, rng.integers(0, 5), replace=False):
            words[at] = f"x{rng.integers(10**9)}"
        texts.append(" ".join(words))
    docs = list(enumerate(texts))
    got = similar_documents(spark.createDataFrame(docs, "doc_id bigint, text string"), 4, 85).collect()
    wanted = expected(docs, 4, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == wanted
    assert len({c for _, c in wanted.values()}) > 1
