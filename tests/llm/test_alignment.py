"""Aligned tokens against both tokenizers run on whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from starloom.llm import alignment
from starloom.llm.alignment import align_documents
from starloom.llm.exchange import saved


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def whole_texts(texts, paths):
    """The groups of each text, by the tokenizers' own libraries."""
    import json

    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    with open(paths[0], encoding="utf-8") as file:
        size = {i: len(t) for t, i in json.load(file)["model"]["vocab"].items() if all(c in byte for c in t)}
    for text in texts:
        if not text:
            yield []
            continue
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        pieces = [bytes([int(p[3:-1], 16)]) if p.startswith("<0x") and second.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in zip(b, map(second.id_to_piece, b))]
        if b"".join(pieces) != (" " + text).encode():
            yield []
            continue
        ends = []
        for ids, sizes in ((a, [size[i] for i in a]), (b, list(map(len, pieces)))):
            at, out = 0, {}
            for i, n in zip(ids, sizes):
                at += n
                out[at] = i
            ends.append(out)
        groups, left = [], ([], [])
        for at in sorted(ends[0].keys() | ends[1].keys()):
            for side in (0, 1):
                if at in ends[side]:
                    left[side].append(ends[side][at])
            if at in ends[0] and at in ends[1]:
                groups.append(left)
                left = ([], [])
        yield groups


ODD = [None, "", " ", "  ", "a", " a ", "a  b\n c", "x▁y", "\n", "naïve café 日本語 text", "<|endoftext|> and <s> </s>", "a\x00b", "tab\t x",
       "é  è　ü", "antidisestablishmentarianism " * 3, "a" * 4000, "👍🏽 ok", "def f(x):\n    return  x ** 2\n", "x　 y", "ends with é"]


@pytest.mark.parametrize("limits", [{}, {"REMEMBERED": 5}])
def test_against_whole_texts(spark, paths, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(alignment, name, value)
    rng = random.Random(3)
    letters = "aeiou rstn lm dkg é ß 12.,'-\n"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randint(1, 400))) for _ in range(120)] + ["a  b\n c"] * 4
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, slice int").repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in align_documents(docs, *paths).collect()}

    groups = list(whole_texts(texts, paths))
    links = [Counter((a, b) for one, other in g for a in one for b in other) for g in groups]
    count = Counter(pair for own in links for pair in own)
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    for k, (g, own) in enumerate(zip(groups, links)):
        shown = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        assert found[k] == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(own.values()),
                            sum(n for p, n in own.items() if count[p] == most[p[0]]), sum(n * count[p] for p, n in own.items()),
                            hashlib.sha256(shown.encode()).hexdigest() if g else ""), texts[k]


def test_no_documents(spark, paths):
    assert align_documents(spark.createDataFrame([], "doc_id long, text string"), *paths).collect() == []


def test_links_are_kept_compressed(spark, paths, monkeypatch):
    kept = {}
    monkeypatch.setattr(alignment, "saved", lambda df, name: kept.setdefault(name, saved(df, name)))
    text = " ".join(f"word{k} of many" for k in range(3000))
    docs = spark.createDataFrame([(k, text) for k in range(20)], "doc_id long, text string").coalesce(1)
    align_documents(docs, *paths)
    links, size = kept["aligned-slices"].selectExpr("sum(aggregate(codes, 0L, (a, b) -> a + b))", "sum(octet_length(code) + octet_length(times))").first()
    assert links > 20_000
    assert size < 3 * links
