"""Shards are complete, gapless and nearly equal, also where one text fills a third of the table."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from starloom.llm.sharding import shard_records


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_shards(spark, shards):
    rng = random.Random(shards)
    texts = [None, "", "é" * 100] + ["copy " * 40] * 1500 + ["x" * rng.randrange(1, 600) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, piece string").repartition(5)
    rows = shard_records(docs, shards).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").encode()) + 16 and r.piece == "mine"
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert set(slots) == set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 616


def test_few_rows_and_none(spark):
    assert shard_records(spark.createDataFrame([], "doc_id long, text string"), 40).collect() == []
    rows = shard_records(spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string"), 40).collect()
    assert len({(r.shard, r.slot) for r in rows}) == 3
