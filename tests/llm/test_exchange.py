"""Compressed integers come back as they were, and buckets grow with the text."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.llm import exchange


@pytest.mark.parametrize("kind", [np.int32, np.int64, np.uint64])
@pytest.mark.parametrize("values", [[], [0], [1, 2**31 - 1, 0, 7], list(range(1000))])
def test_squeezed_numbers_come_back(kind, values):
    given = np.array(values, kind)
    back = exchange.unsqueeze(exchange.squeeze(given), len(given), kind)
    assert back.dtype == kind and back.tolist() == values


def test_buckets_grow_with_the_text(spark, monkeypatch):
    docs = spark.createDataFrame([(k, "word " * 100) for k in range(40)] + [(99, None)], "doc_id long, text string")
    least = exchange.bucket_count(spark)
    assert exchange.buckets_for(docs) == least == exchange.buckets_for(docs.limit(0))
    monkeypatch.setattr(exchange, "BLOCK_BYTES", 50)
    assert exchange.buckets_for(docs) == max(least, 100)


def test_large_rows_fill_small_row_groups(spark, monkeypatch):
    monkeypatch.setitem(exchange.ROW_GROUPS, "parquet.block.size", "2000000")
    rows = spark.range(20, numPartitions=1).select("id", F.expr("repeat(uuid(), 20000)").alias("packed"))
    path, = exchange.saved(rows, "large-rows").inputFiles()
    assert pq.ParquetFile(path.removeprefix("file://")).num_row_groups > 4
