"""Trade packed arrays between blocks of documents and buckets of keys.

Corpus-wide questions about small keys ("does this hash occur in another document?") would cost one
shuffled row per word. Here each block of documents groups its keys first and sends one row per
bucket, with typed arrays; the bucket answers in the same form. A key that is frequent everywhere,
or a group of copies, therefore arrives once per block and not once per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import scratch_path

#: Bytes of text in a block of documents.
BLOCK_BYTES = 8_000_000
#: A packed row can hold megabytes, so the writer looks at its memory after each row, not after the first hundred.
ROW_GROUPS = {"parquet.page.size.row.check.min": "1", "parquet.block.size": str(32 << 20)}


def bucket_count(spark: SparkSession) -> int:
    """Buckets of keys: one for each shuffle partition, as each block sends a row to each bucket."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def buckets_for(docs: DataFrame, text_column: str = "text") -> int:
    """Buckets for keys whose number grows with the text, so that a bucket's share stays about the same."""
    size = docs.agg(F.sum(F.octet_length(F.col(text_column)))).first()[0] or 0
    return max(bucket_count(docs.sparkSession), -(-size // (4 * BLOCK_BYTES)))


def in_blocks(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Columns ``block`` and ``record`` (all columns of the row, whatever their names).

    Blocks hold about ``BLOCK_BYTES`` of text, by a hash of id and text.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text_column)))).first()[0] or 0
    blocks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BLOCK_BYTES))
    key = F.xxhash64(F.col(id_column), F.octet_length(F.col(text_column)))
    return docs.select(F.pmod(key, F.lit(blocks)).cast("int").alias("block"), F.struct("*").alias("record"))


def pack(groups: np.ndarray, name: str, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per value of ``groups`` (small integers), with each column's values as a list."""
    kind = np.uint16 if not len(groups) or groups.max() < 65536 else np.int32
    order = np.argsort(groups.astype(kind), kind="stable")
    ordered = groups[order]
    begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(order) else np.zeros(0, np.int64)
    offsets = pa.array(np.append(begins, len(order)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(ordered[begins], pa.int32()), *(pa.ListArray.from_arrays(offsets, pa.array(v[order])) for v in columns.values())],
        [name, *columns])


def flat(table: pa.Table, column: str) -> np.ndarray:
    """All values of a list column."""
    return pc.list_flatten(table[column]).combine_chunks().to_numpy(zero_copy_only=False) if len(table) else np.zeros(0, np.int64)


def row_numbers(table: pa.Table, column: str) -> np.ndarray:
    """For each value of a list column, the row it stands in."""
    return np.repeat(np.arange(len(table)), pc.list_value_length(table[column]).to_numpy())


def runs(keys: np.ndarray, kind: str = "stable") -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts the keys, and where each distinct key begins in it; ``kind`` is numpy's kind of sort."""
    order = np.argsort(keys, kind=kind)
    ordered = keys[order]
    return order, np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(keys) else np.zeros(0, np.int64)


def spread(begins: np.ndarray, order: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A value of each run, given back to the run's members in their first order."""
    out = np.empty(len(order), values.dtype)
    out[order] = np.repeat(values, np.diff(np.append(begins, len(order))))
    return out


def squeeze(values: np.ndarray) -> bytes:
    """Integers as compressed bytes, first all lowest bytes, then the next; small numbers take little room."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T), "zstd", asbytes=True) if len(values) else b""


def unsqueeze(data: bytes, count: int, kind: type) -> np.ndarray:
    """The ``count`` integers of a type that ``squeeze`` was given."""
    if not count:
        return np.zeros(0, kind)
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, count * size, "zstd"), np.uint8).reshape(size, count)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a result that several steps read to the shared folder, and read it from there."""
    path = scratch_path(df.sparkSession, name)
    df.write.options(**ROW_GROUPS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
