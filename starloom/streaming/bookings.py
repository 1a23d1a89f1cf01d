"""Streaming upsert of the current version of every booking.

New extract rows arrive as a file stream. Each micro-batch is reduced to one version per
booking and merged into the current-booking table with the same total order the batch loads
use (greatest last_changed, then snapshot, then smallest record_no), so the result does not
depend on arrival order or batch boundaries.

The table is stored in hash buckets of the booking id (a ``bucket`` partition column). A
micro-batch reads and rewrites only the buckets its rows fall into: the touched buckets are a
broadcast list of at most ``buckets`` values, so the scan of the stored table is pruned to those
partitions, and the merged buckets replace them with a dynamic partition overwrite. The work
per batch therefore grows with the batch and the buckets it touches, not with the whole table.
The merged buckets are first written to a staging folder of their own, because a query may not
overwrite the files it reads. If a load stops while it replaces buckets, some may be missing; the next
batch first finishes that replacement from the complete staged copy. A batch replayed after a stop merges the same rows into buckets
that may already hold them; keeping the newest version is idempotent, so the content is the
same, and the stream resumes from its checkpoint without losing or double-counting rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.core import keep_first

CURRENT_TABLE = "current_bookings"
# Hash buckets of the current-booking table. Size them so one bucket holds what one task can
# sort comfortably at the expected table size (for example a few hundred at billions of rows).
DEFAULT_BUCKETS = 16
# Bytes of new files that one micro-batch takes. Each batch rewrites the buckets it touches, so a stream
# that catches up on many small files must not do so for each of them.
BATCH_BYTES = 4 << 30
# Marks a staged copy whose buckets are all in the table.
DONE = "_replaced"


def newest_versions(rows: DataFrame) -> DataFrame:
    order = [F.col("last_changed").desc(), F.col("snapshot_ts").desc(), F.col("record_no").asc()]
    return keep_first(rows, "work_time_id", order)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _replace_buckets(spark: SparkSession, staged: str, table: str) -> None:
    """Put staged buckets in place of the table's, then mark them as done. Doing so twice changes nothing."""
    (spark.read.parquet(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(table))
    fs, done = _fs(spark, f"{staged}/{DONE}")
    fs.create(done, True).close()


def finish_replacements(spark: SparkSession, table_root: str) -> None:
    """Finish replacements that a stop interrupted after their staged copy was complete."""
    fs, staging = _fs(spark, f"{table_root}/_staging")
    if not fs.exists(staging):
        return
    for status in fs.listStatus(staging):
        staged = f"{table_root}/_staging/{status.getPath().getName()}"
        if _exists(spark, f"{staged}/_SUCCESS") and not _exists(spark, f"{staged}/{DONE}"):
            _replace_buckets(spark, staged, f"{table_root}/{CURRENT_TABLE}")


def upsert_batch(spark: SparkSession, table_root: str, batch: DataFrame, buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge one micro-batch into the buckets of the current-booking table it touches."""
    table = f"{table_root}/{CURRENT_TABLE}"
    bucket = F.pmod(F.xxhash64("work_time_id"), F.lit(buckets)).cast("int")
    incoming = newest_versions(batch).withColumn("bucket", bucket)
    finish_replacements(spark, table_root)
    if _exists(spark, table):
        touched = F.broadcast(incoming.select("bucket").distinct())
        stored = spark.read.parquet(table).join(touched, "bucket", "left_semi")
        merged = newest_versions(stored.unionByName(incoming))
    else:
        merged = incoming
    staged = f"{table_root}/_staging/{CURRENT_TABLE}-{uuid.uuid4().hex}"
    merged.write.mode("errorifexists").partitionBy("bucket").parquet(staged)
    _replace_buckets(spark, staged, table)
    fs, p = _fs(spark, staged)
    fs.delete(p, True)


def start_upsert(spark: SparkSession, source_path: str, schema, table_root: str, checkpoint: str,
                 files_per_batch: int | None = None, buckets: int = DEFAULT_BUCKETS):
    """Start the stream from ``source_path`` (Parquet files) into the current-booking table.

    A micro-batch takes ``files_per_batch`` files, or else files of about ``BATCH_BYTES``.
    """
    reader = spark.readStream.schema(schema)
    reader = reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if os.path.isfile(source_path):
        # A table stored as one file: watch its folder for that file name.
        reader = reader.option("pathGlobFilter", os.path.basename(source_path))
        source_path = os.path.dirname(source_path)
    stream = reader.parquet(source_path)
    return (stream.writeStream
            .foreachBatch(lambda df, batch_id: upsert_batch(spark, table_root, df, buckets))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def current_table(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The current-booking table without its bucket column, or None before the first batch."""
    table = f"{table_root}/{CURRENT_TABLE}"
    if not _exists(spark, table):
        return None
    return spark.read.parquet(table).drop("bucket")


def run_upsert(spark: SparkSession, source_path: str, schema, work_root: str,
               buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Run the stream over everything available and return the current-booking table."""
    table_root = f"{work_root}/tables"
    query = start_upsert(spark, source_path, schema, table_root, f"{work_root}/checkpoint", buckets=buckets)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_table(spark, table_root)
