"""Streaming booking upsert: stop and restart from the checkpoint, replayed batches, any arrival order."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from starloom.streaming import bookings as stream

SCHEMA = ("work_time_id bigint, snapshot_ts timestamp, record_no bigint, person_id bigint, project_id bigint, "
          "task_id bigint, activity_id bigint, work_date date, duration_ms bigint, comment string, "
          "billable boolean, last_changed timestamp, custom_values array<string>")


def _row(wid, snap, rec, dur, changed, comment="x"):
    return (wid, dt.datetime(2025, 1, snap), rec, 1, 2, None, 3, dt.date(2024, 12, 1), dur, comment, True,
            dt.datetime(2024, 12, changed), ["A-1"])


# Made-up booking versions: repeats, a newer change in an older snapshot, ties broken by snapshot
# and by record number.
PART_A = [_row(1, 1, 1, 100, 1), _row(2, 1, 2, 200, 5), _row(3, 1, 3, 300, 2), _row(3, 1, 3, 300, 2)]
PART_B = [_row(1, 2, 1, 110, 3), _row(2, 2, 2, 220, 4), _row(4, 2, 4, 400, 1), _row(3, 2, 9, 330, 2)]
PART_C = [_row(1, 3, 7, 120, 3), _row(1, 3, 5, 130, 3), _row(5, 3, 1, 500, 9)]


def _expected(spark, parts):
    rows = [r for p in parts for r in p]
    df = spark.createDataFrame(rows, SCHEMA)
    return sorted(tuple(r) for r in stream.newest_versions(df).drop("record_no").collect())


def _write_part(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, name))


def _result(spark, table_root):
    return sorted(tuple(r) for r in stream.current_table(spark, table_root).select(
        *[c for c in spark.createDataFrame([], SCHEMA).columns if c != "record_no"]).collect())


def test_restart_from_checkpoint_loses_and_repeats_nothing(spark, workdir):
    src = os.path.join(workdir, "src")
    os.makedirs(src)
    table_root, ckpt = os.path.join(workdir, "tables"), os.path.join(workdir, "ckpt")
    schema = spark.createDataFrame([], SCHEMA).schema
    _write_part(spark, src, "a", PART_A)
    q = stream.start_upsert(spark, os.path.join(src, "*"), schema, table_root, ckpt, buckets=4)
    q.awaitTermination()
    assert _result(spark, table_root) == _expected(spark, [PART_A])
    # the stream stopped; more files arrive; a restart picks up only what is new
    _write_part(spark, src, "b", PART_B)
    _write_part(spark, src, "c", PART_C)
    q = stream.start_upsert(spark, os.path.join(src, "*"), schema, table_root, ckpt, buckets=4)
    q.awaitTermination()
    assert _result(spark, table_root) == _expected(spark, [PART_A, PART_B, PART_C])


def test_replayed_and_reordered_batches_give_the_same_table(spark, workdir):
    parts = [spark.createDataFrame(p, SCHEMA) for p in (PART_C, PART_A, PART_B)]
    root = os.path.join(workdir, "tables")
    for p in parts + [parts[1], parts[0]]:
        stream.upsert_batch(spark, root, p, buckets=3)
    assert _result(spark, root) == _expected(spark, [PART_A, PART_B, PART_C])
    buckets = {r.bucket for r in spark.read.parquet(os.path.join(root, stream.CURRENT_TABLE))
               .select("bucket").distinct().collect()}
    assert buckets <= {0, 1, 2}


def test_batch_touches_only_its_buckets(spark, workdir):
    root = os.path.join(workdir, "tables")
    stream.upsert_batch(spark, root, spark.createDataFrame(PART_A + PART_B, SCHEMA), buckets=8)
    table = os.path.join(root, stream.CURRENT_TABLE)
    before = {d: sorted(os.listdir(os.path.join(table, d))) for d in os.listdir(table) if d.startswith("bucket=")}
    one = spark.createDataFrame([_row(5, 3, 1, 500, 9)], SCHEMA)
    target = one.select(F.pmod(F.xxhash64("work_time_id"), F.lit(8)).alias("b")).first().b
    stream.upsert_batch(spark, root, one, buckets=8)
    after = {d: sorted(os.listdir(os.path.join(table, d))) for d in os.listdir(table) if d.startswith("bucket=")}
    for d, files in before.items():
        if d != f"bucket={target}":
            assert after[d] == files


def test_many_small_files_are_merged_in_one_batch(spark, workdir):
    src, table_root, ckpt = (os.path.join(workdir, name) for name in ("src", "tables", "ckpt"))
    os.makedirs(src)
    for name, rows in (("a", PART_A), ("b", PART_B), ("c", PART_C)):
        _write_part(spark, src, name, rows)
    schema = spark.createDataFrame([], SCHEMA).schema
    stream.start_upsert(spark, os.path.join(src, "*"), schema, table_root, ckpt).awaitTermination()
    assert [f for f in os.listdir(os.path.join(ckpt, "commits")) if f.isdigit()] == ["0"]
    assert _result(spark, table_root) == _expected(spark, [PART_A, PART_B, PART_C])
