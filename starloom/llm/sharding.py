"""Put records into shards of nearly equal size by sampled range splitters.

Records are ordered by a hash of their text, so that equal texts lie next to each other. A sample,
drawn in proportion to size, gives quantile boundaries of that order, and records are partitioned by
range. A range that turns out too full (many copies of one text) is subdivided by a hash of the id.
Exact sizes of all ranges then place every record, so shards differ by about one record. Spark's own
functions do all of the work.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sampled keys for each range; the driver receives one boundary for each range.
SAMPLES = 200
#: A range above this multiple of the mean size is subdivided.
OVERFULL = 2.0
HIGHEST = 2**63 - 1


def _range_of(key: Column, bounds: list[int]) -> Column:
    """Number of bounds up to the key, by bisection."""
    bits = max(1, len(bounds).bit_length())
    padded = F.lit([*bounds, *[HIGHEST] * (2**bits - len(bounds))])
    return F.aggregate(F.lit([2**k for k in reversed(range(bits))]), F.lit(0), lambda low, step: F.when(
        F.element_at(padded, low + step) <= key, low + step).otherwise(low))


def shard_records(docs: DataFrame, shards: int, overhead: int = 16, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """All columns of ``docs``, ``size`` (UTF-8 bytes of the text plus ``overhead``), ``shard`` from 0
    and ``slot``, the record's gapless position in its shard.

    Null and empty texts have the overhead alone. Rows that are equal in id and text are
    interchangeable. Columns named like the three new ones are replaced. An empty table stays empty.
    """
    spark = docs.sparkSession
    docs = docs.drop("size", "shard", "slot")
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = docs.select(F.struct("*").alias("record"), F.xxhash64(text).alias("key"), F.xxhash64(F.col(id_column)).alias("tie"),
                        (F.octet_length(text) + overhead).cast("bigint").alias("size"))
    total = keyed.agg(F.sum("size")).first()[0] or 0
    ranges = max(4 * shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    drawn = keyed.where(F.rand(7) * F.lit(float(max(total, 1))) < F.col("size") * float(ranges * SAMPLES))
    steps = [k / ranges for k in range(1, ranges)]
    bounds = drawn.agg(F.percentile_approx("key", steps, 100 * ranges)).first()[0]
    bounds = sorted(set(bounds or []))

    ranged = keyed.withColumn("range", _range_of(F.col("key"), bounds))
    full = {r["range"]: r["size"] for r in ranged.groupBy("range").agg(F.sum("size").alias("size")).collect()}
    mean = max(1, total / (len(bounds) + 1))
    parts = [-(-full.get(k, 0) // int(mean + 1)) if full.get(k, 0) > OVERFULL * mean else 1 for k in range(len(bounds) + 1)]
    before = [0, *accumulate(parts)]
    pieces = ranged.withColumn("piece", F.element_at(F.lit(before), F.col("range") + 1) + F.pmod(
        "tie", F.element_at(F.lit(parts), F.col("range") + 1)).cast("int"))
    sizes = {r["piece"]: (r["size"], r["n"]) for r in pieces.groupBy("piece").agg(
        F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    bytes_before, rows_before = ([0, *accumulate(sizes.get(k, (0, 0))[i] for k in range(before[-1]))] for i in (0, 1))

    def placed(rows: DataFrame) -> DataFrame:
        """``shard`` by the bytes before the middle of a record, and its ``rank`` among all records."""
        order = Window.partitionBy("piece").orderBy("key", "tie", "size")
        upto = F.element_at(F.lit(bytes_before), F.col("piece") + 1) + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
        middle = (upto - F.col("size") / 2) * shards / F.lit(float(max(total, 1)))
        return rows.withColumns({
            "shard": F.least(F.floor(middle), F.lit(shards - 1)).cast("int"),
            "rank": F.element_at(F.lit(rows_before), F.col("piece") + 1) + F.row_number().over(order) - 1})

    starts = {r["shard"]: r["rank"] for r in placed(pieces.drop("record")).groupBy("shard").agg(F.min("rank").alias("rank")).collect()}
    first = F.lit([int(starts.get(k, 0)) for k in range(shards)])
    return placed(pieces).select("record.*", "size", "shard",
                                 (F.col("rank") - F.element_at(first, F.col("shard") + 1)).cast("bigint").alias("slot"))
