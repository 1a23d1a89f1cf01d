"""Table maintenance: each load is a pure function from the stored table and a batch to the new table.

Stored dimension and fact tables carry a surrogate key (where they have one), the business-key
columns, the tracked attributes and four audit columns: ``hash_key``, ``hash_value``,
``insert_ts`` and ``update_ts``. Soft-deleting tables add ``is_deleted`` and ``delete_ts``.
Every merge returns the complete new table plus an ``_action`` column (insert, update,
unchanged, keep, delete, revive) that writers count for the load log and drop.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.keys import UNKNOWN_ID, UNKNOWN_TEXT, key_hash, value_hash

AUDIT = ["hash_key", "hash_value", "insert_ts", "update_ts"]
DELETE_AUDIT = ["is_deleted", "delete_ts"]
ACTION = "_action"


def _ts(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of.cast("timestamp")
    if isinstance(as_of, dt.datetime):
        return F.lit(as_of).cast("timestamp")
    return F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp")


def unique_key_guard(source: DataFrame, key: Sequence[str], name: str) -> Column:
    """Expression that fails the job when a business key occurs twice in a batch."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*key))
    return F.when(n > 1, F.raise_error(F.lit(f"duplicate business key in batch for {name}")))


def assign_keys(rows: DataFrame, key: Sequence[str], sk: str, base: DataFrame | None = None,
                buckets: int = 64) -> DataFrame:
    """Stable, increasing surrogate keys for rows with a unique business key.

    Rows are spread over hash buckets of the key; a key's number is the old maximum, plus the
    number of rows in lower buckets, plus its rank inside its bucket. Only the per-bucket counts
    (``buckets`` rows, a proven bound) are combined on one side, so no global sort partition is
    needed and the numbering does not depend on the physical partitioning.
    """
    b = rows.withColumn("__bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int"))
    w = Window.partitionBy("__bucket").orderBy(*[F.col(k).asc_nulls_first() for k in key])
    b = b.withColumn("__pos", F.row_number().over(w))
    counts = b.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    counts = counts.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    if base is not None:
        top = base.agg(F.coalesce(F.max(sk), F.lit(0)).alias("__base"))
    else:
        top = rows.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("__base"))
    offsets = F.broadcast(counts.crossJoin(F.broadcast(top)).select("__bucket", "__offset", "__base"))
    out = b.join(offsets, "__bucket")
    return out.withColumn(sk, (F.col("__base") + F.col("__offset") + F.col("__pos")).cast("bigint")) \
        .drop("__bucket", "__pos", "__offset", "__base")


def _empty_like(source: DataFrame, columns: list[tuple[str, T.DataType]]) -> DataFrame:
    schema = T.StructType([T.StructField(n, t, True) for n, t in columns])
    return source.sparkSession.createDataFrame([], schema)


def stored_schema(source: DataFrame, key: Sequence[str], attrs: Sequence[str], sk: str | None,
                  preserve: dict[str, T.DataType] | None = None, soft_delete: bool = False):
    cols: list[tuple[str, T.DataType]] = []
    if sk:
        cols.append((sk, T.LongType()))
    for c in list(key) + list(attrs):
        cols.append((c, source.schema[c].dataType))
    for c, t in (preserve or {}).items():
        cols.append((c, t))
    cols += [("hash_key", T.StringType()), ("hash_value", T.StringType()),
             ("insert_ts", T.TimestampType()), ("update_ts", T.TimestampType())]
    if soft_delete:
        cols += [("is_deleted", T.BooleanType()), ("delete_ts", T.TimestampType())]
    return cols


def scd1_merge(target: DataFrame | None, source: DataFrame, key: Sequence[str], attrs: Sequence[str],
               as_of, sk: str | None = "sk", preserve: dict[str, T.DataType] | None = None,
               name: str = "table", soft_delete: bool = False, delete_missing: bool = False,
               delete_scope=None, revive: bool = True) -> DataFrame:
    """Upsert by business key, compared by a hash of the tracked attributes.

    * new keys are inserted with fresh surrogate keys and ``insert_ts = as_of``;
    * keys whose value hash differs are updated in place (surrogate key, ``insert_ts`` and the
      hand-kept ``preserve`` columns survive);
    * keys missing from the batch are kept as they are, or, with ``delete_missing``, flagged
      deleted when ``delete_scope`` holds; ``delete_scope`` is a function that receives a
      getter ``col(name)`` for stored columns and returns a boolean Column. A deleted row's hash
      is blanked so that it revives (``revive``) when the key returns.

    Duplicate keys in the batch fail the job.
    """
    key = list(key)
    attrs = list(attrs)
    preserve = preserve or {}
    ts = _ts(as_of)
    guard = unique_key_guard(source, key, name)
    src = source.select(*key, *attrs).withColumn(
        "hash_value", F.coalesce(guard.cast("string"), value_hash(*attrs)))
    if target is None:
        return _initial_load(src, key, attrs, ts, sk, preserve, soft_delete)
    if soft_delete and "is_deleted" not in target.columns:
        target = target.withColumn("is_deleted", F.lit(False)).withColumn("delete_ts", F.lit(None).cast("timestamp"))

    t = target.select(*[F.col(c).alias(f"t__{c}") for c in target.columns])
    s = src.select(*[F.col(c).alias(f"s__{c}") for c in src.columns])
    cond = None
    for k in key:
        c = t[f"t__{k}"].eqNullSafe(s[f"s__{k}"])
        cond = c if cond is None else cond & c
    j = t.join(s, cond, "full")
    in_t = F.col("t__hash_key").isNotNull()
    in_s = F.col("s__hash_value").isNotNull()
    deleted = F.coalesce(F.col("t__is_deleted"), F.lit(False)) if soft_delete else F.lit(False)
    scope = F.lit(True)
    if delete_scope is not None:
        scope = F.coalesce(delete_scope(lambda c: F.col(f"t__{c}")), F.lit(False))
    action = (F.when(~in_t, F.lit("insert"))
              .when(~in_s & deleted, F.lit("keep"))
              .when(~in_s & F.lit(delete_missing) & scope, F.lit("delete"))
              .when(~in_s, F.lit("keep"))
              .when(deleted & F.lit(revive), F.lit("revive"))
              .when(deleted, F.lit("keep"))
              .when(~F.col("t__hash_value").eqNullSafe(F.col("s__hash_value")), F.lit("update"))
              .otherwise(F.lit("unchanged")))
    j = j.withColumn(ACTION, action)
    take_new = F.col(ACTION).isin("insert", "update", "revive")
    out = []
    if sk:
        out.append(F.col(f"t__{sk}").alias(sk))
    for k in key:
        out.append(F.coalesce(F.col(f"t__{k}"), F.col(f"s__{k}")).alias(k))
    for a in attrs:
        out.append(F.when(take_new, F.col(f"s__{a}")).otherwise(F.col(f"t__{a}")).alias(a))
    for p in preserve:
        out.append(F.col(f"t__{p}").alias(p))
    out += [
        F.when(F.col(ACTION) == "insert", key_hash(*[F.col(f"s__{k}") for k in key]))
        .otherwise(F.col("t__hash_key")).alias("hash_key"),
        F.when(take_new, F.col("s__hash_value"))
        .when(F.col(ACTION) == "delete", F.lit(None).cast("string"))
        .otherwise(F.col("t__hash_value")).alias("hash_value"),
        F.when(F.col(ACTION) == "insert", ts).otherwise(F.col("t__insert_ts")).alias("insert_ts"),
        F.when(F.col(ACTION).isin("insert", "update", "revive", "delete"), ts)
        .otherwise(F.col("t__update_ts")).alias("update_ts"),
    ]
    if soft_delete:
        out += [
            (F.col(ACTION) == "delete") | (deleted & ~F.col(ACTION).isin("revive")),
            F.when(F.col(ACTION) == "delete", ts).when(F.col(ACTION) == "revive", F.lit(None).cast("timestamp"))
            .otherwise(F.col("t__delete_ts")).alias("delete_ts"),
        ]
        out[-2] = out[-2].alias("is_deleted")
    out.append(F.col(ACTION))
    merged = j.select(*out)
    if sk:
        new_keys = merged.where(F.col(ACTION) == "insert").select(*key)
        numbered = assign_keys(new_keys, key, "__new_sk", base=target.select(F.col(sk).alias("__new_sk")))
        numbered = numbered.select(*[F.col(k).alias(f"__n_{k}") for k in key], "__new_sk")
        cond = None
        for k in key:
            e = F.col(k).eqNullSafe(F.col(f"__n_{k}"))
            cond = e if cond is None else cond & e
        merged = merged.join(numbered, cond, "left")
        merged = merged.withColumn(sk, F.coalesce(F.col(sk), F.col("__new_sk"))) \
            .drop("__new_sk", *[f"__n_{k}" for k in key])
    return merged


def _initial_load(src: DataFrame, key, attrs, ts: Column, sk: str | None, preserve: dict,
                  soft_delete: bool) -> DataFrame:
    """Load into an empty table: every batch row is an insert."""
    cols = []
    if sk:
        src = assign_keys(src, key, sk)
        cols.append(F.col(sk))
    cols += [F.col(c) for c in list(key) + list(attrs)]
    cols += [F.lit(None).cast(t).alias(p) for p, t in preserve.items()]
    cols += [key_hash(*key).alias("hash_key"), F.col("hash_value"), ts.alias("insert_ts"), ts.alias("update_ts")]
    if soft_delete:
        cols += [F.lit(False).alias("is_deleted"), F.lit(None).cast("timestamp").alias("delete_ts")]
    cols.append(F.lit("insert").alias(ACTION))
    return src.select(*cols)


def merge_extract(stored: DataFrame | None, extract: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """The stored rows after an extract with one row per ``key``: new keys added, changed rows replaced.

    A row counts as changed when one of the ``tracked`` columns differs; nulls equal each other. Rows that
    the extract lacks stay (action ``keep``).
    """
    new = extract.select(F.col(key).alias("__key"), F.struct(*extract.columns).alias("__new"))
    if stored is None:
        return new.select("__new.*", F.lit("insert").alias(ACTION))
    old = stored.select(F.col(key).alias("__key"), F.struct(*extract.columns).alias("__old"))
    same = F.lit(True)
    for c in tracked:
        same &= F.col(f"__new.{c}").eqNullSafe(F.col(f"__old.{c}"))
    action = (F.when(F.col("__old").isNull(), "insert").when(F.col("__new").isNull(), "keep").when(same, "unchanged").otherwise("update"))
    rows = old.join(new, "__key", "full").withColumn(ACTION, action)
    row = F.when(F.col(ACTION).isin("insert", "update"), F.col("__new")).otherwise(F.col("__old"))
    return rows.select(row.alias("__row"), ACTION).select("__row.*", ACTION)


def insert_new(target: DataFrame | None, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Insert-only merge: batch rows whose key is not stored yet are appended."""
    if target is None:
        return source
    return target.unionByName(source.join(target.select(*key), list(key), "left_anti"))


def replace_scope(target: DataFrame | None, batch: DataFrame, scope: DataFrame, on: Sequence[str]) -> DataFrame:
    """Delete stored rows whose ``on`` values occur in ``scope``, then insert the batch."""
    if target is None:
        return batch
    return target.join(scope.select(*on).distinct(), list(on), "left_anti").select(*batch.columns).unionByName(batch)


def default_for(data_type: T.DataType):
    """Value of an unknown member's column of the given type."""
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType)):
        return -1
    if isinstance(data_type, T.DecimalType):
        return -1
    if isinstance(data_type, (T.BooleanType, T.ByteType, T.BinaryType)):
        return False if isinstance(data_type, T.BooleanType) else 0
    if isinstance(data_type, T.StringType):
        return UNKNOWN_TEXT
    if isinstance(data_type, T.DateType):
        return dt.date(1900, 1, 1)
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return dt.datetime(1900, 1, 1)
    raise TypeError(f"no unknown-member default for {data_type}")


def ensure_unknown_member(dim: DataFrame, key, overrides: dict | None = None,
                          unknown_id=UNKNOWN_ID) -> DataFrame:
    """Append the ``-1`` member (type defaults, then ``overrides``) unless its key is present.

    ``key`` is one column or a list; the first key column takes ``unknown_id``, the others
    their override or type default.
    """
    keys = [key] if isinstance(key, str) else list(key)
    overrides = overrides or {}
    values = []
    for f in dim.schema.fields:
        if f.name == keys[0]:
            values.append(unknown_id)
        elif f.name in overrides:
            values.append(overrides[f.name])
        else:
            try:
                values.append(default_for(f.dataType))
            except TypeError:
                values.append(None)
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in dim.schema.fields])
    member = dim.sparkSession.createDataFrame([tuple(values)], schema)
    return dim.unionByName(member.join(dim.select(*keys), keys, "left_anti"))


def _key_date(k: int) -> dt.date:
    return dt.datetime.strptime(str(k), "%Y%m%d").date()


def scd2_merge(target: DataFrame | None, source: DataFrame, key: Sequence[str], value: str,
               load_key: int, first_start: int = 19000101, open_end: int = 99991231) -> DataFrame:
    """Day-versioned history of ``value`` per key (``row_start``/``row_end`` as yyyyMMdd keys).

    Stored rows carry ``opened_on`` and ``closed_on``, the load days that opened and closed them.
    For each key, the candidate version is its current one, else one closed on the load day:

    * a candidate opened on the load day is overwritten in place (and reopened if it was closed);
    * an unchanged value keeps the current version, or revives one closed on the load day;
    * a key missing from the batch closes its current version at the later of the day before
      and its own start;
    * a changed value closes the current version the day before and opens one on the load day;
    * keys without a candidate open on the load day, or at ``first_start`` in an empty table.

    The caller rejects a load day older than the newest ``opened_on``/``closed_on``.
    """
    key = list(key)
    prev = int((_key_date(load_key) - dt.timedelta(days=1)).strftime("%Y%m%d"))
    load = F.lit(load_key)
    src = source.select(*key, F.col(value).alias("__v"), F.lit(True).alias("__in_src"))
    cols = [*key, value, "row_start", "row_end", "is_current", "opened_on", "closed_on"]
    if target is None:
        return src.select(*key, F.col("__v").alias(value), F.lit(first_start).alias("row_start"),
                          F.lit(open_end).alias("row_end"), F.lit(True).alias("is_current"),
                          load.alias("opened_on"), F.lit(None).cast("int").alias("closed_on"),
                          F.lit("insert").alias(ACTION))
    tgt = target.select(*cols)
    kw = Window.partitionBy(*key)
    has_current = F.max(F.col("is_current").cast("int")).over(kw) == 1
    tgt = tgt.withColumn("__cand", F.col("is_current") | (~has_current & (F.col("closed_on") == load)))
    history = tgt.where(~F.col("__cand")).drop("__cand").withColumn(ACTION, F.lit("keep"))
    c = tgt.where(F.col("__cand")).select(
        *[F.col(k).alias(f"c__{k}") for k in key], F.col(value).alias("c__v"), F.col("row_start").alias("c__start"),
        F.col("row_end").alias("c__end"), F.col("is_current").alias("c__cur"),
        F.col("opened_on").alias("c__opened"), F.col("closed_on").alias("c__closed"))
    cond = None
    for k in key:
        e = c[f"c__{k}"].eqNullSafe(src[k])
        cond = e if cond is None else cond & e
    j = c.join(src, cond, "full")
    has_c = F.col("c__start").isNotNull()
    has_s = F.coalesce(F.col("__in_src"), F.lit(False))
    same = F.col("c__v").eqNullSafe(F.col("__v"))
    opened_today = F.col("c__opened") == load

    def version(v, start, end, cur, opened, closed, action):
        return F.struct(v.alias("v"), start.alias("s"), end.alias("e"), cur.alias("cur"),
                        opened.alias("o"), closed.cast("int").alias("cl"), F.lit(action).alias("a"))

    keep_c = version(F.col("c__v"), F.col("c__start"), F.col("c__end"), F.col("c__cur"), F.col("c__opened"),
                     F.col("c__closed"), "keep")
    new_v = version(F.col("__v"), load, F.lit(open_end), F.lit(True), load, F.lit(None), "insert")
    rows = (
        F.when(has_c & ~has_s & F.col("c__cur"),
               F.array(version(F.col("c__v"), F.col("c__start"), F.greatest(F.lit(prev), F.col("c__start")),
                               F.lit(False), F.col("c__opened"), load, "delete")))
        .when(has_c & ~has_s, F.array(keep_c))
        .when(~has_c, F.array(new_v))
        .when(opened_today,
              F.array(version(F.col("__v"), F.col("c__start"), F.lit(open_end), F.lit(True), F.col("c__opened"),
                              F.lit(None), "update")))
        .when(same & F.col("c__cur"),
              F.array(version(F.col("c__v"), F.col("c__start"), F.col("c__end"), F.lit(True), F.col("c__opened"),
                              F.lit(None), "unchanged")))
        .when(same,
              F.array(version(F.col("c__v"), F.col("c__start"), F.lit(open_end), F.lit(True), F.col("c__opened"),
                              F.lit(None), "revive")))
        .when(F.col("c__cur"),
              F.array(version(F.col("c__v"), F.col("c__start"), F.lit(prev), F.lit(False), F.col("c__opened"),
                              load, "update"), new_v))
        .otherwise(F.array(keep_c, new_v)))
    kcols = [F.coalesce(F.col(f"c__{k}"), F.col(k)).alias(k) for k in key]
    touched = j.select(*kcols, F.inline(rows)).select(
        *key, F.col("v").alias(value), F.col("s").alias("row_start"), F.col("e").alias("row_end"),
        F.col("cur").alias("is_current"), F.col("o").alias("opened_on"), F.col("cl").alias("closed_on"),
        F.col("a").alias(ACTION))
    return history.select(*touched.columns).unionByName(touched)


def last_load_day(target: DataFrame) -> int | None:
    """Newest load day recorded in a versioned table (one scalar)."""
    row = target.agg(F.greatest(F.max("opened_on"), F.max("closed_on")).alias("d")).first()
    return None if row is None else row["d"]
