"""Warehouse tables on a shared file system: every write goes to a new version folder.

A table ``name`` below ``root`` is a set of version folders ``name/v-<id>`` plus commit marker
files ``name/_commit-<sequence>-<id>``; the marker with the highest sequence names the live
version. A load writes its whole result into a fresh folder and then publishes a new marker
with one rename of a finished file, so readers see the old or the new table, never a
half-written one, and a load never overwrites the folder it is reading. A load that fails
before the rename leaves the old table live; rerunning it gives the same table.

A table kept by months lists its month folders in the marker. A load writes new folders for its
window only and takes over the others as they are.

Merging loads leave two rows in the table's log: one when they begin, one with their counts when they
are done. So a load that failed shows up without an end.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.operators.merge import ACTION
from starloom.operators.quality import check_constraints
from starloom.session import checkpoint_root

MARKER = "_commit-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def live_folders(spark: SparkSession, root: str, name: str) -> list[str] | None:
    """Folders of the live version of a table, or None when the table was never written."""
    fs, p, jvm = _fs(spark, f"{root}/{name}")
    if not fs.exists(p):
        return None
    markers = [st.getPath().getName() for st in fs.listStatus(p)
               if st.getPath().getName().startswith(MARKER) and not st.getPath().getName().endswith(".tmp")]
    if not markers:
        return None
    newest = max(markers)
    marker = fs.open(jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/{newest}"))
    try:
        listed = bytes(marker.readAllBytes()).decode().split()
    finally:
        marker.close()
    return [f"{root}/{name}/{folder}" for folder in listed or [newest[len(MARKER):].split("-", 1)[1]]]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The live version of a table, or None when it does not exist yet."""
    folders = live_folders(spark, root, name)
    return spark.read.parquet(*folders) if folders else None


def _commit(spark: SparkSession, root: str, name: str, version: str, folders: list[str] | None = None) -> None:
    """Make a finished version live. ``folders`` lists its folders below the table's, if it isn't the version's own."""
    seq = f"{time.time_ns():020d}"
    fs, tmp, jvm = _fs(spark, f"{root}/{name}/{MARKER}{seq}-{version}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray("\n".join(folders or []).encode()))
    out.close()
    if not fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/{MARKER}{seq}-{version}")):
        raise RuntimeError(f"could not publish version {version} of {name}")


def replace_months(df: DataFrame, root: str, name: str, date_key: str, first_month: int) -> DataFrame:
    """Replace all rows from ``first_month`` (yyyyMM) on by ``df``, which holds no earlier ones.

    Earlier months are neither read nor written. A month that ``df`` lacks is empty afterwards. Returns the
    new rows, read from their files.
    """
    spark, version = df.sparkSession, f"v-{uuid.uuid4().hex}"
    below = f"{root}/{name}/"
    kept = [f.removeprefix(below) for f in live_folders(spark, root, name) or [] if int(f.rpartition("=")[2]) < first_month]
    df.withColumn("month", F.floor(F.col(date_key) / 100).cast("int")).write.partitionBy("month").parquet(below + version)
    fs, written, _ = _fs(spark, below + version)
    new = [f"{version}/{s.getPath().getName()}" for s in fs.listStatus(written) if s.isDirectory()]
    _commit(spark, root, name, version, kept + new)
    return spark.read.schema(df.schema).parquet(*[below + f for f in new]) if new else df.limit(0)


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None, check: Callable[[DataFrame], None] | None = None) -> str:
    """Write ``df`` as the new live version of ``name`` and return the version folder.

    ``check`` gets the written rows before they go live; if it raises, they are
    removed and the old version stays live.
    """
    spark = df.sparkSession
    if ACTION in df.columns:
        df = df.drop(ACTION)
    version = f"v-{uuid.uuid4().hex}"
    target = f"{root}/{name}/{version}"
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    if check:
        try:
            check(spark.read.schema(df.schema).parquet(target))
        except Exception:
            fs, rejected, _ = _fs(spark, target)
            fs.delete(rejected, True)  # the version folder written above
            raise
    _commit(spark, root, name, version)
    return target


COUNTED = {"inserted": ["insert"], "updated": ["update", "revive"], "unchanged": ["unchanged"], "deleted": ["delete"], "missing": ["keep"]}
LOG = ("load string, table_name string, extract_ts timestamp, started timestamp, ended timestamp, "
       + ", ".join(f"{c} bigint" for c in COUNTED))


def _log(spark: SparkSession, root: str, table: str, load: str, extract: dt.datetime | None, **values) -> None:
    """Add one row to the log of a table, in a folder of its own, so that loads at the same time don't meet."""
    values |= {"load": load, "table_name": table, "extract_ts": extract}
    fields = [f.strip().split() for f in LOG.split(",")]
    row = spark.range(1, numPartitions=1).select(*[F.lit(values.get(name)).cast(kind).alias(name) for name, kind in fields])
    row.write.parquet(f"{root}/load_log/{table}/{uuid.uuid4().hex}")


def load_log(spark: SparkSession, root: str, tables: list[str]) -> DataFrame:
    """One row per load of the tables: start, end and counts; a load that failed has neither end nor counts."""
    rows = spark.read.schema(LOG).option("recursiveFileLookup", "true").parquet(*[f"{root}/load_log/{table}" for table in tables])
    return rows.groupBy("load", "table_name", "extract_ts").agg(*[F.max(c).alias(c) for c in ("started", "ended", *COUNTED)])


def full_refresh(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Truncate-and-rebuild load: the new version replaces the old one whole."""
    return write_table(df, root, name, partition_by)


def warehouse_root(spark: SparkSession) -> str:
    """Folder of the warehouse tables: ``spark.starloom.warehouse.dir`` when set, else a
    ``warehouse`` folder below the shared checkpoint folder of the session."""
    root = spark.conf.get("spark.starloom.warehouse.dir", None)
    return root or f"{checkpoint_root(spark).rstrip('/')}/warehouse"


def publish(df: DataFrame, name: str, partition_by: list[str] | None = None,
            sort_within: list[str] | None = None, root: str | None = None,
            not_null: tuple[str, ...] = (), unique: tuple[tuple[str, ...], ...] = (), extract: dt.datetime | None = None) -> DataFrame:
    """Write ``df`` as the new live version of warehouse table ``name`` and return that table.

    Declared ``not_null`` columns and ``unique`` keys are checked on the written
    files; a violation fails the load and leaves the old version live. Readers of the returned DataFrame scan the written columnar
    files, not the lineage that
    produced them: several views built on one published intermediate compute it once, and a
    lost executor costs a re-read instead of a recomputation from the raw extracts.

    The result of a merge (with its ``_action`` column) is logged. Its rows are counted while they
    are written. ``extract`` is the time of the extract that was merged.
    """
    spark, root = df.sparkSession, root or warehouse_root(df.sparkSession)

    def write(rows: DataFrame) -> DataFrame:
        return spark.read.parquet(write_table(rows, root, name, partition_by, sort_within,
                                              lambda written: check_constraints(written, name, not_null, unique)))

    if ACTION not in df.columns:
        return write(df)
    load, counts = uuid.uuid4().hex, Observation()
    _log(spark, root, name, load, extract, started=dt.datetime.now(dt.timezone.utc))
    table = write(df.observe(counts, *[F.count_if(F.col(ACTION).isin(*actions)).alias(c) for c, actions in COUNTED.items()]))
    _log(spark, root, name, load, extract, ended=dt.datetime.now(dt.timezone.utc), **counts.get)
    return table
