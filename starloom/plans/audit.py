"""Data-quality and load-audit jobs: duplicate business keys, per-snapshot load counts, landing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.keys import match_key
from starloom.operators.core import keep_first

# Keyed extract tables and their business keys, as audited for duplicates.
AUDITED_KEYS = {
    "pm_bookings": ["work_time_id", "snapshot_ts"],
    "tracker_worklogs": ["worklog_id"],
    "tracker_issues": ["issue_id", "snapshot_ts"],
    "pm_projects": ["project_id"],
    "pm_persons": ["person_id"],
    "assignments": ["resource_id"],
    "invoices": ["invoice_id"],
}

# References between the extracts: referring table and column, referred table and column.
REFERENCES = [
    ("pm_bookings", "person_id", "pm_persons", "person_id"),
    ("assignments", "person_id", "pm_persons", "person_id"),
    ("pm_projects", "leader_id", "pm_persons", "person_id"),
    ("pm_bookings", "project_id", "pm_projects", "project_id"),
    ("assignments", "project_id", "pm_projects", "project_id"),
    ("project_tasks", "project_id", "pm_projects", "project_id"),
    ("pm_bookings", "task_id", "project_tasks", "task_id"),
    ("project_tasks", "parent_id", "project_tasks", "task_id"),
    ("tracker_worklogs", "issue_id", "tracker_issues", "issue_id"),
    ("tracker_issues", "parent_id", "tracker_issues", "issue_id"),
    ("tracker_issues", "assignee_account", "tracker_users", "account_id"),
    ("invoices", "project_number", "pm_projects", "number"),
]
# Referring columns whose text matches without regard to case and trailing blanks.
LOOSE_TEXT = {"project_number"}

# Booking columns whose change counts as an update when snapshots are merged in turn.
BOOKING_TRACKED = ["person_id", "project_id", "task_id", "activity_id", "work_date", "duration_ms", "comment",
                   "billable", "custom_values"]
# Time zone in which extraction times are shown and landed.
LANDING_TIME_ZONE = "Europe/Berlin"


def duplicate_keys(df: DataFrame, key: list[str], table_name: str) -> DataFrame:
    """One row: how many key values occur on more than one row, and how many rows they cover.

    Counting is a partial-then-final aggregation on the key, so a hot key is pre-aggregated on
    the map side before the shuffle.
    """
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
    return per_key.agg(F.count(F.lit(1)).alias("duplicated_keys"),
                       F.coalesce(F.sum("__n"), F.lit(0)).alias("covered_rows")) \
        .select(F.lit(table_name).alias("table_name"), F.col("duplicated_keys").cast("bigint"),
                F.col("covered_rows").cast("bigint"))


def unresolved_reference(rows: DataFrame, column: str, target: DataFrame, key: str, loose: bool = False) -> DataFrame:
    """One row: all rows, those without a reference, those whose reference has no target, and their distinct values.

    Rows are counted per value before the join, so a frequent value costs no more than a rare one.
    """
    form = match_key if loose else F.col
    counts = rows.groupBy(form(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    known = target.select(form(key).alias("value")).distinct().withColumn("known", F.lit(True))
    lost = F.col("value").isNotNull() & F.col("known").isNull()

    def total(rows_of):
        return F.coalesce(F.sum(F.when(rows_of, F.col("n"))), F.lit(0)).cast("bigint")

    return counts.join(known, "value", "left").agg(
        total(F.lit(True)).alias("total_rows"), total(F.col("value").isNull()).alias("null_rows"),
        total(lost).alias("unresolved_rows"), F.count_if(lost).alias("unresolved_values"))


def unresolved_references(tables: dict[str, DataFrame]) -> DataFrame:
    """For every reference between the extracts, how many rows would fall on the unknown member."""
    parts = [unresolved_reference(tables[table], column, tables[target], key, column in LOOSE_TEXT)
             .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")
             for table, column, target, key in REFERENCES]
    return reduce(DataFrame.unionByName, parts)


def duplicate_key_audit(tables: dict[str, DataFrame], keys: dict[str, list[str]] = AUDITED_KEYS) -> DataFrame:
    """Duplicate-key counts of every audited table (0 and 0 when clean)."""
    parts = [duplicate_keys(tables[name], key, name) for name, key in keys.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def booking_load_log(bookings: DataFrame) -> DataFrame:
    """Inserted, updated and unchanged bookings when the snapshots are merged in time order.

    Computed in one pass: each booking's version per snapshot is compared with its version in
    the previous snapshot that listed it (the stored version at that load, since bookings
    missing from a snapshot stay stored). Nothing is deleted.
    """
    versions = keep_first(bookings, ["work_time_id", "snapshot_ts"],
                          [F.col("last_changed").desc(), F.col("record_no").asc()])
    w = Window.partitionBy("work_time_id").orderBy("snapshot_ts")
    first = F.lag("snapshot_ts").over(w).isNull()
    same = None
    for c in BOOKING_TRACKED:
        e = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = e if same is None else same & e
    v = versions.select("snapshot_ts", F.when(first, "insert").when(same, "unchanged").otherwise("update")
                        .alias("action"))
    counts = v.groupBy("snapshot_ts").agg(
        F.count_if(F.col("action") == "insert").alias("inserted"),
        F.count_if(F.col("action") == "update").alias("updated"),
        F.count_if(F.col("action") == "unchanged").alias("unchanged"))
    snapshots = bookings.select("snapshot_ts").distinct()
    return snapshots.join(counts, "snapshot_ts", "left").select(
        F.col("snapshot_ts").cast("timestamp").alias("snapshot_ts"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("inserted", "updated", "unchanged")],
        F.lit(0).cast("bigint").alias("deleted"))


# Extracts that are loaded every night, each keyed by its first column.
NIGHTLY_TABLES = ["pm_bookings", "tracker_worklogs", "tracker_issues", "project_tasks", "tracker_projects", "tracker_users"]
# Columns that say when and where a record was extracted; a change there alone is no update.
EXTRACTION_COLUMNS = ["snapshot_ts", "record_no", "last_changed"]


def extract_versions(extract: DataFrame) -> DataFrame:
    """One row per key (the first column) of an extract: the last change, then the first record."""
    changed = [F.col("last_changed").desc()] if "last_changed" in extract.columns else []
    return keep_first(extract, extract.columns[0], [*changed, F.col("record_no").asc()])


def landing_parts(df: DataFrame, ts_col: str = "snapshot_ts") -> DataFrame:
    """Add the landing folder columns: year, month, day and hhmm of the UTC extraction time in Berlin."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(LANDING_TIME_ZONE), F.col(ts_col).cast("timestamp_ntz"))
    return df.withColumns({
        "year": F.year(local), "month": F.month(local), "day": F.dayofmonth(local),
        "hhmm": F.date_format(local, "HHmm")})


def land_snapshots(bookings: DataFrame, root: str) -> None:
    """Write each extract under ``year=/month=/day=/hhmm=`` folders below ``root``.

    Partitions are overwritten dynamically: a rerun in the same minute replaces that folder
    only and leaves every other snapshot in place.
    """
    spark = bookings.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        landing_parts(bookings).write.mode("overwrite").partitionBy("year", "month", "day", "hhmm").parquet(root)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def landed_schema(extract_schema: T.StructType) -> T.StructType:
    """Schema of a landing folder read back: the extract's columns plus the folder columns."""
    return T.StructType(list(extract_schema.fields) + [
        T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()), T.StructField("hhmm", T.StringType())])


def landing_report(bookings: DataFrame) -> DataFrame:
    """Rows per landed snapshot folder (repeats included)."""
    return landing_parts(bookings).groupBy("year", "month", "day", "hhmm").agg(
        F.count(F.lit(1)).alias("rows")).select(
        F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"), "hhmm",
        F.col("rows").cast("bigint"))
