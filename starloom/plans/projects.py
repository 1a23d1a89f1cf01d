"""Project jobs: project, role and customer-facing dimensions, budgets, invoices and assignments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import FIRST_START_KEY, OPEN_END_KEY, date_as_written, date_key, parse_iso_date
from starloom.functions.keys import MISSING_TEXT, UNKNOWN_ID, UNKNOWN_TEXT, match_key
from starloom.functions.text import cut, plain_decimal
from starloom.operators.core import keep_first, known_or_unknown
from starloom.operators.merge import assign_keys, ensure_unknown_member, scd1_merge
from starloom.operators.sheets import header_table
from starloom.sources.workbooks import excel_date

DEFAULT_AS_OF = dt.date(2025, 1, 6)
# Project states that count as open for planning.
OPEN_STATES = (1, 2)
# Length kept of project names.
NAME_LEN = 255

PROJECT_COLUMNS = ["project_id", "project_number", "project_name", "manager_id", "customer_id", "state_id",
                   "start_date_key", "end_date_key"]


def first_project_rows(projects: DataFrame) -> DataFrame:
    """One row per project id: the one listed first (smallest record_no)."""
    return keep_first(projects, "project_id", [F.col("record_no").asc()])


def project_batch(projects: DataFrame, persons: DataFrame) -> DataFrame:
    p = first_project_rows(projects)
    p = p.withColumn("manager_id", F.col("leader_id"))
    p = known_or_unknown(p, "manager_id", persons, "person_id")
    return p.select(
        F.col("project_id").cast("bigint"),
        F.col("number").alias("project_number"),
        cut("name", NAME_LEN).alias("project_name"),
        F.col("manager_id").cast("bigint"),
        F.coalesce(F.try_element_at("client_ids", F.lit(1)), F.lit(UNKNOWN_ID)).cast("bigint").alias("customer_id"),
        F.col("status_id").cast("int").alias("state_id"),
        date_key("start_date").alias("start_date_key"),
        F.coalesce(date_key("end_date"), F.lit(OPEN_END_KEY)).cast("int").alias("end_date_key"))


PROJECT_UNKNOWN = {"project_number": UNKNOWN_TEXT, "project_name": UNKNOWN_TEXT, "manager_id": UNKNOWN_ID,
                   "customer_id": UNKNOWN_ID, "state_id": UNKNOWN_ID, "start_date_key": FIRST_START_KEY,
                   "end_date_key": FIRST_START_KEY, "sk": UNKNOWN_ID, "_action": "keep", "hash_key": None,
                   "hash_value": None, "insert_ts": None, "update_ts": None}


def project_dimension(projects: DataFrame, persons: DataFrame, target: DataFrame | None = None,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Merge the project extract into the project dimension and ensure the unknown member."""
    merged = scd1_merge(target, project_batch(projects, persons), ["project_id"], PROJECT_COLUMNS[1:], as_of,
                        name="project_dimension")
    return ensure_unknown_member(merged, "project_id", PROJECT_UNKNOWN)


def running_projects(projects: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Projects ending strictly after ``as_of``; a project without an end date is running."""
    return projects.where(F.col("end_date").isNull() | (F.col("end_date") > F.lit(as_of).cast("date")))


def budget_batch(projects: DataFrame) -> DataFrame:
    """Budget per project from its first custom field named exactly ``Budget``."""
    p = first_project_rows(projects)
    field = F.try_element_at(F.filter("custom_fields", lambda f: f["name"] == F.lit("Budget")), F.lit(1))
    value = field["value"]
    return p.select(F.col("project_id").cast("bigint"), plain_decimal(value, 9, 2).alias("budget")) \
        .where(F.col("budget").isNotNull())


def budget_fact(projects: DataFrame, target: DataFrame | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Upsert budgets; a project whose field went missing keeps its old budget."""
    return scd1_merge(target, budget_batch(projects), ["project_id"], ["budget"], as_of, sk=None,
                      name="budget_fact")


INVOICE_HOURS = ["hours_accountable", "hours_not_accountable", "hours_travel_accountable",
                 "hours_travel_not_accountable"]
INVOICE_COLUMNS = ["invoice_id", "invoice_number", "invoice_date_key", "state_id", "amount", "project_id",
                   "start_date_key", "end_date_key", *INVOICE_HOURS]


def project_by_number(projects: DataFrame) -> DataFrame:
    """(number key, project_id): per number (case and trailing blanks ignored) the first listed row."""
    rows = projects.select(match_key("number").alias("number_key"), "project_id", "record_no")
    return keep_first(rows, "number_key", [F.col("record_no").asc()]).select("number_key", "project_id")


def invoice_batch(invoices: DataFrame, projects: DataFrame) -> DataFrame:
    nums = project_by_number(projects)
    inv = invoices.withColumn("__nk", match_key("project_number"))
    j = inv.join(nums, inv["__nk"] == nums["number_key"], "left")
    return j.select(
        F.col("invoice_id").cast("bigint"), "invoice_number",
        date_key(date_as_written("invoice_date")).alias("invoice_date_key"),
        F.col("state_id").cast("int"), F.col("amount").cast("decimal(9,2)"),
        F.coalesce(nums["project_id"], F.lit(UNKNOWN_ID)).cast("bigint").alias("project_id"),
        F.coalesce(date_key(parse_iso_date("period_from")), F.lit(0)).alias("start_date_key"),
        F.coalesce(date_key(parse_iso_date("period_to")), F.lit(0)).alias("end_date_key"),
        *[F.coalesce(F.col(h), F.lit(0)).cast("decimal(9,2)").alias(h) for h in INVOICE_HOURS])


def invoice_fact(invoices: DataFrame, projects: DataFrame, target: DataFrame | None = None,
                 as_of=DEFAULT_AS_OF) -> DataFrame:
    """Merge invoices by invoice id."""
    return scd1_merge(target, invoice_batch(invoices, projects), ["invoice_id"], INVOICE_COLUMNS[1:], as_of,
                      sk=None, name="invoice_fact")


ASSIGNMENT_COLUMNS = ["resource_id", "person_id", "project_id", "role_id", "external_rate", "travel_rate"]


def assignment_batch(assignments: DataFrame, persons: DataFrame, projects: DataFrame) -> DataFrame:
    a = known_or_unknown(assignments, "person_id", persons, "person_id")
    a = known_or_unknown(a, "project_id", projects, "project_id")
    return a.select(F.col("resource_id").cast("bigint"), F.col("person_id").cast("bigint"),
                    F.col("project_id").cast("bigint"), F.col("role_id").cast("bigint"),
                    F.col("external_rate").cast("decimal(9,4)"), F.col("travel_rate").cast("decimal(9,4)"))


def assignment_fact(assignments: DataFrame, persons: DataFrame, projects: DataFrame,
                    target: DataFrame | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Merge who holds which role on which project, by resource id."""
    return scd1_merge(target, assignment_batch(assignments, persons, projects), ["resource_id"],
                      ASSIGNMENT_COLUMNS[1:], as_of, sk=None, name="assignment_fact")


def role_dimension(assignments: DataFrame) -> DataFrame:
    """Roles from the resource export, with the number of conflicting names per role id."""
    first = keep_first(assignments.select("role_id", "resource_id", "role_name"), "role_id",
                       [F.col("resource_id").asc()])
    counts = assignments.groupBy("role_id").agg(F.count_distinct(match_key("role_name")).alias("name_count"))
    out = first.join(counts, "role_id").select(
        F.col("role_id").cast("bigint"), F.rtrim("role_name").alias("role_name"),
        F.col("name_count").cast("bigint"), (F.col("name_count") == 1).alias("consistent"))
    return ensure_unknown_member(out, "role_id", {"role_name": UNKNOWN_TEXT, "name_count": 0, "consistent": False})


def mean_rates(assignments: DataFrame) -> DataFrame:
    """Unweighted mean of non-null role rates per person and project, decimal(13,4) half up."""
    return (assignments.groupBy("person_id", "project_id")
            .agg(F.round(F.avg("external_rate"), 4).cast("decimal(13,4)").alias("rate")))


def open_projects(project_dim: DataFrame, persons: DataFrame, states=OPEN_STATES) -> DataFrame:
    """Open projects with manager initials (``N/A`` for an unknown manager)."""
    p = project_dim.where(F.col("state_id").isin(*states) & (F.col("project_id") != UNKNOWN_ID))
    ini = persons.select(F.col("person_id").alias("__mid"), F.col("initials").alias("__ini"))
    j = p.join(ini, p["manager_id"] == ini["__mid"], "left")
    return j.select("project_id", "project_number", "project_name",
                    F.when(F.col("manager_id") == UNKNOWN_ID, F.lit(MISSING_TEXT))
                    .otherwise(F.coalesce(F.col("__ini"), F.lit(MISSING_TEXT))).alias("manager_initials"),
                    "start_date_key", "end_date_key")


def project_staff(assignment_rows: DataFrame, open_project_rows: DataFrame) -> DataFrame:
    """Distinct known people assigned to open projects."""
    a = assignment_rows.where(F.col("person_id") != UNKNOWN_ID).select("project_id", "person_id")
    return a.join(open_project_rows.select("project_id"), "project_id", "left_semi").distinct()


def collapse_duplicate_keys(dim: DataFrame, facts: DataFrame, key: str, sk: str, order: str) -> tuple:
    """Repair a dimension whose business key was inserted more than once.

    Per key the row earliest by ``order`` is kept; every other surrogate key is mapped to it,
    fact rows are repointed, and of fact rows that are the same after that one stays. Returns (dimension, facts, mapping).
    """
    w = Window.partitionBy(key).orderBy(F.col(order).asc(), F.col(sk).asc())
    ranked = dim.withColumn("__keep_sk", F.first(sk).over(w))
    mapping = ranked.select(F.col(sk).alias("old_sk"), F.col("__keep_sk").alias("new_sk"), key)
    kept = ranked.where(F.col(sk) == F.col("__keep_sk")).drop("__keep_sk")
    f = facts.join(mapping.select("old_sk", "new_sk"), F.col(sk) == F.col("old_sk"), "left")
    f = f.withColumn(sk, F.coalesce(F.col("new_sk"), F.col(sk))).drop("old_sk", "new_sk")
    return kept, f.distinct(), mapping


def collapse_duplicate_projects(projects: DataFrame, bookings_current: DataFrame) -> DataFrame:
    """Bookings after the repair of a project dimension that was loaded once per extract row.

    Such a load gives every extract row a surrogate key, and bookings take the newest key of their
    project. The repair keeps the earliest row per project and repoints the bookings to it. Returns
    every booking once: ``work_time_id``, ``project_id`` and the kept ``project_sk`` (-1 for an
    unknown project).
    """
    dim = assign_keys(projects.select("project_id", "record_no"), ["record_no", "project_id"], "project_sk")
    newest = dim.groupBy("project_id").agg(F.max_by("project_sk", F.struct("record_no", "project_sk")).alias("project_sk"))
    facts = bookings_current.select("work_time_id", "project_id").join(newest, "project_id", "left").select(
        "work_time_id", "project_id", F.coalesce("project_sk", F.lit(UNKNOWN_ID)).cast("bigint").alias("project_sk"))
    return collapse_duplicate_keys(dim, facts, "project_id", "project_sk", "record_no")[1]


# --- old projects from the history workbook -----------------------------------------------------

HISTORY_SHEET = "sheet1"
# The history sheet's header sits on its second row.
HISTORY_HEADER_ROW = 2
HISTORY_FIELDS = ["ProjectNumber", "ProjectLeaderID", "CustomerBK", "ProjectBK", "ProjectName", "StartDate",
                  "EndDate"]
# State business key given to every project loaded from the history workbook.
HISTORY_STATE = 25204


def history_batch(cells: DataFrame, persons: DataFrame, state_id: int = HISTORY_STATE) -> DataFrame:
    """Project rows of the history sheet in the project dimension's columns, with a fixed state.

    Columns are found by header text. The leader must be a known person, else -1; a missing
    customer is -1; dates are Excel serials or ISO text. Rows without a project id are skipped and
    a project listed twice keeps its first row.
    """
    t = header_table(cells.where(F.col("sheet") == HISTORY_SHEET), HISTORY_FIELDS, HISTORY_HEADER_ROW)
    t = t.withColumn("project_id", F.col("ProjectBK").try_cast("double").cast("bigint")) \
        .where(F.col("project_id").isNotNull())
    t = keep_first(t, "project_id", [F.col("file").asc(), F.col("row").asc()])
    t = t.withColumn("manager_id", F.col("ProjectLeaderID").try_cast("double").cast("bigint"))
    t = known_or_unknown(t, "manager_id", persons, "person_id")
    return t.select(
        "project_id",
        F.trim("ProjectNumber").alias("project_number"),
        cut(F.trim("ProjectName"), NAME_LEN).alias("project_name"),
        F.col("manager_id").cast("bigint"),
        F.coalesce(F.col("CustomerBK").try_cast("double").cast("bigint"), F.lit(UNKNOWN_ID)).alias("customer_id"),
        F.lit(state_id).cast("int").alias("state_id"),
        F.coalesce(date_key(excel_date("StartDate")), F.lit(FIRST_START_KEY)).cast("int").alias("start_date_key"),
        F.coalesce(date_key(excel_date("EndDate")), F.lit(OPEN_END_KEY)).cast("int").alias("end_date_key"))


def project_history(cells: DataFrame, projects: DataFrame, persons: DataFrame, as_of=DEFAULT_AS_OF,
                    state_id: int = HISTORY_STATE) -> DataFrame:
    """The project dimension after loading the extract and then the history workbook into it.

    History rows are merged on the project id like any project batch: new ids are inserted,
    changed ones updated in place with their surrogate key kept.
    """
    current = scd1_merge(None, project_batch(projects, persons), ["project_id"], PROJECT_COLUMNS[1:], as_of,
                         name="project_dimension")
    merged = scd1_merge(current, history_batch(cells, persons, state_id), ["project_id"], PROJECT_COLUMNS[1:],
                        as_of, name="project_history")
    return ensure_unknown_member(merged, "project_id", PROJECT_UNKNOWN)
