"""One entry point per warehouse job: ``job(spark, source_dir) -> DataFrame``.

``source_dir`` is a folder holding the raw extracts as Parquet tables (``name.parquet``). Each
job reads what it needs, runs its plan lazily and returns the resulting table; loads that write
use the functions in :mod:`starloom.sources.warehouse` on top of these results.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.plans import (audit, budget, calendar, capacity, cubes, issues, ledger, people, planning, projects,
                            staffing_balance as balance, tasks, views, worklogs)
from starloom.session import scratch_path
from starloom.functions.keys import UNKNOWN_ID, UNKNOWN_TEXT
from starloom.sources import landing
from starloom.sources.tables import SourceTables, table_path
from starloom.operators.merge import ensure_unknown_member, insert_new, merge_extract, replace_scope, scd1_merge
from starloom.sources.warehouse import load_log, publish, read_table, replace_months, warehouse_root
from starloom.streaming import bookings as bookings_stream


def _src(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables(spark, source_dir)


def _source_id(source_dir: str) -> str:
    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:16]


def _state_root(spark: SparkSession, source_dir: str) -> str:
    """Folder of the tables that loads merge into, one per source folder.

    Merging loads (staged balances, edges, error lists, the audit, the issue dimension) read the
    previous version of their table from here, so loads of different sources never mix.
    """
    return f"{warehouse_root(spark)}/sources/{_source_id(source_dir)}"


def _landing_folder(spark: SparkSession, source_dir: str, name: str) -> str:
    """Folder of one source folder's landed documents."""
    return f"{warehouse_root(spark)}/landing/{_source_id(source_dir)}/{name}"


def _load_time() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


# --- bookings ----------------------------------------------------------------------------------

def pm_worklog_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings of the two-month reload window, newest version per booking, with lookups.

    The table is kept by months. Those from the window start on are replaced by the whole batch in one
    step, so a rerun after a stop leaves the same table; earlier ones are not touched. Returns the window's rows.
    """
    t = _src(spark, source_dir)
    batch = worklogs.pm_worklog_batch(t("pm_bookings"), t("pm_projects"), t("pm_persons"), months=2)
    start = worklogs.window_start_key(months=2)
    root = _state_root(spark, source_dir)
    return replace_months(batch, root, "pm_worklog_months", "date_key", start // 100)


def pm_worklog_load_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same load over the six-month window used by the long reload."""
    t = _src(spark, source_dir)
    return worklogs.pm_worklog_batch(t("pm_bookings"), t("pm_projects"), t("pm_persons"), months=6)


def pm_worklog_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """The booking archive, rebuilt and written whole."""
    t = _src(spark, source_dir)
    return publish(worklogs.pm_worklog_archive(t("pm_bookings"), t("pm_projects"), t("pm_persons")),
                   "pm_worklog_archive")


def tracker_worklog_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Initial load of the tracker worklog table: whole minutes and comment text, all rows replaced."""
    t = _src(spark, source_dir)
    rows = worklogs.tracker_worklog_load(t("tracker_worklogs"), t("tracker_issues")).drop("author_email")
    return publish(rows, "tracker_worklog", root=_state_root(spark, source_dir))


def reconcile_worklogs(spark: SparkSession, source_dir: str) -> DataFrame:
    """PM bookings and tracker worklogs side by side: matched, PM only or tracker only."""
    t = _src(spark, source_dir)
    tr_rows = worklogs.tracker_worklog_load(t("tracker_worklogs"), t("tracker_issues"))
    return publish(worklogs.reconcile(_all_bookings(t), tr_rows, t("pm_persons")), "reconciled_worklog")


def unmatched_worklogs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tracker worklogs without a booking, with hints at bookings that differ in one respect."""
    t = _src(spark, source_dir)
    tr_rows = worklogs.tracker_worklog_load(t("tracker_worklogs"), t("tracker_issues"))
    rows = worklogs.reconcile(_all_bookings(t), tr_rows, t("pm_persons")).where(F.col("state") != "matched")
    # Written once, as the worklogs and each kind of hint read these rows.
    return worklogs.unmatched_worklogs(publish(rows, "unmatched_rows"))


# --- people and calendars -----------------------------------------------------------------------

def _known_members(dim: DataFrame | None, key: str) -> DataFrame | None:
    """A stored dimension without its unknown member, as the target of the next merge."""
    return None if dim is None else dim.where(F.col(key) != UNKNOWN_ID)


def person_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """PM staff merged into the person dimension (surrogate keys kept), unknown member ensured; written."""
    t = _src(spark, source_dir)
    root = _state_root(spark, source_dir)
    target = _known_members(read_table(spark, root, "person_dimension"), "person_id")
    merged = people.person_dimension(t("pm_persons"), target, _load_time())
    return publish(merged, "person_dimension", root=root, not_null=("person_id", "sk"),
                   unique=(("person_id",), ("sk",))).select(*people.PERSON_COLUMNS)


def user_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _src(spark, source_dir)
    return publish(people.user_dimension(t("pm_persons"), t("tracker_worklogs")), "user_dimension")


def work_pattern_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekday minutes per work calendar, merged by calendar id (updated when any minute changes)."""
    batch = people.work_pattern_dimension(_src(spark, source_dir)("work_calendars"))
    root = _state_root(spark, source_dir)
    merged = scd1_merge(read_table(spark, root, "work_pattern_dimension"), batch, ["calendar_id"], batch.columns[1:],
                        _load_time(), sk=None, name="work_pattern_dimension")
    return publish(merged, "work_pattern_dimension", root=root).select(*batch.columns)


def work_pattern_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _src(spark, source_dir)
    return people.work_pattern_assignment(t("pm_persons"))


def holiday_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _src(spark, source_dir)
    return people.holiday_dimension(t("holiday_lists"))


def absence_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """HR absences merged into the absence table, with soft delete and revival in the reload window.

    Rows whose dates are unreadable or reversed go to the table ``absence_quarantine``.
    """
    t = _src(spark, source_dir)
    root = _state_root(spark, source_dir)
    publish(people.absence_rows(t("absences"))[1], "absence_quarantine", root=root)
    merged = people.absence_load(t("absences"), t("pm_persons"), read_table(spark, root, "absence_load"),
                                 load_time=_load_time())
    return publish(merged, "absence_load", root=root).select(*people.ABSENCE_COLUMNS)


def plan_users(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _src(spark, source_dir)
    return people.plan_users(t("pm_persons"))


def date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.date_dimension(_src(spark, source_dir)("holiday_lists"))


def day_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.day_labels(_src(spark, source_dir)("holiday_lists"))


def week_month_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.week_month_weights(_src(spark, source_dir)("holiday_lists"))


def period_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.period_rollup(_src(spark, source_dir)("holiday_lists"))


def week_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    return calendar.week_hierarchy(_src(spark, source_dir)("holiday_lists"))


def period_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number, first and last day and neighbours of each planning cube's years, quarters, months and weeks."""
    return cubes.period_attributes(_src(spark, source_dir)("cube_days"))


def day_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """The two day trees of each planning cube, with week weights."""
    return cubes.day_hierarchy(_src(spark, source_dir)("cube_days"))


def month_workdays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days and workdays per quarter, month and week segment of each planning cube."""
    return cubes.month_workdays(_src(spark, source_dir)("cube_days"))


def day_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar attributes of every element of each planning cube's day trees."""
    return cubes.day_attributes(_src(spark, source_dir)("cube_days"))


# --- capacity -----------------------------------------------------------------------------------

def _absence_table(t: SourceTables) -> DataFrame:
    return people.absence_load(t("absences"), t("pm_persons"))


def _daily_capacity(t: SourceTables) -> DataFrame:
    """Daily capacity, rebuilt as a full refresh of its table once per run and read from there."""
    return t.once("daily_capacity", lambda: publish(
        capacity.daily_capacity(t("pm_persons"), t("work_calendars"), t("holiday_lists"), _absence_table(t),
                                people.work_pattern_assignment(t("pm_persons"))),
        "daily_capacity", sort_within=["person_id", "date_key"]))


def daily_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Working hours per person and day, minus regional holidays and absences."""
    return _daily_capacity(_src(spark, source_dir))


def absence_days(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _src(spark, source_dir)
    return capacity.absence_days(_absence_table(t), t("pm_persons"), t("holiday_lists"),
                                 people.work_pattern_assignment(t("pm_persons")))


def user_holidays(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _src(spark, source_dir)
    return capacity.user_holidays(t("pm_persons"), t("holiday_lists"))


def capacity_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    return capacity.capacity_weeks(_daily_capacity(_src(spark, source_dir)))


def team_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _src(spark, source_dir)
    return capacity.team_capacity(t("pm_persons"), t("work_calendars"), people.work_pattern_assignment(t("pm_persons")))


# --- projects -----------------------------------------------------------------------------------

def project_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Projects merged into the project dimension (surrogate keys and first-insert times kept),
    unknown member ensured; written."""
    t = _src(spark, source_dir)
    root = _state_root(spark, source_dir)
    target = _known_members(read_table(spark, root, "project_dimension"), "project_id")
    merged = projects.project_dimension(t("pm_projects"), t("pm_persons"), target, _load_time())
    return publish(merged, "project_dimension", root=root, not_null=("project_id", "sk"),
                   unique=(("project_id",), ("sk",))).select(*projects.PROJECT_COLUMNS)


def budget_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Budgets upserted by project into the budget table; a budget whose field went missing stays."""
    root = _state_root(spark, source_dir)
    merged = projects.budget_fact(_src(spark, source_dir)("pm_projects"), read_table(spark, root, "budget_fact"),
                                  _load_time())
    return publish(merged, "budget_fact", root=root).select("project_id", "budget")


def invoice_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices merged by invoice id into the invoice table."""
    t = _src(spark, source_dir)
    root = _state_root(spark, source_dir)
    merged = projects.invoice_fact(t("invoices"), t("pm_projects"), read_table(spark, root, "invoice_fact"),
                                   _load_time())
    return publish(merged, "invoice_fact", root=root).select(*projects.INVOICE_COLUMNS)


def assignment_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assignments merged by resource id into the assignment table."""
    t = _src(spark, source_dir)
    root = _state_root(spark, source_dir)
    merged = projects.assignment_fact(t("assignments"), t("pm_persons"), t("pm_projects"),
                                      read_table(spark, root, "assignment_fact"), _load_time())
    return publish(merged, "assignment_fact", root=root).select(*projects.ASSIGNMENT_COLUMNS)


def role_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return projects.role_dimension(_src(spark, source_dir)("assignments"))


def _open_projects(t: SourceTables) -> DataFrame:
    dim = projects.project_batch(t("pm_projects"), t("pm_persons"))
    return projects.open_projects(dim, t("pm_persons"))


def open_projects(spark: SparkSession, source_dir: str) -> DataFrame:
    return _open_projects(_src(spark, source_dir))


def project_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _src(spark, source_dir)
    rows = projects.assignment_batch(t("assignments"), t("pm_persons"), t("pm_projects"))
    return projects.project_staff(rows, _open_projects(t))


def collapse_duplicate_projects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings repointed to one key per project after a load that gave repeated projects several keys."""
    t = _src(spark, source_dir)
    return projects.collapse_duplicate_projects(t("pm_projects"), worklogs.current_bookings(t("pm_bookings")))


# --- tasks, tracker accounts and categories ------------------------------------------------------

def _merged(spark: SparkSession, source_dir: str, name: str, batch: DataFrame, key: list[str], unknown=None,
            sk: str | None = "sk") -> DataFrame:
    """Merge a batch into its stored table, with the unknown member if ``unknown`` gives its id."""
    root = _state_root(spark, source_dir)
    target = read_table(spark, root, name)
    if unknown is not None and target is not None:
        target = target.where(F.col(key[0]) != unknown)
    merged = scd1_merge(target, batch, key, [c for c in batch.columns if c not in key], _load_time(), sk=sk, name=name)
    if unknown is not None:
        texts = {c: UNKNOWN_TEXT for c in batch.columns if c not in key}
        merged = ensure_unknown_member(merged, key, texts | ({sk: UNKNOWN_ID} if sk else {}), unknown)
    return publish(merged, name, root=root).select(*batch.columns)


def task_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Project tasks with parent and, on leaves only, planned hours; merged by task, keys kept."""
    t = _src(spark, source_dir)
    return _merged(spark, source_dir, "task_dimension", tasks.task_batch(t("project_tasks"), t("pm_projects")), ["task_id"])


def task_effort_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual, planned and estimated effort per task, merged by task."""
    batch = tasks.task_effort_batch(_src(spark, source_dir)("project_tasks"))
    return _merged(spark, source_dir, "task_effort", batch, ["task_id"], sk=None)


def task_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Planned, booked and remaining hours of every task's whole branch."""
    t = _src(spark, source_dir)
    return tasks.task_progress(tasks.task_batch(t("project_tasks"), t("pm_projects")),
                               tasks.task_effort_batch(t("project_tasks")), _all_bookings(t))


def budget_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Budget value per project, property, cost type and investment type, merged by these four."""
    t = _src(spark, source_dir)
    batch = tasks.budget_value_batch(t("project_tasks"), t("pm_projects"))
    return _merged(spark, source_dir, "budget_values", batch, tasks.BUDGET_KEY, sk=None)


def tracker_user_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tracker accounts with display name and e-mail, merged by account, keys kept."""
    batch = tasks.tracker_user_batch(_src(spark, source_dir)("tracker_users"))
    return _merged(spark, source_dir, "tracker_user_dimension", batch, ["account_id"], UNKNOWN_TEXT)


def project_category_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories of tracker projects, merged by id, keys kept."""
    batch = tasks.project_category_batch(_src(spark, source_dir)("tracker_projects"))
    return _merged(spark, source_dir, "project_category_dimension", batch, ["category_id"], UNKNOWN_ID)


# --- issues -------------------------------------------------------------------------------------

def issue_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest issue rows merged into the issue dimension, vanished recent issues soft-deleted; written.

    The previous version of the dimension (same source) is the merge target, so deleted issues
    stay deleted on later loads.
    """
    t = _src(spark, source_dir)
    root = _state_root(spark, source_dir)
    target = read_table(spark, root, "issue_dimension")
    merged = publish(issues.issue_dimension(t("tracker_issues"), target, _load_time()), "issue_dimension", root=root)
    return merged.select(*issues.ISSUE_COLUMNS, F.col("is_deleted").alias("deleted"))


def sprint_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return issues.sprint_dimension(_src(spark, source_dir)("tracker_issues"))


def issue_type_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return issues.issue_type_dimension(_src(spark, source_dir)("tracker_issues"))


def tracker_project_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return issues.tracker_project_dimension(_src(spark, source_dir)("tracker_issues"))


def landed_tracker_projects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tracker projects from landed JSON documents, with the times they first came and last changed.

    Each extract is landed as a dated document. The documents are then merged in turn, so a project that
    later documents lack keeps its row.
    """
    extracts = _src(spark, source_dir)("tracker_projects")
    folder = _landing_folder(spark, source_dir, "tracker_projects")
    landing.land_json(extracts, folder)
    root, dim = _state_root(spark, source_dir), None
    for time, extract in _extracts(landing.landed_json(spark, folder, extracts.schema)):
        batch = issues.listed_tracker_projects(extract)
        dim = publish(scd1_merge(dim, batch, ["tracker_project_id"], batch.columns[1:], time, name="tracker_projects"),
                      "tracker_projects", root=root, unique=(("tracker_project_id",), ("sk",)))
    return dim.select("tracker_project_id", "project_key", "project_name", "category_id", F.col("insert_ts").alias("inserted_ts"),
                      F.col("update_ts").alias("updated_ts"))


def issue_effort_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Initial load of the issue effort table: every sprint-planned issue, all rows replaced."""
    return publish(issues.issue_effort_load(_src(spark, source_dir)("tracker_issues")), "issue_effort",
                   root=_state_root(spark, source_dir))


def _extracts(rows: DataFrame) -> Iterator[tuple[dt.datetime, DataFrame]]:
    """The rows of each extract, oldest first. There is one extract a load, so their times are few."""
    times = [r[0] for r in rows.select("snapshot_ts").distinct().orderBy("snapshot_ts").collect()]
    return ((time, rows.where(F.col("snapshot_ts") == F.lit(time))) for time in times)


def issue_effort_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issue efforts kept current: all of the first extract, then those of recent and future sprints.

    Each extract is a load of its own. It writes the effort table as one new version, so readers see the
    old rows or the new ones, and a repeated load changes nothing.
    """
    root = _state_root(spark, source_dir)
    effort = sprints = None
    for _, extract in _extracts(_src(spark, source_dir)("tracker_issues")):
        sprints = publish(issues.latest_sprints(sprints, extract), "issue_sprints", root=root)
        effort = publish(issues.refresh_issue_effort(effort, extract, sprints), "issue_effort_refreshed", root=root,
                         unique=(("issue_id",),))
    return effort


def refresh_tracker_worklogs(spark: SparkSession, source_dir: str, extract: DataFrame, initial: bool = False) -> DataFrame:
    """Load an extract of tracker worklogs into their table and return the table.

    The initial load replaces all rows. A regular load replaces the worklogs of issues in recent sprints
    and leaves all others. Deleted and inserted rows go live together.
    """
    root, name = _state_root(spark, source_dir), "tracker_worklog_refreshed"
    stored = None if initial else read_table(spark, root, name)
    tracker_issues = _src(spark, source_dir)("tracker_issues")
    return publish(replace_scope(stored, extract, issues.issues_of_recent_sprints(tracker_issues), ["issue_id"]), name, root=root,
                   unique=(("worklog_id",),))


def issue_ancestors(spark: SparkSession, source_dir: str) -> DataFrame:
    return issues.issue_ancestors(issues.issue_batch(_src(spark, source_dir)("tracker_issues")))


def _issue_projects(t: SourceTables) -> DataFrame:
    return issues.project_of_issue_keys(_all_bookings(t))


def issue_project_inheritance(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _src(spark, source_dir)
    return issues.issue_project_inheritance(issues.issue_batch(t("tracker_issues")), _issue_projects(t))


def _issue_costs(t: SourceTables) -> DataFrame:
    return issues.issue_costs(issues.issue_effort_load(t("tracker_issues")), issues.issue_batch(t("tracker_issues")),
                              _issue_projects(t), people.user_dimension(t("pm_persons"), t("tracker_worklogs")),
                              projects.mean_rates(t("assignments")))


def issue_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    return _issue_costs(_src(spark, source_dir))


# --- pricing and worked time --------------------------------------------------------------------

def _all_bookings(t: SourceTables) -> DataFrame:
    """Current version of every booking with lookups and issue key, built once per run.

    Reconciliation, pricing, worked days, issue projects and the budget views all read it; it is
    written once and scanned from there instead of re-deduplicating the raw extracts per view.
    """
    return t.once("bookings", lambda: publish(
        worklogs.pm_worklog_batch(t("pm_bookings"), t("pm_projects"), t("pm_persons"), months=None),
        "pm_worklog_all"))


def _priced_worklog(t: SourceTables) -> DataFrame:
    tr_rows = worklogs.tracker_worklog_load(t("tracker_worklogs"), t("tracker_issues"))
    archive = worklogs.pm_worklog_archive(t("pm_bookings"), t("pm_projects"), t("pm_persons"))
    return worklogs.priced_worklog(_all_bookings(t), tr_rows, t("pm_persons"), archive, _issue_projects(t),
                                   projects.mean_rates(t("assignments")))


def priced_worklog(spark: SparkSession, source_dir: str) -> DataFrame:
    return _priced_worklog(_src(spark, source_dir))


def _worked_days(t: SourceTables) -> DataFrame:
    open_ids = projects.project_batch(t("pm_projects"), t("pm_persons")) \
        .where(F.col("state_id").isin(*projects.OPEN_STATES))
    return worklogs.worked_days(_all_bookings(t), open_ids)


def worked_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return _worked_days(_src(spark, source_dir))


def worked_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    return worklogs.worked_weeks(_worked_days(_src(spark, source_dir)))


# --- planning -----------------------------------------------------------------------------------

def plan_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest planning-cube export as person-days per project or deal, person and period."""
    t = _src(spark, source_dir)
    return publish(planning.plan_fact(t("plan_cells"), t("pm_projects"), t("pm_persons")),
                   "plan_fact")


VERSION_COLUMNS = [*planning.PLAN_KEY, "days", "row_start", "row_end", "is_current"]


def _plan_versions(t: SourceTables) -> DataFrame:
    """The versioned plan: past exports in one pass, then the newest as a regular load. Written once per run."""
    def build() -> DataFrame:
        exports = t("plan_cells")
        newest = exports.agg(F.max("export_date")).first()[0]
        if newest is None:
            return planning.plan_versions(planning.plan_sums(exports, t("pm_projects"), t("pm_persons")), exports)
        sums, past = planning.plan_sums(exports, t("pm_projects"), t("pm_persons")), F.col("export_date") < F.lit(newest)
        stored = None if exports.where(past).isEmpty() else publish(
            planning.plan_versions(sums.where(past), exports.where(past)), "plan_versions")
        return publish(planning.load_plan(stored, sums.where(~past), int(newest.strftime("%Y%m%d"))), "plan_versions")

    return t.once("plan_versions", lambda: build().select(*VERSION_COLUMNS))


def plan_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan_versions(_src(spark, source_dir))


def _daily_plan(t: SourceTables) -> DataFrame:
    plan = planning.plan_fact(t("plan_cells"), t("pm_projects"), t("pm_persons"))
    return planning.daily_plan(plan, _daily_capacity(t), projects.mean_rates(t("assignments")))


def daily_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest plan spread over capacity days and priced."""
    return _daily_plan(_src(spark, source_dir))


def plan_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """The plan valid on each past day, and the newest plan after it, against the days booked."""
    t = _src(spark, source_dir)
    return planning.plan_accuracy(_plan_versions(t), _daily_capacity(t), _all_bookings(t))


def daily_plan_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _src(spark, source_dir)
    return planning.daily_plan_versions(_plan_versions(t), _daily_capacity(t))


def staffing_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Capacity, planned and booked person-days per person and ISO week."""
    t = _src(spark, source_dir)
    return balance.staffing_balance(t("pm_persons"), _daily_capacity(t), _daily_plan(t), _all_bookings(t))


def unmapped_plan_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """State of the plan-code error list after every export, upserted into the error table by code."""
    t = _src(spark, source_dir)
    errors = planning.unmapped_plan_codes(t("plan_cells"), t("pm_projects"), t("pm_persons"))
    root = _state_root(spark, source_dir)
    stored = publish(planning.upsert_errors(read_table(spark, root, "plan_code_errors"), errors),
                     "plan_code_errors", root=root)
    return stored.join(errors.select("ref_code"), "ref_code", "left_semi")


# --- ledger -------------------------------------------------------------------------------------

def ledger_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger accounts merged by code into the account table, keeping the hand-kept reporting name."""
    batch = ledger.ledger_accounts(_src(spark, source_dir)("ledger_lines"))
    root = _state_root(spark, source_dir)
    merged = publish(ledger.account_table(read_table(spark, root, "ledger_accounts"), batch, _load_time()),
                     "ledger_accounts", root=root)
    return merged.join(batch.select("account"), "account", "left_semi").select("account", "account_name", "is_leaf")


def name_accounts(spark: SparkSession, source_dir: str, names: DataFrame) -> None:
    """Store hand-kept reporting names (account, reporting_name) in the account table."""
    root = _state_root(spark, source_dir)
    publish(ledger.set_reporting_names(read_table(spark, root, "ledger_accounts"), names), "ledger_accounts", root=root)


def load_ledger_plan(spark: SparkSession, source_dir: str, sheet: DataFrame, year: int, load_date: dt.date) -> tuple[DataFrame, DataFrame]:
    """(plan, errors): the plan sheet's months matched to stored accounts, and the labels that match none.

    The plan table is replaced whole. The error list keeps its entries from load to load: they close when a
    label finds its account and reopen when it loses it.
    """
    root = _state_root(spark, source_dir)
    plan = publish(ledger.ledger_plan(sheet, read_table(spark, root, "ledger_accounts"), year), "ledger_plan", root=root)
    errors = planning.track_unmapped(read_table(spark, root, "ledger_plan_errors"), ledger.unmatched_labels(plan), load_date, "label")
    return plan, publish(errors, "ledger_plan_errors", root=root, unique=(("label",),))


def _account_edges(t: SourceTables) -> DataFrame:
    lines = t("ledger_lines")
    return ledger.account_edges(lines, ledger.ledger_accounts(lines))


def account_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report-line edges, synced into the edge table (vanished edges flagged deleted); live edges."""
    root = _state_root(spark, source_dir)
    synced = publish(ledger.sync_edges(read_table(spark, root, "account_edges"), _account_edges(_src(spark, source_dir)),
                                       _load_time()), "account_edges", root=root)
    return synced.where(~F.col("is_deleted")).select("parent_account", "child_account")


def ledger_actuals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balances of the loaded files staged into the balance table; the loaded files' live rows."""
    batch = ledger.ledger_actuals(_src(spark, source_dir)("ledger_lines"))
    root = _state_root(spark, source_dir)
    staged = publish(ledger.stage_balances(read_table(spark, root, "ledger_actuals"), batch, _load_time()),
                     "ledger_actuals", root=root)
    return staged.where(~F.col("is_deleted")).join(batch.select("file_name").distinct(), "file_name", "left_semi") \
        .select("file_name", "month_key", "account", "balance")


def account_structure(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _src(spark, source_dir)
    return ledger.account_structure(ledger.ledger_accounts(t("ledger_lines")), _account_edges(t))


def ledger_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly and year-to-date balance of every report line and account."""
    t = _src(spark, source_dir)
    return ledger.ledger_statement(ledger.ledger_accounts(t("ledger_lines")), _account_edges(t), ledger.ledger_actuals(t("ledger_lines")))


# --- audits, landing and streaming --------------------------------------------------------------

def duplicate_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate-key counts per audited table, upserted into the audit table by table name.

    Tables no longer audited are flagged deleted there; the result lists the live rows.
    """
    t = _src(spark, source_dir)
    batch = audit.duplicate_key_audit({name: t(name) for name in audit.AUDITED_KEYS})
    root = _state_root(spark, source_dir)
    target = read_table(spark, root, "duplicate_key_audit")
    merged = scd1_merge(target, batch, ["table_name"], ["duplicated_keys", "covered_rows"], dt.datetime.now(dt.timezone.utc),
                        sk=None, name="duplicate_key_audit", soft_delete=True, delete_missing=True, revive=True)
    stored = publish(merged, "duplicate_key_audit", root=root)
    return stored.where(~F.col("is_deleted")).select("table_name", "duplicated_keys", "covered_rows")


def unresolved_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of every reference between the extracts that would fall on the unknown member."""
    t = _src(spark, source_dir)
    return audit.unresolved_references({name: t(name) for reference in audit.REFERENCES for name in reference[::2]})


def booking_load_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-snapshot merge counts of the bookings, written as the bookings' load-log table.

    The stored log also records when the load started and ended.
    """
    started = dt.datetime.now(dt.timezone.utc)
    counts = publish(audit.booking_load_log(_src(spark, source_dir)("pm_bookings")), "booking_load_counts")
    ended = dt.datetime.now(dt.timezone.utc)
    log = counts.select("*", F.lit("pm_bookings").alias("table_name"),
                        F.lit(started).cast("timestamp").alias("load_started"),
                        F.lit(ended).cast("timestamp").alias("load_ended"))
    return publish(log, "load_log_pm_bookings").select("snapshot_ts", "inserted", "updated", "unchanged", "deleted")


def nightly_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log of all nightly loads: what each extract inserted, updated and left unchanged in its table."""
    t, root = _src(spark, source_dir), f"{_state_root(spark, source_dir)}/nightly-{uuid.uuid4().hex}"
    for name in audit.NIGHTLY_TABLES:
        rows, stored = t(name), None
        tracked = [c for c in rows.columns[1:] if c not in audit.EXTRACTION_COLUMNS]
        for time, extract in _extracts(rows):
            stored = publish(merge_extract(stored, audit.extract_versions(extract), rows.columns[0], tracked), name, root=root, extract=time)
    return load_log(spark, root, audit.NIGHTLY_TABLES).select(
        "table_name", F.col("extract_ts").alias("snapshot_ts"), "inserted", "updated", "unchanged", "missing")


def late_task_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load of tasks and bookings: new tasks, bookings repaired because their task arrived, and those still without one."""
    t, root = _src(spark, source_dir), _state_root(spark, source_dir)
    bookings, task_rows = t("pm_bookings"), t("project_tasks").select("task_id", "snapshot_ts")
    log, known, stored = [], None, None
    for time, _ in _extracts(bookings.select("snapshot_ts").unionByName(task_rows.select("snapshot_ts"))):
        at = F.col("snapshot_ts") == F.lit(time)
        ids = task_rows.where(at & F.col("task_id").isNotNull()).select("task_id").distinct().withColumn("first_seen", F.lit(time))
        known = publish(insert_new(known, ids, ["task_id"]), "repair_tasks", root=root)
        counts = Observation()
        merged = tasks.merge_bookings(stored, audit.extract_versions(bookings.where(at)), known).observe(
            counts, F.count_if("repaired").alias("repaired"), F.count(F.lit(1)).alias("stored"),
            F.count_if(F.col("stored_task_id") == UNKNOWN_ID).alias("unknown"))
        stored = publish(merged.drop("repaired"), "repair_bookings", root=root)
        new = known.where(F.col("first_seen") == F.lit(time)).count()
        log.append((time, new, *(counts.get[c] for c in ("repaired", "stored", "unknown"))))
    rows = spark.createDataFrame(log, "snapshot_ts timestamp_ntz, new_tasks bigint, repaired bigint, stored bigint, unknown bigint")
    return rows.withColumn("snapshot_ts", F.col("snapshot_ts").cast("timestamp"))


def land_booking_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the booking extracts under year/month/day/hhmm folders and report what was written.

    The landing folder belongs to the source folder, below the warehouse folder; a rerun
    overwrites only the minute folders it writes. The report counts the landed rows per
    folder by reading them back.
    """
    bookings = _src(spark, source_dir)("pm_bookings")
    root = _landing_folder(spark, source_dir, "pm_bookings")
    audit.land_snapshots(bookings, root)
    landed = spark.read.schema(audit.landed_schema(bookings.schema)).parquet(root)
    return landed.groupBy("year", "month", "day", "hhmm").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def landed_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every booking row after a round through XML documents, billable and other bookings apart."""
    rows = _src(spark, source_dir)("pm_bookings")
    folder, by = _landing_folder(spark, source_dir, "pm_bookings_xml"), ("snapshot_ts", "billable")
    landing.land_xml(rows, folder, "booking", by)
    found = landing.landed_xml(spark, folder, rows.schema, "booking", by)
    return found.withColumns({c: F.col(c).cast("timestamp") for c in ("snapshot_ts", "last_changed")})


def booking_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version of every booking after streaming all extract rows through the upsert."""
    t = _src(spark, source_dir)
    schema = t("pm_bookings").schema
    work = scratch_path(spark, "booking-stream")
    current = bookings_stream.run_upsert(spark, table_path(source_dir, "pm_bookings"), schema, work)
    return current.select(*[c for c in t("pm_bookings").columns if c != "record_no"]).withColumn(
        "snapshot_ts", F.col("snapshot_ts").cast("timestamp")).withColumn(
        "last_changed", F.col("last_changed").cast("timestamp"))


# --- budget views -------------------------------------------------------------------------------

def _priced_bookings(t: SourceTables) -> DataFrame:
    rows = _all_bookings(t).join(projects.mean_rates(t("assignments")), ["person_id", "project_id"], "left")
    return rows.withColumn("cost", F.round(F.col("minutes") * F.col("rate") / 60, 4))


def _project_budget(t: SourceTables) -> DataFrame:
    return budget.project_budget(
        projects.project_batch(t("pm_projects"), t("pm_persons")), projects.budget_batch(t("pm_projects")),
        projects.invoice_batch(t("invoices"), t("pm_projects")), _priced_bookings(t), _issue_costs(t), _daily_plan(t),
        _all_bookings(t), tasks.task_batch(t("project_tasks"), t("pm_projects")))


def project_budget(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eighteen budget measures per project, in money and hours."""
    return _project_budget(_src(spark, source_dir))


def budget_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each project's budget in person-days: invoiced, worked, estimated, planned, and what remains after each."""
    t = _src(spark, source_dir)
    ids = t("pm_projects").select("project_id").unionByName(
        spark.createDataFrame([(UNKNOWN_ID,), (planning.DEAL_PROJECT,)], "project_id bigint")).distinct()
    return budget.budget_days(ids, tasks.task_batch(t("project_tasks"), t("pm_projects")),
                              projects.invoice_batch(t("invoices"), t("pm_projects")), _priced_worklog(t), _issue_costs(t), _daily_plan(t))


def revenue_outlook(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money worked, invoiced and planned per project and month, with the running total against the budget."""
    t = _src(spark, source_dir)
    return budget.revenue_outlook(_all_bookings(t), projects.mean_rates(t("assignments")), _daily_plan(t),
                                  projects.invoice_batch(t("invoices"), t("pm_projects")), projects.budget_batch(t("pm_projects")))


def budget_remaining(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _src(spark, source_dir)
    return budget.budget_remaining(_open_projects(t), _project_budget(t), _priced_bookings(t))


# --- reporting views ----------------------------------------------------------------------------

def project_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Who holds which role on which project, with the role's name and the hourly rates."""
    t = _src(spark, source_dir)
    rows = projects.assignment_batch(t("assignments"), t("pm_persons"), t("pm_projects"))
    return views.project_roles(rows, projects.role_dimension(t("assignments")))


def users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed users with a tracker account, with names, team and region."""
    t = _src(spark, source_dir)
    return views.users(people.user_dimension(t("pm_persons"), t("tracker_worklogs")), t("pm_persons"))


def capacity_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily capacity of 2023 and 2024 with the day and its ISO week label, for the planning cube."""
    return views.capacity_days(_daily_capacity(_src(spark, source_dir)))


def user_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Planning users with names and a sort key that lists tracker users first."""
    t = _src(spark, source_dir)
    return views.user_attributes(people.plan_users(t("pm_persons")),
                                 people.user_dimension(t("pm_persons"), t("tracker_worklogs")), t("pm_persons"))


def dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The reporting calendar with year-quarter, month initial and the covering sprint of each day."""
    t = _src(spark, source_dir)
    return views.dates(calendar.date_dimension(t("holiday_lists")), issues.sprint_dimension(t("tracker_issues")))
