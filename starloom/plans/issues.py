"""Issue-tracker jobs: issue, sprint, type and project dimensions, effort facts, hierarchy, costs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import FIRST_START_KEY, date_key
from starloom.functions.keys import MISSING_TEXT, UNKNOWN_ID, UNKNOWN_TEXT, match_key
from starloom.functions.text import seconds_to_whole_minutes, short_sprint_name
from starloom.operators.core import keep_first
from starloom.operators.merge import ensure_unknown_member, replace_scope, scd1_merge
from starloom.operators.recursion import closure

DEFAULT_AS_OF = dt.date(2025, 1, 6)
# Number of sprints before the first active one that still count as recent.
RECENT_BEFORE_ACTIVE = 2

ISSUE_COLUMNS = ["issue_id", "issue_key", "issue_name", "parent_issue_id", "issue_type_id", "tracker_project_id",
                 "sprint_id", "assignee_account"]


def newest_issue_rows(issues: DataFrame) -> DataFrame:
    """Newest row of each issue: greatest snapshot, then smallest record_no."""
    return keep_first(issues, "issue_id", [F.col("snapshot_ts").desc(), F.col("record_no").asc()])


def issue_batch(issues: DataFrame) -> DataFrame:
    v = newest_issue_rows(issues)
    return v.select(
        F.col("issue_id").cast("bigint"), "issue_key", F.col("summary").alias("issue_name"),
        F.coalesce(F.col("parent_id"), F.lit(UNKNOWN_ID)).cast("bigint").alias("parent_issue_id"),
        F.col("issue_type.id").cast("bigint").alias("issue_type_id"),
        F.col("project_id").cast("bigint").alias("tracker_project_id"),
        F.coalesce(F.try_element_at("sprints", F.lit(1))["id"], F.lit(UNKNOWN_ID)).cast("bigint").alias("sprint_id"),
        F.coalesce(F.col("assignee_account"), F.lit(MISSING_TEXT)).alias("assignee_account"))


def sprint_occurrences(issues: DataFrame) -> DataFrame:
    """Every listing of a sprint on an issue row, with the row's snapshot, record and list position."""
    return issues.select("snapshot_ts", "record_no", F.posexplode("sprints").alias("pos", "s")).where(
        F.col("s").isNotNull() & F.col("s.id").isNotNull()).select(
        "snapshot_ts", "record_no", "pos", F.col("s.id").alias("sprint_id"), F.col("s.name").alias("sprint_name"),
        F.col("s.state").alias("state"), F.col("s.start_ts").alias("start_ts"), F.col("s.end_ts").alias("end_ts"))


def sprint_rows(issues: DataFrame) -> DataFrame:
    """One row per sprint id, from its listing on the newest row (then record, then position)."""
    return keep_first(sprint_occurrences(issues), "sprint_id",
                      [F.col("snapshot_ts").desc(), F.col("record_no").asc(), F.col("pos").asc()])


def recent_sprints(issues: DataFrame, n_before: int = RECENT_BEFORE_ACTIVE, future: bool = False) -> DataFrame:
    """Active sprints plus the ``n_before`` latest-starting sprints before the earliest active start.

    Sprint states are those of :func:`sprint_rows`. Fewer earlier sprints are used when fewer
    exist; equal starts are ordered by sprint id. ``future`` adds the sprints that are still to come.
    """
    s = sprint_rows(issues).select("sprint_id", "state", "start_ts")
    active = s.where(F.col("state") == "active")
    first_active = active.agg(F.min("start_ts").alias("first_active"))
    before = s.crossJoin(F.broadcast(first_active)).where(F.col("start_ts") < F.col("first_active"))
    w = Window.orderBy(F.col("start_ts").desc(), F.col("sprint_id").desc())
    # The window runs over the sprints before the first active one, a list bounded by the
    # number of sprints (a few per board and month), never over a fact.
    earlier = before.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= n_before)
    running = s.where(F.col("state").isin("active", "future")) if future else active
    return running.select("sprint_id").unionByName(earlier.select("sprint_id")).distinct()


def issues_of_recent_sprints(issues: DataFrame) -> DataFrame:
    """Ids of the issues whose newest row lists a recent sprint first."""
    return issue_batch(issues).join(recent_sprints(issues), "sprint_id", "left_semi").select("issue_id")


def issue_dimension(issues: DataFrame, target: DataFrame | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Merge the newest row of every issue, then soft-delete vanished issues of recent sprints.

    An issue vanished when it has no row in the newest snapshot of the extract table; it is
    flagged deleted (with the load time) only when its sprint is a recent one. Deleted issues
    stay deleted even when they return.
    """
    batch = issue_batch(issues)
    merged = scd1_merge(target, batch, ["issue_id"], ISSUE_COLUMNS[1:], as_of, name="issue_dimension",
                        soft_delete=True, revive=False)
    newest = issues.agg(F.max("snapshot_ts").alias("__newest"))
    in_newest = issues.join(F.broadcast(newest), issues["snapshot_ts"] == F.col("__newest")).select("issue_id")
    # Recent sprints are the active ones plus a fixed number before them: a bounded list.
    recent = F.broadcast(recent_sprints(issues).select(F.col("sprint_id").alias("__recent")))
    vanished = (batch.select("issue_id", "sprint_id").join(in_newest, "issue_id", "left_anti")
                .join(recent, F.col("sprint_id") == F.col("__recent"))
                .select(F.col("issue_id").alias("__vanished")).distinct())
    out = merged.join(vanished, F.col("issue_id") == F.col("__vanished"), "left")
    newly = F.col("__vanished").isNotNull() & ~F.col("is_deleted")
    ts = F.lit(as_of).cast("timestamp")
    return (out.withColumn("delete_ts", F.when(newly, ts).otherwise(F.col("delete_ts")))
            .withColumn("_action", F.when(newly, F.lit("delete")).otherwise(F.col("_action")))
            .withColumn("is_deleted", F.col("is_deleted") | F.col("__vanished").isNotNull())
            .drop("__vanished"))


def sprint_dimension(issues: DataFrame) -> DataFrame:
    """Distinct sprints named on issues, with dates and a short display name."""
    s = sprint_rows(issues)
    out = s.select(
        F.col("sprint_id").cast("bigint"), "sprint_name", "state",
        date_key(F.to_date("start_ts")).alias("start_date_key"), date_key(F.to_date("end_ts")).alias("end_date_key"),
        short_sprint_name("sprint_name").alias("short_name"))
    return ensure_unknown_member(out, "sprint_id", {"sprint_name": UNKNOWN_TEXT, "state": UNKNOWN_TEXT,
                                                    "start_date_key": FIRST_START_KEY,
                                                    "end_date_key": FIRST_START_KEY, "short_name": ""})


def issue_type_dimension(issues: DataFrame) -> DataFrame:
    """Distinct issue types; per id the smallest name (trailing blanks removed, binary order)."""
    out = (issues.where(F.col("issue_type.id").isNotNull())
           .groupBy(F.col("issue_type.id").cast("bigint").alias("issue_type_id"))
           .agg(F.min(F.rtrim(F.col("issue_type.name"))).alias("issue_type_name")))
    return ensure_unknown_member(out, "issue_type_id", {"issue_type_name": UNKNOWN_TEXT})


def tracker_project_dimension(issues: DataFrame) -> DataFrame:
    """Tracker projects seen on issues, with the key of their newest row and their issue count."""
    keys = keep_first(issues.select("project_id", "snapshot_ts", "record_no", "project_key"), "project_id",
                      [F.col("snapshot_ts").desc(), F.col("record_no").asc()])
    counts = issues.groupBy("project_id").agg(F.count_distinct("issue_id").alias("issue_count"))
    out = keys.join(counts, "project_id").select(
        F.col("project_id").cast("bigint").alias("tracker_project_id"), "project_key",
        F.col("issue_count").cast("bigint"))
    return ensure_unknown_member(out, "tracker_project_id", {"project_key": UNKNOWN_TEXT, "issue_count": 0})


def listed_tracker_projects(extract: DataFrame) -> DataFrame:
    """The tracker's own project list: key, name and category of each project's first record."""
    first = keep_first(extract, "project_id", [F.col("record_no").asc()])
    return first.select(F.col("project_id").cast("bigint").alias("tracker_project_id"), "project_key", F.col("name").alias("project_name"),
                        F.coalesce("category.id", F.lit(UNKNOWN_ID)).cast("bigint").alias("category_id"))


def issue_effort_load(issues: DataFrame) -> DataFrame:
    """Estimate, spent and remaining seconds of issues planned in at least one sprint."""
    v = newest_issue_rows(issues).where(F.size("sprints") > 0)
    return v.select(
        F.col("issue_id").cast("bigint"),
        F.try_element_at("sprints", F.lit(1))["id"].cast("bigint").alias("sprint_id"),
        F.col("time_original_estimate").cast("bigint").alias("original_estimate"),
        F.col("time_spent").cast("bigint").alias("time_spent"),
        F.col("time_estimate").cast("bigint").alias("remaining"))


EFFORT_COLUMNS = ["issue_id", "sprint_id", "original_estimate", "time_spent", "remaining", "loaded_ts"]


def latest_sprints(known: DataFrame | None, extract: DataFrame) -> DataFrame:
    """``issue_id`` and ``sprint_id`` of every issue seen so far; those in ``extract`` take its value."""
    new = newest_issue_rows(extract).select("issue_id", F.try_element_at("sprints", F.lit(1))["id"].alias("sprint_id"))
    return new if known is None else known.join(new, "issue_id", "left_anti").unionByName(new)


def refresh_issue_effort(stored: DataFrame | None, extract: DataFrame, sprints: DataFrame) -> DataFrame:
    """The effort table after one extract: a full load at first, then only issues of recent and future sprints.

    ``sprints`` is the result of :func:`latest_sprints` with this extract included. Issues that moved into
    the scope, out of the extract or to another sprint in scope lose their old row.
    """
    loaded = F.broadcast(extract.agg(F.max("snapshot_ts").cast("timestamp").alias("loaded_ts")))
    batch = issue_effort_load(extract).crossJoin(loaded).select(*EFFORT_COLUMNS)
    if stored is None:
        return batch
    scope = recent_sprints(extract, future=True)
    return replace_scope(stored.select(*EFFORT_COLUMNS), batch.join(scope, "sprint_id", "left_semi").select(*EFFORT_COLUMNS),
                         sprints.join(scope, "sprint_id", "left_semi"), ["issue_id"])


def issue_ancestors(issue_dim: DataFrame) -> DataFrame:
    """Closure of the parent chain: each issue with itself (0), its parent (1) and so on.

    A chain follows parents that are known issues and stops before repeating a node, so cycles
    end. Chains may have any length.
    """
    known = issue_dim.select(F.col("issue_id").cast("bigint").alias("node"), F.col("parent_issue_id").cast("bigint").alias("above"))
    links = known.join(known.select(F.col("node").alias("above")), "above", "left_semi")
    return closure(known, links).select(F.col("node").alias("issue_id"), F.col("above").alias("ancestor_id"), "distance")


def project_of_issue_keys(bookings: DataFrame) -> DataFrame:
    """(issue key, project_id): per issue key (case and trailing blanks ignored) the project with
    the most bookings; ties go to the smaller project id."""
    counts = (bookings.groupBy(match_key("issue_key").alias("issue_key_m"), "project_id")
              .agg(F.count(F.lit(1)).alias("__n")))
    return keep_first(counts, "issue_key_m", [F.col("__n").desc(), F.col("project_id").asc()], total=False) \
        .select("issue_key_m", F.col("project_id").cast("bigint"))


def issue_project_inheritance(issue_dim: DataFrame, issue_projects: DataFrame) -> DataFrame:
    """Each issue's project: its own mapping if it is a root, else its direct parent's; else -1."""
    own = issue_dim.select("issue_id", "parent_issue_id", match_key("issue_key").alias("k"))
    own = own.join(issue_projects, own["k"] == issue_projects["issue_key_m"], "left") \
        .select("issue_id", "parent_issue_id", F.col("project_id").alias("own_project_id"))
    parents = own.select(F.col("issue_id").alias("__pid"), F.col("own_project_id").alias("__parent_project"))
    j = own.join(parents, own["parent_issue_id"] == parents["__pid"], "left")
    inherited = F.when(F.col("parent_issue_id") == UNKNOWN_ID, F.col("own_project_id")) \
        .otherwise(F.col("__parent_project"))
    return j.select("issue_id", "parent_issue_id",
                    F.coalesce("own_project_id", F.lit(UNKNOWN_ID)).cast("bigint").alias("own_project_id"),
                    F.coalesce(inherited, F.lit(UNKNOWN_ID)).cast("bigint").alias("project_id"))


def issue_costs(effort: DataFrame, issue_dim: DataFrame, issue_projects: DataFrame, users: DataFrame,
                rates: DataFrame) -> DataFrame:
    """Price each issue's estimate, spent and remaining minutes at the assignee's mean project rate.

    Minutes are seconds / 60 truncated (NULL as 0); each cost is (minutes integer-divided by 60)
    times the rate, so 90 minutes at 100 cost 100.
    """
    # Issues and their keys grow with the tracker, so they are never broadcast, however small their files are.
    e = effort.join(issue_dim.select("issue_id", "issue_key", "assignee_account").hint("merge"), "issue_id", "left")
    e = e.withColumn("k", match_key("issue_key"))
    e = e.join(issue_projects.hint("merge"), e["k"] == issue_projects["issue_key_m"], "left") \
        .withColumn("project_id", F.coalesce("project_id", F.lit(UNKNOWN_ID)).cast("bigint"))
    accounts = users.where(F.col("tracker_account") != MISSING_TEXT).where(F.col("person_id") != UNKNOWN_ID) \
        .select(F.col("tracker_account").alias("__acct"), F.col("person_id").alias("__person"))
    accounts = keep_first(accounts, "__acct", [F.col("__person").asc()], total=False)
    e = e.join(accounts, e["assignee_account"] == accounts["__acct"], "left") \
        .withColumn("person_id", F.coalesce("__person", F.lit(UNKNOWN_ID)).cast("bigint"))
    e = e.join(rates, ["person_id", "project_id"], "left")
    mins = {n: F.coalesce(seconds_to_whole_minutes(src), F.lit(0)).cast("bigint")
            for n, src in [("estimate", "original_estimate"), ("spent", "time_spent"), ("remaining", "remaining")]}

    def cost(m):
        return (F.floor(m / 60).cast("decimal(18,0)") * F.col("rate")).cast("decimal(18,4)")

    return e.select(
        "issue_id", "project_id", "person_id",
        mins["estimate"].alias("estimate_minutes"), mins["spent"].alias("spent_minutes"),
        mins["remaining"].alias("remaining_minutes"), F.col("rate").cast("decimal(13,4)").alias("rate"),
        cost(mins["estimate"]).alias("estimate_cost"), cost(mins["spent"]).alias("spent_cost"),
        cost(mins["remaining"]).alias("remaining_cost"))
