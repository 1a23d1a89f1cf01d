"""Booking facts: PM bookings, tracker worklogs, their reconciliation and pricing."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starloom.functions.dates import date_as_written, date_key, iso_week_label, month_start
from starloom.functions.keys import MISSING_TEXT, UNKNOWN_ID, loose_key, match_key
from starloom.functions.text import cut, ms_to_minutes, seconds_to_whole_minutes
from starloom.operators.core import keep_first, known_or_unknown

DEFAULT_AS_OF = dt.date(2025, 1, 6)
# Bookings before this day belong to the archive.
ARCHIVE_BEFORE = dt.date(2023, 1, 1)
# Comment lengths kept by the regular booking fact and by the archive.
COMMENT_LEN = 255
ARCHIVE_COMMENT_LEN = 950


def current_bookings(bookings: DataFrame) -> DataFrame:
    """Newest version of every booking: greatest last_changed, then snapshot, then smallest record_no."""
    return keep_first(bookings, "work_time_id",
                      [F.col("last_changed").desc(), F.col("snapshot_ts").desc(), F.col("record_no").asc()])


def _custom_value(i: int):
    v = F.try_element_at(F.col("custom_values"), F.lit(i))
    return F.when(v.isNull() | (v == ""), F.lit(MISSING_TEXT)).otherwise(v)


def shape_bookings(current: DataFrame, projects: DataFrame, persons: DataFrame, comment_len: int) -> DataFrame:
    """Booking fact rows: minutes, known project and person (else -1), cut comment, issue key."""
    df = current.select(
        "work_time_id", "work_date", "duration_ms", "project_id", "task_id", "activity_id", "person_id",
        "billable", "comment", "last_changed", "custom_values")
    df = known_or_unknown(df, "project_id", projects, "project_id")
    df = known_or_unknown(df, "person_id", persons, "person_id")
    first, second, third = _custom_value(1), _custom_value(2), _custom_value(3)
    return df.select(
        F.col("work_time_id").cast("bigint").alias("work_time_id"),
        date_key("work_date").alias("date_key"),
        ms_to_minutes("duration_ms").cast("decimal(9,2)").alias("minutes"),
        F.col("project_id").cast("bigint").alias("project_id"),
        F.col("task_id").cast("bigint").alias("task_id"),
        F.col("activity_id").cast("bigint").alias("activity_id"),
        F.col("person_id").cast("bigint").alias("person_id"),
        F.col("billable"),
        cut("comment", comment_len).alias("comment"),
        F.col("last_changed").cast("timestamp").alias("last_changed"),
        first.alias("first_value"), second.alias("second_value"), third.alias("third_value"),
        F.when(first == MISSING_TEXT, third).otherwise(first).alias("issue_key"),
        F.col("work_date"),
    )


def pm_worklog_batch(bookings: DataFrame, projects: DataFrame, persons: DataFrame,
                     as_of: dt.date = DEFAULT_AS_OF, months: int | None = 2) -> DataFrame:
    """Bookings of the trailing reload window (from the first of the month ``months`` back).

    ``months=None`` gives all current bookings, without a window.
    """
    cur = current_bookings(bookings)
    if months is not None:
        start = F.lit(as_of).cast("date")
        cur = cur.where(F.col("work_date") >= month_start(start, months))
    return shape_bookings(cur, projects, persons, COMMENT_LEN).drop("work_date")


def window_start_key(months: int, as_of: dt.date = DEFAULT_AS_OF) -> int:
    """Date key of the first day of the month ``months`` months before ``as_of``."""
    y, m = divmod(as_of.year * 12 + as_of.month - 1 - months, 12)
    return y * 10000 + (m + 1) * 100 + 1


def pm_worklog_archive(bookings: DataFrame, projects: DataFrame, persons: DataFrame,
                       before: dt.date = ARCHIVE_BEFORE) -> DataFrame:
    """Archive of bookings dated before ``before``, with comments kept up to 950 characters."""
    cur = current_bookings(bookings).where(F.col("work_date") < F.lit(before))
    df = shape_bookings(cur, projects, persons, ARCHIVE_COMMENT_LEN)
    return df.select("work_time_id", "project_id", "issue_key", "task_id", "comment", "date_key", "person_id",
                     "last_changed", "minutes", "billable")


# A ``text`` field with its JSON string, at any depth. Quotes inside strings are escaped, so the
# pattern can't match there; possessive quantifiers keep long texts from overflowing the stack.
TEXT_FIELD = r'"text"\s*:\s*("(?:[^"\\]++|\\.)*+")'
# Another field than those of plain text nodes, or one that follows a node's list of children. In such a
# document the first text field need not belong to the first node with text.
OTHER_FIELD = r'"(?!(?:type|text|content|version)"\s*:)(?:[^"\\]++|\\.)*+"\s*:|\]\s*,\s*"'


@F.pandas_udf(StringType())
def walked_text(docs: pd.Series) -> pd.Series:
    """Text of the first node that has any: a node comes before its children, these in their order."""
    def first(doc: str | None) -> str | None:
        stack = [json.loads(doc)] if doc is not None else []
        while stack:
            node = stack.pop()
            if isinstance(node, dict):
                if isinstance(node.get("text"), str):
                    return node["text"]
                node = node.get("content")
            if isinstance(node, list):
                stack += reversed(node)
        return None

    return docs.map(first, na_action="ignore").astype(object)


def first_comment_text(doc_col: str) -> tuple:
    """(comment, state) of a rich-text comment document.

    ``ok``: the first node carrying text in a depth-first walk; ``none``: no such node or no
    document (comment ``N/A``); ``malformed``: the text is not JSON (comment NULL). Only documents
    with mentions, links and the like are walked in Python.
    """
    doc = F.col(doc_col)
    valid = F.try_parse_json(doc).isNotNull()
    rich = valid & doc.rlike(OTHER_FIELD)
    found = F.nullif(F.regexp_extract(doc, TEXT_FIELD, 1), F.lit(""))
    plain = F.from_json(F.concat(F.lit("["), found, F.lit("]")), "array<string>")[0]
    first = F.when(rich, walked_text(F.when(rich, doc))).otherwise(plain)
    state = (F.when(doc.isNull(), F.lit("none"))
             .when(~valid, F.lit("malformed"))
             .when(first.isNull(), F.lit("none"))
             .otherwise(F.lit("ok")))
    comment = (F.when(state == "ok", first)
               .when(state == "none", F.lit(MISSING_TEXT)))
    return comment, state


def newest_issues(issues: DataFrame) -> DataFrame:
    """Newest row of every issue: greatest snapshot, then smallest record_no."""
    return keep_first(issues, "issue_id", [F.col("snapshot_ts").desc(), F.col("record_no").asc()])


def tracker_worklog_load(worklogs: DataFrame, issues: DataFrame) -> DataFrame:
    """Tracker worklogs in whole minutes with the first text of each comment tree."""
    wl = keep_first(worklogs, "worklog_id", [F.col("snapshot_ts").desc(), F.col("record_no").asc()])
    keys = newest_issues(issues.select("issue_id", "snapshot_ts", "record_no", "issue_key")) \
        .select(F.col("issue_id").alias("__iid"), F.col("issue_key"))
    # Issues grow with the tracker, so they are never broadcast, however small their files are.
    wl = wl.join(keys.hint("merge"), wl["issue_id"] == keys["__iid"], "left")
    comment, state = first_comment_text("comment_doc")
    return wl.select(
        F.col("worklog_id").cast("bigint"),
        F.col("issue_id").cast("bigint"),
        F.coalesce(F.col("issue_key"), F.lit(MISSING_TEXT)).alias("issue_key"),
        seconds_to_whole_minutes("time_spent_seconds").cast("int").alias("minutes"),
        comment.alias("comment"),
        state.alias("comment_state"),
        date_key(date_as_written("started")).alias("date_key"),
        F.coalesce(F.col("author_account"), F.lit(MISSING_TEXT)).alias("author_account"),
        F.col("author_email"),
    )


def unique_email_persons(persons: DataFrame) -> DataFrame:
    """(email key, person_id) for e-mails held by exactly one person; shared mailboxes drop out."""
    return (persons.where(F.col("email").isNotNull())
            .groupBy(match_key("email").alias("email_key"))
            .agg(F.count(F.lit(1)).alias("__n"), F.min("person_id").alias("person_id"))
            .where(F.col("__n") == 1).drop("__n"))


def reconcile(pm_rows: DataFrame, tracker_rows: DataFrame, persons: DataFrame,
              pm_extra: tuple[str, ...] = ()) -> DataFrame:
    """PM bookings and tracker worklogs side by side per issue, person, day and comment.

    Each side is summed first. The PM side keeps ``billable`` in its grain, so one tracker group
    may pair with several PM groups; ``match_count`` is the number of tracker groups a PM
    group pairs with (0 for unpaired groups). Matching ignores case, surrounding blanks and the
    difference between NULL and empty text. ``pm_extra`` adds PM columns (such as the project)
    to the PM grain and carries them to the result.
    """
    pm = (pm_rows.groupBy("issue_key", "person_id", "date_key", "comment", "billable", *pm_extra)
          .agg(F.sum("minutes").cast("decimal(18,2)").alias("pm_minutes")))
    emails = unique_email_persons(persons)
    tr = tracker_rows.withColumn("__ek", match_key("author_email"))
    tr = tr.join(emails, tr["__ek"] == emails["email_key"], "left") \
        .withColumn("person", F.coalesce(F.col("person_id"), F.lit(UNKNOWN_ID)).cast("bigint"))
    tr = (tr.groupBy("issue_key", "person", "date_key", "comment")
          .agg(F.sum("minutes").cast("decimal(18,2)").alias("tracker_minutes")))

    pm = pm.select(
        F.col("issue_key").alias("pm_issue_key"), F.col("person_id").alias("pm_person_id"),
        F.col("date_key").alias("pm_date_key"), F.col("comment").alias("pm_comment"),
        "billable", "pm_minutes", *pm_extra,
        loose_key("issue_key").alias("k_issue"), F.col("person_id").alias("k_person"),
        F.col("date_key").alias("k_date"), loose_key("comment").alias("k_comment"))
    tr = tr.select(
        F.col("issue_key").alias("tracker_issue_key"), F.col("person").alias("tracker_person_id"),
        F.col("date_key").alias("tracker_date_key"), F.col("comment").alias("tracker_comment"),
        "tracker_minutes",
        loose_key("issue_key").alias("t_issue"), F.col("person").alias("t_person"),
        F.col("date_key").alias("t_date"), loose_key("comment").alias("t_comment"))
    w = Window.partitionBy("t_issue", "t_person", "t_date", "t_comment")
    tr = tr.withColumn("__n_tracker", F.count(F.lit(1)).over(w))
    cond = ((pm["k_issue"] == tr["t_issue"]) & pm["k_person"].eqNullSafe(tr["t_person"])
            & pm["k_date"].eqNullSafe(tr["t_date"]) & (pm["k_comment"] == tr["t_comment"]))
    j = pm.join(tr, cond, "full")
    has_pm = F.col("k_issue").isNotNull()
    has_tr = F.col("t_issue").isNotNull()
    return j.select(
        "pm_issue_key", F.col("pm_person_id").cast("bigint"), F.col("pm_date_key").cast("int"), "pm_comment",
        "billable", "pm_minutes",
        "tracker_issue_key", F.col("tracker_person_id").cast("bigint"), F.col("tracker_date_key").cast("int"),
        "tracker_comment", "tracker_minutes",
        F.when(has_pm & has_tr, F.lit("matched")).when(has_pm, F.lit("pm_only"))
        .otherwise(F.lit("tracker_only")).alias("state"),
        F.when(has_pm & has_tr, F.col("__n_tracker")).otherwise(F.lit(0)).cast("bigint").alias("match_count"),
        *pm_extra,
    )


def unmatched_worklogs(reconciled: DataFrame) -> DataFrame:
    """Tracker worklogs without a booking, and whether an unmatched booking differs only in day, issue or comment.

    ``reconciled`` is the result of :func:`reconcile`. The unknown person equals nobody.
    """
    def side(prefix: str, state: str) -> DataFrame:
        return reconciled.where(F.col("state") == state).select(
            F.col(f"{prefix}_person_id").alias("person_id"), F.col(f"{prefix}_date_key").alias("date_key"),
            loose_key(f"{prefix}_issue_key").alias("issue_key"), loose_key(f"{prefix}_comment").alias("comment"),
            F.col(f"{prefix}_minutes").alias("minutes"))

    key = ["person_id", "date_key", "issue_key", "comment"]
    rows = side("tracker", "tracker_only").groupBy(*key).agg(F.sum("minutes").cast("decimal(18,2)").alias("minutes"))
    bookings = side("pm", "pm_only").where(F.col("person_id") != UNKNOWN_ID)
    for name, left_out in (("other_day", "date_key"), ("other_issue", "issue_key"), ("other_comment", "comment")):
        same = [c for c in key if c != left_out]
        hits = bookings.select(*[F.col(c).alias(f"__{c}") for c in same]).distinct().withColumn("__hit", F.lit(True))
        match = F.lit(True)
        for c in same:
            match &= F.col(c).eqNullSafe(F.col(f"__{c}"))
        # The hits grow with the bookings, so they are never broadcast, however small their files are.
        rows = rows.join(hits.hint("merge"), match, "left").withColumn(name, F.coalesce("__hit", F.lit(False))).drop("__hit", *[f"__{c}" for c in same])
    return rows


def with_issue_project(reconciled: DataFrame, issue_projects: DataFrame) -> DataFrame:
    """Add ``__issue_project``, the project that books most on the issue key, to tracker-only rows.

    All other rows look nothing up. They are spread by their own values, as one task would get them all
    if they were sent by their missing key.
    """
    spread = F.hash("pm_issue_key", "pm_person_id", "pm_date_key").cast("string")
    key = F.when(F.col("state") == "tracker_only", F.concat(F.lit("="), match_key("tracker_issue_key"))).otherwise(spread)
    found = issue_projects.select(F.concat(F.lit("="), "issue_key_m").alias("__k"), F.col("project_id").alias("__issue_project"))
    return reconciled.withColumn("__k", key).join(found, "__k", "left").drop("__k")


def priced_worklog(pm_rows: DataFrame, tracker_rows: DataFrame, persons: DataFrame, archive: DataFrame,
                   issue_projects: DataFrame, rates: DataFrame) -> DataFrame:
    """Reconciled bookings plus the archive, priced at the person's mean rate on the project.

    PM values win where present. Tracker-only rows take the project that books most on their
    issue key. Cost is PM minutes / 60 times the rate (NULL for tracker-only rows or without a
    rate). Identical result rows appear once, as a set union does.
    """
    r = reconcile(pm_rows, tracker_rows, persons, pm_extra=("project_id",))
    r = with_issue_project(r, issue_projects)
    rec = r.select(
        F.coalesce("pm_person_id", "tracker_person_id").alias("person_id"),
        F.when(F.col("state") == "tracker_only", F.coalesce("__issue_project", F.lit(UNKNOWN_ID)))
        .otherwise(F.col("project_id")).cast("bigint").alias("project_id"),
        F.coalesce("pm_date_key", "tracker_date_key").alias("date_key"),
        F.coalesce("pm_issue_key", "tracker_issue_key").alias("issue_key"),
        "billable",
        F.coalesce("pm_minutes", "tracker_minutes").cast("decimal(18,2)").alias("minutes"),
        F.col("pm_minutes").cast("decimal(18,2)").alias("__pm_minutes"),
        F.col("state").alias("source"))
    arc = archive.select(
        "person_id", "project_id", "date_key", "issue_key", "billable",
        F.col("minutes").cast("decimal(18,2)").alias("minutes"),
        F.col("minutes").cast("decimal(18,2)").alias("__pm_minutes"), F.lit("archive").alias("source"))
    rows = rec.unionByName(arc).join(rates, ["person_id", "project_id"], "left")
    # Multiply before dividing: minutes / 60 alone keeps only six decimals, which can move the
    # rounded fourth decimal of the cost.
    cost = F.round(F.col("__pm_minutes") * F.col("rate") / F.lit(60), 4).cast("decimal(18,4)")
    return rows.select("person_id", "project_id", "date_key", "issue_key", "billable", "minutes",
                       F.col("rate").cast("decimal(13,4)").alias("rate"), cost.alias("cost"), "source").distinct()


def worked_days(pm_rows: DataFrame, open_project_ids: DataFrame) -> DataFrame:
    """PM person-days per open project, known person, day and billable flag."""
    rows = pm_rows.where(F.col("person_id") != UNKNOWN_ID).join(open_project_ids.select("project_id"), "project_id",
                                                                "left_semi")
    return (rows.groupBy("project_id", "person_id", "date_key", "billable")
            .agg((F.sum("minutes").cast("double") / 60.0 / 8.0).alias("days")))


def worked_weeks(days: DataFrame) -> DataFrame:
    """Worked person-days per open project, person, ISO week and billable flag."""
    d = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    return (days.groupBy("project_id", "person_id", iso_week_label(d).alias("week"), "billable")
            .agg(F.sum("days").alias("days")))
