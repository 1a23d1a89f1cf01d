"""People jobs: staff and user dimensions, work patterns, holidays and absences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import OPEN_END_KEY, date_key, parse_iso_date
from starloom.functions.keys import MISSING_TEXT, UNKNOWN_ID, UNKNOWN_TEXT, match_key, or_missing
from starloom.functions.text import ms_to_minutes
from starloom.operators.core import keep_first
from starloom.operators.merge import ensure_unknown_member, scd1_merge

DEFAULT_AS_OF = dt.date(2025, 1, 6)
WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday"]
# Time zone of the PM system's calendar validity timestamps.
PM_TIME_ZONE = "Europe/Berlin"
# Absences are flagged deleted only from one year before the load, and never before this day.
ABSENCE_DELETE_FLOOR = dt.date(2024, 1, 1)


# --- person dimension ---------------------------------------------------------------------------

PERSON_COLUMNS = ["person_id", "initials", "first_name", "last_name", "email", "leave_date_key", "is_active"]


def person_batch(persons: DataFrame) -> DataFrame:
    """PM staff rows: missing or empty text as ``N/A``, leave date as a key."""
    leave = date_key(parse_iso_date("date_of_leaving"))
    return persons.select(
        F.col("person_id").cast("bigint"),
        or_missing("initials").alias("initials"), or_missing("first_name").alias("first_name"),
        or_missing("last_name").alias("last_name"), or_missing("email").alias("email"),
        leave.alias("leave_date_key"), leave.isNull().alias("is_active"))


def person_dimension(persons: DataFrame, target: DataFrame | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Merge staff into the person dimension (surrogate keys kept) and ensure the unknown member."""
    batch = person_batch(persons)
    merged = scd1_merge(target, batch, ["person_id"], PERSON_COLUMNS[1:], as_of, name="person_dimension")
    return ensure_unknown_member(merged, "person_id", {
        "leave_date_key": None, "is_active": False, "initials": UNKNOWN_TEXT, "first_name": UNKNOWN_TEXT,
        "last_name": UNKNOWN_TEXT, "email": UNKNOWN_TEXT, "sk": UNKNOWN_ID, "_action": "keep",
        "hash_key": None, "hash_value": None, "insert_ts": None, "update_ts": None})


def active_people(persons: DataFrame) -> DataFrame:
    """Staff without a leave date (empty or missing ``date_of_leaving``)."""
    return persons.where(F.coalesce(F.trim("date_of_leaving"), F.lit("")) == "")


# --- user dimension -----------------------------------------------------------------------------

def tracker_users(worklogs: DataFrame) -> DataFrame:
    """Distinct tracker accounts with the e-mail of their earliest worklog that has one."""
    rows = worklogs.where(F.col("author_account").isNotNull())
    accounts = rows.select("author_account").distinct()
    mails = (rows.where(F.col("author_email").isNotNull())
             .groupBy("author_account")
             .agg(F.min_by("author_email", F.struct("worklog_id", "author_email")).alias("author_email")))
    return accounts.join(mails, "author_account", "left")


def user_dimension(persons: DataFrame, worklogs: DataFrame) -> DataFrame:
    """One person list across PM staff and tracker accounts, matched by e-mail.

    E-mails compare without case and trailing blanks. An e-mail held by several PM persons is a
    shared mailbox and matches nothing. A PM person matches every tracker account with its
    e-mail; unmatched accounts get person -1, persons without an account get ``N/A``.
    """
    pm = persons.select("person_id", match_key("email").alias("ek"))
    shared = pm.where(F.col("ek").isNotNull()).groupBy("ek").agg(F.count(F.lit(1)).alias("n"))
    pm = pm.join(shared, "ek", "left").withColumn(
        "mk", F.when(F.col("n") == 1, F.col("ek"))).drop("n")
    tr = tracker_users(worklogs).select("author_account", match_key("author_email").alias("tk"))
    j = pm.join(tr, pm["mk"] == tr["tk"], "full")
    out = j.select(
        F.coalesce(F.col("person_id"), F.lit(UNKNOWN_ID)).cast("bigint").alias("person_id"),
        F.coalesce(F.col("author_account"), F.lit(MISSING_TEXT)).alias("tracker_account"),
        F.coalesce(F.when(F.col("person_id").isNotNull(), F.col("ek")).otherwise(F.col("tk")),
                   F.lit(MISSING_TEXT)).alias("email"))
    return ensure_unknown_member(out, ["person_id", "tracker_account"],
                                 {"tracker_account": UNKNOWN_TEXT, "email": UNKNOWN_TEXT})


def unique_person_by_email(persons: DataFrame) -> DataFrame:
    """(email key, person_id) for e-mails of exactly one PM person."""
    return (persons.where(F.col("email").isNotNull())
            .groupBy(match_key("email").alias("email_key"))
            .agg(F.count(F.lit(1)).alias("__n"), F.min("person_id").alias("person_id"))
            .where(F.col("__n") == 1).drop("__n"))


# --- work patterns ------------------------------------------------------------------------------

def work_pattern_dimension(calendars: DataFrame) -> DataFrame:
    """Minutes per weekday of each work calendar (Monday to Friday; other day names ignored)."""
    days = calendars.select("calendar_id", F.explode_outer("days").alias("d"))
    sums = [F.sum(F.when(F.lower(F.trim(F.col("d.day_name"))) == day, F.col("d.duration_ms"))).alias(day)
            for day in WEEKDAYS]
    per_day = days.groupBy("calendar_id").agg(*sums)
    base = calendars.select("calendar_id", F.col("name").alias("calendar_name"), "duration_ms")
    out = base.join(per_day, "calendar_id", "left")
    return out.select(
        F.col("calendar_id").cast("bigint"), "calendar_name",
        ms_to_minutes("duration_ms").cast("decimal(12,2)").alias("weekly_minutes"),
        *[F.coalesce(ms_to_minutes(day, 0), F.lit(0)).cast("int").alias(day) for day in WEEKDAYS])


def _berlin_date(ms_col: str):
    # Epoch milliseconds as a UTC wall clock (no session time zone involved), then Berlin time.
    utc = F.timestamp_add("MILLISECOND", F.col(ms_col), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(PM_TIME_ZONE), utc))


def work_pattern_assignment(persons: DataFrame) -> DataFrame:
    """Closed validity intervals of each person's work calendars.

    Per person and start day only the calendar listed last stays; each interval ends the day
    before the next start; the last ends on the leave date, else stays open (99991231).
    """
    rows = persons.select("person_id", "date_of_leaving", F.posexplode("calendars").alias("pos", "c"))
    rows = rows.select("person_id", "date_of_leaving", "pos", F.col("c.calendar_id").alias("calendar_id"),
                       _berlin_date("c.valid_from_ms").alias("start"))
    rows = keep_first(rows, ["person_id", "start"], [F.col("pos").desc()], total=False)
    leave = parse_iso_date("date_of_leaving")
    w = Window.partitionBy("person_id").orderBy("start")
    end = F.date_sub(F.lead("start").over(w), 1)
    return rows.select(
        F.col("person_id").cast("bigint"), F.col("calendar_id").cast("bigint"),
        date_key("start").alias("start_date_key"),
        F.coalesce(date_key(end), date_key(leave), F.lit(OPEN_END_KEY)).cast("int").alias("end_date_key"),
        date_key(leave).alias("leave_date_key"))


# --- holidays -----------------------------------------------------------------------------------

def holiday_entries(holiday_lists: DataFrame, years: tuple[int, int] | None = None) -> DataFrame:
    """Distinct (region, holiday_name, date_key) of the lists, optionally for a span of years."""
    src = holiday_lists
    if years is not None:
        src = src.where(F.col("year").between(years[0], years[1]))
    e = src.select("region", F.explode("entries").alias("e"))
    day = parse_iso_date(F.col("e.datum"))
    return (e.select("region", F.col("e.name").alias("holiday_name"), date_key(day).alias("date_key"))
            .where(F.col("date_key").isNotNull()).distinct())


def holiday_dimension(holiday_lists: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Holidays of the load year and the two before, one row per region, name and day."""
    return holiday_entries(holiday_lists, (as_of.year - 2, as_of.year))


# --- absences -----------------------------------------------------------------------------------

ABSENCE_COLUMNS = ["email", "person_id", "absence_type", "date_from_key", "date_to_key", "state", "is_deleted"]


def absence_rows(absences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined) HR absence rows; valid rows have two dates with end not before start."""
    start = parse_iso_date("start_date")
    end = parse_iso_date("end_date")
    ok = start.isNotNull() & end.isNotNull() & (end >= start)
    tagged = absences.withColumn("__ok", F.coalesce(ok, F.lit(False)))
    return (tagged.where("__ok").drop("__ok").withColumn("__start", start).withColumn("__end", end),
            tagged.where(~F.col("__ok")).drop("__ok"))


def absence_batch(absences: DataFrame, persons: DataFrame) -> DataFrame:
    """One absence per e-mail (case and trailing blanks ignored), start and end."""
    valid, _ = absence_rows(absences)
    grouped = (valid.groupBy(match_key("mail").alias("email"), "__start", "__end")
               .agg(F.min("absence_type").alias("absence_type")))
    emails = unique_person_by_email(persons)
    j = grouped.join(emails, grouped["email"] == emails["email_key"], "left")
    return j.select(
        "email", F.coalesce(F.col("person_id"), F.lit(UNKNOWN_ID)).cast("bigint").alias("person_id"),
        "absence_type", date_key("__start").alias("date_from_key"), date_key("__end").alias("date_to_key"),
        F.lit("released").alias("state"), F.lit(False).alias("is_deleted"))


def absence_window_start(as_of: dt.date) -> dt.date:
    """Start of the absence reload window: the later of one year back and the floor day."""
    try:
        year_back = as_of.replace(year=as_of.year - 1)
    except ValueError:
        year_back = as_of.replace(year=as_of.year - 1, day=28)
    return max(year_back, ABSENCE_DELETE_FLOOR)


def absence_load(absences: DataFrame, persons: DataFrame, target: DataFrame | None = None,
                 as_of: dt.date = DEFAULT_AS_OF, load_time: dt.datetime | None = None) -> DataFrame:
    """Merge HR absences by e-mail, start and end; ``as_of`` sets the reload window.

    Stored absences starting inside the reload window that are missing from the export are
    flagged deleted; deleted absences that return are revived.
    """
    batch = absence_batch(absences, persons).drop("is_deleted")
    start_key = int(absence_window_start(as_of).strftime("%Y%m%d"))
    merged = scd1_merge(target, batch, ["email", "date_from_key", "date_to_key"],
                        ["person_id", "absence_type", "state"], load_time or as_of, sk=None, name="absence_load",
                        soft_delete=True, delete_missing=True,
                        delete_scope=lambda c: c("date_from_key") >= F.lit(start_key), revive=True)
    return merged


def live_absences(absence_table: DataFrame) -> DataFrame:
    return absence_table.where(~F.coalesce(F.col("is_deleted"), F.lit(False)))


def plan_users(persons: DataFrame) -> DataFrame:
    """People with a team, plus the unstaffed placeholder (-2, ``NN``)."""
    staff = persons.where(F.col("team").isNotNull() & (F.col("team") != "")).select(
        F.col("person_id").cast("bigint"), "initials", "team")
    placeholder = staff.sparkSession.createDataFrame([(-2, "NN", MISSING_TEXT)], staff.schema)
    return staff.unionByName(placeholder)
