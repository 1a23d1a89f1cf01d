"""Capacity jobs: working hours per person and day, absences, holidays and weekly roll-ups.

Interval facts (work-pattern validity, absences) are expanded to days with ``sequence`` after
clamping to the reporting range, so an open end never explodes and no range join runs as a
nested loop. A person's intervals and absences meet before that, so the days are not shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_key, iso_week_label, iso_weekday, key_date, period_days
from starloom.operators.core import days_between, expand_days
from starloom.plans.people import WEEKDAYS, holiday_entries, live_absences, work_pattern_dimension

# Reporting range of daily capacity.
CAPACITY_FROM = dt.date(2022, 1, 1)
CAPACITY_TO = dt.date(2024, 12, 31)
# Hours in a person-day.
HOURS_PER_DAY = 8
# People whose days one task works out.
PEOPLE_PER_TASK = 500
# Unstaffed placeholder person of the plan.
PLACEHOLDER_PERSON = -2


def _weekday_minutes(pattern_cols=WEEKDAYS):
    return F.element_at(F.array(*[F.col(c) for c in pattern_cols]), iso_weekday("day").cast("int"))


def absent_days(absence_table: DataFrame, lower, upper) -> DataFrame:
    """(person_id, absent): the days covered by live absences of each known person; days can repeat."""
    a = live_absences(absence_table).where(F.col("person_id") != -1).select(
        "person_id", key_date("date_from_key").alias("s"), key_date("date_to_key").alias("e"))
    return a.groupBy("person_id").agg(F.flatten(F.collect_set(days_between("s", "e", lower, upper))).alias("absent"))


def daily_capacity(persons: DataFrame, calendars: DataFrame, holiday_lists: DataFrame,
                   absence_table: DataFrame, intervals: DataFrame,
                   lower=CAPACITY_FROM, upper=CAPACITY_TO) -> DataFrame:
    """Working hours per person and day: pattern weekdays minus regional holidays and absences.

    Hours are the weekday's minutes integer-divided by 60 (450 minutes give 7); zero-hour
    weekdays stay. Distinct (person, day, hours): overlapping intervals with different hours
    keep both rows.
    """
    iv = intervals.select("person_id", "calendar_id", key_date("start_date_key").alias("s"), key_date("end_date_key").alias("e"))
    iv = (iv.join(work_pattern_dimension(calendars).select("calendar_id", *WEEKDAYS), "calendar_id")
          .join(persons.select("person_id", "region"), "person_id", "left")
          .join(absent_days(absence_table, lower, upper).hint("merge"), "person_id", "left"))
    # A row here becomes hundreds of days, so its size says little: the people decide the number of tasks.
    iv = iv.repartition(max(1, -(-persons.count() // PEOPLE_PER_TASK)), "person_id")
    worked = F.array_except(days_between("s", "e", lower, upper), F.coalesce("absent", F.array().cast("array<date>")))
    days = iv.withColumn("day", F.explode(worked)).where(iso_weekday("day") <= 5)
    days = days.select("person_id", "region", date_key("day").alias("date_key"),
                       F.floor(_weekday_minutes() / 60).cast("decimal(12,2)").alias("hours"))
    holidays = holiday_entries(holiday_lists).select("region", "date_key").distinct()
    days = days.join(F.broadcast(holidays), ["region", "date_key"], "left_anti")
    return days.select("person_id", "date_key", "hours").distinct()


def capacity_months(capacity: DataFrame) -> DataFrame:
    """Capacity days of each person and month (yyyyMM): bit ``d - 1`` of ``capacity_bits`` stands for day ``d``."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("date_key") % 100 - 1)
    return capacity.groupBy("person_id", F.floor(F.col("date_key") / 100).cast("int").alias("month")).agg(
        F.bit_or(bit).alias("capacity_bits"))


def absence_days(absence_table: DataFrame, persons: DataFrame, holiday_lists: DataFrame,
                 intervals: DataFrame) -> DataFrame:
    """Workdays covered by each live absence of a known person, with the absence type.

    A day counts when it is Monday to Friday, lies in one of the person's work-pattern
    intervals (zero-hour weekdays included) and is no holiday of the person's region. Days are
    listed once per absence; overlapping absences list a day twice.
    """
    a = live_absences(absence_table).where(F.col("person_id") != -1).select(
        "person_id", "absence_type", key_date("date_from_key").alias("s"), key_date("date_to_key").alias("e"))
    days = expand_days(a, "s", "e", "day").where(iso_weekday("day") <= 5) \
        .withColumn("date_key", date_key("day"))
    iv = intervals.select(F.col("person_id").alias("iv_person"), F.col("start_date_key").alias("iv_s"),
                          F.col("end_date_key").alias("iv_e"))
    covered = days.join(iv, (days["person_id"] == iv["iv_person"])
                        & days["date_key"].between(iv["iv_s"], iv["iv_e"]), "left_semi")
    region = persons.select("person_id", "region")
    holidays = holiday_entries(holiday_lists).select("region", "date_key").distinct()
    covered = covered.join(region, "person_id", "left").join(holidays, ["region", "date_key"], "left_anti")
    return covered.select(F.col("person_id").cast("bigint"), "date_key", "absence_type")


def user_holidays(persons: DataFrame, holiday_lists: DataFrame) -> DataFrame:
    """Each person's holidays, by the person's region (all years of the lists)."""
    p = persons.where(F.col("region").isNotNull()).select("person_id", "region")
    return p.join(holiday_entries(holiday_lists), "region").select(
        F.col("person_id").cast("bigint"), "date_key", "holiday_name")


def capacity_weeks(capacity: DataFrame, years=(2023, 2024)) -> DataFrame:
    """Capacity person-days per person and ISO week for the given years."""
    d = key_date("date_key")
    rows = capacity.where((F.col("date_key") >= years[0] * 10000 + 101) & (F.col("date_key") <= years[1] * 10000 + 1231))
    return (rows.groupBy("person_id", iso_week_label(d).alias("week"))
            .agg((F.sum("hours") / F.lit(HOURS_PER_DAY)).cast("decimal(18,4)").alias("days")))


def team_capacity(persons: DataFrame, calendars: DataFrame, intervals: DataFrame,
                  teams: tuple[str, ...] | None = None) -> DataFrame:
    """Hours per person, pattern interval and weekday (1-5) for the core teams.

    Hours are the weekday's minutes integer-divided by 60. ``teams`` defaults to every team
    except the extended team (``Extern``). The unstaffed placeholder person gets one open
    interval of full days.
    """
    p = persons.where(F.col("team").isNotNull() & (F.col("team") != ""))
    p = p.where(F.col("team").isin(*teams)) if teams else p.where(F.col("team") != "Extern")
    iv = intervals.join(p.select("person_id"), "person_id", "left_semi")
    pat = work_pattern_dimension(calendars)
    j = iv.join(pat.select("calendar_id", *WEEKDAYS), "calendar_id")
    rows = j.select("person_id", "start_date_key", "end_date_key", F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("weekday"), F.col(d).alias("minutes")) for i, d in enumerate(WEEKDAYS)])))
    rows = rows.select("person_id", "start_date_key", "end_date_key", "weekday",
                       F.floor(F.col("minutes") / 60).cast("decimal(12,2)").alias("hours"))
    spark = rows.sparkSession
    placeholder = spark.createDataFrame(
        [(PLACEHOLDER_PERSON, 19000101, 99991231, wd) for wd in range(1, 6)],
        "person_id bigint, start_date_key int, end_date_key int, weekday int").withColumn(
        "hours", F.lit(HOURS_PER_DAY).cast("decimal(12,2)"))
    return rows.select(F.col("person_id").cast("bigint"), F.col("start_date_key").cast("int"),
                       F.col("end_date_key").cast("int"), F.col("weekday").cast("int"), "hours") \
        .unionByName(placeholder)


# --- extended team and yearly targets -----------------------------------------------------------

EXTERNAL_COLUMNS = ["person_code", "period", "date_key", "hours"]


def external_capacity(cells: DataFrame) -> DataFrame:
    """Hours of the extended team spread evenly over the Monday-to-Friday days of each period.

    ``cells`` holds (person_code, period, hours) with periods written as ``yyyy-Www``,
    ``yyyy-MM`` or ``yyyy-MM-dd``. Any other period, or one without a weekday, gives no days. Each
    cell is divided by its own number of weekdays, so periods that end on the same day never dilute
    each other. The spread is a per-row expression: no window, no shuffle.
    """
    first, last = period_days(F.trim("period"))
    weekdays = F.filter(F.sequence(first, last), lambda d: F.dayofweek(d).between(2, 6))
    c = cells.withColumn("__days", weekdays).where(F.size("__days") > 0)
    per_day = (F.col("hours").cast("decimal(18,4)") / F.size("__days")).cast("decimal(18,4)")
    return c.select("person_code", "period", F.explode("__days").alias("__day"), per_day.alias("hours")) \
        .select("person_code", "period", date_key("__day").alias("date_key"), "hours")


TARGET_COLUMNS = ["person_id", "year", "target_days", "workdays", "daily_target_hours"]


def yearly_targets(targets: DataFrame, capacity: DataFrame) -> DataFrame:
    """Workdays and daily target hours per person and year.

    Workdays are the distinct capacity days of the year (pattern weekdays, holidays and absences
    already removed); daily target hours are ``target_days / workdays * 8``, NULL when a person
    has no workday that year.
    """
    days = (capacity_months(capacity).groupBy("person_id", F.floor(F.col("month") / 100).cast("int").alias("year"))
            .agg(F.sum(F.bit_count("capacity_bits")).alias("workdays")))
    t = targets.join(days, ["person_id", "year"], "left")
    workdays = F.coalesce(F.col("workdays"), F.lit(0)).cast("int")
    hours = F.try_divide(F.col("target_days").cast("decimal(18,4)"), workdays) * F.lit(HOURS_PER_DAY)
    return t.select(F.col("person_id").cast("bigint"), F.col("year").cast("int"),
                    F.col("target_days").cast("decimal(18,4)"), workdays.alias("workdays"),
                    hours.cast("decimal(18,4)").alias("daily_target_hours"))
