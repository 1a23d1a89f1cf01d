"""Planning jobs: planning-cube cells to plan facts, versioned plan history and daily spreads.

The plan arrives as weekly exports of cube cells. Every export is a full picture of the plan,
so the day-versioned history over past exports is computed in one pass with window functions
(no loop of loads): per key, consecutive exports with an unchanged sum form one version.
:func:`load_plan` then adds one export at a time to the stored history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import FIRST_START_KEY, OPEN_END_KEY, date_key, key_date, period_days
from starloom.functions.keys import UNKNOWN_ID, match_key
from starloom.functions.text import decode_ref
from starloom.operators.core import known_or_unknown
from starloom.operators.merge import last_load_day, scd2_merge
from starloom.plans.capacity import capacity_months
from starloom.plans.projects import project_by_number

# Cube labels: the billable flag's false value and the reserved state.
NOT_BILLABLE = "nicht fakturiert"
RESERVED = "Reserviert"
# Reference-code prefixes of deals and internal work.
DEAL_PREFIX = "de-"
INTERNAL_PREFIX = "in-"
# Project id given to plan rows of deals in the daily views.
DEAL_PROJECT = -2
HOURS_PER_DAY = 8

PLAN_KEY = ["project_id", "deal_id", "person_id", "start_date_key", "end_date_key", "billable", "reserved"]
PLAN_COLUMNS = ["project_id", "deal_id", "internal_id", "person_id", "start_date_key", "end_date_key", "billable",
                "reserved", "days"]


def resolve_cells(cells: DataFrame, projects: DataFrame, persons: DataFrame) -> DataFrame:
    """Cube cells with project, deal, internal and person ids, period bounds, flags and days."""
    nums = project_by_number(projects)
    c = cells.withColumn("__nk", match_key("ref_code"))
    c = c.join(nums, c["__nk"] == nums["number_key"], "left").drop("number_key", "__nk")
    c = c.withColumn("person_id", F.col("person_code").try_cast("bigint"))
    c = known_or_unknown(c, "person_id", persons, "person_id")
    first, last = period_days("period")
    return c.select(
        "export_date",
        F.coalesce(F.col("project_id"), F.lit(UNKNOWN_ID)).cast("bigint").alias("project_id"),
        F.coalesce(decode_ref("ref_code", DEAL_PREFIX), F.lit(UNKNOWN_ID)).cast("bigint").alias("deal_id"),
        F.coalesce(decode_ref("ref_code", INTERNAL_PREFIX), F.lit(UNKNOWN_ID)).cast("bigint").alias("internal_id"),
        F.col("person_id").cast("bigint"),
        date_key(first).alias("start_date_key"), date_key(last).alias("end_date_key"),
        (~F.col("billable_label").eqNullSafe(F.lit(NOT_BILLABLE))).alias("billable"),
        F.col("plan_state").eqNullSafe(F.lit(RESERVED)).alias("reserved"),
        F.col("value").cast("decimal(9,4)").alias("days"),
        "ref_code")


def plan_fact(cells: DataFrame, projects: DataFrame, persons: DataFrame) -> DataFrame:
    """The newest export as plan rows, one per cell."""
    newest = cells.agg(F.max("export_date").alias("__newest"))
    latest = cells.join(F.broadcast(newest), cells["export_date"] == F.col("__newest")).drop("__newest")
    return resolve_cells(latest, projects, persons).select(*PLAN_COLUMNS)


def plan_sums(cells: DataFrame, projects: DataFrame, persons: DataFrame) -> DataFrame:
    """Per export and key: summed days, without rows that match neither a project nor a deal."""
    r = resolve_cells(cells, projects, persons)
    r = r.where(~((F.col("project_id") == UNKNOWN_ID) & (F.col("deal_id") == UNKNOWN_ID)))
    return r.groupBy("export_date", *PLAN_KEY).agg(F.sum("days").cast("decimal(18,4)").alias("days"))


def plan_versions(sums: DataFrame, exports: DataFrame) -> DataFrame:
    """Day-versioned plan history over all exports in one pass.

    ``exports`` lists every ``export_date``, also of exports without any resolved row: those close
    all versions. Exports are loads in date order. The first load opens versions at 19000101; a later load
    opens a version on its date when a key is new, returns after a gap, or changes its sum,
    and closes the previous one the day before; a key missing from a load closes the day
    before that load (not before its own start). Versions still open end 99991231.
    """
    exports = exports.select("export_date").distinct()
    # Numbering the exports needs one ordered pass over the distinct export dates: one row per
    # export, a list that grows by one a week, never with the plan cells.
    w_all = Window.orderBy("export_date")
    exports = exports.select("export_date", F.row_number().over(w_all).alias("__i"),
                             F.lead("export_date").over(w_all).alias("__next_export"))
    n = exports.agg(F.max("__i").alias("__n"))
    ex = F.broadcast(exports.crossJoin(n))
    s = sums.join(ex, "export_date")
    wk = Window.partitionBy(*PLAN_KEY).orderBy("__i")
    prev_i = F.lag("__i").over(wk)
    prev_v = F.lag("days").over(wk)
    starts = (prev_i.isNull() | (prev_i != F.col("__i") - 1) | ~prev_v.eqNullSafe(F.col("days"))).cast("int")
    s = s.withColumn("__new", starts)
    s = s.withColumn("__version", F.sum("__new").over(wk.rowsBetween(Window.unboundedPreceding, 0)))
    v = s.groupBy(*PLAN_KEY, "__version").agg(
        F.min_by("export_date", "__i").alias("__first_export"), F.min("__i").alias("__first_i"),
        F.max_by("__next_export", "__i").alias("__after"), F.max("__i").alias("__last_i"),
        F.first("days").alias("days"), F.first("__n").alias("__n"))
    row_start = F.when(F.col("__first_i") == 1, F.lit(FIRST_START_KEY)).otherwise(date_key("__first_export"))
    current = F.col("__last_i") == F.col("__n")
    row_end = F.when(current, F.lit(OPEN_END_KEY)).otherwise(
        F.greatest(date_key(F.date_sub("__after", 1)), row_start))
    return v.select(*PLAN_KEY, F.col("days").cast("decimal(18,4)").alias("days"),
                    row_start.cast("int").alias("row_start"), row_end.cast("int").alias("row_end"),
                    current.alias("is_current"), date_key("__first_export").alias("opened_on"),
                    F.when(~current, date_key("__after")).alias("closed_on"))


def load_plan(stored: DataFrame | None, sums: DataFrame, load_key: int) -> DataFrame:
    """The stored plan history after one export, ``load_key`` being its day (yyyyMMdd).

    A second load on a day replaces what the first one did. An export older than the last one loaded
    is an error.
    """
    last = last_load_day(stored) if stored is not None else None
    if last is not None and last > load_key:
        raise ValueError(f"plan export of {load_key} is older than the last one loaded, {last}")
    return scd2_merge(stored, sums, PLAN_KEY, "days", load_key)


def _spread(plan: DataFrame, capacity: DataFrame, ident: list[str]) -> DataFrame:
    """Plan rows with a period, one for each ``month`` (yyyyMM) with days that take a share.

    Bit ``d - 1`` of ``taken`` stands for day ``d``; ``capacity_days`` counts the person's capacity days in
    the whole period. A plan row without any keeps its start date. Months keep the join small, and the
    capacity side is never broadcast, as it grows with the staff.
    """
    start, end = F.col("start_date_key"), F.col("end_date_key")
    first, last = F.trunc(key_date(start), "month"), F.trunc(key_date(end), "month")
    months = F.when(key_date(start) <= key_date(end), F.sequence(first, last, F.expr("interval 1 month")))
    # Unlike explode, explode_outer adds no filter of its own, which would work out each period several times.
    p = plan.withColumn("__month", F.explode_outer(months)).where(F.col("__month").isNotNull())
    p = p.withColumn("month", F.floor(date_key("__month") / 100).cast("int")).drop("__month")
    starts, ends = F.col("month") == F.floor(start / 100), F.col("month") == F.floor(end / 100)
    period = _bit(F.when(ends, end % 100 + 1).otherwise(32)) - _bit(F.when(starts, start % 100).otherwise(1))
    p = p.join(capacity_months(capacity).hint("merge"), ["person_id", "month"], "left")
    p = p.withColumn("taken", F.coalesce("capacity_bits", F.lit(0)).bitwiseAND(period)).drop("capacity_bits")
    p = p.withColumn("capacity_days", F.sum(F.bit_count("taken")).over(Window.partitionBy(*ident)))
    return p.withColumn("taken", F.when((F.col("capacity_days") == 0) & starts, _bit(start % 100)).otherwise(F.col("taken"))) \
        .where(F.col("taken") != 0)


def _bit(day) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), (day - 1).cast("int"))


def _taken_days() -> Column:
    """Date keys of the days in ``taken``, as rows."""
    days = F.filter(F.sequence(F.lit(1), F.lit(31)), lambda d: F.getbit("taken", d - 1) == 1)
    return F.explode(F.transform(days, lambda d: F.col("month") * 100 + d))


def _plan_project() -> Column:
    return F.when(F.col("deal_id") != UNKNOWN_ID, F.lit(DEAL_PROJECT)).otherwise(F.col("project_id")).cast("bigint")


def _even_share():
    return F.col("days") / F.greatest("capacity_days", F.lit(1))


def daily_plan(plan_rows: DataFrame, capacity: DataFrame, rates: DataFrame) -> DataFrame:
    """Plan days spread evenly over the person's capacity days in each period, priced.

    A plan row without a capacity day in its period puts all its days on its start date. Deal
    rows get project -2. Cost is days * 8 * the person's mean rate on the project. Identical
    result rows appear once (identical plan rows give identical rows, so they are merged first).
    """
    plan = plan_rows.select(*PLAN_COLUMNS).distinct()
    rows = _spread(plan, capacity, PLAN_COLUMNS).withColumn("share", _even_share().cast("decimal(18,6)"))
    rows = rows.join(rates, ["person_id", "project_id"], "left")
    cost = F.round(F.col("share") * F.lit(HOURS_PER_DAY) * F.col("rate"), 4).cast("decimal(18,4)")
    rows = rows.groupBy(
        F.col("person_id").cast("bigint").alias("person_id"), _plan_project().alias("project_id"),
        F.col("deal_id").cast("bigint").alias("deal_id"), "month", "billable", "reserved", "share", cost.alias("cost")) \
        .agg(F.bit_or("taken").alias("taken"))
    return rows.select("person_id", "project_id", "deal_id", _taken_days().alias("date_key"), "billable", "reserved",
                       F.col("share").alias("days"), "cost")


def daily_plan_versions(versions: DataFrame, capacity: DataFrame) -> DataFrame:
    """Each plan version spread over the person's capacity days in its period (no fallback)."""
    spread = _spread(versions, capacity, PLAN_KEY + ["row_start"]).where(F.col("capacity_days") > 0)
    return spread.select(
        F.col("person_id").cast("bigint"), _plan_project().alias("project_id"),
        F.col("deal_id").cast("bigint"), _taken_days().alias("date_key"), "billable", "reserved",
        _even_share().cast("decimal(18,6)").alias("days"), "row_start", "row_end", "is_current")


def plan_accuracy(versions: DataFrame, capacity: DataFrame, bookings: DataFrame) -> DataFrame:
    """Planned and booked person-days per project, person and day.

    A past day shows the plan version that was valid on it; from the newest export on, the newest plan
    counts. Each version is spread over its whole period before its validity cuts it, so a change in
    the middle of a period moves only the days after it. Deals get project -2.
    """
    shares = _spread(versions, capacity, PLAN_KEY + ["row_start"]).withColumn("date_key", _taken_days()) \
        .where(F.col("date_key").between(F.col("row_start"), F.col("row_end")))
    planned = shares.select(_plan_project().alias("project_id"), "person_id", "date_key",
                            (F.col("days").cast("double") / F.greatest("capacity_days", F.lit(1))).alias("planned"), F.lit(0.0).alias("booked"))
    booked = bookings.select("project_id", "person_id", "date_key", F.lit(0.0).alias("planned"),
                             (F.col("minutes").cast("double") / (60 * HOURS_PER_DAY)).alias("booked"))
    return planned.unionByName(booked).groupBy("project_id", "person_id", "date_key").agg(
        F.coalesce(F.sum("planned"), F.lit(0.0)).alias("planned_days"), F.coalesce(F.sum("booked"), F.lit(0.0)).alias("booked_days"))


def failing_codes(cells: DataFrame, projects: DataFrame, persons: DataFrame) -> DataFrame:
    """(export_date, ref_code) where a cell's code resolves to neither a project nor a deal."""
    r = resolve_cells(cells, projects, persons)
    return r.where((F.col("project_id") == UNKNOWN_ID) & (F.col("deal_id") == UNKNOWN_ID)) \
        .select("export_date", "ref_code").distinct()


def unmapped_plan_codes(cells: DataFrame, projects: DataFrame, persons: DataFrame) -> DataFrame:
    """State after all exports of the error list of plan codes that resolve to nothing.

    An entry opens at a code's first failing export, closes at a later export where it does
    not fail and reopens when it fails again; it is open after the newest export exactly when
    the code fails there.
    """
    fails = failing_codes(cells, projects, persons)
    newest = cells.agg(F.max("export_date").alias("__newest"))
    agg = fails.groupBy("ref_code").agg(F.min("export_date").alias("first_failed"),
                                        F.max("export_date").alias("last_failed"))
    return agg.crossJoin(F.broadcast(newest)).select(
        "ref_code", (F.col("last_failed") == F.col("__newest")).alias("is_open"), "first_failed", "last_failed")


def upsert_errors(target: DataFrame | None, errors: DataFrame) -> DataFrame:
    """Error table upserted by code: codes in ``errors`` take their new state, others stay."""
    if target is None:
        return errors
    return target.select(*errors.columns).join(errors.select("ref_code"), "ref_code", "left_anti") \
        .unionByName(errors)


def track_unmapped(errors: DataFrame | None, failing: DataFrame, load_date, column: str = "ref_code") -> DataFrame:
    """The error list after one load: entries of ``failing`` open or reopen, all others close.

    ``errors`` holds ``column``, is_open, first_failed and last_failed. Repeating a load changes nothing.
    """
    d = F.lit(load_date).cast("date")
    f = failing.select(column).distinct().withColumn("__fails", F.lit(True))
    if errors is None:
        return f.select(column, F.lit(True).alias("is_open"), d.alias("first_failed"), d.alias("last_failed"))
    j = errors.join(f, column, "full")
    fails = F.coalesce(F.col("__fails"), F.lit(False))
    return j.select(
        column, fails.alias("is_open"),
        F.coalesce(F.col("first_failed"), d).alias("first_failed"),
        F.when(fails, d).otherwise(F.col("last_failed")).alias("last_failed"))
