"""Capacity, plan and bookings of each person side by side, week by week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import iso_week_label, key_date

HOURS_PER_DAY = 8


def staffing_balance(persons: DataFrame, capacity: DataFrame, plan_days: DataFrame, bookings: DataFrame) -> DataFrame:
    """Person-days per known person and ISO week; a week shows if any of the three has a row in it.

    Each source is summed per person and day key first, so only these sums meet.
    """

    def part(rows: DataFrame, **values) -> DataFrame:
        names = ("hours", "days", "minutes", "billable_minutes")
        sums = [F.sum(values[n]).cast("decimal(38,6)").alias(n) if n in values else F.lit(None).cast("decimal(38,6)").alias(n)
                for n in names]
        return rows.groupBy("person_id", "date_key").agg(F.count(F.lit(1)).alias("n"), *sums).drop("n")

    rows = (part(capacity, hours="hours").union(part(plan_days, days="days"))
            .union(part(bookings, minutes="minutes", billable_minutes=F.when(F.col("billable"), F.col("minutes")))))
    rows = rows.join(persons.select("person_id").distinct(), "person_id", "left_semi")

    def person_days(column: str, unit: int):
        return F.round(F.coalesce(F.sum(column), F.lit(0)) / unit, 4).cast("decimal(18,4)")

    weeks = rows.groupBy(F.col("person_id").cast("bigint").alias("person_id"), iso_week_label(key_date("date_key")).alias("week")).agg(
        person_days("hours", HOURS_PER_DAY).alias("capacity_days"), person_days("days", 1).alias("planned_days"),
        person_days("minutes", 60 * HOURS_PER_DAY).alias("booked_days"),
        person_days("billable_minutes", 60 * HOURS_PER_DAY).alias("billable_days"))
    return weeks.withColumn("free_days", (F.col("capacity_days") - F.col("planned_days")).cast("decimal(18,4)"))
