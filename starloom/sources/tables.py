"""Source tables: the raw extracts, read with declared columns from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Declared columns of every raw extract. Reading selects exactly these, so the scan's
# ReadSchema holds only what a job uses after Catalyst prunes further.
SOURCE_COLUMNS: dict[str, list[str]] = {
    "pm_bookings": ["work_time_id", "snapshot_ts", "record_no", "person_id", "project_id", "task_id",
                    "activity_id", "work_date", "duration_ms", "comment", "billable", "last_changed",
                    "custom_values"],
    "tracker_worklogs": ["worklog_id", "snapshot_ts", "record_no", "issue_id", "author_account",
                         "author_email", "started", "time_spent_seconds", "comment_doc"],
    "tracker_issues": ["issue_id", "snapshot_ts", "record_no", "issue_key", "summary", "issue_type",
                       "project_id", "project_key", "assignee_account", "parent_id", "sprints",
                       "time_original_estimate", "time_spent", "time_estimate"],
    "pm_projects": ["project_id", "record_no", "number", "name", "start_date", "end_date", "leader_id",
                    "status_id", "client_ids", "custom_fields"],
    "pm_persons": ["person_id", "initials", "first_name", "last_name", "email", "date_of_leaving",
                   "calendars", "team", "region"],
    "work_calendars": ["calendar_id", "name", "duration_ms", "days"],
    "holiday_lists": ["region", "year", "entries"],
    "assignments": ["resource_id", "person_id", "project_id", "role_id", "role_name", "external_rate",
                    "travel_rate"],
    "absences": ["name", "mail", "absence_type", "start_date", "end_date"],
    "plan_cells": ["export_date", "period", "ref_code", "person_code", "billable_label", "plan_state", "value"],
    "ledger_lines": ["file_name", "line1", "label", "account", "sign", "line2", "line_label", "value",
                     "value2", "value3", "value4", "function_key"],
    "invoices": ["invoice_id", "invoice_number", "invoice_date", "state_id", "amount", "project_number",
                 "period_from", "period_to", "hours_accountable", "hours_not_accountable",
                 "hours_travel_accountable", "hours_travel_not_accountable"],
    "project_tasks": ["task_id", "snapshot_ts", "record_no", "project_id", "description", "parent_id",
                      "work_actual_minutes", "work_actual_days", "work_planned_minutes", "work_planned_days",
                      "work_estimated_minutes", "work_estimated_days", "budget_values"],
    "tracker_projects": ["project_id", "snapshot_ts", "record_no", "project_key", "name", "category"],
    "tracker_users": ["account_id", "snapshot_ts", "record_no", "display_name", "email"],
    "cube_days": ["cube_id", "day"],
}


def table_path(root: str, name: str) -> str:
    """Location of a table below ``root``: ``name.parquet`` (file or folder) or a plain folder."""
    candidate = os.path.join(root, f"{name}.parquet")
    if os.path.exists(candidate) or "://" in root:
        return candidate
    return os.path.join(root, name)


class SourceTables:
    """Lazy access to the raw extracts below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}
        self._derived: dict[str, DataFrame] = {}

    def __call__(self, name: str) -> DataFrame:
        return self.read(name)

    def once(self, key: str, build) -> DataFrame:
        """A derived table built at most once for this set of extracts (``build()`` on first use)."""
        if key not in self._derived:
            self._derived[key] = build()
        return self._derived[key]

    def read(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = self.spark.read.parquet(table_path(self.root, name))
            cols = SOURCE_COLUMNS.get(name)
            if cols:
                df = df.select(*cols)
            self._cache[name] = df
        return self._cache[name]
