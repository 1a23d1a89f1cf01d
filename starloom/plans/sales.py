"""Id-and-name lists, customers and sales deals.

* State lists (absence types, invoice states, project states) arrive as (id, name) records in
  document order; each id keeps its first record, names are trimmed and cut, and the lists are
  merged by id. Invoice and project states carry the ``-1`` unknown member.
* Customers keep their first record per id, names cut to 255, with a short name (text before
  the first comma); the firm itself and the synthetic "Deals" customer are added as members.
* Deals arrive as versions from every CRM export. Only open versions (status 0) are considered
  *before* the newest one is taken, so a deal that closed keeps its last open version. State
  and customer are looked up by id with ``-1`` for misses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import UNKNOWN_ID, UNKNOWN_TEXT
from starloom.functions.text import cut, short_customer_name
from starloom.operators.core import add_member_unless_present, keep_first, known_or_unknown
from starloom.operators.merge import ensure_unknown_member, scd1_merge

DEFAULT_AS_OF = dt.date(2025, 1, 6)
NAME_LEN = 255
# State lists loaded as dimensions, and whether each carries the -1 unknown member.
STATE_LISTS = {"absence_type": False, "invoice_state": True, "project_state": True}
# Synthetic customer and project of planned deals.
DEALS_ID = -2
DEALS_NAME = "Deals"
OPEN_DEAL_STATUS = 0

STATE_COLUMNS = ["list_name", "state_id", "state_name"]
CUSTOMER_COLUMNS = ["customer_id", "customer_name", "short_name"]
DEAL_COLUMNS = ["deal_id", "deal_name", "state_id", "customer_id", "planned_days", "changed_at"]


def state_list(records: DataFrame, as_of=DEFAULT_AS_OF, unknown_member: bool = True,
               target: DataFrame | None = None) -> DataFrame:
    """Merge (id, name, record_no) records into a state dimension keyed by id."""
    first = keep_first(records.where(F.col("id").isNotNull()), "id", [F.col("record_no").asc()])
    batch = first.select(F.col("id").cast("bigint").alias("state_id"),
                         cut(F.trim("name"), NAME_LEN).alias("state_name"))
    merged = scd1_merge(target, batch, ["state_id"], ["state_name"], as_of, name="state_list")
    merged = merged.select("sk", "state_id", "state_name", "hash_key", "hash_value", "insert_ts", "update_ts",
                           "_action")
    if unknown_member:
        merged = ensure_unknown_member(merged, "state_id", {"sk": UNKNOWN_ID, "_action": "keep"})
    return merged


def deal_state_dimension(records: DataFrame) -> DataFrame:
    """(state_id, state_name, pipeline) of (id, name, pipeline, record_no) records: the first per id, and the unknown member."""
    first = keep_first(records.where(F.col("id").isNotNull()), "id", [F.col("record_no").asc()])
    rows = first.select(F.col("id").cast("bigint").alias("state_id"), cut(F.trim("name"), NAME_LEN).alias("state_name"),
                        cut(F.trim("pipeline"), NAME_LEN).alias("pipeline"))
    return ensure_unknown_member(rows, "state_id")


def deals_by_state(deals: DataFrame, states: DataFrame) -> DataFrame:
    """Deals with the name and pipeline of their state; a state that the list lacks shows the unknown member."""
    named = deals.where(F.col("deal_id") != UNKNOWN_ID).join(states, "state_id", "left")
    return named.select("deal_id", "deal_name", "state_id", *[F.coalesce(c, F.lit(UNKNOWN_TEXT)).alias(c) for c in ("state_name", "pipeline")],
                        "customer_id", "planned_days")


def state_dimensions(lists: dict[str, DataFrame], as_of=DEFAULT_AS_OF) -> DataFrame:
    """All state lists as one table (list_name, state_id, state_name)."""
    out = None
    for name, records in lists.items():
        d = state_list(records, as_of, STATE_LISTS.get(name, True)).select(
            F.lit(name).alias("list_name"), "state_id", "state_name")
        out = d if out is None else out.unionByName(d)
    return out


def customer_batch(records: DataFrame) -> DataFrame:
    """(customer_id, customer_name, short_name): first record per id, name cut to 255."""
    first = keep_first(records.where(F.col("customer_id").isNotNull()), "customer_id",
                       [F.col("record_no").asc()])
    name = cut(F.trim("name"), NAME_LEN)
    return first.select(F.col("customer_id").cast("bigint"), name.alias("customer_name"),
                        short_customer_name(name).alias("short_name"))


def customer_dimension(records: DataFrame, firm_id: int, firm_name: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers plus the firm itself, the Deals member and the unknown member."""
    rows = customer_batch(records)
    rows = add_member_unless_present(rows, "customer_id", {"customer_id": firm_id, "customer_name": firm_name,
                                                            "short_name": firm_name})
    rows = add_member_unless_present(rows, "customer_id", {"customer_id": DEALS_ID, "customer_name": DEALS_NAME,
                                                            "short_name": DEALS_NAME})
    rows = ensure_unknown_member(rows, "customer_id", {"customer_name": UNKNOWN_TEXT, "short_name": UNKNOWN_TEXT})
    return rows.select(*CUSTOMER_COLUMNS)


def deal_dimension(versions: DataFrame, states: DataFrame, customers: DataFrame) -> DataFrame:
    """Newest open version of every deal, with state and customer resolved (``-1`` if unknown).

    ``versions`` holds (deal_id, deal_name, status, state_id, customer_id, planned_days,
    changed_at, record_no) from all exports; the newest change wins, the earlier record a tie.
    """
    open_rows = versions.where(F.col("status") == OPEN_DEAL_STATUS)
    latest = keep_first(open_rows, "deal_id", [F.col("changed_at").desc(), F.col("record_no").asc()])
    latest = known_or_unknown(latest, "state_id", states, "state_id")
    latest = known_or_unknown(latest, "customer_id", customers, "customer_id")
    rows = latest.select(F.col("deal_id").cast("bigint"), cut(F.trim("deal_name"), NAME_LEN).alias("deal_name"),
                         F.col("state_id").cast("bigint"), F.col("customer_id").cast("bigint"),
                         F.col("planned_days").cast("decimal(18,2)"), F.col("changed_at").cast("timestamp"))
    return ensure_unknown_member(rows, "deal_id", {"deal_name": UNKNOWN_TEXT, "planned_days": None,
                                                   "changed_at": None})
