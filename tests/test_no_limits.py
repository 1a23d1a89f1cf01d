"""Chains, paths, comments and amounts of any size keep all of their content."""

from __future__ import annotations

import decimal
import json

import pytest
from pyspark.sql import functions as F

from starloom.functions.text import german_decimal
from starloom.plans.issues import issue_ancestors
from starloom.plans.worklogs import first_comment_text
from starloom.sources.documents import json_records


def test_long_issue_chain(spark):
    rows = [(i, i - 1 if i else None) for i in range(104)] + [(500, 501), (501, 500)]
    got = issue_ancestors(spark.createDataFrame(rows, "issue_id long, parent_issue_id long")).collect()
    assert len(got) == 104 * 105 // 2 + 4
    assert max(r.distance for r in got) == 103


def test_deep_comment(spark):
    node = {"type": "text", "text": 'a "deep" text\n' + "x" * 20_000}
    for _ in range(20):
        node = {"type": "paragraph", "content": [{"type": "text"}, node]}
    comment, state = first_comment_text("doc")
    docs = spark.createDataFrame([(json.dumps(node),), ('{"type": "doc"}',), ("{",), (None,)], "doc string")
    got = [tuple(r) for r in docs.select(comment, state).collect()]
    assert got == [('a "deep" text\n' + "x" * 20_000, "ok"), ("N/A", "none"), (None, "malformed"), ("N/A", "none")]


def test_large_amount(spark):
    row = spark.createDataFrame([("12.345.678.901,00",)], "v string").select(german_decimal("v").alias("v")).first()
    assert row.v == decimal.Decimal("12345678901.00")


def test_unreadable_document_is_named(spark, tmp_path):
    (tmp_path / "good.json").write_text('[{"id": 1}]')
    assert json_records(spark, str(tmp_path), "id long").select(F.max("id")).first()[0] == 1
    (tmp_path / "bad.json").write_text('[{"id": 1}')
    with pytest.raises(Exception, match="bad.json"):
        json_records(spark, str(tmp_path), "id long").collect()
