"""Landed documents give back every value; damaged ones are named."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from starloom.sources import landing
from starloom.sources.landing import land_json, land_xml, landed_json, landed_xml

SCHEMA = "id long, snapshot_ts timestamp_ntz, ok boolean, text string, items array<string>, at timestamp_ntz, day date"
T1, T2 = dt.datetime(2024, 12, 30, 6, 0, 0, 123456), dt.datetime(2025, 3, 30, 2, 30)
TEXTS = [None, "", " ", "  a  ", "a\r\nb\rc\n", "<b>&amp;</b> ]]>", "\\u0041 \"q\" \\", "é 日本 👍   \x85 ﬁ", "null", "[1]", "\t"]
LISTS = [None, [], [None], ["", None, " x "], ["a,b", "\"", "\\n\n"], ["null"]]
ROWS = [(i, [T1, T2][i % 2], i % 3 == 0, TEXTS[i % len(TEXTS)], LISTS[i % len(LISTS)], T1 if i % 4 else None, dt.date(2024, 2, 29)) for i in range(70)]


def key(rows):
    return sorted(map(repr, map(tuple, rows)))


def test_json_round_trip(spark, workdir):
    rows = spark.createDataFrame(ROWS + ROWS[:3], SCHEMA)
    for _ in range(2):
        land_json(rows, workdir + "/j")
    assert len(glob.glob(workdir + "/j/*/*.json")) == 2
    found = landed_json(spark, workdir + "/j", rows.schema).drop("at").collect()
    assert key(found) == key(rows.drop("at").collect())


def test_xml_round_trip(spark, workdir):
    rows = spark.createDataFrame(ROWS + ROWS[:3], SCHEMA)
    for _ in range(2):
        land_xml(rows, workdir + "/x", "booking", ("snapshot_ts", "ok"))
    assert key(landed_xml(spark, workdir + "/x", rows.schema, "booking", ("snapshot_ts", "ok")).collect()) == key(rows.collect())


def test_long_extracts_become_several_xml_documents(spark, workdir, monkeypatch):
    monkeypatch.setattr(landing, "ROWS_PER_XML", 10)
    rows = spark.createDataFrame(ROWS, SCHEMA).coalesce(1)
    land_xml(rows, workdir + "/x", "booking")
    assert len(glob.glob(workdir + "/x/*/*.xml")) == 8
    assert key(landed_xml(spark, workdir + "/x", rows.schema, "booking").collect()) == key(rows.collect())


def test_characters_that_xml_lacks_are_dropped(spark, workdir):
    rows = spark.createDataFrame([(1, T1, True, "a\x00b\x0bc\x1fd￿e\\u0001", ["\x01"], None, None)], SCHEMA)
    land_xml(rows, workdir + "/x", "booking")
    row = landed_xml(spark, workdir + "/x", rows.schema, "booking").first()
    assert (row.text, row["items"]) == ("abcde\\u0001", [""])


@pytest.mark.parametrize("damage", [lambda s: s[:-30], lambda s: s.replace("</records>", ""), lambda s: s.replace("</text>", "</t>", 1)])
def test_damaged_xml_is_named(spark, workdir, damage):
    rows = spark.createDataFrame(ROWS[:1] + ROWS[5:6], SCHEMA).coalesce(1)
    land_xml(rows, workdir + "/x", "booking")
    path = next(p for p in glob.glob(workdir + "/x/*/*.xml") if "</text>" in open(p, encoding="utf-8").read())
    with open(path, encoding="utf-8") as file:
        text = file.read()
    with open(path, "w", encoding="utf-8") as file:
        file.write(damage(text))
    for name in glob.glob(workdir + "/x/*/.*.crc"):
        open(name, "w").close()
    spark._jvm.org.apache.hadoop.fs.FileSystem.getLocal(spark._jsc.hadoopConfiguration()).setVerifyChecksum(False)
    try:
        with pytest.raises(Exception, match=r"(not an XML document: |reading file ).*\.xml"):
            landed_xml(spark, workdir + "/x", rows.schema, "booking").collect()
    finally:
        spark._jvm.org.apache.hadoop.fs.FileSystem.getLocal(spark._jsc.hadoopConfiguration()).setVerifyChecksum(True)


def test_damaged_json_is_named(spark, workdir):
    rows = spark.createDataFrame(ROWS[:1], SCHEMA)
    land_json(rows, workdir + "/j")
    folder = glob.glob(workdir + "/j/*")[0]
    with open(folder + "/cut.json", "w", encoding="utf-8") as file:
        file.write('{"id": 1, "text": "a')
    with pytest.raises(Exception, match=r"reading file .*cut\.json"):
        landed_json(spark, workdir + "/j", rows.schema).collect()
