"""Archives give every page back, through the index and as plain WARC files."""

from __future__ import annotations

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from starloom.llm import archives
from starloom.llm.archives import read_records, write_archives

LONG, OTHER = "<p>é text</p>" * 20, "\r\n\r\nWARC/1.1\r\n" * 30
PAGES = [(5, "http://a.example/", LONG), (3, "http://b.example/ x\r\ny", LONG), (9, None, LONG), (4, "http://a.example/", OTHER),
         (7, "u", "short"), (8, "u", "short"), (1, "u", None), (2, "u", ""), (6, "u", "x" * 3_000_000), (6, "u", "x" * 3_000_000),
         (10, "u", "a"), (10, "u", "b"), (11, "u", "x" * 99), (12, "u", "x" * 99), (13, "u", "y" * 100), (14, "u", "y" * 100), (None, "u", "z")]
SCHEMA = "page_id long, url string, html string"


def expected():
    first, out = {}, []
    for page_id, _, html in PAGES:
        if page_id is not None and len((html or "").encode()) >= 100:
            first[html] = min(first.get(html, page_id), page_id)
    taken = set()
    for page_id, _, html in PAGES:
        if page_id is None:
            continue
        data = (html or "").encode()
        repeated = html in first and (page_id != first[html] or html in taken)
        if html in first and page_id == first[html]:
            taken.add(html)
        out.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if repeated else "response",
                    first[html] if repeated else None, None if repeated else data))
    return sorted(out, key=repr)


@pytest.mark.parametrize("limits", [{}, {"ARCHIVE_BYTES": 500, "GAP_BYTES": 0, "READ_BYTES": 1, "BATCH_BYTES": 1}])
def test_round_trip(spark, workdir, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(archives, name, value)
    pages = spark.createDataFrame([(*p, 1) for p in PAGES], SCHEMA + ", file int")
    index = write_archives(pages, f"file:{workdir}/pages")
    found = read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload").collect()
    assert sorted((tuple(None if v is None else bytes(v) if isinstance(v, bytearray) else v for v in r) for r in found), key=repr) == expected()
    some = read_records(index.where(F.col("url") == "http://a.example/")).collect()
    assert sorted(r.page_id for r in some) == [4, 5]


def test_files_are_plain_warc(spark, workdir):
    index = write_archives(spark.createDataFrame(PAGES, SCHEMA), f"{workdir}/pages").orderBy("file", "offset").collect()
    for name in {r.file for r in index}:
        with gzip.open(name) as file:
            whole = file.read()
        for _ in [r for r in index if r.file == name]:
            head, _, rest = whole.partition(b"\r\n\r\n")
            assert head.startswith(b"WARC/1.1\r\nWARC-Type: ")
            size = int(head.rpartition(b"Content-Length: ")[2])
            assert rest[size:size + 4] == b"\r\n\r\n"
            whole = rest[size + 4:]
        assert whole == b""


def test_damage_is_named(spark, workdir):
    index = write_archives(spark.createDataFrame(PAGES[:1], SCHEMA), f"{workdir}/pages")
    with open(index.first().file, "r+b") as file:
        data = archives.record(5, 0, None, "0" * 64, b"other", None, "2024-01-01T00:00:00Z")
        file.write(data)
    wrong = index.withColumn("length", F.lit(len(data)))
    with pytest.raises(Exception, match="damaged record in .*warc.gz"):
        read_records(wrong).collect()


def test_no_pages(spark, workdir):
    index = write_archives(spark.createDataFrame([], SCHEMA), f"{workdir}/pages")
    assert read_records(index).collect() == []
