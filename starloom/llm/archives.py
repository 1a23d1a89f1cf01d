"""Store web pages in WARC files, with an index that finds each record without scanning them.

Writing a record also writes a row of the index: file, offset, length, URL and digest. Readers select
rows of the index first. Ranges that lie close together in a file are then read at once.

A page whose payload another page has already stored becomes a ``revisit`` record, which names that
page's ``response`` record and holds only the headers.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes after which a task begins a new file.
ARCHIVE_BYTES = 256_000_000
#: Unselected bytes between two records that are read rather than skipped, and the bytes read at once.
GAP_BYTES, READ_BYTES = 64_000, 8_000_000
#: Bytes of records that a task reads.
TASK_BYTES = 64_000_000
#: Bytes of payloads handed back at once.
BATCH_BYTES = 16_000_000

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = re.compile(r"<urn:page:(-?\d+):.*>")

INDEX = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, "
         "file string, offset bigint, length bigint")
INDEX_TYPE = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("file", pa.string()),
                        ("offset", pa.int64()), ("length", pa.int64())])
RECORD = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, "
          "payload binary")
RECORD_TYPE = pa.schema([*(INDEX_TYPE.field(k) for k in range(6)), ("payload", pa.binary())])


def file_system(path: str) -> tuple[FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def record(page_id: int, copy: int, url: str | None, digest: str, payload: bytes, response: int | None, date: str) -> bytes:
    """One compressed record; ``response`` names the page that a revisit refers to."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if response is None else http
    headers = {"WARC-Type": "response" if response is None else "revisit",
               "WARC-Record-ID": f"<urn:page:{page_id}:{digest[:16]}{f'.{copy}' if copy else ''}>", "WARC-Date": date}
    if url is not None:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    headers["WARC-Payload-Digest"] = f"sha256:{digest}"
    if response is not None:
        headers |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{response}:{digest[:16]}>"}
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)  # each record is a gzip member of its own
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def parse(data: bytes, place: str) -> dict:
    """Fields of a compressed record; a payload that doesn't fit its digest is an error that names the place."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    response = fields["WARC-Type"] == "response"
    if response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record in {place}")
    size = next(int(line[16:]) for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
    return {"page_id": int(RECORD_ID.fullmatch(fields["WARC-Record-ID"])[1]), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "payload_bytes": size, "payload_digest": digest,
            "refers_to": None if response else int(RECORD_ID.fullmatch(fields["WARC-Refers-To"])[1]),
            "payload": payload if response else None}


def write_archives(pages: DataFrame, folder: str, least: int = 100, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", date: dt.datetime | None = None) -> DataFrame:
    """Write one record per page below ``folder``, a shared path, and return the index, stored there too.

    Of pages with equal payloads of at least ``least`` bytes, that with the smallest id holds the payload.
    A null payload is empty. A row that repeats an id with the same payload becomes a revisit of itself;
    with another payload it is a record of its own. Rows without an id can't be named in an archive and
    are left out. Without a URL, a record has none. ``date`` is the time of capture (default: now).

    Files of tasks that failed or ran twice stay in the folder, but the index never names them.
    """
    when = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_column), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).cast("bigint").alias("page_id"), F.col(url_column).alias("url"), payload.alias("payload")) \
        .where(F.col("page_id").isNotNull()).withColumn("digest", F.sha2("payload", 256))
    light = rows.where(F.octet_length("payload") >= least).select("page_id", "digest")
    shared = light.groupBy("digest").agg(F.min("page_id").alias("response"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    copies = light.distinct().join(shared.drop("n"), "digest")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        files.create_dir(root, recursive=True)
        out, name, at, last, copy = None, "", 0, None, 0
        for batch in batches:
            index = []
            for page_id, url, data, digest, response in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "payload", "digest", "response"))):
                copy, last = (copy + 1 if last == (page_id, digest) else 0), (page_id, digest)
                if response == page_id and not copy:
                    response = None
                if out is None or at > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                packed = record(page_id, copy, url, digest, data, response, when)
                out.write(packed)
                index.append((page_id, url, "response" if response is None else "revisit", response, len(data), digest,
                              f"{folder}/{name}", at, len(packed)))
                at += len(packed)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index), INDEX_TYPE.types)], schema=INDEX_TYPE) \
                if index else pa.RecordBatch.from_pylist([], INDEX_TYPE)
        if out is not None:
            out.close()

    # Dealt out by the join's own keys, payloads move once, and rows that repeat a page meet in one task.
    key = ["page_id", "digest"]
    placed = rows.repartition(*key).join(copies, key, "left").sortWithinPartitions(*key)
    placed.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that the rows of an index name, as they stand in the archives.

    A revisit has no ``payload``, but the digest and size of the full one. Control characters and spaces in
    URLs come back as %XX. An empty index gives no records.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, name, source = None, None, None
        for batch in filter(len, batches):
            names, offset, length = batch["file"].to_pylist(), batch["offset"].to_numpy(), batch["length"].to_numpy()
            end, at, found, size = offset + length, 0, [], 0
            while at < len(names):
                stop = at + 1
                while (stop < len(names) and names[stop] == names[at] and offset[stop] - end[stop - 1] <= GAP_BYTES
                       and end[stop] - offset[at] <= READ_BYTES):
                    stop += 1
                if names[at] != name:
                    name = names[at]
                    files, path = file_system(name)
                    source = files.open_input_file(path)
                data = source.read_at(int(end[stop - 1] - offset[at]), int(offset[at]))
                for begin, n in zip((offset[at:stop] - offset[at]).tolist(), length[at:stop].tolist()):
                    found.append(parse(data[begin:begin + n], name))
                    size += len(found[-1]["payload"] or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(found, RECORD_TYPE)
                        found, size = [], 0
                at = stop
            yield pa.RecordBatch.from_pylist(found, RECORD_TYPE)

    places = index.select("file", "offset", "length")
    size = places.agg(F.sum("length")).first()[0] or 0
    tasks = max(int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // TASK_BYTES))
    return places.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, RECORD)
