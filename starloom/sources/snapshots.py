"""Picking landed extract files: the most recently modified snapshot below a folder.

Only file metadata is read (the ``binaryFile`` source skips file content when it is not
selected); the newest path is found with one aggregate, so only that path reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def latest_snapshot_path(spark: SparkSession, root: str, contains: str | None = None, pattern: str = "*") -> str:
    """Path of the most recently modified file below ``root`` (recursively).

    ``contains`` keeps only paths holding that text (for example a day's folder or a file name
    part); ``pattern`` is a file-name glob. Equal modification times go to the greater path.
    No matching file is an error.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(root).select("path", "modificationTime"))
    if contains:
        files = files.where(F.col("path").contains(contains))
    row = files.agg(F.max_by("path", F.struct("modificationTime", "path")).alias("newest")).first()
    if row is None or row.newest is None:
        raise FileNotFoundError(f"no snapshot below {root}" + (f" containing {contains!r}" if contains else ""))
    return row.newest
