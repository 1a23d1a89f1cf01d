"""Raw extract documents: JSON, XML and CSV snapshots read into record rows.

The source systems deliver one document per extraction: a JSON array (bare or wrapped in an
object), concatenated XML response bodies with namespaced elements, or wide CSV exports. These
readers turn each into rows with declared columns, using Spark's own file sources so that many
snapshot files are read in parallel:

* JSON keeps each record's position in its document (``record_no``), because loaders keep the
  first record per key in document order.
* XML records are matched by their local element name at any depth, namespaces ignored.
* CSV columns are picked by position from headerless exports, or a header is skipped and
  names are imposed.
* Snapshot parts of one extraction are unioned, tagged with a key taken from their path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def json_records(spark: SparkSession, path: str, record_schema: T.StructType | str, array_field: str | None = None,
                 pattern: str = "*.json") -> DataFrame:
    """One row per element of each document's top-level array (or of ``array_field`` when the
    array is wrapped in an object), with ``file`` and 1-based ``record_no``.

    Each file is read whole as one document and parsed with ``from_json``, so its records keep
    their document order. A document that does not parse fails the read and is named in the error.
    """
    if isinstance(record_schema, str):
        record_schema = T._parse_datatype_string(record_schema)
    text = (spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
            .text(path, wholetext=True))
    if array_field is None:
        records = F.from_json("value", T.ArrayType(record_schema))
    else:
        wrapped = T.StructType([T.StructField(array_field, T.ArrayType(record_schema))])
        records = F.from_json("value", wrapped)[array_field]
    file = F.col("_metadata.file_path")
    parsed = F.when(F.try_parse_json("value").isNull(), F.raise_error(F.concat(F.lit("not a JSON document: "), file))).otherwise(records)
    docs = text.select(file.alias("file"), parsed.alias("records"))
    rows = docs.select("file", F.posexplode("records").alias("pos", "r"))
    return rows.select("file", (F.col("pos") + 1).cast("bigint").alias("record_no"), "r.*")


def xml_records(spark: SparkSession, path: str, row_tag: str, record_schema: T.StructType | str,
                pattern: str = "*.xml") -> DataFrame:
    """One row per element named ``row_tag`` (namespace prefixes ignored) in the XML files.

    Fields are read by their local names into the declared schema, text as written (surrounding
    blanks kept, since cleaning them is the loaders' decision); each row carries ``file``.
    """
    if isinstance(record_schema, str):
        record_schema = T._parse_datatype_string(record_schema)
    return (spark.read.format("xml").option("rowTag", row_tag).option("ignoreNamespace", "true")
            .option("ignoreSurroundingSpaces", "false")
            .option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").schema(record_schema)
            .load(path).select(F.col("_metadata.file_path").alias("file"), *record_schema.fieldNames()))


def csv_columns(spark: SparkSession, path: str, positions: Sequence[int], names: Sequence[str],
                header: bool = False, sep: str = ",", pattern: str = "*.csv") -> DataFrame:
    """The columns at zero-based ``positions`` of a CSV export, named ``names`` (all text).

    With ``header`` the first line of each file is skipped; quoted fields may span lines.
    """
    raw = (spark.read.option("header", str(header).lower()).option("multiLine", "true").option("escape", '"')
           .option("sep", sep).option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
           .option("inferSchema", "false").csv(path))
    cols = raw.columns
    picked = [F.col(cols[p]) if p < len(cols) else F.lit(None).cast("string") for p in positions]
    return raw.select(*[c.alias(n) for c, n in zip(picked, names)])


def union_snapshots(parts: DataFrame, key_pattern: str, key_name: str, key_type: str = "string") -> DataFrame:
    """Tag every row of a multi-file read with a key taken from its file path.

    ``parts`` must carry ``file`` (as the readers above do); ``key_pattern`` is a regular
    expression whose first group is the key, for example the parent id a response part
    belongs to. Rows of files without a match get NULL.
    """
    key = F.nullif(F.regexp_extract("file", key_pattern, 1), F.lit("")).cast(key_type)
    return parts.withColumn(key_name, key)
