"""Land extracts as dated JSON or XML documents and read them back exactly as they were.

A document's path holds what identifies the extract (``snapshot_ts=...``, and other columns where asked),
its content all other columns. Landing an extract again overwrites its own folder only. Readers fail on a
document that does not parse and name it.

XML knows neither null nor empty lists and changes line ends, so text and lists stand in the elements as
JSON values: ``"two\\nlines"``, ``""`` or ``["a", null]``. Nulls have no element. Characters that XML 1.0
can't hold are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXTRACT = "snapshot_ts"
NOT_IN_XML = r"[^\x09\x0A\x0D\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
ROOT_TAG = "records"
# Rows of one XML document at most. One task reads a document whole.
ROWS_PER_XML = 100_000


def _land(rows: DataFrame, root: str, by: tuple[str, ...], file_format: str, **options: str) -> None:
    placed = rows.select("*", *[F.col(c).cast("string").alias(f"in_{c}") for c in by]).drop(*by)
    (placed.write.format(file_format).options(**options).option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy(*[f"in_{c}" for c in by]).save(root))


def _landed(spark: SparkSession, root: str, content: T.StructType, schema: T.StructType, by: tuple[str, ...],
            file_format: str, decode, **options: str) -> DataFrame:
    """Rows of all documents below ``root``, with the columns of ``schema`` in their order."""
    read = T.StructType([*content.fields, *[T.StructField(f"in_{c}", T.StringType()) for c in by]])
    # In this mode, the error of a document that does not parse names its file.
    rows = spark.read.format(file_format).options(**options).option("mode", "FAILFAST").schema(read).load(root)
    return rows.select(*[(F.col(f"in_{f.name}").cast(f.dataType) if f.name in by else decode(f)).alias(f.name) for f in schema.fields])


def land_json(rows: DataFrame, root: str, by: tuple[str, ...] = (EXTRACT,)) -> None:
    """One JSON document per extract, a record a line. Each extract is written by one task, record by record."""
    _land(rows.repartition(*by), root, by, "json", ignoreNullFields="false")


def landed_json(spark: SparkSession, root: str, schema: T.StructType, by: tuple[str, ...] = (EXTRACT,)) -> DataFrame:
    content = T.StructType([f for f in schema.fields if f.name not in by])
    return _landed(spark, root, content, schema, by, "json", lambda f: F.col(f.name))


def _as_json(f: T.StructField) -> bool:
    return isinstance(f.dataType, (T.StringType, T.ArrayType))


def _is_time(f: T.StructField) -> bool:
    return isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))


def _printable(c: Column, data_type: T.DataType) -> Column:
    """Text, or lists of text, without characters that XML can't hold."""
    if isinstance(data_type, T.ArrayType):
        return F.transform(c, lambda x: _printable(x, data_type.elementType))
    return F.regexp_replace(c, NOT_IN_XML, "") if isinstance(data_type, T.StringType) else c


def _xml_value(f: T.StructField) -> Column:
    c = F.col(f.name)
    if _as_json(f):
        # The brackets of the list around the value make any value a JSON document.
        text = F.to_json(F.array(_printable(c, f.dataType)))
        c = F.when(c.isNotNull(), F.substring(text, F.lit(2), F.length(text) - 2))
    return (c.cast("string") if _is_time(f) else c).alias(f.name)


def land_xml(rows: DataFrame, root: str, row_tag: str, by: tuple[str, ...] = (EXTRACT,)) -> None:
    """XML documents with one element ``row_tag`` per row. Each task that holds rows of an extract writes one or more."""
    _land(rows.select(*[F.col(f.name) if f.name in by else _xml_value(f) for f in rows.schema.fields]), root, by, "xml",
          rowTag=row_tag, rootTag=ROOT_TAG, maxRecordsPerFile=str(ROWS_PER_XML))


def landed_xml(spark: SparkSession, root: str, schema: T.StructType, row_tag: str, by: tuple[str, ...] = (EXTRACT,)) -> DataFrame:
    """The rows of all documents. A document that ends between two records is found by its missing last tag."""
    closed = (spark.read.option("recursiveFileLookup", "true").text(root).groupBy(F.col("_metadata.file_path").alias("file"))
              .agg(F.count_if(F.col("value").endswith(f"</{ROOT_TAG}>")).alias("n")).where(F.col("n") == 0).first())
    if closed:
        raise ValueError(f"not an XML document: {closed.file}")

    def decode(f: T.StructField) -> Column:
        if _as_json(f):
            return F.from_json(F.concat(F.lit("["), f.name, F.lit("]")), T.ArrayType(f.dataType))[0]
        return F.col(f.name).cast(f.dataType)

    content = T.StructType([T.StructField(f.name, T.StringType() if _as_json(f) or _is_time(f) else f.dataType)
                            for f in schema.fields if f.name not in by])
    return _landed(spark, root, content, schema, by, "xml", decode, rowTag=row_tag, ignoreSurroundingSpaces="false")
