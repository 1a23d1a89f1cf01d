"""Key expressions: comparison keys, business-key and value hashes, defaults for missing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that marks a missing source value, and the text of an unknown dimension member.
MISSING_TEXT = "N/A"
UNKNOWN_TEXT = "<N/A>"
# Surrogate and lookup sentinel for an unknown member or a failed lookup.
UNKNOWN_ID = -1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c) -> Column:
    """Comparison form of text: case and trailing blanks ignored, accents and leading blanks kept."""
    return F.lower(F.rtrim(_col(c)))


def loose_key(c) -> Column:
    """Comparison form that also drops leading blanks and reads NULL as empty text."""
    return F.lower(F.trim(F.coalesce(_col(c), F.lit(""))))


def _field(c) -> Column:
    # Length-prefixed field, with a distinct marker for NULL, so that ("ab", "c") and
    # ("a", "bc") and NULL versus the text "None" never hash alike.
    s = _col(c).cast("string")
    return F.when(s.isNull(), F.lit("␀")).otherwise(F.concat(F.length(s).cast("string"), F.lit(":"), s))


def key_hash(*cols) -> Column:
    """Lower-case hex SHA-256 of a business key made of one or more columns."""
    return F.sha2(F.concat_ws("|", *[_field(c) for c in cols]), 256)


def value_hash(*cols) -> Column:
    """Hash of the tracked attribute values of a row (resolved surrogate keys included)."""
    return key_hash(*cols)


def or_missing(c) -> Column:
    """NULL or empty text becomes ``N/A``."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit(MISSING_TEXT)).otherwise(c)


def flag(c, false_value) -> Column:
    """One literal means false; any other value, NULL included, means true."""
    return ~_col(c).eqNullSafe(F.lit(false_value))
