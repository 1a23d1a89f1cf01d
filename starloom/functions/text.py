"""Text and number expressions used by the loaders and views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cut(c, max_len: int) -> Column:
    """First ``max_len`` characters; NULL stays NULL."""
    return F.substring(_col(c), 1, max_len)


def german_decimal(c, precision: int = 18, scale: int = 2) -> Column:
    """``1.234,56`` (dot thousands, comma decimals, optional minus) to a decimal; empty gives NULL."""
    s = F.trim(_col(c))
    plain = F.regexp_replace(F.regexp_replace(s, r"\.", ""), ",", ".")
    return F.when(s.rlike(r"^-?\d{1,3}(\.\d{3})*(,\d+)?$|^-?\d+(,\d+)?$"),
                  plain.try_cast(f"decimal(38,{scale + 6})").try_cast(f"decimal({precision},{scale})"))


def plain_decimal(c, precision: int = 9, scale: int = 2) -> Column:
    """Plain decimal text (dot as separator) to a decimal rounded half up; anything else NULL."""
    s = F.trim(_col(c))
    return F.when(s.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$"),
                  F.round(s.try_cast("decimal(38,10)"), scale).try_cast(f"decimal({precision},{scale})"))


def short_customer_name(c) -> Column:
    """Customer display name: the text before the first comma."""
    return F.substring_index(_col(c), ",", 1)


def short_sprint_name(c) -> Column:
    """Sprint display name: text from two characters after the first ``t`` (any case), else empty."""
    c = _col(c)
    pos = F.instr(F.lower(c), "t")
    return F.when(pos > 0, c.substr(pos + 2, F.length(c) + 1)).otherwise(F.lit(""))


def encode_ref(prefix: str, c) -> Column:
    """Prefix plus at least five zero-padded digits (longer ids are not cut)."""
    return F.concat(F.lit(prefix), F.format_string("%05d", _col(c)))


def decode_ref(c, prefix: str) -> Column:
    """Id of ``prefix`` plus exactly five digits, else NULL."""
    return F.regexp_extract(_col(c), rf"^{prefix}(\d{{5}})$", 1).try_cast("bigint")


def ms_to_minutes(c, scale: int = 2) -> Column:
    """Milliseconds to minutes, rounded half up."""
    return F.round(_col(c).cast("decimal(20,0)") / F.lit(60000), scale)


def seconds_to_whole_minutes(c) -> Column:
    """Seconds to whole minutes, truncated toward zero."""
    c = _col(c)
    return F.when(c >= 0, F.floor(c / 60)).otherwise(F.ceil(c / 60)).cast("bigint")
