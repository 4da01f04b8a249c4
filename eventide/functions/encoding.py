"""Byte encodings used by the store writers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.time import col_


def long_bytes(value: str | Column) -> Column:
    """8-byte big-endian two's complement of a bigint (null stays null)."""
    return F.unhex(F.lpad(F.hex(col_(value).cast("long")), 16, "0"))


def utf8_bytes(value: str | Column) -> Column:
    """UTF-8 bytes of a string (null stays null)."""
    return F.encode(col_(value), "UTF-8")
