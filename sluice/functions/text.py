"""Byte and text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(col: Column) -> Column:
    """Message bytes as text; invalid sequences are kept as replacement characters."""
    return col.cast("string")


def is_valid_utf8(col: Column) -> Column:
    """True when the bytes form valid UTF-8 (null stays null)."""
    return F.is_valid_utf8(col.cast("string"))


def strip_unicode_space(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
