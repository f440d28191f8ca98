"""Numeric typing of text fields and wire-encoded decimals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction: the accepted shape of an integer field.
INT_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?\z"
# Optional sign, digits with optional fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def round_half_up(col: Column, scale: int, precision: int) -> Column:
    """Round a decimal half up to ``scale`` places; null when it does not fit ``decimal(precision, scale)``."""
    return F.round(col, scale).try_cast(f"decimal({precision},{scale})")


def parse_int_part(text: Column) -> Column:
    """Integer part of a number written as text (``2.7`` -> 2, ``-1`` -> -1).

    Surrounding spaces are ignored; words, exponents, empty text and values
    outside ``int`` give null.
    """
    t = F.trim(text)
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(INT_TEXT), whole.try_cast("int"))


def parse_decimal(text: Column, precision: int = 10, scale: int = 2) -> Column:
    """A decimal number written as text (exponent allowed), rounded half up.

    Surrounding spaces are ignored; currency signs, comma decimals and words
    give null, as does a value outside ``decimal(precision, scale)``.
    """
    t = F.trim(text)
    # places beyond the 18th are cut, since the cast would round them and so round twice
    exact = F.regexp_replace(t, r"^([^.eE]*\.[0-9]{18})[0-9]+\z", "$1").try_cast("decimal(38,18)")
    return F.when(t.rlike(DECIMAL_TEXT), round_half_up(exact, scale, precision))


def decimal_from_wire(b64: Column, scale: int = 2, precision: int = 10) -> Column:
    """Decode a base64 big-endian two's-complement unscaled integer into a decimal.

    This is how change-capture connectors send ``DECIMAL`` columns by default.
    Any length is decoded exactly.  Invalid or empty base64 and results outside
    ``decimal(precision, scale)`` give null.
    """
    digits = F.hex(F.try_to_binary(b64, F.lit("base64")))
    negative = F.substring(digits, 1, 1) >= "8"
    # the magnitude, less one for a negative number, without leading zeros; 32 digits hold any decimal
    plain = F.when(negative, F.translate(digits, "0123456789ABCDEF", "FEDCBA9876543210")).otherwise(digits)
    plain = F.regexp_replace(plain, "^0+", "")
    padded = F.lpad(plain, 32, "0")
    half = lambda start: F.conv(F.substring(padded, start, 16), 16, 10).cast("decimal(20,0)")
    size = F.try_add(F.try_multiply(half(1), F.lit(Decimal(2**64))), half(17))
    signed = F.when(negative, -F.try_add(size, F.lit(Decimal(1)))).otherwise(size)
    scaled = F.try_multiply(signed, F.lit(Decimal(1).scaleb(-scale)))
    return F.when((F.length(digits) > 0) & (F.length(plain) <= 32), scaled.try_cast(f"decimal({precision},{scale})"))


def cast_numeric(text: Column, type_name: str) -> Column:
    """Type numeric text as ``int`` (integer part) or ``decimal(p,s)`` (rounded half up); bad input gives null."""
    t = type_name.replace(" ", "").lower()
    if t in ("int", "integer"):
        return parse_int_part(text)
    if t.startswith("decimal(") and t.endswith(")"):
        precision, scale = (int(x) for x in t[len("decimal("):-1].split(","))
        return parse_decimal(text, precision, scale)
    return F.trim(text).try_cast(type_name)


def multiply(a: Column, b) -> Column:
    """Column times column or literal (decimal precision grows as Spark's arithmetic rules say)."""
    return a * (b if isinstance(b, Column) else F.lit(b))
