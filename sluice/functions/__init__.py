"""Column expressions used by the operators: all built-in Spark functions."""
from sluice.functions.json import json_field, json_keys, parse_json
from sluice.functions.numbers import (cast_numeric, decimal_from_wire, multiply, parse_decimal, parse_int_part,
                                      round_half_up)
from sluice.functions.text import decode_utf8, is_valid_utf8, strip_unicode_space
from sluice.functions.times import parse_date, parse_iso_timestamp, utc_date

__all__ = [
    "cast_numeric",
    "decimal_from_wire",
    "decode_utf8",
    "is_valid_utf8",
    "json_field",
    "json_keys",
    "multiply",
    "parse_date",
    "parse_decimal",
    "parse_int_part",
    "parse_iso_timestamp",
    "parse_json",
    "round_half_up",
    "strip_unicode_space",
    "utc_date",
]
