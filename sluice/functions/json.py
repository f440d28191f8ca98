"""JSON helpers on text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_keys(text: Column) -> Column:
    """Top-level keys when the text starts with a JSON object, else null.

    Arrays, scalars, empty or broken text give null; text after a complete
    object is ignored.
    """
    return F.json_object_keys(text)


def parse_json(text: Column, schema) -> Column:
    """Text to a typed struct; fields that are missing or do not fit are null.

    Declaring a field as string keeps any JSON value as its raw JSON text,
    which lets nested images travel as text and numbers be typed later.

    The mode is the default one. Naming it keeps Spark from splitting the
    parser into one for each field that is read, each of which would parse the
    whole text again.
    """
    return F.from_json(text, schema, {"mode": "PERMISSIVE"})


def json_field(text: Column, path: str, default: Column | str | None = None) -> Column:
    """A nested field by JSON path, without a schema; ``default`` when absent or null."""
    value = F.get_json_object(text, path)
    if default is None:
        return value
    return F.coalesce(value, default if isinstance(default, Column) else F.lit(default))
