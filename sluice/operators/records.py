"""Classifying raw topic records as decodable JSON objects or rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOMBSTONE = "tombstone"
INVALID_UTF8 = "invalid_utf8"
NOT_JSON_OBJECT = "not_json_object"


def reject_reason(value: Column, text: Column, keys: Column, null_payload: Column | None = None) -> Column:
    """Why a record cannot be decoded, or null when it can.

    The first reason that applies wins: a null value (or, for wrapped change
    envelopes, a JSON-null ``payload``) is a tombstone; then bytes that are not
    UTF-8; then text that does not start with a JSON object.
    """
    reason = (F.when(value.isNull(), F.lit(TOMBSTONE))
              .when(~F.is_valid_utf8(text), F.lit(INVALID_UTF8))
              .when(keys.isNull(), F.lit(NOT_JSON_OBJECT)))
    if null_payload is not None:
        reason = reason.when(null_payload, F.lit(TOMBSTONE))
    return reason


def with_text(records: DataFrame) -> DataFrame:
    """Add ``_text`` (value as text) and ``_keys`` (top-level JSON object keys, or null)."""
    text = F.col("value").cast("string")
    return records.withColumns({"_text": text}).withColumn("_keys", F.json_object_keys("_text"))
