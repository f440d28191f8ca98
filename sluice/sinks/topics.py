"""Publishing rows as topic messages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO-8601 UTC with six fractional digits; the JSON writer's default keeps milliseconds only.
MICROS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def to_messages(df: DataFrame, topic: str, key: Column | str | None = None) -> DataFrame:
    """Rows as ``key, value, topic`` messages: the value is the row as a UTF-8 JSON object.

    Null columns are written as JSON null; timestamps as UTC text with
    microseconds.  The key is the given column as UTF-8 text (null stays null).
    """
    value = F.to_json(F.struct(*df.columns),
                      {"timestampFormat": MICROS_UTC, "ignoreNullFields": "false", "timeZone": "UTC"})
    key_col = F.lit(None).cast("binary") if key is None else (
        F.col(key) if isinstance(key, str) else key).cast("string").cast("binary")
    return df.select(key_col.alias("key"), value.cast("binary").alias("value"),
                     F.lit(topic).alias("topic"))


def sink_topic(messages: DataFrame, target: Mapping[str, str] | str, topic: str | None = None) -> None:
    """Publish messages: to Kafka when ``target`` holds Kafka options, else append to a Parquet topic folder."""
    if isinstance(target, Mapping):
        writer = messages.write.format("kafka").options(**dict(target))
        if topic:
            writer = writer.option("topic", topic)
        writer.save()
        return
    messages.write.mode("append").parquet(target)
