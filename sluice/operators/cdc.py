"""Change-data-capture envelopes: decode, set aside rejects, filter, route and type.

A change record's value is a JSON envelope with ``before`` and ``after`` row
images, ``op`` (c, u, d, r), ``ts_ms`` and ``source`` (db, schema, table,
ts_ms).  It may be bare or wrapped in ``{"schema": ..., "payload": envelope}``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.codes import map_codes
from sluice.functions.json import parse_json
from sluice.functions.numbers import decimal_from_wire
from sluice.functions.times import utc_date_of_millis
from sluice.operators.records import reject_reason, with_text

# Row images are kept as JSON text; numbers are kept as text until typed.
ENVELOPE_JSON = ("before string, after string, op string, ts_ms string, "
                 "source struct<db string, schema string, table string, ts_ms string>")

NORMALIZED_COLUMNS = ["topic", "partition", "offset", "operation", "before", "after", "table",
                      "database", "timestamp"]


def _classified(records: DataFrame, null_payload_rejects: bool = True) -> DataFrame:
    df = with_text(records)
    has_payload = F.array_contains(F.col("_keys"), "payload")
    payload = F.get_json_object(F.col("_text"), "$.payload")
    df = df.withColumns({
        "_envelope": F.when(has_payload, payload).otherwise(F.col("_text")),
    })
    null_payload = has_payload & payload.isNull() if null_payload_rejects else None
    return df.withColumn("reason", reject_reason(F.col("value"), F.col("_text"), F.col("_keys"), null_payload))


def accepted_messages(records: DataFrame) -> DataFrame:
    """``(topic, timestamp, text)`` of every record that can be decoded; ``text`` is its whole JSON object."""
    return _classified(records).filter(F.col("reason").isNull()).select("topic", "timestamp", F.col("_text").alias("text"))


def cdc_split_malformed(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, rejected)``: decoded change events, and the records set aside with a reason.

    Together they hold every record exactly once; a bad record never stops the job.
    """
    return decode_changes(records), change_rejects(records)


def cdc_parse_typed(records: DataFrame, row, keep_deleted: bool = False) -> DataFrame:
    """Typed after-image fields of each decodable change, with the raw op code as ``operation``.

    Every non-null UTF-8 JSON object gives a row; one wrapping a null
    ``payload`` gives nulls.  Deletes have no after image, so their fields
    are null; with ``keep_deleted`` the fields of a delete come from its
    before image.
    """
    from sluice.operators.replica import typed_image
    decoded = decode_changes(records, null_payload_rejects=False)
    image = F.col("after")
    if keep_deleted:
        image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    return decoded.select("partition", "offset", *typed_image(image, row), F.col("op").alias("operation"))


def change_rejects(records: DataFrame, keep_record: bool = False) -> DataFrame:
    """Records that cannot be decoded, with ``reason``: tombstone, invalid_utf8 or not_json_object.

    With ``keep_record`` the key, value bytes and record time are kept too, so
    a quarantine table can be inspected and replayed later.
    """
    cols = ["topic", "partition", "offset", "reason"]
    if keep_record:
        cols += ["key", "value", "timestamp"]
    return _classified(records).filter(F.col("reason").isNotNull()).select(*cols)


def decode_changes(records: DataFrame, null_payload_rejects: bool = True) -> DataFrame:
    """All accepted change records with every envelope field decoded.

    Columns: the record's ``topic, partition, offset, key`` and ``record_time``;
    ``op`` (raw code), ``operation`` (CREATE/UPDATE/DELETE/READ, other codes
    unchanged, ``?`` when missing), ``before`` and ``after`` as JSON text,
    ``table, database, schema`` from ``source``, ``timestamp`` (envelope
    ``ts_ms``) and ``source_ts_ms``.  With ``null_payload_rejects`` off, an
    object whose ``payload`` is JSON null is kept, with every field null.
    """
    good = _classified(records, null_payload_rejects).filter(F.col("reason").isNull())
    env = parse_json(F.col("_envelope"), ENVELOPE_JSON)
    return good.select(
        "topic", "partition", "offset", "key",
        F.col("timestamp").alias("record_time"),
        env["op"].alias("op"),
        F.coalesce(map_codes(env["op"]), F.lit("?")).alias("operation"),
        env["before"].alias("before"),
        env["after"].alias("after"),
        env["source"]["table"].alias("table"),
        env["source"]["db"].alias("database"),
        env["source"]["schema"].alias("schema"),
        env["ts_ms"].try_cast("bigint").alias("timestamp"),
        env["source"]["ts_ms"].try_cast("bigint").alias("source_ts_ms"),
    )


def cdc_normalize(records: DataFrame) -> DataFrame:
    """One row per accepted change record: operation, images, table, database and change time."""
    return decode_changes(records).select(*NORMALIZED_COLUMNS)


def cdc_take(decoded: DataFrame, n: int | None = 100) -> DataFrame:
    """The first ``n`` decoded events by record time, partition and offset; 0 or None means all.

    With a bound this is a top-k (each task keeps ``n`` rows), not a full sort.
    """
    ordered = decoded.orderBy("record_time", "partition", "offset")
    return ordered.limit(n) if n else ordered


def cdc_filter_tables(decoded: DataFrame, include: Sequence[str]) -> DataFrame:
    """Changes whose ``<schema>.<table>`` fully matches one of the ``include`` patterns."""
    pattern = "|".join(f"(?:{p})" for p in include)
    name = F.concat_ws(".", "schema", "table")
    return decoded.filter(F.col("schema").isNotNull() & F.col("table").isNotNull()
                          & name.rlike(rf"\A(?:{pattern})\z"))


# A topic named server.schema.table: three non-empty dot-free parts.
THREE_PART_TOPIC = r"^([^.]+)\.([^.]+)\.([^.]+)\z"


def cdc_route_topic(topic, regex: str = THREE_PART_TOPIC, replacement: str = "$3"):
    """Rename topics that fully match ``regex``; other names stay as they are."""
    col = F.col(topic) if isinstance(topic, str) else topic
    return F.when(col.rlike(regex), F.regexp_replace(col, regex, replacement)).otherwise(col)


def route_topics(records: DataFrame, regex: str = THREE_PART_TOPIC, replacement: str = "$3") -> DataFrame:
    """Records per topic and the routed topic name.  Counting comes first, routing runs on the small result."""
    counts = records.groupBy("topic").agg(F.count(F.lit(1)).alias("records"))
    return counts.select("topic", cdc_route_topic("topic", regex, replacement).alias("routed_topic"), "records")


# Row image of the legacy products table with wire-encoded price and updated_at.
WIRE_PRODUCT_JSON = "id bigint, name string, price string, updated_at string"


def cdc_decode_types(decoded: DataFrame, scale: int = 2, precision: int = 10) -> DataFrame:
    """Restore a base64 two's-complement decimal ``price`` and an epoch-microsecond ``updated_at``."""
    after = parse_json(F.col("after"), WIRE_PRODUCT_JSON)
    return (decoded.filter(F.col("after").isNotNull())
            .select("partition", "offset", F.col("op").alias("operation"),
                    after["id"].alias("id"), after["name"].alias("name"),
                    decimal_from_wire(after["price"], scale, precision).alias("price"),
                    F.timestamp_micros(after["updated_at"].try_cast("bigint")).alias("updated_at")))


def change_counts(decoded: DataFrame) -> DataFrame:
    """Changes per database, table, operation and UTC day of the envelope time."""
    day = utc_date_of_millis(F.col("timestamp"))
    return (decoded.groupBy("database", "table", "operation", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("changes")))


def capture_latency(decoded: DataFrame) -> DataFrame:
    """Per source database, table and UTC day: changes, mean and largest capture delay in ms."""
    delay = F.col("timestamp") - F.col("source_ts_ms")
    return (decoded.filter(F.col("timestamp").isNotNull() & F.col("source_ts_ms").isNotNull())
            .groupBy("database", "table", utc_date_of_millis(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.avg(delay).cast("double").alias("avg_delay_ms"),
                 F.max(delay).alias("max_delay_ms")))
