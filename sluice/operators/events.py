"""Events topic: decoding JSON messages into typed event rows, and event analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.json import parse_json
from sluice.functions.numbers import parse_decimal
from sluice.functions.times import parse_iso_timestamp, utc_date
from sluice.operators.records import reject_reason, with_text

# Every field is read as text: strings stay as given and numbers keep their exact digits.
EVENT_JSON = "event_id string, user_id string, event_type string, amount string, timestamp string"

EVENT_COLUMNS = ["partition", "offset", "event_id", "user_id", "event_type", "amount",
                 "event_time", "broker_time"]


def _classified(records: DataFrame) -> DataFrame:
    df = with_text(records)
    return df.withColumn("reason", reject_reason(F.col("value"), F.col("_text"), F.col("_keys")))


def event_rejects(records: DataFrame) -> DataFrame:
    """Records that cannot be decoded, with ``reason``; the rest go to :func:`decode_events`."""
    return (_classified(records).filter(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "key", "value", "timestamp", "reason"))


def decode_events(records: DataFrame) -> DataFrame:
    """Typed event rows from records whose value is UTF-8 text holding a JSON object.

    ``amount`` is a JSON number or numeric string rounded half up to cents,
    null when it does not fit ``decimal(10,2)``; ``event_time`` is the ISO-8601
    text as a UTC instant; ``broker_time`` is the record timestamp.  A field
    that fails is null on its own.  Each retried record gives its own row.
    """
    good = _classified(records).filter(F.col("reason").isNull())
    j = parse_json(F.col("_text"), EVENT_JSON)
    return good.select(
        "partition", "offset",
        j["event_id"].alias("event_id"),
        j["user_id"].alias("user_id"),
        j["event_type"].alias("event_type"),
        parse_decimal(j["amount"], 10, 2).alias("amount"),
        parse_iso_timestamp(j["timestamp"]).alias("event_time"),
        F.col("timestamp").alias("broker_time"),
    )


def window_tumbling(events: DataFrame, size: str = "5 minutes", time_col: str = "event_time",
                     key: str = "event_type") -> DataFrame:
    """Per tumbling event-time window and ``key``: count, mean and total of ``amount``.

    Windows are ``[start, start + size)`` aligned to 00:00 UTC.  The mean is
    ``decimal(14,6)`` rounded half up; mean and total are null without amounts.
    Works unchanged on a batch or a streaming DataFrame.
    """
    return (events.groupBy(F.window(time_col, size).alias("w"), key)
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.avg("amount").alias("avg_amount"),
                 F.sum("amount").alias("total_amount"))
            .select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), key,
                    "event_count", "avg_amount", "total_amount"))


def watermark_late_data(events: DataFrame, delay: str = "10 minutes", time_col: str = "event_time") -> DataFrame:
    """Bound streaming state by event time: rows more than ``delay`` behind the largest time seen are late.

    Stateful operators after it drop late rows and emit (in append mode) each
    window once, when the watermark passes its end.
    """
    return events.withWatermark(time_col, delay)


def event_type_daily_totals(events: DataFrame) -> DataFrame:
    """Per UTC day and event type: events, distinct users and total amount."""
    return (events.filter(F.col("event_time").isNotNull())
            .groupBy(utc_date(F.col("event_time")).alias("day"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("user_id").alias("users"),
                 F.sum("amount").alias("total_amount")))


def user_activity(events: DataFrame) -> DataFrame:
    """Per user: events, purchases, purchase revenue, first and last event time."""
    purchase = F.col("event_type") == "purchase"
    return (events.filter(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(purchase, 1)).alias("purchases"),
                 F.sum(F.when(purchase, F.col("amount"))).alias("revenue"),
                 F.min("event_time").alias("first_seen"),
                 F.max("event_time").alias("last_seen")))


def top_users_by_revenue(activity: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` users with the highest revenue, ties by user id.

    ``orderBy().limit(n)`` is planned as a per-task top-k, so only ``n`` rows
    per task reach the final merge; numbering those ``n`` rows is then cheap.
    """
    top = (activity.filter(F.col("revenue").isNotNull())
           .orderBy(F.col("revenue").desc(), F.col("user_id").asc())
           .limit(n))
    return top.select(F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("user_id").asc()))
                      .cast("int").alias("rank"), "user_id", "revenue")


def late_events(events: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Per UTC day of broker time and event type: events, late events and the largest delay."""
    delay = (F.unix_micros("broker_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (events.filter(F.col("event_time").isNotNull())
            .withColumn("_delay", delay)
            .groupBy(utc_date(F.col("broker_time")).alias("day"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(F.col("_delay") > late_after_seconds, 1)).alias("late_events"),
                 F.max("_delay").alias("max_delay_seconds")))


def duplicate_events(events: DataFrame) -> DataFrame:
    """Event ids delivered more than once, with copies, partitions and offset range."""
    return (events.filter(F.col("event_id").isNotNull())
            .groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("partition").alias("partitions"),
                 F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"))
            .filter(F.col("copies") > 1))


def merge_sessions(intervals: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Merge activity intervals into each user's sessions, split by ``gap_minutes`` or more of inactivity.

    ``intervals`` has ``user_id`` and ``first, last, events, total_amount``; an
    event is an interval with ``first == last``, a stored session one spanning
    its events.  Spark's session window runs with a per-row gap: the
    interval's own length plus the inactivity gap.  Spark joins rows whose
    distance equals the gap, so the gap is one microsecond shorter than
    ``gap_minutes``; ``session_end`` is the last event time plus the full gap.
    """
    span = F.unix_micros("last") - F.unix_micros("first") + (gap_minutes * 60_000_000 - 1)
    gap = F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(0),
                          (span / F.lit(1_000_000)).cast("decimal(18,6)"))
    return (intervals.groupBy("user_id", F.session_window("first", gap).alias("s"))
            .agg(F.sum("events").alias("events"),
                 F.sum("total_amount").alias("total_amount"),
                 F.min("first").alias("session_start"),
                 F.max("last").alias("_last"))
            .select("user_id", "session_start",
                    (F.col("_last") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
                    F.col("events").cast("bigint").alias("events"), "total_amount"))


def event_intervals(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Events with a user and a time as activity intervals, one per user and half gap.

    Events in the same half gap always share a session, so nothing is lost.
    They are combined in every task before the shuffle: a user with a large
    share of all events brings no more rows than any other busy user.
    """
    half_gap = F.floor(F.unix_micros("event_time") / F.lit(gap_minutes * 30_000_000))
    return (events.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
            .groupBy("user_id", half_gap.alias("_slot"))
            .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"),
                 F.count(F.lit(1)).alias("events"), F.sum("amount").alias("total_amount"))
            .drop("_slot"))


def session_intervals(sessions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions back as activity intervals (first and last event time), to be merged further."""
    return sessions.select("user_id", F.col("session_start").alias("first"),
                           (F.col("session_end") - F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("last"),
                           "events", "total_amount")


def user_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per user, sessions of events separated by ``gap_minutes`` or more of inactivity."""
    whole = merge_sessions(event_intervals(events, gap_minutes), gap_minutes)
    return whole.withColumn("total_amount", F.col("total_amount").cast("decimal(20,2)"))


def event_totals(events: DataFrame) -> DataFrame:
    """Per ``day``, ``event_type`` and ``lane``: events, distinct users and total amount.

    Rows of a group that share an ``event_id`` are one event with their largest amount; a row without an id
    is an event of its own.
    """
    group = ["day", "event_type", "lane"]
    single = events.filter("event_id is not null").groupBy(*group, "event_id").agg(F.max("amount").alias("amount")).drop("event_id")
    single = single.unionByName(events.filter("event_id is null").select(*group, "amount"))
    users = events.filter("user_id is not null").select(*group, "user_id").distinct()
    # both as partial counts, so that they meet as a few rows a group
    counts = single.groupBy(*group).agg(F.count("*").alias("events"), F.lit(0).cast("long").alias("users"), F.sum("amount").alias("total_amount"))
    people = users.groupBy(*group).agg(F.lit(0).cast("long").alias("events"), F.count("*").alias("users"), F.lit(None).cast("decimal(20,2)").alias("total_amount"))
    merged = counts.unionByName(people).groupBy(*group).agg(F.sum("events").alias("events"), F.sum("users").alias("users"), F.sum("total_amount").cast("decimal(20,2)").alias("total_amount"))
    return merged
