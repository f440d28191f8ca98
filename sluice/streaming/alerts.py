"""Alerts on streams about what did not happen: an event type gone silent, an event never loaded.

Each micro-batch merges its rows with the state of the last committed one, appends the alerts that the new
watermark makes certain, and keeps only what later rows can still change. A batch repeated after a stop
replaces its own alerts and state, so none is lost or given twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.events import decode_events
from sluice.streaming.state import BatchVersions

#: Event times within one span of this many seconds are kept as the span's first and last.
SPAN_SECONDS = 600


def _seconds(n: int) -> dt.timedelta:
    return dt.timedelta(seconds=n)


def silence_alerts(records: DataFrame, root: str, checkpoint: str, silence_seconds: int = 3600, delay_seconds: int = 600):
    """Alert when an event type has no event for ``silence_seconds`` of event time.

    The alerts (``event_type``, ``silent_since``, ``alert_at``) are certain once ``alert_at`` is ``delay_seconds``
    behind the largest event time; rows that arrive later than that are dropped. A null type is a type of its own.
    The state holds one row for each type and ten minutes, however many events there are.
    """
    if silence_seconds < SPAN_SECONDS:
        raise ValueError(f"a silence lasts at least {SPAN_SECONDS} seconds")
    versions = BatchVersions(root)
    span = F.floor(F.unix_seconds("event_time") / SPAN_SECONDS).alias("span")
    events = decode_events(records).filter("event_time is not null").select("event_type", "event_time", span)

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = versions.latest(spark, batch_id)
        before = last["watermark"] if last is not None else None
        if before is not None:
            batch = batch.filter(F.col("event_time") >= F.lit(before))
        spans = batch.groupBy("event_type", "span").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
        if last is not None:
            spans = spans.unionByName(spark.read.schema(spans.schema).parquet(versions.path("open", last["batch"])))
        versions.write(spans.groupBy("event_type", "span").agg(F.min("first").alias("first"), F.max("last").alias("last")), "spans", batch_id)
        spans = spark.read.schema(spans.schema).parquet(versions.path("spans", batch_id))
        top = spans.agg(F.max("last")).first()[0]
        mark = max((m for m in (before, top and top - _seconds(delay_seconds)) if m is not None), default=None)
        alert_at = (F.col("last") + F.lit(_seconds(silence_seconds))).alias("alert_at")
        following = F.lead("first").over(Window.partitionBy("event_type").orderBy("span"))
        silent = spans.select("event_type", F.col("last").alias("silent_since"), alert_at, following.alias("next"))
        silent = silent.filter((F.col("next").isNull() | (F.col("next") > F.col("alert_at"))) & (F.col("alert_at") <= F.lit(mark).cast("timestamp")))
        if before is not None:  # earlier ones were given
            silent = silent.filter(F.col("alert_at") > F.lit(before))
        versions.write(silent.drop("next"), "alerts", batch_id)
        versions.write(spans.filter(F.lit(mark).cast("timestamp").isNull() | (alert_at > F.lit(mark).cast("timestamp"))), "open", batch_id)
        versions.commit(spark, batch_id, {"watermark": mark}, "watermark timestamp")

    return events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)


def load_alerts(records: DataFrame, facts: DataFrame, root: str, checkpoint: str, limit_seconds: int = 3600,
                delay_seconds: int = 600, memory_seconds: int = 86400):
    """Alert when an event of the topic is not in the warehouse ``limit_seconds`` after it was first recorded.

    ``facts`` is a stream of loaded rows. The alerts (``event_id``, ``seen_at``, ``due_at``) are certain once ``due_at``
    is ``delay_seconds`` behind both streams. An event's first record and first load are remembered for
    ``memory_seconds`` behind that point, so that retries and repeated loads in this time change nothing.
    """
    versions = BatchVersions(root)
    none = F.lit(None).cast("timestamp")
    seen = decode_events(records).select("event_id", F.col("broker_time").alias("seen_at"), none.alias("loaded_at"))
    both = seen.unionByName(facts.select("event_id", none.alias("seen_at"), "loaded_at"))
    schema = "event_id string, seen_at timestamp, loaded_at timestamp, alerted boolean"

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = versions.latest(spark, batch_id)
        # rows without an id still tell how far each stream is
        ids = batch.groupBy("event_id").agg(F.min("seen_at").alias("seen_at"), F.min("loaded_at").alias("loaded_at"),
                                            F.max("seen_at").alias("last_seen"), F.max("loaded_at").alias("last_loaded"))
        versions.write(ids, "arrived", batch_id)
        ids = spark.read.schema(ids.schema).parquet(versions.path("arrived", batch_id))
        tops = ids.agg(F.max("last_seen"), F.max("last_loaded")).first()
        tops = [max((t for t in pair if t is not None), default=None) for pair in zip(tops, (last["seen"], last["loaded"]) if last is not None else (None, None))]
        mark = F.lit(min(tops) - _seconds(delay_seconds) if None not in tops else None).cast("timestamp")
        state = ids.filter("event_id is not null").select("event_id", "seen_at", "loaded_at", F.lit(False).alias("alerted"))
        if last is not None:
            state = state.unionByName(spark.read.schema(schema).parquet(versions.path("events", last["batch"])))
        state = state.groupBy("event_id").agg(F.min("seen_at").alias("seen_at"), F.min("loaded_at").alias("loaded_at"), F.max("alerted").alias("alerted"))
        due_at = F.col("seen_at") + F.lit(_seconds(limit_seconds))
        missed = (due_at <= mark) & (F.col("loaded_at").isNull() | (F.col("loaded_at") > due_at))
        versions.write(state.withColumn("new", F.coalesce(missed & ~F.col("alerted"), F.lit(False))), "merged", batch_id)
        merged = spark.read.parquet(versions.path("merged", batch_id))
        versions.write(merged.filter("new").select("event_id", "seen_at", due_at.alias("due_at")), "alerts", batch_id)
        latest = F.greatest("seen_at", "loaded_at")
        kept = merged.filter(mark.isNull() | (latest > mark - F.lit(_seconds(limit_seconds + memory_seconds))))
        versions.write(kept.select("event_id", "seen_at", "loaded_at", (F.col("alerted") | F.col("new")).alias("alerted")), "events", batch_id)
        versions.commit(spark, batch_id, {"seen": tops[0], "loaded": tops[1]}, "seen timestamp, loaded timestamp")

    return both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)


def read_alerts(spark, root: str) -> DataFrame:
    """Every alert given so far."""
    return spark.read.parquet(f"{root}/alerts").drop("batch")
