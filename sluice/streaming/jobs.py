"""Streaming jobs over a topic: windows, archive, change tables, replicas, deduplication, sessions.

Every job takes a streaming DataFrame of topic records (see
``sluice.sources.topics.scan_topic_stream``), a sink folder (or, for jobs with
their own state, a root folder for it) and a checkpoint folder, and returns a
``DataStreamWriter``; start it with
``sluice.streaming.runner.run_available`` or any trigger.  A restarted job
continues from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators import cdc, replica
from sluice.operators.approx import approx_distinct
from sluice.operators.events import (EVENT_COLUMNS, decode_events, event_intervals, merge_sessions,
                                     session_intervals, watermark_late_data, window_tumbling)
from sluice.streaming.runner import stream_sink_jdbc, stream_sink_parquet
from sluice.streaming.state import BatchVersions


def event_windows(records: DataFrame, sink: str, checkpoint: str, size: str = "5 minutes",
                  delay: str = "10 minutes"):
    """Closed event-time windows per event type, appended once each to a Parquet table.

    Rows behind the watermark (largest event time seen minus ``delay``) are
    dropped; a window is emitted when the watermark passes its end.
    """
    events = watermark_late_data(decode_events(records).filter(F.col("event_time").isNotNull()), delay)
    return stream_sink_parquet(window_tumbling(events, size), sink, checkpoint)


def distinct_users_per_window(records: DataFrame, sink: str, checkpoint: str, size: str = "5 minutes",
                              delay: str = "10 minutes", rsd: float = 0.01):
    """Estimated distinct users per closed event-time window.

    Each open window keeps a HyperLogLog++ sketch in the state store; at a
    1% standard error it takes 16384 registers, so state stays about 16 KB per
    window whatever the traffic.
    """
    events = watermark_late_data(decode_events(records).filter(F.col("event_time").isNotNull()), delay)
    counts = approx_distinct(events, [F.window("event_time", size).alias("w")], "user_id", rsd)
    out = counts.select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), "users_approx")
    return stream_sink_parquet(out, sink, checkpoint)


def archive(records: DataFrame, sink: str, checkpoint: str):
    """Records copied unchanged (bytes, offsets, timestamps) to Parquet files, exactly once."""
    return stream_sink_parquet(records, sink, checkpoint)


def change_table(records: DataFrame, row: Mapping[str, str], sink: str, checkpoint: str):
    """Append-only change table: typed after image and raw operation code per decodable record."""
    return stream_sink_parquet(cdc.cdc_parse_typed(records, row), sink, checkpoint)


def replica_merge(records: DataFrame, row: Mapping[str, str], root: str, checkpoint: str,
                  key: str = "id", compact_every: int = 10):
    """Keep a replica current from a change stream, merge-on-read.

    Each micro-batch writes a delta: per key its last change of the batch,
    with offset and deleted flag (cost proportional to the batch).  Every
    ``compact_every`` batches the base and the deltas since it are combined
    into a new base.  A reader combines the base with the later deltas, the
    highest offset per key winning, so a replayed older change never
    overwrites a newer one or revives a deleted key.
    """
    versions = BatchVersions(root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = replica.change_rows(cdc.decode_changes(batch), row, key)
        versions.write(replica.merge_state(None, changes, row, key), "delta", batch_id)
        last = versions.latest(spark, batch_id)
        base = last["base"] if last is not None else -1
        if batch_id - base >= compact_every:
            combined = replica.combine_states(_states(spark, versions, base, batch_id), row, key)
            versions.write(combined, "base", batch_id)
            base = batch_id
        versions.commit(spark, batch_id, {"base": base}, "base bigint")

    return (records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge))


def _states(spark, versions: BatchVersions, base: int, upto: int) -> list[DataFrame]:
    """The base version ``base`` (if any) and the deltas of batches after it, up to ``upto``."""
    deltas = (spark.read.parquet(f"{versions.root}/delta")
              .filter((F.col("batch") > base) & (F.col("batch") <= upto)).drop("batch"))
    states = [deltas]
    if base >= 0:
        states.append(spark.read.parquet(versions.path("base", base)))
    return states


def read_replica(spark, root: str, row: Mapping[str, str], key: str = "id") -> DataFrame:
    """Live rows of the replica as of the latest committed micro-batch."""
    versions = BatchVersions(root)
    last = versions.latest(spark)
    if last is None:
        return spark.createDataFrame([], ", ".join(f"{c} {replica_type(k)}" for c, k in row.items()))
    state = replica.combine_states(_states(spark, versions, last["base"], last["batch"]), row, key)
    return replica.replica_from_state(state, row)


def replica_type(kind: str) -> str:
    return "timestamp" if kind == "iso_timestamp" else kind


def dedup_events(records: DataFrame, root: str, checkpoint: str, delay_seconds: int = 600):
    """Drop producer-retry copies by event id within a watermark; the smallest (partition, offset) is kept.

    Per micro-batch: rows behind the watermark (largest event time of earlier
    batches minus the delay) are dropped; each event id keeps its first copy
    by (partition, offset); ids already emitted and still inside the
    watermark are removed by an anti join with the kept-id state, which only
    holds ids whose event time is inside the watermark.  Rows without an
    event id are all kept.
    """
    versions = BatchVersions(root)
    events = decode_events(records)

    def step(batch: DataFrame, batch_id: int) -> None:
        # the batch is read twice (rows and their largest event time): keep it once
        batch = batch.persist()
        try:
            dedup_batch(batch, batch_id)
        finally:
            batch.unpersist()

    def dedup_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = versions.latest(spark, batch_id)
        rows = batch
        seen = None
        if last is not None:
            if last["max_event_time"] is not None:
                mark = F.lit(last["max_event_time"]) - F.expr(f"INTERVAL {delay_seconds} SECONDS")
                rows = rows.filter(F.col("event_time").isNull() | (F.col("event_time") >= mark))
            seen = spark.read.parquet(versions.path("seen", last["batch"]))
        keyed = rows.filter(F.col("event_id").isNotNull())
        first = (keyed.groupBy("event_id")
                 .agg(F.min_by(F.struct(*EVENT_COLUMNS), F.struct("partition", "offset")).alias("_r"))
                 .select("_r.*"))
        if seen is not None:
            first = first.join(seen.select("event_id"), "event_id", "left_anti")
        kept = first.select(*EVENT_COLUMNS).unionByName(rows.filter(F.col("event_id").isNull()))
        versions.write(kept, "out", batch_id)
        kept_back = spark.read.parquet(versions.path("out", batch_id))
        top = batch.agg(F.max("event_time").alias("m")).first()["m"]
        prev_top = last["max_event_time"] if last is not None else None
        new_top = max([t for t in (top, prev_top) if t is not None], default=None)
        new_seen = kept_back.filter(F.col("event_id").isNotNull()).select("event_id", F.coalesce("event_time", "broker_time").alias("event_time"))
        if seen is not None:
            new_seen = new_seen.unionByName(seen)
        if new_top is not None:
            mark = F.lit(new_top) - F.expr(f"INTERVAL {delay_seconds} SECONDS")
            new_seen = new_seen.filter(F.col("event_time").isNull() | (F.col("event_time") >= mark))
        versions.write(new_seen, "seen", batch_id)
        versions.commit(spark, batch_id, {"max_event_time": new_top}, "max_event_time timestamp")

    return events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)


def read_dedup_output(spark, root: str) -> DataFrame:
    """Every kept event row, across all committed micro-batches."""
    return spark.read.parquet(f"{root}/out").select(*EVENT_COLUMNS)


SESSION_COLUMNS = ["user_id", "session_start", "session_end", "events", "total_amount"]


def user_session_stream(records: DataFrame, root: str, checkpoint: str, gap_minutes: int = 30,
                        delay_seconds: int = 1800):
    """Per-user sessions (``gap_minutes`` of inactivity) kept by a stream.

    Per micro-batch: events behind the watermark (largest event time of
    earlier batches minus ``delay_seconds``) are dropped; the open sessions
    of the last version are merged with the new events as intervals; sessions
    that end at or before the new watermark can no longer grow and are
    appended once to the closed-session table, the rest form the next open
    version.  So each micro-batch touches its own events and the open
    sessions only.  A micro-batch holding all events gives every session.
    """
    versions = BatchVersions(root)
    events = decode_events(records)

    def step(batch: DataFrame, batch_id: int) -> None:
        # the batch is read twice (its events and their largest event time): keep it once
        batch = batch.persist()
        try:
            merge_batch(batch, batch_id)
        finally:
            batch.unpersist()

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = versions.latest(spark, batch_id)
        fresh = batch
        top = batch.agg(F.max("event_time").alias("m")).first()["m"]
        prev_top = last["max_event_time"] if last is not None else None
        if last is not None:
            if prev_top is not None:
                mark = F.lit(prev_top) - F.expr(f"INTERVAL {delay_seconds} SECONDS")
                fresh = fresh.filter(F.col("event_time") >= mark)
            still_open = spark.read.parquet(versions.path("open", last["batch"]))
            intervals = event_intervals(fresh, gap_minutes).unionByName(session_intervals(still_open, gap_minutes))
        else:
            intervals = event_intervals(fresh, gap_minutes)
        merged = (merge_sessions(intervals, gap_minutes)
                  .withColumn("total_amount", F.col("total_amount").cast("decimal(20,2)"))
                  .select(*SESSION_COLUMNS))
        new_top = max([t for t in (top, prev_top) if t is not None], default=None)
        versions.write(merged, "merged", batch_id)
        merged = spark.read.parquet(versions.path("merged", batch_id))
        if new_top is not None:
            closed = F.col("session_end") <= F.lit(new_top) - F.expr(f"INTERVAL {delay_seconds} SECONDS")
        else:
            closed = F.lit(False)
        versions.write(merged.filter(closed), "closed", batch_id)
        versions.write(merged.filter(~closed), "open", batch_id)
        versions.commit(spark, batch_id, {"max_event_time": new_top}, "max_event_time timestamp")

    return events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)


def read_sessions(spark, root: str) -> DataFrame:
    """All sessions: those closed by committed micro-batches, and the open ones of the latest version."""
    versions = BatchVersions(root)
    last = versions.latest(spark)
    closed = (spark.read.parquet(f"{versions.root}/closed").filter(F.col("batch") <= last["batch"])
              .select(*SESSION_COLUMNS))
    still_open = spark.read.parquet(versions.path("open", last["batch"])).select(*SESSION_COLUMNS)
    return closed.unionByName(still_open)


def cdc_pipeline(records: DataFrame, row: Mapping[str, str], root: str, conn: dict | None = None,
                 table: str | None = None, stream_id: str = "cdc"):
    """Change topic -> typed after images with op codes -> append-only change table.

    Without ``conn`` the table is Parquet at ``<root>/changes`` (exactly once
    through the file sink's log); with ``conn`` each micro-batch is appended
    to the database ``table`` tagged with its stream and batch id.
    """
    if conn:
        return stream_sink_jdbc(cdc.cdc_parse_typed(records, row), conn, table, f"{root}/checkpoint", stream_id)
    return change_table(records, row, f"{root}/changes", f"{root}/checkpoint")


def realtime_pipeline(records: DataFrame, root: str, conn: dict | None = None, table: str = "event_windows",
                      stream_id: str = "realtime"):
    """Event topic -> closed 5-minute windows per event type -> Parquet table or database table."""
    if conn:
        events = watermark_late_data(decode_events(records).filter(F.col("event_time").isNotNull()))
        return stream_sink_jdbc(window_tumbling(events), conn, table, f"{root}/checkpoint", stream_id)
    return event_windows(records, f"{root}/windows", f"{root}/checkpoint")
