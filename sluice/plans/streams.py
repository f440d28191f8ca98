"""Streaming jobs over the topic tables of a folder, each run to the end of its input.

The topic records are read with the streaming file source (a table is one
micro-batch, unless ``max_files`` splits it); the same jobs take a Kafka
subscription unchanged.  Sinks, state and checkpoints live below a fresh run
folder.  Each function returns what the job wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import replica
from sluice.plans.events import EVENTS_DECODE_SQL
from sluice.session import new_run_folder, use_utc
from sluice.sources.files import matching
from sluice.sources.topics import scan_topic_stream
from sluice.streaming import alerts, jobs
from sluice.streaming.runner import run_available

PRODUCTS_TOPIC = "shop.public.products"


def _stream(spark: SparkSession, tables_dir: str, table: str, topic: str | None = None,
            max_files: int | None = None) -> DataFrame:
    return scan_topic_stream(spark, tables_dir, topic, file_glob=f"{table}.parquet",
                             max_per_trigger=max_files)


def realtime_event_windows(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Closed 5-minute windows per event type under a 10-minute watermark, appended to a sink table."""
    use_utc(spark)
    root = root or new_run_folder(spark, "realtime_event_windows")
    run_available(jobs.event_windows(_stream(spark, tables_dir, "event_records"),
                                     f"{root}/sink", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/sink")


def approx_distinct_users_per_window(spark: SparkSession, tables_dir: str,
                                     root: str | None = None) -> DataFrame:
    """Estimated distinct users per closed 5-minute window, as a stream."""
    use_utc(spark)
    root = root or new_run_folder(spark, "approx_distinct_users_per_window")
    run_available(jobs.distinct_users_per_window(_stream(spark, tables_dir, "event_records"),
                                                 f"{root}/sink", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/sink")


def events_archive_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The events topic archived unchanged to Parquet files by a restartable stream."""
    use_utc(spark)
    root = root or new_run_folder(spark, "events_archive_stream")
    run_available(jobs.archive(_stream(spark, tables_dir, "event_records"),
                               f"{root}/archive", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/archive")


def cdc_products_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The products change topic as an append-only table of typed after images and operation codes."""
    use_utc(spark)
    root = root or new_run_folder(spark, "cdc_products_stream")
    records = _stream(spark, tables_dir, "change_records", PRODUCTS_TOPIC)
    run_available(jobs.change_table(records, replica.PRODUCT_ROW, f"{root}/changes", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/changes")


def cdc_replica_incremental(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The products replica kept current by merging each micro-batch of the change stream."""
    use_utc(spark)
    root = root or new_run_folder(spark, "cdc_replica_incremental")
    records = _stream(spark, tables_dir, "change_records", PRODUCTS_TOPIC)
    run_available(jobs.replica_merge(records, replica.PRODUCT_ROW, f"{root}/replica", f"{root}/checkpoint"))
    return jobs.read_replica(spark, f"{root}/replica", replica.PRODUCT_ROW)


def events_dedup_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Decoded events without producer-retry copies (by event id, 10-minute watermark)."""
    use_utc(spark)
    root = root or new_run_folder(spark, "events_dedup_stream")
    run_available(jobs.dedup_events(_stream(spark, tables_dir, "event_records"),
                                    f"{root}/dedup", f"{root}/checkpoint"))
    return jobs.read_dedup_output(spark, f"{root}/dedup")


def user_session_windows(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Per-user sessions separated by 30 minutes of inactivity, kept by a stream."""
    use_utc(spark)
    root = root or new_run_folder(spark, "user_session_windows")
    run_available(jobs.user_session_stream(_stream(spark, tables_dir, "event_records"),
                                           f"{root}/sessions", f"{root}/checkpoint"))
    return jobs.read_sessions(spark, f"{root}/sessions")


def silent_event_types(spark: SparkSession, tables_dir: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """An alert for every time that an event type fell silent for an hour of event time."""
    use_utc(spark)
    root = root or new_run_folder(spark, "silent_event_types")
    run_available(alerts.silence_alerts(_stream(spark, tables_dir, "event_records", max_files=max_files), root, f"{root}/checkpoint"))
    return alerts.read_alerts(spark, root)


def events_load_alerts(spark: SparkSession, tables_dir: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """An alert for every event that the warehouse did not have an hour after it was recorded."""
    use_utc(spark)
    root = root or new_run_folder(spark, "events_load_alerts")
    reader = spark.readStream.schema("event_id string, loaded_at timestamp")
    facts = (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(matching(tables_dir, "warehouse_facts.parquet"))
    run_available(alerts.load_alerts(_stream(spark, tables_dir, "event_records", max_files=max_files), facts, root, f"{root}/checkpoint"))
    return alerts.read_alerts(spark, root)


# DuckDB SQL stating what a run over whole tables in one micro-batch returns.

SILENT_EVENT_TYPES_SQL = f"""
WITH times AS (
  SELECT DISTINCT event_type, event_time FROM ({EVENTS_DECODE_SQL}) WHERE event_time IS NOT NULL
), following AS (
  SELECT *, lead(event_time) OVER (PARTITION BY event_type ORDER BY event_time) AS next FROM times
)
SELECT event_type, event_time AS silent_since, event_time + INTERVAL 1 HOUR AS alert_at FROM following
WHERE (next IS NULL OR next > event_time + INTERVAL 1 HOUR)
  AND event_time + INTERVAL 1 HOUR <= (SELECT max(event_time) FROM times) - INTERVAL 10 MINUTE
"""

EVENTS_LOAD_ALERTS_SQL = f"""
WITH decoded AS ({EVENTS_DECODE_SQL}), facts AS (
  SELECT event_id, timezone('UTC', loaded_at) AS loaded_at FROM warehouse_facts
), seen AS (
  SELECT event_id, min(broker_time) AS seen_at, min(broker_time) + INTERVAL 1 HOUR AS due_at
  FROM decoded WHERE event_id IS NOT NULL GROUP BY event_id
), loads AS (
  SELECT event_id, min(loaded_at) AS loaded_at FROM facts GROUP BY event_id
)
SELECT event_id, seen_at, due_at FROM seen LEFT JOIN loads USING (event_id)
WHERE (loaded_at IS NULL OR loaded_at > due_at)
  AND due_at <= least((SELECT max(broker_time) FROM decoded), (SELECT max(loaded_at) FROM facts)) - INTERVAL 10 MINUTE
"""
