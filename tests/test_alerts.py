"""Alerts on streams, and the fields of messages, against SQL and plain Python."""

import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from sluice.plans import streams
from sluice.sources.topics import scan_topic_stream
from sluice.streaming import alerts
from sluice.streaming.runner import run_available
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_alerts_match_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same(streams.silent_event_types(spark, tables), streams.SILENT_EVENT_TYPES_SQL, tables)
    assert_same(streams.events_load_alerts(spark, tables), streams.EVENTS_LOAD_ALERTS_SQL, tables)


def test_batches_and_restarts_give_the_same_alerts(spark, data_root, scratch):
    """Both topics arrive in five parts, in order of time; the stream stops after each."""
    source = f"{data_root}/odd"
    records = spark.read.parquet(f"{source}/event_records.parquet")
    facts = spark.read.parquet(f"{source}/warehouse_facts.parquet")
    time = F.get_json_object(F.col("value").cast("string"), "$.timestamp").try_cast("timestamp")
    records = records.withColumn("at", F.coalesce(time, F.col("timestamp")))
    # made-up delivery without late rows, so that every split must give the same
    records = records.filter(F.abs(F.unix_seconds("at") - F.unix_seconds("timestamp")) < 300)
    cuts = ["2026-01-01", *[f"2026-03-{d:02} 07:30:00" for d in (6, 12, 19, 25)], "2027-01-01"]

    def silent(folder, root):
        return alerts.silence_alerts(scan_topic_stream(spark, f"{folder}/records"), root, f"{root}/checkpoint")

    def unloaded(folder, root):
        loads = spark.readStream.schema("event_id string, loaded_at timestamp").parquet(f"{folder}/facts")
        return alerts.load_alerts(scan_topic_stream(spark, f"{folder}/records"), loads, root, f"{root}/checkpoint")

    got = defaultdict(list)
    for low, high in zip(cuts, cuts[1:], strict=False):
        for folder in ("steps", "whole"):
            records.filter((F.col("at") >= low) & (F.col("at") < high)).drop("at").coalesce(1).write.mode("append").parquet(f"{scratch}/{folder}/records")
            facts.filter((F.col("loaded_at") >= low) & (F.col("loaded_at") < high)).coalesce(1).write.mode("append").parquet(f"{scratch}/{folder}/facts")
        for job in (silent, unloaded):
            root = f"{scratch}/steps-{job.__name__}"
            run_available(job(f"{scratch}/steps", root))
            got[job] = [tuple(r) for r in alerts.read_alerts(spark, root).collect()]
    for job in (silent, unloaded):
        root = f"{scratch}/whole-{job.__name__}"
        run_available(job(f"{scratch}/whole", root))
        whole = {tuple(r) for r in alerts.read_alerts(spark, root).collect()}
        assert len(got[job]) == len(set(got[job])) and set(got[job]) == whole and whole


def _plain_fields(value, above=""):
    for name, field in value.items():
        if field is not None:
            kind = {dict: "object", list: "array", str: "string", bool: "boolean"}.get(type(field), "number")
            yield above + name, kind, field
            if kind == "object":
                yield from _plain_fields(field, f"{above}{name}.")
