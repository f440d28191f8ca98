"""Build small topic-record tables for tests (every record is made up by the calling test)."""

from __future__ import annotations

import datetime as dt
import json
import os

from sluice.sources.topics import TOPIC_SCHEMA

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def record(topic, partition, offset, value, key=None, ts=None):
    if isinstance(value, (dict, list)):
        value = json.dumps(value)
    if isinstance(value, str):
        value = value.encode("utf-8")
    if isinstance(key, str):
        key = key.encode("utf-8")
    return (key, value, topic, partition, offset, ts or T0 + dt.timedelta(seconds=offset), 0)


def records_df(spark, rows):
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def write_batches(spark, folder, batches):
    """Write each batch of records as its own file, in order, into ``folder``; returns file count."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        tmp = f"{folder}-staging-{i}"
        records_df(spark, rows).coalesce(1).write.mode("overwrite").parquet(tmp)
        part = next(p for p in os.listdir(tmp) if p.endswith(".parquet"))
        os.rename(os.path.join(tmp, part), os.path.join(folder, f"batch-{i:04d}.parquet"))
    return len(batches)
