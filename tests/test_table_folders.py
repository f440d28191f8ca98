"""Streaming jobs give the same rows whether a table is one file or a folder of files."""

import datetime as dt
import os
import shutil

import pytest

from sluice.plans import streams
from tests.topic_rows import T0, record, write_batches

FACTS = "event_id string, loaded_at timestamp"


def _tables(spark, folder):
    """The same made-up events, product changes and fact rows twice: as single files and as folders of three files."""
    events, changes = [], []
    for i in range(60):
        at = T0 + dt.timedelta(minutes=7 * i)
        event = {"event_id": f"e{i // 2}", "user_id": f"u{i % 4}", "event_type": "view" if i % 20 < 5 else "click", "amount": 1.5, "timestamp": at.strftime("%Y-%m-%dT%H:%M:%SZ")}
        events.append(record("events", 0, i, event, ts=at))
        product = {"id": i % 9, "name": f"p{i}", "price": 2.5, "updated_at": "2026-03-01T00:00:00Z"}
        changes.append(record("shop.public.products", 0, i, {"op": "u", "after": product, "ts_ms": i}))
    for name, rows in (("event_records", events), ("change_records", changes)):
        write_batches(spark, f"{folder}/many/{name}.parquet", [rows[:20], rows[20:40], rows[40:]])
        write_batches(spark, f"{folder}/{name}", [rows])
        os.makedirs(f"{folder}/one", exist_ok=True)
        shutil.copy(f"{folder}/{name}/batch-0000.parquet", f"{folder}/one/{name}.parquet")
    facts = spark.createDataFrame([(f"e{i}", T0 + dt.timedelta(minutes=14 * i + 5)) for i in range(0, 30, 3)], FACTS)
    facts.repartition(3).write.parquet(f"{folder}/many/warehouse_facts.parquet")
    facts.coalesce(1).write.parquet(f"{folder}/facts")
    part = next(f for f in os.listdir(f"{folder}/facts") if f.endswith(".parquet"))
    shutil.copy(f"{folder}/facts/{part}", f"{folder}/one/warehouse_facts.parquet")


@pytest.mark.parametrize("job", [
    "approx_distinct_users_per_window",
    "cdc_products_stream",
    "cdc_replica_incremental",
    "events_archive_stream",
    "events_dedup_stream",
    "realtime_event_windows",
    "silent_event_types",
    "user_session_windows",
    "events_load_alerts",
])
def test_a_table_of_several_files_is_read_whole(spark, scratch, job):
    _tables(spark, scratch)
    one, many = (sorted(map(repr, getattr(streams, job)(spark, f"{scratch}/{kind}").collect())) for kind in ("one", "many"))
    assert one and many == one
