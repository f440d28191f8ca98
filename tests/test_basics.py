import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sluice.functions import  multiply
from sluice.operators.common import (
                                      top_n_per_group)
from sluice.operators.ml import ml_holdout, ml_synthetic_data, ml_train_forest, ml_score, ml_evaluate
from sluice.operators.reconcile import reconcile_counts
from sluice.operators.tables import update_where
from sluice.plans import lake
from sluice.sinks import  sink_topic, to_messages
from sluice.sources import  scan_topic_batch
from sluice.streaming.runner import run_available, stream_sink_console
from sluice.sources.topics import scan_topic_stream
from tests.topic_rows import record, write_batches

# made-up people for the test
EMPLOYEES = [("Ximena", 41, "Workshop"), ("Odile", 33, "Stores"), ("Tarek", 57, "Workshop")]


def test_topic_batch_and_publish(spark, scratch):
    users = spark.createDataFrame([(1, "Alice", None, dt.datetime(2026, 3, 1, 0, 0, 0, 5))],
                                  "id bigint, name string, email string, created_at timestamp")
    sink_topic(to_messages(users, "users", "id"), f"{scratch}/topic")
    rows = spark.read.parquet(f"{scratch}/topic").collect()
    assert rows[0]["key"] == b"1"
    assert rows[0]["value"] == b'{"id":1,"name":"Alice","email":null,"created_at":"2026-03-01T00:00:00.000005Z"}'
    write_batches(spark, f"{scratch}/records", [[record("a", 0, 0, "x"), record("b", 0, 0, "y")]])
    assert [r["topic"] for r in scan_topic_batch(spark, f"{scratch}/records", "b").collect()] == ["b"]


def test_update_and_top_n(spark):
    df = spark.createDataFrame([(1, Decimal("1000.00")), (2, Decimal("999.99"))], "id int, price decimal(10,2)")
    out = update_where(df, F.col("price") >= 1000, {"price": (F.col("price") * F.lit(Decimal("0.9"))).cast("decimal(10,2)")})
    assert sorted(map(tuple, out.collect())) == [(1, Decimal("900.00")), (2, Decimal("999.99"))]
    scores = spark.createDataFrame([("d", "a", 3), ("d", "b", 3), ("d", "c", 9), ("e", "x", 1)], "g string, k string, v int")
    top = top_n_per_group(scores, ["g"], [F.col("v").desc(), F.col("k").asc()], 2)
    assert sorted((r["g"], r["rank"], r["k"]) for r in top.collect()) == [
        ("d", 1, "c"), ("d", 2, "a"), ("e", 1, "x")]


def test_reconcile_counts_can_be_negative(spark):
    out = reconcile_counts(spark.range(3), spark.range(5)).first()
    assert tuple(out) == (3, 5, -2)


def test_synthetic_forest_and_holdout(spark):
    df = ml_synthetic_data(spark, n=400, features=4, seed=3)
    train, test = ml_holdout(df, "id", 0.2)
    assert train.count() + test.count() == 400 and 40 < test.count() < 120
    cols = [f"x{i}" for i in range(4)]
    model = ml_train_forest(train, cols, "label")
    r2 = ml_evaluate(ml_score(model, test, cols), "label").first()["r2"]
    assert r2 > 0.5
    a, b = ml_holdout(df, None, 0.5, seed=1)
    assert a.count() + b.count() == 400


def test_lake_pipeline_and_daily_etl_with_own_transform(spark, scratch):
    raw = spark.createDataFrame([("f", 1, "2024-01-01", "Laptop", "5", "999.99"),
                                 ("f", 2, "2024-01-02", "Mouse", "10", "29.99")],
                                "source_file string, line_no int, date string, product string, quantity string, price string")
    summary = lake.lake_pipeline(spark, raw, f"{scratch}/lake")
    assert summary.count() == 2 and spark.table("sales_summary").count() == 2
    assert os.path.isdir(f"{scratch}/lake/processed/sales") and os.path.isdir(f"{scratch}/lake/curated/sales_summary")

    def only_laptops(df):
        return lake.type_sales(df).filter(F.col("product") == "Laptop").select(*lake.SALES_COLUMNS)
    lake.daily_etl(spark, raw, f"{scratch}/wh", transform=only_laptops)
    assert [r["product"] for r in lake.read_facts(spark, f"{scratch}/wh").collect()] == ["Laptop"]


def test_console_sink_runs_each_batch(spark, scratch):
    ev = {"event_id": "e", "user_id": "u", "event_type": "view", "amount": None, "timestamp": "2026-03-01T00:00:00Z"}
    write_batches(spark, f"{scratch}/t", [[record("events", 0, 0, ev)]])
    query = run_available(stream_sink_console(scan_topic_stream(spark, f"{scratch}/t").select("topic", "offset"),
                                              f"{scratch}/ckpt"))
    assert sum(p["numInputRows"] for p in query.recentProgress) == 1


def test_topic_folder_readers(spark, data_root):
    tables = f"{data_root}/odd"
    batch = scan_topic_batch(spark, tables, "events", file_glob="event_records.parquet")
    assert batch.count() == spark.read.parquet(f"{tables}/event_records.parquet").filter("topic = 'events'").count()
    with pytest.raises(ValueError):
        scan_topic_stream(spark, tables, start="latest", file_glob="event_records.parquet")
