import datetime as dt

import pytest

from sluice.plans import cdc, streams
from tests.oracle import assert_same

IMAGES = ("before", "after")

ORACLE_CASES = [
    (cdc.cdc_normalize_all, cdc.CDC_NORMALIZE_ALL_SQL),
    (cdc.cdc_quarantine_rejects, cdc.CDC_QUARANTINE_REJECTS_SQL),
    (cdc.cdc_take_first, cdc.CDC_TAKE_FIRST_SQL),
    (cdc.cdc_filter_tables, cdc.CDC_FILTER_TABLES_SQL),
    (cdc.cdc_route_topics, cdc.CDC_ROUTE_TOPICS_SQL),
    (cdc.cdc_change_counts, cdc.CDC_CHANGE_COUNTS_SQL),
    (cdc.cdc_capture_latency, cdc.CDC_CAPTURE_LATENCY_SQL),
    (cdc.cdc_decode_wire_types, cdc.CDC_DECODE_WIRE_TYPES_SQL),
    (cdc.cdc_products_replica, cdc.CDC_PRODUCTS_REPLICA_SQL),
    (cdc.cdc_customers_replica, cdc.CDC_CUSTOMERS_REPLICA_SQL),
    (cdc.forget_deleted_customers, cdc.FORGET_DELETED_CUSTOMERS_SQL),
    (cdc.cdc_replica_as_of, cdc.CDC_REPLICA_AS_OF_SQL),
    (cdc.product_price_history, cdc.PRODUCT_PRICE_HISTORY_SQL),
    (cdc.customer_history, cdc.CUSTOMER_HISTORY_SQL),
    (cdc.capture_snapshot_changes, cdc.CAPTURE_SNAPSHOT_CHANGES_SQL),
    (cdc.snapshot_churn_summary, cdc.SNAPSHOT_CHURN_SUMMARY_SQL),
    (cdc.snapshot_range_digests, cdc.SNAPSHOT_RANGE_DIGESTS_SQL),
    (cdc.reprice_products, cdc.REPRICE_PRODUCTS_SQL),
    (streams.cdc_products_stream, cdc.CDC_PRODUCTS_STREAM_SQL),
    (streams.cdc_replica_incremental, cdc.CDC_PRODUCTS_REPLICA_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_duckdb_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), sql, tables, json_cols=IMAGES)


@pytest.mark.parametrize("chunk", [3, 50])
def test_history_with_small_offset_chunks(spark, data_root, chunk):
    tables = f"{data_root}/sf0.01"
    assert_same(cdc.product_price_history(spark, tables, chunk_size=chunk), cdc.PRODUCT_PRICE_HISTORY_SQL, tables)


def test_forgotten_customers_lose_every_record(spark, scratch):
    # made-up messages: 1 is deleted, 2 is created again after a delete, 3 was renumbered from 1
    image = lambda i: "null" if i is None else f'{{"id": {i}}}'
    change = lambda op, before, after: f'{{"payload": {{"op": "{op}", "before": {image(before)}, "after": {image(after)}}}}}'
    messages = [
        ('{"id": 1}', change("c", None, 1)), ('{"id": 2}', change("c", None, 2)), ('{"id": 2}', change("d", 2, None)),
        (None, change("d", 1, None)), ('{"id": 1}', None), ('{"id": 1}', "{broken"), ('{"id": 2}', change("c", None, 2)),
        ("1", "{broken"), (None, None), (None, change("u", 1, 3)), ('{"id": 3}', change("u", 3, 3)),
    ]
    rows = [(k and k.encode(), v and v.encode(), "crm.public.customers", 0, i, dt.datetime(2026, 3, 1), 0) for i, (k, v) in enumerate(messages)]
    columns = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/tables/change_records.parquet")
    for _ in range(2):
        kept = cdc.forget_deleted_customers(spark, f"{scratch}/tables", f"{scratch}/zone")
        assert sorted(r["offset"] for r in kept.collect()) == [1, 2, 6, 7, 8, 10]
