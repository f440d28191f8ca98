"""Repeatable loads: first runs against SQL, later runs against what they may add."""

import base64
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sluice.functions.numbers import decimal_from_wire
from sluice.operators import cdc as cdc_ops
from sluice.operators.tables import check_constraints, insert_rows
from sluice.plans import cdc, lake, loads
from tests.oracle import assert_same

JOBS = [(loads.cdc_log_capture, loads.CDC_LOG_CAPTURE_SQL), (loads.products_checked_load, loads.PRODUCTS_CHECKED_LOAD_SQL),
        (loads.sales_files_load_once, loads.SALES_FILES_LOAD_ONCE_SQL), (loads.warehouse_facts_backfill, loads.WAREHOUSE_FACTS_BACKFILL_SQL),
        (loads.products_tables_one_commit, loads.PRODUCTS_TABLES_ONE_COMMIT_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=lambda x: getattr(x, "__name__", "sql"))
def test_first_run_matches_sql(spark, data_root, folder, job, sql):
    assert_same(job(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


def test_second_runs_add_nothing(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    for job, added in ((loads.cdc_log_capture, "changes"), (loads.products_checked_load, "products"), (loads.sales_files_load_once, "processed")):
        root = f"{scratch}/{job.__name__}"
        job(spark, tables, root=root)
        job(spark, tables, root=root)
        assert spark.read.parquet(f"{root}/{added}/batch=0").count() > 0 and spark.read.parquet(f"{root}/{added}/batch=1").count() == 0
    first = loads.warehouse_facts_backfill(spark, tables, f"{scratch}/facts").count()
    assert loads.warehouse_facts_backfill(spark, tables, f"{scratch}/facts").count() == first


def test_wire_decimals_of_any_length(spark):
    cases = [(n, size) for n in (-2999, 99999, 0, -1, 127, 128, -128, -129, 10**10 - 1) for size in (5, 8, 9, 20)]
    rows = [(base64.b64encode(n.to_bytes(size, "big", signed=True)).decode(), n) for n, size in cases] + [("", None), ("!", None), (None, None)]
    rows.append((base64.b64encode((10**10).to_bytes(9, "big", signed=True)).decode(), None))
    for r in spark.createDataFrame(rows, "wire string, n long").select("n", decimal_from_wire(F.col("wire")).alias("got")).collect():
        assert r["got"] == (None if r["n"] is None else Decimal(r["n"]).scaleb(-2))


def test_ids_stay_unique_with_sampled_ranges(spark):
    table = spark.range(400_000).select(F.lit(None).cast("bigint").alias("id"), F.hash("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("other")).repartition(6)
    ids = insert_rows(table, "id", [F.col("k")], partitions=40).agg(F.count_distinct("id"), F.min("id"), F.max("id")).first()
    assert tuple(ids) == (400_000, 1, 400_000)


def test_null_rules(spark):
    rows = spark.createDataFrame([(1, None), (2, "x")], "id long, name string")
    assert [tuple(r) for r in check_constraints(rows, "id", {}, ["name"]).collect()] == [(1, None, "name_null")]


def test_change_times_out_of_range_have_no_day(spark):
    rows = spark.createDataFrame([("d", "t", "c", 99999999999999999), ("d", "t", "c", -1)], "database string, table string, operation string, timestamp long")
    assert {r["day"] for r in cdc_ops.change_counts(rows).collect()} == {None, dt.date(1969, 12, 31)}


def test_empty_rerun_empties_the_date_only(spark, scratch):
    # made-up sales lines
    raw = spark.createDataFrame([("f", 1, f"2026-03-{d}", "tea", "1", "2.00") for d in (14, 15)], "source_file string, line_no int, date string, product string, quantity string, price string")
    for ds in ("2026-03-14", "2026-03-15"):
        lake.daily_etl(spark, raw, scratch, ds)
    lake.daily_etl(spark, raw.filter("date <> '2026-03-15'"), scratch, "2026-03-15")
    assert [str(r["ds"]) for r in lake.read_facts(spark, scratch).collect()] == ["2026-03-14"]
    assert spark.read.parquet(f"{scratch}/processed/2026-03-15").count() == 0
    last = spark.read.parquet(f"{scratch}/loads").orderBy(F.col("loaded_at").desc()).first()
    assert (str(last["ds"]), last["rows"]) == ("2026-03-15", 0)


def test_replica_keeps_rows_whose_records_are_gone(spark, data_root, scratch):
    whole = {r["id"]: r for r in cdc.cdc_products_replica(spark, f"{data_root}/odd").collect()}
    records = spark.read.parquet(f"{data_root}/odd/change_records.parquet")
    middle = records.filter(F.col("topic") == "shop.public.products").agg(F.median("offset")).first()[0]
    for name, part in (("old", F.col("offset") <= middle), ("new", F.col("offset") > middle)):
        records.filter(part).write.parquet(f"{scratch}/{name}/change_records.parquet")
    for name in ("old", "new", "old"):
        got = cdc.cdc_products_replica(spark, f"{scratch}/{name}", f"{scratch}/replica")
    assert {r["id"]: r for r in got.collect()} == whole


def _split_log(spark, data_root, scratch, lsn):
    """A table folder whose log ends at ``lsn``."""
    log = spark.read.parquet(f"{data_root}/odd/source_log.parquet")
    log.filter(F.col("lsn") <= lsn).write.parquet(f"{scratch}/{lsn}/source_log.parquet")
    return f"{scratch}/{lsn}"


def test_replicas_in_steps_equal_one_run(spark, data_root, scratch):
    """The log grows and the moment advances between runs; one run stops before its commit and is repeated."""
    whole = f"{data_root}/odd"
    ends = spark.read.parquet(f"{whole}/source_log.parquet").approxQuantile("lsn", [0.3, 0.6], 0)
    parts = [_split_log(spark, data_root, scratch, int(e)) for e in ends]
    root = f"{scratch}/replicas"
    for tables_dir, moment in ((parts[0], "2026-03-12T00:00:00+00:00"), (parts[0], "2026-03-12T00:00:00+00:00"), (parts[1], "2026-03-18T00:00:00+00:00")):
        loads.products_tables_one_commit(spark, tables_dir, moment=moment, root=root)
    # made-up rest of a run that stopped before its commit
    spark.createDataFrame([(1,)], "id bigint").write.parquet(f"{root}/replicas/batch=3/table_name=public.products")
    assert_same(loads.products_tables_one_commit(spark, whole, root=root), loads.PRODUCTS_TABLES_ONE_COMMIT_SQL, whole)
    with pytest.raises(ValueError):
        loads.products_tables_one_commit(spark, whole, moment="2026-03-01T00:00:00+00:00", root=root)


def test_stopped_capture_publishes_each_change_once(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    whole = loads.cdc_log_capture(spark, tables, root=f"{scratch}/a").count()
    # made-up rest of a run that published and then stopped
    spark.read.parquet(f"{scratch}/a/topic/batch=0").write.parquet(f"{scratch}/b/topic/batch=0")
    loads.cdc_log_capture(spark, tables, root=f"{scratch}/b")
    loads.cdc_log_capture(spark, tables, root=f"{scratch}/b")
    assert spark.read.parquet(f"{scratch}/b/topic").count() == whole > 0


def test_backfill_sees_batches_loaded_since(spark, data_root, scratch):
    source = f"{data_root}/odd"
    facts, records = (spark.read.parquet(f"{source}/{t}.parquet") for t in ("warehouse_facts", "event_records"))
    for name, rows in (("first", facts.filter("batch_id % 2 = 0")), ("second", facts)):
        rows.write.parquet(f"{scratch}/{name}/warehouse_facts.parquet")
        records.write.parquet(f"{scratch}/{name}/event_records.parquet")
    loads.warehouse_facts_backfill(spark, f"{scratch}/first", f"{scratch}/root")
    added = spark.read.parquet(f"{scratch}/root/added/batch=0").count()
    assert loads.warehouse_facts_backfill(spark, f"{scratch}/second", f"{scratch}/root").count() == facts.count() + added
