import datetime as dt
from decimal import Decimal

import pytest

from sluice.operators.sales import invalid_sales_fields, sales_summary, type_sales
from sluice.plans import lake
from tests.oracle import assert_same

# Sales lines below are made up for the tests.
RAW = "source_file string, line_no int, date string, product string, quantity string, price string"


def test_typing_rules(spark):
    rows = [
        ("f", 1, "2024-01-01", "Laptop", "5", "999.99"),
        ("f", 2, "2024-02-30", "Mouse", " 2.7 ", "29.999"),   # impossible date, fraction, 3 decimals
        ("f", 3, "2024/01/02", "Pad", "-1", "1e2"),           # other date format, exponent
        ("f", 4, "2024-01-02", " pad ", "ten", "$5.00"),      # words, currency sign
        ("f", 5, "2024-01-02", None, "1e3", "5,00"),          # exponent quantity, comma decimal
        ("f", 6, "2024-01-02", "x", "99999999999", "123456789.99"),  # overflowing int and decimal
        ("f", 7, None, "y", None, None),
        ("f", 8, "date", "product", "quantity", "price"),     # repeated header line
    ]
    typed = {r["line_no"]: r for r in type_sales(spark.createDataFrame(rows, RAW)).collect()}
    assert typed[1]["date"] == dt.date(2024, 1, 1) and typed[1]["total"] == Decimal("4999.95")
    assert typed[2]["date"] is None and typed[2]["quantity"] == 2 and typed[2]["price"] == Decimal("30.00")
    assert typed[3]["date"] is None and typed[3]["quantity"] == -1 and typed[3]["price"] == Decimal("100.00")
    assert typed[4]["product"] == " pad " and typed[4]["quantity"] is None and typed[4]["price"] is None
    assert typed[5]["quantity"] is None and typed[5]["price"] is None
    assert typed[6]["quantity"] is None and typed[6]["price"] is None
    assert typed[2]["total"] == Decimal("60.00")
    bad = {r["line_no"]: r["bad_fields"] for r in invalid_sales_fields(spark.createDataFrame(rows, RAW)).collect()}
    assert 1 not in bad
    assert bad[2] == ["date"]
    assert bad[4] == ["quantity", "price"]
    assert bad[5] == ["product", "quantity", "price"]
    assert bad[7] == ["date", "quantity", "price"]
    assert bad[8] == ["date", "product", "quantity", "price"]


def test_summary_mean_is_per_line(spark):
    rows = [("f", 1, "2024-01-01", "A", "1", "10.00"), ("f", 2, "2024-01-01", "A", "9", "20.00"),
            ("f", 3, "2024-01-01", "B", "x", None)]
    out = {r["product"]: r for r in sales_summary(type_sales(spark.createDataFrame(rows, RAW))).collect()}
    a = out["A"]
    assert (a["transactions"], a["total_quantity"], a["total_revenue"], a["avg_price"]) == (
        2, 10, Decimal("190.00"), Decimal("15.000000"))
    b = out["B"]
    assert b["transactions"] == 1 and b["total_quantity"] is None and b["avg_price"] is None


def test_three_product_example(spark):
    rows = [("s", 1, "2024-01-01", "Kettle", "3", "41.50"), ("s", 2, "2024-01-01", "Ladder", "12", "7.25"),
            ("s", 3, "2024-01-02", "Teapot", "6", "18.05")]
    out = sorted(tuple(r) for r in sales_summary(type_sales(spark.createDataFrame(rows, RAW))).collect())
    assert out == [
        (dt.date(2024, 1, 1), "Kettle", 1, 3, Decimal("124.50"), Decimal("41.500000")),
        (dt.date(2024, 1, 1), "Ladder", 1, 12, Decimal("87.00"), Decimal("7.250000")),
        (dt.date(2024, 1, 2), "Teapot", 1, 6, Decimal("108.30"), Decimal("18.050000")),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (lake.sales_processed, lake.SALES_PROCESSED_SQL),
    (lake.sales_invalid_rows, lake.SALES_INVALID_ROWS_SQL),
    (lake.lake_sales_job, lake.DAILY_SALES_SUMMARY_SQL),
    (lake.top_products_per_day, lake.TOP_PRODUCTS_PER_DAY_SQL),
    (lake.sales_backfill_all_days, lake.SALES_BACKFILL_ALL_DAYS_SQL),
    (lake.daily_sales_etl, lake.DAILY_SALES_ETL_SQL),
    (lake.department_counts_export, lake.DEPARTMENT_COUNTS_SQL),
    (lake.high_balance_customers, lake.HIGH_BALANCE_CUSTOMERS_SQL),
    (lake.sales_summary_from_orders, lake.ORDER_SALES_SUMMARY_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_duckdb_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), sql, tables)


def test_daily_rerun_keeps_other_days(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    lake.sales_backfill_all_days(spark, tables, root=scratch)
    before = sorted(map(tuple, lake.read_facts(spark, scratch).collect()))
    lake.daily_sales_etl(spark, tables, ds="2026-03-05", root=scratch)
    after = sorted(map(tuple, lake.read_facts(spark, scratch).collect()))
    assert before == after
    loads = spark.read.parquet(f"{scratch}/loads").filter("ds = date'2026-03-05'").count()
    assert loads == 2


@pytest.mark.parametrize("folder,ds", [("sf0.01", "2026-03-05"), ("odd", "2026-03-01"), ("sf0.1", "2026-03-15")])
def test_daily_load_of_a_date_with_sales(spark, data_root, folder, ds):
    tables = f"{data_root}/{folder}"
    got = lake.daily_sales_etl(spark, tables, ds=ds)
    assert got.count() > 0
    assert_same(got, lake.DAILY_SALES_ETL_SQL.replace("2026-03-15", ds), tables)
