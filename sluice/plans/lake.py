"""Sales lake jobs: raw landed lines -> processed -> curated -> catalog, daily loads and exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.times import parse_date
from sluice.operators.common import filter_threshold, group_count
from sluice.operators.sales import (invalid_sales_fields, order_sales_summary, sales_summary, top_products,
                                    type_sales)
from sluice.session import new_run_folder, use_utc
from sluice.sinks.files import replace_partitions, sink_csv, sink_parquet
from sluice.sinks.jdbc import sink_jdbc
from sluice.sources.files import read_table, spread

SALES_COLUMNS = ["source_file", "line_no", "date", "product", "quantity", "price", "total"]


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "sales_landing"))


def _typed_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_sales(_landed(spark, tables_dir)).select(*SALES_COLUMNS)


def sales_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processed zone: every landed line with typed date, quantity, price and its total."""
    use_utc(spark)
    return _typed_sales(spark, tables_dir)


def sales_invalid_rows(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Validation report: landed lines with missing or unparseable fields, kept in a quarantine folder."""
    use_utc(spark)
    root = root or new_run_folder(spark, "sales_invalid_rows")
    bad = invalid_sales_fields(_landed(spark, tables_dir))
    sink_parquet(bad, f"{root}/quarantine/sales")
    return spark.read.parquet(f"{root}/quarantine/sales").select("source_file", "line_no", "bad_fields")


def lake_pipeline(spark: SparkSession, raw: DataFrame, root: str, conn: dict | None = None,
                  table: str = "sales_summary") -> DataFrame:
    """Raw sales lines -> processed Parquet -> curated daily summary -> catalog table (and a database table).

    Each zone is written once and read back by the next step, so the raw text
    is parsed once however many actions follow.  Returns the curated summary.
    """
    sink_parquet(type_sales(raw).select(*SALES_COLUMNS), f"{root}/processed/sales")
    processed = spark.read.parquet(f"{root}/processed/sales")
    sink_parquet(sales_summary(processed), f"{root}/curated/sales_summary")
    curated = spark.read.parquet(f"{root}/curated/sales_summary")
    (curated.write.mode("overwrite").format("parquet")
     .option("path", f"{root}/catalog/{table}").saveAsTable(table))
    if conn:
        sink_jdbc(curated, conn, table, mode="overwrite")
    return curated


def lake_sales_job(spark: SparkSession, tables_dir: str, root: str | None = None,
                   conn: dict | None = None, table: str = "sales_summary") -> DataFrame:
    """The lake pipeline over the landed sales lines of a table folder."""
    use_utc(spark)
    root = root or new_run_folder(spark, "lake_sales_job")
    return lake_pipeline(spark, _landed(spark, tables_dir), root, conn, table)


def sales_summary_from_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity, revenue and mean price per ship date and part name, from ``lineitem`` and ``part``."""
    use_utc(spark)
    return order_sales_summary(read_table(spark, tables_dir, "lineitem"), read_table(spark, tables_dir, "part"))


def top_products_per_day(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` best-selling products by revenue on each sale date."""
    use_utc(spark)
    return top_products(sales_summary(_typed_sales(spark, tables_dir)), n)


def daily_etl(spark: SparkSession, raw: DataFrame, root: str, ds: str | None = None,
              transform=None, conn: dict | None = None, raw_filter: Column | None = None) -> None:
    """Load typed sales into the ``ds``-partitioned fact table ``<root>/warehouse_facts``.

    ``transform`` turns raw lines into typed rows with a ``date`` column
    (default: the sales typing).  With ``ds`` only that date is loaded: its raw
    lines, those that pass ``raw_filter`` (default: ``date`` is ``ds`` as text),
    go to ``raw/<ds>``, its typed rows to ``processed/<ds>``, and they replace the
    date's partition, also when there are none.  Without it every date present is
    loaded in one job, with the copies below ``raw`` and ``processed`` partitioned by
    ``ds``.  Reruns are idempotent and other dates stay untouched.  A load record
    (ds, rows, loaded_at) is appended per date.

    With ``conn`` the loaded rows are also appended to the database table
    ``warehouse_facts``; unlike the lake table, that append is not idempotent, so a
    rerun of a date there needs the date's rows removed first.
    """
    transform = transform or (lambda df: type_sales(df).select(*SALES_COLUMNS))
    if ds:
        day = dt.date.fromisoformat(ds)
        lines = raw.filter(F.col("date") == ds if raw_filter is None else raw_filter)
        sink_parquet(lines, f"{root}/raw/{ds}")
        typed = transform(spark.read.schema(lines.schema).parquet(f"{root}/raw/{ds}"))
        sink_parquet(typed.filter(F.col("date") == F.lit(day)), f"{root}/processed/{ds}")
        processed = spark.read.schema(typed.schema).parquet(f"{root}/processed/{ds}")
        sink_parquet(processed, f"{root}/warehouse_facts/ds={ds}")
        processed = processed.withColumn("ds", F.lit(day))
        loads = processed.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(day).alias("ds"), "rows")
    else:
        replace_partitions(raw.withColumn("ds", parse_date(F.col("date"))).filter("ds is not null"), f"{root}/raw", ["ds"])
        typed = transform(raw).withColumn("ds", F.col("date")).filter("ds is not null")
        replace_partitions(typed, f"{root}/processed", ["ds"])
        processed = spark.read.schema(typed.schema).parquet(f"{root}/processed")
        replace_partitions(processed, f"{root}/warehouse_facts", ["ds"])
        loads = processed.groupBy("ds").agg(F.count(F.lit(1)).alias("rows"))
    loads.withColumn("loaded_at", F.current_timestamp()).write.mode("append").parquet(f"{root}/loads")
    if conn:
        sink_jdbc(processed, conn, "warehouse_facts", mode="append")


def read_facts(spark: SparkSession, root: str) -> DataFrame:
    """The fact table as written by :func:`daily_etl` (empty when no date was loaded)."""
    schema = ", ".join(["source_file string", "line_no int", "date date", "product string",
                        "quantity int", "price decimal(10,2)", "total decimal(21,2)", "ds date"])
    return spark.read.schema(schema).parquet(f"{root}/warehouse_facts").select(*SALES_COLUMNS, "ds")


def daily_sales_etl(spark: SparkSession, tables_dir: str, ds: str = "2026-03-15",
                    root: str | None = None) -> DataFrame:
    """For one date: extract, type, replace that date's fact partition and record the load."""
    use_utc(spark)
    root = root or new_run_folder(spark, "daily_sales_etl")
    daily_etl(spark, _landed(spark, tables_dir), root, ds)
    return read_facts(spark, root).filter(F.col("ds") == F.lit(dt.date.fromisoformat(ds)))


def sales_backfill_all_days(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The daily load for every sale date present, as one partition-replacing job."""
    use_utc(spark)
    root = root or new_run_folder(spark, "sales_backfill_all_days")
    daily_etl(spark, _landed(spark, tables_dir), root)
    return read_facts(spark, root)


def department_counts_export(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Customers per market segment, and the customer rows exported as one headerless CSV file."""
    use_utc(spark)
    root = root or new_run_folder(spark, "department_counts_export")
    customers = read_table(spark, tables_dir, "customer")
    sink_csv(customers, f"{root}/export/customers", files=1, header=False)
    return group_count(customers.withColumnRenamed("c_mktsegment", "department"), "department")


def high_balance_customers(spark: SparkSession, tables_dir: str, threshold: float = 5000.00) -> DataFrame:
    """Customers whose account balance is at or above ``threshold``."""
    use_utc(spark)
    customers = read_table(spark, tables_dir, "customer").select("c_custkey", "c_name", "c_acctbal")
    return filter_threshold(customers, "c_acctbal", threshold)


# DuckDB SQL stating what the sales jobs return, over the raw tables registered as views.

# Landed sales lines typed as the processed zone types them (raw text kept as raw_*).
TYPED_SALES_CTE = r"""
WITH typed_sales AS (
  SELECT source_file, line_no, date AS raw_date, quantity AS raw_quantity, price AS raw_price,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS date,
    product,
    CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?[0-9]+(\.[0-9]*)?')
         THEN TRY_CAST(regexp_extract(trim(quantity, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(round(TRY_CAST(trim(price, ' ') AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS price
  FROM sales_landing
), typed AS (
  SELECT *, CAST(quantity * price AS DECIMAL(21,2)) AS total FROM typed_sales
)
"""

SALES_PROCESSED_SQL = TYPED_SALES_CTE + """
SELECT source_file, line_no, date, product, quantity, price, total FROM typed
"""

SALES_INVALID_ROWS_SQL = TYPED_SALES_CTE + """
SELECT source_file, line_no, bad_fields FROM (
  SELECT source_file, line_no,
    [f FOR f IN [
      CASE WHEN raw_date IS NULL OR date IS NULL THEN 'date' END,
      CASE WHEN product IS NULL OR (raw_date = 'date' AND product = 'product' AND raw_quantity = 'quantity'
        AND raw_price = 'price') THEN 'product' END,
      CASE WHEN raw_quantity IS NULL OR quantity IS NULL THEN 'quantity' END,
      CASE WHEN raw_price IS NULL OR price IS NULL THEN 'price' END] IF f IS NOT NULL] AS bad_fields
  FROM typed)
WHERE len(bad_fields) > 0
"""

# Mean of a decimal(10,2) column rounded half up (away from zero) to 6 places, in exact integers.
MEAN_PRICE_6 = """CAST(CAST(CASE WHEN sum(price * 100) >= 0
      THEN (2 * CAST(sum(price * 100) AS HUGEINT) * 10000 + count(price)) // (2 * count(price))
      ELSE -((2 * CAST(-sum(price * 100) AS HUGEINT) * 10000 + count(price)) // (2 * count(price))) END
    AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(14,6))"""

# Per (date, product): line count, quantity, revenue and the plain mean price.
DAILY_SALES_SUMMARY_SQL = TYPED_SALES_CTE + f"""
SELECT date, product, count(*) AS transactions,
  CAST(sum(quantity) AS BIGINT) AS total_quantity,
  CAST(sum(total) AS DECIMAL(31,2)) AS total_revenue,
  {MEAN_PRICE_6} AS avg_price
FROM typed GROUP BY date, product
"""

TOP_PRODUCTS_PER_DAY_SQL = TYPED_SALES_CTE + """
, summary AS (
  SELECT date, product, CAST(sum(total) AS DECIMAL(31,2)) AS total_revenue
  FROM typed GROUP BY date, product
)
SELECT date, CAST(rank AS INTEGER) AS rank, product, total_revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY total_revenue DESC, product ASC) AS rank
  FROM summary
  WHERE date IS NOT NULL AND product IS NOT NULL AND total_revenue IS NOT NULL)
WHERE rank <= 5
"""

DAILY_SALES_ETL_SQL = TYPED_SALES_CTE + """
SELECT source_file, line_no, date, product, quantity, price, total, date AS ds
FROM typed WHERE date = DATE '2026-03-15'
"""

SALES_BACKFILL_ALL_DAYS_SQL = TYPED_SALES_CTE + """
SELECT source_file, line_no, date, product, quantity, price, total, date AS ds
FROM typed WHERE date IS NOT NULL
"""

# Order lines typed as sales (ship date, part name, whole quantity, retail price) and summarised per day and part.
ORDER_SALES_SUMMARY_SQL = """
WITH lines AS (
  SELECT CAST(l_shipdate AS DATE) AS date, p_name AS product, CAST(l_quantity AS INTEGER) AS quantity,
    CAST(p_retailprice AS DECIMAL(10,2)) AS price
  FROM lineitem JOIN part ON l_partkey = p_partkey
)
SELECT date, product, count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS total_quantity,
  CAST(sum(quantity * price) AS DECIMAL(31,2)) AS total_revenue,
  """ + MEAN_PRICE_6 + """ AS avg_price
FROM lines GROUP BY date, product
"""

DEPARTMENT_COUNTS_SQL = """
SELECT c_mktsegment AS department, count(*) AS count FROM customer GROUP BY c_mktsegment
"""

HIGH_BALANCE_CUSTOMERS_SQL = """
SELECT c_custkey, c_name, c_acctbal FROM customer WHERE c_acctbal >= 5000.00
"""
