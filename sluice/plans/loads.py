"""Loads that can be repeated: each run on the same ``root`` adds only what earlier runs lack.

What a run wrote counts once its version is committed below ``root``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.numbers import parse_decimal
from sluice.functions.times import utc_date
from sluice.operators.events import decode_events
from sluice.operators.log import committed_changes, last_rows
from sluice.operators.sales import type_sales
from sluice.plans.events import EVENTS_DECODE_SQL
from sluice.plans.lake import TYPED_SALES_CTE
from sluice.session import new_run_folder, use_utc
from sluice.sinks.topics import to_messages
from sluice.sources.files import read_table
from sluice.streaming.state import BatchVersions

LOAD_TIME = "2026-04-01T00:00:00+00:00"
LINE = ["source_file", "line_no", "date", "product", "quantity", "price"]


def _next(spark: SparkSession, root: str):
    """The versions below ``root``, the last commit (none at first) and the number of the next one."""
    versions = BatchVersions(root)
    last = versions.latest(spark)
    return versions, last, 0 if last is None else last["batch"] + 1


def cdc_log_capture(spark: SparkSession, tables_dir: str, table: str = "public.products",
                    root: str | None = None) -> DataFrame:
    """Every committed row change of ``table`` from its database's log, published to a change topic.

    A later run takes up the transactions committed since. Changes of one row keep
    their commit order in the topic.
    """
    use_utc(spark)
    root = root or new_run_folder(spark, "cdc_log_capture")
    versions, last, version = _next(spark, root)
    log = read_table(spark, tables_dir, "source_log")
    commits = (log.filter("action = 'commit'").groupBy("xid")
               .agg(F.min("lsn").alias("commit_lsn"), F.min_by("logged_at", "lsn").alias("committed_at")))
    if last is not None:
        commits = commits.filter(F.col("commit_lsn") > last["captured_lsn"])
    code = F.when(F.col("action") == "insert", "c").when(F.col("action") == "update", "u").when(F.col("action") == "delete", "d")
    changes = (log.filter(F.col("table_name") == table).withColumn("op", code).filter("op is not null").join(commits, "xid")
               .select("lsn", "commit_lsn", "committed_at", "op", "id", "name", "price", "updated_at"))
    versions.write(changes, "changes", version)
    new = spark.read.parquet(versions.path("changes", version))
    # a run that stops before its commit is repeated under the same version, which replaces these messages
    versions.write(to_messages(new.repartition("id").sortWithinPartitions("commit_lsn", "lsn"), table, "id"), "topic", version)
    top = new.agg(F.max("commit_lsn")).first()[0]
    top = top if top is not None else -1 if last is None else last["captured_lsn"]
    versions.commit(spark, version, {"captured_lsn": top}, "captured_lsn bigint")
    return spark.read.parquet(f"{root}/changes").filter(F.col("batch") <= version).drop("batch")


def products_checked_load(spark: SparkSession, tables_dir: str, root: str | None = None,
                          load_time: str = LOAD_TIME) -> DataFrame:
    """The parts catalogue checked against the products table's rules; good rows are loaded, others set aside."""
    use_utc(spark)
    root = root or new_run_folder(spark, "products_checked_load")
    versions, last, version = _next(spark, root)
    given = F.col("p_retailprice")
    rows = read_table(spark, tables_dir, "part").select(
        F.col("p_partkey").alias("id"), F.col("p_name").alias("name"), parse_decimal(given.cast("string")).alias("price"), given.alias("_given"))
    rules = {"name_null": F.col("name").isNull(), "name_too_long": F.char_length("name") > 255,
             "price_null": F.col("_given").isNull(), "price_out_of_range": F.col("_given").isNotNull() & F.col("price").isNull()}
    checked = rows.withColumn("broken_rules", F.array_compact(F.array(*[F.when(broken, name) for name, broken in rules.items()]))).drop("_given")
    versions.write(checked, "checked", version)
    checked = spark.read.parquet(versions.path("checked", version))
    good = checked.filter(F.size("broken_rules") == 0).drop("broken_rules").dropDuplicates(["id"])
    if last is not None:
        good = good.join(spark.read.parquet(f"{root}/products").filter(F.col("batch") < version).select("id"), "id", "left_anti")
    versions.write(good.withColumn("updated_at", F.lit(dt.datetime.fromisoformat(load_time))), "products", version)
    versions.write(checked.filter(F.size("broken_rules") > 0), "rejects", version)
    versions.commit(spark, version)
    return checked


def sales_files_load_once(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Landed sales lines typed into the processed zone, each once however often its file lands, and a ledger of the files."""
    use_utc(spark)
    root = root or new_run_folder(spark, "sales_files_load_once")
    versions, last, version = _next(spark, root)
    landed = read_table(spark, tables_dir, "sales_landing").select(*LINE, F.lit(1).cast("bigint").alias("landed"), F.lit(True).alias("new"))
    if last is not None:
        earlier = spark.read.parquet(versions.path("lines", last["batch"]))
        landed = landed.unionByName(earlier.select(*LINE, "landed", F.lit(False).alias("new")))
    versions.write(landed.groupBy(*LINE).agg(F.sum("landed").alias("landed"), F.min("new").alias("new")), "lines", version)
    lines = spark.read.parquet(versions.path("lines", version))
    typed = type_sales(lines)
    versions.write(typed.filter("new").select(*LINE, "total"), "processed", version)
    ledger = typed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("landed") - 1).alias("repeated_rows"), F.sum("total").cast("decimal(31,2)").alias("revenue"))
    versions.write(ledger, "ledger", version)
    versions.commit(spark, version)
    return spark.read.parquet(versions.path("ledger", version))


def warehouse_facts_backfill(spark: SparkSession, tables_dir: str, root: str | None = None,
                             load_time: str = LOAD_TIME) -> DataFrame:
    """The warehouse facts with the topic's events that they lack added as one new loader batch.

    Only added rows are written, one batch for each run. A later run reads the fact table as it is then,
    with what was loaded since, and adds events that neither it nor an earlier run has.
    """
    use_utc(spark)
    root = root or new_run_folder(spark, "warehouse_facts_backfill")
    versions, last, version = _next(spark, root)
    facts = read_table(spark, tables_dir, "warehouse_facts")
    if last is not None:
        facts = facts.unionByName(spark.read.schema(facts.schema).parquet(*[versions.path("added", v) for v in range(version)]))
    events = decode_events(read_table(spark, tables_dir, "event_records")).filter("event_id is not null")
    row = F.struct("user_id", "event_type", "amount", "event_time")
    missing = (events.join(facts.select("event_id").distinct(), "event_id", "left_anti")
               .groupBy("event_id").agg(F.min_by(row, F.struct("partition", "offset")).alias("row")).select("event_id", "row.*"))
    batch = facts.agg(F.coalesce(F.max("batch_id"), F.lit(0)) + 1).scalar()
    added = missing.withColumns({"ds": utc_date(F.col("event_time")), "batch_id": batch.cast("bigint"),
                                 "loaded_at": F.lit(dt.datetime.fromisoformat(load_time))}).select(facts.columns)
    versions.write(added, "added", version)
    versions.commit(spark, version)
    return facts.unionByName(spark.read.schema(facts.schema).parquet(versions.path("added", version)))


PRODUCT_TABLES = ("public.products", "public.products_staging")
REPLICA_MOMENT = "2026-03-20T00:00:00+00:00"


def products_tables_one_commit(spark: SparkSession, tables_dir: str, tables: Sequence[str] = PRODUCT_TABLES,
                               moment: str = REPLICA_MOMENT, root: str | None = None) -> DataFrame:
    """Replicas of several tables of one database, all as of the last commit up to ``moment``.

    One commit of a version advances every replica by the same whole transactions. A later run with a later moment
    applies only what was committed since. Deleted rows stay in the replicas' state, so that nothing revives them.
    """
    use_utc(spark)
    root = root or new_run_folder(spark, "products_tables_one_commit")
    versions, last, version = _next(spark, root)
    until = dt.datetime.fromisoformat(moment)
    log = read_table(spark, tables_dir, "source_log")
    applied = None
    if last is not None:
        applied = last["log_end"], last["until"].astimezone(dt.timezone.utc)
        if last["table_names"] != "\n".join(tables) or until < applied[1]:
            raise ValueError(f"the replicas below {root} hold other tables or a later moment")
    log_end = log.agg(F.coalesce(F.max("lsn"), F.lit(-1))).first()[0]
    state = last_rows(committed_changes(log.filter(F.col("lsn") <= log_end), tables, until, applied))
    if last is not None:
        state = last_rows(state.unionByName(spark.read.schema(state.schema).parquet(versions.path("replicas", last["batch"]))))
    # one folder for each table, replaced if a stopped run is repeated
    state.repartition("table_name", "id").write.mode("overwrite").partitionBy("table_name").parquet(versions.path("replicas", version))
    versions.commit(spark, version, {"log_end": log_end, "until": until, "table_names": "\n".join(tables)}, "log_end bigint, until timestamp, table_names string")
    replicas = spark.read.schema(state.schema).parquet(versions.path("replicas", version))
    return replicas.filter("action <> 'delete'").select("table_name", "id", "name", "price", "updated_at", "commit_lsn")


# DuckDB SQL stating what a first run returns, over the raw tables registered as views.

CDC_LOG_CAPTURE_SQL = """
WITH commits AS (
  SELECT xid, min(lsn) AS commit_lsn, arg_min(logged_at, lsn) AS committed_at FROM source_log WHERE action = 'commit' GROUP BY xid
)
SELECT lsn, commit_lsn, timezone('UTC', committed_at) AS committed_at,
  CASE action WHEN 'insert' THEN 'c' WHEN 'update' THEN 'u' ELSE 'd' END AS op, id, name, price, timezone('UTC', updated_at) AS updated_at
FROM source_log JOIN commits USING (xid)
WHERE table_name = 'public.products' AND action IN ('insert', 'update', 'delete')
"""

PRODUCTS_CHECKED_LOAD_SQL = """
WITH typed AS (
  SELECT p_partkey AS id, p_name AS name, p_retailprice AS given,
    TRY_CAST(round(TRY_CAST(CAST(p_retailprice AS VARCHAR) AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS price
  FROM part
)
SELECT id, name, price, [r FOR r IN [
    CASE WHEN name IS NULL THEN 'name_null' END, CASE WHEN length(name) > 255 THEN 'name_too_long' END,
    CASE WHEN given IS NULL THEN 'price_null' END,
    CASE WHEN given IS NOT NULL AND price IS NULL THEN 'price_out_of_range' END] IF r IS NOT NULL] AS broken_rules
FROM typed
"""

SALES_FILES_LOAD_ONCE_SQL = TYPED_SALES_CTE + """
, lines AS (
  SELECT source_file, line_no, raw_date, product, raw_quantity, raw_price, any_value(total) AS total, count(*) AS landed
  FROM typed GROUP BY ALL
)
SELECT source_file, count(*) AS lines, CAST(sum(landed - 1) AS BIGINT) AS repeated_rows, CAST(sum(total) AS DECIMAL(31,2)) AS revenue
FROM lines GROUP BY source_file
"""

WAREHOUSE_FACTS_BACKFILL_SQL = f"""
WITH decoded AS ({EVENTS_DECODE_SQL}), missing AS (
  SELECT * FROM decoded WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM warehouse_facts WHERE event_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY partition, "offset") = 1
)
SELECT event_id, user_id, event_type, amount, timezone('UTC', event_time) AS event_time, ds, batch_id, timezone('UTC', loaded_at) AS loaded_at
FROM warehouse_facts
UNION ALL
SELECT event_id, user_id, event_type, amount, event_time, CAST(event_time AS DATE),
  (SELECT coalesce(max(batch_id), 0) + 1 FROM warehouse_facts), TIMESTAMP '2026-04-01 00:00:00'
FROM missing
"""

PRODUCTS_TABLES_ONE_COMMIT_SQL = """
WITH commits AS (
  SELECT xid, min(lsn) AS commit_lsn, arg_min(logged_at, lsn) AS committed_at FROM source_log WHERE action = 'commit' GROUP BY xid
), latest AS (
  SELECT * FROM source_log JOIN commits USING (xid)
  WHERE table_name IN ('public.products', 'public.products_staging') AND action IN ('insert', 'update', 'delete')
    AND id IS NOT NULL AND committed_at <= TIMESTAMPTZ '2026-03-20 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY commit_lsn DESC, lsn DESC) = 1
)
SELECT table_name, id, name, price, timezone('UTC', updated_at) AS updated_at, commit_lsn FROM latest WHERE action <> 'delete'
"""
