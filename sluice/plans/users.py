"""Users-table jobs: bronze ingestion, constraint checks, id assignment, deduplication, publishing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.common import count_rows, limit_rows
from sluice.operators.tables import check_constraints, dedup_latest, insert_rows, shared_emails
from sluice.session import new_run_folder, use_utc
from sluice.sinks.files import sink_snapshot
from sluice.sinks.topics import sink_topic, to_messages
from sluice.sources.files import read_table, scan_snapshot
from sluice.sources.jdbc import scan_jdbc

LOAD_TIME = "2026-04-01T00:00:00+00:00"


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_users")


def bronze_ingest(spark: SparkSession, source: DataFrame, root: str, schema: str, table: str,
                  fmt: str = "parquet") -> tuple[DataFrame, int]:
    """Copy a table unchanged to ``<root>/<schema>/<table>``, replacing it; count it and read it back.

    The count is also kept in ``<root>/loads``, one row per load.

    Works for any schema: columns, types, repeats and nulls are kept as they are.
    """
    path = f"{root}/{schema}/{table}"
    sink_snapshot(source, path, fmt)
    back = scan_snapshot(spark, path, fmt)
    rows = count_rows(back).first()[0]
    record = spark.range(1).select(F.lit(schema).alias("schema"), F.lit(table).alias("table"),
                                   F.lit(rows).cast("bigint").alias("rows"), F.current_timestamp().alias("loaded_at"))
    record.write.mode("append").parquet(f"{root}/loads")
    return back, rows


def bronze_ingest_users(spark: SparkSession, tables_dir: str, root: str | None = None,
                        conn: dict | None = None, split: dict | None = None) -> DataFrame:
    """The users table copied into the bronze zone at ``<root>/public/app_users`` and read back.

    With ``conn`` the table is read from the database over JDBC, in parallel
    range reads when ``split`` names a column and bounds; otherwise from the
    table folder.
    """
    use_utc(spark)
    root = root or new_run_folder(spark, "bronze")
    source = scan_jdbc(spark, conn, "public.app_users", split) if conn else _users(spark, tables_dir)
    back, _ = bronze_ingest(spark, source, root, "public", "app_users")
    return back


def bronze_sample_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Ten rows of the bronze users table after ingestion, in no defined order."""
    return limit_rows(bronze_ingest_users(spark, tables_dir), n)


def user_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User rows breaking the primary-key or 100-character length rules, one row per rule."""
    use_utc(spark)
    return check_constraints(_users(spark, tables_dir), "id", {"name": 100, "email": 100})


def append_users_with_ids(spark: SparkSession, tables_dir: str, load_time: str = LOAD_TIME) -> DataFrame:
    """Rows without ids get ids after the current maximum, in creation order; missing times get the load time."""
    use_utc(spark)
    moment = dt.datetime.fromisoformat(load_time)
    order = [F.col("created_at").asc_nulls_last(), F.col("name").asc_nulls_last(),
             F.col("email").asc_nulls_last()]
    return insert_rows(_users(spark, tables_dir), "id", order, {"created_at": F.lit(moment)})


def users_dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user id: the most recently created one."""
    use_utc(spark)
    return dedup_latest(_users(spark, tables_dir), "id", "created_at", ["name", "email"])


def email_duplicate_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Email addresses shared by more than one user id, ignoring case and surrounding spaces."""
    use_utc(spark)
    return shared_emails(_users(spark, tables_dir))


def publish_users_topic(spark: SparkSession, tables_dir: str, target=None, topic: str = "users") -> DataFrame:
    """Each user row as a JSON message keyed by id, published to ``topic`` and read back.

    ``target`` is a mapping of Kafka options, or a folder; by default a fresh
    topic folder below the run folder.
    """
    use_utc(spark)
    messages = to_messages(_users(spark, tables_dir), topic, "id")
    if isinstance(target, dict):
        sink_topic(messages, target, topic)
        return messages
    folder = target or f"{new_run_folder(spark, 'publish_users_topic')}/topics/{topic}"
    sink_topic(messages, folder)
    return spark.read.parquet(folder)


# DuckDB SQL stating what the users jobs return, over the raw tables registered as views.

USER_CONSTRAINT_VIOLATIONS_SQL = """
WITH dup AS (SELECT id FROM app_users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1),
u AS (SELECT a.id, a.name, a.email, timezone('UTC', a.created_at) AS created_at, d.id IS NOT NULL AS is_dup
      FROM app_users a LEFT JOIN dup d ON a.id = d.id)
SELECT id, name, email, created_at, 'null_key' AS rule FROM u WHERE id IS NULL
UNION ALL SELECT id, name, email, created_at, 'duplicate_key' FROM u WHERE is_dup
UNION ALL SELECT id, name, email, created_at, 'name_too_long' FROM u WHERE length(name) > 100
UNION ALL SELECT id, name, email, created_at, 'email_too_long' FROM u WHERE length(email) > 100
"""

APPEND_USERS_WITH_IDS_SQL = """
WITH base AS (SELECT coalesce(max(id), 0) AS b FROM app_users)
SELECT id, name, email, timezone('UTC', created_at) AS created_at FROM app_users WHERE id IS NOT NULL
UNION ALL
SELECT (SELECT b FROM base) + row_number() OVER (
         ORDER BY created_at ASC NULLS LAST, name ASC NULLS LAST, email ASC NULLS LAST) AS id,
  name, email, coalesce(timezone('UTC', created_at), TIMESTAMP '2026-04-01 00:00:00') AS created_at
FROM app_users WHERE id IS NULL
"""

USERS_DEDUP_LATEST_SQL = """
SELECT id, name, email, timezone('UTC', created_at) AS created_at FROM app_users WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id
  ORDER BY created_at DESC NULLS LAST, name ASC NULLS LAST, email ASC NULLS LAST) = 1
"""

EMAIL_DUPLICATE_USERS_SQL = r"""
SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email, list_sort(list(DISTINCT id)) AS ids,
  count(*) AS rows
FROM app_users WHERE id IS NOT NULL AND email IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT id) > 1
"""

BRONZE_INGEST_USERS_SQL = """
SELECT id, name, email, timezone('UTC', created_at) AS created_at FROM app_users
"""

# Messages keyed by the id's text; the value is the row as JSON with microsecond UTC times.
PUBLISH_USERS_TOPIC_SQL = """
SELECT encode(CAST(id AS VARCHAR)) AS key,
  encode(CAST(json_object('id', id, 'name', name, 'email', email,
    'created_at', strftime(timezone('UTC', created_at), '%Y-%m-%dT%H:%M:%S.%fZ')) AS VARCHAR)) AS value,
  'users' AS topic
FROM app_users
"""
