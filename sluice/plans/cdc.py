"""Change-data jobs: decoding, quarantine, routing, replicas, histories and snapshot capture."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.numbers import round_half_up
from sluice.operators import cdc, digests, replica
from sluice.operators.tables import update_where
from sluice.session import new_run_folder, use_utc
from sluice.sinks.files import sink_parquet
from sluice.sources.files import read_table, spread
from sluice.streaming.state import BatchVersions

PRODUCTS_TOPIC = "shop.public.products"
CUSTOMERS_TOPIC = "crm.public.customers"
LEGACY_PRODUCTS_TOPIC = "legacy.public.products"


def _records(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    df = read_table(spark, tables_dir, "change_records")
    return spread(df.filter(F.col("topic") == topic) if topic else df)


def cdc_normalize_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable change message of any table as operation, images, table, database and time."""
    use_utc(spark)
    return cdc.cdc_normalize(_records(spark, tables_dir))


def cdc_quarantine_rejects(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Undecodable change messages with a reason, written to a quarantine table and read back."""
    use_utc(spark)
    root = root or new_run_folder(spark, "cdc_quarantine_rejects")
    sink_parquet(cdc.change_rejects(_records(spark, tables_dir), keep_record=True), f"{root}/quarantine/changes")
    return spark.read.parquet(f"{root}/quarantine/changes").select("topic", "partition", "offset", "reason")


def cdc_take_first(spark: SparkSession, tables_dir: str, topic: str = CUSTOMERS_TOPIC,
                   n: int | None = 100) -> DataFrame:
    """The first ``n`` decodable change events of one topic, as a bounded console consumer shows them."""
    use_utc(spark)
    first = cdc.cdc_take(cdc.decode_changes(_records(spark, tables_dir, topic)), n)
    return first.select("partition", "offset", "record_time", "operation", "before", "after",
                        "table", "database", "timestamp")


def cdc_filter_tables(spark: SparkSession, tables_dir: str,
                      include: tuple[str, ...] = (r"public\.products",)) -> DataFrame:
    """Change events of the listed ``schema.table`` patterns only."""
    use_utc(spark)
    kept = cdc.cdc_filter_tables(cdc.decode_changes(_records(spark, tables_dir)), include)
    return kept.select("topic", "partition", "offset", "operation", "database", "schema", "table")


def cdc_route_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per topic and the topic's routed name (``server.schema.table`` -> ``table``)."""
    use_utc(spark)
    return cdc.route_topics(_records(spark, tables_dir))


def cdc_decode_wire_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy products changes with wire-encoded decimals and epoch-microsecond times restored."""
    use_utc(spark)
    return cdc.cdc_decode_types(cdc.decode_changes(_records(spark, tables_dir, LEGACY_PRODUCTS_TOPIC)))


def cdc_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded changes per database, table, operation and day."""
    use_utc(spark)
    return cdc.change_counts(cdc.decode_changes(_records(spark, tables_dir)))


def cdc_capture_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay between commit and capture per source table and day."""
    use_utc(spark)
    return cdc.capture_latency(cdc.decode_changes(_records(spark, tables_dir)))


def _changes(records: DataFrame, row) -> DataFrame:
    return replica.change_rows(cdc.decode_changes(records), row)


def _replica_via_state(spark: SparkSession, changes: DataFrame, row, root: str) -> DataFrame:
    """Merge ``changes`` into the latest state below ``root``, as a new version, and return the replica."""
    versions = BatchVersions(f"{root}/state")
    last = versions.latest(spark)
    stored = None if last is None else spark.read.parquet(versions.path("rows", last["batch"]))
    version = 0 if last is None else last["batch"] + 1
    versions.write(replica.merge_state(stored, changes, row), "rows", version)
    versions.commit(spark, version)
    return replica.replica_from_state(spark.read.parquet(versions.path("rows", version)), row)


def cdc_products_replica(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The products replica: last change per key wins, deletes remove the row.

    The merge keeps each key's last applied offset and a deleted flag in a
    state table below ``root``.  A later run on the same ``root`` merges into it:
    keys whose records have left the topic stay, older records change nothing.
    """
    use_utc(spark)
    root = root or new_run_folder(spark, "cdc_products_replica")
    changes = _changes(_records(spark, tables_dir, PRODUCTS_TOPIC), replica.PRODUCT_ROW)
    return _replica_via_state(spark, changes, replica.PRODUCT_ROW, root)


def cdc_customers_replica(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The customers replica from its wrapped change topic."""
    use_utc(spark)
    root = root or new_run_folder(spark, "cdc_customers_replica")
    changes = _changes(_records(spark, tables_dir, CUSTOMERS_TOPIC), replica.CUSTOMER_ROW)
    return _replica_via_state(spark, changes, replica.CUSTOMER_ROW, root)


def forget_deleted_customers(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The archived customers topic, rewritten without any record of customers deleted at the source.

    Every record that names such a customer goes: reads, creates, updates, deletes,
    repeated messages and tombstones. A customer created again after a delete stays,
    and so do records that name nobody. The archive below ``root`` is replaced, and
    erased records are never written there.
    """
    use_utc(spark)
    root = root or new_run_folder(spark, "forget_deleted_customers")
    records = _records(spark, tables_dir, CUSTOMERS_TOPIC)
    decoded = cdc.decode_changes(records)
    forgotten = replica.deleted_keys(replica.change_rows(decoded, replica.CUSTOMER_ROW))
    erased = replica.concerned_keys(records, decoded).join(forgotten, "id").select("partition", "offset").distinct()
    kept = records.join(erased, ["partition", "offset"], "left_anti").select(records.columns)
    sink_parquet(kept, f"{root}/archive")
    return spark.read.parquet(f"{root}/archive")


def cdc_replica_as_of(spark: SparkSession, tables_dir: str,
                      as_of: str = "2026-03-15T00:00:00Z") -> DataFrame:
    """The products replica as it stood at ``as_of`` (records up to that record time)."""
    use_utc(spark)
    moment = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    records = _records(spark, tables_dir, PRODUCTS_TOPIC).filter(F.col("timestamp") <= F.lit(moment))
    return replica.build_replica(_changes(records, replica.PRODUCT_ROW), replica.PRODUCT_ROW)


def product_price_history(spark: SparkSession, tables_dir: str, chunk_size: int = 1_000_000) -> DataFrame:
    """Versioned history of products: one row per period a product's row stayed the same."""
    use_utc(spark)
    changes = _changes(_records(spark, tables_dir, PRODUCTS_TOPIC), replica.PRODUCT_ROW)
    return replica.version_history(changes, replica.PRODUCT_ROW, chunk_size=chunk_size)


SNAPSHOT_COLUMNS = ["name", "price", "updated_at"]


def _snapshots(spark: SparkSession, tables_dir: str, old: str, new: str):
    snaps = read_table(spark, tables_dir, "product_snapshots")
    pick = lambda d: snaps.filter(F.col("snapshot_date") == F.lit(dt.date.fromisoformat(d)))
    return pick(old), pick(new)


def customer_history(spark: SparkSession, tables_dir: str, chunk_size: int = 1_000_000) -> DataFrame:
    """Versioned history of customers: one row per period a customer's row stayed the same."""
    use_utc(spark)
    changes = _changes(_records(spark, tables_dir, CUSTOMERS_TOPIC), replica.CUSTOMER_ROW)
    return replica.version_history(changes, replica.CUSTOMER_ROW, chunk_size=chunk_size)


def capture_snapshot_changes(spark: SparkSession, tables_dir: str, old: str = "2026-03-30",
                             new: str = "2026-03-31") -> DataFrame:
    """Create, update and delete events between two daily snapshots of the products table."""
    use_utc(spark)
    a, b = _snapshots(spark, tables_dir, old, new)
    return replica.capture_changes(a, b, "id", SNAPSHOT_COLUMNS)


def snapshot_churn_summary(spark: SparkSession, tables_dir: str, old: str = "2026-03-30",
                           new: str = "2026-03-31") -> DataFrame:
    """Created, updated and deleted rows between two snapshots."""
    use_utc(spark)
    a, b = _snapshots(spark, tables_dir, old, new)
    return (replica.capture_changes(a, b, "id", SNAPSHOT_COLUMNS)
            .groupBy("op").agg(F.count(F.lit(1)).alias("changes")))


def snapshot_range_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed between each two consecutive snapshots of the products table, and the rows compared for it.

    Checksums of key ranges tell where two snapshots differ, so a quiet day costs little more than
    one scan.
    """
    use_utc(spark)
    snaps = read_table(spark, tables_dir, "product_snapshots")
    changes, compared = digests.changes_by_digests(snaps, "snapshot_date", "id", SNAPSHOT_COLUMNS)
    count = lambda op: F.count_if(F.col("op") == op)
    found = changes.groupBy("old", "new").agg(count("c").alias("created"), count("u").alias("updated"), count("d").alias("deleted"))
    both = digests.consecutive(snaps, "snapshot_date").join(found, ["old", "new"], "left").join(compared, ["old", "new"], "left")
    return both.select(F.col("old").alias("old_date"), F.col("new").alias("new_date"),
                       *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("created", "updated", "deleted", "rows_compared")])


def reprice_products(spark: SparkSession, tables_dir: str, min_price: str = "1000.00",
                     factor: str = "0.9") -> DataFrame:
    """Latest product snapshot with matching prices multiplied by ``factor``, rounded half up to cents."""
    use_utc(spark)
    snaps = read_table(spark, tables_dir, "product_snapshots")
    latest = snaps.filter(F.col("snapshot_date") == snaps.agg(F.max("snapshot_date")).scalar())
    cond = F.col("price") >= F.lit(min_price).cast("decimal(10,2)")
    new_price = round_half_up(F.col("price") * F.lit(factor).cast("decimal(3,2)"), 2, 10)
    return update_where(latest.select("id", "name", "price", "updated_at"), cond, {"price": new_price})


# DuckDB SQL stating what the change-data jobs return, over the raw tables registered as views.

# Change records classified (reason null = accepted) and their envelopes decoded.
DECODED_CHANGES_CTE = r"""
WITH change_text AS (
  SELECT topic, "partition", "offset", "timestamp" AS record_time, value, try(decode(value)) AS t0
  FROM change_records
), change_json AS (
  SELECT *, CASE WHEN t0 IS NULL THEN NULL WHEN json_valid(t0) THEN t0
                 ELSE nullif(regexp_extract(t0, '^(\s*\{.*\})[^}]*$', 1), '') END AS t
  FROM change_text
), classified AS (
  SELECT *, CASE
      WHEN value IS NULL THEN 'tombstone'
      WHEN t0 IS NULL THEN 'invalid_utf8'
      WHEN t IS NULL OR NOT json_valid(t) OR json_type(t) <> 'OBJECT' THEN 'not_json_object'
      WHEN json_type(t, '$.payload') = 'NULL' THEN 'tombstone'
    END AS reason
  FROM change_json
), envelopes AS (
  SELECT topic, "partition", "offset", timezone('UTC', record_time) AS record_time,
    CASE WHEN json_type(t, '$.payload') IS NOT NULL THEN json_extract(t, '$.payload') ELSE json(t) END AS env
  FROM classified WHERE reason IS NULL
), decoded AS (
  SELECT topic, "partition", "offset", record_time, env,
    json_extract_string(env, '$.op') AS op,
    CASE json_extract_string(env, '$.op') WHEN 'c' THEN 'CREATE' WHEN 'u' THEN 'UPDATE' WHEN 'd' THEN 'DELETE'
      WHEN 'r' THEN 'READ' ELSE coalesce(json_extract_string(env, '$.op'), '?') END AS operation,
    CASE WHEN json_type(env, '$.before') = 'NULL' THEN NULL ELSE CAST(json_extract(env, '$.before') AS VARCHAR) END AS before,
    CASE WHEN json_type(env, '$.after') = 'NULL' THEN NULL ELSE CAST(json_extract(env, '$.after') AS VARCHAR) END AS after,
    json_extract_string(env, '$.source.table') AS "table",
    json_extract_string(env, '$.source.db') AS database,
    json_extract_string(env, '$.source.schema') AS schema,
    TRY_CAST(json_extract_string(env, '$.ts_ms') AS BIGINT) AS "timestamp",
    TRY_CAST(json_extract_string(env, '$.source.ts_ms') AS BIGINT) AS source_ts_ms
  FROM envelopes
)
"""

CDC_NORMALIZE_ALL_SQL = DECODED_CHANGES_CTE + """
SELECT topic, "partition", "offset", operation, before, after, "table", database, "timestamp" FROM decoded
"""

CDC_QUARANTINE_REJECTS_SQL = DECODED_CHANGES_CTE + """
SELECT topic, "partition", "offset", reason FROM classified WHERE reason IS NOT NULL
"""

CDC_TAKE_FIRST_SQL = DECODED_CHANGES_CTE + """
SELECT "partition", "offset", record_time, operation, before, after, "table", database, "timestamp"
FROM decoded WHERE topic = 'crm.public.customers'
ORDER BY record_time, "partition", "offset" LIMIT 100
"""

CDC_FILTER_TABLES_SQL = DECODED_CHANGES_CTE + r"""
SELECT topic, "partition", "offset", operation, database, schema, "table" FROM decoded
WHERE schema IS NOT NULL AND "table" IS NOT NULL AND regexp_full_match(schema || '.' || "table", 'public\.products')
"""

CDC_ROUTE_TOPICS_SQL = """
SELECT topic, CASE WHEN regexp_full_match(topic, '[^.]+\\.[^.]+\\.[^.]+') THEN split_part(topic, '.', 3) ELSE topic END
  AS routed_topic, count(*) AS records
FROM change_records GROUP BY topic
"""

CDC_CHANGE_COUNTS_SQL = DECODED_CHANGES_CTE + """
SELECT database, "table", operation, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day, count(*) AS changes
FROM decoded GROUP BY ALL
"""

CDC_CAPTURE_LATENCY_SQL = DECODED_CHANGES_CTE + """
SELECT database, "table", CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day, count(*) AS changes,
  avg("timestamp" - source_ts_ms) AS avg_delay_ms, max("timestamp" - source_ts_ms) AS max_delay_ms
FROM decoded WHERE "timestamp" IS NOT NULL AND source_ts_ms IS NOT NULL GROUP BY ALL
"""

# Base64 two's-complement unscaled price at scale 2, and epoch-microsecond times.
CDC_DECODE_WIRE_TYPES_SQL = DECODED_CHANGES_CTE + """
, wire AS (
  SELECT "partition", "offset", op, after,
    try(from_base64(json_extract_string(after, '$.price'))) AS b
  FROM decoded WHERE topic = 'legacy.public.products' AND after IS NOT NULL
), unscaled AS (
  SELECT *, CASE WHEN octet_length(b) BETWEEN 1 AND 8 THEN
      TRY_CAST(('0x' || hex(b)) AS HUGEINT)
      - CASE WHEN left(hex(b), 1) >= '8' THEN CAST(2 AS HUGEINT) ** (8 * octet_length(b)) ELSE 0 END END AS u
  FROM wire
)
SELECT "partition", "offset", op AS operation, TRY_CAST(json_extract_string(after, '$.id') AS BIGINT) AS id,
  json_extract_string(after, '$.name') AS name,
  TRY_CAST(CAST(u AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS price,
  make_timestamp(TRY_CAST(json_extract_string(after, '$.updated_at') AS BIGINT)) AS updated_at
FROM unscaled
"""

# ISO-8601 text to a UTC timestamp (no offset means UTC); the same rule as the event decoder.
def _iso_utc(expr: str) -> str:
    t = f"trim({expr}, ' ')"
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}"
            f"(:[0-9]{{2}}(\\.[0-9]{{1,9}})?)?(Z|[+-][0-9]{{2}}:?[0-9]{{2}})?') THEN timezone('UTC', "
            f"TRY_CAST(CASE WHEN regexp_matches({t}, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$') THEN {t} ELSE {t} || 'Z' END "
            f"AS TIMESTAMPTZ)) END")


def _price(expr: str) -> str:
    t = f"trim({expr}, ' ')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST(round(TRY_CAST({t} AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END")


# c/r/u/d changes of the products topic with key and typed after image.
PRODUCT_CHANGES_CTE = DECODED_CHANGES_CTE + f"""
, product_changes AS (
  SELECT "partition", "offset", record_time, op,
    CASE WHEN op = 'd' THEN TRY_CAST(json_extract_string(before, '$.id') AS BIGINT)
         ELSE TRY_CAST(json_extract_string(after, '$.id') AS BIGINT) END AS k,
    TRY_CAST(json_extract_string(after, '$.id') AS BIGINT) AS id,
    json_extract_string(after, '$.name') AS name,
    {_price("json_extract_string(after, '$.price')")} AS price,
    {_iso_utc("json_extract_string(after, '$.updated_at')")} AS updated_at
  FROM decoded WHERE topic = 'shop.public.products' AND op IN ('c', 'r', 'u', 'd')
)
"""

CDC_PRODUCTS_REPLICA_SQL = PRODUCT_CHANGES_CTE + """
SELECT id, name, price, updated_at FROM product_changes WHERE k IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY k ORDER BY "offset" DESC) = 1 AND op <> 'd'
"""

CDC_REPLICA_AS_OF_SQL = PRODUCT_CHANGES_CTE + """
SELECT id, name, price, updated_at FROM product_changes
WHERE k IS NOT NULL AND record_time <= TIMESTAMP '2026-03-15 00:00:00'
QUALIFY row_number() OVER (PARTITION BY k ORDER BY "offset" DESC) = 1 AND op <> 'd'
"""

CDC_PRODUCTS_STREAM_SQL = DECODED_CHANGES_CTE + f"""
SELECT "partition", "offset", TRY_CAST(json_extract_string(after, '$.id') AS BIGINT) AS id,
  json_extract_string(after, '$.name') AS name,
  {_price("json_extract_string(after, '$.price')")} AS price,
  {_iso_utc("json_extract_string(after, '$.updated_at')")} AS updated_at,
  op AS operation
FROM decoded WHERE topic = 'shop.public.products'
UNION ALL
SELECT "partition", "offset", NULL, NULL, NULL, NULL, NULL
FROM classified WHERE topic = 'shop.public.products' AND value IS NOT NULL AND reason = 'tombstone'
"""

# c/r/u/d changes of the customers topic with key and typed after image.
CUSTOMER_CHANGES_CTE = DECODED_CHANGES_CTE + f"""
, customer_changes AS (
  SELECT "partition", "offset", record_time, op,
    CASE WHEN op = 'd' THEN TRY_CAST(json_extract_string(before, '$.id') AS BIGINT)
         ELSE TRY_CAST(json_extract_string(after, '$.id') AS BIGINT) END AS k,
    TRY_CAST(json_extract_string(after, '$.id') AS BIGINT) AS id,
    json_extract_string(after, '$.name') AS name,
    json_extract_string(after, '$.email') AS email,
    {_iso_utc("json_extract_string(after, '$.created_at')")} AS created_at
  FROM decoded WHERE topic = 'crm.public.customers' AND op IN ('c', 'r', 'u', 'd')
)
"""

CDC_CUSTOMERS_REPLICA_SQL = CUSTOMER_CHANGES_CTE + """
SELECT id, name, email, created_at FROM customer_changes WHERE k IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY k ORDER BY "offset" DESC) = 1 AND op <> 'd'
"""

FORGET_DELETED_CUSTOMERS_SQL = CUSTOMER_CHANGES_CTE + """
, forgotten AS (
  SELECT k FROM customer_changes WHERE k IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY "offset" DESC) = 1 AND op = 'd'
), message_keys AS (
  SELECT "partition", "offset", try(decode(key)) AS t FROM change_records WHERE topic = 'crm.public.customers'
), named AS (
  SELECT "partition", "offset", CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN TRY_CAST(json_extract_string(t, '$.id') AS BIGINT) END AS id
  FROM message_keys
  UNION ALL
  SELECT "partition", "offset", unnest([TRY_CAST(json_extract_string(before, '$.id') AS BIGINT), TRY_CAST(json_extract_string(after, '$.id') AS BIGINT)])
  FROM decoded WHERE topic = 'crm.public.customers'
)
SELECT * FROM change_records
WHERE topic = 'crm.public.customers'
  AND ("partition", "offset") NOT IN (SELECT ("partition", "offset") FROM named JOIN forgotten ON id = k)
"""

CUSTOMER_HISTORY_SQL = CUSTOMER_CHANGES_CTE + """
, seq AS (
  SELECT *, lag(op) OVER w AS prev_op, lag(id) OVER w AS p_id, lag(name) OVER w AS p_name,
    lag(email) OVER w AS p_email, lag(created_at) OVER w AS p_created_at
  FROM customer_changes WHERE k IS NOT NULL
  WINDOW w AS (PARTITION BY k ORDER BY "offset")
), marked AS (
  SELECT *,
    op <> 'd' AND (prev_op IS NULL OR prev_op = 'd' OR p_id IS DISTINCT FROM id OR p_name IS DISTINCT FROM name
                   OR p_email IS DISTINCT FROM email OR p_created_at IS DISTINCT FROM created_at) AS opens,
    op = 'd' AND prev_op IS NOT NULL AND prev_op <> 'd' AS closes
  FROM seq
)
SELECT id, name, email, created_at, record_time AS valid_from, valid_to, valid_to IS NULL AS is_current FROM (
  SELECT *, lead(record_time) OVER (PARTITION BY k ORDER BY "offset") AS valid_to FROM marked WHERE opens OR closes)
WHERE opens
"""

# A version opens when an image differs from the previous record's (or follows a delete); a delete closes it.
PRODUCT_PRICE_HISTORY_SQL = PRODUCT_CHANGES_CTE + """
, seq AS (
  SELECT *, lag(op) OVER w AS prev_op, lag(id) OVER w AS p_id, lag(name) OVER w AS p_name,
    lag(price) OVER w AS p_price, lag(updated_at) OVER w AS p_updated_at
  FROM product_changes WHERE k IS NOT NULL
  WINDOW w AS (PARTITION BY k ORDER BY "offset")
), marked AS (
  SELECT *,
    op <> 'd' AND (prev_op IS NULL OR prev_op = 'd' OR p_id IS DISTINCT FROM id OR p_name IS DISTINCT FROM name
                   OR p_price IS DISTINCT FROM price OR p_updated_at IS DISTINCT FROM updated_at) AS opens,
    op = 'd' AND prev_op IS NOT NULL AND prev_op <> 'd' AS closes
  FROM seq
)
SELECT id, name, price, updated_at, record_time AS valid_from, valid_to, valid_to IS NULL AS is_current FROM (
  SELECT *, lead(record_time) OVER (PARTITION BY k ORDER BY "offset") AS valid_to FROM marked WHERE opens OR closes)
WHERE opens
"""

CAPTURE_SNAPSHOT_CHANGES_SQL = """
WITH o AS (SELECT id, name, price, timezone('UTC', updated_at) AS updated_at FROM product_snapshots
           WHERE snapshot_date = DATE '2026-03-30'),
n AS (SELECT id, name, price, timezone('UTC', updated_at) AS updated_at FROM product_snapshots
      WHERE snapshot_date = DATE '2026-03-31'),
j AS (
  SELECT coalesce(o.id, n.id) AS id,
    CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd'
         WHEN o.name IS DISTINCT FROM n.name OR o.price IS DISTINCT FROM n.price
              OR o.updated_at IS DISTINCT FROM n.updated_at THEN 'u' END AS op,
    o.name AS old_name, o.price AS old_price, o.updated_at AS old_updated_at,
    n.name AS new_name, n.price AS new_price, n.updated_at AS new_updated_at
  FROM o FULL OUTER JOIN n ON o.id = n.id
)
SELECT * FROM j WHERE op IS NOT NULL
"""

SNAPSHOT_CHURN_SUMMARY_SQL = """
WITH o AS (SELECT * FROM product_snapshots WHERE snapshot_date = DATE '2026-03-30'),
n AS (SELECT * FROM product_snapshots WHERE snapshot_date = DATE '2026-03-31')
SELECT op, count(*) AS changes FROM (
  SELECT CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd'
         WHEN o.name IS DISTINCT FROM n.name OR o.price IS DISTINCT FROM n.price
              OR o.updated_at IS DISTINCT FROM n.updated_at THEN 'u' END AS op
  FROM o FULL OUTER JOIN n ON o.id = n.id)
WHERE op IS NOT NULL GROUP BY op
"""

REPRICE_PRODUCTS_SQL = """
SELECT id, name,
  CASE WHEN price >= 1000.00 THEN CAST(round(price * 0.9, 2) AS DECIMAL(10,2)) ELSE price END AS price,
  timezone('UTC', updated_at) AS updated_at
FROM product_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM product_snapshots)
"""

# Every two consecutive snapshots compared as a whole; rows_compared counts the rows of both in 16-key ranges with a change.
SNAPSHOT_RANGE_DIGESTS_SQL = """
WITH pairs AS (SELECT * FROM (SELECT d AS old_date, lead(d) OVER (ORDER BY d) AS new_date
                              FROM (SELECT DISTINCT snapshot_date AS d FROM product_snapshots WHERE snapshot_date IS NOT NULL))
               WHERE new_date IS NOT NULL),
s AS (SELECT *, id // 16 AS r FROM product_snapshots WHERE id IS NOT NULL),
o AS (SELECT pairs.*, s.* FROM pairs JOIN s ON snapshot_date = old_date),
n AS (SELECT pairs.*, s.* FROM pairs JOIN s ON snapshot_date = new_date),
j AS (
  SELECT coalesce(o.old_date, n.old_date) AS old_date, coalesce(o.r, n.r) AS r,
    CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd'
         WHEN o.name IS DISTINCT FROM n.name OR o.price IS DISTINCT FROM n.price
              OR o.updated_at IS DISTINCT FROM n.updated_at THEN 'u' END AS op
  FROM o FULL OUTER JOIN n ON o.id = n.id AND o.old_date = n.old_date
),
c AS (SELECT old_date, count(*) FILTER (op = 'c') AS created, count(*) FILTER (op = 'u') AS updated,
             count(*) FILTER (op = 'd') AS deleted FROM j GROUP BY old_date),
t AS (SELECT old_date, count(*) AS rows_compared
      FROM (SELECT old_date, r FROM o UNION ALL SELECT old_date, r FROM n)
      SEMI JOIN (SELECT DISTINCT old_date, r FROM j WHERE op IS NOT NULL) USING (old_date, r) GROUP BY old_date)
SELECT old_date, new_date, coalesce(created, 0) AS created, coalesce(updated, 0) AS updated,
       coalesce(deleted, 0) AS deleted, coalesce(rows_compared, 0) AS rows_compared
FROM pairs LEFT JOIN c USING (old_date) LEFT JOIN t USING (old_date)
"""
