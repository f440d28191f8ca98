"""Events-topic jobs: decoding, the silver table, windows, analytics and warehouse reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.times import utc_date
from sluice.operators import approx, events as ev, profile, reconcile, topics
from sluice.operators.layout import along_curve
from sluice.session import new_run_folder, stage, use_utc
from sluice.sinks.files import replace_partitions, sink_parquet
from sluice.sources.files import read_table, spread


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_records")


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.decode_events(spread(_records(spark, tables_dir)))


def events_decode(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Typed event rows; undecodable records are written with their reason to a quarantine table."""
    use_utc(spark)
    root = root or new_run_folder(spark, "events_decode")
    records = spread(_records(spark, tables_dir))
    sink_parquet(ev.event_rejects(records), f"{root}/quarantine/events")
    return ev.decode_events(records)


def events_silver_by_day(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Decoded events written as a lake table partitioned by UTC event date ``ds``, read back.

    Only the partitions present in this run are replaced, so a rerun of one
    day leaves the others as they were.
    """
    use_utc(spark)
    root = root or new_run_folder(spark, "events_silver_by_day")
    silver = _decoded(spark, tables_dir).withColumn("ds", utc_date(F.col("event_time")))
    replace_partitions(silver, f"{root}/silver/events", ["ds"])
    back = spark.read.option("basePath", f"{root}/silver/events").parquet(f"{root}/silver/events")
    return back.select(*ev.EVENT_COLUMNS, F.col("ds").cast("date").alias("ds"))


def event_windows_batch(spark: SparkSession, tables_dir: str, size: str = "5 minutes") -> DataFrame:
    """All events in 5-minute event-time windows per event type, none dropped for lateness."""
    use_utc(spark)
    events = _decoded(spark, tables_dir).filter(F.col("event_time").isNotNull())
    return ev.window_tumbling(events, size)


def event_type_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily events, distinct users and amount per event type."""
    use_utc(spark)
    return ev.event_type_daily_totals(_decoded(spark, tables_dir))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: events, purchases, purchase revenue, first and last activity."""
    use_utc(spark)
    return ev.user_activity(_decoded(spark, tables_dir))


def top_users_by_revenue(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` users with the highest purchase revenue."""
    use_utc(spark)
    return ev.top_users_by_revenue(ev.user_activity(_decoded(spark, tables_dir)), n)


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late events reach the topic, per UTC day of arrival and event type."""
    use_utc(spark)
    return ev.late_events(_decoded(spark, tables_dir))


def event_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events delivered more than once by producer retries."""
    use_utc(spark)
    return ev.duplicate_events(_decoded(spark, tables_dir))


def user_session_windows_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user sessions split by 30 minutes of inactivity, computed as a batch."""
    use_utc(spark)
    return ev.user_sessions(_decoded(spark, tables_dir))


def approx_distinct_users_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active users per UTC day (HyperLogLog++, 1% standard error)."""
    use_utc(spark)
    events = _decoded(spark, tables_dir).filter(F.col("event_time").isNotNull())
    return approx.approx_distinct(events, [utc_date(F.col("event_time")).alias("day")], "user_id")


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per event type."""
    use_utc(spark)
    return approx.approx_quantiles(_decoded(spark, tables_dir), ["event_type"], "amount")


def approx_heavy_hitter_users(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Users producing at least ``share`` of all events."""
    use_utc(spark)
    return approx.heavy_hitters(_decoded(spark, tables_dir), "user_id", share)


def sample_events_fraction(spark: SparkSession, tables_dir: str, fraction: float = 0.01) -> DataFrame:
    """A Bernoulli sample of the events topic's records."""
    use_utc(spark)
    return topics.sample_records(_records(spark, tables_dir), fraction)


def hot_key_report(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` message keys with the most records and their share."""
    use_utc(spark)
    return topics.hot_keys(_records(spark, tables_dir), n)


def event_throughput_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, null values and distinct keys per minute of topic time."""
    use_utc(spark)
    return topics.throughput_per_minute(_records(spark, tables_dir))


def _all_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _records(spark, tables_dir).unionByName(read_table(spark, tables_dir, "change_records"))


def topic_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, offsets and gaps, null keys and values, time range."""
    use_utc(spark)
    return topics.partition_stats(_all_records(spark, tables_dir))


def consumer_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer group, topic and partition: end offset, committed offset and lag."""
    use_utc(spark)
    return topics.consumer_lag(_all_records(spark, tables_dir),
                               read_table(spark, tables_dir, "consumer_offsets"))


def consumer_lag_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer group, topic, partition and hour with a commit: end offset then, last commit, lag."""
    use_utc(spark)
    return topics.consumer_lag_by_hour(_all_records(spark, tables_dir),
                                       read_table(spark, tables_dir, "consumer_offsets"))


def facts_late_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: fact rows, rows loaded more than an hour after their event time, largest delay."""
    use_utc(spark)
    return reconcile.late_loads(read_table(spark, tables_dir, "warehouse_facts"))


def events_health_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records in the events topic against rows in the warehouse fact table."""
    use_utc(spark)
    return reconcile.reconcile_counts(_records(spark, tables_dir),
                                      read_table(spark, tables_dir, "warehouse_facts"))


def reconcile_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day decoded events against warehouse fact rows."""
    use_utc(spark)
    return reconcile.daily_counts(_decoded(spark, tables_dir),
                                  read_table(spark, tables_dir, "warehouse_facts"))


def facts_missing_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids only in the topic, or only in the warehouse facts."""
    use_utc(spark)
    return reconcile.one_sided_ids(_decoded(spark, tables_dir),
                                   read_table(spark, tables_dir, "warehouse_facts"))


def facts_duplicate_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loader batches written to the warehouse more than once."""
    use_utc(spark)
    return reconcile.duplicate_loads(read_table(spark, tables_dir, "warehouse_facts"))


def warehouse_facts_dedup(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The fact table without replayed loader batches, written as the new fact table and read back."""
    use_utc(spark)
    root = root or new_run_folder(spark, "warehouse_facts_dedup")
    facts = read_table(spark, tables_dir, "warehouse_facts")
    sink_parquet(reconcile.first_loads_only(facts), f"{root}/warehouse_facts")
    return spark.read.parquet(f"{root}/warehouse_facts").select(*facts.columns)


def consumer_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each consumer group will reach the end of its partitions, from the hourly trend of its lag."""
    use_utc(spark)
    return topics.catch_up(_all_records(spark, tables_dir), read_table(spark, tables_dir, "consumer_offsets"))


def facts_keys_and_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keys and column dependencies that the warehouse fact table really keeps."""
    use_utc(spark)
    return profile.keys_and_dependencies(read_table(spark, tables_dir, "warehouse_facts"))


def events_filter_layout(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Decoded events as a lake table whose files each cover few users and a short time, with each row's file."""
    use_utc(spark)
    root = root or new_run_folder(spark, "events_filter_layout")
    decoded = stage(_decoded(spark, tables_dir), "decoded-events")
    sink_parquet(along_curve(decoded, "user_id", "event_time", ["partition", "offset"]), f"{root}/events")
    table = spark.read.schema(decoded.schema).parquet(f"{root}/events")
    return table.select("*", F.col("_metadata.file_name").alias("file"))


CURRENT_DAY = "2026-03-31"


def event_totals_two_lanes(spark: SparkSession, tables_dir: str, current_day: str = CURRENT_DAY, root: str | None = None) -> DataFrame:
    """Daily totals per event type: finished days from the warehouse, the current day on from the topic.

    The serving table below ``root`` is replaced day by day, so a day's totals from the topic give way to those
    from the warehouse on the first run after it ends.
    """
    use_utc(spark)
    root = root or new_run_folder(spark, "event_totals_two_lanes")
    columns = ["event_type", "event_id", "user_id", "amount"]
    loaded = reconcile.first_loads_only(read_table(spark, tables_dir, "warehouse_facts")).filter(F.col("ds") < F.lit(current_day).cast("date"))
    recent = _decoded(spark, tables_dir).withColumn("day", utc_date(F.col("event_time"))).filter(F.col("day") >= F.lit(current_day).cast("date"))
    both = loaded.select(F.col("ds").alias("day"), F.lit("batch").alias("lane"), *columns).union(recent.select("day", F.lit("speed").alias("lane"), *columns))
    replace_partitions(ev.event_totals(both), f"{root}/totals", ["day"])
    served = spark.read.schema("event_type string, lane string, events bigint, users bigint, total_amount decimal(20,2), day date").parquet(f"{root}/totals")
    return served.select("day", "event_type", "lane", "events", "users", "total_amount")


# DuckDB SQL stating what the event jobs return, over the raw tables registered as views.

# Half-up mean of a decimal(10,2) column to 6 places, in exact integers.
def _mean_half_up_6(col: str) -> str:
    cents = f"CAST(sum({col} * 100) AS HUGEINT)"
    n = f"count({col})"
    return (f"CAST(CAST(CASE WHEN {cents} >= 0 THEN (2 * {cents} * 10000 + {n}) // (2 * {n}) "
            f"ELSE -((2 * (-{cents}) * 10000 + {n}) // (2 * {n})) END AS DECIMAL(38,0)) * 0.000001 "
            f"AS DECIMAL(14,6))")


# Event records decoded into typed events (the rows of events_decode).
DECODED_EVENTS_CTE = r"""
WITH event_text AS (
  SELECT "partition", "offset", "timestamp" AS broker_time, try(decode(value)) AS t
  FROM event_records WHERE value IS NOT NULL
), event_objects AS (
  SELECT *, trim(json_extract_string(t, '$.amount'), ' ') AS a, trim(json_extract_string(t, '$.timestamp'), ' ') AS ts
  FROM event_text WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
), ev AS (
  SELECT "partition", "offset",
    json_extract_string(t, '$.event_id') AS event_id,
    json_extract_string(t, '$.user_id') AS user_id,
    json_extract_string(t, '$.event_type') AS event_type,
    CASE WHEN regexp_full_match(a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(round(TRY_CAST(a AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS amount,
    CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?')
         THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches(ts, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN ts ELSE ts || 'Z' END
                                       AS TIMESTAMPTZ)) END AS event_time,
    timezone('UTC', broker_time) AS broker_time
  FROM event_objects
)
"""

EVENTS_DECODE_SQL = DECODED_EVENTS_CTE + """
SELECT "partition", "offset", event_id, user_id, event_type, amount, event_time, broker_time FROM ev
"""

EVENTS_SILVER_BY_DAY_SQL = DECODED_EVENTS_CTE + """
SELECT "partition", "offset", event_id, user_id, event_type, amount, event_time, broker_time,
  CAST(event_time AS DATE) AS ds FROM ev
"""

_WINDOWED = """
, windowed AS (
  SELECT make_timestamp((epoch_us(event_time) // 300000000) * 300000000) AS start, event_type, amount, event_time
  FROM ev WHERE event_time IS NOT NULL
), windows AS (
  SELECT start, start + INTERVAL 5 MINUTE AS "end", event_type, count(*) AS event_count,
    """ + _mean_half_up_6("amount") + """ AS avg_amount,
    CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
  FROM windowed GROUP BY start, event_type
)
"""

# Every 5-minute window per event type, late rows included.
EVENT_WINDOWS_BATCH_SQL = DECODED_EVENTS_CTE + _WINDOWED + """
SELECT start, "end", event_type, event_count, avg_amount, total_amount FROM windows
"""

# Windows closed by the watermark (largest event time minus 10 minutes) when all rows arrive in one batch.
REALTIME_EVENT_WINDOWS_SQL = DECODED_EVENTS_CTE + _WINDOWED + """
SELECT start, "end", event_type, event_count, avg_amount, total_amount FROM windows
WHERE "end" <= (SELECT max(event_time) FROM ev) - INTERVAL 10 MINUTE
"""

EVENT_TYPE_DAILY_TOTALS_SQL = DECODED_EVENTS_CTE + """
SELECT CAST(event_time AS DATE) AS day, event_type, count(*) AS events, count(DISTINCT user_id) AS users,
  CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
FROM ev WHERE event_time IS NOT NULL GROUP BY ALL
"""

_USER_ACTIVITY = """
, activity AS (
  SELECT user_id, count(*) AS events, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
    CAST(sum(amount) FILTER (WHERE event_type = 'purchase') AS DECIMAL(20,2)) AS revenue,
    min(event_time) AS first_seen, max(event_time) AS last_seen
  FROM ev WHERE user_id IS NOT NULL GROUP BY user_id
)
"""

USER_ACTIVITY_SUMMARY_SQL = DECODED_EVENTS_CTE + _USER_ACTIVITY + """
SELECT user_id, events, purchases, revenue, first_seen, last_seen FROM activity
"""

TOP_USERS_BY_REVENUE_SQL = DECODED_EVENTS_CTE + _USER_ACTIVITY + """
SELECT CAST(rank AS INTEGER) AS rank, user_id, revenue FROM (
  SELECT row_number() OVER (ORDER BY revenue DESC, user_id ASC) AS rank, user_id, revenue
  FROM activity WHERE revenue IS NOT NULL)
WHERE rank <= 100
"""

LATE_EVENT_REPORT_SQL = DECODED_EVENTS_CTE + """
SELECT CAST(broker_time AS DATE) AS day, event_type, count(*) AS events,
  count(*) FILTER (WHERE epoch_us(broker_time) - epoch_us(event_time) > 600000000) AS late_events,
  max(epoch_us(broker_time) - epoch_us(event_time)) / 1000000.0 AS max_delay_seconds
FROM ev WHERE event_time IS NOT NULL GROUP BY ALL
"""

EVENT_DUPLICATES_SQL = DECODED_EVENTS_CTE + """
SELECT event_id, count(*) AS copies, count(DISTINCT "partition") AS partitions,
  min("offset") AS first_offset, max("offset") AS last_offset
FROM ev WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
"""

APPROX_HEAVY_HITTER_USERS_SQL = DECODED_EVENTS_CTE + """
SELECT user_id, CAST(count(*) AS DOUBLE) AS est_rows FROM ev WHERE user_id IS NOT NULL
GROUP BY user_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM ev WHERE user_id IS NOT NULL)
"""

HOT_KEY_REPORT_SQL = """
WITH per_key AS (
  SELECT decode(key) AS key, count(*) AS records FROM event_records WHERE key IS NOT NULL GROUP BY 1
)
SELECT CAST(rank AS INTEGER) AS rank, key, records, records / (SELECT count(*) FROM event_records) AS share FROM (
  SELECT row_number() OVER (ORDER BY records DESC, key ASC) AS rank, key, records FROM per_key)
WHERE rank <= 10
"""

EVENT_THROUGHPUT_PER_MINUTE_SQL = """
SELECT date_trunc('minute', timezone('UTC', "timestamp")) AS minute, count(*) AS records,
  count(*) FILTER (WHERE value IS NULL) AS null_values, count(DISTINCT key) AS distinct_keys
FROM event_records GROUP BY 1
"""

TOPIC_PARTITION_STATS_SQL = """
WITH r AS (SELECT * FROM event_records UNION ALL SELECT * FROM change_records)
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
  max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
  count(*) FILTER (WHERE value IS NULL) AS null_values, count(*) FILTER (WHERE key IS NULL) AS null_keys,
  timezone('UTC', min("timestamp")) AS first_time, timezone('UTC', max("timestamp")) AS last_time
FROM r GROUP BY topic, "partition"
"""

CONSUMER_LAG_REPORT_SQL = """
WITH r AS (SELECT topic, "partition", "offset" FROM event_records
           UNION ALL SELECT topic, "partition", "offset" FROM change_records),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM r GROUP BY ALL),
c AS (SELECT group_id, topic, "partition", max(committed_offset) AS committed_offset,
             timezone('UTC', max(committed_at)) AS last_commit FROM consumer_offsets GROUP BY ALL)
SELECT c.group_id, c.topic, c."partition", e.end_offset, c.committed_offset,
  e.end_offset - c.committed_offset AS lag, c.last_commit
FROM c LEFT JOIN ends e ON c.topic = e.topic AND c."partition" = e."partition"
"""

CONSUMER_LAG_OVER_TIME_SQL = """
WITH r AS (SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS ts FROM event_records
           UNION ALL SELECT topic, "partition", "offset", timezone('UTC', "timestamp") FROM change_records),
c AS (
  SELECT group_id, topic, "partition", date_trunc('hour', timezone('UTC', committed_at)) AS hour, committed_offset
  FROM consumer_offsets
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition", date_trunc('hour', timezone('UTC', committed_at))
                             ORDER BY committed_at DESC, committed_offset DESC) = 1
), e AS (
  SELECT c.*, (SELECT max(r."offset") + 1 FROM r WHERE r.topic = c.topic AND r."partition" = c."partition"
                 AND r.ts < c.hour + INTERVAL 1 HOUR) AS end_offset
  FROM c
)
SELECT group_id, topic, "partition", hour, end_offset, committed_offset, end_offset - committed_offset AS lag FROM e
"""

FACTS_LATE_LOADS_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(event_time) > 3600000000) AS late_rows,
  max(epoch_us(loaded_at) - epoch_us(event_time)) / 1000000.0 AS max_delay_seconds
FROM warehouse_facts WHERE event_time IS NOT NULL GROUP BY 1
"""

EVENTS_HEALTH_CHECK_SQL = """
SELECT (SELECT count(*) FROM event_records) AS topic_events, (SELECT count(*) FROM warehouse_facts) AS sink_rows,
  (SELECT count(*) FROM event_records) - (SELECT count(*) FROM warehouse_facts) AS lag
"""

RECONCILE_DAILY_COUNTS_SQL = DECODED_EVENTS_CTE + """
, t AS (SELECT CAST(event_time AS DATE) AS day, count(*) AS n FROM ev WHERE event_time IS NOT NULL GROUP BY 1),
f AS (SELECT ds AS day, count(*) AS n FROM warehouse_facts WHERE ds IS NOT NULL GROUP BY 1)
SELECT coalesce(t.day, f.day) AS day, coalesce(t.n, 0) AS topic_events, coalesce(f.n, 0) AS fact_rows,
  coalesce(t.n, 0) - coalesce(f.n, 0) AS diff
FROM t FULL OUTER JOIN f ON t.day = f.day
"""

FACTS_MISSING_EVENTS_SQL = DECODED_EVENTS_CTE + """
, t AS (SELECT DISTINCT event_id FROM ev WHERE event_id IS NOT NULL),
f AS (SELECT DISTINCT event_id FROM warehouse_facts WHERE event_id IS NOT NULL)
SELECT coalesce(t.event_id, f.event_id) AS event_id,
  CASE WHEN f.event_id IS NULL THEN 'topic_only' ELSE 'facts_only' END AS side
FROM t FULL OUTER JOIN f ON t.event_id = f.event_id
WHERE t.event_id IS NULL OR f.event_id IS NULL
"""

FACTS_DUPLICATE_LOADS_SQL = """
SELECT batch_id, count(DISTINCT loaded_at) AS loads, count(*) AS rows,
  timezone('UTC', min(loaded_at)) AS first_loaded_at, timezone('UTC', max(loaded_at)) AS last_loaded_at
FROM warehouse_facts GROUP BY batch_id HAVING count(DISTINCT loaded_at) >= 2
"""

WAREHOUSE_FACTS_DEDUP_SQL = """
SELECT event_id, user_id, event_type, amount, timezone('UTC', event_time) AS event_time, ds, batch_id,
  timezone('UTC', loaded_at) AS loaded_at
FROM warehouse_facts w
WHERE loaded_at = (SELECT min(loaded_at) FROM warehouse_facts x WHERE x.batch_id = w.batch_id)
"""

EVENTS_ARCHIVE_SQL = """
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", "timestampType"
FROM event_records
"""

# First copy of each event id by (partition, offset), plus every row without an id.
EVENTS_DEDUP_SQL = DECODED_EVENTS_CTE + """
SELECT "partition", "offset", event_id, user_id, event_type, amount, event_time, broker_time FROM ev
WHERE event_id IS NULL
   OR ("partition", "offset") = (SELECT min(("partition", "offset")) FROM ev e2 WHERE e2.event_id = ev.event_id)
"""

USER_SESSION_WINDOWS_SQL = DECODED_EVENTS_CTE + """
, ordered AS (
  SELECT user_id, event_time, amount,
    lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS prev
  FROM ev WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
           OVER (PARTITION BY user_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS sid
  FROM ordered
)
SELECT user_id, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
  count(*) AS events, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
FROM numbered GROUP BY user_id, sid
"""

EVENT_TOTALS_TWO_LANES_SQL = f"""
WITH lanes AS (
  SELECT ds AS day, 'batch' AS lane, event_type, event_id, user_id, amount FROM ({WAREHOUSE_FACTS_DEDUP_SQL}) WHERE ds < DATE '2026-03-31'
  UNION ALL
  SELECT CAST(event_time AS DATE), 'speed', event_type, event_id, user_id, amount FROM ({EVENTS_DECODE_SQL}) WHERE event_time >= TIMESTAMP '2026-03-31'
), single AS (
  SELECT day, event_type, lane, max(amount) AS amount FROM lanes WHERE event_id IS NOT NULL GROUP BY day, event_type, lane, event_id
  UNION ALL
  SELECT day, event_type, lane, amount FROM lanes WHERE event_id IS NULL
), users AS (
  SELECT day, event_type, count(DISTINCT user_id) AS users FROM lanes GROUP BY day, event_type
), totals AS (
  SELECT day, event_type, lane, count(*) AS events, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount FROM single GROUP BY day, event_type, lane
)
SELECT t.day, t.event_type, lane, events, users, total_amount FROM totals t JOIN users u ON t.day = u.day AND t.event_type IS NOT DISTINCT FROM u.event_type
"""
