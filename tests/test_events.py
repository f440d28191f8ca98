import math

import duckdb
import pytest

from sluice.plans import events, streams
from tests.oracle import assert_same, duck_rows

ORACLE_CASES = [
    (events.events_decode, events.EVENTS_DECODE_SQL),
    (events.events_silver_by_day, events.EVENTS_SILVER_BY_DAY_SQL),
    (events.event_windows_batch, events.EVENT_WINDOWS_BATCH_SQL),
    (events.event_type_daily_totals, events.EVENT_TYPE_DAILY_TOTALS_SQL),
    (events.user_activity_summary, events.USER_ACTIVITY_SUMMARY_SQL),
    (events.top_users_by_revenue, events.TOP_USERS_BY_REVENUE_SQL),
    (events.late_event_report, events.LATE_EVENT_REPORT_SQL),
    (events.event_duplicates, events.EVENT_DUPLICATES_SQL),
    (events.approx_heavy_hitter_users, events.APPROX_HEAVY_HITTER_USERS_SQL),
    (events.hot_key_report, events.HOT_KEY_REPORT_SQL),
    (events.event_throughput_per_minute, events.EVENT_THROUGHPUT_PER_MINUTE_SQL),
    (events.topic_partition_stats, events.TOPIC_PARTITION_STATS_SQL),
    (events.consumer_lag_report, events.CONSUMER_LAG_REPORT_SQL),
    (events.events_health_check, events.EVENTS_HEALTH_CHECK_SQL),
    (events.reconcile_daily_counts, events.RECONCILE_DAILY_COUNTS_SQL),
    (events.facts_missing_events, events.FACTS_MISSING_EVENTS_SQL),
    (events.facts_duplicate_loads, events.FACTS_DUPLICATE_LOADS_SQL),
    (events.facts_late_loads, events.FACTS_LATE_LOADS_SQL),
    (events.consumer_lag_over_time, events.CONSUMER_LAG_OVER_TIME_SQL),
    (events.warehouse_facts_dedup, events.WAREHOUSE_FACTS_DEDUP_SQL),
    (events.user_session_windows_batch, events.USER_SESSION_WINDOWS_SQL),
    (streams.realtime_event_windows, events.REALTIME_EVENT_WINDOWS_SQL),
    (streams.events_archive_stream, events.EVENTS_ARCHIVE_SQL),
    (streams.events_dedup_stream, events.EVENTS_DEDUP_SQL),
    (streams.user_session_windows, events.USER_SESSION_WINDOWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_duckdb_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), sql, tables)


def test_session_sql_keeps_events_of_the_same_time_together(scratch):
    # made-up events: each user has two at the same moment, every hour; so many that equal times change places in a sort
    duckdb.execute(f"""COPY (
        SELECT i AS "offset", 0 AS partition, 'events' AS topic, TIMESTAMPTZ '2026-03-01 00:00:00+00' AS timestamp,
          encode(json_object('event_id', 'e' || i, 'user_id', 'u' || (i // 2) % 40000, 'event_type', 'view', 'amount', 1.5,
            'timestamp', strftime(TIMESTAMP '2026-03-01' + to_hours(CAST(i // 80000 AS INT)), '%Y-%m-%dT%H:%M:%SZ'))) AS value
        FROM range(1000000) t(i)) TO '{scratch}/event_records.parquet' (FORMAT parquet)""")
    sessions = duck_rows(f"SELECT events, count(*) FROM ({events.USER_SESSION_WINDOWS_SQL}) GROUP BY events", scratch)[1]
    assert sessions == [(2, 500000)]


def _exact(sql_body, tables):
    return dict(duck_rows(events.DECODED_EVENTS_CTE + sql_body, tables)[1])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_users_per_day_within_5_percent(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    exact = _exact("SELECT CAST(event_time AS DATE), count(DISTINCT user_id) FROM ev "
                   "WHERE event_time IS NOT NULL GROUP BY 1", tables)
    got = {r["day"]: r["users_approx"] for r in events.approx_distinct_users_per_day(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_distinct_users_per_window_within_tolerance(spark, data_root):
    tables = f"{data_root}/sf0.01"
    exact = _exact("""SELECT make_timestamp((epoch_us(event_time) // 300000000) * 300000000),
                      count(DISTINCT user_id) FROM ev WHERE event_time IS NOT NULL
                      GROUP BY 1 HAVING make_timestamp((epoch_us(event_time) // 300000000) * 300000000)
                        + INTERVAL 5 MINUTE <= (SELECT max(event_time) FROM ev) - INTERVAL 10 MINUTE""", tables)
    got = {r["start"]: r["users_approx"] for r in streams.approx_distinct_users_per_window(spark, tables).collect()}
    assert set(got) == set(exact)
    for start, n in exact.items():
        assert abs(got[start] - n) <= max(0.05 * n, 2), (start, got[start], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_amount_quantiles_rank_error(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    _, rows = duck_rows(events.DECODED_EVENTS_CTE +
                        "SELECT event_type, list(amount ORDER BY amount) FROM ev WHERE amount IS NOT NULL "
                        "GROUP BY 1", tables)
    amounts = {k: v for k, v in rows}
    got = events.approx_amount_quantiles(spark, tables).collect()
    assert {r["event_type"] for r in got} == set(amounts)
    for r in got:
        values = amounts[r["event_type"]]
        n = len(values)
        assert r["n"] == n
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[name]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            # some rank of v in [lo+1, hi] lies within 1% of n of the target rank
            assert lo + 1 - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r, lo, hi, target)


def test_sample_fraction_bounds(spark, data_root):
    tables = f"{data_root}/sf0.01"
    n = spark.read.parquet(f"{tables}/event_records.parquet").count()
    sample = events.sample_events_fraction(spark, tables)
    k = sample.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert sample.select("topic", "partition", "offset").distinct().count() == k


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoded_and_quarantined_are_all_records(spark, data_root, folder, scratch):
    tables = f"{data_root}/{folder}"
    good = {(r["partition"], r["offset"]) for r in events.events_decode(spark, tables, root=scratch).collect()}
    bad = {(r["partition"], r["offset"])
           for r in spark.read.parquet(f"{scratch}/quarantine/events").collect()}
    every = {(r["partition"], r["offset"])
             for r in spark.read.parquet(f"{tables}/event_records.parquet").collect()}
    assert not good & bad and good | bad == every
