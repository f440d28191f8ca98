import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sluice.operators.tables import check_constraints, dedup_latest, insert_rows, shared_emails
from sluice.plans import users
from tests.oracle import assert_same, duck_rows

USERS = "id bigint, name string, email string, created_at timestamp"

ORACLE_CASES = [
    (users.user_constraint_violations, users.USER_CONSTRAINT_VIOLATIONS_SQL),
    (users.append_users_with_ids, users.APPEND_USERS_WITH_IDS_SQL),
    (users.users_dedup_latest, users.USERS_DEDUP_LATEST_SQL),
    (users.email_duplicate_users, users.EMAIL_DUPLICATE_USERS_SQL),
    (users.bronze_ingest_users, users.BRONZE_INGEST_USERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_duckdb_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), sql, tables)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_messages_parse_back(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = users.publish_users_topic(spark, tables).collect()
    _, want = duck_rows(users.PUBLISH_USERS_TOPIC_SQL, tables)

    def norm(rows):
        return Counter((None if k is None else bytes(k), json.dumps(json.loads(bytes(v)), sort_keys=True), t)
                       for k, v, t in rows)
    assert norm(got) == norm(want)


def test_bronze_sample_is_ten_input_rows(spark, data_root):
    tables = f"{data_root}/odd"
    rows = users.bronze_sample_rows(spark, tables).collect()
    source = Counter(map(tuple, spark.read.parquet(f"{tables}/app_users.parquet").collect()))
    assert len(rows) == min(10, sum(source.values()))
    assert not Counter(map(tuple, rows)) - source


def test_insert_rows_numbers_across_partitions(spark):
    t0 = dt.datetime(2026, 3, 1)
    rows = [(5, "old", None, t0)] + [
        (None, f"n{i:03d}", None, t0 + dt.timedelta(minutes=(i * 7919) % 500)) for i in range(500)]
    rows += [(None, "late", "b", None), (None, "late", "a", None), (None, "late", "a", None)]
    df = spark.createDataFrame(rows, USERS).repartition(7)
    order = [F.col("created_at").asc_nulls_last(), F.col("name").asc_nulls_last(), F.col("email").asc_nulls_last()]
    load = dt.datetime(2026, 4, 1)
    out = insert_rows(df, "id", order, {"created_at": F.lit(load)}, partitions=6).collect()
    new = sorted((r for r in out if r["name"] != "old"), key=lambda r: r["id"])
    assert [r["id"] for r in new] == list(range(6, 6 + len(new)))
    times = [r["created_at"] for r in new]
    assert times[:500] == sorted(times[:500])
    assert [(r["name"], r["email"], r["created_at"]) for r in new[500:]] == [
        ("late", "a", load), ("late", "a", load), ("late", "b", load)]


def test_constraints_and_dedup(spark):
    t = dt.datetime(2026, 3, 1)
    # made-up users for the test
    rows = [(1, "Alice", "a@x", t), (1, "Alice", "a@x", t), (None, "Bob", "b@x", None),
            (2, "x" * 101, " A@X ", t), (3, "Ann", "a@x", None), (3, "Zed", None, t)]
    df = spark.createDataFrame(rows, USERS)
    got = Counter((r["id"], r["rule"]) for r in check_constraints(df, "id", {"name": 100, "email": 100}).collect())
    assert got == Counter({(1, "duplicate_key"): 2, (None, "null_key"): 1, (2, "name_too_long"): 1,
                           (3, "duplicate_key"): 2})
    latest = {r["id"]: r["name"] for r in dedup_latest(df, "id", "created_at", ["name", "email"]).collect()}
    assert latest == {1: "Alice", 2: "x" * 101, 3: "Zed"}
    shared = shared_emails(df).collect()
    assert [(r["email"], r["ids"], r["rows"]) for r in shared] == [("a@x", [1, 2, 3], 4)]
