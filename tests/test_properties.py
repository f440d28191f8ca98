"""Property tests: laws that hold for any input, checked on generated batches of rows."""

import datetime as dt
import decimal
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.operators import cdc
from sluice.operators.sales import type_sales
from sluice.operators.tables import insert_rows
from tests.topic_rows import record, records_df

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

snapshot_rows = st.dictionaries(
    st.integers(0, 30),
    st.tuples(st.sampled_from(["a", "b", "B", " b", None]), st.sampled_from([None, "1.00", "2.50"])),
    max_size=20)


change_ops = st.lists(st.tuples(st.sampled_from("cru" "d"), st.integers(1, 6), st.integers(1, 99)),
                      min_size=1, max_size=40)


messages = st.one_of(
    st.none(), st.binary(max_size=12),
    st.sampled_from(['{"payload":null}', '{"payload":{"op":"c"}}', '{"op":"u"}', "[]", "1", "", "{} x", "{"]),
    st.text(max_size=10))


@SETTINGS
@given(values=st.lists(messages, min_size=1, max_size=60))
def test_good_and_rejected_partition_the_records(spark, values):
    rows = [record("t.s.x", 0, i, v) for i, v in enumerate(values)]
    good, bad = cdc.cdc_split_malformed(records_df(spark, rows))
    g = {r["offset"] for r in good.collect()}
    b = {r["offset"] for r in bad.collect()}
    assert not g & b and g | b == set(range(len(values)))


def _quantity(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?", t):
        return None
    v = int(re.match(r"[+-]?[0-9]+", t).group(0))
    return v if -2**31 <= v < 2**31 else None


def _price(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    try:
        v = decimal.Decimal(t).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    except decimal.InvalidOperation:
        return None
    return v if abs(v) < decimal.Decimal("100000000") else None


numberish = st.one_of(
    st.none(),
    st.from_regex(r"\A ?[+-]?[0-9]{0,12}(\.[0-9]{0,4})?([eE][+-]?[0-9]{1,2})? ?\Z"),
    st.sampled_from(["ten", "$5.00", "5,00", "", " ", "1e400", "2147483648", "-2147483648", ".5", "5."]))


@SETTINGS
@given(pairs=st.lists(st.tuples(numberish, numberish), min_size=1, max_size=80))
def test_typing_matches_a_plain_python_reading(spark, pairs):
    rows = [("f", i, "2026-03-01", "p", q, p) for i, (q, p) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "source_file string, line_no int, date string, product string, "
                                     "quantity string, price string")
    got = {r["line_no"]: (r["quantity"], r["price"]) for r in type_sales(df).collect()}
    for i, (q, p) in enumerate(pairs):
        assert got[i] == (_quantity(q), _price(p)), (q, p, got[i])


user_rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 50)),
                               st.one_of(st.none(), st.sampled_from(["a", "b", "B", "é"])),
                               st.one_of(st.none(), st.integers(0, 5))),
                     min_size=1, max_size=60)


@SETTINGS
@given(rows=user_rows, parts=st.integers(1, 9))
def test_new_ids_follow_the_maximum_in_order(spark, rows, parts):
    t0 = dt.datetime(2026, 3, 1)
    data = [(i, n, None if m is None else t0 + dt.timedelta(minutes=m)) for i, n, m in rows]
    df = spark.createDataFrame(data, "id bigint, name string, created_at timestamp").repartition(parts)
    order = [F.col("created_at").asc_nulls_last(), F.col("name").asc_nulls_last()]
    out = insert_rows(df, "id", order, partitions=parts).collect()
    existing = sorted((r for r in data if r[0] is not None), key=str)
    assert sorted((tuple(r) for r in out if r["id"] in {e[0] for e in existing} and
                   tuple(r) in set(existing)), key=str) == existing
    base = max([e[0] for e in existing], default=0)
    new = sorted((r for r in out if tuple(r) not in set(existing) or r["id"] > base), key=lambda r: r["id"])
    assert [r["id"] for r in new] == list(range(base + 1, base + 1 + len(new)))
    key = lambda r: (r["created_at"] is None, r["created_at"] or t0, r["name"] is None, r["name"] or "")
    assert [key(r) for r in new] == sorted(key(r) for r in new)
