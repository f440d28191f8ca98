import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sluice.functions.numbers import decimal_from_wire
from sluice.operators import cdc
from tests.topic_rows import record, records_df

TOPIC = "crm.public.customers"


def test_odd_messages(spark):
    # made-up change messages for the test, one per odd shape
    cases = {
        0: ({"payload": {"op": "c", "source": {"db": "crm", "table": "customers"}, "ts_ms": 5}}, "CREATE"),
        1: ({"payload": {"op": "t"}}, "t"),
        2: ({}, "?"),
        3: ({"payload": {}}, "?"),
        4: ({"payload": {"op": None}}, "?"),
        5: ({"op": "u", "after": {"id": 1}, "source": {"db": "shop", "table": "p"}, "ts_ms": 7}, "UPDATE"),
        6: (None, "tombstone"),
        7: (b"\xff\xfe", "invalid_utf8"),
        8: ("not json", "not_json_object"),
        9: ("", "not_json_object"),
        10: ("[1]", "not_json_object"),
        11: ("42", "not_json_object"),
        12: ("null", "not_json_object"),
        13: ('{"payload":null}', "tombstone"),
        14: ({"payload": {"op": "c", "source": None}}, "CREATE"),
        15: ('{"payload":{"op":"d","before":{"id":3}}} trailing', "DELETE"),
        16: ('{"payload":{"op":"r"', "not_json_object"),
    }
    rows = [record(TOPIC, 0, off, v) for off, (v, _) in cases.items()]
    df = records_df(spark, rows)
    good = {r["offset"]: r for r in cdc.cdc_normalize(df).collect()}
    bad = {r["offset"]: r["reason"] for r in cdc.change_rejects(df).collect()}
    assert set(good) | set(bad) == set(cases) and not set(good) & set(bad)
    for off, (_, expected) in cases.items():
        if expected in ("tombstone", "invalid_utf8", "not_json_object"):
            assert bad[off] == expected, off
        else:
            assert good[off]["operation"] == expected, off
    assert (good[0]["table"], good[0]["database"], good[0]["timestamp"]) == ("customers", "crm", 5)
    assert good[5]["after"] == '{"id":1}' and good[5]["table"] == "p"
    assert good[14]["table"] is None and good[14]["database"] is None
    assert good[15]["before"] == '{"id":3}'


def test_wire_decimals(spark):
    df = spark.createDataFrame([("AYaf",), ("C7c=",), ("Hz8=",), ("AV+P",), ("9Ek=",), ("!!",), ("",),
                                ("AQAAAAAAAAAAAA==",), ("O5rJ/w==",)], "p string")
    got = [r[0] for r in df.select(decimal_from_wire(F.col("p"))).collect()]
    assert got == [Decimal("999.99"), Decimal("29.99"), Decimal("79.99"), Decimal("899.99"), Decimal("-29.99"),
                   None, None, None, Decimal("9999999.99")]


def _product(op, off, pid, name=None, price=None, key_in_before=False):
    after = None if op == "d" else {"id": pid, "name": name, "price": price,
                                    "updated_at": "2026-03-01T00:00:00Z"}
    before = {"id": pid} if op == "d" else None
    return record("shop.public.products", pid % 3, off,
                  {"before": before, "after": after, "op": op, "ts_ms": off})
