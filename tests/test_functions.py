import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.functions import cast_numeric, parse_date, parse_iso_timestamp, utc_date
from sluice.operators.cdc import cdc_filter_tables

UTC = dt.timezone.utc


@pytest.mark.parametrize("text,expected", [
    ("2026-03-01T12:10:07.284148Z", dt.datetime(2026, 3, 1, 12, 10, 7, 284148)),
    ("2026-03-01T12:10:07.284+02:00", dt.datetime(2026, 3, 1, 10, 10, 7, 284000)),
    ("2026-03-01T12:10:07+00:00", dt.datetime(2026, 3, 1, 12, 10, 7)),
    ("2026-03-01 12:10:07", dt.datetime(2026, 3, 1, 12, 10, 7)),
    ("2026-03-01T00:30:00-01:00", dt.datetime(2026, 3, 1, 1, 30)),
    (" 2026-03-01T12:10:07Z ", dt.datetime(2026, 3, 1, 12, 10, 7)),
    ("2026-03-01T25:10:07Z", None),
    ("2026-02-30T10:00:00Z", None),
    ("2026-03-01", None),
    ("yesterday", None),
    ("", None),
    (None, None),
])
def test_iso_timestamps(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_iso_timestamp(F.col("t")).alias("x")).first()["x"]
    assert got == expected


def test_utc_date_ignores_the_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 23, 30, tzinfo=UTC),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date(F.col("t"))).first()[0] == dt.date(2026, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("text,expected", [
    ("2024-02-29", dt.date(2024, 2, 29)), ("2023-02-29", None), ("2024-1-5", None),
    ("2024/01/05", None), ("05/01/2024", None), (" 2024-01-05", None), (None, None)])
def test_dates_in_exact_form(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(parse_date(F.col("t"))).first()[0] == expected


def test_line_breaks_and_long_fractions(spark):
    """A text counts as a whole: a line break at its end makes it no number, time or table name."""
    row = spark.createDataFrame([("5\n", "2026-03-01\n", "2026-03-01T00:00:00Z\n", "0.0049999999999999999999")], "n string, d string, t string, long string")
    n, long = F.col("n"), F.col("long")
    got = row.select(cast_numeric(n, "int"), cast_numeric(n, "decimal(10,2)"), parse_date(F.col("d")), parse_iso_timestamp(F.col("t")), cast_numeric(long, "decimal(10,2)")).first()
    assert got[:4] == (None, None, None, None) and got[4] == 0
    tables = spark.createDataFrame([("public", "products\n"), ("public", "products")], "schema string, table string")
    assert [r["table"] for r in cdc_filter_tables(tables, [r"public\.products"]).collect()] == ["products"]
