"""Sales lines: typing, validation and the daily summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.numbers import parse_decimal, parse_int_part
from sluice.functions.times import parse_date
from sluice.operators.common import top_n_per_group

SALES_FIELDS = ("date", "product", "quantity", "price")


def type_sales(raw: DataFrame) -> DataFrame:
    """Type landed sales text into ``date, product, quantity int, price decimal(10,2)`` and add ``total``.

    ``total`` is ``quantity * price`` as ``decimal(21,2)``; fields that do not
    parse are null on their own.  Other columns pass through unchanged.
    """
    typed = raw.withColumns({
        "date": parse_date(F.col("date")),
        "quantity": parse_int_part(F.col("quantity")),
        "price": parse_decimal(F.col("price"), 10, 2),
    })
    return typed.withColumn("total", F.col("quantity") * F.col("price"))


def invalid_sales_fields(raw: DataFrame) -> DataFrame:
    """Landed lines with at least one missing or unparseable field, and the names of those fields.

    A field is bad when its text is null, or (date, quantity, price) when the
    text is present but does not type.  In a repeated header line, whose fields are the
    column names, all four are bad.  ``bad_fields`` keeps the order date,
    product, quantity, price; the line's own text stays beside it.
    """
    typed = {
        "date": parse_date(F.col("date")),
        "quantity": parse_int_part(F.col("quantity")),
        "price": parse_decimal(F.col("price"), 10, 2),
    }
    header = F.lit(True)
    for name in SALES_FIELDS:
        header = header & F.coalesce(F.col(name) == name, F.lit(False))
    flags = []
    for name in SALES_FIELDS:
        bad = header | F.col(name).isNull()
        if name in typed:
            bad = bad | typed[name].isNull()
        flags.append(F.when(bad, F.lit(name)))
    return (raw.select("*", F.array_compact(F.array(*flags)).alias("bad_fields"))
            .filter(F.size("bad_fields") > 0))


def sales_summary(typed: DataFrame) -> DataFrame:
    """Per ``(date, product)``: transactions, total quantity, total revenue and mean price.

    The mean is per line, not weighted by quantity.  Spark aggregates each task
    partially before the shuffle, so a popular product does not overload one task.
    """
    return typed.groupBy("date", "product").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("total").alias("total_revenue"),
        F.avg("price").alias("avg_price"),
    )


def top_products(summary: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products with the highest revenue per date, ties by product text."""
    rows = summary.filter(F.col("date").isNotNull() & F.col("product").isNotNull()
                          & F.col("total_revenue").isNotNull())
    ranked = top_n_per_group(rows, ["date"], [F.col("total_revenue").desc(), F.col("product").asc()], n)
    return ranked.select("date", F.col("rank").cast("int").alias("rank"), "product", "total_revenue")


def order_sales_summary(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """The daily sales summary of order lines: per ship date and part name, as :func:`sales_summary`
    gives for lines typed as ``date`` = ship date, ``product`` = part name, ``quantity int``
    and ``price decimal(10,2)`` = the part's retail price.

    Lines are first aggregated per (ship date, part key), before the join, so the
    join meets one row per part and day however many lines a popular part has;
    since the price is fixed per part, revenue and mean price follow exactly from
    the per-part partial sums.  The join strategy is left to adaptive execution,
    which broadcasts the part side only when its measured size allows.
    """
    lines = (lineitem.select(F.to_date("l_shipdate").alias("date"), "l_partkey",
                             F.col("l_quantity").cast("int").alias("quantity"))
             .groupBy("date", "l_partkey")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q")))
    parts = part.select(F.col("p_partkey").alias("l_partkey"), F.col("p_name").alias("product"),
                        F.col("p_retailprice").cast("decimal(10,2)").alias("price"))
    joined = lines.join(parts, "l_partkey")
    priced = F.col("price").isNotNull()
    return (joined.groupBy("date", "product")
            .agg(F.sum("n").alias("transactions"),
                 F.sum("q").alias("total_quantity"),
                 F.sum(F.col("q") * F.col("price")).cast("decimal(31,2)").alias("total_revenue"),
                 (F.sum(F.col("n") * F.col("price")) / F.sum(F.when(priced, F.col("n"))))
                 .cast("decimal(14,6)").alias("avg_price")))
