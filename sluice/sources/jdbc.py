"""Database tables over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(spark: SparkSession, conn: Mapping[str, str], table: str,
              split: Mapping[str, object] | None = None, fetchsize: int = 10000) -> DataFrame:
    """Read a whole database table.

    ``conn`` holds the JDBC options (``url``, ``user``, ``password``, ``driver``).
    ``split`` turns the single-task read into parallel range reads:
    ``{"column": "id", "lower": 1, "upper": 10_000_000, "partitions": 64}``.
    """
    reader = spark.read.format("jdbc").options(**dict(conn)).option("dbtable", table)
    reader = reader.option("fetchsize", fetchsize)
    if split:
        reader = (reader.option("partitionColumn", split["column"])
                  .option("lowerBound", split["lower"])
                  .option("upperBound", split["upper"])
                  .option("numPartitions", split["partitions"]))
    return reader.load()
