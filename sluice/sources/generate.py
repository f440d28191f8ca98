"""Tables built from an id range or from literal rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession


def generate_rows(spark: SparkSession, n: int | None = None, rows: Iterable | None = None,
                  schema=None, columns: Mapping[str, Column] | None = None,
                  partitions: int | None = None) -> DataFrame:
    """Build a table from ``spark.range(n)`` plus derived ``columns``, or from literal ``rows``.

    The range form is generated on the executors, so it scales with ``n``.
    """
    if n is not None:
        df = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
        return df.withColumns(dict(columns)) if columns else df
    return spark.createDataFrame(list(rows or []), schema)
