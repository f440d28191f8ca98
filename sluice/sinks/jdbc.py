"""Database tables over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def sink_jdbc(df: DataFrame, conn: Mapping[str, str], table: str, mode: str = "append",
              batchsize: int = 10000, partitions: int | None = None) -> None:
    """Replace (``overwrite``) or append to a database table.

    ``partitions`` bounds the number of concurrent connections to the database.
    """
    out = df.coalesce(partitions) if partitions else df
    (out.write.format("jdbc").options(**dict(conn)).option("dbtable", table)
     .option("batchsize", batchsize).mode(mode).save())
