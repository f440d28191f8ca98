"""Versioned state for ``foreachBatch`` jobs.

Each micro-batch writes its tables to ``<root>/<name>/batch=<id>`` and then a
commit row to ``<root>/commits/batch=<id>``.  A batch reads the state of the
latest commit before its own id, so a replayed batch recomputes exactly what
it wrote the first time and overwrites it: no row is applied twice and
nothing committed is lost.  Old versions are never rewritten in place.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


class BatchVersions:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _commits(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.parquet(f"{self.root}/commits")
        except AnalysisException:
            return None

    def latest(self, spark: SparkSession, before: int | None = None) -> Row | None:
        """The latest commit row (with ``batch`` and any recorded values) before batch ``before``."""
        commits = self._commits(spark)
        if commits is None:
            return None
        if before is not None:
            commits = commits.filter(F.col("batch") < before)
        return commits.orderBy(F.col("batch").desc()).limit(1).first()

    def path(self, name: str, batch: int) -> str:
        return f"{self.root}/{name}/batch={batch}"

    def read(self, spark: SparkSession, name: str, batch: int, schema) -> DataFrame:
        return spark.read.schema(schema).parquet(self.path(name, batch))

    def write(self, df: DataFrame, name: str, batch: int) -> None:
        df.write.mode("overwrite").parquet(self.path(name, batch))

    def commit(self, spark: SparkSession, batch: int, values: dict | None = None,
               schema: str = "") -> None:
        """Mark ``batch`` done, recording ``values`` (typed by ``schema``, e.g. ``"m timestamp"``)."""
        full = ", ".join(x for x in ("committed_batch bigint", schema) if x)
        row = (batch, *(values or {}).values())
        (spark.createDataFrame([row], full).write.mode("overwrite")
         .parquet(f"{self.root}/commits/batch={batch}"))
