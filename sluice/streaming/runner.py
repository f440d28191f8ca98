"""Running streaming queries to the end of their available input, and replay-safe sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start_with_state_partitions(writer, state_partitions: int | None = None) -> StreamingQuery:
    """Start a streaming query whose stateful operators use ``state_partitions`` partitions.

    The count is fixed in the checkpoint at a query's first start (later
    restarts keep it), and it sets how many state stores every micro-batch
    opens.  Adaptive execution does not resize stateful streams, so the
    count is chosen here: by default one per core of the cluster.  The
    session setting is only changed while the query starts, which is when
    the query takes its own copy of the configuration.
    """
    spark = SparkSession.getActiveSession()
    if spark is None:
        return writer.start()
    n = state_partitions or spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def run_available(writer, timeout_seconds: int | None = None,
                  state_partitions: int | None = None) -> StreamingQuery:
    """Start ``writer`` with ``availableNow`` (every input present at start, in bounded batches) and wait.

    The query then stops by itself; its checkpoint lets the next run continue
    where this one ended.  A query that is not done after ``timeout_seconds`` is
    stopped and a ``TimeoutError`` says so; its finished batches stay.
    """
    query = start_with_state_partitions(writer.trigger(availableNow=True), state_partitions)
    ended = query.awaitTermination(timeout_seconds) if timeout_seconds is not None else query.awaitTermination()
    if ended is False:
        query.stop()
        raise TimeoutError(f"the stream had unread input left after {timeout_seconds} s")
    if query.exception() is not None:
        raise query.exception()
    return query


def stream_resume(df: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet",
                  timeout_seconds: int | None = None) -> StreamingQuery:
    """Run a stream into ``sink`` until its available input is consumed; the next run continues
    from the progress saved in ``checkpoint`` (a new checkpoint starts over, like a new consumer group)."""
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    return run_available(writer, timeout_seconds)


def stream_sink_parquet(df: DataFrame, path: str, checkpoint: str, mode: str = "append",
                        partition_by: list[str] | None = None):
    """A Parquet file sink.  Its commit log makes each micro-batch appear exactly once,
    even when a batch is replayed after a failure."""
    writer = (df.writeStream.format("parquet").outputMode(mode)
              .option("checkpointLocation", checkpoint).option("path", path))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def stream_sink_console(df: DataFrame, checkpoint: str | None = None, truncate: bool = False):
    """Print each micro-batch (for watching a stream by eye)."""
    writer = df.writeStream.format("console").option("truncate", truncate)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer


def batch_table_writer(path: str, transform: Callable[[DataFrame, int], DataFrame] | None = None,
                       partition_by: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``<path>/batch_id=<n>``.

    A replayed batch overwrites its own folder, so it never adds rows twice;
    readers see the whole table by reading ``path``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        writer = out.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{path}/batch_id={batch_id}")
    return write


def stream_sink_jdbc(df: DataFrame, conn: dict, table: str, checkpoint: str, stream_id: str,
                     mode: str = "append"):
    """Append each micro-batch to a database table, each row tagged with ``stream_id`` and ``batch_id``.

    ``foreachBatch`` is at-least-once: a batch replayed after a failure is
    written again under the same tags, so a unique key on
    ``(stream_id, batch_id, <row key>)`` in the database, or a reader that
    keeps one copy per tag, removes the repeat.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumns({"stream_id": F.lit(stream_id), "batch_id": F.lit(batch_id)})
        tagged.write.format("jdbc").options(**conn).option("dbtable", table).mode("append").save()

    return (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
            .foreachBatch(write))
