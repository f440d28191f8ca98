"""Reconciliation of a source against its sink, and loader-batch checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.times import utc_date


def reconcile_counts(source: DataFrame, sink: DataFrame, source_name: str = "topic_events",
                     sink_name: str = "sink_rows") -> DataFrame:
    """One row: both row counts and ``lag`` = source - sink (negative when the sink has more).

    Each count is a scalar subquery (partial counts per task, one merge).
    """
    a = source.agg(F.count(F.lit(1))).scalar()
    b = sink.agg(F.count(F.lit(1))).scalar()
    return (source.sparkSession.range(1)
            .select(a.alias(source_name), b.alias(sink_name), (a - b).alias("lag")))


def daily_counts(events: DataFrame, facts: DataFrame) -> DataFrame:
    """Per day on either side: decoded events by UTC event day, fact rows by ``ds``, and the difference."""
    topic = (events.filter(F.col("event_time").isNotNull())
             .groupBy(utc_date(F.col("event_time")).alias("day"))
             .agg(F.count(F.lit(1)).alias("topic_events")))
    sink = (facts.filter(F.col("ds").isNotNull()).groupBy(F.col("ds").alias("day"))
            .agg(F.count(F.lit(1)).alias("fact_rows")))
    j = topic.join(sink, "day", "full_outer")
    return j.select("day", F.coalesce("topic_events", F.lit(0)).alias("topic_events"),
                    F.coalesce("fact_rows", F.lit(0)).alias("fact_rows")).withColumn(
        "diff", F.col("topic_events") - F.col("fact_rows"))


def one_sided_ids(left: DataFrame, right: DataFrame, col: str = "event_id",
                  left_name: str = "topic_only", right_name: str = "facts_only") -> DataFrame:
    """Distinct ids found on exactly one side, with the side's name.

    Both sides are tagged, unioned and grouped once by id: one shuffle, with
    repeats of an id collapsed in each task before it.
    """
    a = left.filter(F.col(col).isNotNull()).select(col, F.lit(1).alias("_l"), F.lit(0).alias("_r"))
    b = right.filter(F.col(col).isNotNull()).select(col, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    sides = a.unionByName(b).groupBy(col).agg(F.max("_l").alias("_l"), F.max("_r").alias("_r"))
    side = F.when(F.col("_r") == 0, F.lit(left_name)).when(F.col("_l") == 0, F.lit(right_name))
    return sides.select(col, side.alias("side")).filter(F.col("side").isNotNull())


def duplicate_loads(facts: DataFrame) -> DataFrame:
    """Loader batches written more than once: distinct load times, rows, first and last load."""
    return (facts.groupBy("batch_id")
            .agg(F.count_distinct("loaded_at").alias("loads"),
                 F.count(F.lit(1)).alias("rows"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .filter(F.col("loads") >= 2))


def first_loads_only(facts: DataFrame) -> DataFrame:
    """Only the rows of each batch's earliest load; identical rows within it all stay.

    The earliest load per batch is a partial aggregate; the rows are then kept
    with a semi join on (batch, load time), which adaptive execution splits if
    one batch is very large.
    """
    first = facts.groupBy("batch_id").agg(F.min("loaded_at").alias("loaded_at"))
    return facts.join(first, ["batch_id", "loaded_at"], "left_semi")


def late_loads(facts: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC day of event time: fact rows, rows loaded more than ``late_after_seconds`` after their
    event time, and the largest load delay in seconds."""
    delay = (F.unix_micros("loaded_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (facts.filter(F.col("event_time").isNotNull())
            .withColumn("_delay", delay)
            .groupBy(utc_date(F.col("event_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("_delay") > late_after_seconds, 1)).alias("late_rows"),
                 F.max("_delay").alias("max_delay_seconds")))
