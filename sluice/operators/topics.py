"""Topic records: partition statistics, consumer lag, key skew, throughput and sampling."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



#: Arrow types of a consumer group's trend.
TREND = pa.schema([("group_id", pa.string()), ("topic", pa.string()), ("partition", pa.int32()), ("points", pa.int64()),
                   ("last_hour", pa.timestamp("us", "UTC")), ("last_lag", pa.int64()), ("lag_per_hour", pa.float64()), ("hours_left", pa.float64())])


def partition_stats(records: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range and gaps, null keys and values, time range."""
    return (records.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"),
                 F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
                 F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
                 F.min("timestamp").alias("first_time"),
                 F.max("timestamp").alias("last_time"))
            .withColumn("missing_offsets",
                        F.col("last_offset") - F.col("first_offset") + 1 - F.col("records"))
            .select("topic", "partition", "records", "first_offset", "last_offset", "missing_offsets",
                    "null_values", "null_keys", "first_time", "last_time"))


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per consumer group, topic and partition: end offset, committed position and lag.

    Both sides are reduced to one row per partition (or group and partition)
    before they meet, so the join is between two small aggregates.
    """
    ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    committed = (commits.groupBy("group_id", "topic", "partition")
                 .agg(F.max("committed_offset").alias("committed_offset"),
                      F.max("committed_at").alias("last_commit")))
    return (committed.join(ends, ["topic", "partition"], "left")
            .select("group_id", "topic", "partition", "end_offset", "committed_offset",
                    (F.col("end_offset") - F.col("committed_offset")).alias("lag"), "last_commit"))


def hot_keys(records: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` keys with the most records, ranked, and their share of all records."""
    per_key = (records.filter(F.col("key").isNotNull())
               .groupBy(F.col("key").cast("string").alias("key"))
               .agg(F.count(F.lit(1)).alias("records")))
    top = per_key.orderBy(F.col("records").desc(), F.col("key").asc()).limit(n)
    total = records.agg(F.count(F.lit(1))).scalar()
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("records").desc(), F.col("key").asc())).cast("int"))
    return ranked.select("rank", "key", "records", (F.col("records") / total).alias("share"))


def throughput_per_minute(records: DataFrame) -> DataFrame:
    """Per minute of record time: records, null values and distinct non-null keys."""
    return (records.groupBy(F.date_trunc("minute", "timestamp").alias("minute"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
                 F.count_distinct("key").alias("distinct_keys")))


def sample_records(records: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Bernoulli sample: each record kept independently with probability ``fraction``."""
    return records.sample(withReplacement=False, fraction=fraction, seed=seed)


def consumer_lag_by_hour(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per consumer group, topic, partition and UTC hour with a commit: the hour's last committed
    offset, the partition's end offset as of the end of that hour, and the lag between them.

    The end offset at a moment is an as-of lookup (the largest offset of records
    written before it).  Records are first reduced to one row per partition and
    hour; a running maximum over those hours, ordered per partition, then gives
    the end offset as of every hour, and the commits join it on (topic,
    partition, hour).  Nothing is ever joined record by record.
    """
    hour = F.date_trunc("hour", "timestamp")
    per_hour = records.groupBy("topic", "partition", hour.alias("hour")).agg(F.max("offset").alias("_max"))
    last_commit = (commits.groupBy("group_id", "topic", "partition",
                                   F.date_trunc("hour", "committed_at").alias("hour"))
                   .agg(F.max_by(F.struct("committed_at", "committed_offset"),
                                 F.struct("committed_at", "committed_offset")).alias("_c"))
                   .select("group_id", "topic", "partition", "hour",
                           F.col("_c.committed_offset").alias("committed_offset")))
    hours = (per_hour.select("topic", "partition", "hour", "_max")
             .unionByName(last_commit.select("topic", "partition", "hour").distinct()
                          .withColumn("_max", F.lit(None).cast("bigint"))))
    upto = Window.partitionBy("topic", "partition").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    ends = (hours.groupBy("topic", "partition", "hour").agg(F.max("_max").alias("_max"))
            .withColumn("end_offset", F.max("_max").over(upto) + 1).drop("_max"))
    return (last_commit.join(ends, ["topic", "partition", "hour"], "left")
            .select("group_id", "topic", "partition", "hour", "end_offset", "committed_offset",
                    (F.col("end_offset") - F.col("committed_offset")).alias("lag")))


def catch_up(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per consumer group, topic and partition: the trend of its lag, and the hours until it reaches the end.

    Every hour from the group's first commit to the latest record is a point, also without commits. The
    trend is the median of the slopes between all pairs of points, which one odd hour barely moves. Only hours
    are paired, never records: a group's points grow with its age, and their pairs with its square.
    """
    hour, hours = F.expr("INTERVAL 1 HOUR"), lambda c: F.date_trunc("hour", c)
    last_hour = records.agg(hours(F.max("timestamp"))).scalar()
    upto = lambda *keys: Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)

    def each_hour(known: DataFrame, keys: list[str], value: str) -> DataFrame:
        """``known`` (one row for some hours) with a row for every hour since its first and the largest ``value`` so far."""
        spans = known.groupBy(*keys).agg(F.min("hour").alias("start")).withColumn("end", last_hour).filter("start <= end")
        grid = spans.select(*keys, F.explode(F.sequence("start", "end", hour)).alias("hour"))
        return grid.join(known, [*keys, "hour"], "left").select(*keys, "hour", F.max(value).over(upto(*keys)).alias(value))

    written = records.groupBy("topic", "partition", hours("timestamp").alias("hour")).agg((F.max("offset") + 1).alias("end_offset"))
    committed = commits.groupBy("group_id", "topic", "partition", hours("committed_at").alias("hour")).agg(F.max("committed_offset").alias("committed"))
    points = each_hour(committed, ["group_id", "topic", "partition"], "committed").join(
        each_hour(written, ["topic", "partition"], "end_offset"), ["topic", "partition", "hour"])
    points = points.select("group_id", "topic", "partition", "hour", (F.col("end_offset") - F.col("committed")).alias("lag"))

    def trend(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("hour")
        at = rows["hour"].cast(pa.timestamp("us")).to_numpy().astype("int64") // 3_600_000_000
        lag = rows["lag"].to_numpy().astype("float64")
        slopes = np.concatenate([(lag[k:] - lag[:-k]) / (at[k:] - at[:-k]) for k in range(1, len(lag))] or [np.zeros(0)])
        slope = float(np.median(slopes)) if len(slopes) else None
        left = 0.0 if lag[-1] <= 0 else lag[-1] / -slope if slope is not None and slope < 0 else None
        names = ["group_id", "topic", "partition", "points", "last_hour", "last_lag", "lag_per_hour", "hours_left"]
        row = [*(k.as_py() for k in key), len(lag), rows["hour"][-1].as_py(), int(lag[-1]), slope, left]
        return pa.Table.from_pylist([dict(zip(names, row, strict=True))], TREND)

    return points.groupBy("group_id", "topic", "partition").applyInArrow(
        trend, "group_id string, topic string, partition int, points bigint, last_hour timestamp, last_lag bigint, lag_per_hour double, hours_left double")
