"""Message-topic records, as a bounded table or as a stream.

A topic source is either a mapping of Kafka options (``kafka.bootstrap.servers``
and friends), read with Spark's Kafka connector, or a folder of Parquet files
holding records in the Kafka source schema (an archive, or a landed export),
read with the file source.  Either way the records have ``TOPIC_SCHEMA``.
``file_glob`` picks tables in the folder by name; each may be one file or a
folder of files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from sluice.sources.files import matching

TOPIC_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

TopicSource = Mapping[str, str] | str


def _is_kafka(source: TopicSource) -> bool:
    return isinstance(source, Mapping)


def scan_topic_batch(spark: SparkSession, source: TopicSource, topic: str | None = None,
                     file_glob: str | None = None, fail_on_data_loss: bool = True) -> DataFrame:
    """All retained records of ``topic`` as a bounded table.

    A read fails when offsets it expects are gone; with ``fail_on_data_loss``
    off they are skipped, and the gaps show in the partition statistics.
    """
    if _is_kafka(source):
        reader = (spark.read.format("kafka")
                  .option("startingOffsets", "earliest").option("endingOffsets", "latest")
                  .option("failOnDataLoss", str(fail_on_data_loss).lower())
                  .options(**dict(source)))
        if topic:
            reader = reader.option("subscribe", topic)
        return reader.load().select(*TOPIC_SCHEMA.fieldNames())
    df = spark.read.schema(TOPIC_SCHEMA).parquet(matching(source, file_glob) if file_glob else source)
    return df.filter(F.col("topic") == topic) if topic else df


def scan_topic_stream(spark: SparkSession, source: TopicSource, topic: str | None = None,
                      start: str = "earliest", file_glob: str | None = None,
                      max_per_trigger: int | None = None, min_partitions: int | None = None,
                      fail_on_data_loss: bool = True) -> DataFrame:
    """Subscribe to ``topic`` from the ``earliest`` or ``latest`` offset.

    ``max_per_trigger`` caps a micro-batch: offsets for Kafka, files for a
    Parquet folder.  ``min_partitions`` splits each micro-batch over at least
    that many tasks (Kafka's ``minPartitions``; a round-robin repartition for
    files), so decoding is not limited to one task per topic partition or
    file.  A restarted query resumes from its checkpoint, not from ``start``, and
    fails when retention has removed offsets it has not read, unless
    ``fail_on_data_loss`` is off.
    """
    if _is_kafka(source):
        reader = (spark.readStream.format("kafka")
                  .option("startingOffsets", start)
                  .option("failOnDataLoss", str(fail_on_data_loss).lower())
                  .options(**dict(source)))
        if topic:
            reader = reader.option("subscribe", topic)
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        if min_partitions:
            reader = reader.option("minPartitions", min_partitions)
        return reader.load().select(*TOPIC_SCHEMA.fieldNames())
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    if start != "earliest":
        raise ValueError("a Parquet topic folder is always read from its first file")
    df = reader.parquet(matching(source, file_glob) if file_glob else source)
    if topic:
        df = df.filter(F.col("topic") == topic)
    return df.repartition(min_partitions) if min_partitions else df
