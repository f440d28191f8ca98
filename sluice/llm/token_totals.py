"""Token counts by source, language and tokenizer version, kept up to date by signed changes.

A commit compares the documents with what earlier commits counted. New documents add their counts,
deleted ones take them back, revised ones do both; unchanged documents aren't read again by the
tokenizer. The totals are the sum of all committed changes. Each commit has a batch id, and only its
first complete attempt counts, so that a batch can be sent again at any time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tokens import encoder
from sluice.session import stage

_LEDGER = "key long, source string, lang string, tokenizer string, docs long, tokens long, batch string, attempt string"
_TOTALS = "source string, lang string, tokenizer string, docs long, tokens long, batch string, attempt string"
_COMMITS = "committed_at timestamp, batch string, attempt string"


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``docs`` with its ``text`` replaced by ``tokens``, the number of its ids; 0 for a null text."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        for batch in batches:
            at = batch.schema.get_field_index("text")
            counts = pa.array([len(encode(t.as_py() or "")) for t in batch.column(at)], pa.int64())
            yield batch.set_column(at, "tokens", counts)

    fields = ", ".join(f"`{c}` {'long' if c == 'text' else t}" for c, t in docs.dtypes).replace("`text`", "tokens")
    return docs.mapInArrow(each, fields)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _committed(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """The rows of ``table`` that the first complete attempt of each batch wrote."""
    commits = _read(spark, f"{root}/commits", _COMMITS)
    first = commits.groupBy("batch").agg(F.min_by("attempt", F.struct("committed_at", "attempt")).alias("attempt"))
    return _read(spark, f"{root}/{table}", schema).join(first, ["batch", "attempt"], "left_semi")


def totals(spark: SparkSession, root: str) -> DataFrame:
    """``(source, lang, tokenizer, docs, tokens)`` over all commits below ``root``; groups without documents are left out."""
    summed = _committed(spark, root, "totals", _TOTALS).groupBy("source", "lang", "tokenizer").agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
    return summed.filter("docs <> 0")


def commit(docs: DataFrame, root: str, batch: str, tokenizer_path: str, version: str) -> DataFrame:
    """Bring the totals below ``root`` in line with ``docs`` and return them.

    ``docs`` (``doc_id``, ``text``, ``source``, ``lang``) is everything that ``version`` of the tokenizer
    should count now; an empty table takes all its counts back. Counts of other versions stay. A
    ``batch`` that was committed before changes nothing. Nulls are values like any other, repeated
    rows count as often as they occur. One commit runs at a time.
    """
    spark = docs.sparkSession
    if not _read(spark, f"{root}/commits", _COMMITS).filter(F.col("batch") == batch).isEmpty():
        return totals(spark, root)
    attempt = uuid.uuid4().hex
    # what distinguishes a counted row: its document, content and group
    key = F.xxhash64(F.to_json(F.struct("doc_id", "source", "lang", F.xxhash64("text").alias("digest"), F.col("text").isNull().alias("empty"))))
    texts = docs.select(key.alias("key"), F.col("source").cast("string"), F.col("lang").cast("string"), F.col("text").cast("string"))
    ledger = _committed(spark, root, "documents", _LEDGER).filter(F.col("tokenizer") == version)
    known = ledger.groupBy("key", "source", "lang").agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).filter("docs <> 0")
    if known.isEmpty():
        new, gone = texts, known.limit(0)
    else:
        known = stage(known, "ledger")
        now = texts.groupBy("key").agg(F.count("*").alias("now"))
        moved = stage(now.join(known.select("key", "docs"), "key", "full").select("key", F.coalesce("now", F.lit(0)).alias("now"), F.coalesce("docs", F.lit(0)).alias("docs")).filter("now <> docs"), "ledger")
        # a row that occurs more or less often than before is taken back and counted anew
        gone = known.join(moved.select("key"), "key", "left_semi")
        new = texts.join(moved.filter("now > 0").select("key"), "key", "left_semi")
    counted = count_tokens(new.select("key", "source", "lang", "text"), tokenizer_path).select("key", "source", "lang", F.lit(1).cast("long").alias("docs"), "tokens")
    signed = counted.union(gone.select("key", "source", "lang", -F.col("docs"), -F.col("tokens"))).withColumn("tokenizer", F.lit(version))
    at = f"batch={batch}/attempt={attempt}"
    signed.select("key", "source", "lang", "tokenizer", "docs", "tokens").write.parquet(f"{root}/documents/{at}")
    written = spark.read.parquet(f"{root}/documents/{at}")
    written.groupBy("source", "lang", "tokenizer").agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).write.parquet(f"{root}/totals/{at}")
    spark.range(1).select(F.current_timestamp().alias("committed_at")).write.parquet(f"{root}/commits/{at}")
    return totals(spark, root)
