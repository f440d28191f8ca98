"""Documents like a target corpus, drawn by importance resampling.

Two generative models over hashed words and word pairs, one of the target texts and one of all raw
texts, give every document the logarithm of the ratio of its likelihoods. Adding Gumbel noise and
taking the largest sums draws documents without replacement in proportion to their importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.text import gram_hashes, text_chunks, word_hashes, word_spans
from sluice.session import stage

BUCKETS = 10_000
#: Added to every bucket's count, so that n-grams new to a model don't rule a text out.
SMOOTHING = 1.0
SEED = "importance"
#: Documents that the target model is learnt from, at most: those with the smallest hashes of their id.
#: Their ids, 8 bytes each, go to every task, so that no text needs to be shuffled.
TARGET_DOCS = 20_000


def _buckets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, row in the chunk and bucket of every word and word pair."""
    for first, data, offsets in text_chunks(pc.utf8_lower(column)):
        starts, ends, rows = word_spans(data, offsets)
        words = word_hashes(data, starts, ends)
        pairs, same = gram_hashes(words, 2), rows[:-1] == rows[1:]
        yield first, np.concatenate([rows, rows[:-1][same]]), (np.concatenate([words, pairs[same]]) % np.uint64(BUCKETS)).astype(np.int64)


def bucket_counts(texts: DataFrame) -> DataFrame:
    """``(bucket, target, raw)``: n-grams in the texts with ``is_target``, and in all."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            target = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for first, rows, buckets in _buckets(batch.column(0)):
                counts[1] += np.bincount(buckets, minlength=BUCKETS)
                counts[0] += np.bincount(buckets[target[first + rows]], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), *map(pa.array, counts)], names=["bucket", "target", "raw"])

    return texts.select(F.col("text").cast("string"), "is_target").mapInArrow(each, "bucket long, target long, raw long").groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """The log of target over raw probability of each bucket; ``counts`` has ``BUCKETS`` rows at most."""
    table = np.zeros((2, BUCKETS))
    for row in counts.collect():
        table[:, row["bucket"]] = row["target"], row["raw"]
    table += SMOOTHING
    shares = np.log(table / table.sum(1, keepdims=True))
    return shares[0] - shares[1]


def kth_largest(values: DataFrame, k: int) -> float | None:
    """The ``k``-th largest number in the one column of ``values``: the range that holds it is cut into
    4096 bins, of which one is cut again until it holds a single number."""
    name = values.columns[0]
    low, high = values.agg(F.min(name), F.max(name)).first()
    above = 0
    while low is not None and low < high:
        width = (high - low) / 4096
        at = F.least(F.floor((F.col(name) - low) / width), F.lit(4095)).alias("bin")
        inside = values.filter(F.col(name).between(low, high))
        for row in sorted(inside.groupBy(at).agg(F.count("*").alias("n"), F.min(name).alias("low"), F.max(name).alias("high")).collect(), reverse=True):
            if above + row["n"] >= k:
                low, high = row["low"], row["high"]
                break
            above += row["n"]
    return low


def resample(docs: DataFrame, targets: DataFrame, share: float, length_power: float = 0.0) -> DataFrame:
    """``(doc_id, log_importance, draw, kept)`` for each row of ``docs`` (``doc_id``, ``text``).

    ``targets`` holds the ``doc_id`` of target documents, of which ``TARGET_DOCS`` at most are learnt
    from; the raw model counts all of ``docs``. Both count every n-gram of their whole texts. ``log_importance`` is the log of the
    likelihood ratio, summed over the document's n-grams, so that documents are drawn in proportion to the ratio.
    It grows with length; a ``length_power`` above 0 divides it by that power of the number of n-grams
    (1: their mean), which gives noise more weight in long texts. ``draw`` adds Gumbel noise, fixed for each ``doc_id``; the
    largest ``share`` of the rows are ``kept``, those that tie with the last included. Texts without words
    have importance 0; with no target at all, so has every text but for smoothing. An empty table gives no rows.
    """
    marks = targets.filter("doc_id is not null").select(F.col("doc_id").alias("_target")).distinct().orderBy(F.xxhash64("_target")).limit(TARGET_DOCS)
    marked = docs.select("doc_id", "text").join(F.broadcast(stage(marks, "targets")), F.col("doc_id") == F.col("_target"), "left")
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(bucket_counts(marked.select("text", F.col("_target").isNotNull().alias("is_target")))))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, n = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for first, rows, buckets in _buckets(batch.column(1)):
                size = int(rows.max()) + 1 if len(rows) else 0
                total[first : first + size] = np.bincount(rows, ratios.value[buckets], size)
                n[first : first + size] = np.bincount(rows, minlength=size)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total / np.maximum(n, 1) ** length_power)], names=["doc_id", "log_importance"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(each, "doc_id long, log_importance double")
    chance = (F.pmod(F.xxhash64(F.lit(SEED), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = stage(scored.withColumn("draw", F.col("log_importance") - F.log(-F.log(chance))), "importance")
    last = kth_largest(drawn.select("draw"), round(share * drawn.count()))
    return drawn.withColumn("kept", F.col("draw") >= F.lit(last) if last is not None and share > 0 else F.lit(False))
