"""Passages that repeat across documents, removed from all but the first document that has them.

A passage is a run of ``WINDOW_WORDS`` words. Every such window is sent to a shard by its smallest
n-gram hash, which is the same wherever the window occurs; windows that follow each other mostly share
it and travel as one stretch of text. Each shard indexes its stretches in an FM-index and reads them
through it by backward search. The work grows with the text, not with documents times shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.fm_index import WindowIndex
from sluice.llm.text import gram_hashes, text_chunks, word_hashes, word_spans
from sluice.session import stage

WINDOW_WORDS = 50
#: Words in the n-grams by which windows are routed.
ROUTE_WORDS = 8
#: A stretch has at most so many windows, whatever the text repeats.
STRETCH_WINDOWS = 256
#: Words in one index. A shard with more is indexed in parts that keep each route together.
INDEX_WORDS = 1 << 19

_DOC = "doc_id long, n_words long, sha256 binary, routes array<long>"
_STRETCH = "route long, words binary, doc_id long, start long"


def _batch(names: list[str], kinds: list[pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    values = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], names=names)


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, each row's first word, and the place and route of every window within a row."""
    starts, ends, rows = word_spans(data, offsets)
    hashes = word_hashes(data, starts, ends)
    edges = np.searchsorted(rows, np.arange(len(offsets)))
    n = len(hashes) - WINDOW_WORDS + 1
    if n <= 0:
        return hashes, edges, np.zeros(0, np.int64), np.zeros(0, np.int64)
    least, span, reach = gram_hashes(hashes, ROUTE_WORDS), 1, WINDOW_WORDS - ROUTE_WORDS + 1
    while 2 * span <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[reach - span : reach - span + n])
    places = np.flatnonzero(rows[:n] == rows[WINDOW_WORDS - 1 :])
    return hashes, edges, places, least[places].view(np.int64)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column(1)):
            _, edges, places, routes = _windows(data, offsets)
            cuts, raw, out = np.searchsorted(places, edges), data.tobytes(), []
            for row in range(len(offsets) - 1):
                words = raw[offsets[row] : offsets[row + 1]].split()
                own = np.unique(routes[cuts[row] : cuts[row + 1]]).tolist()
                out.append((batch.column(0)[first + row].as_py(), len(words), hashlib.sha256(b" ".join(words)).digest(), own))
            yield _batch(["doc_id", "n_words", "sha256", "routes"], [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())], out)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of each text whose windows share one of its ``shared`` routes."""
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column(1)):
            hashes, edges, places, routes = _windows(data, offsets)
            cuts, out = np.searchsorted(places, edges), []
            for row in range(len(offsets) - 1):
                own, at = routes[cuts[row] : cuts[row + 1]], places[cuts[row] : cuts[row + 1]]
                begin = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else np.zeros(0, int)
                shared = np.isin(own[begin], np.array(batch.column(2)[first + row].as_py(), np.int64))
                for a, b in zip(begin[shared], np.append(begin[1:], len(own))[shared], strict=True):
                    for a2 in range(a, b, STRETCH_WINDOWS):
                        last = min(b, a2 + STRETCH_WINDOWS) - 1
                        out.append((int(own[a]), hashes[at[a2] : at[last] + WINDOW_WORDS].tobytes(), batch.column(0)[first + row].as_py(), int(at[a2] - edges[row])))
            yield _batch(["route", "words", "doc_id", "start"], [pa.int64(), pa.binary(), pa.int64(), pa.int64()], out)


def _search(routes: list[int], stretches: list[bytes], owners: list[int]) -> pa.RecordBatch:
    """Runs of windows with the same first owner in every stretch."""
    sequences = [np.frombuffer(s, np.uint64) for s in stretches]
    out = []
    for route, stretch, found in zip(routes, stretches, WindowIndex(sequences, np.array(owners), WINDOW_WORDS).first_owners(sequences), strict=True):
        begin = np.flatnonzero(np.append(True, np.diff(found) != 0))
        runs = zip(begin.tolist(), np.append(begin[1:], len(found)).tolist(), found[begin].tolist(), strict=True)
        out.append((route, stretch, [{"begin": a, "end": b, "owner": o} for a, b, o in runs]))
    run = pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("owner", pa.int64())])
    return _batch(["route", "words", "runs"], [pa.int64(), pa.binary(), pa.list_(run)], out)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_search`` over rows that come in the order of their routes, a bounded number of words at a time."""
    held: tuple[list, list, list] = ([], [], [])
    size = 0
    for batch in batches:
        for route, words, owner in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
            if size >= INDEX_WORDS and route != held[0][-1]:
                yield _search(*held)
                held, size = ([], [], []), 0
            for part, value in zip(held, (route, words, owner), strict=True):
                part.append(value)
            size += len(words) // 8
    if size:
        yield _search(*held)


def _without_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc, text, runs in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
            words = text.encode().split()
            gone = np.zeros(len(words) + 1, np.int64)
            for run in runs:
                gone[run["begin"]] += 1
                gone[run["end"]] -= 1
            keep = np.cumsum(gone[:-1]) == 0
            kept = b" ".join(w for w, k in zip(words, keep.tolist(), strict=True) if k)
            out.append((doc, int((~keep).sum()), kept.decode()))
        yield _batch(["doc_id", "n_removed", "kept_text"], [pa.int64(), pa.int64(), pa.string()], out)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text, kept_sha256)`` for each of ``docs`` (``doc_id``, ``text``).

    A word goes when a window of 50 words around it also begins in a document with a smaller
    ``doc_id``; all windows are judged on the texts as they came in. ``kept_text`` joins the words that
    stay by one space; it is null where nothing or everything goes, since the text itself or an empty
    one says it. ``kept_sha256`` is its checksum in every case. A null text has no words. Rows that
    repeat a ``doc_id`` with the same text get equal results; rows without a ``doc_id`` neither lose
    words nor take them from others. An empty table gives no rows.
    """
    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    profiles = stage(plain.mapInArrow(_profiles, _DOC), "repeats")

    # whole copies: all but the first lose every word, and nobody needs to look at them again
    whole = profiles.filter(f"n_words >= {WINDOW_WORDS} and doc_id is not null").groupBy("sha256").agg(F.min("doc_id").alias("first"))
    first = stage(whole.select("first").distinct(), "repeats")
    routes = profiles.join(first, F.col("doc_id") == F.col("first"), "left_semi").select("doc_id", F.explode("routes").alias("route"))
    shared = routes.groupBy("route").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b").select("route")
    by_doc = routes.join(shared, "route").groupBy("doc_id").agg(F.collect_set("route").alias("shared"))
    texts = stage(plain.join(by_doc, "doc_id").dropDuplicates(["doc_id"]), "repeats")

    stretches = stage(texts.select("doc_id", "text", "shared").mapInArrow(_stretches, _STRETCH), "repeats")
    distinct = stretches.groupBy("route", "words").agg(F.min("doc_id").alias("owner"))
    shards = distinct.repartition("route").sortWithinPartitions("route")
    runs = shards.mapInArrow(_shards, "route long, words binary, runs array<struct<begin: int, end: int, owner: long>>")
    found = runs.select("route", F.xxhash64("words").alias("content"), "runs")
    places = stretches.select("route", F.xxhash64("words").alias("content"), "doc_id", "start").join(found, ["route", "content"])
    gone = places.select("doc_id", "start", F.explode("runs").alias("run")).filter("run.owner < doc_id").groupBy("doc_id").agg(
        F.collect_list(F.struct((F.col("start") + F.col("run.begin")).alias("begin"), (F.col("start") + F.col("run.end") + WINDOW_WORDS - 1).alias("end"))).alias("gone"))
    cut = stage(texts.select("doc_id", "text").join(gone, "doc_id").mapInArrow(_without_runs, "doc_id long, n_removed long, kept_text string"), "repeats")

    results = profiles.drop("routes").join(cut.withColumnRenamed("doc_id", "_cut"), F.col("doc_id") == F.col("_cut"), "left")
    copies = results.join(first, F.col("doc_id") == F.col("first"), "left")
    is_copy = (F.col("n_words") >= WINDOW_WORDS) & F.col("doc_id").isNotNull() & F.col("first").isNull()
    return copies.select(
        "doc_id", "n_words", F.when(is_copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"), "kept_text",
        F.when(is_copy, F.sha2(F.lit(""), 256)).when(F.col("_cut").isNotNull(), F.sha2("kept_text", 256)).otherwise(F.lower(F.hex("sha256"))).alias("kept_sha256"))
