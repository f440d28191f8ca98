"""Test items found in training documents, also when they were edited or paraphrased.

Word n-grams of the items, each with one word left open, are looked up in every document. Of those that a passage
shares with items, the rarest in each stretch of a few words are its seeds: they decide which items it is
aligned with. So common phrases join few passages to items, and copies of an item, which make its
n-grams frequent, don't rob each other of seeds. The Smith-Waterman algorithm then scores the
passage, and allows for changed, added and left-out words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.text import WHITE_SPACE, mix, text_chunks, word_hashes, word_spans
from sluice.session import stage

GRAM_WORDS = 4
#: The words of an n-gram that count. With one left open, items are found whose every third word was changed.
GRAM_SHAPES = ((0, 1, 3), (0, 2, 3))
#: Words of a passage from which its rarest n-gram is taken as a seed.
SEED_WORDS = 6
#: Least share of an item's full alignment score for a match.
MIN_SCORE = 0.5
#: Bits of the filter of item n-grams that every task gets: 4 MB, whatever the size of the items.
#: It lets through some n-grams that no item has; the join that follows removes them.
FILTER_BITS = 1 << 25

_MATCH, _MISMATCH, _GAP = 2, -1, -1
#: White space and ASCII punctuation separate words.
_GAPS = WHITE_SPACE | np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash and row of every word of the texts."""
    starts, ends, rows = word_spans(data, offsets, _GAPS)
    return word_hashes(data, starts, ends), rows


def _rows(columns: dict[str, pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    values = list(zip(*rows, strict=True)) or [()] * len(columns)
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, columns.values(), strict=True)], names=list(columns))


def open_grams(words: np.ndarray) -> np.ndarray:
    """The hashes of the n-grams that start at each word hash, a row for each shape."""
    size = max(0, len(words) - GRAM_WORDS + 1)
    out = np.zeros((len(GRAM_SHAPES), size), np.uint64)
    for i, shape in enumerate(GRAM_SHAPES):
        out[i] = i + 1
        for k in shape:
            out[i] = out[i] * np.uint64(0x9E3779B97F4A7C15) + words[k : k + size]
    return mix(out)


def item_grams(items: DataFrame) -> DataFrame:
    """``(item_id, gram)`` for every n-gram of ``items`` (``item_id``, ``words``)."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for item, words in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                out += [(item, g) for g in np.unique(open_grams(np.frombuffer(words, np.uint64))).view(np.int64).tolist()]
            yield _rows({"item_id": pa.int64(), "gram": pa.int64()}, out)

    return items.select("item_id", "words").mapInArrow(each, "item_id long, gram long")


def item_words(items: DataFrame) -> DataFrame:
    """``(item_id, words, n)``: the word hashes of every item (``item_id``, ``text``) and their number."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(pc.utf8_lower(batch.column(1))):
                hashes, rows = _words(data, offsets)
                edges = np.searchsorted(rows, np.arange(len(offsets)))
                yield _rows({"item_id": pa.int64(), "words": pa.binary(), "n": pa.int32()}, [
                    (batch.column(0)[first + i].as_py(), hashes[a:b].tobytes(), b - a) for i, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True))])

    known = items.filter("item_id is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    return known.mapInArrow(each, "item_id long, words binary, n int")


def gram_filter(grams: DataFrame) -> np.ndarray:
    """A Bloom filter with two bits for each n-gram, as bytes; at most ``FILTER_BITS`` bits arrive here."""
    places = F.explode(F.array(*[F.shiftright("gram", by).bitwiseAND(FILTER_BITS - 1) for by in (0, 32)])).alias("at")
    parts = grams.select(places).groupBy(F.shiftright("at", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(at & 63))")).alias("bits"))
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    for row in parts.toLocalIterator():
        bits[row["word"]] = row["bits"]
    return bits.view(np.uint64)


def _in_filter(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    ok = np.ones(grams.shape, bool)
    for by in (0, 32):
        at = (grams >> np.uint64(by)) & np.uint64(FILTER_BITS - 1)
        ok &= (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
    return ok


def passages(docs: DataFrame, bits: np.ndarray, margin: int) -> DataFrame:
    """``(doc_id, start, words, grams)``: stretches of ``docs`` around n-grams in the filter, and these with their places.

    A stretch reaches ``margin`` words beyond its n-grams on both sides; near ones are one stretch.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(pc.utf8_lower(batch.column(1))):
                hashes, rows = _words(data, offsets)
                grams = open_grams(hashes)
                size = grams.shape[1]
                found = _in_filter(shared.value, grams) & (rows[:size] == rows[len(rows) - size :])
                hits = np.flatnonzero(found.any(0))
                if not len(hits):
                    continue
                edges = np.searchsorted(rows, np.arange(len(offsets)))
                cuts = np.flatnonzero((np.diff(hits) > 2 * margin) | (np.diff(rows[hits]) > 0)) + 1
                out = []
                for group in np.split(hits, cuts):
                    row = int(rows[group[0]])
                    a, b = max(edges[row], group[0] - margin), min(edges[row + 1], group[-1] + GRAM_WORDS + margin)
                    out.append((batch.column(0)[first + row].as_py(), int(a - edges[row]), hashes[a:b].tobytes(), [
                        {"at": int(g - a), "gram": int(h)} for g in group for h in grams[found[:, g], g].view(np.int64)]))
                yield _rows({"doc_id": pa.int64(), "start": pa.int64(), "words": pa.binary(), "grams": pa.list_(pa.struct([("at", pa.int32()), ("gram", pa.int64())]))}, out)

    known = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return known.mapInArrow(each, "doc_id long, start long, words binary, grams array<struct<at: int, gram: long>>")


def align(words: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """The best Smith-Waterman score of ``item`` in ``words`` and the place after its last word there."""
    slope = np.arange(len(words) + 1) * -_GAP
    above, best, end = np.zeros(len(words) + 1, np.int64), 0, 0
    for word in item:
        row = np.maximum(above + _GAP, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(words == word, _MATCH, _MISMATCH))
        above = np.maximum.accumulate(row + slope) - slope  # words that the item lacks
        if (top := int(above.max())) > best:
            best, end = top, int(above.argmax())
    return best, end


def contamination(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``(doc_id, item_id, score, start_word, end_word)`` for each item found in each document.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. ``score`` is the
    share of the item's full alignment score, from ``min_score`` to 1; of several places the best
    counts, then the first. Items of fewer than four words are too short to be told from chance and
    aren't searched; null ids, null texts and empty tables match nothing; repeated rows count once.
    """
    words = stage(item_words(items), "benchmark").filter(F.col("n") >= GRAM_WORDS)
    grams = stage(item_grams(words), "benchmark")
    longest = words.agg(F.max("n")).first()[0] or 0
    found = stage(passages(docs, gram_filter(grams), longest), "passages")
    known = stage(grams.select("gram").distinct(), "benchmark")
    hits = stage(found.select("doc_id", "start", F.inline("grams")).join(known, "gram"), "passages")
    times = hits.groupBy("gram").agg(F.count("*").alias("times"))
    stretch = F.expr(f"at div {SEED_WORDS}").alias("stretch")
    seeds = hits.join(times, "gram").groupBy("doc_id", "start", stretch).agg(F.min_by("gram", F.struct("times", "gram")).alias("gram"))
    pairs = seeds.join(grams, "gram").select("doc_id", "start", "item_id").distinct()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, start, item, passage, wanted in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                text, test = np.frombuffer(passage, np.uint64), np.frombuffer(wanted, np.uint64)
                if np.isin(test, text).sum() < min_score * len(test):
                    continue  # even if all these words matched, the score would be too low
                score, end = align(text, test)
                if score >= min_score * _MATCH * len(test):
                    _, back = align(text[:end][::-1], test[::-1])
                    out.append((doc, item, score / (_MATCH * len(test)), start + end - back, start + end))
            yield _rows({"doc_id": pa.int64(), "item_id": pa.int64(), "score": pa.float64(), "start_word": pa.int64(), "end_word": pa.int64()}, out)

    matched = pairs.join(found.select("doc_id", "start", "words"), ["doc_id", "start"]).join(words.select("item_id", F.col("words").alias("wanted")), "item_id")
    scores = matched.select("doc_id", "start", "item_id", "words", "wanted").mapInArrow(scored, "doc_id long, item_id long, score double, start_word long, end_word long")
    best = scores.groupBy("doc_id", "item_id").agg(F.max_by(F.struct("score", "start_word", "end_word"), F.struct("score", -F.col("start_word"))).alias("best"))
    return best.select("doc_id", "item_id", "best.*")


def without_contaminated(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` without those in which an item is found; rows without a ``doc_id`` stay."""
    hits = stage(contamination(docs, items, min_score).select(F.col("doc_id").alias("hit")).distinct(), "contaminated")
    return docs.join(hits, docs["doc_id"] == hits["hit"], "left_anti")
