"""Near-duplicate documents by SimHash fingerprints, searched by a generalised pigeonhole rule.

Fingerprints of 64 bits are cut into parts. If two of them differ in at most d bits, then in some
part i they differ in at most t_i bits, for any thresholds t_i that sum to d - parts + 1. Correlated
bits go into one part, and the thresholds are chosen by dynamic programming on the candidates that
each would let through. Candidates are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.components import connected_components
from sluice.session import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
#: Fingerprints on which candidates are estimated. They steer the cost of the search, not its result.
ESTIMATE_ROWS = 2000
#: Fingerprints under one part's value that are compared pair by pair; larger groups are linked
#: through the values between them.
PAIRWISE_ROWS = 64


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of ``text``: a bit is 1 if it is set in over half of the shingles' hashes.

    A-Z count as lower case. A text with fewer words is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends[last:].tolist())), np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        counts += np.unpackbits(hashes[i : i + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fp)`` for each row of ``docs``; ``fp`` holds the 64 bits as a signed long."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], names=["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(each, "doc_id long, fp long")


def correlated_parts(bits: np.ndarray, parts: int) -> list[list[int]]:
    """The 64 columns of ``bits`` in ``parts`` groups of about equal size, correlated ones together."""
    x = bits - bits.mean(0)
    scale = np.maximum(np.sqrt((x * x).sum(0)), 1e-9)
    alike = np.abs(x.T @ x) / np.outer(scale, scale)
    left, out = set(range(bits.shape[1])), []
    for k in range(parts, 0, -1):
        room = -(-len(left) // k)
        group = [max(left, key=lambda i: (alike[i, list(left)].sum(), -i))]
        left.remove(group[0])
        while len(group) < room:
            group.append(max(left, key=lambda i: (alike[i, group].sum(), -i)))
            left.remove(group[-1])
        out.append(sorted(group))
    return out


def search_plan(sample: np.ndarray, rows: int, max_distance: int) -> list[tuple[list[int], int]]:
    """``(bits, threshold)`` of the parts to probe, for the least expected work over ``rows``.

    The work of a part is its probes and the pairs that they let through, estimated from the pairs
    of ``sample``. A part with threshold -1 needs no probe.
    """
    bits = np.unpackbits(sample.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)[:, ::-1].astype(np.float32)
    pairs = max(1, len(sample) * (len(sample) - 1) // 2)
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for parts in range(1, max_distance + 3):
        groups = correlated_parts(bits, parts) if len(sample) else [list(range(64))[i::parts] for i in range(parts)]
        work = []
        for group in groups:
            x = bits[:, group]
            apart = np.rint(x.sum(1)[:, None] + x.sum(1)[None] - 2 * x @ x.T).astype(int)
            near = np.cumsum(np.bincount(apart[np.triu_indices(len(x), 1)], minlength=max_distance + 1))
            probes = np.cumsum([comb(len(group), t) for t in range(max_distance + 1)])
            work.append([0.0] + [rows * float(probes[t]) + rows * rows / 2 * (near[t] / pairs + float(probes[t]) / 2.0 ** len(group)) for t in range(max_distance + 1)])
        # least[s]: the cheapest thresholds, each given as t + 1, of the parts so far with sum s
        least: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for costs in work:
            step: dict[int, tuple[float, list[int]]] = {}
            for s, (cost, chosen) in least.items():
                for t, more in enumerate(costs):
                    if s + t <= max_distance + 1 and cost + more < step.get(s + t, (float("inf"),))[0]:
                        step[s + t] = (cost + more, [*chosen, t])
            least = step
        cost, chosen = least[max_distance + 1]
        if cost < best[0]:
            best = cost, [(g, t - 1) for g, t in zip(groups, chosen, strict=True) if t]
    return best[1]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _keys(plan: list[tuple[list[int], int]], probing: bool) -> F.Column:
    """The (part, value) pairs of ``fp``: its own, or all within each part's threshold."""
    out = []
    for part, (bits, threshold) in enumerate(plan):
        own = F.col("fp").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))))
        flips = [sum(1 << b for b in c) for t in range(threshold + 1 if probing else 1) for c in combinations(bits, t)]
        out += [F.struct(F.lit(part).alias("part"), own.bitwiseXOR(F.lit(_signed(f))).alias("value")) for f in flips]
    return F.explode(F.array(*out)).alias("key")


def links(fps: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` between the nodes of ``fps`` (``fp`` distinct, ``node``) that connect exactly
    those fingerprints that ``max_distance`` (an even number) or fewer differing bits connect.

    Fingerprints that share a part's value with few others are compared with each. In a crowded value
    that would be a square, so there each fingerprint is linked to the smallest node that shares a
    value halfway between them: two fingerprints have one just when they are near enough.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    rows = fps.count()
    sample = fps.select("fp").orderBy(F.xxhash64("fp")).limit(ESTIMATE_ROWS).collect()
    plan = search_plan(np.array([r["fp"] for r in sample], np.int64).view(np.uint64), rows, max_distance)

    own = fps.select("fp", "node", _keys(plan, False))
    probe = fps.select("fp", "node", _keys(plan, True)) if any(t for _, t in plan) else own
    crowded = stage(own.groupBy("key").count().filter(F.col("count") > PAIRWISE_ROWS).select("key"), "crowded")
    few = own.join(crowded, "key", "left_anti").select("key", F.col("fp").alias("fp2"), F.col("node").alias("node2"))
    near = probe.join(few, "key").filter((F.col("node") != F.col("node2")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("fp2"))) <= max_distance))
    pairs = near.select(F.col("node").alias("a"), F.col("node2").alias("b"))

    many = probe.join(crowded, "key", "left_semi").select("fp", "node").distinct()
    flips = [sum(1 << b for b in c) for t in range(max_distance // 2 + 1) for c in combinations(range(64), t)]
    halfway = many.select("node", F.explode(F.array(*[F.col("fp").bitwiseXOR(F.lit(_signed(f))) for f in flips])).alias("value"))
    hubs = halfway.groupBy("value").agg(F.min("node").alias("b"), F.max("node").alias("last")).filter("b < last").select("value", "b")
    return pairs.union(halfway.join(hubs, "value").filter("node <> b").select(F.col("node").alias("a"), "b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, fp, component_id)`` for each row of ``docs`` (``doc_id``, ``text``).

    Rows are in one component when a chain of fingerprints, each within ``max_distance`` bits of the
    next, joins them; its id is the smallest ``doc_id`` in it. Null, empty and blank texts share
    fingerprint 0. Repeated rows are repeated in the result. A null ``doc_id`` is no id: a component
    of such rows alone has a null id. An empty table gives no rows.
    """
    fps = stage(fingerprints(docs, shingle_words), "fingerprints")
    nodes = stage(fps.filter("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("node")), "fingerprints")
    found = connected_components(links(nodes, max_distance))
    named = nodes.join(found, "node", "left").select(F.col("fp").alias("fp2"), F.coalesce("component", "node").alias("component_id"))
    return fps.join(named, F.col("fp") == F.col("fp2"), "left").select("doc_id", "fp", "component_id")
