"""A Merkle manifest of a dataset: one digest for all rows, and proof of each row against it.

Every row is a leaf. The leaves of each source, in order of their ids, form a tree in which up to 16
neighbours share a parent; the sources' roots form one more tree. A digest is the lowercase hex SHA-256
of its parts, one after another. A parent keeps a copy of its hash state from before each child. To
check a changed child, hashing resumes from that copy with the new digest and the siblings to its right.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import stage

RUN = 16
#: Levels that one group builds together, so it holds at most ``RUN ** LEVELS`` neighbouring nodes.
LEVELS = 3

_NODE = "tree string, place long, total long, digest string"
_PATH = "tree string, place long, lefts array<string>, rights array<string>"


def row_digest(*columns: Column) -> Column:
    """The digest of a row: each value as its length in UTF-8 bytes, a colon and its text; ``-`` for a null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


class Subtree:
    """Some levels above neighbouring ``nodes``: all up to a single top, or exactly ``levels``."""

    def __init__(self, nodes: list[bytes], levels: int | None = None) -> None:
        self.levels: list[tuple[list[bytes], list]] = []
        while len(nodes) > 1 if levels is None else len(self.levels) < levels:
            parents, before = [], []
            for i in range(0, len(nodes), RUN):
                state = hashlib.sha256()
                for child in nodes[i : i + RUN]:
                    before.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.levels.append((nodes, before))
            nodes = parents
        self.top = nodes[0]

    def siblings(self, i: int) -> list[tuple[bytes, bytes]]:
        """The digests left and right of node ``i``, and of each node above it, in their runs."""
        out = []
        for nodes, _ in self.levels:
            first = i - i % RUN
            out.append((b"".join(nodes[first:i]), b"".join(nodes[i + 1 : first + RUN])))
            i //= RUN
        return out

    def fold(self, i: int, digest: bytes, siblings: list[tuple[bytes, bytes]]) -> bytes:
        """The top if node ``i`` had this ``digest``."""
        for (_, before), (_, right) in zip(self.levels, siblings, strict=False):
            state = before[i].copy()
            state.update(digest + right)
            digest = state.hexdigest().encode()
            i //= RUN
        return digest


def _subtree(rows: pa.Table, levels: int) -> Subtree:
    """The subtree over the nodes in ``rows``, a whole tree or a full stretch of one."""
    whole = rows["total"][0].as_py() <= RUN**levels
    return Subtree([d.encode() for d in rows["digest"].to_pylist()], None if whole else levels)


def _in_order(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with each one's ``place`` in its ``tree`` and the tree's ``total``, without one task per tree."""
    order = [F.col("tree"), *order]
    ranked = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    ranked = stage(ranked, "manifest").withColumn("part", F.shiftright("row", 33))
    runs = ranked.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("total"))
    return ranked.join(runs, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The next nodes above ``nodes``: one for each stretch that a task builds."""

    def build(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        top = _subtree(rows.sort_by("place"), levels).top.decode()
        left = -(-rows["total"][0].as_py() // RUN**levels)
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "total": [left], "digest": [top]})

    stretch = F.expr(f"place div {RUN**levels}").alias("stretch")
    return nodes.select("tree", "place", "total", "digest").groupBy("tree", stretch).applyInArrow(build, _NODE)


def _climb(nodes: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """All tiers of nodes from ``nodes`` upwards, and the one node on top of each tree."""
    tiers = [nodes]
    while True:
        tops = stage(_tops(tiers[-1], levels), "manifest")
        if tops.filter("total > 1").isEmpty():
            return tiers, tops
        tiers.append(tops)


def _beneath(nodes: DataFrame, above: DataFrame, levels: int, each: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``each`` applied to every stretch of ``nodes`` and the row of ``above`` that belongs to its top."""
    stretch = F.expr(f"place div {RUN**levels}")
    return nodes.groupBy("tree", stretch.alias("stretch")).cogroup(above.groupBy("tree", F.col("place").alias("stretch"))).applyInArrow(
        lambda rows, over: each(rows.sort_by("place"), over), schema)


def _paths(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """The siblings on the way from each of ``nodes`` to the very top."""

    def each(rows: pa.Table, over: pa.Table) -> pa.Table:
        tree, lefts, rights = _subtree(rows, levels), over["lefts"][0].as_py(), over["rights"][0].as_py()
        own = [tree.siblings(i) for i in range(len(rows))]
        return pa.table({
            "tree": rows["tree"], "place": rows["place"],
            "lefts": pa.array([[a.decode() for a, _ in o] + lefts for o in own], pa.list_(pa.string())),
            "rights": pa.array([[b.decode() for _, b in o] + rights for o in own], pa.list_(pa.string())),
        })

    return _beneath(nodes, above, levels, each, _PATH)


def verify(rows: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The manifest's digests for each of ``rows`` and whether the row as received belongs to it.

    ``rows`` has ``doc_id``, ``source``, ``leaf`` (the digest of the row when the manifest was made) and
    ``received`` (its digest now, null if it is taken as unchanged). Result: ``doc_id``, ``leaf``,
    ``subroot`` of its source, ``root``, ``proof_sha256`` (digest of all siblings on the way up),
    ``folded_root`` (the root that the received row leads to) and ``verified`` (whether that is the root).
    A null source is a source of its own. Null ids come first; rows with equal ids are ordered by leaf,
    and repeated rows are leaves of their own. A null ``leaf`` is an error. An empty table gives no rows.
    ``levels`` bounds a group's nodes and doesn't change the result.
    """
    # a text that is never null and sorts as the sources do, nulls first
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree")
    leaf = F.coalesce("leaf", F.raise_error(F.lit("a leaf is null")))
    named = rows.select(tree, F.col("doc_id").cast("long"), leaf.alias("digest"), F.coalesce("received", "leaf").alias("received"))
    tiers, subroots = _climb(_in_order(named, [F.col("doc_id"), F.col("digest"), F.col("received")]), levels)

    sources = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    source_tiers, top = _climb(_in_order(sources, [F.col("source")]), levels)
    none = F.array().cast("array<string>")
    paths = top.select("tree", "place", none.alias("lefts"), none.alias("rights"))
    for tier in reversed(source_tiers):
        paths = stage(_paths(tier, paths, levels), "manifest")
    paths = source_tiers[0].join(paths, ["tree", "place"]).select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), "lefts", "rights")
    for tier in reversed(tiers[1:]):
        paths = stage(_paths(tier, paths, levels), "manifest")
    roots = subroots.select("tree", F.col("digest").alias("subroot"), top.select("digest").scalar().alias("root"))

    def each(leaves: pa.Table, over: pa.Table) -> pa.Table:
        tree = _subtree(leaves, levels)
        lefts, rights = ([s.encode() for s in over[c][0].as_py()] for c in ("lefts", "rights"))
        above = list(zip(map(hashlib.sha256, lefts), rights, strict=True))
        shared = b"".join(a + b for a, b in zip(lefts, rights, strict=True))
        proofs, folded = [], []
        for i, received in enumerate(leaves["received"].to_pylist()):
            own = tree.siblings(i)
            proofs.append(hashlib.sha256(b"".join(a + b for a, b in own) + shared).hexdigest())
            digest = tree.fold(i, received.encode(), own)
            for before, right in above:
                state = before.copy()
                state.update(digest + right)
                digest = state.hexdigest().encode()
            folded.append(digest.decode())
        size = len(leaves)
        root = over["root"][0].as_py()
        return pa.table({
            "doc_id": leaves["doc_id"], "leaf": leaves["digest"], "subroot": [over["subroot"][0].as_py()] * size, "root": [root] * size,
            "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded],
        })

    out = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _beneath(tiers[0], paths.join(roots, "tree"), levels, each, out)
