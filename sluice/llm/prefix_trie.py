"""The tree of shared conversation prefixes, with totals over every subtree.

Conversations that begin with the same turns share the nodes of these turns. A prefix is known by the sum
of its turns' hashes, each mixed with its position, so long conversations can be summed in blocks.

Totals over subtrees come from centroid decomposition. The centroid of a part of the tree is its lowest
node with over half of the part's turns beneath it. What lies beneath the centroid is summed up, and the sum is
added to every node on the way from the centroid to the part's top. Then the centroid is taken out, and
the pieces that are left are treated alike. Each has at most half of the turns, so even a chain of nodes
of any length takes few rounds. Parts that one task can hold are finished there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import stage

#: A part of the tree with this many turns or fewer is finished in one task.
PART_TURNS = 1 << 14
#: Turn numbers that are put in order together, so that one long conversation is spread over tasks.
BLOCK_TURNS = 1 << 12

_SUMS = ["n_leaves", "saved_tokens"]


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and depth from 0: ``node`` and ``up`` name the prefix and the one before."""
    text = F.concat(F.octet_length(F.coalesce("role", F.lit(""))).cast("string"), F.lit(":"), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.md5(text).alias("digest"), F.octet_length(F.coalesce("text", F.lit(""))).alias("n_bytes"))
    rows = rows.withColumn("block", F.expr(f"turn div {BLOCK_TURNS}"))
    block, conversation = Window.partitionBy("conv_id", "block"), Window.partitionBy("conv_id")
    earlier = conversation.orderBy(F.asc_nulls_first("block")).rowsBetween(Window.unboundedPreceding, -1)
    same_block = (F.col("conv_id") == F.col("c")) & F.col("block").eqNullSafe(F.col("b"))

    rows = stage(rows.withColumn("place", F.row_number().over(block.orderBy(F.asc_nulls_first("turn"), "digest"))), "prefixes")
    sizes = rows.groupBy("conv_id", "block").agg(F.count("*").alias("n"))
    sizes = sizes.select(F.col("conv_id").alias("c"), F.col("block").alias("b"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(conversation).alias("length"))
    rows = rows.join(sizes, same_block).withColumn("depth", F.col("place") + F.col("before"))
    # two sums of 64-bit hashes, which together name a prefix
    own = {f"own{i}": F.xxhash64(F.lit(i), "depth", "digest").cast("decimal(38,0)") for i in (1, 2)}
    rows = stage(rows.select("conv_id", "block", "depth", "length", "n_bytes", *[c.alias(k) for k, c in own.items()]), "prefixes")
    sums = rows.groupBy("conv_id", "block").agg(F.sum("own1").alias("s1"), F.sum("own2").alias("s2"))
    zero = F.lit(0).cast("decimal(38,0)")
    sums = sums.select(F.col("conv_id").alias("c"), F.col("block").alias("b"), *[F.coalesce(F.sum(f"s{i}").over(earlier), zero).alias(f"s{i}") for i in (1, 2)])
    to_here = block.orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({f"to{i}": F.sum(f"own{i}").over(to_here) for i in (1, 2)}).join(sums, same_block)

    def name(depth: F.Column, *sums: F.Column) -> F.Column:
        return F.md5(F.concat_ws(" ", depth.cast("string"), *[s.cast("string") for s in sums]))

    here = [F.col(f"to{i}") + F.col(f"s{i}") for i in (1, 2)]
    before = [h - F.col(f"own{i}") for i, h in zip((1, 2), here, strict=True)]
    depth = F.col("depth").cast("long")
    root = name(F.lit(0), zero, zero)
    below = rows.select("conv_id", depth.alias("depth"), "length", "n_bytes", name(depth, *here).alias("node"),
                        F.when(depth == 1, root).otherwise(name(depth - 1, *before)).alias("up"))
    lengths = sizes.groupBy("c").agg(F.max("length").alias("length"))
    everyone = conversations.select(F.col("conv_id").cast("long").alias("c")).filter("c is not null").union(lengths.select("c")).distinct()
    tops = everyone.join(lengths, "c", "left").select(F.col("c").alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.coalesce("length", F.lit(0)).cast("long").alias("length"),
                                                      F.lit(0).alias("n_bytes"), root.alias("node"), F.lit(None).cast("string").alias("up"))
    return stage(below.withColumn("length", F.col("length").cast("long")).unionByName(tops), "prefixes")


def _with_parents(nodes: DataFrame, turns: int) -> DataFrame:
    """``nodes`` with their number of children and their parent's ``conv_id``."""
    children = nodes.filter("up is not null").groupBy("up").agg(F.count("*").alias("n_children"))
    nodes = stage(nodes.join(children.withColumnRenamed("up", "node"), "node", "left").na.fill(0, ["n_children"]), "trie")
    parents = nodes.filter("n_children > 0").select(F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    # fewer than a thousand nodes can have over a thousandth of all nodes as children
    crowded = F.broadcast(parents.filter(F.col("n_children") > turns / 1000).drop("n_children"))
    others = nodes.join(crowded, "up", "left_anti").join(parents.filter(F.col("n_children") <= turns / 1000).drop("n_children"), "up", "left")
    return stage(nodes.join(crowded, "up").unionByName(others), "trie")


def part_totals(up: list[int], own: list[tuple[int, ...]]) -> list[list[int]]:
    """The sums of ``own`` over each node's subtree; ``up`` is each node's parent, which precedes it, or -1."""
    out = [[0] * len(own[0]) for _ in up]
    piece = [0] * len(up)
    parts = [list(range(len(up)))]
    size = [0] * len(up)
    while parts:
        part = parts.pop()
        for v in part:
            size[v] = 1
        for v in reversed(part[1:]):
            size[up[v]] += size[v]
        centre = min((v for v in part if 2 * size[v] > len(part)), key=size.__getitem__)
        # each node's piece: that of the top, or that of the centroid's child above it
        above: list[int] = []
        pieces: dict[int, list[int]] = {}
        sums = list(own[centre])
        piece[part[0]] = -1
        for v in part:
            if v == centre:
                piece[v] = v
                continue
            if v != part[0]:
                piece[v] = v if up[v] == centre else piece[up[v]]
            if piece[v] < 0:
                above.append(v)
            else:
                pieces.setdefault(piece[v], []).append(v)
                sums = [a + b for a, b in zip(sums, own[v], strict=True)]
        v = centre
        while True:
            out[v] = [a + b for a, b in zip(out[v], sums, strict=True)]
            if v == part[0]:
                break
            v = up[v]
        parts += [p for p in (above, *pieces.values()) if p]
    return out


def _finish(parts: DataFrame) -> DataFrame:
    """``(node, n_leaves, saved_tokens)``: the sums over each node's subtree within its part."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*[c.to_pylist() for c in b.columns], strict=True) for b in batches)
        out: list[tuple] = []
        for _, part in groupby(rows, key=lambda r: r[0]):
            _, _, nodes, ups, *own = zip(*part, strict=True)
            at = {n: i for i, n in enumerate(nodes)}
            totals = part_totals([at[u] if i else -1 for i, u in enumerate(ups)], list(zip(*own, strict=True)))
            out += [(n, *t) for n, t in zip(nodes, totals, strict=True)]
            if len(out) >= PART_TURNS:
                yield _batch(out)
                out = []
        if out:
            yield _batch(out)

    ordered = parts.select("part", "depth", "node", "up", *_SUMS).repartition("part").sortWithinPartitions("part", "depth")
    return ordered.mapInArrow(each, "node string, n_leaves long, saved_tokens long")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    node, *sums = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(node), *[pa.array(s, pa.int64()) for s in sums]], names=["node", *_SUMS])


def subtree_totals(nodes: DataFrame, prefixes: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """``(node, n_leaves, saved_tokens)`` for each of ``nodes``, summed over its subtree.

    ``nodes`` has ``node``, ``up``, ``conv_id`` (a conversation through it), ``depth``, ``weight`` (the turns in
    its subtree, its own included) and the node's own sums. ``prefixes`` names the node of every
    conversation at every depth.
    """
    places = prefixes.select(F.col("conv_id").alias("c"), F.col("depth").alias("d"), F.col("node").alias("there"), F.col("up").alias("over"))
    top = nodes.filter("depth = 0").select("node").scalar()
    state = nodes.select("node", "up", "conv_id", "depth", "weight", *_SUMS, top.alias("part"))
    done, added = [], []
    while True:
        large = state.filter(F.col("node") == F.col("part")).filter(F.col("weight") > part_turns).select("part", F.col("weight").alias("total"), F.col("depth").alias("top"))
        large = stage(large, "trie")  # fewer than all turns / part_turns rows
        if large.isEmpty():
            break
        done.append(state.join(large, "part", "left_anti"))
        inside = stage(state.join(large, "part"), "trie")
        centres = inside.filter(2 * F.col("weight") > F.col("total")).groupBy("part").agg(
            F.min_by(F.struct("node", "conv_id", "depth", "weight", "top"), "weight").alias("m"))
        centres = stage(centres.select("part", F.col("m.node").alias("centre"), F.col("m.conv_id").alias("through"), F.col("m.depth").alias("at"), F.col("m.weight").alias("less"), F.col("m.top").alias("top")), "trie")
        # the piece of a node beneath the centroid is named by the centroid's child above it
        marked = inside.drop("top", "total").join(centres.select("part", "centre", "at"), "part")
        child = places.filter("over is not null")
        marked = marked.join(child, (F.col("conv_id") == F.col("c")) & (F.col("at") + 1 == F.col("d")) & (F.col("depth") > F.col("at")), "left")
        beneath = F.coalesce(F.col("over") == F.col("centre"), F.lit(False))
        marked = stage(marked.withColumn("beneath", beneath | (F.col("node") == F.col("centre"))).drop("c", "d"), "trie")
        sums = marked.filter("beneath").groupBy("part").agg(*[F.sum(s).alias(s) for s in _SUMS])
        way = places.join(centres.join(sums, "part"), (F.col("c") == F.col("through")) & F.col("d").between(F.col("top"), F.col("at")))
        way = stage(way.select(F.col("there").alias("node"), "less", *_SUMS), "trie")
        added.append(way.select("node", *_SUMS))
        rest = marked.filter(F.col("node") != F.col("centre")).join(way.select("node", "less"), "node", "left")
        state = stage(rest.select("node", "up", "conv_id", "depth", (F.col("weight") - F.coalesce("less", F.lit(0))).alias("weight"), *_SUMS,
                                  F.when(F.col("beneath"), F.col("there")).otherwise(F.col("part")).alias("part")), "trie")
    for part in done:
        state = state.unionByName(part)
    totals = _finish(state)
    for part in added:
        totals = totals.union(part)
    return totals.groupBy("node").agg(*[F.sum(s).alias(s) for s in _SUMS])


def _end_digests(prefixes: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: the digest of the ids of the conversations that end at a node, in order."""
    ids = F.array_sort(F.collect_list("conv_id")).cast("array<string>")
    runs = prefixes.filter("depth = length").groupBy("node", F.shiftright("conv_id", 12).alias("run")).agg(F.array_join(ids, ",").alias("ids"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*[c.to_pylist() for c in b.columns], strict=True) for b in batches)
        out: list[tuple[str, str]] = []
        for node, runs in groupby(rows, key=lambda r: r[0]):
            digest = hashlib.sha256(next(runs)[2].encode())
            for run in runs:
                digest.update(b"," + run[2].encode())
            out.append((node, digest.hexdigest()))
            if len(out) >= PART_TURNS:
                yield pa.RecordBatch.from_pylist([{"node": n, "ends_sha256": d} for n, d in out])
                out = []
        if out:
            yield pa.RecordBatch.from_pylist([{"node": n, "ends_sha256": d} for n, d in out])

    return runs.repartition("node").sortWithinPartitions("node", "run").mapInArrow(each, "node string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, part_turns: int = PART_TURNS) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Columns: ``conv_id``, the smallest conversation that begins so; ``depth``, its number of turns; ``parent_conv_id``,
    that of the beginning one turn shorter (null for the root); ``n_convs``; ``n_children``; ``n_leaves``, beginnings
    in its subtree that nothing follows; ``saved_tokens``, over its subtree, the bytes of each last text times
    the conversations that share it beyond the first; ``ends_sha256``, of the ids that end here, ascending,
    with commas between.

    Turns are ordered by ``turn``, nulls first; equal ones by a digest of role and text. Null roles and texts are
    empty, repeated rows are turns of their own, rows without ``conv_id`` are left out. ``conversations``
    (``conv_id``) may name more conversations, which have no turns. Without any conversation there are no rows.
    """
    prefixes = _prefixes(turns, (turns if conversations is None else conversations).select("conv_id"))
    found = prefixes.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("up").alias("up"), F.first("n_bytes").alias("n_bytes"),
        F.count("*").alias("n_convs"), F.sum(F.col("length") - F.col("depth") + 1).alias("weight"))
    nodes = _with_parents(stage(found, "trie"), prefixes.count())
    own = nodes.withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("n_bytes")})
    totals = subtree_totals(own, prefixes, part_turns)
    whole = nodes.join(totals, "node").join(_end_digests(prefixes), "node", "left")
    return whole.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
