"""The dataset manifest and the tree of conversation beginnings against plain versions on small made-up rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from sluice.llm.manifest import row_digest, verify
from sluice.llm.prefix_trie import part_totals, prefix_trie


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_row_digest_tells_nulls_from_texts(spark):
    rows = spark.createDataFrame([(1, "é"), (None, None), (None, "-")], "a long, b string")
    got = [r[0] for r in rows.select(row_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [_digest("1:1", "2:é"), _digest("-", "-"), _digest("-", "1:-")]


def _climb(nodes):
    levels = []
    while len(nodes) > 1:
        levels.append(nodes)
        nodes = [_digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return levels, nodes[0]


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_matches_a_plain_tree(spark, levels):
    # made-up sources: one large, many small, one null, one with equal ids
    sources = ["big"] * 300 + [None] * 17 + [f"é{i}" for i in range(20)] + ["z"] * 2
    rows = [(i, s, _digest(str(i)), _digest("changed") if i % 7 == 0 else None, "extra") for i, s in enumerate(sources)]
    rows += [(None, "z", _digest("no id"), None, "extra"), (5000, "y", _digest("same"), None, ""), (5000, "y", _digest("same"), None, "")]
    random.Random(1).shuffle(rows)
    got = verify(spark.createDataFrame(rows, "doc_id long, source string, leaf string, received string, tree string").repartition(4), levels)

    trees = {}
    for r in rows:
        trees.setdefault(r[1], []).append(r)
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    for name in names:
        trees[name].sort(key=lambda r: (r[0] is not None, r[0] or 0))
    built = {n: _climb([r[2] for r in trees[n]]) for n in names}
    top = _climb([built[n][1] for n in names])
    want = []
    for k, name in enumerate(names):
        for j, row in enumerate(trees[name]):
            digest, beside = row[3] or row[2], []
            for tree, place in ((built[name][0], j), (top[0], k)):
                for nodes in tree:
                    first = place - place % 16
                    left, right = nodes[first:place], nodes[place + 1 : first + 16]
                    beside += left + right
                    digest = _digest(*left, digest, *right)
                    place //= 16
            want.append((row[0], row[2], built[name][1], top[1], _digest(*beside), digest, digest == top[1]))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_manifest_of_one_row_and_of_none(spark):
    rows = spark.createDataFrame([(1, "a", "x" * 64, None)], "doc_id long, source string, leaf string, received string")
    assert tuple(verify(rows).first()) == (1, "x" * 64, "x" * 64, "x" * 64, _digest(), "x" * 64, True)
    assert verify(rows.limit(0)).count() == 0


def _plain_trie(turns, more):
    found = {c: [] for c in more}
    for conv, turn, role, text in turns:
        if conv is not None:
            found.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    found = {c: tuple(t[2:] for t in sorted(v)) for c, v in found.items()}
    members = {}
    for c, v in found.items():
        for d in range(len(v) + 1):
            members.setdefault(v[:d], []).append(c)
    beneath = {k: [m for m in members if m[: len(k)] == k] for k in members}
    children = {k: sum(len(m) == len(k) + 1 for m in beneath[k]) for k in members}
    return sorted((
        min(c), len(k), min(members[k[:-1]]) if k else -1, len(c), children[k], sum(not children[m] for m in beneath[k]),
        sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in beneath[k] if m),
        _text_digest(sorted(i for i in c if len(found[i]) == len(k)))) for k, c in members.items())


def _text_digest(ids):
    return _digest(",".join(map(str, ids)))


@pytest.mark.parametrize("part_turns", [8, 1 << 14])
def test_trie_matches_a_plain_search(spark, part_turns):
    rng = random.Random(2)
    # made-up chat turns with few distinct texts, so that beginnings are shared
    turns = [(c, t, rng.choice(["user", None]), rng.choice(["a", "é", "", None]) if t else "hello") for c in range(-2, 40) for t in range(rng.randrange(6))]
    turns += [(50, t, "user", f"long {t}") for t in range(60)] + [(51, None, "user", "first"), (51, 9000, "user", "last"), (51, 3, "user", "mid"), (52, 1, "user", "twice"), (52, 1, "user", "twice"), (None, 1, "user", "lost")]
    more = [*range(-2, 40), 60, 61]
    rows = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, node string").repartition(3)
    got = prefix_trie(rows, spark.createDataFrame([(c,) for c in more], "conv_id long"), part_turns).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got) == _plain_trie(turns, more)


def test_trie_of_no_conversation(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_part_totals_on_random_trees():
    rng = random.Random(5)
    for n in (1, 2, 7, 60, 400):
        up = [-1] + [rng.randrange(max(0, i - 3), i) for i in range(1, n)]
        own = [(rng.randrange(9), i) for i in range(n)]
        want = [list(o) for o in own]
        for i in range(n - 1, 0, -1):
            want[up[i]] = [a + b for a, b in zip(want[up[i]], want[i], strict=True)]
        assert part_totals(up, own) == want
