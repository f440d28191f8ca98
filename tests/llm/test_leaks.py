"""Benchmark items in documents against an alignment of every pair; all texts are made up."""

import random

import numpy as np
import pytest

from sluice.llm import surrogates
from sluice.llm.decontaminate import align, contamination, without_contaminated


def _plain_score(text, item):
    words = {w: i for i, w in enumerate({*text.split(), *item.split()})}
    code = lambda t: np.array([words[w] for w in t.split()], np.int64)
    return align(code(text), code(item))[0] / (2 * len(item.split()))


@pytest.fixture(scope="module")
def leaks():
    """Items that share a common phrase, in documents with every few words changed, left out or added."""
    rng = random.Random(9)
    word = lambda: rng.choice("bcdfghklm") + rng.choice("aeiou") + str(rng.randrange(300))
    phrase = "which of these is true about the"
    items = [f"{phrase} " + " ".join(word() for _ in range(rng.randrange(12, 50))) for _ in range(12)]
    docs = [f"{phrase} weather " + " ".join(word() for _ in range(40)) for _ in range(30)]
    for item in items:
        for every in (3, 4, 5, 7):
            words = item.split()
            for i in range(rng.randrange(every), len(words), every):
                words[i] = rng.choice([word(), word(), "", f"{words[i]} {word()}"])
            docs.append(" ".join([word(), word(), *words, word()]).replace("  ", " "))
    docs += [docs[-3]] * 10
    return list(enumerate(docs)), list(enumerate(items))


def test_matches_equal_an_alignment_of_every_pair(spark, leaks):
    docs, items = leaks
    want = {(d, i): _plain_score(text, item) for d, text in docs for i, item in items}
    want = {k: s for k, s in want.items() if s >= 0.5}
    found = contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r["doc_id"], r["item_id"]): r["score"] for r in found.collect()}
    assert got == pytest.approx(want) and len(want) > 40


@pytest.mark.parametrize("every", [3, 4])
def test_regular_edits_are_found_beside_equal_copies(spark, every):
    item = [f"w{i}" for i in range(42)]
    edited = " ".join("other" if i % every == 2 else w for i, w in enumerate(item))
    rows = [(0, " ".join(item)), *((i, edited) for i in range(1, 11))]
    found = contamination(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"), 0.45)
    assert {r["doc_id"] for r in found.collect()} == set(range(11))


def test_helper_columns_never_clash(spark):
    rows = spark.createDataFrame([(1, "Mr. John Smith called.", 5, 6, 7, 8), (2, None, 5, 6, 7, 8)], "doc_id long, text string, hit int, id int, draws int, new int")
    assert without_contaminated(rows, spark.createDataFrame([(1, "a b c d e")], "item_id long, text string")).count() == 2
    out = surrogates.pseudonymise(rows, b"k").orderBy("doc_id").collect()
    assert tuple(out[1]) == (2, None, 5, 6, 7, 8, 0) and "Smith" not in out[0]["text"] and out[0]["hit"] == 5
