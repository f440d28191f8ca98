"""Word-level BPE against the ``tokenizers`` library."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sluice.llm import word_bpe

PIECES = ["a", "b", "in", "th", "an", "er", " ", "\n", "\t", "'s", "'T", "é", "İ", "Σ", "ς", "̈", "\x1c", " ", "\xa0", "1", "½", "!!", "ß", "中", "𝒳", "aaa", "\x00",
          "<|endoftext|>", "<|startoftext|>", "<|endof", "K", "ſ", "ing", "ation"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: odd characters, repeated rows and long words."""
    rng = random.Random(3)
    some = ["".join(rng.choice(PIECES) for _ in range(rng.randrange(30))) for _ in range(3000)]
    long = ["".join(rng.choice("aeinrst") for _ in range(n)) for n in (200, 300, 5000)]
    return [None, "", " \n", *some, *some[:5], *long, " ".join(some)]


def test_ids_and_text_equal_the_library(spark, path, library, texts):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    both = rows.select("doc_id", word_bpe.encode(F.col("text"), path).alias("tokens")).withColumn("decoded", word_bpe.decode(F.col("tokens"), path))
    got = {r["doc_id"]: (r["tokens"], r["decoded"]) for r in both.collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (ids, library.decode(ids, skip_special_tokens=False))


def test_empty_table_and_unknown_ids(spark, path):
    assert spark.createDataFrame([], "text string").select(word_bpe.encode(F.col("text"), path)).count() == 0
    rows = spark.createDataFrame([([320, 999999, -1, 320],), ([],), (None,)], "ids array<int>")
    first, empty, null = [r[0] for r in rows.select(word_bpe.decode(F.col("ids"), path)).collect()]
    assert len(first.split(" ")) == 2 and empty == null == ""


def test_neighbours_stay_apart_just_when_merging_keeps_them(path):
    model, _ = word_bpe.vocabulary(path)
    rng = np.random.default_rng(2)
    made = np.flatnonzero(model.left != np.arange(model.size))

    def letters(token):
        return [token] if model.left[token] == token else letters(int(model.left[token])) + letters(int(model.right[token]))

    tokens = [t for t in rng.choice(made[:6000], 900).tolist() if model.merge(letters(t)) == [t]]
    a, b = rng.choice(tokens, 4000), rng.choice(tokens, 4000)
    want = [model.merge(letters(x) + letters(y)) == [x, y] for x, y in zip(a.tolist(), b.tolist(), strict=True)]
    assert model.stay_apart(a, b).tolist() == want and 0 < sum(want) < len(want)


def test_scanning_and_heap_merge_alike(path):
    model, _ = word_bpe.vocabulary(path)
    rng = random.Random(4)
    for _ in range(300):
        letters = [model.vocab[c] for c in rng.choices("aeinrst", k=rng.randrange(1, 60))]
        assert model.merge(letters) == model._merge_long(letters)


def test_common_characters_split_as_in_the_library(path):
    model, _ = word_bpe.vocabulary(path)
    common = [chr(i) for i in range(0x2100) if not word_bpe._RARE.search(chr(i))]
    assert len(common) > 500
    for c in common:
        for text in (f"a{c}b", f"1{c}2", f"!{c}'", f"{c}{c.upper()} {c}'s"):
            plain = model._normalise(text)
            assert model.words(text) == [plain[a:b] for _, (a, b) in model._split(plain)], text
