"""Text operators on small rows that the tests make up, against plain Python versions."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sluice.llm import decontaminate, importance, language_id, outliers, packing, repeats, simhash, surrogates, token_totals
from sluice.llm.components import connected_components
from sluice.llm.fm_index import WindowIndex
from sluice.llm.text import word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the and of with house water green little people over under stone", "de": "der und ein haus wasser kleine leute straße über größe schön zwischen"}


def _made_up_text(rng, lang="en", words=120):
    """Words and syllables put together at random: invented for the tests."""
    base = WORDS[lang].split()
    return " ".join(rng.choice(base) + rng.choice(["", *base]) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with copies, edited copies, shared passages and odd rows."""
    rng = random.Random(5)
    texts = [_made_up_text(rng, "de" if i % 3 == 0 else "en") for i in range(60)]
    shared = " ".join(f"w{i}" for i in range(70))
    rows = [(i, t, "de" if i % 3 == 0 else "en", "a") for i, t in enumerate(texts)]
    rows += [(100 + i, texts[0], "de", "a") for i in range(8)]
    rows += [(120 + i, texts[1].replace("the", "THE", 1) + f" end{i}", "en", None) for i in range(5)]
    rows += [(140 + i, f"{texts[20 + i]}\n{shared}\t{texts[30 + i]}", "en", "b") for i in range(5)]
    rows += [(200, None, None, None), (201, "", "en", None), (202, " \n\t", "en", "a"), (203, "one", "en", "a"), (204, "word " * 3000, "en", "b"), (205, "12 34 %%", None, "b")]
    return spark.createDataFrame([(*r, None if r[1] is None else len(r[1])) for r in rows], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def plain(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def _ws_words(text):
    return [w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]


def test_components_match_a_plain_search(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(60)] + [(i, i + 1) for i in range(200, 260)]
    up = list(range(300))

    def top(x):
        while up[x] != x:
            x = up[x]
        return x

    for a, b in edges:
        a, b = sorted((top(a), top(b)))
        up[b] = a
    want = {x: top(x) for e in edges if e[0] != e[1] for x in e}
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == want and len(got) == len(want)


def test_fingerprint_by_its_definition(plain):
    for text in plain.values():
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) == want


@pytest.mark.parametrize("pairwise", [2, 64])
def test_links_find_every_near_pair(spark, monkeypatch, pairwise):
    monkeypatch.setattr(simhash, "PAIRWISE_ROWS", pairwise)
    rng = random.Random(pairwise)
    values = {rng.getrandbits(64) for _ in range(40)}
    for v in list(values):
        for _ in range(6):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5))))
    fps = sorted(values)
    rows = [(f - (1 << 64) if f >> 63 else f, i) for i, f in enumerate(fps)]
    got = connected_components(simhash.links(spark.createDataFrame(rows, "fp long, node long"))).collect()
    up = list(range(len(fps)))
    for i, a in enumerate(fps):
        for j in range(i):
            if (a ^ fps[j]).bit_count() <= 2 and up[i] != up[j]:
                low, high = sorted((up[i], up[j]))
                up = [low if u == high else u for u in up]
    assert {i: u for i, u in enumerate(up) if up.count(u) > 1} == {r["node"]: r["component"] for r in got}


def test_copies_share_a_component(docs):
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert {groups[i] for i in range(100, 108)} == {0} and {groups[i] for i in (200, 201, 202)} == {200} and groups[203] == 203


def test_search_plan_thresholds_sum_up():
    sample = np.random.default_rng(1).integers(0, 1 << 63, 200).astype(np.uint64)
    for rows in (100, 10**6, 10**10):
        plan = simhash.search_plan(sample, rows, 2)
        bits = [b for group, _ in plan for b in group]
        assert len(bits) == len(set(bits)) and all(t >= 0 for _, t in plan)
        # a skipped part has threshold -1: the rule is that thresholds sum to distance - parts + 1
        assert sum(t + 1 for _, t in plan) == 3


def test_repeats_match_a_plain_search(docs, plain):
    first = {}
    for i in sorted(plain):
        w = _ws_words(plain[i])
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    rows = {r["doc_id"]: r for r in repeats.remove_repeats(docs).collect()}
    assert rows.keys() == plain.keys()
    for i, text in plain.items():
        w = _ws_words(text)
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for j in range(k, k + 50)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (rows[i]["n_words"], rows[i]["n_removed"], rows[i]["kept_sha256"]) == (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()), i


def test_passages_with_one_similar_hash_differ(spark):
    # numbers whose hashes agree in their upper or lower half
    names = np.array([f"{i:06d}" for i in range(400_000)])
    hashes = word_hashes(np.frombuffer("".join(names).encode(), np.uint8), np.arange(len(names)) * 6, np.arange(1, len(names) + 1) * 6)
    rows = []
    for half in (hashes >> np.uint64(32), hashes & np.uint64(0xFFFFFFFF)):
        order = np.argsort(half)
        k = int(np.flatnonzero(np.diff(half[order]) == 0)[0])
        rows += [(len(rows) + i, " ".join([f"t{len(rows)}-{j}" for j in range(30)] + [str(names[order[k + i]])] + [f"u{len(rows)}-{j}" for j in range(29)])) for i in range(2)]
    out = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r["n_removed"] for r in out] == [0] * 4


def test_index_finds_first_owners():
    rng = np.random.default_rng(3)
    for _ in range(30):
        window = int(rng.integers(2, 8))
        rows = [rng.integers(0, 4, rng.integers(window, 30)).astype(np.uint32) for _ in range(rng.integers(1, 9))]
        best = {}
        for owner, row in enumerate(rows):
            for i in range(len(row) - window + 1):
                best.setdefault(tuple(row[i : i + window]), owner)
        for row, got in zip(rows, WindowIndex(rows, np.arange(len(rows)), window).first_owners(rows), strict=True):
            assert got.tolist() == [best[tuple(row[i : i + window])] for i in range(len(row) - window + 1)]


def test_statistics_match_plain_counts(docs, plain):
    rows = {r["doc_id"]: r for r in outliers.quality(docs).collect()}
    for i, text in plain.items():
        words, lines = _ws_words(text), [x for x in (text or "").split("\n") if _ws_words(x)]
        grams = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        seen = {g: grams.count(g) for g in set(grams)}
        repeated = {j for k, g in enumerate(grams) if seen[g] > 1 for j in range(k, k + 5)}
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)), i
        assert r["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) and not (r["base_failed"] and r["kept"])


def test_outliers_are_rejected_and_usual_texts_kept(spark):
    rng = random.Random(2)
    rows = [(i, _made_up_text(rng, words=rng.randrange(80, 200)), "en", "a") for i in range(300)]
    rows += [(1000 + i, " ".join(w + "%%%" for w in _made_up_text(rng).split()), "en", "a") for i in range(20)]
    kept = {r["doc_id"] for r in outliers.quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).filter("kept").collect()}
    assert kept == set(range(300))


def test_a_large_minority_of_junk_is_rejected(spark):
    rng = random.Random(4)
    rows = [(i, _made_up_text(rng, words=rng.randrange(80, 200)), "en", "a") for i in range(300)]
    # made-up junk: words of symbols in random order
    rows += [(i, " ".join("".join(rng.choices("#*$%&|<>", k=5)) for _ in range(rng.randrange(80, 200))), "en", "a") for i in range(300, 500)]
    found = outliers.quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert not any(r["base_failed"] for r in found) and {r["doc_id"] for r in found if r["kept"]} == set(range(300))


def test_small_groups_have_estimates_of_their_own(spark):
    rng = random.Random(9)
    junk = lambda: " ".join("".join(rng.choices("#*$%&|<>", k=5)) for _ in range(100))  # made-up junk
    rows = [(i, _made_up_text(rng, words=rng.randrange(80, 200)), "en", "a") for i in range(200)]
    rows += [(i, _made_up_text(rng, words=rng.randrange(80, 200)), "en", "b") for i in range(200, 229)] + [(229, junk(), "en", "b")]
    # a small source of long words, unusual only for other sources
    rows += [(i, " ".join(a + b + c for a, b, c in zip(*[_made_up_text(rng).split() for _ in range(3)])), "de", "c") for i in range(300, 325)]
    rows += [(400, junk(), "fr", None), (401, _made_up_text(rng), None, None), (402, "too short", "xx", "y")]
    found = {r["doc_id"]: r for r in outliers.quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert {i for i, r in found.items() if not r["kept"]} == {229, 400, 402} and found[402]["distance"] is None


def test_pieces_put_together_give_the_tokens(docs, plain):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = docs.union(docs.sparkSession.createDataFrame([(300, "a <|endoftext|> b    c\r\n\n x's", None, None, 1)], SCHEMA))
    pieces = {}
    rows = packing.pack(odd, path).withColumn("crc", F.crc32("token_ids")).collect()
    for r in rows:
        assert r["length"] & (r["length"] - 1) == 0 and r["length"] <= 2048 and r["offset"] == 0 and zlib.crc32(r["token_ids"]) == r["crc"]
        pieces.setdefault(r["doc_id"], []).append((r["start"], r["token_ids"], r["doc_tokens"]))
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    for i, text in (plain | {300: odd.filter("doc_id = 300").first()["text"]}).items():
        ids = np.frombuffer(b"".join(p[1] for p in sorted(pieces[i])), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] and pieces[i][0][2] == len(ids)


def test_language_on_held_out_texts(spark, docs):
    rng = random.Random(8)
    train = spark.createDataFrame([(i, _made_up_text(rng, l), l) for i, l in enumerate(["en", "de"] * 40)], "doc_id long, text string, lang string")
    model = language_id.fit(train)
    rows = {r["doc_id"]: r for r in language_id.identify(docs.withColumn("score", F.lit("clash")), model).collect()}
    assert all(rows[i]["lang_pred"] == rows[i]["lang"] and not rows[i]["lang_rejected"] for i in range(60))
    assert all((rows[i]["lang_pred"], rows[i]["score"]) == ("und", 0.0) for i in (200, 201, 202, 205))
    other = spark.createDataFrame([(1, "Быстрая коричневая лиса прыгает через ленивую собаку и бежит дальше в тёмный лес. " * 4)], "doc_id long, text string")
    assert language_id.identify(other, model).first()["lang_rejected"]
    assert language_id.identify(other, language_id.fit(train.limit(0))).first()["lang_pred"] == "und"


def test_edited_items_are_found(spark, docs):
    rng = random.Random(4)
    items = [(i, " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(900)}" for _ in range(40))) for i in range(5)]
    edited = [w if k % 7 else "changed" for k, w in enumerate(items[1][1].split())]
    held = [(500, f"Before it. {items[0][1].upper()} After it.", "en", "a", 1), (501, "x " * 30 + " ".join(edited) + " y" * 30, "en", "a", 1), (502, " ".join(items[2][1].split()[:9]), "en", "a", 1)]
    found = decontaminate.contamination(docs.union(spark.createDataFrame(held, SCHEMA)), spark.createDataFrame([*items, (9, None), (None, "a b c d e"), (10, "too short")], "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(500, 0), (501, 1)]
    assert [(r["score"], r["start_word"], r["end_word"]) for r in found if r["doc_id"] == 500] == [(1.0, 2, 42)]


def test_all_edited_copies_of_an_item_are_found(spark):
    item = [f"w{i}" for i in range(40)]  # made-up words
    edited = " ".join("other" if i % 6 == 5 else w for i, w in enumerate(item))
    rows = spark.createDataFrame([(0, " ".join(item)), *((i, edited) for i in range(1, 11))], "doc_id long, text string")
    found = decontaminate.contamination(rows, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert {r["doc_id"] for r in found.collect()} == set(range(11))


def test_surrogates_keep_identity_and_format(spark):
    # invented persons, numbers and secrets
    texts = ["Frau Anna Schmidt (anna.s@mail.example) called +49 (30) 555-1234. Anna Schmidt paid with 4111 1111 1111 1111.",
             "Mr. John Smith wrote to ANNA.S@MAIL.EXAMPLE from 10.1.2.3, token = \"0a1b2c3d4e5f60718293\".", "Nothing here, Version 2.0.", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "doc_id long, text string")
    out = sorted((r["doc_id"], r["text"], r["n_replaced"]) for r in surrogates.pseudonymise(rows, b"k").filter("text is not null").collect())
    assert out[0] == out[1] and out[3][1:] == (texts[2], 0) and out[4][1] == ""
    first, second = out[0][1], out[2][1]
    for secret in ("Schmidt", "anna.s", "555-1234", "4111 1111", "Smith", "10.1.2.3", "0a1b2c3d"):
        assert secret.lower() not in (first + second).lower()
    name = re.match(r"Frau (\w+ \w+) \(", first)[1]
    assert first.count(name) == 2 and name.split()[0] in surrogates.FEMALE
    assert re.search(r"\((\S+)\) called \+49 \(\d\d\) \d{3}-\d{4}\.", first)[1].upper() in second
    card = re.search(r"\d{4}( \d{4}){3}", first)[0].replace(" ", "")
    assert surrogates._luhn(card) == 0


def test_every_mention_of_a_person_is_replaced():
    # invented persons
    text = "Maria Schmidt signed. Schmidt paid, and SCHMIDT's bank agreed. Lisa Brown, George Miller, Hans-Peter Weber and Иван Петров came."
    out, _ = surrogates.replace_entities(text, b"k", {})
    new = re.match(r"\w+ (\w+) signed", out)[1]
    assert f"signed. {new} paid, and {new.upper()}'s bank" in out
    for name in "Schmidt SCHMIDT Brown Miller Hans-Peter Weber Петров".split():
        assert name not in out


def test_national_numbers_and_short_passwords_are_replaced():
    # made-up numbers and passwords
    for private in ("030 1234567", "01 23 45 67 89", "555 123 4567", "(030) 1234567", "0171/1234567", "612 345 678"):
        assert private not in surrogates.replace_entities(f"Call {private}, please.", b"k", {})[0], private
    for marker, private in (("password: ", "Summer2024"), ("PASSWORD=", "CorrectHorseBattery"), ("api_key: ", "AbCdEfGhIjKlMnOp"), ("Passwort: ", "geheim")):
        out, n = surrogates.replace_entities(f"{marker}{private}.", b"k", {})
        assert n == 1 and out.startswith(marker) and private not in out, private


def test_numbers_and_words_that_are_not_private_stay():
    # the card number is made up and has a wrong check digit
    for text in ("It cost 750 000 000 euros.", "From 2019-01-01 2019-12-31.", "Version 10.2.3.4 is out.", "ISBN 978-3-16-148410-0", "ISBN 9783161484100",
                 "Order 4111 1111 1111 1112", "We paid 612 345 678 EUR", "See GB00 WEST 1234 5698 7654 32", "THE MARIA WENT HOME"):
        assert surrogates.replace_entities(text, b"k", {}) == (text, 0)
    out, n = surrogates.replace_entities("Anna May sang. In May we left.", b"k", {})
    assert n == 2 and out.endswith(" sang. In May we left.") and "Anna May" not in out
    out, n = surrogates.replace_entities("Pay to GB82 WEST 1234 5698 7654 32 from 10.2.3.4", b"k", {})
    assert n == 2 and "5698" not in out and "10.2.3.4" not in out


def test_names_without_accents_in_capitals_and_beside_their_address():
    # invented persons
    for text in ("Then Jose Garcia came.", "signed by JOHN SMITH in person", "Priya Raman (priya.raman@mail.example) asked. Later Raman left."):
        out, _ = surrogates.replace_entities(text, b"k", {})
        assert not re.search("jose|garcia|john|smith|priya|raman", out, re.I), out


def test_given_names_have_distinct_surrogates_other_than_themselves():
    for key in (b"k", b"l", b"m"):
        for kind in ("given_f", "given_m"):
            names = {n.casefold() for n, k in surrogates._GENDER.items() if k == kind}
            new = {n: surrogates.surrogate(key, kind, n) for n in names}
            assert len(set(new.values())) == len(names) and all(n != s.casefold() for n, s in new.items())


def test_colliding_entities_draw_again(spark):
    # made-up secrets of one hexadecimal digit, of which there are few
    values = "abcdef0"
    mentions = spark.createDataFrame([("secret", v, v) for v in values], "kind string, value string, shown string")
    draws = {r["value"]: r["draw"] for r in surrogates.redraws(mentions, b"k").collect()}
    chosen = {surrogates.surrogate(b"k", "secret", v, draws.get(v, 0)) for v in values}
    assert draws and len(chosen) == len(values) and not chosen & set(values)


def test_draws_prefer_the_target(spark):
    rng = random.Random(6)
    rows = [(i, _made_up_text(rng, "de" if i % 2 else "en")) for i in range(200)] + [(900, None), (901, "")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    out = importance.resample(texts, texts.filter("doc_id % 2 = 0 and doc_id < 100"), 0.25).collect()
    kept = [r["doc_id"] for r in out if r["kept"]]
    assert len(out) == 202 and len(kept) == round(0.25 * 202) and sum(i % 2 for i in kept) < 5
    assert importance.resample(texts.limit(0), texts, 0.5).count() == 0


def test_kth_largest(spark):
    values = [random.Random(1).gauss(0, 1) for _ in range(500)] + [0.5] * 40
    for k in (1, 77, 200, 540):
        assert importance.kth_largest(spark.createDataFrame([(v,) for v in values], "v double").repartition(3), k) == sorted(values, reverse=True)[k - 1]


def test_totals_follow_changes_and_repeated_batches(spark, scratch, plain, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    state = lambda df: sorted(((r["source"] or "", r["lang"] or "", r["tokenizer"], r["docs"], r["tokens"]) for r in df.collect()))
    fresh = lambda df, root, version="v1": state(token_totals.commit(df, f"{scratch}/{root}", "only", path, version))
    some = docs.filter("doc_id < 50 or doc_id > 130")
    changed = docs.filter("doc_id > 10").withColumn("text", F.when(F.col("doc_id") == 20, "new text").otherwise(F.col("text")))
    root = f"{scratch}/totals"
    assert state(token_totals.commit(some, root, "1", path, "v1")) == fresh(some, "a")
    assert state(token_totals.commit(changed, root, "2", path, "v1")) == fresh(changed, "b")
    assert state(token_totals.commit(some, root, "2", path, "v1")) == fresh(changed, "b")
    both = state(token_totals.commit(some, root, "3", path, "v2"))
    assert both == sorted(fresh(changed, "b") + fresh(some, "c", "v2"))
    assert state(token_totals.commit(docs.limit(0), root, "4", path, "v1")) == fresh(some, "c", "v2")


def test_empty_tables(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    for out in (simhash.near_duplicates(none), repeats.remove_repeats(none), outliers.quality(none), surrogates.pseudonymise(none, b"k"),
                decontaminate.contamination(none, items), decontaminate.contamination(docs, items.limit(0))):
        assert out.count() == 0
