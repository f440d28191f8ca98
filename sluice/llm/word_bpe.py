"""Encoding and decoding with a word-level BPE vocabulary: guess, check, and merge only where the guess fails.

Each word is first cut into the longest tokens that fit, from left to right. That guess is the true
encoding just when merging would leave every two neighbouring tokens apart, which is checked for all
pairs of many words at once. Words with a pair that would not stay apart are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters of text whose words are held at a time, and words whose ids a worker remembers.
RUN_CHARS = 1 << 19
REMEMBERED_WORDS = 1 << 18
#: Longer words are rare and aren't remembered.
REMEMBERED_CHARS = 64
#: Words up to this length are merged by scanning their pairs, longer ones with a heap.
SCANNED_LETTERS = 256

_GAP = re.compile(r"[\t-\r ]")
#: Beyond Latin letters, common signs and white space, character classes differ between Unicode versions.
_RARE = re.compile("[^\t-\r -~\xa0-\u012f\u0131-\u024f\u2010-\u2027\u20ac]")


def byte_letters() -> str:
    """The printable character by which byte-level vocabularies write each of the 256 bytes."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in plain else next(others)) for b in range(256))


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value in the sorted ``keys``, or -1."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


class WordBPE:
    """The vocabulary in a ``tokenizers`` JSON file whose words end in a suffix.

    Its merges must be listed in the order of the ids that they make, as trainers write them.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        if model["type"] != "BPE" or not self.suffix or spec["decoder"] or spec["post_processor"] or any(
                t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError(f"{path} is no plain word-level BPE vocabulary")
        library = Tokenizer.from_file(path)
        self._pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._normalise, self._split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        vocab: dict[str, int] = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        made = np.array([vocab[a + b] for a, b in merges], np.int64)
        if (np.diff(made) <= 0).any():
            raise ValueError(f"the merges of {path} don't follow their ids")
        self.vocab = vocab
        self.size = max(vocab.values()) + 1
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        # the two halves of every token; a single letter is both of its own halves
        self.left = np.arange(self.size)
        self.right = np.arange(self.size)
        pairs = np.array([(vocab[a], vocab[b]) for a, b in merges], np.int64)
        self.left[made], self.right[made] = pairs[:, 0], pairs[:, 1]
        order = np.argsort(pairs[:, 0] * self.size + pairs[:, 1])
        self._pairs, self._made = (pairs[:, 0] * self.size + pairs[:, 1])[order], made[order]
        self.merged = {(a, b): m for (a, b), m in zip(pairs.tolist(), made.tolist(), strict=True)}
        self._letter = np.array([vocab[c] for c in byte_letters()])
        self._last_letter = np.array([vocab[c + self.suffix] for c in byte_letters()])
        self._build_trie(made)

    def _build_trie(self, made: np.ndarray) -> None:
        """Steps from node to node by letter, over all tokens that merging can arrive at."""
        reachable = np.ones(self.size, bool)
        whole = self.stay_apart(self.left[made], self.right[made], made)
        letters: dict[int, tuple[int, ...]] = {i: (i,) for i in set(self.vocab.values()) - set(made.tolist())}
        for token, fits in zip(made.tolist(), whole.tolist(), strict=True):
            a, b = int(self.left[token]), int(self.right[token])
            reachable[token] = fits and reachable[a] and reachable[b]
            letters[token] = letters[a] + letters[b]
        steps: dict[int, int] = {}
        ends = {}
        for token, word in letters.items():
            node = 0
            for letter in word:
                node = steps.setdefault(node * self.size + letter, len(steps) + 1)
            if reachable[token]:
                ends[node] = token
        self._steps = np.array(sorted(steps), np.int64)
        self._next = np.array([steps[k] for k in self._steps.tolist()], np.int64)
        self._ends = np.full(len(steps) + 1, -1, np.int64)
        self._ends[list(ends)] = list(ends.values())

    def stay_apart(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether merging leaves each token of ``a`` apart from its right neighbour in ``b``.

        Undoes the merges inside both from the latest to the first. At each point the two parts that
        touch must have no merge that comes earlier than the one undone last (at first: ``before``).
        Among equal merges the one further left comes first.
        """
        a, b = a.copy(), b.copy()
        limit = np.full(len(a), self.size) if before is None else before.copy()
        apart = np.ones(len(a), bool)
        todo = np.arange(len(a))
        while len(todo):
            x, y = a[todo], b[todo]
            at = _find(self._pairs, x * self.size + y)
            joined = (at >= 0) & (self._made[at] < limit[todo])
            apart[todo[joined]] = False
            split_x, split_y = self.right[x] != x, self.right[y] != y
            undo_x = split_x & ((x > y) | ~split_y)
            undo_y = split_y & ~undo_x
            a[todo] = np.where(undo_x, self.right[x], x)
            b[todo] = np.where(undo_y, self.left[y], y)
            limit[todo] = np.where(undo_x, x, y + 1)
            todo = todo[~joined & (undo_x | undo_y)]
        return apart

    def merge(self, letters: list[int]) -> list[int]:
        """The exact encoding of one word: the earliest merge first, the leftmost among equals."""
        if len(letters) > SCANNED_LETTERS:
            return self._merge_long(letters)
        made, tokens, never = self.merged.get, list(letters), self.size
        ranks = [made(p, never) for p in zip(tokens, tokens[1:])]
        while ranks and (least := min(ranks)) < never:
            i = ranks.index(least)
            tokens[i : i + 2] = [least]
            del ranks[i]
            if i:
                ranks[i - 1] = made((tokens[i - 1], least), never)
            if i < len(ranks):
                ranks[i] = made((least, tokens[i + 1]), never)
        return tokens

    def _merge_long(self, letters: list[int]) -> list[int]:
        """The same for any length, with the merges waiting in a heap."""
        tokens = list(letters)
        after = list(range(1, len(tokens) + 1))
        before = list(range(-1, len(tokens) - 1))
        heap = [(m, i, p) for i, p in enumerate(zip(tokens, tokens[1:])) if (m := self.merged.get(p)) is not None]
        heapq.heapify(heap)
        while heap:
            made, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= len(tokens) or (tokens[i], tokens[j]) != pair:
                continue
            tokens[i], tokens[j], after[i] = made, -1, after[j]
            if after[j] < len(tokens):
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(tokens):
                    near = tokens[k], tokens[after[k]]
                    if (m := self.merged.get(near)) is not None:
                        heapq.heappush(heap, (m, k, near))
        return [t for t in tokens if t >= 0]

    def longest_tokens(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each place in ``letters``, the longest token that starts there and its number of letters."""
        token, length = letters.copy(), np.ones(len(letters), np.int64)
        at, node, depth = np.arange(len(letters)), np.zeros(len(letters), np.int64), 0
        while len(at):
            found = _find(self._steps, node * self.size + letters[at + depth])
            at, node = at[found >= 0], self._next[found[found >= 0]]
            depth += 1
            ends = self._ends[node]
            hit = ends >= 0
            token[at[hit]], length[at[hit]] = ends[hit], depth
            inside = at + depth < len(letters)
            at, node = at[inside], node[inside]
        return token, length

    def encode_words(self, letters: np.ndarray, stops: np.ndarray) -> list[list[int]]:
        """The ids of words; ``letters`` holds the ids of their letters, ``stops`` where each word ends."""
        token, length = self.longest_tokens(letters)
        follow, place, starts = (np.arange(len(letters)) + length).tolist(), 0, [0]
        chosen: list[int] = []
        for stop in stops.tolist():
            while place < stop:
                chosen.append(place)
                place = follow[place]
            starts.append(len(chosen))
        ids = token[chosen]
        word = np.repeat(np.arange(len(stops)), np.diff(starts))
        near = np.flatnonzero(word[1:] == word[:-1])
        wrong = np.unique(word[near[~self.stay_apart(ids[near], ids[near + 1])]])
        guess = ids.tolist()
        out = [guess[a:b] for a, b in zip(starts, starts[1:], strict=False)]
        begins = np.append(0, stops)
        for w in wrong.tolist():
            out[w] = self.merge(letters[begins[w] : stops[w]].tolist())
        return out

    def words(self, text: str) -> list[str]:
        """The words of ``text``, normalised, by the vocabulary's own rules."""
        if not _RARE.search(text) and is_normalized("NFC", text):
            return self._pattern.findall(text.lower())
        text = self._normalise(text)
        return [text[a:b] for _, (a, b) in self._split(text)]

    def encode_all(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian 32-bit integers."""
        if not words:
            return []
        data = [w.encode() for w in words]
        stops = np.cumsum([len(d) for d in data])
        raw = np.frombuffer(b"".join(data), np.uint8)
        letters = self._letter[raw]
        letters[stops - 1] = self._last_letter[raw[stops - 1]]
        ids = self.encode_words(letters, stops)
        flat = np.fromiter(chain.from_iterable(ids), "<i4").tobytes()
        ends = (4 * np.cumsum([0, *map(len, ids)])).tolist()
        return [flat[a:b] for a, b in zip(ends, ends[1:], strict=False)]

    def encode(self, texts: Iterable[str], known: dict[str, bytes]) -> list[bytes]:
        """The ids of whole texts; ``known`` remembers those of short words between calls."""
        out: list[list[bytes]] = []
        held: list[tuple[list[bytes], list[str]]] = []
        size = 0
        for text in texts:
            out.append([])
            for part in self._special.split(text) if self._special else [text]:
                start = 0
                while start < len(part):
                    gap = _GAP.search(part, start + RUN_CHARS)
                    end = gap.end() if gap else len(part)
                    held.append((out[-1], [part] if part in self.special else self.words(part[start:end])))
                    size, start = size + end - start, end
                    if size > RUN_CHARS:
                        self._settle(held, known)
                        held, size = [], 0
        self._settle(held, known)
        return [b"".join(o) for o in out]

    def _settle(self, held: list[tuple[list[bytes], list[str]]], known: dict[str, bytes]) -> None:
        """Append the ids of each held list of words to the text that it belongs to."""
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        known.update((s, np.array([i], "<i4").tobytes()) for s, i in self.special.items())
        new = list({w for _, words in held for w in words if w not in known})
        known.update(zip(new, self.encode_all(new), strict=True))
        for text, words in held:
            text.append(b"".join(map(known.__getitem__, words)))
        for word in new:
            if len(word) > REMEMBERED_CHARS:
                del known[word]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> tuple[WordBPE, dict[str, bytes]]:
    """The vocabulary at ``path`` and the words that this worker has met."""
    return WordBPE(path), {}


@lru_cache(maxsize=2)
def _names(path: str) -> pa.Array:
    """The token of each id, null where there is none."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    words = {i: w for w, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return pa.array([words.get(i) for i in range(max(words) + 1)])


def _over_batches(each: Callable[[pa.Array], pa.Array], returns: str) -> Callable[[Column], Column]:
    def over(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield each(batch)

    return F.arrow_udf(over, returns)


def encode(text: Column, path: str) -> Column:
    """The token ids (array of int) of ``text`` by the vocabulary file at ``path``.

    They equal those of the ``tokenizers`` library without added special tokens; the strings of special
    tokens in a text count as such. A null or empty text, or one of white space only, has no ids.
    """

    def each(texts: pa.Array) -> pa.Array:
        model, known = vocabulary(path)
        ids = model.encode((t.as_py() or "" for t in texts), known)
        offsets = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    return _over_batches(each, "array<int>")(text.cast("string"))


def decode(ids: Column, path: str) -> Column:
    """The text of token ids (array of int), special tokens included: the tokens with a space between them.

    Ids that the vocabulary doesn't have are left out. Null ids give an empty text.
    """

    def each(lists: pa.Array) -> pa.Array:
        names = _names(path)
        ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        known = (ids >= 0) & (ids < len(names))
        known[known] = np.array(names.is_valid())[ids[known]]
        ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
        offsets = np.append(0, np.cumsum(known))[np.append(0, ends)].astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), names.take(pa.array(ids[known]))), " ")

    return _over_batches(each, "string")(ids)
