"""Token ids of whole texts by a tokenizer file."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np

#: The split pattern of byte-level vocabularies, as their publishers state it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=4)
def encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids (uint32) by the ``tokenizers`` JSON file at ``path``.

    Special tokens are not added; their strings in a text count as such. Byte-level vocabularies
    whose ids follow the order of their merges run in tiktoken, which gives the same ids several
    times faster; any other file runs in ``tokenizers``.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, extra = spec["model"], {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    merges = [m if isinstance(m, str) else " ".join(m) for m in model.get("merges", [])]
    vocab = {k: v for k, v in model["vocab"].items() if k not in extra}
    ordered = all(vocab.get(m.replace(" ", "", 1)) == 256 + i for i, m in enumerate(merges))
    pre = spec.get("pre_tokenizer") or {}
    if pre.get("type") == "ByteLevel" and not pre.get("add_prefix_space") and ordered and not spec.get("normalizer"):
        import tiktoken

        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in word): i for word, i in vocab.items()}
        fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=extra)
        return lambda text: fast.encode_to_numpy(text, allowed_special="all")

    from tokenizers import Tokenizer

    slow = Tokenizer.from_file(path)
    return lambda text: np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)
