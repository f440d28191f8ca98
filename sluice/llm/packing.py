"""Sequences for training, without padding: every document is cut into power-of-two pieces.

A document's tokens, with an end token, are cut into as many pieces of the full length as fit and
then one piece for each binary digit of the rest. Pieces of one length form a bucket, from which
batches are drawn, so a sequence never holds text of two documents and needs no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.tokens import encoder

END_TOKEN = 1
SEQUENCE_TOKENS = 2048

#: Tokens of pieces in one outgoing batch, so that memory doesn't grow with the texts.
_BATCH_TOKENS = 1 << 20


def piece_lengths(n: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """``n`` tokens as pieces of ``longest`` and then falling powers of two."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer_path: str, longest: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """One row per piece of every document in ``docs`` (``doc_id``, ``text``).

    Columns: ``doc_id``; ``start``, the document's tokens before the piece; ``length``, a power of
    two and the bucket it belongs to; ``token_ids``, little-endian unsigned 32-bit ids; ``doc_tokens``;
    ``sequence_id``, one for each piece; ``offset``, always 0. A null or empty text is its end token
    alone. Repeated rows are packed as often as they occur; an empty table gives no rows.
    ``longest`` is a power of two.
    """
    if longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encode(text.as_py() or ""), end_token).astype("<u4")
                start = 0
                for length in piece_lengths(len(ids), longest):
                    rows.append((doc_id, start, length, ids[start : start + length].tobytes(), len(ids)))
                    start += length
                held += len(ids)
                if held >= _BATCH_TOKENS:
                    yield _batch(rows)
                    rows, held = [], 0
        if rows:
            yield _batch(rows)

    out = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        pieces, "doc_id long, start long, length long, token_ids binary, doc_tokens long")
    return out.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "token_ids": pa.binary(), "doc_tokens": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds.values(), strict=True)], names=list(kinds))
