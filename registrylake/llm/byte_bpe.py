"""Byte-level BPE encoding and decoding of whole texts as a tree reduction.

A text is halved until its parts are short; parts are encoded alone, and neighbours are
joined on the way up. A join re-encodes a window around the seam and keeps the tokens outside
it. The window grows until both its ends are positions where the split pattern must end a
match whatever stands further away (a non-space before white space, a letter or digit before
ASCII punctuation). Matches are encoded separately, so tokens beyond such a position cannot
change: the joined ids equal those of encoding the text in one go. Decoding concatenates the
bytes of the parts up the same kind of tree.

Odd input: a NULL or empty text has no tokens and decodes to no bytes; other columns pass
through unchanged.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How text is cut before merging; the ranks were learnt with it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 8192
_LEAF_TOKENS = 1 << 16
_FIRST_WINDOW = 64
#: Characters of text whose results a worker sends at once.
_BATCH_CHARS = 1 << 20
_FIXED_BOUNDARY = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})|(?<=[\p{L}\p{N}])(?=[!-/:-@\[-`{-~])")


class TreeEncoder:
    """Encodes and decodes with the ranks of one ``.tiktoken`` file."""

    def __init__(self, ranks_path: str, leaf_chars: int = LEAF_CHARS):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._bytes = {rank: len(token) for token, rank in ranks.items()}
        self._leaf = max(1, leaf_chars)

    def encode(self, text: str) -> list[int]:
        if len(text) <= self._leaf:
            return self._bpe.encode_ordinary(text)
        middle = len(text) // 2
        return self._join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def _join(self, text: str, seam: int, left: list[int], right: list[int]) -> list[int]:
        """Ids of ``text`` from those of its parts before and after ``seam``."""
        start = end = None
        width = _FIRST_WINDOW
        while start is None or end is None:
            low, high = max(0, seam - width), min(len(text), seam + width)
            if start is None:
                # Both characters around a boundary must belong to the same part.
                found = [m.start() for m in _FIXED_BOUNDARY.finditer(text[low:seam])]
                start = low + found[-1] if found else 0 if low == 0 else None
            if end is None:
                found = _FIXED_BOUNDARY.search(text[seam:high])
                end = seam + found.start() if found else high if high == len(text) else None
            width *= 2
        del left[len(left) - self._count(reversed(left), text[start:seam]) :]
        left += self._bpe.encode_ordinary(text[start:end])
        left += right[self._count(right, text[seam:end]) :]
        return left

    def _count(self, ids, part: str) -> int:
        """How many of ``ids``, in their order, make up the bytes of ``part``."""
        need = len(part.encode("utf-8"))
        if not need:
            return 0
        return next(n for n, size in enumerate(accumulate(self._bytes[i] for i in ids), 1) if size >= need)

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= _LEAF_TOKENS:
            return self._bpe.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def _encoder(ranks_path: str) -> TreeEncoder:
    return TreeEncoder(ranks_path)


def text_runs(texts: pd.Series) -> Iterator[pd.Series]:
    """``texts`` in runs of about ``_BATCH_CHARS``; a longer text is a run of its own."""
    run = texts.str.len().fillna(0).cumsum() // _BATCH_CHARS
    for _, part in texts.groupby(run.to_numpy(), sort=False):
        yield part


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", out: str = "tokens") -> DataFrame:
    """``docs`` with ``out``: a struct of the whole text's token ``ids`` (array of int) and the
    bytes they decode to (``decoded``), from one pass of one worker. Every executor must be able
    to open ``ranks_path``."""

    @F.pandas_udf("ids array<int>, decoded binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(ranks_path)
        # Results leave in small batches, so a worker never holds those of thousands of texts.
        for texts in batches:
            for part in text_runs(texts):
                ids = [encoder.encode(t or "") for t in part]
                decoded = [encoder.decode(i) for i in ids]
                yield pd.DataFrame({"ids": pd.Series([np.array(i, dtype=np.int32) for i in ids], dtype=object), "decoded": pd.Series(decoded, dtype=object)})

    return docs.withColumn(out, encode(F.col(text)))


def decode_ids(docs: DataFrame, ranks_path: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that an array of token ids stands for as ``out`` (binary)."""

    @F.pandas_udf("binary")
    def decode(rows: pd.Series) -> pd.Series:
        encoder = _encoder(ranks_path)
        return pd.Series([encoder.decode([] if r is None else r.tolist()) for r in rows], dtype=object)

    return docs.withColumn(out, decode(F.col(ids)))
