"""Best-fit packing of tokenised documents into fixed-length training sequences.

Documents become pieces of at most one sequence; only longer documents are cut. Packing is
hierarchical: every partition packs its pieces best-fit in decreasing size, bins that are
nearly full are final, and the underfull ones go on as items to fewer partitions, where they
are packed again, until one partition has seen them all or a round saves no bin.
Each round is a stored table, so a lost executor repeats one task of one round.

Odd input: a NULL or empty text is a document of the closing id alone; repeated rows are
packed like any other; an empty table gives no sequence.
"""

from __future__ import annotations

import json
import math
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrylake.llm.common import stored

SEQUENCE_TOKENS = 2048
CLOSING_ID = 0
#: Free places up to which a bin counts as nearly full.
NEARLY_FULL = 8
#: Pieces and underfull bins that one packing task takes; its memory is in proportion.
ITEMS_PER_TASK = 200_000
#: Parts of texts that a task remembers the ids of, twice over.
_REMEMBERED = 200_000
_WORD_END = b"\xff"
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, bin long, size long, offset long"


class WordTokenizer:
    """Token ids of whole texts, as little-endian unsigned 32-bit integers.

    Reads a ``tokenizers`` file whose BPE marks word ends. Its rules never join characters
    across white space, so a text's ids are those of its space-separated parts, which repeat
    and are remembered. New parts are merged by token rank, which gives the same ids as
    merging by the file's list: each of its tokens has one pair it is made of. The mark is
    the byte 0xFF, which no UTF-8 text holds."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        byte_of = _byte_letters()
        ranks = {}
        for token, rank in vocabulary.items():
            word = token.removesuffix("</w>")
            if all(c in byte_of for c in word):
                ranks[bytes(byte_of[c] for c in word) + _WORD_END * (word != token)] = rank
        special = [t for t in ("<|startoftext|>", "<|endoftext|>") if t in vocabulary]
        for token in special:
            ranks.pop(token.encode(), None)
        self._bpe = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={t: vocabulary[t] for t in special})
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        part = unicodedata.normalize("NFC", part)
        # Letters are lowered one by one: a word's last sigma has no form of its own.
        part = "".join(map(str.lower, part)) if "\u03a3" in part else part.lower()
        ids: list[int] = []
        for word in _WORD.findall(part):
            ids += self._bpe._encode_single_piece(word.encode("utf-8") + _WORD_END)
        return array("I", ids).tobytes()

    def ids(self, text: str) -> bytes:
        parts = text.replace("\n", " ").split(" ")
        recent = self._recent
        for part in set(parts).difference(recent):
            recent[part] = self._older.get(part) or self._part(part)
        out = b"".join([recent[part] for part in parts])
        if len(recent) > _REMEMBERED:
            self._recent, self._older = {}, recent
        return out


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable Latin-1
    characters for themselves, the other bytes in order from code point 256."""
    plain = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _first_bin() -> int:
    """Bin numbers of this task: unique among the tasks of a round."""
    return TaskContext.get().partitionId() << 32


def token_pieces(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of each document's ids and closing id: ``doc_id, piece, start,
    length, ids_crc32`` and a bin of its own."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, number, closing = _tokenizer(tokenizer_path), _first_bin(), np.array([CLOSING_ID], dtype="<u4").tobytes()
        for pdf in batches:
            rows = []
            for doc, body in zip(pdf["doc"], pdf["text"], strict=True):
                ids = tokenizer.ids(body or "") + closing
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part), number, len(part) // 4, 0))
                    number += 1
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "bin", "size", "offset"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).mapInPandas(cut, _PIECES)


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin number of each item: in decreasing size, each goes into the fullest bin with room.
    Free places index stacks of bins; an integer's bits tell which stacks hold any."""
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    holds, count = 0, 0
    out = np.empty(len(sizes), dtype=np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = holds >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            at = open_bins[free].pop()
            if not open_bins[free]:
                holds &= ~(1 << free)
        else:
            free, at = capacity, count
            count += 1
        out[item] = at
        if free > size:
            open_bins[free - size].append(at)
            holds |= 1 << (free - size)
    return out


def _packer(capacity: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([b for b in batches if len(b)] or [pd.DataFrame()])
        if rows.empty:
            return
        _, first, item = np.unique(rows["bin"].to_numpy(), return_index=True, return_inverse=True)
        sizes = rows["size"].to_numpy()[first]
        bins = best_fit(sizes, capacity)
        # An item starts where the items put into its bin before it end.
        order = np.lexsort((np.arange(len(bins)), bins))
        ends = np.cumsum(sizes[order])
        heads = np.flatnonzero(np.r_[True, bins[order][1:] != bins[order][:-1]])
        before = np.repeat(ends[heads] - sizes[order][heads], np.diff(np.r_[heads, len(bins)]))
        shift = np.empty(len(bins), dtype=np.int64)
        shift[order] = ends - sizes[order] - before
        filled = np.bincount(bins, weights=sizes).astype(np.int64)
        yield rows.assign(offset=rows["offset"].to_numpy() + shift[item], bin=_first_bin() + bins[item], size=filled[bins[item]])

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, items_per_task: int = ITEMS_PER_TASK) -> DataFrame:
    """``pieces`` with the sequence of each (``sequence_id``) and its place there
    (``offset``), gapless from 0."""
    final, rest, before = [], pieces, None
    round_no = 0
    while True:
        counts = rest.agg(F.count_distinct("bin").alias("bins"), F.count(F.lit(1)).alias("rows")).first()
        tasks = max(1, math.ceil(counts["rows"] / items_per_task))
        last = tasks == 1 or (before is not None and counts["bins"] == before)
        before = counts["bins"]
        packed = stored(rest.repartition(tasks, "bin").mapInPandas(_packer(capacity), _PIECES), "packing-round")
        full = F.col("size") >= capacity - NEARLY_FULL
        final.append((packed if last else packed.filter(full)).withColumn("round", F.lit(round_no)))
        if last:
            break
        rest, round_no = packed.filter(~full), round_no + 1
    out = final[0]
    for part in final[1:]:
        out = out.unionByName(part)
    # Rounds number their bins alike; the high bits keep them apart.
    return out.withColumn("sequence_id", F.col("bin") + F.shiftleft(F.col("round").cast("long"), 56)).drop("bin", "size", "round")


def pack_documents(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents with their sequences: ``doc_id, piece, start, length,
    ids_crc32, offset, sequence_id``."""
    return pack_pieces(stored(token_pieces(docs, tokenizer_path, key, text, capacity), "token-pieces"), capacity)
