"""Importance resampling towards a target collection (after DSIR, Xie et al., 2023).

Documents and target texts become counts of word runs (one to three words), hashed into buckets.
A bucket's gain is the log ratio of its shares in both; a document's weight is the sum of the gains
of its runs. Adding Gumbel noise to the weights and taking the highest sums draws documents without
replacement, in proportion to their importance.

Runs are hashed by CRC-32. That of a run follows from the states of its words, so the states of the
most frequent words, and the buckets of the most frequent pairs of them, are computed once and sent
to all tasks (the head); rarer words take their CRC directly (the tail). Both give the exact CRC of
the run's bytes, so the bucket totals are exact whatever the head holds.

Odd input: a NULL, empty or wordless text has no runs and weight 0; repeated rows count and are
drawn each on its own; a NULL key has a NULL score and is never drawn; an empty table or target gives
gains from the other's counts alone. Columns with the names of the results are replaced.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrylake.llm.byte_bpe import text_runs
from registrylake.llm.common import stored

BUCKETS = 10_000
#: Words and pairs of them in the head.
HEAD_WORDS = 4096
HEAD_PAIRS = 65_536
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
#: Distinct words that a task counts before it hands them on.
_COUNTED = 1_000_000
#: Longer words take their CRC byte by byte.
_TABLE_BYTES = 64

#: Lower-cases A-Z; all ASCII characters but letters and digits part words.
_LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: str | None) -> list[bytes]:
    """Lower-case words of the whole text as UTF-8."""
    return (text or "").encode("utf-8").translate(_LETTERS).split()


def _appending_tables() -> np.ndarray:
    """``tables[n, k, b]``: what byte ``k`` of a CRC state, if ``b``, becomes by appending ``n``
    zero bytes. CRCs are linear, so the CRC of two strings in a row is the first one's, moved on by
    the length of the second, xor the second one's."""
    byte = np.arange(256, dtype=np.uint32)
    one = byte.copy()
    for _ in range(8):
        one = np.where(one & 1, one >> 1 ^ np.uint32(0xEDB88320), one >> 1)
    tables = np.empty((_TABLE_BYTES + 2, 4, 256), dtype=np.uint32)
    tables[0] = [byte << np.uint32(8 * k) for k in range(4)]
    for n in range(1, len(tables)):
        tables[n] = tables[n - 1] >> 8 ^ one[tables[n - 1] & 0xFF]
    return tables


@dataclass
class Head:
    """Frequent words, and frequent pairs of them as ``first * len(words) + second``, in order."""

    words: list[bytes] = field(default_factory=list)
    pairs: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def numbers(self) -> dict[bytes, int]:
        return {word: n for n, word in enumerate(self.words)}


class RunHasher:
    """Buckets of all word runs of texts."""

    def __init__(self, head: Head, buckets: int = BUCKETS):
        self._number, self._buckets, self._size = head.numbers(), buckets, len(head.words)
        self._states = np.array([_states(w) for w in head.words], dtype=np.uint32).reshape(-1, 3)
        self._tables = _appending_tables()
        self._pair_slot = np.full(self._size**2, -1, dtype=np.int32)
        self._pair_slot[head.pairs] = np.arange(len(head.pairs))
        first, second = np.divmod(head.pairs, max(1, self._size))
        self._pair_crc = self._append(self._states[first, 0], self._states[second], lambda i: head.words[second[i]])
        self._pair_bucket = self._pair_crc % buckets

    def _append(self, crc: np.ndarray, added: np.ndarray, word: Callable[[int], bytes]) -> np.ndarray:
        """CRCs after appending a space and a word (states ``added``) to what has the given ones."""
        length, tables = np.minimum(added[:, 2], _TABLE_BYTES + 1), self._tables
        out = added[:, 1].copy()
        for k in range(4):
            out ^= tables[length, k, crc >> np.uint32(8 * k) & np.uint32(0xFF)]
        for i in np.flatnonzero(added[:, 2] > _TABLE_BYTES + 1):
            out[i] = zlib.crc32(b" " + word(i), int(crc[i]))
        return out

    def runs(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of words of each text, and of each run its text's place and bucket."""
        lists = [words(t) for t in texts]
        count = np.array([len(ws) for ws in lists], dtype=np.int64)
        flat = [w for ws in lists for w in ws]
        text = np.repeat(np.arange(len(lists)), count)
        number = np.array([self._number.get(w, -1) for w in flat], dtype=np.int64)
        states = np.empty((len(flat), 3), dtype=np.uint32)
        states[number >= 0] = self._states[number[number >= 0]]
        tail = np.flatnonzero(number < 0)
        states[tail] = np.array([_states(flat[i]) for i in tail], dtype=np.uint32).reshape(-1, 3)
        # Where two and three words of one text start. Pairs of the head have their CRC and bucket.
        two = np.flatnonzero(text[1:] == text[:-1])
        starts_three = text[two[:-1]] == text[two[1:]]
        three = two[:-1][starts_three]
        first, second = number[two], number[two + 1]
        slot = np.full(len(two), -1, dtype=np.int32)
        both = (first >= 0) & (second >= 0)
        slot[both] = self._pair_slot[first[both] * self._size + second[both]]
        known, rest = slot >= 0, two[slot < 0]
        crc, bucket = np.empty(len(two), dtype=np.uint32), np.empty(len(two), dtype=np.int64)
        crc[known], bucket[known] = self._pair_crc[slot[known]], self._pair_bucket[slot[known]]
        crc[~known] = self._append(states[rest, 0], states[rest + 1], lambda i: flat[rest[i] + 1])
        bucket[~known] = crc[~known] % self._buckets
        triple = self._append(crc[:-1][starts_three], states[three + 2], lambda i: flat[three[i] + 2])
        return count, np.concatenate([text, text[two], text[three]]), np.concatenate([states[:, 0] % self._buckets, bucket, triple % self._buckets])


def _states(word: bytes) -> tuple[int, int, int]:
    """CRC of a word, that of a space and the word, and the latter's length."""
    return zlib.crc32(word), zlib.crc32(b" " + word), len(word) + 1


def frequent_words(texts: DataFrame, most: int = HEAD_WORDS) -> list[bytes]:
    """The most frequent words of column ``text`` over all rows, most frequent first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for pdf in batches:
            for text in pdf["text"]:
                seen.update(words(text))
                if len(seen) > _COUNTED:
                    yield pd.DataFrame(seen.items(), columns=["item", "n"])
                    seen.clear()
        yield pd.DataFrame(seen.items(), columns=["item", "n"])

    return [bytes(word) for word in _most_frequent(texts.mapInPandas(count, "item binary, n long"), most)]


def _most_frequent(parts: DataFrame, most: int) -> list:
    """The items with the highest sums of ``n``, highest first, ties by item. At most ``8 * most``
    items can have an eighth of the ``most``-th part of all; only such reach the driver."""
    counts = stored(parts.groupBy("item").agg(F.sum("n").alias("n")), "frequent-items")
    total = counts.agg(F.sum("n").alias("n")).first()["n"] or 0
    rows = counts.filter(F.col("n") * (8 * most) >= total).collect()
    return [r["item"] for r in sorted(rows, key=lambda r: (-r["n"], r["item"]))[:most]]


def frequent_pairs(texts: DataFrame, head: Head, most: int = HEAD_PAIRS) -> np.ndarray:
    """The most frequent pairs of neighbouring head words over all rows, in order."""
    size, number = len(head.words), head.numbers()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for part in text_runs(pdf["text"]):
                # A word outside the head, or the end of a text, parts pairs.
                flat = np.array([number.get(w, -1) for t in part for w in (*words(t), b"")], dtype=np.int64)
                both = (flat[:-1] >= 0) & (flat[1:] >= 0)
                pair, n = np.unique(flat[:-1][both] * size + flat[1:][both], return_counts=True)
                yield pd.DataFrame({"item": pair, "n": n})

    return np.array(sorted(_most_frequent(texts.mapInPandas(count, "item long, n long"), most)), dtype=np.int64)


def bucket_totals(texts: DataFrame, head: Head, buckets: int = BUCKETS) -> np.ndarray:
    """Number of runs of all rows in each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, total = RunHasher(head, buckets), np.zeros(buckets, dtype=np.int64)
        for pdf in batches:
            for part in text_runs(pdf["text"]):
                total += np.bincount(hasher.runs(part)[2], minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    out = np.zeros(buckets, dtype=np.int64)
    for row in texts.mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed shares in the target and the source, in whole thousandths."""
    s, t = source.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def weigh_documents(docs: DataFrame, head: Head, gains: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with ``importance``: a struct of ``n_words``, ``n_features`` (runs) and ``weight``."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hasher = RunHasher(head, len(gains))
        for texts in batches:
            parts = []
            for part in text_runs(texts):
                count, at, bucket = hasher.runs(part)
                weight = np.zeros(len(part), dtype=np.int64)
                np.add.at(weight, at, gains[bucket])
                parts.append(pd.DataFrame({"n_words": count, "n_features": np.bincount(at, minlength=len(part)), "weight": weight}))
            yield pd.concat(parts) if parts else pd.DataFrame({"n_words": [], "n_features": [], "weight": []})

    return docs.withColumn("importance", weigh(F.col(text)))


def _ranked(rows: DataFrame, most: int) -> DataFrame:
    """``rows`` with ``rank`` by falling ``score``, ties by ``key``; NULL after the first ``most``.
    Tasks sort ranges of scores; the number of rows before each range comes from their counts."""
    place = F.monotonically_increasing_id()
    dealt = rows.repartitionByRange(F.desc("score"), "key").sortWithinPartitions(F.desc("score"), "key")
    ordered = stored(dealt.withColumn("place", place), "importance-order")
    part = F.shiftright("place", 33)
    before, starts = 0, []
    for row in ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect():
        starts += [F.lit(row["part"]), F.lit(before)]
        before += row["n"]
    start = F.create_map(*starts)[part] if starts else F.lit(0)
    rank = (start + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1).cast("long")
    return ordered.withColumn("rank", F.when(rank <= most, rank)).drop("place")


def resample(
    docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED
) -> DataFrame:
    """One row per document: ``key, n_features, weight, score`` and ``rank``, which is NULL unless
    the document is among the ``percent`` drawn of those with at least ``least_words`` words.
    ``target`` holds the texts to resemble, in a column of the same name."""
    source, wanted = docs.select(F.col(text).alias("text")), target.select(F.col(text).alias("text"))
    head = Head(frequent_words(source))
    head.pairs = frequent_pairs(source, head)
    gains = bucket_gains(bucket_totals(source, head), bucket_totals(wanted, head))
    weighed = weigh_documents(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), head, gains)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")).cast("binary"), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = stored(weighed.select("key", "importance.*", (F.col("importance.weight") + noise).alias("score")), "importance-scores")
    open_ = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    ranked = _ranked(scored.filter(open_), percent * scored.filter(open_).count() // 100)
    return ranked.unionByName(scored.filter(~open_).withColumn("rank", F.lit(None).cast("long"))).select(
        F.col("key").alias(key), "n_features", "weight", "score", "rank"
    )
