"""SimHash near-duplicate groups through deletion-variant signatures.

A document's 64-bit fingerprint is the bitwise majority of the XXH64 hashes of its word
shingles. Two fingerprints link when they differ in at most three bits. Cut into two 32-bit
segments, such a pair has a segment that differs in at most one bit (three bits cannot put
two in each), so the pair shares that segment with one bit wildcarded. Every distinct
fingerprint is therefore indexed under its 64 one-wildcard segment variants, fingerprints
under an equal variant are compared exactly, and the links become connected components.

Equal fingerprints are collapsed before indexing, so exact copies cost one index entry in
all. A variant's group emits a spanning forest of its links, never its pairs.

Odd input: a NULL or word-free text has fingerprint zero and links like any other; repeated
rows stay, each with its own result; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrylake.llm.common import stored
from registrylake.operators.graph import connected_components
from registrylake.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
_HASH_BATCH = 1 << 16
_PAIR_BLOCK = 1024


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of one text: ASCII-lower-cased words, space-joined shingles with
    repeats; a text of fewer words is one shingle, a text without words gives zero."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words = [b" ".join(words)]
        shingle_words = 1
    n = len(words) - shingle_words + 1
    ones = np.zeros(64, dtype=np.int64)
    for lo in range(0, n, _HASH_BATCH):
        part = words[lo : min(n, lo + _HASH_BATCH) + shingle_words - 1]
        grams = zip(*(part[k:] for k in range(shingle_words)), strict=False)
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in grams], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", out: str = "simhash", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with its texts' fingerprints as a signed long column ``out``."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(out, fingerprints(F.col(text)))


def merge_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Labels (each the smallest index of its set) after uniting the sets of ``i`` and ``j``."""
    while True:
        a, b = labels[i], labels[j]
        apart = a != b
        if not apart.any():
            return labels
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels != labels[labels]).any():
            labels = labels[labels]


def _forest(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning forest of the links between ``values``, compared in blocks."""
    values = np.unique(values)
    labels = np.arange(len(values))
    for lo in range(0, len(values), _PAIR_BLOCK):
        left = values[lo : lo + _PAIR_BLOCK, None]
        for at in range(lo, len(values), _PAIR_BLOCK):
            i, j = np.nonzero(np.bitwise_count(left ^ values[None, at : at + _PAIR_BLOCK]) <= max_bits)
            labels = merge_labels(labels, i + lo, j + at)
    own = labels == np.arange(len(values))
    return values[~own], values[labels[~own]]


def _linker(max_bits: int):
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links within each run of equal variants; rows arrive sorted by variant."""
        open_v, open_f = np.empty(0, np.int64), np.empty(0, np.uint64)
        for pdf in _and_end(batches):
            last = pdf is None
            v = open_v if last else np.concatenate([open_v, pdf["variant"].to_numpy()])
            f = open_f if last else np.concatenate([open_f, pdf["simhash"].to_numpy().view(np.uint64)])
            if not len(v):
                continue
            starts = np.flatnonzero(np.r_[True, v[1:] != v[:-1]])
            ends = np.r_[starts[1:], len(v)]
            if not last:  # the last run may go on in the next batch
                open_v, open_f = v[starts[-1] :], f[starts[-1] :]
                starts, ends = starts[:-1], ends[:-1]
            size = ends - starts
            two = starts[size == 2]
            near = two[np.bitwise_count(f[two] ^ f[two + 1]) <= max_bits]
            found = [(f[near], f[near + 1])]
            found += [_forest(f[a:b], max_bits) for a, b in zip(starts[size > 2], ends[size > 2], strict=True)]
            a, b = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pd.DataFrame({"owner": a.view(np.int64), "owned": b.view(np.int64)})

    return links


def _and_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(owner, owned)`` that connect every two of the distinct ``simhash`` values at
    ``max_bits`` (3 at most) or fewer differing bits, directly or through others."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two segments with one wildcard find links of up to three bits")
    # Variant = segment (1 bit), wildcard position (5 bits), segment value without that bit.
    variant = """transform(sequence(0, 63), k ->
        (cast(k as bigint) << 32)
        | ((case when k < 32 then simhash else simhash >> 32 end) & 4294967295L & ~(1L << (k % 32))))"""
    return (
        fingerprints.select("simhash", F.explode(F.expr(variant)).alias("variant"))
        .repartition("variant")
        .sortWithinPartitions("variant")
        .mapInPandas(_linker(max_bits), "owner long, owned long")
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` (with a ``simhash`` column) plus ``group_simhash``, one fingerprint that names
    the group, and ``component_id``, the group's smallest ``key`` (NULL if it has none)."""
    checkpoint_root(docs.sparkSession)
    smallest = stored(docs.groupBy("simhash").agg(F.min(key).alias("_first")), "simhash-distinct")
    groups = connected_components(fingerprint_links(smallest, max_bits))
    named = smallest.join(groups, smallest["simhash"] == groups["node"], "left").select(
        "simhash", F.coalesce("component", "simhash").alias("group_simhash"), "_first"
    )
    firsts = named.groupBy("group_simhash").agg(F.min("_first").alias("component_id"))
    return docs.join(named.drop("_first").join(firsts, "group_simhash"), "simhash")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near copies: the one with the smallest ``key``; the
    columns are those of ``docs``. Of repeated rows with that key one stays."""
    marked = stored(with_fingerprint(docs.select(F.struct(*docs.columns).alias("row"), F.col(key).alias("_key"), F.col(text).alias("_text")), "_text").drop("_text"), "simhash-rows")
    groups = near_duplicate_groups(marked.select("_key", "simhash"), "_key")
    keep = groups.filter(F.col("_key").eqNullSafe(F.col("component_id"))).groupBy("group_simhash").agg(
        F.min_by(F.struct("_key", "simhash"), F.struct("_key", "simhash")).alias("keep")
    ).select(F.col("keep._key").alias("_kept"), F.col("keep.simhash").alias("_kept_simhash"))
    chosen = marked.join(keep, (marked["simhash"] == keep["_kept_simhash"]) & marked["_key"].eqNullSafe(keep["_kept"]), "left_semi")
    return chosen.dropDuplicates(["_key", "simhash"]).select("row.*")
