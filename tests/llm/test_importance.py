"""Importance resampling against a plain count of word runs. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from registrylake.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
ODD = [None, "", "  \n", "one", "one two", "Ünï cödé ÄB漢字-😀x", "a" * 100 + " b " + "c" * 70, "same same same same", "same same same same"]


def words_by_hand(text):
    return WORD.findall((text or "").translate(LOWER))


def buckets_by_hand(text):
    ws = words_by_hand(text)
    return [zlib.crc32(" ".join(ws[i : i + k]).encode()) % importance.BUCKETS for k in (1, 2, 3) for i in range(len(ws) - k + 1)]


def texts(count, seed=1):
    rng = random.Random(seed)
    return [" ".join(rng.choice("Amber basil cedar delta ember fjord grove".split()) + str(rng.randint(0, 9)) for _ in range(rng.randint(5, 60))) for _ in range(count)]


@pytest.mark.parametrize("known", [0, 3, 40])
def test_buckets_are_exact_whatever_the_head_holds(known):
    sample = ODD + texts(30)
    frequent = [w.encode() for w, _ in Counter(w for t in sample for w in words_by_hand(t)).most_common(known)]
    pairs = np.arange(0, len(frequent) ** 2, 2)
    count, at, bucket = importance.RunHasher(importance.Head(frequent, pairs)).runs(pd.Series(sample, dtype=object))
    for n, text in enumerate(sample):
        assert count[n] == len(words_by_hand(text))
        assert sorted(bucket[at == n]) == sorted(buckets_by_hand(text))


def resampled_by_hand(docs, target):
    source, wanted = (Counter(b for t in ts for b in buckets_by_hand(t)) for ts in ([t for _, t in docs], target))
    s_all, t_all, n = sum(source.values()), sum(wanted.values()), importance.BUCKETS
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + n) / ((source[b] + 1) * (t_all + n))))
    out = {}
    for key, text in docs:
        runs = buckets_by_hand(text)
        weight = sum(map(gain, runs))
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        out[key] = [len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    open_ = sorted((-out[k][2], k) for k, t in docs if len(words_by_hand(t)) >= 20)
    for rank, (_, key) in enumerate(open_[: 5 * len(open_) // 100], 1):
        out[key][3] = rank
    return out


def test_resampling_equals_plain_counts(spark):
    docs = list(enumerate(ODD + texts(150)))
    target = [None, *texts(5, seed=2), "amber basil amber basil"]
    rows = [(k, t, "x", "y") for k, t in docs]
    got = importance.resample(
        spark.createDataFrame(rows, "doc_id long, text string, weight string, rank string"),
        spark.createDataFrame([(t,) for t in target], "text string"),
    ).collect()
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in got} == resampled_by_hand(docs, target)
    assert sum(r["rank"] is not None for r in got) > 3


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "word " * 30), (1, "word " * 30), (1, "word " * 30)], "doc_id long, text string")
    nothing = docs.limit(0)
    got = importance.resample(docs, nothing.select("text"), percent=100).collect()
    assert sorted(str(r["rank"]) for r in got) == ["1", "2", "None"]
    assert importance.resample(nothing, docs.select("text")).collect() == []
