"""Operators that must not depend on a table's size or on repeated rows; all data are made up."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from registrylake.llm import language, packing, quality_votes, resharding, secret_scan, vector_graph

TEXTS = {
    "aa": "the lake lies north of the old town", "bb": "der see liegt im norden der alten stadt", "cc": "le lac est au nord de la vieille ville",
    "dd": "el lago queda al norte de la ciudad vieja", "ee": "il lago si trova a nord del vecchio borgo", "ff": "jezioro lezy na polnoc od starego miasta",
}


def test_languages_of_one_repeated_text_keep_their_profile(spark):
    rows = [(lang, text) for lang, text in TEXTS.items() for _ in range(5000)]
    profiles = language.language_profiles(spark.createDataFrame(rows, "lang string, text string"), F.lit(True))
    assert set(profiles) == set(TEXTS)
    docs = spark.createDataFrame(list(TEXTS.items()), "lang string, text string")
    assert all(r["lang"] == r["found"]["lang"] for r in language.identify_language(docs, profiles, out="found").collect())


@pytest.mark.parametrize("count", [20_000, 200_000])
def test_vectors_are_in_few_shards_at_any_size(count):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(count, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    middles = vector_graph.centroids(x[:5000], math.ceil(count / vector_graph.SHARD_VECTORS))
    shard, counts = vector_graph.nearest_shards(x[:20_000], middles, math.sqrt(0.2), vector_graph.FIRST_SHARDS)
    assert counts[:, 0].all() and 1 < counts.sum(axis=1).mean() <= vector_graph.FIRST_SHARDS
    assert (shard[:, 0] == (x[:20_000] @ middles.T).argmax(axis=1)).all()
    assert np.bincount(shard[counts]).max() * count / 20_000 < 2 * vector_graph.BLOCK_VECTORS


def test_votes_are_weighed_until_nothing_changes():
    names = ["first", "second", "third"]
    patterns = [(1, 1, 1, 800), (1, None, 1, 90), (0, 0, 0, 40), (0, 1, 0, 10), (0, 0, None, 25), (None, 0, 0, 7), (1, 0, 1, 20)]
    model, share = quality_votes.estimate(names, patterns)
    # One more round by hand leaves the share of good documents as it is.
    good = 0.0
    for *votes, n in patterns:
        sides = [share, 1 - share]
        for vote, chances in zip(votes, model.values(), strict=True):
            for side in (0, 1):
                yes, no = chances[2 * side : 2 * side + 2]
                sides[side] *= {1: yes, 0: no, None: 1 - yes - no}[vote]
        good += n * sides[0] / sum(sides)
    assert (good + 1) / (sum(p[-1] for p in patterns) + 2) == pytest.approx(share, abs=1e-8)
    assert quality_votes.estimate(names, []) == (dict.fromkeys(names, (0.5, 0.001, 0.3, 0.3)), 0.8)


def test_packing_in_many_tasks_is_whole_and_tight(spark):
    rng = np.random.default_rng(3)
    sizes = [int(s) for s in rng.integers(1, 2049, 4000)]
    pieces = spark.createDataFrame([(n, 0, 0, s, 0, n, s, 0) for n, s in enumerate(sizes)], packing._PIECES)
    packed = packing.pack_pieces(pieces, items_per_task=500).collect()
    assert sorted(r["length"] for r in packed) == sorted(sizes)
    bins: dict[int, list] = {}
    for r in packed:
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    assert len(bins) <= 1.02 * len(set(packing.best_fit(np.array(sizes), packing.SEQUENCE_TOKENS)))


def test_one_old_shard_splits_evenly_and_clashing_columns_are_replaced(spark):
    rng = random.Random(4)
    rows = [(i, "x" * rng.randint(0, 400), "all", i, "a") for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, slot int, moved string")
    out = resharding.reshard(docs, "shard", 40)
    assert sorted(out.columns) == ["doc_id", "moved", "shard", "slot", "text"]
    data = out.withColumn("size", resharding.row_bytes()).toPandas()
    sizes = data.groupby("shard")["size"].sum()
    assert len(data) == len(rows) and len(sizes) == 40
    assert sizes.max() - sizes.min() <= 0.005 * sizes.mean()
    assert all(sorted(g) == list(range(len(g))) for _, g in data.groupby("shard")["slot"])
    assert (data["moved"] == (data["shard"] != 0)).all()


def test_random_tokens_overlap_no_known_form():
    rng = random.Random(6)
    # Made-up credentials: names, separators and random characters in any mixture.
    for _ in range(300):
        text = " ".join(
            rng.choice(["secret=", "", "AKIA", "/", "api_key: "]) + "".join(rng.choices("abcdef0123456789" + rng.choice(["", "XYZ_-="]), k=rng.randint(10, 40)))
            for _ in range(12)
        )
        known = secret_scan.known_spans(text)
        tokens = {(a, b) for a, b, *_ in secret_scan.random_tokens(text, [])}
        free = {(a, b) for a, b in tokens if not any(x < b and y > a for x, y, _ in known)}
        assert {(a, b) for a, b, *_ in secret_scan.random_tokens(text, known)} == free


def test_only_texts_in_no_language_leave_the_corpus(spark):
    rng = random.Random(8)
    clean = [(lang, " ".join(rng.choices(text.split(), k=rng.randint(3, 60)))) for lang, text in TEXTS.items() for _ in range(60)]
    # Random letters, made up for the test; digits; a script that no profile knows.
    noise = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz   ", k=900)) for _ in range(5)] + ["12 34", "", None, "\u6f22\u5b57 \u6f22\u5b57"]
    docs = spark.createDataFrame([*clean, *((None, t) for t in noise)], "lang string, text string")
    kept = corpus_pipeline.drop_unknown_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted(clean)


def test_least_score_counts_every_known_document(spark):
    rows = [("en", "en", 0.9), ("en", "en", 0.5), ("pt", "pt", 0.4), (None, "en", 0.1), ("en", "und", 0.0)]
    found = spark.createDataFrame(rows, "lang string, found string, score double").selectExpr("lang", "struct(found as lang, score) as language")
    assert abs(language.least_score(found) - 0.3) < 1e-12
