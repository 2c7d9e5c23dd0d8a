"""Corpus operators against brute force, exact round trips and held-out accuracy. All texts,
labels and credentials here are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from registrylake.llm import byte_bpe, language, licenses, packing, quality_votes, queries, resharding, secret_scan, simhash, toxicity, vector_graph
from registrylake.llm.common import in_fold

WORDS = "amber basil cedar delta ember fjord grove heron inlet jetty knoll larch maple north ocean pearl".split()


def sentence(seed, words=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(words))


def frame(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")


ODD = [None, "", " \n\t", "a", "same text", "same text", "é ü 漢字 😀", "x" * 50_000, "word " * 20_000]


def fingerprint_by_hand(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_by_hand(items, linked):
    """Smallest index reachable from each item."""
    root = list(range(len(items)))
    changed = True
    while changed:
        changed = False
        for i in range(len(items)):
            for j in range(len(items)):
                if root[j] < root[i] and linked(items[i], items[j]):
                    root[i], changed = root[j], True
    return root


def test_simhash_groups_equal_brute_force(spark):
    texts = ODD + [sentence(s, 200).replace(w, "zzz", n) for s in range(6) for w in WORDS[:4] for n in (0, 1, 2)]
    prints = [fingerprint_by_hand(t) for t in texts]
    assert [simhash.fingerprint(t) % 2**64 for t in texts] == prints
    rows = simhash.near_duplicate_groups(simhash.with_fingerprint(frame(spark, texts))).collect()
    got = {r["doc_id"]: r["component_id"] for r in rows}
    assert got == dict(enumerate(groups_by_hand(prints, lambda a, b: (a ^ b).bit_count() <= 3)))


def test_simhash_links_every_close_fingerprint(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(40)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), k)) for v in values for k in (1, 3, 4)]
    signed = [(i, v - 2**64 if v >> 63 else v) for i, v in enumerate(values)]
    rows = simhash.near_duplicate_groups(spark.createDataFrame(signed, "doc_id long, simhash long")).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(groups_by_hand(values, lambda a, b: (a ^ b).bit_count() <= 3)))


def test_one_copy_stays(spark):
    rows = [(1, "same text", "x"), (1, "same text", "x"), (2, "same text", "y"), (None, "same text", "z"), (7, sentence(1), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, simhash string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 7]


@pytest.mark.parametrize("leaf", [1, 5, 8192])
def test_byte_bpe_joins_equal_whole_encoding(leaf):
    path = queries.vocabulary("byte_bpe_multi_50k.tiktoken")
    whole, tree = byte_bpe.TreeEncoder(path, 10**9), byte_bpe.TreeEncoder(path, leaf)
    rng = random.Random(leaf)
    parts = ["a", "'s", "'", "'re", " ", "  ", "\n", "é", "漢字", "12", "!", "́", "😀", "the ", "LL", "\x1c", "\x85", "\xa0", "aaaaaaa"]
    for _ in range(800):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 50)))
        ids = tree.encode(text)
        assert ids == whole.encode(text)
        assert tree.decode(ids) == text.encode()


def test_byte_bpe_round_trip(spark):
    path = queries.vocabulary("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_texts(frame(spark, ODD), path).withColumn("token_ids", F.col("tokens.ids"))
    rows = byte_bpe.decode_ids(encoded, path).collect()
    assert len(rows) == len(ODD)
    assert all(bytes(r["decoded"]) == bytes(r["tokens"]["decoded"]) == (r["text"] or "").encode() for r in rows)


def test_word_ids_equal_the_tokenizer():
    from tokenizers import Tokenizer

    path = queries.vocabulary("word_bpe_49k.json")
    plain, own = Tokenizer.from_file(path), packing.WordTokenizer(path)
    plain.encode_special_tokens = True
    rng = random.Random(1)
    parts = ["a", "'s", "'", " ", "\n", "\t", "é", "漢字", "12", "!", "😀", "The ", "\x85", "\xa0", "ΑΣ ", "<|endoftext|>", "İ"]
    for _ in range(2000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 30)))
        assert np.frombuffer(own.ids(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packing_is_gapless_whole_and_tight(spark):
    path = queries.vocabulary("word_bpe_49k.json")
    docs = frame(spark, ODD + [sentence(i, 20 + 7 * i % 300) for i in range(300)])
    pieces = packing.token_pieces(docs, path).drop("bin", "size", "offset").toPandas()
    packed = packing.pack_pieces(packing.token_pieces(docs, path), items_per_task=50).toPandas()
    key = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert sorted(map(tuple, pieces[key].to_numpy().tolist())) == sorted(map(tuple, packed[key].to_numpy().tolist()))
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]]
        assert rows["length"].sum() <= 2048
    assert packed["sequence_id"].nunique() <= 1.05 * packed["length"].sum() / 2048 + 1


def test_shards_are_even_and_gapless(spark):
    rows = [(i, sentence(i, 5 + i % 90), "hot" if i % 3 else f"s{i % 9}") for i in range(900)] + [(None, None, None)]
    out = resharding.reshard(spark.createDataFrame(rows, "doc_id long, text string, source string"), "source", 8)
    data = out.withColumn("size", resharding.row_bytes()).toPandas()
    assert len(data) == len(rows)
    sizes = data.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= data["size"].max()
    assert all(sorted(g) == list(range(len(g))) for _, g in data.groupby("shard")["slot"])


def test_flow_moves_only_what_must_move():
    flow = resharding.minimum_cost_flow([90, 10, 0], [40, 30, 30])
    assert flow[0, 0] == 40 and flow[1, 1] == 10
    assert sum(n for (i, j), n in flow.items() if i != j) == 50


def test_license_notices(spark):
    names = dict(licenses.TEMPLATES)
    texts = ODD + [f"{sentence(i)} {notice}. {sentence(i + 99)}" for i, notice in enumerate(names.values())] + ["Released under the moon"]
    found = {(r["doc_id"], r["license"]) for r in licenses.find_licenses(frame(spark, texts)).collect()}
    assert {(len(ODD) + i, name) for i, name in enumerate(names)} <= found
    assert all(len(ODD) <= doc < len(texts) - 1 for doc, _ in found)


def test_common_licenses_are_told_apart(spark):
    affero = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"
    expected = {
        "Licensed under the MIT License": {"mit"},
        "Licensed under CC BY 4.0": {"cc-by-4.0"},
        "Licensed under CC BY-SA 4.0": {"cc-by-sa-4.0"},
        "Released under the BSD 3-Clause License": {"bsd-3-clause"},
        "This work is licensed under the GNU General Public License, version 2": {"gpl-2.0"},
        "This work is licensed under the GNU General Public License, version 3": {"gpl-3.0"},
        affero: {"agpl-grant"},
        affero.replace("Affero ", ""): {"gpl-grant"},
        affero.replace("Affero", "Lesser"): {"lgpl-grant"},
        "Licensed under the MIT License. Parts are licensed under CC BY 4.0": {"mit", "cc-by-4.0"},
    }
    texts = [f"{sentence(i)} {notice}. {sentence(i + 99)}" for i, notice in enumerate(expected)]
    found = [set() for _ in texts]
    for row in licenses.find_licenses(frame(spark, texts)).collect():
        found[row["doc_id"]].add(row["license"])
    assert dict(zip(expected, found, strict=True)) == expected


def measures_by_hand(text):
    words = (text or "").encode().split()
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_equal_brute_force(spark):
    rng = random.Random(5)
    texts = ODD[:-1] + ["".join(rng.choice(["a ", "b ", "c\n", "é\t", "#", "\x0b", "\x85", "x|"]) for _ in range(40)) for _ in range(60)]
    rows = quality_votes.text_measures(frame(spark, texts)).collect()
    got = {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in rows}
    assert got == {i: measures_by_hand(t) for i, t in enumerate(texts)}


def test_quality_votes_reject_junk(spark):
    good = [sentence(i, 120) for i in range(90)]
    junk = [" ".join(w + "###" for w in sentence(i, 120).split()) for i in range(10)]
    kept = {r["doc_id"] for r in quality_votes.judge_quality(frame(spark, good + junk + [None])).filter("kept").collect()}
    assert kept == set(range(90))


def test_known_secrets_and_random_keys(spark):
    rng = random.Random(9)
    letters = secret_scan.ALPHABETS["alphanumeric"]
    keys = ["".join(rng.choice(letters) for _ in range(40)) for _ in range(300)]
    texts = [f"see {k} now" for k in keys] + [f"path build_{i}_release_{i}_candidate_final_{i} end" for i in range(300)]
    known = ["password: token = abcdefghijklmn", 'API_KEY="abcdefghijkl"', "AKIAABCDEFGHIJKLMN", "0123456789abcdef", None, ""]
    rows = {r["doc_id"]: r["secrets"] for r in secret_scan.find_secrets(frame(spark, texts + known)).collect()}
    assert sum(bool(rows[i]) for i in range(300)) > 240
    assert sum(bool(rows[i]) for i in range(300, 600)) < 20
    assert [rows[600 + i] for i in range(6)] == [[], ["assign:0:21"], ["access:0:18"], ["hex:0:16"], [], []]


@pytest.mark.parametrize("name", secret_scan.ALPHABETS)
@pytest.mark.parametrize("length", [20, 32, 40])
def test_keys_of_every_alphabet_pass_for_random(name, length):
    # Made-up keys.
    rng = random.Random(length)
    found = [secret_scan.randomness("".join(rng.choices(secret_scan.ALPHABETS[name], k=length))) for _ in range(400)]
    assert np.mean([p >= 0.01 for p in found]) > 0.96
    assert 0.5 < np.mean([p >= 0.5 for p in found]) < 0.75


def test_random_keys_in_groups_and_identifiers():
    # Made-up key and identifiers.
    assert secret_scan.randomness("3f9c27ab-61d8-4e05-b7f2-90ac4d1e8b63") >= 0.01
    names = ["test_convert_numeric_string_uint64", "decoder_merged_model_int8_path", "internationalization2024", "configurationsettings2"]
    assert max(map(secret_scan.randomness, names)) < 0.05


def test_a_lone_random_key_is_reported(spark):
    # Made-up keys; the first whose p-value is near 0.3.
    rng = random.Random(2)
    drawn = ("".join(rng.choices(secret_scan.ALPHABETS["alphanumeric"], k=40)) for _ in range(10_000))
    key = next(k for k in drawn if 0.29 < secret_scan.randomness(k) < 0.31)
    words = [f"path build_{i}_release_{i}_candidate_final_{i} end" for i in range(50)]
    for texts in ([f"see {key} now"], [f"see {key} now", *words]):
        rows = secret_scan.find_secrets(frame(spark, texts)).orderBy("doc_id").collect()
        assert rows[0]["secrets"] == ["random:4:44"]
    assert secret_scan.mask_secrets(frame(spark, [f"see {key} now"])).first()["text"] == "see [secret] now"


def test_secrets_are_masked(spark):
    out = secret_scan.mask_secrets(frame(spark, ["my secret=abcdefghijklmnop end", None])).orderBy("doc_id").collect()
    assert [r["text"] for r in out] == ["my [secret] end", None]


def test_toxicity_on_held_out_documents(spark, sf01):
    data = queries.toxicity_scores(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").filter("held_out").toPandas()
    assert (data["predicted"] == data["toxic"]).mean() > 0.95


def test_toxicity_without_labels(spark):
    docs = frame(spark, ODD)
    model = toxicity.train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"), F.lit(True))
    assert {r["toxicity"] for r in toxicity.score_toxicity(docs, model).collect()} == {0.5}


def test_language_on_held_out_documents(spark, sf01):
    data = queries.languages(spark, sf01).join(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang"), "doc_id").filter("held_out").toPandas()
    assert (data["lang_pred"] == data["lang"]).mean() > 0.95


def test_language_of_odd_texts(spark):
    docs = frame(spark, [*ODD, "123 !"]).withColumn("lang", F.lit("en"))
    found = language.identify_language(docs, language.language_profiles(docs, F.lit(True))).orderBy("doc_id").collect()
    assert [r["language"]["lang"] == "und" for r in found] == [True] * 3 + [False] * 6 + [True]


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(150, 16))
    x = np.vstack([base, base[:60] + rng.normal(scale=0.1, size=(60, 16)), base[:5], 3 * base[:5]])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(odd)]
    got = {r["vec_id"]: r for r in vector_graph.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    assert [got[i]["n_links"] for i in range(len(x))] == (near.sum(axis=1) - 1).tolist()
    assert [got[i]["component_id"] for i in range(len(x))] == groups_by_hand(range(len(x)), lambda a, b: near[a, b])
    assert all(got[1000 + i]["n_links"] == 0 and got[1000 + i]["kept"] for i in range(len(odd)))


def linked_by_hand(x):
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    return (unit @ unit.T >= 0.9).sum(axis=1) - 1


def vector_frame(spark, x):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")


def test_small_groups_are_found_beside_many_copies(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD_VECTORS", 64)
    rng = np.random.default_rng(8)
    base = rng.normal(size=(1200, 64))
    partners = base[:600] + 0.45 * rng.normal(size=(600, 64))
    copies = np.repeat(base[-1:] + 0.1 * rng.normal(size=(2, 64)), 1000, axis=0)
    x = np.vstack([base, partners, copies])
    rows = vector_graph.near_duplicate_vectors(vector_frame(spark, x)).orderBy("vec_id").collect()
    true = linked_by_hand(x)
    small = np.flatnonzero((true > 0) & (true < 100))
    assert len(small) > 500
    assert np.mean([rows[i]["n_links"] / true[i] for i in small]) > 0.98


def test_a_crowd_of_near_vectors_is_split_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD_VECTORS", 100)
    monkeypatch.setattr(vector_graph, "BLOCK_VECTORS", 100)
    sizes = []
    applied = vector_graph.stored
    monkeypatch.setattr(vector_graph, "stored", lambda df, purpose: sizes.append((purpose, applied(df, purpose))) or sizes[-1][1])
    rng = np.random.default_rng(6)
    x = np.vstack([rng.normal(size=64) + 0.2 * rng.normal(size=(700, 64)), rng.normal(size=(300, 64))])
    rows = vector_graph.near_duplicate_vectors(vector_frame(spark, x)).orderBy("vec_id").collect()
    assert [r["n_links"] for r in rows] == linked_by_hand(x).tolist()
    assert {r["component_id"] for r in rows[:700]} == {0}
    # Each vector of the crowd was compared in several tasks, not in one that holds them all.
    links = [df for purpose, df in sizes if purpose == "vector-links"][-1]
    assert links.filter("home").groupBy("node").count().agg(F.max("count")).first()[0] >= 7


def test_folds(spark):
    rows = spark.range(50).select("id", in_fold("id", 5, 0).alias("f")).collect()
    assert all(r["f"] == (zlib.crc32(str(r["id"]).encode()) % 5 == 0) for r in rows)


@pytest.mark.parametrize("name", [n for n, f in vars(queries).items() if callable(f) and getattr(f, "__module__", "") == queries.__name__ and n != "vocabulary"])
def test_empty_tables(spark, sf01, scratch, name):
    for table in ("documents", "labels", "embeddings", "benchmark"):
        spark.read.parquet(f"{sf01}/{table}.parquet").limit(0).write.parquet(os.path.join(scratch, f"{table}.parquet"))
    assert getattr(queries, name)(spark, scratch).count() == 0


def test_pipeline_keeps_clean_documents(spark, sf01):
    packed = corpus_pipeline.run(spark, sf01)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 2048").count() == 0
    toxic = spark.read.parquet(f"{sf01}/labels.parquet").filter("toxic = 1")
    assert packed.join(toxic, "doc_id", "left_semi").count() == 0
    assert packed.select("doc_id").distinct().count() > 700


def test_assignment_names_match_in_either_case_of_ascii_only():
    # Made-up values; the long s and the Kelvin sign are other letters, not cases of s and k.
    assert [k for _, _, k in secret_scan.known_spans("SeCrEt: Abcdefgh-Ijkl")] == ["assign"]
    assert secret_scan.known_spans("\u017fecret: Abcdefgh-Ijkl to\u212aen=Abcdefgh-Ijkl") == []
