"""The word index of company names against a count in plain Python."""

from __future__ import annotations

import json
import os
import random
import re
import unicodedata

from registrylake.operators import name_index


def words(name):
    plain = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M")).upper()
    return set(re.findall("[A-Z0-9]+", plain))


def test_pages_hold_every_company_once_and_in_order(spark, scratch):
    rng = random.Random(2)
    stems = ["Pão", "PAO", "d'água", "ltda", "Straße", "ÀÉ-1", "x", "店", "", "A" * 230]
    rows = [(f"{rng.choice([1, 1, 1, 2, 345]):04d}{i % 400:04d}", " ".join(rng.choices(stems, k=3)) + " LTDA") for i in range(900)]
    rows += [("1234567", "short key"), (None, "no key"), ("00010001", None), ("1234567x", "letter")]
    companies = spark.createDataFrame(rows[::2] + rows[:10], "cnpj_basico string, razao_social string")
    places = spark.createDataFrame(rows[1::2], "cnpj_basico string, nome_fantasia string")
    want = {}
    for key, name in rows:
        if key and re.fullmatch("[0-9]{8}", key) and name:
            for word in words(name):
                want.setdefault(word, set()).add(key)

    index = name_index.name_index(name_index.company_words(companies, places), page_size=7).cache()
    got = {}
    for r in index.orderBy("word", "page").collect():
        held = got.setdefault(r["word"], [])
        assert r["page"] == len(held) // 7 + 1 and len(held) % 7 == 0
        assert r["companies"] == len(want[r["word"]]) and 0 < len(r["company_keys"]) <= 7
        held.extend(r["company_keys"])
    assert got == {word: sorted(held) for word, held in want.items()}
    assert {"PAO", "AGUA", "STRASSE", "AE", "1", "A" * 230} <= set(got)

    assert name_index.write_index(index, scratch) == name_index.write_index(index, scratch) == index.count()
    for word in ("LTDA", "A" * 230):
        with open(os.path.join(scratch, name_index.page_path(word, 2))) as f:
            page = json.load(f)
        assert page == {"word": word, "page": 2, "companies": len(want[word]), "company_keys": got[word][7:14]}
