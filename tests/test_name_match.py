"""Matching of account names against a comparison with every company; all names are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from registrylake.operators import name_match


def one_edit(a, b):
    """All ways to make one edit on ``a``, compared with ``b``."""
    letters = set(b) | {""}
    made = {a[:i] + c + a[i + k :] for i in range(len(a) + 1) for k in (0, 1) for c in letters}
    made |= {a[:i] + a[i + 1 : i + 2] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    return b in made


def by_hand(accounts, companies, key):
    out = {}
    for account in set(accounts):
        for edits in (0, 1):
            same = {c for c, name in companies if key[account] and key.get(name) and (
                key[account] == key[name] if edits == 0 else one_edit(key[account], key[name]))}
            if same:
                out[account] = (edits, len(same), min(same))
                break
        else:
            out[account] = (None, 0, None)
    return out


def test_matches_equal_comparing_all(spark):
    rng = random.Random(8)
    name = lambda: "".join(rng.choice("ABC ") for _ in range(rng.randint(1, 7)))
    companies = [(f"{n % 150:08d}", name()) for n in range(190)] + [("x", "ABCABC"), ("00000001", None)]
    accounts = [name() for _ in range(150)] + ["", "QQQQQQ", "ABCABC"]
    texts = sorted({*accounts, *(n for _, n in companies if n)})
    keyed = spark.createDataFrame([(t,) for t in texts], "t string").select("t", name_match.name_key(name_match.plain_name("t")))
    got = name_match.match_accounts(
        spark.createDataFrame([(a,) for a in accounts * 2], "account string"),
        spark.createDataFrame(companies, "cnpj_basico string, razao_social string"),
    )
    valid = [(c, n) for c, n in companies if c != "x" and n]
    assert {r["account"]: tuple(r)[1:] for r in got.collect()} == by_hand(accounts, valid, dict(map(tuple, keyed.collect())))


def test_keys(spark):
    cases = {
        " Padaria São João Ltda. ": "PADARIA SAO JOAO", "A.B.C. - Comércio  S/A ME": "ABC COMERCIO", "LTDA ME": "LTDA", "ME": "ME",
        "Ñandú\tÇa": "NANDU CA", "---": "", "straße 9": "STRASSE 9", "Some SA Name": "SOME SA NAME", "": "",
    }
    rows = spark.createDataFrame([(k,) for k in [*cases, None]], "t string").select("t", name_match.name_key(name_match.plain_name("t")))
    assert dict(map(tuple, rows.collect())) == cases | {None: None}


def test_neighbour_swaps_and_one_name_for_many(spark):
    companies = spark.range(2000).select(F.format_string("%08d", "id").alias("cnpj_basico"), F.lit("Mercado Central Ltda").alias("razao_social"))
    accounts = spark.createDataFrame([("MERCADO CENTRAL",), ("MERACDO CENTRAL",), ("MERADCO CENTRAL",), ("MERCADOCENTRAL",)], "account string")
    got = {r["account"]: tuple(r)[1:] for r in name_match.match_accounts(accounts, companies).collect()}
    assert got == {
        "MERCADO CENTRAL": (0, 2000, "00000000"), "MERACDO CENTRAL": (1, 2000, "00000000"),
        "MERADCO CENTRAL": (None, 0, None), "MERCADOCENTRAL": (1, 2000, "00000000"),
    }


def test_rests_of_names_are_not_gathered(spark):
    names = spark.createDataFrame([("PADARIA",), ("PADRIA",)], "key string")
    pairs = name_match.one_edit_pairs(names.withColumnRenamed("key", "wanted"), names)
    assert sorted(map(tuple, pairs.collect())) == [("PADARIA", "PADRIA"), ("PADRIA", "PADARIA")]
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
