"""Successors of closed companies against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import random

from registrylake.operators import successors


def test_successors_equal_all_pairs(spark):
    rng = random.Random(5)
    day = lambda: dt.date(2010, 1, 1) + dt.timedelta(rng.randint(0, 2500))
    keys = [f"{i:08d}" for i in range(60)]
    heads = [(k, kind, rng.choice(["BAIXADA", "ATIVA"]), rng.choice([None, day()]), rng.choice([None, day(), day()]))
             for k in keys for kind in ["MATRIZ", "MATRIZ", "FILIAL"]]
    heads += [("90000000", "MATRIZ", "BAIXADA", dt.date(2015, 1, 1), None), ("90000001", "MATRIZ", "ATIVA", None, dt.date(2016, 1, 1)),
              ("90000002", "MATRIZ", "ATIVA", None, dt.date(2016, 1, 2)), ("90000003", "MATRIZ", "ATIVA", None, dt.date(2014, 1, 1))]
    people = [(rng.choice(keys), "2", f"Person {rng.randint(0, 9)}", "***000**") for _ in range(150)]
    people += [(f"9000000{i}", "2", name, "***111**") for i in range(4) for name in ("Ana  Luz", "ANA LUZ", "Rui")]
    people += [(k, "1", "Firm", "1") for k in keys]  # corporate partners do not count

    closed, opened, partners = {}, {}, {}
    for key, kind, status, changed, start in heads:
        if kind == "MATRIZ":
            if status == "BAIXADA" and changed:
                closed[key] = max(changed, closed.get(key, changed))
            if start:
                opened[key] = min(start, opened.get(key, start))
    for key, kind, name, _ in people:
        if kind == "2":
            partners.setdefault(key, set()).add(" ".join(name.upper().split()))
    want = {
        (a, b, closed[a], opened[b], len(partners[a] & partners[b]))
        for a in closed for b in opened
        if a != b and partners.get(a, set()) & partners.get(b, set()) and abs((closed[a] - opened[b]).days) <= 365
    }
    staged = spark.createDataFrame(
        heads + heads[:20], "cnpj_basico string, tipo_estabelecimento string, situacao_cadastral_desc string, data_situacao_cadastral date, data_inicio_atividade date"
    )
    socio = spark.createDataFrame(people, "cnpj_basico string, identificador_socio string, nome_socio string, cnpj_cpf_socio string")
    rows = [tuple(r) for r in successors.successor_companies(staged, socio).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want
    assert {b for a, b, *_ in want if a == "90000000"} == {"90000001", "90000003"}
