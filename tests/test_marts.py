"""Marts on hand-built staged rows, checked against a brute-force count in Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from registrylake.operators import marts
from registrylake.plans import registry


def test_partner_turnover_matches_brute_force(spark):
    d = dt.date
    partners = [
        ("11111111", "PESSOA_FISICA", d(2020, 3, 1)),
        ("11111111", "PESSOA_FISICA", d(2020, 3, 1)),  # repeated row counts again
        ("11111111", "PESSOA_JURIDICA", d(2021, 1, 9)),
        ("11111111", "ESTRANGEIRO", None),  # no entry date: not an entry
        ("22222222", "ESTRANGEIRO", d(2020, 7, 7)),
        ("33333333", "PESSOA_FISICA", d(2019, 5, 5)),  # company not active
        ("44444444", "OUTROS", d(2020, 1, 1)),  # company not in the profile
        ("55555555", "PESSOA_FISICA", d(2022, 2, 2)),  # head offices disagree on size
    ]
    profile = [
        ("11111111", "MICRO_EMPRESA", "COMERCIO", True),
        ("11111111", "MICRO_EMPRESA", "COMERCIO", True),  # repeated head-office row
        ("22222222", None, "INDUSTRIA", True),
        ("33333333", "MICRO_EMPRESA", "COMERCIO", False),
        ("55555555", "MICRO_EMPRESA", "SAUDE", True),
        ("55555555", "DEMAIS_EMPRESAS", "SAUDE", True),
    ]
    p = spark.createDataFrame(partners, "cnpj_basico string, tipo_socio string, data_entrada_sociedade date")
    prof = spark.createDataFrame(
        profile, "cnpj_basico string, porte_empresa_desc string, setor_economico string, is_empresa_ativa boolean"
    )
    got = {
        (r["ano_entrada"], r["porte_empresa_desc"], r["setor_economico"]): (
            r["socios_entrantes"], r["pessoas_fisicas"], r["pessoas_juridicas"], r["estrangeiros"], r["empresas"]
        )
        for r in marts.partner_turnover(p, prof).collect()
    }

    groups = {(k, s, c) for k, s, c, active in profile if active}
    want_rows, want_companies = Counter(), {}
    for key, kind, day in partners:
        if day is None:
            continue
        for k, size, sector in groups:
            if k == key:
                g = (day.year, size, sector)
                n, pf, pj, est = want_rows.get(g, (0, 0, 0, 0))
                want_rows[g] = (
                    n + 1, pf + (kind == "PESSOA_FISICA"), pj + (kind == "PESSOA_JURIDICA"), est + (kind == "ESTRANGEIRO")
                )
                want_companies.setdefault(g, set()).add(key)
    want = {g: (*v, len(want_companies[g])) for g, v in want_rows.items()}
    assert got == want
    assert got[(2020, "MICRO_EMPRESA", "COMERCIO")] == (2, 2, 0, 0, 1)


def test_stored_models_follow_the_analysis_date_and_least_capital(spark, sf001, scratch):
    for as_of, least in (("2025-01-15", 10000), ("2027-06-30", 10**12)):
        out = f"{scratch}/{as_of}"
        report = {r["model"]: r["rows"] for r in registry.materialize_models(spark, sf001, out, as_of, least).collect()}
        dim = spark.read.parquet(f"{out}/dim_empresas")
        assert report["dim_empresas"] == dim.count() > 0
        assert {r[0].isoformat() for r in dim.select("data_processamento").distinct().collect()} == {as_of}
        assert (dim.filter("is_capital_significativo").count() > 0) == (least == 10000)
        wrong_age = dim.filter(f"anos_funcionamento <> {as_of[:4]} - year(data_inicio_atividade)")
        assert wrong_age.count() == 0
