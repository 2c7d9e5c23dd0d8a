"""Group shares, partner portfolios and survival curves against plain Python over whole tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from registrylake.plans import models, registry


@pytest.fixture(params=["sf0.001", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def as_date(value):
    for form, length in (("%Y%m%d", 8), ("%Y-%m-%d", 10)):
        try:
            if value and len(value) == length:
                return dt.datetime.strptime(value, form).date()
        except ValueError:
            pass
    return None


def active(spark, root):
    return [r for r in models.company_profile(spark, root).collect() if r["is_empresa_ativa"]]


def test_market_concentration(spark, root):
    groups = {r["cnpj_basico"]: r["group_id"] for r in registry.company_groups(spark, root).collect()}
    states = defaultdict(set)
    for r in active(spark, root):
        states[(r["uf"] or "").strip(" ") or None].add(r["cnpj_basico"])
    want = []
    for uf, companies in states.items():
        held = defaultdict(int)
        for c in companies & set(groups):
            held[groups[c]] += 1
        total = 0
        for position, (group, n) in enumerate(sorted(held.items(), key=lambda g: (-g[1], g[0])), 1):
            total += n
            want.append((uf, group, n, len(companies), n / len(companies), position, total / len(companies)))
    got = [tuple(r) for r in registry.market_concentration_by_state(spark, root).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and want


def test_partner_portfolios(spark, root):
    running = {r["cnpj_basico"] for r in active(spark, root)}
    held, since = defaultdict(set), {}
    for r in spark.read.parquet(f"{root}/socio.parquet").collect():
        company, name, doc = r["cnpj_basico"] or "", r["nome_socio"], (r["cnpj_cpf_socio"] or "").strip(" ")
        name = " ".join((name or "").split()).upper()
        if r["identificador_socio"] == "2" and len(company) == 8 and company.isdigit() and name and doc:
            held[name, doc].add(company)
            entry = as_date(r["data_entrada_sociedade"])
            if entry:
                since[name, doc] = min(entry, since.get((name, doc), entry))
    want = [(*k, len(v), len(v & running), sorted(v), since.get(k)) for k, v in held.items()]
    got = [tuple(r) for r in registry.partner_portfolios(spark, root).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and want


def test_business_survival(spark, root):
    today = dt.date(2025, 1, 15)
    sectors = {str(r["cnae_codigo"]): r["setor_economico"] for r in models.stage_activities(spark, root).collect()}
    lives = defaultdict(list)
    for r in {tuple(r): r for r in spark.read.parquet(f"{root}/estabelecimento.parquet").collect()}.values():
        start, end = as_date(r["data_inicio_atividade"]), as_date(r["data_situacao_cadastral"])
        closed = r["situacao_cadastral"] in ("08", "8")
        if not start or start > today or (closed and (not end or end < start)):
            continue
        closed = closed and end <= today
        end = end if closed else today
        age = end.year - start.year - ((end.month, end.day) < (start.month, start.day))
        lives[sectors.get(r["cnae_principal"])].append((age, closed))
    want = {}
    for sector, rows in lives.items():
        share = 1.0
        for year in range(max(a for a, _ in rows) + 1):
            at_risk, closures = sum(a >= year for a, _ in rows), sum(a == year and c for a, c in rows)
            share *= 1 - closures / at_risk
            want[sector, year] = (at_risk, closures, pytest.approx(share, abs=1e-12))
    got = {(r["setor_economico"], r["year"]): (r["at_risk"], r["closures"], r["survival"]) for r in registry.business_survival(spark, root).collect()}
    assert got == want
