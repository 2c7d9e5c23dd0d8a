"""Ownership graphs against brute force on built rows, and sketches against exact counts."""

from __future__ import annotations

import math
from collections import defaultdict, deque
from decimal import Decimal

from pyspark.sql import functions as F

from registrylake import schemas
from registrylake.operators import graph, sketches
from registrylake.operators.marts import round_ratio
from registrylake.plans import models
from registrylake.sources.snapshot import read_table


def socio(spark, rows):
    cols = schemas.RAW_COLUMNS["socio"]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schemas.raw_schema("socio"))


def corp(owner8, owned, pad=""):
    return {"cnpj_basico": owned, "identificador_socio": "1", "cnpj_cpf_socio": f"{pad}{owner8}000100{pad}"}


EDGES = [
    ("10000000", "20000000"), ("20000000", "30000000"), ("30000000", "40000000"),  # chain
    ("10000000", "40000000"),                                                    # shortcut
    ("50000000", "60000000"), ("60000000", "50000000"),                          # cycle
    ("60000000", "70000000"),                                                    # reachable only from cycle
    ("80000000", "90000000"), ("11000000", "90000000"),                          # two roots
]


def graph_rows():
    rows = [corp(a, b) for a, b in EDGES]
    rows.append(corp("20000000", "30000000", pad=" "))        # repeat with padding
    rows.append(corp("12000000", "12000000"))                 # self edge
    rows.append({"cnpj_basico": "13000000", "identificador_socio": "1", "cnpj_cpf_socio": "123"})
    rows.append({"cnpj_basico": "13000000", "identificador_socio": "2", "cnpj_cpf_socio": "14000000000100"})
    rows.append({"cnpj_basico": None, "identificador_socio": "1", "cnpj_cpf_socio": "15000000000100"})
    return rows


def test_company_groups_brute_force(spark):
    got = {r["cnpj_basico"]: (r["group_id"], r["group_size"]) for r in graph.company_groups(socio(spark, graph_rows())).collect()}
    adj = defaultdict(set)
    for a, b in EDGES:
        adj[a].add(b)
        adj[b].add(a)
    expected = {}
    seen = set()
    for start in adj:
        if start in seen:
            continue
        comp, todo = set(), [start]
        while todo:
            n = todo.pop()
            if n not in comp:
                comp.add(n)
                todo.extend(adj[n])
        seen |= comp
        for n in comp:
            expected[n] = (min(comp), len(comp))
    assert got == expected


def test_ultimate_owners_brute_force(spark):
    got = {(r["cnpj_basico"], r["owner_basico"]): r["depth"] for r in graph.ultimate_owners(socio(spark, graph_rows())).collect()}
    out = defaultdict(set)
    owned = set()
    for a, b in EDGES:
        out[a].add(b)
        owned.add(b)
    roots = [n for n in out if n not in owned]
    expected = {}
    for r in roots:
        dist = {r: 0}
        q = deque([r])
        while q:
            n = q.popleft()
            for m in out[n]:
                if m not in dist:
                    dist[m] = dist[n] + 1
                    q.append(m)
        for n, d in dist.items():
            if n != r:
                expected[(n, r)] = d
    assert got == expected
    assert got[("40000000", "10000000")] == 1
    assert not any(k[0] == "70000000" for k in got)


def test_ultimate_owners_long_chain_with_branches(spark):
    # A 40-level chain, longer than the number of levels kept before compaction, with a
    # second root joining halfway and a back edge that closes a loop inside the chain.
    chain = [f"{20000000 + i}" for i in range(41)]
    edges = list(zip(chain, chain[1:])) + [("99999999", chain[20]), (chain[30], chain[25])]
    got = {(r["cnpj_basico"], r["owner_basico"]): r["depth"] for r in graph.ultimate_owners(socio(spark, [corp(a, b) for a, b in edges])).collect()}
    expected = {(chain[i], chain[0]): i for i in range(1, 41)}
    expected.update({(chain[i], "99999999"): i - 19 for i in range(20, 41)})
    assert got == expected


def test_shared_partners(spark):
    # made-up individual partners; masked documents as the registry publishes them
    rows = [
        {"cnpj_basico": "10000000", "identificador_socio": "2", "nome_socio": "Ana  Silva", "cnpj_cpf_socio": "***111111**"},
        {"cnpj_basico": "20000000", "identificador_socio": "2", "nome_socio": "ANA SILVA ", "cnpj_cpf_socio": " ***111111**"},
        {"cnpj_basico": "20000000", "identificador_socio": "2", "nome_socio": "ANA SILVA", "cnpj_cpf_socio": "***111111**"},
        {"cnpj_basico": "10000000", "identificador_socio": "2", "nome_socio": "JOÃO", "cnpj_cpf_socio": "***222222**"},
        {"cnpj_basico": "20000000", "identificador_socio": "2", "nome_socio": "JOAO", "cnpj_cpf_socio": "***222222**"},
        {"cnpj_basico": "30000000", "identificador_socio": "2", "nome_socio": "JOÃO", "cnpj_cpf_socio": "***222222**"},
        {"cnpj_basico": "30000000", "identificador_socio": "2", "nome_socio": "ANA SILVA", "cnpj_cpf_socio": "***111111**"},
        {"cnpj_basico": "40000000", "identificador_socio": "1", "nome_socio": "ANA SILVA", "cnpj_cpf_socio": "***111111**"},
        {"cnpj_basico": "50000000", "identificador_socio": "2", "nome_socio": "", "cnpj_cpf_socio": "***111111**"},
    ]
    got = {(r["basico_a"], r["basico_b"]): r["shared"] for r in graph.shared_partners(socio(spark, rows)).collect()}
    assert got == {("10000000", "20000000"): 1, ("10000000", "30000000"): 2, ("20000000", "30000000"): 1}


def test_approx_distinct_partners_within_bounds(spark, sf01):
    est = read_table(spark, sf01, "estabelecimento")
    soc = read_table(spark, sf01, "socio")
    approx = {r["uf"]: r["partners"] for r in sketches.approx_distinct_partners_by_state(est, soc).collect()}
    uf = F.upper(F.trim("uf"))
    presence = est.select(uf.alias("uf"), "cnpj_basico").filter("uf is not null and uf <> ''").distinct()
    ids = soc.filter("nome_socio is not null and nome_socio <> ''").select(
        "cnpj_basico", F.upper(F.trim("nome_socio")).alias("n"), F.trim("cnpj_cpf_socio").alias("d")
    )
    exact = {
        r["uf"]: r["c"]
        for r in presence.join(ids, "cnpj_basico").groupBy("uf").agg(F.count_distinct("n", F.coalesce("d", F.lit("\u0001"))).alias("c")).collect()
    }
    assert set(approx) == set(exact)
    for k, v in exact.items():
        if v < 100:
            assert approx[k] == v
        else:
            assert abs(approx[k] - v) <= 0.05 * v


def test_approx_quantiles_rank_bound(spark, sf01):
    prof = models.Staged(spark, sf01).profile()
    got = sketches.approx_capital_quantiles(prof).collect()
    values = defaultdict(list)
    for r in prof.filter("is_empresa_ativa and capital_social_valor is not null").select("setor_economico", "capital_social_valor").collect():
        values[r[0]].append(float(r[1]))
    assert {r["setor_economico"] for r in got} == set(values)
    for r in got:
        vs = sorted(values[r["setor_economico"]])
        n = len(vs)
        assert r["n"] == n
        for q, name in zip(sketches.QUANTILES, ["p10", "p25", "p50", "p75", "p90"]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == r[name]]
            assert ranks and any(abs(k - target) <= 0.01 * n + 1 for k in ranks)


def test_top_activities_thresholds(spark, sf01):
    est = read_table(spark, sf01, "estabelecimento")
    got = {r["cnae_principal"]: r["establishments"] for r in sketches.top_activities(est).collect()}
    counts = {r[0]: r[1] for r in est.filter("cnae_principal is not null").groupBy("cnae_principal").count().collect()}
    n = sum(counts.values())
    for code, c in counts.items():
        if c > 0.01 * n:
            assert code in got and abs(got[code] - c) <= 0.001 * n
    for code in got:
        assert counts[code] > 0.005 * n


def test_decimal_rounding_helper(spark):
    df = spark.createDataFrame([(1005, 1000), (-1005, 1000), (1, 3), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [1.01, -1.01, 0.33, None]
    assert Decimal("1.01") == Decimal(str(got[0]))
