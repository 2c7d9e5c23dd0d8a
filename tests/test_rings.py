"""Ownership rings against a search from every company; companies are made up for the tests."""

from __future__ import annotations

import random

import pytest

from registrylake.operators import rings


def by_hand(edges):
    """Component of every node in a ring, by following edges from each node."""
    following: dict[str, set[str]] = {}
    for a, b in edges:
        if a != b:
            following.setdefault(a, set()).add(b)
    reach = {}
    for start in {n for e in edges for n in e}:
        seen, agenda = set(), [start]
        while agenda:
            for n in following.get(agenda.pop(), ()):
                if n not in seen:
                    seen.add(n)
                    agenda.append(n)
        reach[start] = seen
    out = {}
    for node, seen in reach.items():
        ring = {n for n in seen if node in reach[n]}
        if len(ring) > 1:
            out[node] = (min(ring), len(ring))
    return out


def found(spark, edges):
    got = rings.strong_components(spark.createDataFrame(edges, "owner string, owned string"))
    return {r["node"]: (r["component"], r["members"]) for r in got.collect()}


def name(n):
    return f"{n:05d}"


@pytest.mark.parametrize("nodes, count", [(12, 20), (40, 60)])
def test_random_graphs(spark, nodes, count):
    rng = random.Random(nodes + count)
    edges = [(name(rng.randrange(nodes)), name(rng.randrange(nodes))) for _ in range(count)]
    assert found(spark, edges) == by_hand(edges)


def test_long_ring_with_chains(spark):
    ring = list(range(40))
    random.Random(1).shuffle(ring)
    edges = list(zip(ring, ring[1:] + ring[:1]))
    edges += [(1000 + n, 1001 + n) for n in range(12)] + [(1012, ring[0]), (ring[5], 2000)] + [(2000 + n, 2001 + n) for n in range(12)]
    edges += [(3000, 3001), (3001, 3000), (3001, ring[9])]
    got = found(spark, [(name(a), name(b)) for a, b in edges])
    assert got == {name(n): ("00000", 40) for n in ring} | {"03000": ("03000", 2), "03001": ("03000", 2)}


def test_partner_rows(spark):
    rows = [
        ("00000001", "1", "00000002000100"), ("00000002", "1", " 00000001000100 "), ("00000003", "1", "00000001000100"),
        ("00000004", "1", "00000004000100"), ("00000005", "2", "00000006000100"), ("00000006", "1", "00000005000100"), (None, "1", None),
    ]
    socio = spark.createDataFrame(rows, "cnpj_basico string, identificador_socio string, cnpj_cpf_socio string")
    assert sorted(map(tuple, rings.circular_ownership(socio).collect())) == [("00000001", "00000001", 2), ("00000002", "00000001", 2)]
    assert rings.circular_ownership(socio.limit(0)).collect() == []


def test_tables_of_large_graphs_are_not_gathered(spark, monkeypatch):
    monkeypatch.setattr(rings, "SENT_EDGES", 1)
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("e", "a")], "owner string, owned string")
    found = rings.strong_components(edges)
    assert sorted(map(tuple, found.collect())) == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3)]
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
