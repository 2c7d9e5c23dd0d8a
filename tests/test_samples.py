"""Samples of establishment keys against a plain sort by digest; keys are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest

from registrylake.operators import registry_stats

SCHEMA = "cnpj_basico string, cnpj_ordem string, cnpj_dv string"


def company(n):
    return f"{n:08d}"


def in_order(keys, seed):
    return sorted(set(keys), key=lambda k: hashlib.md5(f"{seed}{k}".encode()).hexdigest())


@pytest.fixture(scope="module")
def establishments(spark):
    rows = [(company(n), "0001", "00") for n in range(200)] * 2 + [(company(3), None, "00"), (None, "0001", "00")]
    return spark.createDataFrame(rows, SCHEMA)


def test_sample_is_the_first_of_all_keys(establishments):
    got = [r["cnpj"] for r in registry_stats.sample_keys(establishments, 7, "x").collect()]
    assert got == in_order((f"{company(n)}000100" for n in range(200)), "x")[:7]


@pytest.mark.parametrize("taxed, partnered", [([5, 90], [17, 18]), ([5], [5]), ([], [44]), ([999], [])])
def test_coverage_comes_first(spark, establishments, taxed, partnered):
    child = lambda ns: spark.createDataFrame([(company(n),) for n in ns for _ in range(3)] + [(None,)], "cnpj_basico string")
    got = [tuple(r) for r in registry_stats.coverage_sample(establishments, child(taxed), child(partnered), 6, "x").collect()]
    keys = in_order((f"{company(n)}000100" for n in range(200)), "x")
    priority = dict.fromkeys(keys, 3)
    for level, wanted in ((2, partnered), (1, taxed)):
        covered = [k for k in keys if int(k[:8]) in wanted]
        if covered:
            priority[covered[0]] = level
    assert got == sorted(priority.items(), key=lambda item: (item[1], keys.index(item[0])))[:6]
