"""Prospects rated by customer lists of different kinds; companies are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.ml import PipelineModel

from registrylake.operators import lookalikes
from registrylake.plans import registry

PROFILE = (
    "cnpj_basico string, is_empresa_ativa boolean, porte_empresa_desc string, capital_social_valor double, setor_economico string, regiao string, "
    "regime_tributario_atual string, anos_funcionamento int, is_tech_sector boolean, is_capital boolean, email_clean string, telefone1_formatado string"
)
OWNERSHIP = "cnpj_basico string, total_socios long, tem_participacao_estrangeira boolean, tem_participacao_corporativa boolean"


def companies(rng):
    for i in range(1200):
        yield (f"{i:08d}", i % 50 > 0, rng.choice(["MICRO", "PEQUENA", None]), rng.choice([None, 0.0, 900.0, 50_000.0, 2e6]), rng.choice(["COMERCIO", "SAUDE", None]),
               rng.choice(["SUL", "NORTE"]), rng.choice(["SIMPLES", None]), rng.choice([None, 0, 4, 30]), rng.random() < 0.5, rng.random() < 0.5, rng.choice([None, "a@b.example"]), None)


@pytest.mark.parametrize("kind", [lambda r: r[2] == "PEQUENA" and (r[3] or 0) >= 50_000, lambda r: r[4] == "SAUDE" and r[5] == "SUL"])
def test_what_customers_share_ranks_first(spark, scratch, kind):
    rows = list(companies(random.Random(1)))
    profile = spark.createDataFrame(rows + rows[:30], PROFILE)
    ownership = spark.createDataFrame([(r[0], 3, False, True) for r in rows[::3]], OWNERSHIP)
    listed = [(r[0],) for r in rows if kind(r) and int(r[0]) % 2 == 0]
    customers = spark.createDataFrame([*listed, *listed, ("no company",)], "cnpj_basico string")
    rated = registry.rate_prospects(profile, ownership, customers, scratch).collect()
    got = {r["cnpj_basico"]: r["likeness"] for r in rated}
    others = {r[0]: kind(r) for r in rows if r[1] and (r[0],) not in listed}
    assert len(rated) == len(got) and set(got) == set(others)
    assert all(0 <= x <= 1 for x in got.values())
    alike, unlike = ([got[k] for k, is_kind in others.items() if is_kind == side] for side in (True, False))
    right = sum((a > b) + (a == b) / 2 for a in alike for b in unlike)
    assert right >= 0.9 * len(alike) * len(unlike)

    stored = lookalikes.score_prospects(PipelineModel.load(f"{scratch}/model"), lookalikes.company_traits(profile, ownership), customers)
    assert {r["cnpj_basico"]: pytest.approx(r["likeness"]) for r in stored.collect()} == got


def test_a_list_without_active_companies_is_refused(spark):
    traits = lookalikes.company_traits(spark.createDataFrame(list(companies(random.Random(1))), PROFILE), spark.createDataFrame([], OWNERSHIP))
    with pytest.raises(ValueError, match="no customer"):
        lookalikes.train_likeness(traits, spark.createDataFrame([("00000000",)], "cnpj_basico string"))
