"""The growth model learns and predicts from the past alone."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from registrylake.operators import growth, staging
from registrylake.sources.snapshot import read_tables

TABLES = ["estabelecimento", "empresa", "socio", "simples", "cnae", "municipio"]


def features(tables, years):
    return growth.growth_features(
        years, staging.stage_establishments(tables["estabelecimento"]), staging.stage_companies(tables["empresa"]),
        staging.stage_partners(tables["socio"]), staging.stage_tax_regime(tables["simples"]),
        staging.stage_activities(tables["cnae"]), staging.stage_municipalities(tables["municipio"]),
    )


def later(column):
    return F.coalesce(F.col(column) >= "20240101", F.lit(False))


def test_later_data_changes_nothing(spark, sf001):
    tables = read_tables(spark, sf001, TABLES)
    est = tables["estabelecimento"].filter(~F.coalesce(F.col("data_inicio_atividade") >= "2024", F.lit(False)))
    changed = tables | {
        "estabelecimento": est.withColumn("situacao_cadastral", F.when(later("data_situacao_cadastral"), "08").otherwise(F.col("situacao_cadastral"))),
        "socio": tables["socio"].filter(~later("data_entrada_sociedade")),
        "simples": tables["simples"].withColumn("opcao_simples", F.when(later("data_opcao_simples"), "N").otherwise(F.col("opcao_simples"))),
    }
    before, after = (features(t, [2022, 2023, 2024]).cache() for t in (tables, changed))
    inputs = ["cnpj_basico", "year", *growth.CATEGORICAL, *growth.NUMERIC]
    assert before.count() > 1000
    assert before.select(inputs).exceptAll(after.select(inputs)).isEmpty() and before.count() == after.count()
    past = "year < 2024"
    assert before.filter(past).select("cnpj_basico", "year", "grew").exceptAll(after.filter(past).select("cnpj_basico", "year", "grew")).isEmpty()


def test_features_by_hand(spark, sf001):
    tables = read_tables(spark, sf001, TABLES)
    rows = [
        ("11111111", "0001", "20100101", "02", "20100101", "SP"), ("11111111", "0002", "20230601", "08", "20231001", "RJ"),
        ("11111111", "0003", "20240601", "02", "20240601", "RJ"), ("11111111", "0004", "20210301", "08", "20240301", "SP"),
        ("22222222", "0001", "20240101", "02", None, "SP"), ("33333333", "0001", None, "02", None, "SP"),
    ]
    columns = ["cnpj_basico", "cnpj_ordem", "data_inicio_atividade", "situacao_cadastral", "data_situacao_cadastral", "uf"]
    made = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).withColumn("cnpj_dv", F.lit("00"))
    empty = {t: tables[t].limit(0) for t in TABLES}
    got = features(empty | {"estabelecimento": empty["estabelecimento"].unionByName(made, allowMissingColumns=True)}, [2024]).collect()
    assert [(r["cnpj_basico"], r["grew"]) for r in got] == [("11111111", True)]
    (row,) = got
    assert row["closed_share"] == pytest.approx(1 / 3) and row["several_states"] == 1.0
    assert row["log_opened"] == pytest.approx(1.0986, abs=1e-3) and row["opened_last_year"] == pytest.approx(0.6931, abs=1e-3)
    assert row["log_partners"] == row["log_capital"] == row["in_simples"] == 0.0


def test_ranks_the_next_year_and_can_be_stored(spark, sf01, scratch):
    known = features(read_tables(spark, sf01, TABLES), [2021, 2022, 2023, 2024]).cache()
    model = growth.train_growth(known.filter("year < 2024"))
    scored = growth.score_growth(model, known.filter("year = 2024")).cache()
    report = growth.ranking_report(scored).first()
    assert report["ranked_rightly"] > 0.7
    assert 0.5 < report["mean_probability"] / report["share_grew"] < 2
    model.write().save(f"{scratch}/model")
    again = growth.score_growth(PipelineModel.load(f"{scratch}/model"), known.filter("year = 2024"))
    total = lambda df: df.agg(F.sum("probability")).first()[0]
    assert total(again) == pytest.approx(total(scored))
