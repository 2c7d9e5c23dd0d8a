"""Streaming jobs resume without double counting; the closure model beats chance on a
planted signal; the quality report counts values, not rows."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from registrylake import schemas
from registrylake.operators import quality, risk, staging
from registrylake.sources.snapshot import read_table, read_tables


def copy_table(src_dir, name, dst_dir, new_name=None):
    os.makedirs(dst_dir, exist_ok=True)
    shutil.copy(os.path.join(src_dir, f"{name}.parquet"), os.path.join(dst_dir, f"{new_name or name}.parquet"))


def batch_counts(spark, root):
    est = read_table(spark, root, "estabelecimento")
    staged = staging.stage_establishments(est)
    return {r[0]: r[1] for r in staged.groupBy("situacao_cadastral_desc").count().collect()}


def test_closure_model_learns_planted_signal(spark):
    rows = []
    for i in range(600):
        closed = i % 2 == 0
        rows.append({
            "cnpj_completo": f"{i:08d}000100",
            "porte_empresa_desc": "MICRO_EMPRESA" if closed else "DEMAIS_EMPRESAS",
            "setor_economico": "COMERCIO", "regiao": "SUL", "regime_tributario_atual": "REGIME_NORMAL",
            "tipo_estabelecimento": "MATRIZ",
            "log_capital": 1.0 if closed else 12.0, "anos_funcionamento": float(i % 7),
            "total_socios": 1.0, "socios_pessoa_juridica": 0.0, "is_tech": 0.0,
            "has_email": 0.0 if closed else 1.0, "has_phone": 1.0,
            "label": 1.0 if closed else 0.0,
        })
    features = spark.createDataFrame(rows)
    scored, auc = risk.closure_risk(features)
    assert auc > 0.9
    assert scored.count() == 300
    assert scored.agg(F.max("closure_probability")).first()[0] < 0.5


def test_quality_report_counts(spark, scratch):
    def frame(table, rows):
        cols = schemas.RAW_COLUMNS[table]
        return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schemas.raw_schema(table))

    raw = {
        "empresa": frame("empresa", [{"cnpj_basico": "12345678"}, {"cnpj_basico": "12345678"}, {"cnpj_basico": "12345678"}, {"cnpj_basico": None}, {"cnpj_basico": "1234567"}, {"cnpj_basico": "1234567"}]),
        "estabelecimento": frame("estabelecimento", [{"cnpj_basico": "12345678", "cnpj_ordem": "0001", "cnpj_dv": None}, {"cnpj_basico": None}]),
        "socio": frame("socio", []),
        "simples": frame("simples", [{"cnpj_basico": None}]),
    }
    for t in schemas.LOOKUP_TABLES:
        raw[t] = frame(t, [{"codigo": "01"}, {"codigo": "01"}, {"codigo": None}])
    store = os.path.join(scratch, "failures")
    got = {r["test_name"]: r["failures"] for r in quality.quality_report(raw, store).collect()}
    assert len(got) == 20
    assert got["not_null_empresa_cnpj_basico"] == 1
    assert got["unique_empresa_cnpj_basico"] == 2  # two values repeat, counted once each
    assert got["unique_stg_empresas_cnpj_basico"] == 1
    assert got["not_null_stg_estabelecimentos_cnpj_completo"] == 0  # the NULL part fails the key rule first
    assert got["not_null_simples_cnpj_basico"] == 1 and got["not_null_socio_cnpj_basico"] == 0
    assert got["unique_cnae_codigo"] == 1 and got["not_null_pais_codigo"] == 1
    stored = spark.read.parquet(os.path.join(store, "test_name=unique_empresa_cnpj_basico")).collect()
    assert sorted((r["failing_row"], r["occurrences"]) for r in stored) == [
        ('{"cnpj_basico":"1234567"}', 2), ('{"cnpj_basico":"12345678"}', 3),
    ]
    assert spark.read.parquet(os.path.join(store, "test_name=not_null_simples_cnpj_basico")).count() == 1
    # the one-pass counts without a store agree test by test
    one_pass = {r["test_name"]: r["failures"] for r in quality.quality_report(raw).collect()}
    assert one_pass == got


def test_quality_report_one_pass_equals_stored_on_odd_tables(spark, scratch):
    raw = read_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), schemas.RAW_TABLES)
    stored = quality.quality_report(raw, os.path.join(scratch, "failures")).collect()
    assert sorted(quality.quality_report(raw).collect()) == sorted(stored)
