"""Document building on hand-built registry rows, including odd ones."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from registrylake import schemas
from registrylake.operators import documents
from registrylake.plans import documents as jobs
from registrylake.sources.snapshot import read_tables


def frame(spark, table, rows):
    cols = schemas.RAW_COLUMNS[table]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, schemas.raw_schema(table))


def est_row(**kw):
    base = {"cnpj_basico": "12345678", "cnpj_ordem": "0001", "cnpj_dv": "95", "identificador_matriz_filial": "1",
            "situacao_cadastral": "02", "data_inicio_atividade": "20200131", "codigo_municipio": "3550308"}
    base.update(kw)
    return base


def tables(spark, est, emp=(), soc=(), simp=(), nat=(), mun=(), qual=()):
    return {
        "estabelecimento": frame(spark, "estabelecimento", est),
        "empresa": frame(spark, "empresa", emp),
        "socio": frame(spark, "socio", soc),
        "simples": frame(spark, "simples", simp),
        "natureza": frame(spark, "natureza", nat),
        "municipio": frame(spark, "municipio", mun),
        "qualificacao": frame(spark, "qualificacao", qual),
    }


def test_document_without_company_keeps_empty_fields(spark):
    t = tables(spark, [est_row(ddd1="11", fax="5550000", cnaes_secundarios="a,,b")])
    rec = documents.document_records(t).collect()[0]["doc"]
    assert rec["cnpj"] == "12345678000195"
    assert rec["razao_social"] == "" and rec["capital_social"] == "" and rec["porte_empresa"] == ""
    assert rec["situacao_cadastral"] == "Ativa" and rec["matriz_filial"] == "Matriz"
    assert rec["data_inicio_atividade"] == "2020-01-31"
    assert [tuple(p) for p in rec["telefones"]] == [("11", "", False), ("", "5550000", True)]
    assert rec["cnaes_secundarios"] == ["a", "", "b"]
    assert rec["QSA"] == []


def test_json_field_order_nulls_and_accents(spark):
    t = tables(
        spark,
        [est_row(cnpj_dv=None, situacao_cadastral=None, identificador_matriz_filial=None)],
        emp=[{"cnpj_basico": "12345678", "razao_social": "AÇÚCAR  LTDA", "natureza_juridica": "2062", "porte_empresa": "03"}],
        nat=[{"codigo": "2062", "descricao": "Sociedade Empresária Limitada"}],
    )
    row = documents.build_documents(t).collect()[0]
    doc = json.loads(row["json"])
    assert list(doc) == schemas.DOCUMENT_FIELDS
    assert doc["cnpj"] is None and doc["situacao_cadastral"] is None and doc["matriz_filial"] is None
    assert doc["razao_social"] == "AÇÚCAR LTDA"  # canonical form collapses whitespace
    assert "AÇÚCAR" in row["json"]  # accents are not escaped
    assert doc["porte_empresa"] == "Empresa de Pequeno Porte (EPP)"
    assert doc["natureza_juridica"] == "Sociedade Empresária Limitada"
    assert len(row["hash"]) == 16 and all(c in "0123456789abcdef" for c in row["hash"])


def test_partner_list_sorted_and_decoded(spark):
    soc = [
        {"cnpj_basico": "12345678", "identificador_socio": "2", "nome_socio": "ZÉ", "faixa_etaria": "8", "qualificacao_socio": "49"},
        {"cnpj_basico": "12345678", "identificador_socio": "1", "nome_socio": "ACME", "cnpj_cpf_socio": "11222333000181", "faixa_etaria": "0", "data_entrada_sociedade": "20200101"},
        {"cnpj_basico": "12345678", "identificador_socio": "4", "nome_socio": None, "faixa_etaria": None},
        {"cnpj_basico": None, "nome_socio": "SEM EMPRESA"},
    ]
    qual = [{"codigo": "49", "descricao": "Sócio-Administrador"}]
    t = tables(spark, [est_row()], soc=soc, qual=qual)
    nested = documents.nest_partners(t["socio"], t["qualificacao"]).collect()
    assert len(nested) == 1
    qsa = [tuple(p) for p in nested[0]["qsa"]]
    assert qsa == [
        ("", "", "", "", "4", ""),
        ("ACME", "11222333000181", "", "2020-01-01", "Pessoa Jurídica", "Não se aplica"),
        ("ZÉ", "", "Sócio-Administrador", "", "Pessoa Física", "71 a 80 anos"),
    ]


def test_repeated_company_rows_multiply_documents_partners_do_not(spark):
    emp = [{"cnpj_basico": "12345678", "razao_social": "A"}, {"cnpj_basico": "12345678", "razao_social": "B"}]
    soc = [{"cnpj_basico": "12345678", "nome_socio": f"P{i}"} for i in range(3)]
    t = tables(spark, [est_row()], emp=emp, soc=soc)
    assert documents.build_documents(t).count() == 2
    j = documents.join_registry(t).collect()
    assert {(r["natureza_descricao"], r["municipio_descricao"], r["opcao_simples"]) for r in j} == {(None, None, None)}
    assert sorted(r["razao_social"] for r in j) == ["A", "B"] and {r["socios"] for r in j} == {3}


def test_registry_join_describes_codes_and_keeps_every_establishment(spark):
    est = [est_row(), est_row(cnpj_ordem="0002", codigo_municipio="9"), est_row(cnpj_basico="99999999")]
    t = tables(
        spark, est, emp=[{"cnpj_basico": "12345678", "razao_social": "A", "natureza_juridica": "2062"}], soc=[{"cnpj_basico": "12345678"}] * 2,
        simp=[{"cnpj_basico": "12345678", "opcao_simples": "S"}], nat=[{"codigo": "2062", "descricao": "Limitada"}],
        mun=[{"codigo": "3550308", "descricao": "São Paulo"}],
    )
    assert sorted(map(tuple, documents.join_registry(t).collect())) == [
        ("12345678000195", "A", "Limitada", "São Paulo", "S", 2), ("12345678000295", "A", "Limitada", None, "S", 2),
        ("99999999000195", None, None, "São Paulo", None, 0),
    ]


def test_labels_and_dates(spark):
    t = tables(
        spark,
        [est_row(situacao_cadastral="2", data_situacao_cadastral="20230230"), est_row(situacao_cadastral="123", identificador_matriz_filial="7")],
        emp=[{"cnpj_basico": "12345678", "porte_empresa": "1"}],
    )
    labels = sorted(tuple(r)[3:] for r in documents.document_labels(t["estabelecimento"], t["empresa"]).collect())
    assert labels == [("123", "7", "1"), ("Ativa", "Matriz", "1")]
    d = documents.document_dates(t["estabelecimento"], t["simples"]).collect()
    assert sorted(r["data_situacao_cadastral"] for r in d) == ["", "2023-02-30"]


def test_lookup_equals_build_filtered(spark, sf001):
    t = read_tables(spark, sf001, jobs.DOCUMENT_TABLES)
    built = documents.build_documents(t)
    keys = built.select("cnpj").filter(F.col("cnpj").isNotNull()).limit(25)
    wanted = keys.union(spark.createDataFrame([("99999999000199",), ("bad",)], "cnpj string"))
    got = documents.lookup_documents(t, wanted)
    expected = built.join(keys.distinct(), "cnpj", "left_semi")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_prefix_documents_read_only_those_prefixes(spark, sf001):
    t = read_tables(spark, sf001, jobs.DOCUMENT_TABLES)
    some = documents.documents_for_prefix(t, ["07", "42"])
    expected = documents.build_documents(t).filter(F.col("cnpj_prefix").isin("07", "42"))
    assert some.exceptAll(expected).count() == 0 and expected.exceptAll(some).count() == 0
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "StartsWith" in plan


def test_flatten_documents(spark):
    soc = [{"cnpj_basico": "12345678", "nome_socio": n} for n in ["", "B", "C", "D", "E", "F", "G", "H", "I"]]
    t = tables(
        spark,
        [est_row(logradouro="RUA X", numero="10", complemento="", uf="SP", cep="01000000", ddd1="11", telefone1="5555", ddd2="", telefone2="", cnaes_secundarios="1,2")],
        soc=soc,
        mun=[{"codigo": "3550308", "descricao": "SAO PAULO"}],
    )
    row = documents.flatten_documents(documents.canonical(documents.document_records(t))).collect()[0]
    assert row["endereco"] == "RUA X, 10 · SAO PAULO / SP · 01000000"
    assert row["telefones"] == "11 5555"
    assert row["atividades_secundarias"] == "1, 2"
    assert row["total_socios"] == 9
    assert row["nomes_socios"] == "Sócio, B, C, D, E, F, G, H"


def test_normalize_whitespace_frame(spark):
    # made-up partner row with a tab, a no-break space and outer spaces
    t = frame(spark, "socio", [{"cnpj_basico": " 1 ", "nome_socio": "ANA\t  MARIA ", "cnpj_cpf_socio": ""}])
    row = documents.normalize_whitespace(t).collect()[0]
    assert row["cnpj_basico"] == "1" and row["nome_socio"] == "ANA MARIA" and row["cnpj_cpf_socio"] == ""
    assert row["faixa_etaria"] is None


def test_canonical_partner_lists_before_join_equal_normalising_whole_documents(spark):
    # Partner names that differ only in whitespace sort by their raw text, and the
    # canonical list keeps that order; normalising lists per company must match
    # normalising each finished document.
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    t = read_tables(spark, root, jobs.DOCUMENT_TABLES)
    soc = frame(spark, "socio", [
        {"cnpj_basico": "12345678", "nome_socio": "  ANA\tSILVA", "identificador_socio": "2"},
        {"cnpj_basico": "12345678", "nome_socio": "ANA SILVA ", "identificador_socio": "2"},
        {"cnpj_basico": "12345678", "nome_socio": " BRUNO", "identificador_socio": "1"},
    ])
    est = frame(spark, "estabelecimento", [est_row(), est_row(cnpj_ordem="0002", nome_fantasia=" LOJA  2 ")])
    hand = tables(spark, [], soc=[])
    hand["socio"], hand["estabelecimento"] = soc, est
    for case in (t, hand):
        per_company = documents.build_documents(case)
        per_document = documents.publishable(documents.document_records(case))
        assert per_company.exceptAll(per_document).count() == 0
        assert per_document.exceptAll(per_company).count() == 0


def test_company_with_most_establishments_is_split_over_tasks(spark):
    """70% of the establishments belong to one company; others have repeated, missing or NULL keys."""
    est = [est_row(cnpj_basico="00000001" if i % 10 < 7 else f"{i % 50:08d}", cnpj_ordem=f"{i:04d}", logradouro=f"rua {i * 7919}") for i in range(4000)]
    est.append(est_row(cnpj_basico=None))
    emp = [{"cnpj_basico": f"{i:08d}", "razao_social": f"E{i}"} for i in range(1, 40)] + [
        {"cnpj_basico": "00000009", "razao_social": "again"}, {"cnpj_basico": None, "razao_social": "none"}]
    simp = [{"cnpj_basico": f"{i:08d}", "opcao_simples": "S"} for i in range(30, 50)] + [{"cnpj_basico": None, "opcao_simples": "N"}]
    t = tables(spark, est, emp=emp, simp=simp, soc=[{"cnpj_basico": "00000001", "nome_socio": "A"}] * 2)
    t["estabelecimento"] = t["estabelecimento"].repartition(16)
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        built = documents.join_registry(t)
        rows = built.collect()
        assert "skew=true" in built._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in small:
            spark.conf.unset(key)
    names, options = {}, {r["cnpj_basico"] for r in simp if r["cnpj_basico"]}
    for r in emp:
        names.setdefault(r["cnpj_basico"], []).append(r["razao_social"])
    want = []
    for e in est:
        key = e["cnpj_basico"]
        for name in names.get(key, [None]) if key else [None]:
            cnpj = key + e["cnpj_ordem"] + e["cnpj_dv"] if key else None
            want.append((cnpj, name, "S" if key in options else None, 2 if key == "00000001" else 0))
    got = [(r["cnpj"], r["razao_social"], r["opcao_simples"], r["socios"]) for r in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
