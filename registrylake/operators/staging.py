"""Staging: clean and type the raw registry tables for the analytical models.

Each function is a narrow projection plus a key filter, so Catalyst fuses it into the
scan's whole-stage-codegen span; nothing here shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrylake import rules
from registrylake.functions import codes, dates, keys, text


def _run_ts(run_ts) -> Column:
    if run_ts is None:
        return F.current_timestamp()
    if isinstance(run_ts, str):
        return F.lit(run_ts).cast("timestamp")
    if isinstance(run_ts, dt.datetime):
        return F.lit(run_ts).cast("timestamp")
    return run_ts


def key_rule(table: str) -> Column:
    """Key-format rule that the staged models apply to ``table`` before use."""
    if table == "estabelecimento":
        return keys.valid_establishment_key()
    if table in ("empresa", "socio", "simples"):
        return keys.valid_company_key("cnpj_basico")
    return keys.valid_lookup_code("codigo")


def filter_valid_keys(df: DataFrame, table: str) -> DataFrame:
    """Rows of raw ``table`` that pass its key-format rule. Nothing is trimmed first."""
    return df.filter(key_rule(table))


def key_filter_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: all rows and rows passing the key rule. One aggregate per table over
    a pruned scan of the key columns only; the union is ten single-row results."""
    parts = []
    for name, df in tables.items():
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows_in"),
                F.count_if(key_rule(name)).alias("rows_kept"),
            ).select(F.lit(name).alias("table_name"), "rows_in", "rows_kept")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage_companies(empresa: DataFrame, run_ts=None) -> DataFrame:
    """Companies: normalised name, integer codes, parsed share capital, size label."""
    return filter_valid_keys(empresa, "empresa").select(
        F.col("cnpj_basico"),
        text.clean_upper("razao_social").alias("razao_social_clean"),
        F.col("razao_social").alias("razao_social_raw"),
        codes.to_int("natureza_juridica").alias("natureza_juridica_codigo"),
        codes.to_int("qualificacao_responsavel").alias("qualificacao_responsavel_codigo"),
        codes.parse_money("capital_social").alias("capital_social_valor"),
        codes.decode("porte_empresa", rules.MODEL_SIZE, rules.MODEL_SIZE_ELSE).alias("porte_empresa_desc"),
        F.col("porte_empresa").alias("porte_empresa_codigo"),
        codes.to_int("ente_federativo").alias("ente_federativo_codigo"),
        _run_ts(run_ts).alias("processed_at"),
    )


def _phone(ddd: str, number: str) -> Column:
    return F.concat_ws("-", F.col(ddd), F.col(number))


def stage_establishments(estabelecimento: DataFrame, run_ts=None) -> DataFrame:
    """Establishments: full key, type and status labels, parsed dates, cleaned address and
    e-mail, formatted phones."""
    return filter_valid_keys(estabelecimento, "estabelecimento").select(
        "cnpj_basico",
        "cnpj_ordem",
        "cnpj_dv",
        keys.full_key().alias("cnpj_completo"),
        codes.decode(
            "identificador_matriz_filial", rules.MODEL_ESTABLISHMENT_TYPE,
            rules.MODEL_ESTABLISHMENT_TYPE_ELSE,
        ).alias("tipo_estabelecimento"),
        F.col("identificador_matriz_filial").alias("tipo_estabelecimento_codigo"),
        text.clean_upper("nome_fantasia").alias("nome_fantasia_clean"),
        F.col("nome_fantasia").alias("nome_fantasia_raw"),
        codes.decode("situacao_cadastral", rules.MODEL_STATUS, rules.MODEL_STATUS_ELSE).alias(
            "situacao_cadastral_desc"
        ),
        F.col("situacao_cadastral").alias("situacao_cadastral_codigo"),
        dates.parse_date("data_situacao_cadastral").alias("data_situacao_cadastral"),
        dates.parse_date("data_inicio_atividade").alias("data_inicio_atividade"),
        codes.to_int("motivo_situacao_cadastral").alias("motivo_situacao_cadastral_codigo"),
        F.col("cnae_principal").alias("cnae_principal_codigo"),
        "cnaes_secundarios",
        F.upper("uf").alias("uf"),
        codes.to_int("codigo_municipio").alias("codigo_municipio"),
        text.clean_lower("correio_eletronico").alias("email_clean"),
        F.col("correio_eletronico").alias("email_raw"),
        text.clean_upper("tipo_logradouro").alias("tipo_logradouro"),
        text.clean_upper("logradouro").alias("logradouro"),
        "numero",
        text.clean_upper("complemento").alias("complemento"),
        text.clean_upper("bairro").alias("bairro"),
        "cep",
        _phone("ddd1", "telefone1").alias("telefone1_formatado"),
        _phone("ddd2", "telefone2").alias("telefone2_formatado"),
        _phone("ddd_fax", "fax").alias("fax_formatado"),
        _run_ts(run_ts).alias("processed_at"),
    )


def stage_partners(socio: DataFrame, run_ts=None) -> DataFrame:
    """Partners: partner type, document type, age band, cleaned names, entry date."""
    doc = F.col("cnpj_cpf_socio")
    doc_len = F.length(F.trim(doc))
    return filter_valid_keys(socio, "socio").select(
        "cnpj_basico",
        codes.decode("identificador_socio", rules.MODEL_PARTNER_TYPE, rules.MODEL_PARTNER_TYPE_ELSE).alias(
            "tipo_socio"
        ),
        F.col("identificador_socio").alias("tipo_socio_codigo"),
        text.clean_upper("nome_socio").alias("nome_socio_clean"),
        F.col("nome_socio").alias("nome_socio_raw"),
        F.when(doc.isNotNull() & (doc != ""), F.trim(doc)).alias("documento_socio"),
        F.when(doc_len == 11, F.lit("CPF"))
        .when(doc_len == 14, F.lit("CNPJ"))
        .when(doc.isNull() | (doc == ""), F.lit("NAO_INFORMADO"))
        .otherwise(F.lit("INVALIDO"))
        .alias("tipo_documento_socio"),
        codes.to_int("qualificacao_socio").alias("qualificacao_socio_codigo"),
        dates.parse_date("data_entrada_sociedade").alias("data_entrada_sociedade"),
        codes.to_int("codigo_pais").alias("codigo_pais"),
        text.clean_upper("representante_legal").alias("representante_legal_clean"),
        F.col("representante_legal").alias("representante_legal_raw"),
        text.clean_upper("nome_representante").alias("nome_representante_clean"),
        F.col("nome_representante").alias("nome_representante_raw"),
        codes.to_int("qualificacao_representante").alias("qualificacao_representante_codigo"),
        codes.decode("faixa_etaria", rules.MODEL_AGE_BAND, rules.MODEL_AGE_BAND_ELSE).alias(
            "faixa_etaria_desc"
        ),
        F.col("faixa_etaria").alias("faixa_etaria_codigo"),
        _run_ts(run_ts).alias("processed_at"),
    )


def current_regime(simples_opt: Column, simples_excl: Column, mei_opt: Column, mei_excl: Column) -> Column:
    """Current tax regime, first match. An exclusion exists unless its text is NULL or only
    zeros; junk counts as an exclusion. An active Simples hides an active MEI."""
    s_yes = F.upper(simples_opt) == "S"
    m_yes = F.upper(mei_opt) == "S"
    s_excluded = ~dates.is_zero_or_null(simples_excl)
    m_excluded = ~dates.is_zero_or_null(mei_excl)
    return codes.first_match(
        [
            (s_yes & ~s_excluded, rules.REGIME_SIMPLES_ACTIVE),
            (m_yes & ~m_excluded, rules.REGIME_MEI_ACTIVE),
            (s_yes & s_excluded, rules.REGIME_SIMPLES_EXCLUDED),
            (m_yes & m_excluded, rules.REGIME_MEI_EXCLUDED),
        ],
        rules.REGIME_NORMAL,
    )


def stage_tax_regime(simples: DataFrame, run_ts=None) -> DataFrame:
    """Tax-regime options typed, plus the company's current regime."""
    return filter_valid_keys(simples, "simples").select(
        "cnpj_basico",
        codes.s_n_flag("opcao_simples").alias("tem_opcao_simples"),
        F.col("opcao_simples").alias("opcao_simples_raw"),
        dates.parse_date("data_opcao_simples").alias("data_opcao_simples"),
        dates.parse_date("data_exclusao_simples").alias("data_exclusao_simples"),
        codes.s_n_flag("opcao_mei").alias("tem_opcao_mei"),
        F.col("opcao_mei").alias("opcao_mei_raw"),
        dates.parse_date("data_opcao_mei").alias("data_opcao_mei"),
        dates.parse_date("data_exclusao_mei").alias("data_exclusao_mei"),
        current_regime(
            F.col("opcao_simples"), F.col("data_exclusao_simples"),
            F.col("opcao_mei"), F.col("data_exclusao_mei"),
        ).alias("regime_tributario_atual"),
        _run_ts(run_ts).alias("processed_at"),
    )


def sector_of(code: Column) -> Column:
    """Economic sector of an activity code by the integer of its first five digits."""
    n = F.substring(code, 1, 5).try_cast("int")
    return codes.classify_ranges(n, rules.SECTOR_RANGES, rules.SECTOR_ELSE)


def stage_activities(cnae: DataFrame) -> DataFrame:
    """Activity codes with one of 21 sectors by code range and a technology flag."""
    return filter_valid_keys(cnae, "cnae").select(
        F.col("codigo").alias("cnae_codigo"),
        text.clean_upper("descricao").alias("cnae_descricao"),
        sector_of(F.col("codigo")).alias("setor_economico"),
        codes.contains_any("descricao", rules.TECH_WORDS).alias("is_tech_sector"),
    )


def stage_municipalities(municipio: DataFrame) -> DataFrame:
    """Municipalities with state, region and capital-city flag from the code."""
    state_code = F.substring("codigo", 1, 2)
    uf_map = {k: v[0] for k, v in rules.STATES.items()}
    region_map = {k: v[1] for k, v in rules.STATES.items()}
    return filter_valid_keys(municipio, "municipio").select(
        F.col("codigo").try_cast("int").alias("municipio_codigo"),
        text.clean_upper("descricao").alias("municipio_nome"),
        codes.decode(state_code, uf_map, rules.FOREIGN_PLACE).alias("uf"),
        codes.decode(state_code, region_map, rules.FOREIGN_PLACE).alias("regiao"),
        F.coalesce(
            F.col("codigo").try_cast("int").isin(rules.CAPITAL_CODES), F.lit(False)
        ).alias("is_capital"),
    )
