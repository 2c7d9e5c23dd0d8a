"""Intermediate models shared by the marts: the active-company profile and the
per-company ownership summary, plus the company dimension built from both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrylake import rules
from registrylake.functions import dates


def company_profile(
    establishments: DataFrame,
    companies: DataFrame,
    activities: DataFrame,
    municipalities: DataFrame,
    tax_regime: DataFrame,
    as_of: str = rules.AS_OF,
    min_capital: int = rules.MIN_CAPITAL,
) -> DataFrame:
    """One row per active or suspended head office, from the staged tables.

    The head-office filter runs before the joins; the two lookups are bounded code tables
    that Spark broadcasts, and the company and tax-regime joins shuffle on ``cnpj_basico``.
    Repeated keys on any side multiply rows, as in the source model.
    """
    heads = establishments.filter(
        (F.col("tipo_estabelecimento") == "MATRIZ")
        & F.col("situacao_cadastral_desc").isin("ATIVA", "SUSPENSA")
    ).select(
        "cnpj_completo", "cnpj_basico", "tipo_estabelecimento", "nome_fantasia_clean",
        "situacao_cadastral_desc", "data_situacao_cadastral", "data_inicio_atividade",
        "cnae_principal_codigo", "uf", "codigo_municipio", "email_clean", "telefone1_formatado",
    )
    comp = companies.select(
        "cnpj_basico", "razao_social_clean", "capital_social_valor", "porte_empresa_desc",
        "natureza_juridica_codigo",
    )
    act = activities.select(
        F.col("cnae_codigo"), F.col("cnae_descricao").alias("atividade_principal"),
        "setor_economico", "is_tech_sector",
    )
    mun = municipalities.select(
        "municipio_codigo", "municipio_nome", F.col("regiao"), "is_capital",
    )
    reg = tax_regime.select(
        "cnpj_basico", "regime_tributario_atual", "tem_opcao_simples", "tem_opcao_mei",
    )
    joined = (
        heads.join(comp, "cnpj_basico", "inner")
        .join(act, heads["cnae_principal_codigo"] == act["cnae_codigo"], "left")
        .join(mun, heads["codigo_municipio"] == mun["municipio_codigo"], "left")
        .join(reg, "cnpj_basico", "left")
    )
    return joined.select(
        "cnpj_completo", "cnpj_basico", "razao_social_clean", "capital_social_valor",
        "porte_empresa_desc", "natureza_juridica_codigo", "tipo_estabelecimento",
        "nome_fantasia_clean", "situacao_cadastral_desc", "data_situacao_cadastral",
        "data_inicio_atividade", "cnae_principal_codigo", "atividade_principal",
        "setor_economico", "is_tech_sector", heads["uf"].alias("uf"), "codigo_municipio",
        "municipio_nome", "regiao", "is_capital", "regime_tributario_atual",
        "tem_opcao_simples", "tem_opcao_mei", "email_clean", "telefone1_formatado",
        dates.years_crossed("data_inicio_atividade", as_of).alias("anos_funcionamento"),
        (F.col("situacao_cadastral_desc") == "ATIVA").alias("is_empresa_ativa"),
        F.coalesce(F.col("capital_social_valor") >= F.lit(min_capital), F.lit(False)).alias(
            "is_capital_significativo"
        ),
        F.lit(as_of).cast("date").alias("analysis_date"),
    )


def ownership_structure(partners: DataFrame) -> DataFrame:
    """Per company: partner counts by type and age band, diversity, foreign and corporate
    participation and governance complexity.

    All measures are partial-aggregatable, so a company with a huge partner list is combined
    map-side before the shuffle; the two distinct counts are over small code domains.
    """
    t = F.col("tipo_socio")
    age = F.col("faixa_etaria_desc")
    agg = partners.groupBy("cnpj_basico").agg(
        F.count(F.lit(1)).alias("total_socios"),
        F.count_if(t == "PESSOA_FISICA").alias("socios_pessoa_fisica"),
        F.count_if(t == "PESSOA_JURIDICA").alias("socios_pessoa_juridica"),
        F.count_if(t == "ESTRANGEIRO").alias("socios_estrangeiros"),
        F.count_distinct(t).alias("tipos_socios_distintos"),
        F.count_distinct("qualificacao_socio_codigo").alias("qualificacoes_distintas"),
        F.count_if(age == "21_30_ANOS").alias("socios_21_30"),
        F.count_if(age == "31_40_ANOS").alias("socios_31_40"),
        F.count_if(age == "41_50_ANOS").alias("socios_41_50"),
        F.count_if(age == "51_80_ANOS").alias("socios_51_80"),
    )
    return agg.select(
        "*",
        (F.col("socios_estrangeiros") > 0).alias("tem_participacao_estrangeira"),
        (F.col("socios_pessoa_juridica") > 0).alias("tem_participacao_corporativa"),
        F.when(F.col("total_socios") == 1, F.lit("SIMPLES"))
        .when(F.col("total_socios") <= 5, F.lit("MEDIA"))
        .otherwise(F.lit("COMPLEXA"))
        .alias("complexidade_societaria"),
    )


def life_stage(age) -> F.Column:
    """Company life stage from years in operation."""
    a = F.col(age) if isinstance(age, str) else age
    return (
        F.when(a.isNull(), F.lit("NAO_INFORMADO"))
        .when(a < 2, F.lit("STARTUP"))
        .when(a <= 5, F.lit("CRESCIMENTO"))
        .when(a <= 15, F.lit("CONSOLIDADA"))
        .otherwise(F.lit("MADURA"))
    )


def capital_band(capital) -> F.Column:
    """Share-capital band; NULL capital falls to the last band."""
    c = F.col(capital) if isinstance(capital, str) else capital
    return (
        F.when(c == 0, F.lit("SEM_CAPITAL"))
        .when(c <= 10000, F.lit("MICRO_CAPITAL"))
        .when(c <= 100000, F.lit("PEQUENO_CAPITAL"))
        .when(c <= 1000000, F.lit("MEDIO_CAPITAL"))
        .otherwise(F.lit("GRANDE_CAPITAL"))
    )


def company_dimension(profile: DataFrame, ownership: DataFrame) -> DataFrame:
    """Profile plus ownership summary with defaults, life stage and capital band."""
    own = ownership.select(
        "cnpj_basico", "total_socios", "complexidade_societaria",
        "tem_participacao_estrangeira", "tem_participacao_corporativa",
    )
    j = profile.join(own, "cnpj_basico", "left")
    return j.select(
        "cnpj_completo",
        "cnpj_basico",
        F.col("razao_social_clean").alias("razao_social"),
        F.col("nome_fantasia_clean").alias("nome_fantasia"),
        "setor_economico",
        "atividade_principal",
        "is_tech_sector",
        F.col("porte_empresa_desc").alias("porte_empresa"),
        "natureza_juridica_codigo",
        "capital_social_valor",
        "is_capital_significativo",
        "regiao",
        "uf",
        "municipio_nome",
        F.col("is_capital").alias("empresa_em_capital"),
        "is_empresa_ativa",
        F.col("situacao_cadastral_desc").alias("situacao_cadastral"),
        "data_situacao_cadastral",
        "data_inicio_atividade",
        "anos_funcionamento",
        "regime_tributario_atual",
        "tem_opcao_simples",
        "tem_opcao_mei",
        F.coalesce("total_socios", F.lit(0).cast("bigint")).alias("total_socios"),
        F.coalesce("complexidade_societaria", F.lit("NAO_INFORMADO")).alias("complexidade_societaria"),
        F.coalesce("tem_participacao_estrangeira", F.lit(False)).alias("tem_participacao_estrangeira"),
        F.coalesce("tem_participacao_corporativa", F.lit(False)).alias("tem_participacao_corporativa"),
        F.col("email_clean").alias("email"),
        F.col("telefone1_formatado").alias("telefone_principal"),
        life_stage("anos_funcionamento").alias("fase_empresa"),
        capital_band("capital_social_valor").alias("faixa_capital"),
        F.col("analysis_date").alias("data_processamento"),
    )
