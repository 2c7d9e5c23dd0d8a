"""Analytical marts over the company profile: prospect scores, geographic and sector
distribution, market opportunity ranking, founding-year cohorts and KPI rows, plus the
documented reports that read them.

Every aggregate here is an exact hash aggregate with partial (map-side) combining.
Global windows only run over aggregated rows whose count is bounded by the code domains
(regions x states x sectors), never over entity rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrylake import rules
from registrylake.functions import codes

# ---------------------------------------------------------------- exact rounding helpers


def round_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """``round(numerator / denominator, scale)`` half away from zero on the exact fraction of
    two integers (as decimal(38,0)); a zero or NULL denominator gives NULL."""
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    factor = F.lit(10 ** scale).cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    top = two * F.abs(num) * factor + den
    steps = (top - F.pmod(top, two * den)) / (two * den)
    signed = F.when(num < 0, -steps).otherwise(steps)
    return F.when(den > 0, (signed.cast("decimal(38,0)") / factor).cast("double"))


def cents(amount: Column) -> Column:
    """A decimal(.,2) amount as an integer number of cents."""
    return (amount * F.lit(100)).cast("decimal(38,0)")


def mean_of(amount_sum: Column, n: Column) -> Column:
    """Unrounded mean as double from an exact sum and a count; NULL when empty. The sum
    stays exact until this single division."""
    return F.when(n > 0, amount_sum.cast("double") / n.cast("double"))


# ------------------------------------------------------------------------ company scores

def score_companies(profile: DataFrame, ownership: DataFrame, as_of: str = rules.AS_OF) -> DataFrame:
    """Seven-term prospect score for active head offices, with segment and recommended
    action; rows scoring below 30 are dropped. Ownership columns stay NULL without partners."""
    own = ownership.select(
        "cnpj_basico", "total_socios", "complexidade_societaria", "tem_participacao_estrangeira",
    )
    j = profile.filter(F.col("is_empresa_ativa")).join(own, "cnpj_basico", "left")

    def pts(cond: Column, n: int) -> Column:
        return F.when(cond, F.lit(n)).otherwise(F.lit(0))

    size = F.col("porte_empresa_desc")
    score = (
        F.lit(20)
        + F.when(size == "PEQUENA_EMPRESA", F.lit(15)).when(size == "DEMAIS_EMPRESAS", F.lit(25)).otherwise(F.lit(5))
        + pts(F.col("is_tech_sector"), 25)
        + pts(F.col("anos_funcionamento") >= 2, 15)
        + pts(F.col("is_capital_significativo"), 20)
        + pts(F.col("email_clean").isNotNull(), 10)
        + F.when(F.col("complexidade_societaria") == "MEDIA", F.lit(10))
        .when(F.col("complexidade_societaria") == "COMPLEXA", F.lit(15))
        .otherwise(F.lit(0))
    ).cast("int")
    scored = j.withColumn("score_g2market", score).filter(F.col("score_g2market") >= 30)
    s = F.col("score_g2market")
    return scored.select(
        "cnpj_completo", "cnpj_basico", "razao_social_clean", "nome_fantasia_clean",
        F.when(s >= 80, F.lit("ALTO_POTENCIAL"))
        .when(s >= 60, F.lit("MEDIO_POTENCIAL"))
        .when(s >= 40, F.lit("BAIXO_POTENCIAL"))
        .otherwise(F.lit("NAO_QUALIFICADO"))
        .alias("segmento_g2market"),
        "score_g2market", "setor_economico", "atividade_principal", "porte_empresa_desc",
        "capital_social_valor", "anos_funcionamento", "regime_tributario_atual", "regiao", "uf",
        "municipio_nome", "is_capital", "is_tech_sector", "email_clean", "telefone1_formatado",
        "total_socios", "complexidade_societaria", "tem_participacao_estrangeira",
        F.when((s >= 80) & F.col("is_tech_sector"), F.lit("PRIORIDADE_MAXIMA"))
        .when(s >= 80, F.lit("CONTATO_DIRETO"))
        .when((s >= 60) & F.col("email_clean").isNotNull(), F.lit("EMAIL_MARKETING"))
        .when(s >= 40, F.lit("NURTURING_CAMPAIGN"))
        .otherwise(F.lit("MONITORAMENTO"))
        .alias("acao_recomendada"),
        F.lit(as_of).cast("date").alias("analysis_date"),
    )


def order_scored(scored: DataFrame) -> DataFrame:
    """Mart order: score, then capital, both descending (key as a tie-break)."""
    return scored.orderBy(
        F.col("score_g2market").desc(), F.col("capital_social_valor").desc_nulls_last(),
        F.col("cnpj_completo").asc_nulls_last(),
    )


def top_prospects(scored: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` best-scored prospects with high or medium potential and a known e-mail."""
    return (
        scored.filter(
            F.col("segmento_g2market").isin("ALTO_POTENCIAL", "MEDIO_POTENCIAL")
            & F.col("email_clean").isNotNull()
        )
        .orderBy(
            F.col("score_g2market").desc(), F.col("cnpj_completo").asc_nulls_last(),
            F.col("razao_social_clean").asc_nulls_last(), F.col("email_clean").asc_nulls_last(),
        )
        .limit(k)
        .select(
            "cnpj_completo", "razao_social_clean", "score_g2market", "segmento_g2market",
            "acao_recomendada", "setor_economico", "uf", "capital_social_valor", "email_clean",
        )
    )


def high_potential_companies(scored: DataFrame) -> DataFrame:
    """Every high-potential row, best score first."""
    return (
        scored.filter(F.col("segmento_g2market") == "ALTO_POTENCIAL")
        .orderBy(F.col("score_g2market").desc(), F.col("cnpj_completo").asc_nulls_last())
        .select(
            "razao_social_clean", "segmento_g2market", "score_g2market", "acao_recomendada",
            "setor_economico", "uf",
        )
    )


# ---------------------------------------------------------- geographic sector distribution

GEO_KEYS = ["regiao", "uf", "municipio_nome", "is_capital", "setor_economico"]


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return left.join(right, cond, "left").select(
        *[left[k] for k in keys],
        *[right[c] for c in right.columns if c not in keys],
        *[left[c] for c in left.columns if c not in keys],
    )


def exact_group_median(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact median (mean of the two middle values) of non-NULL ``value`` per group.

    Values are first counted per (group, value) -- a partial aggregate that shrinks a hot
    group to its distinct values -- then a running count over each group's sorted distinct
    values locates the middle ranks. No group's raw values are held in memory at once.
    """
    counted = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value)
    ranked = counted.select(
        *keys, value, "_c",
        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"),
    )
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    start = F.col("_cum") - F.col("_c")
    hits = ranked.groupBy(*keys).agg(
        F.max(F.when((start < lo) & (lo <= F.col("_cum")), F.col(value))).alias("_lo"),
        F.max(F.when((start < hi) & (hi <= F.col("_cum")), F.col(value))).alias("_hi"),
    )
    return hits.select(
        *keys,
        ((F.col("_lo").cast("decimal(38,6)") + F.col("_hi").cast("decimal(38,6)")) / F.lit(2))
        .cast("double")
        .alias("_median"),
    )


def geo_sector_distribution(profile: DataFrame, min_size: int = 10, as_of: str = rules.AS_OF) -> DataFrame:
    """Active companies by region, state, municipality and sector with size, sector,
    capital, age, regime and contact measures and a concentration index; groups under
    ``min_size`` rows are dropped."""
    active = profile.filter(F.col("is_empresa_ativa"))
    size = F.col("porte_empresa_desc")
    reg = F.col("regime_tributario_atual")
    cap = F.col("capital_social_valor")
    grouped = active.groupBy(*GEO_KEYS).agg(
        F.count(F.lit(1)).alias("total_empresas"),
        F.count_if(F.col("is_empresa_ativa")).alias("empresas_ativas"),
        F.count_if(size == "MICRO_EMPRESA").alias("micro_empresas"),
        F.count_if(size == "PEQUENA_EMPRESA").alias("pequenas_empresas"),
        F.count_if(size == "DEMAIS_EMPRESAS").alias("demais_empresas"),
        F.count_if(F.col("is_tech_sector")).alias("empresas_tech"),
        F.count_if(F.col("is_capital_significativo")).alias("empresas_capital_alto"),
        F.sum(cap).cast("decimal(28,2)").alias("capital_social_total"),
        F.count(cap).alias("_n_cap"),
        F.sum("anos_funcionamento").alias("_sum_age"),
        F.count("anos_funcionamento").alias("_n_age"),
        F.count_if(F.col("anos_funcionamento") >= 5).alias("empresas_consolidadas"),
        F.count_if(reg == "SIMPLES_ATIVO").alias("empresas_simples"),
        F.count_if(reg == "MEI_ATIVO").alias("empresas_mei"),
        F.count_if(reg == "REGIME_NORMAL").alias("empresas_regime_normal"),
        F.count_if(F.col("email_clean").isNotNull() & (F.col("email_clean") != "")).alias("empresas_com_email"),
        F.count_if(
            F.col("telefone1_formatado").isNotNull() & (F.col("telefone1_formatado") != "")
        ).alias("empresas_com_telefone"),
    ).filter(F.col("total_empresas") >= min_size)
    medians = exact_group_median(active, GEO_KEYS, "capital_social_valor")
    with_median = _null_safe_join(grouped, medians, GEO_KEYS)
    # The grand total runs over kept groups only; their number is bounded by
    # municipalities x sectors, so one window partition is safe.
    total = F.sum("total_empresas").over(Window.partitionBy())
    t = F.col("total_empresas").cast("decimal(38,0)")
    n = total.cast("decimal(38,0)")
    # (100 t / N)^2 to 2 places = round(10^6 t^2 / N^2) / 100, half up on exact integers.
    index = round_ratio(F.lit(1000000).cast("decimal(38,0)") * t * t, n * n, 0) / F.lit(100)
    return with_median.select(
        *GEO_KEYS,
        "total_empresas", "empresas_ativas", "micro_empresas", "pequenas_empresas",
        "demais_empresas", "empresas_tech",
        codes.percent(F.col("empresas_tech"), F.col("total_empresas")).alias("percentual_tech"),
        "empresas_capital_alto", "capital_social_total",
        mean_of(F.col("capital_social_total"), F.col("_n_cap")).alias("capital_social_medio"),
        F.col("_median").alias("capital_social_mediano"),
        mean_of(F.col("_sum_age"), F.col("_n_age")).alias("media_anos_funcionamento"),
        "empresas_consolidadas", "empresas_simples", "empresas_mei", "empresas_regime_normal",
        "empresas_com_email", "empresas_com_telefone",
        index.cast("double").alias("indice_concentracao"),
        F.lit(as_of).cast("date").alias("analysis_date"),
    )


def order_distribution(df: DataFrame) -> DataFrame:
    """Mart order: region, state, then total descending."""
    return df.orderBy(
        F.col("regiao").asc_nulls_last(), F.col("uf").asc_nulls_last(), F.col("total_empresas").desc(),
        *[F.col(k).asc_nulls_last() for k in GEO_KEYS],
    )


# -------------------------------------------------------------------------------- markets

MARKET_KEYS = ["regiao", "uf", "setor_economico"]


def market_metrics(profile: DataFrame) -> DataFrame:
    """Active companies by region, state and sector: qualified count, capital, technology
    and contact shares, maturity, growth and competitive density."""
    active = profile.filter(F.col("is_empresa_ativa"))
    age = F.col("anos_funcionamento")
    cap = F.col("capital_social_valor")
    g = active.groupBy(*MARKET_KEYS).agg(
        F.count(F.lit(1)).alias("total_empresas_ativas"),
        F.count_if(F.col("porte_empresa_desc").isin("PEQUENA_EMPRESA", "DEMAIS_EMPRESAS")).alias(
            "empresas_qualificadas"
        ),
        F.sum(cap).cast("decimal(28,2)").alias("capital_total_setor"),
        F.count(cap).alias("_n_cap"),
        F.count_if(F.col("is_tech_sector")).alias("empresas_tech"),
        F.count_if(F.col("email_clean").isNotNull()).alias("empresas_com_contato"),
        F.sum(age).alias("_sum_age"),
        F.count(age).alias("_n_age"),
        F.count_if((age >= 2) & (age <= 10)).alias("empresas_crescimento"),
        F.count_distinct("municipio_nome").alias("_n_mun"),
    )
    return g.select(
        *MARKET_KEYS,
        "total_empresas_ativas", "empresas_qualificadas", "capital_total_setor",
        mean_of(F.col("capital_total_setor"), F.col("_n_cap")).alias("capital_medio_setor"),
        "empresas_tech",
        codes.percent(F.col("empresas_tech"), F.col("total_empresas_ativas")).alias("penetracao_tech"),
        "empresas_com_contato",
        codes.percent(F.col("empresas_com_contato"), F.col("total_empresas_ativas")).alias(
            "percentual_contatavel"
        ),
        mean_of(F.col("_sum_age"), F.col("_n_age")).alias("maturidade_media"),
        "empresas_crescimento",
        F.when(
            F.col("_n_mun") > 0,
            (F.col("total_empresas_ativas").cast("double") / F.col("_n_mun").cast("double")),
        ).alias("densidade_competitiva"),
        # exact parts kept for the scored view's rounding
        F.col("_n_cap"), F.col("_sum_age"), F.col("_n_age"), F.col("_n_mun"),
    )


def _band(c: Column, steps: list[tuple[float, int]], default: int) -> Column:
    expr = None
    for low, pts in steps:
        expr = F.when(c >= low, F.lit(pts)) if expr is None else expr.when(c >= low, F.lit(pts))
    return expr.otherwise(F.lit(default))


def score_markets(markets: DataFrame, min_qualified: int = 10, as_of: str = rules.AS_OF) -> DataFrame:
    """Score, rank and classify markets with at least ``min_qualified`` qualified companies."""
    m = markets.filter(F.col("empresas_qualificadas") >= min_qualified)
    q = F.col("empresas_qualificadas")
    cap_mean = F.col("capital_medio_setor")
    tech = F.col("penetracao_tech")
    contact = F.col("percentual_contatavel")
    maturity = F.col("maturidade_media")
    score = (
        _band(q, [(100, 25), (50, 20), (20, 15)], 10)
        + _band(cap_mean, [(100000, 20), (50000, 15), (10000, 10)], 5)
        + _band(tech, [(20, 25), (10, 20), (5, 15)], 10)
        + _band(contact, [(60, 15), (40, 10)], 5)
        + F.when((maturity >= 3) & (maturity <= 8), F.lit(15)).otherwise(F.lit(10))
    ).cast("int")
    # Global ranking over aggregated market rows (bounded by regions x states x sectors).
    rank_window = Window.orderBy(
        q.desc(), cap_mean.desc_nulls_last(), tech.desc_nulls_last(),
        F.col("regiao").asc_nulls_last(), F.col("uf").asc_nulls_last(),
        F.col("setor_economico").asc_nulls_last(),
    )
    scored = m.withColumn("score_oportunidade", score).withColumn(
        "ranking_geral", F.row_number().over(rank_window).cast("bigint")
    )
    s = F.col("score_oportunidade")
    return scored.select(
        *MARKET_KEYS,
        "total_empresas_ativas", "empresas_qualificadas",
        round_ratio(cents(F.col("capital_total_setor")), F.lit(10 ** 8), 2).alias("capital_total_milhoes"),
        round_ratio(cents(F.col("capital_total_setor")), F.col("_n_cap") * F.lit(100), 2).alias("capital_medio"),
        "empresas_tech", "penetracao_tech", "empresas_com_contato", "percentual_contatavel",
        round_ratio(F.col("_sum_age"), F.col("_n_age"), 1).alias("maturidade_media_anos"),
        "empresas_crescimento",
        round_ratio(F.col("total_empresas_ativas"), F.col("_n_mun"), 2).alias("densidade_competitiva"),
        "score_oportunidade", "ranking_geral",
        F.when(s >= 80, F.lit("OPORTUNIDADE_PREMIUM"))
        .when(s >= 65, F.lit("OPORTUNIDADE_ALTA"))
        .when(s >= 50, F.lit("OPORTUNIDADE_MEDIA"))
        .otherwise(F.lit("OPORTUNIDADE_BAIXA"))
        .alias("classificacao_oportunidade"),
        F.when((s >= 80) & (tech >= 15), F.lit("ENTRADA_IMEDIATA"))
        .when((s >= 65) & (q >= 50), F.lit("PLANEJAMENTO_RAPIDO"))
        .when(s >= 50, F.lit("ANALISE_DETALHADA"))
        .otherwise(F.lit("MONITORAMENTO"))
        .alias("estrategia_entrada"),
        F.lit(as_of).cast("date").alias("analysis_date"),
    )


def public_market_metrics(markets: DataFrame) -> DataFrame:
    """Market metrics without the exact helper columns."""
    return markets.drop("_n_cap", "_sum_age", "_n_age", "_n_mun")


def best_expansion_markets(scored_markets: DataFrame, min_qualified: int = 50) -> DataFrame:
    """Premium or high-opportunity markets with enough qualified companies."""
    return (
        scored_markets.filter(
            F.col("classificacao_oportunidade").isin("OPORTUNIDADE_PREMIUM", "OPORTUNIDADE_ALTA")
            & (F.col("empresas_qualificadas") >= min_qualified)
        )
        .orderBy(F.col("score_oportunidade").desc(), F.col("ranking_geral"))
        .select(
            "regiao", "uf", "setor_economico", "empresas_qualificadas", "penetracao_tech",
            "capital_medio", "classificacao_oportunidade", "estrategia_entrada",
        )
    )


def regional_opportunities(scored_markets: DataFrame) -> DataFrame:
    """Premium or high-opportunity markets of any size."""
    return (
        scored_markets.filter(
            F.col("classificacao_oportunidade").isin("OPORTUNIDADE_PREMIUM", "OPORTUNIDADE_ALTA")
        )
        .orderBy(F.col("score_oportunidade").desc(), F.col("ranking_geral"))
        .select(
            "regiao", "setor_economico", "empresas_qualificadas", "classificacao_oportunidade",
            "estrategia_entrada",
        )
    )


# ------------------------------------------------------------------------- KPI dashboard

COHORT_KEYS = [
    "ano_fundacao", "quarter_atual", "regiao", "uf", "setor_economico", "porte_empresa_desc",
    "regime_tributario_atual",
]


def kpi_cohorts_exact(profile: DataFrame, as_of: str = rules.AS_OF, since: str = rules.KPI_SINCE) -> DataFrame:
    """Founding-year cohorts with exact helper columns (capital sum in cents and count)."""
    rows = profile.filter(F.col("data_inicio_atividade") >= F.lit(since).cast("date"))
    quarter = (int(as_of[5:7]) - 1) // 3 + 1
    cap = F.col("capital_social_valor")
    return (
        rows.select(
            F.year("data_inicio_atividade").alias("ano_fundacao"),
            F.lit(quarter).alias("quarter_atual"),
            "regiao", "uf", "setor_economico", "porte_empresa_desc", "regime_tributario_atual",
            "is_empresa_ativa", "capital_social_valor", "is_tech_sector", "email_clean",
            "anos_funcionamento",
        )
        .groupBy(*COHORT_KEYS)
        .agg(
            F.count(F.lit(1)).alias("total_empresas"),
            F.count_if(F.col("is_empresa_ativa")).alias("empresas_ativas"),
            F.sum(cap).cast("decimal(28,2)").alias("capital_total"),
            F.count(cap).alias("_n_cap"),
            F.count_if(F.col("is_tech_sector")).alias("empresas_tech"),
            F.count_if(F.col("email_clean").isNotNull()).alias("empresas_com_email"),
            F.sum("anos_funcionamento").alias("_sum_age"),
            F.count("anos_funcionamento").alias("_n_age"),
        )
        .withColumn(
            "_capital_medio_exact",
            # Twelve decimals, so that a mean of these means rounds as that of the exact ones.
            F.when(F.col("_n_cap") > 0, F.col("capital_total") / F.col("_n_cap").cast("decimal(10,0)")),
        )
    )


def kpi_cohorts(cohorts_exact: DataFrame) -> DataFrame:
    """Public cohort table: the seven measures per cohort."""
    return cohorts_exact.select(
        *COHORT_KEYS, "total_empresas", "empresas_ativas", "capital_total",
        mean_of(F.col("capital_total"), F.col("_n_cap")).alias("capital_medio"),
        "empresas_tech", "empresas_com_email",
        mean_of(F.col("_sum_age"), F.col("_n_age")).alias("media_anos_funcionamento"),
    )


def _kpi_part(cohorts: DataFrame, geo: Column, segment: str, group: list[str]) -> DataFrame:
    new = F.sum(F.when(F.col("ano_fundacao") >= 2020, F.col("empresas_ativas")).otherwise(F.lit(0)))
    agg_cols = [
        F.sum("empresas_ativas").alias("total_empresas_ativas"),
        F.sum("capital_total").alias("_cap_total"),
        F.avg("_capital_medio_exact").alias("_cap_mean_of_means"),
        new.alias("empresas_novas_covid"),
        F.sum("empresas_tech").alias("total_empresas_tech"),
        F.sum("empresas_com_email").alias("empresas_digitais"),
        F.count_distinct("regiao").alias("regioes_ativas"),
        F.count_distinct("uf").alias("estados_ativas"),
        F.count_distinct("setor_economico").alias("setores_distintos"),
    ]
    agg = cohorts.groupBy(*group).agg(*agg_cols) if group else cohorts.agg(*agg_cols)
    active = F.col("total_empresas_ativas")
    out = agg.select(
        geo.alias("geografia"),
        F.lit(segment).alias("segmento"),
        active.cast("bigint").alias("total_empresas_ativas"),
        round_ratio(cents(F.col("_cap_total")), F.lit(10 ** 11), 2).alias("capital_total_bilhoes"),
        F.round(F.col("_cap_mean_of_means"), 2).cast("double").alias("capital_medio_nacional"),
        F.col("empresas_novas_covid").cast("bigint").alias("empresas_novas_covid"),
        codes.percent(F.col("empresas_novas_covid"), active).alias("percentual_empresas_novas"),
        F.col("total_empresas_tech").cast("bigint").alias("total_empresas_tech"),
        codes.percent(F.col("total_empresas_tech"), active).alias("penetracao_tech_nacional"),
        F.col("empresas_digitais").cast("bigint").alias("empresas_digitais"),
        codes.percent(F.col("empresas_digitais"), active).alias("maturidade_digital"),
        (F.lit(1).cast("bigint") if segment == "REGIONAL" else F.col("regioes_ativas")).alias("regioes_ativas"),
        F.col("estados_ativas"),
        (F.lit(1).cast("bigint") if segment == "SETORIAL" else F.col("setores_distintos")).alias(
            "setores_distintos"
        ),
    )
    return out


def kpi_dashboard(cohorts_exact: DataFrame, as_of: str = rules.AS_OF) -> DataFrame:
    """National (one row even with no cohorts), regional and sector KPI rows in one table.
    The cohort table is small (years x places x sectors x sizes x regimes)."""
    national = _kpi_part(cohorts_exact, F.lit("BRASIL"), "GERAL", [])
    regional = _kpi_part(cohorts_exact, F.col("regiao"), "REGIONAL", ["regiao"])
    sector = _kpi_part(cohorts_exact, F.col("setor_economico"), "SETORIAL", ["setor_economico"])
    return national.unionByName(regional).unionByName(sector).withColumn(
        "data_snapshot", F.lit(as_of).cast("date")
    )


def order_kpis(kpis: DataFrame) -> DataFrame:
    return kpis.orderBy("segmento", F.col("total_empresas_ativas").desc_nulls_last(), F.col("geografia").asc_nulls_last())


def national_vs_regional(kpis: DataFrame) -> DataFrame:
    """National and regional KPI rows, largest active count first."""
    return (
        kpis.filter(F.col("segmento").isin("GERAL", "REGIONAL"))
        .orderBy(F.col("total_empresas_ativas").desc_nulls_last(), F.col("geografia").asc_nulls_last())
        .select(
            "geografia", "segmento", "total_empresas_ativas", "capital_total_bilhoes",
            "penetracao_tech_nacional", "maturidade_digital",
        )
    )


def tech_share_by_state(dimension: DataFrame, min_size: int = 1000) -> DataFrame:
    """Technology share among active companies per staged state, for states with at least
    ``min_size`` active companies; share descending."""
    cap = F.col("capital_social_valor")
    g = (
        dimension.filter(F.col("is_empresa_ativa"))
        .groupBy("uf")
        .agg(
            F.count(F.lit(1)).alias("total_empresas"),
            F.count_if(F.col("is_tech_sector")).alias("empresas_tech"),
            F.sum(cap).alias("_cap"),
            F.count(cap).alias("_n_cap"),
        )
        .filter(F.col("total_empresas") >= min_size)
    )
    return g.select(
        "uf", "total_empresas", "empresas_tech",
        codes.percent(F.col("empresas_tech"), F.col("total_empresas")).alias("percentual_tech"),
        mean_of(F.col("_cap"), F.col("_n_cap")).alias("capital_medio"),
    ).orderBy(F.col("percentual_tech").desc_nulls_last(), F.col("uf").asc_nulls_last())


def partner_turnover(partners: DataFrame, profile: DataFrame) -> DataFrame:
    """Partners entering active companies per entry year, company size and sector.

    Staged partner rows with an entry date are first counted per (company, entry year) --
    a partial aggregate, so a company with a huge partner list becomes one record per task
    -- and then joined to the distinct ``(company, size, sector)`` rows of the active
    companies in the profile. A company whose head-office rows disagree on size or sector
    counts once in each of its groups; repeated partner rows count each time.
    """
    t = F.col("tipo_socio")
    entries = (
        partners.filter(F.col("data_entrada_sociedade").isNotNull())
        .groupBy("cnpj_basico", F.year("data_entrada_sociedade").alias("ano_entrada"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if(t == "PESSOA_FISICA").alias("_pf"),
            F.count_if(t == "PESSOA_JURIDICA").alias("_pj"),
            F.count_if(t == "ESTRANGEIRO").alias("_est"),
        )
    )
    companies = (
        profile.filter(F.col("is_empresa_ativa"))
        .select("cnpj_basico", "porte_empresa_desc", "setor_economico")
        .distinct()
    )
    return (
        entries.join(companies, "cnpj_basico")
        .groupBy("ano_entrada", "porte_empresa_desc", "setor_economico")
        .agg(
            F.sum("_n").alias("socios_entrantes"),
            F.sum("_pf").alias("pessoas_fisicas"),
            F.sum("_pj").alias("pessoas_juridicas"),
            F.sum("_est").alias("estrangeiros"),
            F.count(F.lit(1)).alias("empresas"),
        )
    )
