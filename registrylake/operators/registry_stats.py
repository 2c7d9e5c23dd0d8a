"""Registry statistics and audits over the raw establishment and partner tables: key
samples for spot checks, identifier audits, establishment footprints, contact domains and
monthly opening and closure series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrylake import rules
from registrylake.functions import dates, identifiers, keys


# ------------------------------------------------------------------------------- samples


def sample_order(seed: str):
    """Sort key of the repeatable pseudo-random sample: MD5 of seed followed by key."""
    return F.md5(F.concat(F.lit(seed), F.col("cnpj")))


def candidate_keys(estabelecimento: DataFrame) -> DataFrame:
    return (
        estabelecimento.select("cnpj_basico", keys.full_key().alias("cnpj"))
        .filter(F.col("cnpj").isNotNull())
        .distinct()
    )


def sample_keys(estabelecimento: DataFrame, n: int = 10, seed: str = "42") -> DataFrame:
    """``n`` distinct establishment keys in MD5(seed || key) order; a top-n that Spark runs as
    a per-partition top-n plus one small merge."""
    cands = candidate_keys(estabelecimento).select("cnpj").distinct()
    return cands.orderBy(sample_order(seed), "cnpj").limit(n)


def establishments_with(estabelecimento: DataFrame, child: DataFrame, name: str) -> DataFrame:
    """Establishment rows whose company has at least one ``child`` row (a semi join, so a
    company's match count never weights the result)."""
    return estabelecimento.join(
        child.select("cnpj_basico").filter(F.col("cnpj_basico").isNotNull()), "cnpj_basico", "left_semi"
    ).select(F.lit(name).alias("child"), "cnpj_basico", "cnpj_ordem", "cnpj_dv")


def coverage_sample(
    estabelecimento: DataFrame, simples: DataFrame, socio: DataFrame, n: int = 10, seed: str = "42"
) -> DataFrame:
    """Verification keys: the first sampled key with a tax-regime row (priority 1), the first
    with partner rows (priority 2), then every key (priority 3), in sample order; first n.

    Each priority-1/2 pick is a min over (order, key) of a semi join, computed in one pass;
    the fill is the same top-n as :func:`sample_keys`."""
    cands = candidate_keys(estabelecimento).withColumn("_o", sample_order(seed))

    def first_with(child: DataFrame, priority: int) -> DataFrame:
        matched = cands.join(child.select("cnpj_basico").filter(F.col("cnpj_basico").isNotNull()), "cnpj_basico", "left_semi")
        return (
            matched.select(F.struct("_o", "cnpj").alias("_k"))
            .agg(F.min("_k").alias("_k"))
            .filter(F.col("_k").isNotNull())
            .select(F.col("_k.cnpj").alias("cnpj"), F.col("_k._o").alias("_o"), F.lit(priority).alias("priority"))
        )

    fill = cands.select("cnpj", "_o").distinct().orderBy("_o", "cnpj").limit(n).withColumn("priority", F.lit(3))
    picks = first_with(simples, 1).unionByName(first_with(socio, 2)).unionByName(fill)
    best = picks.groupBy("cnpj", "_o").agg(F.min("priority").alias("priority"))
    return best.orderBy("priority", "_o", "cnpj").limit(n).select("cnpj", F.col("priority").cast("int"))


# ---------------------------------------------------------------------------- identifiers


def validate_identifiers(estabelecimento: DataFrame) -> DataFrame:
    """Verdict per establishment row with all three key parts present."""
    rows = estabelecimento.filter(
        F.col("cnpj_basico").isNotNull() & F.col("cnpj_ordem").isNotNull() & F.col("cnpj_dv").isNotNull()
    ).select(keys.full_key().alias("cnpj"))
    return rows.select("cnpj", identifiers.identifier_verdict("cnpj").alias("verdict"))


def normalize_identifiers(df: DataFrame, column: str) -> DataFrame:
    """``(raw, digits, masked)`` for every non-NULL value of ``column``."""
    rows = df.filter(F.col(column).isNotNull()).select(F.col(column).alias("raw"))
    return rows.select(
        "raw",
        F.substring(identifiers.only_digits("raw"), 1, 14).alias("digits"),
        identifiers.mask_identifier("raw").alias("masked"),
    )


# ------------------------------------------------------------------------------ footprint


def company_branch_summary(estabelecimento: DataFrame) -> DataFrame:
    """Per eight-digit company key: establishments, active ones, distinct states and
    municipalities, head-office presence. Distinct counts are over bounded domains
    (27 states, ~5,600 municipalities), so per-company state stays small even for chains."""
    uf = F.upper(F.trim(F.col("uf")))
    rows = estabelecimento.filter(keys.valid_company_key("cnpj_basico"))
    g = rows.groupBy("cnpj_basico").agg(
        F.count(F.lit(1)).alias("establishments"),
        F.count_if(F.col("situacao_cadastral").isin("02", "2")).alias("ativos"),
        F.count_distinct(F.when(uf != "", uf)).alias("states"),
        F.count_distinct("codigo_municipio").alias("municipalities"),
        F.max(F.col("cnpj_ordem") == "0001").alias("_head"),
    )
    return g.select(
        "cnpj_basico", "establishments", "ativos", "states", "municipalities",
        F.coalesce(F.col("_head"), F.lit(False)).alias("has_head_office"),
        (F.col("states") >= 2).alias("multi_state"),
    )


def email_domains(estabelecimento: DataFrame) -> DataFrame:
    """Establishments and distinct companies per e-mail domain (text after the last '@' of
    the trimmed, lower-cased address)."""
    mail = F.lower(F.trim(F.col("correio_eletronico")))
    domain = F.substring_index(mail, "@", -1)
    rows = estabelecimento.select("cnpj_basico", mail.alias("_m"), domain.alias("domain")).filter(
        F.col("_m").contains("@") & (F.length("domain") > 0)
    )
    return rows.groupBy("domain").agg(
        F.count(F.lit(1)).alias("establishments"), F.count_distinct("cnpj_basico").alias("companies")
    )


def _state(c="uf"):
    v = F.upper(F.trim(F.col(c)))
    return F.when(v != "", v)


def openings_by_month(estabelecimento: DataFrame) -> DataFrame:
    """Openings per (state, month) with a running total per state. The running total is a
    window partitioned by state over monthly rows, so each partition is at most a few
    hundred months."""
    rows = estabelecimento.select(
        _state().alias("uf"), F.trunc(dates.parse_date("data_inicio_atividade"), "month").alias("month")
    ).filter(F.col("month").isNotNull())
    monthly = rows.groupBy("uf", "month").agg(F.count(F.lit(1)).alias("openings"))
    w = Window.partitionBy("uf").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cumulative", F.sum("openings").over(w))


def closures_by_month(estabelecimento: DataFrame, motivo: DataFrame) -> DataFrame:
    """Closed establishments per (state, month of status date, closure reason)."""
    rows = estabelecimento.filter(F.col("situacao_cadastral").isin("08", "8")).select(
        _state().alias("uf"),
        F.trunc(dates.parse_date("data_situacao_cadastral"), "month").alias("month"),
        "motivo_situacao_cadastral",
    ).filter(F.col("month").isNotNull())
    m = motivo.select(F.col("codigo").alias("_m_codigo"), F.col("descricao").alias("motivo"))
    j = rows.join(m, rows["motivo_situacao_cadastral"] == m["_m_codigo"], "left")
    return j.groupBy("uf", "month", "motivo").agg(F.count(F.lit(1)).alias("closures"))


# ------------------------------------------------------------------------------ survival


def business_survival(estabelecimento: DataFrame, activities: DataFrame, as_of: str = rules.AS_OF) -> DataFrame:
    """Kaplan-Meier curve per economic sector: ``at_risk``, ``closures`` and the share still
    open after each completed year of life. Establishments open at ``as_of`` count until then;
    exact repeats count once; lives without a valid start or end are left out.

    Lives are counted per sector and age first, so the running figures see a few rows."""
    today = F.lit(as_of).cast("date")
    start, status_date = dates.parse_date("data_inicio_atividade"), dates.parse_date("data_situacao_cadastral")
    # A digest stands for the whole row, so repeats are found without shuffling every column.
    lives = estabelecimento.select(
        F.md5(F.to_json(F.struct(*estabelecimento.columns))).alias("row"), "cnae_principal", start.alias("start"),
        F.coalesce(F.col("situacao_cadastral").isin("08", "8"), F.lit(False)).alias("closed"), status_date.alias("end"),
    ).distinct().filter((F.col("start") <= today) & (~F.col("closed") | (F.col("end") >= F.col("start"))))
    ended = F.col("closed") & (F.col("end") <= today)
    lives = lives.select("cnae_principal", "start", ended.alias("ended"), F.when(ended, F.col("end")).otherwise(today).alias("end"))
    day_of_year = lambda c: F.month(c) * 100 + F.dayofmonth(c)
    age = F.year("end") - F.year("start") - (day_of_year("end") < day_of_year("start")).cast("int")
    sectors = activities.select(F.col("cnae_codigo").cast("string").alias("_code"), "setor_economico")
    counts = (
        lives.groupBy("cnae_principal", age.alias("year"))
        .agg(F.count(F.lit(1)).alias("lives"), F.count_if("ended").alias("closures"))
        .join(sectors, F.col("cnae_principal") == F.col("_code"), "left")
        .select("setor_economico", "year", "lives", "closures")
    )
    years = counts.groupBy("setor_economico").agg(F.max("year").alias("last")).select(
        "setor_economico", F.explode(F.sequence(F.lit(0), "last")).alias("year"), F.lit(0).alias("lives"), F.lit(0).alias("closures")
    )
    yearly = counts.unionByName(years).groupBy("setor_economico", "year").agg(
        F.sum("lives").alias("lives"), F.sum("closures").alias("closures")
    )
    by_year = Window.partitionBy("setor_economico").orderBy("year")
    at_risk = F.sum("lives").over(by_year.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return yearly.withColumn("at_risk", at_risk).select(
        "setor_economico", "year", "at_risk", "closures",
        F.product(1 - F.col("closures") / F.col("at_risk")).over(by_year).alias("survival"),
    )
