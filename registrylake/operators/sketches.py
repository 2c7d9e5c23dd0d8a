"""Approximate aggregates for full-registry scale: distinct partners per state with
a theta sketch, capital quantiles with Greenwald-Khanna summaries, and heavy-hitter
activity codes.

All are single-pass partial aggregates: each task ships a fixed-size sketch (or, for the
activity codes, at most one count per code) to the final merge, whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Theta sketches hold up to 2^14 hashes: exact below that, about 1% error above.
SKETCH_BITS = 14


def approx_distinct_partners_by_state(estabelecimento: DataFrame, socio: DataFrame) -> DataFrame:
    """``(uf, partners)``: estimated distinct partner identities among partners of the
    companies present in each state.

    Company presence per state is de-duplicated first ((state, company) pairs, bounded by
    the establishment count), then joined to partner identities on the company key; one
    theta sketch per state absorbs the rest and is exact while it holds every hash."""
    uf = F.upper(F.trim(F.col("uf")))
    presence = (
        estabelecimento.select(uf.alias("uf"), "cnpj_basico")
        .filter(F.col("uf").isNotNull() & (F.col("uf") != "") & F.col("cnpj_basico").isNotNull())
        .distinct()
    )
    name = F.upper(F.trim(F.col("nome_socio")))
    partners = (
        socio.filter(F.col("nome_socio").isNotNull() & (F.col("nome_socio") != ""))
        .select("cnpj_basico", F.concat_ws("\u0000", name, F.coalesce(F.trim("cnpj_cpf_socio"), F.lit("\u0001"))).alias("pid"))
        .filter(F.col("cnpj_basico").isNotNull())
    )
    joined = presence.join(partners, "cnpj_basico")
    return joined.groupBy("uf").agg(F.expr(f"theta_sketch_estimate(theta_sketch_agg(pid, {SKETCH_BITS}))").cast("bigint").alias("partners"))


QUANTILES = [0.10, 0.25, 0.50, 0.75, 0.90]
# percentile_approx accuracy: rank error at most n / accuracy (here 0.01% of n).
QUANTILE_ACCURACY = 10_000


def approx_capital_quantiles(profile: DataFrame) -> DataFrame:
    """Share-capital deciles and quartiles per sector of active head offices."""
    active = profile.filter(F.col("is_empresa_ativa") & F.col("capital_social_valor").isNotNull())
    q = F.percentile_approx(
        F.col("capital_social_valor").cast("double"), QUANTILES, QUANTILE_ACCURACY
    )
    g = active.groupBy("setor_economico").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select(
        "setor_economico", "n",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["p10", "p25", "p50", "p75", "p90"])],
    )


def top_activities(estabelecimento: DataFrame, share: float = 0.01) -> DataFrame:
    """Main activity codes held by more than ``share`` of establishments with a code.

    Activity codes are a bounded classification (about 1,300 codes), so a grouped count
    with map-side combining is a single pass whose shuffle holds at most one row per code
    per task; the threshold is then applied over those aggregated rows. Counts are exact,
    which is within any approximation bound."""
    counts = (
        estabelecimento.filter(F.col("cnae_principal").isNotNull())
        .groupBy("cnae_principal")
        .agg(F.count(F.lit(1)).alias("establishments"))
    )
    total = F.sum("establishments").over(Window.partitionBy())
    return (
        counts.withColumn("_n", total)
        .filter(F.col("establishments") > F.col("_n") * F.lit(share))
        .select("cnae_principal", "establishments")
    )
