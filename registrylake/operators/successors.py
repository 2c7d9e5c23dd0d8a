"""Companies that may carry on a closed one: founded around its closing date by one of its partners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrylake.operators.graph import partner_identities
from registrylake.session import stored

#: Days between the closing of one company and the opening of the other, either way.
WITHIN_DAYS = 365


def company_lifetimes(establishments: DataFrame) -> DataFrame:
    """``cnpj_basico, closed_on, opened_on`` from the staged head offices: the latest closing date and the
    earliest start of activity, NULL where none is known."""
    closed = F.when(F.col("situacao_cadastral_desc") == "BAIXADA", F.col("data_situacao_cadastral"))
    return (
        establishments.filter(F.col("tipo_estabelecimento") == "MATRIZ")
        .groupBy("cnpj_basico")
        .agg(F.max(closed).alias("closed_on"), F.min("data_inicio_atividade").alias("opened_on"))
    )


def successor_companies(establishments: DataFrame, socio: DataFrame, within: int = WITHIN_DAYS) -> DataFrame:
    """One row per closed company and other company that share an individual partner, where the other
    opened at most ``within`` days before or after the closing; ``shared`` counts their common partners.

    Companies meet by partner and by period of ``within`` days, a closed one in the periods that its
    dates can reach. So a partner of very many companies is split over the years, and companies founded
    at other times are never paired."""
    dated = partner_identities(socio).join(company_lifetimes(establishments), "cnpj_basico")
    stakes = stored(dated.filter("closed_on is not null or opened_on is not null"), "dated-stakes")
    period = lambda days: F.floor(days / F.lit(within + 1))
    closing = F.unix_date("closed_on")
    closed = stakes.filter("closed_on is not null").select(
        "identity", "cnpj_basico", "closed_on",
        F.explode(F.sequence(period(closing - within), period(closing + within))).alias("period"),
    )
    opened = stakes.filter("opened_on is not null").select(
        "identity", F.col("cnpj_basico").alias("successor_basico"), "opened_on", period(F.unix_date("opened_on")).alias("period")
    )
    near = (F.col("cnpj_basico") != F.col("successor_basico")) & (F.abs(F.datediff("opened_on", "closed_on")) <= within)
    return (
        closed.join(opened, ["identity", "period"]).filter(near)
        .groupBy("cnpj_basico", "successor_basico", "closed_on", "opened_on")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
