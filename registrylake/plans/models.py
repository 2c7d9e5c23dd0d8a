"""Jobs for the staged models and the analytical marts.

Each public job takes ``(spark, root)``, reads the snapshot tables under ``root`` and
returns one lazy DataFrame; Catalyst plans the whole chain at once, so the key filters and
column pruning reach the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrylake import rules
from registrylake.operators import marts, profile, staging
from registrylake.schemas import RAW_TABLES
from registrylake.sources.snapshot import read_table

# Fixed processing time used when a job is run without one, so results are repeatable.
DEFAULT_RUN_TS = "2025-01-15 00:00:00"


class Staged:
    """Lazily staged tables of one snapshot, with the date that ages and reports refer to and
    the share capital from which a company counts as well funded."""

    def __init__(
        self, spark: SparkSession, root: str, run_ts=DEFAULT_RUN_TS,
        as_of: str = rules.AS_OF, min_capital: int = rules.MIN_CAPITAL,
    ):
        self.spark, self.root, self.run_ts = spark, root, run_ts
        self.as_of, self.min_capital = as_of, min_capital

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def companies(self) -> DataFrame:
        return staging.stage_companies(self.raw("empresa"), self.run_ts)

    def establishments(self) -> DataFrame:
        return staging.stage_establishments(self.raw("estabelecimento"), self.run_ts)

    def partners(self) -> DataFrame:
        return staging.stage_partners(self.raw("socio"), self.run_ts)

    def tax_regime(self) -> DataFrame:
        return staging.stage_tax_regime(self.raw("simples"), self.run_ts)

    def activities(self) -> DataFrame:
        return staging.stage_activities(self.raw("cnae"))

    def municipalities(self) -> DataFrame:
        return staging.stage_municipalities(self.raw("municipio"))

    def profile(self) -> DataFrame:
        return profile.company_profile(
            self.establishments(), self.companies(), self.activities(), self.municipalities(),
            self.tax_regime(), as_of=self.as_of, min_capital=self.min_capital,
        )

    def ownership(self) -> DataFrame:
        return profile.ownership_structure(self.partners())


# ------------------------------------------------------------------------------ staging


def filter_valid_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows in and rows kept by the key-format rules, per raw table."""
    st = Staged(spark, root)
    return staging.key_filter_counts({n: st.raw(n) for n in RAW_TABLES})


def stage_companies(spark: SparkSession, root: str) -> DataFrame:
    return Staged(spark, root).companies()


def stage_establishments(spark: SparkSession, root: str) -> DataFrame:
    return Staged(spark, root).establishments()


def stage_partners(spark: SparkSession, root: str) -> DataFrame:
    return Staged(spark, root).partners()


def stage_tax_regime(spark: SparkSession, root: str) -> DataFrame:
    return Staged(spark, root).tax_regime()


def stage_activities(spark: SparkSession, root: str) -> DataFrame:
    return Staged(spark, root).activities()


def stage_municipalities(spark: SparkSession, root: str) -> DataFrame:
    return Staged(spark, root).municipalities()


# ------------------------------------------------------------------------- intermediate


def company_profile(
    spark: SparkSession, root: str, as_of: str = rules.AS_OF, min_capital: int = rules.MIN_CAPITAL
) -> DataFrame:
    return Staged(spark, root, as_of=as_of, min_capital=min_capital).profile()


def ownership_structure(spark: SparkSession, root: str) -> DataFrame:
    return Staged(spark, root).ownership()


def company_dimension(
    spark: SparkSession, root: str, as_of: str = rules.AS_OF, min_capital: int = rules.MIN_CAPITAL
) -> DataFrame:
    st = Staged(spark, root, as_of=as_of, min_capital=min_capital)
    return profile.company_dimension(st.profile(), st.ownership())


# -------------------------------------------------------------------------------- marts


def scored_companies(st: Staged) -> DataFrame:
    return marts.score_companies(st.profile(), st.ownership(), as_of=st.as_of)


def score_companies(
    spark: SparkSession, root: str, as_of: str = rules.AS_OF, min_capital: int = rules.MIN_CAPITAL
) -> DataFrame:
    return marts.order_scored(scored_companies(Staged(spark, root, as_of=as_of, min_capital=min_capital)))


def top_prospects(
    spark: SparkSession, root: str, as_of: str = rules.AS_OF, min_capital: int = rules.MIN_CAPITAL
) -> DataFrame:
    """The 100 best prospects with high or medium potential and an e-mail address."""
    return marts.top_prospects(scored_companies(Staged(spark, root, as_of=as_of, min_capital=min_capital)), k=100)


def high_potential_companies(
    spark: SparkSession, root: str, as_of: str = rules.AS_OF, min_capital: int = rules.MIN_CAPITAL
) -> DataFrame:
    return marts.high_potential_companies(scored_companies(Staged(spark, root, as_of=as_of, min_capital=min_capital)))


def geo_sector_distribution(
    spark: SparkSession, root: str, as_of: str = rules.AS_OF, min_capital: int = rules.MIN_CAPITAL
) -> DataFrame:
    return marts.order_distribution(
        marts.geo_sector_distribution(Staged(spark, root, as_of=as_of, min_capital=min_capital).profile(), as_of=as_of)
    )


def _markets(
    spark: SparkSession, root: str, as_of: str = rules.AS_OF, min_capital: int = rules.MIN_CAPITAL
) -> DataFrame:
    return marts.market_metrics(Staged(spark, root, as_of=as_of, min_capital=min_capital).profile())


def market_metrics(
    spark: SparkSession, root: str, as_of: str = rules.AS_OF, min_capital: int = rules.MIN_CAPITAL
) -> DataFrame:
    return marts.public_market_metrics(_markets(spark, root, as_of, min_capital))


def scored_markets(
    spark: SparkSession, root: str, as_of: str = rules.AS_OF, min_capital: int = rules.MIN_CAPITAL
) -> DataFrame:
    return marts.score_markets(_markets(spark, root, as_of, min_capital), as_of=as_of)


def score_markets(
    spark: SparkSession, root: str, as_of: str = rules.AS_OF, min_capital: int = rules.MIN_CAPITAL
) -> DataFrame:
    return scored_markets(spark, root, as_of, min_capital).orderBy(
        F.col("score_oportunidade").desc(), F.col("empresas_qualificadas").desc(), F.col("ranking_geral")
    )


def best_expansion_markets(
    spark: SparkSession, root: str, as_of: str = rules.AS_OF, min_capital: int = rules.MIN_CAPITAL
) -> DataFrame:
    return marts.best_expansion_markets(scored_markets(spark, root, as_of, min_capital))


def regional_opportunities(
    spark: SparkSession, root: str, as_of: str = rules.AS_OF, min_capital: int = rules.MIN_CAPITAL
) -> DataFrame:
    return marts.regional_opportunities(scored_markets(spark, root, as_of, min_capital))


def _cohorts(
    spark: SparkSession, root: str, as_of: str = rules.AS_OF, min_capital: int = rules.MIN_CAPITAL
) -> DataFrame:
    return marts.kpi_cohorts_exact(
        Staged(spark, root, as_of=as_of, min_capital=min_capital).profile(), as_of=as_of
    )


def kpi_cohorts(
    spark: SparkSession, root: str, as_of: str = rules.AS_OF, min_capital: int = rules.MIN_CAPITAL
) -> DataFrame:
    return marts.kpi_cohorts(_cohorts(spark, root, as_of, min_capital))


def kpi_dashboard(
    spark: SparkSession, root: str, as_of: str = rules.AS_OF, min_capital: int = rules.MIN_CAPITAL
) -> DataFrame:
    return marts.order_kpis(marts.kpi_dashboard(_cohorts(spark, root, as_of, min_capital), as_of=as_of))


def national_vs_regional(
    spark: SparkSession, root: str, as_of: str = rules.AS_OF, min_capital: int = rules.MIN_CAPITAL
) -> DataFrame:
    return marts.national_vs_regional(marts.kpi_dashboard(_cohorts(spark, root, as_of, min_capital), as_of=as_of))


def partner_turnover(
    spark: SparkSession, root: str, as_of: str = rules.AS_OF, min_capital: int = rules.MIN_CAPITAL
) -> DataFrame:
    """Partners entering active companies per year, company size and sector."""
    st = Staged(spark, root, as_of=as_of, min_capital=min_capital)
    return marts.partner_turnover(st.partners(), st.profile())


def tech_share_by_state(
    spark: SparkSession, root: str, as_of: str = rules.AS_OF, min_capital: int = rules.MIN_CAPITAL
) -> DataFrame:
    st = Staged(spark, root, as_of=as_of, min_capital=min_capital)
    return marts.tech_share_by_state(profile.company_dimension(st.profile(), st.ownership()))
