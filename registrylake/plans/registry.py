"""Jobs for quality checks, audits, samples, statistics, ownership graphs, sketches, link
discovery, archives, the manifest and the stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrylake import rules, schemas
from registrylake.operators import documents as docs
from registrylake.operators import graph, marts, name_index, ownership_reports, profile, quality, registry_stats, sketches, staging
from registrylake.plans import models
from registrylake.plans.documents import DOCUMENT_TABLES
from registrylake.plans.publish import utc_iso, written
from registrylake.session import fresh_dir
from registrylake.sources import links
from registrylake.sources.snapshot import read_table, read_tables

DEFAULT_SEED = "42"
DEFAULT_RUN_TS = "2025-01-15 12:00:00"
DEFAULT_BASE_URL = "https://downloads.example.org/registry"


def _raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_tables(spark, root, schemas.RAW_TABLES)


# -------------------------------------------------------------------------- quality


def quality_report(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The twenty key tests with failure counts; failing rows are stored per test."""
    store = store or fresh_dir(spark, "quality")
    return quality.quality_report(_raw(spark, root), store)


def referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    return quality.referential_integrity(_raw(spark, root))


def repeated_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_rows_report(_raw(spark, root))


# -------------------------------------------------------------------------- samples


def sample_keys(spark: SparkSession, root: str, n: int = 10, seed: str = DEFAULT_SEED) -> DataFrame:
    return registry_stats.sample_keys(read_table(spark, root, "estabelecimento"), n, seed)


def coverage_sample(spark: SparkSession, root: str, n: int = 10, seed: str = DEFAULT_SEED) -> DataFrame:
    return registry_stats.coverage_sample(
        read_table(spark, root, "estabelecimento"), read_table(spark, root, "simples"),
        read_table(spark, root, "socio"), n, seed,
    )


def establishments_with(spark: SparkSession, root: str) -> DataFrame:
    est = read_table(spark, root, "estabelecimento")
    return registry_stats.establishments_with(est, read_table(spark, root, "simples"), "simples").unionByName(
        registry_stats.establishments_with(est, read_table(spark, root, "socio"), "socio")
    )


# ------------------------------------------------------------------------ statistics


def validate_identifiers(spark: SparkSession, root: str) -> DataFrame:
    return registry_stats.validate_identifiers(read_table(spark, root, "estabelecimento"))


def normalize_identifiers(spark: SparkSession, root: str) -> DataFrame:
    return registry_stats.normalize_identifiers(read_table(spark, root, "socio"), "cnpj_cpf_socio")


def company_branch_summary(spark: SparkSession, root: str) -> DataFrame:
    return registry_stats.company_branch_summary(read_table(spark, root, "estabelecimento"))


def email_domains(spark: SparkSession, root: str) -> DataFrame:
    return registry_stats.email_domains(read_table(spark, root, "estabelecimento"))


def openings_by_month(spark: SparkSession, root: str) -> DataFrame:
    return registry_stats.openings_by_month(read_table(spark, root, "estabelecimento"))


def closures_by_month(spark: SparkSession, root: str) -> DataFrame:
    return registry_stats.closures_by_month(read_table(spark, root, "estabelecimento"), read_table(spark, root, "motivo"))


def business_survival(spark: SparkSession, root: str, as_of: str = rules.AS_OF) -> DataFrame:
    """Share of establishments still open after each year of life, per economic sector."""
    return registry_stats.business_survival(
        read_table(spark, root, "estabelecimento"), models.Staged(spark, root).activities(), as_of
    )


# ----------------------------------------------------------------------------- graphs


def company_groups(spark: SparkSession, root: str) -> DataFrame:
    return graph.company_groups(read_table(spark, root, "socio"))


def ultimate_owners(spark: SparkSession, root: str) -> DataFrame:
    return graph.ultimate_owners(read_table(spark, root, "socio"))


def shared_partners(spark: SparkSession, root: str) -> DataFrame:
    return graph.shared_partners(read_table(spark, root, "socio"))


def market_concentration_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Share of each state's active companies held by its economic groups, largest first."""
    groups = graph.company_groups(read_table(spark, root, "socio"))
    presence = ownership_reports.group_presence(models.Staged(spark, root).profile(), groups)
    ordered = written(ownership_reports.in_rank_order(presence), fresh_dir(spark, "group-ranks"))
    return ownership_reports.market_concentration(ordered)


def partner_portfolios(spark: SparkSession, root: str) -> DataFrame:
    """Companies of every individual partner."""
    return ownership_reports.partner_portfolios(read_table(spark, root, "socio"), models.Staged(spark, root).profile())


# ---------------------------------------------------------------------------- sketches


def approx_distinct_partners_by_state(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_partners_by_state(
        read_table(spark, root, "estabelecimento"), read_table(spark, root, "socio")
    )


def approx_capital_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_capital_quantiles(models.Staged(spark, root).profile())


def approx_top_activities(spark: SparkSession, root: str) -> DataFrame:
    return sketches.top_activities(read_table(spark, root, "estabelecimento"))


# ------------------------------------------------------------------------------ links


def extract_release_links(spark: SparkSession, root: str) -> DataFrame:
    return links.extract_release_links(read_table(spark, root, "portal_pages"))


# --------------------------------------------------------------- archives and manifest


def _archive_items(spark: SparkSession, root: str) -> DataFrame:
    return docs.build_documents(read_tables(spark, root, DOCUMENT_TABLES)).filter(F.col("cnpj").isNotNull())


def publish_name_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Word index of all company names; every page is also a JSON file under ``<out>/files``."""
    out = out or fresh_dir(spark, "name-index")
    words = name_index.company_words(read_table(spark, root, "empresa"), read_table(spark, root, "estabelecimento"))
    index = written(name_index.name_index(words), f"{out}/pages")
    name_index.write_index(index, f"{out}/files")
    return index


# ---------------------------------------------------------------------- stored models

MODEL_TABLES = [
    "dim_empresas", "segmentacao_empresas", "distribuicao_geografica_setorial",
    "oportunidades_mercado", "kpis_dashboard", "stg_cnae", "stg_municipios",
]


def model_frames(st: models.Staged, prof: DataFrame) -> dict[str, DataFrame]:
    """The stored models of one snapshot, from its company profile."""
    own = st.ownership()
    return {
        "dim_empresas": profile.company_dimension(prof, own),
        "segmentacao_empresas": marts.score_companies(prof, own, as_of=st.as_of),
        "distribuicao_geografica_setorial": marts.geo_sector_distribution(prof, as_of=st.as_of),
        "oportunidades_mercado": marts.score_markets(marts.market_metrics(prof), as_of=st.as_of),
        "kpis_dashboard": marts.kpi_dashboard(marts.kpi_cohorts_exact(prof, as_of=st.as_of), as_of=st.as_of),
        "stg_cnae": staging.stage_activities(st.raw("cnae")),
        "stg_municipios": staging.stage_municipalities(st.raw("municipio")),
    }


def materialize_models(
    spark: SparkSession, root: str, out: str | None = None,
    as_of: str = rules.AS_OF, min_capital: int = rules.MIN_CAPITAL,
) -> DataFrame:
    """Overwrite the seven stored models under ``out`` for the analysis date ``as_of`` and
    report their row counts, read back from the stored tables. The staged entity tables stay
    lazy views; the company profile, which five models read, is joined once into a working
    table."""
    out = out or fresh_dir(spark, "models")
    st = models.Staged(spark, root, as_of=as_of, min_capital=min_capital)
    prof = written(st.profile(), fresh_dir(spark, "profile"))
    rows = []
    for name, df in model_frames(st, prof).items():
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "model string, rows bigint")


# ------------------------------------------------------------------------ risk model


def closure_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Closure probability of every active establishment, with the model's held-out ROC
    AUC on each row."""
    from registrylake.operators import risk

    st = models.Staged(spark, root)
    features = risk.closure_features(
        st.establishments(), st.companies(), st.activities(), st.municipalities(), st.tax_regime(), st.ownership()
    )
    scored, auc = risk.closure_risk(features)
    return scored.withColumn("holdout_auc", F.lit(auc))


def predict_company_growth(spark: SparkSession, root: str, year: int = 2024, store: str | None = None) -> DataFrame:
    """Chance that each company opens a further establishment in ``year``, learnt from the years
    before it, and whether it did. The model is stored under ``store`` in ``model`` for later scoring,
    its ranking quality in that year in ``report``."""
    from registrylake.operators import growth

    st, store = models.Staged(spark, root), store or fresh_dir(spark, "growth")
    years = [*range(year - growth.TRAINING_YEARS, year), year]
    features = growth.growth_features(
        years, st.establishments(), st.companies(), st.partners(), st.tax_regime(), st.activities(), st.municipalities()
    )
    features = written(features, f"{store}/features")
    model = growth.train_growth(features.filter(F.col("year") < year))
    model.write().save(f"{store}/model")
    scored = growth.score_growth(model, features.filter(F.col("year") == year))
    written(growth.ranking_report(scored), f"{store}/report")
    return scored


def rate_prospects(company_profile: DataFrame, ownership: DataFrame, customers: DataFrame, store: str) -> DataFrame:
    """How much every active company outside the list ``customers`` (``cnpj_basico``) resembles it. The
    model is stored under ``<store>/model`` for later scoring."""
    from registrylake.operators import lookalikes

    traits = written(lookalikes.company_traits(company_profile, ownership), f"{store}/traits")
    model = lookalikes.train_likeness(traits, customers)
    model.write().save(f"{store}/model")
    return lookalikes.score_prospects(model, traits, customers)
