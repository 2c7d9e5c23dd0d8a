"""Closure-risk model: the chance that an active establishment gets closed, learned from
establishments already closed versus still active.

Features come from joins the analytical models already use (company size and capital,
activity sector and technology flag, region, tax regime, partner counts, age, contacts),
so the training set is one row per establishment built with distributed joins. The model
is Spark ML's logistic regression; training and scoring run on executors. Train and test
rows are split by a hash of the key, so the split is repeatable and independent of
partitioning, and the held-out area under the ROC curve is reported with the scores.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrylake import rules
from registrylake.functions import dates

CATEGORICAL = ["porte_empresa_desc", "setor_economico", "regiao", "regime_tributario_atual", "tipo_estabelecimento"]
NUMERIC = [
    "log_capital", "anos_funcionamento", "total_socios", "socios_pessoa_juridica", "is_tech",
    "has_email", "has_phone",
]


def closure_features(
    establishments: DataFrame,
    companies: DataFrame,
    activities: DataFrame,
    municipalities: DataFrame,
    tax_regime: DataFrame,
    ownership: DataFrame,
    as_of: str = rules.AS_OF,
) -> DataFrame:
    """One feature row per active or closed establishment (staged tables in), with
    ``label`` 1.0 for closed and 0.0 for active."""
    est = establishments.filter(F.col("situacao_cadastral_desc").isin("ATIVA", "BAIXADA")).select(
        "cnpj_completo", "cnpj_basico", "tipo_estabelecimento", "situacao_cadastral_desc",
        "data_inicio_atividade", "data_situacao_cadastral", "cnae_principal_codigo", "codigo_municipio", "email_clean",
        "telefone1_formatado",
    )
    comp = companies.groupBy("cnpj_basico").agg(
        F.min("porte_empresa_desc").alias("porte_empresa_desc"),
        F.max("capital_social_valor").alias("capital_social_valor"),
    )
    reg = tax_regime.groupBy("cnpj_basico").agg(F.min("regime_tributario_atual").alias("regime_tributario_atual"))
    act = activities.select("cnae_codigo", "setor_economico", "is_tech_sector")
    mun = municipalities.select("municipio_codigo", "regiao")
    own = ownership.select("cnpj_basico", "total_socios", "socios_pessoa_juridica")
    j = (
        est.join(comp, "cnpj_basico", "left")
        .join(reg, "cnpj_basico", "left")
        .join(own, "cnpj_basico", "left")
        .join(act, est["cnae_principal_codigo"] == act["cnae_codigo"], "left")
        .join(mun, est["codigo_municipio"] == mun["municipio_codigo"], "left")
    )

    # A closed establishment stopped ageing when it closed.
    closed_age = F.year("data_situacao_cadastral") - F.year("data_inicio_atividade")
    age = F.when(F.col("situacao_cadastral_desc") == "BAIXADA", closed_age).otherwise(
        dates.years_crossed("data_inicio_atividade", as_of)
    )

    def cat(c: str):
        return F.coalesce(F.col(c), F.lit("NAO_INFORMADO")).alias(c)

    return j.select(
        "cnpj_completo",
        *[cat(c) for c in CATEGORICAL],
        F.log1p(F.greatest(F.coalesce(F.col("capital_social_valor").cast("double"), F.lit(0.0)), F.lit(0.0))).alias(
            "log_capital"
        ),
        F.coalesce(age.cast("double"), F.lit(0.0)).alias("anos_funcionamento"),
        F.coalesce(F.col("total_socios").cast("double"), F.lit(0.0)).alias("total_socios"),
        F.coalesce(F.col("socios_pessoa_juridica").cast("double"), F.lit(0.0)).alias("socios_pessoa_juridica"),
        F.coalesce(F.col("is_tech_sector"), F.lit(False)).cast("double").alias("is_tech"),
        (F.coalesce(F.col("email_clean"), F.lit("")) != "").cast("double").alias("has_email"),
        (F.coalesce(F.col("telefone1_formatado"), F.lit("")) != "").cast("double").alias("has_phone"),
        (F.col("situacao_cadastral_desc") == "BAIXADA").cast("double").alias("label"),
    )


def is_holdout(key: str = "cnpj_completo", percent: int = 20):
    """Repeatable hash split: about ``percent``% of keys are held out."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(100)) < percent


def closure_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def closure_risk(features: DataFrame) -> tuple[DataFrame, float]:
    """Fit on the training split; return scores for active establishments
    ``(cnpj_completo, closure_probability, in_holdout)`` and the held-out ROC AUC."""
    train = features.filter(~is_holdout())
    test = features.filter(is_holdout())
    model = closure_pipeline().fit(train)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    auc = float(evaluator.evaluate(model.transform(test)))
    active = features.filter(F.col("label") == 0.0)
    scored = model.transform(active).select(
        "cnpj_completo",
        vector_to_array("probability")[1].alias("closure_probability"),
        is_holdout().alias("in_holdout"),
    )
    return scored, auc
