"""Prospects that resemble a sales team's customers.

The customers are examples of one kind; whether another company would buy is unknown. So the model
learns to tell customers from all other companies, and how sure it takes a company for a customer is its
likeness. Whoever shares what the customers have in common ranks high without being one of them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ["size", "capital", "sector", "region", "regime", "age", "partners"]
FLAGS = ["is_tech_sector", "is_capital", "has_email", "has_phone", "has_foreign_partner", "has_corporate_partner"]


def company_traits(profile: DataFrame, ownership: DataFrame) -> DataFrame:
    """Traits of every active company, one row for each distinct set of them that its head offices show.
    Amounts are put into steps that grow with them, so that any range of them can matter; what is
    unknown is a trait of its own."""
    step = lambda column, per_tenfold: F.floor(F.log10(F.greatest(F.col(column).cast("double"), F.lit(0.0)) + 1) * per_tenfold)
    traits = {
        "size": F.col("porte_empresa_desc"), "capital": step("capital_social_valor", 4), "sector": F.col("setor_economico"),
        "region": F.col("regiao"), "regime": F.col("regime_tributario_atual"), "age": step("anos_funcionamento", 4), "partners": step("total_socios", 4),
    }
    flags = {
        "is_tech_sector": F.col("is_tech_sector"), "is_capital": F.col("is_capital"), "has_email": F.col("email_clean") != "",
        "has_phone": F.col("telefone1_formatado") != "", "has_foreign_partner": F.col("tem_participacao_estrangeira"),
        "has_corporate_partner": F.col("tem_participacao_corporativa"),
    }
    owned = ownership.select("cnpj_basico", "total_socios", "tem_participacao_estrangeira", "tem_participacao_corporativa")
    return profile.filter("is_empresa_ativa").join(owned, "cnpj_basico", "left").select(
        "cnpj_basico",
        *(F.coalesce(c.cast("string"), F.lit("unknown")).alias(name) for name, c in traits.items()),
        *(F.coalesce(c, F.lit(False)).cast("double").alias(name) for name, c in flags.items()),
    ).distinct()


def train_likeness(traits: DataFrame, customers: DataFrame) -> PipelineModel:
    """Logistic regression of being in the list ``customers`` (``cnpj_basico``) on the traits."""
    listed = customers.select("cnpj_basico").distinct().withColumn("label", F.lit(1.0))
    known = traits.join(listed, "cnpj_basico", "left").fillna(0.0, ["label"])
    if known.filter("label = 1").isEmpty():
        raise ValueError("no customer in the list is an active company, so there is nothing to learn from")
    indexed, encoded = ([f"{c}_{kind}" for c in CATEGORICAL] for kind in ("index", "vector"))
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + FLAGS, outputCol="features"),
        LogisticRegression(labelCol="label", maxIter=100, regParam=1e-4),
    ]).fit(known)


def score_prospects(model: PipelineModel, traits: DataFrame, customers: DataFrame) -> DataFrame:
    """``cnpj_basico, likeness`` of every company that is no customer, by its most alike head office."""
    others = traits.join(customers.select("cnpj_basico"), "cnpj_basico", "left_anti")
    return model.transform(others).groupBy("cnpj_basico").agg(F.max(vector_to_array("probability")[1]).alias("likeness"))
