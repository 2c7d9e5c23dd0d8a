"""Company growth: the chance that a company opens a further establishment within a year.

Features describe a company as it was known on a date: establishments opened before it, closures, tax
options and partner entries dated before it, and values that carry no date. Whatever is dated on the
day or later is left out, so a model learnt from past years can be judged on the next one. One pass
over the tables gives the features of several dates: rows are counted per company and date, with
partial sums before each shuffle.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Years that the model learns from, right before the one it predicts.
TRAINING_YEARS = 4
CATEGORICAL = ["porte_empresa_desc", "setor_economico", "regiao"]
NUMERIC = [
    "log_opened", "opened_last_year", "opened_last_five_years", "years_since_last", "years_since_first", "closed_share",
    "several_states", "log_capital", "log_partners", "has_corporate_partner", "in_simples",
]



def growth_features(
    years: list[int], establishments: DataFrame, companies: DataFrame, partners: DataFrame,
    tax_regime: DataFrame, activities: DataFrame, municipalities: DataFrame,
) -> DataFrame:
    """One row per company and year with an establishment opened before that year (staged tables in):
    ``cnpj_basico, year``, the features on its first day, and whether the company ``grew`` in it."""
    day, year = F.make_date("year", F.lit(1), F.lit(1)), F.explode(F.array(*map(F.lit, years))).alias("year")
    start = F.col("data_inicio_atividade")
    sector = activities.select(F.col("cnae_codigo").alias("cnae_principal_codigo"), "setor_economico")
    region = municipalities.select(F.col("municipio_codigo").alias("codigo_municipio"), "regiao")
    placed = establishments.filter(start.isNotNull()).join(sector, "cnae_principal_codigo", "left").join(region, "codigo_municipio", "left")

    opened = start < day
    count = lambda condition: F.count_if(F.coalesce(condition, F.lit(False)))
    known = lambda column: F.when(opened, F.col(column))
    ended = (F.col("situacao_cadastral_desc") == "BAIXADA") & F.coalesce(F.col("data_situacao_cadastral") < day, F.lit(True))
    own = placed.select("*", year).groupBy("cnpj_basico", "year").agg(
        count(opened).alias("n"), count(~opened & (start < F.add_months(day, 12))).alias("n_new"),
        count(opened & (start >= F.add_months(day, -12))).alias("n_one"), count(opened & (start >= F.add_months(day, -60))).alias("n_five"),
        count(opened & ended).alias("n_closed"), F.min(start).alias("first"), F.max(F.when(opened, start)).alias("last"),
        (F.min(known("uf")) != F.max(known("uf"))).alias("spread"),
        F.min(known("setor_economico")).alias("setor_economico"), F.min(known("regiao")).alias("regiao"),
    ).filter("n > 0")

    entered = F.coalesce(F.col("data_entrada_sociedade") < day, F.lit(True))
    joined = partners.select("cnpj_basico", "data_entrada_sociedade", "tipo_documento_socio", year).filter(entered)
    people = joined.groupBy("cnpj_basico", "year").agg(
        F.count(F.lit(1)).alias("n_partners"), F.max((F.col("tipo_documento_socio") == "CNPJ").cast("double")).alias("has_corporate_partner")
    )
    opted = F.coalesce(F.col("data_opcao_simples") < day, F.col("tem_opcao_simples"), F.lit(False))
    left = F.coalesce(F.col("data_exclusao_simples") < day, F.lit(False))
    tax = tax_regime.select("cnpj_basico", "data_opcao_simples", "data_exclusao_simples", "tem_opcao_simples", year)
    tax = tax.groupBy("cnpj_basico", "year").agg(F.max((opted & ~left).cast("double")).alias("in_simples"))
    size = companies.groupBy("cnpj_basico").agg(F.min("porte_empresa_desc").alias("porte_empresa_desc"), F.max("capital_social_valor").alias("capital"))

    number = lambda column: F.coalesce(column.cast("double"), F.lit(0.0))
    return own.join(size, "cnpj_basico", "left").join(people, ["cnpj_basico", "year"], "left").join(tax, ["cnpj_basico", "year"], "left").select(
        "cnpj_basico", "year", (F.col("n_new") > 0).alias("grew"),
        *(F.coalesce(c, F.lit("NAO_INFORMADO")).alias(c) for c in CATEGORICAL),
        F.log("n").alias("log_opened"), F.log1p("n_one").alias("opened_last_year"), F.log1p("n_five").alias("opened_last_five_years"),
        number(F.datediff(day, "last") / 365).alias("years_since_last"), number(F.datediff(day, "first") / 365).alias("years_since_first"),
        number(F.col("n_closed") / F.col("n")).alias("closed_share"), number(F.col("spread")).alias("several_states"),
        F.log1p(F.greatest(number(F.col("capital")), F.lit(0.0))).alias("log_capital"), F.log1p(number(F.col("n_partners"))).alias("log_partners"),
        number(F.col("has_corporate_partner")).alias("has_corporate_partner"), number(F.col("in_simples")).alias("in_simples"),
    )


def train_growth(features: DataFrame) -> PipelineModel:
    """Logistic regression on the features of past years."""
    indexed, encoded = ([f"{c}_{kind}" for c in CATEGORICAL] for kind in ("index", "vector"))
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + NUMERIC, outputCol="features"),
        LogisticRegression(labelCol="label", maxIter=100, regParam=1e-4),
    ]).fit(features.withColumn("label", F.col("grew").cast("double")))


def score_growth(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``cnpj_basico, probability, grew`` by a trained or loaded model."""
    return model.transform(features.withColumn("label", F.col("grew").cast("double"))).select(
        "cnpj_basico", vector_to_array("probability")[1].alias("probability"), "grew"
    )


def ranking_report(scored: DataFrame) -> DataFrame:
    """One row: the share of pairs of a grown and another company that are ranked rightly (area under
    the ROC curve), the mean probability and the share that grew."""
    judged = scored.select("probability", F.col("grew").cast("double").alias("label"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", numBins=0).evaluate(judged)
    return judged.agg(F.lit(auc).alias("ranked_rightly"), F.mean("probability").alias("mean_probability"), F.mean("label").alias("share_grew"))
