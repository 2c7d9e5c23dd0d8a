"""From raw documents to training sequences: toxic documents and those without a language go, one
document of each group of near copies stays, secrets are masked, and the rest is packed.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame; every result is written and read
back before the next stage, so a failed run repeats one stage. ``root`` holds the tables, among
them ``labels``, from which the toxicity classifier learns.

Odd input: rows with a NULL text have no language and go; other repeated rows leave with the near
copies; empty tables pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrylake.llm import language, packing, queries, secret_scan, simhash, toxicity
from registrylake.llm.common import corpus_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier scores below one half."""
    model = toxicity.train_toxicity(docs, corpus_table(spark, root, "labels"), F.lit(True))
    return toxicity.score_toxicity(docs, model, out="_toxicity").filter("_toxicity < 0.5").select(*docs.columns)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language can be told; those without a letter, or far from every language, go."""
    profiles = language.language_profiles(docs, F.lit(True), documents=None)
    found = stored(language.identify_language(docs, profiles, out="_language"), "corpus-identified")
    least = language.least_score(found, found="_language")
    return found.filter((F.col("_language.lang") != language.UNKNOWN) & (F.col("_language.score") >= least)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose fingerprints link."""
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets in their texts masked and ``n_chars`` brought up to date."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of all documents with their training sequence and place in it."""
    return packing.pack_documents(docs, queries.vocabulary("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
