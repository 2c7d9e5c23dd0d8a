"""Corpus jobs over whole tables: each reads ``<table>.parquet`` under a root folder, applies one
operator with its production parameters and returns one row per document (or piece, vector,
notice) with the figures that a consumer compares."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrylake.llm import byte_bpe, importance, language, licenses, packing, piece_bpe, quality_votes, resharding, secret_scan, simhash, toxicity, vector_graph
from registrylake.llm.common import corpus_table, in_fold

SHARDS = 40


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: the one in TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents moved from one shard per source into 40 of near equal bytes."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text", "source")
    moved = resharding.reshard(docs, "source", SHARDS)
    return moved.select(
        "doc_id", resharding.row_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "moved",
    )


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.find_licenses(corpus_table(spark, root, "documents").select("doc_id", "text"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    docs = simhash.with_fingerprint(corpus_table(spark, root, "documents").select("doc_id", "text")).drop("text")
    groups = simhash.near_duplicate_groups(simhash.stored(docs, "simhash-documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents tokenised and packed into sequences of 2048 tokens."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json", tokenizers)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, known forms counted and digested apart from random tokens."""
    found = secret_scan.find_secrets(corpus_table(spark, root, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: ~s.startswith("random:"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(F.array_join(known, ","), 256).alias("base_sha256"), F.array_join("secrets", ",").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; the fifth of the ids that is held out is never learnt from."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.train_toxicity(docs, corpus_table(spark, root, "labels"), ~in_fold("doc_id", 5, 0))
    scored = toxicity.score_toxicity(docs, model, out="score")
    return scored.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; the third of the ids that is held out is never learnt from."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text", "lang")
    profiles = language.language_profiles(docs, F.col("doc_id").isNotNull() & ~in_fold("doc_id", 3, 1))
    found = language.identify_language(docs.drop("lang"), profiles)
    return found.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by rules that vote."""
    judged = quality_votes.judge_quality(corpus_table(spark, root, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vector_graph.near_duplicate_vectors(corpus_table(spark, root, "embeddings").select("vec_id", "embedding"))


def byte_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document and the bytes they decode to, as digests."""
    path = vocabulary("byte_bpe_multi_50k.tiktoken", tokenizers)
    encoded = byte_bpe.encode_texts(corpus_table(spark, root, "documents").select("doc_id", "text"), path)
    return encoded.select(
        "doc_id", F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def piece_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests."""
    path = vocabulary("piece_bpe_32k.model", tokenizers)
    encoded = piece_bpe.encode_pieces(corpus_table(spark, root, "documents").select("doc_id", "text"), path)
    return encoded.select(
        "doc_id", (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"), F.sha2(F.col("tokens.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def benchmark_like(spark: SparkSession, root: str) -> DataFrame:
    """Importance of every document for resembling the benchmark texts, and the twentieth drawn by it."""
    return importance.resample(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))
