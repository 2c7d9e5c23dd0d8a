"""Jobs that build, export and look up establishment documents, and the single-aspect
views of the document fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrylake.operators import documents as docs
from registrylake.session import fresh_dir
from registrylake.sources import ndjson
from registrylake.sources.snapshot import read_table, read_tables

DOCUMENT_TABLES = ["estabelecimento", "empresa", "simples", "socio", "natureza", "municipio", "qualificacao"]
ALL_PREFIXES = [f"{i:02d}" for i in range(100)]


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_tables(spark, root, DOCUMENT_TABLES)


def join_registry(spark: SparkSession, root: str) -> DataFrame:
    return docs.join_registry(_tables(spark, root))


def enrich_partners(spark: SparkSession, root: str) -> DataFrame:
    return docs.enrich_partners(read_table(spark, root, "socio"), read_table(spark, root, "qualificacao"))


def nest_partners(spark: SparkSession, root: str) -> DataFrame:
    return docs.nest_partners(read_table(spark, root, "socio"), read_table(spark, root, "qualificacao"))


def document_phones(spark: SparkSession, root: str) -> DataFrame:
    return docs.document_phones(read_table(spark, root, "estabelecimento"))


def document_dates(spark: SparkSession, root: str) -> DataFrame:
    return docs.document_dates(read_table(spark, root, "estabelecimento"), read_table(spark, root, "simples"))


def document_activities(spark: SparkSession, root: str) -> DataFrame:
    return docs.document_activities(read_table(spark, root, "estabelecimento"))


def document_labels(spark: SparkSession, root: str) -> DataFrame:
    return docs.document_labels(read_table(spark, root, "estabelecimento"), read_table(spark, root, "empresa"))


def normalize_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Partner rows with every text value trimmed and collapsed."""
    return docs.normalize_whitespace(read_table(spark, root, "socio"))


def build_documents(spark: SparkSession, root: str) -> DataFrame:
    """``(cnpj, cnpj_prefix, json, hash)`` for every establishment row."""
    return docs.build_documents(_tables(spark, root))


def documents_for_prefix(spark: SparkSession, root: str, prefixes=ALL_PREFIXES) -> DataFrame:
    """Documents of the chosen key prefixes (all of them unless narrowed)."""
    return docs.documents_for_prefix(_tables(spark, root), prefixes)


def lookup_documents(spark: SparkSession, root: str, keys: DataFrame | None = None) -> DataFrame:
    """Documents of requested keys; by default every key of the published state, i.e. a
    refresh of all previously published documents. Unknown keys give no row."""
    tables = _tables(spark, root)
    if keys is None:
        keys = read_table(spark, root, "doc_hashes").select("cnpj")
    return docs.lookup_documents(tables, keys)


def flatten_documents(spark: SparkSession, root: str) -> DataFrame:
    records = docs.canonical_documents(_tables(spark, root))
    return docs.flatten_documents(records)


def export_document_ndjson(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every exportable document as one JSON line into its prefix folder and return
    the lines written per prefix, counted from the written files."""
    out = out or fresh_dir(spark, "ndjson")
    items = ndjson.exportable(docs.build_documents(_tables(spark, root)))
    ndjson.write_ndjson(items, out)
    return ndjson.count_lines_by_prefix(spark, out).orderBy("cnpj_prefix")
