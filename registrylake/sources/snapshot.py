"""Reading one snapshot's tables stored as Parquet, one ``<table>.parquet`` per table
under a root folder, with the fixed all-text schemas (nothing inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registrylake import schemas
from registrylake.schemas import RAW_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw registry table under ``root``; registry tables get their fixed schema."""
    reader = spark.read
    if name in RAW_TABLES:
        reader = reader.schema(schemas.raw_schema(name))
    elif name == "doc_hashes":
        reader = reader.schema(schemas.STATE_SCHEMA)
    return reader.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}
