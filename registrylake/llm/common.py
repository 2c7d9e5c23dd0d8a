"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrylake.session import fresh_dir


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table stored as ``<name>.parquet`` under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a fresh folder in the cluster's shared checkpoint directory and
    read back: later steps read the table instead of recomputing it, also after executors
    are lost."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(column: str, divisor: int) -> Column:
    """CRC-32 of the id's decimal text, modulo ``divisor``: a fixed split into folds. NULL
    for a NULL id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def in_fold(column: str, divisor: int, remainder: int) -> Column:
    """Whether the id falls in that fold (false for a NULL id)."""
    return F.coalesce(id_remainder(column, divisor) == remainder, F.lit(False))
