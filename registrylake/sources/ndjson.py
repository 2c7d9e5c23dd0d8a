"""Line-delimited JSON document files: export grouped by key prefix, and a lenient reader
that unwraps envelopes and drops blank, malformed and keyless lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrylake.schemas import PREFIX_COLUMN
from registrylake.functions import keys, text


def write_ndjson(items: DataFrame, path: str) -> None:
    """Write ``json`` lines into one folder per ``cnpj_prefix`` (``cnpj_prefix=07/...``).

    Rows are rebalanced on the prefix: each task writes into one prefix folder rather than
    one small file into every folder, and adaptive execution splits the partition of a
    prefix that holds a large share of the rows over several tasks (and merges small ones)
    from the shuffle's measured sizes -- no sampling pass over the documents. Files are compressed
    with gzip, which readers of line-delimited JSON open as they are."""
    (
        items.select(F.col("json").alias("value"), PREFIX_COLUMN)
        .hint("rebalance", PREFIX_COLUMN)
        .write.mode("overwrite")
        .option("compression", "gzip")
        .partitionBy(PREFIX_COLUMN)
        .text(path)
    )


def count_lines_by_prefix(spark: SparkSession, path: str) -> DataFrame:
    """Lines per prefix folder of an export, read back from the files (prefix as text)."""
    return (
        spark.read.schema(f"value string, {PREFIX_COLUMN} string").text(path)
        .groupBy(PREFIX_COLUMN)
        .agg(F.count(F.lit(1)).alias("documents"))
    )


def exportable(items: DataFrame) -> DataFrame:
    """Items whose company key starts with two ASCII digits (a prefix folder exists)."""
    return items.filter(keys.is_digits(F.col(PREFIX_COLUMN), 2))


def read_ndjson(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """``(cnpj, json)`` per kept line of the NDJSON files under ``path``.

    A line is kept when it is one complete JSON object whose document (the value of
    ``json_output`` when that field exists, else the object itself) has a non-empty string
    ``cnpj``. The document keeps all its fields, in their order and with their types; it is
    written compactly and every text is whitespace-normalised.
    """
    lines = spark.read.option("recursiveFileLookup", str(recursive).lower()).text(path)
    # Exploding an array of one keeps Spark from parsing again in each condition below.
    parsed = F.struct(F.try_parse_json("value").alias("line"), F.get_json_object("value", "$").alias("whole"))
    parsed = lines.select("value", F.explode(F.array(parsed)).alias("parsed")).select("value", "parsed.*").filter("line is not null")
    # A compact line that equals its first value holds nothing else; any other line is looked at closely.
    complete = (F.col("value").startswith("{") & (F.col("whole") == F.col("value"))) | text.is_json_object("value")
    wrapped = F.variant_get("line", "$.json_output", "variant")
    docs = parsed.filter(complete).select("value", "whole", wrapped.isNotNull().alias("wrapped"), F.coalesce(wrapped, "line").alias("doc"))
    key = F.variant_get("doc", "$.cnpj", "variant")
    kept = docs.filter((F.schema_of_variant(key) == "STRING") & (F.try_variant_get("doc", "$.cnpj", "string") != ""))
    compact = F.when(F.col("wrapped"), F.get_json_object("value", "$.json_output")).otherwise(F.col("whole"))
    return kept.select(
        text.collapse_whitespace(F.try_variant_get("doc", "$.cnpj", "string")).alias("cnpj"),
        text.collapse_json_whitespace(compact).alias("json"),
    )
