"""Word index of company names: which companies bear a word, in pages of bounded size.

A lookup page that only knows keys finds companies by name through static files, one for each word
and page. Common words are borne by a large share of all companies. Their keys are sorted in groups of
equal leading digits, which the form of the keys bounds; counts of the groups before tell each group
where it starts. So no task holds all companies of a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrylake.functions import keys
from registrylake.operators.name_match import plain_name
from registrylake.session import stored
from registrylake.sources import fs

PAGE_SIZE = 1000
#: Leading digits that companies are grouped by: at most 10,000 keys of eight digits share four.
_LEADING = 4
_STEP = 100


def company_words(companies: DataFrame, establishments: DataFrame) -> DataFrame:
    """``word, cnpj_basico`` over company names and trade names (raw tables), repeats included: runs of
    A-Z and 0-9 in the name without accents, in upper case."""
    names = companies.select("cnpj_basico", F.col("razao_social").alias("name")).unionAll(
        establishments.select("cnpj_basico", F.col("nome_fantasia").alias("name"))
    )
    known = names.filter(keys.valid_company_key() & F.col("name").isNotNull())
    words = F.explode(F.array_distinct(F.regexp_extract_all(plain_name("name"), F.lit("[A-Z0-9]+"), F.lit(0))))
    return known.select(words.alias("word"), "cnpj_basico")


def name_index(words: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """``word, page, companies, company_keys``: the companies of each word in order of key, ``page_size``
    to a page from page 1 on; ``companies`` counts all of the word."""
    leading = F.substring("cnpj_basico", 1, _LEADING)
    groups = stored(
        words.groupBy("word", leading.alias("leading")).agg(F.sort_array(F.collect_set("cnpj_basico")).alias("keys")), "word-keys"
    )
    word = Window.partitionBy("word")
    sizes = groups.select("word", "leading", F.size("keys").cast("bigint").alias("n"))
    starts = sizes.select(
        "word", "leading", F.sum("n").over(word).alias("companies"),
        (F.sum("n").over(word.orderBy("leading").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("start"),
    )
    page_of = lambda place: F.floor(place / page_size)
    page = F.explode(F.sequence(page_of(F.col("start")), page_of(F.col("start") + F.size("keys") - 1)))
    first = F.greatest(F.col("page") * page_size - F.col("start"), F.lit(0))
    last = F.least((F.col("page") + 1) * page_size - F.col("start"), F.size("keys"))
    parts = groups.join(starts, ["word", "leading"]).select("*", page.alias("page"))
    parts = parts.select("word", "page", "companies", F.slice("keys", (first + 1).cast("int"), (last - first).cast("int")).alias("keys"))
    return parts.groupBy("word", (F.col("page") + 1).cast("int").alias("page"), "companies").agg(
        F.sort_array(F.flatten(F.collect_list("keys"))).alias("company_keys")
    )


def page_path(word: str, page: int) -> str:
    """Place of a page below the index folder: ``<first two characters>/<word>/<page>.json``. A word too
    long for a folder name is cut into several folders."""
    return "/".join([word[:2], *(word[i : i + _STEP] for i in range(0, len(word), _STEP)), f"{page}.json"])


def write_index(index: DataFrame, root: str) -> int:
    """Writes every page as one JSON file under ``root``, from the tasks that hold them; returns the
    number of files. A repeated task replaces its files with equal ones."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = fs.resolve(root)
        for batch in batches:
            for word, page, text in zip(batch["word"], batch["page"], batch["json"]):
                path = fs.join(base, page_path(word, page))
                fs.ensure_dir(filesystem, path.rsplit("/", 1)[0])
                fs.write_atomic(filesystem, path, text.encode())
            yield pd.DataFrame({"n": [len(batch)]})

    pages = index.select("word", "page", F.to_json(F.struct(*index.columns)).alias("json"))
    return pages.mapInPandas(write, "n bigint").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
