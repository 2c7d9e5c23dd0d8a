"""Customer names matched to registry companies although they were typed differently.

Names are compared by a key without accents, punctuation, extra spaces and trailing legal forms. An
account takes the companies with its key; if there are none, those whose key is one edit away: one
character more, less or different, or two neighbours swapped.

Keys one edit apart are found by an index of deletion variants: both lose one character in every
possible way, and an equality join brings together what leaves the same rest. The places and the
characters lost tell which of those pairs are one edit apart. A rest has at most a few hundred keys that
lose one character to it, so no key is compared with all others and no group grows with the registry.
Rests are many times larger than the names that they come from, so both sides are shuffled by a hash of
the rest and merged; neither is ever gathered to be sent out whole.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrylake.functions import keys
from registrylake.functions.text import collapse_whitespace
from registrylake.session import stored

#: Legal forms that end company names.
LEGAL_FORMS = ["LTDA", "ME", "EPP", "EIRELI", "SLU", "SA"]


@F.pandas_udf(T.StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Upper-case text without accents and other marks (Spark has no canonical decomposition)."""

    def plain(name: str | None) -> str | None:
        if name is None or name.isascii():
            return name and name.upper()
        return "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] != "M").upper()

    return names.map(plain)


def name_key(plain: Column) -> Column:
    """What two spellings of one name have in common, from :func:`plain_name`'s result."""
    kept = collapse_whitespace(F.regexp_replace(collapse_whitespace(plain), "[^A-Z0-9 ]", ""))
    return F.regexp_replace(kept, f"(?: (?:{'|'.join(LEGAL_FORMS)}))+\\z", "")


def _variants(names: DataFrame, key: str) -> DataFrame:
    """``key`` with the hash of every rest after losing one character, and that character's place; the
    whole key has place -1."""
    place = F.explode(F.sequence(F.lit(-1), F.length(key) - 1)).alias(f"{key}_place")
    return names.select(key, place).select(key, f"{key}_place", F.xxhash64(_rest(key)).alias("rest"))


def _rest(key: str) -> Column:
    at = F.col(f"{key}_place")
    return F.when(at < 0, F.col(key)).otherwise(F.concat(F.substring(key, F.lit(1), at), F.substring(key, at + 2, F.length(key))))


def one_edit_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct pairs ``wanted, key`` that are one edit apart, from distinct non-empty ``wanted`` in
    ``left`` and ``key`` in ``right``."""
    a, b = F.col("wanted_place"), F.col("key_place")
    one_lost = (a < 0) != (b < 0)
    replaced = (a >= 0) & (a == b)
    swapped = (a >= 0) & (b >= 0) & (F.abs(a - b) == 1) & (F.substring("wanted", a + 1, F.lit(1)) == F.substring("key", b + 1, F.lit(1)))
    near = _variants(left, "wanted").hint("merge").join(_variants(right, "key").hint("merge"), "rest")
    near = near.filter((one_lost | replaced | swapped) & (_rest("wanted") == _rest("key")))
    return near.select("wanted", "key").filter("wanted != key").distinct()


def match_accounts(accounts: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per distinct ``account``: the least number of ``edits`` to a company's name (0 or 1),
    how many ``companies`` match with that, and the smallest key among them. A link with more than one
    company is ambiguous. Accounts without a match have no edits, 0 companies and no key."""
    asked = stored(accounts.select("account").distinct().withColumn("wanted", name_key(plain_name("account"))), "accounts")
    named = companies.filter(keys.valid_company_key("cnpj_basico")).select("cnpj_basico", name_key(plain_name("razao_social")).alias("key"))
    named = stored(named.filter("key != ''"), "company-names")
    # Companies with one name are counted per name; the few with several are kept apart, to count once.
    spellings = named.groupBy("cnpj_basico").agg(F.min("key").alias("key"), F.max("key").alias("other"))
    single = spellings.filter("key = other").groupBy("key").agg(F.count(F.lit(1)).alias("companies"), F.min("cnpj_basico").alias("cnpj_basico"))
    several = named.join(spellings.filter("key != other").select("cnpj_basico"), "cnpj_basico", "left_semi").distinct()
    single, several = stored(single, "single-names"), stored(several, "several-names")
    known = single.select("key").union(several.select("key")).distinct()
    wanted = asked.filter("wanted != ''").select("wanted").distinct()
    equal = wanted.join(known, F.col("wanted") == F.col("key")).withColumn("edits", F.lit(0))
    near = one_edit_pairs(wanted.join(known, F.col("wanted") == F.col("key"), "left_anti"), known).withColumn("edits", F.lit(1))
    pairs = stored(equal.unionByName(near), "name-pairs")
    once = pairs.join(several, "key").select("wanted", "edits", F.lit(1).cast("long").alias("companies"), "cnpj_basico").distinct()
    found = pairs.join(single, "key").select("wanted", "edits", "companies", "cnpj_basico").unionByName(once)
    best = found.groupBy("wanted").agg(F.min("edits").alias("edits"), F.sum("companies").alias("companies"), F.min("cnpj_basico").alias("cnpj_basico"))
    return asked.join(best, "wanted", "left").select("account", "edits", F.coalesce("companies", F.lit(0)).cast("long").alias("companies"), "cnpj_basico")
