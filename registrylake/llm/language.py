"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams (one to three letters, word edges
marked) of a language's training documents, in order. A document's own list is compared with
each profile by the out-of-place distance: the sum over its n-grams of how far their ranks
lie apart, and the list length for n-grams that the profile lacks. The nearest profile wins.

Odd input: a NULL text, or one without a letter, is ``und`` with score 0; without training
documents every text is ``und``; ties go to the first language in text order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PROFILE_SIZE = 300
#: About this many texts of each language are read for its profile.
TRAINING_DOCUMENTS = 2000
UNKNOWN = "und"

Profiles = dict[str, np.ndarray]


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three code points, packed into one integer each, and their
    counts. Everything but letters separates words and counts as one edge mark."""
    lowered = (text or "").lower()
    table = {ord(c): " " for c in set(lowered) if not c.isalpha()}
    points = np.frombuffer(f" {' '.join(lowered.translate(table).split())} ".encode("utf-32-le"), dtype="<u4").astype(np.int64)
    if len(points) <= 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    two = points[:-1] << 21 | points[1:]
    three = two[:-1] << 21 | points[2:]
    # A word edge alone, and grams with an edge inside, say nothing of the language.
    return np.unique(np.concatenate([points[points != 32], two, three[points[1:-1] != 32]]), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams, most frequent first; ties by n-gram."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def out_of_place(own: np.ndarray, profile_sorted: np.ndarray, profile_rank: np.ndarray) -> float:
    """Out-of-place distance as a share of the largest possible one."""
    at = np.minimum(np.searchsorted(profile_sorted, own), len(profile_sorted) - 1)
    far = np.where(profile_sorted[at] == own, np.abs(profile_rank[at] - np.arange(len(own))), PROFILE_SIZE)
    return float(far.sum()) / (PROFILE_SIZE * len(own))


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for lang, rows in pdf.groupby("lang"):
            pairs = [ngram_counts(t) for t in rows["text"]]
            frame = pd.DataFrame({"gram": np.concatenate([g for g, _ in pairs]), "n": np.concatenate([n for _, n in pairs])})
            yield frame.groupby("gram", as_index=False)["n"].sum().assign(lang=lang)


def language_profiles(docs: DataFrame, usable: Column, text: str = "text", lang: str = "lang", documents: int | None = TRAINING_DOCUMENTS) -> Profiles:
    """Profile of each non-NULL ``lang`` among the ``usable`` rows. Languages with many different texts
    are thinned to about ``documents`` of them by a hash, or all are read if that is None; copies of a text
    count once."""
    rows = docs.filter(usable & F.col(lang).isNotNull() & F.col(text).isNotNull())
    rows = rows.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n")).collect()}
    if not sizes:
        return {}
    step = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, max(1, n // documents) if documents else 1)])
    counts = (
        rows.filter(F.pmod("hash", step[F.col("lang")]) == 0)
        .groupBy("lang", "hash").agg(F.min("text").alias("text")).select("lang", "text")
        .mapInPandas(_count_grams, "gram long, n long, lang string")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    best = counts.withColumn("rank", rank).filter(F.col("rank") <= PROFILE_SIZE).collect()
    out: dict[str, list] = {k: [] for k in sorted(sizes)}
    for row in sorted(best, key=lambda r: (r["lang"], r["rank"])):
        out[row["lang"]].append(row["gram"])
    return {k: np.array(v, dtype=np.int64) for k, v in out.items() if v}


def identify_language(docs: DataFrame, profiles: Profiles, text: str = "text", out: str = "language") -> DataFrame:
    """``docs`` with ``out``: a struct of ``lang`` and ``score``, 0 to 1, the share of the
    largest possible distance that the document stays below."""
    names = list(profiles)
    indexed = [(p[order], order) for p in profiles.values() for order in [np.argsort(p, kind="stable")]]

    @F.pandas_udf("lang string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        found = []
        for t in texts:
            own = ranked(*ngram_counts(t))
            far = [out_of_place(own, *p) for p in indexed] if len(own) else []
            at = int(np.argmin(far)) if far else -1
            found.append((names[at], 1 - far[at]) if far else (UNKNOWN, 0.0))
        return pd.DataFrame(found, columns=["lang", "score"])

    return docs.withColumn(out, nearest(F.col(text)))


def least_score(identified: DataFrame, lang: str = "lang", found: str = "language") -> float:
    """Score below which a text is in none of the languages: half the mean score of all ``identified`` documents
    with a letter whose language is known. ``found`` is what :func:`identify_language` added. Random letters and
    unknown scripts fall below it; texts in a known language stay well above, short ones too."""
    known = identified.filter(F.col(lang).isNotNull() & (F.col(f"{found}.lang") != UNKNOWN))
    return (known.agg(F.mean(f"{found}.score")).first()[0] or 0.0) / 2
