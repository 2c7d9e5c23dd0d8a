"""Release-link discovery on the registry portal's index pages.

Links are extracted and resolved with column expressions only: ``regexp_extract_all``
finds double-quoted ``href`` values, and relative references are resolved against the page
URL with RFC 3986 dot-segment removal done by an ``aggregate`` over the path segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# href="VALUE" with the attribute name in any case (not as the tail of another attribute
# name), double quotes only, value ending in .zip in any case.
_HREF = r'(?i)(?<![\w-])href="([^"]*\.zip)"'
# Scheme, authority with its slashes, path, and query with fragment.
_URL = r"(?s)^(?:([A-Za-z][A-Za-z0-9+.-]*):)?(//[^/?#]*)?([^?#]*)(.*)$"


def _remove_dot_segments(path: Column) -> Column:
    """RFC 3986 dot-segment removal over a '/'-separated absolute path."""
    segments = F.split(path, "/", -1)
    stack = F.aggregate(
        F.slice(segments, 2, 1 << 30),
        F.array().cast("array<string>"),
        lambda acc, s: F.when(s == ".", acc)
        .when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .otherwise(F.concat(acc, F.array(s))),
    )
    last = F.element_at(segments, -1)
    trailing = F.when(last.isin(".", ".."), F.lit("/")).otherwise(F.lit(""))
    return F.concat(F.lit("/"), F.array_join(stack, "/"), trailing)


def resolve_reference(base: Column, ref: Column) -> Column:
    """Absolute URL of ``ref`` relative to ``base``; values starting with 'http' (any case)
    are taken as they are."""
    base_scheme, base_authority, base_path, base_tail = (F.regexp_extract(base, _URL, k) for k in range(1, 5))
    scheme, authority, path, tail = (F.regexp_extract(ref, _URL, k) for k in range(1, 5))
    origin = F.concat(base_scheme, F.lit(":"), base_authority)
    folder = F.regexp_replace(base_path, r"[^/]*\z", "")
    own_path = F.when(path.startswith("/"), _remove_dot_segments(path)).otherwise(path)
    joined = F.concat(F.when(folder == "", F.lit("/")).otherwise(folder), path)
    base_query = F.when(tail.startswith("#"), F.regexp_replace(base_tail, "(?s)#.*", "")).otherwise(F.lit(""))
    return (
        F.when(F.lower(ref).startswith("http"), ref)
        .when(scheme != "", F.concat(scheme, F.lit(":"), authority, own_path, tail))
        .when(authority != "", F.concat(base_scheme, F.lit(":"), authority, own_path, tail))
        .when(path == "", F.concat(origin, base_path, base_query, tail))
        .when(path.startswith("/"), F.concat(origin, own_path, tail))
        .otherwise(F.concat(origin, _remove_dot_segments(joined), tail))
    )


def extract_release_links(pages: DataFrame) -> DataFrame:
    """Distinct ``(url, file_name)`` of archive links across pages ``(url, html)``."""
    links = pages.select(
        F.col("url").alias("page"),
        F.explode(F.regexp_extract_all(F.col("html"), F.lit(_HREF), 1)).alias("ref"),
    )
    resolved = links.select(resolve_reference(F.col("page"), F.col("ref")).alias("url")).distinct()
    path = F.regexp_extract(F.col("url"), _URL, 3)
    return resolved.select("url", F.substring_index(path, "/", -1).alias("file_name"))
