"""Code decoding, numeric parsing and bucketing expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from registrylake.functions.keys import col_


def decode(c, labels: Mapping[str, str], fallback: Column | str | None) -> Column:
    """Code to label by exact text, falling back to ``fallback`` (a column, a constant or
    NULL) for anything else, NULL included."""
    v = col_(c)
    expr = None
    for code, label in labels.items():
        expr = F.when(v == code, F.lit(label)) if expr is None else expr.when(v == code, F.lit(label))
    other = fallback if isinstance(fallback, Column) else F.lit(fallback)
    return expr.otherwise(other)


def to_int(c) -> Column:
    """Code text read as an integer, NULL when it is not one."""
    return F.expr(f"try_cast({_sql_name(c)} as int)") if isinstance(c, str) else c.try_cast("int")


def _sql_name(c: str) -> str:
    return f"`{c}`"


def parse_money(c) -> Column:
    """Share capital with a decimal comma as ``decimal(18,2)``: NULL, '' and '0' give 0.00;
    otherwise every ',' becomes '.', and text that is not a number gives NULL
    ('1.500,75' gives NULL)."""
    v = col_(c)
    parsed = F.regexp_replace(v, ",", ".").try_cast("decimal(18,2)")
    return F.when(v.isNull() | (v == "") | (v == "0"), F.lit(0).cast("decimal(18,2)")).otherwise(parsed)


def s_n_flag(c) -> Column:
    """'S' / 'N' option, compared in upper case, as a nullable boolean."""
    u = F.upper(col_(c))
    return F.when(u == "S", F.lit(True)).when(u == "N", F.lit(False))


def classify_ranges(n: Column, ranges: Sequence[tuple[int, int, str]], fallback: str) -> Column:
    """Label of the first inclusive ``(low, high, label)`` range holding ``n``."""
    expr = None
    for low, high, label in ranges:
        cond = n.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(fallback))


def contains_any(c, words: Sequence[str]) -> Column:
    """True when the text contains any of ``words``, ignoring letter case but not accents;
    NULL gives false."""
    v = F.lower(col_(c))
    cond = None
    for w in words:
        term = F.contains(v, F.lit(w.lower()))
        cond = term if cond is None else (cond | term)
    return F.coalesce(cond, F.lit(False))


def first_match(conditions: Sequence[tuple[Column, str]], fallback: str | None) -> Column:
    """First-match ``when`` chain over ``(condition, label)``; a NULL test falls through."""
    expr = None
    for cond, label in conditions:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(fallback))


def percent(numerator: Column, denominator: Column) -> Column:
    """``round(100 * numerator / denominator, 2)`` for non-negative integer counts, rounded
    half away from zero on the exact fraction with integer arithmetic; a zero or NULL
    denominator gives NULL. Returned as double."""
    n = numerator.cast("long")
    d = denominator.cast("long")
    twice = F.lit(20000) * n + d
    hundredths = (twice - F.pmod(twice, F.lit(2) * d)) / (F.lit(2) * d)
    return F.when(d > 0, (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("double"))
