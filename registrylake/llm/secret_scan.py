"""Secrets in whole texts: known forms, plus tokens that look like random keys.

Known forms are assignments (``password = ...``), access keys and hexadecimal digests. Other
long tokens of mixed letters and digits are judged by a battery of randomness tests. The
token's encoding (hexadecimal, base 32 and base 36 in either case, alphanumeric, base 64) is
inferred from its characters, and under the hypothesis of independent uniform draws from that
alphabet each test gives a probability: chi-squared uniformity over equal parts of the alphabet
and over letters common in words, other letters and digits, runs above and below the alphabet's
middle, and lag-one serial correlation. The smallest, corrected for the number of tests, is the
token's p-value. Keys have p-values spread evenly; words, identifiers and paths
crowd near zero, the more so the longer they are. So for each length class the p-values of
the whole corpus are counted, the even share is estimated from their upper half, and the
threshold is the lowest above which the excess over that share (tokens falsely taken for
keys) stays within ``FALSE_SHARE`` of those reported. The share is taken at the upper end of its
sampling error: a few keys, or a single one, are reported as they would be among many, at the
price of a few identifiers in each length class.

Odd input: a NULL text has no secrets; repeated rows stay; tokens of any length are read
whole; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ASSIGN = re.compile(
    r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
_LEAST_VALUE = 12
KINDS = ("assign", "access", "hex", "random")

#: Encodings tried in this order, with their alphabets in value order. A smaller alphabet comes
#: before those that hold it: a key that happens to fit it is as uniform there.
ALPHABETS = {
    "hex": "0123456789ABCDEF",
    "lower hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower base32": "abcdefghijklmnopqrstuvwxyz234567",
    "base36": "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "lower base36": "abcdefghijklmnopqrstuvwxyz0123456789",
    "alphanumeric": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
}
_VALUES = {name: {c: i for i, c in enumerate(letters)} for name, letters in ALPHABETS.items()}
#: Letters that make up most of words and identifiers.
_COMMON = set("acdeilnorstACDEILNORST")
_SORTS = {name: np.array([0 if c in _COMMON else 1 if c.isalpha() else 2 for c in letters]) for name, letters in ALPHABETS.items()}
_SEPARATORS = str.maketrans("", "", "-_")
#: Share of reported random tokens that may be none.
FALSE_SHARE = 0.05
_STEPS = 50
_PARTS = 4


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _evenness(part: np.ndarray, share: np.ndarray) -> float:
    """P-value of chi-squared over parts with these expected shares: Wilson-Hilferty turns it
    into a normal deviate."""
    expected, k = len(part) * share, len(share) - 1
    chi = float((((np.bincount(part, minlength=k + 1) - expected) ** 2) / expected).sum())
    return 0.5 * math.erfc((((chi / k) ** (1 / 3) - (1 - 2 / (9 * k))) / math.sqrt(2 / (9 * k))) / math.sqrt(2))


def _encoding(token: str) -> tuple[str | None, str]:
    """Name of the first alphabet that holds the token, and its characters without padding.
    Hexadecimal keys may be written in groups."""
    letters = token.rstrip("=")
    digits = letters.translate(_SEPARATORS)
    for name, values in _VALUES.items():
        held = digits if name.endswith("hex") else letters
        if all(c in values for c in held):
            return name, held
    return None, letters


def randomness(token: str) -> float:
    """P-value of the battery: small when ``token`` is no independent uniform draw."""
    name, letters = _encoding(token)
    if name is None or len(letters) < 8:
        return 0.0
    values = _VALUES[name]
    place = np.array([values[c] for c in letters])
    x = place.astype(float)
    n, size = len(x), len(values)
    parts = np.arange(size) * _PARTS // size
    tests = [_evenness(parts[place], np.bincount(parts) / size)]
    if not name.endswith("hex"):
        tests.append(_evenness(_SORTS[name][place], np.bincount(_SORTS[name]) / size))
    # Runs above and below the middle of the alphabet.
    high = x >= size / 2
    a, b = int(high.sum()), int(n - high.sum())
    if not a or not b:
        return 0.0
    mean = 2 * a * b / n + 1
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    tests.append(_two_sided((1 + int((high[1:] != high[:-1]).sum()) - mean) / spread))
    centred = x - x.mean()
    tests.append(_two_sided(float((centred[1:] * centred[:-1]).sum() / max((centred**2).sum(), 1e-9)) * math.sqrt(n)))
    return min(1.0, len(tests) * min(tests))


def length_class(length: int) -> int:
    """Lengths judged together: 20 to 23, 24 to 31, 32 to 47, 48 to 63, and so on."""
    power = length.bit_length() - 1
    return 2 * power + (length >= 3 << (power - 1))


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the known forms, by start, then kind as listed."""
    spans = [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= _LEAST_VALUE]
    spans += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    return [(a, b, KINDS[k]) for a, b, k in sorted(spans, key=lambda s: (s[0], s[2]))]


def random_tokens(text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int, int, float]]:
    """``(start, end, length class, p-value)`` of other long tokens that hold a letter and a
    digit and overlap no known form."""
    # Known spans are in order of start; the furthest end so far tells whether one of them reaches a token.
    starts, reach = [a for a, _, _ in known], list(accumulate((b for _, b, _ in known), max))
    out = []
    for m in _TOKEN.finditer(text):
        token = m[0]
        if token.isalpha() or not re.search("[0-9]", token) or not re.search("[A-Za-z]", token):
            continue
        before = bisect_left(starts, m.end())
        if not before or reach[before - 1] <= m.start():
            out.append((m.start(), m.end(), length_class(len(token)), randomness(token)))
    return out


def _count_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        found = [
            (kind, min(int(p * _STEPS), _STEPS - 1))
            for text in pdf["text"]
            if text
            for _, _, kind, p in random_tokens(text, known_spans(text))
        ]
        yield pd.DataFrame(found, columns=["length_class", "step"]).value_counts().rename("n").reset_index()


def token_thresholds(docs: DataFrame, text: str = "text", false_share: float = FALSE_SHARE) -> dict[int, float]:
    """Lowest p-value reported for each length class, from the tokens of all ``docs``. Classes
    and steps of the p-value are few, whatever the corpus."""
    counts = (
        docs.select(F.col(text).alias("text"))
        .mapInPandas(_count_tokens, "length_class int, step int, n long")
        .groupBy("length_class", "step")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    steps: dict[int, np.ndarray] = {}
    for row in counts:
        steps.setdefault(row["length_class"], np.zeros(_STEPS))[row["step"]] += row["n"]
    out = {}
    for kind, n in steps.items():
        above = n[::-1].cumsum()[::-1]
        # Upper end of the number of keys with p-values in the upper half: three where none was seen.
        upper = n[_STEPS // 2 :].sum() + 1
        even = 2 * (upper + 2 * math.sqrt(upper)) / _STEPS
        excess = above - even * (_STEPS - np.arange(_STEPS))
        allowed = np.flatnonzero((excess <= false_share * above) & (above > 0))
        out[kind] = max(float(allowed[0]), 0.5) / _STEPS if len(allowed) else 1.1
    return out


def find_secrets(docs: DataFrame, text: str = "text", out: str = "secrets", thresholds: dict[int, float] | None = None) -> DataFrame:
    """``docs`` with ``out``: an array of ``(kind, start, end)`` in code points, end exclusive,
    by start, then kind (``assign``, ``access``, ``hex``, ``random``)."""
    limits = token_thresholds(docs, text) if thresholds is None else thresholds

    @F.pandas_udf("array<string>")
    def scan(texts: pd.Series) -> pd.Series:
        found = []
        for t in texts:
            known = known_spans(t or "")
            more = [(a, b, "random") for a, b, kind, p in random_tokens(t or "", known) if p >= limits.get(kind, 1.1)]
            spans = sorted(known + more, key=lambda s: (s[0], KINDS.index(s[2])))
            found.append([f"{k}:{a}:{b}" for a, b, k in spans])
        return pd.Series(found, dtype=object)

    return docs.withColumn(out, scan(F.col(text)))


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; all rows and columns stay."""
    limits = token_thresholds(docs, text)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        def masked(t: str | None) -> str | None:
            if not t:
                return t
            known = known_spans(t)
            spans = known + [(a, b, "") for a, b, kind, p in random_tokens(t, known) if p >= limits.get(kind, 1.1)]
            parts, at = [], 0
            for a, b, _ in sorted(spans):
                if a >= at:
                    parts += [t[at:a], mask]
                at = max(at, b)
            return "".join([*parts, t[at:]])

        return pd.Series([masked(t) for t in texts], dtype=object)

    return docs.withColumn(text, clean(F.col(text)))
