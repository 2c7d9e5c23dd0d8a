"""Text quality from weak supervision: rules vote, expectation-maximisation weighs them.

Each rule looks at one measure of the whole text and votes good, bad or abstains. How often a
rule votes right is not given: expectation-maximisation estimates, from how the rules agree
over all documents, each rule's chance of each vote on good and on bad documents and the share
of good ones. A document's quality is the posterior probability of being good under that
model. Documents with equal votes have equal posteriors, so the estimation needs only the
counts of vote patterns. The rules bound their number, and the driver repeats the few sums over them
until nothing changes.

All of it is DataFrame expressions. A text's repeated three-word windows are found by
sorting the 64-bit hashes of its windows inside the row, so texts are never shuffled.

Odd input: a NULL text has no words; it fails the base checks like any short text. Repeated
rows stay; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrylake.llm.common import stored

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
KEEP_FROM = 0.5
#: A rule's bad votes fall on at most this share of the good documents. Agreement alone cannot
#: tell a fault that only one rule sees from a habit of good texts; this bound does.
MOST_WRONG = 0.01
#: The estimation ends when no chance changes by more than this.
STABLE = 1e-9
_SPACE = "[ \\t\\n\\x0B\\f\\r]+"

#: Rule: measure, limits outside which it votes bad, and the range in which it votes good (NULL:
#: it never does). Otherwise it abstains. A fault that a text lacks says little for it, so the
#: rules that look for one fault do not vote good.
RULES = {
    "symbols": ("try_divide(n_symbols, n_words)", (None, 0.1), None),
    "repeated_words": ("try_divide(n_repeat_words, n_words)", (None, 0.35), None),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", (None, 0.3), None),
    "capitals": ("try_divide(n_capitals, word_chars)", (None, 0.4), None),
    "exclamations": ("try_divide(n_exclamations, n_words)", (None, 0.2), None),
    "word_length": ("try_divide(word_chars, n_words)", (2.0, 14.0), (3.0, 9.0)),
    "distinct_words": ("try_divide(n_distinct_words, sqrt(n_words))", (2.0, None), (4.0, None)),
}


def _removed(text: str, characters: str) -> Column:
    """How many of the given single-byte characters the text holds."""
    return sum(
        (F.octet_length(text) - F.octet_length(F.replace(F.col(text), F.lit(c), F.lit(""))) for c in characters),
        F.lit(0),
    ).cast("long")


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text, plus the counts that the rules read, all over the whole text:
    words, their code points, symbols, repeated lines with a word, words in three-word windows
    that occur twice or more, capitals, exclamation marks and distinct words."""
    rest = [c for c in docs.columns if c != text]
    base = docs.select(*rest, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    split = base.withColumns(
        {
            "_words": F.filter(F.split("_text", _SPACE), lambda w: w != ""),
            "_lines": F.filter(F.split("_text", "\n"), lambda x: x.rlike("[^ \\t\\n\\x0B\\f\\r]")),
            "n_symbols": _removed("_text", SYMBOLS),
            "n_exclamations": _removed("_text", "!"),
            "n_capitals": F.length(F.regexp_replace("_text", "[^\\p{Lu}]+", "")).cast("long"),
            "word_chars": F.length("_text").cast("long") - _removed("_text", " \t\n\x0b\f\r"),
        }
    )
    counted = split.select(
        *rest, "n_symbols", "n_exclamations", "n_capitals", "word_chars",
        F.size("_words").cast("long").alias("n_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_distinct_words"),
        # Windows as (hash, place), in hash order, so equal windows are neighbours.
        _windows().alias("_windows"),
    )
    # A window repeats when its hash equals that of the one before or after it.
    repeats = F.expr("""filter(
        zip_with(_windows, slice(_windows, 2, greatest(size(_windows), 1)), (x, y) -> case when x.h = y.h then array(x.i, y.i) end),
        p -> p is not null)""")
    covered = F.expr("size(array_distinct(flatten(transform(flatten(_repeats), i -> array(i, i + 1, i + 2)))))")
    return (
        counted.withColumn("_repeats", repeats)
        .withColumn("n_repeat_words", covered.cast("long"))
        .drop("_windows", "_repeats")
    )


def _windows() -> Column:
    """Three-word windows of ``_words`` as (hash, place), sorted."""
    return F.expr("""sort_array(transform(
        zip_with(zip_with(slice(_words, 1, greatest(size(_words) - 2, 0)), slice(_words, 2, greatest(size(_words) - 2, 0)),
                          (a, b) -> struct(a, b)),
                 slice(_words, 3, greatest(size(_words) - 2, 0)),
                 (p, c) -> xxhash64(p.a, p.b, c)),
        (h, i) -> struct(h, i)))""")


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def _outside(value: Column, limits: tuple[float | None, float | None]) -> Column:
    low, high = limits
    return (value < low if low is not None else F.lit(False)) | (value > high if high is not None else F.lit(False))


def votes() -> dict[str, Column]:
    """1 good, 0 bad, NULL abstains (also where a measure has no words to look at)."""
    return {
        f"vote_{name}": F.when(_outside(F.expr(measure), bad), 0).when(
            F.lit(False) if good is None else ~_outside(F.expr(measure), good), 1
        )
        for name, (measure, bad, good) in RULES.items()
    }


def _posterior(model: dict[str, tuple[float, float, float, float]], share: float) -> Column:
    """Probability of being good. ``model``: each vote's chance of good and bad votes on good
    documents, then on bad ones."""
    logit = F.lit(0.0) + F.log(F.lit(share / (1 - share)))
    for vote, (good_good, bad_good, good_bad, bad_bad) in model.items():
        column = F.col(vote)
        abstain = (1 - good_good - bad_good) / (1 - good_bad - bad_bad)
        logit += F.log(F.when(column == 1, good_good / good_bad).when(column == 0, bad_good / bad_bad).otherwise(abstain))
    return 1 / (1 + F.exp(-logit))


def _good(votes: tuple, model: dict[str, tuple[float, float, float, float]], share: float) -> float:
    """The value of :func:`_posterior` for one pattern."""
    good, bad = share, 1 - share
    for vote, (good_good, bad_good, good_bad, bad_bad) in zip(votes, model.values(), strict=True):
        good *= good_good if vote == 1 else bad_good if vote == 0 else 1 - good_good - bad_good
        bad *= good_bad if vote == 1 else bad_bad if vote == 0 else 1 - good_bad - bad_bad
    return good / (good + bad)


def estimate(names: list[str], patterns: list[tuple]) -> tuple[dict[str, tuple[float, float, float, float]], float]:
    """Expectation-maximisation over ``patterns``: the votes of the rules ``names`` and a count. It
    starts from bad votes that are rarely wrong, which tells good from bad, and ends when stable."""
    model, share = dict.fromkeys(names, (0.5, 0.001, 0.3, 0.3)), 0.8
    total, change = sum(n for *_, n in patterns), 1.0
    while total and change > STABLE:
        weighed = [(votes, n * p, n * (1 - p)) for *votes, n in patterns for p in [_good(votes, model, share)]]
        good, bad = sum(g for _, g, _ in weighed), sum(b for _, _, b in weighed)
        found = {}
        for at, name in enumerate(names):
            hits = {v: [sum(w[side] for w in weighed if w[0][at] == v) for side in (1, 2)] for v in (1, 0)}
            found[name] = (
                (hits[1][0] + 1) / (good + 3), min((hits[0][0] + 1) / (good + 3), MOST_WRONG),
                (hits[1][1] + 1) / (bad + 3), (hits[0][1] + 1) / (bad + 3),
            )
        before = [share, *(x for name in names for x in model[name])]
        model, share = found, (good + 1) / (total + 2)
        change = max(abs(a - b) for a, b in zip(before, [share, *(x for name in names for x in model[name])], strict=True))
    return model, share


def judge_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text, plus its measures, ``base_failed``, ``quality`` (posterior
    probability of being good) and ``kept``."""
    measured = stored(text_measures(docs, text).withColumns(votes()).withColumn("base_failed", base_failed()), "quality-votes")
    names = list(votes())
    # At most three to the number of rules patterns. Texts that fail the base checks are decided and
    # would only teach the model the faults that those checks see.
    patterns = measured.filter(~F.col("base_failed")).groupBy(*names).agg(F.count(F.lit(1)).alias("n")).collect()
    quality = _posterior(*estimate(names, sorted(map(tuple, patterns), key=str)))
    return measured.withColumn("quality", quality).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= KEEP_FROM)).drop(*names)
