"""Registry identifier expressions: bulk masking and check-digit validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from registrylake import rules
from registrylake.functions.keys import col_


def only_digits(c) -> Column:
    """The text with every character other than 0-9 removed."""
    return F.regexp_replace(col_(c), r"[^0-9]", "")


def mask_identifier(c) -> Column:
    """Keep digits, cut to 14, and punctuate as 00.000.000/0000-00; shorter input is masked
    as far as it goes ('123456' gives '12.345.6')."""
    d = F.substring(only_digits(c), 1, 14)
    n = F.length(d)
    return F.concat(
        F.substring(d, 1, 2),
        F.when(n > 2, F.concat(F.lit("."), F.substring(d, 3, 3))).otherwise(F.lit("")),
        F.when(n > 5, F.concat(F.lit("."), F.substring(d, 6, 3))).otherwise(F.lit("")),
        F.when(n > 8, F.concat(F.lit("/"), F.substring(d, 9, 4))).otherwise(F.lit("")),
        F.when(n > 12, F.concat(F.lit("-"), F.substring(d, 13, 2))).otherwise(F.lit("")),
    )


def _check_digit(d: Column, weights: list[int]) -> Column:
    total = None
    for i, w in enumerate(weights):
        term = F.substring(d, i + 1, 1).cast("int") * F.lit(w)
        total = term if total is None else total + term
    r = F.pmod(total, F.lit(11))
    return F.when(r < 2, F.lit(0)).otherwise(F.lit(11) - r)


def identifier_verdict(c) -> Column:
    """Audit verdict of a 14-digit identifier, first match: 'wrong_length', 'repeated_digit',
    'valid', else 'wrong_check_digit'. Non-digits are stripped, never truncated."""
    d = only_digits(c)
    dv1 = _check_digit(d, rules.CHECK_WEIGHTS_1)
    dv2 = _check_digit(d, rules.CHECK_WEIGHTS_2)
    ok = (dv1 == F.substring(d, 13, 1).cast("int")) & (dv2 == F.substring(d, 14, 1).cast("int"))
    return (
        F.when(F.length(d) != 14, F.lit("wrong_length"))
        .when(d.rlike(r"^([0-9])\1{13}\z"), F.lit("repeated_digit"))
        .when(ok, F.lit("valid"))
        .otherwise(F.lit("wrong_check_digit"))
    )
