"""Registry keys: a company is ``cnpj_basico`` (8 digits); an establishment adds
``cnpj_ordem`` (4) and ``cnpj_dv`` (2 check digits). Keys stay text: leading zeros matter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_key(basico="cnpj_basico", ordem="cnpj_ordem", dv="cnpj_dv") -> Column:
    """The 14-character establishment key; NULL when any part is NULL."""
    return F.concat(col_(basico), col_(ordem), col_(dv))


def key_prefix(key="cnpj_basico") -> Column:
    """First two characters of a key, as text (the storage partition value)."""
    return F.substring(col_(key), 1, 2)


def split_key(key: str | Column):
    """Inverse of :func:`full_key`: (basico, ordem, dv) columns of a 14-character key."""
    k = col_(key)
    return F.substring(k, 1, 8), F.substring(k, 9, 4), F.substring(k, 13, 2)


def is_digits(c, n: int | None = None) -> Column:
    """True when the text is only ASCII digits (exactly ``n`` of them when given);
    NULL input gives false."""
    pattern = r"^[0-9]+\z" if n is None else rf"^[0-9]{{{n}}}\z"
    return F.coalesce(col_(c).rlike(pattern), F.lit(False))


def valid_company_key(c="cnpj_basico") -> Column:
    """Company key rule of every staged model: exactly eight ASCII digits."""
    return is_digits(c, 8)


def valid_establishment_key() -> Column:
    """Establishment key rule: eight-digit company key, order of length 4, check digits of
    length 2 (length only)."""
    return (
        valid_company_key("cnpj_basico")
        & F.coalesce(F.length("cnpj_ordem") == 4, F.lit(False))
        & F.coalesce(F.length("cnpj_dv") == 2, F.lit(False))
    )


def valid_lookup_code(c="codigo") -> Column:
    """Lookup code rule: non-empty and only ASCII digits."""
    return is_digits(c)
