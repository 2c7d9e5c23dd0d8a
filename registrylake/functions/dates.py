"""Date expressions. The dump writes dates as ``YYYYMMDD`` text; some rows carry ISO
``YYYY-MM-DD``, zeros or junk."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from registrylake.functions.keys import col_

_EIGHT_DIGITS = r"^[0-9]{8}\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(c) -> Column:
    """A real calendar date from ``yyyyMMdd`` or ``yyyy-MM-dd`` text, else NULL
    ('0', '00000000', '20230230', junk)."""
    v = col_(c)
    return F.coalesce(
        F.when(v.rlike(_EIGHT_DIGITS), F.try_to_date(v, "yyyyMMdd")),
        F.when(v.rlike(_ISO_DATE), F.try_to_date(v, "yyyy-MM-dd")),
    )


def format_doc_date(c) -> Column:
    """Document form of a date: eight ASCII digits become ``YYYY-MM-DD`` by position with no
    calendar check; other text is kept unchanged; NULL becomes ''."""
    v = col_(c)
    return (
        F.when(
            v.rlike(_EIGHT_DIGITS),
            F.concat_ws("-", F.substring(v, 1, 4), F.substring(v, 5, 2), F.substring(v, 7, 2)),
        )
        .otherwise(F.coalesce(v, F.lit("")))
    )


def is_zero_or_null(c) -> Column:
    """True when a date text means "no date": NULL or only zeros ('0', '00000000')."""
    v = col_(c)
    return v.isNull() | v.rlike(r"^0+\z")


def years_crossed(start, as_of: str) -> Column:
    """Calendar-year boundaries crossed between ``start`` and ``as_of`` (not completed
    years): 2024-12-31 to 2025-01-15 is 1. Negative for future dates; NULL without a date."""
    return (F.lit(int(as_of[:4])) - F.year(col_(start))).cast("bigint")
