"""Column functions on hand-built rows, including odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from registrylake.functions import codes, dates, identifiers, keys, text
from registrylake.operators import staging


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_doc_dates_format_without_calendar_check(spark):
    df = one_col(spark, ["20200131", "20200230", "00000000", "0", None, "2019-05-01", " 20200101"])
    got = [r[0] for r in df.select(dates.format_doc_date("v")).collect()]
    assert got == ["2020-01-31", "2020-02-30", "0000-00-00", "0", "", "2019-05-01", " 20200101"]


def test_parse_date_accepts_real_dates_only(spark):
    df = one_col(spark, ["20200131", "20200230", "00000000", "0", None, "2019-05-01", "2019-5-1", "x"])
    got = [r[0] for r in df.select(dates.parse_date("v")).collect()]
    assert got == [dt.date(2020, 1, 31), None, None, None, None, dt.date(2019, 5, 1), None, None]


def test_years_crossed_counts_calendar_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 31),), (dt.date(2025, 1, 1),), (dt.date(2026, 3, 1),), (None,)], "d date")
    got = [r[0] for r in df.select(dates.years_crossed("d", "2025-01-15")).collect()]
    assert got == [1, 0, -1, None]


def test_parse_money(spark):
    df = one_col(spark, ["1000,50", "", None, "1.000,50", "0", "10000", "1500,00"])
    got = [r[0] for r in df.select(codes.parse_money("v")).collect()]
    assert got == [Decimal("1000.50"), Decimal("0.00"), Decimal("0.00"), None, Decimal("0.00"),
                   Decimal("10000.00"), Decimal("1500.00")]


def test_percent_rounds_half_away_from_zero_exactly(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 5), (1, 0), (201, 20000)], "n long, d long")
    got = [r[0] for r in df.select(codes.percent(F.col("n"), F.col("d"))).collect()]
    # 12.5 -> 12.5; 33.333 -> 33.33; 66.667 -> 66.67; zero denominator -> NULL; 1.005 -> 1.01
    assert got == [12.5, 33.33, 66.67, 0.0, None, 1.01]


def test_key_rules_do_not_trim(spark):
    df = one_col(spark, ["12345678", "1234567", "1234567A", None, " 1234567", "12345678 "])
    got = [r[0] for r in df.select(keys.valid_company_key("v")).collect()]
    assert got == [True, False, False, False, False, False]


def test_collapse_whitespace_unicode(spark):
    # made-up partner names with tabs, no-break spaces and line breaks
    df = one_col(spark, ["  ANA\tMARIA  SILVA  ", "", None, "JOSÉ\n\r\nDA  COSTA", "***123**", " X　"])
    got = [r[0] for r in df.select(text.collapse_whitespace("v")).collect()]
    assert got == ["ANA MARIA SILVA", "", None, "JOSÉ DA COSTA", "***123**", "X"]
    # idempotent
    again = [r[0] for r in spark.createDataFrame([(g,) for g in got], "v string").select(text.collapse_whitespace("v")).collect()]
    assert again == got


def test_collapse_whitespace_covers_every_unicode_space(spark):
    # Each code point of the basic plane between two letters: the collapse must turn it
    # into one space exactly when Java's Unicode whitespace-or-separator class matches it.
    points = spark.range(0, 0x10000).filter(~F.col("id").between(0xD800, 0xDFFF))
    ch = F.decode(F.unhex(F.lpad(F.hex("id"), 4, "0")), "UTF-16BE")
    probe = points.select("id", F.concat(F.lit("a"), ch, ch, F.lit("b")).alias("v"), ch.alias("c"))
    wrong = probe.filter(
        (text.collapse_whitespace("v") == "a b") != F.col("c").rlike(r"^(?U)[\s\p{Z}]$")
    )
    assert wrong.count() == 0


def test_clean_upper_trims_spaces_only(spark):
    df = one_col(spark, ["  ana  ", "\tana "])
    got = [r[0] for r in df.select(text.clean_upper("v")).collect()]
    assert got == ["ANA", "\tANA "]


def test_identifier_verdicts(spark):
    df = one_col(spark, ["11.222.333/0001-81", "11222333000180", "00000000000000", "123", "11222333000181"])
    got = [r[0] for r in df.select(identifiers.identifier_verdict("v")).collect()]
    assert got == ["valid", "wrong_check_digit", "repeated_digit", "wrong_length", "valid"]


def test_identifier_masking(spark):
    df = one_col(spark, ["***123456**", "11222333000181", "", "12", "123456789012345"])
    rows = df.select(
        F.substring(identifiers.only_digits("v"), 1, 14), identifiers.mask_identifier("v")
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("123456", "12.345.6"),
        ("11222333000181", "11.222.333/0001-81"),
        ("", ""),
        ("12", "12"),
        ("12345678901234", "12.345.678/9012-34"),
    ]


def test_sector_by_first_five_digits(spark):
    df = one_col(spark, ["6201501", "62015", "0400000", "0115600", "9900100", "abc"])
    got = [r[0] for r in df.select(staging.sector_of(F.col("v"))).collect()]
    assert got == ["INFORMACAO_COMUNICACAO", "INFORMACAO_COMUNICACAO", "NAO_CLASSIFICADO",
                   "AGRICULTURA", "ORGANISMOS_INTERNACIONAIS", "NAO_CLASSIFICADO"]


def test_tech_words_case_insensitive_but_accent_sensitive(spark):
    df = one_col(spark, ["Desenvolvimento de SOFTWARE", "cuidados pessoais", "informatica", "INFORMÁTICA", None])
    got = [r[0] for r in df.select(codes.contains_any("v", ["informática", "software", "dados"])).collect()]
    assert got == [True, True, False, True, False]


def test_current_regime_first_match(spark):
    rows = [
        ("S", "0", "S", "0"),            # both active -> Simples hides MEI
        ("S", "20200101", "S", None),    # Simples excluded, MEI active
        ("s", "00000000", "N", None),    # lower-case option, zero exclusion
        ("S", "x", "N", None),           # junk exclusion counts
        ("N", None, "S", "20210101"),
        (None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "so string, se string, mo string, me string")
    got = [r[0] for r in df.select(staging.current_regime(F.col("so"), F.col("se"), F.col("mo"), F.col("me"))).collect()]
    assert got == ["SIMPLES_ATIVO", "MEI_ATIVO", "SIMPLES_ATIVO", "SIMPLES_EXCLUIDO", "MEI_EXCLUIDO", "REGIME_NORMAL"]
