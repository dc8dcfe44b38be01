"""Column expressions on small invented rows, including the odd cases each rule names."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kiln.functions.money import money_signed, money_unsigned, two_decimals
from kiln.functions.text import (
    clean_header,
    ctrl_trim,
    dash_date,
    legacy_space_tokens,
    WHITE_SPACE_RUN,
    normalize_word,
    plain_number,
    space_tokens,
)


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


SIGNED = [
    (" $2,410.50 ", Decimal("2410.50")),
    ("$ 20", Decimal("20.00")),
    ("20", Decimal("20.00")),
    (" $-   ", Decimal("0.00")),
    ("$(1,200.25)", Decimal("-1200.25")),
    ("($1,200.25)", Decimal("-1200.25")),
    ("-$1,200.25", Decimal("-1200.25")),
    ("-12.5", Decimal("-12.50")),
    ("$1,234,567.89", Decimal("1234567.89")),
    ("\t$1234.5 \r\n", Decimal("1234.50")),
    ("", None),
    ("n/a", None),
    ("$", None),
    ("$(5", None),
    (None, None),
]


@pytest.mark.parametrize("text,want", SIGNED)
def test_signed_money(spark, text, want):
    assert one_column(spark, [text], money_signed) == [want]


UNSIGNED = [
    ("$(1,200.25)", Decimal("1200.25")),
    ("-12.50", Decimal("0.00")),
    ("$-12.50", Decimal("0.00")),
    ("-$12.50", Decimal("0.00")),
    ("$-", Decimal("0.00")),
    ("$ 20", Decimal("20.00")),
    ("($12.50)", None),
    ("$1,234,567.89", Decimal("1234567.89")),
    ("$(5", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("text,want", UNSIGNED)
def test_unsigned_money(spark, text, want):
    assert one_column(spark, [text], money_unsigned) == [want]


@pytest.mark.parametrize(
    "raw,want",
    [
        (" Units Sold ", "Units_Sold"),
        ("Sales (USD)", "Sales"),
        ("Month Number（月份）", "Month_Number"),
        ("A（x）(y)", "A"),
        ("A (y)（x）", "A"),
        ("Net  Sales", "Net__Sales"),
        ("(note)", ""),
        ("\tCOGS\r\n", "COGS"),
    ],
)
def test_clean_header(spark, raw, want):
    assert one_column(spark, [raw], clean_header) == [want]


def test_trim_and_dates(spark):
    assert one_column(spark, ["\t a \r\n", " a ", "　a", "   ", None], ctrl_trim) == [
        "a",
        " a ",
        "　a",
        "",
        None,
    ]
    assert one_column(spark, [" 2020/1/5 ", "2024/09/07", None], dash_date) == ["2020-1-5", "2024-09-07", None]


def test_plain_numbers(spark):
    assert one_column(spark, ["816.5", "1,618", "12", "", "x", None], plain_number) == [816.5, None, 12.0, None, None, None]


def test_two_decimals_rounds_half_away_from_zero(spark):
    values = [Decimal("0.505"), Decimal("-0.125"), Decimal("1234567.8"), Decimal("0"), None]
    got = one_column(spark, values, two_decimals, "decimal(20,4)")
    assert got == ["0.51", "-0.13", "1234567.80", "0.00", None]


def test_tokens(spark):
    lines = ["Hi hi,", " a  b ", "", "   ", None]
    assert one_column(spark, lines, space_tokens) == [["Hi", "hi,"], ["a", "b"], [], [], None]
    assert one_column(spark, lines, legacy_space_tokens) == [["Hi", "hi,"], ["", "a", "", "b"], [""], [], None]
    assert one_column(spark, ["hello \r"], legacy_space_tokens) == [["hello", "\r"]]


def test_normalized_words(spark):
    # Made-up lines mixing case, punctuation, tabs and no-break spaces.
    lines = ["Word, word\tWORD.", "«Élan» don't", "--", "x-ray 42!"]
    pieces = lambda c: F.transform(F.split(c, WHITE_SPACE_RUN, -1), normalize_word)
    got = one_column(spark, lines, lambda c: F.filter(pieces(c), lambda w: w != ""))
    assert got == [["word", "word", "word"], ["élan", "don't"], [], ["x-ray", "42"]]
