"""Accounting-style money text to exact decimal amounts.

Ledger exports write money as ``$1,234.50``, ``$ 1,234.50``, ``1,234.50`` or ``$1234.5``;
losses as ``$(1,234.50)``, ``($1,234.50)``, ``-1234.5`` or ``-$1,234.50``; zero as ``$-``.
Amounts are parsed into ``decimal(18,2)`` so sums and ranks are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kiln.functions.text import _col, ctrl_trim

MONEY_TYPE = "decimal(18,2)"

# Digits with optional comma separators, optionally a point and one or two digits.
AMOUNT = r"[0-9]+(?:,[0-9]+)*(?:\.[0-9]{1,2})?"


def money_signed(c: Column | str) -> Column:
    """Parse money text keeping the sign of losses.

    Trim, delete every ``$`` and space; ``-`` alone is zero; ``N`` is N; ``(N)`` and
    ``-N`` are minus N. Anything else, and NULL, is NULL.

    Brackets are rewritten to a leading minus first, so one pattern test and one cast
    handle every accepted form.
    """
    s = F.translate(ctrl_trim(c), "$ ", "")
    t = F.regexp_replace(s, rf"^\(({AMOUNT})\)\z", "-$1")
    # ``t`` leads the first condition, so Spark evaluates it (and ``s``) once per value.
    return (
        F.when(t.rlike(rf"^-?{AMOUNT}\z"), F.translate(t, ",", "").try_cast(MONEY_TYPE))
        .when(s == "-", F.lit(0).cast(MONEY_TYPE))
        .cast(MONEY_TYPE)
    )


def money_unsigned(c: Column | str) -> Column:
    """Parse money text under the old export rule, which loses the sign of losses.

    Trim, drop one leading ``$``, trim. If a ``(`` remains keep only the text between the
    first ``(`` and the first ``)`` after it (no ``)`` gives NULL). Text starting with
    ``-`` is zero. Otherwise commas are dropped and the rest read as a number.
    """
    t = ctrl_trim(F.regexp_replace(ctrl_trim(c), r"^\$", ""))
    has_open = F.instr(t, "(") > 0
    inside = F.regexp_extract(t, r"\(([^)]*)\)", 1)
    closed = t.rlike(r"\([^)]*\)")
    body = F.when(has_open & closed, inside).when(~has_open, t)
    digits = F.regexp_replace(body, ",", "")
    number = F.when(digits.rlike(r"^\+?([0-9]+\.?[0-9]*|\.[0-9]+)\z"), digits.try_cast(MONEY_TYPE))
    return F.when(body.startswith("-"), F.lit(0).cast(MONEY_TYPE)).otherwise(number).cast(MONEY_TYPE)


def two_decimals(c: Column | str) -> Column:
    """Render a number as text with exactly two decimals, no thousands separator,
    ``-`` for negatives, rounded half away from zero; NULL stays NULL."""
    return _col(c).try_cast("decimal(38,2)").cast("string")


def exact_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """The quotient of two amounts as something that sorts exactly: its whole part and its next
    32 decimal digits by long division. NULL where either is NULL or the denominator is 0.

    All parts carry the quotient's sign, so comparing them in order compares the quotients.
    """
    rest, below = (_col(c).cast("decimal(28,2)") for c in (numerator, denominator))
    parts = []
    for k in range(5):
        parts.append(((rest - rest % below) / below).cast("decimal(38,0)").alias(f"part{k}"))
        rest = ((rest % below) * F.lit(10**8)).cast("decimal(38,2)")
    return F.when(below != 0, F.when(_col(numerator).isNotNull(), F.struct(*parts)))


def ratio_text(numerator: Column | str, denominator: Column | str) -> Column:
    """The quotient of two amounts with two decimals, rounded once, half away from zero."""
    above, below = (_col(c).cast("decimal(28,2)") for c in (numerator, denominator))
    doubled, twice = F.abs(above) * 200 + F.abs(below), F.abs(below) * 2
    hundredths = ((doubled - doubled % twice) / twice).cast("decimal(36,0)")
    sign = F.when((above < 0) != (below < 0), -1).otherwise(1)
    return F.when(below != 0, (hundredths * sign / 100).cast("decimal(38,2)").cast("string"))
