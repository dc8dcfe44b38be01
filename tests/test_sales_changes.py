"""Restatements and price and volume effects, with expected rows written by hand.

All exports and amounts are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from kiln.plans import financial, sales_changes
from kiln.sources.tables import LEDGER_VALUE_COLUMNS
from tests.compare import assert_same


def ledger(spark, rows):
    """Ledger rows of (file_id, product, units_sold, sales, year, month_number)."""
    names = ["product", "units_sold", "sales", "year", "month_number"]
    full = [(r[0], i, *(dict(zip(names, r[1:])).get(c) for c in LEDGER_VALUE_COLUMNS)) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, "file_id long, line_no long, " + ", ".join(f"{c} string" for c in LEDGER_VALUE_COLUMNS))


def exports(spark, *landed):
    rows = [(i, f"f{i}", at, financial.EXPECTED_HEADERS) for i, at in enumerate(landed)]
    bad = (len(rows), "bad", landed[0], ["Country"])
    return spark.createDataFrame([*rows, bad], "file_id long, file_name string, landed_at timestamp, headers array<string>")


def test_late_rows_restate_a_month(spark):
    at = lambda *day: datetime(*day, tzinfo=timezone.utc)
    files = exports(spark, at(2024, 2, 1), at(2024, 2, 29, 23, 59), at(2024, 4, 1))
    rows = ledger(spark, [
        (0, "p", "1", "$10.00", "2024", "1"), (1, "p", "1", "$(4.00)", " 2024", "1 "), (1, "p", "1", None, "2024", "2"),
        (2, "p", "1", "$1.50", "2024", "1"), (2, "p", "1", "$1.50", "2024", "1"), (2, "p", "1", "$7.00", "", ""),
        (3, "p", "1", "$99.00", "2024", "1"),
    ])
    found = {tuple(r) for r in sales_changes.sales_restatements(files, rows).collect()}
    assert found == {
        ("2024-1", date(2024, 2, 1), 2, Decimal("6.00"), Decimal("6.00")),
        ("2024-1", date(2024, 4, 1), 2, Decimal("3.00"), Decimal("9.00")),
        ("2024-2", date(2024, 2, 1), 1, Decimal("0.00"), Decimal("0.00")),
        ("-", date(2024, 4, 1), 1, Decimal("7.00"), Decimal("7.00")),
    }
    assert sales_changes.sales_restatements(files, rows.limit(0)).isEmpty()


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_restatements_equal_sql(spark, request, tables):
    path = request.getfixturevalue(tables)
    assert_same(sales_changes.monthly_sales_restatements(spark, path), path, sales_changes.MONTHLY_SALES_RESTATEMENTS_SQL)


def test_changes_split_into_units_and_price(spark):
    files = exports(spark, datetime(2024, 2, 1))
    rows = ledger(spark, [
        (0, "p", "10", "$100.00", "2023", "9"), (0, "p", "6", "$90.00", "2024", "09"), (0, "p", "6", "$90.00", "2024", "9"),
        (0, "p", "5", "$50.00", "2024", "10"),  # nothing sold a year earlier
        (0, "q", "4", "$8.00", "2023", "1"), (0, "q", "-4", "$8.00", "2023", "1"), (0, "q", "4", "$8.00", "2024", "1"),
        (0, None, "1", "$1.00", "2023", "1"), (0, None, "1", "$1.00", "2024", "1"),
        (0, "r", "1", "$1.00", "2023", "13"), (0, "r", "1", "$1.00", "2024", "13"), (0, "r", "1", "$1.00", "24", "1"),
        (0, "s", "2", "$10.00", "2023", "12"), (0, "s", "2", "$(10.00)", "2024", "12"), (0, "s", "9", None, "2024", "12"),
    ])
    found = sales_changes.price_volume_effects(financial.ingested_rows(files, rows)).collect()
    assert {tuple(r) for r in found} == {
        ("p", 2024, 9, Decimal("80.00"), 20.0, 60.0),
        ("s", 2024, 12, Decimal("-20.00"), 0.0, -20.0),
    }


def test_effects_add_up(spark, sf001):
    found = sales_changes.monthly_product_price_volume(spark, sf001).collect()
    assert found and all(
        r.volume_effect + r.price_effect == pytest.approx(float(r.sales_change), abs=1e-4) for r in found
    )
