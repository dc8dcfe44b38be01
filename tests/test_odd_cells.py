"""No single cell stops a job or changes other rows, and close values rank apart.

All cells and documents here are made up for the tests, many of them deliberately broken.
"""

from __future__ import annotations

import datetime as dt

import pytest

from kiln.plans import analysis, financial, ledger_quality, policy, text
from kiln.sources.files import append_partitioned, read_partitioned
from kiln.sources.tables import EXPORT_FILES_SCHEMA, LEDGER_ROWS_SCHEMA, LEDGER_VALUE_COLUMNS, POLICY_EXPORTS_SCHEMA

GOOD = dict(
    segment="Shop", country="Norway", product="Lamp", discount_band="None", units_sold="10", manufacturing_price="$1",
    sale_price="$2", gross_sales="$20", discounts="$-", sales="$20", cogs="$10", profit="$10",
    sale_date="2024/9/6", month_number="9", month_name="September", year="2024",
)


def tables(spark, folder, cells: list[dict]) -> str:
    """A table folder with one valid export file holding one row per entry of ``cells``."""
    files = [(1, "a.csv", dt.datetime(2024, 10, 2), financial.EXPECTED_HEADERS)]
    rows = [(1, n + 2, *[(GOOD | c)[k] for k in LEDGER_VALUE_COLUMNS]) for n, c in enumerate(cells)]
    spark.createDataFrame(files, EXPORT_FILES_SCHEMA).write.parquet(f"{folder}/export_files.parquet")
    spark.createDataFrame(rows, LEDGER_ROWS_SCHEMA).write.parquet(f"{folder}/ledger_rows.parquet")
    return str(folder)


ODD = [
    {"units_sold": "10 "}, {"units_sold": "1" * 30}, {"year": "2024 "}, {"year": "9" * 18}, {"year": "x" * 36},
    {"year": "999999999"}, {"year": "2204", "month_number": "1"}, {"year": ""}, {"month_number": "0" * 40 + "9"},
    {"sale_date": "2024/009/07"}, {"sale_date": "2024/2/30"}, {"profit": "$10 "}, {"cogs": "$-"}, {},
]


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return tables(spark, tmp_path_factory.mktemp("odd"), ODD)


@pytest.mark.parametrize(
    "job",
    [
        financial.financial_prepare, financial.financial_reports, financial.monthly_summary, financial.financial_ingest,
        financial.monthly_top_profit_ratio_countries, ledger_quality.ledger_late_rows, ledger_quality.ledger_arithmetic_check,
        analysis.monthly_country_sales_forecast, analysis.monthly_country_sales_backtest,
    ],
)
def test_ledger_jobs_survive_odd_cells(spark, odd, job):
    job(spark, odd).collect()


def test_quarantine_reasons_of_odd_cells(spark, odd):
    found = {r.line_no - 2: r.reasons for r in ledger_quality.ledger_quarantine(spark, odd).collect()}
    assert found == {
        0: ["bad_units"], 2: ["bad_period"], 4: ["bad_period"], 7: ["bad_period"], 10: ["bad_date"], 11: ["bad_money"]
    }


def test_very_long_text_is_quarantined(spark, tmp_path):
    data = tables(spark, tmp_path, [{"year": "x" * 360}, {}])
    assert [(r.line_no, r.reasons) for r in ledger_quality.ledger_quarantine(spark, data).collect()] == [(2, ["bad_period"])]


def test_forecast_ignores_months_after_the_last_export(spark, odd):
    assert {r.last_YM for r in analysis.monthly_country_sales_forecast(spark, odd).collect()} == {"2024-9"}


def test_staged_reports_agree_on_a_blank_year(spark, odd):
    rows = lambda job: sorted(map(str, job(spark, odd).collect()))
    assert rows(financial.financial_reports) == rows(financial.financial_reports_staged)
    assert "" in {r.Year for r in financial.financial_ingest(spark, odd).select("Year").collect()}


def test_close_ratios_rank_apart_and_text_is_rounded_once(spark, tmp_path):
    data = tables(
        spark, tmp_path,
        [
            {"country": "A", "profit": "1000000000.01", "cogs": "200000000000.00"},
            {"country": "B", "profit": "1000000000.00", "cogs": "200000000000.00"},
            {"country": "C", "profit": "999999999.99", "cogs": "200000000000.00"},
            {"country": "D", "profit": "(1000000000.00)", "cogs": "200000000000.00"},
        ],
    )
    found = [(r.Country, r.Profit_ratio, r.top) for r in financial.monthly_top_profit_ratio_countries(spark, data).collect()]
    assert sorted(found) == [("A", "0.01", 1), ("B", "0.01", 2), ("C", "0.00", 3)]


def test_equal_unit_sums_tie(spark, tmp_path):
    cells = [{"product": "A", "units_sold": u} for u in ("0.1", "0.2", "0.3")] + [{"product": "B", "units_sold": "0.6"}]
    found = financial.monthly_top_products(spark, tables(spark, tmp_path, cells)).collect()
    assert sorted((r.Product, r.Units_Sold_p, r.top) for r in found) == [("A", 0.6, 1), ("B", 0.6, 1)]


def test_a_later_application_appends_to_the_same_folder(spark, tmp_path):
    path, schema = str(tmp_path / "ledger"), "n int, Year string, Month_Number string"
    parts = ["Year", "Month_Number"]
    append_partitioned(spark.createDataFrame([(1, "2024", "1"), (2, "", "1"), (4, "9" * 360, None)], schema), "ledger_first", path, parts)
    # Another name stands for another application, whose catalog doesn't know the table.
    append_partitioned(spark.createDataFrame([(3, "2024", "01")], schema), "ledger_second", path, parts)
    found = sorted(tuple(r) for r in read_partitioned(spark, "ledger_second", parts).collect())
    assert found == [(1, "2024", "1"), (2, "", "1"), (3, "2024", "01"), (4, "9" * 360, None)]


BODIES = [
    ('{"policies": [{"id": 1, "service": "s", "policyItems": [{"users": ["u"]}]}]}', True),
    ('{"policies": [{"id": "text", "service": "s", "policyItems": [{"users": ["u"]}]}]}', True),
    ('{"policies": [{"id": 1.5, "service": "s", "policyItems": [{"users": ["u"]}]}]}', True),
    ('{"policies": [{"isEnabled": "yes", "service": "s", "policyItems": [{"users": ["u"]}]}]}', True),
    ('{"policies": [{"service": "s", "policyItems": [{"users": "u"}]}]}', True),
    (" {} \n", True),
    ("{'policies': []}", False),
    ('{"a": NaN}', False),
    ('{"a": 1} trailing', False),
    ('{"a": 1}{"b": 2}', False),
    ('{"a": 1}, {"b": 2}', False),
    ('[{"a": 1}]', False),
    ('{"policies": [', False),
    ("", False),
    ("null", False),
]


def test_policy_validity_is_apart_from_the_schema(spark, tmp_path):
    rows = [(n, dt.datetime(2024, 1, 1), "h", body) for n, (body, _) in enumerate(BODIES)]
    spark.createDataFrame(rows, POLICY_EXPORTS_SCHEMA).write.parquet(f"{tmp_path}/policy_exports.parquet")
    found = {r.export_id: r.valid_json for r in policy.policy_export_validate(spark, str(tmp_path)).collect()}
    assert found == {n: valid for n, (_, valid) in enumerate(BODIES)}
    users = policy.policy_item_users(spark, str(tmp_path)).collect()
    assert sorted((r.export_id, r.service, r.user) for r in users) == [(n, "s", "u") for n in range(4)]


def test_top_words_share_ranks(spark):
    counts = spark.createDataFrame([("a", 5), ("b", 5), ("c", 3), ("d", 1), ("e", 1)], "word string, count long")
    found = sorted((r.word, r["count"], r["rank"]) for r in text.top_words(counts, 4).collect())
    assert found == [("a", 5, 1), ("b", 5, 1), ("c", 3, 3), ("d", 1, 4), ("e", 1, 4)]
