"""Each financial and ledger-quality job equals its reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from kiln.plans import financial as fin
from kiln.plans import ledger_quality as lq
from tests.compare import assert_same

CASES = [
    (fin.export_header_normalize, fin.EXPORT_HEADER_NORMALIZE_SQL),
    (fin.ledger_trim_all, fin.LEDGER_TRIM_ALL_SQL),
    (fin.ledger_date_normalize, fin.LEDGER_DATE_NORMALIZE_SQL),
    (fin.ledger_money_parse, fin.LEDGER_MONEY_PARSE_SQL),
    (fin.ledger_money_parse_unsigned, fin.LEDGER_MONEY_PARSE_UNSIGNED_SQL),
    (fin.financial_prepare, fin.FINANCIAL_PREPARE_SQL),
    (fin.financial_ingest, fin.FINANCIAL_INGEST_SQL),
    (fin.monthly_top_sales_countries, fin.MONTHLY_TOP_SALES_COUNTRIES_SQL),
    (fin.monthly_top_profit_ratio_countries, fin.MONTHLY_TOP_PROFIT_RATIO_COUNTRIES_SQL),
    (fin.monthly_top_products, fin.MONTHLY_TOP_PRODUCTS_SQL),
    (fin.monthly_lowest_profit_products, fin.MONTHLY_LOWEST_PROFIT_PRODUCTS_SQL),
    (fin.monthly_lowest_profit_products_unsigned, fin.MONTHLY_LOWEST_PROFIT_PRODUCTS_UNSIGNED_SQL),
    (fin.financial_reports, fin.FINANCIAL_REPORTS_SQL),
    (fin.financial_reports_staged, fin.FINANCIAL_REPORTS_SQL),
    (fin.monthly_summary, fin.MONTHLY_SUMMARY_SQL),
    (fin.monthly_country_product_totals, fin.MONTHLY_COUNTRY_PRODUCT_TOTALS_SQL),
    (fin.monthly_country_sales_rank, fin.MONTHLY_COUNTRY_SALES_RANK_SQL),
    (lq.ledger_late_rows, lq.LEDGER_LATE_ROWS_SQL),
    (lq.ledger_arithmetic_check, lq.LEDGER_ARITHMETIC_CHECK_SQL),
    (lq.export_file_report, lq.EXPORT_FILE_REPORT_SQL),
    (lq.country_spelling_variants, lq.COUNTRY_SPELLING_VARIANTS_SQL),
    (lq.ledger_duplicate_lines, lq.LEDGER_DUPLICATE_LINES_SQL),
    (lq.ledger_resent_files, lq.LEDGER_RESENT_FILES_SQL),
    (lq.ledger_quarantine, lq.LEDGER_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_header_variants_match_sql(spark, sf001, odd_dir):
    assert_same(lq.export_header_variants(spark, sf001), sf001, lq.EXPORT_HEADER_VARIANTS_SQL)
    assert_same(lq.export_header_variants(spark, odd_dir), odd_dir, lq.EXPORT_HEADER_VARIANTS_SQL)


def test_split_ledger_puts_every_row_in_exactly_one_table(spark, odd_dir):
    import tempfile

    from kiln.sources.tables import read_table

    ledger = read_table(spark, odd_dir, "ledger_rows")
    run = tempfile.mkdtemp(prefix="split-") + "/ledger"
    tables = lq.split_ledger(spark, read_table(spark, odd_dir, "export_files"), ledger, run)
    clean = spark.table(tables["clean"])
    quarantined = spark.table(tables["quarantined"])
    assert clean.count() + quarantined.count() == ledger.count()
    assert clean.columns == fin.INGEST_COLUMNS
    overlap = clean.select("file_id", "line_no").intersect(quarantined.select("file_id", "line_no"))
    assert overlap.count() == 0
    assert quarantined.filter("size(reasons) = 0").count() == 0


def test_quantiles_lie_within_one_percent_of_their_rank(spark, sf001):
    from collections import defaultdict

    from tests.compare import duckdb_rows
    from kiln.plans import duckdb_expr

    _, rows = duckdb_rows(sf001, f"WITH {duckdb_expr.BASE_CTE} SELECT YM, Sales FROM base WHERE Sales IS NOT NULL")
    by_month = defaultdict(list)
    for ym, sales in rows:
        by_month[ym].append(sales)
    result = {r["YM"]: r for r in fin.monthly_sales_quantiles_approx(spark, sf001).collect()}
    assert set(result) >= set(by_month)
    for ym, values in by_month.items():
        values.sort()
        n = len(values)
        got = result[ym]
        assert got["rows"] == n
        for q, col in [(0.5, "sales_p50"), (0.9, "sales_p90")]:
            value = got[col]
            low = sum(1 for v in values if v < value) + 1
            high = sum(1 for v in values if v <= value)
            target = q * n
            assert value in values
            # Ranks are whole numbers while q * n need not be, hence one rank of slack.
            assert low - 0.01 * n - 1 <= target <= high + 0.01 * n + 1
    for ym, got in result.items():
        if ym not in by_month:
            assert got["rows"] == 0 and got["sales_p50"] is None and got["sales_p90"] is None


def test_stacked_reports_equal_the_four_single_reports(spark, sf001):
    stacked = {}
    for r in fin.financial_reports(spark, sf001).collect():
        stacked.setdefault(r["report"], set()).add((r["entity"], r["YM"], r["value"], r["top"]))
    singles = {
        "top_sales_countries": fin.monthly_top_sales_countries(spark, sf001),
        "top_profit_ratio_countries": fin.monthly_top_profit_ratio_countries(spark, sf001),
        "lowest_profit_products": fin.monthly_lowest_profit_products(spark, sf001),
    }
    for name, df in singles.items():
        assert stacked[name] == {tuple(r) for r in df.collect()}
    units = {(r[0], r[1], f"{r[2]:.2f}" if r[2] is not None else None, r[3]) for r in fin.monthly_top_products(spark, sf001).collect()}
    assert stacked["top_products"] == units
