"""Physical plans have the shape the jobs are designed for: per-group limits below the
window shuffle, no Python in the report path, pruned scans and one scan of the answers."""

from __future__ import annotations

import re

from kiln.plans import financial, survey, text


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_limit_per_month_before_the_window_shuffle(spark, sf001):
    plan = physical(financial.monthly_top_sales_countries(spark, sf001))
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_stacked_reports_scan_the_ledger_once(spark, sf001):
    df = financial.financial_reports(spark, sf001)
    df.collect()
    plan = physical(df)
    assert "isFinalPlan=true" in plan
    assert plan.count("ReusedExchange") >= 3 or plan.count("ledger_rows.parquet") == 1


def test_ledger_scan_reads_only_needed_columns(spark, sf001):
    df = financial.monthly_top_sales_countries(spark, sf001)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    ledger = [s for s in schemas if "country" in s]
    assert ledger and all("discount_band" not in s and "sale_price" not in s for s in ledger)


def test_survey_reshape_is_one_generator_over_one_scan(spark, sf001):
    plan = physical(survey.survey_long_frame(spark, sf001))
    assert plan.count("survey_responses.parquet") == 1
    assert "Generate" in plan and "Union" not in plan


def test_word_count_aggregates_partially_before_the_shuffle(spark, sf001):
    plan = text.word_count(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("HashAggregate") >= 2


def test_top_words_threshold_reuses_the_word_count_shuffle(spark, sf001):
    df = text.word_count_top_k(spark, sf001)
    df.collect()
    plan = physical(df)
    final = plan.split("== Initial Plan ==")[0]
    assert "isFinalPlan=true" in final
    assert "ReusedExchange" in final
