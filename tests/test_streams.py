"""Streams end equal to their batch results, also when the input lands in several files
and the query restarts from its checkpoint between arrivals."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from kiln.plans import financial, policy, survey, text
from kiln.plans.financial import INGEST_COLUMNS, INGEST_SCHEMA
from kiln.streaming import jobs
from tests.compare import assert_same


def test_ingest_stream_matches_batch(spark, sf001):
    assert_same(jobs.financial_ingest_stream(spark, sf001), sf001, financial.FINANCIAL_INGEST_SQL)


def test_monthly_sales_stream_matches_batch(spark, sf001):
    assert_same(jobs.monthly_sales_stream(spark, sf001), sf001, jobs.MONTHLY_SALES_STREAM_SQL)


def test_policy_pairs_stream_matches_batch(spark, sf001):
    assert_same(jobs.policy_pairs_stream(spark, sf001), sf001, policy.POLICY_SERVICE_USERS_SQL)


def test_survey_long_stream_matches_batch(spark, sf001):
    assert_same(jobs.survey_long_stream(spark, sf001), sf001, survey.SURVEY_LONG_SQL)


def test_word_count_stream_matches_batch(spark, sf001):
    assert_same(jobs.word_count_stream(spark, sf001), sf001, text.WORD_COUNT_SQL)


def test_ingest_stream_survives_restart_between_arrivals(spark, sf001):
    """Ledger rows land in four files, two before and two after a restart; the table
    must hold every row exactly once."""
    landing = tempfile.mkdtemp(prefix="landing-")
    table = pq.read_table(os.path.join(sf001, "ledger_rows.parquet"))
    step = (table.num_rows + 3) // 4
    pieces = [table.slice(i * step, step) for i in range(4)]
    out = os.path.join(tempfile.mkdtemp(prefix="stream-out-"), "ledger")
    for i, piece in enumerate(pieces[:2]):
        pq.write_table(piece, os.path.join(landing, f"part-{i}.parquet"))
    jobs.ingest_stream(spark, sf001, landing, out)
    for i, piece in enumerate(pieces[2:], start=2):
        pq.write_table(piece, os.path.join(landing, f"part-{i}.parquet"))
    jobs.ingest_stream(spark, sf001, landing, out)
    result = spark.read.schema(INGEST_SCHEMA).parquet(out).select(*INGEST_COLUMNS)
    assert_same(result, sf001, financial.FINANCIAL_INGEST_SQL)


def land_in_pieces(source: str, pieces: int) -> list:
    table = pq.read_table(source)
    step = (table.num_rows + pieces - 1) // pieces
    return [table.slice(i * step, step) for i in range(pieces)]


def test_pairs_stream_survives_restart_between_arrivals(spark, sf001):
    landing = tempfile.mkdtemp(prefix="exports-")
    run = tempfile.mkdtemp(prefix="pairs-run-")
    parts = land_in_pieces(os.path.join(sf001, "policy_exports.parquet"), 3)
    pq.write_table(parts[0], os.path.join(landing, "part-0.parquet"))
    jobs.pairs_stream(spark, landing, run)
    for i, piece in enumerate(parts[1:], start=1):
        pq.write_table(piece, os.path.join(landing, f"part-{i}.parquet"))
    result = jobs.pairs_stream(spark, landing, run)
    assert_same(result, sf001, policy.POLICY_SERVICE_USERS_SQL)


def test_word_counts_stream_survives_restart_between_arrivals(spark, sf001):
    landing = tempfile.mkdtemp(prefix="lines-")
    run = tempfile.mkdtemp(prefix="words-run-")
    parts = land_in_pieces(os.path.join(sf001, "text_lines.parquet"), 4)
    for i, piece in enumerate(parts):
        pq.write_table(piece, os.path.join(landing, f"part-{i}.parquet"))
        jobs.word_counts_stream(spark, landing, run)
    result = jobs.latest_rows(spark, run + "/counts", ["word"], ["count"])
    assert_same(result, sf001, text.WORD_COUNT_SQL)


def test_sales_totals_stream_counts_late_rows_after_restarts(spark, sf001):
    """Ledger rows land newest months first, so older months keep changing after a
    restart; totals must still equal the batch result."""
    landing = tempfile.mkdtemp(prefix="ledger-")
    run = tempfile.mkdtemp(prefix="totals-run-")
    table = pq.read_table(os.path.join(sf001, "ledger_rows.parquet"))
    order = sorted(range(table.num_rows), key=lambda i: str(table.column("year")[i]), reverse=True)
    shuffled = table.take(order)
    step = (shuffled.num_rows + 2) // 3
    for i in range(3):
        pq.write_table(shuffled.slice(i * step, step), os.path.join(landing, f"part-{i}.parquet"))
        result = jobs.sales_totals_stream(spark, sf001, landing, run)
    assert_same(result, sf001, jobs.MONTHLY_SALES_STREAM_SQL)


def test_survey_stream_survives_restart_between_arrivals(spark, sf001):
    landing = tempfile.mkdtemp(prefix="responses-")
    run = tempfile.mkdtemp(prefix="long-run-")
    for i, piece in enumerate(land_in_pieces(os.path.join(sf001, "survey_responses.parquet"), 2)):
        pq.write_table(piece, os.path.join(landing, f"part-{i}.parquet"))
        result = jobs.long_rows_stream(spark, sf001, landing, run)
    assert_same(result, sf001, survey.SURVEY_LONG_SQL)


def test_streams_match_batch_on_odd_rows(spark, odd_dir):
    assert_same(jobs.financial_ingest_stream(spark, odd_dir), odd_dir, financial.FINANCIAL_INGEST_SQL)
    assert_same(jobs.monthly_sales_stream(spark, odd_dir), odd_dir, jobs.MONTHLY_SALES_STREAM_SQL)
    assert_same(jobs.policy_pairs_stream(spark, odd_dir), odd_dir, policy.POLICY_SERVICE_USERS_SQL)
    assert_same(jobs.survey_long_stream(spark, odd_dir), odd_dir, survey.SURVEY_LONG_SQL)
    assert_same(jobs.word_count_stream(spark, odd_dir), odd_dir, text.WORD_COUNT_SQL)
