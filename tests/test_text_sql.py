"""Text jobs equal their reference SQL; approximate jobs stay within their stated bounds."""

from __future__ import annotations

import pytest

from kiln.plans import text
from tests.compare import assert_same, duckdb_rows

CASES = [
    (text.word_count, text.WORD_COUNT_SQL),
    (text.word_count_keep_empty, text.WORD_COUNT_KEEP_EMPTY_SQL),
    (text.text_tokens, text.TEXT_TOKENS_SQL),
    (text.word_count_top_k, text.WORD_COUNT_TOP_K_SQL),
    (text.word_count_per_doc, text.WORD_COUNT_PER_DOC_SQL),
    (text.text_file_scan, text.TEXT_FILE_SCAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_distinct_words_within_five_percent(spark, sf001):
    _, exact = duckdb_rows(sf001, f"SELECT count(*), sum(count) FROM ({text.WORD_COUNT_SQL})")
    row = text.text_distinct_words_approx(spark, sf001).collect()[0]
    assert row["tokens"] == exact[0][1]
    assert abs(row["distinct_words"] - exact[0][0]) <= 0.05 * exact[0][0]


def test_top_k_approx_bounds(spark, sf001):
    _, exact = duckdb_rows(sf001, text.WORD_COUNT_SQL)
    counts = dict(exact)
    n = sum(counts.values())
    hundredth = sorted(counts.values(), reverse=True)[99]
    rows = text.word_top_k_approx(spark, sf001).collect()
    assert len(rows) <= 100
    assert len({r["word"] for r in rows}) == len(rows)
    for r in rows:
        assert abs(r["count_est"] - counts[r["word"]]) <= 0.001 * n
    reported = {r["word"] for r in rows}
    for word, c in counts.items():
        if c > hundredth + 0.002 * n:
            assert word in reported


def test_line_numbers_hold_when_files_split_into_many_tasks(spark, sf001):
    """Small split sizes cut every document file into several splits; numbering must
    still follow file order."""
    import os
    import tempfile

    from kiln.sources.tables import read_table

    folder = os.path.join(tempfile.mkdtemp(prefix="docs-"), "docs")
    text.write_documents(read_table(spark, sf001, "text_lines"), folder)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    previous_open = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        result = text.read_documents(spark, folder)
        assert result.rdd.getNumPartitions() > 8
        assert_same(result, sf001, text.TEXT_FILE_SCAN_SQL)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
        spark.conf.set("spark.sql.files.openCostInBytes", previous_open)
