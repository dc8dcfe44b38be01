"""Repeated and merged ledger loads end with the content of one clean load."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from kiln.plans import financial_loads
from kiln.plans.financial import EXPECTED_HEADERS, INGEST_SCHEMA, PARTITION_COLUMNS
from kiln.runtime import new_run_dir
from kiln.sources.loads import loaded_rows
from kiln.sources.tables import LEDGER_VALUE_COLUMNS, read_table
from tests.compare import assert_same


def test_incremental_runs_load_each_file_once(spark, sf001):
    result = financial_loads.financial_ingest_incremental(spark, sf001)
    assert_same(result, sf001, financial_loads.FINANCIAL_INGEST_INCREMENTAL_SQL)


def test_resend_merge_in_batches_keeps_latest_versions(spark, sf001):
    result = financial_loads.financial_resend_upsert(spark, sf001)
    assert_same(result, sf001, financial_loads.FINANCIAL_RESEND_UPSERT_SQL)


def test_resend_merge_on_odd_rows(spark, odd_dir):
    result = financial_loads.financial_resend_upsert(spark, odd_dir, batches=4)
    assert_same(result, odd_dir, financial_loads.FINANCIAL_RESEND_UPSERT_SQL)


def test_repeating_a_merge_changes_nothing(spark, sf0001):
    files, ledger = read_table(spark, sf0001, "export_files"), read_table(spark, sf0001, "ledger_rows")
    root = new_run_dir(spark, "versions_repeat")
    for _ in range(3):
        financial_loads.merge_file_versions(spark, root, files, ledger, files.select("file_id"))
    assert_same(financial_loads.latest_rows(spark, root), sf0001, financial_loads.FINANCIAL_RESEND_UPSERT_SQL)


# Export files and rows made up for the tests below: file 3 re-sends file 1.
FILES = [(1, "a.csv", 1), (2, "b.csv", 2), (3, "a.csv", 3)]
ROWS = [(1, 2, "2024"), (1, 3, ""), (2, 2, "9" * 360), (2, 2, "9" * 360), (3, 2, None)]


def small_exports(spark):
    landed = [(i, n, datetime(2024, 1, day), EXPECTED_HEADERS) for i, n, day in FILES]
    files = spark.createDataFrame(landed, "file_id long, file_name string, landed_at timestamp, headers array<string>")
    ledger = spark.createDataFrame(ROWS, "file_id long, line_no long, year string")
    others = [c for c in LEDGER_VALUE_COLUMNS if c != "year"]
    return files, ledger.withColumns({c: F.lit("1") for c in others})


def stored(rows):
    return sorted(((r.file_id, r.line_no, r.Year) for r in rows.collect()), key=repr)


@pytest.mark.parametrize("stopped_at", ["files", "rows", "loads"])
def test_a_stopped_load_is_repeated_without_loss_or_doubling(spark, monkeypatch, stopped_at):
    files, ledger = small_exports(spark)
    root = new_run_dir(spark, "stopped_load")
    financial_loads.ingest_new_files(spark, files.where("file_id = 1"), ledger, root)
    write = DataFrameWriter.parquet

    def stopping(self, path, *args, **kwargs):
        if stopped_at != "loads" or not path.endswith("/loads"):
            write(self, path, *args, **kwargs)
        if f"/{stopped_at}" in path[len(root):]:
            raise InterruptedError(path)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", stopping)
        with pytest.raises(InterruptedError):
            financial_loads.ingest_new_files(spark, files, ledger, root)
    rows = lambda: loaded_rows(spark, root, INGEST_SCHEMA, PARTITION_COLUMNS)
    assert stored(rows()) == sorted(ROWS[:2], key=repr)
    for _ in range(2):
        financial_loads.ingest_new_files(spark, files, ledger, root)
        assert stored(rows()) == sorted(ROWS, key=repr)


def test_a_resent_file_replaces_its_earlier_version(spark):
    files, ledger = small_exports(spark)
    root = new_run_dir(spark, "resent_file")
    for file_id in (1, 2, 3, 1):
        financial_loads.merge_file_versions(spark, root, files, ledger, files.where(f"file_id = {file_id}").select("file_id"))
    assert stored(financial_loads.latest_rows(spark, root)) == sorted(ROWS[2:], key=repr)
    financial_loads.drop_superseded(spark, root)
    assert stored(loaded_rows(spark, root, INGEST_SCHEMA, PARTITION_COLUMNS)) == sorted(ROWS[2:], key=repr)


def test_table_folder_registers_by_name_in_another_catalog_entry(spark, sf001):
    """A session that did not write the table declares it over its folder; partition
    values come back as the text that was written."""
    from kiln.plans import financial
    from kiln.runtime import new_run_dir, new_table_name
    from kiln.sources.files import register_partitioned_table, stored_schema
    from kiln.sources.tables import read_table

    table = new_table_name("ledger_written")
    path = new_run_dir(spark, "ledger_written")
    financial.write_ingest(spark, read_table(spark, sf001, "export_files"), read_table(spark, sf001, "ledger_rows"), table, path)
    other = new_table_name("ledger_declared")
    schema = stored_schema(INGEST_SCHEMA, PARTITION_COLUMNS)
    register_partitioned_table(spark, other, path, schema, PARTITION_COLUMNS)
    assert_same(spark.table(other).select(*financial.INGEST_COLUMNS), sf001, financial.FINANCIAL_INGEST_SQL)
    reports = financial.report_from_table(spark, other)
    assert_same(reports, sf001, financial.FINANCIAL_REPORTS_SQL)


def test_rows_of_bad_header_files_are_quarantined_with_their_file(spark, odd_dir):
    from kiln.plans import duckdb_expr
    from kiln.plans import financial
    from kiln.runtime import new_run_dir, new_table_name
    from kiln.sources.tables import read_table
    from tests.compare import duckdb_rows

    files = read_table(spark, odd_dir, "export_files")
    ledger = read_table(spark, odd_dir, "ledger_rows")
    table = financial.quarantine_bad_headers(spark, files, ledger)
    got = sorted((r["file_id"], r["line_no"], r["file_name"]) for r in spark.table(table).collect())
    _, want = duckdb_rows(
        odd_dir,
        f"WITH {duckdb_expr.VALID_FILES_CTE} SELECT l.file_id, l.line_no, f.file_name FROM ledger_rows l "
        "LEFT JOIN export_files f ON f.file_id = l.file_id WHERE l.file_id NOT IN (SELECT file_id FROM valid_files)",
    )
    assert got == sorted(want, key=lambda r: (r[0], r[1], r[2] or ""))
    assert all(reason == "bad_header" for (reason,) in spark.table(table).select("reason").collect())
    ingest_table = new_table_name("ledger_q")
    financial.write_ingest(spark, files, ledger, ingest_table, new_run_dir(spark, "ledger_q"))
    assert spark.table(ingest_table + "_quarantine").count() == len(want)
