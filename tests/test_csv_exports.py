"""Raw CSV exports: header normalisation and ingest of a file written from the ledger."""

from __future__ import annotations

import csv
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from kiln.operators.headers import clean_header_text, normalize_headers
from kiln.plans import financial
from kiln.runtime import new_run_dir, new_table_name
from kiln.sources.files import read_partitioned
from kiln.sources.tables import LEDGER_VALUE_COLUMNS


@pytest.mark.parametrize(
    "raw,want",
    [(" Units Sold ", "Units_Sold"), ("Sales (USD)", "Sales"), ("Month Number（月份）", "Month_Number"), ("Net  Sales", "Net__Sales")],
)
def test_clean_header_text(raw, want):
    assert clean_header_text(raw) == want


def test_normalize_headers_rejects_collisions_and_empties(spark):
    df = spark.createDataFrame([("1", "2")], "`Sales (a)` string, `sales (b)` string")
    with pytest.raises(ValueError, match="both clean"):
        normalize_headers(df)
    df = spark.createDataFrame([("1",)], "`(note)` string")
    with pytest.raises(ValueError, match="nothing"):
        normalize_headers(df)


def test_csv_export_ingests_like_the_table_rows(spark, sf001):
    files = pq.read_table(os.path.join(sf001, "export_files.parquet")).to_pylist()
    ledger = pq.read_table(os.path.join(sf001, "ledger_rows.parquet")).to_pylist()
    valid = {r["file_id"] for r in financial.export_header_normalize(spark, sf001).collect() if r["file_ok"]}
    export = next(f for f in files if f["file_id"] in valid)
    rows = [r for r in ledger if r["file_id"] == export["file_id"]]
    folder = tempfile.mkdtemp(prefix="csv-export-")
    with open(os.path.join(folder, "export.csv"), "w", newline="", encoding="utf-8") as handle:
        writer = csv.writer(handle, quoting=csv.QUOTE_NOTNULL)
        writer.writerow(export["headers"])
        for r in rows:
            writer.writerow([r[c] for c in LEDGER_VALUE_COLUMNS])
    table = new_table_name("csv_ledger")
    financial.ingest_csv_export(spark, folder, table, new_run_dir(spark, "csv_ledger"))
    def key(row):
        return tuple((v is None, v or "") for v in row)

    got = sorted((tuple(r)[2:] for r in read_partitioned(spark, table, financial.PARTITION_COLUMNS).collect()), key=key)
    want = sorted(
        (tuple(r)[2:] for r in financial.financial_ingest(spark, sf001).filter(f"file_id = {export['file_id']}").collect()),
        key=key,
    )
    # NULL is written as an empty unquoted field and '' as a quoted one, as exports do.
    assert got == want


def test_csv_export_with_missing_columns_is_rejected(spark):
    folder = tempfile.mkdtemp(prefix="csv-short-")
    with open(os.path.join(folder, "export.csv"), "w", newline="", encoding="utf-8") as handle:
        writer = csv.writer(handle)
        writer.writerow(["Segment", " Country ", "Product (name)"])
        writer.writerow(["Government", "Valdoria", "Quill"])
    with pytest.raises(ValueError, match="lacks columns"):
        financial.ingest_csv_export(spark, folder, new_table_name("csv_short"), new_run_dir(spark, "csv_short"))
