"""Ledger tables from CSV files, from separate applications, and after compaction.

All files and rows here are made up for the tests.
"""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from kiln.plans import ledger_compaction, ledger_files, ledger_tables
from kiln.plans.financial import EXPECTED_HEADERS, INGEST_SCHEMA, PARTITION_COLUMNS
from kiln.plans.financial_loads import ingest_new_files
from kiln.runtime import new_run_dir, new_table_name
from kiln.sources.files import read_partitioned
from kiln.sources.loads import loaded_rows
from kiln.sources.tables import LEDGER_VALUE_COLUMNS
from tests.compare import assert_same

HEADER = ",".join(EXPECTED_HEADERS)
ROW = 'Retail,"Val, ""doria""","two\nlines",,"","$3",4,5,6,7,8,9,2024/1/5, 1 ,January,2024'


def test_csv_files_with_different_headers(spark):
    files = {
        1: f"{HEADER}\n{ROW}\n{ROW}\n",
        2: f"{HEADER},Extra\n{ROW},x\n",
        3: HEADER.replace("Gross_Sales", "Sales (gross)") + f"\n{ROW}\n",
        4: HEADER.replace("Sale_Price", '"Sale\nPrice"').replace("Country", '"country（国）"') + "\n" + ROW + "\n",
        5: HEADER.upper().replace("_", " ") + f"\n{ROW}\nonly,three,cells",
        6: "",
        7: HEADER,
        8: "\x00\x01 no table at all",
    }
    folder = tempfile.mkdtemp(prefix="csv-exports-")
    for file_id, text in files.items():
        os.makedirs(f"{folder}/file_id={file_id}")
        with open(f"{folder}/file_id={file_id}/export.csv", "w", newline="", encoding="utf-8") as handle:
            handle.write(text)
    table, path = new_table_name("csv_files"), new_run_dir(spark, "csv_files")
    ledger_files.ingest_csv_files(spark, folder, table, path)
    rows = read_partitioned(spark, table, PARTITION_COLUMNS).orderBy("file_id").collect()
    assert [r.file_id for r in rows] == [1, 1, 5]
    assert all(r.Country == 'Val, "doria"' and r.Product == "two\nlines" for r in rows)
    assert all((r.Discount_Band, r.Units_Sold, r.Date, r.Month_Number, r.Year) == (None, "", "2024-1-5", "1", "2024") for r in rows)
    rejected = spark.table(f"{table}_quarantine").collect()
    assert sorted((r.file_id, r.reason) for r in rejected) == [
        (2, "bad_header"), (3, "bad_header"), (4, "bad_header"), (5, "wrong_number_of_cells")
    ]
    assert all(f"file_id={r.file_id}/export.csv" in r.file for r in rejected)


APPLICATION = """
import sys
from datetime import datetime
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from kiln.plans import ledger_tables as t
from kiln.plans.financial import EXPECTED_HEADERS
from kiln.sources.tables import LEDGER_VALUE_COLUMNS
step, folder = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
    .config("spark.sql.warehouse.dir", folder).config("spark.sql.session.timeZone", "UTC").getOrCreate())
landed = [(1, "a", datetime(2024, 1, 1), EXPECTED_HEADERS), (2, "b", datetime(2024, 2, 1), EXPECTED_HEADERS),
    (3, "bad", datetime(2024, 1, 1), ["x"]), (4, "bad", datetime(2024, 3, 1), ["x"])]
files = spark.createDataFrame(landed, "file_id long, file_name string, landed_at timestamp, headers array<string>")
rows = spark.createDataFrame([(i, n, "2024") for i in (1, 2, 3, 4) for n in (2, 2, 3)], "file_id long, line_no long, year string")
rows = rows.withColumns({c: F.lit("1") for c in LEDGER_VALUE_COLUMNS if c != "year"})
if step == "first":
    t.append_exports(spark, files, rows, "sales", "kept_out", landed_before=datetime(2024, 2, 1))
elif step == "second":
    t.append_exports(spark, files, rows, "sales", "kept_out", landed_from=datetime(2024, 2, 1))
else:
    print("LEDGER", sorted(tuple(r) for r in t.open_ledger(spark, "sales").select("file_id", "line_no").collect()))
    print("KEPT OUT", sorted(tuple(r) for r in t.open_quarantine(spark, "kept_out").select("file_id", "file_name", "line_no").collect()))
"""


def test_three_applications_share_a_named_table():
    folder = tempfile.mkdtemp(prefix="warehouse-")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    for step in ("first", "second", "third"):
        done = subprocess.run(
            [sys.executable, "-c", APPLICATION, step, folder], capture_output=True, text=True, timeout=300, check=False,
            cwd=tempfile.mkdtemp(), env=os.environ | {"PYTHONPATH": root},
        )
        assert done.returncode == 0, done.stderr[-2000:]
    lines = lambda ids: [(i, n) for i in ids for n in (2, 2, 3)]
    assert f"LEDGER {lines([1, 2])}" in done.stdout
    assert f"KEPT OUT {[(i, 'bad', n) for i, n in lines([3, 4])]}" in done.stdout


@pytest.mark.parametrize("split_at", [None, datetime(1999, 1, 1), datetime(2999, 1, 1)])
def test_any_split_gives_the_whole_ledger(spark, sf0001, split_at):
    assert_same(ledger_tables.financial_append_later(spark, sf0001, split_at), sf0001, ledger_tables.FINANCIAL_APPEND_LATER_SQL)


def test_unknown_table_is_an_error(spark):
    with pytest.raises(LookupError):
        ledger_tables.open_ledger(spark, "never_written")


def filled_ledger(spark, loads: int) -> str:
    """A ledger of several loads with rows in three months, one of them blank and one odd."""
    root = new_run_dir(spark, "filled")
    landed = [(i, f"f{i}", datetime(2024, 1, 1 + i), EXPECTED_HEADERS) for i in range(loads)]
    files = spark.createDataFrame(landed, "file_id long, file_name string, landed_at timestamp, headers array<string>")
    numbers = spark.range(loads * 600).select((F.col("id") % loads).alias("file_id"), F.col("id").alias("line_no"))
    year = F.element_at(F.array(F.lit("2023"), F.lit(""), F.lit("it's \\ " + "9" * 80)), (F.col("line_no") % 3 + 1).cast("int"))
    others = {c: F.sha2(F.concat(F.lit(c), F.col("line_no").cast("string")), 256) for c in LEDGER_VALUE_COLUMNS}
    rows = numbers.withColumns(others | {"year": year, "month_number": F.lit("01")})
    for i in range(loads):
        ingest_new_files(spark, files, rows, root, F.lit(datetime(2024, 1, 1 + i)))
    return root


def content(rows):
    return sorted((tuple(r) for r in rows.collect()), key=repr)


@pytest.mark.parametrize("target_bytes", [128 << 20, 400_000])
def test_compaction_packs_files_and_keeps_rows(spark, target_bytes):
    root, view = filled_ledger(spark, 8), new_table_name("ledger")
    before = content(loaded_rows(spark, root, INGEST_SCHEMA, PARTITION_COLUMNS))
    ledger_compaction.name_ledger(spark, view, root)
    reader = spark.table(view)
    assert content(reader.select(*INGEST_SCHEMA.names)) == before
    assert ledger_compaction.compact_ledger(spark, root, target_bytes) == 3
    assert content(loaded_rows(spark, root, INGEST_SCHEMA, PARTITION_COLUMNS)) == before
    assert content(reader) == before
    ledger_compaction.name_ledger(spark, view, root)
    assert content(spark.table(view)) == before
    files = ledger_compaction.month_files(spark, root).collect()
    assert len(files) == 3 and {r.rows for r in files} == {1600}
    assert all(r.files == 1 for r in files) if target_bytes > 1 << 20 else all(1 < r.files < 8 for r in files)
    assert ledger_compaction.compact_ledger(spark, root, target_bytes) == 0


def test_stopped_compaction_changes_nothing(spark, monkeypatch):
    root = filled_ledger(spark, 2)
    before = content(loaded_rows(spark, root, INGEST_SCHEMA, PARTITION_COLUMNS))

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(ledger_compaction, "publish_moved", stop)
        ledger_compaction.compact_ledger(spark, root)
    assert content(loaded_rows(spark, root, INGEST_SCHEMA, PARTITION_COLUMNS)) == before
    assert ledger_compaction.compact_ledger(spark, root) == 3
    assert content(loaded_rows(spark, root, INGEST_SCHEMA, PARTITION_COLUMNS)) == before
