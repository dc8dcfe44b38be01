"""Cells and documents that are easy to misjudge, with results written by hand.

All rows and documents here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from kiln.plans import financial, ledger_quality, policy
from kiln.runtime import new_run_dir
from kiln.sources.tables import LEDGER_VALUE_COLUMNS


def test_units_of_any_length_count(spark):
    cells = [("A", "1" + "0" * 31), ("A", "5"), ("B", "0.1"), ("B", "0.2"), ("C", "0.3"), ("D", "0.000000000001"), ("E", None)]
    cells += [("F", "0.1")] * 10 + [("G", "1")] + [("H", "123456789012345.5")] * 2
    base = spark.createDataFrame(cells, "Product string, cell string").select(
        "Product", F.lit("2024-1").alias("YM"), financial.plain_number("cell").alias("Units_Sold")
    )
    found = {r.Product: (r.Units_Sold_p, r.top) for r in financial.top_products(base, 99).collect()}
    assert found == {
        "A": (1e31, 1), "H": (246913578024691.0, 2), "F": (1.0, 3), "G": (1.0, 3), "B": (0.3, 5), "C": (0.3, 5),
        "D": (1e-12, 7), "E": (None, 8),
    }


@pytest.mark.parametrize(
    "body,valid",
    [
        ('{"a":1}', True), (' {"a":[1,{"b":null}]}\n', True), ("{}", True), ('{"a":1}]', False), ('{"a":1}]]', False),
        ('{"a":1}],[{}', False), ('{"a":1}],{}', False), ('{"a":1},{}', False), ('{"a":1} {}', False), ("[1]", False),
        ('{"a":1', False), ("", False), ("null", False), ('"{}"', False), ('{"a":1}],1', False), ('{"a":1}],1,[1', False),
    ],
)
def test_one_json_object_and_nothing_else(spark, body, valid):
    assert spark.createDataFrame([(body,)], "body string").select(policy.is_json_object(F.col("body"))).first()[0] is valid


def test_clean_row_with_a_very_long_year(spark):
    year = "0" * 356 + "2024"
    row = {c: "1" for c in LEDGER_VALUE_COLUMNS} | {"year": year, "sale_date": "2024/1/1"}
    ledger = spark.createDataFrame([(1, 2, *row.values())], ["file_id", "line_no", *row])
    landed = [(1, "f", datetime(2024, 1, 1), financial.EXPECTED_HEADERS)]
    files = spark.createDataFrame(landed, "file_id long, file_name string, landed_at timestamp, headers array<string>")
    tables = ledger_quality.split_ledger(spark, files, ledger, new_run_dir(spark, "long_year"))
    rows = [r for name in tables.values() for r in spark.table(name).collect()]
    assert len(rows) == 1 and year in tuple(rows[0])


def test_each_policy_file_is_judged_by_itself(spark, tmp_path):
    allow = lambda users: '{"policies": [\n{"service": "s", "policyItems": [{"users": %s}]}]}' % users
    bodies = {1: allow('["a", "a", "\\u00e9"]'), 2: allow('["a"]')[:-1], 3: "{}", 4: "\n", 5: allow("null"), 6: allow('["b"]') + "]"}
    for export_id, body in bodies.items():
        (tmp_path / f"export_id={export_id}").mkdir()
        (tmp_path / f"export_id={export_id}" / "policies.json").write_text(body, encoding="utf-8")
    table = "malformed_policy_files"
    found = policy.files_service_users(spark, str(tmp_path), table, new_run_dir(spark, table))
    assert sorted(tuple(r) for r in found.collect()) == [(1, "s", "a"), (1, "s", "é")]
    assert sorted(r.export_id for r in spark.table(table).collect()) == [2, 4, 6]
    assert all(f"export_id={r.export_id}/policies.json" in r.file for r in spark.table(table).collect())
