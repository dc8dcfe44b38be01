"""Readers and writers round-trip what they write."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from kiln.plans import policy
from kiln.plans.text import write_documents
from kiln.sources.files import read_csv, read_json_documents, read_lines, write_csv
from kiln.sources.tables import read_table


def test_read_lines_gives_every_line_with_its_file(spark, odd_dir):
    lines = read_table(spark, odd_dir, "text_lines")
    folder = os.path.join(tempfile.mkdtemp(prefix="docs-"), "docs")
    write_documents(lines, folder)
    back = read_lines(spark, folder)
    assert back.count() == lines.count()
    assert back.filter("file IS NULL").count() == 0


def test_json_documents_read_with_schema(spark, sf001):
    folder = tempfile.mkdtemp(prefix="exports-")
    rows = pq.read_table(os.path.join(sf001, "policy_exports.parquet")).to_pylist()
    for r in rows:
        with open(os.path.join(folder, f"{r['export_id']}.json"), "w", encoding="utf-8") as handle:
            handle.write(r["body"])
    docs = read_json_documents(spark, folder, policy.EXPORT_DOCUMENT)
    valid = docs.filter(f"{policy.CORRUPT} IS NULL")
    from pyspark.sql import functions as F

    total = valid.select(F.sum(F.size("policies"))).first()[0]
    want = policy.policy_export_validate(spark, sf001).filter("valid_json").select(F.sum("policies")).first()[0]
    assert total == want
    assert docs.count() == len(rows)


def test_csv_round_trip_keeps_text_exactly(spark):
    # Made-up values with quotes, commas, line breaks, padding, empty text and NULL.
    data = [("a", ' x "q", y '), ("b", "line1\nline2"), ("c", ""), ("d", None), ("e", "é😀")]
    df = spark.createDataFrame(data, "k string, v string")
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    write_csv(df, folder)
    back = sorted(tuple(r) for r in read_csv(spark, folder).collect())
    assert back == sorted(data, key=lambda t: t[0])
