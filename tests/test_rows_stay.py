"""Wide or long rows are not shuffled to be matched with few keys, however large they seem.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kiln.plans import ledger_files, survey
from kiln.runtime import new_run_dir, new_table_name
from kiln.sources.tables import LEDGER_VALUE_COLUMNS


@pytest.fixture
def large_tables(spark):
    """Let Spark take every table for too large to be sent to all tasks."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield
    spark.conf.set(setting, before)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_leaves_long_rows_in_place(spark, large_tables, monkeypatch):
    def batch(*submissions):
        rows = spark.createDataFrame(list(submissions), "ResponseId string, EndDate string, Value string")
        rows = rows.selectExpr("ResponseId", "EndDate", "explode(array('B', 'C')) AS Brand", "'A' AS Attribute", "Value")
        return rows.withColumn("_end", survey.end_time("EndDate")).withColumn("bucket", survey.respondent_bucket("ResponseId"))

    replace, plans = survey.replace_partitions, []
    monkeypatch.setattr(survey, "replace_partitions", lambda s, t, content, *rest: plans.append(plan(content)) or replace(s, t, content, *rest))
    table, root = new_table_name("merged"), new_run_dir(spark, "merged")
    survey.merge_submissions(spark, table, root, batch(("a", "1/1/2024 9:00", "1"), ("b", "1/3/2024 9:00", "1")))
    survey.merge_submissions(spark, table, root, batch(("a", "1/2/2024 9:00", "2"), ("b", "1/2/2024 9:00", "2"), ("c", None, "2")))
    found = spark.table(table).groupBy("ResponseId", "Value").agg(F.count("*")).collect()
    assert sorted(map(tuple, found)) == [("a", "2", 2), ("b", "1", 2), ("c", "2", 2)]
    assert len(plans) == 1 and "SortMergeJoin" not in plans[0]


def test_headers_are_judged_without_moving_records(spark, large_tables):
    cells = {name: name.title() for name in LEDGER_VALUE_COLUMNS}
    lines = [{**cells, "file": f"/x/file_id={i}/a.csv", "place": 10 * i + k, "wrong_size": None} for i in (1, 2) for k in range(3)]
    schema = ", ".join(f"{name} string" for name in [*LEDGER_VALUE_COLUMNS, "wrong_size", "file"]) + ", place long"
    judged = ledger_files.judged_records(spark.createDataFrame(lines, schema))
    assert sorted((r.file_id, r.place) for r in judged.collect()) == [(1, 11), (1, 12), (2, 21), (2, 22)]
    assert "SortMergeJoin" not in plan(judged)
