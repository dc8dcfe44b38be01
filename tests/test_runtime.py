"""Where jobs write: fresh folders and table names under the session's shared folder."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from kiln.llm.decontamination import without_passages
from kiln.runtime import new_run_dir, new_table_name, shared_dir


def test_run_folders_and_tables_are_fresh(spark):
    base = shared_dir(spark)
    first, second = new_run_dir(spark, "job name"), new_run_dir(spark, "job name")
    assert first != second
    assert first.startswith(base + "/") and "job_name-" in first
    assert new_table_name("ledger") != new_table_name("ledger")
    assert new_table_name("a-b").startswith("a_b_")


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    text = F.repeat(F.lit("made up "), 2000)
    documents = spark.range(2000, numPartitions=1).select(F.col("id").alias("doc_id"), text.alias("text"))
    items = spark.createDataFrame([("a", "one two")], "item_id string, text string")
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    assert without_passages(documents, items).count() == 2000
    found = documents.mapInArrow(sizes, "size long").agg(F.sum("size"), F.max("size")).first()
    assert found[0] > 30_000_000 and found[1] < 6_000_000
