"""Structured Streaming jobs: the ledger ingest, monthly sales totals, policy pairs,
labelled survey rows and word counts, kept current as files land.

Every job reads its source with an explicit schema and keeps a checkpoint, so a stop and
restart neither loses nor repeats input: Spark records which files each micro-batch
read, and the sinks are either Spark's file sink (exactly-once through its commit log) or
an idempotent ``foreachBatch`` writer keyed by batch id. Aggregations keep their state in
the checkpoint and have no watermark: a late row still updates its group.

The registered jobs drain the source with ``availableNow``, restart once from the same
checkpoint (which must find nothing new), and return the sink's content.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kiln.functions.money import money_signed
from kiln.plans import duckdb_expr as _d
from kiln.plans.financial import INGEST_COLUMNS, INGEST_SCHEMA, PARTITION_COLUMNS, clean_ledger, file_validity, year_month
from kiln.plans.policy import item_users, parse_exports
from kiln.plans.survey import LONG_COLUMNS, labelled_long, mapping_entries
from kiln.plans.text import words
from kiln.runtime import new_run_dir
from kiln.sources.files import for_folders, from_folders, stored_schema
from kiln.sources.tables import (
    LEDGER_ROWS_SCHEMA,
    POLICY_EXPORTS_SCHEMA,
    TEXT_LINES_SCHEMA,
    read_survey_table,
    read_table,
    table_path,
)


def landed_files(data_dir: str, name: str) -> str:
    """The path pattern of table ``name``'s landed Parquet files, for a file stream source.

    A folder is streamed file by file; a single file is matched by a glob so the stream
    source watches its parent folder for it.
    """
    path = table_path(data_dir, name)
    if os.path.isdir(path):
        return path
    return f"{data_dir.rstrip('/')}/{name}[.]parquet"


def read_stream(spark: SparkSession, pattern: str, schema: StructType, files_per_batch: int = 100) -> DataFrame:
    """A file stream over ``pattern`` with an explicit schema, a bounded number of files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def drain(start: Callable[[], StreamingQuery], restarts: int = 1) -> None:
    """Run a query until its source is exhausted, then restart it from its checkpoint."""
    for _ in range(1 + restarts):
        query = start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer for aggregations in update mode.

    Each micro-batch's changed groups land under ``batch_id=<id>``; rewriting that folder
    on a retried batch makes the write idempotent. ``latest_rows`` reads the current value
    of every group back.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def latest_rows(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """The newest row of every key in a changelog written by ``changelog_writer``."""
    log = spark.read.parquet(path)
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return log.groupBy(*keys).agg(latest.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


# --------------------------------------------------------------------------- ledger


def ingest_stream(spark: SparkSession, data_dir: str, ledger_pattern: str, out: str) -> None:
    """Stream ledger rows into a table folder partitioned by Year and Month_Number, with
    rows of files whose headers are bad sent to ``<out>_quarantine``."""
    validity = file_validity(read_table(spark, data_dir, "export_files"))
    tagged = clean_ledger(read_stream(spark, ledger_pattern, LEDGER_ROWS_SCHEMA)).join(validity, "file_id", "left")
    good = tagged.filter(F.col("file_ok")).select(*INGEST_COLUMNS)
    bad = tagged.filter(~F.coalesce(F.col("file_ok"), F.lit(False))).select(
        "file_id", "file_name", "line_no", F.lit("bad_header").alias("reason")
    )
    drain(
        lambda: for_folders(good, PARTITION_COLUMNS)
        .writeStream.format("parquet")
        .partitionBy(*PARTITION_COLUMNS)
        .option("checkpointLocation", out + "_checkpoint")
        .trigger(availableNow=True)
        .start(out)
    )
    drain(
        lambda: bad.writeStream.format("parquet")
        .option("checkpointLocation", out + "_quarantine_checkpoint")
        .trigger(availableNow=True)
        .start(out + "_quarantine")
    )


def financial_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously ingest ledger rows; the final table equals the batch ingest."""
    out = new_run_dir(spark, "financial_ingest_stream") + "/ledger"
    ingest_stream(spark, data_dir, landed_files(data_dir, "ledger_rows"), out)
    stored = spark.read.schema(stored_schema(INGEST_SCHEMA, PARTITION_COLUMNS)).parquet(out)
    return from_folders(stored, PARTITION_COLUMNS).select(*INGEST_COLUMNS)


def sales_totals_stream(spark: SparkSession, data_dir: str, ledger_pattern: str, run: str) -> DataFrame:
    """Keep (Country, YM) rows and exact sales totals under ``run`` current from ledger
    rows landing at ``ledger_pattern``; rows of invalid files are left out."""
    validity = file_validity(read_table(spark, data_dir, "export_files")).filter("file_ok").select("file_id")
    rows = clean_ledger(read_stream(spark, ledger_pattern, LEDGER_ROWS_SCHEMA)).join(validity, "file_id", "left_semi")
    base = rows.select("Country", year_month("Year", "Month_Number").alias("YM"), money_signed("Sales").alias("Sales"))
    totals = base.groupBy("Country", "YM").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("Sales").cast("decimal(28,2)").alias("Sales_c")
    )
    drain(
        lambda: totals.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(run + "/totals"))
        .option("checkpointLocation", run + "/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    return latest_rows(spark, run + "/totals", ["Country", "YM"], ["rows", "Sales_c"])


def monthly_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per country kept current as ledger rows stream in, late rows included."""
    return sales_totals_stream(
        spark, data_dir, landed_files(data_dir, "ledger_rows"), new_run_dir(spark, "monthly_sales_stream")
    )


# --------------------------------------------------------------------------- policies


def pairs_stream(spark: SparkSession, exports_pattern: str, run: str) -> DataFrame:
    """Maintain distinct (service, user) pairs under ``run`` from policy exports landing
    at ``exports_pattern``; malformed exports go to ``run/quarantine``. Returns the pairs."""
    parsed = parse_exports(read_stream(spark, exports_pattern, POLICY_EXPORTS_SCHEMA))
    pairs = item_users(parsed.filter("valid_json")).select("service", "user").dropDuplicates(["service", "user"])
    malformed = parsed.filter(~F.col("valid_json")).select("export_id", "host", "exported_at")
    drain(
        lambda: pairs.writeStream.format("parquet")
        .option("checkpointLocation", run + "/pairs_checkpoint")
        .trigger(availableNow=True)
        .start(run + "/pairs")
    )
    drain(
        lambda: malformed.writeStream.format("parquet")
        .option("checkpointLocation", run + "/quarantine_checkpoint")
        .trigger(availableNow=True)
        .start(run + "/quarantine")
    )
    return spark.read.parquet(run + "/pairs").select("service", "user")


def policy_pairs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (service, user) pairs maintained as policy exports stream in; malformed
    exports go to a quarantine folder."""
    return pairs_stream(spark, landed_files(data_dir, "policy_exports"), new_run_dir(spark, "policy_pairs_stream"))


# --------------------------------------------------------------------------- survey


def long_rows_stream(spark: SparkSession, data_dir: str, responses_pattern: str, run: str) -> DataFrame:
    """Append labelled long rows under ``run`` for survey responses landing at
    ``responses_pattern``; the mapping is read once from ``data_dir``."""
    schema = read_survey_table(spark, data_dir, "survey_responses").schema
    entries = mapping_entries(spark, data_dir)
    long = labelled_long(read_stream(spark, responses_pattern, schema), entries)
    drain(
        lambda: long.select(*LONG_COLUMNS)
        .writeStream.format("parquet")
        .option("checkpointLocation", run + "/checkpoint")
        .trigger(availableNow=True)
        .start(run + "/long")
    )
    return spark.read.parquet(run + "/long").select(*LONG_COLUMNS)


def survey_long_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled long survey rows appended as responses stream in."""
    return long_rows_stream(
        spark, data_dir, landed_files(data_dir, "survey_responses"), new_run_dir(spark, "survey_long_stream")
    )


# --------------------------------------------------------------------------- text


def word_counts_stream(spark: SparkSession, lines_pattern: str, run: str) -> DataFrame:
    """Keep word counts under ``run`` current from text lines landing at ``lines_pattern``."""
    lines = read_stream(spark, lines_pattern, TEXT_LINES_SCHEMA)
    counts = words(lines).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )
    drain(
        lambda: counts.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(run + "/counts"))
        .option("checkpointLocation", run + "/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    return latest_rows(spark, run + "/counts", ["word"], ["count"])


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts kept current as text lines stream in."""
    return word_counts_stream(spark, landed_files(data_dir, "text_lines"), new_run_dir(spark, "word_count_stream"))


# --------------------------------------------------------------------------- reference SQL
# The streams must end equal to their batch counterparts; the totals stream has its own.


MONTHLY_SALES_STREAM_SQL = f"""
WITH {_d.BASE_CTE}
SELECT Country, YM, count(*) AS rows, CAST(sum(Sales) AS DECIMAL(28,2)) AS Sales_c FROM base GROUP BY Country, YM
"""
