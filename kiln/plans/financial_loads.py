"""Repeatable ledger loads: incremental ingest of new export files, and keeping only the
latest version of files that were sent more than once.

Every run writes the rows and the list of its files, and publishes both in one step (see
``kiln.sources.loads``). The list says which files are loaded, so a run costs as much as its new
files, and a stopped run is repeated without losing or doubling a row.

A re-sent file hides its earlier versions from the moment when its load is published;
``drop_superseded`` then rewrites the table without them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.plans import duckdb_expr as _d
from kiln.plans.financial import (
    FINANCIAL_INGEST_SQL,
    INGEST_COLUMNS,
    INGEST_SCHEMA,
    PARTITION_COLUMNS,
    clean_ledger,
    file_validity,
)
from kiln.runtime import new_run_dir
from kiln.sources.loads import loaded_files, loaded_rows, publish_load
from kiln.sources.tables import read_table


def valid_files(export_files: DataFrame) -> DataFrame:
    """``file_id``, ``file_name`` and ``landed_at`` of files whose headers are as expected."""
    valid = file_validity(export_files).filter("file_ok").select("file_id")
    return export_files.select("file_id", "file_name", "landed_at").join(valid, "file_id", "left_semi")


def _load(spark: SparkSession, root: str, files: DataFrame, ledger_rows: DataFrame) -> None:
    """Publish one load of ``files``, unless there are none."""
    if files.isEmpty():
        return
    cleaned = clean_ledger(ledger_rows).select(*INGEST_COLUMNS)
    publish_load(spark, root, files, lambda listed: cleaned.join(listed, "file_id", "left_semi"), PARTITION_COLUMNS)


def ingest_new_files(
    spark: SparkSession,
    export_files: DataFrame,
    ledger_rows: DataFrame,
    root: str,
    landed_until: Column | None = None,
) -> None:
    """Load the valid files that the table at ``root`` lacks; with ``landed_until``, only those
    that landed up to that time, as a scheduled run sees them."""
    files = valid_files(export_files)
    if landed_until is not None:
        files = files.filter(F.col("landed_at") <= landed_until)
    _load(spark, root, files.join(loaded_files(spark, root), "file_id", "left_anti"), ledger_rows)


def financial_ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load export files in repeated runs: a first run sees the files landed up to the
    median landing time, a second run everything, and a third repeats with nothing new.
    Returns the table's final content, which equals one full ingest."""
    files = read_table(spark, data_dir, "export_files")
    ledger = read_table(spark, data_dir, "ledger_rows")
    root = new_run_dir(spark, "financial_ingest_incremental")
    median_landing = files.agg(F.percentile_approx("landed_at", 0.5)).scalar()
    ingest_new_files(spark, files, ledger, root, landed_until=median_landing)
    ingest_new_files(spark, files, ledger, root)
    ingest_new_files(spark, files, ledger, root)
    return loaded_rows(spark, root, INGEST_SCHEMA, PARTITION_COLUMNS).select(*INGEST_COLUMNS)


# --------------------------------------------------------------------------- re-sent files


def latest_versions(files: DataFrame) -> DataFrame:
    """Of the files with one name, the one that landed last (then the larger ``file_id``)."""
    latest = F.max_by("file_id", F.struct("landed_at", "file_id")).alias("file_id")
    return files.join(files.groupBy("file_name").agg(latest).select("file_id"), "file_id", "left_semi")


def merge_file_versions(
    spark: SparkSession, root: str, export_files: DataFrame, ledger_rows: DataFrame, batch_file_ids: DataFrame
) -> None:
    """Merge one batch of landed files into the table at ``root``: load those that are the latest
    valid version of their name. Repeating a merge changes nothing."""
    incoming = valid_files(export_files).join(batch_file_ids, "file_id", "left_semi")
    loaded = loaded_files(spark, root)
    latest = latest_versions(loaded.unionByName(incoming).dropDuplicates(["file_id"]))
    _load(spark, root, latest.join(loaded, "file_id", "left_anti"), ledger_rows)


def latest_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the latest version of every file in the table at ``root``."""
    rows = loaded_rows(spark, root, INGEST_SCHEMA, PARTITION_COLUMNS).select(*INGEST_COLUMNS)
    return rows.join(latest_versions(loaded_files(spark, root)), "file_id", "left_semi")


def drop_superseded(spark: SparkSession, root: str) -> None:
    """Rewrite the table at ``root`` with the latest version of every file only, as one load."""
    rows, files = latest_rows(spark, root), latest_versions(loaded_files(spark, root))
    publish_load(spark, root, files, lambda _: rows, PARTITION_COLUMNS, replaces=True)


def financial_resend_upsert(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Merge the landed files in landing order, ``batches`` batches split at approximate
    landing-time quantiles, and return the final table: one version per file name."""
    files = read_table(spark, data_dir, "export_files")
    ledger = read_table(spark, data_dir, "ledger_rows")
    root = new_run_dir(spark, "financial_resend_upsert")
    cuts = [i / batches for i in range(1, batches)]
    bounds = files.agg(F.percentile_approx("landed_at", cuts)).first()[0] if cuts else []
    lower = None
    for upper in [*(bounds or []), None]:
        batch = files
        if lower is not None:
            batch = batch.filter(F.col("landed_at") > F.lit(lower))
        if upper is not None:
            batch = batch.filter(F.col("landed_at") <= F.lit(upper))
        merge_file_versions(spark, root, files, ledger, batch.select("file_id"))
        lower = upper if upper is not None else lower
    drop_superseded(spark, root)
    return loaded_rows(spark, root, INGEST_SCHEMA, PARTITION_COLUMNS).select(*INGEST_COLUMNS)


# --------------------------------------------------------------------------- reference SQL

FINANCIAL_INGEST_INCREMENTAL_SQL = FINANCIAL_INGEST_SQL

FINANCIAL_RESEND_UPSERT_SQL = f"""
WITH {_d.VALID_FILES_CTE},
winners AS (
  SELECT arg_max(f.file_id, (f.landed_at, f.file_id)) AS file_id
  FROM export_files f WHERE f.file_id IN (SELECT file_id FROM valid_files) GROUP BY f.file_name)
SELECT * FROM ({FINANCIAL_INGEST_SQL}) WHERE file_id IN (SELECT file_id FROM winners)
"""
