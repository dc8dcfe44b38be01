"""Ledger exports as they arrive: a folder of CSV files, each with its own header line.

All files are parsed once, without trusting any header, into a staged table that keeps each
record's file and place. The first record of a file is its header. It decides whether the file's
records go to the ledger table or to quarantine, so one bad file never stops the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from kiln.operators.merges import join_few
from kiln.plans.financial import INGEST_COLUMNS, PARTITION_COLUMNS, clean_columns, header_check
from kiln.runtime import new_run_dir
from kiln.sources.files import append_partitioned, read_csv
from kiln.sources.tables import LEDGER_VALUE_COLUMNS

# Where an export's id stands in the path of its file.
FILE_ID = r"file_id=([0-9]+)"
WRONG_SIZE = "wrong_size"


def staged_records(spark: SparkSession, folder: str, line_end: str = "\n") -> DataFrame:
    """Every CSV record under ``folder``, header lines included, with its ``file`` and ``place``.

    ``place`` grows within a file. ``wrong_size`` holds the text of records that don't have as
    many cells as a ledger row. Quoted cells may hold line breaks, so one task reads each file.
    """
    schema = StructType()
    for name in [*LEDGER_VALUE_COLUMNS, WRONG_SIZE]:
        schema.add(name, StringType())
    records = read_csv(
        spark, folder, schema, header="false", mode="PERMISSIVE", columnNameOfCorruptRecord=WRONG_SIZE,
        lineSep=line_end, recursiveFileLookup="true",
    )
    path = new_run_dir(spark, "csv_records")
    records.select(
        "*", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("place")
    ).write.parquet(path)
    return spark.read.parquet(path)


def judged_records(records: DataFrame, id_pattern: str = FILE_ID) -> DataFrame:
    """Data records with their file's ``file_id`` and ``file_ok``, its header's verdict.

    Headers are found by their place alone, so records are neither sorted nor shuffled.
    """
    cells = F.when(F.col(WRONG_SIZE).isNull(), F.array(*LEDGER_VALUE_COLUMNS)).otherwise(F.array().cast("array<string>"))
    first = join_few(records, records.groupBy("file").agg(F.min("place").alias("place")), ["file", "place"])
    headers = first.select(
        F.regexp_extract("file", id_pattern, 1).try_cast("bigint").alias("file_id"),
        F.col("file").alias("file_name"),
        F.col("place").alias("landed_at"),
        cells.alias("headers"),
    )
    verdicts = header_check(headers).select("file_id", F.col("file_name").alias("file"), F.col("landed_at").alias("header"), "file_ok")
    return join_few(records, verdicts, "file").where(F.col("place") > F.col("header"))


def ingest_csv_files(spark: SparkSession, folder: str, table: str, path: str, line_end: str = "\n") -> None:
    """Append the records of all valid CSV files under ``folder`` to the ledger table ``table`` at
    ``path``, and all others to ``<table>_quarantine`` with their file and the reason.

    ``file_id`` comes from the file's path and is NULL if that has none. Records carry no line
    number. A record of a valid file with too few or too many cells is quarantined by itself.
    """
    judged = judged_records(staged_records(spark, folder, line_end)).withColumn("line_no", F.lit(None).cast("bigint"))
    usable = F.col("file_ok") & F.col(WRONG_SIZE).isNull()
    append_partitioned(judged.where(usable).select(*clean_columns()).select(*INGEST_COLUMNS), table, path, PARTITION_COLUMNS)
    reason = F.when(F.col("file_ok"), "wrong_number_of_cells").otherwise("bad_header")
    rejected = judged.where(~usable).select("file_id", "file", reason.alias("reason"), *LEDGER_VALUE_COLUMNS, WRONG_SIZE)
    append_partitioned(rejected, f"{table}_quarantine", f"{path}_quarantine")
