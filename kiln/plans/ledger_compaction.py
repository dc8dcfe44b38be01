"""Pack the small data files of a ledger table that many loads have filled.

Loads leave a few files per month each, so a month ends up in many small files. Compaction writes
a month's small files again as fewer large ones and publishes them in one step (see
``kiln.sources.loads``). Until then readers see the old files only, from then on the new ones
only. Old files are kept for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.plans.financial import INGEST_COLUMNS, INGEST_SCHEMA, PARTITION_COLUMNS
from kiln.plans.financial_loads import ingest_new_files
from kiln.runtime import new_run_dir
from kiln.sources.files import create_exact_view, from_folders, register_partitioned_table, stored_schema
from kiln.sources.loads import folder_name, publish_moved, stored_rows
from kiln.sources.tables import read_table

TARGET_BYTES = 128 << 20


def _month() -> Column:
    return F.concat_ws("/", *(F.coalesce(F.col(p), F.lit("")) for p in PARTITION_COLUMNS))


def _files(rows: DataFrame) -> DataFrame:
    """One row per data file of stored ``rows``. Only file names and sizes are read."""
    return rows.select(
        folder_name(PARTITION_COLUMNS).alias("folder"),
        _month().alias("month"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("size"),
    ).distinct()


def _loose_months(files: DataFrame, target_bytes: int) -> DataFrame:
    """Months whose two smallest files together stay below the target size."""
    smallest = files.withColumn("place", F.row_number().over(Window.partitionBy("month").orderBy("size"))).where("place <= 2")
    sums = smallest.groupBy("month").agg(F.count("*").alias("files"), F.sum("size").alias("size"))
    return sums.where((F.col("files") == 2) & (F.col("size") < target_bytes)).select("month")


def compact_ledger(spark: SparkSession, root: str, target_bytes: int = TARGET_BYTES) -> int:
    """Pack the small files of the ledger at ``root``; returns how many months were rewritten.

    Afterwards no two files of a month together are smaller than ``target_bytes``. Months for
    which that holds already, and a month's large files, are not touched.
    """
    rows = stored_rows(spark, root, INGEST_SCHEMA, PARTITION_COLUMNS)
    if "load" not in rows.columns or rows.isEmpty():
        return 0
    listed = new_run_dir(spark, "ledger_files")
    _files(rows).write.parquet(listed)
    files = spark.read.parquet(listed)
    small = files.where(F.col("size") < target_bytes).join(_loose_months(files, target_bytes), "month", "left_semi")
    folders = small.select("folder").distinct()
    sizes = files.join(folders, "folder", "left_semi")
    while True:
        # As many files as are full at the target size. Packed rows take less room, so the result
        # is measured, and written again in fewer files if they came out too small.
        parts = sizes.groupBy("month").agg(F.greatest(F.lit(1), F.floor(F.sum("size") / target_bytes)).alias("parts"))
        months = parts.count()
        if not months:
            return 0
        load = uuid.uuid4().hex
        place = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
        moved = rows.withColumns({"folder": folder_name(PARTITION_COLUMNS), "month": _month(), "place": place})
        moved = moved.join(F.broadcast(folders), "folder", "left_semi").join(F.broadcast(parts), "month")
        packed = moved.withColumn("part", F.pmod("place", "parts")).repartition("month", "part")
        stored = stored_schema(INGEST_SCHEMA, PARTITION_COLUMNS)
        packed.select(*stored.names).write.partitionBy(*PARTITION_COLUMNS).parquet(f"{root}/rows/load={load}")
        written = spark.read.schema(stored).parquet(f"{root}/rows/load={load}").withColumn("load", F.lit(load))
        sizes = _files(written)
        if _loose_months(sizes, target_bytes).isEmpty():
            publish_moved(spark, root, load, folders)
            return months


def name_ledger(spark: SparkSession, table: str, root: str) -> None:
    """Make the ledger at ``root`` readable as view ``table``, or bring that view up to date.

    The view is replaced in one step, and what it read before stays in place.
    """
    schema, parts = stored_schema(INGEST_SCHEMA, PARTITION_COLUMNS).add("load", "string"), ["load", *PARTITION_COLUMNS]
    register_partitioned_table(spark, f"{table}_loads", f"{root}/rows", schema, parts)
    spark.sql(f"ALTER TABLE `{table}_loads` RECOVER PARTITIONS")
    folders = stored_rows(spark, root, INGEST_SCHEMA, PARTITION_COLUMNS).select(folder_name(PARTITION_COLUMNS)).distinct()
    names = ", ".join("'" + row[0].replace("\\", "\\\\").replace("'", "\\'") + "'" for row in folders.collect())
    folder = "concat_ws('/', load, " + ", ".join(f"coalesce({p}, '')" for p in PARTITION_COLUMNS) + ")"
    create_exact_view(spark, table, f"{table}_loads", INGEST_COLUMNS, PARTITION_COLUMNS, f"{folder} IN ({names or 'NULL'})")


def month_files(spark: SparkSession, root: str) -> DataFrame:
    """Rows and data files per month of the ledger at ``root``; a blank month counts as NULL."""
    rows = stored_rows(spark, root, INGEST_SCHEMA, PARTITION_COLUMNS).withColumn("file", F.col("_metadata.file_path"))
    blank_as_null = {p: F.when(F.col(p) != "", F.col(p)) for p in PARTITION_COLUMNS}
    months = from_folders(rows, PARTITION_COLUMNS).withColumns(blank_as_null)
    return months.groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias("rows"), F.count_distinct("file").alias("files"))


def ledger_partition_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_BYTES, loads: int = 3
) -> DataFrame:
    """Fill a ledger by several loads in landing order, compact it, and compare each month's
    number of data files before and after."""
    files, ledger = read_table(spark, data_dir, "export_files"), read_table(spark, data_dir, "ledger_rows")
    root = new_run_dir(spark, "ledger_compaction")
    cuts = files.agg(F.percentile_approx("landed_at", [k / loads for k in range(1, loads)])).first()[0] or []
    for landed_until in [*(F.lit(cut) for cut in cuts), None]:
        ingest_new_files(spark, files, ledger, root, landed_until)
    before = new_run_dir(spark, "months_before")
    month_files(spark, root).write.parquet(before)
    compact_ledger(spark, root, target_bytes)
    after = month_files(spark, root).select(*(F.col(p).alias(f"{p}_after") for p in PARTITION_COLUMNS), F.col("files").alias("files_after"))
    same = [F.col(p).eqNullSafe(F.col(f"{p}_after")) for p in PARTITION_COLUMNS]
    return spark.read.parquet(before).join(after, same[0] & same[1]).select(
        *PARTITION_COLUMNS, "rows", F.col("files").alias("files_before"), "files_after"
    )
