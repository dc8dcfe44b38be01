"""Catalog tables merged without rewriting them in place.

Plain Parquet cannot delete rows in place, and a job cannot overwrite the folder it is
reading. Merges are therefore copy-on-write at partition level: ``replace_partitions``
rewrites only the partitions a merge touches into a fresh folder and re-points those
partitions in the catalog (add, set location, or drop). Readers see old or new data,
never a half-written folder, and nothing is deleted: earlier folders stay for readers
still using them and for a separate retention job.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Folder name Spark gives a partition whose value is NULL.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Up to this many keys are sent to every task.
FEW_KEYS = 1_000_000


def join_few(rows: DataFrame, keys: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join ``keys``, which are counted first. Unless they are very many, each task gets them all
    and ``rows`` stay where they are."""
    if keys.limit(FEW_KEYS + 1).count() <= FEW_KEYS:
        keys = F.broadcast(keys)
    return rows.join(keys, on, how)


def _sql_value(value: object) -> str:
    if value is None:
        return "NULL"
    text = str(value)
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_dirs(files: list[str], partition_by: Sequence[str]) -> dict[tuple, str]:
    """Map partition values to their folder, from the data files under a partitioned folder."""
    found: dict[tuple, str] = {}
    for path in files:
        folder = path.rsplit("/", 1)[0]
        parts = folder.split("/")[-len(partition_by):]
        values = []
        for name, part in zip(partition_by, parts):
            key, _, raw = part.partition("=")
            if key != name:
                raise ValueError(f"unexpected partition folder {folder}")
            text = unquote(raw)
            values.append(None if text == DEFAULT_PARTITION else text)
        found[tuple(values)] = folder
    return found


def partition_filter(partition_by: Sequence[str], specs: list[tuple]) -> Column:
    """A predicate selecting exactly the partitions in ``specs`` (NULL-safe), which the
    scan uses to prune partitions."""
    condition = F.lit(False)
    for spec in specs:
        match = F.lit(True)
        for name, value in zip(partition_by, spec):
            match = match & F.col(name).eqNullSafe(F.lit(value))
        condition = condition | match
    return condition


def replace_partitions(
    spark: SparkSession,
    table: str,
    content: DataFrame,
    root: str,
    partition_by: Sequence[str],
    affected: list[tuple],
) -> None:
    """Copy-on-write merge of some partitions of a partitioned catalog table.

    ``content`` holds the complete new rows of the ``affected`` partitions (it may read
    the table). It is written to a fresh folder; then each affected partition is pointed
    at its new folder, added if new, or dropped from the catalog if it has no rows left.
    Other partitions are untouched and nothing is deleted, so a failed merge leaves every
    partition readable, old or new.
    """
    if not affected:
        return
    folder = f"{root.rstrip('/')}/merge-{uuid.uuid4().hex[:12]}"
    content.write.format("parquet").partitionBy(*partition_by).save(folder)
    written = _partition_dirs(_data_files(spark, folder), partition_by)
    for spec, location in written.items():
        clause = ", ".join(f"`{n}` = {_sql_value(v)}" for n, v in zip(partition_by, spec))
        spark.sql(f"ALTER TABLE `{table}` ADD IF NOT EXISTS PARTITION ({clause}) LOCATION '{location}'")
        spark.sql(f"ALTER TABLE `{table}` PARTITION ({clause}) SET LOCATION '{location}'")
    for spec in affected:
        if tuple(None if v is None else str(v) for v in spec) not in written:
            clause = ", ".join(f"`{n}` = {_sql_value(v)}" for n, v in zip(partition_by, spec))
            spark.sql(f"ALTER TABLE `{table}` DROP IF EXISTS PARTITION ({clause})")
    spark.catalog.refreshTable(table)


def _data_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files of a freshly written folder; a write of no rows leaves none to read."""
    try:
        return list(spark.read.parquet(folder).inputFiles())
    except Exception as error:
        if "UNABLE_TO_INFER_SCHEMA" in str(error):
            return []
        raise
