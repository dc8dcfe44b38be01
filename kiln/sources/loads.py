"""A partitioned table that grows by loads of files, each load published in one step.

Under the table's folder, ``rows`` and ``files`` hold one sub-folder per load: the rows, and the
list of files they came from. The load counts from the moment when one row, a single Parquet
file, is added to ``loads``. Readers look at published loads only, so whatever a stopped load
left behind is never seen, and its files are simply loaded again. One writer at a time.

A load may also hold rows of earlier loads again, in fewer files. ``moved`` then lists the
partition folders that it takes the place of.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kiln.sources.files import for_folders, from_folders, path_exists, stored_schema

FILES_SCHEMA = "file_id bigint, file_name string, landed_at timestamp, load string"


def _published(spark: SparkSession, root: str) -> tuple[int, list[str]]:
    """Number of the last load, and the loads that make up the table now."""
    if not path_exists(spark, f"{root}/loads"):
        return 0, []
    loads = spark.read.schema("number int, load string, replaces boolean").parquet(f"{root}/loads")
    found = sorted(loads.collect())
    first = max((row.number for row in found if row.replaces), default=0)
    return max((row.number for row in found), default=0), [row.load for row in found if row.number >= first]


def _of_published_loads(spark: SparkSession, root: str, part: str, schema: StructType | str) -> DataFrame:
    loads = _published(spark, root)[1]
    if not loads:
        return spark.createDataFrame([], schema).drop("load")
    return spark.read.schema(schema).parquet(f"{root}/{part}").where(F.col("load").isin(loads)).drop("load")


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """``file_id``, ``file_name`` and ``landed_at`` of every file in the table."""
    return _of_published_loads(spark, root, "files", FILES_SCHEMA)


def folder_name(partition_by: Sequence[str]) -> Column:
    """Names a partition folder of a load."""
    return F.concat_ws("/", "load", *(F.coalesce(F.col(p), F.lit("")) for p in partition_by))


def stored_rows(spark: SparkSession, root: str, schema: StructType, partition_by: Sequence[str]) -> DataFrame:
    """The table's rows as they are stored, with their ``load``."""
    stored, loads = stored_schema(schema, partition_by).add("load", "string"), _published(spark, root)[1]
    if not loads:
        return spark.createDataFrame([], stored)
    rows = spark.read.schema(stored).parquet(f"{root}/rows").where(F.col("load").isin(loads))
    if path_exists(spark, f"{root}/moved"):
        moved = spark.read.schema("folder string, load string").parquet(f"{root}/moved").where(F.col("load").isin(loads))
        rows = rows.where(~folder_name(partition_by).isin([row.folder for row in moved.collect()]))
    return rows


def loaded_rows(spark: SparkSession, root: str, schema: StructType, partition_by: Sequence[str]) -> DataFrame:
    """The table's rows, with the columns of ``schema``."""
    return from_folders(stored_rows(spark, root, schema, partition_by).drop("load"), partition_by)


def publish_load(
    spark: SparkSession,
    root: str,
    files: DataFrame,
    rows_of: Callable[[DataFrame], DataFrame],
    partition_by: Sequence[str],
    replaces: bool = False,
) -> None:
    """Load ``files`` with the rows that ``rows_of`` finds for them, then publish both.

    With ``replaces`` the load takes the place of all earlier ones. Their folders stay for
    readers that still use them.
    """
    load = uuid.uuid4().hex
    listed = f"{root}/files/load={load}"
    files.select("file_id", "file_name", "landed_at").write.parquet(listed)
    rows = rows_of(spark.read.schema("file_id bigint").parquet(listed))
    rows = for_folders(rows, partition_by).hint("rebalance", *partition_by)
    rows.write.partitionBy(*partition_by).parquet(f"{root}/rows/load={load}")
    _publish(spark, root, load, replaces)


def publish_moved(spark: SparkSession, root: str, load: str, folders: DataFrame) -> None:
    """Let the rows written under ``load`` take the place of ``folders`` (see ``folder_name``)."""
    folders.select("folder").coalesce(1).write.parquet(f"{root}/moved/load={load}")
    _publish(spark, root, load, replaces=False)


def _publish(spark: SparkSession, root: str, load: str, replaces: bool) -> None:
    entry = spark.range(1).select(
        F.lit(_published(spark, root)[0] + 1).alias("number"), F.lit(load).alias("load"), F.lit(replaces).alias("replaces")
    )
    entry.coalesce(1).write.mode("append").parquet(f"{root}/loads")
