"""The ledger table under a name that the caller chooses, shared by separate applications.

A table's name is also the name of its folder in the session's warehouse
(``spark.sql.warehouse.dir``). So an application whose catalog has never seen the table, because
each application keeps a catalog of its own, still finds it there.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from kiln.plans.financial import FINANCIAL_INGEST_SQL, INGEST_COLUMNS, INGEST_SCHEMA, PARTITION_COLUMNS, write_ingest
from kiln.runtime import new_table_name
from kiln.sources.files import path_exists, read_partitioned, register_partitioned_table, stored_schema
from kiln.sources.tables import read_table

TABLE = "financial"
QUARANTINE_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("reason", StringType()),
    ]
)


def warehouse_folder(spark: SparkSession, table: str) -> str:
    """Where the table of this name lies."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{table}"


def append_exports(
    spark: SparkSession,
    export_files: DataFrame,
    ledger_rows: DataFrame,
    table: str = TABLE,
    quarantine: str | None = None,
    landed_from: datetime | None = None,
    landed_before: datetime | None = None,
) -> None:
    """Append the exports that landed in a span of time to the ledger table of this name.

    Rows of files with bad headers go to the table ``quarantine``, by default
    ``<table>_quarantine``. Both tables are created on first use.
    """
    chosen = export_files
    if landed_from is not None:
        chosen = chosen.where(F.col("landed_at") >= F.lit(landed_from))
    if landed_before is not None:
        chosen = chosen.where(F.col("landed_at") < F.lit(landed_before))
    rows = ledger_rows.join(chosen.select("file_id"), "file_id", "left_semi")
    quarantine = quarantine or f"{table}_quarantine"
    write_ingest(spark, chosen, rows, table, warehouse_folder(spark, table), quarantine, warehouse_folder(spark, quarantine))


def _found(spark: SparkSession, table: str, schema: StructType, partition_by: list[str]) -> None:
    folder = warehouse_folder(spark, table)
    if not spark.catalog.tableExists(table) and not path_exists(spark, folder):
        raise LookupError(f"no table {table} in the catalog or in the warehouse")
    register_partitioned_table(spark, table, folder, stored_schema(schema, partition_by), partition_by)


def open_ledger(spark: SparkSession, table: str = TABLE) -> DataFrame:
    """All rows of the ledger table of this name, whichever application wrote them."""
    _found(spark, table, INGEST_SCHEMA, PARTITION_COLUMNS)
    return read_partitioned(spark, table, PARTITION_COLUMNS).select(*INGEST_COLUMNS)


def open_quarantine(spark: SparkSession, quarantine: str = f"{TABLE}_quarantine") -> DataFrame:
    """Ids of the rows that were kept out of the ledger, with their file and the reason."""
    _found(spark, quarantine, QUARANTINE_SCHEMA, [])
    return spark.table(quarantine)


def financial_append_later(spark: SparkSession, data_dir: str, split_at: datetime | None = None) -> DataFrame:
    """Load the exports that landed before ``split_at`` into a new ledger table, append the later
    ones, and return what the table then holds. The median landing time splits them by default.

    The catalog forgets the table after each load, so every step finds it as an application of
    its own would.
    """
    files, ledger = read_table(spark, data_dir, "export_files"), read_table(spark, data_dir, "ledger_rows")
    table = new_table_name(TABLE)
    split_at = split_at or files.agg(F.percentile_approx("landed_at", 0.5)).scalar()
    for span in ({"landed_before": split_at}, {"landed_from": split_at}):
        append_exports(spark, files, ledger, table, **span)
        for name in (table, f"{table}_quarantine"):
            spark.sql(f"DROP TABLE `{name}`")
    return open_ledger(spark, table)


# Reference SQL (DuckDB) for the job above.
FINANCIAL_APPEND_LATER_SQL = FINANCIAL_INGEST_SQL
