"""File and catalog sources and sinks: text, CSV, JSON documents and partitioned tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def read_lines(spark: SparkSession, path: str, with_file: bool = True) -> DataFrame:
    """One row per line of the text files under ``path``: ``value`` and, optionally,
    ``file`` (the file's URI). Files are split across tasks by Spark."""
    df = spark.read.text(path)
    if with_file:
        df = df.select("value", F.col("_metadata.file_path").alias("file"))
    return df


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = True,
    **options: str,
) -> DataFrame:
    """Read CSV with a header row, quoted values that may span lines and every column as text.

    Doubled quotes inside quoted values are the escape (RFC 4180) and padding is kept.
    An empty unquoted field is NULL and a quoted empty field (``""``) is ``''``, matching
    what ``write_csv`` writes for NULL and ``''``.
    ``multiline=True`` makes every file one task, so scale by file count.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("quote", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("nullValue", "\u0000")
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", False)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV part files with a header; values holding commas, quotes or line breaks
    are quoted, padding is kept, and an existing output folder is an error by default."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .csv(path)
    )


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file anywhere under ``folder``: its text ``body`` and its URI ``file``.
    Spark skips files of zero bytes."""
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    return files.select(F.col("value").alias("body"), F.col("_metadata.file_path").alias("file"))


def read_json_documents(
    spark: SparkSession, path: str, schema: StructType, mode: str = "PERMISSIVE"
) -> DataFrame:
    """Read whole-file JSON documents (one document per file) with an explicit schema."""
    return spark.read.schema(schema).option("multiLine", True).option("mode", mode).json(path)


# Folder names may have 255 bytes, and one character may take four.
FOLDER_CHARACTERS = 50


def _texts(schema: StructType, partition_by: Sequence[str]) -> list[str]:
    return [name for name in partition_by if schema[name].dataType == StringType()]


def for_folders(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Make partition columns fit for folder names.

    An empty text reads back as NULL, and a long one can't name a folder. Such text is kept in
    an ordinary column, ``<name>_text``, which is NULL for all other rows.
    """
    texts = _texts(df.schema, partition_by)
    unfit = lambda name: (F.col(name) == "") | (F.length(name) > FOLDER_CHARACTERS)
    kept = df.withColumns({f"{name}_text": F.when(unfit(name), F.col(name)) for name in texts})
    return kept.withColumns({name: F.substring(name, 1, FOLDER_CHARACTERS) for name in texts})


def from_folders(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Undo ``for_folders`` on rows read back."""
    texts = _texts(df.schema, partition_by)
    exact = df.withColumns({name: F.coalesce(f"{name}_text", name) for name in texts})
    return exact.drop(*(f"{name}_text" for name in texts))


def stored_schema(schema: StructType, partition_by: Sequence[str]) -> StructType:
    """Schema of rows after ``for_folders``."""
    return StructType([*schema.fields, *(StructField(f"{n}_text", StringType()) for n in _texts(schema, partition_by))])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in whatever file system it names."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def append_partitioned(
    df: DataFrame, table: str, path: str, partition_by: Sequence[str] = (), rebalance: bool = True
) -> None:
    """Append ``df`` to catalog table ``table`` stored as Parquet at ``path``, partitioned by
    ``partition_by`` if given; the table is created on first use.

    A later application, whose catalog doesn't know the table yet, first declares it over the
    existing folder, so earlier loads stay. Rows are rebalanced by the partition columns
    before the write so each table partition gets few files, while adaptive execution still
    splits a partition that is too large. Without ``rebalance`` each task writes its own rows.
    """
    spark, df = df.sparkSession, for_folders(df, partition_by)
    if not spark.catalog.tableExists(table) and path_exists(spark, path):
        fields = [f for f in df.schema.fields if f.name not in partition_by]
        schema = StructType(fields + [df.schema[p] for p in partition_by])
        register_partitioned_table(spark, table, path, schema, partition_by)
    (
        (df.hint("rebalance", *partition_by) if rebalance else df)
        .write.mode("append")
        .format("parquet")
        .partitionBy(*partition_by)
        .option("path", path)
        .saveAsTable(table)
    )


def read_partitioned(spark: SparkSession, table: str, partition_by: Sequence[str]) -> DataFrame:
    """A table written by ``append_partitioned``, with its exact partition values."""
    return from_folders(spark.table(table), partition_by)


def create_exact_view(
    spark: SparkSession, view: str, table: str, columns: Sequence[str], partition_by: Sequence[str], where: str = "true"
) -> None:
    """Make ``view`` show ``columns`` of ``table``, whose rows went through ``for_folders``, with
    their exact partition values. An existing view is replaced in one step."""
    exact = {p: f"coalesce(`{p}_text`, `{p}`) AS `{p}`" for p in partition_by}
    listed = ", ".join(exact.get(c, f"`{c}`") for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW `{view}` AS SELECT {listed} FROM `{table}` WHERE {where}")


def register_partitioned_table(
    spark: SparkSession,
    table: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str],
) -> None:
    """Make a partitioned Parquet folder readable by name in this session's catalog.

    A session that did not write the table (for example a new application without a
    persistent metastore) declares it over its folder and recovers its partitions.
    Partition columns are declared as text, so a value such as ``01`` stays ``01``.
    """
    if spark.catalog.tableExists(table):
        return
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{p}`" for p in partition_by)
    partitioned = f"PARTITIONED BY ({parts})" if parts else ""
    spark.sql(f"CREATE TABLE `{table}` ({columns}) USING parquet {partitioned} LOCATION '{path}'")
    if parts:
        spark.sql(f"ALTER TABLE `{table}` RECOVER PARTITIONS")
