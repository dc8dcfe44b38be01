"""Explicit schemas for the raw input tables and a reader that applies them.

Every raw table is read with its schema declared up front, so a job never depends on
inference and Parquet can prune columns and push filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Value columns of a ledger export, in file order.
LEDGER_VALUE_COLUMNS = [
    "segment",
    "country",
    "product",
    "discount_band",
    "units_sold",
    "manufacturing_price",
    "sale_price",
    "gross_sales",
    "discounts",
    "sales",
    "cogs",
    "profit",
    "sale_date",
    "month_number",
    "month_name",
    "year",
]

# The seven money columns of a ledger export.
MONEY_COLUMNS = [
    "manufacturing_price",
    "sale_price",
    "gross_sales",
    "discounts",
    "sales",
    "cogs",
    "profit",
]

EXPORT_FILES_SCHEMA = StructType(
    [
        StructField("file_id", LongType(), False),
        StructField("file_name", StringType(), False),
        StructField("landed_at", TimestampType(), False),
        StructField("headers", ArrayType(StringType()), False),
    ]
)

LEDGER_ROWS_SCHEMA = StructType(
    [StructField("file_id", LongType(), False), StructField("line_no", LongType(), False)]
    + [StructField(name, StringType(), True) for name in LEDGER_VALUE_COLUMNS]
)

POLICY_EXPORTS_SCHEMA = StructType(
    [
        StructField("export_id", LongType(), False),
        StructField("exported_at", TimestampType(), False),
        StructField("host", StringType(), False),
        StructField("body", StringType(), False),
    ]
)

TEXT_LINES_SCHEMA = StructType(
    [
        StructField("doc_id", LongType(), False),
        StructField("line_no", IntegerType(), False),
        StructField("line", StringType(), True),
    ]
)

SCHEMAS = {
    "export_files": EXPORT_FILES_SCHEMA,
    "ledger_rows": LEDGER_ROWS_SCHEMA,
    "policy_exports": POLICY_EXPORTS_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """The Parquet file of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir``.

    Tables with a fixed layout are read with their declared schema. The two survey
    tables are all text and their width depends on the survey's questionnaire, so their
    (all-string) schema is taken from the Parquet footer.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_survey_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a survey table and cast every column to text (survey exports deliver every answer as text)."""
    df = spark.read.parquet(table_path(data_dir, name))
    if all(isinstance(f.dataType, StringType) for f in df.schema.fields):
        return df
    # One SQL expression list keeps planning time flat for tables hundreds of columns wide.
    return df.selectExpr(*[f"CAST(`{c.replace('`', '``')}` AS STRING) AS `{c.replace('`', '``')}`" for c in df.columns])
