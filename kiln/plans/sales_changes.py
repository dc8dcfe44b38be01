"""Why sales figures move: restatements of a month after its first close, and the parts that units
and prices have in a product's change against the year before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.plans import duckdb_expr as _d
from kiln.plans.financial import ingested_rows, reporting_base, unit_sums, unit_total
from kiln.runtime import session_time_zone
from kiln.sources.tables import read_table

_YEAR = r"^[0-9]{4}\z"
_MONTH = r"^(0?[1-9]|1[0-2])\z"


def sales_restatements(export_files: DataFrame, ledger_rows: DataFrame) -> DataFrame:
    """Per month of sale and UTC month in which files landed: the rows and sales that arrived then,
    and all sales known since. Repeated lines and re-sent files count each time, as in the reports.

    Rows are added up per file first, so only one small row per file and month of sale is joined.
    """
    base = reporting_base(ingested_rows(export_files, ledger_rows))
    per_file = base.groupBy("file_id", "YM").agg(F.count(F.lit(1)).alias("rows"), F.sum("Sales").alias("sales"))
    landed_utc = F.to_utc_timestamp("landed_at", session_time_zone(export_files.sparkSession))
    landed = export_files.select("file_id", F.trunc(landed_utc, "month").alias("landed_month"))
    added = (
        per_file.join(landed, "file_id")
        .groupBy("YM", "landed_month")
        .agg(F.sum("rows").alias("rows"), F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(28,2)").alias("sales_added"))
    )
    so_far = Window.partitionBy("YM").orderBy("landed_month")
    return added.withColumn("sales_to_date", F.sum("sales_added").over(so_far).cast("decimal(28,2)"))


def price_volume_effects(ingested: DataFrame) -> DataFrame:
    """Per product and month, its change in sales against the same month a year earlier, split into
    the effect of units (at the earlier price) and of price (at the present units).

    Months in which the product sold no units, or had as many returned, have no price and are left
    out, on either side of the comparison. So are rows without product, units, sales or a real month.
    """
    dated = ingested.where(F.col("Year").rlike(_YEAR) & F.col("Month_Number").rlike(_MONTH))
    measures = reporting_base(dated).withColumn("parts", F.split("YM", "-"))
    month = F.col("parts")[0].cast("int") * 12 + F.col("parts")[1].cast("int") - 1
    sums = (
        measures.where("Product IS NOT NULL AND Units_Sold IS NOT NULL AND Sales IS NOT NULL")
        .groupBy("Product", month.alias("m"))
        .agg(*unit_sums("Units_Sold"), F.sum("Sales").alias("sales"))
        .select("Product", "m", "sales", unit_total().alias("units"))
        .where("units > 0")
    )
    year_before = Window.partitionBy("Product").orderBy("m").rangeBetween(-12, -12)
    both = sums.select(
        "*", F.first("units").over(year_before).alias("old_units"), F.first("sales").over(year_before).alias("old_sales")
    ).where("old_units IS NOT NULL")
    price, old_price = F.col("sales").cast("double") / F.col("units"), F.col("old_sales").cast("double") / F.col("old_units")
    return both.select(
        "Product",
        F.floor(F.col("m") / 12).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
        (F.col("sales") - F.col("old_sales")).cast("decimal(28,2)").alias("sales_change"),
        ((F.col("units") - F.col("old_units")) * old_price).alias("volume_effect"),
        ((price - old_price) * F.col("units")).alias("price_effect"),
    )


def monthly_sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's reported sales changed after its first close."""
    return sales_restatements(read_table(spark, data_dir, "export_files"), read_table(spark, data_dir, "ledger_rows"))


def monthly_product_price_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's change in sales against the year before, by units and by price."""
    tables = (read_table(spark, data_dir, name) for name in ("export_files", "ledger_rows"))
    return price_volume_effects(ingested_rows(*tables))


MONTHLY_SALES_RESTATEMENTS_SQL = f"""
WITH {_d.BASE_CTE},
added AS (
  SELECT YM, CAST(date_trunc('month', landed_at AT TIME ZONE 'UTC') AS DATE) AS landed_month, count(*) AS rows,
         coalesce(sum(Sales), 0) AS sales_added
  FROM base JOIN export_files USING (file_id) GROUP BY ALL
)
SELECT YM, landed_month, rows, CAST(sales_added AS DECIMAL(28,2)) AS sales_added,
       CAST(sum(sales_added) OVER (PARTITION BY YM ORDER BY landed_month) AS DECIMAL(28,2)) AS sales_to_date
FROM added
"""
