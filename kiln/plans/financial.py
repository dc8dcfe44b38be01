"""Sales-ledger exports: header validation, cleaning, the partitioned ledger table and
the monthly reports.

Data flow::

    export_files ──> header check (per file, no shuffle) ──┐
    ledger_rows  ──> trim / rename / date dashes ──────────┴─> ingested rows
                                                               │  (join on file_id)
                           ┌───────────────────────────────────┘
                           v
                  reporting base (units, exact money, YM)
                           │  partial + final hash aggregate per (entity, YM)
                           v
                  rank within YM (WindowGroupLimit) ──> four monthly reports

The export_files side is one row per landed file; Spark's adaptive execution
broadcasts it when its measured size is under the broadcast threshold and falls back to
a shuffle join beyond that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, LongType

from kiln.plans import duckdb_expr as _d
from kiln.functions.money import MONEY_TYPE, exact_ratio, money_signed, money_unsigned, ratio_text, two_decimals
from kiln.functions.text import clean_header, ctrl_trim, dash_date, plain_number
from kiln.operators.ranking import bottom_k, rank_within, top_k
from kiln.runtime import new_run_dir, new_table_name
from kiln.operators.headers import normalize_headers
from kiln.sources.files import append_partitioned, read_csv, read_partitioned, register_partitioned_table, stored_schema
from kiln.sources.tables import LEDGER_VALUE_COLUMNS, MONEY_COLUMNS, read_table

# The sixteen column names a valid export carries, in file order (compared ignoring case).
EXPECTED_HEADERS = [
    "Segment",
    "Country",
    "Product",
    "Discount_Band",
    "Units_Sold",
    "Manufacturing_Price",
    "Sale_Price",
    "Gross_Sales",
    "Discounts",
    "Sales",
    "COGS",
    "Profit",
    "Date",
    "Month_Number",
    "Month_Name",
    "Year",
]

# Ingested table layout: ids, value columns, then the two partition columns.
PARTITION_COLUMNS = ["Year", "Month_Number"]
INGEST_COLUMNS = [
    "file_id",
    "line_no",
    "Segment",
    "Country",
    "Product",
    "Discount_Band",
    "Units_Sold",
    "Manufacturing_Price",
    "Sale_Price",
    "Gross_Sales",
    "Discounts",
    "Sales",
    "COGS",
    "Profit",
    "Date",
    "Month_Name",
    "Year",
    "Month_Number",
]
INGEST_SCHEMA = StructType(
    [StructField("file_id", LongType()), StructField("line_no", LongType())]
    + [StructField(name, StringType()) for name in INGEST_COLUMNS[2:]]
)

REPORT_NAMES = [
    "top_sales_countries",
    "top_profit_ratio_countries",
    "top_products",
    "lowest_profit_products",
]


# --------------------------------------------------------------------------- headers


def header_check(export_files: DataFrame) -> DataFrame:
    """Per export file: its cleaned headers and whether they are the expected sixteen.

    Evaluated row by row with array expressions, so it needs no shuffle. A file is valid
    when it has exactly sixteen headers and each cleaned header equals the expected name
    at its position, ignoring case; that also rules out empty and colliding names.
    """
    expected = F.array(*[F.lit(name.lower()) for name in EXPECTED_HEADERS])
    cleaned = F.transform("headers", lambda h: clean_header(h))
    matches = F.zip_with(cleaned, expected, lambda got, want: F.lower(got) == want)
    file_ok = (F.size("headers") == len(EXPECTED_HEADERS)) & F.forall(
        matches, lambda ok: F.coalesce(ok, F.lit(False))
    )
    return export_files.select(
        "file_id", "file_name", "landed_at", "headers", cleaned.alias("clean_headers"), file_ok.alias("file_ok")
    )


def export_header_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per export file and header position 0-15: raw and cleaned header text and
    whether the whole file has the expected columns."""
    checked = header_check(read_table(spark, data_dir, "export_files"))
    positions = F.sequence(F.lit(0), F.lit(len(EXPECTED_HEADERS) - 1))
    return checked.select("file_id", "headers", "clean_headers", "file_ok", F.explode(positions).alias("position")).select(
        "file_id",
        F.col("position").cast("int").alias("position"),
        F.get("headers", F.col("position")).alias("raw_header"),
        F.get("clean_headers", F.col("position")).alias("clean_header"),
        "file_ok",
    )


def file_validity(export_files: DataFrame) -> DataFrame:
    """``(file_id, file_name, file_ok)`` for every landed file."""
    return header_check(export_files).select("file_id", "file_name", "file_ok")


# --------------------------------------------------------------------------- row cleaning


def trim_ledger(ledger_rows: DataFrame) -> DataFrame:
    """Trim every value column (characters at or below U+0020, both ends) in one projection."""
    return ledger_rows.select(
        "file_id", "line_no", *[ctrl_trim(name).alias(name) for name in LEDGER_VALUE_COLUMNS]
    )


def clean_columns() -> list[Column]:
    """The ingested columns as expressions over raw ledger columns: trimmed values under
    the expected names, ``Date`` with dashes, ids passed through."""
    raw_name = dict(zip(EXPECTED_HEADERS, LEDGER_VALUE_COLUMNS))
    cols: list[Column] = [F.col("file_id"), F.col("line_no")]
    for name in INGEST_COLUMNS[2:]:
        source = raw_name[name]
        expr = dash_date(source) if name == "Date" else ctrl_trim(source)
        cols.append(expr.alias(name))
    return cols


def clean_ledger(ledger_rows: DataFrame) -> DataFrame:
    """Ledger rows with trimmed values under the ingested column names; ``Date`` uses dashes."""
    return ledger_rows.select(*clean_columns())


def split_by_header(export_files: DataFrame, ledger_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned rows of valid files, and the quarantined rows of files whose headers are bad
    (with the file's id and name and the reason)."""
    validity = file_validity(export_files)
    tagged = clean_ledger(ledger_rows).join(validity, "file_id", "left")
    good = tagged.filter(F.col("file_ok")).select(*INGEST_COLUMNS)
    bad = tagged.filter(~F.coalesce(F.col("file_ok"), F.lit(False))).select(
        "file_id", "file_name", "line_no", F.lit("bad_header").alias("reason")
    )
    return good, bad


def ingested_rows(export_files: DataFrame, ledger_rows: DataFrame) -> DataFrame:
    """The ingest result without writing it: cleaned rows of valid files, one per input row.

    A left-semi join keeps repeated lines and re-sent files as they are.
    """
    valid = file_validity(export_files).filter("file_ok").select("file_id")
    return clean_ledger(ledger_rows).join(valid, "file_id", "left_semi").select(*INGEST_COLUMNS)


def write_ingest(
    spark: SparkSession,
    export_files: DataFrame,
    ledger_rows: DataFrame,
    table: str,
    path: str,
    quarantine: str | None = None,
    quarantine_path: str | None = None,
) -> None:
    """Append cleaned rows of valid files to ``table`` (partitioned by Year, Month_Number)
    and the rows of files with bad headers to ``quarantine``, by default ``<table>_quarantine``."""
    good, bad = split_by_header(export_files, ledger_rows)
    append_partitioned(good, table, path, PARTITION_COLUMNS)
    append_partitioned(bad, quarantine or f"{table}_quarantine", quarantine_path or f"{path}_quarantine")


def financial_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw exports into a new partitioned ledger table and return its content."""
    table = new_table_name("ledger")
    path = new_run_dir(spark, "financial_ingest")
    write_ingest(
        spark, read_table(spark, data_dir, "export_files"), read_table(spark, data_dir, "ledger_rows"), table, path
    )
    return read_partitioned(spark, table, PARTITION_COLUMNS).select(*INGEST_COLUMNS)


def ingest_csv_export(spark: SparkSession, csv_path: str, table: str, path: str) -> None:
    """Clean one raw CSV ledger export (or several sharing one header row) and append it
    to the partitioned ledger table.

    The file is read with its header, every column as text and quoted line breaks kept;
    headers are normalised (an empty or colliding header is an error) and must be the
    expected sixteen; values are trimmed and dates turned to dashes. CSV exports carry no
    file id or line number, so those columns are NULL.
    """
    raw = normalize_headers(read_csv(spark, csv_path))
    names = {c.lower(): c for c in raw.columns}
    missing = [h for h in EXPECTED_HEADERS if h.lower() not in names]
    if missing:
        raise ValueError(f"export {csv_path} lacks columns {missing}")
    cols: list[Column] = [F.lit(None).cast("bigint").alias("file_id"), F.lit(None).cast("bigint").alias("line_no")]
    for name in INGEST_COLUMNS[2:]:
        source = F.col(f"`{names[name.lower()]}`")
        cols.append((dash_date(source) if name == "Date" else ctrl_trim(source)).alias(name))
    append_partitioned(raw.select(*cols), table, path, PARTITION_COLUMNS)


# --------------------------------------------------------------------------- per-column jobs


def ledger_trim_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger value column trimmed the way exports are cleaned."""
    return trim_ledger(read_table(spark, data_dir, "ledger_rows"))


def ledger_date_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale dates with slashes turned into dashes, not parsed."""
    ledger = read_table(spark, data_dir, "ledger_rows")
    return ledger.select("file_id", "line_no", dash_date("sale_date").alias("sale_date"))


def ledger_money_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven money columns as exact signed amounts."""
    ledger = read_table(spark, data_dir, "ledger_rows")
    return ledger.select("file_id", "line_no", *[money_signed(c).alias(c) for c in MONEY_COLUMNS])


def ledger_money_parse_unsigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven money columns under the old rule that loses the sign of losses."""
    ledger = read_table(spark, data_dir, "ledger_rows")
    return ledger.select("file_id", "line_no", *[money_unsigned(c).alias(c) for c in MONEY_COLUMNS])


# --------------------------------------------------------------------------- reporting base


def year_month(year: Column | str, month: Column | str) -> Column:
    """The ``YM`` label: non-NULL parts joined with ``-`` (``2024-9``); a label, not a date."""
    return F.concat_ws("-", year, month)


def reporting_base(ingested: DataFrame, signed: bool = True) -> DataFrame:
    """Parse units and money of ingested rows and label each row with its year-month."""
    money = money_signed if signed else money_unsigned
    return ingested.select(
        "file_id",
        "line_no",
        "Country",
        "Product",
        plain_number("Units_Sold").alias("Units_Sold"),
        money("Sales").alias("Sales"),
        money("COGS").alias("COGS"),
        money("Profit").alias("Profit"),
        year_month("Year", "Month_Number").alias("YM"),
    )


def base_from_raw(spark: SparkSession, data_dir: str, signed: bool = True) -> DataFrame:
    """The reporting base straight from the raw exports (valid files only), no table between."""
    return reporting_base(
        ingested_rows(read_table(spark, data_dir, "export_files"), read_table(spark, data_dir, "ledger_rows")),
        signed,
    )


def financial_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reporting base: one row per ingested row with parsed measures and ``YM``."""
    return base_from_raw(spark, data_dir)


# --------------------------------------------------------------------------- reports


def top_sales_countries(base: DataFrame, k: int = 3, formatted: bool = True) -> DataFrame:
    """Top ``k`` countries per month by total sales, ties included."""
    sums = base.groupBy("Country", "YM").agg(F.sum("Sales").alias("Sales_c"))
    ranked = top_k(sums, ["YM"], "Sales_c", k)
    value = two_decimals("Sales_c") if formatted else F.col("Sales_c")
    return ranked.select("Country", "YM", value.alias("Sales_c"), "top")


def top_profit_ratio_countries(base: DataFrame, k: int = 3, formatted: bool = True) -> DataFrame:
    """Top ``k`` countries per month by ``sum(Profit) / sum(COGS)`` (cost, not sales)."""
    sums = base.groupBy("Country", "YM").agg(F.sum("Profit").alias("profit"), F.sum("COGS").alias("cogs"))
    ranked = top_k(sums.withColumn("ratio", exact_ratio("profit", "cogs")), ["YM"], "ratio", k)
    value = ratio_text("profit", "cogs") if formatted else F.try_divide("profit", "cogs")
    return ranked.select("Country", "YM", value.alias("Profit_ratio"), "top")


def top_products(base: DataFrame, k: int = 2) -> DataFrame:
    """Top ``k`` products per month by units sold, ties included; the measure stays a number."""
    sums = base.groupBy("Product", "YM").agg(*unit_sums("Units_Sold")).withColumn("units", unit_total())
    return top_k(sums, ["YM"], "units", k).select("Product", "YM", F.col("units").alias("Units_Sold_p"), "top")


def lowest_profit_products(base: DataFrame, k: int = 2, formatted: bool = True) -> DataFrame:
    """The ``k`` products with the lowest total profit per month, ties included."""
    sums = base.groupBy("Product", "YM").agg(F.sum("Profit").alias("Profit_p"))
    ranked = bottom_k(sums, ["YM"], "Profit_p", k)
    value = two_decimals("Profit_p") if formatted else F.col("Profit_p")
    return ranked.select("Product", "YM", value.alias("Profit_p"), "top")


def monthly_top_sales_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month, the three countries with the highest total sales, ties included."""
    return top_sales_countries(base_from_raw(spark, data_dir))


def monthly_top_profit_ratio_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month, the three countries with the highest profit over cost of goods sold."""
    return top_profit_ratio_countries(base_from_raw(spark, data_dir))


def monthly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month, the two products with the most units sold, ties included."""
    return top_products(base_from_raw(spark, data_dir))


def monthly_lowest_profit_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month, the two products with the lowest total profit, losses negative."""
    return lowest_profit_products(base_from_raw(spark, data_dir))


def monthly_lowest_profit_products_unsigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest-profit products with profit parsed by the old, sign-losing money rule."""
    return lowest_profit_products(base_from_raw(spark, data_dir, signed=False))


def unit_sums(units: str) -> list[Column]:
    """Sums ``units_exact`` and ``units_rest``, which together hold the total of a unit column.

    The decimal sum is exact, so equal totals are equal in whatever order they add up. Only what
    doesn't fit it, such as a number of 16 digits or more, is added in floating point.
    """
    cell = F.col(units)
    exact = F.when(F.abs(cell) < 1e15, cell.cast("decimal(32,17)")).when(cell.isNotNull(), F.lit(0).cast("decimal(32,17)"))
    return [F.sum(exact).alias("units_exact"), F.sum(cell - exact.cast("double")).alias("units_rest")]


def unit_total() -> Column:
    """The total behind ``unit_sums``."""
    return F.col("units_exact").cast("double") + F.col("units_rest")


def country_product_totals(base: DataFrame) -> DataFrame:
    """Rows and sums per (Country, Product, YM): the small cube every monthly report derives from."""
    return base.groupBy("Country", "Product", "YM").agg(
        F.count(F.lit(1)).alias("rows"),
        *unit_sums("Units_Sold"),
        F.sum("Sales").cast("decimal(28,2)").alias("sales"),
        F.sum("COGS").cast("decimal(28,2)").alias("cogs"),
        F.sum("Profit").cast("decimal(28,2)").alias("profit"),
    )


def stacked_reports(base: DataFrame) -> DataFrame:
    """All four monthly reports stacked as ``report, entity, YM, value, top``.

    The base is aggregated once into the (Country, Product, YM) cube; each report
    re-aggregates that small cube, so the ledger is scanned and shuffled once.
    """
    cube = country_product_totals(base)
    by_country = cube.groupBy("Country", "YM").agg(
        F.sum("sales").cast("decimal(28,2)").alias("sales"),
        F.sum("cogs").cast("decimal(28,2)").alias("cogs"),
        F.sum("profit").cast("decimal(28,2)").alias("profit"),
    )
    by_product = cube.groupBy("Product", "YM").agg(
        F.sum("units_exact").alias("units_exact"),
        F.sum("units_rest").alias("units_rest"),
        F.sum("profit").cast("decimal(28,2)").alias("profit"),
    )

    def stack(
        name: str, df: DataFrame, entity: str, measure: Column, descending: bool, k: int, value: Column | None = None
    ) -> DataFrame:
        ranked = top_k(df.withColumn("measure", measure), ["YM"], "measure", k, descending)
        return ranked.select(
            F.lit(name).alias("report"),
            F.col(entity).alias("entity"),
            "YM",
            (two_decimals("measure") if value is None else value).alias("value"),
            "top",
        )

    return (
        stack(REPORT_NAMES[0], by_country, "Country", F.col("sales"), True, 3)
        .unionByName(
            stack(
                REPORT_NAMES[1], by_country, "Country", exact_ratio("profit", "cogs"), True, 3, ratio_text("profit", "cogs")
            )
        )
        .unionByName(stack(REPORT_NAMES[2], by_product, "Product", unit_total(), True, 2))
        .unionByName(stack(REPORT_NAMES[3], by_product, "Product", F.col("profit"), False, 2))
    )


def quarantine_bad_headers(spark: SparkSession, export_files: DataFrame, ledger_rows: DataFrame) -> str:
    """Write the rows of files whose headers are bad, with the file's id and name, to a new
    quarantine table; returns its name. Only the id columns are read from the ledger."""
    table = new_table_name("ledger_header_quarantine")
    _, bad = split_by_header(export_files, ledger_rows)
    bad.write.format("parquet").option("path", new_run_dir(spark, "ledger_header_quarantine")).saveAsTable(table)
    return table


def financial_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw exports to the four monthly reports in one job, with no table in between; rows
    of files with bad headers are written to a quarantine table."""
    files = read_table(spark, data_dir, "export_files")
    ledger = read_table(spark, data_dir, "ledger_rows")
    quarantine_bad_headers(spark, files, ledger)
    return stacked_reports(reporting_base(ingested_rows(files, ledger)))


def report_from_table(spark: SparkSession, table: str) -> DataFrame:
    """Stage two of the staged reports: read the ledger table by name through SQL and report."""
    read_partitioned(spark, table, PARTITION_COLUMNS).createOrReplaceTempView(f"{table}_rows")
    selected = spark.sql(
        f"SELECT Country, Product, Units_Sold, Sales, COGS, Profit, Year, Month_Number AS Month FROM `{table}_rows`"
    )
    base = selected.select(
        "Country",
        "Product",
        plain_number("Units_Sold").alias("Units_Sold"),
        money_signed("Sales").alias("Sales"),
        money_signed("COGS").alias("COGS"),
        money_signed("Profit").alias("Profit"),
        year_month("Year", "Month").alias("YM"),
    )
    return stacked_reports(base)


def financial_reports_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four reports in two stages: one session writes the partitioned ledger table,
    a separate session registers it by name from its folder and reports from it."""
    table = new_table_name("ledger")
    path = new_run_dir(spark, "financial_reports_staged")
    writer = spark.newSession()
    write_ingest(
        writer, read_table(writer, data_dir, "export_files"), read_table(writer, data_dir, "ledger_rows"), table, path
    )
    reader = spark.newSession()
    register_partitioned_table(reader, table, path, stored_schema(INGEST_SCHEMA, PARTITION_COLUMNS), PARTITION_COLUMNS)
    return report_from_table(reader, table)


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rows, units, sales, cost and profit over the reporting base."""
    base = base_from_raw(spark, data_dir)
    sums = base.groupBy("YM").agg(
        F.count(F.lit(1)).alias("rows"),
        *unit_sums("Units_Sold"),
        F.sum("Sales").cast("decimal(28,2)").alias("sales"),
        F.sum("COGS").cast("decimal(28,2)").alias("cogs"),
        F.sum("Profit").cast("decimal(28,2)").alias("profit"),
    )
    return sums.select("YM", "rows", unit_total().alias("units"), "sales", "cogs", "profit")


def monthly_country_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and totals per country, product and month over the reporting base."""
    totals = country_product_totals(base_from_raw(spark, data_dir)).withColumn("units", unit_total())
    return totals.select("Country", "Product", "YM", "rows", "units", "sales", "cogs", "profit")


def monthly_country_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country ranked by total sales within each month (not cut to a top k)."""
    base = base_from_raw(spark, data_dir)
    sums = base.groupBy("Country", "YM").agg(F.sum("Sales").cast("decimal(28,2)").alias("Sales_c"))
    return rank_within(sums, ["YM"], "Sales_c").select("Country", "YM", "Sales_c", "top")


def monthly_sales_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of line sales per month in one pass.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so map tasks
    pre-aggregate and only summaries cross the shuffle; rank error is ``1 / accuracy``.
    """
    base = base_from_raw(spark, data_dir)
    q = F.percentile_approx("Sales", [0.5, 0.9], accuracy)
    return base.groupBy("YM").agg(F.count("Sales").alias("rows"), q.alias("q")).select(
        "YM",
        "rows",
        F.col("q")[0].cast(MONEY_TYPE).alias("sales_p50"),
        F.col("q")[1].cast(MONEY_TYPE).alias("sales_p90"),
    )


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views under their names) that
# state what the jobs above return; tests compare each job with its statement.


EXPORT_HEADER_NORMALIZE_SQL = f"""
WITH {_d.VALID_FILES_CTE}
SELECT f.file_id, CAST(p.i AS INTEGER) AS position, f.headers[p.i + 1] AS raw_header,
       {_d.clean_header('f.headers[p.i + 1]')} AS clean_header,
       f.file_id IN (SELECT file_id FROM valid_files) AS file_ok
FROM export_files f, (SELECT unnest(range(0, 16)) AS i) p
"""

LEDGER_TRIM_ALL_SQL = "SELECT file_id, line_no, " + ", ".join(
    f"{_d.trim(c)} AS {c}" for c in LEDGER_VALUE_COLUMNS
) + " FROM ledger_rows"

LEDGER_DATE_NORMALIZE_SQL = f"SELECT file_id, line_no, replace({_d.trim('sale_date')}, '/', '-') AS sale_date FROM ledger_rows"

LEDGER_MONEY_PARSE_SQL = "SELECT file_id, line_no, " + ", ".join(
    f"{_d.money_signed(c)} AS {c}" for c in MONEY_COLUMNS
) + " FROM ledger_rows"

LEDGER_MONEY_PARSE_UNSIGNED_SQL = "SELECT file_id, line_no, " + ", ".join(
    f"{_d.money_unsigned(c)} AS {c}" for c in MONEY_COLUMNS
) + " FROM ledger_rows"

FINANCIAL_PREPARE_SQL = f"""
WITH {_d.BASE_CTE}
SELECT file_id, line_no, Country, Product, Units_Sold, Sales, COGS, Profit, YM FROM base
"""

_RAW_NAME = dict(zip(EXPECTED_HEADERS, LEDGER_VALUE_COLUMNS))
_INGEST_SELECT = ", ".join(
    f"{_d.trim('l.' + _RAW_NAME[clean])} AS {clean}" if clean != "Date" else f"replace({_d.trim('l.sale_date')}, '/', '-') AS Date"
    for clean in INGEST_COLUMNS[2:]
)

FINANCIAL_INGEST_SQL = f"""
WITH {_d.VALID_FILES_CTE}
SELECT l.file_id, l.line_no, {_INGEST_SELECT}
FROM ledger_rows l SEMI JOIN valid_files v ON l.file_id = v.file_id
"""


def _ranked_sql(entity: str, measure_sql: str, alias: str, order: str, k: int, fmt: bool, profit: str = "Profit") -> str:
    value = _d.two_decimals("m") if fmt else "m"
    return f"""
WITH {_d.BASE_CTE},
g AS (SELECT {entity}, YM, {measure_sql} AS m FROM base GROUP BY {entity}, YM),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY YM ORDER BY m {order} NULLS LAST) AS INTEGER) AS top FROM g)
SELECT {entity}, YM, {value} AS {alias}, top FROM r WHERE top <= {k}
""".replace("{profit}", profit)


MONTHLY_TOP_SALES_COUNTRIES_SQL = _ranked_sql("Country", "sum(Sales)", "Sales_c", "DESC", 3, True)
MONTHLY_TOP_PROFIT_RATIO_COUNTRIES_SQL = _ranked_sql(
    "Country", "CAST(sum(Profit) AS DOUBLE) / nullif(CAST(sum(COGS) AS DOUBLE), 0)", "Profit_ratio", "DESC", 3, True
)
MONTHLY_TOP_PRODUCTS_SQL = _ranked_sql("Product", "sum(Units_Sold)", "Units_Sold_p", "DESC", 2, False)
MONTHLY_LOWEST_PROFIT_PRODUCTS_SQL = _ranked_sql("Product", "sum(Profit)", "Profit_p", "ASC", 2, True)
MONTHLY_LOWEST_PROFIT_PRODUCTS_UNSIGNED_SQL = _ranked_sql("Product", "sum(Profit_unsigned)", "Profit_p", "ASC", 2, True)


def _stacked_sql() -> str:
    parts = []
    for name, entity, measure, order, k in [
        ("top_sales_countries", "Country", "sum(Sales)", "DESC", 3),
        ("top_profit_ratio_countries", "Country", "CAST(sum(Profit) AS DOUBLE) / nullif(CAST(sum(COGS) AS DOUBLE), 0)", "DESC", 3),
        ("top_products", "Product", "sum(Units_Sold)", "DESC", 2),
        ("lowest_profit_products", "Product", "sum(Profit)", "ASC", 2),
    ]:
        parts.append(
            f"""SELECT '{name}' AS report, entity, YM, {_d.two_decimals('m')} AS value, top FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY YM ORDER BY m {order} NULLS LAST) AS INTEGER) AS top
  FROM (SELECT {entity} AS entity, YM, {measure} AS m FROM base GROUP BY {entity}, YM)) WHERE top <= {k}"""
        )
    return f"WITH {_d.BASE_CTE}\n" + "\nUNION ALL\n".join(parts)


FINANCIAL_REPORTS_SQL = _stacked_sql()

MONTHLY_SUMMARY_SQL = f"""
WITH {_d.BASE_CTE}
SELECT YM, count(*) AS rows, sum(Units_Sold) AS units, CAST(sum(Sales) AS DECIMAL(28,2)) AS sales,
       CAST(sum(COGS) AS DECIMAL(28,2)) AS cogs, CAST(sum(Profit) AS DECIMAL(28,2)) AS profit
FROM base GROUP BY YM
"""

MONTHLY_COUNTRY_PRODUCT_TOTALS_SQL = f"""
WITH {_d.BASE_CTE}
SELECT Country, Product, YM, count(*) AS rows, sum(Units_Sold) AS units, CAST(sum(Sales) AS DECIMAL(28,2)) AS sales,
       CAST(sum(COGS) AS DECIMAL(28,2)) AS cogs, CAST(sum(Profit) AS DECIMAL(28,2)) AS profit
FROM base GROUP BY Country, Product, YM
"""

MONTHLY_COUNTRY_SALES_RANK_SQL = f"""
WITH {_d.BASE_CTE},
g AS (SELECT Country, YM, CAST(sum(Sales) AS DECIMAL(28,2)) AS Sales_c FROM base GROUP BY Country, YM)
SELECT Country, YM, Sales_c, CAST(rank() OVER (PARTITION BY YM ORDER BY Sales_c DESC NULLS LAST) AS INTEGER) AS top FROM g
"""
