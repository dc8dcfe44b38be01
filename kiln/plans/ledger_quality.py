"""Data-quality jobs over the ledger exports: late rows, arithmetic contradictions,
per-file reports, spelling variants, quarantine, duplicates and re-sent files.

Each job pre-aggregates the large ``ledger_rows`` side before it meets ``export_files``,
so a file holding a large share of all rows sends one partial row per task, not its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from kiln.plans import duckdb_expr as _d
from kiln.functions.money import money_signed
from kiln.functions.text import PLAIN_NUMBER, clean_header, ctrl_trim
from kiln.plans.financial import (
    EXPECTED_HEADERS,
    INGEST_SCHEMA,
    PARTITION_COLUMNS,
    clean_columns,
    file_validity,
)
from kiln.runtime import new_run_dir, new_table_name, session_time_zone
from kiln.sources.files import create_exact_view, for_folders, path_exists, register_partitioned_table, stored_schema
from kiln.sources.tables import MONEY_COLUMNS, read_table


def int_text(c: Column | str) -> Column:
    """Trimmed text read as an integer when it is one, however long; otherwise NULL. Beyond 36
    digits only the sign and "very large" are kept, which is enough to compare."""
    t = ctrl_trim(c)
    huge = F.when(t.startswith("-"), F.lit(f"-{10**36}")).otherwise(F.lit(f"{10**36}"))
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), F.coalesce(t.try_cast("decimal(36,0)"), huge.cast("decimal(37,0)")))


def ledger_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: its rows and the rows whose sale month precedes the month it reports on.

    A file reports on the calendar month before the UTC month in which it landed.
    """
    files = read_table(spark, data_dir, "export_files")
    ledger = read_table(spark, data_dir, "ledger_rows")
    month_index = int_text("year") * 12 + int_text("month_number") - 1
    per_month = ledger.groupBy("file_id", month_index.alias("sale_month")).agg(F.count(F.lit(1)).alias("n"))
    landed_utc = F.to_utc_timestamp("landed_at", session_time_zone(spark))
    reported = F.year(landed_utc) * 12 + F.month(landed_utc) - 2
    file_months = files.select("file_id", reported.alias("report_month"))
    joined = file_months.join(per_month, "file_id", "left")
    return joined.groupBy("file_id").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("sale_month") < F.col("report_month"), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("late_rows"),
    )


def ledger_arithmetic_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose parsed money contradicts itself: sales != gross - discounts or
    profit != sales - cogs, comparing exact cents."""
    ledger = read_table(spark, data_dir, "ledger_rows")
    m = {c: money_signed(c) for c in ["gross_sales", "discounts", "sales", "cogs", "profit"]}
    parsed = ledger.select("file_id", "line_no", *[expr.alias(name) for name, expr in m.items()])
    complete = parsed.dropna(subset=list(m))
    checked = complete.select(
        "file_id",
        "line_no",
        (F.col("sales") == F.col("gross_sales") - F.col("discounts")).alias("sales_ok"),
        (F.col("profit") == F.col("sales") - F.col("cogs")).alias("profit_ok"),
    )
    return checked.filter(~(F.col("sales_ok") & F.col("profit_ok")))


def export_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quality line per landed file: header validity, rows, distinct lines and whether
    it re-sends an earlier file of the same name."""
    files = read_table(spark, data_dir, "export_files")
    ledger = read_table(spark, data_dir, "ledger_rows")
    per_line = ledger.groupBy("file_id", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    per_file = per_line.groupBy("file_id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_lines")
    )
    # The first version of each name comes from a grouped minimum (pre-aggregated per
    # task), so a name sent very many times is never gathered into one task.
    first = files.groupBy("file_name").agg(F.min(F.struct("landed_at", "file_id")).alias("first"))
    validity = file_validity(files).select("file_id", F.col("file_ok").alias("header_ok"))
    report = (
        files.join(first, "file_name")
        .select("file_id", "file_name", "landed_at", (F.struct("landed_at", "file_id") != F.col("first")).alias("resend"))
        .join(validity, "file_id")
        .join(per_file, "file_id", "left")
    )
    return report.select(
        "file_id",
        "file_name",
        "landed_at",
        "header_ok",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("distinct_lines", F.lit(0)).cast("bigint").alias("distinct_lines"),
        "resend",
    )


def country_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw country spelling with its trimmed form, row count and the number of raw
    spellings sharing that trimmed form."""
    ledger = read_table(spark, data_dir, "ledger_rows")
    spellings = (
        ledger.filter(F.col("country").isNotNull())
        .groupBy(F.col("country").alias("raw_country"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("clean_country", ctrl_trim("raw_country"))
    )
    # A count and a join: a window would bring all spellings of one name into one task.
    variants = spellings.groupBy(F.col("clean_country").alias("name")).agg(F.count(F.lit(1)).alias("variants"))
    return spellings.join(variants, F.col("clean_country") == F.col("name")).select(
        "raw_country", "clean_country", "rows", "variants"
    )


def is_calendar_date(text: Column) -> Column:
    """True when ``text`` is ``y/m/d`` integers forming a real calendar date."""
    parts = F.split(text, "/")
    y, m, d = (F.get(parts, i).try_cast("decimal(38,0)") for i in range(3))
    leap = (y % 4 == 0) & ((y % 100 != 0) | (y % 400 == 0))
    last_day = F.when(m == 2, F.when(leap, 29).otherwise(28)).when(m.isin(4, 6, 9, 11), 30).otherwise(31)
    real = (y >= 1) & m.between(1, 12) & (d >= 1) & (d <= last_day)
    return F.coalesce(text.rlike(r"^[0-9]+/[0-9]+/[0-9]+\z") & real, F.lit(False))


def quarantine_reasons(ledger_rows: DataFrame, validity: DataFrame) -> DataFrame:
    """Every ledger row with its sorted list of reasons it is unusable (empty when clean).

    The checks are evaluated into flag columns first and combined in a second projection,
    which keeps each generated expression small enough for whole-stage code generation.
    """
    money_bad = F.lit(False)
    for c in MONEY_COLUMNS:
        money_bad = money_bad | money_signed(c).isNull()
    units = ctrl_trim("units_sold")
    date = ctrl_trim("sale_date")
    year, month = int_text("year"), int_text("month_number")
    country = ctrl_trim("country")
    checks = {
        "bad_header": ~F.coalesce(F.col("file_ok"), F.lit(False)),
        "bad_money": money_bad,
        "bad_units": ~F.coalesce(units.rlike(PLAIN_NUMBER), F.lit(False)),
        "bad_date": ~F.coalesce(is_calendar_date(date), F.lit(False)),
        "bad_period": F.coalesce(year.isNull() | month.isNull() | (month < 1) | (month > 12), F.lit(True)),
        "no_country": country.isNull() | (country == ""),
    }
    joined = ledger_rows.join(validity.select("file_id", "file_ok"), "file_id", "left")
    flagged = joined.select("*", *[cond.alias(f"_{name}") for name, cond in checks.items()])
    reasons = F.filter(
        F.array(*[F.when(F.col(f"_{name}"), F.lit(name)) for name in sorted(checks)]), lambda r: r.isNotNull()
    )
    return flagged.select(*joined.columns, reasons.alias("reasons"))


QUARANTINE_SCHEMA = StructType(
    INGEST_SCHEMA.fields[:-2]
    + [StructField(f"Raw_{c}", StringType()) for c in PARTITION_COLUMNS]
    + [StructField("reasons", ArrayType(StringType()))]
    + INGEST_SCHEMA.fields[-2:]
)


def ledger_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ledger rows into a clean ledger table and a quarantine table listing every
    reason a row is unusable; returns the quarantined rows' ids and reasons.

    One scan and one write produce both tables: rows are written partitioned by
    ``status`` (clean or quarantined), then by ``Year`` and ``Month_Number``, and each
    status folder is declared as its own catalog table.
    """
    tables = split_ledger(
        spark, read_table(spark, data_dir, "export_files"), read_table(spark, data_dir, "ledger_rows"),
        new_run_dir(spark, "ledger_quarantine"),
    )
    return spark.table(tables["quarantined"]).select("file_id", "line_no", "reasons")


def split_ledger(spark: SparkSession, export_files: DataFrame, ledger_rows: DataFrame, run: str) -> dict[str, str]:
    """Write cleaned ledger rows under ``run`` split by status and declare a catalog table
    for each; returns the table names under ``clean`` and ``quarantined``."""
    classified = quarantine_reasons(ledger_rows, file_validity(export_files))
    status = F.when(F.size("reasons") > 0, F.lit("quarantined")).otherwise(F.lit("clean")).alias("status")
    rows = classified.select(*clean_columns(), "reasons", status)
    # Quarantined rows have whatever text they came with, so it doesn't name their folders.
    folders = [F.when(F.col("status") == "clean", F.col(c)).otherwise("all").alias(c) for c in PARTITION_COLUMNS]
    original = [F.col(c).alias(f"Raw_{c}") for c in PARTITION_COLUMNS]
    ordered = rows.select(*[f.name for f in INGEST_SCHEMA.fields[:-2]], *original, "reasons", "status", *folders)
    parts = ["status", *PARTITION_COLUMNS]
    ordered = for_folders(ordered, PARTITION_COLUMNS)
    ordered.hint("rebalance", *parts).write.format("parquet").partitionBy(*parts).save(run)
    tables = {}
    for name, columns in [("clean", INGEST_SCHEMA), ("quarantined", QUARANTINE_SCHEMA)]:
        schema = stored_schema(columns, PARTITION_COLUMNS)
        folder = f"{run}/status={name}"
        if not path_exists(spark, folder):
            spark.createDataFrame([], schema).write.format("parquet").partitionBy(*PARTITION_COLUMNS).save(folder)
        tables[name] = new_table_name(f"ledger_{name}")
        register_partitioned_table(spark, f"{tables[name]}_stored", folder, schema, PARTITION_COLUMNS)
        create_exact_view(spark, tables[name], f"{tables[name]}_stored", columns.names, PARTITION_COLUMNS)
    return tables


def ledger_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines delivered more than once within the same file, with their copy count."""
    ledger = read_table(spark, data_dir, "ledger_rows")
    return (
        ledger.groupBy("file_id", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def ledger_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """File names that landed more than once, their versions and the latest version."""
    files = read_table(spark, data_dir, "export_files")
    return (
        files.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sort_array(F.collect_list("file_id")).alias("file_ids"),
            F.max_by("file_id", F.struct("landed_at", "file_id")).alias("latest_file_id"),
        )
        .filter(F.col("versions") > 1)
    )


def export_header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw header spelling seen at each position, with its cleaned form, whether it
    matches the expected name there, and how many files used it: the list a data team
    sends back to the people producing the exports."""
    files = read_table(spark, data_dir, "export_files")
    expected = F.array(*[F.lit(name) for name in EXPECTED_HEADERS])
    cells = files.select("file_id", F.posexplode("headers").alias("position", "raw_header"))
    clean = clean_header("raw_header")
    return (
        cells.groupBy("position", "raw_header")
        .agg(F.count(F.lit(1)).alias("files"))
        .select(
            F.col("position").cast("int").alias("position"),
            F.get(expected, F.col("position")).alias("expected_header"),
            "raw_header",
            clean.alias("clean_header"),
            F.coalesce(F.lower(clean) == F.lower(F.get(expected, F.col("position"))), F.lit(False)).alias("matches"),
            "files",
        )
    )


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements stating what the jobs above return (tables registered as views).



def _int_sql(x: str) -> str:
    t = _d.trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]{{1,18}}') THEN CAST({t} AS BIGINT) END)"


LEDGER_LATE_ROWS_SQL = f"""
SELECT f.file_id, count(l.file_id) AS rows,
       count(CASE WHEN {_int_sql('l.year')} * 12 + {_int_sql('l.month_number')} - 1
                       < year(f.landed_at AT TIME ZONE 'UTC') * 12 + month(f.landed_at AT TIME ZONE 'UTC') - 2
                  THEN 1 END) AS late_rows
FROM export_files f LEFT JOIN ledger_rows l ON l.file_id = f.file_id
GROUP BY f.file_id
"""

LEDGER_ARITHMETIC_CHECK_SQL = f"""
WITH p AS (
  SELECT file_id, line_no, {_d.money_signed('gross_sales')} AS g, {_d.money_signed('discounts')} AS d,
         {_d.money_signed('sales')} AS s, {_d.money_signed('cogs')} AS c, {_d.money_signed('profit')} AS p
  FROM ledger_rows)
SELECT file_id, line_no, s = g - d AS sales_ok, p = s - c AS profit_ok
FROM p WHERE g IS NOT NULL AND d IS NOT NULL AND s IS NOT NULL AND c IS NOT NULL AND p IS NOT NULL
  AND NOT (s = g - d AND p = s - c)
"""

EXPORT_FILE_REPORT_SQL = f"""
WITH {_d.VALID_FILES_CTE}
SELECT f.file_id, f.file_name, f.landed_at, f.file_id IN (SELECT file_id FROM valid_files) AS header_ok,
       (SELECT count(*) FROM ledger_rows l WHERE l.file_id = f.file_id) AS rows,
       (SELECT count(DISTINCT line_no) FROM ledger_rows l WHERE l.file_id = f.file_id) AS distinct_lines,
       EXISTS (SELECT 1 FROM export_files o WHERE o.file_name = f.file_name AND o.file_id <> f.file_id
               AND (o.landed_at < f.landed_at OR (o.landed_at = f.landed_at AND o.file_id < f.file_id))) AS resend
FROM export_files f
"""

COUNTRY_SPELLING_VARIANTS_SQL = f"""
WITH s AS (SELECT country AS raw_country, {_d.trim('country')} AS clean_country, count(*) AS rows
           FROM ledger_rows WHERE country IS NOT NULL GROUP BY country)
SELECT raw_country, clean_country, rows, count(*) OVER (PARTITION BY clean_country) AS variants FROM s
"""

LEDGER_DUPLICATE_LINES_SQL = """
SELECT file_id, line_no, count(*) AS copies FROM ledger_rows GROUP BY file_id, line_no HAVING count(*) > 1
"""

LEDGER_RESENT_FILES_SQL = """
SELECT file_name, count(*) AS versions, list_sort(list(file_id)) AS file_ids,
       arg_max(file_id, (landed_at, file_id)) AS latest_file_id
FROM export_files GROUP BY file_name HAVING count(*) > 1
"""

_date_t = _d.trim("l.sale_date")
LEDGER_QUARANTINE_SQL = f"""
WITH {_d.VALID_FILES_CTE},
r AS (
  SELECT l.file_id, l.line_no, list_filter([
    CASE WHEN NOT (regexp_full_match({_date_t}, '[0-9]{{1,4}}/[0-9]{{1,2}}/[0-9]{{1,2}}')
                   AND TRY_CAST(strptime({_date_t}, '%Y/%m/%d') AS DATE) IS NOT NULL)
              OR {_date_t} IS NULL THEN 'bad_date' END,
    CASE WHEN l.file_id NOT IN (SELECT file_id FROM valid_files) THEN 'bad_header' END,
    CASE WHEN {' OR '.join(_d.money_signed('l.' + c) + ' IS NULL' for c in MONEY_COLUMNS)} THEN 'bad_money' END,
    CASE WHEN {_int_sql('l.year')} IS NULL OR {_int_sql('l.month_number')} IS NULL
              OR {_int_sql('l.month_number')} NOT BETWEEN 1 AND 12 THEN 'bad_period' END,
    CASE WHEN {_d.plain_number(_d.trim('l.units_sold'))} IS NULL THEN 'bad_units' END,
    CASE WHEN coalesce({_d.trim('l.country')}, '') = '' THEN 'no_country' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM ledger_rows l)
SELECT file_id, line_no, reasons FROM r WHERE len(reasons) > 0
"""

EXPORT_HEADER_VARIANTS_SQL = f"""
WITH cells AS (
  SELECT f.file_id, h.i - 1 AS position, h.x AS raw_header
  FROM export_files f, LATERAL (SELECT unnest(f.headers) AS x, unnest(range(1, len(f.headers) + 1)) AS i) h)
SELECT CAST(position AS INTEGER) AS position,
       {_d.EXPECTED_HEADERS_CASED}[position + 1] AS expected_header,
       raw_header, {_d.clean_header('raw_header')} AS clean_header,
       coalesce(lower({_d.clean_header('raw_header')}) = lower({_d.EXPECTED_HEADERS_CASED}[position + 1]), false) AS matches,
       count(*) AS files
FROM cells GROUP BY position, raw_header
"""
