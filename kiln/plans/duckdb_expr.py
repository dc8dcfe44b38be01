"""DuckDB spellings of the cleaning rules, used to state reference SQL for the jobs.

The jobs run on Spark; these SQL texts restate what a job returns, independently, so
tests can compare the two on the same tables. Each helper returns a SQL expression.
"""

from __future__ import annotations

AMOUNT_RE = r"[0-9]+(,[0-9]+)*(\.[0-9]{1,2})?"


def trim(x: str) -> str:
    """Remove characters at or below U+0020 from both ends."""
    return rf"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def money_signed(x: str) -> str:
    """Signed money text to DECIMAL(18,2), as the Spark expression of the same name."""
    s = rf"regexp_replace({trim(x)}, '[$ ]', '', 'g')"
    return (
        f"(CASE WHEN {s} = '-' THEN CAST(0 AS DECIMAL(18,2)) "
        f"WHEN regexp_full_match({s}, '{AMOUNT_RE}') THEN TRY_CAST(replace({s}, ',', '') AS DECIMAL(18,2)) "
        rf"WHEN regexp_full_match({s}, '\({AMOUNT_RE}\)') OR regexp_full_match({s}, '-{AMOUNT_RE}') "
        rf"THEN -TRY_CAST(regexp_replace({s}, '[(),-]', '', 'g') AS DECIMAL(18,2)) END)"
    )


def money_unsigned(x: str) -> str:
    """Money under the old unsigned rule, as the Spark expression of the same name."""
    t = trim(f"regexp_replace({trim(x)}, '^[$]', '')")
    body = (
        f"(CASE WHEN strpos({t}, '(') = 0 THEN {t} "
        rf"WHEN regexp_matches({t}, '\([^)]*\)') THEN regexp_extract({t}, '\(([^)]*)\)', 1) END)"
    )
    digits = f"replace({body}, ',', '')"
    return (
        f"(CASE WHEN starts_with({body}, '-') THEN CAST(0 AS DECIMAL(18,2)) "
        rf"WHEN regexp_full_match({digits}, '\+?([0-9]+\.?[0-9]*|\.[0-9]+)') "
        f"THEN TRY_CAST({digits} AS DECIMAL(18,2)) END)"
    )


def plain_number(x: str) -> str:
    """A plain decimal number as DOUBLE; anything else is NULL."""
    return rf"(CASE WHEN regexp_full_match({x}, '-?[0-9]+(\.[0-9]+)?') THEN CAST({x} AS DOUBLE) END)"


def two_decimals(x: str) -> str:
    """A number as text with exactly two decimals, half away from zero."""
    return f"CAST(CAST(round(CAST({x} AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS VARCHAR)"


def clean_header(x: str) -> str:
    """A raw header cell cleaned the way export headers are."""
    head = f"regexp_extract({trim(x)}, '^([^(（]*)', 1)"
    return f"replace({trim(head)}, ' ', '_')"


# Valid export files: sixteen headers, each matching the expected name ignoring case.
EXPECTED_HEADERS_LIST = (
    "['segment','country','product','discount_band','units_sold','manufacturing_price','sale_price',"
    "'gross_sales','discounts','sales','cogs','profit','date','month_number','month_name','year']"
)

EXPECTED_HEADERS_CASED = (
    "['Segment','Country','Product','Discount_Band','Units_Sold','Manufacturing_Price','Sale_Price',"
    "'Gross_Sales','Discounts','Sales','COGS','Profit','Date','Month_Number','Month_Name','Year']"
)

VALID_FILES_CTE = f"""valid_files AS (
  SELECT f.file_id
  FROM export_files f
  WHERE len(f.headers) = 16
    AND (SELECT bool_and(coalesce(lower({clean_header('h.x')}) = {EXPECTED_HEADERS_LIST}[h.i], false))
         FROM (SELECT unnest(f.headers) AS x, unnest(range(1, 17)) AS i) h)
)"""

# The reporting base: cleaned rows of valid files with parsed measures and YM.
BASE_CTE = f"""{VALID_FILES_CTE},
base AS (
  SELECT l.file_id, l.line_no,
         {trim('l.country')} AS Country,
         {trim('l.product')} AS Product,
         {plain_number(trim('l.units_sold'))} AS Units_Sold,
         {money_signed('l.sales')} AS Sales,
         {money_signed('l.cogs')} AS COGS,
         {money_signed('l.profit')} AS Profit,
         {money_unsigned('l.profit')} AS Profit_unsigned,
         concat_ws('-', {trim('l.year')}, {trim('l.month_number')}) AS YM
  FROM ledger_rows l SEMI JOIN valid_files v ON l.file_id = v.file_id
)"""
