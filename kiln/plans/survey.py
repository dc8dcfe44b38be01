"""Brand survey: the attribute-by-brand mapping, wide answers to labelled long rows, and
scores, completeness and segments built on the current submission of each respondent.

The mapping matrix is tiny and fixed by the questionnaire: its entries are bounded by the
width of the response table, so they are read to the Spark driver once to build the plan
(column names to select and the labels to attach). Answers are reshaped with one
generator over an array of ``(Brand, Attribute, Value)`` structs: a single scan of the
wide table, no union per question and no join to attach labels.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.text import ctrl_trim
from kiln.operators.ranking import top_k
from kiln.operators.merges import join_few, partition_filter, replace_partitions
from kiln.runtime import new_run_dir, new_table_name, unsorted_writes
from kiln.sources.files import append_partitioned, read_csv, write_csv
from kiln.sources.tables import read_survey_table

LONG_COLUMNS = ["ResponseId", "EndDate", "Brand", "Attribute", "Value"]

# End-date layouts survey tools export: ISO-like, and US month/day/year with a 24-hour clock.
END_DATE_FORMATS = ["yyyy-MM-dd HH:mm:ss", "M/d/yyyy H:mm"]

# Submissions without a readable end time count as older than any readable one.
OLDEST = "TIMESTAMP'0001-01-01 00:00:00'"

# Answers that count as ratings, and the text that means "don't know" (compared ignoring case).
RATINGS = ["1", "2", "3", "4", "5"]
DONT_KNOW = "don't know"


@dataclass(frozen=True)
class Entry:
    attribute: str
    brand: str
    question: str


def mapping_long(attribute_map: DataFrame) -> DataFrame:
    """One row per non-empty cell of a brand column: ``(Attribute, Brand, Question)``."""
    brands = [c for c in attribute_map.columns if c != "attribute"]
    long = attribute_map.unpivot(
        "attribute", [f"`{b}`" for b in brands], "Brand", "Question"
    ) if brands else attribute_map.select("attribute", F.lit(None).alias("Brand"), F.lit(None).alias("Question"))
    return long.filter(F.col("Question").isNotNull() & (F.col("Question") != "")).select(
        F.col("attribute").alias("Attribute"), "Brand", "Question"
    )


def mapping_entries(spark: SparkSession, data_dir: str) -> list[Entry]:
    """The mapping entries, in matrix order. Bounded by the survey's column count."""
    rows = mapping_long(read_survey_table(spark, data_dir, "attribute_map")).collect()
    return [Entry(r["Attribute"], r["Brand"], r["Question"]) for r in rows]


def distinct_questions(entries: list[Entry]) -> list[str]:
    """The distinct mapped question names in code-point order."""
    return sorted({e.question for e in entries})


def require_columns(responses: DataFrame, questions: list[str]) -> None:
    """Fail, naming them, when mapped questions are missing from the responses."""
    missing = sorted(set(questions) - set(responses.columns))
    if missing:
        raise ValueError(f"mapped questions missing from survey_responses: {', '.join(missing)}")


def answer(q: str) -> Column:
    """The response column holding the answers to question ``q``."""
    return F.col(quote_name(q))


# Very wide plans are written as one SQL expression: one parse instead of thousands of
# client-side column objects, which keeps planning time flat as the questionnaire grows.


def quote_name(name: str) -> str:
    """A column name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """A Python string as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def labelled_long(responses: DataFrame, entries: list[Entry], extra: list[str] | None = None) -> DataFrame:
    """One row per response row and mapping entry with the answer unchanged."""
    require_columns(responses, [e.question for e in entries])
    cells = ", ".join(
        f"named_struct('Brand', {sql_text(e.brand)}, 'Attribute', {sql_text(e.attribute)}, 'Value', {quote_name(e.question)})"
        for e in entries
    )
    keep = [F.col("response_id").alias("ResponseId"), F.col("end_date").alias("EndDate")]
    keep += [F.col(c) for c in extra or []]
    if not entries:
        cells = "CAST(array() AS array<struct<Brand: string, Attribute: string, Value: string>>)"
        return responses.select(*keep, F.expr(f"inline({cells})"))
    return responses.select(*keep, F.expr(f"inline(array({cells}))"))


def responses_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey responses, every column as text."""
    return read_survey_table(spark, data_dir, "survey_responses")


def attribute_map_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mapping matrix as one row per mapped question."""
    return mapping_long(read_survey_table(spark, data_dir, "attribute_map"))


def survey_long_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled long rows of every response row, without writing them."""
    return labelled_long(responses_table(spark, data_dir), mapping_entries(spark, data_dir))


def survey_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled long rows, one per response row and mapping entry, also written as CSV
    to a new folder of the shared working area."""
    long = survey_long_frame(spark, data_dir).select(*LONG_COLUMNS)
    write_csv(long, new_run_dir(spark, "survey_long"))
    return long


def fill_missing(df: DataFrame, columns: list[str], marker: str = "null") -> DataFrame:
    """Replace NULL with ``marker`` in the given text columns."""
    return df.fillna(marker, subset=columns)


def survey_long_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled long rows with missing ids, dates and answers written as the text ``null``."""
    return fill_missing(survey_long_frame(spark, data_dir), ["ResponseId", "EndDate", "Value"]).select(*LONG_COLUMNS)


def survey_answers_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per response row and distinct mapped question, without labels."""
    responses = responses_table(spark, data_dir)
    questions = distinct_questions(mapping_entries(spark, data_dir))
    require_columns(responses, questions)
    cells = ", ".join(f"named_struct('Question', {sql_text(q)}, 'Value', {quote_name(q)})" for q in questions)
    return responses.select(
        F.col("response_id").alias("ResponseId"), F.col("end_date").alias("EndDate"), F.expr(f"inline(array({cells}))")
    )


def survey_column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped, unmapped, doubly mapped and missing names between mapping and responses."""
    responses = responses_table(spark, data_dir)
    columns = spark.createDataFrame([(c,) for c in responses.columns], "name string").withColumn(
        "in_responses", F.lit(True)
    )
    mapped = attribute_map_long(spark, data_dir).groupBy(F.col("Question").alias("name")).agg(
        F.count(F.lit(1)).cast("int").alias("mapping_entries")
    )
    return columns.join(mapped, "name", "full").select(
        "name",
        F.coalesce("in_responses", F.lit(False)).alias("in_responses"),
        F.coalesce("mapping_entries", F.lit(0)).alias("mapping_entries"),
    )


def packed_answers(responses: DataFrame, questions: list[str]) -> Column:
    """``question:value`` items of answered questions joined by ``,`` in code-point order."""
    require_columns(responses, questions)
    if not questions:
        return F.lit("")
    items = ", ".join(f"concat({sql_text(q + ':')}, {quote_name(q)})" for q in sorted(questions))
    return F.expr(f"concat_ws(',', {items})")


def survey_answers_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each response row's answers packed into one delimited text."""
    responses = responses_table(spark, data_dir)
    questions = distinct_questions(mapping_entries(spark, data_dir))
    return responses.select(F.col("response_id").alias("ResponseId"), packed_answers(responses, questions).alias("packed"))


def split_packed(packed: DataFrame) -> DataFrame:
    """Split packed text at every ``,`` into items and each item at ``:`` into
    ``Question`` and ``Value`` (NULL when absent; further parts dropped)."""
    items = packed.select("ResponseId", F.explode(F.split("packed", ",", -1)).alias("item"))
    parts = F.split("item", ":", -1)
    return items.select("ResponseId", F.get(parts, 0).alias("Question"), F.get(parts, 1).alias("Value"))


def survey_packed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed answer text split back into (ResponseId, Question, Value) rows."""
    return split_packed(survey_answers_packed(spark, data_dir))


def answered_count(questions: list[str]) -> Column:
    """How many of ``questions`` have a non-NULL answer in the row."""
    if not questions:
        return F.lit(0)
    values = ", ".join(quote_name(q) for q in questions)
    return F.expr(f"CAST(size(array_compact(array({values}))) AS INT)")


def survey_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide survey as CSV, read it back with multi-line records, and report
    ids, end dates, comments and the count of answered mapped questions."""
    responses = responses_table(spark, data_dir)
    questions = distinct_questions(mapping_entries(spark, data_dir))
    path = new_run_dir(spark, "survey_csv")
    write_csv(responses, path)
    back = read_csv(spark, path)
    require_columns(back, questions)
    return back.select("response_id", "end_date", "comments", answered_count(questions).alias("answered"))


# --------------------------------------------------------------------------- current submissions


def end_time(c: Column | str) -> Column:
    """The end date as a timestamp from either export layout; NULL when unreadable."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(fmt)) for fmt in END_DATE_FORMATS])


def current_submissions(responses: DataFrame, questions: list[str]) -> DataFrame:
    """One row per response_id: the submission with the latest end time.

    NULL and unreadable end dates count as oldest. Equal times go by the larger ``end_date`` text,
    then by the larger answers to ``questions``, compared in order of the questions' names. Exact
    repeats collapse to one row.

    Only ids and end dates are read to find the submissions that were replaced. Answers are read
    for those that tie, and the wide rows themselves are never sorted or grouped. ``responses``
    must come from files, whose row numbers tell rows apart.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index").alias("place")
    ended = F.struct(F.coalesce(end_time("end_date"), F.expr(OLDEST)).alias("t"), F.col("end_date").alias("text"))
    times = responses.select("response_id", ended.alias("ended"), place)
    latest = times.groupBy("response_id").agg(F.max("ended").alias("latest"), F.count("*").alias("rows")).where("rows > 1")
    repeated = times.join(latest, "response_id").select("response_id", "place", (F.col("ended") < F.col("latest")).alias("older"))
    last = repeated.where("NOT older").select("place")
    answers = ", ".join(quote_name(q) for q in sorted(questions)) or "NULL"
    answered = responses.select("response_id", place, F.expr(f"struct({answers})").alias("answers"))
    tied = answered.join(last, "place", "left_semi").groupBy("response_id").agg(F.max(F.struct("answers", "place")).alias("best"))
    replaced = repeated.join(tied.select(F.col("best.place").alias("place")), "place", "left_anti").select("place")
    return join_few(responses.withColumn("place", place), replaced, "place", "left_anti").drop("place")


def current_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled long rows of each respondent's current submission."""
    entries = mapping_entries(spark, data_dir)
    return labelled_long(current_submissions(responses_table(spark, data_dir), distinct_questions(entries)), entries)


def brand_attribute_scores(long: DataFrame, entries: DataFrame) -> DataFrame:
    """Per mapping entry: ratings given, their mean and "don't know" answers.

    Aggregated with map-side partial aggregation, so each task sends one row per entry.
    """
    value = ctrl_trim("Value")
    rating = F.when(value.isin(*RATINGS), value.cast("int"))
    scores = long.groupBy("Brand", "Attribute").agg(
        F.count(rating).alias("answered"),
        F.avg(rating).alias("mean_score"),
        F.count(F.when(F.lower(value) == DONT_KNOW, F.lit(1))).alias("dont_know"),
    )
    pairs = entries.select("Brand", "Attribute").distinct()
    return pairs.join(scores, ["Brand", "Attribute"], "left").select(
        "Brand",
        "Attribute",
        F.coalesce("answered", F.lit(0)).cast("bigint").alias("answered"),
        "mean_score",
        F.coalesce("dont_know", F.lit(0)).cast("bigint").alias("dont_know"),
    )


def survey_brand_attribute_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, mean rating and "don't know" count per brand and attribute, counting each
    respondent once by its current submission."""
    entries = attribute_map_long(spark, data_dir)
    return brand_attribute_scores(current_long(spark, data_dir), entries)


def survey_top_brands_per_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each attribute, the three brands with the highest mean rating, ties included."""
    scores = survey_brand_attribute_scores(spark, data_dir)
    return top_k(scores, ["Attribute"], "mean_score", 3).select("Attribute", "Brand", "mean_score", "top")


def survey_response_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answered share of mapped questions in each respondent's current submission."""
    questions = distinct_questions(mapping_entries(spark, data_dir))
    responses = responses_table(spark, data_dir)
    require_columns(responses, questions)
    current = current_submissions(responses, questions)
    n = len(questions)
    return current.select(
        F.col("response_id").alias("ResponseId"),
        answered_count(questions).alias("answered"),
        F.lit(n).cast("int").alias("questions"),
    ).withColumn("share", F.try_divide(F.col("answered").cast("double"), F.col("questions").cast("double")))


# --------------------------------------------------------------------------- merged long table

# Respondents are spread over this many table partitions by a hash of their id, so a
# merge rewrites only the partitions holding respondents it replaces.
RESPONDENT_BUCKETS = 64


def respondent_bucket(c: Column | str, buckets: int = RESPONDENT_BUCKETS) -> Column:
    """The table partition of a respondent: a hash of its id modulo ``buckets``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def submission_rows(responses: DataFrame, entries: list[Entry], buckets: int = RESPONDENT_BUCKETS) -> DataFrame:
    """Labelled long rows of each respondent's current submission in ``responses``, with
    the submission's end time and the respondent's table partition (``bucket``)."""
    current = current_submissions(responses, distinct_questions(entries)).withColumn(
        "_end", F.coalesce(end_time("end_date"), F.expr(OLDEST))
    )
    long = labelled_long(current, entries, extra=["_end"])
    return long.withColumn("bucket", respondent_bucket("ResponseId", buckets))


def merge_submissions(spark: SparkSession, table: str, root: str, batch: DataFrame) -> None:
    """Merge one batch of labelled rows into ``table`` by ResponseId: a respondent's rows
    are replaced as a whole when the batch holds a later submission, by end time and then by
    ``end_date`` text, or one that is equal in both.

    Only the respondent partitions that receive a replacement are rewritten; repeating a
    merge leaves the table as it is. Long rows are never shuffled or sorted: respondents are
    compared first, and those who are in both the table and the batch decide which rows to leave out.
    """
    if not spark.catalog.tableExists(table):
        with unsorted_writes(spark, RESPONDENT_BUCKETS):
            append_partitioned(batch, table, f"{root}/initial", ["bucket"], rebalance=False)
        return
    stored, folder = spark.table(table), f"{root}/batch-{uuid.uuid4().hex[:12]}"
    batch.write.parquet(f"{folder}/rows")
    batch = spark.read.schema(batch.schema).parquet(f"{folder}/rows")
    batch_buckets = [(r[0],) for r in batch.select("bucket").distinct().collect()]
    stored_end = (
        stored.filter(partition_filter(["bucket"], batch_buckets))
        .groupBy("ResponseId")
        .agg(F.max(F.struct("_end", "EndDate")).alias("_stored"))
    )
    incoming_end = batch.groupBy("ResponseId").agg(F.max(F.struct("_end", "EndDate")).alias("_incoming"))
    newer = (F.col("_incoming") >= F.col("_stored")).alias("newer")
    incoming_end.join(stored_end, "ResponseId").select("ResponseId", newer).write.parquet(f"{folder}/respondents")
    in_both = spark.read.schema("ResponseId string, newer boolean").parquet(f"{folder}/respondents")
    identified = batch.filter(F.col("ResponseId").isNotNull())
    added = join_few(identified, in_both.filter("NOT newer").select("ResponseId"), "ResponseId", "left_anti")
    affected = [(r[0],) for r in added.select("bucket").distinct().collect()]
    touched = stored.filter(partition_filter(["bucket"], affected))
    kept = join_few(touched, in_both.filter("newer").select("ResponseId"), "ResponseId", "left_anti")
    with unsorted_writes(spark, RESPONDENT_BUCKETS):
        replace_partitions(spark, table, kept.unionByName(added), root, ["bucket"], affected)


def survey_long_upsert(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Maintain the labelled long table with one current submission per respondent,
    merging the responses in end-time order in ``batches`` batches."""
    responses = responses_table(spark, data_dir).withColumn(
        "_t", F.coalesce(end_time("end_date"), F.expr(OLDEST))
    )
    entries = mapping_entries(spark, data_dir)
    table = new_table_name("survey_long_current")
    root = new_run_dir(spark, "survey_long_upsert")
    cuts = [i / batches for i in range(1, batches)]
    bounds = list(responses.agg(F.percentile_approx("_t", cuts)).first()[0]) if cuts else []
    lower = None
    for upper in bounds + [None]:
        batch = responses
        if lower is not None:
            batch = batch.filter(F.col("_t") > F.lit(lower))
        if upper is not None:
            batch = batch.filter(F.col("_t") <= F.lit(upper))
        merge_submissions(spark, table, root, submission_rows(batch.drop("_t"), entries))
        lower = upper if upper is not None else lower
    return spark.table(table).select(*LONG_COLUMNS)


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements stating what the jobs above return (tables registered as views).

_TRIM_VALUE = r"regexp_replace(v, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

_ENTRIES_CTE = """entries AS (
  SELECT attribute AS Attribute, b AS Brand, q AS Question
  FROM (UNPIVOT attribute_map ON COLUMNS(* EXCLUDE (attribute)) INTO NAME b VALUE q)
  WHERE q IS NOT NULL AND q <> ''),
resp AS (SELECT row_number() OVER () AS rid, * FROM survey_responses),
cells AS (
  SELECT rid, response_id, end_date, q, v
  FROM resp UNPIVOT INCLUDE NULLS (v FOR q IN (COLUMNS(* EXCLUDE (rid, response_id, end_date)))))"""

ATTRIBUTE_MAP_LONG_SQL = f"WITH {_ENTRIES_CTE} SELECT Attribute, Brand, Question FROM entries"

SURVEY_LONG_SQL = f"""
WITH {_ENTRIES_CTE}
SELECT c.response_id AS ResponseId, c.end_date AS EndDate, e.Brand, e.Attribute, c.v AS Value
FROM cells c JOIN entries e ON e.Question = c.q
"""

SURVEY_LONG_FILLED_SQL = f"""
WITH {_ENTRIES_CTE}
SELECT coalesce(c.response_id, 'null') AS ResponseId, coalesce(c.end_date, 'null') AS EndDate, e.Brand, e.Attribute,
       coalesce(c.v, 'null') AS Value
FROM cells c JOIN entries e ON e.Question = c.q
"""

SURVEY_ANSWERS_LONG_SQL = f"""
WITH {_ENTRIES_CTE}
SELECT c.response_id AS ResponseId, c.end_date AS EndDate, c.q AS Question, c.v AS Value
FROM cells c WHERE c.q IN (SELECT Question FROM entries)
"""

SURVEY_COLUMN_COVERAGE_SQL = f"""
WITH {_ENTRIES_CTE},
cols AS (SELECT column_name AS name FROM information_schema.columns WHERE table_name = 'survey_responses'),
mapped AS (SELECT Question AS name, CAST(count(*) AS INTEGER) AS n FROM entries GROUP BY Question)
SELECT coalesce(cols.name, mapped.name) AS name, cols.name IS NOT NULL AS in_responses,
       CAST(coalesce(mapped.n, 0) AS INTEGER) AS mapping_entries
FROM cols FULL JOIN mapped ON cols.name = mapped.name
"""

_PACKED = f"""packed AS (
  SELECT r.rid, r.response_id AS ResponseId,
         coalesce((SELECT string_agg(c.q || ':' || c.v, ',' ORDER BY c.q) FROM cells c
                   WHERE c.rid = r.rid AND c.v IS NOT NULL AND c.q IN (SELECT Question FROM entries)), '') AS packed
  FROM resp r)"""

SURVEY_ANSWERS_PACKED_SQL = f"WITH {_ENTRIES_CTE}, {_PACKED} SELECT ResponseId, packed FROM packed"

SURVEY_PACKED_SPLIT_SQL = f"""
WITH {_ENTRIES_CTE}, {_PACKED},
items AS (SELECT ResponseId, unnest(string_split(packed, ',')) AS item FROM packed)
SELECT ResponseId, string_split(item, ':')[1] AS Question, string_split(item, ':')[2] AS Value FROM items
"""

SURVEY_CSV_ROUNDTRIP_SQL = f"""
WITH {_ENTRIES_CTE},
answered AS (SELECT rid, CAST(count(v) AS INTEGER) AS answered FROM cells
             WHERE q IN (SELECT Question FROM entries) GROUP BY rid)
SELECT r.response_id, r.end_date, r.comments, coalesce(a.answered, 0) AS answered
FROM resp r LEFT JOIN answered a ON a.rid = r.rid
"""

_CURRENT = f"""{_ENTRIES_CTE},
replies AS (SELECT rid, list(CASE WHEN v IS NULL THEN '' ELSE chr(1) || v END ORDER BY q) AS answers
            FROM cells WHERE q IN (SELECT Question FROM entries) GROUP BY rid),
timed AS (SELECT rid, response_id, end_date, answers,
                 try_strptime(end_date, ['%Y-%m-%d %H:%M:%S', '%m/%d/%Y %H:%M']) AS t FROM resp LEFT JOIN replies USING (rid)),
current AS (SELECT rid FROM (
  SELECT rid, row_number() OVER (PARTITION BY response_id
    ORDER BY t DESC NULLS LAST, end_date DESC NULLS LAST, answers DESC) AS k FROM timed) WHERE k = 1),
cur_long AS (
  SELECT c.rid, c.response_id, e.Brand, e.Attribute, c.v FROM cells c JOIN entries e ON e.Question = c.q
  WHERE c.rid IN (SELECT rid FROM current))"""

SURVEY_BRAND_ATTRIBUTE_SCORES_SQL = f"""
WITH {_CURRENT},
s AS (SELECT Brand, Attribute,
             count(CASE WHEN {_TRIM_VALUE} IN ('1','2','3','4','5') THEN 1 END) AS answered,
             avg(CASE WHEN {_TRIM_VALUE} IN ('1','2','3','4','5') THEN CAST({_TRIM_VALUE} AS INTEGER) END) AS mean_score,
             count(CASE WHEN lower({_TRIM_VALUE}) = 'don''t know' THEN 1 END) AS dont_know
      FROM cur_long GROUP BY Brand, Attribute)
SELECT e.Brand, e.Attribute, coalesce(s.answered, 0) AS answered, s.mean_score, coalesce(s.dont_know, 0) AS dont_know
FROM (SELECT DISTINCT Brand, Attribute FROM entries) e LEFT JOIN s ON s.Brand = e.Brand AND s.Attribute = e.Attribute
"""

SURVEY_TOP_BRANDS_PER_ATTRIBUTE_SQL = f"""
SELECT Attribute, Brand, mean_score, top FROM (
  SELECT Attribute, Brand, mean_score,
         CAST(rank() OVER (PARTITION BY Attribute ORDER BY mean_score DESC NULLS LAST) AS INTEGER) AS top
  FROM ({SURVEY_BRAND_ATTRIBUTE_SCORES_SQL})) WHERE top <= 3
"""

SURVEY_LONG_UPSERT_SQL = f"""
WITH {_CURRENT}
SELECT c.response_id AS ResponseId, c.end_date AS EndDate, e.Brand, e.Attribute, c.v AS Value
FROM cells c JOIN entries e ON e.Question = c.q WHERE c.rid IN (SELECT rid FROM current)
"""

SURVEY_RESPONSE_COMPLETENESS_SQL = f"""
WITH {_CURRENT},
qs AS (SELECT count(DISTINCT Question) AS n FROM entries),
answered AS (SELECT rid, count(v) AS a FROM cells WHERE q IN (SELECT Question FROM entries) GROUP BY rid)
SELECT r.response_id AS ResponseId, CAST(coalesce(a.a, 0) AS INTEGER) AS answered, CAST(qs.n AS INTEGER) AS questions,
       coalesce(a.a, 0) / qs.n AS share
FROM resp r JOIN current c ON c.rid = r.rid LEFT JOIN answered a ON a.rid = r.rid, qs
"""

SURVEY_STRAIGHTLINING_SQL = f"""
WITH {_CURRENT},
r AS (SELECT response_id, Attribute, CAST({_TRIM_VALUE} AS INTEGER) AS rating FROM cur_long
      WHERE {_TRIM_VALUE} IN ('1','2','3','4','5'))
SELECT response_id AS ResponseId, Attribute, count(*) AS ratings, min(rating) AS rating
FROM r GROUP BY response_id, Attribute HAVING count(*) >= 5 AND min(rating) = max(rating)
"""
