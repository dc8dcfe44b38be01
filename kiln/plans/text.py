"""Word counts and token streams over text lines.

Lines are split with Spark's ``split`` and exploded into tokens; counting is a
``groupBy`` whose partial aggregation collapses a frequent word to one row per task
before the shuffle, so Zipf-skewed vocabularies do not overload one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from kiln.functions.text import WHITE_SPACE_RUN, legacy_space_tokens, normalize_word, space_tokens
from kiln.operators.sketches import frequent_items
from kiln.runtime import new_run_dir
from kiln.sources.tables import read_table


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text lines table with its declared schema."""
    return read_table(spark, data_dir, "text_lines")


def words(text_lines: DataFrame, *keep: str) -> DataFrame:
    """One row per word occurrence (non-empty pieces between single spaces), with the
    ``keep`` columns of its line.

    Pieces are exploded first and empty ones dropped by a plain filter, which stays in
    generated code (an array lambda would be interpreted row by row).
    """
    pieces = text_lines.select(*keep, F.explode(F.split("line", " ", -1)).alias("word"))
    return pieces.filter(F.col("word") != "")


def count_words(tokens: DataFrame, column: str = "word") -> DataFrame:
    """Occurrences per distinct value of ``column``."""
    return tokens.groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each word occurs over all lines; words keep case and punctuation."""
    return count_words(words(lines(spark, data_dir)))


def word_count_keep_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts where empty pieces before and between words count as the word ''."""
    tokens = lines(spark, data_dir).select(F.explode(legacy_space_tokens("line")).alias("word"))
    return count_words(tokens)


def text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token with its document, line and 0-based position in the line."""
    return lines(spark, data_dir).select(
        "doc_id", "line_no", F.posexplode(space_tokens("line")).alias("pos", "token")
    ).select("doc_id", "line_no", F.col("pos").cast("int").alias("pos"), "token")


def word_count_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts ignoring case, kind of white space and surrounding punctuation."""
    pieces = lines(spark, data_dir).select(F.explode(F.split("line", WHITE_SPACE_RUN, -1)).alias("piece"))
    tokens = pieces.select(normalize_word("piece").alias("word")).filter(F.col("word") != "")
    return count_words(tokens)


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words with ties (rank 1, 1, 3 ...).

    Only the at most ``k`` largest distinct counts are ranked, by how many words have a larger
    one. They are then joined to the words, so any number of tied words stays spread out.
    """
    largest = counts.groupBy("count").agg(F.count(F.lit(1)).alias("words")).orderBy(F.col("count").desc()).limit(k)
    above = Window.orderBy(F.col("count").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = largest.withColumn("rank", (F.coalesce(F.sum("words").over(above), F.lit(0)) + 1).cast("int"))
    ranks = ranks.where(F.col("rank") <= k).select("count", "rank")
    return counts.join(F.broadcast(ranks), "count").select("word", "count", "rank")


def word_count_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent words, ties included."""
    return top_words(word_count(spark, data_dir), 20)


def word_count_per_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word within each document."""
    tokens = words(lines(spark, data_dir), "doc_id")
    return tokens.groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("count"))


def text_distinct_words_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact token count and a HyperLogLog++ estimate of the vocabulary size in one pass."""
    return words(lines(spark, data_dir)).agg(
        F.count(F.lit(1)).alias("tokens"), F.approx_count_distinct("word", rsd).alias("distinct_words")
    )


def word_top_k_approx(spark: SparkSession, data_dir: str, k: int = 100, capacity: int = 4096) -> DataFrame:
    """The ``k`` most frequent words from mergeable Misra-Gries summaries.

    Estimates undercount by at most ``N / (capacity + 1)``, 0.025% of all tokens at the
    default capacity; only summaries, never the vocabulary, are shuffled.
    """
    estimates = frequent_items(words(lines(spark, data_dir)), "word", capacity)
    return estimates.orderBy(F.col("count_est").desc(), F.col("item")).limit(k).select(
        F.col("item").alias("word"), "count_est"
    )


TEXT_FILE_SCHEMA = StructType([StructField("value", StringType()), StructField("doc_id", LongType())])


def write_documents(text_lines: DataFrame, path: str) -> None:
    """Write one text file per document: its lines in order, each followed by a line feed,
    a NULL line written empty. All lines of a document go to one task, in line order."""
    (
        text_lines.select("doc_id", "line_no", F.coalesce("line", F.lit("")).alias("value"))
        .repartition("doc_id")
        .sortWithinPartitions("doc_id", "line_no")
        .select("doc_id", "value")
        .write.partitionBy("doc_id")
        .text(path)
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read text files back as ``(doc_id, line_no, line)`` with 1-based line numbers.

    Files are read line by line and split across tasks like any text input. Within a split
    Spark emits lines in file order, so a line's number is the number of lines in the
    file's earlier splits plus its place in its own split. Only per-split counts are
    aggregated and joined back; the lines themselves are never shuffled or gathered per file.
    """
    lines = spark.read.schema(TEXT_FILE_SCHEMA).text(path).select(
        "doc_id",
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
    )
    splits = lines.groupBy("file", "block").agg(F.min("seq").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    numbered = lines.join(offsets, ["file", "block"])
    line_no = F.col("offset") + (F.col("seq") - F.col("first")) + 1
    return numbered.select("doc_id", line_no.cast("int").alias("line_no"), "line")


def text_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document as a text file and read the files back one row per line."""
    path = new_run_dir(spark, "text_file_scan")
    write_documents(lines(spark, data_dir), path)
    return read_documents(spark, path)


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements stating what the jobs above return (tables registered as views).

_TOKENS = "unnest(list_filter(string_split(line, ' '), lambda w: w <> ''))"

WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM (SELECT {_TOKENS} AS word FROM text_lines) GROUP BY word"

WORD_COUNT_KEEP_EMPTY_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM text_lines WHERE line IS NOT NULL)
GROUP BY word
"""

TEXT_TOKENS_SQL = """
SELECT doc_id, line_no, CAST(pos - 1 AS INTEGER) AS pos, token FROM (
  SELECT doc_id, line_no, unnest(t) AS token, unnest(range(1, len(t) + 1)) AS pos
  FROM (SELECT doc_id, line_no, list_filter(string_split(line, ' '), lambda w: w <> '') AS t FROM text_lines))
"""

WORD_COUNT_TOP_K_SQL = f"""
SELECT word, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT word, count, rank() OVER (ORDER BY count DESC) AS rank FROM ({WORD_COUNT_SQL}))
WHERE rank <= 20
"""

WORD_COUNT_PER_DOC_SQL = f"""
SELECT doc_id, word, count(*) AS count FROM (SELECT doc_id, {_TOKENS} AS word FROM text_lines) GROUP BY doc_id, word
"""

TEXT_FILE_SCAN_SQL = """
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY line_no) AS INTEGER) AS line_no,
       coalesce(line, '') AS line
FROM text_lines
"""
