"""Words that set each document apart from the rest of a collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.text import WHITE_SPACE_RUN, normalize_word
from kiln.plans.text import lines
from kiln.runtime import new_run_dir

# A word in more than this share of documents is joined by broadcast. Documents hold a bounded
# number of words, so only a bounded number of words can be that frequent.
FREQUENT_SHARE = 1000


def document_keywords(text_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each document with the highest ``count * ln(N / d)``, ties included.

    ``count`` is how often the document has the word, ``d`` how many documents have it, and ``N``
    how many documents have any word. Scores equal to nine decimals tie. Words are compared
    without case and surrounding punctuation. A word that all documents have scores 0 and is
    never listed.
    """
    spark = text_lines.sparkSession
    pieces = text_lines.select("doc_id", F.explode(F.split("line", WHITE_SPACE_RUN, -1)).alias("piece"))
    words = pieces.select("doc_id", normalize_word("piece").alias("word")).where("word != ''")
    counted, spread = new_run_dir(spark, "document_words"), new_run_dir(spark, "document_frequencies")
    words.groupBy("doc_id", "word").agg(F.count("*").alias("count")).write.parquet(counted)
    counts = spark.read.parquet(counted)
    counts.groupBy("word").agg(F.count("*").alias("documents")).write.parquet(spread)
    frequencies = spark.read.parquet(spread)
    total = counts.select("doc_id").distinct().count()
    frequent = F.col("documents") > max(1, total // FREQUENT_SHARE)
    tagged = counts.join(F.broadcast(frequencies.where(frequent)), "word", "left")
    rare = tagged.where("documents IS NULL").drop("documents").join(frequencies.where(~frequent), "word")
    scored = tagged.where("documents IS NOT NULL").unionByName(rare).where(F.col("documents") < total)
    scored = scored.withColumn("score", F.col("count") * F.log(F.lit(float(total)) / F.col("documents")))
    best = Window.partitionBy("doc_id").orderBy(F.round("score", 9).desc())
    return scored.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= k).select("doc_id", "word", "count", "score", "rank")


def text_document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most telling words of each document."""
    return document_keywords(lines(spark, data_dir))
