"""From raw documents to token ids for training, in five stages.

Each stage is a function of (spark, docs, data_dir) that works on everything its predecessor
kept. ``run`` writes each stage's result to the cluster's shared folder and reads it back, so
a lost executor costs at most one stage's unfinished tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.decontamination import without_passages
from kiln.llm.line_dedup import remove_shared_lines
from kiln.llm.near_duplicates import without_near_duplicates
from kiln.llm.piece_encoding import with_pieces
from kiln.llm.quality_model import quality_scores
from kiln.llm.tables import labelled_text
from kiln.runtime import new_run_dir
from kiln.sources.tables import read_table

# Documents scored below this are rejected: more likely bad than good.
LEAST_QUALITY = 0.5


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    labelled = labelled_text(docs, read_table(spark, data_dir, "labels"), "quality")
    return quality_scores(docs, labelled).where(F.col("score") >= LEAST_QUALITY).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that many sources share out of the texts; every document stays."""
    left = remove_shared_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs).select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without_passages(docs, read_table(spark, data_dir, "benchmark"))


def encode_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, checked to decode to its text."""
    return with_pieces(docs).select("doc_id", "lang", "source", "n_tokens", "token_ids", "round_trip")


STAGES = [
    ("quality", keep_good_text),
    ("shared lines", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("token ids", encode_text),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, f"corpus {name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
