"""Remove lines that many sites share.

HyperLogLog sketches per line hash count the sites a line appears on and the different texts
that hold it; sketches merge by aggregation, so a line on every page of the corpus costs two
small sketches per task. Lines with an estimate near the threshold are counted exactly. A line
on fewer pages than the threshold can't be on that many sites, so such lines, nearly all,
never get a sketch.

A line is shared if both counts reach the threshold. A page copied to many sites is one text,
so the copies don't make its own lines boilerplate. Shared lines go from every document, even
if little or nothing else is left of it.

Defined results: blank lines are never removed or counted; surrounding white space doesn't
matter for whether lines are equal. NULL texts stay NULL. Pages without a site count as one
site together. No row is ever dropped, and repeated ids keep all their rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.tables import BROADCAST_ROWS
from kiln.runtime import new_run_dir
from kiln.sources.tables import read_table

MIN_SITES = 10
# Sketches of 4,096 registers err by under 2 %; estimates within this share of the threshold
# are counted exactly.
NEAR = 0.1
SKETCH_BITS = 12


def _bare(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\u000b\f"))


def line_hashes(documents: DataFrame, site: str) -> DataFrame:
    """``doc_id``, ``site``, ``page`` (a hash of the text) and ``line`` (a hash) of every line that
    is not blank."""
    lines = F.filter(F.split("text", "\n"), lambda line: _bare(line) != "")
    return documents.select(
        "doc_id",
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        F.xxhash64("text").alias("page"),
        F.explode(F.transform(lines, lambda line: F.xxhash64(_bare(line)))).alias("line"),
    )


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the lines that are on at least ``min_sites`` sites and in as many texts."""
    frequent = lines.groupBy("line").count().where(F.col("count") >= min_sites).select("line")
    sketched = (
        lines.join(frequent, "line", "left_semi")
        .groupBy("line")
        .agg(*(F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_BITS)).alias(c) for c in ("site", "page")))
        .select("line", F.least("site", "page").alias("least"))
        .where(F.col("least") >= min_sites * (1 - NEAR) - 1)
        .withColumn("near", F.col("least") <= min_sites * (1 + NEAR) + 1)
    )
    exact = (
        lines.join(sketched.where("near").select("line"), "line", "left_semi")
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"), F.count_distinct("page").alias("pages"))
        .where(F.least("sites", "pages") >= min_sites)
        .select("line")
    )
    return sketched.where("NOT near").select("line").unionByName(exact)


def remove_shared_lines(documents: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``documents`` (``doc_id``, ``text``, a site column and any others) without the lines that
    at least ``min_sites`` sites share, plus ``n_lines`` and ``n_removed``."""
    spark = documents.sparkSession
    kept = [c for c in documents.columns if c not in ("n_lines", "n_removed")]
    path = new_run_dir(spark, "shared-lines")
    lines = line_hashes(documents, site)
    # Which lines go from which document: small beside the texts, and read twice below.
    (
        lines.join(shared_lines(lines, min_sites), "line")
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.collect_set("line").alias("_shared"))
        .write.parquet(path)
    )
    found = spark.read.parquet(path)
    if found.select(F.coalesce(F.sum(F.size("_shared")), F.lit(0))).first()[0] <= BROADCAST_ROWS:
        found = F.broadcast(found)
    rows = documents.drop("n_lines", "n_removed").join(found, F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda line: ~F.array_contains("_shared", F.xxhash64(_bare(line))))
    rows = rows.withColumn("_left", F.when(F.col("_shared").isNotNull(), left))
    removed = F.when(F.col("_left").isNotNull(), F.size(lines) - F.size("_left")).otherwise(0)
    rows = rows.withColumns({"n_lines": F.coalesce(F.size(lines), F.lit(0)), "n_removed": removed})
    return rows.withColumn("text", F.coalesce(F.array_join("_left", "\n"), "text")).select(*kept, "n_lines", "n_removed")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return remove_shared_lines(documents).select("doc_id", "n_lines", "n_removed", "text")
