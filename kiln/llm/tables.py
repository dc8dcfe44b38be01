"""Joins against tables that may or may not be small, and samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000
LARGE_GROUPS = 10_000


def join_counted(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join narrow table ``right`` to wide table ``left``.

    The right side is counted first and sent to every task only when it has at most
    ``BROADCAST_ROWS`` rows; a larger one is joined by a shuffle on the key.
    """
    if right.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        right = F.broadcast(right)
    return left.join(right, on, how)


def join_groups(rows: DataFrame, groups: DataFrame, on: list[str], members: str, total: int) -> DataFrame:
    """Join stored ``groups`` to the ``total`` stored ``rows`` that they were formed from.

    At most ``LARGE_GROUPS`` groups can each have more than that share of all rows. They are sent
    to every task, so the rows of a large group are never gathered in one.
    """
    large = F.col(members) > total // LARGE_GROUPS
    tagged = rows.join(F.broadcast(groups.where(large).withColumn("is_large", F.lit(True))), on, "left")
    small = tagged.where("is_large IS NULL").select(*rows.columns).join(groups.where(~large), on)
    return tagged.where("is_large").drop("is_large").unionByName(small)


def id_remainder(column: str, divisor: int) -> Column:
    """Remainder of the CRC-32 of an id's text, the rule that splits rows into folds."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % divisor, F.lit(0))


def labelled_text(documents: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of labelled documents; an id labelled more
    than once takes its largest label."""
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
    )
    return join_counted(documents.select("doc_id", "text"), known, "doc_id")


def hashed_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows chosen by the hash of their key, the same ones in every run, or all
    rows if there are fewer. Each row is judged by itself, so nothing is gathered or sorted."""
    share = min(1.0, size / max(1, rows.count()))
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30))
    return rows.where(place < int(share * (1 << 30)))
