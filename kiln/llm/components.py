"""Connected components of a graph held as a table of links.

Every node points to its smallest neighbour if that is smaller than itself. Following the
pointers leads each node to the root of its tree, and the links between different roots are the
graph of the next round. It is much smaller each time, so a few rounds suffice even for long
chains. A round shuffles its links once, to find the smallest neighbours; these are minima, so
a node with very many neighbours is pre-reduced in every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.tables import BROADCAST_ROWS
from kiln.runtime import new_run_dir

# Pointers that are followed before the result is stored.
STEPS = 3


def _written(rows: DataFrame) -> DataFrame:
    path = new_run_dir(rows.sparkSession, "components")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _followed(rows: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
    """``rows`` with each node in ``column`` replaced by what it points to, if anything, and that
    in ``next``."""
    there = pointers.select(F.col("node").alias(column), F.col("component").alias("next"))
    joined = rows.drop("next").join(there, column, "left")
    return joined.withColumn(column, F.coalesce("next", column))


def _sendable(pointers: DataFrame) -> DataFrame:
    """Stored ``pointers``, sent to every task if they are few."""
    return F.broadcast(pointers) if pointers.count() <= BROADCAST_ROWS else pointers


def _to_roots(pointers: DataFrame) -> DataFrame:
    """Stored pointers from each node to the root of its tree."""
    while True:
        known = _sendable(pointers)
        moved = pointers
        for _ in range(STEPS):
            moved = _followed(moved, "component", known)
        moved = _written(moved)
        pointers = moved.select("node", "component")
        if not moved.where("next IS NOT NULL").head(1):
            return pointers


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, of all nodes in ``links``
    (``a``, ``b``). The smallest node of a component is not listed itself."""
    links = links.select("a", "b").where("a <> b")
    found = None
    while True:
        sides = links.toDF("node", "other").unionByName(links.toDF("other", "node"))
        lowest = sides.groupBy("node").agg(F.min("other").alias("component")).where("component < node")
        roots = _to_roots(_written(lowest))
        known = _sendable(roots)
        found = roots if found is None else _followed(found, "component", known).drop("next").unionByName(roots)
        links = _followed(_followed(links, "a", known), "b", known).where("a <> b").select("a", "b")
        links = _written(links)
        if not links.head(1):
            return _written(found.select("node", "component"))
