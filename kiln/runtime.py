"""Session-level helpers: where jobs may write, and how worker code is shipped.

Jobs that write tables, CSV folders or streaming checkpoints need a folder every
executor can reach. That folder is the one the cluster names in
``spark.checkpoint.dir``; each run takes a fresh sub-folder so a rerun never
appends to an earlier run's output.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

BATCH_BYTES = 4 << 20


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder (``spark.checkpoint.dir``)."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write need a folder shared by all executors"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run of a job."""
    safe = re.sub(r"[^A-Za-z0-9_]", "_", label)
    return f"{shared_dir(spark)}/kiln-runs/{safe}-{uuid.uuid4().hex[:12]}"


def new_table_name(label: str) -> str:
    """A catalog table name that no earlier run used."""
    safe = re.sub(r"[^A-Za-z0-9_]", "_", label)
    return f"{safe}_{uuid.uuid4().hex[:12]}"


@contextmanager
def unsorted_writes(spark: SparkSession, folders: int) -> Iterator[None]:
    """Let tasks write up to ``folders`` partition folders side by side, instead of sorting their
    rows by folder first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, folders)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def bound_batches(spark: SparkSession) -> None:
    """Have Spark send rows to Python workers a few megabytes at a time, however long their texts
    are, unless the session has a limit of its own. Spark holds each batch several times over.

    The setting stays: Spark reads it when the caller uses the result."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, BATCH_BYTES)


def session_time_zone(spark: SparkSession) -> str:
    """The session's time zone, used to read timestamps as UTC wall-clock time."""
    return spark.conf.get("spark.sql.session.timeZone")


def ship_by_value(module_name: str) -> None:
    """Serialise functions of ``module_name`` by value when Spark sends them to Python
    workers, so executors need not have this package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
