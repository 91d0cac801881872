"""Where jobs keep the tables they write: under the cluster's shared checkpoint folder.

The folder comes from the session (``spark.checkpoint.dir``). Only a local-mode session
without one gets a fresh scratch folder of its own; on a cluster an unset folder is an
error, because a machine-local path is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def storage_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="progmon-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for the tables jobs write")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Hold one setting of the session inside a ``with`` block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def open_partitions(spark: SparkSession, files: int = 64):
    """Inside this block, writes keep one file open for each partition value, up to ``files``.

    Otherwise a task first sorts all its rows by partition, and holds them in memory for it.
    """
    return setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(files))


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one run of a job (nothing is ever overwritten)."""
    return f"{storage_root(spark)}/progmon/{name}-{uuid.uuid4().hex[:12]}"
