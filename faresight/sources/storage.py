"""Where jobs keep their outputs, commit logs and checkpoints.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``. Only a local
session without that setting gets a fresh private folder, so tests and single-machine runs work
without configuration; on a cluster a missing setting is an error rather than a silent write to
one machine's disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

#: Bytes of rows that go to Python at a time in ``small_batches``.
BATCH_BYTES = 4 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a private one only for a local session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="faresight-checkpoints-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of the job ``name``, under the checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "faresight-work", f"{name}-{uuid.uuid4().hex}")


@contextmanager
def _with_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def brief_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Steps planned here remove their shuffle files when they end, not when the driver next collects garbage.

    It suits steps that are checkpointed at once, since nothing reads their shuffles again.
    """
    return _with_setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Steps run here send rows to Python a few megabytes at a time, however long their arrays are.

    A batch is held several times over, in the executor and in Python, and the executor keeps the memory.
    """
    return _with_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
