"""Session-level helpers: the shared work folder and lineage cuts.

Iterative and ranking jobs cut their lineage with reliable checkpoints so that
a lost executor only recomputes from the last saved state.  The checkpoint
folder is the one the cluster names (``spark.checkpoint.dir``); only a local
session without one gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="reviewlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/reviewlens/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the saved copy."""
    checkpoint_dir(df.sparkSession)
    saved = df.checkpoint(eager=True)
    # Fresh column identities, so the saved copy can be joined with other
    # tables derived from the same source without ambiguity.
    return saved.select(*[F.col(f"`{c}`").alias(c) for c in saved.columns])


def free_unused(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and checkpoints of tables that nothing refers to any more.

    Spark learns of them only when the driver's memory is cleaned up, which may take
    longer than the disk lasts.  Checkpoints go only if the session has
    ``spark.cleaner.referenceTracking.cleanCheckpoints``."""
    gc.collect()
    spark._jvm.System.gc()
