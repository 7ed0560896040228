"""Session-level helpers: where checkpoints and staged tables live.

Streaming queries and lineage cuts need a folder every executor can reach.  The
cluster names it in ``spark.checkpoint.dir`` (or via
``SparkContext.setCheckpointDir``); this module only reads that setting and
hands out fresh sub-folders under it, one per run, so no run ever touches
another run's state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; fails when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: streaming state and staged tables "
            "need a folder shared by all executors"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of ``name``."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "staged") -> DataFrame:
    """Write ``df`` once as Parquet under the shared root and return a frame reading it back.

    One job computes the plan and writes it; everything downstream reads the
    written files, so the plan is never recomputed (not even when a task or an
    executor is lost) and later scans prune columns.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)
