"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallymill.session import is_local
from tallymill.sources import filesystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_RUN_FOLDER = f"tallymill-{uuid.uuid4().hex}"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one if it is unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = f"{tempfile.gettempdir()}/{_RUN_FOLDER}"
        filesystem.make_temporary_folder(spark, checkpoint_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch directory, which is deleted on exit."""
    run_dir = f"{get_checkpoint_dir(spark)}/{_RUN_FOLDER}"
    filesystem.make_temporary_folder(spark, run_dir)
    return f"{run_dir}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitioning and the row order within each partition."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to temporary Parquet files and read it back.

    Unlike :func:`checkpoint`, this does not preserve partitioning, but later scans benefit from column
    pruning and the planner has accurate size statistics when deciding whether to broadcast the result.
    """
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
