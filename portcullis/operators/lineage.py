"""Checkpoint and materialize intermediate results so that they survive executor loss.

Results are stored in the shared directory configured by ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting the checkpoint directory if unset.

    The directory must be configured except in local mode, which falls back to a temporary one.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="portcullis-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_folder(spark)}/portcullis-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame so that multiple plans can read it without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_measuring(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint the DataFrame and compute an aggregate metric in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(df.observe(observation, metric.alias("value")))
    return checkpointed_df, observation.get["value"]


def materialize(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing the DataFrame to Parquet and reading it back.

    A checkpoint inherits its plan's size estimate, which iterative self-joins square on every
    iteration until planning stalls. A Parquet table reports its actual size, is compressed, and
    supports column pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize the DataFrame and compute an aggregate metric in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("value")))
    return materialized_df, observation.get["value"]
