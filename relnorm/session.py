"""Where jobs keep their output and stream state.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, never under a machine-local temporary folder, so
written tables and stream checkpoints survive the loss of any executor.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their output")
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder per job and source folder under the shared folder; reruns overwrite it."""
    return f"{shared_dir(spark)}/relnorm/{job}/{hashlib.sha1(source.encode()).hexdigest()[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing an earlier run) and read it back.

    This cuts lineage: later stages read the written table instead of
    recomputing the plan, and a lost executor costs only its own tasks.
    """
    df.write.mode("overwrite").parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and continue from there.

    Used where an expensive plan (cleaning, dependency checks, joins) feeds
    several relations: without it each relation would recompute the plan.
    The rows are Parquet in a new folder, so each relation reads only its own
    columns and the loss of an executor does not lose them. They are packed
    tightly, as the disk is slower than unpacking.
    """
    path = f"{shared_dir(df.sparkSession)}/relnorm/stages/{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def side_by_side(work: Callable, items: Iterable, jobs: int = 6) -> list:
    """``work`` on each item, several at once: for independent Spark jobs that are too small to fill a cluster each."""
    with ThreadPoolExecutor(jobs) as pool:
        return list(pool.map(work, items))
