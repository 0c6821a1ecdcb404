"""Session settings and where jobs write their output."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "salestally",
                  shuffle_partitions: int | None = None,
                  partition_bytes: int = 128 * 1024 * 1024, **conf: str) -> SparkSession:
    """A session with the settings the jobs expect.

    UTC session time (dates and run cut-offs are UTC), adaptive query
    execution with partition coalescing and skew-join splitting, and the
    UI off. ``master`` is left to spark-submit when not given.

    Sizing: ``partition_bytes`` is both the target size of a file split
    and the size adaptive execution aims for when it merges or splits
    shuffle partitions. ``shuffle_partitions`` is the upper bound it starts
    from; on a cluster set it to about the largest shuffle's bytes divided
    by ``partition_bytes`` (for example 20000 for a few terabytes) and let
    adaptive execution coalesce the smaller shuffles.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(partition_bytes))
               .config("spark.sql.files.maxPartitionBytes", str(partition_bytes))
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for job output: the checkpoint directory.

    It must be set (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``)
    and reachable by every executor, e.g. on HDFS or object storage.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors, "
                           "or pass an explicit output folder")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/salestally/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
