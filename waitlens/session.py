"""Session construction and shared working storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "waitlens", shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None, driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the library assumes: UTC time, adaptive execution on.

    The master and the shuffle partition count come from spark-submit and the cluster's
    configuration unless given (for example "local[8]" and 8 on one machine). On a cluster the
    partition count should make one shuffle partition around 128-256 MB; adaptive execution
    then coalesces small partitions and splits skewed join partitions at run time.
    `driver_memory` matters in local mode, where the driver also runs the tasks.
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's intermediate output, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/waitlens/{name}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame written once as Parquet under the shared checkpoint folder and read back.

    This cuts the lineage, and the table outlives any executor. Every call takes a new folder.
    """
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
