"""Small file-system lookups, through the same Hadoop file systems that Spark reads and writes.

A path without a scheme is on the cluster's default file system, as it is for Spark.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def located(spark: SparkSession, path: str):
    """The file system that holds a path, and the path as it takes it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme, which means the same on every machine."""
    filesystem, place = located(spark, path)
    return filesystem.makeQualified(place).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    filesystem, place = located(spark, path)
    return filesystem.exists(place)


def partition_values(spark: SparkSession, root: str, column: str) -> list[int]:
    """Integer values of the `column=value` folders directly under `root` (empty if absent)."""
    filesystem, place = located(spark, root)
    if not filesystem.exists(place):
        return []
    found = []
    for status in filesystem.listStatus(place):
        key, _, value = status.getPath().getName().partition("=")
        if status.isDirectory() and key == column and value.lstrip("-").isdigit():
            found.append(int(value))
    return sorted(found)
