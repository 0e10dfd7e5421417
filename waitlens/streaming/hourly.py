"""Finished records per hour of end time and job class, kept current from the log stream.

A streaming aggregation holds one state row per (hour, class); late records, logged days
after they ended, update their hour's row. Nothing is dropped for lateness, so there is no
watermark: the state grows with the number of hours, not with the records. Each micro-batch
rewrites the (small) complete result, and the state store in the checkpoint makes a restart
continue without double counting.

Every batch opens and saves each partition of the state, whether or not it has new rows. As the
state stays small, it has few partitions even if the session shuffles large tables into many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from waitlens.functions import classify
from waitlens.streaming.ingest import accounting_stream

STATE_PARTITIONS = 8
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def hourly_finished(records: DataFrame) -> DataFrame:
    """Records and slots per UTC end hour and job class, after the sub-task drop; works on
    batch and streaming DataFrames alike."""
    rows = (records.where(F.col("ux_end_time").isNotNull()
                          & ~classify.is_mpi_subtask(F.col("granted_pe"), F.col("pe_taskid")))
            .withColumn("job_class", classify.job_class(F.col("options"), F.col("slots"),
                                                         F.col("granted_pe")))
            .withColumn("end_hour", F.timestamp_seconds(F.col("ux_end_time") - F.pmod(F.col("ux_end_time"), F.lit(3600)))))
    return rows.groupBy("end_hour", "job_class").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("slots").cast("long")).alias("slots_total"))


def start_hourly_finished(spark: SparkSession, source_dir: str, output_dir: str,
                          checkpoint_dir: str, max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Start the hourly aggregation; every micro-batch overwrites `output_dir` with the result."""
    stream = accounting_stream(spark, source_dir, max_files_per_trigger)
    counts = hourly_finished(stream)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_dir)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # A query takes the session's settings as it starts and keeps its partition count from then on.
    session_partitions = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, min(int(session_partitions), STATE_PARTITIONS))
    try:
        return writer.start()
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, session_partitions)
