"""Hourly error counts per processing stage over the audit log as a stream.

A windowed count with no watermark: rows that arrive late still land in
their hour, and the state is one counter pair per (hour, stage), which grows
with the time span covered, not with the number of rows. Each micro-batch
replaces the result table with the complete counts (complete output mode),
and the checkpoint restores the counters after a restart.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from rosterlens.streaming.sinks import trigger_options

LOG_SCHEMA = StructType([
    StructField("log_id", LongType()), StructField("member_id", LongType()),
    StructField("member_name", StringType()), StructField("processing_stage", StringType()),
    StructField("status", StringType()), StructField("error_message", StringType()),
    StructField("logged_at", TimestampType()),
])


def run_log_error_stream(spark: SparkSession, landing_dir: str, result_path: str, checkpoint_dir: str,
                         files_per_batch: int = 1, available_now: bool = True, interval: str = "1 minute"):
    stream = (spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").parquet(landing_dir))
    counts = (stream.groupBy(F.window("logged_at", "1 hour").alias("w"), "processing_stage")
              .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("status") == "error").alias("errors")))

    def commit(batch, batch_id):
        (batch.select(F.col("w.start").alias("window_start"), "processing_stage", "total", "errors")
         .write.mode("overwrite").parquet(result_path))

    query = (counts.writeStream.outputMode("complete").foreachBatch(commit)
             .option("checkpointLocation", checkpoint_dir).trigger(**trigger_options(available_now, interval)).start())
    if available_now:
        query.awaitTermination()
    return query
