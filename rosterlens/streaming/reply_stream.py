"""Settling model attempts as they arrive, with at-least-once delivery.

A streaming aggregate keyed by (run_id, row_id) keeps what settling needs of
each pair's attempts, and when each of them first arrived. A pair is decided
by the batch that brings the last attempt its result depends on. Only that
batch writes it, into a folder of its own (overwritten on replay), so a
re-delivered reply or a stray later attempt never settles the pair again and
every pair is emitted exactly once across stops and restarts.

A second query appends every raw reply to an attempt log. At end of input,
``finish`` settles the pairs that never reached a decision from that log.
Per micro-batch the work is proportional to the batch, not to the history; the
state lies on the executors' disks, not in their memory.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from rosterlens.operators.enrichment import MAX_ATTEMPTS, decoded_attempts, settle, settled_results
from rosterlens.streaming.sinks import read_batches, trigger_options, write_batch_parquet

REPLY_SCHEMA = StructType([
    StructField("reply_id", LongType()), StructField("run_id", LongType()), StructField("row_id", LongType()),
    StructField("attempt", IntegerType()), StructField("http_status", IntegerType()),
    StructField("error_text", StringType()), StructField("content", StringType()),
    StructField("received_at", TimestampType()), StructField("latency_ms", IntegerType()),
])
OUTCOME_COLUMNS = ("run_id", "row_id", "attempts_used", "outcome", "skills", "persona", "confidence_score")
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def decided_pairs(replies: DataFrame) -> DataFrame:
    """Outcomes of the pairs that the current batch of a reply stream decides.

    A pair is decided once attempts 1..k have all arrived and k succeeded, or all
    allowed attempts arrived. Replies may arrive out of attempt order; an early
    success of a later attempt waits for the attempts before it, which decide first.
    """
    # Texts that no outcome column needs stay out of the state.
    attempts = (decoded_attempts(replies.withColumn("error_text", F.lit(None).cast("string")))
                .withColumn("raw_text", F.lit(None).cast("string"))
                .withColumn("d", F.col("d").withField("reasoning", F.lit(None).cast("string")))
                .withColumn("batch_time", F.current_timestamp()))
    arrived = {f"arrived_{k}": F.min(F.when(F.col("attempt") == k, F.col("batch_time"))) for k in range(1, MAX_ATTEMPTS + 1)}
    pairs = settled_results(attempts, extra=arrived | {
        "first_success": F.min(F.when(F.col("success"), F.col("attempt"))), "batch_time": F.max("batch_time")})
    needed = F.coalesce("first_success", F.lit(MAX_ATTEMPTS))
    awaited = [F.when(F.lit(k) <= needed, F.col(f"arrived_{k}")) for k in range(1, MAX_ATTEMPTS + 1)]
    complete = reduce(lambda n, time: n + time.isNotNull().cast("int"), awaited, F.lit(0)) == needed
    return pairs.where(complete & (F.greatest(*awaited) == F.col("batch_time"))).select(*OUTCOME_COLUMNS)


def run_reply_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                     files_per_batch: int = 1, available_now: bool = True, interval: str = "1 minute"):
    """Consume every landed reply file so far, then stop; or keep running every ``interval``.

    Returns the settling query (the attempt-log query runs alongside it).
    """
    def source():
        return (spark.readStream.schema(REPLY_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
                .option("recursiveFileLookup", "true").parquet(landing_dir))

    log = (source().writeStream.format("parquet").option("path", os.path.join(out_dir, "attempt_log"))
           .option("checkpointLocation", os.path.join(checkpoint_dir, "attempt_log"))
           .trigger(**trigger_options(available_now, interval)).start())

    emitted_root = os.path.join(out_dir, "settled")

    def commit(batch, batch_id):
        write_batch_parquet(batch, emitted_root, batch_id)

    store = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)  # a stream takes the settings it starts with
    try:
        main = (decided_pairs(source()).writeStream.outputMode("update").foreachBatch(commit)
                .option("checkpointLocation", os.path.join(checkpoint_dir, "settle"))
                .trigger(**trigger_options(available_now, interval)).start())
    finally:
        spark.conf.set(STATE_STORE, store)
    if available_now:
        main.awaitTermination()
        log.awaitTermination()
    return main


def _outcome_schema(spark):
    return settle(spark.createDataFrame([], REPLY_SCHEMA)).select(*OUTCOME_COLUMNS).schema


def finish(spark: SparkSession, out_dir: str):
    """At end of input: settle every pair not yet emitted with the replies that arrived."""
    attempts = spark.read.schema(REPLY_SCHEMA).parquet(os.path.join(out_dir, "attempt_log"))
    emitted = read_batches(spark, os.path.join(out_dir, "settled"), _outcome_schema(spark))
    pending = attempts.join(emitted.select("run_id", "row_id"), ["run_id", "row_id"], "left_anti")
    settle(pending).select(*OUTCOME_COLUMNS).write.mode("overwrite").parquet(os.path.join(out_dir, "settled_at_end"))


def settled_outcomes(spark: SparkSession, out_dir: str):
    schema = _outcome_schema(spark)
    return read_batches(spark, os.path.join(out_dir, "settled"), schema).unionByName(
        spark.read.schema(schema).parquet(os.path.join(out_dir, "settled_at_end")))
