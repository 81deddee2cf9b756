"""The model calls behind settled results: which were made, what they cost, and what a restart still has to ask."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.operators.enrichment import MAX_ATTEMPTS, decoded_attempts


def line_calls(replies: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per (run_id, row_id) the calls that were made, in order, as an array of structs.

    Calls end with the first usable answer or after ``max_attempts``. Replies recorded
    twice under one reply_id are one call; equal attempt numbers follow reply_id.
    """
    call = F.struct("attempt", "reply_id", "success", "http_status", "latency_ms")
    attempts = decoded_attempts(replies).where(F.col("attempt").between(1, max_attempts))
    calls = attempts.groupBy("run_id", "row_id").agg(F.slice(F.sort_array(F.collect_set(call)), 1, max_attempts).alias("calls"))
    until = F.array_position("calls.success", F.lit(True)).cast("int")
    return calls.withColumn("calls", F.when(until > 0, F.slice("calls", F.lit(1), until)).otherwise(F.col("calls")))


def calls_made(replies: DataFrame) -> DataFrame:
    """The rows of ``replies`` that are calls really made, each once."""
    made = line_calls(replies).select(F.explode("calls.reply_id").alias("reply_id"))
    return replies.join(made, "reply_id", "left_semi").dropDuplicates(["reply_id"]).select(*replies.columns)


def enrichment_budget(replies: DataFrame, delay: float = 1.0, concurrency: int = 8, retry_wait: float = 1.0,
                      rate_limit_wait: float = 2.0) -> DataFrame:
    """Per run the calls, retries and time that asking a live model the same again would take.

    A line takes the latency of its calls, ``retry_wait`` seconds between two of them and ``rate_limit_wait``
    after each HTTP 429. ``delay`` seconds pass between two lines. wall_seconds is the least time for
    ``concurrency`` lines at once: an even share of the whole, or the longest line.
    """
    latency = F.aggregate("calls.latency_ms", F.lit(0).cast("long"), lambda total, ms: total + ms) / 1000.0
    lines = line_calls(replies).select(
        "run_id", F.size("calls").cast("long").alias("calls"), latency.alias("latency"),
        F.size(F.filter("calls", lambda call: call["http_status"] == 429)).cast("long").alias("limited"))
    seconds = F.col("latency") + retry_wait * (F.col("calls") - 1) + rate_limit_wait * F.col("limited")
    runs = lines.withColumn("seconds", seconds).groupBy("run_id").agg(
        F.count("*").alias("lines"), F.sum("calls").alias("calls"), F.sum("limited").alias("rate_limited"),
        F.sum("seconds").alias("busy"), F.max("seconds").alias("longest"))
    serial = F.col("busy") + delay * (F.col("lines") - 1)
    return runs.select("run_id", "lines", "calls", (F.col("calls") - F.col("lines")).alias("retries"), "rate_limited",
                       serial.alias("serial_seconds"), F.greatest(serial / concurrency, "longest").alias("wall_seconds"))


def read_attempt_log(spark: SparkSession, path: str, schema) -> DataFrame:
    """The attempts stored under ``path`` so far, none if nothing was."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_attempts(log: DataFrame) -> DataFrame:
    """One row per run, line and attempt number; where an attempt was made again, its last answer."""
    rest = [c for c in log.columns if c not in ("run_id", "row_id", "attempt")]
    return (log.groupBy("run_id", "row_id", "attempt").agg(F.max_by(F.struct(*rest), "received_at").alias("_answer"))
            .select("run_id", "row_id", "attempt", "_answer.*").select(*log.columns))


def open_lines(prompts: DataFrame, log: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """The ``prompts`` (row_id, ...) that the stored attempts leave open, with made: how many attempts count.

    A line is done with a usable answer, or after ``max_attempts`` that the model replied to. Attempts
    that never reached it cost nothing and don't count.
    """
    lines = decoded_attempts(log).groupBy("row_id").agg(
        F.max("success").alias("done"), F.count("http_status").cast("int").alias("made"))
    return (prompts.join(lines, "row_id", "left").withColumn("made", F.coalesce("made", F.lit(0)))
            .where(~F.coalesce("done", F.lit(False)) & (F.col("made") < max_attempts)).select(*prompts.columns, "made"))
