"""Profile ingest as a restartable stream over landed files.

Landed files are picked up whole, oldest first, and cleaned with exactly the
batch ingest rules. A micro-batch takes as many waiting files as fit its size:
a file that lands alone is a batch of its own, while a backlog of many small
files doesn't pay the fixed cost of a batch for each. Accepted lines and
rejects are appended through per-batch folders, so a restart resumes after the
last committed file and never repeats or loses a line. A file that lands late
is simply the next one the stream sees.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from rosterlens.operators import ingest as I
from rosterlens.streaming.sinks import read_batches, trigger_options, write_batch_json, write_batch_parquet

LANDED_SCHEMA = StructType([
    StructField("row_id", LongType()), StructField("line_no", LongType()),
    StructField("loaded_at", TimestampType()), StructField("member_name", StringType()),
    StructField("bio_or_comment", StringType()), StructField("last_active_date", StringType()),
])


def run_profile_ingest_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                              batch_bytes: int = 64 << 20, available_now: bool = True,
                              interval: str = "1 minute"):
    """Process every file landed so far, then stop (restart later to pick up new files).

    ``batch_bytes`` bounds the files of one micro-batch together; a larger file comes alone.
    """
    stream = (spark.readStream.schema(LANDED_SCHEMA).option("maxBytesPerTrigger", batch_bytes)
              .option("recursiveFileLookup", "true").parquet(landing_dir))

    def commit(batch, batch_id):
        write_batch_parquet(I.accepted_profiles(batch), os.path.join(out_dir, "accepted"), batch_id)
        write_batch_json(I.rejected_lines(batch), os.path.join(out_dir, "rejects"), batch_id)

    query = (stream.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint_dir)
             .trigger(**trigger_options(available_now, interval)).start())
    if available_now:
        query.awaitTermination()
    return query


def ingested_profiles(spark: SparkSession, out_dir: str):
    schema = I.accepted_profiles(spark.createDataFrame([], LANDED_SCHEMA)).schema
    return read_batches(spark, os.path.join(out_dir, "accepted"), schema)


def ingested_rejects(spark: SparkSession, out_dir: str):
    return spark.read.json(os.path.join(out_dir, "rejects"))
