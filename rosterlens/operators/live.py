"""Enrichment by calling a chat model, one client per partition.

The job sends each line's two chat messages to a backend and records every
attempt in the same shape as recorded replies (run, row, attempt, status,
error text, content, time, latency). Up to ``max_attempts`` attempts are made
per line, stopping at the first usable answer; attempts are ``retry_wait``
seconds apart, plus ``rate_limit_wait`` seconds after an HTTP 429, and
``pace`` seconds pass between lines. The number
of partitions bounds the number of concurrent calls.

Attempts are appended to the run's log every few lines. A job that is started
again reads the log first and asks only what it leaves open. The results come
from the same settle aggregate as replayed replies, so live and replayed
enrichment cannot disagree.
"""

from __future__ import annotations

import http.client
import json
import os
import sys
import time
import urllib.error
import urllib.request
from datetime import datetime, timezone

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from rosterlens.functions.replies import attempt_succeeds
from rosterlens.operators.attempts import latest_attempts, open_lines, read_attempt_log
from rosterlens.operators.enrichment import settle
from rosterlens.operators.ranking import global_rank
from rosterlens.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ATTEMPT_SCHEMA = StructType([
    StructField("reply_id", LongType()), StructField("run_id", LongType()), StructField("row_id", LongType()),
    StructField("attempt", IntegerType()), StructField("http_status", IntegerType()),
    StructField("error_text", StringType()), StructField("content", StringType()),
    StructField("received_at", TimestampType()), StructField("latency_ms", IntegerType()),
])


class HttpChatBackend:
    """A chat-completions endpoint over HTTP (OpenAI-style request and response bodies).

    The API key is read on the executor from the environment variable named
    by ``api_key_env``, so it never travels inside the job's closures.
    """

    def __init__(self, url: str, model: str, api_key_env: str | None = None, timeout: float = 60.0):
        self.url, self.model, self.api_key_env, self.timeout = url, model, api_key_env, timeout

    def complete(self, messages):
        headers = {"Content-Type": "application/json"}
        if self.api_key_env and os.environ.get(self.api_key_env):
            headers["Authorization"] = f"Bearer {os.environ[self.api_key_env]}"
        body = json.dumps({"model": self.model, "messages": messages}).encode("utf-8")
        request = urllib.request.Request(self.url, data=body, headers=headers, method="POST")
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                payload = json.loads(response.read().decode("utf-8"))
            return 200, payload["choices"][0]["message"]["content"], None
        except urllib.error.HTTPError as e:
            return e.code, None, f"HTTP {e.code}: {e.reason}"
        except (OSError, http.client.HTTPException, LookupError, TypeError, ValueError) as e:
            return None, None, f"{type(e).__name__}: {e}"


def call_with_retries(backend, run_id, row_id, messages, max_attempts=3, retry_wait=1.0,
                      rate_limit_wait=2.0, sleep=time.sleep, clock=time.time, made=0):
    """Attempt rows for one line, stopping at the first usable answer; ``made`` attempts were made before."""
    rows = []
    for attempt in range(made + 1, max_attempts + 1):
        started = clock()
        status, content, error = backend.complete(messages)
        finished = clock()
        rows.append((run_id, row_id, attempt, status, error, content,
                     datetime.fromtimestamp(finished, tz=timezone.utc).replace(tzinfo=None),
                     int(round((finished - started) * 1000))))
        if attempt_succeeds(status, content):
            break
        if attempt < max_attempts:
            sleep(retry_wait + (rate_limit_wait if status == 429 else 0.0))
    return rows


def enrichment_attempts(prompts: DataFrame, backend_factory, run_id: int, *, concurrency: int = 4,
                        max_attempts: int = 3, retry_wait: float = 1.0, rate_limit_wait: float = 2.0,
                        pace: float = 0.0) -> DataFrame:
    """Call the backend for every (row_id, messages, made) row; one output row per attempt.

    ``backend_factory`` is called once per partition on the executor and must
    return an object with ``complete(messages) -> (status, content, error)``.
    """
    def run_partition(batches):
        backend = backend_factory()
        for batch in batches:
            out = []
            for row_id, messages, made in zip(batch["row_id"], batch["messages"], batch["made"]):
                msgs = [{"role": m["role"], "content": m["content"]} for m in messages]
                out.extend(call_with_retries(backend, int(run_id), int(row_id), msgs, max_attempts,
                                             retry_wait, rate_limit_wait, made=int(made)))
                if pace:
                    time.sleep(pace)
            frame = pd.DataFrame(out, columns=[f.name for f in ATTEMPT_SCHEMA.fields[1:]])
            yield frame

    schema = StructType(ATTEMPT_SCHEMA.fields[1:])
    attempts = prompts.repartition(concurrency).mapInPandas(run_partition, schema)
    reply_id = F.xxhash64("run_id", "row_id", "attempt")
    return attempts.select(reply_id.alias("reply_id"), *schema.fieldNames())


def enrich_live(prompts: DataFrame, backend_factory, run_id: int, attempts_path: str, *, concurrency: int = 4,
                lines_per_commit: int = 25, max_attempts: int = 3, **options) -> DataFrame:
    """Ask the model for every line (row_id, messages) of the run and settle the answers into one result per line.

    Each of the ``concurrency`` tasks stores its attempts after about ``lines_per_commit`` lines. Started again
    with the same ``attempts_path``, the job asks nothing that is stored there: lines with a usable
    answer are done, others go on with their next attempt. Raises ConnectionError when the first
    lines get no response at all, so that an endpoint that is down replaces no stored persona.
    """
    spark = prompts.sparkSession

    def stored() -> DataFrame:
        return latest_attempts(read_attempt_log(spark, attempts_path, ATTEMPT_SCHEMA).where(F.col("run_id") == int(run_id)))

    waiting = materialize(global_rank(open_lines(prompts, stored(), max_attempts), [F.col("row_id")], "_k", True, "long"), "open-lines")
    lines = concurrency * lines_per_commit
    waves, heard = -(-waiting.count() // lines), False
    for wave in range(waves):
        part = waiting.where(F.col("_k").between(wave * lines + 1, (wave + 1) * lines))
        # With this committer a finished task's file stays when another task fails.
        (enrichment_attempts(part, backend_factory, run_id, concurrency=concurrency, max_attempts=max_attempts, **options)
         .write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(attempts_path))
        if not heard:
            asked = stored().agg(F.count("*").alias("all"), F.count("http_status").alias("heard")).first()
            heard = asked["heard"] > 0
            if asked["all"] and not heard:
                raise ConnectionError("the model endpoint answered no request; nothing was settled")
    return settle(stored())
