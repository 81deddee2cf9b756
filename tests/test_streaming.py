"""Streams stopped and restarted midway give the batch answer exactly once."""

from __future__ import annotations

import datetime as dt
import os
import tempfile


from rosterlens.operators import ingest as I
from rosterlens.streaming import ingest_stream, log_stream


def test_ingest_stream_restart(spark):
    root = tempfile.mkdtemp(prefix="ingest-stream-test-")
    landing, out, ckpt = (os.path.join(root, p) for p in ("landing", "out", "ckpt"))
    t = dt.datetime(2026, 1, 1)
    rows = [(i, i, t, n, b, d) for i, (n, b, d) in enumerate([
        ("ann", "bio", "2024-06-12"), (None, "bio", None), ("bo", "NA", "x"), ("  cy ", " c ", "1/2/69"),
        ("ann", "bio2", "Jan 7 2024"), ("dee", "d", "")])]
    df = spark.createDataFrame(rows, ingest_stream.LANDED_SCHEMA)
    df.where("row_id < 3").coalesce(1).write.parquet(os.path.join(landing, "f1"))
    ingest_stream.run_profile_ingest_stream(spark, landing, out, ckpt)
    # Restart with nothing new: no line is repeated.
    ingest_stream.run_profile_ingest_stream(spark, landing, out, ckpt)
    df.where("row_id >= 3").coalesce(1).write.parquet(os.path.join(landing, "f2"))
    ingest_stream.run_profile_ingest_stream(spark, landing, out, ckpt)
    got = ingest_stream.ingested_profiles(spark, out)
    exp = I.accepted_profiles(df)
    assert got.count() == 4
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0
    assert ingest_stream.ingested_rejects(spark, out).count() == 2


def test_many_small_files_share_a_batch(spark):
    root = tempfile.mkdtemp(prefix="ingest-backlog-test-")
    landing, out, ckpt = (os.path.join(root, p) for p in ("landing", "out", "ckpt"))
    df = spark.range(12).selectExpr("id AS row_id", "id AS line_no", "timestamp'2026-01-01' AS loaded_at",
                                    "'ann' AS member_name", "IF(id % 4 = 0, NULL, 'bio') AS bio_or_comment",
                                    "'2024-06-12' AS last_active_date")
    df.repartitionByRange(12, "row_id").write.parquet(landing)
    ingest_stream.run_profile_ingest_stream(spark, landing, out, ckpt)
    assert os.listdir(os.path.join(out, "accepted")) == ["batch_id=000000000000"]
    # Batches too small for two files take them one by one, with the same rows.
    single = os.path.join(root, "single")
    ingest_stream.run_profile_ingest_stream(spark, landing, single, os.path.join(root, "ckpt-single"), batch_bytes=1000)
    assert len(os.listdir(os.path.join(single, "accepted"))) > 5
    for folder in (out, single):
        assert sorted(r.row_id for r in ingest_stream.ingested_profiles(spark, folder).collect()) == [i for i in range(12) if i % 4]
        assert ingest_stream.ingested_rejects(spark, folder).count() == 3


def test_log_counts_with_late_rows(spark):
    root = tempfile.mkdtemp(prefix="log-stream-test-")
    landing, result, ckpt = (os.path.join(root, p) for p in ("landing", "result", "ckpt"))
    h = dt.datetime(2026, 3, 1, 10, 5)
    rows = [(1, 1, "a", "ingestion", "success", None, h), (2, 1, "a", "enrichment", "error", "e", h),
            (3, None, None, "ingestion", "error", "e", h + dt.timedelta(hours=2))]
    late = [(4, 2, "b", "enrichment", "error", "e", h + dt.timedelta(minutes=30))]
    spark.createDataFrame(rows, log_stream.LOG_SCHEMA).write.parquet(os.path.join(landing, "w1"))
    log_stream.run_log_error_stream(spark, landing, result, ckpt)
    spark.createDataFrame(late, log_stream.LOG_SCHEMA).write.parquet(os.path.join(landing, "w2"))
    log_stream.run_log_error_stream(spark, landing, result, ckpt)
    got = {(r.window_start.hour, r.processing_stage): (r.total, r.errors)
           for r in spark.read.parquet(result).collect()}
    assert got == {(10, "ingestion"): (1, 0), (10, "enrichment"): (2, 2), (12, "ingestion"): (1, 1)}


def test_reply_stream_out_of_order_and_redelivered(spark):
    from rosterlens.operators.enrichment import settle
    from rosterlens.streaming import reply_stream
    root = tempfile.mkdtemp(prefix="reply-stream-test-")
    landing, out, ckpt = (os.path.join(root, p) for p in ("landing", "out", "ckpt"))
    t = dt.datetime(2026, 5, 1)
    # Made-up replies: pair 1 succeeds on attempt 2 but attempt 2 arrives first;
    # pair 2 fails three times, last with HTTP 500; pair 3 has one failed attempt.
    good = '{"skills": ["r"], "persona": "Passive", "confidence_score": 40}'
    wave1 = [(10, 1, 1, 2, 200, None, good, t, 5), (20, 1, 2, 1, 500, "boom", None, t, 5),
             (30, 1, 3, 1, None, "timeout", None, t, 5)]
    wave2 = [(11, 1, 1, 1, 429, "slow down", None, t, 5), (10, 1, 1, 2, 200, None, good, t, 5),
             (21, 1, 2, 2, 200, None, "nope", t, 5), (22, 1, 2, 3, 500, "boom", None, t, 5),
             (21, 1, 2, 2, 200, None, "nope", t, 5)]
    df1 = spark.createDataFrame(wave1, reply_stream.REPLY_SCHEMA)
    df2 = spark.createDataFrame(wave2, reply_stream.REPLY_SCHEMA)
    df1.coalesce(1).write.parquet(os.path.join(landing, "w1"))
    reply_stream.run_reply_stream(spark, landing, out, ckpt)
    df2.coalesce(1).write.parquet(os.path.join(landing, "w2"))
    reply_stream.run_reply_stream(spark, landing, out, ckpt)
    reply_stream.finish(spark, out)
    got = reply_stream.settled_outcomes(spark, out)
    exp = settle(df1.unionByName(df2)).select(*reply_stream.OUTCOME_COLUMNS)
    assert got.count() == 3
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0
    assert {r.row_id: (r.attempts_used, r.outcome) for r in got.collect()} == {
        1: (2, "ok"), 2: (3, "error"), 3: (1, "error")}


def test_reply_stream_keeps_pairs_in_a_native_aggregate_on_disk(spark):
    from rosterlens.streaming import reply_stream
    root = tempfile.mkdtemp(prefix="reply-state-test-")
    landing, out, ckpt = (os.path.join(root, p) for p in ("landing", "out", "ckpt"))
    t = dt.datetime(2026, 5, 1)
    # Made-up replies: the pair is decided in the first wave, a copy and a stray attempt come in the second.
    good = '{"skills": ["r"], "persona": "Passive", "confidence_score": 40}'
    waves = [[(1, 1, 1, 1, 200, None, good, t, 5)],
             [(1, 1, 1, 1, 200, None, good, t, 5), (2, 1, 1, 2, 500, "boom", None, t, 5)]]
    for number, wave in enumerate(waves):
        (spark.createDataFrame(wave, reply_stream.REPLY_SCHEMA).coalesce(1)
         .write.parquet(os.path.join(landing, f"w{number}")))
        query = reply_stream.run_reply_stream(spark, landing, out, ckpt)
        state = next(p for p in reversed(query.recentProgress) if p.numInputRows).stateOperators[0]
        assert state.operatorName == "stateStoreSave" and any("rocksdb" in name for name in state.customMetrics)
    reply_stream.finish(spark, out)
    assert [(r.row_id, r.attempts_used) for r in reply_stream.settled_outcomes(spark, out).collect()] == [(1, 1)]
