"""Settling model attempts into one enrichment result per (run, profile row).

The recorded replies play the model backend: attempt k of a (run, row) is
answered by the reply recorded for attempt k. An attempt succeeds when the
reply has status 200 and its (fenced) text decodes as a JSON object with a
usable confidence. The result is the first success; attempts after it are
never made. With no success, the last attempt picks the fallback: Unknown for
text that does not decode, Error for everything else.

Settling is one aggregate keyed by (run_id, row_id) with partial aggregation.
Every aggregate used is insensitive to repeated identical rows (min/max,
min_by/max_by, bitwise OR over attempt bits), so replies captured twice need
no separate de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.replies import decode_reply, fenced_json, scale_confidence
from rosterlens.functions.text import strip_ws

MAX_ATTEMPTS = 3
UNKNOWN_REASON = "Failed to parse AI response"


def decoded_attempts(replies: DataFrame) -> DataFrame:
    """Each recorded reply with its trimmed text, JSON text, decoded fields and outcome."""
    trimmed = strip_ws(F.col("content"))
    with_text = replies.select("reply_id", "run_id", "row_id", "attempt", "http_status", "error_text",
                               "latency_ms", trimmed.alias("raw_text"))
    with_json = with_text.withColumn("json_text", fenced_json(F.col("raw_text")))
    d = with_json.withColumn("d", decode_reply(F.col("json_text")))
    is_200 = F.col("http_status") == 200
    success = is_200 & F.col("raw_text").isNotNull() & F.col("d.decoded") & F.col("d.raw_confidence").isNotNull()
    failure_kind = F.when(is_200 & F.col("raw_text").isNotNull() & ~F.col("d.json_ok"), F.lit("unknown")) \
        .otherwise(F.lit("error"))
    message = (F.when(F.col("http_status").isNull(),
                      F.coalesce(F.col("error_text"), F.lit("transport failure")))
               .when(~is_200, F.coalesce(F.col("error_text"), F.format_string("HTTP %d", F.col("http_status"))))
               .otherwise(F.coalesce(F.col("d.problem"), F.lit("unusable reply"))))
    category = (F.when(F.col("http_status").isNull(), F.lit("transport"))
                .when(F.col("http_status") == 429, F.lit("rate_limited"))
                .when(~is_200, F.lit("http_error"))
                .when(~F.coalesce(F.col("d.json_ok"), F.lit(False)), F.lit("undecodable"))
                .when(~success, F.lit("bad_object"))
                .otherwise(F.lit("ok")))
    return d.select("*", success.alias("success"), failure_kind.alias("failure_kind"),
                    F.concat(F.lit("Error: "), message).alias("error_reason"), category.alias("category"))


def extract_fenced_json(replies: DataFrame) -> DataFrame:
    distinct = replies.where(F.col("content").isNotNull()).select("reply_id", "content").dropDuplicates(["reply_id"])
    return distinct.select("reply_id", fenced_json(strip_ws(F.col("content"))).alias("json_text"))


def parse_responses(replies: DataFrame) -> DataFrame:
    texts = extract_fenced_json(replies)
    d = texts.select("reply_id", decode_reply(F.col("json_text")).alias("d"))
    ok = F.col("d.decoded")
    return d.select("reply_id", ok.alias("decoded"),
                    *[F.when(ok, F.col(f"d.{c}")).alias(c)
                      for c in ("skills", "persona", "raw_confidence", "reasoning")])


def scale_confidences(replies: DataFrame) -> DataFrame:
    parsed = parse_responses(replies).where(F.col("raw_confidence").isNotNull())
    return parsed.select("reply_id", scale_confidence(F.col("raw_confidence")).alias("confidence_score"))


def _attempt_bit(col):
    """1 << col, the bit that marks one attempt number."""
    return F.call_function("shiftleft", F.lit(1), col)


def settle(replies: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """One settled result per (run_id, row_id), with attempt bookkeeping.

    Columns: run_id, row_id, attempts_used, rate_limited, succeeded, outcome,
    skills, persona, confidence_score, reasoning, raw_text (trimmed text of the
    last attempt made when it had status 200), raw_response.
    """
    return settled_results(decoded_attempts(replies), max_attempts)


def settled_results(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS, extra: dict[str, Column] | None = None) -> DataFrame:
    """``settle`` for attempts already decoded; ``extra`` names more aggregates of each pair to return."""
    extra = extra or {}
    att = attempts.where((F.col("attempt") >= 1) & (F.col("attempt") <= max_attempts))
    ok_fields = F.struct(F.col("d.skills").alias("skills"), F.col("d.persona").alias("persona"),
                         F.col("d.raw_confidence").alias("raw_confidence"),
                         F.col("d.reasoning").alias("reasoning"), F.col("raw_text").alias("raw_text"))
    last_fields = F.struct(F.col("failure_kind").alias("kind"), F.col("error_reason").alias("reason"),
                           F.col("raw_text").alias("raw_text"), F.col("http_status").alias("status"))
    grouped = att.groupBy("run_id", "row_id").agg(
        F.min(F.when(F.col("success"), F.col("attempt"))).alias("first_ok"),
        F.bit_or(_attempt_bit(F.col("attempt"))).alias("recorded_mask"),
        F.bit_or(F.when(F.col("http_status") == 429, _attempt_bit(F.col("attempt"))).otherwise(F.lit(0)))
        .alias("limited_mask"),
        F.min_by(ok_fields, F.when(F.col("success"), F.col("attempt"))).alias("ok"),
        F.max_by(last_fields, F.col("attempt")).alias("last"),
        *[value.alias(name) for name, value in extra.items()],
    )
    made_mask = F.when(F.col("first_ok").isNull(), F.col("recorded_mask")).otherwise(
        F.col("recorded_mask").bitwiseAND(_attempt_bit(F.col("first_ok") + 1) - 1))
    succeeded = F.col("first_ok").isNotNull()
    invalid = F.col("ok.persona").isNull() | F.col("ok.skills").isNull()
    outcome = (F.when(succeeded & invalid, F.lit("invalid")).when(succeeded, F.lit("ok"))
               .when(F.col("last.kind") == "unknown", F.lit("unknown")).otherwise(F.lit("error")))
    fallback = ~succeeded
    empty = F.array().cast("array<string>")
    return grouped.select(
        "run_id", "row_id",
        F.bit_count(made_mask).cast("int").alias("attempts_used"),
        F.bit_count(F.col("limited_mask").bitwiseAND(made_mask)).cast("int").alias("rate_limited"),
        succeeded.alias("succeeded"),
        outcome.alias("outcome"),
        F.when(fallback, empty).otherwise(F.col("ok.skills")).alias("skills"),
        F.when(fallback, F.when(outcome == "unknown", F.lit("Unknown")).otherwise(F.lit("Error")))
        .otherwise(F.col("ok.persona")).alias("persona"),
        F.when(fallback, F.lit(0.0)).otherwise(scale_confidence(F.col("ok.raw_confidence"))).alias("confidence_score"),
        F.when(fallback, F.when(outcome == "unknown", F.lit(UNKNOWN_REASON)).otherwise(F.col("last.reason")))
        .otherwise(F.col("ok.reasoning")).alias("reasoning"),
        F.when(succeeded, F.col("ok.raw_text"))
        .when(F.col("last.status") == 200, F.col("last.raw_text")).alias("raw_text"),
        F.when(succeeded, F.col("ok.raw_text"))
        .when(outcome == "unknown", F.col("last.raw_text")).otherwise(F.lit("")).alias("raw_response"),
        *extra,
    )


def replay_enrichment_attempts(replies: DataFrame) -> DataFrame:
    return settle(replies).select("run_id", "row_id", "attempts_used", "outcome", "skills", "persona",
                                  "confidence_score", "reasoning")


def enrich_with_retry(replies: DataFrame) -> DataFrame:
    return settle(replies).select("run_id", "row_id", "attempts_used", "succeeded", "raw_text", "rate_limited")


def enrichment_fallback(replies: DataFrame) -> DataFrame:
    fb = settle(replies).where(F.col("outcome").isin("unknown", "error"))
    return fb.select("run_id", "row_id", F.col("outcome").alias("kind"), "persona", "skills",
                     "confidence_score", "reasoning", "raw_response")


def normalize_skills(settled: DataFrame) -> DataFrame:
    """Distinct (run, row, skill) with skills trimmed and lower-cased, blanks dropped."""
    ok = settled.where(F.col("outcome") == "ok")
    exploded = ok.select("run_id", "row_id", F.posexplode("skills").alias("pos", "raw"))
    cleaned = exploded.select("run_id", "row_id", "pos", F.lower(strip_ws(F.col("raw"))).alias("skill"))
    return (cleaned.where(F.col("skill") != "")
            .groupBy("run_id", "row_id", "skill").agg(F.min("pos").alias("pos")))


def reply_failure_breakdown(replies: DataFrame) -> DataFrame:
    att = decoded_attempts(replies.dropDuplicates(["reply_id"]))
    return (att.groupBy("run_id", "category")
            .agg(F.count(F.lit(1)).alias("attempts"), F.avg("latency_ms").alias("mean_latency_ms")))


def run_quality_report(replies: DataFrame, ledger: DataFrame) -> DataFrame:
    s = settle(replies)
    per_run = s.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("settled_rows"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in ("ok", "unknown", "error", "invalid")],
        F.count_if(F.col("attempts_used") > 1).alias("retried"),
        F.avg("attempts_used").alias("mean_attempts"),
        F.avg(F.when(F.col("outcome") == "ok", F.col("confidence_score"))).alias("mean_ok_confidence"))
    return (per_run.join(ledger.select("run_id", "model_name", "prompt_version"), "run_id", "left")
            .select("run_id", "model_name", "prompt_version", "settled_rows", "ok", "unknown", "error",
                    "invalid", "retried", "mean_attempts", "mean_ok_confidence"))
