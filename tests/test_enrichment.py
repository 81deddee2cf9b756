"""Settling recorded model replies, checked against a direct, row-by-row reading of the rules."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from rosterlens.functions.replies import decode_one, fenced_json, fenced_text
from rosterlens.operators import enrichment as E

REPLY_SCHEMA = ("reply_id long, run_id long, row_id long, attempt int, http_status int, error_text string, "
                "content string, received_at timestamp, latency_ms int")
T0 = dt.datetime(2026, 1, 1)


def replies(spark, rows):
    full = [(i, r[0], r[1], r[2], r[3], r[4], r[5], T0, 100) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, REPLY_SCHEMA)


def brute_settle(attempts):
    """The documented rules applied attempt by attempt (attempts sorted, deduplicated)."""
    last = None
    for n, (status, error, content) in enumerate(attempts[:3], start=1):
        if status == 200 and content is not None:
            ok, is_obj, skills, persona, conf, reasoning, _ = decode_one(FENCED.get(content, content))
            if is_obj and conf is not None:
                outcome = "ok" if persona is not None and skills is not None else "invalid"
                return n, outcome, skills, persona, min(1.0, max(0.0, conf / 100.0))
            last = "unknown" if not ok else "error"
        else:
            last = "error"
    fallback = "Unknown" if last == "unknown" else "Error"
    return min(len(attempts), 3), last, [], fallback, 0.0


# Made-up model replies for the test: valid, fenced, malformed and odd shapes.
GOOD = '{"skills": ["SQL", " python "], "persona": "Mentor Material", "confidence_score": 85, "reasoning": "r"}'
# The JSON text that each fenced reply holds.
FENCED = {
    "```json\n" + GOOD + "\n```": GOOD,
    "```\n" + GOOD + "\n```": GOOD,
    "Here:\n```json\n" + GOOD: GOOD,
    "```JSON\n" + GOOD + "\n```": "JSON\n" + GOOD,
}
SHAPES = [
    GOOD, "```json\n" + GOOD + "\n```", "```\n" + GOOD + "\n```", "Here:\n```json\n" + GOOD,
    "```JSON\n" + GOOD + "\n```", "{}", '{"confidence_score": "85"}', '{"confidence_score": 140}',
    '{"confidence_score": -5}', '{"confidence_score": 0.85}', "[1]", '{"confidence_score": null}',
    '{"confidence_score": "high"}', '{"confidence_score": NaN}', '{"confidence_score": true}',
    "not json", "{'skills': []}", '{"a": 1} trailing', "", '{"persona": null}', '{"skills": "python"}',
    '{"skills": [1, 2]}', '{"persona": "P", "persona": "Q"}', '{"skills": [" SQL ", "sql", ""]}',
]


def test_fence_readers_agree_with_written_answers(spark):
    more = {"```json{}```": "{}", "``````": "", "a ```b``` c ```json d": "d", " plain ": "plain", "```": ""}
    for reply, inner in {**FENCED, **more}.items():
        assert fenced_text(reply) == inner
    rows = spark.createDataFrame(list({**FENCED, **more}.items()), "reply string, inner string")
    assert all(row[0] == row[1] for row in rows.select(fenced_json(F.trim("reply")), "inner").collect())


def test_half_an_emoji_does_not_stop_the_job(spark):
    """Made-up reply whose emoji escape was cut in half."""
    cut = '{"skills": ["a\\ud83d"], "persona": "P", "confidence_score": 50, "reasoning": "\\ud83d"}'
    got = {r.row_id: r for r in E.settle(replies(spark, [(1, 1, 1, 200, None, cut), (1, 2, 1, 200, None, GOOD)])).collect()}
    assert (got[1].reasoning, got[1].skills, got[2].outcome) == ("\ufffd", ["a\ufffd"], "ok")


def test_response_shapes(spark):
    rows = [(1, i, 1, 200, None, s) for i, s in enumerate(SHAPES)]
    got = {r.row_id: r for r in E.settle(replies(spark, rows)).collect()}
    assert got[0].outcome == "ok" and got[0].confidence_score == 0.85 and got[0].persona == "Mentor Material"
    assert got[1].outcome == got[2].outcome == got[3].outcome == "ok"
    assert got[4].outcome == "unknown" and got[4].reasoning == "Failed to parse AI response"
    assert (got[5].skills, got[5].persona, got[5].confidence_score, got[5].reasoning) == ([], "Unknown", 0.0, "")
    assert [got[i].confidence_score for i in (6, 7, 8, 9)] == [0.85, 1.0, 0.0, 0.0085]
    for i in (10, 11, 12, 13, 14):
        assert got[i].outcome == "error" and got[i].persona == "Error" and got[i].reasoning.startswith("Error: ")
    for i in (15, 16, 17, 18):
        assert got[i].outcome == "unknown" and got[i].persona == "Unknown"
    assert got[19].outcome == "invalid" and got[20].outcome == "invalid" and got[21].outcome == "invalid"
    assert got[22].persona == "Q"
    skills = E.normalize_skills(E.settle(replies(spark, rows))).where(F.col("row_id") == 23).collect()
    assert [r.skill for r in skills] == ["sql"]


def test_retry_then_success(spark):
    rows = [(1, 7, 1, 429, "rate limited", None), (1, 7, 2, 200, None, "oops"), (1, 7, 3, 200, None, GOOD),
            (1, 8, 1, 200, None, GOOD), (1, 8, 2, 200, None, "never asked"),
            (1, 9, 1, None, "timeout", None), (1, 9, 2, 500, "boom", None), (1, 9, 3, 200, None, "nope"),
            (1, 9, 3, 200, None, "nope")]
    got = {r.row_id: r for r in E.settle(replies(spark, rows)).collect()}
    assert (got[7].attempts_used, got[7].outcome, got[7].rate_limited) == (3, "ok", 1)
    assert (got[8].attempts_used, got[8].raw_text) == (1, GOOD)
    assert (got[9].attempts_used, got[9].outcome, got[9].raw_response) == (3, "unknown", "nope")


def test_matches_rules_on_generated_replies(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for row in range(400):
        n = rng.randint(1, 3)
        attempts = []
        for k in range(1, n + 1):
            status = rng.choice([200, 200, 200, 429, 500, None])
            content = rng.choice(SHAPES) if status == 200 else None
            attempts.append((status, None if status == 200 else "failure", content))
            rows.append((3, row, k, status, attempts[-1][1], content))
            if rng.random() < 0.1:
                rows.append(rows[-1])
        expected[row] = brute_settle(attempts)
    df = replies(spark, rows)
    # Repeated capture keeps the reply_id: copy ids of duplicated rows.
    df = df.withColumn("reply_id", F.dense_rank().over(Window.orderBy("run_id", "row_id", "attempt")).cast("long"))
    got = {r.row_id: r for r in E.settle(df).collect()}
    for row, (used, outcome, skills, persona, conf) in expected.items():
        r = got[row]
        assert (r.attempts_used, r.outcome) == (used, outcome), row
        if outcome in ("ok", "unknown", "error"):
            assert r.persona == persona and r.skills == skills and math.isclose(r.confidence_score, conf)
