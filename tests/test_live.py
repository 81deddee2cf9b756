"""Live enrichment with a scripted backend (replies are made up for the test)."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from rosterlens.functions.replies import fenced_text
from rosterlens.operators import live


class ScriptedBackend:
    """Answers by the bio: rate limit, then a fenced answer; garbage; or a transport failure."""

    def complete(self, messages):
        bio = messages[1]["content"]
        if "busy" in bio:
            self.calls = getattr(self, "calls", 0) + 1
            if self.calls == 1:
                return 429, None, "HTTP 429: Too Many Requests"
            return 200, '```json\n{"skills": ["Python"], "persona": "Mentor Material", "confidence_score": 90}\n```', None
        if "garbage" in bio:
            return 200, "I cannot answer that.", None
        return None, None, "URLError: unreachable"


def test_retry_fallbacks_and_settle(spark):
    prompts = spark.createDataFrame(
        [(1, [("system", "s"), ("user", "busy mentor")]), (2, [("user", "x"), ("user", "garbage")]),
         (3, [("system", "s"), ("user", "offline")])],
        "row_id long, messages array<struct<role:string,content:string>>")
    path = os.path.join(tempfile.mkdtemp(prefix="live-test-"), "attempts")
    waits = dict(retry_wait=0.0, rate_limit_wait=0.0, concurrency=1)
    got = {r.row_id: r for r in live.enrich_live(prompts, ScriptedBackend, 99, path, **waits).collect()}
    assert (got[1].outcome, got[1].attempts_used, got[1].rate_limited, got[1].confidence_score) == ("ok", 2, 1, 0.9)
    assert (got[2].outcome, got[2].attempts_used, got[2].persona) == ("unknown", 3, "Unknown")
    assert got[3].outcome == "error" and got[3].reasoning == "Error: URLError: unreachable"
    assert spark.read.parquet(path).where(F.col("row_id") == 1).count() == 2


def test_fence_twins_agree(spark):
    from rosterlens.functions.replies import fenced_json
    texts = ["x ```json {\"a\":1}``` y", "```\n[1]\n```", "```JSON\n{}\n```", "plain", "```json\n{} ", "a ``` b"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    jvm = [r[0] for r in df.select(fenced_json(F.col("t"))).collect()]
    assert jvm == [fenced_text(t) for t in texts]


def test_waits_follow_the_retry_policy():
    # Made-up backend answers: 429, 500, then a usable reply.
    answers = iter([(429, None, "HTTP 429"), (500, None, "HTTP 500"),
                    (200, '{"persona": "Passive", "confidence_score": 10}', None)])

    class Backend:
        def complete(self, messages):
            return next(answers)

    waits, ticks = [], iter(range(100))
    rows = live.call_with_retries(Backend(), 1, 2, [], max_attempts=3, retry_wait=1.0, rate_limit_wait=2.0,
                                  sleep=waits.append, clock=lambda: float(next(ticks)))
    assert [r[2] for r in rows] == [1, 2, 3] and [r[3] for r in rows] == [429, 500, 200]
    assert waits == [3.0, 1.0]
    assert [r[7] for r in rows] == [1000, 1000, 1000]


def test_endpoint_that_never_answers_settles_nothing(spark, tmp_path):
    import pytest
    from rosterlens.operators import live

    class Silent:
        def complete(self, messages):
            return None, None, "URLError: no route"

    prompts = spark.createDataFrame([(1, [("user", "x")])], "row_id long, messages array<struct<role:string,content:string>>")
    with pytest.raises(ConnectionError):
        live.enrich_live(prompts, Silent, 5, str(tmp_path / "attempts"), retry_wait=0.0)
