"""Whole runs into a published store: the first one, stopped ones, and later ones that only add layers."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from rosterlens.operators.enrichment import normalize_skills, settle
from rosterlens.operators.ingest import accepted_profiles
from rosterlens.plans import store_runs as R
from rosterlens.sources import snapshots
from rosterlens.sources.tables import Tables
from tests.conftest import spark_rows

LINES = "row_id long, member_name string, bio_or_comment string, last_active_date string"
REPLIES = ("reply_id long, run_id long, row_id long, attempt int, http_status int, error_text string, content string, "
           "received_at timestamp, latency_ms int")
PROMPTS = [("v1.0", "You read profiles.", "Profile: {bio}")]


def answer(skills: str, persona: str = "Passive") -> str:
    return f'{{"skills": [{skills}], "persona": "{persona}", "confidence_score": 70}}'


@pytest.fixture(scope="module")
def prompts(spark):
    return spark.createDataFrame(PROMPTS, "prompt_version string, system_context string, enrichment_prompt string")


# Profile lines and replies made up for these tests.
@pytest.fixture(scope="module")
def first_lines(spark):
    return spark.createDataFrame([(1, "ann lee", "writes python", "2024-01-05"), (2, "Bo", "sings", None), (3, None, "x", None),
                                  (4, "ANN LEE", "now teaches", "bad"), (5, "cy", "silent", "2024-02-02"), (6, "Di", "odd", None)], LINES)


@pytest.fixture(scope="module")
def later_lines(spark):
    return spark.createDataFrame([(7, "Bo", "dances", "2025-01-01"), (8, "Eve", "new here", None), (9, "Bo", "rests", None)], LINES)


@pytest.fixture(scope="module")
def replies(spark):
    at = dt.datetime(2026, 1, 1)
    texts = {1: answer('"Python", "sql"'), 2: "no json", 4: answer('"python"', "Mentor Material"), 6: '{"persona": null}',
             7: answer('"dance"'), 8: answer('"SQL"'), 9: answer("")}
    return spark.createDataFrame([(k, 1, k, 1, 200, None, text, at, 10) for k, text in texts.items()]
                                 + [(40, 0, 4, 1, 200, None, answer('"old"'), at, 10)], REPLIES)


def state(spark, store_dir):
    """All tables of the newest snapshot as comparable rows."""
    return {name: spark_rows(table) for name, table in snapshots.open_store(spark, store_dir).items()}


def test_first_run_equals_plain_python(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    settled, skills, names = {}, defaultdict(set), {}
    for r in settle(tables.model_replies).collect():
        if r["run_id"] >= settled.get(r["row_id"], {"run_id": 0})["run_id"]:
            settled[r["row_id"]] = r.asDict()
    for r in normalize_skills(settle(tables.model_replies)).collect():
        if settled[r["row_id"]]["run_id"] == r["run_id"]:
            skills[r["row_id"]].add(r["skill"])
    for r in sorted(accepted_profiles(tables.profile_rows).collect(), key=lambda r: r["row_id"]):
        names.setdefault(r["member_name"], []).append(r)
    expected = []
    for k, (name, lines) in enumerate(names.items(), 1):
        kept = [settled[r["row_id"]] for r in lines if r["row_id"] in settled and settled[r["row_id"]]["outcome"] != "invalid"]
        expected.append((k, name, lines[-1]["last_active_date"], kept[-1]["persona"] if kept else None,
                         kept[-1]["confidence_score"] if kept else None, len(kept),
                         sorted(set().union(*(skills[r["row_id"]] for r in kept)))))
    found = R.new_store_first_run(spark, odd_dir)
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_run_without_a_store_creates_one_and_closes_the_ledger(spark, tmp_path, first_lines, prompts, replies):
    store_dir = str(tmp_path)
    assert R.enrich_store(spark, store_dir, first_lines, prompts, R.RecordedModel(replies)) == 1
    store = snapshots.open_store(spark, store_dir)
    members = {r["member_name"]: (r["member_id"], r["persona_type"], r["persona_rows"], r["skills"])
               for r in R.enriched_members(store).collect()}
    assert members == {"Ann Lee": (1, "Mentor Material", 2, ["python", "sql"]), "Bo": (2, "Unknown", 1, []),
                       "Cy": (3, None, 0, []), "Di": (4, None, 0, [])}
    ledger = store["run_ledger"].collect()
    assert [(r["run_id"], r["status"], r["notes"]) for r in ledger] == [(1, "completed", "Enriched: 3, Failed: 1")]
    assert store["processing_log"].count() == 8
    rejects = spark.read.json(os.path.join(store_dir, "load-2", "rejects.json")).collect()
    assert [(r["row_index"], r["error"]) for r in rejects] == [(3, "Missing member name")]


def test_unreachable_model_leaves_members_and_opens_no_run(spark, tmp_path, first_lines, later_lines, prompts, replies):
    class Silent:
        def complete(self, messages):
            return None, None, "URLError: no route"

    store_dir = str(tmp_path)
    assert R.enrich_store(spark, store_dir, first_lines, prompts, R.LiveModel(Silent)) is None
    store = snapshots.open_store(spark, store_dir)
    assert (store["member_roster"].count(), store["run_ledger"].count()) == (4, 0)
    assert R.enrich_store(spark, store_dir, first_lines.union(later_lines), prompts, R.RecordedModel(replies)) == 1
    assert snapshots.open_store(spark, store_dir)["member_roster"].count() == 5


@pytest.mark.parametrize("failing", ["skill_catalog", "persona_history", "run_ledger"])
def test_stopped_run_is_finished_by_the_next_call(spark, tmp_path, monkeypatch, first_lines, later_lines, prompts, replies, failing):
    write_layer, whole, stopped = R.write_layer, str(tmp_path / "whole"), str(tmp_path / "stopped")
    R.enrich_store(spark, whole, first_lines, prompts, R.RecordedModel(replies))

    def stop_at(rows, store_dir, folder, name, resume=False):
        if name == failing and folder == "run-1":
            raise OSError("stopped")
        return write_layer(rows, store_dir, folder, name, resume)

    monkeypatch.setattr(R, "write_layer", stop_at)
    with pytest.raises(OSError):
        R.enrich_store(spark, stopped, first_lines, prompts, R.RecordedModel(replies))
    seen = snapshots.open_store(spark, stopped)
    assert seen["persona_history"].isEmpty() and [r["status"] for r in seen["run_ledger"].collect()] == ["in_progress"]
    monkeypatch.setattr(R, "write_layer", write_layer)
    # The next call brings other lines; the claimed ones go first.
    assert R.enrich_store(spark, stopped, later_lines, prompts, R.RecordedModel(replies)) == 1
    assert state(spark, stopped) == state(spark, whole)


def test_live_answers_are_stored_and_never_asked_again(spark, tmp_path, first_lines, prompts):
    asked = tmp_path / "asked"
    asked.mkdir()
    broken = tmp_path / "broken"
    broken.touch()

    class Flaky:
        """Notes every question; the job dies at one line while the file ``broken`` is there."""

        def complete(self, messages):
            bio = messages[-1]["content"]
            if "silent" in bio and broken.exists():
                raise RuntimeError("the worker is lost")
            with open(asked / f"{abs(hash(bio))}-{os.getpid()}-{len(os.listdir(asked))}", "w") as note:
                note.write(bio)
            return 200, answer('"python"'), None

    model = R.LiveModel(Flaky, "chat", concurrency=1, lines_per_commit=1, retry_wait=0.0, rate_limit_wait=0.0)
    with pytest.raises(Exception, match="the worker is lost"):
        R.enrich_store(spark, str(tmp_path / "store"), first_lines, prompts, model)
    broken.unlink()
    assert R.enrich_store(spark, str(tmp_path / "store"), first_lines, prompts, model) == 1
    questions = [note.read_text() for note in asked.iterdir() if "Profile" in note.read_text()]
    assert len(questions) == len(set(questions)) == 5
    store = snapshots.open_store(spark, str(tmp_path / "store"))
    assert store["persona_history"].count() == 5 and store["run_ledger"].first()["model_name"] == "chat"
