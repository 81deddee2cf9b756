"""Repair, rollback, erasure, spellings, assignments and call budgets against plain Python on the odd tables and small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from rosterlens.functions.replies import attempt_succeeds
from rosterlens.operators import assignment, attempts, profiles, spellings, upkeep
from rosterlens.operators.enrichment import enrich_with_retry, replay_enrichment_attempts
from rosterlens.operators.ingest import accepted_profiles, normalize_names
from rosterlens.plans import upkeep_jobs as U
from rosterlens.sources import snapshots
from rosterlens.sources.tables import Tables
from tests.conftest import spark_rows


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return Tables(spark, odd_dir)


def rows(df):
    return [row.asDict() for row in df.collect()]


def flags(history, changed=None):
    """persona_id: is_current, with the newest row alone current for the members ``changed`` (all, if None)."""
    newest = defaultdict(int)
    for row in history:
        newest[row["member_id"]] = max(newest[row["member_id"]], row["persona_id"])
    return {row["persona_id"]: row["persona_id"] == newest[row["member_id"]]
            if changed is None or row["member_id"] in changed else row["is_current"] for row in history}


def unchanged(found, stored):
    """Whether the rows found have all values of the stored ones, the flag aside."""
    return spark_rows(found.drop("is_current").exceptAll(stored.drop("is_current").select(*found.drop("is_current").columns))) == []


def test_repair_leaves_one_current_row_and_loses_none(spark, odd_dir, tables, tmp_path):
    members = {row["member_id"] for row in rows(tables.member_roster)}
    skills = {row["skill_id"] for row in rows(tables.skill_catalog)}
    history, links = rows(tables.persona_history), rows(tables.member_skill_links)
    repaired = U.repair_persona_history(spark, odd_dir, str(tmp_path))
    assert repaired.columns == tables.persona_history.columns and unchanged(repaired, tables.persona_history)
    assert {r["persona_id"]: r["is_current"] for r in rows(repaired)} == flags([r for r in history if r["member_id"] in members])
    aside = rows(spark.read.parquet(str(tmp_path / "set_aside_personas.parquet")))
    assert sorted(r["persona_id"] for r in aside) == sorted(r["persona_id"] for r in history if r["member_id"] not in members)
    kept = spark.read.parquet(str(tmp_path / "member_skill_links.parquet"))
    assert spark_rows(kept) == spark_rows(spark.createDataFrame(
        [tuple(r.values()) for r in links if r["member_id"] in members and r["skill_id"] in skills], tables.member_skill_links.schema))
    assert kept.count() + spark.read.parquet(str(tmp_path / "set_aside_links.parquet")).count() == len(links)
    again = upkeep.repair_history(tables.member_roster, repaired, kept, tables.skill_catalog)
    assert spark_rows(again["persona_history"]) == spark_rows(repaired)
    assert again["set_aside_personas"].isEmpty() and again["set_aside_links"].isEmpty()


@pytest.mark.parametrize("run_id", [20, 7, 999])
def test_rollback_takes_out_one_run(spark, odd_dir, tables, tmp_path, run_id):
    history = rows(tables.persona_history)
    lost = {r["member_id"] for r in history if r["enrichment_version"] == run_id}
    remaining = U.roll_back_run(spark, odd_dir, run_id, str(tmp_path))
    assert unchanged(remaining, tables.persona_history)
    assert {r["persona_id"]: r["is_current"] for r in rows(remaining)} == flags(
        [r for r in history if r["enrichment_version"] != run_id], lost)
    parts = {name: spark.read.parquet(str(tmp_path / f"{name}.parquet")) for name in
             ("removed_personas", "member_skill_links", "removed_links", "run_ledger")}
    assert remaining.count() + parts["removed_personas"].count() == len(history)
    assert spark_rows(parts["member_skill_links"].union(parts["removed_links"])) == spark_rows(tables.member_skill_links)
    assert {r["run_id"] for r in rows(parts["run_ledger"]) if r["status"] == "rolled_back"} == ({run_id} if run_id < 31 else set())


def test_snapshot_holds_completed_runs_only(spark, odd_dir, tables, tmp_path):
    completed = {r["run_id"] for r in rows(tables.run_ledger) if r["status"] == "completed"}
    history = rows(tables.persona_history)
    report = {r["table_name"]: r for r in rows(U.publish_store_snapshot(spark, odd_dir, str(tmp_path)))}
    store = snapshots.open_store(spark, str(tmp_path))
    lost = {r["member_id"] for r in history if r["enrichment_version"] not in completed}
    assert lost and {r["persona_id"]: r["is_current"] for r in rows(store["persona_history"])} == flags(
        [r for r in history if r["enrichment_version"] in completed], lost)
    for name, table in store.items():
        assert report[name]["run_id"] == max(completed)
        assert report[name]["row_count"] == table.count() == getattr(tables, name).count() - report[name]["withheld"]
        assert report[name]["withheld"] == 0 or name in ("persona_history", "member_skill_links")


def test_readers_keep_the_last_snapshot_while_one_is_written(spark, odd_dir, tmp_path, monkeypatch):
    store_dir = str(tmp_path)
    U.publish_store_snapshot(spark, odd_dir, store_dir)
    before, write_layer = snapshots.newest_snapshot(spark, store_dir), U.write_layer
    for failing in snapshots.STORE_SCHEMAS:
        def stop_at(table, store_dir, folder, name, failing=failing):
            if name == failing:
                raise OSError("stopped")
            return write_layer(table, store_dir, folder, name)
        monkeypatch.setattr(U, "write_layer", stop_at)
        with pytest.raises(OSError):
            U.publish_store_snapshot(spark, odd_dir, store_dir)
        assert snapshots.newest_snapshot(spark, store_dir) == before
    monkeypatch.setattr(U, "write_layer", write_layer)
    U.publish_store_snapshot(spark, odd_dir, store_dir)
    assert snapshots.newest_snapshot(spark, store_dir).version == before.version + 1
    with pytest.raises(FileNotFoundError):
        snapshots.open_store(spark, str(tmp_path / "nothing"))


def test_erasure_reaches_every_table(spark, odd_dir, tables, tmp_path):
    cut, seen = dt.date(2026, 12, 31) - dt.timedelta(days=1825), {}
    roster = rows(tables.member_roster)
    for r in roster + rows(accepted_profiles(tables.profile_rows)):
        if r["last_active_date"]:
            seen[r["member_name"]] = max(seen.get(r["member_name"], dt.date.min), r["last_active_date"])
    due = {name for name, day in seen.items() if day < cut}
    ids = {r["member_id"] for r in roster if r["member_name"] in due}
    lines = {r["row_id"] for r in rows(normalize_names(tables.profile_rows)) if r["clean_name"] in due}
    erased = {
        "member_roster": len(ids),
        "persona_history": sum(r["member_id"] in ids for r in rows(tables.persona_history)),
        "member_skill_links": sum(r["member_id"] in ids for r in rows(tables.member_skill_links)),
        "processing_log": sum(r["member_id"] in ids or r["member_name"] in due for r in rows(tables.processing_log)),
        "profile_rows": len(lines),
        "model_replies": sum(r["row_id"] in lines for r in rows(tables.model_replies))}
    assert all(erased.values())
    assert {r["table_name"]: r["rows_erased"] for r in rows(U.erase_inactive_members(spark, odd_dir, out_dir=str(tmp_path)))} == erased
    assert spark.read.parquet(str(tmp_path / "profile_rows.parquet")).columns == tables.profile_rows.columns
    again = U.erase_inactive_members(spark, str(tmp_path), out_dir=str(tmp_path / "again"))
    assert {r["rows_erased"] for r in rows(again)} == {0}


def spellings_by_hand(aliases, catalog, links):
    def clean(text):
        return text.strip().lower()

    group = {clean(name): {clean(name)} for _, name in catalog if clean(name)}
    for a, b in aliases:
        a, b = clean(a), clean(b)
        for text in (a, b):
            if text:
                group.setdefault(text, {text})
        if a and b and group[a] is not group[b]:
            group[a] |= group[b]
            for text in group[b]:
                group[text] = group[a]
    ids = {text: min((k for k, name in catalog if clean(name) in members), default=None) for text, members in group.items()}
    held, answer = set(links), {text: [ids[text], 0, 0] for text in group}
    for member, skill, version in links:
        for k, name in catalog:
            if k == skill and clean(name) and ids[clean(name)] != k:
                answer[clean(name)][1] += 1
                answer[clean(name)][2] += (member, ids[clean(name)], version) in held
    return {text: tuple(counts) for text, counts in answer.items()}


def test_spellings_of_one_skill_get_one_id(spark, odd_dir, tables, tmp_path):
    # Spellings made up for the test: a chain, a cycle, swapped and repeated pairs, blanks.
    aliases = [("ML", "machine learning"), (" machine learning", "maschinelles lernen"), ("maschinelles lernen", "ml"),
               ("a1", "a2"), ("a3", "a2"), ("a3", "a4"), ("a5", "a4"), ("A5 ", "intro sql"), ("sql", "intro sql"), ("sql", "sql"),
               ("", "sql"), ("", "ml"), ("r", "r"), ("unknown", "other")]
    catalog = [(9, "machine learning"), (4, "ML"), (3, "sql"), (2, "intro sql"), (1, "r"), (5, "a1")]
    links = [(1, 9, 1), (1, 4, 1), (2, 9, 1), (2, 9, 2), (3, 3, 1), (3, 5, 1), (3, 2, 1), (4, 1, 1), (5, 77, 1)]
    by_name = spark.createDataFrame(catalog, "skill_id long, skill_name string")
    linked = spark.createDataFrame(links, "member_id long, skill_id long, enrichment_version long")
    canonical = spellings.canonical_skills(spark.createDataFrame(aliases, "spelling string, same_as string"), by_name)
    report = spellings.merge_report(canonical, spellings.moved_links(linked, by_name, canonical))
    assert {r["spelling"]: (r["skill_id"], r["moved_links"], r["held_links"]) for r in rows(report)} == spellings_by_hand(
        aliases, catalog, links)
    stored = [(r["member_id"], r["skill_id"], r["enrichment_version"]) for r in rows(tables.member_skill_links)]
    expected = spellings_by_hand([(r["spelling"], r["same_as"]) for r in rows(tables.skill_aliases)],
                                 [(r["skill_id"], r["skill_name"]) for r in rows(tables.skill_catalog)], stored)
    report = U.skill_alias_merge(spark, odd_dir, str(tmp_path))
    assert {r["spelling"]: (r["skill_id"], r["moved_links"], r["held_links"]) for r in rows(report)} == expected
    assert spark.read.parquet(str(tmp_path / "moved_links.parquet")).count() == sum(moved for _, moved, _ in expected.values()) > 0


def check_assignment(assigned, mentees, mentors, capacity):
    """Every pair shares a skill, no mentor has too many, and nobody waits beside a free seat."""
    taken = Counter(assigned.values())
    assert all(mentees[a] & mentors[b] for a, b in assigned.items()) and max(taken.values(), default=0) <= capacity
    free = {skill for mentor, skills in mentors.items() if taken[mentor] < capacity for skill in skills}
    assert not any(skills & free for mentee, skills in mentees.items() if mentee not in assigned)


@pytest.mark.parametrize("n_mentors, capacity", [(30, 5), (300, 1), (0, 5)])
def test_assignment_is_full_where_one_skill_is_held_by_nearly_all(spark, n_mentors, capacity):
    mentees = {k: {"python"} | {f"s{k % 7}"} if k % 20 else {f"rare{k % 3}"} if k % 40 else set() for k in range(400)}
    mentors = {1000 + k: {"python", f"s{k % 5}"} if k % 10 else {f"rare{k % 4}"} for k in range(n_mentors)}
    people = [spark.createDataFrame([(k, sorted(s)) for k, s in group.items()], "member_id long, skills array<string>")
              for group in (mentees, mentors)]
    found = rows(assignment.assign_mentors(*people, capacity))
    assigned = {r["mentee_id"]: r["mentor_id"] for r in found}
    assert len(assigned) == len(found) and (assigned or not mentors)
    check_assignment(assigned, mentees, mentors, capacity)


def test_assignment_of_the_stored_members(spark, odd_dir, tables):
    skills = {r["member_id"]: set(r["skills"]) for r in rows(profiles.member_skill_sets(tables.member_skill_links, tables.skill_catalog))}
    current = rows(profiles.current_profiles(tables.member_roster, tables.persona_history))
    mentees = {r["member_id"]: skills.get(r["member_id"], set()) for r in current if r["persona_type"] == "Needs Guidance"}
    mentors = {r["member_id"]: skills.get(r["member_id"], set()) for r in current
               if r["persona_type"] == "Mentor Material" and r["confidence_score"] >= 0.6}
    found = {r["mentee_id"]: r for r in rows(U.mentor_assignment(spark, odd_dir, capacity=1))}
    assert found.keys() == mentees.keys()
    assert all(r["shared"] == len(mentees[k] & mentors.get(r["mentor_id"], set())) for k, r in found.items())
    check_assignment({k: r["mentor_id"] for k, r in found.items() if r["mentor_id"]}, mentees, mentors, 1)


def calls_by_hand(replies):
    """The calls of each (run, line) in order: up to the first usable answer, three at most."""
    lines = defaultdict(dict)
    for r in replies:
        lines[r["run_id"], r["row_id"]][r["attempt"], r["reply_id"]] = r
    for line, recorded in lines.items():
        made = []
        for key in sorted(recorded)[:3]:
            made.append(recorded[key])
            if attempt_succeeds(recorded[key]["http_status"], recorded[key]["content"]):
                break
        yield line, made


@pytest.mark.parametrize("delay, concurrency", [(1.0, 8), (0.5, 1), (0.0, 10_000)])
def test_budget_counts_calls_that_are_really_made(spark, odd_dir, tables, delay, concurrency):
    expected = defaultdict(lambda: [0, 0, 0, 0.0, 0.0])
    for (run, _), made in calls_by_hand(rows(tables.model_replies)):
        limited = sum(r["http_status"] == 429 for r in made)
        seconds = sum(r["latency_ms"] for r in made) / 1000 + len(made) - 1 + 2 * limited
        lines, calls, all_limited, busy, longest = expected[run]
        expected[run] = [lines + 1, calls + len(made), all_limited + limited, busy + seconds, max(longest, seconds)]
    for r in rows(U.live_enrichment_budget(spark, odd_dir, delay, concurrency)):
        lines, calls, limited, busy, longest = expected.pop(r["run_id"])
        serial = busy + delay * (lines - 1)
        assert (r["lines"], r["calls"], r["retries"], r["rate_limited"]) == (lines, calls, calls - lines, limited)
        assert (r["serial_seconds"], r["wall_seconds"]) == (pytest.approx(serial), pytest.approx(max(serial / concurrency, longest)))
    assert not expected


def test_restart_asks_only_what_is_open(spark, odd_dir, tables, tmp_path):
    lines = dict(calls_by_hand(rows(tables.model_replies)))
    # Between two calls of one line.
    stop = next(made[0]["received_at"] for made in lines.values() if len(made) > 1 and made[0]["received_at"] < made[1]["received_at"])
    found = U.resume_stopped_enrichment(spark, odd_dir, stop, str(tmp_path))
    expected = {line: (sum(r["received_at"] <= stop for r in made), sum(r["received_at"] > stop for r in made))
                for line, made in lines.items()}
    assert {(r["run_id"], r["row_id"]): (r["calls_before"], r["calls_after"]) for r in rows(found)} == expected
    assert any(before and after for before, after in expected.values())
    log = spark.read.parquet(str(tmp_path / "attempts.parquet"))
    assert log.count() == log.select("reply_id").distinct().count() == sum(map(sum, expected.values()))
    settled = replay_enrichment_attempts(tables.model_replies).selectExpr(
        "run_id", "row_id", "outcome", *[f"if(outcome = 'invalid', null, {c}) {c}" for c in ("skills", "persona", "confidence_score")])
    assert spark_rows(found.drop("calls_before", "calls_after")) == spark_rows(settled)
    assert attempts.line_calls(tables.model_replies).count() == enrich_with_retry(tables.model_replies).count()


def test_waiting_lines_open_one_run(spark, odd_dir, tables, tmp_path):
    sent = {r["row_id"] for r in rows(tables.model_replies)}
    waiting = {r["row_id"]: r["member_name"] for r in rows(accepted_profiles(tables.profile_rows)) if r["row_id"] not in sent}
    claimed = rows(U.open_run_for_waiting_lines(spark, odd_dir, out_dir=str(tmp_path)))
    assert waiting and {r["row_id"]: r["member_name"] for r in claimed} == waiting and {r["run_id"] for r in claimed} == {31}
    assert all([m["role"] for m in r["messages"]] == ["system", "user"] for r in claimed)
    ledger = spark.read.parquet(str(tmp_path / "run_ledger.parquet"))
    new = rows(ledger.exceptAll(tables.run_ledger))
    assert new == [dict(run_id=31, run_timestamp=dt.datetime(2027, 1, 1), model_name=None, prompt_version="v1.0",
                        records_processed=None, status="in_progress", notes=None)] and ledger.count() == 31
    nothing = U.open_run_for_waiting_lines(spark, odd_dir, prompt_version="v99", out_dir=str(tmp_path / "none"))
    assert nothing.isEmpty() and os.path.isdir(tmp_path / "none")
    assert spark_rows(spark.read.parquet(str(tmp_path / "none" / "run_ledger.parquet"))) == spark_rows(tables.run_ledger)
