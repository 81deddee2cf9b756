"""Profile history, shared answers and skill evidence against plain Python on the odd tables and small made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rosterlens.operators import answer_checks, profile_history
from rosterlens.operators.enrichment import normalize_skills, settle
from rosterlens.operators.ingest import accepted_profiles
from rosterlens.plans import upkeep_jobs
from rosterlens.sources.tables import Tables
from tests.conftest import normalized_rows, spark_rows


def periods(lines):
    """Replay (line, name, landed_at, bio, date) rows instant by instant."""
    by_name = defaultdict(lambda: defaultdict(list))
    for line, name, landed, *said in lines:
        by_name[name][landed].append((line, tuple(said)))
    found = []
    for name, landings in by_name.items():
        best, changes = None, []
        for landed in sorted(landings):
            best = max([*landings[landed], *([best] if best else [])], key=lambda entry: entry[0])
            if not changes or changes[-1][1] != best[1]:
                changes.append((landed, best[1]))
        ends = [start for start, _ in changes[1:]] + [None]
        found += [(name, start, end, *said) for (start, said), end in zip(changes, ends)]
    return normalized_rows(found)


def test_profile_history_equals_a_replay(spark, odd_dir, tmp_path):
    t = Tables(spark, odd_dir)
    lines = profile_history.versions(accepted_profiles(t.profile_rows), t.profile_rows.select("row_id", "loaded_at"), t.member_roster)
    found = upkeep_jobs.member_profile_history(spark, odd_dir, str(tmp_path))
    assert found.columns == ["member_name", "valid_from", "valid_to", "bio_or_comment", "last_active_date"]
    assert spark_rows(found) == periods([tuple(row) for row in lines.collect()])
    assert spark_rows(spark.read.parquet(str(tmp_path / "profile_history.parquet"))) == spark_rows(found)


def test_late_lines_returning_profiles_and_repeats(spark):
    def at(day, hour=0):
        return dt.datetime(2026, 1, day, hour)
    made_up = [(1, "Ana", at(1), "first", None), (2, "Ana", at(2), "second", None), (3, "Ana", at(2), "first", None),
               (5, "Ana", at(3, 8), "third", None), (4, "Ana", at(3, 9), "late", None), (6, "Ana", at(4), "third", None),
               (7, "Ana", at(5), "third", dt.date(2026, 1, 1)), (8, "Ana", at(6), "first", None), (9, "Bo", at(1), "", None)]
    schema = "line long, member_name string, landed_at timestamp, bio_or_comment string, last_active_date date"
    found = spark_rows(profile_history.profile_periods(spark.createDataFrame(made_up, schema)))
    assert found == periods(made_up)
    assert [row[3] for row in found if row[0] == "Ana"] == ["first", "third", "third", "first"]
    assert spark_rows(profile_history.profile_periods(spark.createDataFrame([], schema))) == []


def stands_in(name, text):
    """Whether ``name`` occurs in ``text`` with no letter or digit at its sides."""
    at = text.find(name)
    while at >= 0:
        if not (text[:at][-1:].isalnum() or text[at + len(name):][:1].isalnum()):
            return True
        at = text.find(name, at + 1)
    return False


def unsupported(bios, skills, aliases):
    """(run, line, number of skills, those without evidence) by comparing every spelling."""
    groups = {}
    for pair in aliases:
        one, other = (name.strip().lower() for name in pair)
        if one and other:
            merged = groups.get(one, {one}) | groups.get(other, {other})
            groups.update(dict.fromkeys(merged, merged))
    found = []
    for (run_id, row_id), given in skills.items():
        text = bios[row_id].lower()
        missing = sorted(skill for skill in given if not any(stands_in(name, text) for name in groups.get(skill, {skill})))
        if missing:
            found.append((run_id, row_id, len(given), missing))
    return normalized_rows(found)


def test_evidence_in_other_spellings(spark):
    bios = {1: "I write C++17 and JS.", 2: "golang, c++", 3: "", 4: "intro .net!"}
    given = {(1, 1): ["C++", "javascript"], (1, 2): ["go", "c++"], (1, 3): ["sql"], (2, 4): [".NET", "sql", " sql "]}
    # Made up for the test: chains, a blank spelling and a row that repeats itself.
    aliases = [("JS ", "ecmascript"), ("ECMAScript", "JavaScript"), ("", "sql"), ("", "intro"), ("go", "golang"), ("go", "go")]
    accepted = spark.createDataFrame(list(bios.items()), "row_id long, bio_or_comment string")
    settled = spark.createDataFrame([(*key, "ok", skills) for key, skills in given.items()],
                                    "run_id long, row_id long, outcome string, skills array<string>")
    found = answer_checks.skills_without_evidence(accepted, settled, spark.createDataFrame(aliases, "spelling string, same_as string"))
    assert spark_rows(found) == [(1, 1, 2, ("c++",)), (1, 3, 1, ("sql",)), (2, 4, 2, ("sql",))]


def test_beginnings_pair_each_token_with_the_next(spark):
    found = spark.createDataFrame([("c++ c++",), ("",)], "text string").select(answer_checks.beginnings(F.col("text")).alias("b"))
    assert [{(x.token, x.second) for x in r.b} for r in found.collect()] == [
        {("c", ""), ("c", "+"), ("+", ""), ("+", "+"), ("+", "c")}, set()]
