"""Boundaries and tie order of the searches, on made-up members built here."""

from __future__ import annotations

import datetime as dt

from rosterlens.operators import profiles as P
from rosterlens.operators import search as S

AS_OF = "2026-12-31 12:00:00"
T = dt.datetime(2026, 1, 1)


def store(spark, members, skills=()):
    roster = spark.createDataFrame(
        [(m, f"M{m}", bio, day) for m, bio, day, _, _ in members],
        "member_id long, member_name string, bio_or_comment string, last_active_date date")
    history = spark.createDataFrame(
        [(m, m, persona, conf, "why", 1, True, T) for m, _, _, persona, conf in members],
        "persona_id long, member_id long, persona_type string, confidence_score double, reasoning string, "
        "enrichment_version long, is_current boolean, created_at timestamp")
    names = sorted({s for _, s, _ in skills})
    catalog = spark.createDataFrame(list(enumerate(names)), "skill_id long, skill_name string")
    links = spark.createDataFrame([(m, names.index(s), v) for m, s, v in skills],
                                  "member_id long, skill_id long, enrichment_version long")
    return roster, history, links, catalog


def test_confidence_boundaries(spark):
    roster, history, links, catalog = store(spark, [
        (1, "b", None, "Mentor Material", 0.5), (2, "b", None, "Mentor Material", 0.4999),
        (3, "b", None, "Passive", 0.5), (4, "b", None, "mentor material", 0.9)])
    current = P.current_profiles(roster, history)
    assert {r.member_id for r in P.filter_persona_confidence(current, "Mentor Material", 0.5).collect()} == {1}
    queue = [(r["rank"], r.member_id) for r in S.review_queue(roster, history).collect()]
    assert queue == [(1, 2)]


def test_recency_boundaries_at_noon(spark):
    day = dt.date(2026, 12, 31)
    roster, history, _, _ = store(spark, [
        (1, "b", day - dt.timedelta(days=90), "Passive", 0.5), (2, "b", day - dt.timedelta(days=89), "Passive", 0.5),
        (3, "b", None, "Passive", 0.5), (4, "b", day + dt.timedelta(days=5), "Passive", 0.5)])
    current = P.current_profiles(roster, history)
    by_date = {r.member_id for r in P.filter_recent_date(current, 90, AS_OF).collect()}
    by_instant = {r.member_id for r in P.filter_recent_instant(current, 90, AS_OF).collect()}
    assert by_date == {1, 2, 4} and by_instant == {2, 4}
    assert {r.member_id for r in P.filter_recent_date(current, 0, AS_OF).collect()} == {1, 2, 3, 4}
    assert {r.member_id for r in P.filter_recent_instant(current, 0, AS_OF).collect()} == {4}


def test_rank_ties_and_skill_terms(spark):
    day = dt.date(2026, 12, 31)
    roster, history, links, catalog = store(
        spark, [(5, "python person", day, "Mentor Material", 0.8), (3, "x", day, "Mentor Material", 0.8),
                (9, "y", None, "Mentor Material", 0.8)],
        skills=[(5, "python", 1), (5, "python", 2), (3, "python", 1), (3, "derivatives", 1), (9, "derivatives", 1)])
    ranked = [(r["rank"], r.member_id) for r in S.rank_mentors(
        roster, history, links, catalog, required_skills=["python"], as_of=AS_OF).collect()]
    # Member 3 has two distinct skills, so scores higher than 5; ties would fall to member_id.
    assert sorted(ranked) == [(1, 3), (2, 5)]
    board = {r.member_id: r.skills_text for r in S.mentor_board(
        roster, history, links, catalog, terms_text="r", as_of=AS_OF).collect()}
    assert board == {3: "derivatives, python", 9: "derivatives"}  # "python" holds no "r"
    exact = S.skills_match_any(roster, history, links, catalog, ["r"]).collect()
    assert exact == []
