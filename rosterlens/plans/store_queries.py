"""Jobs over the member store: each takes (spark, tables_dir, **parameters).

``tables_dir`` is a folder holding one Parquet dataset per table. Parameter
defaults are the ones the dashboard and command line use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.functions.timeutil import DEFAULT_AS_OF
from rosterlens.operators import profiles as P
from rosterlens.operators import reports as R
from rosterlens.operators import search as S
from rosterlens.operators import sketches as K
from rosterlens.operators import audit as A
from rosterlens.session import scratch_path
from rosterlens.sources.tables import Tables


def _store(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return t.member_roster, t.persona_history, t.member_skill_links, t.skill_catalog


def current_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored members paired with their current persona; never-enriched members drop out."""
    t = Tables(spark, tables_dir)
    return P.current_profiles(t.member_roster, t.persona_history)


def skills_distinct_list(spark, tables_dir):
    """Every member's distinct skill names over all versions, sorted, with their number."""
    roster, _, links, catalog = _store(spark, tables_dir)
    return P.skills_distinct_list(roster, links, catalog)


def skills_joined_text(spark, tables_dir):
    """Every member's skills as one ', '-joined text, one entry per link row (repeats across versions kept)."""
    roster, _, links, catalog = _store(spark, tables_dir)
    return P.skills_joined_text(roster, links, catalog)


def member_skills_outer(spark, tables_dir):
    """Members with the skill name of each link row; members without links get one row of NULLs."""
    roster, _, links, catalog = _store(spark, tables_dir)
    return P.member_skills_outer(roster, links, catalog)


def member_skills_matching(spark, tables_dir, terms=("python", "options", "r")):
    """Link rows whose catalog skill name equals one of the lower-cased terms."""
    _, _, links, catalog = _store(spark, tables_dir)
    return P.member_skills_matching(links, catalog, list(terms))


def filter_persona_confidence(spark, tables_dir, persona="Mentor Material", min_confidence=0.6):
    """Current profiles of one persona with confidence at or above a minimum."""
    return P.filter_persona_confidence(current_profiles(spark, tables_dir), persona, min_confidence)


def filter_location(spark, tables_dir, location="velmora"):
    """Current profiles whose bio or name contains a location text (ASCII case folded, % and _ wildcards)."""
    return P.filter_location(current_profiles(spark, tables_dir), location)


def filter_recent_date(spark, tables_dir, days=180, as_of=DEFAULT_AS_OF):
    """Current profiles active on or after the calendar day N days before as_of (0 = no filter)."""
    return P.filter_recent_date(current_profiles(spark, tables_dir), days, as_of)


def filter_recent_instant(spark, tables_dir, days=90, as_of=DEFAULT_AS_OF):
    """Current profiles whose active day at midnight UTC is at or after as_of minus N x 24 h."""
    return P.filter_recent_instant(current_profiles(spark, tables_dir), days, as_of)


def filter_skills_exact(spark, tables_dir, required=("python", "sql")):
    """Current profiles holding every required skill as a whole name, ignoring case."""
    roster, history, links, catalog = _store(spark, tables_dir)
    found = P.filter_skills_exact(P.current_profiles(roster, history), links, catalog, list(required))
    return found.select("member_id", "member_name", "persona_type", "confidence_score", "skills")


def filter_skills_substring(spark, tables_dir, terms_text="python, r"):
    """Current profiles whose joined skill text contains every comma-separated term."""
    roster, history, links, catalog = _store(spark, tables_dir)
    found = P.filter_skills_substring(P.current_profiles(roster, history), links, catalog, terms_text)
    return found.select("member_id", "member_name", "persona_type", "confidence_score", "skills_text")


def days_since_active(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Fractional days from each member's last active day (midnight UTC) to as_of."""
    return P.days_since_active(Tables(spark, tables_dir).member_roster, as_of)


def ranking_score(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """Score of each current profile: confidence x recency x skill factor (distinct skills)."""
    roster, history, links, catalog = _store(spark, tables_dir)
    scored = P.score_fractional(P.with_skill_sets(P.current_profiles(roster, history), links, catalog), as_of)
    return scored.select("member_id", "days_since_active", F.size("skills").cast("int").alias("skill_count"),
                         "ranking_score")


def ranking_score_whole_days(spark, tables_dir, as_of=DEFAULT_AS_OF):
    """The dashboard score: whole days and a skill count with repeats across versions."""
    roster, history, links, catalog = _store(spark, tables_dir)
    scored = P.score_whole_days(P.with_skill_texts(P.current_profiles(roster, history), links, catalog), as_of)
    return scored.select("member_id", "days", scored["link_count"].alias("skill_count"), "ranking_score")


def rank_mentors(spark, tables_dir, min_confidence=0.6, location="", recency_days=0,
                 required_skills=("python",), as_of=DEFAULT_AS_OF):
    """Flagship search: current mentors filtered by confidence, location, recency and skills, ranked by score."""
    roster, history, links, catalog = _store(spark, tables_dir)
    return S.rank_mentors(roster, history, links, catalog, min_confidence=min_confidence, location=location,
                          recency_days=recency_days, required_skills=required_skills, as_of=as_of)


def mentor_board(spark, tables_dir, min_confidence=0.6, recency_days=None, terms_text="", as_of=DEFAULT_AS_OF):
    """The dashboard's mentor table: whole-day score, repeated skills, substring skill terms."""
    roster, history, links, catalog = _store(spark, tables_dir)
    return S.mentor_board(roster, history, links, catalog, min_confidence=min_confidence,
                          recency_days=recency_days, terms_text=terms_text, as_of=as_of)


def top_by_persona(spark, tables_dir, persona="Expert Contributor", limit=10):
    """The top current members of one persona by confidence, with reasoning and skills."""
    roster, history, links, catalog = _store(spark, tables_dir)
    return S.top_by_persona(roster, history, links, catalog, persona=persona, limit=limit)


def skills_match_all(spark, tables_dir, skills=("python", "sql")):
    """Members holding every listed skill (relational division), ranked by confidence."""
    roster, history, links, catalog = _store(spark, tables_dir)
    return S.skills_match_all(roster, history, links, catalog, list(skills))


def skills_match_any(spark, tables_dir, skills=("python", "options", "r")):
    """Members holding any listed skill, ranked by number of matches, then confidence."""
    roster, history, links, catalog = _store(spark, tables_dir)
    return S.skills_match_any(roster, history, links, catalog, list(skills))


def low_confidence(spark, tables_dir, threshold=0.5):
    """Current members strictly below a confidence threshold, lowest first."""
    t = Tables(spark, tables_dir)
    return S.low_confidence(t.member_roster, t.persona_history, threshold)


def review_queue(spark, tables_dir):
    """The review list: current members with confidence below 0.5."""
    t = Tables(spark, tables_dir)
    return S.review_queue(t.member_roster, t.persona_history)


def total_members(spark, tables_dir):
    """Number of stored members, enriched or not."""
    return R.total_members(Tables(spark, tables_dir).member_roster)


def persona_distribution(spark, tables_dir):
    """Current persona rows per label, largest first."""
    return R.persona_distribution(Tables(spark, tables_dir).persona_history)


def average_confidence(spark, tables_dir):
    """Mean confidence over current persona rows, fallbacks included."""
    return R.average_confidence(Tables(spark, tables_dir).persona_history)


def persona_summary(spark, tables_dir):
    """Count and mean confidence per current persona label, largest first."""
    return R.persona_summary(Tables(spark, tables_dir).persona_history)


def low_confidence_count(spark, tables_dir):
    """Number of current persona rows below 0.5."""
    return R.low_confidence_count(Tables(spark, tables_dir).persona_history)


def top_skills(spark, tables_dir):
    """The ten most frequent skills over link rows of all versions."""
    t = Tables(spark, tables_dir)
    return R.top_skills(t.member_skill_links, t.skill_catalog)


def statistics(spark, tables_dir):
    """One row: member total, persona distribution, average confidence and top skills."""
    roster, history, links, catalog = _store(spark, tables_dir)
    return R.statistics(roster, history, links, catalog)


def skill_trend_by_version(spark, tables_dir):
    """Distinct members per skill and enrichment version, with the run's timestamp."""
    t = Tables(spark, tables_dir)
    return R.skill_trend_by_version(t.member_skill_links, t.skill_catalog, t.run_ledger)


def persona_transitions(spark, tables_dir):
    """How often members move from one persona label to the next between versions."""
    return R.persona_transitions(Tables(spark, tables_dir).persona_history)


def confidence_change_by_member(spark, tables_dir):
    """First and latest confidence and label changes of members with history."""
    return R.confidence_change_by_member(Tables(spark, tables_dir).persona_history)


def persona_as_of_run(spark, tables_dir, run_id=10):
    """Each member's persona as it stood after a given run (time travel over versions)."""
    t = Tables(spark, tables_dir)
    return R.persona_as_of_run(t.member_roster, t.persona_history, run_id)


def inactive_members(spark, tables_dir, days=365, as_of=DEFAULT_AS_OF):
    """Members inactive for a window or with no known activity, with their current persona."""
    t = Tables(spark, tables_dir)
    return R.inactive_members(t.member_roster, t.persona_history, days, as_of)


def reenrich_candidates(spark, tables_dir):
    """Members to send to the model again, with the first reason that applies."""
    t = Tables(spark, tables_dir)
    return R.reenrich_candidates(t.member_roster, t.persona_history)


def member_profile_card(spark, tables_dir):
    """One wide row per member: current persona, history depth, skills and audit errors."""
    t = Tables(spark, tables_dir)
    return R.member_profile_card(t.member_roster, t.persona_history, t.member_skill_links, t.skill_catalog,
                                 t.processing_log)


def skill_cooccurrence(spark, tables_dir):
    """Pairs of skills held by one member, with the number of members holding both."""
    t = Tables(spark, tables_dir)
    return R.skill_cooccurrence(t.member_skill_links, t.skill_catalog)


def current_persona_integrity(spark, tables_dir, out_dir=None):
    """Members that break the one-current-persona rule or are not stored.

    Their rows are put in quarantine: the history is written in two parts to ``out_dir``, by default a
    new folder under the checkpoint folder.
    """
    return enforce_persona_integrity(spark, tables_dir, out_dir or scratch_path(spark, "persona-integrity"))


def orphan_references(spark, tables_dir):
    """Rows whose id points to nothing, for every declared reference between tables."""
    t = Tables(spark, tables_dir)
    names = ("member_roster", "persona_history", "member_skill_links", "skill_catalog", "processing_log",
             "run_ledger", "prompt_versions", "model_replies", "profile_rows")
    return A.orphan_references({n: getattr(t, n) for n in names})


def processing_error_rate_daily(spark, tables_dir):
    """Audit rows, errors and error share per UTC day and processing stage."""
    return A.processing_error_rate_daily(Tables(spark, tables_dir).processing_log)


def approx_distinct_members_per_skill(spark, tables_dir):
    """Estimated distinct members per skill (HyperLogLog++), all versions."""
    t = Tables(spark, tables_dir)
    return K.approx_distinct_members_per_skill(t.member_skill_links, t.skill_catalog)


def approx_confidence_quantiles(spark, tables_dir):
    """Approximate median and 90th percentile of current confidence per label."""
    return K.approx_confidence_quantiles(Tables(spark, tables_dir).persona_history)


def approx_top_skills(spark, tables_dir):
    """Skills with at least 1% of all link rows, with their counts."""
    t = Tables(spark, tables_dir)
    return K.approx_top_skills(t.member_skill_links, t.skill_catalog)


def reply_latency_percentiles(spark, tables_dir):
    """Approximate p50/p95/p99 model latency per run."""
    return K.reply_latency_percentiles(Tables(spark, tables_dir).model_replies)


def skill_supply_demand(spark, tables_dir, min_confidence=0.6):
    """Per skill: confident mentors holding it versus members needing guidance holding it."""
    roster, history, links, catalog = _store(spark, tables_dir)
    return R.skill_supply_demand(roster, history, links, catalog, min_confidence)


def current_personas_by_prompt(spark, tables_dir):
    """Current persona rows per prompt version, model and label of the run that wrote them."""
    t = Tables(spark, tables_dir)
    return R.current_personas_by_prompt(t.persona_history, t.run_ledger)


def enforce_persona_integrity(spark, tables_dir, out_dir=None, mode="quarantine"):
    """Apply the persona-history rule before publishing the store.

    ``mode='fail'`` raises when any member breaks the rule; ``'quarantine'``
    writes the history of passing members and of violating members to two
    tables under ``out_dir`` and returns the violations report.
    """
    t = Tables(spark, tables_dir)
    if mode == "fail":
        A.assert_persona_integrity(t.member_roster, t.persona_history)
        return A.current_persona_integrity(t.member_roster, t.persona_history)
    clean, held_back = A.quarantine_invalid_personas(t.member_roster, t.persona_history)
    if out_dir:
        clean.write.mode("overwrite").parquet(os.path.join(out_dir, "persona_history.parquet"))
        held_back.write.mode("overwrite").parquet(os.path.join(out_dir, "persona_history_quarantine.parquet"))
    return A.current_persona_integrity(t.member_roster, t.persona_history)
